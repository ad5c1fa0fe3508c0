"""DataFrame -> DataFrame operators: cleaning, relational building blocks,
survey estimation, biology, fishery extracts, catch reconstruction, spatial
joins and model-output summaries."""
