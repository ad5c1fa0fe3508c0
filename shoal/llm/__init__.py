"""Operators that turn crawled documents into training data: deduplication,
decontamination, quality and language models, pseudonyms and source mixing."""
