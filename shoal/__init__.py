"""shoal: fisheries catch, survey and biological-sample analytics on Spark.

The package is a set of ``DataFrame -> DataFrame`` operators (``shoal.operators``),
column helpers (``shoal.functions``), readers and writers (``shoal.sources``),
ready-made jobs over the standard extract tables (``shoal.plans``) and two
Structured Streaming jobs (``shoal.streaming``).
"""

__version__ = "0.1.0"
