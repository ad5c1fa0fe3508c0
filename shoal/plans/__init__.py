"""Ready-made jobs over the standard extract tables.  Every job is a function
``(spark, base_dir, **params) -> DataFrame`` that reads the tables it needs
from ``base_dir``."""
