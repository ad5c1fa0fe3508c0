"""Generic readers and writers: delimited text, relational databases and
per-group exports."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_delimited(spark: SparkSession, path: str, schema: StructType | str,
                   sep: str = ",", header: bool = True) -> DataFrame:
    """Headed CSV or other delimited text read with a declared schema, so
    codes such as species stay text."""
    return spark.read.schema(schema).option("header", header).option("sep", sep).csv(path)


def read_database(spark: SparkSession, url: str, table: str, limit: int | None = None,
                  partition_column: str | None = None, lower: int | None = None,
                  upper: int | None = None, partitions: int = 8,
                  properties: dict[str, str] | None = None) -> DataFrame:
    """A table or query result from a relational database over JDBC.

    With a numeric ``partition_column`` and bounds the read is split into
    ``partitions`` parallel range queries; ``limit`` keeps only the first
    rows (pushed to the database).
    """
    reader = spark.read.format("jdbc").option("url", url)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    reader = reader.option("dbtable", table)
    if partition_column and lower is not None and upper is not None:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower)
                  .option("upperBound", upper).option("numPartitions", partitions))
    df = reader.load()
    return df.limit(limit) if limit is not None else df


def run_query(spark: SparkSession, sql: str, params: Mapping[str, object] | None = None, **frames: DataFrame) -> DataFrame:
    """Run SQL text with named values (``:name``) and tables (``{name}``).

    Values are bound, never spliced into the text.  Lists and tuples become
    arrays.  ``None`` is a null without a type, so a filter that may be left out reads
    ``:areas IS NULL OR array_contains(CAST(:areas AS ARRAY<INT>), major)``.
    """
    bound = {k: F.array(*map(F.lit, v)) if isinstance(v, (list, tuple)) else v for k, v in (params or {}).items()}
    return spark.sql(sql, args=bound, **frames)
