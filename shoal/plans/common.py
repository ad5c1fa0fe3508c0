"""Helpers shared by the jobs in ``shoal.plans``."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from shoal.functions.columns import spp_code
from shoal.operators.clean import current_records
from shoal.session import work_dir
from shoal.sources.tables import Tables

#: The main assessed rockfish, the default target species.
TARGET_SPP = "417"


def tables(spark: SparkSession, sf_dir: str) -> Tables:
    return Tables(spark, sf_dir)


def current_catch(tb: Tables, normalise_spp: bool = True) -> DataFrame:
    """Current catch records (latest version of each record_id), species
    codes trimmed and zero-padded."""
    cur = current_records(tb.catch_records)
    if normalise_spp:
        cur = cur.withColumn("spp", spp_code("spp"))
    return cur


def species(tb: Tables) -> DataFrame:
    """The species list with normalised codes (a small fixed table)."""
    return tb.species_list.withColumn("spp", spp_code("spp"))


def output_dir(spark: SparkSession, name: str, out_dir: str | None) -> str:
    return out_dir or work_dir(spark, name)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def materialise(spark: SparkSession, df: DataFrame, path: str,
                partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` and read it back: the written table is the input of later
    steps, which cuts the lineage and avoids recomputing it."""
    write_parquet(df, path, partition_by)
    return spark.read.schema(df.schema).parquet(path)


def read_stored(spark: SparkSession, path: str) -> DataFrame | None:
    """A table that earlier runs may have written; None if there is none yet,
    or only what a stopped first write left."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None
