"""Streaming annual landings per species and fishery from catch records as
they are keyed, with corrections replacing earlier versions."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal.functions.columns import kg0, spp_code
from shoal.session import work_dir
from shoal.sources.tables import schema_of, stream_path
from shoal.streaming.deltas import MAX_FILES, changes, run_delta_stream

FIELDS = ["year", "spp", "fid", "landed", "discard"]


def landings_source(spark: SparkSession, path: str, max_files: int = MAX_FILES) -> DataFrame:
    """The catch-record stream with weights in kg."""
    raw = spark.readStream.option("maxFilesPerTrigger", max_files).schema(schema_of("catch_records")).parquet(path)
    return raw.select("record_id", "entered_ts", F.year("date").alias("year"), spp_code("spp").alias("spp"), "fid",
                      kg0("landed").alias("landed"), kg0("discard").alias("discard"))


def latest_version(versions: Column) -> Column:
    """What the last entered version of a record adds to the landings."""
    last = F.array_max(versions)
    return F.when(last.isNotNull(), F.struct(*[last[c].alias(c) for c in FIELDS], F.lit(1).cast("long").alias("records")))


def stream_catch_landings(spark: SparkSession, base_dir: str, work: str | None = None,
                          source_path: str | None = None, max_files: int = MAX_FILES) -> DataFrame:
    """Run the landings stream over the catch records found under
    ``base_dir`` (or ``source_path``), then return the final table.

    Progress and state are checkpointed under ``work`` (default: the
    session's work folder), so stopping and re-running continues without
    losing or double counting records.
    """
    path = source_path or stream_path(base_dir, "catch_records")
    # one checkpoint per source, so a re-run resumes the same stream
    work = work or work_dir(spark, "stream_catch_landings/" + hashlib.sha1(path.encode()).hexdigest()[:16])
    deltas = changes(landings_source(spark, path, max_files), ["record_id"], latest_version, ["landed", "discard", "records"])
    return (run_delta_stream(spark, deltas, work).groupBy("year", "spp", "fid")
            .agg((F.sum("landed") / 1000.0).alias("landed_t"), (F.sum("discard") / 1000.0).alias("discard_t"),
                 F.sum("records").alias("records"))
            .filter(F.col("records") > 0))
