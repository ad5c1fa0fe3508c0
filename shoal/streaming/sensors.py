"""Streaming per-tow depth profiles of net sensor readings."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal.session import work_dir
from shoal.sources.tables import schema_of, stream_path
from shoal.streaming.deltas import MAX_FILES, changes, run_delta_stream

DEPTH = 2
#: Attribute numbers of what is averaged over each depth bin.
MEASURES = {"temperature": 1, "salinity": 3, "oxygen": 4}


def mean_reading(readings: Column, attribute: int) -> Column:
    """Mean of a timestamp's different readings of an attribute, leaving out 0 and null."""
    values = F.array_distinct(F.transform(
        F.filter(readings, lambda r: (r["attribute"] == attribute) & (r["value"] != 0)), lambda r: r["value"]))
    return F.try_divide(F.aggregate(values, F.lit(0.0), lambda total, v: total + v), F.size(values))


def timestamp_profile(readings: Column) -> Column:
    """What one timestamp adds to its depth bin; null without a depth."""
    depth = mean_reading(readings, DEPTH)
    fields = [F.array_min(F.transform(readings, lambda r: r["event_id"])).alias("event_id"),
              F.ceil(depth).cast("int").alias("depth_bin"), F.lit(1).cast("long").alias("n")]
    for name, attribute in MEASURES.items():
        value = mean_reading(readings, attribute)
        fields += [F.coalesce(value, F.lit(0.0)).alias(name), value.isNotNull().cast("long").alias(f"{name}_n")]
    return F.when(depth.isNotNull(), F.struct(*fields))


def stream_sensor_profile(spark: SparkSession, base_dir: str, work: str | None = None,
                          source_path: str | None = None, max_files: int = MAX_FILES) -> DataFrame:
    """Run the sensor stream over ``base_dir``'s sensor log (or
    ``source_path``) and return the per-tow depth profile; restartable from
    the checkpoint under ``work``."""
    path = source_path or stream_path(base_dir, "sensor_log")
    # one checkpoint per source, so a re-run resumes the same stream
    work = work or work_dir(spark, "stream_sensor_profile/" + hashlib.sha1(path.encode()).hexdigest()[:16])
    source = spark.readStream.option("maxFilesPerTrigger", max_files).schema(schema_of("sensor_log")).parquet(path)
    sums = ["n", *MEASURES, *[f"{m}_n" for m in MEASURES]]
    deltas = run_delta_stream(spark, changes(source, ["file", "ts"], timestamp_profile, sums), work)
    bins = deltas.groupBy("event_id", "depth_bin").agg(*[F.sum(c).alias(c) for c in sums]).filter("n > 0")
    return bins.select("event_id", "depth_bin", *[F.try_divide(m, f"{m}_n").alias(m) for m in MEASURES], "n")
