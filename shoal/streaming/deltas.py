"""Restartable streams with corrections.

Spark's own keyed aggregation holds, per key, every different row seen and the
time of the micro-batch that brought it.  Each micro-batch outputs the keys it
touched; what a key added to the result before is taken back and what it adds
now is put in its place, so rows may come late by any amount and repeated rows
change nothing.

The sink writes these deltas to the partition ``batch_id=<id>``, replacing what
is there, so a micro-batch that runs again after a restart counts once.  The
result is the sum of all deltas, a plain batch aggregate.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Files a micro-batch reads at most; a longer backlog takes several batches.
MAX_FILES = 200


def changes(rows: DataFrame, keys: list[str], contribution: Callable[[Column], Column], measures: list[str]) -> DataFrame:
    """What each micro-batch of ``rows`` changes in the result, as rows to add up.

    ``contribution`` turns the array of all different rows of a key into a
    struct of what the key adds to the result, or null.  A key whose struct
    changed gives the old one with its ``measures`` negated, and the new one.

    Within a micro-batch Spark gives ``current_timestamp`` one value, which it
    stores with the offsets and uses again when the batch is repeated.
    """
    values = [c for c in rows.columns if c not in keys]
    seen = (rows.withColumn("batch", F.current_timestamp()).groupBy(*keys)
            .agg(F.collect_set(F.struct(*values, "batch")).alias("seen"))
            .select("seen", F.current_timestamp().alias("batch")))
    keyed = seen.select(contribution(F.filter("seen", lambda r: r["batch"] != F.col("batch"))).alias("before"),
                        contribution(F.col("seen")).alias("now"))
    back = F.struct(*[(-F.col("before")[c] if c in measures else F.col("before")[c]).alias(c)
                      for c in keyed.schema["now"].dataType.names])
    return (keyed.filter(~F.col("before").eqNullSafe(F.col("now")))
            .select(F.explode(F.array(F.when(F.col("before").isNotNull(), back), F.col("now"))).alias("d"))
            .filter("d is not null").select("d.*"))


def run_delta_stream(spark: SparkSession, deltas: DataFrame, base_dir: str, available_now: bool = True) -> DataFrame:
    """Run a stream of deltas to the end of the available input.

    Writes them under ``base_dir/deltas`` and keeps offsets and state in
    ``base_dir/checkpoint``; running again with the same folder resumes where
    it stopped.  Returns all deltas so far.
    """
    path = os.path.join(base_dir, "deltas")

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(path, f"batch_id={batch_id}"))

    writer = (deltas.writeStream.foreachBatch(sink).outputMode("update")
              .option("checkpointLocation", os.path.join(base_dir, "checkpoint")))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")
    writer.start().awaitTermination()
    return spark.read.schema(deltas.schema).parquet(path)
