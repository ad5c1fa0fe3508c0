"""Exact deduplication by content sort.

Sampled splitters range-partition the normalised texts, Spark's external sort
places equal texts side by side, and a window over full texts compares
neighbours and keeps the row with the smallest id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from shoal.llm.common import BLANK_RUN, documents, without
from shoal.session import stage

#: Text bytes of one group of copies that a single sort run may hold.
GROUP_BYTES = 1 << 20


def _merged_runs(rows: DataFrame, group_bytes: int) -> DataFrame:
    """Smallest id and size of each group of copies above ``group_bytes``.

    A digest count says which groups those are.  Each one's n rows are dealt
    over about sqrt(n) runs, which are combined before the shuffle; a second
    content sort brings the runs of a text together and compares them in full.
    So no task holds more than about sqrt(n) copies of a text.
    """
    large = stage(
        rows.groupBy("text_sha256")
        .agg(F.count("*").alias("_copies"), F.sum(F.octet_length("_norm").cast("long")).alias("_bytes"))
        .filter((F.col("_bytes") > group_bytes) & (F.col("_copies") > 1))
        .select("text_sha256", F.ceil(F.sqrt("_copies")).alias("_runs")),
        "exact-dedup")  # written, so that Spark knows its size and moves no texts to join it
    runs = (
        rows.join(large, "text_sha256")
        .groupBy("text_sha256", "_head", "_hash", "_norm", "_runs", F.pmod(F.xxhash64("doc_id"), "_runs"))
        .agg(F.min("doc_id").alias("_id"), F.count("*").alias("_size")))
    equal = Window.partitionBy("_head", "_hash", "_norm")
    return (
        runs.repartitionByRange("_head", "_hash")
        .select("text_sha256", "_head", "_hash", "_runs", F.min("_id").over(equal).alias("_all_id"),
                F.sum("_size").over(equal).alias("_all_size"), F.row_number().over(equal.orderBy("_id")).alias("_row"))
        .filter("_row = 1").drop("_row"))


def mark_exact_duplicates(docs: DataFrame, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """Add ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` to each row.

    Texts are equal when they agree after each run of blanks becomes one
    space; null counts as empty text.  Of equal texts the row with the
    smallest ``doc_id`` stays; of rows that repeat an id, one stays.  A null
    id comes last, so it stays only where no other row has the text.  Input
    columns with the names of the results are replaced.

    A group of copies larger than ``group_bytes`` is dealt over several sort
    runs, whose smallest ids and sizes are merged by a second sort.  The table
    of merged groups has at most total bytes / ``group_bytes`` rows, and Spark
    broadcasts it only if its files are small.
    """
    rows = without(docs, "keep_id", "group_size", "kept", "text_sha256").withColumn(
        "_norm", F.regexp_replace(F.coalesce("text", F.lit("")), BLANK_RUN, " "))
    # splitters hold the head of a text and a hash, as whole texts would be too much for Spark's driver
    rows = rows.withColumns({"text_sha256": F.sha2("_norm", 256), "_head": F.substring("_norm", 1, 64),
                             "_hash": F.xxhash64("_norm")})
    merged = stage(_merged_runs(rows, group_bytes), "exact-dedup")
    rows = rows.join(merged, ["text_sha256", "_head", "_hash"], "left").withColumn(
        "_run", F.when(F.col("_runs").isNull(), 0).otherwise(F.pmod(F.xxhash64("doc_id"), "_runs")))

    equal = Window.partitionBy("_head", "_hash", "_norm", "_run")
    in_order = equal.orderBy(F.col("doc_id").asc_nulls_last())
    return (
        rows.repartitionByRange("_head", "_hash", "_run")
        .withColumn("_row", F.row_number().over(in_order))
        .withColumn("_run_id", F.min("doc_id").over(equal))
        .withColumn("_run_size", F.count("*").over(equal))
        .withColumn("keep_id", F.when(F.col("_runs").isNull(), F.col("_run_id")).otherwise(F.col("_all_id")))
        .withColumn("group_size", F.coalesce("_all_size", "_run_size"))
        .withColumn("kept", (F.col("_row") == 1) & F.col("_run_id").eqNullSafe(F.col("keep_id")))
        .select(*rows.drop("_norm", "_head", "_hash", "text_sha256", "_run", *merged.columns).columns,
                "text_sha256", "keep_id", "group_size", "kept")
    )


def exact_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per document with the document that stays for its text."""
    return mark_exact_duplicates(documents(spark, base_dir)).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")


#: DuckDB statement of the same result.
EXACT_DUPLICATES_SQL = r"""
WITH d AS (
  SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
  FROM documents)
SELECT doc_id, min(doc_id) OVER w AS keep_id, count(*) OVER w AS group_size,
       doc_id = min(doc_id) OVER w AS kept, text_sha256
FROM d WINDOW w AS (PARTITION BY text_sha256)
"""
