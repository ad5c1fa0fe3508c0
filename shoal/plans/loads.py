"""Loading and maintaining the catch table: validated load with quarantine,
and an idempotent upsert into a current-state table."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal.functions.columns import LB_PER_KG, spp_code, unit_norm
from shoal.plans.common import materialise, output_dir, read_stored, species, tables, write_parquet
from shoal.session import work_dir
from shoal.sources.tables import read_table, schema_of, table_path, validate_schema

CATCH_OUT = ["record_id", "source", "trip_id", "event_id", "spp", "date", "year", "major", "minor",
             "locality", "depth", "effort_min", "landed_kg", "discard_kg", "entered_ts"]


def clean_catch(raw: DataFrame, species_codes: DataFrame) -> DataFrame:
    """Cleaned catch rows with an ``invalid`` reason (null when valid)."""
    u = unit_norm("unit")
    d = raw.withColumn("spp", spp_code("spp")).withColumn("unit", u)
    factor = F.when(F.col("unit") == "lb", 1.0 / LB_PER_KG).otherwise(1.0)
    d = (d.withColumn("landed_kg", F.col("landed") * factor)
          .withColumn("discard_kg", F.col("discard") * factor)
          .withColumn("depth", F.when(F.col("depth").isin(0, 9999), None).otherwise(F.col("depth")))
          .withColumn("effort_min", F.when(F.col("effort_min") == 0, None).otherwise(F.col("effort_min")))
          .withColumn("year", F.year("date")))
    known = F.broadcast(species_codes.select("spp", F.lit(True).alias("_known")))
    d = d.join(known, "spp", "left")
    reason = (F.when(F.col("_known").isNull(), "unknown_species")
              .when(~F.col("unit").isin("kg", "lb"), "bad_unit")
              .when((F.col("landed") < 0) | (F.col("discard") < 0), "negative_weight")
              .when(F.col("effort_min") > 1440, "effort_over_day"))
    return d.withColumn("invalid", reason).drop("_known")


def load_catch_records(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validated load of raw catch records.

    The input schema is checked before reading; exact repeats are removed
    (corrected versions are all kept); invalid rows go only to a quarantine
    table with a reason; valid rows are written partitioned by year; the
    counts read, repeated, quarantined and written are written as a report.
    """
    path = table_path(sf_dir, "catch_records")
    validate_schema(spark.read.parquet(path), schema_of("catch_records"), "catch_records")
    raw = read_table(spark, sf_dir, "catch_records", validate=False)
    base = output_dir(spark, "load_catch_records", out_dir)
    distinct = raw.dropDuplicates()
    cleaned = clean_catch(distinct, species(tables(spark, sf_dir)))
    staged = materialise(spark, cleaned, os.path.join(base, "staged"))
    write_parquet(staged.filter(F.col("invalid").isNotNull()), os.path.join(base, "quarantine"))
    good = materialise(spark, staged.filter(F.col("invalid").isNull()).select(*CATCH_OUT),
                       os.path.join(base, "catch"), ["year"])
    n_read = raw.count()
    report = staged.agg(F.count(F.lit(1)).alias("distinct"),
                        F.count_if(F.col("invalid").isNotNull()).alias("quarantined")) \
        .withColumn("read", F.lit(n_read)) \
        .withColumn("repeated", F.col("read") - F.col("distinct")) \
        .withColumn("written", F.col("distinct") - F.col("quarantined"))
    write_parquet(report, os.path.join(base, "report"))
    return good.select(*CATCH_OUT)


def merge_current(existing: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Current state after applying a batch: per record_id the row with the
    greatest entered_ts.  Order-independent and idempotent, because the
    merge is a max over versions and exact repeats collapse."""
    return merge_blocks(existing, batch).drop("id_block")


#: Record ids in a run that stays together when records are moved.
ID_RUN = 10_000


def merge_blocks(existing: DataFrame | None, batch: DataFrame, block_records: int = 10_000_000) -> DataFrame:
    """``merge_current`` with each record's ``id_block``, ready to be written.

    Records move once, to one of 16 parts of their block, where the latest
    version is picked.  Runs of near ids stay together: such records are
    alike and compress well.
    """
    both = batch if existing is None else existing.unionByName(batch)
    part = F.pmod(F.xxhash64(F.floor(F.col("record_id") / ID_RUN)), F.lit(16)).alias("_part")
    latest = F.max_by(F.struct(*[c for c in both.columns if c != "record_id"]), "entered_ts").alias("_latest")
    merged = (both.select("*", _id_block(block_records), part).repartition("id_block", "_part")
              .groupBy("id_block", "_part", "record_id").agg(latest))
    return merged.select(*[c if c == "record_id" else F.col("_latest")[c].alias(c) for c in both.columns], "id_block")


def _id_block(block_records: int) -> Column:
    return F.coalesce(F.floor(F.col("record_id") / block_records).cast("long"), F.lit(-1)).alias("id_block")


def _blocks(spark: SparkSession, table_dir: str) -> tuple[int, dict[int, str]]:
    """Newest version of a stored table and the folder of each of its blocks."""
    versions = read_stored(spark, os.path.join(table_dir, "versions"))
    if versions is None:
        return 0, {}
    newest = versions.agg(F.max("version")).first()[0]
    return newest, {r["id_block"]: r["folder"] for r in versions.filter(F.col("version") == newest).collect()}


def _read_blocks(spark: SparkSession, table_dir: str, blocks: dict[int, str]) -> DataFrame | None:
    paths = [os.path.join(table_dir, "records", folder, f"id_block={block}") for block, folder in blocks.items()]
    return spark.read.parquet(*paths) if paths else None


def stored_records(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The table that ``upsert`` keeps in ``table_dir``; None before the first record."""
    return _read_blocks(spark, table_dir, _blocks(spark, table_dir)[1])


def upsert(batch: DataFrame, table_dir: str, block_records: int = 10_000_000) -> None:
    """Merge a batch into the table stored in ``table_dir`` (made if missing).

    The table is cut into blocks of ``block_records`` record ids (give the same
    number each time).  New records
    and most corrections have recent ids, so a batch touches few blocks; only
    these are read, merged and written again, to a folder of their own.  A
    short list of the blocks' folders, written last, makes the merge visible.
    So a job that stops half-way changes nothing, and readers keep the version
    they started with.  One merge may run at a time.  Replaced folders stay,
    as older versions may still be read; records without an id share a block.
    """
    spark = batch.sparkSession
    version, blocks = _blocks(spark, table_dir)
    touched = [r[0] for r in batch.select(_id_block(block_records)).distinct().collect()]  # one number per block
    if not touched:
        return
    existing = _read_blocks(spark, table_dir, {b: blocks[b] for b in touched if b in blocks})
    if existing is not None:
        existing = existing.select(*[F.col(c).cast(kind) for c, kind in batch.dtypes])
    folder = uuid.uuid4().hex
    merge_blocks(existing, batch, block_records).write.partitionBy("id_block").parquet(
        os.path.join(table_dir, "records", folder))
    rows = [(version + 1, b, f) for b, f in (blocks | dict.fromkeys(touched, folder)).items()]
    (spark.createDataFrame(rows, "version long, id_block long, folder string").coalesce(1)
     .write.mode("append").partitionBy("version").parquet(os.path.join(table_dir, "versions")))


def upsert_catch_records(spark: SparkSession, sf_dir: str, table_dir: str | None = None,
                         splits: int = 2, block_records: int = 10_000_000) -> DataFrame:
    """Merge the catch records, in ``splits`` batches by entry time, into the
    current-state table stored in ``table_dir`` (default: a new table in the
    work folder) and return that table."""
    raw = tables(spark, sf_dir).catch_records
    table_dir = table_dir or work_dir(spark, "upsert_catch_records", unique=True)
    entered = F.unix_micros(F.col("entered_ts").cast("timestamp"))
    cuts = raw.agg(F.percentile_approx(entered, [i / splits for i in range(1, splits)])).first()[0] if splits > 1 else None
    number = sum((F.when(entered > c, 1).otherwise(0) for c in cuts or []), F.lit(0))
    for i in range(splits):
        upsert(raw.filter(number == i), table_dir, block_records)
    stored = stored_records(spark, table_dir)
    return raw.limit(0) if stored is None else stored.select(*raw.columns)
