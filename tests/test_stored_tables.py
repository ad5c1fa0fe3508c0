"""Jobs that keep a table between runs."""

import os

import pytest
from pyspark.sql import functions as F

from shoal.operators.clean import current_records
from shoal.plans.extra import latest_index_run, store_index_run
from shoal.plans.loads import merge_blocks, stored_records, upsert, upsert_catch_records


def files(folder):
    return {os.path.join(d, f) for d, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


def test_upsert_changes_only_what_a_batch_touches(spark, data_dir, tmp_path):
    sf, table = os.path.join(data_dir, "sf0.001"), str(tmp_path / "table")
    first = upsert_catch_records(spark, sf, table, splits=3, block_records=1000)
    records = spark.read.parquet(f"{sf}/catch_records.parquet")
    assert sorted(map(str, first.collect())) == sorted(map(str, current_records(records).collect()))

    before, rows = files(table), first.count()
    last = records.orderBy(F.desc("record_id")).limit(1).withColumn("landed", F.lit(12345.678))
    later = last.withColumn("entered_ts", F.expr("entered_ts + interval 1 day"))
    new = last.withColumn("record_id", F.col("record_id") + 1000)
    for _ in range(2):  # a batch that comes again changes nothing
        upsert(later.union(new), table, 1000)
        now = stored_records(spark, table)
        assert now.count() == rows + 1 and now.filter("landed = 12345.678D").count() == 2
    block = last.first()["record_id"] // 1000
    written = {os.path.basename(os.path.dirname(f)) for f in files(os.path.join(table, "records")) - before}
    assert written == {f"id_block={block}", f"id_block={block + 1}"}
    assert first.count() == rows  # the version read before is still whole


def test_stopped_upsert_changes_nothing(spark, tmp_path):
    table = str(tmp_path / "table")
    assert stored_records(spark, table) is None
    batch = spark.createDataFrame([(1, 10, 1.0), (2, 10, 2.0), (None, 10, 3.0)], "record_id long, entered_ts int, landed double")
    failing = batch.withColumn("landed", F.when(F.col("record_id") == 2, F.raise_error(F.lit("stopped")).cast("double")).otherwise(9.0))
    with pytest.raises(Exception, match="stopped"):
        upsert(failing, table)
    assert stored_records(spark, table) is None
    upsert(batch, table)
    with pytest.raises(Exception, match="stopped"):
        upsert(failing.withColumn("entered_ts", F.lit(11)), table)
    upsert(batch.limit(0), table)
    assert sorted(stored_records(spark, table).collect(), key=str) == sorted(batch.collect(), key=str)


def test_merge_moves_each_record_once(spark):
    kind = "record_id long, entered_ts int, spp string, landed double"
    stored = spark.createDataFrame([(1, 10, "417", 1.0), (25, 10, "396", None)], kind)
    batch = spark.createDataFrame([(1, 11, None, 2.0), (1, 11, None, 2.0), (25, 9, "396", 3.0), (None, 10, "417", 4.0)], kind)
    merged = merge_blocks(stored, batch, 10)
    assert sorted(map(tuple, merged.collect()), key=str) == [
        (1, 11, None, 2.0, 0), (25, 10, "396", None, 2), (None, 10, "417", 4.0, -1)]
    # sorted by block, as they are written
    plan = merged.sortWithinPartitions("id_block")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and plan.count("Sort [") == 1


def test_index_runs_are_kept(spark, data_dir, tmp_path):
    runs = str(tmp_path / "runs")
    for tonnes in (10.0, 20.0):
        store_index_run(spark.createDataFrame([(1, 2001, tonnes, 0.1)], "survey_id int, year int, boot_mean double, boot_cv double"), runs)
    assert latest_index_run(spark, "", "last", runs).collect() == [(1, 2, 2001, 20.0, 0.1)]
    assert latest_index_run(spark, "", "first", runs).collect() == [(1, 1, 2001, 10.0, 0.1)]
