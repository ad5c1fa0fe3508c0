"""Streams give the batch result, also after a stop, corrections and reloaded files."""

import os

import pytest
from pyspark.sql import functions as F

from shoal.operators.clean import current_records
from shoal.functions.columns import kg0, spp_code
from shoal.streaming.landings import stream_catch_landings
from shoal.streaming.sensors import stream_sensor_profile


def in_two_runs(spark, stream, table, first, tmp_path):
    """Stream the rows that are ``first``, stop, then go on with the others and a copy of some of the first."""
    source, work = str(tmp_path / "source"), str(tmp_path / "work")
    table.filter(first).repartition(3).write.parquet(source)
    stream(spark, "", work, source, max_files=2)
    table.filter(f"not ({first})").repartition(2).write.mode("append").parquet(source)
    table.filter(first).limit(500).write.mode("append").parquet(source)
    return stream(spark, "", work, source, max_files=2)


def assert_same(got, expected, keys):
    got, expected = (d.toPandas().sort_values(keys).reset_index(drop=True) for d in (got, expected))
    assert len(got) == len(expected) > 0
    for c in expected.columns:
        a, b = (x[c].astype(object).where(x[c].notna(), None).tolist() for x in (got, expected))
        assert a == [pytest.approx(v, rel=1e-6, abs=1e-6) if isinstance(v, float) else v for v in b], c


def test_landings(spark, data_dir, tmp_path):
    records = spark.read.parquet(os.path.join(data_dir, "sf0.001", "catch_records.parquet"))
    assert records.groupBy("record_id").agg(F.countDistinct("entered_ts").alias("n")).filter("n > 1").count() > 0
    expected = (current_records(records).groupBy(F.year("date").alias("year"), spp_code("spp").alias("spp"), "fid")
                .agg((F.sum(kg0("landed")) / 1000).alias("landed_t"), (F.sum(kg0("discard")) / 1000).alias("discard_t"),
                     F.count("*").alias("records")))
    assert_same(in_two_runs(spark, stream_catch_landings, records, "crc32(cast(entered_ts as string)) % 2 = 0", tmp_path), expected, ["year", "spp", "fid"])
