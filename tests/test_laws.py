"""Laws on whole tables: shares sum to 1, allocations conserve, draws are
reproducible, corrections replace, and results survive repartitioning."""

import math
import os

import pytest
from pyspark.sql import functions as F

from shoal.plans import biology, catch, loads
from shoal.operators.clean import current_records


@pytest.fixture(scope="module")
def sf(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_shares_sum_to_one(spark, sf):
    a = catch.area_share_of_district(spark, sf).groupBy("year", "major").agg(F.sum("share").alias("s"))
    assert all(r["s"] is None or math.isclose(r["s"], 1.0) for r in a.collect())
    p = biology.survey_age_composition(spark, sf).groupBy("year").agg(F.sum("proportion").alias("s"))
    assert all(math.isclose(r["s"], 1.0) for r in p.collect())
    m = biology.maturity_by_month(spark, sf).groupBy("spp", "sex", "month").agg(F.sum("share").alias("s"))
    assert all(math.isclose(r["s"], 1.0) for r in m.collect())


def test_select_otoliths_laws(spark, sf):
    a = biology.select_otoliths(spark, sf, quota=3, seed=7)
    b = biology.select_otoliths(spark, sf, quota=3, seed=7)
    assert sorted(a.collect()) == sorted(b.collect())
    assert a.select("specimen_id").distinct().count() == a.count()
    assert a.groupBy("sample_id").count().filter("count > 3").count() == 0


def test_current_records_independent_of_batches(spark, sf):
    raw = loads.tables(spark, sf).catch_records
    whole = current_records(raw)
    first = raw.filter(F.col("entered_ts") < F.lit("2010-01-01").cast("timestamp_ntz"))
    rest = raw.subtract(first)
    state = loads.merge_current(None, rest)
    state = loads.merge_current(state, first)
    state = loads.merge_current(state, first)
    assert state.exceptAll(whole).count() == 0 and whole.exceptAll(state).count() == 0


def test_result_survives_repartitioning(spark, sf):
    a = catch.dominant_species(spark, sf)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = catch.dominant_species(spark, sf)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
