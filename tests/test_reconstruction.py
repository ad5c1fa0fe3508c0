"""Catch reconstruction and assessment inputs, worked by hand."""

import pytest
from pyspark.sql import functions as F

from shoal.operators import biology as B
from shoal.plans.assessment import check_proportions, gapless_catch

RULES = "fid int, gear string, trusted_from int, rates_from int, rates_to int"


def test_catch_without_gaps(spark):
    catch = spark.createDataFrame([(1990, 3, 1, 2.0), (1990, 3, 2, 1.0), (1993, 5, 1, 4.0), (1999, 5, 1, 0.0)],
                                  "year int, major int, fid int, catch_t double")
    want = {(y, m): 0.0 for y in range(1990, 1994) for m in (3, 5)} | {(1990, 3): 3.0, (1993, 5): 4.0}
    assert {(r["year"], r["major"]): r["value"] for r in gapless_catch(catch).collect()} == want
    assert gapless_catch(catch.limit(0)).count() == 0


def test_proportions_are_checked(spark):
    ages = spark.createDataFrame([(2000, 0.5), (2000, 0.5), (2001, 0.9)], "year int, value double")
    check_proportions(ages.filter("year = 2000"), "ages")
    with pytest.raises(ValueError, match="2001"):
        check_proportions(ages, "ages")


def test_samples_of_two_tows_stay_apart(spark):
    """Sample 1 was taken in two tows of different density."""
    fish = spark.createDataFrame([(10, 1, 20.0), (10, 1, 20.0), (11, 1, 30.0)], "event_id long, sample_id long, len double")
    tows = spark.createDataFrame([(10, 1.0), (11, 3.0)], "event_id long, density double").withColumns({
        "survey_id": F.lit(1), "year_t": F.lit(2000), "stratum_t": F.lit(5), "area": F.lit(9.0)})
    got = {r["bin"]: (r["proportion"], r["mean_len"]) for r in B.stratified_length(fish, tows).collect()}
    assert got == {20: (0.25, 27.5), 30: (0.75, 27.5)}


def test_ages_without_reading_error_are_certain(spark):
    got = B.ageing_error_matrix(spark.createDataFrame([(1, 0.0), (2, 0.5), (3, None)], "age int, cv double"), 3).collect()
    rows = {(r["true_age"], r["read_age"]): r["prob"] for r in got}
    assert [rows[1, k] for k in (1, 2, 3)] == [1.0, 0.0, 0.0] and len(rows) == 6
    assert rows[2, 1] == rows[2, 3] == pytest.approx(0.2741, abs=1e-4)  # exp(-1/2) against 1 in the middle
