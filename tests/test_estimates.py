"""Values worked out by hand or by an independent method."""

import tracemalloc

import numpy as np

from shoal.operators import survey
from shoal.operators.clean import current_records
from shoal.plans import catch


def test_current_records_keep_latest_version(spark):
    rows = [(1, 1, "a", 5.0), (1, 2, None, 6.0), (2, 1, "b", None), (2, 1, "b", None)]
    df = spark.createDataFrame(rows, "record_id long, entered_ts long, spp string, landed double")
    assert sorted(map(tuple, current_records(df).collect())) == [(1, 2, None, 6.0), (2, 1, "b", None)]


def test_cross_tab_scans_only_its_columns(spark, data_dir):
    plan = catch.catch_cross_tab(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    schemas = [line.split("ReadSchema: ")[1] for line in plan.splitlines() if "catch_records" in line and "ReadSchema" in line]
    assert schemas and all("vessel" not in s and "depth" not in s and "effort_min" not in s for s in schemas)


def test_bootstrap_matches_a_plain_one(spark):
    r = np.random.default_rng(3)
    tows = [(i, 1, 2001, i % 3, [10.0, 20.0, 30.0][i % 3], float(r.gamma(1.0, 50))) for i in range(45)]
    df = spark.createDataFrame(tows, "event_id long, survey_id int, year int, stratum int, area double, density double")
    got = survey.bootstrap_biomass(df).first()
    strata = [(np.array([t[5] for t in tows if t[3] == s]), a) for s, a in enumerate((10.0, 20.0, 30.0))]
    plain = sum(np.array([r.choice(d, len(d)).mean() for _ in range(20_000)]) * a / 1000 for d, a in strata)
    assert np.isclose(got["biomass_t"], sum(d.mean() * a / 1000 for d, a in strata))
    assert np.isclose(got["boot_mean"], plain.mean(), rtol=0.01)
    assert np.isclose(got["boot_cv"], plain.std() / plain.mean(), rtol=0.03)
    assert got["lower"] < np.quantile(plain, 0.1) and got["upper"] > np.quantile(plain, 0.9)


def test_bootstrap_memory_does_not_grow_with_replicates_times_tows():
    d = np.random.default_rng(1).gamma(1.0, 50, 5_000)
    tracemalloc.start()
    means = survey.resampled_means(d, 2_000, np.random.default_rng(7))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 10e6  # all draws at once take 160 MB
    whole = d[np.random.default_rng(7).integers(0, len(d), (2_000, len(d)))].mean(axis=1)
    assert np.array_equal(means, whole)
