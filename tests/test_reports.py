"""Landings compared, species reports, ranges of ages, diets, assays, series and habitat.

All rows are made up for the tests.
"""

import math

import numpy as np
import pytest

from shoal.operators.biology import error_from_ranges, length_weight, prey_counts, share_budget, weight_residuals
from shoal.operators.clean import dry_concentration
from shoal.operators.cluster import best_medoids
from shoal.operators.fishery import compare_landings
from shoal.operators.survey import series_catalog
from shoal.plans import biology, extra, spatial, survey


def test_compare_landings(spark):
    rows = [(1, "417", 10.0, False), (1, "417", 5.0, False), (1, "405", 2.0, False), (9, "417", 14.0, True),
            (8, "417", 3.0, True), (7, "417", 1.0, True), (1, "396", 0.0, False), (None, "417", 4.0, True)]
    landings = spark.createDataFrame(rows, "trip_id long, spp string, kg double, dock boolean")
    link = spark.createDataFrame([(9, 1), (8, 0)], "trip_id long, matched_trip_id long")
    got = {(r[0], r[1]): tuple(r[2:]) for r in compare_landings(landings, link).collect()}
    assert got == {(1, "417"): (15.0, 14.0, -1.0, "both"), (1, "405"): (2.0, 0.0, -2.0, "logbook only"),
                   (1, "396"): (0.0, 0.0, 0.0, "logbook only"), (8, "417"): (0.0, 3.0, 3.0, "dockside only"),
                   (7, "417"): (0.0, 1.0, 1.0, "dockside only"), (None, "417"): (0.0, 4.0, 4.0, "dockside only")}


def test_landing_reconciliation_keeps_all_weight(spark, data_dir):
    got = extra.landing_reconciliation(spark, f"{data_dir}/sf0.001")
    assert got.count() == got.select("trip_id", "spp").distinct().count()
    assert {r[0] for r in got.select("status").distinct().collect()} == {"both", "logbook only", "dockside only"}


def test_species_report_agrees_with_the_index(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    report = {(r["survey_id"], r["year"]): r for r in survey.survey_species_report(spark, base).filter("spp = '417'").collect()}
    index = survey.survey_biomass_index(spark, base).collect()
    assert report.keys() == {(r["survey_id"], r["year"]) for r in index}
    for r in index:
        mine = report[r["survey_id"], r["year"]]
        assert (mine["tows"], mine["positive_tows"]) == (r["tows"], r["positive_tows"])
        assert mine["biomass_t"] == pytest.approx(r["biomass_t"]) and mine["cv"] == pytest.approx(r["cv"])


def test_error_from_ranges(spark):
    reads = spark.createDataFrame([(2, 1, 3), (2, 3, 2), (4, 3, 7), (9, 1, 2), (1, -1, 1)], "age int, age_min int, age_max int")
    got = {(r[0], r[1]): r[2] for r in error_from_ranges(reads, 5).collect()}
    assert len(got) == 25
    want = {(1, 1): 1, (2, 1): 0.2, (2, 2): 0.4, (2, 3): 0.4, (3, 3): 1, (4, 3): 0.2, (4, 4): 0.2, (4, 5): 0.6, (5, 5): 1}
    assert all(math.isclose(p, want.get(k, 0), abs_tol=1e-12) for k, p in got.items())


def test_share_budget(spark):
    rows = [(1, 1, 5.0, 10), (1, 2, 3.0, 100), (1, 3, 2.0, 100), (1, 4, 0.0, 50), (2, 5, 1.0, 20), (2, 6, 1.0, 30)]
    df = spark.createDataFrame(rows, "year int, id int, w double, free long")
    got = {r["id"]: r["quota"] for r in share_budget(df, ["year"], "w", "free", 100).collect()}
    # the first sample is full at 10; the other 90 are shared 3 to 2.  The second year has 50 in all
    assert got == pytest.approx({1: 10, 2: 54, 3: 36, 4: 0, 5: 20, 6: 30})


def test_best_medoids(spark):
    v = np.random.default_rng(4).integers(0, 5, (30, 3)) / 4
    group = np.arange(30) % 2 + 1
    cells = spark.createDataFrame([(float(i), 0.0, int(g), x.tolist()) for i, (g, x) in enumerate(zip(group, v))],
                                  "x0 double, y0 double, cluster int, v array<double>")
    for g, got in enumerate(best_medoids(cells), 1):
        x = v[group == g]
        cost = np.abs(x[:, None] - x).sum(axis=(1, 2))
        assert np.abs(x - got).sum() == pytest.approx(cost.min())


def test_prey_counts(spark):
    fish = spark.createDataFrame([(1,), (2,), (2,)], "specimen_id long")
    eaten = spark.createDataFrame([(1, "Red  krill ", 3), (1, "Red  krill ", 3), (2, "red krill", None), (2, "cod", 0), (3, "cod", 2)],
                                  "specimen_id long, prey string, count long")
    assert [tuple(r) for r in prey_counts(fish, eaten).collect()] == [("red krill", 2, 3)]


def test_dry_concentration(spark):
    rows = [(2.0, "mg", 10.0, "g", 0.5, 400.0, "mcg/g"), (3.0, "ppm", 1.0, "ppm", 0.7, 10.0, "mcg/g"),
            (1.0, "pdw", 1.0, "pdw", None, 1e4, "mcg/g"), (6.0, "fibres", 1.0, "kg", 0.4, 0.01, "fibres/g"),
            (1.0, "g", 0.0, "g", 0.5, None, "mcg/g"), (1.0, "g", 1.0, "g", 1.0, None, "mcg/g"), (1.0, "g", 1.0, "g", None, None, "mcg/g")]
    df = spark.createDataFrame([(k, *r[:5]) for k, r in enumerate(rows)], "k int, amount double, unit string, base double, base_unit string, moisture double")
    for r in dry_concentration(df).collect():
        value, unit = rows[r["k"]][5:]
        assert r["unit"] == unit and (r["concentration"] is None if value is None else math.isclose(r["concentration"], value))


def test_weight_residuals(spark):
    """The same as fitting the line again without each fish."""
    r = np.random.default_rng(2)
    size = r.uniform(20, 60, 12)
    weight = 1e-5 * size ** 3 * np.exp(r.normal(0, 0.1, 12))
    fish = spark.createDataFrame([(i, "417", 1, float(s), float(w)) for i, (s, w) in enumerate(zip(size, weight))],
                                 "specimen_id long, spp string, sex int, len double, wt double")
    x, y = np.log(size), np.log(weight)
    for row in weight_residuals(fish, length_weight(fish, ["spp", "sex"])).collect():
        i = row["specimen_id"]
        u, v = np.delete(x, i), np.delete(y, i)
        slope, level = np.polyfit(u, v, 1)
        s2 = ((v - level - slope * u) ** 2).sum() / (len(u) - 2)
        error = s2 * (1 + 1 / len(u) + (x[i] - u.mean()) ** 2 / ((u - u.mean()) ** 2).sum())
        assert math.isclose(row["studentised"], (y[i] - level - slope * x[i]) / math.sqrt(error), rel_tol=1e-6)


def test_trimmed_growth_fits(spark, data_dir, tmp_path):
    got = biology.trimmed_growth_fits(spark, f"{data_dir}/sf0.001", out_dir=str(tmp_path)).collect()
    removed = spark.read.parquet(f"{tmp_path}/removed_fish").groupBy("fit").count().collect()
    assert {r[0]: r[1] for r in removed} == {"weight": sum(r["wt_removed"] or 0 for r in got), "growth": sum(r["len_removed"] or 0 for r in got)}
    assert any(r["converged"] for r in got) and all(r["linf"] is None for r in got if not r["converged"])


def test_series_catalog(spark):
    rows = [(1, 5, "1999 North  Coast Trap Survey", 1999), (2, 5, "Survey North Trap 2003", 2003), (3, None, "Other", 2000), (4, 6, None, None)]
    got = series_catalog(spark.createDataFrame(rows, "catalogue_id long, series int, title string, year int")).orderBy("series").collect()
    assert [tuple(r) for r in got] == [(5, 2, "North Survey Trap", 1999, 2003), (6, 1, "", None, None)]


def test_habitat_area(spark, data_dir):
    rows = {r["sediment"]: r for r in spatial.habitat_area(spark, f"{data_dir}/sf0.001").collect()}
    total = rows.pop("all")
    assert rows and sum(r["cells"] for r in rows.values()) == total["cells"]
    assert math.isclose(sum(r["area_km2"] for r in rows.values()), total["area_km2"])
