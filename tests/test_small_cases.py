"""Hand-computed cases: nulls, zeros, ties, bin edges and one-row groups."""

import datetime as dt
import math

from pyspark.sql import functions as F

from shoal.functions.columns import fishing_year, spp_code, to_kg, year_period, ratio_zero_rule
from shoal.functions.stats import norm_cdf, norm_ppf
from shoal.operators import survey as S
from shoal.operators.biology import to_sampled_periods
from shoal.operators.fishery import modal_value, ratio_by_group
from shoal.operators.relational import global_positions, moving_average, species_groups
from shoal.plans.biology import otolith_request


def test_fishing_year_and_period(spark):
    df = spark.createDataFrame([(dt.date(2009, 3, 15),), (dt.date(2009, 4, 15),)], "date date")
    assert [r[0] for r in df.select(fishing_year("date")).collect()] == [2008, 2009]
    d = spark.createDataFrame([(dt.date(2009, 4, 2),), (dt.date(2009, 4, 3),)], "date date")  # days 92, 93
    assert [r[0] for r in d.select(year_period("date")).collect()] == [1, 2]


def test_species_code_and_units(spark):
    df = spark.createDataFrame([("17",), (" 417 ",), ("94D",), (None,)], "spp string")
    assert [r[0] for r in df.select(spp_code("spp")).collect()] == ["017", "417", "94D", None]
    w = spark.createDataFrame([(2.20459, " LB "), (3.0, None), (1.0, "Kg")], "v double, unit string")
    assert [round(r[0], 9) for r in w.select(to_kg("v")).collect()] == [1.0, 3.0, 1.0]


def test_pmr_examples(spark):
    df = spark.createDataFrame([(1, 0.0), (1, 0.0), (1, 2.0), (1, 4.0),
                                (2, 0.0), (2, 0.0), (2, 0.0), (2, 5.0)], "g int, density double")
    r = {x["g"]: x for x in S.pmr(df, ["g"]).collect()}
    assert r[1]["n"] == 4 and r[1]["p"] == 0.5 and r[1]["mu"] == 3.0
    assert math.isclose(r[1]["rho"], math.sqrt(2) / 3)
    assert r[2]["p"] == 0.75 and r[2]["mu"] == 5.0 and r[2]["rho"] == 0.5


def test_harmonic_mean(spark):
    df = spark.createDataFrame([(1, 1.0), (1, 2.0), (1, 4.0), (1, 0.0), (1, None), (2, 0.0)], "g int, d double")
    r = {x["g"]: x for x in S.harmonic_mean(df, ["g"], "d").collect()}
    assert math.isclose(r[1]["hm"], 12 / 7)
    assert r[2]["hm"] == 0.0 and r[2]["se"] is None


def test_ratio_zero_rule(spark):
    df = spark.createDataFrame([(1, 2.0, 4.0), (1, 3.0, 0.0), (1, 0.0, 0.0)], "y int, num double, den double")
    out = ratio_by_group(df.withColumn("major", F.lit(5)), "num", "den", ["y", "major"], "major").collect()
    assert all(math.isclose(r["ratio"], 0.5) for r in out)
    assert df.select(ratio_zero_rule(F.col("num"), F.col("den"))).count() == 3


def test_modal_value_ties_go_low(spark):
    df = spark.createDataFrame([(1, 7), (1, 5), (1, 7), (1, 5), (2, 9)], "e int, major int")
    r = {x["e"]: x["major"] for x in modal_value(df, ["e"], "major").collect()}
    assert r == {1: 5, 2: 9}


def test_global_positions_match_sort(spark):
    rows = [(i % 7, i) for i in range(500)] + [(3, 3)]  # one repeated row
    df = spark.createDataFrame(rows, "a int, b int")
    got = [(r["a"], r["b"], r["position"]) for r in
           global_positions(df, ["a", "b"], partitions=5).orderBy("position").collect()]
    want = sorted(rows)
    assert [(a, b) for a, b, _ in got] == want
    assert [p for _, _, p in got] == list(range(1, len(rows) + 1))


def test_moving_average_brute_force(spark):
    base = dt.date(2020, 1, 1)
    rows = [(1, base + dt.timedelta(days=d), float(d)) for d in (0, 3, 17, 40, 41, 95)]
    df = spark.createDataFrame(rows, "g int, date date, v double")
    out = {r["end_date"]: (r["n"], r["mean"]) for r in moving_average(df, ["g"], "date", "v", 30, 7).collect()}
    last, first = rows[-1][1], rows[0][1]
    k = max(1, math.ceil(((last - first).days - 30) / 7))
    assert len(out) == k
    for i in range(k):
        end = last - dt.timedelta(days=7 * i)
        inside = [v for _, d, v in rows if end - dt.timedelta(days=29) <= d <= end]
        n, mean = out[end]
        assert n == len(inside)
        assert (mean is None and not inside) or math.isclose(mean, sum(inside) / len(inside))


def test_normal_functions(spark):
    df = spark.createDataFrame([(0.025,), (0.5,), (0.9,), (0.999,)], "p double")
    r = df.select(norm_ppf(F.col("p")).alias("z")).collect()
    assert math.isclose(r[0]["z"], -1.959964, abs_tol=1e-5)
    assert math.isclose(r[1]["z"], 0.0, abs_tol=1e-9)
    c = spark.createDataFrame([(1.959964,), (-1.0,)], "z double").select(norm_cdf(F.col("z"))).collect()
    assert math.isclose(c[0][0], 0.975, abs_tol=1e-6) and math.isclose(c[1][0], 0.158655, abs_tol=1e-6)


def test_species_groups(spark):
    # made-up species list for the test
    sp = spark.createDataFrame([("417", True, True, False), ("405", True, True, False),
                                ("602", True, False, True), ("044", True, False, False),
                                ("060", False, False, False)],
                               "spp string, fish boolean, rockfish boolean, flatfish boolean")
    got = {(r[0], r[1]) for r in species_groups(sp, "417").collect()}
    assert got == {("trf", "417"), ("trf", "405"), ("orf", "405"), ("flat", "602"),
                   ("other_fish", "044"), ("invert", "060")}


def test_swept_area_biomass_by_hand(spark):
    rows = [(1, 2000, 1, 100.0, 0.0), (1, 2000, 1, 100.0, 10.0), (1, 2000, 2, 50.0, 4.0)]
    df = spark.createDataFrame(rows, "survey_id int, year int, stratum int, area double, density double")
    r = S.swept_area_biomass(df).collect()[0]
    assert math.isclose(r["biomass_t"], (5 * 100 + 4 * 50) / 1000)
    assert math.isclose(r["se_t"], math.sqrt(50.0 * 100 ** 2 / 2) / 1000)
    assert r["tows"] == 3 and r["positive_tows"] == 2


def test_otolith_budget_follows_catch_of_unsampled_periods(spark, data_dir, tmp_path):
    # made-up year: samples in periods 1 and 4 only, catch in 1, 2 and 3
    fish, catch = (spark.read.parquet(f"{data_dir}/sf0.001/{t}.parquet").limit(1) for t in ("fish_specimens", "catch_records"))
    days = [dt.date(2011, 1, 20), dt.date(2011, 11, 20)]
    specimens = fish.crossJoin(spark.range(80).withColumnRenamed("id", "_i")).withColumns({
        "specimen_id": F.col("_i"), "sample_id": F.floor(F.col("_i") / 40), "trip_id": F.floor(F.col("_i") / 40), "spp": F.lit("417"),
        "date": F.when(F.col("_i") < 40, F.lit(days[0])).otherwise(F.lit(days[1])), "year": F.lit(2011), "age": F.lit(None).cast("int"),
        "oto": F.lit(1), "ttype": F.lit(1), "catch_kg": F.lit(5.0)})
    specimens.drop("_i").write.parquet(str(tmp_path / "fish_specimens.parquet"))
    caught = spark.createDataFrame([(1, dt.date(2011, 1, 9), 100.0), (2, dt.date(2011, 5, 9), 100.0), (3, dt.date(2011, 8, 9), 200.0)], "_i long, _d date, _kg double")
    records = catch.crossJoin(caught).withColumns({
        "record_id": F.col("_i"), "date": F.col("_d").cast(catch.schema["date"].dataType), "spp": F.lit("417"), "source": F.lit("trawl_log"),
        "landed": F.col("_kg"), "discard": F.lit(0.0), "unit": F.lit("kg")})
    records.select(catch.columns).write.parquet(str(tmp_path / "catch_records.parquet"))
    picks = otolith_request(spark, str(tmp_path), total=40).groupBy("sample_id").count().collect()
    assert {r["sample_id"]: r["count"] for r in picks} == {0: 20, 1: 20}


def test_catch_between_two_sampled_periods_is_halved(spark):
    catch = spark.createDataFrame([(2011, 1, 10.0), (2011, 2, 8.0), (2011, 4, 2.0), (2012, 1, 5.0)], "year int, period int, kg double")
    sampled = spark.createDataFrame([(2011, 1), (2011, 3), (2011, 3)], "year int, period int")
    assert sorted(map(tuple, to_sampled_periods(catch, sampled, "kg").collect())) == [(2011, 1, 14.0), (2011, 3, 6.0)]
