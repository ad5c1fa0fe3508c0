"""Biological samples: specimen cleaning, counts, compositions, ageing
precision and per-group growth and maturity fits.

Fits reduce specimens to one row per (group, age) on Spark and solve each
group with ``applyInPandas``; raw specimens never reach Python.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoal.functions.columns import spp_code
from shoal.functions.stats import norm_pdf
from shoal.operators import fit as FIT
from shoal.operators.clean import qualified_age
from shoal.session import ship_package


def distinct_specimens(specimens: DataFrame) -> DataFrame:
    """One row per specimen_id (repeated rows are copies), codes normalised."""
    return specimens.dropDuplicates(["specimen_id"]).withColumn("spp", spp_code("spp"))


def clean_measures(df: DataFrame, max_len: float = 300.0) -> DataFrame:
    """Lengths above ``max_len`` cm and zero weights become null."""
    return (df.withColumn("len", F.when(F.col("len") <= max_len, F.col("len")))
              .withColumn("wt", F.when(F.col("wt") != 0, F.col("wt"))))


def sample_counts(df: DataFrame, dims: Sequence[str] = ("major", "gear", "ttype", "ameth", "sex")) -> DataFrame:
    """Specimens, distinct samples, otoliths and ages per year for each
    dimension's levels (null is a level).  One pass: rows are stacked by
    dimension and aggregated once."""
    stacked = df.select("year", "sample_id", "oto", "age", F.explode(F.array(*[
        F.struct(F.lit(d).alias("dimension"), F.col(d).cast("int").alias("level")) for d in dims
    ])).alias("_d")).select("year", "sample_id", "oto", "age", "_d.dimension", "_d.level")
    return stacked.groupBy("year", "dimension", "level").agg(
        F.count(F.lit(1)).alias("specimens"), F.count_distinct("sample_id").alias("samples"),
        F.count_if(F.col("oto") == 1).alias("otoliths"), F.count("age").alias("ages"))


def length_weight(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """OLS of ln(wt) on ln(len) per group with standard errors, from the
    regression aggregates (one pass, partial aggregation)."""
    x, y = F.log("len"), F.log("wt")
    agg = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("len").alias("_nl"),
        F.regr_slope(y, x).alias("b"), F.regr_intercept(y, x).alias("a"),
        F.regr_sxx(y, x).alias("_sxx"), F.regr_syy(y, x).alias("_syy"),
        F.regr_sxy(y, x).alias("_sxy"), F.regr_avgx(y, x).alias("_mx"),
        F.avg("wt").alias("wt_mean"))
    agg = agg.filter((F.col("n") >= 3) & (F.col("_nl") >= 2))
    s2 = (F.col("_syy") - F.col("b") * F.col("_sxy")) / (F.col("n") - 2)
    s2 = F.greatest(s2, F.lit(0.0))
    return (agg.withColumn("se_b", F.sqrt(s2 / F.col("_sxx")))
            .withColumn("se_a", F.sqrt(s2 * (1 / F.col("n") + F.col("_mx") ** 2 / F.col("_sxx"))))
            .drop("_nl", "_sxx", "_syy", "_sxy", "_mx"))


def age_stats(df: DataFrame, by: Sequence[str], x: str = "age", y: str = "len") -> DataFrame:
    """Per group and x: count, sum and sum of squares of y."""
    return df.groupBy(*by, x).agg(F.count(F.lit(1)).alias("n"), F.sum(y).alias("s1"),
                                  F.sum(F.col(y) * F.col(y)).alias("s2"))


VB_SCHEMA = "spp string, sex int, n long, linf double, k double, t0 double, rss double, converged boolean"


def von_bertalanffy(fish: DataFrame, by: Sequence[str] = ("spp", "sex"), min_n: int = 10,
                    min_ages: int = 3) -> DataFrame:
    """Bounded von Bertalanffy fit per group on per-age sums."""
    stats = age_stats(fish, by)
    maxlen = fish.groupBy(*by).agg(F.max("len").alias("maxlen"))
    stats = stats.join(maxlen, list(by))

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("age")
        n = pdf["n"].to_numpy(float)
        total, ages = int(n.sum()), len(pdf)
        key = {k: pdf[k].iloc[0] for k in by}
        if total < min_n or ages < min_ages:
            return pd.DataFrame([], columns=VB_SCHEMA_COLS)
        li, k, t0, rss, ok = FIT.fit_von_bertalanffy(
            pdf["age"].to_numpy(float), n, pdf["s1"].to_numpy(float), pdf["s2"].to_numpy(float),
            linf_hi=3 * float(pdf["maxlen"].iloc[0]))
        row = {**key, "n": total, "linf": li if ok else None, "k": k if ok else None,
               "t0": t0 if ok else None, "rss": rss, "converged": ok}
        return pd.DataFrame([row], columns=VB_SCHEMA_COLS)

    return per_group(stats, by, solve, VB_SCHEMA)


VB_SCHEMA_COLS = ["spp", "sex", "n", "linf", "k", "t0", "rss", "converged"]

SG_SCHEMA = ("spp string, sex int, n long, a double, b double, y1 double, y2 double, "
             "rss double, converged boolean")
SG_COLS = ["spp", "sex", "n", "a", "b", "y1", "y2", "rss", "converged"]


def general_growth(fish: DataFrame, tau: tuple[float, float] = (5.0, 80.0),
                   by: Sequence[str] = ("spp", "sex"), min_n: int = 10, min_ages: int = 3) -> DataFrame:
    """Four-parameter general growth fit per group on per-age sums."""
    stats = age_stats(fish, by).join(fish.groupBy(*by).agg(F.max("len").alias("maxlen")), list(by))

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("age")
        n = pdf["n"].to_numpy(float)
        key = {k: pdf[k].iloc[0] for k in by}
        if n.sum() < min_n or len(pdf) < min_ages:
            return pd.DataFrame([], columns=SG_COLS)
        a, b, y1, y2, rss, ok = FIT.fit_general_growth(
            pdf["age"].to_numpy(float), n, pdf["s1"].to_numpy(float), pdf["s2"].to_numpy(float),
            float(pdf["maxlen"].iloc[0]), tau)
        vals = dict(a=a, b=b, y1=y1, y2=y2) if ok else dict(a=None, b=None, y1=None, y2=None)
        return pd.DataFrame([{**key, "n": int(n.sum()), **vals, "rss": rss, "converged": ok}],
                            columns=SG_COLS)

    return per_group(stats, by, solve, SG_SCHEMA)


def growth_residuals(fish: DataFrame, fits: DataFrame, by: Sequence[str] = ("spp", "sex")) -> DataFrame:
    """Studentised residuals of length from converged von Bertalanffy fits:
    r / sqrt(MSE (1 - h)), h = 1/n + (age - mean)^2 / Sxx, MSE = sum r^2/(n-3).

    The fit table has one row per group (bounded by species x sex), so it
    is broadcast to the fish.
    """
    ok = F.broadcast(fits.filter("converged").select(*by, "linf", "k", "t0"))
    f = fish.join(ok, list(by))
    f = f.withColumn("residual", F.col("len") - F.col("linf") * (1 - F.exp(-F.col("k") * (F.col("age") - F.col("t0")))))
    g = f.groupBy(*by).agg(F.count(F.lit(1)).alias("_n"), F.avg("age").alias("_ma"),
                           F.sum(F.col("residual") ** 2).alias("_ss"),
                           F.var_pop("age").alias("_va"))
    f = f.join(g, list(by))
    sxx = F.col("_va") * F.col("_n")
    h = 1 / F.col("_n") + (F.col("age") - F.col("_ma")) ** 2 / sxx
    mse = F.col("_ss") / (F.col("_n") - 3)
    return f.withColumn("studentised", F.try_divide("residual", F.sqrt(mse * (1 - h))))


def weight_residuals(fish: DataFrame, fits: DataFrame, by: Sequence[str] = ("spp", "sex")) -> DataFrame:
    """Externally studentised residuals of ln(wt) from length-weight fits.

    The variance behind each residual leaves out the fish itself.  Null where
    that is impossible.  Fish of groups without a fit are left out.
    """
    x = F.log("len")
    f = fish.join(F.broadcast(fits.select(*by, "a", "b")), list(by))
    f = f.withColumn("residual", F.log("wt") - F.col("a") - F.col("b") * x).drop("a", "b")
    g = f.groupBy(*by).agg(F.count(F.lit(1)).alias("_n"), F.avg(x).alias("_mx"), F.var_pop(x).alias("_vx"),
                           F.sum(F.col("residual") ** 2).alias("_ss"))
    r, n = F.col("residual"), F.col("_n")
    free = 1 - (1 / n + F.try_divide((x - F.col("_mx")) ** 2, F.col("_vx") * n))
    others = F.try_divide(F.col("_ss") - F.try_divide(r * r, free), n - 3)
    t = F.when((free > 1e-12) & (others > 0), F.try_divide(r, F.sqrt(others * free)))
    return f.join(F.broadcast(g), list(by)).withColumn("studentised", t).drop("_n", "_mx", "_vx", "_ss")


OG_SCHEMA = "spp string, sex int, n long, ages long, a50 double, delta double, converged boolean"
OG_COLS = ["spp", "sex", "n", "ages", "a50", "delta", "converged"]


def maturity_ogive(fish: DataFrame, by: Sequence[str] = ("spp", "sex"), min_ages: int = 5) -> DataFrame:
    """Proportion mature per age and a least-squares logistic ogive per group."""
    per_age = fish.groupBy(*by, "age").agg(F.count(F.lit(1)).alias("n"),
                                           F.avg(F.col("mature").cast("double")).alias("p"))

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("age")
        key = {k: pdf[k].iloc[0] for k in by}
        n, ages = int(pdf["n"].sum()), len(pdf)
        if ages < min_ages:
            return pd.DataFrame([{**key, "n": n, "ages": ages, "a50": None, "delta": None,
                                  "converged": False}], columns=OG_COLS)
        a50, d, _, ok = FIT.fit_logistic_ogive(pdf["age"].to_numpy(float), pdf["p"].to_numpy(float))
        return pd.DataFrame([{**key, "n": n, "ages": ages, "a50": a50 if ok else None,
                              "delta": d if ok else None, "converged": ok}], columns=OG_COLS)

    return per_group(per_age, by, solve, OG_SCHEMA)


def double_normal_maturity(fish: DataFrame, by: Sequence[str] = ("spp", "sex"), min_ages: int = 5) -> DataFrame:
    """Least-squares double-normal ogive of the share mature at age per group.

    Maturity is exp(-(age - mu)^2 / nu) up to age ``mu`` and full above it.
    Groups with fewer than ``min_ages`` ages are left out.
    """
    per_age = fish.groupBy(*by, "age").agg(F.count(F.lit(1)).alias("n"), F.avg(F.col("mature").cast("double")).alias("p"))
    columns = [*by, "n", "ages", "mu", "nu", "a50", "rss", "converged"]

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        if len(pdf) < min_ages:
            return pd.DataFrame([], columns=columns)
        pdf = pdf.sort_values("age")
        mu, nu, rss, ok = FIT.fit_double_normal(pdf["age"].to_numpy(float), pdf["p"].to_numpy(float))
        found = (mu, nu, mu - np.sqrt(nu * np.log(2)), rss) if ok else (None,) * 4
        return pd.DataFrame([(*(pdf[k].iloc[0] for k in by), int(pdf["n"].sum()), len(pdf), *found, ok)], columns=columns)

    return per_group(per_age, by, solve, "spp string, sex int, n long, ages long, mu double, nu double, a50 double, rss double, converged boolean")


LOGIT_SCHEMA = "spp string, sex int, n long, a double, b double, a50 double, converged boolean"
LOGIT_COLS = ["spp", "sex", "n", "a", "b", "a50", "converged"]


def maturity_logit(fish: DataFrame, by: Sequence[str] = ("spp", "sex")) -> DataFrame:
    """Binomial logit of maturity on age per group (IRLS on per-age counts)."""
    per_age = fish.groupBy(*by, "age").agg(F.count(F.lit(1)).alias("trials"),
                                           F.sum(F.col("mature").cast("long")).alias("succ"))

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        key = {k: pdf[k].iloc[0] for k in by}
        trials = pdf["trials"].to_numpy(float)
        succ = pdf["succ"].to_numpy(float)
        n = int(trials.sum())
        if succ.sum() == 0 or succ.sum() == n:
            return pd.DataFrame([], columns=LOGIT_COLS)
        a, b, ok = FIT.fit_logit(pdf["age"].to_numpy(float), succ, trials)
        ok = bool(ok and b is not None and b > 0)
        row = {**key, "n": n, "a": a if ok else None, "b": b if ok else None,
               "a50": (-a / b) if ok else None, "converged": ok}
        return pd.DataFrame([row], columns=LOGIT_COLS)

    return per_group(per_age, by, solve, LOGIT_SCHEMA)


def kernel_density(fish: DataFrame, by: Sequence[str], value: str, grid_max: Column,
                   grid_by: Sequence[str]) -> DataFrame:
    """Gaussian kernel density of ``value`` per group on an integer grid
    1..grid_max, bandwidth 0.9 min(sd, IQR/1.34) n^-0.2.

    Each distinct value (with its count) is exploded over the grid and the
    kernel terms summed per grid point: work is distinct values x grid
    points, linear in the data.
    """
    stats = fish.groupBy(*by).agg(
        F.count(F.lit(1)).alias("_n"), F.stddev_samp(value).alias("_sd"),
        F.percentile(F.col(value), [0.25, 0.75]).alias("_q"))
    stats = stats.filter(F.col("_n") >= 2).withColumn(
        "_h", 0.9 * F.least(F.col("_sd"), (F.col("_q")[1] - F.col("_q")[0]) / 1.34)
        * F.pow(F.col("_n"), -0.2)).filter(F.col("_h") > 0)
    gmax = fish.groupBy(*grid_by).agg(F.ceil(grid_max).cast("int").alias("_gmax"))
    vals = fish.groupBy(*by, value).agg(F.count(F.lit(1)).alias("_c"))
    v = vals.join(stats.select(*by, "_n", "_h"), list(by)).join(gmax, list(grid_by))
    v = v.withColumn("x", F.explode(F.sequence(F.lit(1), F.col("_gmax"))))
    term = F.col("_c") * norm_pdf((F.col("x") - F.col(value)) / F.col("_h"))
    return v.groupBy(*by, "x").agg((F.sum(term) / (F.first("_n") * F.first("_h"))).alias("density"))


def two_stage_composition(fish: DataFrame, unit: str, level: Sequence[str], year: str,
                          cell: Sequence[str], unit_weight: str, level_weight: DataFrame) -> DataFrame:
    """Two-stage weighted composition.

    Stage 1, within each level (e.g. stratum-year or period-year): counts
    per cell (e.g. sex x age) of each sampling unit x the unit's weight /
    the level's total unit weight, rescaled to the level's raw count.
    Stage 2, within each year: level totals x the level's weight (from
    ``level_weight``: level keys and ``lw``) / summed weight of the year's
    sampled levels, rescaled to the year's raw count.  Returns (year, cell):
    n raw count and proportion (summing to 1 per year).
    """
    lv = list(level)
    counts = fish.groupBy(*lv, unit, *cell).agg(F.count(F.lit(1)).alias("_c"))
    units = fish.groupBy(*lv, unit).agg(F.first(unit_weight).alias("_uw"))
    lvl_tot = units.groupBy(*lv).agg(F.sum("_uw").alias("_uwt"))
    lvl_n = fish.groupBy(*lv).agg(F.count(F.lit(1)).alias("_ln"))
    s1 = (counts.join(units, [*lv, unit]).join(lvl_tot, lv)
          .withColumn("_w", F.col("_c") * F.col("_uw") / F.col("_uwt"))
          .groupBy(*lv, *cell).agg(F.sum("_w").alias("_w")))
    w1 = Window.partitionBy(*lv)
    s1 = s1.join(lvl_n, lv).withColumn("_w", F.col("_w") * F.col("_ln") / F.sum("_w").over(w1))
    s2 = s1.join(level_weight, lv, "left").withColumn("lw", F.coalesce(F.col("lw"), F.lit(0.0)))
    lw_year = s2.select(*lv, "lw").distinct().groupBy(year).agg(F.sum("lw").alias("_lwt"))
    s2 = s2.join(lw_year, year).withColumn("_v", F.col("_w") * F.try_divide(F.col("lw"), F.col("_lwt")))
    out = s2.groupBy(year, *cell).agg(F.sum("_v").alias("_v"))
    raw = fish.groupBy(year, *cell).agg(F.count(F.lit(1)).alias("n"))
    wy = Window.partitionBy(year)
    out = out.join(raw, [year, *cell], "right").withColumn("_v", F.coalesce(F.col("_v"), F.lit(0.0)))
    return out.withColumn("proportion", F.try_divide(F.col("_v"), F.sum("_v").over(wy))).drop("_v")



def qualified(fish: DataFrame, plus: int = 60) -> DataFrame:
    """Qualified ages (break-and-burn/bake, or young surface reads), plus group."""
    return (fish.filter(qualified_age())
            .withColumn("age", F.least(F.col("age"), F.lit(plus)))
            .withColumn("_sw", F.col("catch_kg")))


def sample_weight(fish: DataFrame) -> DataFrame:
    """Sample weight: mean catch_kg of its specimens, null or 0 as 1."""
    w = fish.groupBy("sample_id").agg(F.avg("catch_kg").alias("_sw"))
    w = w.withColumn("_sw", F.when((F.col("_sw").isNull()) | (F.col("_sw") == 0), 1.0).otherwise(F.col("_sw")))
    return fish.drop("_sw").join(w, "sample_id")


def precision_pairs(reads: DataFrame) -> DataFrame:
    """Primary (type 2) x precision (type 3) readings of one specimen by
    different readers, with the age difference."""
    r = reads.dropDuplicates().filter(F.col("age").isNotNull() & F.col("reader_id").isNotNull()) \
        .withColumn("spp", spp_code("spp"))
    p = r.filter(F.col("reading_type") == 2).select(
        "specimen_id", "spp", "year", "ameth", F.col("reader_id").alias("primary_reader"),
        F.col("age").alias("primary_age"))
    q = r.filter(F.col("reading_type") == 3).select(
        "specimen_id", F.col("reader_id").alias("precision_reader"), F.col("age").alias("precision_age"))
    j = p.join(q, "specimen_id").filter(F.col("primary_reader") != F.col("precision_reader"))
    return j.withColumn("diff", F.col("precision_age") - F.col("primary_age"))


def ageing_cv(pairs: DataFrame, amax: int = 50, floor_ages: int = 6, floor: float = 0.25) -> DataFrame:
    """Per primary age 1..amax: n, mean, sd and CV of precision ages, CV
    floored for young ages, gaps filled with the mean of the nearest known
    CVs below and above."""
    spark = pairs.sparkSession
    ages = spark.range(1, amax + 1).select(F.col("id").cast("int").alias("age"))
    agg = pairs.groupBy(F.col("primary_age").alias("age")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("precision_age").alias("mean"),
        F.stddev_samp("precision_age").alias("sd"))
    t = ages.join(agg, "age", "left").withColumn("n", F.coalesce(F.col("n"), F.lit(0)).cast("bigint"))
    cv = F.when(F.col("n") >= 2, F.try_divide(F.col("sd"), F.col("mean")))
    young = F.col("age") <= floor_ages
    t = t.withColumn("_cv", F.when(young & cv.isNotNull(), F.greatest(cv, F.lit(floor))).otherwise(cv))
    # a single-partition window over amax rows (a fixed, small table)
    below = Window.orderBy("age").rowsBetween(Window.unboundedPreceding, -1)
    above = Window.orderBy("age").rowsBetween(1, Window.unboundedFollowing)
    lo = F.last("_cv", ignorenulls=True).over(below)
    hi = F.first("_cv", ignorenulls=True).over(above)
    fill = F.when(lo.isNotNull() & hi.isNotNull(), (lo + hi) / 2).otherwise(F.coalesce(lo, hi))
    t = t.withColumn("filled", F.col("_cv").isNull())
    t = t.withColumn("cv", F.coalesce(F.col("_cv"), fill))
    t = t.withColumn("cv", F.when(young & F.col("cv").isNotNull(), F.greatest(F.col("cv"), F.lit(floor)))
                     .otherwise(F.col("cv")))
    return t.select("age", "n", "mean", "sd", "cv", "filled")


def ageing_error_matrix(cv: DataFrame, amax: int = 50) -> DataFrame:
    """Row-normalised P(read age | true age) from a normal error with
    sd = age x CV(age).  An age with CV 0 is always read right."""
    c = cv.filter(F.col("cv") >= 0).select(
        F.col("age").alias("true_age"), "cv")
    m = c.withColumn("read_age", F.explode(F.sequence(F.lit(1), F.lit(amax))))
    sd = F.col("true_age") * F.col("cv")
    right = (F.col("read_age") == F.col("true_age")).cast("double")
    m = m.withColumn("_w", F.when(F.col("cv") == 0, right).otherwise(norm_pdf((F.col("read_age") - F.col("true_age")) / sd) / sd))
    w = Window.partitionBy("true_age")
    return m.withColumn("prob", F.col("_w") / F.sum("_w").over(w)).select("true_age", "read_age", "prob")


def seeded_pick(df: DataFrame, by: Sequence[str], key: str, quota: int | Column, seed: int) -> DataFrame:
    """Up to ``quota`` rows per group, chosen without replacement by a
    seeded hash of the key (same seed, same rows)."""
    w = Window.partitionBy(*by).orderBy(F.xxhash64(F.lit(seed), F.col(key)), F.col(key))
    q = quota if isinstance(quota, Column) else F.lit(quota)
    return df.withColumn("_rk", F.row_number().over(w)).filter(F.col("_rk") <= q).drop("_rk")


def stratified_length(fish: DataFrame, tows: DataFrame, width: float = 1.0) -> DataFrame:
    """Length composition weighted by tow density within strata and by
    stratum area across strata; one row per (survey, year, bin).  A sample is
    the fish that share ``sample_id`` and ``event_id``."""
    f = fish.join(tows.select("event_id", "survey_id", "year_t", "stratum_t", "area", "density"), "event_id")
    f = f.withColumn("bin", F.ceil(F.col("len") / width).cast("int"))
    keys = ["survey_id", "year_t", "stratum_t"]
    per_sample = f.groupBy(*keys, "event_id", "sample_id", "bin").agg(F.count(F.lit(1)).alias("_c"),
                                                          F.first("density").alias("_d"),
                                                          F.first("area").alias("area"))
    ws = Window.partitionBy(*keys, "event_id", "sample_id")
    per_sample = per_sample.withColumn("_share", F.col("_c") / F.sum("_c").over(ws))
    samples = per_sample.select(*keys, "event_id", "sample_id", "_d").distinct()
    dsum = samples.groupBy(*keys).agg(F.sum("_d").alias("_dt"))
    st = (per_sample.join(dsum, keys)
          .withColumn("_p", F.col("_share") * F.col("_d") / F.col("_dt"))
          .groupBy(*keys, "bin").agg(F.sum("_p").alias("_p"), F.first("area").alias("area")))
    areas = st.select(*keys, "area").distinct().groupBy("survey_id", "year_t").agg(F.sum("area").alias("_at"))
    out = (st.join(areas, ["survey_id", "year_t"])
           .withColumn("_v", F.col("_p") * F.col("area") / F.col("_at"))
           .groupBy("survey_id", "year_t", "bin").agg(F.sum("_v").alias("_v")))
    wy = Window.partitionBy("survey_id", "year_t")
    out = out.withColumn("proportion", F.col("_v") / F.sum("_v").over(wy))
    out = out.withColumn("mean_len", F.sum(F.col("bin") * F.col("proportion")).over(wy))
    return out.select("survey_id", F.col("year_t").alias("year"), "bin", "proportion", "mean_len")


def per_group(df: DataFrame, by: Sequence[str], fn, schema: str) -> DataFrame:
    """Run a pandas solver once per group of an aggregated frame.

    The groups are small but take long to solve.  A fixed number of partitions
    keeps Spark from putting them all into one task.
    """
    ship_package(df.sparkSession)
    tasks = 4 * df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(tasks, *by).groupBy(*by).applyInPandas(fn, schema)


def error_from_ranges(reads: DataFrame, amax: int = 45) -> DataFrame:
    """Ageing-error matrix from the range of ages a reader thought possible.

    Each reading (``age``, ``age_min``, ``age_max``) counts every whole age of
    its range once under its own age; ages above ``amax`` count as ``amax``.
    An age without readings is taken as certain.  One row per pair of ages
    from 1 to ``amax``.  Ages above ``amax`` are counted, not listed, so wide
    ranges add no rows.
    """
    low, high = F.greatest(F.least("age_min", "age_max"), F.lit(1)), F.greatest("age_min", "age_max")
    counts = (reads.filter(F.col("age").between(1, amax) & (high >= 1))
              .select("age", low.alias("_low"), high.alias("_high"))
              .select("age", "_low", "_high", F.explode(F.sequence(F.least("_low", F.lit(amax)), F.least("_high", F.lit(amax))))
                      .alias("possible_age"))
              .groupBy("age", "possible_age")
              .agg(F.sum(F.when(F.col("possible_age") < amax, 1)
                         .otherwise(F.col("_high") - F.greatest("_low", F.lit(amax)) + 1)).alias("_n")))
    ages = F.sequence(F.lit(1), F.lit(amax))
    grid = (reads.sparkSession.range(1).select(F.explode(ages).alias("age"))
            .select("age", F.explode(ages).alias("possible_age")))
    total = F.sum("_n").over(Window.partitionBy("age"))
    certain = (F.col("age") == F.col("possible_age")).cast("double")
    return (grid.join(counts, ["age", "possible_age"], "left")
            .select("age", "possible_age", F.when(total.isNull(), certain)
                    .otherwise(F.coalesce(F.col("_n") / total, F.lit(0.0))).alias("prob")))


def prey_counts(specimens: DataFrame, stomachs: DataFrame) -> DataFrame:
    """Stomachs that held each prey, and how many pieces, for the given fish.

    Prey names are compared without regard to case or spacing.  A prey without
    a number counts as found; one with number 0 does not.
    """
    name = F.lower(F.trim(F.regexp_replace("prey", r"\s+", " ")))
    found = stomachs.dropDuplicates().filter(F.coalesce(F.col("count") > 0, F.lit(True)))
    return (found.join(specimens.select("specimen_id").distinct(), "specimen_id", "left_semi")
            .groupBy(name.alias("prey"))
            .agg(F.countDistinct("specimen_id").alias("stomachs"), F.coalesce(F.sum("count"), F.lit(0)).alias("pieces")))


def to_sampled_periods(catch: DataFrame, sampled: DataFrame, kg: str) -> DataFrame:
    """Catch ``kg`` per (year, period), with that of unsampled periods passed to
    the year's nearest sampled one, or in halves to two equally near ones."""
    pairs = catch.join(sampled.select("year", F.col("period").alias("_to")).distinct(), "year")
    gap = F.abs(F.col("period") - F.col("_to"))
    own = Window.partitionBy("year", "period")
    near = pairs.withColumn("_gap", gap).withColumn("_least", F.min(gap).over(own)).filter("_gap = _least")
    return (near.withColumn(kg, F.col(kg) / F.count(F.lit(1)).over(own))
            .groupBy("year", F.col("_to").alias("period")).agg(F.sum(kg).alias(kg)))


def share_budget(df: DataFrame, by: Sequence[str], weight: str, limit: str, total: float) -> DataFrame:
    """Add ``quota``: ``total`` per group, shared by weight up to each row's limit.

    What a full row can't take goes to the others by their weights, until the
    budget is spent or every row with a weight is full.  Rows fill in order of
    limit over weight, so the common level of the rest follows from running sums.
    """
    order = Window.partitionBy(*by).orderBy(F.try_divide(limit, weight).asc_nulls_last())
    spent = F.coalesce(F.sum(limit).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum(weight).over(order.rowsBetween(0, Window.unboundedFollowing))
    level = F.max("_level").over(Window.partitionBy(*by))
    return (df.withColumn("_level", F.try_divide(total - spent, open_weight))
            .withColumn("quota", F.least(F.col(limit), F.coalesce(level * F.col(weight), F.lit(0.0)))).drop("_level"))
