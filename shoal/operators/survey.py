"""Bottom-trawl survey estimation: tow densities, swept-area biomass,
stratum moments, p/mu/rho tables, tow allocation, trends and bootstraps.

Densities are kg/km^2, stratum areas km^2, biomass tonnes.  All sums run as
grouped aggregates; the bootstraps draw resampling indices from a hash of
(seed, replicate, key, draw), so results are reproducible for a seed and
need no driver-side random state.
"""

from __future__ import annotations

from collections.abc import Sequence
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from shoal.functions.columns import hours_between, kg0, spp_code, vessel_plain
from shoal.operators.biology import per_group
from shoal.operators.clean import impute_cascade, usable_tows

STRATUM = ["survey_id", "year", "stratum"]
SURVEY_YEAR = ["survey_id", "year"]


def survey_catch_by_tow(current_catch: DataFrame, spp: str,
                        source: str = "survey") -> DataFrame:
    """Survey catch (kg) of one species per event from current catch records."""
    return (current_catch
            .filter((F.col("source") == source) & (spp_code("spp") == spp)
                    & F.col("event_id").isNotNull())
            .groupBy("event_id").agg(F.sum(kg0("landed")).alias("catch_kg")))


def prepare_tows(sets: DataFrame, strata: DataFrame,
                 use: Sequence[int] = (0, 1, 2, 6)) -> tuple[DataFrame, DataFrame]:
    """Usable, stratified tows with door spread, speed and distance filled.

    Returns ``(tows, dropped)``.  Tows are one per event_id; usability null
    counts as 0; the stratum must be listed in ``strata``.  Missing or
    non-positive door spread and speed take the mean of valid values of the
    same vessel, year and stratum, else vessel and year, else vessel.
    Missing distance becomes speed x tow hours.  ``dropped`` lists tows that
    were removed, with the reason.
    """
    t = sets.dropDuplicates(["event_id"]).withColumn(
        "usability", F.coalesce(F.col("usability"), F.lit(0)))
    areas = F.broadcast(strata.select("stratum", F.col("area")))
    with_area = t.join(areas, "stratum", "left")
    reason = (F.when(~F.col("usability").isin(list(use)), "unusable")
              .when(F.col("area").isNull(), "no_stratum"))
    t2 = with_area.withColumn("_drop", reason)
    dropped1 = t2.filter(F.col("_drop").isNotNull()).select(
        "event_id", "survey_id", "year", F.col("_drop").alias("reason"))
    kept = usable_tows(t2.filter(F.col("_drop").isNull()).drop("_drop"), use)
    kept = kept.withColumn("_vessel", vessel_plain("vessel"))
    levels = [["_vessel", "year", "stratum"], ["_vessel", "year"], ["_vessel"]]
    kept = impute_cascade(kept, "door", levels)
    kept = impute_cascade(kept, "speed", levels)
    dist = F.when(F.col("distance") > 0, F.col("distance")).otherwise(
        F.col("speed") * hours_between("start_ts", "end_ts"))
    kept = kept.withColumn("distance", dist).drop("_vessel")
    ok = F.coalesce((F.col("distance") > 0) & (F.col("door") > 0), F.lit(False))
    dropped2 = kept.filter(~ok).select("event_id", "survey_id", "year",
                                       F.lit("no_swept_area").alias("reason"))
    return kept.filter(ok), dropped1.unionByName(dropped2)


def tow_density(tows: DataFrame, catch_by_tow: DataFrame) -> DataFrame:
    """Attach catch (0 when none) and density = kg / (distance_km * door_m / 1000)."""
    t = tows.join(catch_by_tow, "event_id", "left").withColumn(
        "catch_kg", F.coalesce(F.col("catch_kg"), F.lit(0.0)))
    return t.withColumn("density", F.col("catch_kg") / (F.col("distance") * F.col("door") / 1000.0))


def stratum_stats(tows: DataFrame, value: str = "density",
                  by: Sequence[str] = STRATUM) -> DataFrame:
    """Per stratum-year: n, mean, sample variance (0 for one tow), positives."""
    return (tows.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(value).alias("mean_d"),
        F.coalesce(F.var_samp(value), F.lit(0.0)).alias("var_d"),
        F.count_if(F.col(value) > 0).alias("positive"),
        F.first("area").alias("area")))


def swept_area_biomass(tows: DataFrame, value: str = "density",
                       by: Sequence[str] = SURVEY_YEAR,
                       positive_only: bool = True) -> DataFrame:
    """Stratified swept-area biomass per survey and year.

    B = sum_h mean(d)*A_h/1000 t; V = sum_h var(d)*A_h^2/n_h (0 for a
    one-tow stratum); se = sqrt(V)/1000; cv = se/B.  With ``positive_only``
    years with no positive tow are left out.
    """
    s = stratum_stats(tows, value, [*by, "stratum"])
    out = (s.groupBy(*by).agg(
        F.sum("n").alias("tows"),
        F.sum("positive").alias("positive_tows"),
        F.sum(F.col("mean_d") * F.col("area") / 1000.0).alias("biomass_t"),
        F.sum(F.col("var_d") * F.col("area") ** 2 / F.col("n")).alias("_v")))
    out = (out.withColumn("se_t", F.sqrt("_v") / 1000.0)
              .withColumn("cv", F.try_divide(F.col("se_t"), F.col("biomass_t")))
              .drop("_v"))
    if positive_only:
        out = out.filter(F.col("positive_tows") > 0)
    return out


def stratum_moments(tows: DataFrame, value: str = "density") -> DataFrame:
    """Biomass, tow count, variance and CV per stratum-year, plus a total row
    (stratum null) per survey-year.  ``var_raw`` is the unscaled sample
    variance; ``var_t`` = var_raw * A^2 / n / 1e6 (tonnes^2)."""
    s = stratum_stats(tows, value)
    rows = s.select(
        *STRATUM, F.col("n").cast("bigint").alias("n"),
        (F.col("mean_d") * F.col("area") / 1000.0).alias("biomass_t"),
        F.col("var_d").alias("var_raw"),
        (F.col("var_d") * F.col("area") ** 2 / F.col("n") / 1e6).alias("var_t"))
    rows = rows.withColumn("cv", F.when(F.col("biomass_t") != 0,
                                        F.sqrt("var_t") / F.col("biomass_t")))
    total = (rows.groupBy(*SURVEY_YEAR).agg(
        F.sum("n").alias("n"), F.sum("biomass_t").alias("biomass_t"),
        F.sum("var_t").alias("var_t"))
        .select(*SURVEY_YEAR, F.lit(None).cast("int").alias("stratum"), "n", "biomass_t",
                F.lit(None).cast("double").alias("var_raw"), "var_t",
                F.try_divide(F.sqrt("var_t"), F.col("biomass_t")).alias("cv")))
    return rows.unionByName(total)


def pmr(df: DataFrame, by: Sequence[str], value: str = "density") -> DataFrame:
    """Share of zeros p, mean mu and CV rho of the non-zero values per group.

    rho = sd/mu of non-zeros; 1/sqrt(n) when exactly one is non-zero; mu and
    rho null when none is.
    """
    v = F.col(value)
    nz = F.when(v != 0, v)
    out = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(v == 0).alias("_z"),
        F.avg(nz).alias("mu"),
        F.stddev_samp(nz).alias("_sd"),
        F.count(nz).alias("_k"))
    return (out.withColumn("p", F.col("_z") / F.col("n"))
            .withColumn("rho", F.when(F.col("_k") == 1, 1.0 / F.sqrt(F.col("n")))
                        .when(F.col("_k") > 1, F.col("_sd") / F.col("mu")))
            .drop("_z", "_sd", "_k"))


def allocate_tows(pmr_rows: DataFrame, by: Sequence[str] = SURVEY_YEAR,
                  total: int | Column | None = None, rule: str = "optimal") -> DataFrame:
    """Allocate a survey's tows among strata from p, mu, rho and area.

    biomass_kg = (1-p)*mu*A; sigma2 = (1-p)(rho^2+p)mu^2; weight n (rule
    'current') or A*sigma ('optimal'); tows = max(1, round_half_even(T * w /
    sum w)); variance = A^2 * sigma2 / tows.  T defaults to the current
    number of tows of the group.
    """
    r = pmr_rows.filter(F.col("mu").isNotNull())
    r = (r.withColumn("biomass_kg", (1 - F.col("p")) * F.col("mu") * F.col("area"))
          .withColumn("sigma2", (1 - F.col("p")) * (F.col("rho") ** 2 + F.col("p")) * F.col("mu") ** 2))
    w = Window.partitionBy(*by)
    weight = F.col("n").cast("double") if rule == "current" else F.col("area") * F.sqrt("sigma2")
    T = F.sum("n").over(w) if total is None else (total if isinstance(total, Column) else F.lit(total))
    r = r.withColumn("_w", weight).withColumn("_T", T).withColumn("_sw", F.sum("_w").over(w))
    tows = F.greatest(F.lit(1), F.bround(F.col("_T") * F.try_divide(F.col("_w"), F.col("_sw")), 0))
    r = r.withColumn("tows", tows.cast("bigint"))
    r = r.withColumn("variance", F.col("area") ** 2 * F.col("sigma2") / F.col("tows"))
    return r.drop("_w", "_T", "_sw")


def harmonic_mean(df: DataFrame, by: Sequence[str], value: str, offset: float = 0.0) -> DataFrame:
    """Harmonic mean of positive values (+offset) and its standard error.

    hm = n / sum(1/x), 0 with no positive value; se = sqrt(var(1/x) /
    (n * mean(1/x)^4)), null for n < 2.
    """
    x = F.col(value) + F.lit(offset)
    inv = F.when(F.col(value) > 0, 1.0 / x)
    out = df.groupBy(*by).agg(F.count(inv).alias("n"), F.sum(inv).alias("_s"),
                              F.var_samp(inv).alias("_v"), F.avg(inv).alias("_m"))
    return (out.withColumn("hm", F.when(F.col("n") > 0, F.col("n") / F.col("_s")).otherwise(0.0))
            .withColumn("se", F.when(F.col("n") > 1,
                                     F.sqrt(F.col("_v") / (F.col("n") * F.col("_m") ** 4))))
            .drop("_s", "_v", "_m"))


def index_trend(df: DataFrame, by: Sequence[str], year: str, value: str) -> DataFrame:
    """Log2-linear trend of an index over years.

    Per group and year: y = mean log2(value) over positive values and the
    share of zeros.  Per group with at least two such years: slope b, rate =
    2^b - 1, total_change = 2^(b(N-1)) - 1 and the mean annual zero share.
    """
    v = F.col(value)
    annual = df.groupBy(*by, year).agg(
        F.avg(F.when(v > 0, F.log2(v))).alias("y"),
        F.avg(F.when(v == 0, 1.0).otherwise(0.0)).alias("zero"))
    out = annual.groupBy(*by).agg(
        F.count("y").alias("n_years"),
        F.regr_slope(F.col("y"), F.col(year).cast("double")).alias("b"),
        F.avg("zero").alias("zero_share"))
    out = out.filter(F.col("n_years") >= 2)
    return (out.withColumn("rate", F.pow(F.lit(2.0), F.col("b")) - 1)
            .withColumn("total_change", F.pow(F.lit(2.0), F.col("b") * (F.col("n_years") - 1)) - 1))


def _uniform_index(seed: int, n: Column, *parts: Column) -> Column:
    """Deterministic draw in 1..n from a hash of seed and key parts."""
    return (F.pmod(F.xxhash64(F.lit(seed), *parts), n.cast("long")) + 1).cast("long")


#: Draws a bootstrap holds at a time.
BLOCK_DRAWS = 2 ** 18


def resampled_means(d: np.ndarray, reps: int, random: np.random.Generator) -> np.ndarray:
    """Means of ``reps`` samples of ``d`` with replacement, each as long as ``d``.

    The draws do not depend on the size of the blocks they are made in.
    """
    block, means = max(1, BLOCK_DRAWS // len(d)), np.empty(reps)
    for start in range(0, reps, block):
        part = means[start:start + block]
        part[:] = d[random.integers(0, len(d), (len(part), len(d)))].mean(axis=1)
    return means


def bootstrap_biomass(tows: DataFrame, reps: int = 20_000, seed: int = 42,
                      value: str = "density", alpha: float = 0.05) -> DataFrame:
    """Bootstrap of the stratified biomass, resampling tows within strata.

    The tows of a survey-year are resampled in vectorised blocks of replicates,
    so no tow x replicate rows are made or shuffled, and memory follows the
    number of tows, not tows x replicates.  Reports the
    observed B, the mean and CV of the replicates, and bias-corrected
    accelerated limits, whose acceleration comes from the jackknife within
    strata.  Draws depend on the seed, the survey and the year only.
    """
    def resample(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        random = np.random.default_rng([seed, *(abs(int(k)) for k in key)])
        replicates, observed, influence = np.zeros(reps), 0.0, []
        for _, tow in rows.sort_values("event_id").groupby("stratum"):
            d, scale = tow["d"].to_numpy(float), float(tow["area"].iloc[0]) / 1000.0
            observed += d.mean() * scale
            replicates += resampled_means(d, reps, random) * scale
            if len(d) > 1:
                influence.append((d - d.mean()) * scale / (len(d) - 1))
        mean, sd = replicates.mean(), replicates.std(ddof=1)
        limits = bca_limits(replicates, observed, np.concatenate(influence or [np.zeros(1)]), alpha)
        return pd.DataFrame([[*key, observed, mean, sd / mean if mean else None, *limits]])

    return per_group(tows.select(*STRATUM, "event_id", "area", F.col(value).alias("d")), SURVEY_YEAR, resample,
                     "survey_id int, year int, biomass_t double, boot_mean double, "
                     "boot_cv double, lower double, upper double")


def bca_limits(replicates: np.ndarray, observed: float, influence: np.ndarray, alpha: float) -> np.ndarray:
    """Bias-corrected accelerated limits; replicates equal to the observed value count half."""
    normal = NormalDist()
    tie = np.isclose(replicates, observed, rtol=1e-12, atol=0)
    below = ((replicates < observed) & ~tie).mean() + tie.mean() / 2
    z0 = normal.inv_cdf(min(max(below, 1e-10), 1 - 1e-10))
    spread = (influence ** 2).sum()
    a = (influence ** 3).sum() / (6 * spread ** 1.5) if spread > 0 else 0.0
    z = [z0 + normal.inv_cdf(p) for p in (alpha / 2, 1 - alpha / 2)]
    return np.quantile(replicates, [normal.cdf(z0 + x / (1 - a * x)) for x in z])


def bootstrap_trend(points: DataFrame, by: Sequence[str], year: str, value: str,
                    reps: int = 30_000, seed: int = 42) -> DataFrame:
    """Bootstrap the log2 trend slope: each replicate draws one observation
    per year uniformly and refits the slope.  Returns 2.5/50/97.5% of b and
    of rate = 2^b - 1 per group with at least two years."""
    num = Window.partitionBy(*by, year).orderBy("event_id")
    p = points.select(*by, year, "event_id", F.col(value).alias("v")) \
        .withColumn("i", F.row_number().over(num).cast("long"))
    years = p.groupBy(*by, year).agg(F.count(F.lit(1)).alias("n"))
    ny = years.groupBy(*by).agg(F.count(F.lit(1)).alias("ny"))
    years = years.join(ny.filter(F.col("ny") >= 2), list(by), "left_semi")
    draws = (years.withColumn("r", F.explode(F.sequence(F.lit(1), F.lit(reps))))
             .withColumn("i", _uniform_index(seed, F.col("n"), F.col("r"), F.col(year),
                                             *[F.col(k) for k in by])))
    picked = draws.join(p, [*by, year, "i"])
    fits = picked.groupBy(*by, "r").agg(
        F.regr_slope(F.log2("v"), F.col(year).cast("double")).alias("b"))
    fits = fits.withColumn("rate", F.pow(F.lit(2.0), F.col("b")) - 1)
    q = [0.025, 0.5, 0.975]
    return fits.groupBy(*by).agg(
        F.percentile(F.col("b"), q).alias("_b"), F.percentile(F.col("rate"), q).alias("_r")
    ).select(*by, *[F.col("_b")[i].alias(n) for i, n in enumerate(["b_lo", "b_mid", "b_hi"])],
             *[F.col("_r")[i].alias(n) for i, n in enumerate(["rate_lo", "rate_mid", "rate_hi"])])


def restratify(tows: DataFrame, bands: DataFrame, strategy: str = "mean",
               start: str = "start_depth", end: str = "end_depth") -> DataFrame:
    """Depth by strategy (start, end, min, max, mean) and the band of the
    tow's survey with min_depth <= depth < max_depth.  The band table is a
    small fixed lookup, broadcast and range-joined."""
    s, e = F.col(start), F.col(end)
    depth = {
        "start": s, "end": e,
        "min": F.least(s, e), "max": F.greatest(s, e),
        "mean": F.when(s.isNotNull() & e.isNotNull(), (s + e) / 2).otherwise(F.coalesce(s, e)),
    }[strategy]
    t = tows.withColumn("depth", depth.cast(DoubleType()))
    b = F.broadcast(bands.select(F.col("survey_id").alias("_sid"),
                                 F.col("stratum").alias("new_stratum"), "min_depth", "max_depth"))
    cond = ((t["survey_id"] == b["_sid"]) & (t["depth"] >= b["min_depth"])
            & (t["depth"] < b["max_depth"]))
    j = t.join(b, cond, "left")
    w = Window.partitionBy("event_id").orderBy(F.col("new_stratum").asc_nulls_last())
    j = j.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1")
    return j.drop("_sid", "min_depth", "max_depth", "_rn").withColumn(
        "changed", ~F.col("new_stratum").eqNullSafe(F.col("stratum")))


def nearest_band(tows: DataFrame, bands: DataFrame, depth: str = "start_depth") -> DataFrame:
    """For tows outside every band of their survey, the band whose midpoint
    is closest (ties to the lowest stratum)."""
    b = F.broadcast(bands.select("survey_id", "stratum", "min_depth", "max_depth"))
    t = tows.filter(F.col(depth).isNotNull())
    inside = t.join(b, (t["survey_id"] == b["survey_id"]) & (t[depth] >= b["min_depth"])
                    & (t[depth] < b["max_depth"]), "left_semi")
    outside = t.join(inside.select("event_id"), "event_id", "left_anti")
    j = outside.join(b.withColumnRenamed("stratum", "_st"), "survey_id")
    j = j.withColumn("distance", F.abs(F.col(depth) - (F.col("min_depth") + F.col("max_depth")) / 2))
    return (j.groupBy("event_id", "survey_id", depth)
            .agg(F.min_by(F.struct("distance", "_st"), F.struct("distance", "_st")).alias("_m"))
            .select("event_id", "survey_id", F.col(depth).alias("start_depth"),
                    F.col("_m._st").alias("nearest"), F.col("_m.distance").alias("distance")))


def species_biomass(tows: DataFrame, catch: DataFrame) -> DataFrame:
    """Swept-area biomass of every species caught, per survey and year.

    ``catch`` has ``event_id``, ``spp`` and ``catch_kg``.  A tow without a
    record of a species caught none; such zeros enter the stratum's mean and
    variance through its number of tows, so no row per tow and species is made.
    """
    strata = tows.groupBy(*STRATUM).agg(F.count(F.lit(1)).alias("n"), F.first("area").alias("area"))
    years = strata.groupBy(*SURVEY_YEAR).agg(F.sum("n").alias("tows"))
    density = F.col("catch_kg") / (F.col("distance") * F.col("door") / 1000.0)
    caught = (catch.filter("catch_kg > 0").join(tows.select("event_id", *STRATUM, "distance", "door"), "event_id")
              .groupBy(*STRATUM, "spp").agg(F.count(F.lit(1)).alias("k"), F.sum("catch_kg").alias("catch_kg"),
                                            F.avg(density).alias("m"), F.var_pop(density).alias("v")))
    k, n, m = F.col("k"), F.col("n"), F.col("m")
    squares = F.col("v") * k + m * m * k * (n - k) / n  # around the mean with the zeros
    variance = F.when(n > 1, squares / (n - 1)).otherwise(0.0)
    out = (caught.join(strata, STRATUM).groupBy(*SURVEY_YEAR, "spp").agg(
        F.sum("k").alias("positive_tows"), F.sum("catch_kg").alias("catch_kg"),
        F.sum(m * k / n * F.col("area") / 1000.0).alias("biomass_t"),
        F.sum(variance * F.col("area") ** 2 / n).alias("_v")))
    return (out.join(years, SURVEY_YEAR)
            .withColumn("cv", F.try_divide(F.sqrt("_v") / 1000.0, F.col("biomass_t"))).drop("_v"))


def series_catalog(surveys: DataFrame) -> DataFrame:
    """Surveys, first and last year, and the words common to all titles, per series.

    Years in titles do not count as words; common words keep their usual
    order.  Surveys outside any series are left out.
    """
    held = surveys.dropDuplicates().filter(F.col("series").isNotNull())
    per = held.groupBy("series").agg(F.count(F.lit(1)).alias("surveys"), F.min("year").alias("first_year"),
                                     F.max("year").alias("last_year"))
    words = (held.select("series", "catalogue_id", F.posexplode(F.split(F.trim("title"), r"\s+")).alias("place", "word"))
             .filter(~F.col("word").rlike(r"^(\d{4})?$"))
             .groupBy("series", "word").agg(F.countDistinct("catalogue_id").alias("n"), F.avg("place").alias("place")))
    common = (words.join(per, "series").filter(F.col("n") == F.col("surveys")).groupBy("series")
              .agg(F.array_sort(F.collect_list(F.struct("place", "word"))).alias("w"))
              .select("series", F.concat_ws(" ", "w.word").alias("title")))
    return per.join(common, "series", "left").select(
        "series", "surveys", F.coalesce("title", F.lit("")).alias("title"), "first_year", "last_year")
