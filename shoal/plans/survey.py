"""Survey jobs: from raw tows, strata and survey catch to biomass indices,
stratum tables, tow allocation, trends and tow checks."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal.functions.columns import kg0
from shoal.operators import survey as S
from shoal.operators.biology import distinct_specimens
from shoal.operators.clean import collapse_groups, flag_bad_tows as _flag_bad_tows
from shoal.plans.common import (TARGET_SPP, current_catch, materialise, output_dir,
                                species, tables, write_parquet)
from shoal.session import work_dir
from shoal.sources.tables import schema_of, validate_schema


def tow_densities(spark: SparkSession, sf_dir: str, spp: str = TARGET_SPP,
                  use=(0, 1, 2, 6)) -> tuple[DataFrame, DataFrame]:
    """Per-tow densities of one species and the list of dropped tows.

    The density table feeds several branches of the estimators (strata,
    replicates, jackknife), so it is written once to the work folder and
    read back: later stages scan a small table instead of re-running the
    catch de-duplication shuffle in every branch.
    """
    tb = tables(spark, sf_dir)
    tows, dropped = S.prepare_tows(tb.survey_sets, tb.strata_areas, use)
    catch = S.survey_catch_by_tow(current_catch(tb, normalise_spp=False), spp)
    cols = ["event_id", "survey_id", "year", "stratum", "area", "vessel", "distance", "door",
            "catch_kg", "density"]
    dens = S.tow_density(tows, catch).select(*cols)
    dens = materialise(spark, dens, work_dir(spark, "tow_density", unique=True))
    return dens, dropped


def survey_biomass_index(spark: SparkSession, sf_dir: str, spp: str = TARGET_SPP,
                         out_dir: str | None = None) -> DataFrame:
    """Swept-area biomass index per survey and year with SE and CV.

    Writes the per-tow density table, the dropped-tow report (with reasons)
    and the annual index under ``out_dir``; the index is computed from the
    written density table.
    """
    base = output_dir(spark, "survey_biomass_index", out_dir)
    dens, dropped = tow_densities(spark, sf_dir, spp)
    dens = materialise(spark, dens, os.path.join(base, "tow_density"))
    write_parquet(dropped, os.path.join(base, "dropped_tows"))
    idx = S.swept_area_biomass(dens).select(
        "survey_id", "year", F.col("tows").cast("bigint"), F.col("positive_tows").cast("bigint"),
        "biomass_t", "se_t", "cv")
    return materialise(spark, idx, os.path.join(base, "index"))


def survey_bootstrap_index(spark: SparkSession, sf_dir: str, spp: str = TARGET_SPP,
                           reps: int = 20_000, seed: int = 42) -> DataFrame:
    """Bootstrap mean, CV and BCa 95% limits of the annual biomass index."""
    dens, _ = tow_densities(spark, sf_dir, spp)
    dens = dens.select("event_id", "survey_id", "year", "stratum", "area", "density")
    positive = dens.groupBy("survey_id", "year").agg(F.max("density").alias("_m")) \
        .filter(F.col("_m") > 0).select("survey_id", "year")
    dens = dens.join(positive, ["survey_id", "year"], "left_semi")
    return S.bootstrap_biomass(dens, reps=reps, seed=seed)


def stratum_moments(spark: SparkSession, sf_dir: str, spp: str = TARGET_SPP) -> DataFrame:
    """Biomass, n, raw and scaled variance and CV per stratum, with totals."""
    dens, _ = tow_densities(spark, sf_dir, spp)
    return S.stratum_moments(dens)


def survey_pmr_tables(spark: SparkSession, sf_dir: str, spp: str = TARGET_SPP,
                      out_dir: str | None = None) -> DataFrame:
    """p, mu, rho per survey, year and stratum; one written table per survey."""
    dens, _ = tow_densities(spark, sf_dir, spp)
    rows = S.pmr(dens.withColumn("_a", F.col("area")), ["survey_id", "year", "stratum"])
    area = dens.groupBy("stratum").agg(F.first("area").alias("area"))
    rows = rows.join(area, "stratum").select(
        "survey_id", "year", "stratum", F.col("n").cast("bigint"), "p", "mu", "rho", "area")
    base = output_dir(spark, "survey_pmr_tables", out_dir)
    return materialise(spark, rows, base, partition_by=["survey_id"]).select(
        "survey_id", "year", "stratum", "n", "p", "mu", "rho", "area")


def survey_tow_allocation(spark: SparkSession, sf_dir: str, spp: str = TARGET_SPP,
                          total: int | None = None, rule: str = "optimal") -> DataFrame:
    """Tows per stratum under current or optimal allocation, with predicted
    biomass and variance."""
    dens, _ = tow_densities(spark, sf_dir, spp)
    rows = S.pmr(dens, ["survey_id", "year", "stratum"])
    area = dens.groupBy("stratum").agg(F.first("area").alias("area"))
    rows = rows.join(area, "stratum")
    out = S.allocate_tows(rows, total=total, rule=rule)
    return out.select("survey_id", "year", "stratum", "biomass_kg", "sigma2", "tows", "variance")


def harmonic_mean_density(spark: SparkSession, sf_dir: str, spp: str = TARGET_SPP,
                          offset: float = 0.0) -> DataFrame:
    """Harmonic mean of positive tow densities and its SE per survey-year."""
    dens, _ = tow_densities(spark, sf_dir, spp)
    return S.harmonic_mean(dens, ["survey_id", "year"], "density", offset).select(
        "survey_id", "year", F.col("n").cast("bigint"), "hm", "se")


def index_trend(spark: SparkSession, sf_dir: str, spp: str = TARGET_SPP) -> DataFrame:
    """Log2-linear trend of tow density over years per survey."""
    dens, _ = tow_densities(spark, sf_dir, spp)
    return S.index_trend(dens, ["survey_id"], "year", "density").select(
        "survey_id", F.col("n_years").cast("bigint"), "b", "rate", "total_change", "zero_share")


def bootstrap_trend(spark: SparkSession, sf_dir: str, spp: str = TARGET_SPP,
                    reps: int = 30_000, seed: int = 42) -> DataFrame:
    """Bootstrap percentiles of the trend slope, one positive tow per year."""
    dens, _ = tow_densities(spark, sf_dir, spp)
    pos = dens.filter(F.col("density") > 0)
    return S.bootstrap_trend(pos, ["survey_id"], "year", "density", reps=reps, seed=seed)


def rescale_survey_index(spark: SparkSession, sf_dir: str, spp: str = TARGET_SPP,
                         lo: float = 0.0, hi: float = 1.0) -> DataFrame:
    """Min-max rescaled annual biomass index per survey."""
    dens, _ = tow_densities(spark, sf_dir, spp)
    idx = S.swept_area_biomass(dens)
    from shoal.operators.relational import rescale
    return rescale(idx, ["survey_id"], "biomass_t", "scaled", lo, hi).select(
        "survey_id", "year", "biomass_t", "scaled")


def flag_bad_tows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tows with implausible duration, distance or depth."""
    tb = tables(spark, sf_dir)
    return _flag_bad_tows(tb.survey_sets.dropDuplicates(["event_id"]), tb.strata_areas)


def restratify_tows(spark: SparkSession, sf_dir: str, strategy: str = "mean",
                    out_dir: str | None = None) -> DataFrame:
    """Tows reassigned to depth strata; tows matching no band are written
    to a report."""
    tb = tables(spark, sf_dir)
    t = tb.survey_sets.dropDuplicates(["event_id"]).select(
        "event_id", "survey_id", "stratum", "start_depth", "end_depth")
    out = S.restratify(t, tb.strata_areas, strategy).select(
        "event_id", "survey_id", "depth", "stratum", "new_stratum", "changed")
    base = output_dir(spark, "restratify_tows", out_dir)
    out = materialise(spark, out, os.path.join(base, "tows"))
    write_parquet(out.filter(F.col("new_stratum").isNull()), os.path.join(base, "unmatched"))
    return out


def nearest_depth_stratum(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Closest stratum band for tows outside every band of their survey."""
    tb = tables(spark, sf_dir)
    t = tb.survey_sets.dropDuplicates(["event_id"]).select("event_id", "survey_id", "start_depth")
    return S.nearest_band(t, tb.strata_areas)


def collapse_tows_by_set(spark: SparkSession, sf_dir: str, spp: str = TARGET_SPP) -> DataFrame:
    """One row per survey, year and set number."""
    tb = tables(spark, sf_dir)
    t = tb.survey_sets.dropDuplicates(["event_id"])
    catch = S.survey_catch_by_tow(current_catch(tb, normalise_spp=False), spp)
    t = t.join(catch, "event_id", "left").withColumn(
        "weight", F.coalesce(F.col("catch_kg"), F.lit(0.0)))
    out = collapse_groups(t, ["survey_id", "year", "set"], "event_id", ["stratum", "vessel"], "weight")
    return out.select("survey_id", "year", "set", "event_id", "stratum", "vessel",
                      F.col("tows").cast("bigint"), "weight")


def survey_species_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every species a survey caught each year: tows, catch, biomass with CV, and fish measured."""
    tb = tables(spark, sf_dir)
    tows, _ = S.prepare_tows(tb.survey_sets, tb.strata_areas)
    tows = materialise(spark, tows.select("event_id", *S.STRATUM, "area", "distance", "door"),
                       work_dir(spark, "survey_tows", unique=True))
    catch = (current_catch(tb).filter((F.col("source") == "survey") & F.col("event_id").isNotNull())
             .groupBy("event_id", "spp").agg(F.sum(kg0("landed")).alias("catch_kg")))
    fish = (distinct_specimens(tb.fish_specimens).filter((F.col("len") > 0) & (F.col("len") <= 300))
            .select("event_id", "spp", "len").join(tows.select("event_id", *S.SURVEY_YEAR), "event_id")
            .groupBy(*S.SURVEY_YEAR, "spp").agg(F.count(F.lit(1)).alias("measured"), F.avg("len").alias("mean_len")))
    names = species(tb).groupBy("spp").agg(F.min("name").alias("name"))
    return (S.species_biomass(tows, catch).join(fish, [*S.SURVEY_YEAR, "spp"], "left").join(names, "spp", "left")
            .select(*S.SURVEY_YEAR, "spp", "name", "tows", "positive_tows", "catch_kg", "biomass_t", "cv",
                    F.coalesce("measured", F.lit(0)).cast("bigint").alias("measured"), "mean_len"))


def series_catalog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Surveys held per series, with their common title and years."""
    return S.series_catalog(tables(spark, sf_dir).survey_catalogue)


def load_survey_sets(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate and load survey tows: one row per event with flags; writes
    the flagged-tow report and the clean tow table partitioned by survey and
    year."""
    tb = tables(spark, sf_dir)
    raw = tb.survey_sets
    validate_schema(raw, schema_of("survey_sets"), "survey_sets")
    t = raw.dropDuplicates(["event_id"])
    bands = F.broadcast(tb.strata_areas.select("stratum", "min_depth", "max_depth",
                                               F.lit(True).alias("_known")))
    t = t.join(bands, "stratum", "left")
    minutes = F.timestamp_diff("MICROSECOND", F.col("start_ts"), F.col("end_ts")) / 6e7
    out = t.select(
        "event_id", "survey_id", "year", "stratum",
        F.coalesce(F.col("usability"), F.lit(0)).alias("usability"),
        minutes.alias("minutes"),
        F.coalesce((F.col("start_depth") < F.col("min_depth"))
                   | (F.col("start_depth") >= F.col("max_depth")), F.lit(False)).alias("bad_depth"),
        F.coalesce((minutes > 1440) | (minutes < 0), F.lit(False)).alias("bad_duration"),
        (F.col("stratum").isNull() | F.col("_known").isNull()).alias("no_stratum"))
    base = output_dir(spark, "load_survey_sets", out_dir)
    out = materialise(spark, out, os.path.join(base, "tows"), ["survey_id", "year"])
    write_parquet(out.filter("bad_depth or bad_duration or no_stratum"), os.path.join(base, "flagged"))
    return out.select("event_id", "survey_id", "year", "stratum", "usability", "minutes",
                      "bad_depth", "bad_duration", "no_stratum")



#: Tow densities ``dens`` of species 417 in kg per square km (DuckDB SQL).
TOW_DENSITY = """
t0 AS (SELECT DISTINCT ON (event_id) * FROM survey_sets),
t1 AS (SELECT t0.*, a.area FROM t0 JOIN strata_areas a USING (stratum)
       WHERE coalesce(t0.usability, 0) IN (0, 1, 2, 6)),
t2 AS (SELECT *, lower(trim(vessel)) AS v, CASE WHEN door > 0 THEN door END AS dv,
              CASE WHEN speed > 0 THEN speed END AS sv FROM t1),
t3 AS (SELECT *,
         coalesce(dv, avg(dv) OVER (PARTITION BY v, year, stratum), avg(dv) OVER (PARTITION BY v, year),
                  avg(dv) OVER (PARTITION BY v)) AS door2,
         coalesce(sv, avg(sv) OVER (PARTITION BY v, year, stratum), avg(sv) OVER (PARTITION BY v, year),
                  avg(sv) OVER (PARTITION BY v)) AS speed2
       FROM t2),
t4 AS (SELECT *, CASE WHEN distance > 0 THEN distance
                      ELSE speed2 * (epoch_us(end_ts) - epoch_us(start_ts)) / 3.6e9 END AS dist2 FROM t3),
cur AS (SELECT * FROM catch_records
        QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY entered_ts DESC) = 1),
c AS (SELECT event_id,
             sum(coalesce(CASE WHEN coalesce(lower(trim(unit)), 'kg') = 'lb' THEN landed / 2.20459
                          ELSE landed END, 0)) AS kg
      FROM cur
      WHERE source = 'survey' AND event_id IS NOT NULL
        AND CASE WHEN length(trim(spp)) >= 3 THEN trim(spp) ELSE lpad(trim(spp), 3, '0') END = '417'
      GROUP BY event_id),
d AS (SELECT event_id, t4.survey_id, t4.year, t4.stratum, t4.area,
             coalesce(c.kg, 0) / (dist2 * door2 / 1000) AS dens
      FROM t4 LEFT JOIN c USING (event_id) WHERE dist2 > 0 AND door2 > 0)"""

#: Swept-area biomass index of species 417 per survey and year (DuckDB SQL).
SURVEY_BIOMASS_INDEX_SQL = f"""
WITH {TOW_DENSITY},
s AS (SELECT survey_id, year, stratum, count(*) AS n, avg(dens) AS m, coalesce(var_samp(dens), 0) AS v,
             count(*) FILTER (WHERE dens > 0) AS pos, any_value(area) AS area
      FROM d GROUP BY survey_id, year, stratum)
SELECT survey_id, year, sum(n)::BIGINT AS tows, sum(pos)::BIGINT AS positive_tows,
       sum(m * area / 1000) AS biomass_t, sqrt(sum(v * area * area / n)) / 1000 AS se_t,
       sqrt(sum(v * area * area / n)) / 1000 / sum(m * area / 1000) AS cv
FROM s GROUP BY survey_id, year HAVING sum(pos) > 0
"""
