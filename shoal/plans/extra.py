"""Jobs whose inputs the standard tables carry only indirectly: prorated
dockside landings, stored bootstrap runs, catch curves and process error of
index series."""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoal.functions.columns import kg0
from shoal.operators import biology as B
from shoal.operators import fishery as FX
from shoal.operators.fit import CATCH_CURVE_LIKELIHOODS, fit_catch_curve
from shoal.operators.clean import dry_concentration
from shoal.plans.common import TARGET_SPP, current_catch, read_stored, tables
from shoal.plans.other import match_trips_across_sources
from shoal.plans.survey import survey_bootstrap_index
from shoal.session import ship_package, work_dir
from shoal.functions.columns import vessel_key


def prorate_landings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split each dockside landing over the areas reported for its trip.

    Dockside trips are linked to logbook trips (hail, vessel, date); the
    logbook's landed weight per major of the trip gives the percentages; each
    dockside species landing is split by them.  Landings of unlinked trips
    stay whole with major null.
    """
    tb = tables(spark, sf_dir)
    cur = current_catch(tb)
    trips = tb.fishing_trips.dropDuplicates(["trip_id"])
    link = FX.match_trips(trips.filter(F.col("source") == "dockside"),
                          trips.filter(F.col("source") == "harvest_log"), vessel_key("vessel"))
    shares = (cur.filter(F.col("source") == "harvest_log")
              .groupBy(F.col("trip_id").alias("matched_trip_id"), "major").agg(F.sum(kg0("landed")).alias("_w")))
    shares = shares.withColumn("pct", F.try_divide(F.col("_w") * 100.0,
                                                   F.sum("_w").over(Window.partitionBy("matched_trip_id"))))
    shares = shares.filter(F.col("pct") > 0)
    dock = (cur.filter(F.col("source") == "dockside")
            .groupBy("trip_id", "spp").agg(F.sum(kg0("landed")).alias("landed_kg")))
    d = dock.join(link, "trip_id", "left")
    linked = F.coalesce("matched_trip_id", F.lit(0)) != 0
    # unlinked trips stay out of the second join, where they would all meet in one key
    d = d.filter(linked).join(shares, "matched_trip_id", "left").unionByName(d.filter(~linked), allowMissingColumns=True)
    return d.select("trip_id", "spp", "major", F.coalesce(F.col("pct"), F.lit(100.0)).alias("pct"),
                    (F.col("landed_kg") * F.coalesce(F.col("pct"), F.lit(100.0)) / 100.0).alias("landed_kg"))


def landing_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What each trip's logbook says was landed against what the dock weighed, per species."""
    dock = F.col("source") == "dockside"
    landings = (current_catch(tables(spark, sf_dir)).filter(F.col("source").isin("trawl_log", "harvest_log", "dockside"))
                .select("trip_id", "spp", kg0("landed").alias("kg"), dock.alias("dock")))
    return FX.compare_landings(landings, match_trips_across_sources(spark, sf_dir))


def standardise_concentration(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Contaminant assays as micrograms per gram of dry tissue."""
    assays = tables(spark, sf_dir).contaminant_samples.dropDuplicates()
    return dry_concentration(assays).select("assay_id", "chemical", "concentration", "unit")


def store_index_run(index: DataFrame, runs_dir: str) -> None:
    """Add a bootstrap index to the stored runs, under the next run number."""
    stored = read_stored(index.sparkSession, runs_dir)
    last = stored.agg(F.max("run")).first()[0] if stored is not None else None
    index.withColumn("run", F.lit((last or 0) + 1)).write.mode("append").partitionBy("run").parquet(runs_dir)


def latest_index_run(spark: SparkSession, sf_dir: str, which: str = "last", runs_dir: str | None = None) -> DataFrame:
    """First or last stored bootstrap run per survey as (series, run, year,
    tonnes, CV).

    Runs are read from ``runs_dir`` (default: a folder for these tables in the
    work folder), where ``store_index_run`` puts them.  If none is stored yet,
    the bootstrap index of the tables is computed and becomes run 1.
    """
    runs_dir = runs_dir or work_dir(spark, "index-runs/" + hashlib.sha1(sf_dir.encode()).hexdigest()[:16])
    if read_stored(spark, runs_dir) is None:
        store_index_run(survey_bootstrap_index(spark, sf_dir), runs_dir)
    runs = spark.read.parquet(runs_dir)
    chosen = runs.groupBy("survey_id").agg((F.max if which == "last" else F.min)("run").alias("run"))
    return runs.join(F.broadcast(chosen), ["survey_id", "run"]).select(
        F.col("survey_id").alias("series"), "run", "year", F.col("boot_mean").alias("tonnes"), F.col("boot_cv").alias("cv"))


CC_SCHEMA = ("spp string, year int, n long, ages long, z double, a50 double, delta double, nll double, converged boolean, "
             "strong_ages array<int>, strengths array<double>")
CC_COLS = ["spp", "year", "n", "ages", "z", "a50", "delta", "nll", "converged", "strong_ages", "strengths"]


def catch_curve_mortality(spark: SparkSession, sf_dir: str, min_fish: int = 50, likelihood: str = "multinomial",
                          plus: int = 60) -> DataFrame:
    """Total mortality Z per species and year from commercial age counts.

    Proportions at age follow from Z, logistic selectivity (``a50``,
    ``delta``) and recruitment anomalies: ``strong_ages`` are the ages of
    strong year classes, ``strengths`` how far they exceed the usual
    recruitment (1: twice as many fish).  Fitted per group on per-age counts
    by maximum likelihood: 'multinomial', 'dirichlet' or 'logistic-normal'.
    """
    from shoal.operators.biology import distinct_specimens
    if likelihood not in CATCH_CURVE_LIKELIHOODS:
        raise ValueError(f"likelihood must be one of {', '.join(CATCH_CURVE_LIKELIHOODS)}, not {likelihood!r}")
    f = distinct_specimens(tables(spark, sf_dir).fish_specimens).filter(
        (F.col("age") > 0) & F.col("ttype").isin(1, 4, 5)).withColumn("age", F.least("age", F.lit(plus)))
    counts = f.groupBy("spp", "year", "age").agg(F.count(F.lit(1)).alias("c"))
    ship_package(spark)

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        c = np.bincount(pdf["age"].to_numpy(int) - 1, weights=pdf["c"].to_numpy(float))
        if c.sum() < min_fish or len(pdf) < 4:
            return pd.DataFrame([], columns=CC_COLS)
        return pd.DataFrame([{"spp": pdf["spp"].iloc[0], "year": int(pdf["year"].iloc[0]), "n": int(c.sum()),
                              "ages": len(pdf), **fit_catch_curve(c, plus, likelihood)}], columns=CC_COLS)

    return B.per_group(counts, ["spp", "year"], solve, CC_SCHEMA)


PE_SCHEMA = "survey_id int, n long, df double, rss double, cv double"


def spline_residuals(x: np.ndarray, y: np.ndarray, freedom: np.ndarray) -> np.ndarray:
    """Residual sums of squares of cubic smoothing splines with the given degrees of freedom.

    ``x`` ascends and may have gaps.  The roughness of a natural spline through
    values f is f'Kf with K = Q R^-1 Q' (second differences Q over the real
    distances, R tridiagonal).  In K's own axes every amount of smoothing is a
    factor for each axis, so one decomposition serves all degrees of freedom.
    """
    n, h = len(x), np.diff(x).astype(float)
    q, r = np.zeros((n, n - 2)), np.zeros((n - 2, n - 2))
    for k in range(n - 2):
        q[k:k + 3, k] = 1 / h[k], -1 / h[k] - 1 / h[k + 1], 1 / h[k + 1]
        r[k, k] = (h[k] + h[k + 1]) / 3
        if k:
            r[k, k - 1] = r[k - 1, k] = h[k] / 6
    rough, axes = np.linalg.eigh(q @ np.linalg.solve(r, q.T))
    rough[:2] = 0  # straight lines are not rough
    part = (axes.T @ y) ** 2
    low, high = np.full(len(freedom), -40.0), np.full(len(freedom), 40.0)
    for _ in range(100):  # log of the smoothing that leaves so many degrees of freedom
        middle = (low + high) / 2
        kept = (1 / (1 + np.exp(middle)[:, None] * rough)).sum(axis=1)
        low, high = np.where(kept > freedom, middle, low), np.where(kept > freedom, high, middle)
    smooth = np.exp(low)[:, None] * rough
    rss = ((smooth / (1 + smooth)) ** 2 * part).sum(axis=1)
    return np.where(freedom >= n, 0.0, rss)


def process_error(years: np.ndarray, values: np.ndarray, steps: int = 49) -> tuple[float, float, float | None]:
    """Degrees of freedom after the steepest drop of the residuals, these, and the CV.

    ``steps`` degrees of freedom from 2 to the number of years are tried;
    CV = sqrt(RSS / (n - 2)) / mean.
    """
    n = len(years)
    freedom = np.linspace(2, n, steps)
    rss = spline_residuals(years, values, freedom)
    k = int(np.argmin(np.diff(rss))) + 1
    mean = float(np.mean(values))
    return float(freedom[k]), float(rss[k]), float(np.sqrt(rss[k] / (n - 2)) / mean) if mean else None


def spline_process_error(spark: SparkSession, sf_dir: str, spp: str = TARGET_SPP) -> DataFrame:
    """Process-error CV of each survey's annual biomass index (``process_error``);
    surveys with fewer than four years have none."""
    from shoal.plans.survey import tow_densities
    from shoal.operators.survey import swept_area_biomass
    dens, _ = tow_densities(spark, sf_dir, spp)
    idx = swept_area_biomass(dens).select("survey_id", "year", "biomass_t")
    ship_package(spark)

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("year")
        if len(pdf) < 4:
            return pd.DataFrame([], columns=["survey_id", "n", "df", "rss", "cv"])
        df, rss, cv = process_error(pdf["year"].to_numpy(), pdf["biomass_t"].to_numpy(float))
        return pd.DataFrame([{"survey_id": int(pdf["survey_id"].iloc[0]), "n": len(pdf), "df": df, "rss": rss, "cv": cv}])

    return idx.groupBy("survey_id").applyInPandas(solve, PE_SCHEMA)
