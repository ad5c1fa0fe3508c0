"""Catch-rate models: standardised CPUE index and effort imputation."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoal.operators import fishery as FX
from shoal.operators import linear as L
from shoal.plans.common import TARGET_SPP, current_catch, tables
from shoal.session import stage


def cpue_rows(spark: SparkSession, sf_dir: str, spp: str = TARGET_SPP, min_share: float = 0.03,
              min_rows: int = 10) -> DataFrame:
    """Trawl events used by the CPUE model, after the vessel-share and
    sparse-level filters."""
    ev = FX.catch_effort(current_catch(tables(spark, sf_dir)), spp)
    ev = ev.filter((F.col("effort_min") > 0) & (F.col("effort_min") <= 1440) & (F.col("catch_kg") > 0)
                   & F.col("depth").isNotNull())
    ev = ev.select("event_id", F.year("date").alias("year"), F.month("date").alias("month"),
                   F.ceil(F.col("depth") / 50).cast("int").alias("zone"), "major", "vessel",
                   "catch_kg", "effort_min")
    # the event table feeds five aggregates below: compute it once
    ev = stage(ev, "cpue_events")
    allw = Window.partitionBy()
    vs = ev.groupBy("vessel").agg(F.sum("catch_kg").alias("_v"))
    vs = vs.withColumn("_s", F.col("_v") / F.sum("_v").over(allw)).filter(F.col("_s") >= min_share)
    ev = stage(ev.join(vs.select("vessel"), "vessel", "left_semi"), "cpue_events")
    keep = F.lit(True)
    out = ev
    for f in ("month", "zone", "major", "vessel"):
        # one row per level of the factor: a bounded lookup
        ok = ev.groupBy(f).agg(F.count(F.lit(1)).alias("_c")).filter(F.col("_c") >= min_rows) \
            .select(f, F.lit(True).alias(f"_k_{f}"))
        out = out.join(F.broadcast(ok), f, "left")
        keep = keep & F.col(f"_k_{f}").isNotNull()
    return out.filter(keep).select("event_id", "year", "month", "zone", "major", "vessel", "catch_kg", "effort_min")


def cpue_standardisation(spark: SparkSession, sf_dir: str, spp: str = TARGET_SPP) -> DataFrame:
    """Standardised annual index 2^(intercept + year effect) from a
    log2(catch per hour) model with sum-to-zero effects of year, month,
    depth zone, major and vessel, with 95% limits.

    X'X is aggregated on Spark (parameters squared rows); the small solve
    runs on the driver.
    """
    rows = cpue_rows(spark, sf_dir, spp).withColumn("_g", F.lit(1))
    factors = ["year", "month", "zone", "major", "vessel"]
    levels = L.level_index(rows, ["_g"], factors, 0)
    feat = stage(L.with_features(rows, ["_g"], [], factors, levels), "cpue_features")
    y = F.log2(F.col("catch_kg") / (F.col("effort_min") / 60.0))
    ne = L.normal_equations(feat, ["_g"], y).toPandas()
    counts = rows.groupBy("year").agg(F.count(F.lit(1)).alias("n"))
    schema = "year int, n bigint, index double, lower double, upper double"
    if ne.empty:
        return spark.createDataFrame([], schema)
    res = L.solve_system(ne)
    if res is None:
        return spark.createDataFrame([], schema)
    beta, inv, sigma2, _, p = res
    lv = levels.toPandas()
    out = []
    others = [f for f in factors if f != "year"]
    base = np.zeros(p)
    base[0] = 1.0
    for f in others:
        sub = lv[lv["factor"] == f]
        nlev = len(sub)
        for idx in sub["idx"].dropna():
            base[int(idx)] += 1.0 / nlev
    ylv = lv[lv["factor"] == "year"]
    for _, r in ylv.iterrows():
        # sum-to-zero intercept + year effect = treatment intercept + this
        # year's coefficient + the mean coefficient of every other factor
        c = base.copy()
        if not (r["idx"] is None or (isinstance(r["idx"], float) and math.isnan(r["idx"]))):
            c[int(r["idx"])] += 1.0
        eta = float(c @ beta)
        se = math.sqrt(max(float(c @ inv @ c) * sigma2, 0.0))
        out.append((int(r["level"]), float(2 ** eta), float(2 ** (eta - 1.96 * se)), float(2 ** (eta + 1.96 * se))))
    idx = spark.createDataFrame(out, "year int, index double, lower double, upper double")
    return idx.join(counts, "year").select("year", "n", "index", "lower", "upper")


def impute_missing_effort(spark: SparkSession, sf_dir: str, spp: str = TARGET_SPP) -> DataFrame:
    """Predict missing trawl effort per (gear, major) from log10 catch, depth
    zone, locality and vessel, fitted on events with known effort."""
    cur = current_catch(tables(spark, sf_dir))
    ev = FX.catch_effort(cur, spp, all_species=True)
    loc = FX.modal_value(cur.filter((F.col("source") == "trawl_log") & F.col("event_id").isNotNull()),
                         ["event_id"], "locality")
    ev = ev.join(loc, "event_id", "left").withColumn("zone", F.ceil(F.col("depth") / 50).cast("int"))
    by = ["gear", "major"]
    # fitting and predicting read the events several times: compute them once
    ev = stage(ev.select("event_id", *by, "depth", "zone", "locality", "vessel", "catch_kg", "effort_min"), "effort_events")
    fit_rows = ev.filter((F.col("effort_min") > 0) & (F.col("effort_min") <= 1440)
                         & (F.col("catch_kg") > 0) & F.col("depth").isNotNull())
    factors = ["zone", "locality", "vessel"]
    levels = L.level_index(fit_rows, by, factors, 1)
    lc = F.log10("catch_kg")
    feat = stage(L.with_features(fit_rows, by, [lc], factors, levels), "effort_features")
    coefs = L.fit_grouped(feat, by, F.log10("effort_min"))
    todo = ev.filter(F.col("effort_min").isNull() & (F.col("catch_kg") > 0))
    tfeat = L.with_features(todo, by, [lc], factors, levels)
    pred = L.predict(tfeat, by, coefs, "event_id")
    return pred.select("event_id", "gear", "major", F.pow(F.lit(10.0), F.col("eta")).alias("effort_pred"))
