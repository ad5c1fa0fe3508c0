"""Ordinary least squares with factor effects, by normal equations.

Spark aggregates X'X, X'y, y'y and n per model group (one row per pair of
non-zero features, so the aggregate is bounded by the number of parameters
squared, not by the data).  Each group is solved in ``applyInPandas``.
Factors use treatment coding (first sorted level as base); sum-to-zero
effects are derived from it afterwards.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoal.session import ship_package


def level_index(df: DataFrame, by: Sequence[str], factors: Sequence[str], n_numeric: int) -> DataFrame:
    """(by..., factor, level, idx, pos, nlev): column index of each non-base
    level (idx null for the base), in factor order after the intercept (0)
    and ``n_numeric`` covariates (1..n_numeric).  Levels are ordered
    numerically when they are numbers."""
    parts = []
    for k, f in enumerate(factors):
        parts.append(df.select(*by, F.lit(k).alias("fk"), F.lit(f).alias("factor"),
                               F.col(f).cast("string").alias("level"),
                               F.col(f).try_cast("double").alias("_num")).distinct())
    lv = parts[0]
    for p in parts[1:]:
        lv = lv.unionByName(p)
    w = Window.partitionBy(*by, "factor").orderBy(F.col("_num").asc_nulls_last(), "level")
    lv = lv.withColumn("pos", F.row_number().over(w))
    sizes = lv.groupBy(*by, "fk").agg((F.max("pos") - 1).alias("_sz"))
    cum = Window.partitionBy(*by).orderBy("fk").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumn("_off", F.coalesce(F.sum("_sz").over(cum), F.lit(0)) + 1 + n_numeric)
    lv = lv.join(sizes, [*by, "fk"])
    lv = lv.withColumn("idx", F.when(F.col("pos") > 1, F.col("_off") + F.col("pos") - 2))
    return lv.select(*by, "factor", "level", "idx", "pos", (F.col("_sz") + 1).alias("nlev"))


def with_features(df: DataFrame, by: Sequence[str], numerics: Sequence[Column], factors: Sequence[str],
                  levels: DataFrame) -> DataFrame:
    """Adds ``_feat`` = array of (i, v): intercept, covariates, and one entry
    per factor whose level is known and not the base (unseen levels add
    nothing)."""
    out = df
    for f in factors:
        lk = levels.filter(F.col("factor") == f).select(*by, F.col("level").alias(f"_l_{f}"),
                                                        F.col("idx").alias(f"_i_{f}"))
        out = out.withColumn(f"_l_{f}", F.col(f).cast("string")).join(lk, [*by, f"_l_{f}"], "left")
    items = [F.struct(F.lit(0).alias("i"), F.lit(1.0).alias("v"))]
    items += [F.struct(F.lit(k + 1).alias("i"), c.cast("double").alias("v")) for k, c in enumerate(numerics)]
    items += [F.when(F.col(f"_i_{f}").isNotNull(), F.struct(F.col(f"_i_{f}").cast("int").alias("i"),
                                                           F.lit(1.0).alias("v"))) for f in factors]
    out = out.withColumn("_feat", F.array_compact(F.array(*items)))
    return out.drop(*[f"_l_{f}" for f in factors], *[f"_i_{f}" for f in factors])


def normal_equations(feat: DataFrame, by: Sequence[str], y: Column) -> DataFrame:
    """Long table (by..., kind, i, j, val) with kind 'xx' (X'X), 'xy' (X'y),
    'yy' (y'y, i=j=-1) and 'n' (row count, i=j=-1)."""
    f = feat.select(*by, "_feat", y.cast("double").alias("_y"))
    xx = (f.select(*by, F.explode("_feat").alias("a"), "_feat")
          .select(*by, "a", F.explode("_feat").alias("b"))
          .groupBy(*by, F.col("a.i").alias("i"), F.col("b.i").alias("j"))
          .agg(F.sum(F.col("a.v") * F.col("b.v")).alias("val")).withColumn("kind", F.lit("xx")))
    xy = (f.select(*by, F.explode("_feat").alias("a"), "_y")
          .groupBy(*by, F.col("a.i").alias("i")).agg(F.sum(F.col("a.v") * F.col("_y")).alias("val"))
          .withColumn("j", F.lit(-1)).withColumn("kind", F.lit("xy")))
    yy = f.groupBy(*by).agg(F.sum(F.col("_y") * F.col("_y")).alias("val"), F.count(F.lit(1)).cast("double").alias("_n"))
    yy1 = yy.select(*by, F.lit(-1).alias("i"), F.lit(-1).alias("j"), "val", F.lit("yy").alias("kind"))
    n1 = yy.select(*by, F.lit(-1).alias("i"), F.lit(-1).alias("j"), F.col("_n").alias("val"), F.lit("n").alias("kind"))
    return xx.unionByName(xy).unionByName(yy1).unionByName(n1)


def solve_system(pdf: pd.DataFrame):
    """Least-squares solution from a group's normal-equation rows.

    Returns (beta, cov_unscaled, sigma2, n, p) or None when the group has
    fewer rows than parameters or a singular system."""
    p = int(max(pdf["i"].max(), pdf["j"].max())) + 1
    xtx = np.zeros((p, p))
    xty = np.zeros(p)
    yy = n = 0.0
    for kind, i, j, v in pdf[["kind", "i", "j", "val"]].itertuples(index=False):
        if kind == "xx":
            xtx[int(i), int(j)] = v
        elif kind == "xy":
            xty[int(i)] = v
        elif kind == "yy":
            yy = v
        else:
            n = v
    if n < p:
        return None
    try:
        inv = np.linalg.pinv(xtx)
    except np.linalg.LinAlgError:
        return None
    beta = inv @ xty
    rss = max(yy - beta @ xty, 0.0)
    sigma2 = rss / (n - p) if n > p else 0.0
    return beta, inv, sigma2, n, p


def solve_sparse(i: np.ndarray, j: np.ndarray, xx: np.ndarray, xy: np.ndarray, tolerance: float = 1e-13) -> np.ndarray:
    """Least-squares coefficients from the non-zero entries of X'X, by conjugate gradients.

    Each row has one level of every factor, so X'X has few entries beside each
    level, and memory grows with the pairs of levels seen, not with their number
    squared.  Starting at zero gives the smallest solution where the levels do not
    determine one.
    """
    n = len(xy)
    beta, rest = np.zeros(n), xy.copy()
    way, size = rest.copy(), float(rest @ rest)
    enough = size * tolerance ** 2
    for _ in range(20 * n):
        if size <= enough:
            break
        moved = np.bincount(i, xx * way[j], minlength=n)
        step = size / float(way @ moved)
        beta += step * way
        rest -= step * moved
        size, before = float(rest @ rest), size
        way = rest + size / before * way
    return beta


def fit_grouped(feat: DataFrame, by: Sequence[str], y: Column) -> DataFrame:
    """Coefficients (by..., i, coef) of a separate OLS per group; none for
    groups with fewer rows than parameters."""
    ne = normal_equations(feat, by, y)
    ship_package(feat.sparkSession)
    keys = list(by)

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        xx, xy = pdf[pdf["kind"] == "xx"], pdf[pdf["kind"] == "xy"]
        p = int(pdf["i"].max()) + 1
        if pdf.loc[pdf["kind"] == "n", "val"].iloc[0] < p:
            return pd.DataFrame(columns=[*keys, "i", "coef"])
        right = np.bincount(xy["i"], xy["val"], minlength=p)
        out = pd.DataFrame({"i": np.arange(p), "coef": solve_sparse(xx["i"].to_numpy(), xx["j"].to_numpy(), xx["val"].to_numpy(), right)})
        for k in keys:
            out.insert(0, k, pdf[k].iloc[0])
        return out[[*keys, "i", "coef"]]

    schema = ", ".join([f"{k} {dict(feat.dtypes)[k]}" for k in keys] + ["i int", "coef double"])
    return ne.groupBy(*keys).applyInPandas(solve, schema)


def predict(feat: DataFrame, by: Sequence[str], coefs: DataFrame, key: str) -> DataFrame:
    """Linear predictor per row: sum of coef x value over its features."""
    e = feat.select(key, *by, F.explode("_feat").alias("f")).select(key, *by, F.col("f.i").alias("i"), F.col("f.v").alias("v"))
    j = e.join(coefs, [*by, "i"])
    return j.groupBy(key, *by).agg(F.sum(F.col("coef") * F.col("v")).alias("eta"))
