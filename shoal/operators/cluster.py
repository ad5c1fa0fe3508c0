"""k-medoids clustering of grid cells by species composition (CLARA).

Share vectors are built on Spark.  Each restart draws a seeded sample of
cells (bounded by ``sample_cells``) and finds k medoids on it with a PAM
swap search in ``applyInPandas``; the candidate medoid sets (restarts x k
vectors, a bounded list) are then scored against every cell on Spark.  The
cheapest set is only a start: all cells take part in choosing better medoids
until the total distance no longer falls.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoal.session import ship_package, stage


def _pam(x: np.ndarray, k: int, rng: np.random.Generator, iters: int = 50) -> np.ndarray:
    """Indices of k medoids minimising summed Manhattan distance."""
    d = np.abs(x[:, None, :] - x[None, :, :]).sum(axis=2)
    n = len(x)
    k = min(k, n)
    med = [int(rng.integers(n))]
    while len(med) < k:
        near = d[:, med].min(axis=1)
        p = near / near.sum() if near.sum() > 0 else np.full(n, 1.0 / n)
        med.append(int(rng.choice(n, p=p)))
    med = np.array(med)
    cost = d[:, med].min(axis=1).sum()
    for _ in range(iters):
        improved = False
        for i in range(k):
            for cand in range(n):
                if cand in med:
                    continue
                trial = med.copy()
                trial[i] = cand
                c = d[:, trial].min(axis=1).sum()
                if c < cost - 1e-12:
                    med, cost, improved = trial, c, True
        if not improved:
            break
    return med


def nearest_medoid(vec: DataFrame, medoids: list[list[float]]) -> DataFrame:
    """Add each cell's ``cluster`` (from 1) and its Manhattan distance ``dist``."""
    far = [F.aggregate(F.zip_with("v", F.array(*[F.lit(float(z)) for z in m]), lambda a, b: F.abs(a - b)),
                       F.lit(0.0), lambda acc, z: acc + z) for m in medoids]
    return (vec.withColumn("_d", F.array(*far)).withColumn("dist", F.array_min("_d"))
            .withColumn("cluster", F.array_position("_d", F.col("dist")).cast("int")).drop("_d"))


def best_medoids(assigned: DataFrame) -> list[list[float]]:
    """The cell of each cluster with the least summed distance to all others.

    Manhattan distances add up by species, so running sums over the sorted
    shares of a species give every cell's total without comparing pairs.
    """
    shares = assigned.select("x0", "y0", "cluster", F.posexplode("v").alias("i", "s"))
    steps = shares.groupBy("cluster", "i", "s").agg(F.count(F.lit(1)).alias("n"))
    group = Window.partitionBy("cluster", "i")
    below = group.orderBy("s").rowsBetween(Window.unboundedPreceding, 0)
    n, total, s = F.col("n"), F.col("n") * F.col("s"), F.col("s")
    cost = s * (2 * F.sum(n).over(below) - F.sum(n).over(group)) + F.sum(total).over(group) - 2 * F.sum(total).over(below)
    costs = (shares.join(steps.select("cluster", "i", "s", cost.alias("cost")), ["cluster", "i", "s"])
             .groupBy("cluster", "x0", "y0").agg(F.sum("cost").alias("cost")))
    best = (costs.join(assigned.select("x0", "y0", "v"), ["x0", "y0"]).groupBy("cluster")
            .agg(F.min_by("v", F.struct("cost", "x0", "y0")).alias("v")))
    return [r["v"] for r in best.orderBy("cluster").collect()]  # one vector per cluster


def cluster_cells(cells: DataFrame, k: int = 8, min_presence: float = 0.1, restarts: int = 5,
                  sample_cells: int = 400, seed: int = 42) -> DataFrame:
    """Cells (x0, y0, spp, kg) -> (x0, y0, cluster, label)."""
    spark = cells.sparkSession
    per = cells.groupBy("x0", "y0", "spp").agg(F.sum("kg").alias("kg"))
    tot = per.groupBy("x0", "y0").agg(F.sum("kg").alias("_t")).filter(F.col("_t") > 0)
    per = per.join(tot, ["x0", "y0"]).withColumn("share", F.col("kg") / F.col("_t"))
    ncells = tot.count()
    pres = per.filter(F.col("kg") > 0).groupBy("spp").agg(F.count(F.lit(1)).alias("_n"))
    # the species list is bounded by the species table
    species = sorted(r["spp"] for r in pres.filter(F.col("_n") >= min_presence * ncells).collect())
    if not species or ncells == 0:
        return spark.createDataFrame([], "x0 double, y0 double, cluster int, label string")
    vec = per.groupBy("x0", "y0").agg(F.map_from_entries(F.collect_list(F.struct("spp", "share"))).alias("_m"))
    sp_arr = F.array(*[F.lit(s) for s in species])
    vec = vec.select("x0", "y0", F.transform(sp_arr, lambda s: F.coalesce(F.col("_m")[s], F.lit(0.0))).alias("v"))

    vec = stage(vec, "cell-shares")

    # seeded samples, one group per restart, bounded by sample_cells
    samples = (vec.withColumn("r", F.explode(F.sequence(F.lit(1), F.lit(restarts))))
               .withColumn("_h", F.xxhash64(F.lit(seed), "r", "x0", "y0")))
    w = Window.partitionBy("r").orderBy("_h")
    samples = samples.withColumn("_rk", F.row_number().over(w)).filter(F.col("_rk") <= sample_cells)
    ship_package(spark)

    def medoids(pdf: pd.DataFrame) -> pd.DataFrame:
        x = np.array(pdf["v"].tolist(), dtype=float)
        r = int(pdf["r"].iloc[0])
        idx = _pam(x, k, np.random.default_rng(seed * 1000 + r))
        return pd.DataFrame({"r": r, "cluster": np.arange(len(idx)) + 1, "v": [x[i].tolist() for i in idx]})

    cand = samples.select("r", "v").groupBy("r").applyInPandas(medoids, "r int, cluster int, v array<double>")
    # restarts x k vectors of len(species): bounded, attached as literals
    starts: dict[int, list] = {}
    for row in cand.orderBy("r", "cluster").collect():
        starts.setdefault(row["r"], []).append(row["v"])

    def total(medoids: list) -> float:
        return nearest_medoid(vec, medoids).agg(F.sum("dist")).first()[0]

    cost, best = min((total(m), r) for r, m in starts.items())
    medoids = starts[best]
    while (new_cost := total(better := best_medoids(nearest_medoid(vec, medoids)))) < cost * (1 - 1e-6):
        medoids, cost = better, new_cost
    assign = nearest_medoid(vec, medoids).select("x0", "y0", "cluster")
    means = (assign.join(vec, ["x0", "y0"])
             .select("cluster", F.posexplode("v").alias("i", "s"))
             .groupBy("cluster", "i").agg(F.avg("s").alias("s")))
    lab = means.groupBy("cluster").agg(F.min_by("i", F.struct(-F.col("s"), F.col("i"))).alias("i"))
    lab = lab.withColumn("label", sp_arr[F.col("i")]).select("cluster", "label")
    return assign.join(lab, "cluster").select("x0", "y0", "cluster", "label")
