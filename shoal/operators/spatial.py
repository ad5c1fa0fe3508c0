"""Spatial operators: points in polygons (with holes and boundaries),
convex hulls, grid cells and cell areas.

Polygons come as a vertex table and are covered with quadtree cells.  Points
join to polygons by an equi-join on the cell; where a boundary runs through
it, an exact ray-casting test runs as a SQL higher-order function over the
polygon's edges.  No point is compared with every polygon.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoal.session import ship_package, stage

KM_PER_DEG_LON = 111.32
KM_PER_DEG_LAT = 110.574
EPS = 1e-9


def polygon_edges(vertices: DataFrame) -> DataFrame:
    """(pid, label, outer, holes): each polygon's rings as arrays of edges, in
    vertex order and closed from the last vertex to the first.  Ring 1 is the
    outline, all others are holes."""
    rings = vertices.groupBy("pid", "sid").agg(
        F.first("label", ignorenulls=True).alias("label"),
        F.array_sort(F.collect_list(F.struct("pos", "x", "y"))).alias("_v"))
    rings = rings.withColumn("edges", F.expr(
        "transform(_v, (v, i) -> named_struct('ax', v.x, 'ay', v.y, 'bx', _v[(i + 1) % size(_v)].x, 'by', _v[(i + 1) % size(_v)].y))"))
    return rings.groupBy("pid").agg(
        F.first(F.when(F.col("sid") == 1, F.col("label")), ignorenulls=True).alias("label"),
        F.collect_list(F.when(F.col("sid") == 1, F.col("edges"))).alias("outer"),
        F.collect_list(F.when(F.col("sid") != 1, F.col("edges"))).alias("holes"))


def _near(edges: np.ndarray, x0: float, y0: float, size: float) -> np.ndarray:
    """Edges (ax, ay, bx, by) with a point in or on a square cell."""
    x0, y0, x1, y1 = x0 - EPS, y0 - EPS, x0 + size + EPS, y0 + size + EPS
    ax, ay, bx, by = edges.T
    side = [(bx - ax) * (y - ay) - (by - ay) * (x - ax) for x in (x0, x1) for y in (y0, y1)]
    apart = (np.min(side, axis=0) > EPS) | (np.max(side, axis=0) < -EPS)  # the cell lies on one side of the line
    beside = (np.maximum(ax, bx) < x0) | (np.minimum(ax, bx) > x1) | (np.maximum(ay, by) < y0) | (np.minimum(ay, by) > y1)
    return ~(apart | beside)


def _surrounds(edges: np.ndarray, x: float, y: float) -> bool:
    ax, ay, bx, by = edges[(edges[:, 1] > y) != (edges[:, 3] > y)].T
    return bool(np.count_nonzero(x < (bx - ax) * (y - ay) / (by - ay) + ax) % 2)


def quadtree_cover(polygons: DataFrame, cell: float, levels: int) -> DataFrame:
    """(pid, level, cx, cy, whole): square cells that cover each polygon.

    Cells start with sides of ``cell`` degrees.  One that no edge meets is
    ``whole`` if it lies in the polygon and left out otherwise; any other is
    quartered, until ``levels`` sizes are used up.
    """
    ship_package(polygons.sparkSession)

    def cover(pdf: pd.DataFrame) -> pd.DataFrame:
        row = pdf.iloc[0]
        rings = [(True, r) for r in row["outer"]] + [(False, r) for r in row["holes"]]
        rings = [(outer, np.array([[e["ax"], e["ay"], e["bx"], e["by"]] for e in r], float)) for outer, r in rings]
        found: list[tuple[int, int, int, bool]] = []
        outline = [r for outer, r in rings if outer]
        if outline:
            edges, xy = np.concatenate([r for _, r in rings]), np.concatenate(outline)
            x0, y0 = np.floor((xy[:, :2].min(axis=0) - EPS) / cell).astype(int)
            x1, y1 = np.floor((xy[:, :2].max(axis=0) + EPS) / cell).astype(int)
            todo = [(0, cx, cy, edges) for cx in range(x0, x1 + 1) for cy in range(y0, y1 + 1)]
            while todo:
                level, cx, cy, edges = todo.pop()
                size = cell / 2 ** level
                edges = edges[_near(edges, cx * size, cy * size, size)]
                if not len(edges):
                    centre = (cx + 0.5) * size, (cy + 0.5) * size
                    if all(_surrounds(r, *centre) == outer for outer, r in rings):
                        found.append((level, cx, cy, True))
                elif level == levels - 1:
                    found.append((level, cx, cy, False))
                else:
                    todo += [(level + 1, 2 * cx + i, 2 * cy + j, edges) for i in (0, 1) for j in (0, 1)]
        out = pd.DataFrame(found, columns=["level", "cx", "cy", "whole"])
        out.insert(0, "pid", row["pid"])
        return out

    kind = polygons.schema["pid"].dataType.simpleString()
    return polygons.groupBy("pid").applyInPandas(cover, f"pid {kind}, level int, cx long, cy long, whole boolean")


#: Whether a point is inside a ring by the even-odd rule, and whether it is on an edge.
_INSIDE = ("aggregate(r, false, (odd, e) -> odd != ((e.ay > _py) != (e.by > _py) and "
           "_px < try_divide((e.bx - e.ax) * (_py - e.ay), e.by - e.ay) + e.ax))")
_ON_EDGE = (f"exists(r, e -> abs((e.bx - e.ax) * (_py - e.ay) - (e.by - e.ay) * (_px - e.ax)) <= {EPS} and "
            f"_px between least(e.ax, e.bx) - {EPS} and greatest(e.ax, e.bx) + {EPS} and "
            f"_py between least(e.ay, e.by) - {EPS} and greatest(e.ay, e.by) + {EPS})")


def points_in_polygons(points: DataFrame, vertices: DataFrame, key: str = "event_id",
                       x: str = "x", y: str = "y", cell: float = 4.0, levels: int = 6,
                       pids: Sequence[int] | None = None) -> DataFrame:
    """The lowest-pid polygon containing each point (boundary inside; a
    point strictly inside a hole is outside; on a hole's edge it is inside).
    Returns (key, pid, label) for points with a match.

    Points meet polygons in the cells of a quadtree.  Those in a cell that lies
    wholly in a polygon are matched as they are; only points in cells on a
    boundary are tested against its edges.
    """
    v = vertices if pids is None else vertices.filter(F.col("pid").isin(list(pids)))
    polygons = polygon_edges(v)
    cover = stage(quadtree_cover(polygons, cell, levels), "polygon-cells")
    cells = [F.struct(F.lit(i).alias("level"), F.floor(F.col("_px") / (cell / 2 ** i)).alias("cx"),
                      F.floor(F.col("_py") / (cell / 2 ** i)).alias("cy")) for i in range(levels)]
    p = points.select(key, F.col(x).alias("_px"), F.col(y).alias("_py")).select("*", F.inline(F.array(*cells)))
    tested = F.expr(f"exists(outer, r -> {_INSIDE} or {_ON_EDGE}) and not exists(holes, r -> {_INSIDE} and not {_ON_EDGE})")
    hit = p.join(cover, ["level", "cx", "cy"]).join(polygons, "pid").filter(F.when(F.col("whole"), True).otherwise(tested))
    return hit.groupBy(key).agg(F.min_by(F.struct("pid", "label"), F.col("pid")).alias("_m")) \
        .select(key, F.col("_m.pid").alias("pid"), F.col("_m.label").alias("label"))


def _hull(points: np.ndarray) -> np.ndarray:
    """Monotone-chain convex hull; collinear edge points are dropped."""
    pts = np.unique(points, axis=0)
    if len(pts) < 3:
        return pts
    pts = pts[np.lexsort((pts[:, 1], pts[:, 0]))]

    def cross(o, a, b):
        return (a[0] - o[0]) * (b[1] - o[1]) - (a[1] - o[1]) * (b[0] - o[0])

    lower, upper = [], []
    for pt in pts:
        while len(lower) >= 2 and cross(lower[-2], lower[-1], pt) <= 0:
            lower.pop()
        lower.append(pt)
    for pt in pts[::-1]:
        while len(upper) >= 2 and cross(upper[-2], upper[-1], pt) <= 0:
            upper.pop()
        upper.append(pt)
    return np.array(lower[:-1] + upper[:-1])


def convex_hulls(points: DataFrame, by: str, x: str = "x", y: str = "y") -> DataFrame:
    """Hull vertices per group.

    Each input partition keeps one partial hull per group, merged batch by
    batch; only the vertices of partial hulls are shuffled and joined to the
    whole hull."""
    ship_package(points.sparkSession)
    schema = f"{by} string, x double, y double"

    def merged(pdf: pd.DataFrame) -> pd.DataFrame:
        h = _hull(pdf[["x", "y"]].to_numpy(float))
        return pd.DataFrame({by: pdf[by].iloc[0], "x": h[:, 0] if len(h) else [], "y": h[:, 1] if len(h) else []})

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = pd.DataFrame({by: [], "x": [], "y": []})
        for pdf in batches:
            rows = pd.concat([held, pdf]) if len(held) else pdf
            held = pd.concat([merged(g) for _, g in rows.groupby(by, dropna=False)]) if len(rows) else held
        if len(held):
            yield held

    p = points.select(F.col(by).cast("string").alias(by), F.col(x).alias("x"), F.col(y).alias("y"))
    return p.mapInPandas(partial, schema).groupBy(by).applyInPandas(merged, schema)


def hull_area(hulls: DataFrame, by: str) -> DataFrame:
    """Vertex count and shoelace area of each hull (vertices in order)."""
    ship_package(hulls.sparkSession)

    def area(pdf: pd.DataFrame) -> pd.DataFrame:
        h = _hull(pdf[["x", "y"]].to_numpy(float))
        a = 0.0
        if len(h) >= 3:
            xs, ys = h[:, 0], h[:, 1]
            a = 0.5 * abs(float(np.dot(xs, np.roll(ys, -1)) - np.dot(ys, np.roll(xs, -1))))
        return pd.DataFrame({by: [pdf[by].iloc[0]], "hull_vertices": [len(h)], "area": [a]})

    return hulls.groupBy(by).applyInPandas(area, f"{by} string, hull_vertices long, area double")


def area_in_hulls(hulls: DataFrame, cells: DataFrame, by: str) -> DataFrame:
    """Summed ``area`` of the cells (x, y, area) whose centre lies in or on each convex hull.

    A hull covers one stretch of every row of cells.  Areas are added up along
    each row once, and the two ends of a stretch are looked up in these sums, so
    no cell is compared with every hull.  Hulls without a centre have no row.
    """
    ship_package(hulls.sparkSession)

    def sides(pdf: pd.DataFrame) -> pd.DataFrame:
        h = _hull(pdf[["x", "y"]].to_numpy(float))
        n = np.roll(h, -1, axis=0)
        return pd.DataFrame({by: pdf[by].iloc[0], "ax": h[:, 0], "ay": h[:, 1], "bx": n[:, 0], "by_": n[:, 1]})

    edges = hulls.groupBy(by).applyInPandas(sides, f"{by} string, ax double, ay double, bx double, by_ double")
    low, high = F.least("ay", "by_") - EPS, F.greatest("ay", "by_") + EPS
    edges = edges.withColumn("_band", F.explode(F.sequence(F.floor(low), F.floor(high))))
    lines = cells.select("y").distinct().withColumn("_band", F.floor("y"))
    flat = F.abs(F.col("ay") - F.col("by_")) <= EPS
    at = F.col("ax") + (F.col("bx") - F.col("ax")) * F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.try_divide(F.col("y") - F.col("ay"), F.col("by_") - F.col("ay"))))
    ends = (edges.join(lines, "_band").filter(F.col("y").between(low, high))
            .groupBy(by, "y").agg(F.min(F.when(flat, F.least("ax", "bx")).otherwise(at)).alias("west"),
                                  F.max(F.when(flat, F.greatest("ax", "bx")).otherwise(at)).alias("east")))
    # sums up to a place: a hull's west end counts before a centre there, its east end after
    looked_up = ends.select(by, "y", F.explode(F.array(
        F.struct((F.col("west") - EPS).alias("x"), F.lit(-1.0).alias("sign")), F.struct((F.col("east") + EPS).alias("x"), F.lit(1.0).alias("sign")))).alias("e")
    ).select(by, "y", "e.x", "e.sign")
    row = Window.partitionBy("y").orderBy("x").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    sums = looked_up.unionByName(cells.select("x", "y", "area"), allowMissingColumns=True).withColumn("_sum", F.coalesce(F.sum("area").over(row), F.lit(0.0)))
    return sums.filter(F.col("sign").isNotNull()).groupBy(by).agg(F.sum(F.col("sign") * F.col("_sum")).alias("area"))


def grid_cell(x: str = "x", y: str = "y", dx: float = 0.1, dy: float = 0.075):
    """Cell origin (x0, y0) of a regular longitude/latitude grid."""
    x0 = F.floor(F.col(x) / dx) * dx
    y0 = F.floor(F.col(y) / dy) * dy
    return F.round(x0, 6).alias("x0"), F.round(y0, 6).alias("y0")
