"""Geometry edge cases and parameter recovery of the fits."""

import math

import numpy as np
import pytest
from shoal.operators import biology as B
from shoal.operators.spatial import convex_hulls, hull_area, points_in_polygons, polygon_edges, quadtree_cover
from shoal.plans.extra import catch_curve_mortality


def _square(pid, sid, x0, y0, x1, y1, label):
    pts = [(x0, y0), (x1, y0), (x1, y1), (x0, y1)]
    if sid == 2:
        pts = pts[::-1]
    return [(pid, sid, i + 1, float(x), float(y), label) for i, (x, y) in enumerate(pts)]


def test_points_in_polygons_boundary_and_hole(spark):
    # made-up polygons: area 1 is a 10x10 square with a hole, area 2 overlaps it
    v = (_square(1, 1, 0, 0, 10, 10, "A") + _square(1, 2, 4, 4, 6, 6, "A")
         + _square(2, 1, 8, 8, 12, 12, "B"))
    polys = spark.createDataFrame(v, "pid int, sid int, pos int, x double, y double, label string")
    pts = spark.createDataFrame([(1, 1.0, 1.0), (2, 10.0, 5.0), (3, 5.0, 5.0), (4, 4.0, 5.0),
                                 (5, 11.0, 11.0), (6, 9.0, 9.0), (7, 20.0, 20.0)],
                                "event_id long, x double, y double")
    got = {r["event_id"]: r["pid"] for r in points_in_polygons(pts, polys, cell=3.0).collect()}
    assert got == {1: 1, 2: 1, 4: 1, 5: 2, 6: 1}


def test_points_in_polygons_agree_with_edge_test_of_every_pair(spark):
    # made-up areas: stars whose boundaries cross many cells, each with a hole, and one far outside the first cells
    rng = np.random.default_rng(3)
    rows, rings = [], {}
    for pid, (cx, cy) in enumerate([(0.3, 0.2), (2.5, 1.0), (-3.0, -2.0), (100.0, 40.0)], 1):
        for sid, size in ((1, 3.0), (2, 0.7)):
            turn = np.linspace(0, 2 * np.pi, 24, endpoint=False)
            r = size * rng.uniform(0.6, 1.0, len(turn))
            rings[pid, sid] = list(zip((cx + r * np.cos(turn)).tolist(), (cy + r * np.sin(turn)).tolist(), strict=True))
            rows += [(pid, sid, i, x, y, f"area {pid}") for i, (x, y) in enumerate(rings[pid, sid])]

    def inside(x, y, ring):
        odd = False
        for (ax, ay), (bx, by) in zip(ring, ring[1:] + ring[:1], strict=True):
            if (ay > y) != (by > y) and x < (bx - ax) * (y - ay) / (by - ay) + ax:
                odd = not odd
        return odd

    xy = np.concatenate([rng.uniform(-7, 7, (3000, 2)), rng.uniform((96, 36), (104, 44), (500, 2))]).tolist()
    want = {}
    for i, (x, y) in enumerate(xy):
        pids = [p for p in (1, 2, 3, 4) if inside(x, y, rings[p, 1]) and not inside(x, y, rings[p, 2])]
        if pids:
            want[i] = (pids[0], f"area {pids[0]}")
    vertices = spark.createDataFrame(rows, "pid int, sid int, pos int, x double, y double, label string")
    points = spark.createDataFrame([(i, x, y) for i, (x, y) in enumerate(xy)] + [(-1, None, 0.0)], "event_id long, x double, y double")
    got = {r[0]: (r[1], r[2]) for r in points_in_polygons(points, vertices).collect()}
    assert len(want) > 500 and got == want

    cover = quadtree_cover(polygon_edges(vertices), 4.0, 6).groupBy("whole").count()
    assert dict(cover.collect())[True] > 100
    assert points_in_polygons(points, vertices.limit(0)).count() == 0


def test_convex_hull_square(spark):
    pts = [("a", float(x), float(y)) for x in range(5) for y in range(5)]
    df = spark.createDataFrame(pts, "spp string, x double, y double")
    h = hull_area(convex_hulls(df.repartition(4), "spp"), "spp").collect()[0]
    assert h["hull_vertices"] == 4 and math.isclose(h["area"], 16.0)


def test_growth_fit_on_spark(spark):
    rows = []
    sid = 0
    for sex in (1, 2):
        for a in range(1, 16):
            for e in (-1.0, 1.0):
                sid += 1
                rows.append((sid, "417", sex, a, 50 * (1 - math.exp(-0.3 * a)) + e))
    fish = spark.createDataFrame(rows, "specimen_id long, spp string, sex int, age int, len double")
    fits = {r["sex"]: r for r in B.von_bertalanffy(fish).collect()}
    assert fits[1]["converged"] and math.isclose(fits[1]["linf"], 50, rel_tol=0.02)


def test_ageing_cv_fill(spark):
    # made-up precision reads: ages 1 and 10 have pairs, 2..9 are filled
    pairs = spark.createDataFrame([(1, 1), (1, 2), (10, 9), (10, 12)], "primary_age int, precision_age int")
    cv = {r["age"]: r for r in B.ageing_cv(pairs, amax=12).collect()}
    assert cv[1]["cv"] >= 0.25 and not cv[1]["filled"]
    assert cv[5]["filled"] and cv[5]["n"] == 0
    assert math.isclose(cv[8]["cv"], (cv[1]["cv"] + cv[10]["cv"]) / 2)
    assert cv[12]["cv"] == cv[10]["cv"]
    assert all(r["cv"] >= 0.25 for a, r in cv.items() if a <= 6)


def test_catch_curve_likelihood_names(spark, data_dir):
    with pytest.raises(ValueError, match="dirichlet"):
        catch_curve_mortality(spark, f"{data_dir}/sf0.001", likelihood="normal")
