"""Nearest-row joins, sea areas in hulls and observers' logs against plain Python."""

import datetime as dt
import random

import pytest

from shoal.operators.relational import nearest_row
from shoal.operators.spatial import area_in_hulls
from shoal.plans.observers import RAW_LOG, clean_observer_log


@pytest.mark.parametrize("width", [3.0, 50.0, 1e6])  # many small blocks, a few, one
def test_nearest_row_brute_force(spark, width):
    r = random.Random(1)
    key = [1, 1, 1, 2, 3, None]
    rows = [(i, r.choice(key), r.choice([None, *range(0, 300, 7)])) for i in range(300)]
    known = [(i, r.choice(key[:5]) if i % 9 else None, r.choice([None, *range(0, 300, 11)])) for i in range(60)]
    known = [k for k in known if k[1] != 3]
    got = nearest_row(spark.createDataFrame(rows, "id int, k int, t long"), spark.createDataFrame(known, "c int, k int, t long"),
                      ["k"], "t", ["c"], width).collect()
    assert len(got) == len(rows)
    for x in got:
        near = [(abs(t - x["t"]), t, c) for c, k, t in known if None not in (k, t, x["t"]) and k == x["k"]]
        want = min(near)[1:] if near else None
        assert (tuple(x["nearest"]) if x["nearest"] else None) == want


def test_area_in_hulls_brute_force(spark):
    r = random.Random(2)
    cells = [(x / 4, y / 4, r.random()) for x in range(-8, 9) for y in range(-8, 9) if r.random() < 0.8]
    shapes = {"square": [(-1, -1), (1, -1), (1, 1), (-1, 1)], "edge": [(0, 0), (1, 1), (2, 0)], "thin": [(0.1, 0.1), (0.12, 0.2), (0.2, 0.12)],
              "odd": [(-1.9, 0.3), (0.4, -1.7), (1.6, 0.9), (0.2, 1.8)]}
    points = [(k, float(x), float(y)) for k, shape in shapes.items() for x, y in shape]

    def inside(x, y, shape):
        turns = [(bx - ax) * (y - ay) - (by - ay) * (x - ax) for (ax, ay), (bx, by) in zip(shape, shape[1:] + shape[:1], strict=True)]
        return min(turns) >= -1e-12 or max(turns) <= 1e-12

    want = {k: sum(a for x, y, a in cells if inside(x, y, shape)) for k, shape in shapes.items()}
    got = area_in_hulls(spark.createDataFrame(points, "k string, x double, y double"), spark.createDataFrame(cells, "x double, y double, area double"), "k")
    got = {g["k"]: g["area"] for g in got.collect()}
    assert {k: got.get(k, 0.0) for k in want} == {k: pytest.approx(v, abs=1e-9) for k, v in want.items()}
    assert want["thin"] == 0


def test_observer_log_lines(spark):
    # made-up log lines
    day = dt.date(2001, 2, 3)
    end = (None, None, None, None)
    lines = [
        (1, day, 50.0, 30.0, 128.0, 6.0, 50.0, 36.0, 128.0, 12.0, " Deep Shelf : 100 - 200.5 M ", "saw LOGBOOK  trip 12, fine"),
        (2, day, 50.0, 30.0, 128.0, 6.0, *end, "Shelf:100-200fm", "logbook trip 13"),
        (3, day, None, 30.0, 128.0, None, 50.0, 36.0, 128.0, 12.0, "Shelf:100-m", "logbook trip unknown, hail 12"),
        (4, None, *end, *end, ":100-200m", "logbook trip 99999999999999999999"),
        (5, None, *end, *end, None, None)]
    trips = spark.createDataFrame([(12, "harvest_log"), (12, "harvest_log"), (13, "dockside")], "trip_id long, source string")
    got = [tuple(r) for r in clean_observer_log(spark.createDataFrame(lines, RAW_LOG), trips).orderBy("log_id").collect()]
    near = pytest.approx
    assert got == [
        (1, day, near(-128.15), near(50.55), "Deep Shelf", 100.0, 200.5, 12, True),
        (2, day, near(-128.1), near(50.5), "Shelf", near(182.88), near(365.76), 13, False),
        (3, day, near(-128.2), near(50.6), None, None, None, None, False),
        (4, None, None, None, None, None, None, None, False),
        (5, None, None, None, None, None, None, None, False)]
