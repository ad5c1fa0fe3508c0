"""Predicted trawl effort on tows whose effort follows the model exactly."""

import datetime
import itertools

import pytest

from shoal.plans.models import impute_missing_effort
from shoal.sources.tables import schema_of

ZONE, LOCALITY, VESSEL = {1: 0.0, 2: 0.2}, {7: 0.0, 8: -0.1}, {"anna": 0.0, "bess": 0.3, "cora": 0.0}


def minutes(catch, zone, locality, vessel):
    return 10 * catch ** 0.25 * 10 ** (ZONE[zone] + LOCALITY[locality] + VESSEL[vessel])


def test_missing_effort_is_recovered(spark, tmp_path):
    # tows made up for this test; cora never reports effort, so it counts like the first vessel
    tows = [(c, *levels) for c, levels in zip(itertools.cycle([20.0, 55.0, 130.0, 410.0, 900.0]),
                                              itertools.product(ZONE, LOCALITY, ["anna", "bess"] * 3), strict=False)]
    missing = [(77.0, 2, 8, "bess"), (300.0, 1, 7, "cora"), (300.0, 2, 7, "anna")]
    rows = []
    for i, (catch, zone, locality, vessel) in enumerate(tows + missing):
        known = minutes(catch, zone, locality, vessel) if i < len(tows) else None
        row = dict.fromkeys(schema_of("catch_records").names) | {
            "record_id": i, "event_id": i, "trip_id": 1, "source": "trawl_log", "vessel": vessel, "spp": "417", "gear": 1, "major": 3,
            "sector": "trawl", "date": datetime.date(2001, 5, 1), "entered_ts": datetime.datetime(2001, 6, 1), "locality": locality,
            "depth": 50.0 * zone - 10, "effort_min": known, "landed": catch, "unit": "kg"}
        rows.append(tuple(row.values()))
    spark.createDataFrame(rows, schema_of("catch_records")).write.parquet(str(tmp_path / "catch_records.parquet"))
    got = {r["event_id"]: r["effort_pred"] for r in impute_missing_effort(spark, str(tmp_path)).collect()}
    assert got == {len(tows) + k: pytest.approx(minutes(*m), rel=1e-6) for k, m in enumerate(missing)}
