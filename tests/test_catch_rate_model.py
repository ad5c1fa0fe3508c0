"""The catch-rate index against a dense least-squares fit of the same events."""

import numpy as np
import pandas as pd
import pytest

from shoal.plans.catch import catch_effort_per_tow
from shoal.plans.models import cpue_standardisation

FACTORS = ["year", "month", "zone", "major", "vessel"]


def contrasts(levels: pd.Series) -> np.ndarray:
    """Sum-to-zero columns: the last level is minus all others."""
    codes, names = pd.factorize(levels, sort=True)
    return np.vstack([np.eye(len(names) - 1), -np.ones(len(names) - 1)])[codes]


def test_index_equals_dense_fit(spark, data_dir):
    d = catch_effort_per_tow(spark, f"{data_dir}/sf0.01").toPandas()
    d = d[(d.effort_min > 0) & (d.effort_min <= 1440) & (d.catch_kg > 0) & d.depth.notna()]
    share = d.groupby("vessel").catch_kg.sum() / d.catch_kg.sum()
    d = d[d.vessel.isin(share.index[share >= 0.03])]
    day = pd.to_datetime(d.date)
    d = d.assign(year=day.dt.year, month=day.dt.month, zone=np.ceil(d.depth / 50))
    d = d[np.all([d.groupby(f)[f].transform("size") >= 10 for f in FACTORS[1:]], axis=0)]
    x = np.hstack([np.ones((len(d), 1))] + [contrasts(d[f]) for f in FACTORS])
    y = np.log2(d.catch_kg / (d.effort_min / 60)).to_numpy()
    beta, _, rank, _ = np.linalg.lstsq(x, y, rcond=None)
    assert rank == x.shape[1]
    variance = np.sum((y - x @ beta) ** 2) / (len(y) - rank) * np.linalg.inv(x.T @ x)
    years = np.sort(d.year.unique())
    to_year = np.zeros((len(years), x.shape[1]))
    to_year[:, 0] = 1
    to_year[:, 1:len(years)] = contrasts(pd.Series(years))
    level, error = to_year @ beta, np.sqrt(np.diag(to_year @ variance @ to_year.T))

    got = cpue_standardisation(spark, f"{data_dir}/sf0.01").toPandas().sort_values("year")
    assert got.year.tolist() == years.tolist()
    assert got.n.tolist() == d.groupby("year").size().tolist()
    assert got["index"].to_numpy() == pytest.approx(2 ** level, rel=1e-6)
    assert got.lower.to_numpy() == pytest.approx(2 ** (level - 1.96 * error), rel=1e-6)
    assert got.upper.to_numpy() == pytest.approx(2 ** (level + 1.96 * error), rel=1e-6)
