"""Kendall tau-b against a brute-force count over all pairs."""

import math

import numpy as np
import pandas as pd
import pytest
from creditlens.plans.screening import rank_agreement
from creditlens.sources.schema import BUILDING_MEASURES
from tests.helpers import data_dir


def brute_tau_b(x, y):
    """All-pairs tau-b and its normal-approximation two-sided p."""
    x, y = np.asarray(x, float), np.asarray(y, float)
    n = len(x)
    if n < 2:
        return None, None
    dx = np.sign(x[:, None] - x[None, :])
    dy = np.sign(y[:, None] - y[None, :])
    iu = np.triu_indices(n, 1)
    s = float((dx * dy)[iu].sum())
    tot = n * (n - 1) / 2
    tx = pd.Series(x).value_counts().to_numpy().astype(float)
    ty = pd.Series(y).value_counts().to_numpy().astype(float)
    xt, yt = (tx * (tx - 1) / 2).sum(), (ty * (ty - 1) / 2).sum()
    if xt == tot or yt == tot:
        return None, None
    tau = s / math.sqrt(tot - xt) / math.sqrt(tot - yt)
    m = n * (n - 1.0)
    var = ((m * (2 * n + 5) - (tx * (tx - 1) * (2 * tx + 5)).sum()
            - (ty * (ty - 1) * (2 * ty + 5)).sum()) / 18
           + 2 * xt * yt / m
           + ((tx * (tx - 1) * (tx - 2)).sum() * (ty * (ty - 1) * (ty - 2)).sum()
              / (9 * m * (n - 2)) if n > 2 else 0.0))
    p = math.erfc(abs(s / math.sqrt(var)) / math.sqrt(2.0))
    return max(-1.0, min(1.0, tau)), p


def test_rank_agreement_matches_all_pairs(spark):
    base = data_dir("sf0.01")
    got = rank_agreement(spark, base).toPandas()
    assert list(got.columns) == ["measure", "pair", "tau_b", "p", "p_adj"]
    assert len(got) == 3 * len(BUILDING_MEASURES)
    t = pd.read_parquet(f"{base}/application_train.parquet")
    for r in got.itertuples(index=False):
        cols = [f"{r.measure}_{s}" for s in ("avg", "mode", "medi")]
        part = t[cols].dropna()
        a, b = r.pair.split("-")
        tau, p = brute_tau_b(part[f"{r.measure}_{a}"], part[f"{r.measure}_{b}"])
        assert r.tau_b == pytest.approx(tau, rel=1e-9)
        assert r.p == pytest.approx(p, rel=1e-6, abs=1e-300)
        assert r.p_adj == pytest.approx(min(1.0, p * len(BUILDING_MEASURES)), rel=1e-6, abs=1e-300)
