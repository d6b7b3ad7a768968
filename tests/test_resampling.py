"""Resampled error ranges against a plain bootstrap, row by row."""

from __future__ import annotations

import numpy as np
import pytest

from adsift.operators.resampling import compare_auc


def plain_auc(score, label, weight) -> float:
    pos, neg = label == 1, label == 0
    won = (score[pos][:, None] > score[neg]) + 0.5 * (score[pos][:, None] == score[neg])
    return float((won * weight[pos][:, None] * weight[neg]).sum() / (weight[pos].sum() * weight[neg].sum()))


def test_ranges_equal_a_plain_bootstrap(spark):
    rng = np.random.default_rng(5)
    label = (rng.random(600) < 0.1).astype(int)
    model, history = rng.normal(size=600) + label, np.round(np.maximum(0, rng.normal(size=600) + label / 2), 1)
    rows = spark.createDataFrame([(i, float(m), float(h), int(y)) for i, (m, h, y) in enumerate(zip(model, history, label))], "i int, m double, h double, y int")
    found = {r["measure"]: r for r in compare_auc(rows.repartition(5), ["i"], "m", "h", "y").collect()}
    draws = [[plain_auc(s, label, np.bincount(pick, minlength=600)) for s in (model, history)] for pick in rng.integers(0, 600, (1500, 600))]
    draws = np.column_stack([np.array(draws), -np.diff(draws, axis=1)])
    exact = [plain_auc(s, label, np.ones(600)) for s in (model, history)]
    for i, (measure, value) in enumerate(zip(("model", "history", "difference"), (*exact, exact[0] - exact[1]))):
        low, high = np.quantile(draws[:, i], [0.025, 0.975])
        row = found[measure]
        assert row["value"] == pytest.approx(value, abs=1e-12)
        assert abs(row["low"] - low) < 0.1 * (high - low) and abs(row["high"] - high) < 0.1 * (high - low)
    changed = compare_auc(rows.selectExpr("i", "exp(m) AS m", "h", "y"), ["i"], "m", "h", "y").collect()
    assert {r["measure"]: r for r in changed} == found


def test_without_both_labels_nothing_is_known(spark):
    rows = spark.createDataFrame([(1.0, 0.5, 0), (2.0, None, 0)], "m double, h double, y int").fillna(0.0)
    for some in (rows, rows.limit(0)):
        assert [tuple(r)[1:] for r in compare_auc(some, ["h"], "m", "h", "y").collect()] == [(None, None, None)] * 3
