"""Learned models on small tables with a planted signal. All rows are made up for the tests."""

from __future__ import annotations

import json
import math

import numpy as np

from marquee.operators import ridge


def exact_ridge(rows, penalty):
    """Effects of (label, log_budget, names) by solving the normal equations."""
    names = sorted({n for _, _, found in rows for n in found})
    x = np.zeros((len(rows), len(names) + 1))
    for i, (_, budget, found) in enumerate(rows):
        x[i, -1] = budget
        x[i, [names.index(n) for n in found]] = 1
    y = np.array([r[0] for r in rows])
    x, y = x - x.mean(axis=0), y - y.mean()
    return dict(zip(names, np.linalg.solve(x.T @ x + penalty * np.eye(x.shape[1]), x.T @ y)))


def test_ridge_needs_few_steps_for_many_terms(spark, monkeypatch):
    monkeypatch.setattr(ridge, "BLOCK_TERMS", 1000)
    rng = np.random.default_rng(1)
    rows, people = 1500, 1000
    amounts, labels = rng.normal(size=rows), rng.normal(17, 2, rows)
    # each row has an amount, one of twelve terms that add up to the constant, and a few of many others
    terms = [(i, -1, float(a)) for i, a in enumerate(amounts)] + [(i, 2 ** 40 + i % 12, 1.0) for i in range(rows)]
    terms += [(i, int(t), 1.0) for i in range(rows) for t in rng.choice(people, 6, replace=False)]
    got = ridge.ridge_effects(spark.createDataFrame(terms, "row bigint, term bigint, value double"),
                              spark.createDataFrame(list(enumerate(labels.tolist())), "row bigint, label double"), 10.0, max_steps=60)
    found = {r["term"]: r for r in got.collect()}
    names = sorted({t for _, t, _ in terms})
    at = {t: k for k, t in enumerate(names)}
    x = np.zeros((rows, len(names)))
    for i, t, v in terms:
        x[i, at[t]] = v
    x, counts = x - x.mean(axis=0), (x != 0).sum(axis=0)
    exact = np.linalg.solve(x.T @ x + 10.0 * np.eye(len(names)), x.T @ (labels - labels.mean()))
    assert [found[t]["rows"] for t in names] == counts.tolist()
    assert np.abs(np.array([found[t]["effect"] for t in names]) - exact).max() < 1e-8
