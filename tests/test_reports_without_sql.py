"""Reports whose result SQL cannot state, checked by brute force or an exact round trip."""

import math

import numpy as np

from oracle import duck_rows
from tickgrid.plans import correlation_reports, matrix_reports


def test_power_iteration_on_stored_mixer_matches_numpy(spark, odd_dir):
    got = matrix_reports.power_iteration_vector(spark, odd_dir, steps=50)
    _, cells = duck_rows(odd_dir, matrix_reports._operand_sql("mixer", "B"))
    _, size = duck_rows(odd_dir, "SELECT rows FROM matrix_sizes WHERE matrix = 'mixer'")
    n = size[0][0]
    m = np.zeros((n, n))
    for i, j, v in cells:
        m[i, j] = v
    x = np.ones(n)
    for _ in range(50):
        y = m @ x
        x = y / np.abs(y).max()
    vec = np.array([r.x for r in got.orderBy("i").collect()])
    assert vec.shape == (n,) and np.allclose(vec, x, rtol=1e-9, atol=1e-12)


def test_market_factor_matches_numpy(spark, odd_dir):
    weights = {r.symbol: r.weight for r in correlation_reports.market_factor(spark, odd_dir).collect()}
    _, pairs = duck_rows(odd_dir, correlation_reports.ALL_PAIRS_CORRELATION_SQL)
    names = sorted({s for p in pairs for s in p[:2]})
    r = np.eye(len(names))
    for a, b, width, n, correlation in pairs:
        if width == 300_000 and n >= 30 and correlation is not None:
            i, j = names.index(a), names.index(b)
            r[i, j] = r[j, i] = correlation
    x = np.ones(len(names))
    for _ in range(50):
        y = r @ x
        x = y / np.abs(y).max()
    assert sorted(weights) == names and np.count_nonzero(r) > 2 * len(names)
    assert np.allclose([weights[s] for s in names], x, rtol=1e-9, atol=1e-9)
