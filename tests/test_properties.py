"""Randomised checks against plain-Python brute force (small rows built by the tests)."""

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tickgrid.operators import candles, correlation as corr, ticks

DAY = dt.datetime(2025, 2, 3)
SESSION = (10 * 3_600_000, 18 * 3_600_000)

trade = st.tuples(
    st.sampled_from(["A", "B", "a", "A "]),
    st.integers(min_value=9 * 3_600_000, max_value=19 * 3_600_000).map(lambda ms: DAY + dt.timedelta(milliseconds=ms)),
    st.integers(min_value=1, max_value=6),
    st.sampled_from([-2.5, -1.0, 0.0, 1.0, 1.5, 2.0, 100.25]),
)


def _brute_candles(rows, width):
    groups = {}
    for s, m, i, p in rows:
        ms = (m - DAY) // dt.timedelta(milliseconds=1)
        if not SESSION[0] <= ms <= SESSION[1]:
            continue
        start = DAY + dt.timedelta(milliseconds=SESSION[0] + (ms - SESSION[0]) // width * width)
        groups.setdefault((s, start), []).append((m, i, p))
    return {k: (min(v)[2], max(x[2] for x in v), min(x[2] for x in v), max(v)[2]) for k, v in groups.items()}


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(trade, min_size=1, max_size=25), st.sampled_from([60_000, 420_000, 3_600_000]))
def test_session_candles_match_brute_force(spark, rows, width):
    df = spark.createDataFrame(rows, "symbol string, moment timestamp_ntz, deal_id long, price double")
    got = {(r.symbol, r.start): (r.open, r.high, r.low, r.close)
           for r in candles.session_candles(df, width).collect()}
    assert got == _brute_candles(rows, width)


def _brute_corr(closes, a, b):
    common = sorted(set(closes[a]) & set(closes[b]))
    r1, r2 = [], []
    for u, v in zip(common, common[1:]):
        p1, p2 = closes[a][u], closes[b][u]
        if p1 == 0 or p2 == 0:
            continue
        r1.append((closes[a][v] - p1) / p1)
        r2.append((closes[b][v] - p2) / p2)
    n = len(r1)
    if n < 2:
        return n, None
    m1, m2 = sum(r1) / n, sum(r2) / n
    s1 = math.sqrt(sum((x - m1) ** 2 for x in r1) / n)
    s2 = math.sqrt(sum((y - m2) ** 2 for y in r2) / n)
    if s1 <= 1e-12 * max(abs(x) for x in r1) or s2 <= 1e-12 * max(abs(y) for y in r2):
        return n, None
    cov = sum((x - m1) * (y - m2) for x, y in zip(r1, r2)) / n
    return n, max(-1.0, min(1.0, cov / (s1 * s2)))


series_strategy = st.dictionaries(st.integers(min_value=-5, max_value=30),
                                  st.sampled_from([0.0, 1.0, 2.0, 3.5, 4.0, 10.0]), max_size=14)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(series_strategy, series_strategy, series_strategy)
def test_pair_correlation_matches_brute_force(spark, x, y, z):
    closes = {"X": x, "Y": y, "Z": z}
    rows = [(s, 1, b, c) for s, ser in closes.items() for b, c in ser.items()]
    df = spark.createDataFrame(rows, "symbol string, width_ms long, bucket long, close double")
    lists = spark.createDataFrame([("l", s) for s in closes], "list_name string, symbol string")
    got = {(r.sec1, r.sec2): (r.n, r.correlation)
           for r in corr.pair_correlations(df, corr.symbol_pairs(lists), [1]).collect()}
    for a, b in (("X", "Y"), ("X", "Z"), ("Y", "Z")):
        n, c = _brute_corr(closes, a, b)
        assert got[(a, b)][0] == n
        if c is None:
            assert got[(a, b)][1] is None
        else:
            assert math.isclose(got[(a, b)][1], c, rel_tol=1e-9, abs_tol=1e-12)


def _py_decode(line):
    """Plain-Python decoding at the default positions: (reason, symbol, ts, id, price)."""
    import re

    text = line[:-1] if line.endswith("\r") else line
    f = text.split(",")
    if len(f) <= 4:
        return ("missing_field",)
    m, i, p = f[2], f[3].strip(" "), f[4].strip(" ")
    ts = None
    if re.fullmatch(r"[0-9]{17}", m) and int(m[12:14]) <= 59:
        try:
            ts = dt.datetime(int(m[0:4]), int(m[4:6]), int(m[6:8]), int(m[8:10]), int(m[10:12]), int(m[12:14]),
                             int(m[14:17]) * 1000)
        except ValueError:
            ts = None
    if ts is None:
        return ("bad_moment",)
    if not re.fullmatch(r"[+-]?[0-9]+", i) or not -2**63 <= int(i) < 2**63:
        return ("bad_id",)
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", p) or not math.isfinite(float(p)):
        return ("bad_price",)
    return (None, f[0], ts, int(i), float(p))


moment_text = st.one_of(
    st.datetimes(min_value=dt.datetime(2000, 1, 1), max_value=dt.datetime(2030, 12, 31)).map(
        lambda d: d.strftime("%Y%m%d%H%M%S") + f"{d.microsecond // 1000:03d}"),
    st.sampled_from(["junk", "2025020310000000", "20251303100000000", "20250203250000000",
                     "20250203100060000", "2025-02-03100000", ""]),
)
field = st.sampled_from(["1", " 2 ", "-3", "x", "", "99999999999999999999", "1.5", " 2.25 ", "1e3", "NaN", ".5", "7."])


report = st.tuples(trade, st.integers(min_value=-1, max_value=40), st.integers(min_value=0, max_value=3))


def _brute_volume_bars(rows, size):
    last = {}
    for (s, m, i, p), volume, minutes in rows:
        if SESSION[0] <= (m - DAY) // dt.timedelta(milliseconds=1) <= SESSION[1] and volume >= 1:
            last[s, m, i] = max(last.get((s, m, i), (-1,)), (minutes, p, volume))
    before, bars = {}, {}
    for (s, m, _), (_, p, volume) in sorted(last.items()):
        bars.setdefault((s, before.get(s, 0) // size), []).append((m, p, volume))
        before[s] = before.get(s, 0) + volume
    return {k: (v[0][0], v[-1][0], v[0][1], max(p for _, p, _ in v), min(p for _, p, _ in v), v[-1][1], sum(n for *_, n in v), len(v))
            for k, v in bars.items()}


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(report, min_size=1, max_size=30), st.sampled_from([1, 10, 50]), st.sampled_from([3_600_000, 600_000_000]))
def test_volume_candles_match_brute_force(spark, rows, size, chunk_ms):
    flat = [(*t, volume, DAY + dt.timedelta(minutes=minutes)) for t, volume, minutes in rows]
    df = spark.createDataFrame(flat, "symbol string, moment timestamp_ntz, deal_id long, price double, volume long, recv_ts timestamp_ntz")
    got = candles.volume_candles(df, size, chunk_ms=chunk_ms).collect()
    assert {(r.symbol, r.bar): tuple(r)[2:] for r in got} == _brute_volume_bars(rows, size)


def _brute_ticks(rows, a, b):
    returns = {}
    for s in (a, b):
        last = {}
        for sym, m, i, p in rows:
            if sym == s and SESSION[0] <= (m - DAY) // dt.timedelta(milliseconds=1) <= SESSION[1]:
                last[m] = max(last.get(m, (0,)), (i, p))
        ticks = sorted((m, p) for m, (_, p) in last.items())
        returns[s] = [(m, n, (q - p) / p) for (m, p), (n, q) in zip(ticks, ticks[1:]) if p]
    both = [x[2] * y[2] for x in returns[a] for y in returns[b] if x[0] < y[1] and y[0] < x[1]]
    size = math.sqrt(sum(x[2] ** 2 for x in returns[a]) * sum(y[2] ** 2 for y in returns[b]))
    return len(both), sum(both) / size if both and size else None


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(trade, min_size=1, max_size=40), st.sampled_from([60_000_000, 3_600_000_000, 10**12]))
def test_tick_correlations_match_brute_force(spark, rows, chunk_us):
    df = spark.createDataFrame(rows, "symbol string, moment timestamp_ntz, deal_id long, price double")
    pairs = spark.createDataFrame([("A", "B"), ("A", "a"), ("A", "never traded")], "sec1 string, sec2 string")
    got = ticks.tick_correlations(df, pairs, chunk_us=chunk_us).collect()
    assert len(got) == 3
    for r in got:
        n, value = _brute_ticks(rows, r.sec1, r.sec2)
        assert r.n == n and (r.correlation is None) == (value is None)
        assert value is None or math.isclose(r.correlation, value, rel_tol=1e-9, abs_tol=1e-9)
