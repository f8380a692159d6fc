"""Pair alignment, returns and correlations: golden case, laws and brute force."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from fixtures import THREE_SYMBOL_CLOSES
from tickgrid.operators import correlation as corr
from tickgrid.operators import series
from tickgrid.operators.pair_tiles import tile_correlations


def _closes(spark):
    rows = [(s, 1, b, c) for s, series_ in THREE_SYMBOL_CLOSES.items() for b, c in series_.items()]
    return spark.createDataFrame(rows, "symbol string, width_ms long, bucket long, close double")


def _pairs(spark, symbols):
    lists = spark.createDataFrame([("l", s) for s in symbols], "list_name string, symbol string")
    return corr.symbol_pairs(lists)


def test_alignment_counts(spark):
    closes, pairs = _closes(spark), _pairs(spark, ["X", "Y", "Z"])
    xy = pairs.where("sec1 = 'X' AND sec2 = 'Y'")
    assert corr.align_outer(closes, xy).count() == 7
    assert corr.align_common(closes, xy).count() == 5
    assert corr.align_common(closes, None).where("sec1 = 'X' AND sec2 = 'Y'").count() == 5


def test_golden_correlations_and_shifts(spark):
    closes, pairs = _closes(spark), _pairs(spark, ["X", "Y", "Z"])
    res = {(r.sec1, r.sec2): r for r in corr.pair_correlations(closes, pairs, [1]).collect()}
    assert res[("X", "Y")].n == 4 and math.isclose(res[("X", "Y")].correlation, 0.707107, abs_tol=1e-6)
    assert res[("X", "Z")].correlation is None and res[("Y", "Z")].correlation is None
    rets = corr.pair_returns(corr.align_common(closes, pairs), ["width_ms"])
    lag = {(r.sec1, r.sec2, r.shift): r for r in corr.lagged_correlations(rets, pairs, [1]).collect()}
    assert lag[("X", "Y", 0)].n == 4 and math.isclose(lag[("X", "Y", 0)].correlation, 0.707107, abs_tol=1e-6)
    assert lag[("X", "Y", 1)].n == 3 and math.isclose(lag[("X", "Y", 1)].correlation, -0.5, abs_tol=1e-9)
    assert lag[("X", "Y", 2)].n == 2 and lag[("X", "Y", 2)].correlation is None
    assert all(lag[("X", "Z", s)].correlation is None for s in (0, 1, 2))


def test_unpaired_request_gets_a_row(spark):
    closes = _closes(spark)
    pairs = _pairs(spark, ["X", "NEVER"])
    rows = corr.pair_correlations(closes, pairs, [1, 2]).collect()
    assert sorted((r.sec1, r.sec2, r.width_ms, r.n, r.correlation) for r in rows) == [
        ("NEVER", "X", 1, 0, None), ("NEVER", "X", 2, 0, None)]


def test_a_pair_gets_its_row_in_every_group(spark):
    lists = spark.createDataFrame([("l", "X"), ("l", "Y"), ("l", "NEVER"), ("m", "Y"), ("m", "X"), (None, "X"), (None, "Y")],
                                  "list_name string, symbol string")
    found = corr.pair_correlations(_closes(spark), corr.symbol_pairs(lists), [1, 2], groups=["list_name"])
    assert found.columns == ["list_name", "sec1", "sec2", "width_ms", "n", "correlation"]
    alone = {tuple(r)[:3]: tuple(r)[3:] for r in corr.pair_correlations(_closes(spark), _pairs(spark, ["X", "Y", "NEVER"]), [1, 2]).collect()}
    wanted = [(g, *pair) for g, pairs in (("l", alone), ("m", [k for k in alone if k[0] == "X"]), (None, [k for k in alone if k[0] == "X"])) for pair in pairs]
    rows = {tuple(r)[:4]: tuple(r)[4:] for r in found.collect()}
    assert rows == {k: alone[k[1:]] for k in wanted} and len(rows) == 10


def test_symbol_pairs_exact_text(spark):
    lists = spark.createDataFrame([("l", "A"), ("l", "A"), ("l", "a"), ("l", "A "), ("m", "A")],
                                  "list_name string, symbol string")
    got = sorted(tuple(r) for r in corr.symbol_pairs(lists).collect())
    assert got == [("l", "A", "A "), ("l", "A", "a"), ("l", "A ", "a")]


def test_all_symbol_pairs_matches_brute_force(spark):
    syms = [f"S{k:03d}" for k in range(57)]
    df = spark.createDataFrame([(s,) for s in syms + syms[:5]], "symbol string")
    got = sorted(tuple(r) for r in corr.all_symbol_pairs(df, blocks=8).collect())
    assert got == sorted((a, b) for a in syms for b in syms if a < b)


@pytest.mark.parametrize("chunk", [1, 3, 1 << 16])
def test_chunked_position_and_previous_match_plain_order(spark, chunk):
    rng = np.random.default_rng(5)
    rows = [(f"K{k}", int(b), float(rng.normal())) for k in range(4)
            for b in sorted(set(rng.integers(-40, 40, 25).tolist()))]
    df = spark.createDataFrame(rows, "key string, bucket long, v double")
    pos = series.with_position(df, ["key"], "bucket", chunk=chunk).collect()
    prev = series.with_previous(df, ["key"], "bucket", ["v"], chunk=chunk).collect()
    by_key = {}
    for k, b, v in rows:
        by_key.setdefault(k, []).append((b, v))
    want_pos = {(k, b): i + 1 for k, bs in by_key.items() for i, (b, _) in enumerate(sorted(bs))}
    want_prev = {}
    for k, bs in by_key.items():
        bs = sorted(bs)
        for i, (b, _) in enumerate(bs):
            want_prev[(k, b)] = bs[i - 1] if i else (None, None)
    assert {(r.key, r.bucket): r.seq for r in pos} == want_pos
    assert {(r.key, r.bucket): (r.prev_bucket, r.prev_v) for r in prev} == want_prev


def test_correlation_is_symmetric_and_bounded(spark, odd_dir):
    deals = spark.read.parquet(os.path.join(odd_dir, "deals.parquet"))
    closes = series.close_series(deals, [300_000], "2025-02-03 10:00:00")
    res = corr.pair_correlations(closes, None, [300_000])
    assert res.where("correlation > 1 OR correlation < -1").count() == 0
    swapped = closes.withColumn("symbol", F.concat(F.lit("~"), "symbol"))
    mirror = corr.pair_correlations(swapped, None, [300_000])
    a = {(r.sec1, r.sec2): (r.n, r.correlation) for r in res.collect()}
    b = {(r.sec2[1:], r.sec1[1:]) if r.sec2[1:] < r.sec1[1:] else (r.sec1[1:], r.sec2[1:]): (r.n, r.correlation)
         for r in mirror.collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert a[k][0] == b[k][0]
        if a[k][1] is None:
            assert b[k][1] is None
        else:
            assert math.isclose(a[k][1], b[k][1], abs_tol=1e-12)


@pytest.mark.parametrize("stretch, blocks", [(3, 1), (7, 3), (1 << 13, 4)])
def test_tiles_match_aligned_rows(spark, stretch, blocks):
    rng = np.random.default_rng(3)
    rows = [(f"S{k}", 5, int(b), float(rng.integers(0, 9))) for k in range(7)
            for b in sorted(set(rng.integers(-20, 30, 6 * k + 1).tolist()))]
    closes = spark.createDataFrame(rows, "symbol string, width_ms long, bucket long, close double")
    returns = corr.pair_returns(corr.align_common(closes), ["width_ms"])
    want = corr.lagged_correlations(returns, corr.all_symbol_pairs(closes), [5, 6], (0, 1, 3)).collect()
    got = tile_correlations(closes, [5, 6], (0, 1, 3), stretch, blocks).collect()
    found = {tuple(r)[:4]: r for r in got}
    assert len(got) == len(found) == len(want) == 21 * 2 * 3
    for r in want:
        other = found[tuple(r)[:4]]
        assert other.n == r.n
        assert other.correlation == (None if r.correlation is None else pytest.approx(r.correlation, abs=1e-9))


def test_a_close_is_copied_for_few_blocks_of_symbols(spark):
    closes = spark.range(3000).selectExpr("concat('s', id) as symbol", "60000L as width_ms", "id % 7 as bucket", "id + 1.5D as close")
    tiles = tile_correlations(closes, [60_000]).rdd.getNumPartitions()
    assert tiles == 7 * 8 // 2


@pytest.mark.parametrize("chunk", [1, 4, 1 << 16])
def test_chunked_following_matches_plain_order(spark, chunk):
    rng = np.random.default_rng(9)
    rows = [(f"K{k}", int(b), float(rng.normal())) for k in range(3)
            for b in sorted(set(rng.integers(0, 60, 20).tolist()))]
    df = spark.createDataFrame(rows, "key string, bucket long, v double")
    got = {(r.key, r.bucket): list(r.next) for r in series.with_following(df, ["key"], "bucket", "v", 3, chunk=chunk).collect()}
    for k in {r[0] for r in rows}:
        seq = sorted((b, v) for kk, b, v in rows if kk == k)
        for i, (b, _) in enumerate(seq):
            want = [seq[i + s][1] if i + s < len(seq) else None for s in (1, 2, 3)]
            assert got[(k, b)] == want
