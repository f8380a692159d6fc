"""Pair alignment, pair returns and return correlation.

Returns of a pair are taken after the two close series are aligned on the buckets
where both traded, so a return spans the buckets either side skipped. The aligned rows
and returns of a few pairs are DataFrames of their own. The coefficients of many pairs come
from tiles of symbols, as their aligned rows would outgrow the closes by far.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickgrid.functions.stats import pearson_columns
from tickgrid.operators.pair_tiles import tile_correlations
from tickgrid.operators.series import CHUNK_BUCKETS, simple_return, with_following, with_previous
from tickgrid.session import materialize, run_folder

# Largest pair table broadcast to the join with close series; larger ones shuffle.
MAX_BROADCAST_PAIRS = 200_000


def symbol_pairs(requested: DataFrame, group: str = "list_name", symbol: str = "symbol",
                 blocks: int = 16) -> DataFrame:
    """Every unordered pair of distinct requested symbols once per group, ``sec1 < sec2``.

    Symbols are compared exactly (binary order); repeated entries count once, and
    symbols that never trade are paired all the same. Returns ``group, sec1, sec2``.
    Within a group, symbols are hashed into ``blocks`` blocks and each symbol meets one
    block at a time, so a long list is paired by many join groups, not one.
    """
    syms = requested.select(group, symbol).where(F.col(symbol).isNotNull()).distinct()
    right = syms.select(F.col(group).alias("_g"), F.col(symbol).alias("sec2"),
                        F.pmod(F.xxhash64(symbol), F.lit(blocks)).alias("_blk"))
    left = syms.select(F.col(group), F.col(symbol).alias("sec1"),
                       F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("_lb"))
    cond = (F.col(group).eqNullSafe(F.col("_g"))) & (F.col("_lb") == F.col("_blk")) & (F.col("sec1") < F.col("sec2"))
    return left.join(right, cond).select(group, "sec1", "sec2")


def _bounded(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``df`` when it has at most ``max_rows`` rows; otherwise leave it to shuffle."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def _side(closes: DataFrame, pairs: DataFrame, which: str, keys: Sequence[str]) -> DataFrame:
    other = "sec2" if which == "sec1" else "sec1"
    idx = "1" if which == "sec1" else "2"
    c = closes.select(F.col("symbol").alias(which), *keys, F.col("close").alias("close" + idx))
    return c.join(pairs.select(which, other), which)


def align_outer(closes: DataFrame, pairs: DataFrame, keys: Sequence[str] = ("width_ms", "bucket")) -> DataFrame:
    """Full outer alignment of each requested pair's closes: the missing side is NULL.

    ``closes`` has ``symbol, *keys, close``; ``pairs`` has ``sec1, sec2``.
    Returns ``sec1, sec2, *keys, close1, close2``.
    """
    keys = list(keys)
    p = _bounded(pairs.select("sec1", "sec2").distinct(), MAX_BROADCAST_PAIRS)
    left = _side(closes, p, "sec1", keys)
    right = _side(closes, p, "sec2", keys)
    return left.join(right, ["sec1", "sec2", *keys], "full").select("sec1", "sec2", *keys, "close1", "close2")


def align_common(closes: DataFrame, pairs: DataFrame | None = None,
                 keys: Sequence[str] = ("width_ms", "bucket")) -> DataFrame:
    """Keep the buckets where both symbols of a pair have a close; no gap filling.

    Pairs are formed by one self-join of the closes on ``keys``: a bucket holds at most
    one close per symbol, so each join group is bounded by the number of symbols however
    large the data, and only pairs that share a bucket are produced. With ``pairs``
    given (restrict ``closes`` to their symbols first), a semi-join against the
    size-checked pair table keeps the requested ones.
    """
    keys = list(keys)
    a = closes.select(F.col("symbol").alias("sec1"), *keys, F.col("close").alias("close1"))
    b = closes.select(F.col("symbol").alias("sec2"), *[F.col(k).alias("_r_" + k) for k in keys],
                      F.col("close").alias("close2"))
    cond = F.col("sec1") < F.col("sec2")
    for k in keys:
        cond = cond & (F.col(k) == F.col("_r_" + k))
    aligned = a.join(b, cond).select("sec1", "sec2", *keys, "close1", "close2")
    if pairs is None:
        return aligned
    p = _bounded(pairs.select("sec1", "sec2").distinct(), MAX_BROADCAST_PAIRS)
    return aligned.join(p, ["sec1", "sec2"], "left_semi")


def pair_returns(aligned: DataFrame, series_keys: Sequence[str] = ("width_ms",), order: str = "bucket",
                 keep_first: bool = False, chunk: int | None = CHUNK_BUCKETS, keep_chunk: bool = False) -> DataFrame:
    """Returns of both sides between consecutive common buckets of each pair's series.

    ``aligned`` has ``sec1, sec2, *series_keys, order, close1, close2``. A step whose
    denominator is zero on either side gets NULL returns and is dropped unless
    ``keep_first`` is set, which keeps every aligned row (first rows with NULLs), so a
    following aggregate still sees each pair. ``chunk`` and ``keep_chunk`` are passed to ``with_previous``.
    """
    keys = ["sec1", "sec2", *series_keys]
    prev = with_previous(aligned, keys, order, ["close1", "close2"], chunk=chunk, keep_chunk=keep_chunk)
    r1 = simple_return("close1", "prev_close1")
    r2 = simple_return("close2", "prev_close2")
    valid = r1.isNotNull() & r2.isNotNull()
    out = prev.select(*keys, order, *["_chunk"] * keep_chunk, F.when(valid, r1).alias("r1"), F.when(valid, r2).alias("r2"))
    return out if keep_first else out.where(F.col("r1").isNotNull())


def correlate(returns: DataFrame, keys: Sequence[str], x: str = "r1", y: str = "r2") -> DataFrame:
    """Pearson coefficient per group: ``*keys, n, correlation`` (see ``pearson_columns``)."""
    return returns.groupBy(*keys).agg(*pearson_columns(x, y))


def pair_correlations(closes: DataFrame, pairs: DataFrame | None, widths_ms: Sequence[int], groups: Sequence[str] = ()) -> DataFrame:
    """Return correlation per pair and width: ``*groups, sec1, sec2, width_ms, n, correlation``.

    Every pair of ``pairs`` (or, when None, every pair of symbols present in
    ``closes``) gets one row per width, ``n = 0`` and NULL when nothing aligns. A pair
    in several ``groups`` (columns of ``pairs``) is computed once and gets rows in each.
    """
    return lagged_pair_correlations(closes, pairs, widths_ms, (0,), groups).drop("shift")


def lagged_pair_correlations(closes: DataFrame, pairs: DataFrame | None, widths_ms: Sequence[int],
                             shifts: Sequence[int] = (0, 1, 2), groups: Sequence[str] = ()) -> DataFrame:
    """:func:`lagged_correlations` straight from the closes, whose aligned rows are never stored.

    The closes are stored once in the shared checkpoint folder, since the symbols and
    the series are both read from them. ``pairs`` and ``groups`` are as in :func:`pair_correlations`.
    """
    found = tile_correlations(stored_closes(closes), widths_ms, shifts)
    if pairs is None:
        return found
    wanted = pairs_by_width(pairs.select(*groups, "sec1", "sec2").distinct(), widths_ms)
    wanted = wanted.withColumn("shift", F.explode(F.array(*[F.lit(s) for s in sorted({int(s) for s in shifts})])))
    return wanted.join(found, ["sec1", "sec2", "width_ms", "shift"], "left").select(
        *groups, "sec1", "sec2", "width_ms", "shift", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "correlation")


def stored_closes(closes: DataFrame) -> DataFrame:
    """``symbol, width_ms, bucket, close``, computed once for all that read them, so trades are scanned once."""
    return materialize(closes.select("symbol", "width_ms", "bucket", "close"), run_folder(closes.sparkSession, "closes"))


def all_symbol_pairs(symbols: DataFrame, blocks: int = 64, symbol: str = "symbol") -> DataFrame:
    """Every unordered pair ``sec1 < sec2`` of the distinct symbols, built by equi-joins.

    Symbols are hashed into ``blocks`` blocks; each symbol is repeated once per block
    and joined to the symbols of that block, so the pairs are produced by ``blocks``
    separate join groups instead of one nested loop over all symbols.
    """
    syms = symbols.select(F.col(symbol).alias("sec2")).where(F.col("sec2").isNotNull()).distinct()
    right = syms.withColumn("_blk", F.pmod(F.xxhash64("sec2"), F.lit(blocks)))
    left = syms.select(F.col("sec2").alias("sec1")).withColumn(
        "_blk", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    return left.join(right, "_blk").where(F.col("sec1") < F.col("sec2")).select("sec1", "sec2")


def pairs_by_width(pairs: DataFrame, widths_ms: Sequence[int]) -> DataFrame:
    """Each pair once per width; the widths are a fixed handful of literals."""
    return pairs.withColumn("width_ms", F.explode(F.array(*[F.lit(int(w)).cast("long") for w in widths_ms])))


def lagged_correlations(returns: DataFrame, pairs: DataFrame, widths_ms: Sequence[int],
                        shifts: Sequence[int] = (0, 1, 2)) -> DataFrame:
    """Correlation per pair, width and shift: ``r1[t]`` with ``r2[t + s]`` over the valid returns.

    ``returns`` holds valid return pairs ``sec1, sec2, width_ms, bucket, r1, r2``, with or
    without the ``_chunk`` that spares another shuffle,
    indexed ``t = 1..N`` in bucket order; shift ``s`` pairs ``r1[t]`` with the ``r2`` of
    the row ``s`` places later, read with the chunked following-rows operator. Returns
    ``sec1, sec2, width_ms, shift, n, correlation`` for every pair, width and shift.
    """
    shifts = sorted({int(s) for s in shifts})
    if any(s < 0 for s in shifts):
        raise ValueError("shifts must be non-negative")
    keys = ["sec1", "sec2", "width_ms"]
    ahead = max(shifts)
    base = returns.select(*keys, "bucket", "r1", "r2", *[c for c in returns.columns if c == "_chunk"])
    if ahead > 0:
        base = with_following(base, keys, "bucket", "r2", ahead, name="_next")
        later = F.array(F.col("r2"), *[F.get(F.col("_next"), k) for k in range(ahead)])
    else:
        later = F.array(F.col("r2"))
    paired = base.select(*keys, "r1", F.explode(F.array(*[
        F.struct(F.lit(s).alias("shift"), F.get(later, s).alias("r2s")) for s in shifts])).alias("_s"))
    paired = paired.select(*keys, F.col("_s.shift").alias("shift"), "r1", F.col("_s.r2s").alias("r2s"))
    stats = paired.groupBy(*keys, "shift").agg(*pearson_columns("r1", "r2s"))
    wanted = pairs_by_width(pairs.select("sec1", "sec2").distinct(), widths_ms)
    wanted = wanted.withColumn("shift", F.explode(F.array(*[F.lit(s) for s in shifts])))
    out = wanted.join(stats, [*keys, "shift"], "left")
    return out.select(*keys, F.col("shift").cast("int").alias("shift"),
                      F.coalesce("n", F.lit(0)).cast("long").alias("n"), "correlation")
