"""Ordered series: close series, positions and previous rows without single-task windows.

A window ``partitionBy(key).orderBy(bucket)`` sends a key's whole series to one task,
and a series grows with the time span of the data. Here the bucket axis is cut into
chunks of ``chunk`` bucket numbers: windows run per ``(key, chunk)``, and a small
per-chunk summary (one row per non-empty chunk) carries counts and last rows across
chunk edges. A task therefore never holds more than one chunk of one key. Rows with a
null key or order belong to no series and are left out.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickgrid.functions.timecols import epoch_millis, floor_div
from tickgrid.operators.buckets import bucket_by_session, bucket_from_origin, expand_widths
from tickgrid.operators.candles import deal_key
from tickgrid.operators.filters import filter_session, priced

# Bucket numbers per chunk: the most rows one window task holds for one key.
CHUNK_BUCKETS = 1 << 16


def close_state(
    trades: DataFrame,
    widths_ms: Sequence[int],
    origin: _dt.datetime | str,
    time_from: int = 1000,
    time_to: int = 1800,
    ts: str = "moment",
) -> DataFrame:
    """Per symbol, width and origin bucket, the greatest ``(moment, deal_id, price)``.

    The result keeps the struct in ``close_key`` so stored series can be merged with
    later deliveries; :func:`close_series` projects the price.
    """
    kept = filter_session(priced(trades, ts=ts), time_from, time_to, ts=ts).withColumn("_ms", epoch_millis(ts))
    fanned = bucket_from_origin(expand_widths(kept, widths_ms), "width_ms", origin, ts=ts, ms="_ms")
    return fanned.groupBy("symbol", "width_ms", "bucket").agg(F.max(deal_key(ts)).alias("close_key"))


def close_series(
    trades: DataFrame,
    widths_ms: Sequence[int],
    origin: _dt.datetime | str,
    time_from: int = 1000,
    time_to: int = 1800,
    ts: str = "moment",
) -> DataFrame:
    """``symbol, width_ms, bucket, close``: the closing price of every non-empty bucket."""
    state = close_state(trades, widths_ms, origin, time_from, time_to, ts=ts)
    return state.select("symbol", "width_ms", "bucket", F.col("close_key.price").alias("close"))


def closes_of(candles: DataFrame, symbol: str | None = None, width_ms: int | None = None) -> DataFrame:
    """Project multi-width candles to ``symbol, width_ms, bucket, close``, optionally one symbol and width."""
    cond = F.lit(True)
    if symbol is not None:
        cond = cond & (F.col("symbol") == symbol)
    if width_ms is not None:
        cond = cond & (F.col("width_ms") == int(width_ms))
    return candles.where(cond).select("symbol", "width_ms", "bucket", "close")


def order_series(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Sort each key's series in numeric ``order`` (a range-partitioned global sort, for output)."""
    return df.orderBy(*keys, order)


def daily_close_series(
    trades: DataFrame, width_ms: int, time_from: int = 1000, time_to: int = 1800, ts: str = "moment"
) -> DataFrame:
    """``symbol, trade_date, bucket, close`` with buckets restarting at each day's session start."""
    kept = filter_session(priced(trades, ts=ts), time_from, time_to, ts=ts).withColumn("_ms", epoch_millis(ts))
    bucketed = bucket_by_session(kept, width_ms, time_from, ts=ts, ms="_ms").withColumn("trade_date", F.to_date(ts))
    return bucketed.groupBy("symbol", "trade_date", "bucket").agg(
        F.max(deal_key(ts))["price"].alias("close"))


def with_position(
    df: DataFrame, keys: Sequence[str], order: str, name: str = "seq", chunk: int = CHUNK_BUCKETS
) -> DataFrame:
    """Add the 1-based position of each row among the rows of its key, in ``order`` order.

    ``order`` is an integer column that is unique within a key (a bucket number).
    """
    keys = list(keys)
    d = _by_chunk(df, keys, order, chunk)
    local = d.withColumn("_local", F.row_number().over(Window.partitionBy(*keys, "_chunk").orderBy(order)))
    counts = d.groupBy(*keys, "_chunk").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, "_chunk", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    joined = local.join(offsets, [*keys, "_chunk"])
    return joined.select(*df.columns, (F.col("_offset") + F.col("_local")).cast("long").alias(name))


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    columns: Sequence[str],
    prefix: str = "prev_",
    chunk: int | None = CHUNK_BUCKETS,
    keep_chunk: bool = False,
) -> DataFrame:
    """Add ``prefix + c`` for ``order`` and each column: the values of the previous row of the key.

    The first row of a key gets NULLs. ``order`` is an integer column unique within a key.
    ``chunk=None`` uses one plain window per key, for series whose length is bounded by
    construction (such as the buckets of a single day). With ``keep_chunk`` the rows keep the column
    ``_chunk``, by which they lie together for :func:`with_following`.
    """
    keys = list(keys)
    if chunk is None:
        w = Window.partitionBy(*keys).orderBy(order)
        return df.select("*", F.lag(order).over(w).alias(prefix + order),
                         *[F.lag(c).over(w).alias(prefix + c) for c in columns])
    row = F.struct(F.col(order).alias("_o"), *[F.col(c).alias(c) for c in columns])
    d = _by_chunk(df, keys, order, chunk).withColumn("_row", row)
    d = d.withColumn("_prev", F.lag("_row").over(Window.partitionBy(*keys, "_chunk").orderBy(order)))
    last = _by_chunk(df, keys, order, chunk).groupBy(*keys, "_chunk").agg(F.max(row).alias("_last"))
    carry = last.select(*keys, "_chunk", F.lag("_last").over(Window.partitionBy(*keys).orderBy("_chunk")).alias("_carry"))
    joined = d.join(carry, [*keys, "_chunk"])
    prev = F.coalesce(F.col("_prev"), F.col("_carry"))
    return joined.select(
        *df.columns,
        *["_chunk"] * keep_chunk,
        prev["_o"].alias(prefix + order),
        *[prev[c].alias(prefix + c) for c in columns],
    )


def with_following(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    column: str,
    count: int,
    name: str = "next",
    chunk: int = CHUNK_BUCKETS,
) -> DataFrame:
    """Add ``name``: an array of ``column`` in the next ``count`` rows of the key, NULL past its end.

    Within a chunk the values come from ``lead``; for the last rows of a chunk they come
    from the first rows of the following chunks, gathered per chunk into a small summary.
    Every non-empty chunk holds at least one row, so ``count`` following chunks suffice.
    Rows that come with a ``_chunk`` from :func:`with_previous` aren't shuffled again.
    """
    keys = list(keys)
    if count < 1:
        raise ValueError("count must be at least 1")
    w = Window.partitionBy(*keys, "_chunk").orderBy(order)
    d = df if "_chunk" in df.columns else _by_chunk(df, keys, order, chunk)
    d = d.select(
        "*",
        F.row_number().over(w).alias("_pos"),
        F.count(F.lit(1)).over(Window.partitionBy(*keys, "_chunk")).alias("_cnt"),
        F.array(*[F.lead(column, s).over(w) for s in range(1, count + 1)]).alias("_in"),
    )
    heads = (d.where(F.col("_pos") <= count).groupBy(*keys, "_chunk")
             .agg(F.sort_array(F.collect_list(F.struct("_pos", F.col(column).alias("_v")))).alias("_h")))
    ahead = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(1, count)
    tails = heads.select(*keys, "_chunk", F.flatten(F.collect_list("_h").over(ahead)).alias("_t"))
    joined = d.join(tails, [*keys, "_chunk"])
    values = []
    for s in range(1, count + 1):
        past_end = F.col("_pos") + s - F.col("_cnt")
        from_tail = F.get(F.col("_t"), (past_end - 1).cast("int"))["_v"]
        values.append(F.when(past_end <= 0, F.get(F.col("_in"), s - 1)).otherwise(from_tail))
    return joined.select(*[c for c in df.columns if c != "_chunk"], F.array(*values).alias(name))


def _by_chunk(df: DataFrame, keys: list[str], order: str, chunk: int) -> DataFrame:
    """``df`` with its ``_chunk`` column, hash-partitioned by ``(keys, _chunk)``.

    The window and the per-chunk summary both read this one shuffle (Spark reuses the
    identical exchange), and they are joined where they lie, so the input is computed and
    shuffled once. Null keys go first, as a join would otherwise filter only one of the two.
    """
    return df.dropna(subset=[*keys, order]).withColumn("_chunk", floor_div(F.col(order), chunk)).repartition(*keys, "_chunk")


def simple_return(price: str, previous: str) -> F.Column:
    """``(p − p_prev) / p_prev``; NULL when the previous price is zero or missing."""
    return F.try_divide(F.col(price) - F.col(previous), F.col(previous))


def close_returns(closes: DataFrame, keys: Sequence[str] = ("symbol",), order: str = "bucket",
                  price: str = "close") -> DataFrame:
    """Returns between consecutive closes of each key's own series, in numeric order.

    One row per bucket except each key's first: ``*keys, bucket, prev_bucket, ret``.
    """
    prev = with_previous(closes, keys, order, [price])
    return prev.where(F.col("prev_" + order).isNotNull()).select(
        *keys, order, F.col("prev_" + order).alias("prev_" + order),
        simple_return(price, "prev_" + price).alias("ret"))
