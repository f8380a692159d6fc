"""Open, high, low and close candles as mergeable aggregate state.

A candle is kept as state: the least and greatest ``(moment, deal_id, price)``
structs, and the extreme prices. Struct comparison orders by moment, then deal id,
then price, so the open is the earliest trade with the lowest deal id winning a time
tie (and the lower price a full tie), and the close is the mirror. Every part is a
``min`` or ``max``, so the state merges associatively and idempotently: Spark folds it
partially before the shuffle, incremental loads merge new batches into stored
candles, and replaying a batch changes nothing.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickgrid.functions.timecols import epoch_millis, floor_div, floor_millis
from tickgrid.operators.buckets import (
    bucket_by_session,
    bucket_from_origin,
    expand_widths,
    validate_width,
    validate_widths,
)
from tickgrid.operators.filters import filter_session, priced

OHLC = ["open", "high", "low", "close"]
STATE = ["open_key", "close_key", "high", "low"]

# Span of time over which one task counts a symbol's volume.
VOLUME_CHUNK_MS = 600_000


def deal_key(ts: str = "moment", deal_id: str = "deal_id", price: str = "price") -> Column:
    """The ordering key of a trade: moment, then deal id, then price."""
    return F.struct(F.col(ts).alias("moment"), F.col(deal_id).alias("deal_id"), F.col(price).alias("price"))


def state_aggs(ts: str = "moment", deal_id: str = "deal_id", price: str = "price") -> list[Column]:
    """Aggregate columns that fold trades into candle state."""
    key = deal_key(ts, deal_id, price)
    return [
        F.min(key).alias("open_key"),
        F.max(key).alias("close_key"),
        F.max(price).alias("high"),
        F.min(price).alias("low"),
    ]


def merge_state_aggs() -> list[Column]:
    """Aggregate columns that merge candle states (from batches or stored tables)."""
    return [
        F.min("open_key").alias("open_key"),
        F.max("close_key").alias("close_key"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
    ]


def candle_state(trades: DataFrame, keys: Sequence[str], ts: str = "moment") -> DataFrame:
    """One state row per group of ``keys``; trades without moment or price are ignored."""
    return priced(trades, ts=ts).groupBy(*keys).agg(*state_aggs(ts=ts))


def finish(state: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Turn candle state into ``keys`` plus open, high, low, close."""
    return state.select(
        *keys,
        F.col("open_key.price").alias("open"),
        F.col("high"),
        F.col("low"),
        F.col("close_key.price").alias("close"),
    )


def open_price(trades: DataFrame, keys: Sequence[str], ts: str = "moment") -> DataFrame:
    """Price of the earliest trade per group; the lowest deal id wins a time tie."""
    key = deal_key(ts)
    return priced(trades, ts=ts).groupBy(*keys).agg(F.min(key)["price"].alias("open"))


def close_price(trades: DataFrame, keys: Sequence[str], ts: str = "moment") -> DataFrame:
    """Price of the latest trade per group; the highest deal id wins a time tie."""
    key = deal_key(ts)
    return priced(trades, ts=ts).groupBy(*keys).agg(F.max(key)["price"].alias("close"))


def high_low(trades: DataFrame, keys: Sequence[str], ts: str = "moment") -> DataFrame:
    """Highest and lowest price per group, compared as numbers, with no zero seed."""
    return priced(trades, ts=ts).groupBy(*keys).agg(F.max("price").alias("high"), F.min("price").alias("low"))


def session_candle_state(
    trades: DataFrame,
    width_ms: int,
    time_from: int = 1000,
    time_to: int = 1800,
    ts: str = "moment",
    symbol: str = "symbol",
) -> DataFrame:
    """Candle state per symbol and session-anchored bucket start."""
    validate_width(width_ms)
    kept = filter_session(priced(trades, ts=ts), time_from, time_to, ts=ts)
    bucketed = bucket_by_session(kept.withColumn("_ms", epoch_millis(ts)), width_ms, time_from, ts=ts, ms="_ms")
    return bucketed.groupBy(F.col(symbol).alias("symbol"), "start").agg(*state_aggs(ts=ts))


def session_candles(
    trades: DataFrame,
    width_ms: int,
    time_from: int = 1000,
    time_to: int = 1800,
    ts: str = "moment",
    symbol: str = "symbol",
) -> DataFrame:
    """One candle per symbol, day and session bucket: ``symbol, start, open, high, low, close``.

    One scan, one shuffle: filters and bucketing run in the scan stage, the state is
    folded partially there and merged after the exchange on ``(symbol, start)``.
    """
    state = session_candle_state(trades, width_ms, time_from, time_to, ts=ts, symbol=symbol)
    return finish(state, ["symbol", "start"])


def multi_width_candles(
    trades: DataFrame,
    widths_ms: Sequence[int],
    origin: _dt.datetime | str,
    time_from: int = 1000,
    time_to: int = 1800,
    ts: str = "moment",
) -> DataFrame:
    """Candles at several widths from one scan, buckets numbered from one origin.

    If the finest width divides the others, trades are first folded at that width, so that a task
    does not sort each of its trades once per width. Returns ``symbol, width_ms, bucket, start,
    open, high, low, close``.
    """
    widths, keys = validate_widths(widths_ms), ["symbol", "width_ms", "bucket"]
    kept = filter_session(priced(trades, ts=ts), time_from, time_to, ts=ts).withColumn("_ms", epoch_millis(ts))
    if len(widths) > 1 and all(w % min(widths) == 0 for w in widths):
        fine = bucket_from_origin(kept, min(widths), origin, ts=ts, ms="_ms").groupBy("symbol", "start").agg(*state_aggs(ts=ts))
        fine = finish(fine, ["symbol", "start"]).withColumnRenamed("start", "_fine")
        fanned = bucket_from_origin(expand_widths(fine, widths), "width_ms", origin, ts="_fine")
        return fanned.groupBy(*keys).agg(F.min("start").alias("start"), *_coarse_aggs("_fine"))
    fanned = bucket_from_origin(expand_widths(kept, widths), "width_ms", origin, ts=ts, ms="_ms")
    return finish(fanned.groupBy(*keys).agg(F.min("start").alias("start"), *state_aggs(ts=ts)), [*keys, "start"])


def _coarse_aggs(start: str) -> list[Column]:
    """Aggregate columns that fold finer candles, which begin at ``start``, into coarser ones."""
    return [
        F.min_by("open", start).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", start).alias("close"),
    ]


def resample_candles(
    candles: DataFrame, width_ms: int, time_from: int = 1000, start: str = "start"
) -> DataFrame:
    """Roll finer session candles up into coarser ones anchored at each day's session start.

    Open comes from the earliest fine candle, close from the latest, high and low are
    the extremes. When the coarse width is a multiple of the fine one, this equals
    candles built directly from trades at the coarse width.
    """
    coarse = bucket_by_session(candles.withColumnRenamed(start, "_fine"), width_ms, time_from, ts="_fine")
    return coarse.groupBy("symbol", "start").agg(*_coarse_aggs("_fine"))


def volume_candles(trades: DataFrame, bar_volume: int, time_from: int = 1000, time_to: int = 1800,
                   arrival: str = "recv_ts", chunk_ms: int = VOLUME_CHUNK_MS) -> DataFrame:
    """Candles cut after every ``bar_volume`` traded contracts, counted per symbol across all days.

    A trade belongs to the bar in which it begins: the volume of all earlier trades divided by
    ``bar_volume``, so a large one can leave bars empty. Trades without moment, price or a
    positive volume are ignored. Of several reports of a trade (same symbol, moment and deal id)
    the one that arrived last counts. Returns ``symbol, bar, first_moment, last_moment, open,
    high, low, close, volume, deals``.

    A symbol's volume is summed up per ``chunk_ms`` of time first, so that the
    trades of a busy symbol are numbered in many tasks, after a single shuffle.
    """
    if bar_volume < 1:
        raise ValueError("bar_volume must be at least 1")
    chunk = ["symbol", "_chunk"]
    kept = filter_session(priced(trades), time_from, time_to).where(F.col("volume") >= 1)
    kept = kept.select("symbol", "moment", "deal_id", "price", "volume", arrival)
    kept = kept.withColumn("_chunk", floor_div(floor_millis("moment"), chunk_ms)).dropna(subset=["symbol"]).repartition(*chunk)
    last = F.max(F.struct(arrival, "price", "volume")).alias("_last")
    final = kept.groupBy(*chunk, "moment", "deal_id").agg(last).select(*chunk, "moment", "deal_id", "_last.price", "_last.volume")

    earlier = Window.partitionBy("symbol").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    sums = final.groupBy(*chunk).agg(F.sum("volume").alias("_sum"))
    before = sums.select(*chunk, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy(*chunk).orderBy("moment", "deal_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = final.withColumn("_within", F.coalesce(F.sum("volume").over(within), F.lit(0))).join(before, chunk)
    bars = placed.withColumn("bar", floor_div(F.col("_before") + F.col("_within"), bar_volume)).groupBy("symbol", "bar").agg(
        *state_aggs(), F.sum("volume").alias("volume"), F.count("*").alias("deals"))
    return bars.select(
        "symbol", "bar", F.col("open_key.moment").alias("first_moment"), F.col("close_key.moment").alias("last_moment"),
        F.col("open_key.price").alias("open"), "high", "low", F.col("close_key.price").alias("close"), "volume", "deals")
