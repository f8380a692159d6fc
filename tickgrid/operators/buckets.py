"""Batch tumbling windows in integer milliseconds.

Two anchors exist. Session buckets restart every day at the session start, so a
width that does not divide the day still gives the same bucket grid each day.
Origin buckets are numbered on from one fixed instant across days and nights.
``F.window`` cannot express the first (it is anchored to the epoch) and takes no
per-row width, so both are integer arithmetic on epoch milliseconds.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickgrid.functions.timecols import (
    MS_PER_DAY,
    floor_div,
    floor_millis,
    from_epoch_millis,
    hhmm_to_millis,
)

_EPOCH = _dt.datetime(1970, 1, 1)


def validate_width(width_ms: int) -> int:
    if not isinstance(width_ms, int) or isinstance(width_ms, bool) or width_ms <= 0:
        raise ValueError(f"width must be a positive number of milliseconds, got {width_ms!r}")
    return width_ms


def validate_widths(widths_ms: Sequence[int]) -> list[int]:
    widths = [validate_width(w) for w in widths_ms]
    if not widths:
        raise ValueError("at least one width is required")
    if len(set(widths)) != len(widths):
        raise ValueError(f"widths must be distinct, got {widths}")
    return widths


def origin_millis(origin: _dt.datetime | str) -> int:
    """Epoch milliseconds of a wall-clock origin such as ``2025-02-03 10:00:00``."""
    if isinstance(origin, str):
        origin = _dt.datetime.fromisoformat(origin)
    return (origin - _EPOCH) // _dt.timedelta(milliseconds=1)


def bucket_by_session(
    trades: DataFrame, width_ms: int, time_from: int = 1000, ts: str = "moment", ms: str | None = None
) -> DataFrame:
    """Add ``bucket`` and ``start``: buckets of ``width_ms`` counted from each day's session start.

    ``ms`` optionally names a column already holding the epoch milliseconds of ``ts``.
    """
    width = validate_width(width_ms)
    session_start = hhmm_to_millis(time_from)
    m = F.col(ms) if ms else floor_millis(ts)
    of_day = F.pmod(m, F.lit(MS_PER_DAY))
    bucket = floor_div(of_day - F.lit(session_start), width)
    start = from_epoch_millis(m - of_day + F.lit(session_start) + bucket * F.lit(width))
    return trades.withColumn("bucket", bucket.cast("long")).withColumn("start", start)


def bucket_from_origin(
    trades: DataFrame, width_ms: int | str, origin: _dt.datetime | str, ts: str = "moment",
    ms: str | None = None,
) -> DataFrame:
    """Add ``bucket`` and ``start``: buckets numbered from one fixed origin, floor rounding.

    ``width_ms`` is a positive integer or the name of a column holding the width per row;
    ``ms`` optionally names a column already holding the epoch milliseconds of ``ts``.
    """
    o = origin_millis(origin)
    width = F.col(width_ms) if isinstance(width_ms, str) else F.lit(validate_width(width_ms))
    d = (F.col(ms) if ms else floor_millis(ts)) - F.lit(o)
    bucket = floor_div(d, width)
    start = from_epoch_millis(F.lit(o) + bucket * width)
    return trades.withColumn("bucket", bucket.cast("long")).withColumn("start", start)


def expand_widths(trades: DataFrame, widths_ms: Sequence[int]) -> DataFrame:
    """Emit each row once per width in a ``width_ms`` column, so one scan serves all widths."""
    widths = validate_widths(widths_ms)
    return trades.withColumn("width_ms", F.explode(F.array(*[F.lit(int(w)).cast("long") for w in widths])))
