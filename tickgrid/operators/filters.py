"""Row filters over trades: symbol pattern, symbol list, date range and trading session.

Date ranges compare the raw timestamp column with zone-free bounds, so Parquet
receives them as pushed filters. A requested symbol list is pushed down as an
``IN`` list when its size is bounded, and otherwise joined as a semi-join.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickgrid.functions.timecols import ms_of_day, ntz_literal, session_bounds_millis

# Largest requested-symbol list turned into a literal IN filter; longer lists join.
MAX_LITERAL_SYMBOLS = 10_000


def full_match(column: Column | str, pattern: str) -> Column:
    """True when the whole string matches a Java regular expression, not just a part."""
    c = F.col(column) if isinstance(column, str) else column
    return c.rlike(r"\A(?:" + pattern + r")\z")


def filter_symbol_pattern(trades: DataFrame, pattern: str = ".*", symbol: str = "symbol") -> DataFrame:
    """Keep rows whose symbol matches ``pattern`` in full, exactly as stored."""
    if pattern in (".*", r"[\s\S]*"):
        return trades.where(F.col(symbol).isNotNull())
    return trades.where(full_match(symbol, pattern))


def filter_symbols(trades: DataFrame, symbols: Iterable[str] | DataFrame, symbol: str = "symbol") -> DataFrame:
    """Keep rows whose symbol equals one requested symbol, compared literally.

    ``symbols`` is a Python iterable or a one-column DataFrame of requested symbols.
    A DataFrame with at most ``MAX_LITERAL_SYMBOLS`` distinct values becomes an IN
    list that reaches the Parquet scan; a larger one is applied as a semi-join.
    """
    if isinstance(symbols, DataFrame):
        requested = symbols.select(F.col(symbols.columns[0]).alias("_sym")).where("_sym IS NOT NULL").distinct()
        bounded = requested.limit(MAX_LITERAL_SYMBOLS + 1).collect()
        if len(bounded) <= MAX_LITERAL_SYMBOLS:
            return trades.where(F.col(symbol).isin([r[0] for r in bounded]))
        return trades.join(requested, F.col(symbol) == F.col("_sym"), "left_semi")
    values = sorted({s for s in symbols if s is not None})
    return trades.where(F.col(symbol).isin(values))


def filter_dates(
    trades: DataFrame,
    date_from: _dt.date | str | None,
    date_to: _dt.date | str | None,
    ts: str = "moment",
) -> DataFrame:
    """Keep rows whose calendar date lies in ``[date_from, date_to]``; None leaves a side open."""
    lo = _as_date(date_from)
    hi = _as_date(date_to)
    if lo is not None and hi is not None and lo > hi:
        raise ValueError(f"date_from {lo} is after date_to {hi}")
    cond = F.col(ts).isNotNull()
    if lo is not None:
        cond = cond & (F.col(ts) >= ntz_literal(lo))
    if hi is not None:
        cond = cond & (F.col(ts) < ntz_literal(hi + _dt.timedelta(days=1)))
    return trades.where(cond)


def in_session(ts: Column | str, time_from: int, time_to: int) -> Column:
    """True when the time of day of ``ts`` lies in ``[time_from, time_to]`` (HHmm, inclusive)."""
    lo, hi = session_bounds_millis(time_from, time_to)
    # |2m − (lo + hi)| ≤ hi − lo is lo ≤ m ≤ hi with m written once, so it is computed once.
    return F.abs(ms_of_day(ts) * 2 - F.lit(lo + hi)) <= F.lit(hi - lo)


def filter_session(trades: DataFrame, time_from: int = 1000, time_to: int = 1800, ts: str = "moment") -> DataFrame:
    """Keep rows whose time of day lies in the session, both ends included, to the millisecond."""
    return trades.where(F.col(ts).isNotNull() & in_session(ts, time_from, time_to))


def priced(trades: DataFrame, ts: str = "moment", price: str = "price") -> DataFrame:
    """Keep rows that can take part in a candle: a moment and a price are present."""
    return trades.where(F.col(ts).isNotNull() & F.col(price).isNotNull())


def _as_date(value: _dt.date | str | None) -> _dt.date | None:
    if value is None:
        return None
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    text = str(value)
    if len(text) == 8 and text.isdigit():
        return _dt.date(int(text[:4]), int(text[4:6]), int(text[6:]))
    return _dt.date.fromisoformat(text)
