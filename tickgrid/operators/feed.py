"""Checks of the trade feed: repeated deliveries, conflicting reports, activity and sketches.

All are single aggregations with map-side partial aggregation. Exact distinct counts
are used only where a group is bounded (the copies of one deal, the days of one
symbol); the per-symbol distinct deal count uses a HyperLogLog++ sketch and switches
to an exact count only for symbols whose estimate is small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickgrid.session import checkpoint

# Most small groups sent to every task for the exact-count pass; more are joined by shuffle.
MAX_BROADCAST_KEYS = 1_000_000


def dedup_deliveries(deals: DataFrame, arrival: str = "recv_ts") -> DataFrame:
    """One row per distinct record (all columns but ``arrival``) with its earliest arrival.

    NULLs compare equal, as in grouping; records differing in any column both stay.
    """
    keys = [c for c in deals.columns if c != arrival]
    return deals.groupBy(*keys).agg(F.min(arrival).alias(arrival)).select(*deals.columns)


def conflicting_reports(deals: DataFrame, keys: Sequence[str] = ("symbol", "moment", "deal_id"),
                        price: str = "price") -> DataFrame:
    """Deals reported with two or more different prices: ``*keys, prices, min_price, max_price``."""
    kept = deals.where(F.col("moment").isNotNull() & F.col(price).isNotNull())
    agg = kept.groupBy(*keys).agg(
        F.count_distinct(price).cast("long").alias("prices"),
        F.min(price).alias("min_price"),
        F.max(price).alias("max_price"),
    )
    return agg.where(F.col("prices") >= 2)


def symbol_activity(deals: DataFrame) -> DataFrame:
    """Per symbol: deal count, first and last moment, number of distinct trading days."""
    kept = deals.where(F.col("moment").isNotNull())
    return kept.groupBy("symbol").agg(
        F.count(F.lit(1)).cast("long").alias("deals"),
        F.min("moment").alias("first_moment"),
        F.max("moment").alias("last_moment"),
        F.count_distinct(F.to_date("moment")).cast("long").alias("trading_days"),
    )


def approx_quantiles(df: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float],
                     names: Sequence[str], accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles per group; each result is one of the group's values.

    The rank error is at most ``N / accuracy`` for a group of ``N`` values.
    """
    agg = df.groupBy(*keys).agg(F.percentile_approx(value, list(probs), accuracy).alias("_q"))
    return agg.select(*keys, *[F.col("_q")[k].alias(n) for k, n in enumerate(names)])


def approx_distinct(df: DataFrame, key: str, value: str, name: str, rsd: float = 0.01,
                    exact_below: int = 100) -> DataFrame:
    """Approximate distinct count of ``value`` per ``key`` in column ``name``, exact for small groups.

    A HyperLogLog++ sketch estimates every group (one pass, materialised: one row per
    group). Groups whose estimate is under four times ``exact_below`` are counted
    exactly in a second pass that keeps only their rows through a size-checked
    broadcast semi-join, so any group with fewer than ``exact_below`` distinct values
    gets its exact count and large groups are never shuffled for it.
    """
    est = checkpoint(df.groupBy(key).agg(F.approx_count_distinct(value, rsd).alias("_est")))
    small = est.where(F.col("_est") < 4 * exact_below).select(key)
    if small.limit(MAX_BROADCAST_KEYS + 1).count() <= MAX_BROADCAST_KEYS:
        small = F.broadcast(small)
    exact = df.join(small, key, "left_semi").groupBy(key).agg(F.count_distinct(value).alias("_exact"))
    out = est.join(exact, key, "left")
    return out.select(key, F.coalesce("_exact", "_est").cast("long").alias(name))
