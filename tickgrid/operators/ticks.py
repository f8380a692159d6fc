"""Return correlation from every trade, without time buckets.

Two symbols seldom trade at the same moment, and closes on common buckets leave out what
happens in between. Here each return spans the time from one trade to the symbol's next,
and the products of all returns that overlap in time are summed up. At any moment
one return of each symbol is under way, and any two that overlap meet for the first
time at the moment when the later one begins. So it is enough to know, at each moment
at which either trades, both returns under way: one pass in order of time, no interval join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickgrid.functions.timecols import epoch_micros, floor_div
from tickgrid.operators.correlation import MAX_BROADCAST_PAIRS, _bounded
from tickgrid.operators.filters import filter_session, priced
from tickgrid.operators.series import with_following
from tickgrid.session import materialize, run_folder

# Span of time whose trades one task puts in order, for a symbol or a pair.
TICK_CHUNK_US = 3_600_000_000


def tick_returns(trades: DataFrame, time_from: int = 1000, time_to: int = 1800, chunk_us: int = TICK_CHUNK_US) -> DataFrame:
    """``symbol, t, r``: at each moment ``t`` (epoch microseconds) a symbol trades, its return to the next such moment.

    The price at a moment is that of the greatest ``(deal_id, price)``. ``r`` is NULL at the last
    moment and where the price is zero.
    """
    kept = filter_session(priced(trades), time_from, time_to).withColumn("t", epoch_micros("moment"))
    ticks = kept.groupBy("symbol", "t").agg(F.max(F.struct("deal_id", "price"))["price"].alias("price"))
    ahead = with_following(ticks, ["symbol"], "t", "price", 1, chunk=chunk_us)
    change = (F.get("next", F.lit(0)) - F.col("price")) / F.col("price")
    return ahead.select("symbol", "t", F.when(F.col("price") != 0, change).alias("r"))


def tick_correlations(trades: DataFrame, pairs: DataFrame, time_from: int = 1000, time_to: int = 1800,
                      chunk_us: int = TICK_CHUNK_US) -> DataFrame:
    """``sec1, sec2, n, correlation`` for every row of ``pairs``, traded or not.

    ``n`` counts the overlapping pairs of returns. The sum of their products is divided by the root of
    both symbols' sums of squares, so the coefficient may exceed 1; it is NULL without
    overlap or when a symbol's price never changes.
    """
    spark, pair = trades.sparkSession, ["sec1", "sec2"]
    returns = materialize(tick_returns(trades, time_from, time_to, chunk_us), run_folder(spark, "tick-returns"))
    pairs = _bounded(pairs.select(*pair).distinct(), MAX_BROADCAST_PAIRS)
    sides = F.array(*[F.struct(F.col(s).alias("symbol"), F.lit(s).alias("side")) for s in pair])
    rows = returns.join(pairs.select(*pair, F.explode(sides).alias("_s")).select(*pair, "_s.*"), "symbol")

    # One row per moment. A struct marks that the symbol trades there, also where no return begins.
    chunk = [*pair, "_chunk"]
    rows = rows.withColumn("_chunk", floor_div(F.col("t"), chunk_us)).repartition(*chunk)
    moments = rows.groupBy(*chunk, "t").agg(*[F.max(F.when(F.col("side") == s, F.struct("r"))).alias(f"_{s}") for s in pair])
    so_far = Window.partitionBy(*chunk).orderBy("t")
    under_way = moments.select(*chunk, *[F.last(f"_{s}", ignorenulls=True).over(so_far).alias(f"_{s}") for s in pair])
    latest = moments.groupBy(*chunk).agg(*[F.max(F.when(F.col(f"_{s}").isNotNull(), F.struct("t", f"_{s}")))[f"_{s}"].alias(f"_{s}") for s in pair])
    earlier = Window.partitionBy(*pair).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = latest.select(*chunk, *[F.last(f"_{s}", ignorenulls=True).over(earlier).alias(f"_{s}_before") for s in pair])
    r1, r2 = (F.coalesce(f"_{s}", f"_{s}_before")["r"] for s in pair)
    sums = under_way.join(carried, chunk).groupBy(*pair).agg(F.count(r1 * r2).alias("n"), F.sum(r1 * r2).alias("_sum"))

    squares = returns.groupBy("symbol").agg(F.sum(F.col("r") * F.col("r")).alias("_q"))
    out = pairs.join(sums, pair, "left")
    for s in pair:
        out = out.join(squares.select(F.col("symbol").alias(s), F.col("_q").alias(f"_q_{s}")), s, "left")
    size = F.sqrt("_q_sec1") * F.sqrt("_q_sec2")
    return out.select(*pair, F.coalesce("n", F.lit(0)).alias("n"), F.when((F.col("n") > 0) & (size > 0), F.col("_sum") / size).alias("correlation"))
