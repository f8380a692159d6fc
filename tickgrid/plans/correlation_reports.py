"""Close series, pair alignment, returns and correlations over ``deals`` and ``watchlists``.

Each function takes a SparkSession and the folder holding the tables and returns a
DataFrame. Requested symbols come from a stored watchlist and are compared exactly;
their list is pushed into the ``deals`` scan when it is of bounded size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickgrid.operators import correlation as corr
from tickgrid.operators import series
from tickgrid.operators.filters import filter_symbols
from tickgrid.operators.matrix import symmetric_power_iteration
from tickgrid.operators.ticks import tick_correlations
from tickgrid.session import checkpoint, table

ORIGIN = "2025-02-03 10:00:00"


def _trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "deals").select("symbol", "moment", "deal_id", "price")


def _watchlist(spark: SparkSession, tables_dir: str, list_name: str | None) -> DataFrame:
    w = table(spark, tables_dir, "watchlists").select("list_name", "symbol")
    return w if list_name is None else w.where(F.col("list_name") == list_name)


def _requested(spark: SparkSession, tables_dir: str, list_name: str | None):
    """Pairs of a watchlist (or of all lists) and the deals of their symbols."""
    lists = _watchlist(spark, tables_dir, list_name)
    pairs = corr.symbol_pairs(lists)
    trades = filter_symbols(_trades(spark, tables_dir), lists.select("symbol"))
    return pairs, trades


def close_series(spark: SparkSession, tables_dir: str, widths_ms: Sequence[int] = (60_000, 300_000),
                 origin: str = ORIGIN) -> DataFrame:
    """Closing price of every symbol in every non-empty bucket at each width."""
    return series.close_series(_trades(spark, tables_dir), list(widths_ms), origin)


def ordered_close_series(spark: SparkSession, tables_dir: str, width_ms: int = 300_000,
                         origin: str = ORIGIN) -> DataFrame:
    """Each symbol's closes in numeric bucket order with their 1-based position ``seq``."""
    closes = series.close_series(_trades(spark, tables_dir), [width_ms], origin)
    return series.with_position(closes.select("symbol", "bucket", "close"), ["symbol"], "bucket").select(
        "symbol", "bucket", "seq", "close")


def close_returns(spark: SparkSession, tables_dir: str, width_ms: int = 300_000,
                  origin: str = ORIGIN) -> DataFrame:
    """Simple returns between consecutive closes of each symbol's own series."""
    closes = series.close_series(_trades(spark, tables_dir), [width_ms], origin)
    return series.close_returns(closes.select("symbol", "bucket", "close"))


def symbol_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every unordered pair of requested symbols once per watchlist, traded or not."""
    return corr.symbol_pairs(_watchlist(spark, tables_dir, None))


def _front_closes(spark: SparkSession, tables_dir: str, list_name: str, width_ms: int, origin: str):
    pairs, trades = _requested(spark, tables_dir, list_name)
    closes = series.close_series(trades, [width_ms], origin).drop("width_ms")
    return pairs, closes


def outer_aligned_closes(spark: SparkSession, tables_dir: str, list_name: str = "front",
                         width_ms: int = 300_000, origin: str = ORIGIN) -> DataFrame:
    """Close series of each requested pair aligned by a full outer join on the bucket."""
    pairs, closes = _front_closes(spark, tables_dir, list_name, width_ms, origin)
    return corr.align_outer(closes, pairs, keys=["bucket"])


def common_aligned_closes(spark: SparkSession, tables_dir: str, list_name: str = "front",
                          width_ms: int = 300_000, origin: str = ORIGIN) -> DataFrame:
    """Close series of each requested pair on the buckets where both traded."""
    pairs, closes = _front_closes(spark, tables_dir, list_name, width_ms, origin)
    return corr.align_common(closes, pairs, keys=["bucket"])


def pair_returns(spark: SparkSession, tables_dir: str, list_name: str = "front",
                 width_ms: int = 300_000, origin: str = ORIGIN) -> DataFrame:
    """Returns of both symbols of each pair between consecutive common buckets."""
    pairs, closes = _front_closes(spark, tables_dir, list_name, width_ms, origin)
    aligned = corr.align_common(closes, pairs, keys=["bucket"])
    return corr.pair_returns(aligned, series_keys=[]).select("sec1", "sec2", "bucket", "r1", "r2")


def requested_pair_correlations(spark: SparkSession, tables_dir: str, list_name: str,
                                widths_ms: Sequence[int], origin: str = ORIGIN,
                                time_from: int = 1000, time_to: int = 1800) -> DataFrame:
    """Return correlation of every pair of one watchlist at each width, traded or not."""
    pairs, trades = _requested(spark, tables_dir, list_name)
    closes = series.close_series(trades, list(widths_ms), origin, time_from, time_to)
    return corr.pair_correlations(closes, pairs, list(widths_ms))


def lagged_correlations(spark: SparkSession, tables_dir: str, list_name: str = "front",
                        widths_ms: Sequence[int] = (60_000, 300_000), shifts: Sequence[int] = (0, 1, 2),
                        origin: str = ORIGIN) -> DataFrame:
    """Return correlation per requested pair, width and shift of the second side."""
    pairs, trades = _requested(spark, tables_dir, list_name)
    closes = series.close_series(trades, list(widths_ms), origin)
    rets = corr.pair_returns(corr.align_common(closes, pairs), ["width_ms"], keep_chunk=True)
    return corr.lagged_correlations(rets, pairs, list(widths_ms), shifts)


def lagged_correlations_all_pairs(spark: SparkSession, tables_dir: str, widths_ms: Sequence[int] = (60_000, 300_000),
                                  shifts: Sequence[int] = (0, 1, 2), origin: str = ORIGIN) -> DataFrame:
    """Lagged return correlation of every pair of traded symbols, to find symbols that follow others."""
    closes = series.close_series(_trades(spark, tables_dir), list(widths_ms), origin)
    return corr.lagged_pair_correlations(closes, None, list(widths_ms), shifts)


def all_pairs_correlation(spark: SparkSession, tables_dir: str,
                          widths_ms: Sequence[int] = (60_000, 300_000), origin: str = ORIGIN) -> DataFrame:
    """Return correlation of every pair of symbols traded in the session, at each width."""
    closes = series.close_series(_trades(spark, tables_dir), list(widths_ms), origin)
    return corr.pair_correlations(closes, None, list(widths_ms))


def strongest_pairs(spark: SparkSession, tables_dir: str, top: int = 10, min_n: int = 30,
                    widths_ms: Sequence[int] = (60_000, 300_000), origin: str = ORIGIN) -> DataFrame:
    """The ``top`` most positively correlated pairs per width with at least ``min_n`` returns.

    Spark limits each window group before the shuffle, so only the local leaders of
    each partition travel to the final ranking.
    """
    allp = all_pairs_correlation(spark, tables_dir, widths_ms, origin)
    kept = allp.where(F.col("correlation").isNotNull() & (F.col("n") >= min_n))
    w = Window.partitionBy("width_ms").orderBy(F.col("correlation").desc(), "sec1", "sec2")
    ranked = kept.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.select("width_ms", F.col("rank").cast("int").alias("rank"), "sec1", "sec2", "n", "correlation")


def market_factor(spark: SparkSession, tables_dir: str, width_ms: int = 300_000, min_n: int = 30, steps: int = 50,
                  origin: str = ORIGIN) -> DataFrame:
    """How strongly each traded symbol moves with all others: ``symbol, weight``.

    The weights are the direction that repeated products with the matrix of all return
    correlations approach, scaled so that the largest is 1 or -1. Pairs with fewer than ``min_n``
    returns, or without a coefficient, count as uncorrelated.
    """
    closes = corr.stored_closes(series.close_series(_trades(spark, tables_dir), [width_ms], origin))
    symbols = checkpoint(closes.select(F.col("symbol").alias("i")).distinct())
    found = corr.tile_correlations(closes, [width_ms]).where((F.col("n") >= min_n) & (F.col("correlation") != 0))
    alone = symbols.select("i", F.col("i").alias("j"), F.lit(1.0).alias("value"))
    half = checkpoint(found.select(F.col("sec1").alias("i"), F.col("sec2").alias("j"), F.col("correlation").alias("value")).unionByName(alone))
    return symmetric_power_iteration(half, symbols, steps).select(F.col("i").alias("symbol"), F.col("x").alias("weight"))


def daily_pair_correlation(spark: SparkSession, tables_dir: str, list_name: str = "front",
                           width_ms: int = 60_000) -> DataFrame:
    """Return correlation of each requested pair for every day on which both symbols trade.

    Buckets start at the session's start. A day without a common bucket has no returns: ``n``
    is 0 and the coefficient NULL.
    """
    pairs, trades = _requested(spark, tables_dir, list_name)
    closes = series.daily_close_series(trades, width_ms)
    aligned = corr.align_common(closes, pairs, keys=["trade_date", "bucket"])
    # One pair's series on one day holds at most one row per bucket of that day's session.
    rets = corr.pair_returns(aligned, ["trade_date"], keep_first=True, chunk=None)
    found = corr.correlate(rets, ["sec1", "sec2", "trade_date"])
    days = closes.select("symbol", "trade_date").distinct()
    wanted = (pairs.select("sec1", "sec2").distinct()
              .join(days.withColumnRenamed("symbol", "sec1"), "sec1")
              .join(days.withColumnRenamed("symbol", "sec2"), ["sec2", "trade_date"]))
    return wanted.join(found, ["sec1", "sec2", "trade_date"], "left").select(
        "sec1", "sec2", "trade_date", F.coalesce("n", F.lit(0).cast("long")).alias("n"), "correlation")


def tick_return_correlations(spark: SparkSession, tables_dir: str, list_name: str = "front") -> DataFrame:
    """Return correlation of each requested pair from every trade, for symbols that seldom trade at once."""
    pairs, trades = _requested(spark, tables_dir, list_name)
    return tick_correlations(trades, pairs)


def watchlist_correlations(spark: SparkSession, tables_dir: str,
                           widths_ms: Sequence[int] = (60_000, 300_000), origin: str = ORIGIN) -> DataFrame:
    """The correlation job for every stored watchlist at once: each distinct pair is computed once."""
    pairs, trades = _requested(spark, tables_dir, None)
    closes = series.close_series(trades, list(widths_ms), origin)
    return corr.pair_correlations(closes, pairs, list(widths_ms), groups=["list_name"])


# Reference SQL (DuckDB dialect, tables registered as views under their names). Tests run
# each statement next to the Spark report of the same name and compare the rows.

def closes_sql(widths: str, session: tuple[int, int] = (36000000, 64800000), symbols: str = "TRUE") -> str:
    lo, hi = session
    return f"""
SELECT symbol, width_ms, floor((epoch_ms(moment) - 1738576800000) / width_ms)::BIGINT AS bucket,
       arg_max(price, (moment, deal_id, price)) AS close
FROM deals, (SELECT unnest([{widths}])::BIGINT AS width_ms)
WHERE moment IS NOT NULL AND price IS NOT NULL AND epoch_ms(moment) % 86400000 BETWEEN {lo} AND {hi}
  AND {symbols}
GROUP BY ALL"""


def _pairs_sql(list_filter: str) -> str:
    return f"""
SELECT DISTINCT a.list_name, a.symbol AS sec1, b.symbol AS sec2
FROM watchlists a JOIN watchlists b ON a.list_name = b.list_name AND a.symbol < b.symbol
WHERE {list_filter}"""


def _correlation_sql(pairs: str, closes: str, widths: str, keys: str = "p.sec1, p.sec2, w.width_ms") -> str:
    return f"""
WITH c AS ({closes}),
p AS ({pairs}),
al AS (SELECT q.sec1, q.sec2, a.width_ms, a.bucket, a.close AS c1, b.close AS c2
       FROM (SELECT DISTINCT sec1, sec2 FROM p) q
       JOIN c a ON a.symbol = q.sec1 JOIN c b ON b.symbol = q.sec2 AND b.width_ms = a.width_ms AND b.bucket = a.bucket),
r AS (SELECT *, lag(c1) OVER w AS p1, lag(c2) OVER w AS p2 FROM al
      WINDOW w AS (PARTITION BY sec1, sec2, width_ms ORDER BY bucket)),
rr AS (SELECT sec1, sec2, width_ms, (c1 - p1) / p1 AS r1, (c2 - p2) / p2 AS r2 FROM r
       WHERE p1 IS NOT NULL AND p1 <> 0 AND p2 <> 0),
st AS (SELECT sec1, sec2, width_ms, count(*) AS n, covar_pop(r1, r2) AS cv, stddev_pop(r1) AS s1,
              stddev_pop(r2) AS s2, max(abs(r1)) AS m1, max(abs(r2)) AS m2 FROM rr GROUP BY ALL)
SELECT {keys}, coalesce(st.n, 0)::BIGINT AS n,
       CASE WHEN st.n >= 2 AND s1 > 1e-12 * m1 AND s2 > 1e-12 * m2
            THEN greatest(-1.0, least(1.0, cv / (s1 * s2))) END AS correlation
FROM p, (SELECT unnest([{widths}])::BIGINT AS width_ms) w
LEFT JOIN st ON st.sec1 = p.sec1 AND st.sec2 = p.sec2 AND st.width_ms = w.width_ms"""


CLOSE_SERIES_SQL = closes_sql("60000, 300000")

ORDERED_CLOSE_SERIES_SQL = f"""
SELECT symbol, bucket, row_number() OVER (PARTITION BY symbol ORDER BY bucket) AS seq, close
FROM ({closes_sql("300000")})"""

CLOSE_RETURNS_SQL = f"""
SELECT symbol, bucket, prev_bucket, CASE WHEN prev_close <> 0 THEN (close - prev_close) / prev_close END AS ret
FROM (SELECT *, lag(bucket) OVER w AS prev_bucket, lag(close) OVER w AS prev_close
      FROM ({closes_sql("300000")}) WINDOW w AS (PARTITION BY symbol ORDER BY bucket))
WHERE prev_bucket IS NOT NULL"""

SYMBOL_PAIRS_SQL = _pairs_sql("TRUE")

_FRONT = "symbol IN (SELECT symbol FROM watchlists WHERE list_name = 'front')"

OUTER_ALIGNED_CLOSES_SQL = f"""
WITH c AS ({closes_sql("300000", symbols=_FRONT)}), p AS ({_pairs_sql("a.list_name = 'front'")}),
l AS (SELECT p.sec1, p.sec2, c.bucket, c.close FROM p JOIN c ON c.symbol = p.sec1),
r AS (SELECT p.sec1, p.sec2, c.bucket, c.close FROM p JOIN c ON c.symbol = p.sec2)
SELECT coalesce(l.sec1, r.sec1) AS sec1, coalesce(l.sec2, r.sec2) AS sec2, coalesce(l.bucket, r.bucket) AS bucket,
       l.close AS close1, r.close AS close2
FROM l FULL JOIN r ON l.sec1 = r.sec1 AND l.sec2 = r.sec2 AND l.bucket = r.bucket"""

COMMON_ALIGNED_CLOSES_SQL = f"""
WITH c AS ({closes_sql("300000", symbols=_FRONT)}), p AS ({_pairs_sql("a.list_name = 'front'")})
SELECT p.sec1, p.sec2, a.bucket, a.close AS close1, b.close AS close2
FROM p JOIN c a ON a.symbol = p.sec1 JOIN c b ON b.symbol = p.sec2 AND b.bucket = a.bucket"""

PAIR_RETURNS_SQL = f"""
WITH al AS ({COMMON_ALIGNED_CLOSES_SQL}),
r AS (SELECT *, lag(close1) OVER w AS p1, lag(close2) OVER w AS p2 FROM al
      WINDOW w AS (PARTITION BY sec1, sec2 ORDER BY bucket))
SELECT sec1, sec2, bucket, (close1 - p1) / p1 AS r1, (close2 - p2) / p2 AS r2 FROM r
WHERE p1 IS NOT NULL AND p1 <> 0 AND p2 <> 0"""

_TRADED_PAIRS = (
    "SELECT DISTINCT a.symbol AS sec1, b.symbol AS sec2 FROM (SELECT DISTINCT symbol FROM c) a "
    "JOIN (SELECT DISTINCT symbol FROM c) b ON a.symbol < b.symbol")

ALL_PAIRS_CORRELATION_SQL = _correlation_sql(
    _TRADED_PAIRS, closes_sql("60000, 300000"), "60000, 300000")

WATCHLIST_CORRELATIONS_SQL = _correlation_sql(
    _pairs_sql("TRUE"), closes_sql("60000, 300000"), "60000, 300000",
    keys="p.list_name, p.sec1, p.sec2, w.width_ms")

STRONGEST_PAIRS_SQL = f"""
SELECT width_ms, rank::INTEGER AS rank, sec1, sec2, n, correlation FROM (
  SELECT *, row_number() OVER (PARTITION BY width_ms ORDER BY correlation DESC, sec1, sec2) AS rank
  FROM ({ALL_PAIRS_CORRELATION_SQL}) WHERE correlation IS NOT NULL AND n >= 30)
WHERE rank <= 10"""

def lagged_sql(pairs: str, symbols: str, widths: str = "60000, 300000", session: tuple[int, int] = (36000000, 64800000)) -> str:
    return f"""
WITH c AS ({closes_sql(widths, session, symbols)}),
p AS ({pairs}),
al AS (SELECT p.sec1, p.sec2, a.width_ms, a.bucket, a.close AS c1, b.close AS c2
       FROM p JOIN c a ON a.symbol = p.sec1 JOIN c b ON b.symbol = p.sec2 AND b.width_ms = a.width_ms
       AND b.bucket = a.bucket),
r AS (SELECT *, lag(c1) OVER w AS p1, lag(c2) OVER w AS p2 FROM al
      WINDOW w AS (PARTITION BY sec1, sec2, width_ms ORDER BY bucket)),
rr AS (SELECT sec1, sec2, width_ms, bucket, (c1 - p1) / p1 AS r1, (c2 - p2) / p2 AS r2 FROM r
       WHERE p1 IS NOT NULL AND p1 <> 0 AND p2 <> 0),
t AS (SELECT *, row_number() OVER (PARTITION BY sec1, sec2, width_ms ORDER BY bucket) AS t FROM rr),
s AS (SELECT unnest([0, 1, 2]) AS shift),
j AS (SELECT x.sec1, x.sec2, x.width_ms, s.shift, x.r1, y.r2 FROM t x, s
      JOIN t y ON y.sec1 = x.sec1 AND y.sec2 = x.sec2 AND y.width_ms = x.width_ms AND y.t = x.t + s.shift),
st AS (SELECT sec1, sec2, width_ms, shift, count(*) AS n, covar_pop(r1, r2) AS cv, stddev_pop(r1) AS s1,
              stddev_pop(r2) AS s2, max(abs(r1)) AS m1, max(abs(r2)) AS m2 FROM j GROUP BY ALL)
SELECT p.sec1, p.sec2, w.width_ms, s.shift::INTEGER AS shift, coalesce(st.n, 0)::BIGINT AS n,
       CASE WHEN st.n >= 2 AND s1 > 1e-12 * m1 AND s2 > 1e-12 * m2
            THEN greatest(-1.0, least(1.0, cv / (s1 * s2))) END AS correlation
FROM p, (SELECT unnest([{widths}])::BIGINT AS width_ms) w, s
LEFT JOIN st ON st.sec1 = p.sec1 AND st.sec2 = p.sec2 AND st.width_ms = w.width_ms AND st.shift = s.shift"""


LAGGED_CORRELATIONS_SQL = lagged_sql(_pairs_sql("a.list_name = 'front'"), _FRONT)

LAGGED_CORRELATIONS_ALL_PAIRS_SQL = lagged_sql(_TRADED_PAIRS, "TRUE")

DAILY_PAIR_CORRELATION_SQL = f"""
WITH d AS (SELECT symbol, moment, deal_id, price, epoch_ms(moment) % 86400000 AS msd FROM deals
           WHERE moment IS NOT NULL AND price IS NOT NULL AND {_FRONT}),
c AS (SELECT symbol, moment::DATE AS trade_date, floor((msd - 36000000) / 60000)::BIGINT AS bucket,
             arg_max(price, (moment, deal_id, price)) AS close
      FROM d WHERE msd BETWEEN 36000000 AND 64800000 GROUP BY ALL),
p AS ({_pairs_sql("a.list_name = 'front'")}),
al AS (SELECT p.sec1, p.sec2, a.trade_date, a.bucket, a.close AS c1, b.close AS c2
       FROM p JOIN c a ON a.symbol = p.sec1
       JOIN c b ON b.symbol = p.sec2 AND b.trade_date = a.trade_date AND b.bucket = a.bucket),
r AS (SELECT *, lag(c1) OVER w AS p1, lag(c2) OVER w AS p2 FROM al
      WINDOW w AS (PARTITION BY sec1, sec2, trade_date ORDER BY bucket)),
rr AS (SELECT sec1, sec2, trade_date,
              CASE WHEN p1 <> 0 AND p2 <> 0 THEN (c1 - p1) / p1 END AS r1,
              CASE WHEN p1 <> 0 AND p2 <> 0 THEN (c2 - p2) / p2 END AS r2 FROM r),
st AS (SELECT sec1, sec2, trade_date, count(r1) AS n, covar_pop(r1, r2) AS cv, stddev_pop(r1) AS s1,
              stddev_pop(r2) AS s2, max(abs(r1)) AS m1, max(abs(r2)) AS m2 FROM rr GROUP BY ALL)
SELECT sec1, sec2, trade_date, coalesce(n, 0)::BIGINT AS n,
       CASE WHEN n >= 2 AND s1 > 1e-12 * m1 AND s2 > 1e-12 * m2
            THEN greatest(-1.0, least(1.0, cv / (s1 * s2))) END AS correlation
FROM (SELECT DISTINCT p.sec1, p.sec2, a.trade_date FROM p JOIN c a ON a.symbol = p.sec1
      JOIN c b ON b.symbol = p.sec2 AND b.trade_date = a.trade_date)
LEFT JOIN st USING (sec1, sec2, trade_date)"""

TICK_RETURN_CORRELATIONS_SQL = f"""
WITH t AS (SELECT symbol, moment, arg_max(price, (deal_id, price)) AS price FROM deals
           WHERE moment IS NOT NULL AND price IS NOT NULL AND {_FRONT}
             AND epoch_ms(moment) % 86400000 BETWEEN 36000000 AND 64800000 GROUP BY symbol, moment),
s AS (SELECT symbol, lag(moment) OVER w AS a, moment AS b, price, lag(price) OVER w AS p FROM t
      WINDOW w AS (PARTITION BY symbol ORDER BY moment)),
r AS (SELECT symbol, a, b, (price - p) / p AS r FROM s WHERE p <> 0),
q AS (SELECT symbol, sum(r * r) AS q FROM r GROUP BY symbol),
p AS (SELECT DISTINCT a.symbol AS sec1, b.symbol AS sec2 FROM watchlists a JOIN watchlists b ON a.symbol < b.symbol
      WHERE a.list_name = 'front' AND b.list_name = 'front'),
o AS (SELECT sec1, sec2, count(*) AS n, sum(x.r * y.r) AS s FROM p JOIN r x ON x.symbol = sec1
      JOIN r y ON y.symbol = sec2 AND x.a < y.b AND y.a < x.b GROUP BY sec1, sec2)
SELECT p.sec1, p.sec2, coalesce(o.n, 0) AS n, CASE WHEN q1.q > 0 AND q2.q > 0 THEN o.s / sqrt(q1.q * q2.q) END AS correlation
FROM p LEFT JOIN o ON o.sec1 = p.sec1 AND o.sec2 = p.sec2 LEFT JOIN q q1 ON q1.symbol = p.sec1 LEFT JOIN q q2 ON q2.symbol = p.sec2
"""
