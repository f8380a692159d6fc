"""Feed-quality reports over ``deals``: repeated deliveries, conflicts, activity and sketches.

Each function takes a SparkSession and the folder holding the tables and returns a
DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickgrid.operators import feed
from tickgrid.operators.correlation import correlate
from tickgrid.session import table


def _deals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "deals")


def deal_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct deal record with its first arrival time."""
    return feed.dedup_deliveries(_deals(spark, tables_dir))


def conflicting_deals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deals reported more than once with different prices."""
    return feed.conflicting_reports(_deals(spark, tables_dir))


def symbol_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol, how many deals, first and last moment, and on how many days it trades."""
    return feed.symbol_activity(_deals(spark, tables_dir))


def approx_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 5th, 50th and 95th percentile price per symbol and trading date."""
    d = _deals(spark, tables_dir).where(F.col("moment").isNotNull() & F.col("price").isNotNull())
    d = d.select("symbol", F.to_date("moment").alias("trade_date"), "price")
    return feed.approx_quantiles(d, ["symbol", "trade_date"], "price", [0.05, 0.5, 0.95], ["p05", "p50", "p95"])


def approx_distinct_deals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate number of distinct deal ids per symbol; exact below a hundred."""
    return feed.approx_distinct(_deals(spark, tables_dir).select("symbol", "deal_id"), "symbol", "deal_id",
                               "deals_approx")


def price_volume_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of deal price and volume per symbol, repeated rows included, rows without either left out."""
    d = _deals(spark, tables_dir).select("symbol", "price", F.col("volume").cast("double").alias("volume"))
    d = d.where(F.col("price").isNotNull() & F.col("volume").isNotNull())
    return correlate(d, ["symbol"], "price", "volume")


# Reference SQL (DuckDB dialect, tables registered as views under their names).

DEAL_DEDUP_SQL = """
SELECT symbol, board, moment, deal_id, price, volume, open_pos, direction, min(recv_ts) AS recv_ts
FROM deals GROUP BY ALL"""

CONFLICTING_DEALS_SQL = """
SELECT symbol, moment, deal_id, count(DISTINCT price) AS prices, min(price) AS min_price, max(price) AS max_price
FROM deals WHERE moment IS NOT NULL AND price IS NOT NULL GROUP BY ALL HAVING count(DISTINCT price) >= 2"""

SYMBOL_ACTIVITY_SQL = """
SELECT symbol, count(*) AS deals, min(moment) AS first_moment, max(moment) AS last_moment,
       count(DISTINCT moment::DATE) AS trading_days
FROM deals WHERE moment IS NOT NULL GROUP BY symbol"""

PRICE_VOLUME_CORRELATION_SQL = """
WITH d AS (SELECT symbol, price AS x, volume::DOUBLE AS y FROM deals WHERE price IS NOT NULL AND volume IS NOT NULL),
st AS (SELECT symbol, count(*) AS n, covar_pop(x, y) AS cv, stddev_pop(x) AS s1, stddev_pop(y) AS s2,
              max(abs(x)) AS m1, max(abs(y)) AS m2 FROM d GROUP BY symbol)
SELECT symbol, n, CASE WHEN n >= 2 AND s1 > 1e-12 * m1 AND s2 > 1e-12 * m2
                       THEN greatest(-1.0, least(1.0, cv / (s1 * s2))) END AS correlation FROM st"""
