"""Reports over the trade feed table ``deals``: prices per day, candles, filters and buckets.

Each function takes a SparkSession and the folder holding the tables and returns a
DataFrame; nothing is collected. The parameters in the signatures are the defaults
the reports are known by.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickgrid.functions.timecols import trade_date
from tickgrid.operators import buckets, candles, filters
from tickgrid.session import table

DEAL_COLUMNS = ["symbol", "board", "moment", "deal_id", "price", "volume", "open_pos", "direction", "recv_ts"]
ORIGIN = "2025-02-03 10:00:00"


def _deals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "deals")


def _dated(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = _deals(spark, tables_dir).select("symbol", "moment", "deal_id", "price")
    return d.withColumn("trade_date", trade_date("moment"))


def open_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Opening price per symbol and trading date: earliest deal, lowest id on a time tie."""
    return candles.open_price(_dated(spark, tables_dir), ["symbol", "trade_date"])


def close_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closing price per symbol and trading date: latest deal, highest id on a time tie."""
    return candles.close_price(_dated(spark, tables_dir), ["symbol", "trade_date"])


def high_low_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest and lowest price per symbol and trading date, negative prices included."""
    return candles.high_low(_dated(spark, tables_dir), ["symbol", "trade_date"])


def session_candles(spark: SparkSession, tables_dir: str, width_ms: int = 3_600_000,
                    time_from: int = 1000, time_to: int = 1800) -> DataFrame:
    """Hourly session candles per symbol, anchored at each day's session start."""
    trades = _deals(spark, tables_dir).select("symbol", "moment", "deal_id", "price")
    return candles.session_candles(trades, width_ms, time_from, time_to)


def multi_width_candles(spark: SparkSession, tables_dir: str,
                        widths_ms=(60_000, 300_000, 3_600_000), origin: str = ORIGIN) -> DataFrame:
    """Candles at several widths in one pass, buckets numbered from one fixed origin."""
    trades = _deals(spark, tables_dir).select("symbol", "moment", "deal_id", "price")
    return candles.multi_width_candles(trades, list(widths_ms), origin)


def candle_resample(spark: SparkSession, tables_dir: str, fine_ms: int = 300_000,
                    coarse_ms: int = 3_600_000) -> DataFrame:
    """Five-minute session candles rolled up into hourly candles."""
    trades = _deals(spark, tables_dir).select("symbol", "moment", "deal_id", "price")
    fine = candles.session_candles(trades, fine_ms)
    return candles.resample_candles(fine, coarse_ms).select("symbol", "start", *candles.OHLC)


def deals_matching_pattern(spark: SparkSession, tables_dir: str,
                           pattern: str = "[A-Z]+[FGHJKMNQUVXZ][0-9]") -> DataFrame:
    """Deals whose symbol matches a regular expression in full."""
    return filters.filter_symbol_pattern(_deals(spark, tables_dir), pattern).select(*DEAL_COLUMNS)


def deals_for_symbols(spark: SparkSession, tables_dir: str, list_name: str = "legacy") -> DataFrame:
    """Deals of the symbols on one watchlist, compared literally."""
    requested = table(spark, tables_dir, "watchlists").where(F.col("list_name") == list_name).select("symbol")
    return filters.filter_symbols(_deals(spark, tables_dir), requested).select(*DEAL_COLUMNS)


def deals_in_date_range(spark: SparkSession, tables_dir: str,
                        date_from: str = "2025-02-10", date_to: str = "2025-02-14") -> DataFrame:
    """Deals whose trade date lies in a range, both ends included."""
    return filters.filter_dates(_deals(spark, tables_dir), date_from, date_to).select(*DEAL_COLUMNS)


def deals_in_session(spark: SparkSession, tables_dir: str, time_from: int = 1000,
                     time_to: int = 1800) -> DataFrame:
    """Deals whose time of day lies within the session, both ends included."""
    return filters.filter_session(_deals(spark, tables_dir), time_from, time_to).select(*DEAL_COLUMNS)


def session_buckets(spark: SparkSession, tables_dir: str, width_ms: int = 420_000,
                    time_from: int = 1000, time_to: int = 1800) -> DataFrame:
    """Each in-session deal with its bucket counted from that day's session start."""
    kept = filters.filter_session(_deals(spark, tables_dir), time_from, time_to)
    return buckets.bucket_by_session(kept, width_ms, time_from).select(
        "symbol", "deal_id", "moment", "bucket", "start")


def origin_buckets(spark: SparkSession, tables_dir: str, width_ms: int = 420_000,
                   origin: str = ORIGIN) -> DataFrame:
    """Each deal with its bucket numbered from one fixed origin across days."""
    kept = _deals(spark, tables_dir).where(F.col("moment").isNotNull())
    return buckets.bucket_from_origin(kept, width_ms, origin).select(
        "symbol", "deal_id", "moment", "bucket", "start")


def multi_width_buckets(spark: SparkSession, tables_dir: str,
                        widths_ms=(60_000, 300_000, 3_600_000), origin: str = ORIGIN,
                        time_from: int = 1000, time_to: int = 1800) -> DataFrame:
    """Each in-session deal once per width with its origin-anchored bucket."""
    kept = filters.filter_session(_deals(spark, tables_dir), time_from, time_to)
    fanned = buckets.bucket_from_origin(buckets.expand_widths(kept, list(widths_ms)), "width_ms", origin)
    return fanned.select("symbol", "deal_id", "moment", "width_ms", "bucket")


def candle_revisions(spark: SparkSession, tables_dir: str, width_ms: int = 3_600_000) -> DataFrame:
    """Session candles that deals received after their trading day changed, before and after.

    A published candle holds the deals received before the midnight that ends its day; its
    prices are NULL where there was none yet. Unchanged candles are left out.
    """
    deals = _deals(spark, tables_dir).select("symbol", "moment", "deal_id", "price", "recv_ts")
    in_time = F.col("recv_ts") < F.date_add(trade_date("moment"), 1).cast("timestamp_ntz")
    prices = ["open", "high", "low", "close"]
    before = candles.session_candles(deals.where(in_time), width_ms)
    before = before.withColumnsRenamed({c: f"published_{c}" for c in prices})
    both = candles.session_candles(deals, width_ms).join(before, ["symbol", "start"], "left")
    same = [F.col(c).eqNullSafe(F.col(f"published_{c}")) for c in prices]
    return both.where(~(same[0] & same[1] & same[2] & same[3])).select(
        "symbol", "start", *[f"published_{c}" for c in prices], *prices)


def volume_candles(spark: SparkSession, tables_dir: str, bar_volume: int = 1000) -> DataFrame:
    """Candles of 1,000 traded contracts each, so that busy and quiet hours weigh alike."""
    return candles.volume_candles(_deals(spark, tables_dir), bar_volume)


# Reference SQL (DuckDB dialect, tables registered as views under their names). Tests run
# each statement next to the Spark report of the same name and compare the rows.

_PRICED = "SELECT *, epoch_ms(moment) AS ms FROM deals WHERE moment IS NOT NULL AND price IS NOT NULL"

OPEN_PRICES_SQL = f"""
SELECT symbol, moment::DATE AS trade_date, arg_min(price, (moment, deal_id, price)) AS open
FROM ({_PRICED}) GROUP BY ALL
"""

CLOSE_PRICES_SQL = f"""
SELECT symbol, moment::DATE AS trade_date, arg_max(price, (moment, deal_id, price)) AS close
FROM ({_PRICED}) GROUP BY ALL
"""

HIGH_LOW_PRICES_SQL = f"""
SELECT symbol, moment::DATE AS trade_date, max(price) AS high, min(price) AS low
FROM ({_PRICED}) GROUP BY ALL
"""

SESSION_CANDLES_SQL = f"""
WITH d AS (SELECT *, ms % 86400000 AS msd, ms - ms % 86400000 AS day0 FROM ({_PRICED})),
b AS (SELECT *, make_timestamp((day0 + 36000000 + floor((msd - 36000000) / 3600000)::BIGINT * 3600000) * 1000)
        AS start FROM d WHERE msd BETWEEN 36000000 AND 64800000)
SELECT symbol, start, arg_min(price, (moment, deal_id, price)) AS open, max(price) AS high,
       min(price) AS low, arg_max(price, (moment, deal_id, price)) AS close
FROM b GROUP BY symbol, start
"""

CANDLE_RESAMPLE_SQL = SESSION_CANDLES_SQL

MULTI_WIDTH_CANDLES_SQL = f"""
WITH d AS (SELECT * FROM ({_PRICED}) WHERE ms % 86400000 BETWEEN 36000000 AND 64800000),
w AS (SELECT unnest([60000, 300000, 3600000])::BIGINT AS width_ms),
b AS (SELECT d.*, w.width_ms, floor((ms - 1738576800000) / w.width_ms)::BIGINT AS bucket FROM d, w)
SELECT symbol, width_ms, bucket, make_timestamp((1738576800000 + bucket * width_ms) * 1000) AS start,
       arg_min(price, (moment, deal_id, price)) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, (moment, deal_id, price)) AS close
FROM b GROUP BY symbol, width_ms, bucket
"""

DEALS_MATCHING_PATTERN_SQL = """
SELECT * FROM deals WHERE regexp_full_match(symbol, '[A-Z]+[FGHJKMNQUVXZ][0-9]')
"""

DEALS_FOR_SYMBOLS_SQL = """
SELECT * FROM deals WHERE symbol IN (SELECT symbol FROM watchlists WHERE list_name = 'legacy')
"""

DEALS_IN_DATE_RANGE_SQL = """
SELECT * FROM deals WHERE moment::DATE BETWEEN DATE '2025-02-10' AND DATE '2025-02-14'
"""

DEALS_IN_SESSION_SQL = """
SELECT * FROM deals WHERE moment IS NOT NULL AND epoch_ms(moment) % 86400000 BETWEEN 36000000 AND 64800000
"""

SESSION_BUCKETS_SQL = """
WITH d AS (SELECT symbol, deal_id, moment, epoch_ms(moment) AS ms FROM deals WHERE moment IS NOT NULL),
b AS (SELECT *, floor((ms % 86400000 - 36000000) / 420000)::BIGINT AS bucket, ms - ms % 86400000 AS day0
      FROM d WHERE ms % 86400000 BETWEEN 36000000 AND 64800000)
SELECT symbol, deal_id, moment, bucket, make_timestamp((day0 + 36000000 + bucket * 420000) * 1000) AS start FROM b
"""

ORIGIN_BUCKETS_SQL = """
WITH d AS (SELECT symbol, deal_id, moment, floor((epoch_ms(moment) - 1738576800000) / 420000)::BIGINT AS bucket
           FROM deals WHERE moment IS NOT NULL)
SELECT symbol, deal_id, moment, bucket, make_timestamp((1738576800000 + bucket * 420000) * 1000) AS start FROM d
"""

MULTI_WIDTH_BUCKETS_SQL = """
WITH d AS (SELECT symbol, deal_id, moment, epoch_ms(moment) AS ms FROM deals
           WHERE moment IS NOT NULL AND epoch_ms(moment) % 86400000 BETWEEN 36000000 AND 64800000),
w AS (SELECT unnest([60000, 300000, 3600000])::BIGINT AS width_ms)
SELECT symbol, deal_id, moment, width_ms, floor((ms - 1738576800000) / width_ms)::BIGINT AS bucket FROM d, w
"""

CANDLE_REVISIONS_SQL = f"""
WITH f AS ({SESSION_CANDLES_SQL}),
p AS ({SESSION_CANDLES_SQL.replace("WHERE msd", "WHERE recv_ts < moment::DATE + INTERVAL 1 DAY AND msd")})
SELECT f.symbol, f.start, p.open AS published_open, p.high AS published_high, p.low AS published_low,
       p.close AS published_close, f.open, f.high, f.low, f.close
FROM f LEFT JOIN p ON p.symbol = f.symbol AND p.start = f.start
WHERE (p.open, p.high, p.low, p.close) IS DISTINCT FROM (f.open, f.high, f.low, f.close)
"""

VOLUME_CANDLES_SQL = """
WITH d AS (SELECT symbol, moment, deal_id, price, volume FROM deals
           WHERE moment IS NOT NULL AND price IS NOT NULL AND volume >= 1
             AND epoch_ms(moment) % 86400000 BETWEEN 36000000 AND 64800000
           QUALIFY row_number() OVER (PARTITION BY symbol, moment, deal_id
                                      ORDER BY recv_ts DESC NULLS LAST, price DESC, volume DESC) = 1),
b AS (SELECT *, coalesce(sum(volume) OVER (PARTITION BY symbol ORDER BY moment, deal_id
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)::BIGINT // 1000 AS bar FROM d)
SELECT symbol, bar, min(moment) AS first_moment, max(moment) AS last_moment, arg_min(price, (moment, deal_id)) AS open,
       max(price) AS high, min(price) AS low, arg_max(price, (moment, deal_id)) AS close,
       sum(volume)::BIGINT AS volume, count(*) AS deals
FROM b GROUP BY symbol, bar
"""
