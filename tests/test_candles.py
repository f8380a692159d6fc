"""Candles: golden cases from raw files to written lines, anchors, tie-breaks and laws."""

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F
from tickgrid.operators import buckets, candles


def _written_lines(out):
    lines = []
    for sym_dir in sorted(glob.glob(os.path.join(out, "symbol=*"))):
        for part in sorted(glob.glob(os.path.join(sym_dir, "part-*"))):
            with open(part, encoding="utf-8") as fh:
                lines.extend(fh.read().splitlines())
    return lines


def _trades(spark, rows):
    """Typed trades from made-up ``(symbol, 20-digit moment, deal id, price)`` rows."""
    return spark.createDataFrame(
        [(s, dt.datetime.strptime(m, "%Y%m%d%H%M%S%f"), i, p) for s, m, i, p in rows],
        "symbol string, moment timestamp_ntz, deal_id long, price double")


def test_open_close_tie_breaks_by_deal_id_then_price(spark):
    rows = [
        ("S", "20250203100000000000", 2, 10.0),
        ("S", "20250203100000000000", 1, 12.0),
        ("S", "20250203100000000000", 1, 11.0),   # a correction of deal 1 at another price
        ("S", "20250203100500000000", 3, 20.0),
        ("S", "20250203100500000000", 3, 21.0),
        ("S", "20250203100500000000", 3, 21.0),   # an exact repeat
    ]
    out = candles.session_candles(_trades(spark, rows), 3_600_000).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.open, r.high, r.low, r.close) == (11.0, 21.0, 10.0, 21.0)


def test_negative_prices_have_negative_high(spark):
    rows = [("N", "20250203110000000000", 1, -3.0), ("N", "20250203110100000000", 2, -2.0)]
    r = candles.high_low(_trades(spark, rows), ["symbol"]).collect()[0]
    assert (r.high, r.low) == (-2.0, -3.0)


def test_two_anchors_differ_when_width_does_not_divide_a_day(spark):
    t = _trades(spark, [("A", "20110112100100000000", 10, 106.0),
                        ("A", "20110111100001005000", 11, 1.0)])
    s = buckets.bucket_by_session(t, 420_000, 1000).where("deal_id = 10").first()
    assert (s.bucket, s.start) == (0, dt.datetime(2011, 1, 12, 10, 0))
    o = buckets.bucket_from_origin(t, 420_000, "2011-01-11 10:00:00").where("deal_id = 10").first()
    assert (o.bucket, o.start) == (205, dt.datetime(2011, 1, 12, 9, 55))
    five = buckets.bucket_from_origin(t, 5, "2011-01-11 10:00:00").where("deal_id = 11").first()
    assert five.bucket == 201


def test_session_end_is_inclusive_to_the_millisecond(spark):
    rows = [("A", "20250203180000000000", 1, 1.0), ("A", "20250203180000001000", 2, 2.0),
            ("A", "20250203095959999000", 3, 3.0), ("A", "20250203100000000000", 4, 4.0)]
    out = candles.session_candles(_trades(spark, rows), 3_600_000).orderBy("start").collect()
    assert [(r.start.hour, r.open) for r in out] == [(10, 4.0), (18, 1.0)]


def test_invalid_arguments_fail_before_any_job(spark):
    t = _trades(spark, [("A", "20250203100000000000", 1, 1.0)])
    with pytest.raises(ValueError):
        candles.session_candles(t, 0)
    with pytest.raises(ValueError):
        candles.session_candles(t, 60_000, 1800, 1000)
    with pytest.raises(ValueError):
        buckets.expand_widths(t, [5, 5])


def test_candle_laws_and_resample_on_odd_tables(spark, odd_dir):
    deals = spark.read.parquet(os.path.join(odd_dir, "deals.parquet")).select("symbol", "moment", "deal_id", "price")
    hourly = candles.session_candles(deals, 3_600_000)
    bad = hourly.where((F.col("low") > F.least("open", "close")) | (F.col("high") < F.greatest("open", "close")))
    assert bad.count() == 0
    rolled = candles.resample_candles(candles.session_candles(deals, 300_000), 3_600_000)
    cols = ["symbol", "start", "open", "high", "low", "close"]
    assert rolled.select(*cols).exceptAll(hourly.select(*cols)).count() == 0
    assert hourly.select(*cols).exceptAll(rolled.select(*cols)).count() == 0


def test_result_does_not_depend_on_partitioning(spark, odd_dir):
    deals = spark.read.parquet(os.path.join(odd_dir, "deals.parquet")).select("symbol", "moment", "deal_id", "price")
    a = candles.session_candles(deals, 3_600_000)
    b = candles.session_candles(deals.repartition(13, "deal_id").sortWithinPartitions(F.rand(7)), 3_600_000)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_anchors_agree_when_width_divides_a_day(spark, odd_dir):
    deals = spark.read.parquet(os.path.join(odd_dir, "deals.parquet")).where("moment IS NOT NULL")
    for width in (60_000, 900_000, 3_600_000):
        s = buckets.bucket_by_session(deals, width, 1000).select("deal_id", "moment", F.col("start").alias("a"))
        o = buckets.bucket_from_origin(deals, width, "2025-02-03 10:00:00").select("deal_id", "moment", F.col("start").alias("b"))
        assert s.join(o, ["deal_id", "moment"]).where("a <> b").count() == 0


def test_no_trade_in_filters_gives_empty_result_with_schema(spark):
    t = _trades(spark, [("A", "20250203090000000000", 1, 1.0)])
    out = candles.session_candles(t, 3_600_000)
    assert out.columns == ["symbol", "start", "open", "high", "low", "close"] and out.count() == 0


def test_several_widths_sort_each_trade_once(spark):
    rows = [(s, dt.datetime(2025, 2, 3, 9, 58) + dt.timedelta(seconds=37 * k), k % 5, float(k * 7 % 11)) for s in ("A", "B") for k in range(400)]
    trades = spark.createDataFrame(rows, "symbol string, moment timestamp_ntz, deal_id long, price double")
    origin = "2025-02-03 10:03:00"
    several = candles.multi_width_candles(trades, [300_000, 60_000, 3_600_000], origin)
    apart = [tuple(r) for w in (60_000, 300_000, 3_600_000) for r in candles.multi_width_candles(trades, [w], origin).collect()]
    assert sorted(tuple(r) for r in several.collect()) == sorted(apart)
    # Rows are copied for each width only after trades have been folded into candles.
    plan = several._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate explode") < plan.rindex("Aggregate [")
    assert sorted(tuple(r)[1:] for r in candles.multi_width_candles(trades, [120_000, 300_000], origin).collect()) == sorted(
        tuple(r)[1:] for w in (120_000, 300_000) for r in candles.multi_width_candles(trades, [w], origin).collect())
