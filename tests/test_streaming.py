"""Incremental and streaming jobs: idempotent merges, restarts and exactly-once ingest."""

import datetime as dt

import pytest
from tickgrid.operators import candles
from tickgrid.streaming import candles as sc
from tickgrid.streaming import correlation as pairs
from tickgrid.streaming.state_table import latest_batch

SCHEMA = "symbol string, moment timestamp_ntz, deal_id long, price double, recv_ts timestamp_ntz"


def _deals(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def _rows():
    # Made-up deals for the test.
    t = dt.datetime(2025, 2, 3, 10, 0)
    m = dt.timedelta(minutes=1)
    return [
        ("A", t + 5 * m, 1, 10.0, t + 5 * m),
        ("A", t + 65 * m, 2, 11.0, t + 65 * m),
        ("B", t + 7 * m, 3, 5.0, t + 8 * m),
        ("A", t + 1 * m, 4, 9.0, t + 200 * m),      # arrives late and becomes the open
        ("A", t + 2 * m, 5, 30.0, t + 12 * m),      # exactly ten minutes late: still on time
        ("A", t + 3 * m, 5, 30.0, t + 300 * m),     # the same deal id delivered again, later
    ]


def _cols(df):
    return sorted(tuple(r) for r in df.select("symbol", "start", "open", "high", "low", "close").collect())


def test_merges_are_idempotent_and_order_free(spark, tmp_path):
    deals = _deals(spark, _rows())
    want = _cols(candles.session_candles(deals, 3_600_000))
    table = str(tmp_path / "t")
    for part in (deals.where("deal_id >= 3"), deals.where("deal_id < 3"), deals.where("deal_id >= 3")):
        sc.merge_candles(part, table, 3_600_000)
    assert _cols(sc.read_candle_table(spark, table)) == want


def test_upsert_by_arrival_equals_batch(spark, tmp_path):
    deals = _deals(spark, _rows())
    table = str(tmp_path / "t")
    n = sc.upsert_by_arrival(deals, table, 3_600_000, dt.timedelta(hours=1))
    assert n >= 2
    assert _cols(sc.read_candle_table(spark, table)) == _cols(candles.session_candles(deals, 3_600_000))


def test_candle_stream_restart_and_late_split(spark, tmp_path):
    rows = _rows()
    land = tmp_path / "land"
    deals = _deals(spark, rows)
    deals.where("deal_id <= 3").coalesce(1).write.parquet(str(land / "p0"))
    args = (spark, str(land / "*"), deals.schema, str(tmp_path / "c"), str(tmp_path / "ck"))
    sc.start_candle_stream(*args, changes_dir=str(tmp_path / "changes")).awaitTermination()
    deals.where("deal_id > 3").coalesce(1).write.parquet(str(land / "p1"))
    sc.start_candle_stream(*args, changes_dir=str(tmp_path / "changes")).awaitTermination()
    sc.start_candle_stream(*args, changes_dir=str(tmp_path / "changes")).awaitTermination()
    changes = spark.read.parquet(str(tmp_path / "changes"))
    assert sorted({r.batch_id for r in changes.collect()}) == [0, 1]
    revised = changes.where("batch_id = 1 AND symbol = 'A' AND hour(start) = 10").dropDuplicates().collect()
    assert [(r.open, r.high) for r in revised] == [(9.0, 30.0)]
    assert _cols(sc.read_candle_table(spark, str(tmp_path / "c"))) == _cols(candles.session_candles(deals, 3_600_000))

    for q in sc.start_late_split_stream(spark, str(land / "*"), deals.schema, str(tmp_path / "c2"),
                                        str(tmp_path / "late"), str(tmp_path / "ck2")):
        q.awaitTermination()
    late = spark.read.parquet(str(tmp_path / "late"))
    assert sorted(r.deal_id for r in late.collect()) == [4, 5]
    on_time = _deals(spark, [r for r in rows if r[4] - r[1] <= dt.timedelta(minutes=10)])
    assert _cols(sc.read_candle_table(spark, str(tmp_path / "c2"))) == _cols(candles.session_candles(on_time, 3_600_000))


def test_watermark_stream_finalises_each_candle_once_and_drops_stale_rows(spark, tmp_path):
    t = dt.datetime(2025, 2, 3, 10, 0)
    m = dt.timedelta(minutes=1)
    first = [("A", t + 5 * m, 1, 10.0, t + 5 * m), ("A", t + 20 * m, 2, 12.0, t + 20 * m)]
    second = [("A", t + 130 * m, 3, 13.0, t + 130 * m), ("B", t + 131 * m, 4, 7.0, t + 131 * m)]
    third = [("A", t + 250 * m, 6, 14.0, t + 250 * m)]
    stale = [("A", t + 30 * m, 5, 99.0, t + 260 * m)]          # its hour closed long before it arrived
    land = tmp_path / "land"
    # Spark drops rows behind the watermark of the batch before, so the stale row comes last.
    for k, rows in enumerate((first, second, third, stale)):
        _deals(spark, rows).coalesce(1).write.parquet(str(land / f"p{k}"))
    q = sc.start_watermark_stream(spark, str(land / "*"), _deals(spark, first).schema, str(tmp_path / "out"),
                                  str(tmp_path / "ck"), files_per_batch=1)
    q.awaitTermination()
    got = sorted((r.symbol, r.start.hour, r.open, r.high, r.low, r.close)
                 for r in spark.read.parquet(str(tmp_path / "out")).collect())
    # 10:00 and 12:00 candles are final once the watermark passes their end; 14:00 is still open.
    assert got == [("A", 10, 10.0, 12.0, 10.0, 12.0), ("A", 12, 13.0, 13.0, 13.0, 13.0),
                   ("B", 12, 7.0, 7.0, 7.0, 7.0)]


def test_state_table_appends_and_compacts_without_rewriting(spark, tmp_path):
    import glob
    import os

    deals = _deals(spark, _rows())
    table = str(tmp_path / "t")
    sc.merge_candles(deals, table, 3_600_000)
    before = set(glob.glob(os.path.join(table, "**", "*.parquet"), recursive=True))
    sc.merge_candles(deals, table, 3_600_000)
    after = set(glob.glob(os.path.join(table, "**", "*.parquet"), recursive=True))
    assert before < after
    from tickgrid.operators import candles as cdl
    from tickgrid.streaming.state_table import compact
    compact(spark, table, str(tmp_path / "c"), sc.KEYS, cdl.merge_state_aggs())
    assert _cols(sc.read_candle_table(spark, str(tmp_path / "c"))) == _cols(sc.read_candle_table(spark, table))
    assert spark.read.parquet(str(tmp_path / "c")).count() == sc.read_candle_table(spark, table).count()


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_upsert_by_arrival_keeps_every_deal_in_any_session_zone(spark, tmp_path, zone):
    # Made-up deals, one each hour.
    t = dt.datetime(2025, 2, 3, 10, 5)
    deals = _deals(spark, [("A", t + dt.timedelta(hours=h), h, 10.0 + h, t + dt.timedelta(hours=h)) for h in range(8)])
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        sc.upsert_by_arrival(deals, str(tmp_path / "t"), 3_600_000, dt.timedelta(hours=2))
        assert _cols(sc.read_candle_table(spark, str(tmp_path / "t"))) == _cols(candles.session_candles(deals, 3_600_000))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_streams_start_with_a_batch_before_the_session(spark, tmp_path):
    # Made-up deals: the first file holds one from before the session only.
    day = dt.datetime(2025, 2, 3)
    early = _deals(spark, [("A", day.replace(hour=8), 1, 1.0, day.replace(hour=8))])
    later = _deals(spark, [(s, day.replace(hour=11, minute=m), 10 + m, p + m * m, day.replace(hour=11, minute=m))
                           for s, p in (("A", 5.0), ("B", 7.0)) for m in range(4)])
    land = tmp_path / "land"
    symbols = spark.createDataFrame([("A",), ("B",)], "symbol string")

    def run():
        sc.start_candle_stream(spark, str(land / "*"), early.schema, str(tmp_path / "c"), str(tmp_path / "k1"),
                               changes_dir=str(tmp_path / "changes")).awaitTermination()
        pairs.start_pair_correlation_stream(
            spark, str(land / "*"), early.schema, symbols, str(tmp_path / "closes"), str(tmp_path / "result"),
            str(tmp_path / "k2"), [60_000], "2025-02-03 10:00:00").awaitTermination()

    early.coalesce(1).write.parquet(str(land / "p0"))
    run()
    assert [r["n"] for r in pairs.read_current_correlations(spark, str(tmp_path / "result")).collect()] == [0]
    later.coalesce(1).write.parquet(str(land / "p1"))
    run()
    assert len(_cols(sc.read_candle_table(spark, str(tmp_path / "c")))) == 2
    assert [r["n"] for r in pairs.read_current_correlations(spark, str(tmp_path / "result")).collect()] == [3]


def test_a_replayed_result_that_differs_in_the_last_digit_counts_once(spark, tmp_path):
    log = str(tmp_path / "log")
    for value in (0.1, 0.1 + 1e-16, 0.30000000000000004):
        spark.createDataFrame([("A", "B", value, 3)], "sec1 string, sec2 string, correlation double, batch_id int").write.mode(
            "append").partitionBy("batch_id").parquet(log)
    assert latest_batch(spark, log, ["sec1", "sec2"]).count() == 1
