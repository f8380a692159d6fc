"""Cases that the stored tables do not hold: days without a common minute, symbols without volumes, odd paths."""

import datetime as dt

from tickgrid.plans.correlation_reports import daily_pair_correlation
from tickgrid.plans.feed_reports import price_volume_correlation

DEALS = "symbol string, board string, moment timestamp_ntz, deal_id long, price double, volume long, open_pos long, direction string, recv_ts timestamp_ntz"


def _tables(spark, folder, rows):
    # Made-up deals and list for the test.
    full = [(s, "F", t, i, p, v, 1, "B", t) for i, (s, t, p, v) in enumerate(rows)]
    spark.createDataFrame(full, DEALS).write.parquet(f"{folder}/deals.parquet")
    spark.createDataFrame([("front", "A"), ("front", "B")], "list_name string, symbol string").write.parquet(
        f"{folder}/watchlists.parquet")


def test_a_day_without_a_common_minute_has_a_row(spark, tmp_path):
    t = dt.datetime(2025, 2, 3, 11)
    _tables(spark, tmp_path, [("A", t, 1.0, 1), ("B", t + dt.timedelta(minutes=5), 2.0, 1), ("A", t + dt.timedelta(days=1), 1.0, 1)])
    assert [tuple(r) for r in daily_pair_correlation(spark, str(tmp_path)).collect()] == [("A", "B", t.date(), 0, None)]


def test_symbols_without_price_and_volume_have_no_correlation_row(spark, tmp_path):
    t = dt.datetime(2025, 2, 3, 11)
    _tables(spark, tmp_path, [("A", t, 1.0, 1), ("A", t, 2.0, None), ("B", t, None, 5), ("B", t, 3.0, None)])
    assert [(r["symbol"], r["n"]) for r in price_volume_correlation(spark, str(tmp_path)).collect()] == [("A", 1)]
