"""Zone-free time arithmetic, moment parsing and rendering."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tickgrid.functions import timecols as tc

WALL_CLOCKS = [
    dt.datetime(2024, 3, 10, 2, 30, 0, 123000),  # inside a daylight-saving gap in New York
    dt.datetime(2024, 11, 3, 1, 30),             # inside the repeated hour in New York
    dt.datetime(2025, 2, 3, 18, 0, 0, 1000),
    dt.datetime(1969, 12, 31, 23, 59, 59, 999500),
]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_epoch_millis_ignores_session_zone(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(str(w),) for w in WALL_CLOCKS], "t string").select(
            F.to_timestamp_ntz("t").alias("ts"))
        rows = df.select(tc.epoch_millis("ts").alias("ms"), tc.truncate_to_millis("ts").alias("back"),
                         tc.format_moment17("ts").alias("text")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    epoch = dt.datetime(1970, 1, 1)
    for w, r in zip(WALL_CLOCKS, rows):
        assert r["ms"] == (w - epoch) // dt.timedelta(milliseconds=1)
        assert r["back"] == w.replace(microsecond=w.microsecond // 1000 * 1000)
        assert r["text"] == w.strftime("%Y%m%d%H%M%S") + f"{w.microsecond // 1000:03d}"


def test_parse_moment17_rejects_invalid_instants(spark):
    cases = {
        "20110111100000000": dt.datetime(2011, 1, 11, 10, 0),
        "20250203235959999": dt.datetime(2025, 2, 3, 23, 59, 59, 999000),
        "junk": None,
        "2011011110000000": None,        # 16 digits
        "20111311100000000": None,       # month 13
        "20110111250000000": None,       # hour 25
        "20110111100060000": None,       # second 60
        "2011-01-11100000000": None,     # dashed date
        "20110230100000000": None,       # 30 February
        " 20110111100000000": None,      # stray space
    }
    df = spark.createDataFrame([(k,) for k in cases], "m string")
    got = {r["m"]: r["ts"] for r in df.select("m", tc.parse_moment17("m").alias("ts")).collect()}
    assert got == cases


def test_floor_div_rounds_toward_minus_infinity(spark):
    df = spark.createDataFrame([(-1,), (-5,), (-6,), (0,), (4,), (5,)], "a long")
    got = [r[0] for r in df.select(tc.floor_div(F.col("a"), 5)).collect()]
    assert got == [-1, -1, -2, 0, 0, 1]


def test_hhmm_validation():
    assert tc.hhmm_to_millis(1015) == 36_900_000
    for bad in (2400, 1060, -1):
        with pytest.raises(ValueError):
            tc.hhmm_to_millis(bad)
    with pytest.raises(ValueError):
        tc.session_bounds_millis(1800, 1000)
