"""Session candles kept current as deals arrive, in batches or as a stream.

The candle table stores candle state (open and close keys, high, low) per symbol and
bucket start, partitioned by trade date; see ``state_table``. Each arriving batch
appends the state of the candles it touches and reads merge them, so late deals
correct earlier candles and a replayed batch changes nothing. The streaming variants
append in ``foreachBatch``, with the stream's checkpoint recording which input is
done; late rows go to a Parquet file sink, which commits each batch exactly once.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickgrid.functions.timecols import epoch_micros, from_epoch_millis, hhmm_to_millis, ntz_literal
from tickgrid.operators import candles as cdl
from tickgrid.operators.buckets import validate_width
from tickgrid.operators.filters import in_session, priced
from tickgrid.session import checkpoint
from tickgrid.streaming.state_table import append_state, read_state

KEYS = ["symbol", "start"]


def batch_state(trades: DataFrame, width_ms: int, time_from: int = 1000, time_to: int = 1800) -> DataFrame:
    """Candle state of one batch of trades, with the ``trade_date`` partition column."""
    state = cdl.session_candle_state(trades, width_ms, time_from, time_to)
    return state.withColumn("trade_date", F.to_date("start"))


def merge_candles(trades: DataFrame, table_dir: str, width_ms: int, time_from: int = 1000,
                  time_to: int = 1800) -> DataFrame:
    """Fold one batch of trades into the candle table; returns the batch's own candle state."""
    state = checkpoint(batch_state(trades, width_ms, time_from, time_to))
    append_state(state, table_dir)
    return state


def read_candle_table(spark: SparkSession, table_dir: str, where=None) -> DataFrame:
    """``symbol, start, open, high, low, close`` from a stored candle table."""
    return cdl.finish(read_state(spark, table_dir, KEYS, cdl.merge_state_aggs(), where=where), KEYS)


def revised_candles(spark: SparkSession, table_dir: str, touched: DataFrame) -> DataFrame:
    """The current candles of the keys in ``touched`` (state rows of one batch)."""
    dates = [r[0] for r in touched.select("trade_date").distinct().collect()]
    current = read_state(spark, table_dir, KEYS, cdl.merge_state_aggs(), where=F.col("trade_date").isin(dates),
                         schema=touched.schema)
    return cdl.finish(current.join(touched.select(*KEYS), KEYS, "left_semi"), KEYS)


def upsert_by_arrival(trades: DataFrame, table_dir: str, width_ms: int, period: _dt.timedelta,
                      arrival: str = "recv_ts", time_from: int = 1000, time_to: int = 1800) -> int:
    """Merge ``trades`` into the candle table in consecutive arrival periods, oldest first.

    Each period is one filtered scan (the arrival bound reaches the Parquet reader) and
    one merge. Returns the number of batches merged.
    """
    bounds = trades.agg(F.min(arrival).alias("lo"), F.max(arrival).alias("hi")).first()
    if bounds["lo"] is None:
        return 0
    start = bounds["lo"]
    count = 0
    while start <= bounds["hi"]:
        end = start + period
        batch = trades.where((F.col(arrival) >= ntz_literal(start)) & (F.col(arrival) < ntz_literal(end)))
        merge_candles(batch, table_dir, width_ms, time_from, time_to)
        start = end
        count += 1
    return count


def _source(spark: SparkSession, source_dir: str, schema, files_per_batch: int) -> DataFrame:
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)


def start_candle_stream(spark: SparkSession, source_dir: str, schema, table_dir: str, checkpoint_dir: str,
                        width_ms: int = 3_600_000, time_from: int = 1000, time_to: int = 1800,
                        changes_dir: str | None = None, files_per_batch: int = 1,
                        available_now: bool = True, interval: str = "1 minute") -> StreamingQuery:
    """Stream deal files from ``source_dir`` into the candle table.

    Each micro-batch is appended to the table; with ``changes_dir`` the revised
    candles of each batch are also appended under ``batch_id=N`` (a replayed batch
    appends the same rows again, which readers drop as duplicates).
    """
    validate_width(width_ms)

    def apply(batch: DataFrame, batch_id: int) -> None:
        touched = merge_candles(batch, table_dir, width_ms, time_from, time_to)
        if changes_dir:
            out = revised_candles(spark, table_dir, touched).withColumn("batch_id", F.lit(batch_id))
            out.write.mode("append").partitionBy("batch_id").parquet(changes_dir)

    writer = _source(spark, source_dir, schema, files_per_batch).writeStream.foreachBatch(apply)
    writer = writer.option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def late_flag(max_delay_us: int, arrival: str = "recv_ts", ts: str = "moment"):
    """True when a row arrived more than ``max_delay_us`` microseconds after its trade time."""
    return F.coalesce(epoch_micros(arrival) - epoch_micros(ts) > F.lit(max_delay_us), F.lit(False))


def start_late_split_stream(spark: SparkSession, source_dir: str, schema, table_dir: str, late_dir: str,
                            checkpoint_dir: str, max_delay_us: int = 600_000_000, width_ms: int = 3_600_000,
                            time_from: int = 1000, time_to: int = 1800, files_per_batch: int = 1,
                            available_now: bool = True, interval: str = "1 minute") -> list[StreamingQuery]:
    """Candles from on-time deals only; deals arriving too late go unchanged to ``late_dir``.

    Two queries read the same source: one appends on-time candle state to the table,
    the other writes late rows through a Parquet file sink, which commits each batch
    exactly once. Returns both handles.
    """
    validate_width(width_ms)

    def apply(batch: DataFrame, batch_id: int) -> None:
        on_time = batch.where(~late_flag(max_delay_us))
        merge_candles(on_time, table_dir, width_ms, time_from, time_to)

    src = _source(spark, source_dir, schema, files_per_batch)
    candles_w = src.writeStream.foreachBatch(apply).option("checkpointLocation", f"{checkpoint_dir}/candles")
    late_w = (src.where(late_flag(max_delay_us)).writeStream.format("parquet").option("path", late_dir)
              .option("checkpointLocation", f"{checkpoint_dir}/late").outputMode("append"))
    out = []
    for w in (candles_w, late_w):
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=interval)
        out.append(w.start())
    return out


def start_watermark_stream(spark: SparkSession, source_dir: str, schema, out_dir: str, checkpoint_dir: str,
                           delay: str = "10 minutes", width_ms: int = 3_600_000, time_from: int = 1000,
                           time_to: int = 1800, files_per_batch: int = 1, available_now: bool = True,
                           interval: str = "1 minute") -> StreamingQuery:
    """Candles finalised once: an event-time watermark closes each bucket ``delay`` after its end.

    Rows behind the watermark are dropped by Spark's state store. Output goes to a
    Parquet file sink in append mode, which commits each finished candle exactly once.
    The width must divide a day so that buckets are the same each day.
    """
    validate_width(width_ms)
    if 86_400_000 % width_ms:
        raise ValueError("a watermarked stream needs a width that divides a day")
    offset = hhmm_to_millis(time_from) % width_ms
    src = _source(spark, source_dir, schema, files_per_batch)
    kept = priced(src).where(in_session("moment", time_from, time_to))
    # Watermarks need a zoned timestamp: the wall clock read as a UTC instant, with no zone lookup.
    kept = kept.withColumn("_event", F.timestamp_micros(epoch_micros("moment")))
    win = F.window("_event", f"{width_ms} milliseconds", startTime=f"{offset} milliseconds")
    agg = (kept.withWatermark("_event", delay).groupBy(F.col("symbol"), win.alias("w"))
           .agg(*cdl.state_aggs()))
    out = agg.select("symbol", from_epoch_millis(F.unix_millis("w.start")).alias("start"),
                     F.col("open_key.price").alias("open"), "high", "low",
                     F.col("close_key.price").alias("close"))
    writer = out.writeStream.outputMode("append").format("parquet").option("path", out_dir)
    writer = writer.option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()
