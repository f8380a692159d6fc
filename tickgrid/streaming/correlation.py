"""Return correlations of requested pairs kept current from a stream of deals.

Each micro-batch appends its deals' close state (the greatest ``(moment, deal_id,
price)`` per symbol, width and bucket) to a stored table partitioned by the date of
the bucket start; reads merge it, so a late deal revises the close of its own bucket.
The correlations are then recomputed from the merged closes of the requested symbols
and appended to a result log under the batch id; the current result is the newest
batch, and a replayed batch only appends identical rows.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tickgrid.functions.timecols import from_epoch_millis
from tickgrid.operators import correlation as corr
from tickgrid.operators import series
from tickgrid.operators.buckets import origin_millis, validate_widths
from tickgrid.operators.filters import filter_symbols
from tickgrid.session import checkpoint
from tickgrid.streaming.state_table import append_state, latest_batch, read_state

KEYS = ["symbol", "width_ms", "bucket"]


def merge_closes(trades: DataFrame, table_dir: str, widths_ms: Sequence[int], origin: _dt.datetime | str,
                 time_from: int = 1000, time_to: int = 1800) -> DataFrame:
    """Append one batch's close state to the stored close table; returns that state."""
    o = origin_millis(origin)
    state = series.close_state(trades, widths_ms, origin, time_from, time_to)
    state = state.withColumn(
        "trade_date", F.to_date(from_epoch_millis(F.lit(o) + F.col("bucket") * F.col("width_ms"))))
    append_state(state, table_dir)
    return state


def correlations_from_table(spark: SparkSession, table_dir: str, pairs: DataFrame,
                            widths_ms: Sequence[int], schema: StructType | None = None) -> DataFrame:
    """Pair correlations from a stored close table; its ``schema`` is needed while it may have no rows."""
    merged = read_state(spark, table_dir, KEYS, [F.max("close_key").alias("close_key")], schema=schema)
    closes = merged.select("symbol", "width_ms", "bucket", F.col("close_key.price").alias("close"))
    return corr.pair_correlations(closes, pairs, widths_ms)


def read_current_correlations(spark: SparkSession, result_dir: str) -> DataFrame:
    """The correlations after the newest batch: ``sec1, sec2, width_ms, n, correlation``."""
    return latest_batch(spark, result_dir, ["sec1", "sec2", "width_ms"]).select("sec1", "sec2", "width_ms", "n", "correlation")


def start_pair_correlation_stream(spark: SparkSession, source_dir: str, schema, requested: DataFrame,
                                  close_dir: str, result_dir: str, checkpoint_dir: str,
                                  widths_ms: Sequence[int], origin: _dt.datetime | str,
                                  time_from: int = 1000, time_to: int = 1800, files_per_batch: int = 1,
                                  available_now: bool = True, interval: str = "1 minute") -> StreamingQuery:
    """Stream deal files into the close table and keep ``result_dir`` current.

    ``requested`` holds the requested symbols in its first column; they are paired
    ``sec1 < sec2`` and compared exactly. ``result_dir`` receives the
    ``sec1, sec2, width_ms, n, correlation`` rows after every batch under ``batch_id``;
    :func:`read_current_correlations` reads the newest.
    """
    widths = validate_widths(widths_ms)
    syms = requested.select(F.col(requested.columns[0]).alias("symbol"))
    pairs = checkpoint(corr.symbol_pairs(syms.withColumn("list_name", F.lit("requested"))).select("sec1", "sec2"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        state = merge_closes(filter_symbols(batch, syms), close_dir, widths, origin, time_from, time_to)
        result = correlations_from_table(spark, close_dir, pairs, widths, state.schema).withColumn("batch_id", F.lit(batch_id))
        result.write.mode("append").partitionBy("batch_id").parquet(result_dir)

    src = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    writer = src.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()
