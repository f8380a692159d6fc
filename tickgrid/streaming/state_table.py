"""Stored tables of mergeable state, grown by appending one batch at a time.

A state table holds rows whose columns merge by ``min``/``max`` (candle state, close
state), as Parquet partitioned by a date column. A batch is folded in by appending
its own state rows for the keys it touches; reading merges the rows of each key.
Because every merge is a ``min`` or ``max``, appending the same batch again (a batch
replayed after a stop, or delivered twice by a stream) changes nothing that is read,
and nothing stored is ever rewritten or removed. :func:`compact` writes a merged copy
to a new folder when the appended rows grow long.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (any Hadoop-supported scheme)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def append_state(batch: DataFrame, table_dir: str, partition: str = "trade_date") -> None:
    """Append one batch's state rows (with the ``partition`` column) to the table."""
    batch.write.mode("append").partitionBy(partition).parquet(table_dir)


def read_state(spark: SparkSession, table_dir: str, keys: Sequence[str], merges: Sequence[Column],
               partition: str = "trade_date", where: Column | None = None,
               schema: StructType | None = None) -> DataFrame:
    """The merged state: one row per key. ``where`` may prune partitions before merging.

    With the ``schema`` of its rows, a table to which no batch has brought a row yet is empty.
    """
    rows = (spark.read.schema(schema) if schema else spark.read).parquet(table_dir)
    if where is not None:
        rows = rows.where(where)
    return rows.groupBy(*keys, partition).agg(*merges)


def compact(spark: SparkSession, table_dir: str, out_dir: str, keys: Sequence[str], merges: Sequence[Column],
            partition: str = "trade_date") -> None:
    """Write the merged state of ``table_dir`` as a new table at ``out_dir`` (which must not exist)."""
    merged = read_state(spark, table_dir, keys, merges, partition)
    merged.write.mode("errorifexists").partitionBy(partition).parquet(out_dir)


def latest_batch(spark: SparkSession, log_dir: str, keys: Sequence[str], batch_col: str = "batch_id") -> DataFrame:
    """The newest batch in an append-only log, one row per key.

    A replayed batch appends its rows again, and sums of floating-point numbers may then
    differ in the last digits; either row is right.
    """
    log = spark.read.parquet(log_dir)
    newest = log.agg(F.max(batch_col)).first()[0]
    return log.where(F.col(batch_col) == newest).drop(batch_col).dropDuplicates(list(keys))
