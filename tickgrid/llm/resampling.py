"""Drawing the documents that look most like a target collection, by importance resampling.

Each document's runs of one to three words are hashed into buckets. A bucket's gain is the
logarithm of how much likelier the target makes it than the corpus does; a document weighs
the sum of its gains. Adding Gumbel noise to the weights and taking the highest scores draws
without replacement, in proportion to the weights.

The scores are ranked by a radix sort over the cluster: from the least to the most significant
digit of the key, each pass moves every row to the place that counting the digits gives it.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickgrid.llm.texts import documents, terms, utf8
from tickgrid.session import checkpoint, table

BUCKETS = 10_000
#: Bits of a digit of the sort, and rows that a pass sorts together at most.
DIGIT_BITS = 12
BLOCK = 1 << 17


def word_runs(text: bytes) -> Iterator[np.ndarray]:
    """The CRC-32 of every run of one, two and three consecutive terms, joined by a space."""
    last: list[bytes] = []
    for words in terms(text):
        held = len(last)
        words = last + words
        spaced = [b" " + w for w in words[1:]]
        one = list(map(crc32, words))
        two = list(map(crc32, spaced, one))
        three = list(map(crc32, spaced[1:], two))
        # Runs within the words held over from the part before are known already.
        yield np.array(one[held:] + two[max(0, held - 1) :] + three, np.uint32)
        last = words[-2:]


def bucket_counts(texts: DataFrame, text_column: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How many runs of words of all ``texts`` fall into each bucket."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch["text"]:
                for runs in word_runs(text):
                    found += np.bincount(runs % buckets, minlength=buckets)
        at = np.flatnonzero(found)
        yield pd.DataFrame({"bucket": at, "n": found[at]})

    counted = texts.select(utf8(text_column).alias("text")).mapInPandas(count, "bucket int, n bigint")
    rows = counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect()  # one for each bucket at most
    out = np.zeros(buckets, np.int64)
    for row in rows:
        out[row["bucket"]] = row["n"]
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed shares in target and corpus, rounded down."""
    size = float(len(corpus))
    ratio = (target + 1.0) * (corpus.sum() + size) / ((corpus + 1.0) * (target.sum() + size))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weighed(docs: DataFrame, gains: np.ndarray, id_column: str = "doc_id", text_column: str = "text", seed: int = 42) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features``, ``weight`` and ``score``, the weight with noise, of every document.

    The noise follows from the id and ``seed`` alone. A null id counts as empty text there.
    """
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    @F.pandas_udf("struct<n_words: bigint, n_features: bigint, weight: bigint>")
    def weigh(texts: pd.Series) -> pd.DataFrame:
        gains, rows = shared.value, []
        for text in texts:
            features = weight = 0
            for runs in word_runs(text):
                features += len(runs)
                weight += int(gains[runs % len(gains)].sum())
            rows.append((features // 3 + 1 if features > 1 else features, features, weight))  # n > 1 words have 3n - 3 runs
        return pd.DataFrame(rows, columns=["n_words", "n_features", "weight"], dtype="int64")

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit(""))).cast("binary"), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    found = docs.select(F.col(id_column).alias("doc_id"), weigh(utf8(text_column)).alias("found"))
    return found.select("doc_id", "found.*").withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance))))


def radix_ranked(rows: DataFrame, keys: list[str | Column], rank: str = "rank") -> DataFrame:
    """Add each row's place, from 1, in the ascending order of ``keys``, whole numbers without nulls.

    The keys are cut into digits. A pass takes the rows in the order that the pass before gave
    them, in blocks: counting each block's digits tells where every digit of every block starts,
    and a row goes there, after those of its block and digit that stood before it. Rows with equal
    keys keep the order in which ``rows`` had them. Passes over digits that all rows share are left out.
    """
    names = [f"_key{i}" for i in range(len(keys))]
    # Without its sign bit turned, a negative number would come after the others.
    turned = [F.col(k).cast("bigint") if isinstance(k, str) else k.cast("bigint") for k in keys]
    turned = [k.bitwiseXOR(F.lit(-(1 << 63))) for k in turned]
    rows = checkpoint(rows.withColumns(dict(zip(names, turned, strict=True))))
    bounds = rows.agg(F.count("*").alias("n"), *(f(k).alias(f.__name__ + k) for k in names for f in (F.min, F.max))).first()
    rows = rows.withColumn("_place", F.monotonically_increasing_id())
    blocks = -(-bounds["n"] // BLOCK)
    # The first order may be any that is always the same; a hash deals it out evenly.
    block = F.pmod(F.xxhash64("_place"), F.lit(max(1, blocks)))
    for name in reversed(names):
        differing = (bounds["min" + name] or 0) ^ (bounds["max" + name] or 0)
        bits = 64 if differing < 0 else differing.bit_length()
        for shift in range(0, bits, DIGIT_BITS):
            digit = F.shiftrightunsigned(name, shift).bitwiseAND(F.lit((1 << DIGIT_BITS) - 1))
            rows = rows.withColumns({"_block": block, "_digit": digit})
            rows = checkpoint(_placed(rows))
            block = F.floor(F.col("_place") / BLOCK)
    if "_block" not in rows.columns:  # all keys are equal
        rows = _placed(rows.withColumns({"_block": block, "_digit": F.lit(0)}))
    return rows.withColumn(rank, F.col("_place") + 1).drop(*names, "_place", "_block", "_digit")


def _placed(rows: DataFrame) -> DataFrame:
    """One pass: ``_place`` becomes the place, from 0, by digit, then block, then the place before."""
    counts = rows.groupBy("_digit", "_block").agg(F.count("*").alias("_n"))
    digits = counts.groupBy("_digit").agg(F.sum("_n").alias("_all"))
    earlier = Window.orderBy("_digit").rowsBetween(Window.unboundedPreceding, -1)  # a row for each digit only
    digits = digits.select("_digit", F.coalesce(F.sum("_all").over(earlier), F.lit(0)).alias("_before"))
    blocks = Window.partitionBy("_digit").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.withColumn("_within", F.coalesce(F.sum("_n").over(blocks), F.lit(0))).join(digits, "_digit")
    starts = starts.select("_digit", "_block", (F.col("_before") + F.col("_within")).alias("_start"))
    own = F.row_number().over(Window.partitionBy("_digit", "_block").orderBy("_place")) - 1
    moved = rows.withColumn("_own", own).join(starts, ["_digit", "_block"])
    return moved.withColumn("_place", F.col("_start") + F.col("_own")).select(*rows.columns)


def highest(scored: DataFrame, n: int, score: str = "score") -> DataFrame:
    """Rows that hold the ``n`` highest scores and few others, chosen by the score's leading digits."""
    low, high = scored.agg(F.min(score), F.max(score)).first()
    if not n or low is None:
        return scored.limit(0)
    shift = max(0, (high - low).bit_length() - DIGIT_BITS)
    below = F.shiftright(F.lit(high) - F.col(score), shift)
    seen = 0
    for row in scored.groupBy(below.alias("below")).count().orderBy("below").collect():  # one for each digit at most
        seen += row["count"]
        if seen >= n:
            return scored.where(below <= row["below"])
    return scored


def importance_resampled(
    docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20,
    id_column: str = "doc_id", text_column: str = "text", seed: int = 42,
) -> DataFrame:
    """``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` of every document.

    Of the documents with at least ``least_words`` words, ``percent`` in a hundred are drawn, rounded
    down; those have a rank, from 1 for the highest score, and ties go to the smaller id (null ids
    last). Documents without words weigh 0. Repeated rows are documents of their own. Ids are
    whole numbers. ``target`` is a table with the same text column.
    """
    gains = bucket_gains(bucket_counts(docs, text_column), bucket_counts(target, text_column))
    scored = checkpoint(weighed(docs, gains, id_column, text_column, seed)).withColumn("row", F.monotonically_increasing_id())
    able = scored.where(F.col("n_words") >= least_words).select("row", "doc_id", "score")
    n = able.count() * percent // 100
    keys = [-F.col("score"), F.col("doc_id").isNull().cast("int"), F.coalesce("doc_id", F.lit(0))]
    drawn = radix_ranked(highest(able, n), keys).where(F.col("rank") <= n).select("row", "rank")
    return scored.join(drawn, "row", "left").select("doc_id", "n_features", "weight", "score", "rank")


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A twentieth of the documents, drawn to resemble the benchmark's texts; every document with its weight."""
    return importance_resampled(documents(spark, tables_dir), table(spark, tables_dir, "benchmark"))
