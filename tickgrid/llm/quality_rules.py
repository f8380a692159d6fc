"""Keeping documents that read like trusted text: basic rules and a likelihood ratio.

Hashed runs of bytes are counted in trusted texts and in the whole corpus. A document's
score is the mean, over its runs, of how much likelier each is among the trusted ones; its
length does not count. Every document is judged by the same fixed threshold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickgrid.llm.texts import covered, documents, free_names, utf8, window_hashes, word_hashes
from tickgrid.session import table

#: Bytes in a run, and cells, as a power of two, that runs are hashed into.
GRAM_BYTES = 4
GRAM_BITS = 16
#: Mean log-likelihood ratio for each run from which a document is kept.
THRESHOLD = -0.5

SYMBOLS = b"#*$%&|<>"
REPEAT_WORDS = 5
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20


def grams(text: bytes) -> np.ndarray:
    """The cell of every run of four bytes."""
    data = np.frombuffer(text, np.uint8).astype(np.uint32)
    n = len(data) - GRAM_BYTES + 1
    if n <= 0:
        return np.empty(0, np.uint32)
    runs = data[:n] | data[1 : n + 1] << 8 | data[2 : n + 2] << 16 | data[3 : n + 3] << 24
    return (runs * np.uint32(0x9E3779B1)) >> np.uint32(32 - GRAM_BITS)


def gram_counts(texts: DataFrame) -> DataFrame:
    """``cell`` and ``n``, how often its runs occur in the ``text`` column of all rows."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(1 << GRAM_BITS, np.int64)
        for batch in batches:
            for text in batch["text"]:
                total += np.bincount(grams(text), minlength=len(total)) if len(text) > 20_000 else 0
            short = b"\0\0\0\0".join(t for t in batch["text"] if len(t) <= 20_000)
            total += np.bincount(grams(short), minlength=len(total))
        yield pd.DataFrame({"cell": np.flatnonzero(total), "n": total[total > 0]})

    return texts.select(utf8("text").alias("text")).mapInPandas(count, "cell int, n bigint").groupBy("cell").agg(F.sum("n").alias("n"))


def trusted_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The ``text`` of every document labelled as of good quality.

    The labels are what is hashed in the join: they are far smaller than the texts, which so need no sorting.
    """
    good = labels.where(F.col("quality") == 1).select("doc_id")
    return docs.select("doc_id", "text").join(good.hint("shuffle_hash"), "doc_id", "left_semi").select("text")


def log_ratios(trusted: DataFrame, corpus: DataFrame) -> np.ndarray:
    """For each cell, the log of its share in trusted text over that in the corpus, both smoothed by one.

    The driver receives a number for each cell, however large the corpus.
    """
    shares = []
    for texts in (trusted, corpus):
        counts = np.ones(1 << GRAM_BITS)
        for row in gram_counts(texts).toLocalIterator():
            counts[row["cell"]] += row["n"]
        shares.append(counts / counts.sum())
    return np.log(shares[0] / shares[1]).astype(np.float32)


def basic_counts(text: bytes) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, repeated lines, and words in windows that come again."""
    words = text.split()
    data = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    characters = int(data.sum() - data[0x80:0xC0].sum() - data[[9, 10, 11, 12, 13, 32]].sum())
    lines = [s for s in text.split(b"\n") if s.strip()]
    repeated = 0
    if len(words) > REPEAT_WORDS:
        hashes = window_hashes(word_hashes(text), REPEAT_WORDS)
        order = np.argsort(hashes, kind="stable")
        same = hashes[order[1:]] == hashes[order[:-1]]
        if same.any():
            again = np.zeros(len(hashes), bool)
            again[order[1:][same]] = again[order[:-1][same]] = True
            repeated = int(covered(np.flatnonzero(again), REPEAT_WORDS, len(words)).sum())
    return len(words), characters, int(data[list(SYMBOLS)].sum()), len(lines) - len(set(lines)), repeated


def with_quality_rules(docs: DataFrame, ratios: np.ndarray, text_column: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """Add the basic counts, ``base_failed``, ``log_ratio`` and ``kept`` to every document.

    ``base_failed``: fewer than 10 words, or over 20 % of them in windows of five words that
    occur again in the text. ``kept``: the basic rules hold, and ``log_ratio`` is
    at least ``threshold``. Null texts count as empty, so they fail; a text too short for a
    run has ratio 0. Input columns with the added names are replaced.
    """
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    shared = docs.sparkSession.sparkContext.broadcast(ratios)

    @F.pandas_udf(", ".join(f"{n} bigint" for n in names) + ", log_ratio double")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        table_ = shared.value
        for texts in batches:
            rows = []
            for text in texts:
                cells = grams(text)
                rows.append((*basic_counts(text), float(table_[cells].mean(dtype=np.float64)) if len(cells) else 0.0))
            yield pd.DataFrame(rows, columns=[*names, "log_ratio"])

    docs = docs.drop(*names, "log_ratio", "base_failed", "kept")
    (result,) = free_names(docs, "result")
    judged = docs.withColumn(result, judge(utf8(text_column))).select(*docs.columns, f"{result}.*")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return judged.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & (F.col("log_ratio") >= threshold))


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict for every document; trusted are those labelled as of good quality."""
    docs, labels = documents(spark, tables_dir), table(spark, tables_dir, "labels")
    judged = with_quality_rules(docs.select("doc_id", "text"), log_ratios(trusted_texts(docs, labels), docs))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "log_ratio"
    )
