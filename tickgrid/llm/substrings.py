"""Removal of passages that other documents already hold, word for word.

A passage is found by its windows of 13 words. Nearly all windows of a corpus are
unique, so a count-min sketch goes first: it counts hashed windows in fixed memory and can
only overestimate. Windows that it counts once are unique for certain; the others are
grouped exactly in a second pass. A sketch too small for its corpus lets more windows into
the second pass, and loses none.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickgrid.llm.repeats import keyed_texts, later_positions, places, with_positions
from tickgrid.llm.texts import concatenated, covered, documents, free_names, utf8, window_hashes, word_hashes

WINDOW_WORDS = 13
#: Rows of the sketch, and cells in each as a power of two. The second pass holds a bit for each cell.
SKETCH_ROWS = 2
SKETCH_BITS = 29
#: Cells in a slice, as a power of two; slices are merged apart from each other.
SLICE_BITS = 20
#: Windows that a task counts before it hands on its slices.
FLUSH = 4_000_000

_FACTORS = np.array([0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3], np.uint64)


def _cells(hashes: np.ndarray, row: int, bits: int) -> np.ndarray:
    return (hashes * _FACTORS[row]) >> np.uint64(64 - bits)


def _packed(ordered: np.ndarray) -> bytes:
    """Ascending numbers as the steps between them; the byte 255 only adds to the next step."""
    steps = np.diff(ordered, prepend=0)
    out = np.full(int((steps // 255 + 1).sum()), 255, np.uint8)
    out[np.cumsum(steps // 255 + 1) - 1] = steps % 255
    return out.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    steps = np.frombuffer(data, np.uint8)
    return np.cumsum(steps, dtype=np.int64)[steps != 255]


def repeated_cells(texts: DataFrame, window: int = WINDOW_WORDS, rows: int = SKETCH_ROWS, bits: int = SKETCH_BITS) -> DataFrame:
    """The merged sketch: for each ``slice``, a compressed bit for each cell that more than one document fills."""
    per_row = max(0, bits - SLICE_BITS)
    width = min(bits, SLICE_BITS)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0

        def slices() -> pd.DataFrame:
            hashes, out = concatenated(held, np.uint64), []
            for row in range(rows):
                cells = np.sort(_cells(hashes, row, bits)).astype(np.int64)
                twice = np.concatenate([[False, False], cells[2:] == cells[:-2]])[: len(cells)]
                cells = cells[~twice]  # a cell counts up to two
                numbers, starts = np.unique(cells >> width, return_index=True)
                for number, part in zip(numbers, np.split(cells & ((1 << width) - 1), starts[1:]), strict=False):
                    out.append(((row << per_row) + int(number), _packed(part)))
            return pd.DataFrame(out, columns=["slice", "cells"])

        for batch in batches:
            for text in batch["text"]:
                held.append(np.unique(window_hashes(word_hashes(text), window)))
                size += len(held[-1])
                if size > FLUSH:
                    yield slices()
                    held, size = [], 0
        yield slices()

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, counts = None, np.zeros(1 << width, np.int64)

        def full() -> pd.DataFrame:
            return pd.DataFrame({"slice": [current], "bits": [zlib.compress(np.packbits(counts > 1, bitorder="little").tobytes(), 1)]})

        for batch in batches:
            for number, parts in batch.groupby("slice")["cells"]:
                if number != current:
                    if current is not None:
                        yield full()
                    current, counts = number, np.zeros(1 << width, np.int64)
                counts += np.bincount(np.concatenate([_unpacked(p) for p in parts]), minlength=1 << width)
        if current is not None:
            yield full()

    return (
        texts.select("text").mapInPandas(count, "slice int, cells binary")
        .repartition("slice").sortWithinPartitions("slice").mapInPandas(merge, "slice int, bits binary")
    )


def repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", window: int = WINDOW_WORDS,
                      rows: int = SKETCH_ROWS, bits: int = SKETCH_BITS) -> DataFrame:
    """``doc``, ``key`` and the starting ``positions`` of windows that a document with a smaller id holds too."""
    texts = keyed_texts(docs, id_column, text_column)
    per_row, width = max(0, bits - SLICE_BITS), min(bits, SLICE_BITS)
    # A bit for each cell of the sketch bounds its size, whatever the corpus.
    sketch = {r["slice"]: bytes(r["bits"]) for r in repeated_cells(texts, window, rows, bits).toLocalIterator()}
    shared = docs.sparkSession.sparkContext.broadcast(sketch)

    def finder():
        seen = np.zeros((rows << per_row, max(1, (1 << width) // 8)), np.uint8)
        for number, part in shared.value.items():
            seen[number] = np.frombuffer(zlib.decompress(part), np.uint8)
        seen = seen.reshape(rows, -1)

        def find(text: bytes):
            words = word_hashes(text)
            hashes = window_hashes(words, window)
            at = np.arange(len(hashes))
            for row in range(rows):
                cells = _cells(hashes[at], row, bits)
                at = at[(seen[row][cells >> np.uint64(3)] >> (cells & np.uint64(7)).astype(np.uint8)) & 1 == 1]
            if not len(at):
                return hashes[:0], at, at
            # With a second hash, 95 bits stand for the words.
            return hashes[at], window_hashes(words, window, seed=2)[at] >> np.uint64(33), at

        return find

    return later_positions(places(texts, finder, within=False), within=False)


def without_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", window: int = WINDOW_WORDS,
                    rows: int = SKETCH_ROWS, bits: int = SKETCH_BITS) -> DataFrame:
    """Add ``n_words``, ``n_removed`` and ``kept``, the text without repeated passages.

    A word goes if a window of ``window`` words that covers it also starts in a document
    with a smaller id. Words are compared as they are, and windows are judged on the input,
    not on what is left. Kept words are joined by one space. Null texts have no words;
    texts shorter than a window, documents without an id, and repeats within one document or
    among rows of equal id lose nothing. Input columns with the added names are replaced.
    """
    docs = docs.drop("n_words", "n_removed", "kept")
    found = repeated_passages(docs, id_column, text_column, window, rows, bits)
    marked, column = with_positions(docs, found, id_column, text_column)

    @F.pandas_udf("n_words bigint, n_removed bigint, kept string")
    def cut(texts: pd.Series, positions: pd.Series) -> pd.DataFrame:
        out = []
        for text, starts in zip(texts, positions, strict=True):
            words = text.split()
            if starts is not None and len(starts):
                gone = covered(np.asarray(starts), window, len(words))
                kept = [w for w, g in zip(words, gone.tolist(), strict=True) if not g]
            else:
                kept = words
            out.append((len(words), len(words) - len(kept), b" ".join(kept).decode("utf-8", "replace")))
        return pd.DataFrame(out, columns=["n_words", "n_removed", "kept"])

    (result,) = free_names(marked, "result")
    return marked.withColumn(result, cut(utf8(text_column), column)).select(*(c for c in docs.columns), f"{result}.*")


def unrepeated_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sizes and SHA-256 of every document without the passages that earlier documents hold."""
    cut = without_repeats(documents(spark, tables_dir).select("doc_id", "text"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
