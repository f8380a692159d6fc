"""Shared pieces of the text operators: words, free column names, labelled samples.

A word is a run of characters other than the six ASCII white-space characters. Texts
reach Python as UTF-8 bytes, where ``bytes.split()`` cuts at exactly these characters.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Iterator
from functools import cache
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickgrid.session import table

#: Lower-cases A-Z and leaves every other byte, and so every other character, alone.
LOWER_ASCII = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
#: The same, with a space for every ASCII character other than letters and digits.
_TERMS_ONLY = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in LOWER_ASCII)


def free_names(df: DataFrame, *names: str) -> list[str]:
    """``names``, each with underscores appended until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    out = []
    for name in names:
        while name.lower() in taken:
            name += "_"
        taken.add(name.lower())
        out.append(name)
    return out


def utf8(column: str | Column) -> Column:
    """The bytes of a text column; a null text counts as empty."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit("")).cast("binary")


def terms(text: bytes, part: int = 1 << 22) -> Iterator[list[bytes]]:
    """The lower-case terms of a text, runs of letters, digits and characters beyond ASCII, some megabytes at a time."""
    text, start = text.translate(_TERMS_ONLY), 0
    while start < len(text):
        end = text.find(b" ", start + part)
        end = len(text) if end < 0 else end
        yield text[start:end].split()
        start = end


_kept: dict[Hashable, Any] = {}


def kept_between_tasks(key: Hashable, make: Callable[[], Any]) -> Any:
    """What ``make`` gives, once for all tasks of one kind that follow each other in a Python process.

    Spark uses its Python processes again, so what was kept for another ``key`` is let go of first.
    """
    if key not in _kept:
        _kept.clear()
        _kept[key] = make()
    return _kept[key]


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "documents")


def id_remainder(doc_id: str, divisor: int) -> Column:
    """CRC-32 of the id written as text, modulo ``divisor``; a null id counts as empty text."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % divisor


_SPACE = np.isin(np.arange(256), list(b" \t\n\r\x0b\x0c"))
#: A random number for each byte, none for white space.
_BYTE_VALUES = np.where(_SPACE, 0, np.random.default_rng(11).integers(1, 2**64, 256, dtype=np.uint64)).astype(np.uint64)
_BASE = 0x9FB21C651E98DF25
#: Bytes that are hashed at once; longer texts go in parts, cut at white space.
_PART = 1 << 18


@cache
def _powers(base: int, size: int) -> np.ndarray:
    """1, base, base^2, ... modulo 2^64."""
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word.

    A word is read as a polynomial in its bytes. All words are summed up at once with the
    powers that belong to their place in the text, which are then divided out again.
    """
    out, start = [], 0
    while start < len(text):
        data = np.frombuffer(text, np.uint8, offset=start)
        if len(data) > _PART:
            gaps, after = np.zeros(0, np.int64), _PART
            while not len(gaps) and after < len(data):  # a single word may be longer than a part
                gaps, after = np.flatnonzero(_SPACE[data[after : after + 4096]]) + after, after + 4096
            data = data[: gaps[0]] if len(gaps) else data
        size = 1 << max(10, (len(data) - 1).bit_length())
        filled = ~_SPACE[data]
        begin = np.flatnonzero(filled & np.concatenate([[True], ~filled[:-1]]))
        if len(begin):
            sums = np.add.reduceat(_BYTE_VALUES[data] * _powers(_BASE, size)[: len(data)], begin)
            sums *= _powers(pow(_BASE, -1, 1 << 64), size)[begin]
            out.append((sums ^ sums >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9))
        start += max(1, len(data))
    return concatenated(out, np.uint64)


def window_hashes(words: np.ndarray, length: int, seed: int = 1) -> np.ndarray:
    """A 64-bit hash of every window of ``length`` consecutive word hashes."""
    n = len(words) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    factors = np.random.default_rng(seed).integers(1, 2**63, length, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    out = np.zeros(n, np.uint64)
    for j, factor in enumerate(factors):
        out += words[j : j + n] * factor
    out ^= out >> np.uint64(32)
    return out * np.uint64(0x9E3779B97F4A7C15)


def covered(starts: np.ndarray, length: int, size: int) -> np.ndarray:
    """Marks the positions, out of ``size``, that a window starting at one of ``starts`` covers."""
    edges = np.zeros(size + 1, np.int64)
    starts = np.unique(starts)
    np.add.at(edges, starts, 1)
    np.subtract.at(edges, np.minimum(starts + length, size), 1)
    return np.cumsum(edges[:size]) > 0


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, keep: Column | None = None) -> DataFrame:
    """``text`` and ``label`` of at most ``rows`` labelled documents, to fit a model on.

    The ids are taken in the order of their hash, so the sample is the same on every run.
    Only the sampled labels are broadcast (``rows`` bounds them); texts aren't shuffled.
    Labels without an id or a value are left out. ``keep`` restricts the ids, as
    expressions over ``doc_id``.
    """
    usable = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
    if keep is not None:
        usable = usable.where(keep)
    chosen = (
        usable.groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    )
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")


def concatenated(arrays: Iterable[np.ndarray], dtype: type) -> np.ndarray:
    arrays = list(arrays)
    return np.concatenate(arrays) if arrays else np.empty(0, dtype)
