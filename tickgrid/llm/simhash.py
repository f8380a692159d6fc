"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Two 64-bit fingerprints that differ in at most three bits differ in at most one bit of
their first or of their second half. Each half is therefore indexed 32 times, each time
with one bit left out. Fingerprints that share such a key meet in one place, where their
full distance is checked. A key that very many fingerprints share is cut further by the
same rule, on the half that it leaves open, so no place compares more than a bounded number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickgrid.llm.components import connected_components
from tickgrid.llm.texts import LOWER_ASCII, documents, free_names, utf8
from tickgrid.session import checkpoint

#: Words in a shingle, and bits by which linked fingerprints may differ.
SHINGLE_WORDS = 3
MAX_BITS = 3
#: Fingerprints under one key that are compared directly; a fuller key is cut further.
DIRECT = 2048


def text_fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """A bit is 1 if it is set in more than half of the shingles' hashes; no words give 0."""
    words = text.translate(LOWER_ASCII).split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False))
    hashes = np.array([xxhash.xxh64_intdigest(s, 42) for s in shingles], dtype="<u8")
    ones = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 8192):
        ones += np.unpackbits(hashes[part : part + 8192].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The SimHash of a text column as a bigint with the same 64 bits; null counts as empty."""

    @F.pandas_udf("bigint")
    def of(texts: pd.Series) -> pd.Series:
        found = np.array([text_fingerprint(t, shingle_words) for t in texts], dtype=np.uint64)
        return pd.Series(found.view(np.int64))

    return of(utf8(text))


def _distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64))  # of a negative number it would count the absolute value's


def _stars(prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links from each fingerprint to the smallest that near ones lead to, among those given."""
    root = np.arange(len(prints))
    rows = [np.flatnonzero(_distance(prints[i + 1 :], p) <= max_bits) + i + 1 for i, p in enumerate(prints)]
    a, b = np.repeat(root, [len(r) for r in rows]), np.concatenate(rows) if rows else root
    while len(a):
        least = root.copy()
        np.minimum.at(least, b, root[a])
        np.minimum.at(least, a, root[b])
        least = least[least]
        if (least == root).all():
            break
        root = least
    linked = root != np.arange(len(prints))
    return prints[linked], prints[root[linked]]


def _links(max_bits: int, direct: int):
    """Reads rows sorted by ``key``; gives links, and the rows of fuller keys with ``open`` left set."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, full = pd.DataFrame({"key": pd.Series([], dtype="int64"), "print": pd.Series([], dtype="int64")}), None
        last = False
        batches = iter(batches)
        while not last:
            batch = next(batches, None)
            last = batch is None
            held = held if last else pd.concat([held, batch], ignore_index=True)
            if held.empty:
                continue
            keys, prints = held["key"].to_numpy(), held["print"].to_numpy()
            starts = np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])
            done = len(keys) if last else starts[-2]
            out, again = [], []
            shared = (np.diff(starts) > 1) | (keys[starts[:-1]] == full)
            for s, e in zip(starts[:-1][shared], starts[1:][shared], strict=True):
                if e - s > direct or keys[s] == full:  # also the part of it that has arrived so far
                    full, done = keys[s], max(done, e)
                    again.append(held.iloc[s:e])
                elif s < done:
                    out.append(_stars(prints[s:e], max_bits))
            if out:
                a, b = (np.concatenate(x) for x in zip(*out, strict=True))
                yield pd.DataFrame({"key": None, "a": a, "b": b}).astype({"key": "Int64"})
            for rows in again:
                yield pd.DataFrame({"key": rows["key"].astype("Int64"), "a": rows["print"], "b": rows["print"]})
            held = held.iloc[done:]

    return compare


def _variants(offset: int, width: int) -> Column:
    """The keys of one segment: for each of its bits, the segment without that bit."""
    segment = f"(shiftrightunsigned(print, {offset}) & {(1 << width) - 1})"
    return F.expr(
        f"transform(sequence(0, {width - 1}), i -> {segment} & ~shiftleft(1L, i) | shiftleft(cast(i + {offset} as bigint), 40))"
    )


def near_links(prints: DataFrame, max_bits: int = MAX_BITS, direct: int = DIRECT) -> DataFrame:
    """Links ``a``, ``b`` whose components are those of all pairs within ``max_bits``, at most 3.

    ``prints`` has distinct fingerprints in the bigint column ``print``. Keys are cut from
    halves of 32 bits, fuller ones again from halves of 16, 8 and 4 bits of what is open;
    after that at most 4 + 4 bits are open, and all remaining rows are compared.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("max_bits must be between 0 and 3")
    links = None
    #: What is open under a key: bits [offset, offset + width).
    level = [(prints.select(F.lit(0).cast("bigint").alias("key"), "print"), 0, 64)]
    while level:
        deeper = []
        for rows, offset, width in level:
            half = width // 2
            for own, other in ((offset, offset + half), (offset + half, offset)):
                keyed = rows.select(F.explode(_variants(own, half)).alias("own"), "key", "print")
                keyed = keyed.select((F.col("own") if width == 64 else F.xxhash64("key", "own")).alias("key"), "print")
                deeper.append((keyed, other, half))
        if deeper[0][2] == 32:  # both halves of all fingerprints meet in one shuffle; the key names the half
            both = deeper[0][0].unionByName(deeper[1][0])
            groups = [(both, None, 32)]
        else:
            groups = deeper
        level = []
        for keyed, other, width in groups:
            most = direct if width > 4 else 1 << 62
            found = checkpoint(
                keyed.repartition("key").sortWithinPartitions("key", "print")
                .mapInPandas(_links(max_bits, most), "key bigint, a bigint, b bigint")
            )
            own = found.where("key is null").select("a", "b")
            links = own if links is None else links.unionByName(own)
            full = found.where("key is not null").select("key", F.col("a").alias("print"))
            if full.isEmpty():
                continue
            if other is None:
                second = F.shiftrightunsigned("key", 40) >= 32
                level += [(full.where(~second), 32, 32), (full.where(second), 0, 32)]
            else:
                level.append((full, other, width))
    return links


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
) -> DataFrame:
    """``id_column``, ``fingerprint`` (bigint), ``component_id`` and ``root`` for every row of ``docs``.

    ``component_id`` is the smallest id that links of at most ``max_bits`` differing bits
    lead to, the row's own included, and ``root`` the smallest fingerprint; where ids repeat, only
    the latter tells groups apart. Texts without words have fingerprint 0 and are linked
    like any other. Repeated rows stay; null ids count only where a component has no other.
    """
    prints = checkpoint(docs.select(F.col(id_column).alias("id"), fingerprint(text_column, shingle_words).alias("print")))
    least = prints.groupBy("print").agg(F.min("id").alias("id"))
    roots = connected_components(near_links(least.select("print"), max_bits))
    grouped = least.join(roots.withColumnRenamed("node", "print"), "print", "left").withColumn("root", F.coalesce("root", "print"))
    components = grouped.groupBy("root").agg(F.min("id").alias("component_id"))
    classes = grouped.join(components, "root").select("print", "component_id", "root")
    return prints.join(classes, "print").select(
        F.col("id").alias(id_column), F.col("print").alias("fingerprint"), "component_id", "root"
    )


def one_of_each(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents with the smallest id of each near-duplicate group, columns unchanged.

    Rows that repeat that id with the same fingerprint count once.
    """
    found = near_duplicates(docs, id_column, text_column)
    kept = found.where(F.col(id_column).eqNullSafe(F.col("component_id")))
    # Several fingerprints of one group can carry the smallest id when ids repeat.
    kept = kept.groupBy("root", "component_id").agg(F.min("fingerprint").alias("print"))
    own, key = free_names(docs, "fingerprint", "kept_id")
    kept = kept.select(F.col("component_id").alias(key), F.col("print").alias(own))
    marked = docs.withColumn(own, fingerprint(text_column))
    return (
        marked.join(kept.withColumnRenamed(own, own + "_kept"), (F.col(own) == F.col(own + "_kept")) & F.col(id_column).eqNullSafe(F.col(key)))
        .drop(own + "_kept", key).dropDuplicates([own, id_column]).drop(own)
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(documents(spark, tables_dir))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
