"""Finding and cutting windows of words or lines that occur in an earlier place as well.

Places are decided by one shuffle on the windows' hashes. Before it, every task decides
among the rows at hand: a place whose window the task has also seen earlier is settled,
and only the earliest one competes with other tasks. A passage that a third of all
documents share thus sends one row per task to the place where its window is compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickgrid.llm.texts import concatenated, free_names, utf8

#: Bits of a place that hold the position; those above tell rows with equal ids apart.
POSITION_BITS = 31

_PLACES = "low bigint, high int, doc bigint, place bigint"


def _text_key(text: Column) -> Column:
    """32 bits of a text's hash, which tell documents with the same id but other texts apart."""
    return F.xxhash64(text).bitwiseAND((1 << 32) - 1)


def keyed_texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``doc``, ``key`` and the UTF-8 ``text`` of the documents that have an id."""
    text = utf8(text_column)
    return docs.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("bigint").alias("doc"), _text_key(text).alias("key"), text.alias("text")
    )


def places(texts: DataFrame, make_finder: Callable[[], Callable], within: bool) -> DataFrame:
    """A row for each window that could occur elsewhere.

    ``make_finder()`` gives, once per task, a function from a text to the two hashes and the
    positions of its windows. Settled places have ``high`` -1 and their document as ``low``,
    so that they spread out. ``within``: an earlier place in the same document counts too.
    """

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        find = make_finder()
        for batch in batches:
            found = [find(t) for t in batch["text"]]
            sizes = [len(f[2]) for f in found]
            if not sum(sizes):
                continue
            low, high, at = (concatenated((f[i] for f in found), np.int64) for i in range(3))
            doc = np.repeat(batch["doc"].to_numpy(np.int64), sizes)
            # Masked again, as the bits above the position are what the key fills.
            place = np.repeat(batch["key"].to_numpy(np.int64) & 0xFFFFFFFF, sizes) << POSITION_BITS | at
            order = np.lexsort((place, doc, high, low))
            new = (np.diff(low[order], prepend=low[:1]) != 0) | (np.diff(high[order], prepend=high[:1]) != 0)
            new[0] = True
            first = np.empty(len(order), np.int64)
            first[order] = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
            later = doc > doc[first]
            if within:
                later |= place > place[first]
            # In the order of the texts, rows of one document lie together and shrink well.
            yield pd.DataFrame({
                "low": np.where(later, doc, low.view(np.int64)), "high": np.where(later, -1, high.astype(np.int32)).astype(np.int32),
                "doc": doc, "place": place,
            })

    return texts.mapInPandas(rows, _PLACES)


def later_positions(found: DataFrame, within: bool) -> DataFrame:
    """``doc``, ``key`` and ``positions`` of the windows that also occur earlier."""
    same = Window.partitionBy("low", "high")
    if within:
        first = F.min(F.struct("doc", "place")).over(same)
        later = F.struct("doc", "place") > first
    else:
        later = F.col("doc") > F.min("doc").over(same)
    return (
        found.withColumn("later", (F.col("high") == -1) | later).where("later")
        .select("doc", F.shiftright("place", POSITION_BITS).alias("key"), F.col("place").bitwiseAND((1 << POSITION_BITS) - 1).cast("int").alias("at"))
        .groupBy("doc", "key").agg(F.collect_set("at").alias("positions"))
    )


def with_positions(docs: DataFrame, positions: DataFrame, id_column: str, text_column: str) -> tuple[DataFrame, str]:
    """``docs`` with the positions found for each row, null where there are none, and that column's name.

    The short lists are the side held in memory, so that texts aren't sorted for the join.
    """
    doc, key, found = free_names(docs, "own_doc", "own_key", "positions")
    lists = positions.select(F.col("doc").alias(doc), F.col("key").alias(key), F.col("positions").alias(found))
    match = (F.col(id_column).cast("bigint") == F.col(doc)) & (_text_key(utf8(text_column)) == F.col(key))
    return docs.join(lists.hint("shuffle_hash"), match, "left").drop(doc, key), found
