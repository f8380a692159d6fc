"""Ranked lexical search for many items at once, with the work that they share done once.

Items have many terms in common. Terms that the same items hold form a set, whose part of a
document's score is summed up once. Then pairs of sets that several items need together
are joined into a new node, again and again, so that the items hang together in a graph:
whatever two of them share is worked out once for each document and added where it is needed.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickgrid.llm.texts import concatenated, documents, terms, utf8
from tickgrid.session import checkpoint, table

#: Items that one pass over the documents serves.
ITEMS = 1024
#: Nodes whose pairs are counted at a time, those that most items need.
PAIRED = 1024
#: Documents scored at a time.
SCORED = 256


@dataclass
class Sharing:
    """How to get items' sums from those of their terms.

    Nodes are numbered; the first ones are sets of terms. ``levels`` has, for each level of the
    graph, the nodes it makes and the two that each of them is the sum of.
    """

    sets: np.ndarray  # the set of each term
    levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]]
    nodes: int
    parts: np.ndarray  # the nodes that are left to add up, item by item
    first: np.ndarray  # where each item's begin

    def sums(self, found: np.ndarray) -> np.ndarray:
        """Items' sums, a row each, from those of the sets of terms; a column for each document."""
        values = np.empty((self.nodes, found.shape[1]), np.int64)
        values[: len(found)] = found
        for made, left, right in self.levels:
            values[made] = values[left] + values[right]
        return np.add.reduceat(values[self.parts], self.first)


def share_terms(items: list[np.ndarray], n_terms: int) -> Sharing:
    """Find what ``items`` have in common. Each is an array of distinct terms; together they have all terms below ``n_terms``."""
    holders: dict[int, list[int]] = defaultdict(list)
    for number, own in enumerate(items):
        for term in own.tolist():
            holders[term].append(number)
    sets: dict[tuple[int, ...], int] = {}
    set_of = np.zeros(n_terms, np.int64)
    for term, numbers in holders.items():
        set_of[term] = sets.setdefault(tuple(numbers), len(sets))
    needs: list[set[int]] = [set() for _ in items]
    for numbers, node in sets.items():
        for number in numbers:
            needs[number].add(node)

    levels, nodes = [], len(sets)
    while True:
        users = np.bincount(np.fromiter((n for own in needs for n in own), np.int64), minlength=nodes)
        often = np.argsort(-users, kind="stable")[:PAIRED]
        often = often[users[often] > 1]
        uses = np.array([[n in own for n in often.tolist()] for own in needs], np.float32).reshape(len(needs), len(often))
        together = np.triu(uses.T @ uses, 1)
        left, right = np.nonzero(together > 1)
        made, taken = [], set()
        for at in np.argsort(-together[left, right], kind="stable"):
            a, b = int(often[left[at]]), int(often[right[at]])
            if a not in taken and b not in taken:
                taken.update((a, b))
                made.append((nodes + len(made), a, b))
        if not made:
            break
        partner = {a: (b, node) for node, a, b in made}
        for own in needs:
            for a in [a for a in own if a in partner]:
                b, node = partner[a]
                if b in own:
                    own.difference_update((a, b))
                    own.add(node)
        levels.append(tuple(np.array(x) for x in zip(*made, strict=True)))
        nodes += len(made)
    parts = [np.array(sorted(own), np.int64) for own in needs]
    return Sharing(set_of, levels, nodes, concatenated(parts, np.int64), np.cumsum([0, *map(len, parts)])[:-1])


def item_terms(items: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``item_id`` and ``terms``, each item's distinct terms; items without any are left out."""

    @F.pandas_udf("array<binary>")
    def distinct(texts: pd.Series) -> pd.Series:
        return pd.Series([sorted({w for part in terms(t) for w in part}) for t in texts], dtype=object)

    found = items.select(F.col(id_column).alias("item_id"), F.explode(distinct(utf8(text_column))).alias("term"))
    return found.groupBy("item_id").agg(F.collect_set("term").alias("terms"))


def postings(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc_id``, ``n``, the number of its terms, and which of ``vocabulary`` a document has how often.

    Documents without terms are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.pandas_udf("struct<n: bigint, terms: binary, times: binary>")
    def found(texts: pd.Series) -> pd.DataFrame:
        known, rows = shared.value, []
        for text in texts:
            n, own = 0, []
            for words in terms(text):
                n += len(words)
                own.append(np.fromiter(map(known.get, words, repeat(-1)), np.int32, len(words)))
            at, times = np.unique(concatenated(own, np.int32), return_counts=True)
            rows.append((n, at[at >= 0].astype("<i4").tobytes(), times[at >= 0].astype("<i4").tobytes()))
        return pd.DataFrame(rows, columns=["n", "terms", "times"])

    return docs.select("doc_id", found(utf8("text")).alias("found")).select("doc_id", "found.*").where("n > 0")


def holder_counts(posted: DataFrame, n_terms: int) -> np.ndarray:
    """The number of documents that hold each term."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros(n_terms, np.int64)
        for batch in batches:
            for own in batch["terms"]:
                seen[np.frombuffer(own, "<i4")] += 1
        at = np.flatnonzero(seen)
        yield pd.DataFrame({"term": at, "n": seen[at]})

    out = np.zeros(n_terms, np.int64)
    for row in posted.select("terms").mapInPandas(count, "term int, n bigint").groupBy("term").agg(F.sum("n").alias("n")).collect():
        out[row["term"]] = row["n"]
    return out


class Best:
    """The ``k`` highest scores of each item so far, ties to the smaller id."""

    def __init__(self, items: int, k: int) -> None:
        self.k, self.least = k, np.ones(items, np.int64)
        self.rows = np.empty((3, 0), np.int64)  # item, score, document

    def add(self, scores: np.ndarray, docs: np.ndarray) -> None:
        item, at = np.nonzero(scores >= self.least[:, None])
        rows = np.concatenate([self.rows, [item, scores[item, at], docs[at]]], axis=1)
        rows = rows[:, np.lexsort((rows[2], -rows[1], rows[0]))]
        begins = np.searchsorted(rows[0], np.arange(len(self.least)))
        place = np.arange(rows.shape[1]) - begins[rows[0]]
        last = place == self.k - 1
        self.least[rows[0, last]] = rows[1, last]
        self.rows = rows[:, place < self.k]


def _scores(posted: DataFrame, sharing: Sharing, weights: np.ndarray, n_docs: int, n_all: int, k: int) -> DataFrame:
    """``item``, ``score`` and ``doc_id``: the best of each task's documents for each item."""
    shared = posted.sparkSession.sparkContext.broadcast((sharing, weights))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sharing, weights = shared.value
        best, n_sets = Best(len(sharing.first), k), int(sharing.sets.max()) + 1
        for batch in batches:
            for part in range(0, len(batch), SCORED):
                rows = batch.iloc[part : part + SCORED]
                own = np.frombuffer(b"".join(rows["terms"]), "<i4")
                times = np.frombuffer(b"".join(rows["times"]), "<i4").astype(np.int64)
                doc = np.repeat(np.arange(len(rows)), rows["terms"].map(len).to_numpy() // 4)
                length = 50 + 50 * rows["n"].to_numpy() * n_docs // n_all
                values = weights[own] * (1_000_000_000 * times // (1000 * times + 20 * length[doc]))
                found = np.zeros((n_sets, len(rows)), np.int64)
                np.add.at(found, (sharing.sets[own], doc), values)
                best.add(sharing.sums(found), rows["doc_id"].to_numpy())
        yield pd.DataFrame(best.rows.T, columns=["item", "score", "doc_id"])

    return posted.mapInPandas(search, "item int, score bigint, doc_id bigint")


def ranked_search(
    items: DataFrame, docs: DataFrame, k: int = 50, item_column: str = "item_id", id_column: str = "doc_id",
    text_column: str = "text", items_at_once: int = ITEMS,
) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score``: each item's ``k`` best documents.

    A document scores higher the more often it holds an item's terms, the rarer these are and the
    shorter it is. Scores are whole numbers, those of 0 are left out, and ties go to the smaller
    id. Rows of ``items`` that share an id, or have none, are one item. Null texts have no
    terms, and items without terms no result. Repeated documents rank each. Documents without
    an id are counted but never returned. Each ``items_at_once`` items take one pass over ``docs``.
    """
    docs = docs.select(F.col(id_column).cast("bigint").alias("doc_id"), F.col(text_column).alias("text"))
    queries = checkpoint(item_terms(items, item_column, text_column)).withColumn("row", F.monotonically_increasing_id())
    passes = max(1, -(-queries.count() // items_at_once))
    place = F.row_number().over(Window.partitionBy("pass").orderBy("row"))
    queries = checkpoint(queries.withColumn("pass", F.pmod(F.hash("row"), F.lit(passes))).withColumn("item", (place - 1).cast("int")))
    found = [_one_pass(queries.where(F.col("pass") == number), docs, k) for number in range(passes)]
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def _one_pass(queries: DataFrame, docs: DataFrame, k: int) -> DataFrame:
    rows = queries.select("item", "terms").orderBy("item").collect()  # a bounded number of items
    words = sorted({bytes(t) for row in rows for t in row["terms"]})
    vocabulary = {word: number for number, word in enumerate(words)}
    posted = checkpoint(postings(docs, vocabulary))
    n_docs, n_all = posted.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    holders = holder_counts(posted, len(words))
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * h + 1))) for h in holders.tolist()], np.int64)
    result = "item_id", "rank", "doc_id", "score"
    if not rows:
        return queries.select("item_id", F.lit(1).alias("rank"), F.lit(0).cast("bigint").alias("doc_id"), F.lit(0).cast("bigint").alias("score")).limit(0)
    sharing = share_terms([np.array([vocabulary[bytes(t)] for t in row["terms"]], np.int64) for row in rows], len(words))
    scored = _scores(posted.where("doc_id is not null"), sharing, weights, n_docs, n_all, k)
    # First among parts of the documents, so that no task gets an item's rows from all of them.
    order = F.col("score").desc(), F.col("doc_id")
    for within in (["item", F.pmod(F.hash("doc_id"), F.lit(64))], ["item"]):
        scored = scored.withColumn("rank", F.row_number().over(Window.partitionBy(*within).orderBy(*order))).where(F.col("rank") <= k)
    return scored.join(queries.select("item", "item_id"), "item").select(*result)


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifty documents that best match each benchmark item's words."""
    return ranked_search(table(spark, tables_dir, "benchmark"), documents(spark, tables_dir))
