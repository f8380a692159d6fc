"""Exact top-k search by inner product, with a threshold that is the same for all lists.

A vector's components are dealt into a few lists; each list gives every candidate a part of
its score. First, every list names its best candidates, and their whole scores set a
safe cutoff: the k-th best of them. A candidate that reaches the cutoff must reach an equal
share of it in at least one list, so a second pass collects only such entries. Last,
their whole scores are worked out and ranked exactly.

Queries and candidates meet block by block, so every task holds a bounded part of both.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickgrid.session import checkpoint, table

#: Vectors in a block of queries and in one of candidates, about.
QUERY_BLOCK = 512
CANDIDATE_BLOCK = 8192
#: Lists that a score is the sum of.
LISTS = 2

_FOUND = "query_id bigint, query_key bigint, vec_id bigint, score bigint"


def whole_components(vectors: DataFrame, id_column: str, vector_column: str, scale: int) -> DataFrame:
    """``id`` and ``v``, each component as floor(``scale`` * x); rows with null or non-finite ones go."""
    usable = F.forall(vector_column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col(id_column).isNotNull() & F.col(vector_column).isNotNull()).where(usable).select(
        F.col(id_column).cast("bigint").alias("id"),
        F.transform(vector_column, lambda x: F.floor(x.cast("double") * scale)).alias("v"),
    )


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    if vectors.map(len).eq(width).all():
        return np.stack(vectors.to_list())
    return np.stack([np.pad(v, (0, width - len(v))) for v in vectors])


def _parts(queries: np.ndarray, candidates: np.ndarray, lists: int) -> list[np.ndarray]:
    """Each list's part of every score; exact, as doubles hold these integers or else integers are used."""
    most = float(np.abs(queries).max(initial=0)) * float(np.abs(candidates).max(initial=0)) * max(1, queries.shape[1])
    kind = np.float64 if most < 2**53 else np.int64
    cuts = np.array_split(np.arange(queries.shape[1]), lists)
    return [queries[:, c].astype(kind) @ candidates[:, c].astype(kind).T for c in cuts]


def _best(scores: np.ndarray, ids: np.ndarray, allowed: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` highest of the allowed scores, ties to the smaller id."""
    at = np.flatnonzero(allowed)
    if len(at) > k:
        least = np.partition(scores[at], -k)[-k]
        at = at[scores[at] >= least]
    return at[np.lexsort((ids[at], -scores[at]))][:k]


def _cell(k: int, lists: int, second: bool) -> Callable:
    def search(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(queries) and len(candidates):
            width = max(queries["v"].map(len).max(), candidates["components"].map(len).max())
            wanted, given = _matrix(queries["v"], width), _matrix(candidates["components"], width)
            ids = candidates["vec_id"].to_numpy()
            for part in range(0, len(wanted), 64):
                scores = _parts(wanted[part : part + 64], given, lists)
                for i, (query, key) in enumerate(zip(queries["id"][part : part + 64], queries["query_key"][part : part + 64], strict=True)):
                    other = ids != query
                    allowed = np.zeros(len(ids), bool)
                    if second:
                        share = queries["cutoff"].iloc[part + i] / lists
                        for s in scores:
                            allowed |= s[i] >= share
                        allowed &= other
                    else:
                        for s in scores:
                            allowed[_best(s[i], ids, other, k)] = True
                    entries = np.flatnonzero(allowed)
                    whole = np.sum([s[i][entries] for s in scores], axis=0)
                    best = _best(whole, ids[entries], np.ones(len(entries), bool), k)
                    out.append(pd.DataFrame({"query_id": query, "query_key": key, "vec_id": ids[entries][best], "score": whole[best].astype(np.int64)}))
        return pd.concat(out) if out else pd.DataFrame({c: pd.Series([], dtype="int64") for c in ("query_id", "query_key", "vec_id", "score")})

    return search


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id", "query_key").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 10, lists: int = LISTS) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score``: each query's ``k`` best candidates.

    Both tables have ``id`` and ``v``, an array of bigint. Rows with the query's own id are no
    candidates; fewer than ``k`` others are all returned. Ties go to the smaller id.
    Repeated candidate rows count each; equal query rows count once. Shorter vectors count as
    filled up with zeros.
    """
    candidates = checkpoint(candidates.select(F.col("id").alias("vec_id"), F.col("v").alias("components")))
    queries = checkpoint(queries.withColumn("query_key", F.xxhash64("v")).dropDuplicates(["id", "query_key"]))
    query_blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    candidate_blocks = max(1, -(-candidates.count() // CANDIDATE_BLOCK))

    def every(blocks: int):
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    given = candidates.withColumn("c", F.pmod(F.xxhash64("vec_id", "components"), F.lit(candidate_blocks)).cast("int")).withColumn("q", every(query_blocks))
    given = given.groupBy("q", "c")

    def pass_(wanted: DataFrame, second: bool) -> DataFrame:
        wanted = wanted.withColumn("q", F.pmod(F.hash("id", "query_key"), F.lit(query_blocks))).withColumn("c", every(candidate_blocks))
        return _ranked(wanted.groupBy("q", "c").cogroup(given).applyInPandas(_cell(k, lists, second), _FOUND), k)

    cutoffs = pass_(queries, False).groupBy("query_id", "query_key").agg(
        F.when(F.count("*") == k, F.min("score").cast("double")).otherwise(float("-inf")).alias("cutoff")
    )
    cut = queries.join(cutoffs.withColumnRenamed("query_id", "id"), ["id", "query_key"])
    return pass_(cut, True).select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten vectors with the highest inner product for every hundredth vector."""
    vectors = whole_components(table(spark, tables_dir, "embeddings"), "vec_id", "embedding", 1024)
    return top_k(vectors.where("id % 100 = 0"), vectors)
