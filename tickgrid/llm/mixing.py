"""Mixing sources to target weights by dependent rounding.

To reach its target, every document of a source should count the same fractional number of
times. Rounding each on its own would leave the total to chance. Pivotal rounding treats two
documents at a time: it moves words from one's fraction to the other's, in a random
direction, until one of them is whole. The total of words stays, and so does every
document's expected count. Groups of documents are rounded in parallel; the one fraction
that each leaves over meets others in a next, much smaller step, and so on as in a tree.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickgrid.llm.texts import documents, free_names, utf8
from tickgrid.session import checkpoint

#: Documents rounded together in one task, about.
GROUP = 20_000
#: How often a document may be taken at most.
MOST = 3
#: Weights of the sources in their order, repeating.
WEIGHTS = (5, 2, 1)


def word_count(text: str | Column) -> Column:
    @F.pandas_udf("bigint")
    def count(texts: pd.Series) -> pd.Series:
        return pd.Series([len(t.split()) for t in texts], dtype="int64")

    return count(utf8(text))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST) -> DataFrame:
    """``source``, ``source_size``, ``target`` and ``units``, one row for each source.

    The sources share the total size by weight. None gets more than ``most`` times its own
    size; what it cannot take is shared by the others in the same way. Both follow from one
    level of words per weight: with the sources in the order in which they reach their limit,
    it is the highest that any of them, and those after it, could be given.
    """
    sources = sizes.groupBy("source").agg(F.sum(F.col("size") * F.col("rows")).alias("source_size"), F.count("*").alias("units"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1  # a row for each source only
    sources = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")))
    limit = F.col("source_size") * most
    order = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum(limit).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    after = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - before) / after
    return (
        sources.withColumn("level", level).withColumn("level", F.max("level").over(everything))
        .select("source", "source_size", F.least(limit.cast("double"), F.col("level") * F.col("weight")).alias("target"), "units")
    )


def pivot(parts: np.ndarray, words: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Round fractions from 0 to 1 so that the sum of ``parts * words`` stays; one may remain."""
    out, chance = parts.tolist(), rng.random(len(parts)).tolist()
    open_ = None
    for i, size in enumerate(words.tolist()):
        if not 0 < out[i] < 1:
            continue
        if open_ is None:
            open_ = i
            continue
        a, b, u, v = out[open_], out[i], float(words[open_]), float(size)
        up, down = min(u * (1 - a), v * b), min(u * a, v * (1 - b))
        step = up if chance[i] * (up + down) < down else -down
        a, b = a + step / u, b - step / v
        out[open_], out[i] = (round(x) if abs(x - round(x)) < 1e-9 else x for x in (a, b))
        if not 0 < out[open_] < 1:
            open_ = i if 0 < out[i] < 1 else None
    return np.array(out, dtype=np.float64)


def settle(parts: np.ndarray, words: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Round the one fraction left over, and let documents of about the size of the error make up for it."""
    left = np.flatnonzero((parts > 0) & (parts < 1))
    out = parts.copy()
    out[left] = rng.random(len(left)) < parts[left]
    error = float(((out - parts) * words)[left].sum())
    while error:
        fit = np.flatnonzero((out == (error > 0)) & (np.abs(abs(error) - words) < abs(error)))
        if not len(fit):
            break
        best = fit[np.argmin(np.abs(abs(error) - words[fit]))]
        out[best] = 1 - out[best]
        error += words[best] if out[best] else -words[best]
    return out


def _round(last: bool):
    def of_group(rows: pd.DataFrame) -> pd.DataFrame:
        # Large documents first: small ones then settle them, and a small one is left over.
        rows = rows.sort_values(["words", "order"], ascending=[False, True], kind="stable")
        rng = np.random.default_rng(int(rows["order"].iloc[0]) & 0xFFFFFFFF)
        part = pivot(rows["part"].to_numpy(), rows["words"].to_numpy(), rng)
        if last:
            part = settle(part, rows["words"].to_numpy(), rng)
        return rows.assign(part=part)

    return of_group


def copies(sizes: DataFrame, targets: DataFrame, group: int = GROUP) -> DataFrame:
    """``sizes`` with ``source_size``, ``target`` and ``copies``, how often the mix takes each row.

    ``sizes`` has distinct ``id``, ``source`` and ``size``, and ``rows``, the number of documents that
    they stand for. All of these are taken equally often.
    """
    share = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = targets.withColumnRenamed("source", "name")
    units = (
        sizes.join(targets, F.col("source").eqNullSafe(F.col("name"))).drop("name")
        .withColumns({
            "whole": F.floor(share + 1e-12), "words": F.col("size") * F.col("rows"),
            "order": F.xxhash64("id", "size", "source"), "groups": F.ceil(F.col("units") / group),
        })
        .withColumns({"part": F.greatest(share - F.col("whole"), F.lit(0.0)), "group": F.pmod("order", "groups")})
        .drop("units")
    )
    settled, level = [units.where("words = 0").withColumn("part", F.lit(0.0))], units.where("words > 0")
    groups = targets.agg(F.max(F.ceil(F.col("units") / group))).first()[0] or 1
    while True:
        last = groups <= 1
        level = checkpoint(level.groupBy("source", "group").applyInPandas(_round(last), level.schema))
        if last:
            settled.append(level)
            break
        settled.append(level.where("part = 0 or part = 1"))
        level = level.where("part > 0 and part < 1").withColumn("group", F.floor(F.col("group") / group))
        groups = -(-groups // group)
    out = settled[0]
    for rows in settled[1:]:
        out = out.unionByName(rows)
    return out.withColumn("copies", (F.col("whole") + F.col("part")).cast("int")).select(
        "id", "source", "size", "rows", "source_size", "target", "copies"
    )


def with_copies(
    docs: DataFrame, id_column: str = "doc_id", source_column: str = "source", text_column: str = "text",
    weights: tuple[int, ...] = WEIGHTS, most: int = MOST, group: int = GROUP,
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``copies`` to every document.

    ``size`` is the number of words (null text: none), ``copies`` how often the mix takes the
    document, from 0 to ``most``. A source's taken words differ from its target by less
    than one document, and mostly by a few words. Documents without words are never taken. Null is a source like any
    other, last in the order. Documents that agree in id, source and size are taken equally
    often. The same table gives the same mix on every run, however it is partitioned. Input
    columns with the added names are replaced.
    """
    docs = docs.drop("source_size", "target", "copies").withColumn("size", word_count(text_column))
    keys = free_names(docs, "mixed_id", "mixed_source", "mixed_size")
    sizes = checkpoint(
        docs.select(F.col(id_column).alias("id"), F.col(source_column).alias("source"), "size")
        .groupBy("id", "source", "size").agg(F.count("*").alias("rows"))
    )
    decided = copies(sizes, source_targets(sizes, weights, most), group).drop("rows")
    decided = decided.withColumnsRenamed(dict(zip(("id", "source", "size"), keys, strict=True)))
    same = [F.col(a).eqNullSafe(F.col(b)) for a, b in zip((id_column, source_column, "size"), keys, strict=True)]
    return docs.join(decided, same[0] & same[1] & same[2]).drop(*keys)


def mixed(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST) -> DataFrame:
    """The documents of the mix, each as many times as it is taken, columns unchanged."""
    added = ("size", "source_size", "target", "copies")
    names = free_names(docs, *added)
    own = docs.withColumnsRenamed({c: n for c, n in zip(added, names, strict=True) if c in docs.columns})
    taken = with_copies(own, weights=weights, most=most).where("copies > 0")
    taken = taken.withColumn("copies", F.explode(F.sequence(F.lit(1), "copies"))).drop(*added)
    return taken.select(*(F.col(n).alias(c) for n, c in zip(own.columns, docs.columns, strict=True)))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes from each document, and its source's size and target."""
    mix = with_copies(documents(spark, tables_dir).select("doc_id", "source", "text"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
