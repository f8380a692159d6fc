"""A quality score from an additive model whose every part can be read as a table.

The model adds up one lookup table for each feature of a text, and one for each of a few pairs
of features. Boosting fills them: round after round, each table in turn gets a small step
from a shallow tree on what the others leave unexplained. Scoring puts features into
bins and adds the tables' entries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickgrid.llm.texts import documents, id_remainder, labelled_sample, utf8
from tickgrid.session import table

#: Labelled documents that a model is fitted on, at most.
FIT_ROWS = 20_000
BINS = 32
PAIRS = 6
#: Bytes in a block; the worst block shows junk that a long text hides.
BLOCK = 512

FEATURES = (
    "bytes", "upper case", "digits", "symbols", "exclamations", "other punctuation", "white space", "new lines", "beyond ASCII",
    "distinct words", "word length", "word as before", "symbols in worst block", "upper case in worst block", "last bytes distinct",
)

_KIND = np.zeros(256, np.uint8)
for _kind, _bytes in enumerate(
    (range(65, 91), range(48, 58), b"#*$%&|<>", b"!", b"\"'()+,-./:;=?@[\\]^_`{}~", b" \t\r\x0b\x0c", b"\n", range(128, 256)), start=1
):
    _KIND[list(_bytes)] = _kind


def features(text: bytes) -> list[float]:
    """The numbers in ``FEATURES``, shares but for the first and the word length."""
    kinds = _KIND[np.frombuffer(text, np.uint8)]
    size, words = max(1, len(kinds)), text.split()
    count = max(1, len(words))
    shares = np.bincount(kinds, minlength=9)[1:] / size
    starts = np.arange(0, size, BLOCK)
    worst = [
        float((np.add.reduceat(kinds == k, starts, dtype=np.int64) / np.minimum(BLOCK, np.maximum(size - starts, 64))).max()) if len(kinds) else 0.0
        for k in (3, 1)
    ]
    blocks = [words[i : i + 100] for i in range(0, len(words), 100)]
    return [
        float(np.log1p(len(text))), *shares.tolist(), len(set(words)) / count, sum(map(len, words)) / count,
        sum(map(eq, words, words[1:])) / count, *worst, min((len(set(b)) / len(b) for b in blocks if len(b) >= 20), default=1.0),
    ]


@dataclass
class AdditiveModel:
    bias: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, rows: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, rows[:, j], side="right") for j, e in enumerate(self.edges)], axis=1)

    def score(self, rows: np.ndarray) -> np.ndarray:
        bins = self.bins(rows)
        total = self.bias + sum(t[bins[:, j]] for j, t in enumerate(self.tables))
        for (a, b), grid in self.pairs.items():
            total = total + grid[bins[:, a], bins[:, b]]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _gain(slope: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return slope**2 / (weight + 1.0)


def _tree(slope: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
    """A step for each bin from a tree of cuts between bins, each where it explains most."""
    g, h = np.cumsum(slope), np.cumsum(weight)
    gains = _gain(g[:-1], h[:-1]) + _gain(g[-1] - g[:-1], h[-1] - h[:-1]) if depth and len(slope) > 1 else np.zeros(0)
    if not len(gains) or gains.max() <= _gain(g[-1], h[-1]) + 1e-9:
        return np.full(len(slope), -g[-1] / (h[-1] + 1.0))
    cut = int(gains.argmax()) + 1
    return np.concatenate([_tree(slope[:cut], weight[:cut], depth - 1), _tree(slope[cut:], weight[cut:], depth - 1)])


def _quarters(slope: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """The gain and the steps of the best cut of a grid along both of its features."""
    g, h = slope.cumsum(0).cumsum(1), weight.cumsum(0).cumsum(1)

    def four(x: np.ndarray) -> list[np.ndarray]:
        a = x[:-1, :-1]
        return [a, x[:-1, -1:] - a, x[-1:, :-1] - a, x[-1, -1] - x[:-1, -1:] - x[-1:, :-1] + a]

    gs, hs = four(g), four(h)
    gains = sum(_gain(a, b) for a, b in zip(gs, hs, strict=True))
    i, j = np.unravel_index(int(gains.argmax()), gains.shape)
    steps = [-a[i, j] / (b[i, j] + 1.0) for a, b in zip(gs, hs, strict=True)]
    grid = np.empty_like(slope)
    grid[: i + 1, : j + 1], grid[: i + 1, j + 1 :], grid[i + 1 :, : j + 1], grid[i + 1 :, j + 1 :] = steps
    return float(gains[i, j] - _gain(g[-1, -1], h[-1, -1])), grid


def fit(rows: np.ndarray, labels: np.ndarray, rounds: int = 150, rate: float = 0.1, pairs: int = PAIRS) -> AdditiveModel:
    """Boost the tables of single features first, then those of the pairs that explain most of the rest."""
    labels = np.asarray(labels, np.float64)
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1])) if len(c) else np.zeros(0) for c in rows.T]
    model = AdditiveModel(float(np.log(share / (1 - share))), edges, [np.zeros(len(e) + 1) for e in edges])
    if len(np.unique(labels)) < 2:
        return model
    bins, raw = model.bins(rows), np.full(len(labels), model.bias)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-np.clip(raw, -30, 30)))
        return p - labels, p * (1 - p)

    for _ in range(rounds):
        for j, own in enumerate(model.tables):
            g, h = slopes()
            step = rate * _tree(np.bincount(bins[:, j], g, len(own)), np.bincount(bins[:, j], h, len(own)))
            own += step
            raw += step[bins[:, j]]

    def cells(a: int, b: int) -> tuple[float, np.ndarray, np.ndarray]:
        shape = (len(model.tables[a]), len(model.tables[b]))
        at = bins[:, a] * shape[1] + bins[:, b]
        g, h = (np.bincount(at, x, shape[0] * shape[1]).reshape(shape) for x in slopes())
        return *_quarters(g, h), at

    able = [j for j, t in enumerate(model.tables) if len(t) > 1]
    chosen = sorted(combinations(able, 2), key=lambda p: -cells(*p)[0])[:pairs]
    model.pairs = {p: np.zeros((len(model.tables[p[0]]), len(model.tables[p[1]]))) for p in chosen}
    for _ in range(rounds // 3):
        for p, grid in model.pairs.items():
            _, step, at = cells(*p)
            grid += rate * step
            raw += rate * step.ravel()[at]
    return model


def _features_udf():
    @F.pandas_udf("array<double>")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([features(t) for t in texts], dtype=object)

    return of


def fit_on(sample: DataFrame, rows: int = FIT_ROWS) -> AdditiveModel:
    """Fit on the ``text`` and ``label`` of a bounded sample; the driver receives their features only."""
    found = sample.select("label", _features_udf()(utf8("text")).alias("features")).limit(rows).collect()
    found = sorted({(tuple(r["features"]), r["label"]) for r in found})
    return fit(np.array([f for f, _ in found]).reshape(-1, len(FEATURES)), np.array([y for _, y in found]))


def with_quality(docs: DataFrame, model: AdditiveModel, column: str = "quality") -> DataFrame:
    """Add the score of each whole text, from 0 to 1; higher means good quality is likelier.

    Null texts count as empty. An input column called ``column`` is replaced; rows and other
    columns stay as they are.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            rows = np.array([features(t) for t in texts], dtype=np.float64).reshape(-1, len(FEATURES))
            yield pd.Series(shared.value.score(rows))

    return docs.withColumn(column, score(utf8("text")))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, learnt from the labels of three quarters of them."""
    docs, labels = documents(spark, tables_dir), table(spark, tables_dir, "labels")
    model = fit_on(labelled_sample(docs, labels, "quality", FIT_ROWS, id_remainder("doc_id", 4) != 2))
    scored = with_quality(docs.select("doc_id", "text"), model, "score")
    return scored.select(
        "doc_id",
        (id_remainder("doc_id", 4) == 2).alias("held_out"),
        "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"),
    )
