"""Toxicity scores from a factorization machine over hashed terms.

A term is a word, or the beginning of one, hashed into a fixed space. Beside a weight for
each term, the machine learns a short vector for each, whose products weigh every pair of
terms that a text holds: an insult counts for more beside the mention of a group, which
weights that only add up cannot express.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickgrid.llm.texts import LOWER_ASCII, documents, free_names, id_remainder, kept_between_tasks, labelled_sample, utf8
from tickgrid.session import checkpoint, table

#: Size of the hashed term space.
TERM_SPACE = 1 << 20
#: Labelled documents that a model is fitted on, at most.
FIT_ROWS = 20_000
#: Lengths in bytes of word beginnings that are terms of their own.
BEGINNINGS = (4, 5, 6)
#: A term that so many texts hold, nearly all toxic, is learnt as a toxic text of its own too.
PLAIN_TEXTS = 30
#: Words whose terms a task remembers before it starts anew.
KNOWN_WORDS = 300_000

#: ASCII punctuation and digits separate terms.
_SEPARATED = re.sub(rb"[!-@\[-`{-\x7f]", b" ", LOWER_ASCII[:128]) + LOWER_ASCII[128:]


class Terms:
    """The distinct hashed terms of texts, ascending, remembered by word.

    With ``slots`` only terms that have one count. Few words have any of these, so those of
    many words take little memory.
    """

    def __init__(self, slots: np.ndarray | None = None) -> None:
        self.slots, self.known = slots, {}

    def __call__(self, text: bytes) -> np.ndarray:
        if len(self.known) > KNOWN_WORDS:
            self.known = {}
        words = set(text.translate(_SEPARATED).split())
        for word in words.difference(self.known):
            terms = [xxhash.xxh64_intdigest(p) % TERM_SPACE for p in (word, *(b"%d^" % n + word[:n] for n in BEGINNINGS if len(word) >= n))]
            if self.slots is not None:
                terms = [t for t in terms if self.slots[t] >= 0]
            self.known[word] = array("i", terms).tobytes()
        return np.unique(np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.int32))


@dataclass
class FactorizationMachine:
    """``slots`` maps a hashed term to its row of weights and factors, or to -1."""

    slots: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, terms: np.ndarray) -> float:
        rows = self.slots[terms]
        rows = np.sort(rows[rows >= 0])
        v = self.factors[rows]
        raw = self.bias + self.weights[rows].sum() + 0.5 * float((v.sum(0) ** 2 - (v**2).sum(0)).sum())
        return float(1 / (1 + np.exp(-np.clip(raw, -30, 30))))


def fit(texts: list[np.ndarray], labels: np.ndarray, chosen: np.ndarray, rank: int = 4, epochs: int = 30, penalty: float = 5e-4) -> FactorizationMachine:
    """Fit by Adam on the logistic loss, over the ``chosen`` terms, which ascend.

    ``texts`` holds each text's terms among them. Insults often come together, and could then
    weigh too little apart; so each term that many texts hold, nearly all of them toxic, is
    also learnt as a toxic text of its own, once for every fourth of them. With one label or none in ``labels`` the
    score is that label's smoothed share.
    """
    labels = np.asarray(labels, np.float64)
    slots = np.full(TERM_SPACE, -1, np.int32)
    slots[chosen] = np.arange(len(chosen))
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    if len(np.unique(labels)) < 2:
        return FactorizationMachine(slots, float(np.log(share / (1 - share))), np.zeros(len(chosen)), np.zeros((len(chosen), rank)))
    terms = slots[np.concatenate(texts)]
    seen, toxic = np.bincount(terms, minlength=len(chosen)), np.bincount(terms, np.repeat(labels, [len(t) for t in texts]), len(chosen))
    enough = np.flatnonzero((seen >= PLAIN_TEXTS) & (toxic > 0.99 * seen))
    enough = np.repeat(enough, seen[enough] // 4)
    texts, labels = [*texts, *chosen[enough, None]], np.append(labels, np.ones(len(enough)))
    terms, first = np.append(terms, enough), np.cumsum([0, *map(len, texts)])

    rng = np.random.default_rng(7)
    m = len(chosen)
    state = np.concatenate([np.zeros((m, 1)), rng.normal(0, 0.02, (m, rank))], axis=1)
    bias, moments, step = float(np.log(share / (1 - share))), [np.zeros_like(state), np.zeros_like(state)], 0
    for _ in range(epochs):
        order = rng.permutation(len(texts))
        for batch in np.array_split(order, max(1, len(order) // 512)):
            at = np.concatenate([np.arange(first[i], first[i + 1]) for i in batch])
            row = np.repeat(np.arange(len(batch)), first[batch + 1] - first[batch])
            own = state[terms[at]]
            sums = np.stack([np.bincount(row, own[:, f], len(batch)) for f in range(rank + 1)], axis=1)
            squares = np.bincount(row, (own[:, 1:] ** 2).sum(1), len(batch))
            raw = bias + sums[:, 0] + 0.5 * ((sums[:, 1:] ** 2).sum(1) - squares)
            error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels[batch]) / len(batch)
            slope = np.concatenate([np.ones((len(at), 1)), sums[row, 1:] - own[:, 1:]], axis=1) * error[row, None]
            grad = np.stack([np.bincount(terms[at], slope[:, f], m) for f in range(rank + 1)], axis=1) + penalty / len(batch) * state
            step += 1
            moments[0] = 0.9 * moments[0] + 0.1 * grad
            moments[1] = 0.999 * moments[1] + 0.001 * grad**2
            state -= 0.03 * (moments[0] / (1 - 0.9**step)) / (np.sqrt(moments[1] / (1 - 0.999**step)) + 1e-8)
            bias -= 0.5 * error.sum()
    return FactorizationMachine(slots, bias, state[:, 0], state[:, 1:])


def telling_terms(hashed: DataFrame) -> np.ndarray:
    """Terms whose texts are toxic more or less often than ``expected`` by more than chance explains.

    ``expected`` is the probability for each text. The mass of neutral words in a long text
    thus adds nothing to its score.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, excess, spread = np.zeros(TERM_SPACE, np.int64), np.zeros(TERM_SPACE), np.zeros(TERM_SPACE)
        for batch in batches:
            for label, terms, expected in zip(batch["label"], batch["terms"], batch["expected"], strict=True):
                own = np.frombuffer(terms, np.int32)
                seen[own] += 1
                excess[own] += label - expected
                spread[own] += expected * (1 - expected)
        at = np.flatnonzero(seen)
        yield pd.DataFrame({"term": at, "seen": seen[at], "excess": excess[at], "spread": spread[at]})

    counts = hashed.select("label", "terms", "expected").mapInPandas(count, "term int, seen bigint, excess double, spread double")
    counts = counts.groupBy("term").agg(*(F.sum(c).alias(c) for c in ("seen", "excess", "spread")))
    surprise = F.abs("excess") / F.sqrt(F.col("spread") + 0.5)
    found = counts.where((F.col("seen") >= 3) & (surprise > 4)).select("term").collect()  # at most one for each cell of the term space
    return np.sort(np.array([r["term"] for r in found], np.int64))


def fit_on(sample: DataFrame, rows: int = FIT_ROWS) -> FactorizationMachine:
    """Fit on the ``text`` and ``label`` of a bounded sample; equal texts count once.

    Terms are chosen twice: those that tell toxic texts from others on their own, then those
    that tell where a machine of the first ones errs. A word that is neutral alone, but not
    beside an insult, is among the latter. Each half of the texts is judged by a machine
    fitted on the other half, as one that knows a text's label would hardly err.

    The driver receives the telling terms of at most ``rows`` texts.
    """

    @F.pandas_udf("binary")
    def hashed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        terms = Terms()
        for texts in batches:
            yield pd.Series([terms(t).tobytes() for t in texts], dtype=object)

    texts = sample.select("label", hashed(utf8("text")).alias("terms"))
    texts = checkpoint(texts.groupBy("terms").agg(F.max("label").alias("label"))).withColumn("order", F.xxhash64("terms"))

    def telling_parts(chosen: np.ndarray) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """The chosen terms, label and half of each text."""

        @F.pandas_udf("binary")
        def telling(terms: pd.Series) -> pd.Series:
            own = (np.frombuffer(t, np.int32) for t in terms)
            return pd.Series([t[np.isin(t, chosen)].tobytes() for t in own], dtype=object)

        found = texts.select("label", telling("terms").alias("terms"), "order").limit(rows).collect()
        found.sort(key=lambda r: r["order"])
        return [np.frombuffer(r["terms"], np.int32) for r in found], np.array([r["label"] for r in found]), np.array([r["order"] & 1 for r in found])

    share = texts.agg(F.avg("label")).first()[0] or 0.0
    chosen = telling_terms(texts.withColumn("expected", F.lit(float(share))))
    terms, labels, half = telling_parts(chosen)
    machines = [fit([t for t, h in zip(terms, half, strict=True) if h != own], labels[half != own], chosen) for own in (0, 1)]
    levels = np.array([int(10 * machines[h].score(t)) for t, h in zip(terms, half, strict=True)], np.int64)
    shares = np.bincount(levels, labels, 10) / np.maximum(np.bincount(levels, minlength=10), 1)
    shared = sample.sparkSession.sparkContext.broadcast((machines, shares))

    @F.pandas_udf("double")
    def foretold(terms: pd.Series, order: pd.Series) -> pd.Series:
        """The toxic share of the texts with about the same score."""
        machines, shares = shared.value
        return pd.Series([shares[int(10 * machines[o & 1].score(np.frombuffer(t, np.int32)))] for t, o in zip(terms, order, strict=True)], dtype="float64")

    beside = telling_terms(texts.withColumn("expected", foretold("terms", "order")))
    if len(np.setdiff1d(beside, chosen)):
        chosen = np.union1d(chosen, beside)
        terms, labels, _ = telling_parts(chosen)
    return fit(terms, labels, chosen)


def with_toxicity(docs: DataFrame, model: FactorizationMachine, column: str = "toxicity") -> DataFrame:
    """Add the score of each whole text, from 0 to 1; higher means toxic is likelier.

    Null and empty texts get the score of a text without any known term. An input column
    called ``column`` is replaced; rows and other columns stay as they are.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        machine = shared.value
        terms = kept_between_tasks(np.flatnonzero(machine.slots >= 0).tobytes(), lambda: Terms(machine.slots))
        for texts in batches:
            yield pd.Series([machine.score(terms(t)) for t in texts], dtype="float64")

    return docs.withColumn(column, score(utf8("text")))


def without_toxic(docs: DataFrame, model: FactorizationMachine, threshold: float = 0.5) -> DataFrame:
    """The documents whose score is below ``threshold``, with the columns they came with."""
    (column,) = free_names(docs, "toxicity")
    return with_toxicity(docs, model, column).where(F.col(column) < threshold).drop(column)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, learnt from the labels of four fifths of them."""
    docs, labels = documents(spark, tables_dir), table(spark, tables_dir, "labels")
    model = fit_on(labelled_sample(docs, labels, "toxic", FIT_ROWS, id_remainder("doc_id", 5) != 0))
    scored = with_toxicity(docs.select("doc_id", "text"), model, "score")
    return scored.select(
        "doc_id",
        (id_remainder("doc_id", 5) == 0).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
