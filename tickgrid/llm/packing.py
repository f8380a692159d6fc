"""Packing tokenised documents into training sequences of bounded length.

A sequence has three capacities: tokens, documents, and attention cost, the sum of squared
lengths. Pieces are placed from the longest down, each into the open sequence that it fits
best under all three, by what it would leave free there.
"""

from __future__ import annotations

import os
import string
from array import array
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tickgrid.llm.texts import documents, kept_between_tasks, utf8

SEQUENCE_TOKENS = 2048
#: Pieces that are packed together in one task, about; each such group leaves few sequences part empty.
GROUP = 4096
#: Words whose ids a process remembers before it lets go of those that did not come again; it holds up to twice as many.
MEMO_WORDS = 200_000
MARKS = string.punctuation.encode()


class WordTokenizer:
    """Ids of whole texts from a tokenizer that never joins text across white space.

    Such a tokenizer's ids for a text are those of its words one after the other, so each
    distinct word is tokenised once. When too many are known, only words that come again stay.
    """

    def __init__(self, definition: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer, self.known, self.older = Tokenizer.from_str(definition), {}, {}
        self.model, self.parts_marks = self.tokenizer.model, False
        # Does it read letters in lower case, and apart from the marks after them? Then most words need only its model.
        whole = self.encoded(b"Word,")
        self.parts_marks = whole == self.letters(b"Word") + self.encoded(b",")

    def __call__(self, text: bytes) -> np.ndarray:
        words = text.split()
        new = set(words).difference(self.known)
        if len(self.known) > MEMO_WORDS:
            self.known, self.older, new = {}, self.known, set(words)
        if new:
            older = self.older
            self.known.update((w, older[w]) for w in new if w in older)
            new = [w for w in new if w not in older]
            self.known.update((w, self.encoded(w)) for w in new)
        known = self.known
        return np.frombuffer(b"".join([known[w] for w in words]), "<u4")

    def encoded(self, word: bytes) -> bytes:
        """One word at a time: batches would start threads, which compete with Spark's other tasks."""
        start = word.rstrip(MARKS) if self.parts_marks else b""
        if start.isalpha():  # ASCII letters alone
            marks = word[len(start) :]
            if marks and marks not in self.known:
                self.known[marks] = self.encoded(marks)
            return self.letters(start) + (self.known[marks] if marks else b"")
        return array("I", self.tokenizer.encode(word.decode("utf-8", "replace"), add_special_tokens=False).ids).tobytes()

    def letters(self, word: bytes) -> bytes:
        return array("I", [token.id for token in self.model.tokenize(word.lower().decode())]).tobytes()


def token_pieces(docs: DataFrame, tokenizer_file: str, id_column: str = "doc_id", text_column: str = "text",
                 tokens: int = SEQUENCE_TOKENS, end_id: int = 0) -> DataFrame:
    """``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` of every document's pieces.

    ``ids`` are little-endian unsigned 32-bit numbers; each document ends with ``end_id``, so
    a null or empty text is one piece with that id alone. Documents of more than ``tokens``
    ids are cut into pieces of that length and a rest. The file is read by the driver; its
    tokenizer must drop white space, as those with word ends do.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))
    kind = docs.schema[id_column].dataType.simpleString()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = kept_between_tasks(shared.value, lambda: WordTokenizer(shared.value))  # the next task goes on with the words known
        for batch in batches:
            for part in range(0, len(batch), 1000):
                rows = []
                for doc, text in zip(batch["doc_id"][part : part + 1000], batch["text"][part : part + 1000], strict=True):
                    ids = np.append(encode(text), np.uint32(end_id)).astype("<u4")
                    for piece, start in enumerate(range(0, len(ids), tokens)):
                        own = ids[start : start + tokens]
                        rows.append((doc, piece, start, len(own), own.tobytes()))
                out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids"])
                yield out.astype({"doc_id": "Int64"}) if kind in ("bigint", "int") else out

    return docs.select(F.col(id_column).alias("doc_id"), utf8(text_column).alias("text")).mapInPandas(
        cut, f"doc_id {kind}, piece int, start bigint, length bigint, ids binary"
    )


def best_fit(lengths: np.ndarray, capacity: np.ndarray, weights: np.ndarray, measure: str = "norm",
             copies: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset of each piece; ``lengths`` must descend.

    ``measure`` picks among the open sequences with room: ``norm`` takes the one whose free
    capacities, as weighted shares, have the smallest norm after the piece is placed;
    ``dot`` the one whose free capacities best match what the piece needs. ``copies`` marks
    pieces that equal the one before them; no sequence gets two that are equal.
    """
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    free, number, opened, smallest = np.empty((len(lengths) + 1, 3)), np.empty(len(lengths) + 1, np.int64), 0, lengths[-1]
    used, before = 0, 0  # the pieces from ``before`` on are equal to this one
    for i, length in enumerate(lengths.tolist()):
        before = before if copies is not None and copies[i] else i
        need = np.array([length, 1.0, float(length) ** 2])
        left = free[:opened] - need
        share = left / capacity * weights
        score = (share**2).sum(1) if measure == "norm" else -((free[:opened] / capacity) * (need / capacity) * weights).sum(1)
        score[(left < 0).any(1)] = np.inf
        if before < i:
            score[np.isin(number[:opened], sequence[before:i])] = np.inf
        at = int(score.argmin()) if opened else -1
        if at < 0 or not np.isfinite(score[at]):
            at, free[opened], number[opened] = opened, capacity, used
            opened, used = opened + 1, used + 1
        sequence[i], offset[i] = number[at], capacity[0] - free[at, 0]
        free[at] -= need
        if (free[at] < (smallest, 1, float(smallest) ** 2)).any():  # nothing fits any more
            opened -= 1
            free[at], number[at] = free[opened], number[opened]
    return sequence, offset


def packed(pieces: DataFrame, groups: int, tokens: int = SEQUENCE_TOKENS, most_documents: int | None = None,
           attention_cost: int | None = None, measure: str = "norm") -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, each piece's place in a sequence.

    Pieces are dealt into ``groups`` by hash and packed group by group; for dense sequences
    a group should have thousands. Rows with the same id, piece and length are copies, and no
    sequence holds a piece twice. Without a limit on documents or attention cost those
    capacities are what ``tokens`` alone allows. Every piece must fit an empty sequence.
    """
    capacity = np.array([tokens, most_documents or tokens, attention_cost or tokens**2], dtype=np.float64)
    weights = np.array([1.0, 0.01, 0.01])

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        kept_between_tasks("packing", object)  # lets go of the words of tokenising tasks
        rows = rows.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True], kind="stable")
        lengths = rows["length"].to_numpy()
        if lengths[0] > min(capacity[0], capacity[2] ** 0.5):
            raise ValueError(f"a piece of {lengths[0]} tokens exceeds the capacity of a sequence")
        own = rows[["length", "doc_id", "piece"]]
        copies = (own == own.shift()).fillna(False).all(axis=1).to_numpy(bool)
        sequence, offset = best_fit(lengths, capacity, weights, measure, copies)
        return rows.assign(sequence_id=(rows["group"].to_numpy(np.int64) << 32) + sequence, offset=offset)

    dealt = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "piece", F.monotonically_increasing_id()), F.lit(max(1, groups))))
    schema = StructType([*dealt.schema.fields, StructField("sequence_id", LongType()), StructField("offset", LongType())])
    return dealt.groupBy("group").applyInPandas(pack, schema).drop("group")


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def sequences(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """The documents' token ids, packed into training sequences."""
    groups = -(-docs.count() // GROUP)
    return packed(token_pieces(docs, tokenizer_file or default_tokenizer()), groups)


def sequence_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a checksum of its ids."""
    docs = documents(spark, tables_dir)
    pieces = token_pieces(docs, default_tokenizer()).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packed(pieces, -(-docs.count() // GROUP))
