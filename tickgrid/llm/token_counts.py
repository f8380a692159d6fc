"""Token counts of whole texts, from a byte-pair vocabulary and without its tokenizer.

Such a tokenizer starts from single characters and again and again joins the neighbours that
make the best-ranked piece of its vocabulary. Here many stretches of text are joined side by
side: they lie one after the other in flat arrays, and each step joins the best-ranked pair
of every stretch at once. Only the number of symbols that survive is needed, so each distinct
word is worked out once and remembered as one small number.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickgrid.llm.texts import documents

#: Characters that are cut into words at a time.
PART = 1 << 20
#: Distinct words whose counts a task remembers before it starts anew, and the longest of them.
KNOWN_WORDS, KNOWN_LENGTH = 300_000, 64

#: How the vocabulary writes a space.
SPACE = "▁"
#: No piece goes on into a space, so a word begins at its spaces.
_WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
_WORD_BEGIN = re.compile(f"(?<!{SPACE}){SPACE}")
_NEVER = np.int32(2**31 - 1)


@dataclass
class Pieces:
    """A vocabulary as arrays. A symbol is a piece, or a character that only longer pieces hold."""

    characters: np.ndarray  # the symbol of each code point, or -1
    costs: np.ndarray  # tokens that each symbol counts for in the end
    pairs: np.ndarray  # left symbol * 2^32 + right symbol, ascending
    joined: np.ndarray  # the symbol that each pair makes
    ranks: np.ndarray  # and its rank, the best first
    neighbours: np.ndarray  # characters next to each other in any piece: left * 2^32 + right, ascending
    blank_period: int  # so many spaces more in a long run are one token more; 0: unknown

    def rank(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rank of each pair, and the symbol it makes; symbols below 0 make none."""
        key = (left.astype(np.int64) << 32) + right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        found = (self.pairs[at] == key) & (left >= 0) & (right >= 0)
        return np.where(found, self.ranks[at], _NEVER), self.joined[at]


def read_pieces(model_file: str) -> Pieces:
    """The vocabulary of a SentencePiece byte-pair model that leaves texts as they are.

    It must start texts with a space and spell unknown characters in bytes.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    probe = "ﬁ  Ａ é\t☃\U0010fffd "
    if model.decode(model.encode(probe)) != probe or model.id_to_piece(model.encode("a"))[0][0] != SPACE:
        raise ValueError(f"{model_file} changes texts before it cuts them")
    usable = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    return tables({model.id_to_piece(i): model.get_score(i) for i in usable})


def tables(scores: dict[str, float]) -> Pieces:
    """The arrays of a vocabulary that gives each piece a score; higher ones are joined first."""
    if any(SPACE in piece.lstrip(SPACE) for piece in scores):
        raise ValueError("a piece holds a space after other characters")
    symbol = {piece: i for i, piece in enumerate(scores)}
    characters = np.full(0x110000, -1, np.int32)
    for character in sorted(set("".join(scores))):
        characters[ord(character)] = symbol.setdefault(character, len(symbol))
    ranks = dict(zip(scores, np.unique(-np.array(list(scores.values())), return_inverse=True)[1].tolist(), strict=True))
    pairs = {
        (symbol[piece[:cut]] << 32) + symbol[piece[cut:]]: piece
        for piece in scores for cut in range(1, len(piece)) if piece[:cut] in symbol and piece[cut:] in symbol
    }
    keys = np.array(sorted(pairs), np.int64)
    found = Pieces(
        characters, np.array([1 if s in scores else len(s.encode()) for s in symbol], np.int64),
        keys, np.array([symbol[pairs[k]] for k in keys.tolist()], np.int32), np.array([ranks[pairs[k]] for k in keys.tolist()], np.int32),
        np.unique(np.array([(ord(a) << 32) + ord(b) for piece in scores for a, b in zip(piece, piece[1:], strict=False)], np.int64)), 0,
    )
    blanks = [piece for piece in scores if not piece.strip(SPACE)]
    longest = max(map(len, blanks), default=1)
    if longest > 1 and min(ranks[b] for b in blanks if len(b) > 1) >= max(r for piece, r in ranks.items() if piece.strip(SPACE)):
        # Runs of spaces are joined last and from the left, so once the first has its full length the rest is as if it stood alone.
        runs = count_symbols([SPACE * n for n in range(2 * longest, 4 * longest)], found)
        found.blank_period = longest if (runs[longest:] == runs[:longest] + 1).all() else 0
    return found


def count_symbols(words: list[str], pieces: Pieces) -> np.ndarray:
    """The number of tokens of each of ``words``, none of which is empty.

    A step joins every occurrence of a stretch's best pair, from the left. If joining one of them
    makes a pair that is as good or better, which must come first then, later ones wait.
    """
    points = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    word = np.repeat(np.arange(len(words)), sizes)
    symbols = pieces.characters[points]
    known = symbols >= 0
    total = np.bincount(word[~known], 1 + (points[~known] > 0x7F) + (points[~known] > 0x7FF) + (points[~known] > 0xFFFF), len(words))

    # A stretch ends where a word does, and between characters that no piece has side by side.
    together = np.isin((points[:-1] << 32) + points[1:], pieces.neighbours) & (word[:-1] == word[1:])
    stretch = np.concatenate([[0], np.cumsum(~together)])[known]
    symbols, word = symbols[known], word[known]
    # For each symbol, the rank of the pair that it begins, and what the pair would make.
    rank, joined = np.full(len(symbols), _NEVER), np.zeros(len(symbols), np.int32)
    follows = np.flatnonzero(stretch[1:] == stretch[:-1])
    rank[follows], joined[follows] = pieces.rank(symbols[follows], symbols[follows + 1])

    while len(symbols):
        first = np.flatnonzero(np.concatenate([[True], stretch[1:] != stretch[:-1]]))
        best = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.append(first, len(symbols))))
        done = best == _NEVER
        total = total + np.bincount(word[done], pieces.costs[symbols[done]], len(words))
        chosen = np.flatnonzero((rank == best) & ~done)
        # Of pairs that overlap, as in "aaa", every other one counts.
        place = np.arange(len(chosen))
        begins = np.concatenate([[True], np.diff(chosen) > 1])[: len(chosen)]
        chosen = chosen[(place - np.maximum.accumulate(np.where(begins, place, 0))) % 2 == 0]

        own, made = stretch[chosen], joined[chosen]
        before, after = np.maximum(chosen - 1, 0), np.minimum(chosen + 2, len(symbols) - 1)
        left = np.where((chosen > 0) & (stretch[before] == own), symbols[before], -1)
        right = np.where((chosen + 2 < len(symbols)) & (stretch[after] == own), symbols[after], -1)
        beside = np.flatnonzero((np.diff(chosen) == 2) & (np.diff(own) == 0)) + 1
        left[beside], before[beside] = made[beside - 1], chosen[beside - 1]
        (left_rank, left_joined), (right_rank, right_joined) = pieces.rank(left, made), pieces.rank(made, right)
        early = np.minimum(left_rank, right_rank) <= rank[chosen]
        if early.any():
            waits = np.cumsum(early) - early
            start = np.flatnonzero(np.concatenate([[True], np.diff(own) > 0]))
            now = waits == np.repeat(waits[start], np.diff(np.append(start, len(own))))
            chosen, made, left, before, left_rank, left_joined, right_rank, right_joined = (
                a[now] for a in (chosen, made, left, before, left_rank, left_joined, right_rank, right_joined)
            )
        symbols[chosen], rank[chosen], joined[chosen] = made, right_rank, right_joined
        inside = left >= 0
        rank[before[inside]], joined[before[inside]] = left_rank[inside], left_joined[inside]
        keep = ~done
        keep[chosen + 1] = False
        symbols, stretch, word, rank, joined = (a[keep] for a in (symbols, stretch, word, rank, joined))
    return total.astype(np.int64)


class TokenCounter:
    """Counts the tokens of texts, remembering the counts of short words.

    About ``PART`` characters are cut into words at a time, of one long text or of many short
    ones, and the words not yet known are worked out together.
    """

    def __init__(self, pieces: Pieces) -> None:
        self.pieces, self.known = pieces, {}
        self.long_run = re.compile(f"{SPACE}{{{4 * max(1, pieces.blank_period)},}}")

    def __call__(self, texts: Iterable[str]) -> np.ndarray:
        totals, held, size = [], [], 0
        for number, text in enumerate(texts):
            totals.append(0)
            for part in self.parts(text):
                held.append((number, part))
                size += len(part)
                if size >= PART:
                    self.settle(held, totals)
                    held, size = [], 0
        self.settle(held, totals)
        return np.array(totals, np.int64)

    def parts(self, text: str) -> Iterator[str]:
        """Parts of about ``PART`` characters, cut where a word begins."""
        text, start = SPACE + text.replace(" ", SPACE) if text else "", 0
        while start < len(text):
            found = _WORD_BEGIN.search(text, start + PART)
            end = found.start() if found else len(text)
            yield text[start:end]
            start = end

    def settle(self, parts: list[tuple[int, str]], totals: list[int]) -> None:
        """Add the tokens of each part to the total of its text."""
        period, cut = self.pieces.blank_period, []
        for number, part in parts:
            if period and SPACE * 4 * period in part:
                for run in self.long_run.findall(part):
                    totals[number] += len(run) // period - 3
                part = self.long_run.sub(lambda run: run[0][(len(run[0]) // period - 3) * period :], part)
            cut.append((number, _WORD.findall(part)))
        if len(self.known) > KNOWN_WORDS:
            self.known = {}
        new = list(set().union(*(words for _, words in cut)).difference(self.known))
        if new:
            self.known.update(zip(new, count_symbols(new, self.pieces).tolist(), strict=True))
        for number, words in cut:
            totals[number] += sum(map(self.known.__getitem__, words))
        for word in new:
            if len(word) > KNOWN_LENGTH:
                del self.known[word]


def with_token_count(docs: DataFrame, model_file: str, column: str = "n_tokens", text_column: str = "text") -> DataFrame:
    """Add the number of tokens of each whole text, without begin, end or other added tokens.

    Null and empty texts have none. Strings that look like special tokens are ordinary text.
    An input column called ``column`` is replaced; rows and other columns stay as they are. The
    driver reads ``model_file``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_pieces(model_file))

    @F.pandas_udf("bigint")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = TokenCounter(shared.value)
        for texts in batches:
            yield pd.Series(counter(texts))

    return docs.withColumn(column, count(F.coalesce(F.col(text_column), F.lit(""))))


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 4096 tokens."""
    docs = with_token_count(documents(spark, tables_dir).select("doc_id", "text"), default_model())
    return docs.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"), "n_tokens",
        (F.col("n_tokens") > 4096).alias("over_limit"),
    )
