"""Removal of lines that repeat in runs across a corpus, such as menus, notices and footers.

Single lines repeat by chance; three in a row hardly do. Every three consecutive lines are
hashed together, and where the same three come again, later places lose the lines covered.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickgrid.llm.repeats import keyed_texts, later_positions, places, with_positions
from tickgrid.llm.texts import covered, documents, free_names, utf8, window_hashes

WINDOW_LINES = 3


def _finder(window: int):
    def find(text: bytes):
        lines = [s for s in map(bytes.strip, text.split(b"\n")) if s]
        hashes = np.array([xxhash.xxh64_intdigest(s) for s in lines], dtype=np.uint64)
        found = window_hashes(hashes, window)
        return found, window_hashes(hashes, window, seed=2) >> np.uint64(33), np.arange(len(found))

    return find


def repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", window: int = WINDOW_LINES) -> DataFrame:
    """``doc``, ``key`` and the starting ``positions`` of runs of lines that occur earlier, blank lines left out."""
    texts = keyed_texts(docs, id_column, text_column)
    return later_positions(places(texts, lambda: _finder(window), within=True), within=True)


def without_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", window: int = WINDOW_LINES) -> DataFrame:
    """``docs`` with repeated lines cut from the text, and ``n_lines`` and ``n_removed`` added.

    The first place of a run of ``window`` lines, by id and then position, keeps it; all
    later ones, in the same document too, lose every line that such a run covers. Lines are
    compared without white space at their ends. Blank lines neither count nor part a run;
    those between removed lines go with them. Texts without a repeated run come back as they
    are, null included; so do documents without an id, and rows that repeat id and text keep
    what the first of them keeps. Input columns with the added names are replaced.
    """
    docs = docs.drop("n_lines", "n_removed")
    marked, column = with_positions(docs, repeated_lines(docs, id_column, text_column, window), id_column, text_column)

    @F.pandas_udf("n_lines bigint, n_removed bigint, kept string")
    def cut(texts: pd.Series, positions: pd.Series) -> pd.DataFrame:
        out = []
        for text, starts in zip(texts, positions, strict=True):
            lines = text.split(b"\n")
            filled = np.flatnonzero([bool(s.strip()) for s in lines])
            if starts is None or not len(starts):
                out.append((len(filled), 0, None))
                continue
            gone = covered(np.asarray(starts), window, len(filled))
            owner = np.maximum(np.searchsorted(filled, np.arange(len(lines)), side="right") - 1, 0)
            kept = [s for s, g in zip(lines, gone[owner].tolist(), strict=True) if not g]
            out.append((len(filled), int(gone.sum()), b"\n".join(kept).decode("utf-8", "replace")))
        return pd.DataFrame(out, columns=["n_lines", "n_removed", "kept"])

    (result,) = free_names(marked, "result")
    marked = marked.withColumn(result, cut(utf8(text_column), column))
    texts = F.coalesce(f"{result}.kept", F.col(text_column)).alias(text_column)
    return marked.select(*(texts if c == text_column else c for c in docs.columns), f"{result}.n_lines", f"{result}.n_removed")


def left_after_line_removal(docs: DataFrame) -> DataFrame:
    """The documents without their repeated lines; those that lose every line go. Columns stay."""
    lines, removed = free_names(docs, "n_lines", "n_removed")
    own = docs.withColumnsRenamed({c: n for c, n in zip(("n_lines", "n_removed"), (lines, removed), strict=True) if c in docs.columns})
    cut = without_repeated_lines(own).where("n_removed = 0 or n_removed < n_lines").drop("n_lines", "n_removed")
    return cut.select(*(F.col(n).alias(c) for n, c in zip(own.columns, docs.columns, strict=True)))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without lines that an earlier place holds in the same run."""
    return without_repeated_lines(documents(spark, tables_dir)).select("doc_id", "n_lines", "n_removed", "text")
