"""From raw documents to packed training sequences, in stages that are each stored.

Every stage takes a session, the documents that the stage before it left, and the folder of
tables, and returns the documents that it leaves; the last returns sequences. ``run`` writes each
result to the cluster's shared folder before the next stage reads it, so a stage that
fails can start again from its input.

    from corpus_pipeline import run
    sequences = run(spark, "/data/tables")
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickgrid.llm import lines, mixing, packing, simhash, texts, toxicity
from tickgrid.session import materialize, run_folder, table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that a model of the labelled ones takes for toxic go."""
    sample = texts.labelled_sample(docs, table(spark, tables_dir, "labels"), "toxic", toxicity.FIT_ROWS)
    return toxicity.without_toxic(docs, toxicity.fit_on(sample))


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Runs of lines that an earlier place holds are cut; documents of nothing else go."""
    cut = lines.left_after_line_removal(docs)
    return cut.withColumn("n_chars", F.when(F.length("text") < F.col("n_chars"), F.length("text").cast("bigint")).otherwise(F.col("n_chars")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near-duplicates, the document with the smallest id stays."""
    return simhash.one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents are repeated or left out so that each source reaches its share of the words."""
    return mixing.mixed(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' token ids, each piece with its place in a training sequence."""
    return packing.sequences(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", cut_repeated_lines),
    ("near-dedup", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs, folder = table(spark, tables_dir, "documents"), run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        docs = materialize(stage(spark, docs, tables_dir), f"{folder}/{number}")
    return docs
