"""Turns a table of raw documents into token ids for training.

Toxic documents go, repeated lines are taken out, one document of each group of
near duplicates stays, documents that hold benchmark passages go, and the rest
is encoded. Every stage works on all that the one before it kept; its result is
written as Parquet and read again, so a lost executor costs no earlier stage.

Rows with null or empty texts pass through every filter, and end with no tokens.
All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carveout.llm import benchmark_leaks, bpe_tokens, line_dedup, near_duplicates, toxicity
from carveout.sources.scratch import Scratch

ALIKE_PERCENT = 80
"""Shared share of two documents' joint shingles from which one of them goes."""


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the lexicon learned from the labels finds toxic."""
    model = toxicity.fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), Scratch(spark))
    return toxicity.drop_toxic(docs, model)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes out lines that repeat an earlier one, exactly or but for a word.

    A near copy of a whole document keeps the lines it shares with it, so that
    the next stage finds the two alike and drops one.
    """
    return line_dedup.dedup_lines(docs, Scratch(spark), copies_from=ALIKE_PERCENT / 100, words=True)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs, Scratch(spark), link_percent=ALIKE_PERCENT)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold ten consecutive words of a benchmark item."""
    return benchmark_leaks.drop_leaked(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def as_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encodes every document, and decodes it again for a digest to check against."""
    return bpe_tokens.encode_documents(docs, bpe_tokens.read_ranks(bpe_tokens.ranks_path()))


STAGES = [
    ("toxicity", without_toxic),
    ("line dedup", without_repeated_lines),
    ("near duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmarks),
    ("BPE tokens", as_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents under ``sf_dir``."""
    docs, scratch = spark.read.parquet(f"{sf_dir}/documents.parquet"), Scratch(spark)
    for number, (_, stage) in enumerate(STAGES):
        docs = scratch.materialize(stage(spark, docs, sf_dir), f"stage-{number}")
    return docs
