"""From raw documents to training sequences: reject, deduplicate, decontaminate, pack.

Each stage takes (spark, docs, tables_dir) and returns the documents it keeps, with their own
columns; the last returns packed pieces. ``run`` writes every stage's result below the
session's checkpoint folder and reads it again, so a stage never repeats the work before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from saleslake.llm import decontaminate, jaccard, packing, perplexity, suffixes
from saleslake.llm.jobs import tokenizer_file
from saleslake.session import work_dir
from saleslake.sources.tables import read_table

#: Repeated strings from this length on are cut: about 50 short words.
REPEATED_BYTES = 250


def reject_unlikely(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that read like trusted ones to the character model trained on these."""
    return perplexity.keep_good(docs, read_table(spark, tables_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return jaccard.one_of_each(docs)


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents without strings of ``REPEATED_BYTES`` that also start elsewhere."""
    return suffixes.without_repeats(docs, REPEATED_BYTES)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark question."""
    return decontaminate.without_benchmark(docs, read_table(spark, tables_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' tokens as pieces of sequences of at most 4096."""
    return packing.pack(packing.pieces(docs, tokenizer_file()))


STAGES = [
    ("quality classifier", reject_unlikely),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("suffix-array dedup", cut_repeated_strings),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{work_dir(spark, 'corpus')}/stage-{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
