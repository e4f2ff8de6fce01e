"""The operators applied to a folder of tables; each job takes (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.llm import blocks, codebooks, decontaminate, html, jaccard, packing, perplexity, rules, suffixes, warc
from saleslake.sources.tables import read_table


def tokenizer_file(folder: str | None = None) -> str:
    """Path of the word BPE vocabulary in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    return html.main_text(read_table(spark, tables_dir, "pages"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate class and number of similar documents of every document."""
    return jaccard.classes(read_table(spark, tables_dir, "documents"))


def quality_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements of every document, its failed rules as bits, and the current policy's verdict."""
    entries = rules.ledger(read_table(spark, tables_dir, "documents"))
    columns = "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    base = rules.passes(rules.BASE_RULES)
    return entries.select(*columns, (~base).alias("base_failed"), (base & rules.passes("v2")).alias("kept"), "failed")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What WARC archives of all pages hold, read back from them."""
    return warc.archive_pages(read_table(spark, tables_dir, "pages"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark question, with the question."""
    found = decontaminate.matches(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "item_id", "n_windows")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 35 words that occur elsewhere."""
    return blocks.removal_digests(read_table(spark, tables_dir, "documents"))


def repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that also start elsewhere."""
    return suffixes.removal_digests(read_table(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces and their places in sequences of 4096 tokens."""
    return packing.pack(packing.pieces(read_table(spark, tables_dir, "documents"), tokenizer_file()))


def document_perplexity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both perplexities of every document and whether it is kept."""
    judged = perplexity.judge(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    power = lambda column: F.pow(F.lit(2.0), column)
    return judged.select("doc_id", "lang", power("whole_bits").alias("perplexity"), power("worst_bits").alias("worst_perplexity"), "kept")


def vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code and error of every complete vector."""
    return codebooks.encode(read_table(spark, tables_dir, "embeddings"))
