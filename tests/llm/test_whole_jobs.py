"""The corpus pipeline as a whole, operators on empty tables, and measurements against a direct count."""

import os
import re
from collections import Counter

import pytest

import corpus_pipeline
from saleslake.llm import  packing, rules
from tests.llm.rows import SCHEMA, documents

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
LABELS = "doc_id long, quality int, toxic int"


def test_pipeline_packs_what_its_stages_keep(spark, sf0001):
    packed = corpus_pipeline.run(spark, sf0001).collect()
    texts = {r.doc_id: r.text for r in spark.read.parquet(os.path.join(sf0001, "documents.parquet")).collect()}
    questions = [r.text for r in spark.read.parquet(os.path.join(sf0001, "benchmark.parquet")).collect()]
    kept = {r.doc_id for r in packed}
    assert len(texts) / 2 < len(kept) < len(texts)
    whole = Counter(texts[k] for k in kept if texts[k] and len(texts[k]) > 400)
    assert max(whole.values()) == 1  # one of each group of copies
    assert not any(question in (texts[k] or "") for k in kept for question in questions)
    sequences = {}
    for r in packed:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= packing.CAPACITY


def measured(text):
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of a text, counted directly."""
    split = lambda t: re.findall(r"[^\x20\x09-\x0D]+", t)
    words = split(text)
    windows = Counter(tuple(words[k : k + 3]) for k in range(len(words) - 2))
    repeated = {k + j for k in range(len(words) - 2) if windows[tuple(words[k : k + 3])] > 1 for j in range(3)}
    lines = [line for line in text.split("\n") if split(line)]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated)


def test_measurements_equal_a_direct_count(spark):
    rows = [r for r in documents() if len(r[1] or "") < 50_000]
    rows += [(100, "a b a b a b a\n\n x #1 | <b>\n x #1 | <b>\n \n", "en", "x"), (101, "é é \U0001f600 é é \U0001f600 é é \U0001f600", None, None)]
    found = rules.ledger(spark.createDataFrame(rows, SCHEMA)).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()
    assert Counter(map(tuple, found)) == Counter((r[0], *measured(r[1] or "")) for r in rows)
