"""Repeat removal and near duplicates against brute force."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from saleslake.llm import arrays, blocks, jaccard, suffixes
from tests.llm.rows import SCHEMA, documents, prose


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def removed(items: list, size: int) -> list[np.ndarray]:
    """Which places of each item lie in a window of ``size`` that occurs twice or more."""
    windows = Counter(tuple(x[k : k + size]) for x in items for k in range(len(x) - size + 1))
    out = []
    for x in items:
        gone = np.zeros(len(x), bool)
        for k in range(len(x) - size + 1):
            if windows[tuple(x[k : k + size])] > 1:
                gone[k : k + size] = True
        out.append(gone)
    return out


def short_documents():
    return [r for r in documents() if len(r[1] or "") < 20_000]


def test_words_in_repeated_runs_go(spark):
    rows = short_documents()
    split = [words(r[1]) for r in rows]
    expected = Counter()
    for r, own, gone in zip(rows, split, removed(split, blocks.RUN)):
        kept = " ".join(w for w, g in zip(own, gone) if not g)
        expected[r[0], len(own), int(gone.sum()), hashlib.sha256(kept.encode()).hexdigest()] += 1
    assert Counter(map(tuple, blocks.removal_digests(spark.createDataFrame(rows, SCHEMA)).collect())) == expected


def test_bytes_in_repeated_strings_go(spark):
    rows = short_documents()
    split = [(r[1] or "").encode() for r in rows]
    expected = Counter()
    for r, own, gone in zip(rows, split, removed(split, suffixes.LENGTH)):
        kept = bytes(b for b, g in zip(own, gone) if not g)
        spans = int((np.diff(gone.astype(int), prepend=0) > 0).sum())
        expected[r[0], len(own), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest()] += 1
    assert Counter(map(tuple, suffixes.removal_digests(spark.createDataFrame(rows, SCHEMA)).collect())) == expected


def test_length_of_repeated_strings_can_be_chosen(spark):
    rows = [r for r in short_documents() if (r[1] or "").isascii()]
    texts = [r[1] or "" for r in rows]
    cut = suffixes.without_repeats(spark.createDataFrame(rows, SCHEMA), 250)
    expected = ["".join(c for c, g in zip(t, gone) if not g) for t, gone in zip(texts, removed(texts, 250))]
    assert Counter(r.text or "" for r in cut.collect()) == Counter(expected)


def test_row_order_does_not_move_cuts():
    passage = prose(2, 120)
    texts = [f"{prose(k, 90)} {passage[k:]} {prose(k + 50, 90)}".encode() for k in range(12)]
    hashes = np.unique(np.concatenate([suffixes.anchors(t)[1] for t in arrays.text_slices(pa.array([t.decode() for t in texts]))])).view(np.int64)
    columns = {"node": range(12), "text": [t.decode() for t in texts], "hashes": [hashes] * 12, "copies": [1] * 12, "part": [0] * 12}
    part = pa.table({name: pa.array(list(column)) for name, column in columns.items()})
    windows = suffixes._merged()(suffixes._send(1)(part))
    kept = {row["node"]: row["kept"] for row in suffixes._cut()(part.take(list(range(11, -1, -1))), windows).to_pylist()}
    assert kept == {k: bytes(b for b, g in zip(t, gone) if not g) for k, (t, gone) in enumerate(zip(texts, removed(texts, suffixes.LENGTH)))}


def test_cut_texts_keep_rows_and_columns(spark):
    frame = spark.createDataFrame(documents(), SCHEMA)
    cut = suffixes.without_repeats(frame)
    assert cut.columns == frame.columns
    assert cut.count() == frame.count()


def test_merge_orders_runs_and_knows_shared_prefixes():
    texts = [f"{prose(k % 7, 4)} {k % 13}".encode() for k in range(60)]
    runs = [sorted((t, b"", k) for k, t in enumerate(texts) if k % 5 == r) for r in range(5)]
    merged = list(suffixes.merge([suffixes.read_run(suffixes.front_code(run)) for run in runs]))
    assert [row[1] for row in merged] == sorted(texts)
    assert [row[0] for row in merged[1:]] == [suffixes.shared(a[1], b[1]) for a, b in zip(merged, merged[1:])]


def test_near_duplicates_match_brute_force(spark):
    rows = documents()
    sets = [set(zip(*[words(r[1])[k:] for k in range(5)])) for r in rows]
    linked = lambda i, j: (rows[i][1] == rows[j][1] and words(rows[i][1])) or (sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]))
    links = [sum(bool(linked(i, j)) for j in range(len(rows)) if i != j) for i in range(len(rows))]
    found = jaccard.classes(spark.createDataFrame(rows, SCHEMA)).collect()
    assert Counter((r.doc_id, r.n_links) for r in found) == Counter((r[0], n) for r, n in zip(rows, links))
    classes = {r.doc_id: r.class_id for r in found if r.doc_id != 3}
    assert (classes[1], classes[2], classes[9], classes[7]) == (0, 0, 8, 7)


def test_one_document_of_each_class_stays(spark):
    kept = jaccard.one_of_each(spark.createDataFrame(documents(), SCHEMA))
    assert kept.columns == ["doc_id", "text", "lang", "node"]
    assert Counter(r.doc_id for r in kept.collect()) == Counter([0, 3, 3, 4, 5, 6, 7, 8, 10, 11, 12, 13, None])


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    base = prose(1, 200).split()
    rows = [(k, " ".join([*base[:k], "new", *base[k + 1 :]]), None, None) for k in range(30)]
    monkeypatch.setattr(jaccard, "BLOCK", 8)
    found = jaccard.classes(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(r.class_id, r.n_links) for r in found} == {(0, 29)}


@pytest.mark.parametrize("job", [blocks.removal_digests, suffixes.removal_digests, jaccard.classes, jaccard.one_of_each])
def test_empty_tables_give_empty_results(spark, job):
    assert job(spark.createDataFrame([], SCHEMA)).count() == 0


def test_sorted_hashes_survive_packing():
    values = np.unique(np.random.default_rng(1).integers(0, 1 << 38, 1000, dtype=np.uint64))
    assert np.array_equal(arrays.unpack_sorted(arrays.pack_sorted(values)), values)
