"""Near-duplicate texts: all pairs with a Jaccard similarity of 0.8 or more on word 5-grams.

1. Equal texts are one node. MinHash bands group nodes that may be similar; whoever shares a
   band with others is linked to the smallest of them, and connected nodes form a candidate
   group. Two texts at the threshold miss each other in all bands with a chance of 1 in 10
   million.
2. Inside a group, pairs are compared by their MinHash values a few at a time. After each step a
   pair is dropped if, by the values seen, the posterior probability that it reaches the
   threshold is below ``TOLERANCE``.
3. What remains is verified exactly on the sets of 5-grams.

Pairs are compared in blocks and only counted, never written out: a group of n texts costs n
rows. A group larger than a block is split, and each pair of its blocks is a unit of work of
its own, so no task ever holds more than two blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saleslake.llm import arrays
from saleslake.llm.components import components
from saleslake.session import checkpoint_root

WORDS = 5
THRESHOLD = 0.8
BANDS, BAND_ROWS = 40, 5
#: A pair is dropped once reaching the threshold is less likely than this.
TOLERANCE = 1e-6
#: MinHash values compared at each step.
STEP = 32
#: Texts in a block.
BLOCK = 1500

_FACTORS = np.random.default_rng(11).integers(1, 2**63, BANDS * BAND_ROWS, dtype=np.uint64) | np.uint64(1)


def signatures(shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """MinHash values, one row for each hash function; ``starts`` are the (non-empty) sets' first shingles."""
    out = np.empty((len(_FACTORS), len(starts)), np.uint32)
    for k, factor in enumerate(_FACTORS):
        out[k] = np.minimum.reduceat(((shingles * factor) >> np.uint64(32)).astype(np.uint32), starts) if len(starts) else 0
    return out


def least_equal(n: int) -> int:
    """Equal values among n that keep the posterior (uniform prior) of reaching the threshold at ``TOLERANCE``."""
    chance = 0.0
    for equal in range(n + 1):
        chance += comb(n + 1, equal) * THRESHOLD**equal * (1 - THRESHOLD) ** (n + 1 - equal)
        if chance >= TOLERANCE:
            return equal
    return n


def shingles_of(texts: arrays.Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all 5-grams of a slice, and each row's first one (with a last bound)."""
    spans = arrays.words(texts)
    values = arrays.range_hashes(arrays.byte_sums(texts.data), spans.starts, spans.ends)
    hashes, at = arrays.window_hashes(values, spans.rows, WORDS)
    return hashes, np.searchsorted(at, spans.rows)


def _band_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes = batch.column("node").to_numpy(zero_copy_only=False)
        for texts in arrays.text_slices(batch.column("text")):
            shingles, rows = shingles_of(texts)
            full = np.flatnonzero(np.diff(rows))
            full = full[np.unique(nodes[texts.first + full], return_index=True)[1]]
            if not len(full):
                continue
            order = np.argsort(rows[full])
            full = full[order]
            lengths = np.diff(rows)[full]
            ends = np.cumsum(lengths)
            part = shingles[np.repeat(rows[full] - np.concatenate([[0], ends[:-1]]), lengths) + np.arange(ends[-1])]
            values = signatures(part, ends - lengths).astype(np.uint64).reshape(BANDS, BAND_ROWS, -1)
            bands = np.arange(1, BANDS + 1, dtype=np.uint64)[:, None].repeat(len(full), 1)
            for k in range(BAND_ROWS):
                bands = arrays.mix(bands * np.uint64(0x9E3779B97F4A7C15) + values[:, k])
            own = np.tile(nodes[texts.first + full], BANDS)
            yield pa.RecordBatch.from_pydict({"band": pa.array(bands.ravel().view(np.int64)), "node": pa.array(own, pa.int64())})


def candidate_groups(texts: DataFrame) -> DataFrame:
    """(node, root) of all texts (node, text) that share a MinHash band with a different text."""
    bands = arrays.map_batches(texts, _band_rows, "band long, node long")
    shared = bands.groupBy("band").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first < last")
    return components(bands.join(shared, "band").where("node > first").select(F.col("node").alias("a"), F.col("first").alias("b")).distinct())


def similar(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (i of ``left``, j of ``right``) of sets at or above the threshold, each once, without i = j."""
    sizes = np.array([len(s) for s in sets])
    starts = np.cumsum(sizes) - sizes
    shingles = np.concatenate(sets)
    values = signatures(shingles, starts)
    near = (sizes[left][:, None] >= THRESHOLD * sizes[right]) & (sizes[right] >= THRESHOLD * sizes[left][:, None])
    near &= left[:, None] < right if left is right else left[:, None] != right
    i, j = np.nonzero(near)
    i, j, equal = left[i], right[j], np.zeros(len(i), np.int32)
    for k in range(0, len(values), STEP):
        part = values[k : k + STEP]
        for row in part:
            equal += row[i] == row[j]
        alive = equal >= least_equal(min(k + STEP, len(values)))
        i, j, equal = i[alive], j[alive], equal[alive]
    _, ids = np.unique(shingles, return_inverse=True)
    inside = np.zeros(ids.max() + 1 if len(ids) else 0, bool)
    good = np.zeros(len(i), bool)
    for first, end in pairwise(np.append(np.flatnonzero(np.diff(i, prepend=-1)), len(i))):
        own = slice(starts[i[first]], starts[i[first]] + sizes[i[first]])
        inside[ids[own]] = True
        for at in range(first, end, 500):  # bounds the gathered ids
            others = j[at : min(at + 500, end)]
            ends = np.cumsum(sizes[others])
            places = np.repeat(starts[others] - ends + sizes[others], sizes[others]) + np.arange(ends[-1])
            both = np.add.reduceat(inside[ids[places]].astype(np.int64), ends - sizes[others])
            good[at : at + len(others)] = both >= THRESHOLD * (sizes[i[first]] + sizes[others] - both) - 1e-9
        inside[ids[own]] = False
    return i[good], j[good]


def _roots(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of n sets, the smallest that links lead to."""
    root = np.arange(n)
    while True:
        before = root.copy()
        low = np.minimum(root[i], root[j])
        np.minimum.at(root, i, low)
        np.minimum.at(root, j, low)
        np.minimum.at(root, before[i], low)
        np.minimum.at(root, before[j], low)
        root = root[root]
        if np.array_equal(root, before):
            return root


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in arrays.text_slices(batch.column("text")):
            shingles, rows = shingles_of(texts)
            own = batch.slice(texts.first, len(texts.offsets) - 1)
            sets = [np.unique(shingles[a:b]).tobytes() for a, b in pairwise(rows)]
            names = [n for n in batch.schema.names if n != "text"]
            yield pa.RecordBatch.from_arrays([*[own.column(n) for n in names], pa.array(sets, pa.binary())], names=[*names, "shingles"])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links inside each unit of work; the rows of a unit follow one another."""
    unit, rows = None, []

    def done() -> Iterator[pa.RecordBatch]:
        if len(rows) > 1:
            nodes, copies = (np.array([r[k] for r in rows], np.int64) for k in (1, 2))
            blocks = np.array([r[3] for r in rows])
            if unit[1] == unit[2]:
                left = right = np.arange(len(rows))
            else:
                left, right = np.flatnonzero(blocks == unit[1]), np.flatnonzero(blocks == unit[2])
            i, j = similar([np.frombuffer(r[4], np.uint64) for r in rows], left, right)
            if len(i):
                links = np.bincount(i, copies[j], len(rows)) + np.bincount(j, copies[i], len(rows))
                root, at = _roots(len(rows), i, j), np.flatnonzero(links)
                yield pa.RecordBatch.from_pydict({"node": pa.array(nodes[at]), "to": pa.array(nodes[root[at]]), "links": pa.array(links[at].astype(np.int64))})

    for batch in batches:
        columns = (batch.column(c).to_pylist() for c in ("root", "one", "two", "node", "copies", "block", "shingles"))
        for root, one, two, *row in zip(*columns, strict=True):
            if (root, one, two) != unit:
                yield from done()
                unit, rows = (root, one, two), []
            rows.append((root, *row))
    yield from done()


def links(texts: DataFrame, copies: DataFrame) -> DataFrame:
    """(node, root, links) of every text that is similar to a different one.

    ``texts`` has one or more rows (node, text) for each node, ``copies`` one row (node, copies).
    ``links`` adds up the copies of all similar texts; ``root`` is the smallest node that links
    lead to.
    """
    groups = candidate_groups(texts).join(copies.select("node", "copies"), "node")
    blocks = groups.join(groups.groupBy("root").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")), "root")
    block = F.pmod(F.hash("node"), F.col("blocks")).alias("block")
    one_each = texts.join(blocks.select("node", "copies", "root", "blocks", block), "node").groupBy("node", "copies", "root", "blocks", "block").agg(F.first("text").alias("text"))
    sets = arrays.map_batches(one_each, _sets, "node long, copies long, root long, blocks int, block int, shingles binary")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    units = sets.select("*", other).select("root", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"), "node", "copies", "block", "shingles")
    near = units.repartition("root", "one", "two").sortWithinPartitions("root", "one", "two")
    found = arrays.map_batches(near, _compare, "node long, to long, links long").checkpoint()
    roots = components(found.select(F.col("node").alias("a"), F.col("to").alias("b")))
    return found.groupBy("node").agg(F.sum("links").alias("links")).join(roots, "node")


def node_of(text: Column) -> Column:
    """A 64-bit hash of the text; NULL for a text without a word."""
    return F.when(text.rlike(r"[^\x20\x09-\x0D]"), F.xxhash64(text))


def text_classes(documents: DataFrame) -> DataFrame:
    """(node, class_id, n_links, chosen) of every text; ``chosen`` marks the text that names its class."""
    checkpoint_root(documents.sparkSession)
    rows = documents.select("doc_id", node_of(F.col("text")).alias("node"), "text").where("node is not null")
    copies = rows.groupBy("node").agg(F.count("*").alias("copies"), F.min("doc_id").alias("first")).checkpoint()
    found = links(rows.select("node", "text"), copies)
    named = copies.join(found, "node", "left").select("node", "copies", "first", "links", F.coalesce("root", "node").alias("root")).checkpoint()
    names = named.groupBy("root").agg(F.min(F.struct(F.coalesce("first", F.lit(2**63 - 1)), "first", "node")).alias("best"))
    linked = F.col("copies") - 1 + F.coalesce("links", F.lit(0))
    return named.join(names, "root").select("node", F.col("best.first").alias("class_id"), linked.alias("n_links"), (F.col("best.node") == F.col("node")).alias("chosen"))


def classes(documents: DataFrame) -> DataFrame:
    """doc_id, class_id and n_links for every row of ``documents``.

    Documents are in one class if links lead from one to the other; the class is named by its
    smallest doc_id. ``n_links`` counts the other rows with a similarity of 0.8 or more, copies
    included. Texts under five words have no 5-gram and are only similar to copies of
    themselves. A row without a word (NULL, empty, blanks) is alone in its class.
    """
    rows = documents.select("doc_id", node_of(F.col("text")).alias("node")).join(text_classes(documents), "node", "left")
    own = F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("class_id"))
    return rows.select("doc_id", own.alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))


def one_of_each(documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` that name their class, and those without a word.

    Of a repeated row (same doc_id and text) one stays.
    """
    chosen = text_classes(documents).where("chosen").select(F.col("node").alias("own_node"), F.col("class_id").alias("own_id"))
    rows = documents.select(F.struct(*[documents[c] for c in documents.columns]).alias("row"), "doc_id", node_of(documents["text"]).alias("node"))
    same = lambda other: (rows["node"] == other["own_node"]) & rows["doc_id"].eqNullSafe(other["own_id"])
    times = rows.join(chosen, same(chosen)).groupBy("own_node", "own_id").count()
    kept = rows.join(times, same(times)).select("row", "node", "count")
    once = kept.where("count = 1").select("row.*")
    again = kept.where("count > 1").dropDuplicates(["node"]).select("row.*")
    return once.unionByName(again).unionByName(rows.where("node is null").select("row.*"))
