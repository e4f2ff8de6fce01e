"""Remove repeated passages: every word inside a run of 35 words that also occurs elsewhere.

1. Each text is cut into non-overlapping blocks of 18 words, the reference index. Any run of
   35 words holds at least one whole block, wherever the run starts.
2. Every rolling window of 18 words probes the index. Blocks that occur only once are done with;
   for most texts that is all of them.
3. Around the remaining hits, matches are extended to maximal repeats: the runs of 35 words that
   hold a hit block are compared with each other, and overlapping repeated runs join up.

Tasks send each hash once, however often their texts repeat it, as sorted gaps of three bytes.
Hashes are dealt out by value, so a passage that a third of all texts share costs one entry for
each task. Texts are only moved for documents with a hit.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslake.llm import arrays
from saleslake.session import checkpoint_root, work_dir

RUN = 35
BLOCK = (RUN + 1) // 2
#: Bytes of text whose hashes, or whose words, one group of rows holds.
GROUP_BYTES = 16 << 20
#: Bits of a probe inside its group. A false hit only costs a comparison in the next step.
PROBE_BITS = 38
#: Hashes gathered by a task before they are sorted and sent.
GATHERED = 2_000_000

SPACE_RUN = r"[\x20\x09-\x0D]+"


def group_count(texts: DataFrame) -> int:
    """Groups needed for so much text; grows with the input."""
    return ceil((texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / GROUP_BYTES) + 1


def split_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in order, and those among them that occur twice or more."""
    distinct, counts = np.unique(values, return_counts=True)
    return distinct, distinct[counts > 1]


def _word_hashes(texts: arrays.Texts) -> tuple[np.ndarray, arrays.Words]:
    spans = arrays.words(texts)
    return arrays.range_hashes(arrays.byte_sums(texts.data), spans.starts, spans.ends), spans


def _probes(groups: int):
    """Rows (grp, once, twice, blocks, nodes, numbers): a task's probes and index entries by group."""
    low = np.uint64((1 << PROBE_BITS) - 1)

    def send(probes: list[np.ndarray], index: list[tuple]) -> pa.RecordBatch:
        distinct, double = split_counts(np.concatenate(probes))
        blocks, nodes, numbers = (np.concatenate(x) for x in zip(*index, strict=True))
        out = []
        group = lambda h: (h >> np.uint64(40)) % np.uint64(groups)
        cuts = [np.argsort(group(h), kind="stable") for h in (distinct, double, blocks)]
        bounds = [np.searchsorted(group(h)[c], np.arange(groups + 1)) for h, c in zip((distinct, double, blocks), cuts, strict=True)]
        for g in np.unique(group(distinct)).tolist():  # each block is a probe too
            once, twice, own = (c[b[g] : b[g + 1]] for c, b in zip(cuts, bounds, strict=True))
            packed = [arrays.pack_sorted(np.unique(h[c] & low)) for h, c in ((distinct, once), (double, twice))]
            out.append((g, *packed, (blocks[own] & low).tobytes(), nodes[own].tobytes(), numbers[own].tobytes()))
        columns = list(zip(*out, strict=True)) or [()] * 6
        kinds = [pa.int32()] + [pa.binary()] * 5
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["grp", "once", "twice", "blocks", "nodes", "numbers"])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        probes, index, gathered = [], [], 0
        for batch in batches:
            nodes = batch.column("node").to_numpy(zero_copy_only=False)
            for texts in arrays.text_slices(batch.column("text")):
                values, spans = _word_hashes(texts)
                hashes, at = arrays.window_hashes(values, spans.rows, BLOCK)
                row = np.searchsorted(spans.rows, at, side="right") - 1
                place = at - spans.rows[row]
                block = place % BLOCK == 0
                probes.append(hashes)
                index.append((hashes[block], nodes[texts.first + row[block]], (place[block] // BLOCK).astype(np.int32)))
                gathered += len(hashes)
                if gathered > GATHERED:
                    yield send(probes, index)
                    probes, index, gathered = [], [], 0
        if probes:
            yield send(probes, index)

    return rows


def _hits(table: pa.Table) -> pa.Table:
    """Blocks of one group that occur more than once: (node, number)."""
    seen = [arrays.unpack_sorted(x) for name in ("once", "twice") for x in table.column(name).to_pylist()]
    _, again = split_counts(np.concatenate(seen))  # a value sent in ``twice`` is in ``once`` too
    blocks, nodes, numbers = (np.frombuffer(b"".join(table.column(c).to_pylist()), k) for c, k in (("blocks", np.uint64), ("nodes", np.int64), ("numbers", np.int32)))
    hit = np.isin(blocks, again)
    return pa.table({"node": nodes[hit], "number": numbers[hit]})


def _near_hits(numbers: np.ndarray, words: int) -> np.ndarray:
    """Starts of the runs that hold a hit block."""
    marks = np.zeros(words + 2, np.int64)
    np.add.at(marks, np.maximum(numbers.astype(np.int64) * BLOCK - (RUN - BLOCK), 0), 1)
    np.add.at(marks, numbers.astype(np.int64) * BLOCK + 1, -1)
    return np.flatnonzero(np.cumsum(marks)[: max(0, words - RUN + 1)])


def _runs(table: pa.Table) -> Iterator[tuple[int, arrays.Texts, arrays.Words, np.ndarray, np.ndarray]]:
    """For each text with hits: row, its slice and words, and starts and hashes of the runs around hits."""
    batch = table.combine_chunks().to_batches()
    for part in batch:
        numbers = part.column("numbers")
        for texts in arrays.text_slices(part.column("text")):
            values, spans = _word_hashes(texts)
            sums = arrays.prefix_sums(values)
            for r in range(len(texts.offsets) - 1):
                first, end = spans.rows[r], spans.rows[r + 1]
                at = _near_hits(np.asarray(numbers[texts.first + r].as_py(), np.int64), int(end - first)) + first
                yield texts.first + r, texts, spans, at, arrays.range_hashes(sums, at, at + RUN)


def _send_runs(groups: int):
    """Rows (grp, part, once, twice): hashes of the runs near hits in one part of the texts."""

    def send(table: pa.Table) -> pa.Table:
        hashes = []
        for row, _, _, _, own in _runs(table):
            hashes += [own] * min(2, table.column("copies")[row].as_py())
        distinct, double = split_counts(np.concatenate(hashes or [np.zeros(0, np.uint64)]))
        group = lambda h: (h % np.uint64(groups)).astype(np.int64)
        own, twice = group(distinct), group(double)
        used = np.unique(own)
        columns = [[distinct[own == g].tobytes() for g in used], [double[twice == g].tobytes() for g in used]]
        part = table.column("part")[0].as_py()
        return pa.table({"grp": pa.array(used, pa.int32()), "part": pa.array([part] * len(used), pa.int32()), "once": pa.array(columns[0], pa.binary()), "twice": pa.array(columns[1], pa.binary())})

    return send


def _repeated(table: pa.Table) -> pa.Table:
    """Which of its hashes each part shares with another part or has twice itself."""
    once = [np.frombuffer(x, np.uint64) for x in table.column("once").to_pylist()]
    _, again = split_counts(np.concatenate([*once, *[np.frombuffer(x, np.uint64) for x in table.column("twice").to_pylist()]]))
    found = [x[np.isin(x, again, assume_unique=True)].tobytes() for x in once]
    return pa.table({"part": table.column("part"), "hashes": pa.array(found, pa.binary())})


def _cut(texts: pa.Table, repeated: pa.Table) -> pa.Table:
    """What is left of each text of one part: (node, n_removed, kept)."""
    again = np.sort(np.frombuffer(b"".join(repeated.column("hashes").to_pylist()), np.uint64))
    out = []
    nodes = texts.column("node").to_pylist()
    for row, part, spans, at, hashes in _runs(texts):
        first, end = spans.rows[row - part.first], spans.rows[row - part.first + 1]
        place = np.searchsorted(again, hashes)
        hit = at[(place < len(again)) & (again[np.minimum(place, len(again) - 1)] == hashes)] if len(again) else at[:0]
        if len(hit):
            marks = np.zeros(end - first + 1, np.int64)
            marks[hit - first] += 1
            marks[hit - first + RUN] -= 1
            kept = np.flatnonzero(np.cumsum(marks)[:-1] == 0) + first
            data = part.data.tobytes()
            text = b" ".join([data[a:b] for a, b in zip(spans.starts[kept], spans.ends[kept], strict=True)])
            out.append((nodes[row], int(end - first - len(kept)), text.decode()))
    columns = list(zip(*out, strict=True)) or [()] * 3
    return pa.table({"node": pa.array(columns[0], pa.int64()), "n_removed": pa.array(columns[1], pa.int64()), "kept": pa.array(columns[2], pa.string())})


def repeats(documents: DataFrame) -> DataFrame:
    """(node, n_removed, kept) of every text that loses words; ``node`` is the text's xxhash64.

    ``kept`` holds the remaining words, joined by one blank.
    """
    checkpoint_root(documents.sparkSession)
    rows = documents.where("text is not null").select(F.xxhash64("text").alias("node"), "text")
    groups = group_count(rows)
    sent = arrays.map_batches(rows, _probes(groups), "grp int, once binary, twice binary, blocks binary, nodes binary, numbers binary")
    hits = sent.groupBy("grp").applyInArrow(_hits, "node long, number int").groupBy("node").agg(F.collect_set("number").alias("numbers"))
    near = rows.join(hits, "node").groupBy("node").agg(F.first("text").alias("text"), F.first("numbers").alias("numbers"), F.count("*").alias("copies"))
    path = work_dir(documents.sparkSession, "repeats")
    near.withColumn("part", F.pmod("node", F.lit(groups)).cast("int")).write.mode("overwrite").parquet(path)
    staged = documents.sparkSession.read.parquet(path)
    runs = staged.groupBy("part").applyInArrow(_send_runs(groups), "grp int, part int, once binary, twice binary")
    again = runs.groupBy("grp").applyInArrow(_repeated, "part int, hashes binary")
    return staged.groupBy("part").cogroup(again.groupBy("part")).applyInArrow(_cut, "node long, n_removed long, kept string")


def removal_digests(documents: DataFrame) -> DataFrame:
    """doc_id, n_words, n_removed and the SHA-256 of the remaining words for every row.

    A NULL text has no words. Copies of a text count as elsewhere, so texts of 35 words or more
    that occur twice lose all of them.
    """
    text = F.coalesce("text", F.lit(""))
    plain = F.trim(F.regexp_replace(text, SPACE_RUN, " "))
    words = F.when(F.col("plain") == "", 0).otherwise(F.length("plain") - F.length(F.translate("plain", " ", "")) + 1)
    rows = documents.select("doc_id", F.xxhash64("text").alias("node"), plain.alias("plain")).select("doc_id", "node", words.cast("long").alias("n_words"), F.sha2("plain", 256).alias("whole"))
    cut = repeats(documents).select("node", "n_removed", F.sha2("kept", 256).alias("rest"))
    joined = rows.join(cut, "node", "left")
    return joined.select("doc_id", "n_words", F.coalesce("n_removed", F.lit(0)).alias("n_removed"), F.coalesce("rest", "whole").alias("kept_sha256"))
