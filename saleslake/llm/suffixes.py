"""Remove every byte inside a string of some length that also starts elsewhere, by sorted suffixes.

The length is 400 bytes unless a caller gives another. Only suffixes at anchors are sorted. The anchor of a window is the place inside it
whose next 100 bytes have the smallest hash, so equal windows have their anchor at the same
distance. About one byte in 150 is an anchor at 400 bytes, and anchors whose 100 bytes occur only once drop
out before anything is sorted.

Each part of the texts sorts its suffixes and sends them as front-coded runs: the length of the
prefix shared with the suffix before, and the rest. The receiver merges the runs with a loser
tree that keeps, for every waiting suffix, how much it shares with the last one taken, and so
never compares a known prefix again. In the merged order, suffixes that share most are
neighbours; what stands before their anchors decides which windows are equal.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslake.llm import arrays
from saleslake.llm.blocks import group_count
from saleslake.session import checkpoint_root, work_dir

LENGTH = 400
ANCHOR = 100
#: Bits for a place in a slice of texts; no text has more than 2**31 bytes.
PLACE_BITS = 31


def anchors(texts: arrays.Texts, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of a slice: place, hash of the 100 bytes there, and first and last window that it serves."""
    reach = length - ANCHOR + 1  # places in a window where its anchor can be
    n = len(texts.data) - ANCHOR + 1
    lengths = np.diff(texts.offsets)
    windows = np.maximum(lengths - length + 1, 0)
    if not windows.any():
        return tuple(np.zeros(0, k) for k in (np.int64, np.uint64, np.int64, np.int64))
    places = np.arange(n)
    hashes = arrays.range_hashes(arrays.byte_sums(texts.data), places, places + ANCHOR)
    keys = np.full(-(-n // reach) * reach, np.iinfo(np.uint64).max, np.uint64)
    keys[:n] = (hashes & ~np.uint64((1 << PLACE_BITS) - 1)) | places.astype(np.uint64)  # the leftmost of equal hashes
    blocks = keys.reshape(-1, reach)
    ahead = np.minimum.accumulate(blocks, 1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    ends = np.cumsum(windows)
    starts = np.repeat(texts.offsets[:-1] - ends + windows, windows) + np.arange(ends[-1])
    least = np.minimum(behind[starts], ahead[starts + reach - 1])
    at = (least & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)
    new = np.flatnonzero(np.diff(at, prepend=-1))
    last = np.append(new[1:], len(at)) - 1
    return at[new], hashes[at[new]], starts[new], starts[last]


def _anchor_rows(length: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = batch.column("node").to_numpy(zero_copy_only=False)
            for texts in arrays.text_slices(batch.column("text")):
                at, hashes, _, _ = anchors(texts, length)
                row = np.searchsorted(texts.offsets, at, side="right") - 1
                yield pa.RecordBatch.from_pydict({"hash": pa.array(hashes.view(np.int64)), "node": pa.array(nodes[texts.first + row])})

    return rows


def shared(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common prefix, of which ``known`` bytes are known."""
    end = min(len(a), len(b))
    while known < end:
        x, y = a[known : known + 64], b[known : known + 64]
        if x != y:
            width = min(len(x), len(y))
            different = int.from_bytes(x[:width]) ^ int.from_bytes(y[:width])
            return known + width - (different.bit_length() + 7) // 8
        known += len(x)
    return end


def front_code(suffixes: list[tuple[bytes, bytes, int]]) -> bytes:
    """A sorted run of (suffix, reversed text before it, id), compressed."""
    numbers, parts, last = [], [], b""
    for suffix, before, key in suffixes:
        same = shared(last, suffix)
        numbers.append((same, len(suffix) - same, len(before), key))
        parts += [suffix[same:], before]
        last = suffix
    head = np.array(numbers, "<u4").tobytes()
    return zlib.compress(len(numbers).to_bytes(4, "little") + head + b"".join(parts), 1)


def read_run(run: bytes) -> Iterator[tuple[int, bytes, bytes, int]]:
    """(prefix shared with the suffix before, suffix, reversed text before it, id) in order."""
    data = zlib.decompress(run)
    n = int.from_bytes(data[:4], "little")
    at, last = 4 + 16 * n, b""
    for same, rest, before, key in np.frombuffer(data, "<u4", 4 * n, 4).reshape(-1, 4).tolist():
        last = last[:same] + data[at : at + rest]
        at += rest
        yield same, last, data[at : at + before], key
        at += before


def merge(runs: list[Iterator[tuple[int, bytes, bytes, int]]]) -> Iterator[tuple[int, bytes, bytes, int, int]]:
    """All suffixes of the sorted runs in order: (prefix shared with the one before, suffix, before, id, run).

    ``known[r]`` is what the next suffix of run r shares with the last winner at its place in
    the tree. Of two suffixes the one that shares more with it is the smaller; only at a draw are
    bytes compared, from there on.
    """
    size = 1
    while size < len(runs):
        size *= 2
    ended = (-1, b"", b"", -1)
    heads = [next(run, ended) for run in runs] + [ended] * (size - len(runs))
    known = [0 if head[0] >= 0 else -1 for head in heads]
    losers = [0] * size

    def play(a: int, b: int) -> tuple[int, int]:
        if known[a] != known[b]:
            return (a, b) if known[a] > known[b] else (b, a)
        if known[a] < 0:
            return a, b
        x, y = heads[a][1], heads[b][1]
        same = shared(x, y, known[a])
        if same == len(x) or same < len(y) and x[same] < y[same]:
            known[b] = same
            return a, b
        known[a] = same
        return b, a

    winners = list(range(size))
    level = size
    while level > 1:
        level //= 2
        games = [play(winners[2 * k], winners[2 * k + 1]) for k in range(level)]
        winners = [w for w, _ in games]
        losers[level : 2 * level] = [x for _, x in games]
    winner = winners[0]
    while known[winner] >= 0:
        same, (_, suffix, before, key) = known[winner], heads[winner]
        yield same, suffix, before, key, winner
        heads[winner] = next(runs[winner], ended)
        known[winner] = heads[winner][0]
        node = (winner + size) // 2
        while node:
            winner, losers[node] = play(winner, losers[node])
            node //= 2


def equal_windows(suffixes: list[bytes], befores: list[bytes], same: list[int], length: int = LENGTH) -> Iterator[tuple[int, int, int]]:
    """(i, low, high): the windows that start low .. high bytes before anchor i occur elsewhere.

    ``same[i]`` is the prefix that suffix i shares with suffix i - 1. Sets of suffixes are joined
    by falling shared prefix. In a set, the text before an anchor shares most with its neighbours
    in the order of these texts, so each suffix that joins is compared with two others.
    """
    ranks = {i: (befores[i], i) for i in range(len(suffixes))}
    member = list(range(len(suffixes)))
    sets = {i: [ranks[i]] for i in member}

    def find(i: int) -> int:
        while member[i] != i:
            member[i] = member[member[i]]
            i = member[i]
        return i

    for i in sorted(range(1, len(suffixes)), key=lambda k: -same[k]):
        a, b = find(i - 1), find(i)
        if len(sets[a]) < len(sets[b]):
            a, b = b, a
        large, low = sets[a], length - same[i]
        for entry in sets.pop(b):
            place = bisect_left(large, entry)
            for other in large[max(place - 1, 0) : place + 1]:
                high = shared(entry[0], other[0])
                if high >= low:
                    yield entry[1], low, high
                    yield other[1], low, high
            large.insert(place, entry)
        member[b] = a


def _part_anchors(table: pa.Table, length: int) -> Iterator[tuple[int, arrays.Texts, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Anchors of a part's texts whose hash occurs twice or more, numbered through the part.

    Each read of a part can bring its rows in another order, so they are sorted by node first: a
    number always means the same anchor.
    """
    table = table.sort_by("node")
    wanted = np.unique(np.concatenate([np.zeros(0, np.int64), *[x.values.to_numpy() for x in table.column("hashes").chunks]])).view(np.uint64)
    wanted.sort()
    first = 0
    for batch in table.combine_chunks().to_batches():
        for texts in arrays.text_slices(batch.column("text")):
            at, hashes, low, high = anchors(texts, length)
            shown = np.isin(hashes, wanted)
            yield first, batch, texts, at[shown], hashes[shown], low[shown], high[shown]
            first += int(shown.sum())


def _send(groups: int, length: int = LENGTH):
    """Rows (grp, part, run): a part's suffixes as one sorted run for each group."""

    def send(table: pa.Table) -> pa.Table:
        found: dict[int, dict[tuple[bytes, bytes], list[int]]] = {}
        for first, _, texts, at, hashes, low, high in _part_anchors(table, length):
            data = texts.data.tobytes()
            group = (hashes % np.uint64(groups)).tolist()
            for k, (g, a, lo, hi) in enumerate(zip(group, at.tolist(), low.tolist(), high.tolist(), strict=True)):
                equal = found.setdefault(g, {}).setdefault((data[a : hi + length], data[lo:a][::-1]), [])
                if len(equal) < 2:  # two tell the others that they are repeated
                    equal.append(first + k)
        runs = [front_code(sorted((*own, key) for own, keys in texts.items() for key in keys)) for texts in found.values()]
        part = table.column("part")[0].as_py()
        return pa.table({"grp": pa.array(list(found), pa.int32()), "part": pa.array([part] * len(runs), pa.int32()), "run": pa.array(runs, pa.binary())})

    return send


def _merged(length: int = LENGTH):
    def merged(table: pa.Table) -> pa.Table:
        """Rows (part, anchor, low, high) of the windows in one group of suffixes that occur twice."""
        parts = table.column("part").to_pylist()
        out: set[tuple[int, int, int, int]] = set()

        def settle(rows: list[tuple[int, bytes, bytes, int, int]]) -> None:
            if len(rows) > 1:
                same, suffixes, befores, keys, runs = zip(*rows, strict=True)
                for i, low, high in equal_windows(suffixes, befores, same, length):
                    out.add((parts[runs[i]], keys[i], low, high))

        rows: list[tuple[int, bytes, bytes, int, int]] = []
        for row in merge([read_run(run) for run in table.column("run").to_pylist()]):
            if row[0] < ANCHOR:
                settle(rows)
                rows = []
            rows.append(row)
        settle(rows)
        columns = list(zip(*out, strict=True)) or [()] * 4
        return pa.table({name: pa.array(c, pa.int32()) for name, c in zip(("part", "anchor", "low", "high"), columns, strict=True)})

    return merged


def _cut(length: int = LENGTH):
    def cut(texts: pa.Table, windows: pa.Table) -> pa.Table:
        """What is left of each text of one part: (node, n_removed, n_spans, kept)."""
        found: dict[int, list[tuple[int, int]]] = {}
        for key, low, high in zip(*(windows.column(c).to_pylist() for c in ("anchor", "low", "high")), strict=True):
            found.setdefault(key, []).append((low, high))
        out, seen = [], set()
        for first, batch, part, at, _, lows, highs in _part_anchors(texts, length):
            data = part.data.tobytes()
            marks = np.zeros(len(data) + 1, np.int64)
            for key, (a, lo, hi) in enumerate(zip(at.tolist(), lows.tolist(), highs.tolist(), strict=True), first):
                around = data[lo : hi + length], a - lo
                for low, high in [(0, length)] if around in seen else found.get(key, ()):
                    start, end = max(lo, a - high), min(hi, a - low)
                    if start <= end:
                        marks[start] += 1
                        marks[end + length] -= 1
                seen.add(around)
            removed = np.cumsum(marks)[:-1] > 0
            for row, (begin, end) in enumerate(pairwise(part.offsets.tolist()), part.first):
                gone = removed[begin:end] if batch.column("copies")[row].as_py() == 1 else np.full(end - begin, end - begin >= length)
                if gone.any():
                    spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                    out.append((batch.column("node")[row].as_py(), int(gone.sum()), spans, part.data[begin:end][~gone].tobytes()))
        columns = list(zip(*out, strict=True)) or [()] * 4
        kinds = {"node": pa.int64(), "n_removed": pa.int64(), "n_spans": pa.int64(), "kept": pa.binary()}
        return pa.table({name: pa.array(c, kind) for (name, kind), c in zip(kinds.items(), columns, strict=True)})

    return cut


def repeats(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """(node, n_removed, n_spans, kept) of every text that loses bytes; ``node`` is the text's xxhash64.

    ``length`` is that of the repeated strings, 2 * ANCHOR bytes or more.
    """
    if length < 2 * ANCHOR:
        raise ValueError(f"repeated strings must have at least {2 * ANCHOR} bytes")
    checkpoint_root(documents.sparkSession)
    rows = documents.where("text is not null").select(F.xxhash64("text").alias("node"), "text")
    groups = group_count(rows)
    sent = arrays.map_batches(rows, _anchor_rows(length), "hash long, node long")
    again = sent.groupBy("hash").count().where("count > 1").select("hash")
    hits = sent.join(again, "hash").groupBy("node").agg(F.collect_set("hash").alias("hashes"))
    near = rows.join(hits, "node").groupBy("node").agg(F.first("text").alias("text"), F.first("hashes").alias("hashes"), F.count("*").alias("copies"))
    path = work_dir(documents.sparkSession, "suffixes")
    near.withColumn("part", F.pmod("node", F.lit(groups)).cast("int")).write.mode("overwrite").parquet(path)
    staged = documents.sparkSession.read.parquet(path)
    runs = staged.groupBy("part").applyInArrow(_send(groups, length), "grp int, part int, run binary")
    windows = runs.groupBy("grp").applyInArrow(_merged(length), "part int, anchor int, low int, high int")
    return staged.groupBy("part").cogroup(windows.groupBy("part")).applyInArrow(_cut(length), "node long, n_removed long, n_spans long, kept binary")


def removal_digests(documents: DataFrame) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and the SHA-256 of the remaining bytes for every row.

    A NULL text has no bytes. Copies of a text count as elsewhere, so texts of 400 bytes or more
    that occur twice lose everything.
    """
    text = F.coalesce("text", F.lit(""))
    rows = documents.select("doc_id", F.xxhash64("text").alias("node"), F.octet_length(text).cast("long").alias("n_bytes"), F.sha2(text, 256).alias("whole"))
    cut = repeats(documents).select("node", "n_removed", "n_spans", F.sha2("kept", 256).alias("rest"))
    none = lambda column: F.coalesce(column, F.lit(0)).alias(column)
    return rows.join(cut, "node", "left").select("doc_id", "n_bytes", none("n_removed"), none("n_spans"), F.coalesce("rest", "whole").alias("kept_sha256"))


def without_repeats(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """``documents`` with the bytes in repeated strings of ``length`` bytes cut out of ``text``, and ``n_chars`` to match if there is one.

    A cut can go through a character; what is left of it goes as well. Rows stay even if nothing
    is left of their text.
    """
    cut = repeats(documents, length).select(F.col("node").alias("cut_node"), "kept")
    text = F.coalesce(F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("\ufffd"), F.lit("")), documents["text"])
    own = {"text": text.alias("text")} | ({"n_chars": F.length(text).cast(documents.schema["n_chars"].dataType).alias("n_chars")} if "n_chars" in documents.columns else {})
    joined = documents.join(cut, F.xxhash64(documents["text"]) == cut["cut_node"], "left")
    return joined.select(*[own.get(name, documents[name]) for name in documents.columns])
