"""Pack tokenised documents into as few sequences of fixed length as possible.

Only the lengths decide what fits together, and there are at most ``capacity`` different
ones. Spark counts the pieces of each length; the plan is made on these counts, whatever the
number of documents, and then handed back to the pieces by their rank within their length.

The plan first applies Martello and Toth's dominance test: a piece together with at most one
other that provably does at least as well as any alternative (the two fill the sequence, or
nothing more could be added) is fixed for good. Best fit packs the rest.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from saleslake.llm import arrays
from saleslake.session import work_dir

CAPACITY = 4096
END_ID = 1
#: Words, and parts of words, whose ids a task remembers; a store is emptied when it is full.
REMEMBERED = 800_000
#: Characters of text whose new words are looked up together.
GROUP_CHARS = 1 << 18
#: Ranks within a length are counted in so many parts, so a frequent length isn't one task.
PARTS = 64

#: White space for Python's str.split but not for the tokenizer.
_SEPARATORS = re.compile("[\x1c-\x1f]")


#: Words of printable ASCII and Latin letters, all of which have one lower-case letter.
_LATIN_WORD = re.compile("[!-~\u00c0-\u012f\u0131-\u024f]+")
#: What the tokenizer takes apart before it looks anything up: contractions, letters, digits, other marks.
_WORD_PARTS = re.compile("'(?:s|t|re|ve|m|ll|d)|[a-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f]+|[0-9]|[^a-z0-9\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f]+")


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> tuple[Tokenizer, dict[str, bytes], dict[str, bytes]]:
    return Tokenizer.from_file(path), {}, {}


def word_parts(word: str) -> list[str]:
    """Parts of a word that the tokenizer encodes one by one, in lower case as it does.

    Words with other letters, or with what may be a control token, stay whole.
    """
    return _WORD_PARTS.findall(word.lower()) if _LATIN_WORD.fullmatch(word) and "<|" not in word else [word]


def token_ids(texts: list[str], path: str) -> list[bytes]:
    """Each text's ids as little-endian unsigned 32-bit numbers, then ``END_ID``.

    The tokenizer never joins characters across white space, nor letters with other marks, so it
    runs once for each distinct part of a word, not for each word.
    """
    tokenizer, known, parts = _tokenizer(path)
    words = [re.split(r"[ \t\n\r\f\v]+", text) if _SEPARATORS.search(text) else text.split() for text in texts]
    if len(known) > REMEMBERED:
        known.clear()
    if len(parts) > REMEMBERED:
        parts.clear()
    split = {word: word_parts(word) for word in set(chain.from_iterable(words)).difference(known)}
    unseen = list({part for own in split.values() for part in own if part not in parts})
    for part, ids in zip(unseen, tokenizer.encode_batch_fast(unseen, add_special_tokens=False), strict=True):
        parts[part] = struct.pack(f"<{len(ids.ids)}I", *ids.ids)
    for word, own in split.items():
        known[word] = b"".join([parts[part] for part in own])
    end = END_ID.to_bytes(4, "little")
    return [b"".join([known[word] for word in own]) + end for own in words]


def _in_groups(texts: Iterable[str | None]) -> Iterator[list[str]]:
    """Texts in groups of about ``GROUP_CHARS``; NULL counts as empty."""
    group, size = [], 0
    for text in texts:
        group.append(text or "")
        size += len(group[-1])
        if size >= GROUP_CHARS:
            yield group
            group, size = [], 0
    yield group


def pieces(documents: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """doc_id, piece, start, length and ids_crc32 of every piece; only longer documents are cut.

    A NULL or empty text is one piece that holds only the end id. Repeated rows each count.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        for batch in batches:
            out = []
            texts = (text.as_py() for text in batch.column("text"))
            encoded = chain.from_iterable(token_ids(group, tokenizer) for group in _in_groups(texts))
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoded, strict=True):
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    out.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = list(zip(*out, strict=True)) or [()] * 5
            kinds = (batch.schema.field("doc_id").type, pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["doc_id", "piece", "start", "length", "ids_crc32"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return arrays.map_batches(documents.select("doc_id", "text"), rows, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, list[int]]]:
    """How to fill sequences from so many pieces of each length: (number of sequences, lengths)."""
    left = {length: n for length, n in counts.items() if n}
    lengths = sorted(left)
    plan: list[tuple[int, list[int]]] = []

    def use(members: list[int], times: int) -> None:
        plan.append((times, members))
        for length in members:
            left[length] -= times
        for length in {x for x in members if not left[x]}:
            lengths.remove(length)

    for length in sorted(left, reverse=True):  # dominance: fixed whatever the others do
        while left[length]:
            room, own = capacity - length, left[length]
            left[length] -= 1  # the piece itself can't be its own partner
            fits = bisect_right(lengths, room)
            best = next((x for x in reversed(lengths[:fits]) if left[x]), None)
            smallest = [x for x in lengths[:3] for _ in range(min(2, left[x]))][:2]
            left[length] = own
            if best is None:
                use([length], own)
            elif best == room or len(smallest) < 2 or sum(smallest) > room:
                use([length, best], own // 2 if best == length else min(own, left[best]))
            else:
                break
    while lengths:  # best fit: the longest piece left, then always the longest that still fits
        members, room = [], capacity
        taken: dict[int, int] = {}
        at = len(lengths)
        while at := bisect_right(lengths, room, 0, at):
            length = lengths[at - 1]
            if taken.get(length, 0) < left[length]:
                taken[length] = taken.get(length, 0) + 1
                members.append(length)
                room -= length
            else:
                at -= 1
                if not at:
                    break
        use(members, min(left[x] // n for x, n in taken.items()))
    return plan


def slots(plan: list[tuple[int, list[int]]]) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each length, from which rank on its pieces take which sequences and which offset."""
    found: dict[int, list[tuple[int, int, int]]] = {}
    used: dict[int, int] = {}
    sequence = 0
    for times, members in plan:
        offset = 0
        for length in members:
            rank = used.get(length, 0)
            found.setdefault(length, []).append((rank, sequence, offset))
            used[length] = rank + times
            offset += length
        sequence += times
    return {length: tuple(np.array(x, np.int64) for x in zip(*rows, strict=True)) for length, rows in found.items()}


def pack(cut: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """The rows of ``cut`` (see ``pieces``) with sequence_id and their offset in the sequence."""
    spark = cut.sparkSession
    path = work_dir(spark, "pieces")
    cut.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(PARTS)).cast("int")).write.mode("overwrite").parquet(path)
    staged = spark.read.parquet(path)
    sizes = staged.groupBy("length", "part").count()  # at most capacity * PARTS rows
    counts = sizes.groupBy("length").agg(F.sum("count").alias("n")).toPandas()
    places = spark.sparkContext.broadcast(slots(plan_sequences(dict(zip(counts["length"].tolist(), counts["n"].tolist(), strict=True)), capacity)))

    before = F.sum("count").over(Window.partitionBy("length").orderBy("part")) - F.col("count")
    ranks = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "piece")) - 1
    ranked = staged.withColumn("own", ranks).join(sizes.select("length", "part", before.alias("before")), ["length", "part"])

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("length", "rank"))
            sequence, offset = np.zeros(len(rank), np.int64), np.zeros(len(rank), np.int64)
            for value in np.unique(length):
                at = np.flatnonzero(length == value)
                froms, sequences, offsets = places.value[value]
                k = np.searchsorted(froms, rank[at], side="right") - 1
                sequence[at], offset[at] = sequences[k] + rank[at] - froms[k], offsets[k]
            names = batch.schema.names[:-1]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(sequence), pa.array(offset)], names=[*names, "sequence_id", "offset"])

    kind = cut.schema["doc_id"].dataType.simpleString()
    columns = "doc_id", "piece", "start", "length", "ids_crc32"
    rows = ranked.select(*columns, (F.col("own") + F.col("before")).cast("long").alias("rank"))
    return arrays.map_batches(rows, placed, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
