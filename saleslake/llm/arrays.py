"""Vectorised text helpers for Arrow batches: byte views, word spans and rolling hashes.

A batch's texts lie in one byte buffer, so words and windows of all its rows are found and
hashed with a few numpy passes instead of a Python loop per row. Hashes are polynomial
hashes modulo 2**64 with a final mix; any range of the buffer is hashed in constant time
from prefix sums.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

#: Bytes that separate words: blank, tab, line feed, vertical tab, form feed, return.
SPACE_BYTES = [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]
#: Bytes of text hashed at once; bounds the memory of the arrays below.
SLICE_BYTES = 1 << 20
#: Rows of text in an Arrow batch at most.
BATCH_ROWS = 1000

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[SPACE_BYTES] = True
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_powers: dict[int, np.ndarray] = {}


def map_batches(rows: DataFrame, function: Callable, schema: StructType | str) -> DataFrame:
    """``mapInArrow`` for rows with whole texts, of which Spark's usual 10,000 to a batch are too many.

    Lowers the session's batch size to ``BATCH_ROWS`` if it is larger.
    """
    conf, name = rows.sparkSession.conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(conf.get(name)) <= BATCH_ROWS:
        conf.set(name, str(BATCH_ROWS))
    return rows.mapInArrow(function, schema)


class Texts(NamedTuple):
    """Rows ``first`` .. ``first + len(offsets) - 1`` of a batch as one byte buffer."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Byte spans of all words of a buffer; row r has words ``rows[r]`` .. ``rows[r + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Texts]:
    """The column's texts in runs of whole rows of about ``limit`` bytes; NULL counts as empty."""
    if not len(column):
        return
    column = pc.fill_null(column, "")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data or b"", np.uint8)
    row = 0
    while row < len(column):
        after = max(row + 1, int(np.searchsorted(ends, ends[row] + limit, side="right")) - 1)
        yield Texts(row, data[ends[row] : ends[after]], ends[row : after + 1] - ends[row])
        row = after


def words(texts: Texts) -> Words:
    space = _IS_SPACE[texts.data]
    opens, closes = ~space, ~space
    opens[1:] &= space[:-1]
    closes[:-1] &= space[1:]
    heads = texts.offsets[:-1][np.diff(texts.offsets) > 0]
    opens[heads] = ~space[heads]
    tails = heads[1:] - 1
    closes[tails] = ~space[tails]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Words(starts, ends, np.searchsorted(starts, texts.offsets))


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n - 1) modulo 2**64; kept between calls."""
    if base not in _powers or len(_powers[base]) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Prefix sums from which ``range_hashes`` hashes any range of ``values`` (uint64)."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(_BASE, len(values)), out=sums[1:])
    return sums


def byte_sums(data: np.ndarray) -> np.ndarray:
    return prefix_sums(_BYTE_VALUES[data])


def range_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return mix((sums[ends] - sums[starts]) * powers(_INVERSE, len(sums))[starts])


def window_hashes(values: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` values inside one row, and where each run starts."""
    whole = np.ones(max(0, len(values) - size + 1), bool)
    for cut in np.unique(rows[1:-1]):
        whole[max(0, cut - size + 1) : cut] = False
    at = np.flatnonzero(whole)
    return range_hashes(prefix_sums(values), at, at + size), at


def pack_sorted(values: np.ndarray) -> bytes:
    """Ascending uint64 values as 3-byte gaps; a gap that needs more is led by full marks."""
    full = np.uint64((1 << 24) - 1)
    gaps = np.diff(values, prepend=np.uint64(0))
    marks, rest = gaps // full, gaps % full
    out = np.full(len(values) + int(marks.sum()), full, np.uint32)
    out[np.cumsum(marks + np.uint64(1)).astype(np.int64) - 1] = rest
    return out.view(np.uint8).reshape(-1, 4)[:, :3].tobytes()


def unpack_sorted(packed: bytes) -> np.ndarray:
    gaps = np.zeros((len(packed) // 3, 4), np.uint8)
    gaps[:, :3] = np.frombuffer(packed, np.uint8).reshape(-1, 3)
    gaps = gaps.view(np.uint32).ravel()
    return np.cumsum(gaps, dtype=np.uint64)[gaps != (1 << 24) - 1]
