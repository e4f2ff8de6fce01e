"""Compress vectors to short codes: product quantisation with integer k-means on two trees.

A vector is cut into parts, and each part is replaced by the number of the nearest entry of its
part's codebook. All arithmetic is on integers, so the codebooks don't depend on how the rows
are split over tasks.

Vectors are stored once as blocks. For each part a block holds its values in the order of a
balanced tree, with the bounds and sums of the tree's leaves. A round of Lloyd's algorithm walks
that tree and a small tree over the codebook's entries together: the bounds on the distances
between a node of each rule out entries for all values below. Where one entry is left, the
node's sum goes to it at once. Only values in leaves that stay undecided are compared one by one.
Tasks send nothing but sums, and the driver holds the codebooks alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from saleslake.session import work_dir

PARTS = 8
ENTRIES = 16
ROUNDS = 6
#: A component x is used as floor(SCALE * x).
SCALE = 4096
#: Values in a tree's leaf, at most.
LEAF = 32
#: Components in a block, at most (unless one vector has more).
BLOCK_COMPONENTS = 1 << 20
#: Integers from here on could overflow a squared distance.
TOO_LARGE = 1 << 26
#: Entries under one inner node of the codebook's tree.
BRANCH = 4


class Tree(NamedTuple):
    """One part's values of a block in tree order; ``order`` holds their rows in the block."""

    values: np.ndarray
    order: np.ndarray
    low: np.ndarray
    high: np.ndarray
    sums: np.ndarray


def is_complete(vector: Column) -> Column:
    """Whether a vector has components and all of them are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def to_integers(values: np.ndarray, lengths: list[int]) -> np.ndarray:
    """Vectors, given as their values in a row and their lengths, as rows of integers."""
    if len(set(lengths)) > 1 or lengths[0] % PARTS:
        raise ValueError(f"all vectors must have one length, a multiple of {PARTS}")
    scaled = np.floor(values.astype(np.float64) * SCALE)
    if scaled.size and np.abs(scaled).max() >= TOO_LARGE:
        raise ValueError(f"components must be smaller than {TOO_LARGE // SCALE}")
    return scaled.astype(np.int64).reshape(len(lengths), -1)


def edges(n: int, level: int) -> np.ndarray:
    """Where the 2**level nodes of a level begin among ``n`` values, and the end."""
    return np.arange((1 << level) + 1) * n >> level


def depth(n: int) -> int:
    return max(0, (-(-n // LEAF) - 1).bit_length())


def plant(values: np.ndarray) -> Tree:
    """Sort values into a balanced tree; every node is halved along its widest side."""
    n = len(values)
    order = np.arange(n)
    for level in range(depth(n)):
        cuts = edges(n, level)
        ordered = values[order]
        widest = (np.maximum.reduceat(ordered, cuts[:-1]) - np.minimum.reduceat(ordered, cuts[:-1])).argmax(1)
        node = np.repeat(np.arange(len(widest)), np.diff(cuts))
        order = order[np.lexsort((ordered[np.arange(n), widest[node]], node))]
    ordered, starts = values[order], edges(n, depth(n))[:-1]
    return Tree(ordered, order, *(f.reduceat(ordered, starts) for f in (np.minimum, np.maximum, np.add)))


def _bounds(low, high, entry_low, entry_high) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest squared distance between the points of pairs of boxes."""
    gap = np.maximum(0, np.maximum(entry_low - high, low - entry_high))
    reach = np.maximum(np.abs(entry_high - low), np.abs(high - entry_low))
    return (gap * gap).sum(1), (reach * reach).sum(1)


def _prune(alive: np.ndarray, limit: np.ndarray, low, high, entry_low, entry_high) -> None:
    """Rule out pairs that lie farther apart than some other entry surely does."""
    node, entry = np.nonzero(alive)
    near, far = _bounds(low[node], high[node], entry_low[entry], entry_high[entry])
    np.minimum.at(limit, node, far)
    alive[node, entry] = near <= limit[node]


def nearest(tree: Tree, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest entry of every value in tree order, and each entry's count and sum of values.

    Of equally near entries the first is taken.
    """
    n, k = len(tree.values), len(entries)
    found = np.empty(n, np.int64)
    counts, sums = np.zeros(k, np.int64), np.zeros(entries.shape, np.int64)
    by_side = np.argsort(entries[:, np.ptp(entries, axis=0).argmax()], kind="stable")
    heads = np.arange(0, k, BRANCH)
    branch = np.empty(k, np.int64)
    branch[by_side] = np.arange(k) // BRANCH
    branch_low, branch_high = (f.reduceat(entries[by_side], heads) for f in (np.minimum, np.maximum))

    levels = [(tree.low, tree.high, tree.sums)]
    while len(levels[0][0]) > 1:
        levels.insert(0, tuple(f(x[::2], x[1::2]) for f, x in zip((np.minimum, np.maximum, np.add), levels[0], strict=True)))
    nodes, alive, limit = np.zeros(1, np.int64), np.ones((1, k), bool), np.full(1, np.iinfo(np.int64).max)
    for level, (low, high, total) in enumerate(levels):
        low, high, cuts = low[nodes], high[nodes], edges(n, level)
        branches = np.zeros((len(nodes), len(heads)), bool)
        np.logical_or.at(branches, (slice(None), branch), alive)
        _prune(branches, limit, low, high, branch_low, branch_high)
        alive &= branches[:, branch]
        _prune(alive, limit, low, high, entries, entries)
        decided = alive.sum(1) == 1
        for node, entry in zip(nodes[decided], alive[decided].argmax(1), strict=True):
            found[cuts[node] : cuts[node + 1]] = entry
            counts[entry] += cuts[node + 1] - cuts[node]
            sums[entry] += total[node]
        nodes, alive, limit = nodes[~decided], alive[~decided], limit[~decided]
        if level < len(levels) - 1:
            nodes = np.stack((2 * nodes, 2 * nodes + 1), 1).ravel()
            alive, limit = np.repeat(alive, 2, 0), np.repeat(limit, 2)
    open_values = np.zeros(n, bool)
    for node in nodes:
        open_values[cuts[node] : cuts[node + 1]] = True
    rest = tree.values[open_values]
    own = ((entries * entries).sum(1) - 2 * (rest @ entries.T)).argmin(1)
    found[open_values] = own
    counts += np.bincount(own, minlength=k)
    np.add.at(sums, own, rest)
    return found, counts, sums


def _blocks(label: pa.DataType):
    """Rows (ids, labels, width, trees): vectors as one tree for each part."""
    schema = pa.schema([("ids", pa.list_(pa.int64())), ("labels", pa.list_(label)), ("width", pa.int32()), ("trees", pa.list_(pa.binary()))])

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            column = batch.column("vector")
            vectors = to_integers(column.flatten().to_numpy(zero_copy_only=False), column.value_lengths().to_pylist())
            step = max(1, BLOCK_COMPONENTS // vectors.shape[1])
            for first in range(0, len(vectors), step):
                block = vectors[first : first + step]
                trees = []
                for part in np.split(block, PARTS, axis=1):
                    tree = plant(part)
                    small = np.int16 if np.abs(part).max() < 1 << 15 else np.int32
                    trees += [tree.values.astype(small).tobytes(), tree.order.astype(np.int32).tobytes()]
                    trees.append(np.stack((tree.low, tree.high, tree.sums)).tobytes())
                ids, labels = (batch.column(c).slice(first, len(block)).to_pylist() for c in ("vec_id", "label"))
                yield pa.RecordBatch.from_pylist([{"ids": ids, "labels": labels, "width": part.shape[1], "trees": trees}], schema)

    return store


def _trees(row: dict) -> list[Tree]:
    n, width, out = len(row["ids"]), row["width"], []
    for k in range(0, 3 * PARTS, 3):
        values, order, nodes = row["trees"][k : k + 3]
        kind = np.int16 if len(values) == 2 * n * width else np.int32
        nodes = np.frombuffer(nodes, np.int64).reshape(3, -1, width)
        out.append(Tree(np.frombuffer(values, kind).reshape(n, width).astype(np.int64), np.frombuffer(order, np.int32), *nodes))
    return out


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for k in range(len(batch)):
            yield batch.slice(k, 1).to_pylist()[0]


def _round(codebooks: np.ndarray):
    """Rows (slot, total): for each part and entry the sums of its values and their count."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((*codebooks.shape[:2], codebooks.shape[2] + 1), np.int64)
        for row in _rows(batches):
            for total, tree, entries in zip(totals, _trees(row), codebooks, strict=True):
                _, counts, sums = nearest(tree, entries)
                total[:, :-1] += sums
                total[:, -1] += counts
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(totals.size)), pa.array(totals.ravel())], ["slot", "total"])

    return add


def _encode(codebooks: np.ndarray, label: pa.DataType):
    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            code = np.empty((len(row["ids"]), PARTS), np.uint8)
            error = np.zeros(len(code), np.int64)
            for part, (tree, entries) in enumerate(zip(_trees(row), codebooks, strict=True)):
                found, _, _ = nearest(tree, entries)
                code[tree.order, part] = found
                error[tree.order] += ((tree.values - entries[found]) ** 2).sum(1)
            texts = [c.tobytes().hex() for c in code]
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["ids"], pa.int64()), pa.array(row["labels"], label), pa.array(texts), pa.array(error)], ["vec_id", "label", "code", "error"]
            )

    return codes


def first_codebooks(vectors: DataFrame) -> np.ndarray:
    """Codebooks [part, entry, component] made of the vectors with the smallest ids."""
    first = [row["vector"] for row in vectors.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(ENTRIES).collect()]
    if not first:
        return np.zeros((PARTS, 0, 0), np.int64)
    seeds = to_integers(np.concatenate(first), [len(v) for v in first])
    return seeds.reshape(len(first), PARTS, -1).swapaxes(0, 1)


def encode(embeddings: DataFrame) -> DataFrame:
    """(vec_id, label, code, error, label_error, codebooks_sha256) of every vector in ``embeddings``.

    ``code`` has two hex digits for each part, ``error`` is the squared distance between a vector
    and what its code stands for, and ``label_error`` the sum of that over a label (NULL is one).
    Vectors that are NULL, empty, or hold a NULL or a number that isn't finite are left out; no
    vectors give no rows. Repeated rows stay. A NULL id never starts a codebook while others
    are there. Vectors of different lengths, or with components of 16,384 or more, are an error.
    """
    spark = embeddings.sparkSession
    label_type = embeddings.schema["label"].dataType
    vectors = embeddings.where(is_complete(F.col("embedding"))).select("vec_id", "label", F.col("embedding").alias("vector"))
    out = T.StructType([T.StructField("vec_id", T.LongType()), T.StructField("label", label_type), T.StructField("code", T.StringType()), T.StructField("error", T.LongType())])
    arrow_label = to_arrow_type(label_type)
    folder = work_dir(spark, "codebooks")
    codebooks = first_codebooks(vectors)
    if codebooks.size:
        stored = T.StructType(
            [T.StructField("ids", T.ArrayType(T.LongType())), T.StructField("labels", T.ArrayType(label_type)), T.StructField("width", T.IntegerType()), T.StructField("trees", T.ArrayType(T.BinaryType()))]
        )
        vectors.mapInArrow(_blocks(arrow_label), stored).write.parquet(f"{folder}/blocks")
        blocks = spark.read.parquet(f"{folder}/blocks")
        for _ in range(ROUNDS):
            codebooks = _moved(codebooks, blocks.mapInArrow(_round(codebooks), "slot long, total long"))
        blocks.mapInArrow(_encode(codebooks, arrow_label), out).write.parquet(f"{folder}/codes")
    else:
        spark.createDataFrame([], out).write.parquet(f"{folder}/codes")
    codes = spark.read.parquet(f"{folder}/codes")
    errors = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    joined = codes.join(errors, F.col("label").eqNullSafe(F.col("of_label")))
    return joined.select("vec_id", "label", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def _moved(codebooks: np.ndarray, totals: DataFrame) -> np.ndarray:
    """Every entry at the floored mean of its values; an entry without values stays."""
    rows = totals.groupBy("slot").agg(F.sum(F.col("total").cast("decimal(20,0)")).alias("total")).orderBy("slot").collect()
    sums = np.array([int(row["total"]) for row in rows], object).reshape(*codebooks.shape[:2], -1)
    counts = sums[:, :, -1:]
    return np.where(counts > 0, sums[:, :, :-1] // np.maximum(counts, 1), codebooks).astype(np.int64)
