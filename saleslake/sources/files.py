"""File trees of the raw and landing zones, listed and copied by Spark tasks.

Spark's own file sources skip names starting with '_' or '.', and ``binaryFile`` cannot
write, so listing and copying run as ``mapInArrow`` tasks over ``pyarrow.fs``. The
listing expands one directory level per job, with every directory of a level spread
over tasks; the copy spreads files over tasks and streams each one in blocks, so no file
is ever held whole in memory or passed through the Spark driver.

Roots are URIs that every executor can reach (a local path works in local mode).
"""

from __future__ import annotations

import hashlib
import json
import posixpath
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from saleslake.session import checkpoint_root

BLOCK = 4 << 20
#: Bytes that one task copies, about, and what opening a file counts for.
TASK_BYTES = 512 << 20
FILE_BYTES = 1 << 20
#: Groups of files in which sizes are summed up.
SLOTS = 1024

LISTING_SCHEMA = T.StructType(
    [
        T.StructField("directory", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("is_dir", T.BooleanType()),
        T.StructField("bytes", T.LongType()),
    ]
)

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("source_path", T.StringType()),
        T.StructField("target_path", T.StringType()),
        T.StructField("bytes", T.LongType()),
        T.StructField("sha256", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)


def filesystem(root: str) -> tuple[pafs.FileSystem, str]:
    """The filesystem of a root URI and the root's path on it."""
    if "://" not in root and not root.startswith("file:"):
        return pafs.LocalFileSystem(), posixpath.abspath(root)
    if root.startswith("file:") and not root.startswith("file://"):
        return pafs.LocalFileSystem(), "/" + root[len("file:"):].lstrip("/")
    return pafs.FileSystem.from_uri(arrow_uri(root))


def arrow_uri(root: str) -> str:
    """The root as Arrow names it: Spark's ``s3a`` and ``s3n`` are ``s3`` there."""
    return re.sub(r"^s3[an]://", "s3://", root)


def read_json(path: str) -> dict | None:
    """The object in a small JSON file, or None if there is no such file."""
    fs, p = filesystem(path)
    if fs.get_file_info(p).type != pafs.FileType.File:
        return None
    with fs.open_input_stream(p) as f:
        return json.loads(f.read().decode("utf-8"))


def write_json(path: str, value: dict) -> None:
    """Replace a small JSON file in one step: readers see the old or the new object."""
    fs, p = filesystem(path)
    fs.create_dir(posixpath.dirname(p), recursive=True)
    tmp = f"{posixpath.dirname(p)}/.{posixpath.basename(p)}.{uuid.uuid4().hex}.tmp"
    with fs.open_output_stream(tmp) as f:
        f.write(json.dumps(value).encode("utf-8"))
    fs.move(tmp, p)


def _join(base: str, rel: str) -> str:
    return f"{base.rstrip('/')}/{rel}" if rel else base.rstrip("/")


def _lister(root: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = filesystem(root)
        for batch in batches:
            out = {f.name: [] for f in LISTING_SCHEMA.fields}
            for rel in batch.column("path").to_pylist():
                for info in fs.get_file_info(pafs.FileSelector(_join(base, rel), recursive=False)):
                    name = info.base_name
                    child = f"{rel}/{name}" if rel else name
                    out["directory"].append(rel)
                    out["name"].append(name)
                    out["path"].append(child)
                    out["is_dir"].append(info.type == pafs.FileType.Directory)
                    out["bytes"].append(info.size if info.type == pafs.FileType.File else None)
            yield pa.RecordBatch.from_pydict(out, schema=pa.schema([
                ("directory", pa.string()), ("name", pa.string()), ("path", pa.string()),
                ("is_dir", pa.bool_()), ("bytes", pa.int64()),
            ]))

    return run


def list_files(spark: SparkSession, root: str, tasks: int | None = None, skip_hidden: bool = False) -> DataFrame:
    """Every file below ``root`` at any depth: directory, name, path (relative, '/'-separated) and bytes.

    Empty files and names starting with '_' or '.' are included, unless ``skip_hidden`` leaves out
    the latter with all below them; directories are not rows.
    """
    checkpoint_root(spark)
    tasks = tasks or spark.sparkContext.defaultParallelism
    frontier = spark.createDataFrame([("",)], "path string")
    levels = []
    while True:
        children = frontier.repartition(tasks).mapInArrow(_lister(root), LISTING_SCHEMA)
        if skip_hidden:
            children = children.where(~F.rlike("name", F.lit(r"^[._]")))
        children = children.checkpoint()
        levels.append(children.where(~F.col("is_dir")))
        frontier = children.where("is_dir").select("path")
        if frontier.limit(1).count() == 0:
            break
    files = levels[0]
    for level in levels[1:]:
        files = files.unionByName(level)
    return files.select("directory", "name", "path", "bytes")


def _copier(src_root: str, dst_root: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        src_fs, src_base = filesystem(src_root)
        dst_fs, dst_base = filesystem(dst_root)
        for batch in batches:
            rows = {f.name: [] for f in MANIFEST_SCHEMA.fields}
            for source, target in zip(batch.column("source_path").to_pylist(), batch.column("target_path").to_pylist()):
                digest = hashlib.sha256()
                size = 0
                status, error = "copied", None
                try:
                    dst = _join(dst_base, target)
                    parent = posixpath.dirname(dst)
                    dst_fs.create_dir(parent, recursive=True)
                    tmp = f"{parent}/.{posixpath.basename(dst)}.{uuid.uuid4().hex}.tmp"
                    with src_fs.open_input_stream(_join(src_base, source)) as fin, dst_fs.open_output_stream(tmp) as fout:
                        while True:
                            block = fin.read(BLOCK)
                            if not block:
                                break
                            digest.update(block)
                            size += len(block)
                            fout.write(block)
                    dst_fs.move(tmp, dst)
                except Exception as exc:
                    status, error = "failed", f"{type(exc).__name__}: {exc}"
                rows["source_path"].append(source)
                rows["target_path"].append(target)
                rows["bytes"].append(size)
                rows["sha256"].append(digest.hexdigest())
                rows["status"].append(status)
                rows["error"].append(error)
            yield pa.RecordBatch.from_pydict(rows, schema=pa.schema([
                ("source_path", pa.string()), ("target_path", pa.string()), ("bytes", pa.int64()),
                ("sha256", pa.string()), ("status", pa.string()), ("error", pa.string()),
            ]))

    return run


def exists(path: str) -> bool:
    fs, p = filesystem(path)
    return fs.get_file_info(p).type == pafs.FileType.File


def same_content(a: str, b: str) -> bool:
    """Whether two files of one filesystem hold the same bytes."""
    fs, first_path = filesystem(a)
    _, second_path = filesystem(b)
    with fs.open_input_stream(first_path) as first, fs.open_input_stream(second_path) as second:
        while True:
            block = first.read(BLOCK)
            if block != second.read(BLOCK):
                return False
            if not block:
                return True


class CopyFailed(RuntimeError):
    pass


def deal_by_size(pairs: DataFrame, share: int = TASK_BYTES) -> DataFrame:
    """Deal files (source_path, bytes) to tasks by running sums of their sizes.

    A task gets ``share`` bytes and at most one file more, so no task is much longer than the
    others unless a single file is, and a task that is repeated copies little again. An opened
    file counts as ``FILE_BYTES`` more. The sums are taken in slots, so no task sorts all files.
    """
    if "bytes" not in pairs.columns:
        pairs = pairs.withColumn("bytes", F.lit(0).cast("long"))
    weight = F.coalesce(F.col("bytes"), F.lit(0)) + FILE_BYTES
    sized = pairs.withColumns({"slot": F.pmod(F.xxhash64("source_path"), F.lit(SLOTS)), "weight": weight})
    slots = sized.groupBy("slot").agg(F.sum("weight").alias("total"))
    before = F.sum("total").over(Window.orderBy("slot").rowsBetween(Window.unboundedPreceding, -1))
    slots = slots.select(F.col("slot").alias("of_slot"), F.coalesce(before, F.lit(0)).alias("start"), "total")
    in_slot = Window.partitionBy("slot").orderBy("source_path").rowsBetween(Window.unboundedPreceding, -1)
    place = F.coalesce(F.sum("weight").over(in_slot), F.lit(0))
    total = slots.agg(F.sum("total")).first()[0] or 0
    placed = sized.withColumn("place", place).join(slots, F.col("slot") == F.col("of_slot"))
    task = F.floor((F.col("start") + F.col("place")) / share).cast("int")
    return placed.withColumn("task", task).repartitionById(total // share + 1, "task").select(*pairs.columns)


def copy_files(spark: SparkSession, pairs: DataFrame, src_root: str, dst_root: str, manifest_path: str) -> DataFrame:
    """Copy files (source_path, target_path) byte for byte and write the manifest once.

    A column ``bytes`` with their sizes serves to deal them evenly to tasks.

    Each file is streamed to a hidden temporary name beside its target and then renamed,
    so a retried task never leaves a partial target. Same-named targets are replaced and
    other files are left alone. The manifest is written before failures are reported, and
    the job raises if any file failed.
    """
    copied = deal_by_size(pairs).mapInArrow(_copier(src_root, dst_root), MANIFEST_SCHEMA)
    copied.write.mode("overwrite").parquet(manifest_path)
    manifest = spark.read.parquet(manifest_path)
    failed = manifest.where(F.col("status") != "copied")
    problems = failed.limit(5).collect()
    if problems:
        total = failed.count()
        detail = "; ".join(f"{r['source_path']}: {r['error']}" for r in problems)
        raise CopyFailed(f"{total} file(s) failed to copy: {detail}")
    return manifest


def copy_zone(
    spark: SparkSession,
    lake_root: str,
    source_zone: str,
    target_zone: str,
    manifest_path: str,
) -> DataFrame:
    """Copy every file below ``lake_root/source_zone`` to ``lake_root/target_zone``, keeping the tree."""
    listing = list_files(spark, _join(lake_root, source_zone))
    pairs = listing.select(
        F.concat(F.lit(f"{source_zone}/"), F.col("path")).alias("source_path"),
        F.concat(F.lit(f"{target_zone}/"), F.col("path")).alias("target_path"),
        "bytes",
    )
    return copy_files(spark, pairs, lake_root, lake_root, manifest_path).drop("error")


def _reader(root: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = filesystem(root)
        for batch in batches:
            paths = batch.column("path").to_pylist()
            contents = []
            for rel in paths:
                with fs.open_input_stream(_join(base, rel)) as fin:
                    contents.append(fin.read())
            yield pa.RecordBatch.from_pydict(
                {"path": paths, "content": contents}, schema=pa.schema([("path", pa.string()), ("content", pa.binary())])
            )

    return run


def read_files(spark: SparkSession, root: str) -> DataFrame:
    """(path, content) of every file below ``root``, hidden and empty ones included."""
    listing = list_files(spark, root).select("path")
    return listing.repartition(spark.sparkContext.defaultParallelism).mapInArrow(
        _reader(root), "path string, content binary"
    )
