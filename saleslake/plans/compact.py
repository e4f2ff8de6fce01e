"""Merge the small order files of the raw zone's date folders into few large ones.

The job first writes the merged files and a plan of moves to a hidden folder. Then it notes in
``_compaction.json`` that this plan is to be carried out, and moves files: the small ones out of
the date folders, the merged ones in. A run that is stopped before the note leaves the zone as it
was, and the next run starts afresh; after the note, the next run finishes the moves. A move that
has been made is recognised, so no line is lost or doubled. Until the moves are finished, scans of
the zone can miss lines.

The small files stay below ``_merged``, which scans skip. They show which landed batches are part
of a merged file, so that landing such a batch again doesn't add it twice.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake import schemas
from saleslake.sources import files, zones

TARGET_BYTES = 128 << 20
JOURNAL = "_compaction.json"
#: Folder below the orders root that keeps the files which were merged, under their old paths.
MERGED = "_merged"
DATE_FOLDER = r"^year=(\d+)/month=(\d+)/day=(\d+)$"
MOVES = "source string, target string"


def merged_path(orders_root: str, path: str) -> str:
    """Where an order file, given relative to the orders root or below it, is kept once it is merged."""
    root = orders_root.rstrip("/")
    return f"{root}/{MERGED}/{path.removeprefix(root + '/')}"


def order_files(spark: SparkSession, orders_root: str) -> DataFrame:
    """(directory, name, path, bytes) of the files in date folders that order scans read."""
    listed = files.list_files(spark, orders_root, skip_hidden=True)
    return listed.where(F.rlike("directory", F.lit(DATE_FOLDER)))


def _mover(root: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = files.filesystem(root)
        for batch in batches:
            for source, target in zip(batch.column("source").to_pylist(), batch.column("target").to_pylist(), strict=True):
                source, target = f"{base}/{source}", f"{base}/{target}"
                if fs.get_file_info(source).type == pafs.FileType.File:
                    fs.create_dir(posixpath.dirname(target), recursive=True)
                    fs.move(source, target)
                elif fs.get_file_info(target).type != pafs.FileType.File:
                    raise FileNotFoundError(f"{source} is neither there nor at {target}")
            yield batch

    return run


def _write_merged(spark: SparkSession, orders_root: str, run: str, chosen: DataFrame) -> DataFrame:
    """Write the rows of the ``chosen`` folders (directory, wanted) as new files; return their moves."""
    lines = zones.read_orders_csv(spark, orders_root, relative_to=orders_root)
    lines = lines.withColumn("directory", F.regexp_replace("source_path", "/[^/]*$", ""))
    lines = lines.join(chosen, "directory").withColumn("number", F.pmod(F.monotonically_increasing_id(), "wanted"))
    # A file is written by one task, which finds all of its rows in its partition.
    dealt = lines.repartition(F.col("directory"), F.col("number")).sortWithinPartitions("directory", "number")
    dealt.select(*schemas.ORDER_FIELDS, "directory", "number").write.options(**zones.CSV_FORM).partitionBy("directory", "number").csv(f"{orders_root}/{run}/new")
    written = files.list_files(spark, f"{orders_root}/{run}/new").where(F.endswith("name", F.lit(".csv")))
    directory = F.url_decode(F.regexp_extract("directory", "^directory=([^/]*)", 1))
    number = F.regexp_extract("directory", r"number=(\d+)", 1)
    name = F.format_string("orders_merged_%s_%s.csv", F.lit(run.rsplit("-", 1)[-1]), number)
    return written.select(F.concat(F.lit(f"{run}/new/"), "path").alias("source"), F.concat(directory, F.lit("/"), name).alias("target"))


def plan(spark: SparkSession, orders_root: str, run: str, target_bytes: int) -> None:
    """Write below ``run`` the merged files, ``moves`` to put them in place, and ``folders``."""
    listed = order_files(spark, orders_root)
    rows = zones.read_orders_csv(spark, orders_root, relative_to=orders_root).groupBy(F.col("source_path").alias("path")).agg(F.count(F.lit(1)).alias("rows"))
    found = listed.join(rows, "path", "left").fillna(0, ["rows"])
    folders = found.groupBy("directory").agg(
        F.count(F.lit(1)).alias("files_before"),
        F.sum("rows").alias("row_count"),
        F.count(F.when(F.col("rows") == 0, 1)).alias("without_rows"),
        F.ceil(F.sum("bytes") / target_bytes).alias("size"),
    )
    wanted = F.when(F.col("row_count") == 0, F.lit(0)).otherwise(F.least(F.greatest("size", F.lit(1)), "row_count"))
    merge = (F.col("without_rows") > 0) | (F.col("files_before") > F.col("wanted"))
    folders = folders.withColumn("wanted", wanted).withColumn("merge", merge)
    folders.write.parquet(f"{orders_root}/{run}/folders")
    chosen = spark.read.parquet(f"{orders_root}/{run}/folders").where("merge").select("directory", "wanted")

    added = _write_merged(spark, orders_root, run, chosen)
    removed = listed.join(chosen, "directory", "left_semi").select(F.col("path").alias("source"), F.concat(F.lit(f"{MERGED}/"), "path").alias("target"))
    removed.withColumn("step", F.lit(0)).unionByName(added.withColumn("step", F.lit(1))).write.parquet(f"{orders_root}/{run}/moves")


def carry_out(spark: SparkSession, orders_root: str, run: str) -> None:
    """Make the moves of a plan that have not been made yet: first the small files out, then the merged ones in."""
    moves = spark.read.parquet(f"{orders_root}/{run}/moves")
    for step in (0, 1):
        own = moves.where(F.col("step") == step).select("source", "target")
        own.repartition(spark.sparkContext.defaultParallelism).mapInArrow(_mover(orders_root), MOVES).count()


def compact_order_files(spark: SparkSession, orders_root: str, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Merge the order files of each date folder into files of about ``target_bytes``.

    Returns (year, month, day, files_before, files_after, row_count) for each date folder that held an
    order file. Files without data lines go, and folders that need no change are left alone. If an
    earlier run was stopped while it moved files, this one finishes it and reports on it.
    """
    orders_root = orders_root.rstrip("/")
    journal = f"{orders_root}/{JOURNAL}"
    note = files.read_json(journal)
    if note is None or note["done"]:
        run = f"_compaction/run-{uuid.uuid4().hex[:12]}"
        plan(spark, orders_root, run, target_bytes)
        note = {"run": run, "done": False}
        files.write_json(journal, note)
    carry_out(spark, orders_root, note["run"])
    files.write_json(journal, note | {"done": True})

    folders = spark.read.parquet(f"{orders_root}/{note['run']}/folders")
    added = spark.read.parquet(f"{orders_root}/{note['run']}/moves").where("step = 1")
    added = added.groupBy(F.regexp_replace("target", "/[^/]*$", "").alias("directory")).agg(F.count(F.lit(1)).alias("added"))
    folders = folders.join(added, "directory", "left").fillna(0, ["added"])
    dates = [F.regexp_extract("directory", DATE_FOLDER, n + 1).cast("int").alias(c) for n, c in enumerate(schemas.FOLDER_FIELDS)]
    after = F.when(F.col("merge"), F.col("added")).otherwise(F.col("files_before"))
    counts = [F.sum("files_before").alias("files_before"), F.sum(after).alias("files_after"), F.sum("row_count").alias("row_count")]
    return folders.groupBy(*dates).agg(*counts)
