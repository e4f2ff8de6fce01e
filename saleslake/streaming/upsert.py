"""Exactly-once upserts into Parquet tables from a stream, without a table format.

Each micro-batch is reduced to partial rows (for example one row per order and customer) that
can be added up. They are stored by part: a part is one date, or the keys whose hashes begin with
the same bits. A batch reads the stored rows of the parts that it touches, merges its own into
them, and writes these parts anew with the table's rows made from them. So a late line costs the
work of its part and not of the history, and a part never gathers small files.

``index.json`` names the folder that holds each part now, and the last batch. It is replaced in one
step once all files are there: readers see the table before or after a batch, and a batch that
is replayed after a stop is recognised or done again in full. Parts by hash are split when they
outgrow ``PART_ROWS``, so their number follows the data.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from math import ceil, log2

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from saleslake.sources import files

BATCH = "batch_id"
#: Column that names a stored row's part. Tables made from partial rows keep it.
PART = "part"
#: Partial rows of a part by hash above which it is split.
PART_ROWS = 4_000_000
#: Bits of a key's hash that parts can be told apart by.
HASH_BITS = 24

_ADDRESS = "part_address"
_RUN = "written_by"


def overwrite_partitions(df: DataFrame, path: str, cols: list[str]) -> None:
    """Replace the given partitions only, writing few files per partition."""
    by_folder(df, cols).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*cols).parquet(path)


def by_folder(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows dealt so that a task writes few folders, and a very large folder is split over tasks.

    They are range-partitioned on the folder columns and a row hash.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(n, *[F.col(c) for c in cols], F.xxhash64(*[F.col(c) for c in df.columns]))


def part_column(rows: DataFrame) -> list[str]:
    """The part column, if stored partial rows have been given; group by it to keep it."""
    return [PART] if PART in rows.columns else []


class RangeUpsert:
    """``foreachBatch`` handler keeping the table below ``root`` equal to ``rebuild(all partial rows)``.

    ``partials(batch)`` maps a micro-batch to partial rows that include ``key``. Rows that agree in
    all columns but ``totals`` are merged by adding up those; without totals, repeated rows are dropped.
    ``rebuild(rows)`` maps all partial rows of some parts to the table's rows, at least one for each
    part; it keeps the column ``part``. Parts are the values of ``key``, which should be few then (dates),
    or with ``hashed`` ranges of its hash.

    ``root`` belongs to one stream: its batches are told apart by their numbers. Folders that a batch
    replaces are removed after the next batch if this handler wrote them; others stay, unused.
    """

    def __init__(
        self,
        root: str,
        key: str,
        partials: Callable[[DataFrame], DataFrame],
        rebuild: Callable[[DataFrame], DataFrame],
        totals: tuple[str, ...] = (),
        hashed: bool = False,
        part_rows: int = PART_ROWS,
    ):
        self.root = root.rstrip("/")
        self.key = key
        self.partials = partials
        self.rebuild = rebuild
        self.totals = totals
        self.hashed = hashed
        self.part_rows = part_rows
        self._written: set[str] = set()
        self._replaced: list[str] = []

    @property
    def index_path(self) -> str:
        return f"{self.root}/index.json"

    def index(self) -> dict:
        """``batch``: the last one; ``parts``: by name the run that wrote it and its partial rows; ``schema`` of the table."""
        return files.read_json(self.index_path) or {"batch": -1, "parts": {}, "schema": None}

    def _address(self) -> Column:
        if not self.hashed:
            return F.coalesce(F.col(self.key).cast("string"), F.lit("none"))
        bits = F.bin(F.shiftrightunsigned(F.xxhash64(self.key), 64 - HASH_BITS))
        return F.concat(F.lit("h"), F.lpad(bits, HASH_BITS, "0"))

    def _merged(self, rows: DataFrame) -> DataFrame:
        if not self.totals:
            return rows.distinct()
        same = [c for c in rows.columns if c not in self.totals]
        sums = [F.sum(c).cast(rows.schema[c].dataType).alias(c) for c in self.totals]
        return rows.groupBy(*same).agg(*sums).select(*rows.columns)

    def _stored(self, spark: SparkSession, kind: str, parts: dict, schema: T.StructType) -> DataFrame:
        """Rows of the given parts, read from their own folders only; with the column ``part``."""
        folders = T.StructType([T.StructField(_RUN, T.StringType()), T.StructField(PART, T.StringType())])
        paths = [f"{self.root}/{kind}/{_RUN}={part['run']}/{PART}={name}" for name, part in parts.items()]
        reader = spark.read.schema(T.StructType(schema.fields + folders.fields)).option("basePath", f"{self.root}/{kind}")
        return reader.parquet(*paths).drop(_RUN)

    def _touched(self, fresh: DataFrame, parts: dict) -> dict[str, tuple[str, int]]:
        """For the beginnings of addresses in a batch: the part they belong to and their rows."""
        depth = max(map(len, parts), default=1) if self.hashed else 1 << 10
        found = {}
        for head, rows in fresh.groupBy(F.substring(_ADDRESS, 1, depth)).count().collect():
            own = (head[:n] for n in range(len(head), 0, -1) if head[:n] in parts)
            found[head] = next(own, "h" if self.hashed else head), rows
        return found

    def _name_length(self, part: str, rows: int, all_rows: int) -> int:
        """Length of the names of the parts that a part becomes; a hot key isn't split for ever."""
        if not self.hashed or rows <= self.part_rows:
            return len(part)
        deepest = min(1 + HASH_BITS, 3 + ceil(log2(all_rows / self.part_rows)))
        return max(len(part), min(deepest, len(part) + ceil(log2(rows / self.part_rows))))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        index = self.index()
        if batch_id <= index["batch"]:
            return
        run = f"{batch_id}-{uuid.uuid4().hex[:8]}"
        fresh_path = f"{self.root}/fresh/{run}"
        fresh = self.partials(batch).withColumn(_ADDRESS, self._address())
        fresh.write.parquet(fresh_path)
        fresh = spark.read.schema(fresh.schema).parquet(fresh_path)

        heads = self._touched(fresh, index["parts"])
        replaced = self._replace_parts(fresh, heads, index, run) if heads else []
        files.write_json(self.index_path, index | {"batch": batch_id})
        self._remove(fresh_path, *self._replaced)
        self._replaced = replaced

    def _replace_parts(self, fresh: DataFrame, heads: dict, index: dict, run: str) -> list[str]:
        """Write the touched parts anew, enter them in ``index``, and return their old folders if they are ours."""
        spark, parts = fresh.sparkSession, index["parts"]
        old = {part: parts[part] for part, _ in heads.values() if part in parts}
        rows = {part: entry["rows"] for part, entry in old.items()}
        for part, n in heads.values():
            rows[part] = rows.get(part, 0) + n
        all_rows = sum(entry["rows"] for entry in parts.values()) + sum(n for _, n in heads.values())

        lookup = spark.createDataFrame([(head, part) for head, (part, _) in heads.items()], f"head string, {PART} string")
        depth = max(map(len, heads))
        every = fresh.join(lookup, F.substring(_ADDRESS, 1, depth) == F.col("head")).drop("head")
        if old:
            every = every.unionByName(self._stored(spark, "partials", old, fresh.schema))
        lengths = {part: self._name_length(part, n, all_rows) for part, n in rows.items()}
        split = [F.lit(x) for part, n in lengths.items() if n > len(part) for x in (part, n)]
        length = F.coalesce(F.create_map(*split)[F.col(PART)], F.length(PART)) if split else F.length(PART)
        every = self._merged(every.withColumn(PART, F.substring(F.col(_ADDRESS), F.lit(1), length)))
        by_folder(every, [PART]).write.partitionBy(PART).parquet(f"{self.root}/partials/{_RUN}={run}")

        stored_type = T.StructType([*fresh.schema.fields, T.StructField(PART, T.StringType())])
        merged = spark.read.schema(stored_type).parquet(f"{self.root}/partials/{_RUN}={run}")
        table = self.rebuild(merged.drop(_ADDRESS))
        by_folder(table, [PART]).write.partitionBy(PART).parquet(f"{self.root}/table/{_RUN}={run}")

        for part in old:
            del parts[part]
        for part, n in merged.groupBy(PART).count().collect():
            parts[part] = {"run": run, "rows": n}
        index["schema"] = table.drop(PART).schema.jsonValue()
        self._written.add(run)
        ours = [(part, entry["run"]) for part, entry in old.items() if entry["run"] in self._written]
        return [f"{self.root}/{kind}/{_RUN}={by}/{PART}={part}" for kind in ("partials", "table") for part, by in ours]

    def _remove(self, *folders: str) -> None:
        for folder in folders:
            fs, path = files.filesystem(folder)
            fs.delete_dir(path)

    def read(self, spark: SparkSession) -> DataFrame:
        """The table as the last finished batch left it."""
        index = self.index()
        if index["schema"] is None:
            raise FileNotFoundError(f"no batch with rows has reached {self.root} yet")
        return self._stored(spark, "table", index["parts"], T.StructType.fromJson(index["schema"])).drop(PART)


def run_available(stream_writer, checkpoint: str) -> None:
    """Process everything available now, then stop; a later call resumes from ``checkpoint``."""
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
