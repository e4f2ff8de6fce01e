"""Tables that are replaced whole, so that a reader never sees a part of one.

Every run writes a new folder below the table's path. Once all its files are there, a small
pointer file is replaced in one step, and readers follow it. A reader that has begun with the version
before goes on with that version's files, and a run that is stopped leaves the table as it was.

Versions that are no longer current stay until they are deleted from outside, for example by a
rule of the storage; ``unused`` lists them.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from saleslake.sources import files

POINTER = "_current.json"
PREFIX = "version-"


def replace(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Make ``df`` the content of the table at ``path``; return the table as written."""
    version = f"{PREFIX}{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    df.write.partitionBy(*(partition_by or [])).parquet(f"{path}/{version}")
    files.write_json(f"{path}/{POINTER}", {"version": version})
    return df.sparkSession.read.parquet(f"{path}/{version}")


def current(path: str) -> str:
    """Folder with the table's present files: the one that the pointer names, or ``path`` if it has no pointer."""
    pointer = files.read_json(f"{path}/{POINTER}")
    return f"{path}/{pointer['version']}" if pointer else path


def read(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """The table at ``path`` as the last finished run left it."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(current(path))


def unused(path: str) -> list[str]:
    """Folders of versions that the pointer doesn't name: earlier ones, and those of runs that were stopped."""
    fs, base = files.filesystem(path)
    named = current(path).rsplit("/", 1)[-1]
    found = fs.get_file_info(pafs.FileSelector(base, allow_not_found=True))
    return sorted(f"{path}/{i.base_name}" for i in found if i.base_name.startswith(PREFIX) and i.base_name != named)
