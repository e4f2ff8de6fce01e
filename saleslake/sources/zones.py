"""Text datasets of the raw and bronze zones: headed CSV and JSON Lines folders.

Every scan uses a declared all-text schema. For CSV the header of each file is checked
against the declared names, letter by letter, because Spark binds CSV columns by position
and a file with reordered columns would otherwise be misread silently. Folder
columns (``year=/month=/day=``) come from partition discovery; files whose names start
with ``_`` or ``.`` are skipped by the scan, as are blank lines.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from saleslake import schemas
from saleslake.sources import files, large_csv

#: Standard quoting: a quote inside a quoted field is doubled, and a field may span lines.
QUOTING = {"escape": '"', "multiLine": "true"}
#: Files from this size on are read by many tasks (see ``large_csv``); smaller ones by one each.
LARGE_BYTES = 256 << 20
#: Bytes in which a file's header must end.
HEADER_BYTES = 1 << 16

#: How rows are written so that a scan of the file gives them back unchanged.
CSV_FORM = {"header": True, "escape": '"', "lineSep": "\n", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


class WrongHeader(ValueError):
    pass


def _read_heads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(uri, bytes, header) of each file: its size and first line with text, without byte-order mark and quotes."""
    for batch in batches:
        sizes, heads = [], []
        for uri in batch.column("uri").to_pylist():
            fs, path = files.filesystem(quote(unquote(uri), safe=":/=@"))
            sizes.append(fs.get_file_info(path).size)
            with fs.open_input_stream(path) as f:
                lines = (f.read(HEADER_BYTES) or b"").decode("utf-8-sig", "replace").splitlines()
            heads.append(next((line.replace('"', "") for line in lines if line.strip()), None))
        yield pa.RecordBatch.from_arrays([batch.column("uri"), pa.array(sizes, pa.int64()), pa.array(heads, pa.string())], ["uri", "bytes", "header"])


def _plain_path(uri: str) -> str:
    """A file's URI as a path for Spark's readers, which take some characters as patterns."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", unquote(uri))


def read_csv(spark: SparkSession, root: str, fields: T.StructType, folders: list[str] | None = None) -> DataFrame:
    """Rows of all headed CSV files below ``root``: their fields, folder columns as integers, and ``uri``.

    Every header must hold the names of ``fields`` exactly; files without any text give no rows.
    """
    folders = folders or []
    reader = spark.read.schema(fields).options(header=True, enforceSchema=False, mode="FAILFAST", encoding="UTF-8", basePath=root, **QUOTING)
    found = reader.csv(root)
    uris = spark.createDataFrame([(uri,) for uri in found.inputFiles()], "uri string")
    heads = uris.repartition(spark.sparkContext.defaultParallelism).mapInArrow(_read_heads, "uri string, bytes long, header string")
    names = ",".join(fields.names)
    notable = heads.where((F.col("header") != names) | (F.col("bytes") >= LARGE_BYTES)).collect()
    wrong = [head for head in notable if head.header not in (None, names)]
    if wrong:
        raise WrongHeader(f"{len(wrong)} file(s) lack the header {names}, for example {wrong[0].uri}: {wrong[0].header[:200]}")
    columns = [*fields.names, *[F.col(c).cast("int").alias(c) for c in folders], "uri"]
    large = {head.uri for head in notable}
    if not large:
        return found.withColumn("uri", F.col("_metadata.file_path")).select(*columns)
    rows = large_csv.read(spark, root, [_plain_path(uri) for uri in sorted(large)], fields).select(*columns)
    small = [_plain_path(uri) for uri in found.inputFiles() if uri not in large]
    if small:
        rows = rows.unionByName(reader.csv(small).withColumn("uri", F.col("_metadata.file_path")).select(*columns))
    return rows


def file_path(relative_to: str | None = None, uri: Column | None = None) -> Column:
    """Decoded path of the file a row was read from, optionally relative to a folder.

    The scan reports a URI; percent escapes are decoded, while a literal '+' stays '+'.
    """
    uri = F.regexp_replace(F.col("_metadata.file_path") if uri is None else uri, r"\+", "%2B")
    path = F.regexp_replace(F.url_decode(uri), r"^file:(//)?", "")
    if relative_to is None:
        return path
    base = relative_to.rstrip("/")
    if base.startswith("file:"):
        base = base[len("file:"):].lstrip("/")
        base = "/" + base
    base = base.rstrip("/") + "/"
    return F.when(F.startswith(path, F.lit(base)), F.substring(path, len(base) + 1, 1 << 30)).otherwise(path)


def read_orders_csv(
    spark: SparkSession, root: str, with_source: bool = True, relative_to: str | None = None
) -> DataFrame:
    """Order lines below ``root`` (``year=/month=/day=`` folders) as text with folder ints."""
    rows = read_csv(spark, root, schemas.ORDERS_CSV_SCHEMA, schemas.FOLDER_FIELDS)
    if with_source:
        rows = rows.withColumn("source_path", file_path(relative_to, F.col("uri")))
    return rows.drop("uri")


def read_customers_csv(spark: SparkSession, root: str) -> DataFrame:
    return read_csv(spark, root, schemas.CUSTOMERS_CSV_SCHEMA).drop("uri")


def read_products_csv(spark: SparkSession, root: str) -> DataFrame:
    return read_csv(spark, root, schemas.PRODUCTS_CSV_SCHEMA).drop("uri")


def write_partitioned(df: DataFrame, path: str, partition_by: list[str], tiebreak: list[str], mode: str = "overwrite") -> None:
    """Write ``df`` partitioned into folders, with few files per folder and no huge task.

    Rows are range-partitioned on the folder columns plus ``tiebreak`` columns: each task
    holds a contiguous run of folders (so it writes few files), and a folder with very
    many rows is split across tasks because the tie-break columns continue the range.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *[F.col(c) for c in partition_by + tiebreak])
    ranged.write.mode(mode).partitionBy(*partition_by).parquet(path)
