"""Read the lake's tables from a folder holding one Parquet dataset per table.

A table folder holds ``<name>.parquet`` datasets such as ``order_lines``,
``customer_master``, ``product_catalog``, ``web_events``, ``order_landing``,
``lake_files`` and ``summary_exports``. Column lists are declared, so a dataset whose
columns differ from the declaration fails at once instead of yielding NULL columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from saleslake import schemas

ORDER_LINES = schemas.ORDER_FIELDS + schemas.FOLDER_FIELDS + ["source_file"]
DECLARED = {
    "order_lines": ORDER_LINES,
    "order_landing": schemas.ORDER_FIELDS + ["source_file", "line_no"],
    "customer_master": schemas.CUSTOMER_FIELDS,
    "product_catalog": schemas.PRODUCT_FIELDS,
    "web_events": schemas.EVENT_FIELDS + schemas.FOLDER_FIELDS,
    "lake_files": ["path", "content", "modified_at"],
    "summary_exports": ["path", "line_no", "line"],
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table and check its columns against the declaration."""
    df = spark.read.parquet(table_path(tables_dir, name))
    declared = DECLARED.get(name)
    if declared is not None:
        missing = [c for c in declared if c not in df.columns]
        if missing:
            raise ValueError(f"table {name} lacks declared columns {missing}")
        df = df.select(*declared)
    return df


def order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "order_lines")


def customer_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "customer_master")


def product_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "product_catalog")


def web_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "web_events")


def order_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "order_landing")


def lake_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "lake_files")


def summary_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "summary_exports")


def empty(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)
