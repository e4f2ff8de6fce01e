"""Checks on landed files before ingestion, computed from (path, content) rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslake import schemas

STANDARD_HEADER = ",".join(schemas.ORDER_FIELDS)


def _name(path: F.Column) -> F.Column:
    return F.substring_index(path, "/", -1)


def landing_file_check(files: DataFrame) -> DataFrame:
    """Kind of every file, and for order CSVs the header, whether it is standard, and data lines."""
    name = _name(F.col("path"))
    size = F.octet_length("content")
    lower = F.lower(name)
    under_orders = F.startswith(F.col("path"), F.lit("raw/orders/")) | F.startswith(F.col("path"), F.lit("landing/"))
    kind = (
        F.when(F.startswith(name, F.lit(".")) | F.startswith(name, F.lit("_")), F.lit("hidden"))
        .when(size == 0, F.lit("empty"))
        .when(F.endswith(lower, F.lit(".csv")) & under_orders, F.lit("orders_csv"))
        .when(F.endswith(lower, F.lit(".jsonl")), F.lit("events_jsonl"))
        .otherwise(F.lit("other"))
    )
    text = F.when(kind == "orders_csv", F.make_valid_utf8(F.col("content").cast("string")))
    lines = F.split(text, "\n", -1)
    header = F.regexp_replace(F.regexp_replace(lines[0], "^﻿", ""), "\r$", "")
    rest = F.slice(lines, 2, F.greatest(F.size(lines) - 1, F.lit(0)))
    data_lines = F.size(F.filter(rest, lambda s: F.trim(F.regexp_replace(s, r"\s", " ")) != ""))
    checked = files.select("path", kind.alias("kind"), header.alias("__header"), data_lines.alias("__lines"))
    is_csv = F.col("kind") == "orders_csv"
    return checked.select(
        "path",
        "kind",
        F.when(is_csv, F.col("__header")).alias("header"),
        F.when(is_csv, F.col("__header") == F.lit(STANDARD_HEADER)).alias("header_ok"),
        F.when(is_csv, F.col("__lines").cast("bigint")).alias("data_lines"),
    )
