"""Dashboard reports over the exported daily sales summary.

Input is the export line by line: ``(path, line_no, line)``. Only lines of ``part-`` files
count, and lines that are blank after trimming are skipped. Each remaining line must be a
JSON object; anything else fails the job. Lines are parsed as VARIANT, which keeps the
JSON type of each field, so a measure written as a JSON string can be told apart from a
JSON number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saleslake import schemas
from saleslake.functions.text import json_object, strip

FINITE_NUMBER = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"
NUMERIC_TYPES = r"^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL.*|DOUBLE|FLOAT)$"


def export_objects(lines: DataFrame) -> DataFrame:
    """Lines of part files that are not blank, each parsed to a VARIANT column ``v``."""
    kept = lines.where(F.col("path").contains("/part-") & (strip("line") != ""))
    v = json_object(F.col("line"))
    checked = F.when(v.isNotNull(), v).otherwise(
        F.raise_error(F.concat(F.lit("export line is not a JSON object: "), F.col("path"), F.lit(":"), F.col("line_no")))
    )
    return kept.select("path", "line_no", checked.alias("v"))


def field(v: Column, name: str) -> Column:
    return F.variant_get(v, f"$.{name}", "variant")


def is_number(v: Column, name: str) -> Column:
    return F.schema_of_variant(field(v, name)).rlike(NUMERIC_TYPES)


def is_text(v: Column, name: str) -> Column:
    return F.schema_of_variant(field(v, name)) == "STRING"


def coerced(v: Column, name: str) -> Column:
    """A measure as a finite double: numbers as they are, numeric text parsed, else 0."""
    text = strip(F.variant_get(v, f"$.{name}", "string"))
    parsed = F.when(text.rlike(FINITE_NUMBER), text.try_cast("double"))
    value = F.when(is_number(v, name), F.try_variant_get(v, f"$.{name}", "double")).when(is_text(v, name), parsed)
    finite = value.isNotNull() & ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))
    return F.when(finite, value).otherwise(F.lit(0.0))


def coerce_metrics(lines: DataFrame) -> DataFrame:
    objs = export_objects(lines)
    return objs.select("path", "line_no", *[coerced(F.col("v"), m).alias(m) for m in schemas.SUMMARY_MEASURES])


def _typed(v: Column, name: str, type_name: str) -> Column:
    """Typed numeric field; a value that is not a JSON number is NULL."""
    return F.when(is_number(v, name), F.try_variant_get(v, f"$.{name}", type_name))


def _typed_text(v: Column, name: str, type_name: str) -> Column:
    return F.when(is_text(v, name), F.try_variant_get(v, f"$.{name}", "string").try_cast(type_name))


def scan_summary(lines: DataFrame) -> DataFrame:
    """Typed summary rows with ``path`` and ``line_no``; absent or mistyped fields are NULL."""
    objs = export_objects(lines)
    v = F.col("v")
    return objs.select(
        "path",
        "line_no",
        _typed_text(v, "order_date", "date").alias("order_date"),
        *[F.try_variant_get(v, f"$.{c}", "string").alias(c) for c in ("channel", "category", "order_currency")],
        _typed(v, "order_count", "bigint").alias("order_count"),
        _typed(v, "units_sold", "bigint").alias("units_sold"),
        _typed(v, "gross_sales", "decimal(31,2)").alias("gross_sales"),
        _typed(v, "avg_line_total", "decimal(25,6)").alias("avg_line_total"),
        _typed_text(v, "processed_at", "timestamp").alias("processed_at"),
    )


def _totals() -> list[Column]:
    return [
        F.coalesce(F.sum("gross_sales"), F.lit(0.0)).alias("total_sales"),
        F.coalesce(F.sum("order_count"), F.lit(0.0)).alias("total_orders"),
        F.coalesce(F.sum("units_sold"), F.lit(0.0)).alias("total_units"),
        F.count(F.lit(1)).alias("summary_rows"),
    ]


def dashboard_totals(lines: DataFrame) -> DataFrame:
    """Exactly one row of headline totals; currencies are added together; zeros when empty."""
    return coerce_metrics(lines).agg(*_totals())


def dashboard_totals_by_currency(lines: DataFrame) -> DataFrame:
    objs = export_objects(lines)
    v = F.col("v")
    rows = objs.select(
        F.try_variant_get(v, "$.order_currency", "string").alias("order_currency"),
        *[coerced(v, m).alias(m) for m in schemas.SUMMARY_MEASURES],
    )
    return rows.groupBy("order_currency").agg(*_totals())


def count_text(x: Column) -> Column:
    """A number with ',' thousands separators and up to 3 decimals, trailing zeros dropped."""
    s = F.format_number(F.round(x, 3), 3)
    return F.regexp_replace(F.regexp_replace(s, r"0+$", ""), r"\.$", "")


def money_text(x: Column) -> Column:
    """'$' money with ',' separators and 2 decimals, halves away from zero, sign before '$'."""
    amount = F.format_number(F.round(F.abs(x), 2), 2)
    return F.concat(F.when(x < 0, F.lit("-")).otherwise(F.lit("")), F.lit("$"), amount)


def dashboard_rows(lines: DataFrame) -> DataFrame:
    objs = export_objects(lines)
    v = F.col("v")

    def label(name: str) -> Column:
        return F.coalesce(F.try_variant_get(v, f"$.{name}", "string"), F.lit(""))

    return objs.select(
        "path",
        "line_no",
        label("order_date").alias("order_date"),
        label("channel").alias("channel"),
        label("category").alias("category"),
        count_text(coerced(v, "order_count")).alias("orders"),
        count_text(coerced(v, "units_sold")).alias("units"),
        money_text(coerced(v, "gross_sales")).alias("sales"),
        money_text(coerced(v, "avg_line_total")).alias("average"),
    )
