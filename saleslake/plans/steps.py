"""Single steps of the zone jobs, each runnable on its own over the lake's tables.

The bronze -> silver -> gold jobs are compositions of these steps; running one alone is
useful to inspect an intermediate result (typed lines, one join, one measure, the sorted
export order) at full scale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake import schemas
from saleslake.functions import casts
from saleslake.functions.dates import UTC, local_date
from saleslake.operators import dashboard, enrich, ranking, sales
from saleslake.plans import lake as lake_jobs
from saleslake.plans.gold import DEFAULT_RUN_AT, enriched_lines
from saleslake.session import work_dir
from saleslake.sources import tables, versions
from saleslake.sources.summary_json import read_export_lines


def cast_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines with ``order_timestamp``, ``quantity`` and ``unit_price`` typed strictly."""
    return enrich.type_orders(tables.order_lines(spark, tables_dir))


def cast_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalogue with ``unit_price`` as decimal(10,2) and ``active`` as boolean."""
    return enrich.type_products(tables.product_catalog(spark, tables_dir))


def line_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed order lines with quantity times the order's own unit price."""
    typed = cast_orders(spark, tables_dir)
    return typed.withColumn("line_total", casts.line_value("quantity", "unit_price"))


def join_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed order lines left-joined to the customer snapshot on exact id text."""
    c = tables.customer_master(spark, tables_dir).select(
        F.col("customer_id").alias("__c_id"), "first_name", "last_name", "email", "country", "state", "loyalty_tier"
    )
    return enrich.left_join_dimension(cast_orders(spark, tables_dir), c.hint("merge"), "customer_id", "__c_id", ["order_id", "product_id"])


def join_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed order lines left-joined to the typed catalogue on exact id text."""
    p = cast_products(spark, tables_dir).select(
        F.col("product_id").alias("__p_id"),
        "sku",
        "product_name",
        "category",
        F.col("unit_price").alias("product_unit_price"),
        F.col("currency").alias("product_currency"),
        F.col("active").alias("product_active"),
    )
    return enrich.left_join_dimension(cast_orders(spark, tables_dir), p, "product_id", "__p_id", ["order_id", "customer_id"])


def order_date(spark: SparkSession, tables_dir: str, zone: str = UTC) -> DataFrame:
    """Enriched lines with the calendar date of the order in ``zone``."""
    return enriched_lines(spark, tables_dir).withColumn("order_date", local_date("order_timestamp", zone))


def group_daily_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.daily_sales(enriched_lines(spark, tables_dir))


def _measure(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return group_daily_sales(spark, tables_dir).select(*schemas.SUMMARY_KEYS, name)


def order_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _measure(spark, tables_dir, "order_count")


def units_sold(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _measure(spark, tables_dir, "units_sold")


def gross_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _measure(spark, tables_dir, "gross_sales")


def avg_line_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _measure(spark, tables_dir, "avg_line_total")


def stamp_processed_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.stamp_processed_at(group_daily_sales(spark, tables_dir), DEFAULT_RUN_AT)


def sort_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The summary with each row's 1-based position in the export order."""
    keys = [F.col(c).asc_nulls_first() for c in schemas.SUMMARY_KEYS]
    ranked = ranking.positions(group_daily_sales(spark, tables_dir), [], keys, size_col="__n")
    return ranked.drop("__n")


def sink_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace silver ``orders_enriched`` with the enriched lines; return the written table."""
    path = f"{work_dir(spark, 'silver')}/orders_enriched"
    return versions.replace(enriched_lines(spark, tables_dir), path)


def scan_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver read back with its declared schema."""
    path = f"{work_dir(spark, 'silver')}/orders_enriched"
    versions.replace(enriched_lines(spark, tables_dir), path)
    return versions.read(spark, path, schemas.ENRICHED_SCHEMA)


def sink_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace gold ``daily_sales_summary``; return the written table."""
    path = f"{work_dir(spark, 'gold')}/daily_sales_summary"
    return versions.replace(stamp_processed_at(spark, tables_dir), path)


def export_summary_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the sorted JSON Lines export and return its lines, in file order, as written."""
    root = lake_jobs.Lake.under(work_dir(spark, "lake"))
    lake_jobs.write_export(sink_gold(spark, tables_dir), root.summary_export)
    return read_export_lines(spark, root.summary_export, relative_to=root.gold)


def summary_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of objects in the dashboard export."""
    return dashboard.dashboard_totals(tables.summary_exports(spark, tables_dir)).select("summary_rows")
