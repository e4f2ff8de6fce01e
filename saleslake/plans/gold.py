"""Gold jobs over the lake's tables: enrichment, daily sales and the sales reports.

Each function takes ``(spark, tables_dir)`` and reads ``order_lines``,
``customer_master`` and ``product_catalog`` as the bronze scans yield them.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.functions.dates import UTC
from saleslake.operators import enrich, order_sets, sales
from saleslake.plans import lake as lake_jobs
from saleslake.session import work_dir
from saleslake.sources import tables, versions

# Fixed run instant used when a caller does not pass one, so repeated runs compare equal.
DEFAULT_RUN_AT = datetime(2026, 7, 1, 3, 0, 0)


def enriched_lines(spark: SparkSession, tables_dir: str, extra: list[str] | None = None) -> DataFrame:
    """Silver ``orders_enriched`` computed from the bronze tables (not written)."""
    return enrich.enrich(
        tables.order_lines(spark, tables_dir),
        tables.customer_master(spark, tables_dir),
        tables.product_catalog(spark, tables_dir),
        extra=extra,
    )


def bronze_to_silver_orders(spark: SparkSession, tables_dir: str, silver_path: str | None = None) -> DataFrame:
    """Enrich the bronze order lines and replace silver ``orders_enriched``; return it."""
    silver_path = silver_path or f"{work_dir(spark, 'silver')}/orders_enriched"
    return versions.replace(enriched_lines(spark, tables_dir), silver_path)


def silver_to_gold_sales(
    spark: SparkSession,
    tables_dir: str,
    run_at: datetime = DEFAULT_RUN_AT,
    zone: str = UTC,
    lake_root: str | None = None,
) -> DataFrame:
    """Bronze -> silver -> gold: writes silver, the gold summary and its sorted JSON export."""
    lake = lake_jobs.Lake.under(lake_root or work_dir(spark, "lake"))
    versions.replace(enriched_lines(spark, tables_dir), lake.orders_enriched)
    return lake_jobs.silver_to_gold(spark, lake, run_at=run_at, zone=zone)


def daily_sales_summary(spark: SparkSession, tables_dir: str, zone: str = UTC) -> DataFrame:
    """The daily sales summary computed in one plan, without writes or run stamp."""
    return sales.daily_sales(enriched_lines(spark, tables_dir), zone)


def daily_sales_in_zone(spark: SparkSession, tables_dir: str, zone: str = "Australia/Sydney") -> DataFrame:
    """Daily sales with order dates taken in a business time zone."""
    return sales.daily_sales(enriched_lines(spark, tables_dir), zone)


def monthly_order_counts(spark: SparkSession, tables_dir: str, gold_root: str | None = None) -> DataFrame:
    """Distinct orders per month, channel and currency, counted from the stored order sets of the daily groups."""
    sets = _write_gold(spark, order_sets.order_sets(enriched_lines(spark, tables_dir)), "order_sets", gold_root)
    return order_sets.count_orders(sets, F.trunc("order_date", "month").alias("month"), "channel", "order_currency")


def _write_gold(spark: SparkSession, df: DataFrame, name: str, gold_root: str | None) -> DataFrame:
    path = f"{(gold_root or work_dir(spark, 'gold')).rstrip('/')}/{name}"
    return versions.replace(df, path)


def daily_category_revenue(spark: SparkSession, tables_dir: str, gold_root: str | None = None) -> DataFrame:
    df = sales.daily_category_revenue(enriched_lines(spark, tables_dir))
    return _write_gold(spark, df, "daily_category_revenue", gold_root)


def customer_value(spark: SparkSession, tables_dir: str, gold_root: str | None = None) -> DataFrame:
    df = sales.customer_value(enriched_lines(spark, tables_dir))
    return _write_gold(spark, df, "customer_value", gold_root)


def country_state_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.country_state_sales(enriched_lines(spark, tables_dir))


def loyalty_tier_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.loyalty_tier_sales(enriched_lines(spark, tables_dir))


def monthly_category_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.monthly_category_revenue(enriched_lines(spark, tables_dir))


def category_share_of_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.category_share_of_day(sales.daily_category_revenue(enriched_lines(spark, tables_dir)))


def running_revenue_by_currency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.running_revenue_by_currency(enriched_lines(spark, tables_dir))


def rolling_7day_category_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.rolling_7day_category_revenue(enriched_lines(spark, tables_dir))


def sales_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.sales_rollup(enriched_lines(spark, tables_dir))


def true_order_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.true_order_totals(enriched_lines(spark, tables_dir))


def inactive_product_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.inactive_product_sales(enriched_lines(spark, tables_dir))


def top_products_per_category(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return sales.top_products_per_category(enriched_lines(spark, tables_dir), k)
