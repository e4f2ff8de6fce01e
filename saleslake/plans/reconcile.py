"""Compare bronze, silver and gold after a run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.functions import casts
from saleslake.functions.dates import local_date
from saleslake.operators.enrich import left_join_dimension, type_orders
from saleslake.plans import gold
from saleslake.plans.lake import Lake
from saleslake.session import work_dir
from saleslake.sources import tables, versions

COUNTS = ["bronze_lines", "silver_lines", "unmatched_customers", "unmatched_products"]
SALES = ["bronze_sales", "silver_sales", "gold_sales"]


def _matched(lines: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Add ``found_<key>``: true where the dimension has the line's id, else NULL."""
    known = dimension.select(F.col(key).alias("__id")).where("__id is not null").distinct()
    return left_join_dimension(lines, known.withColumn(f"found_{key}", F.lit(True)), key, "__id", ["order_id", "order_timestamp"])


def reconcile(orders: DataFrame, customers: DataFrame, products: DataFrame, silver: DataFrame, summary: DataFrame) -> DataFrame:
    """One row per (order_date, currency) of any zone, with its lines and sales in each.

    Every zone is reduced to one row per day and currency first, so only small tables meet.
    """
    lines = _matched(_matched(type_orders(orders), customers, "customer_id"), products, "product_id")
    day = local_date("order_timestamp").alias("order_date")
    bronze = lines.groupBy(day, "currency").agg(
        F.count(F.lit(1)).alias("bronze_lines"),
        F.sum(casts.line_value("quantity", "unit_price")).alias("bronze_sales"),
        F.count_if(F.col("found_customer_id").isNull()).alias("unmatched_customers"),
        F.count_if(F.col("found_product_id").isNull()).alias("unmatched_products"),
    )
    enriched = silver.groupBy(day, F.col("order_currency").alias("currency")).agg(
        F.count(F.lit(1)).alias("silver_lines"), F.sum("line_total").alias("silver_sales")
    )
    sold = summary.groupBy("order_date", F.col("order_currency").alias("currency")).agg(F.sum("gross_sales").alias("gold_sales"))
    zones = bronze.unionByName(enriched, allowMissingColumns=True).unionByName(sold, allowMissingColumns=True)
    merged = zones.groupBy("order_date", "currency").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in COUNTS],
        *[F.sum(c).cast("decimal(31,2)").alias(c) for c in SALES],
    )
    equal = F.col("bronze_sales").eqNullSafe(F.col("silver_sales")) & F.col("silver_sales").eqNullSafe(F.col("gold_sales"))
    return merged.select(
        "order_date", "currency", "bronze_lines", "silver_lines", *SALES, "unmatched_customers", "unmatched_products",
        ((F.col("silver_lines") == F.col("bronze_lines")) & equal).alias("balanced"),
    )


def zone_reconciliation(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """Run bronze to gold, then compare the written silver and gold tables with bronze."""
    root = lake_root or work_dir(spark, "reconciliation")
    gold.silver_to_gold_sales(spark, tables_dir, lake_root=root)
    lake = Lake.under(root)
    return reconcile(
        tables.order_lines(spark, tables_dir),
        tables.customer_master(spark, tables_dir),
        tables.product_catalog(spark, tables_dir),
        versions.read(spark, lake.orders_enriched),
        versions.read(spark, lake.daily_sales_summary),
    )
