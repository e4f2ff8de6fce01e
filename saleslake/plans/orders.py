"""Order-level and customer-level jobs over the lake's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from saleslake.operators import customers, orders, sales
from saleslake.plans.gold import customer_value, enriched_lines
from saleslake.sources import tables


def order_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders.order_totals(tables.order_lines(spark, tables_dir))


def hourly_sales_profile(spark: SparkSession, tables_dir: str, zone: str = "Australia/Sydney") -> DataFrame:
    return orders.hourly_sales_profile(tables.order_lines(spark, tables_dir), zone)


def payment_method_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders.payment_method_mix(tables.order_lines(spark, tables_dir))


def new_vs_returning_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders.new_vs_returning_daily(tables.order_lines(spark, tables_dir))


def monthly_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders.monthly_cohort_retention(tables.order_lines(spark, tables_dir))


def basket_product_pairs(spark: SparkSession, tables_dir: str, min_orders: int = 5) -> DataFrame:
    return orders.basket_product_pairs(tables.order_lines(spark, tables_dir), min_orders)


def customer_rfm_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores from the written ``customer_value`` table, so the enrichment runs once."""
    return customers.customer_rfm_scores(customer_value(spark, tables_dir))


def top_customers_by_spend(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    value = sales.customer_value(enriched_lines(spark, tables_dir))
    return customers.top_customers_by_spend(value, tables.customer_master(spark, tables_dir), k)


def customer_identity_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.customer_identity_groups(tables.customer_master(spark, tables_dir))
