"""Clickstream jobs over the ``web_events`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.functions import casts
from saleslake.functions.dates import month_start
from saleslake.operators import approx, attribution, events, orders, sampling
from saleslake.operators.deal import deal_lines
from saleslake.operators.enrich import type_orders
from saleslake.plans.gold import enriched_lines
from saleslake.sources import tables


def event_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.event_dedup(tables.web_events(spark, tables_dir))


def sessionize_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.sessionize(tables.web_events(spark, tables_dir)).select("event_id", "session_key", "event_ts")


def _sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.session_summary(events.sessionize(tables.web_events(spark, tables_dir)))


def session_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _sessions(spark, tables_dir)


def conversion_funnel_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.conversion_funnel_daily(_sessions(spark, tables_dir))


def cart_abandonment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.cart_abandonment(_sessions(spark, tables_dir))


def product_view_cart_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.product_view_cart_rates(tables.web_events(spark, tables_dir))


def search_term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.search_term_counts(tables.web_events(spark, tables_dir))


def page_view_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.page_view_counts(tables.web_events(spark, tables_dir))


def approx_daily_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_daily_visitors(tables.web_events(spark, tables_dir))


def approx_top_search_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_top_search_terms(tables.web_events(spark, tables_dir))


def approx_daily_order_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_daily_order_count(enriched_lines(spark, tables_dir))


def approx_line_total_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_line_total_quantiles(enriched_lines(spark, tables_dir))


SAMPLE_COLUMNS = ["order_id", "order_timestamp", "customer_id", "product_id", "quantity", "line_total", "order_currency", "category"]


def stratified_order_sample(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Bernoulli sample of enriched lines; each category is sampled at the same rate."""
    lines = enriched_lines(spark, tables_dir).select(*SAMPLE_COLUMNS)
    return sampling.bernoulli_sample(deal_lines(lines), fraction, seed)


def utm_last_touch_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    totals = orders.order_totals(tables.order_lines(spark, tables_dir)).where(F.col("customer_id").isNotNull())
    ev = (
        events.event_dedup(tables.web_events(spark, tables_dir), with_copies=False)
        .where(F.col("customer_id").isNotNull())
        .select("event_id", "customer_id", F.col("event_timestamp").alias("event_ts"), "utm_source")
    )
    return attribution.last_touch(totals.select("order_id", "customer_id", "order_at", "order_value"), ev)


def product_interest_vs_sales(spark: SparkSession, tables_dir: str, currency: str = "AUD") -> DataFrame:
    """Monthly views and cart adds per product beside units and revenue in one currency."""
    ev = events.event_dedup(tables.web_events(spark, tables_dir), with_copies=False)
    is_view = F.col("event_type") == "page_view"
    is_add = F.col("event_type") == "add_to_cart"
    product = F.when(is_view, events.viewed_product(F.col("page"))).when(is_add, F.col("product_id"))
    interest = (
        ev.withColumns({"product_id": product, "month": month_start("event_timestamp")})
        .where(F.col("product_id").isNotNull())
        .groupBy("month", "product_id")
        .agg(F.count(F.when(is_view, 1)).alias("views"), F.count(F.when(is_add, 1)).alias("cart_adds"))
    )
    sold = (
        type_orders(tables.order_lines(spark, tables_dir))
        .where((F.col("currency") == F.lit(currency)) & F.col("product_id").isNotNull())
        .withColumn("month", month_start("order_timestamp"))
        .groupBy("month", "product_id")
        .agg(
            F.sum("quantity").cast("bigint").alias("units_sold"),
            F.sum(casts.line_value("quantity", "unit_price")).alias("revenue"),
        )
    )
    both = interest.join(sold, ["month", "product_id"], "full")
    return both.select(
        "month",
        "product_id",
        F.coalesce("views", F.lit(0)).alias("views"),
        F.coalesce("cart_adds", F.lit(0)).alias("cart_adds"),
        "units_sold",
        "revenue",
    )
