"""Silver -> gold sales aggregates over the enriched order lines.

All measures are exact. Grouping keys are compared as exact text and NULL forms its own
group. Distinct order counts use Spark's two-level distinct aggregation, which first
groups by (keys, order_id): a key holding a large share of the lines is spread by order
id before its final, tiny merge.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saleslake import schemas
from saleslake.functions.dates import UTC, local_date, month_start
from saleslake.operators.deal import deal_lines
from saleslake.operators.ranking import top_k


def _measures() -> list[Column]:
    return [
        F.count_distinct("order_id").alias("order_count"),
        F.sum("quantity").cast("bigint").alias("units_sold"),
        F.sum("line_total").alias("gross_sales"),
        F.avg("line_total").alias("avg_line_total"),
    ]


def daily_sales(enriched: DataFrame, zone: str = UTC) -> DataFrame:
    """One row per (order_date, channel, category, order_currency) with the four measures.

    ``order_date`` is the calendar date of ``order_timestamp`` in ``zone``.
    """
    return (
        deal_lines(enriched)
        .withColumn("order_date", local_date("order_timestamp", zone))
        .groupBy(*schemas.SUMMARY_KEYS)
        .agg(*_measures())
    )


def stamp_processed_at(summary: DataFrame, run_at: datetime) -> DataFrame:
    """Add the run instant, fixed once per run so every output carries the same value.

    ``run_at`` without a zone is UTC, whatever zone the process runs in.
    """
    instant = run_at if run_at.tzinfo else run_at.replace(tzinfo=timezone.utc)
    return summary.withColumn("processed_at", F.lit(instant).cast("timestamp"))


def sort_summary(summary: DataFrame) -> DataFrame:
    """Ascending by date, channel, category and currency, NULLs first."""
    return summary.orderBy(*[F.col(c).asc_nulls_first() for c in schemas.SUMMARY_KEYS])


def daily_category_revenue(enriched: DataFrame, zone: str = UTC) -> DataFrame:
    return (
        deal_lines(enriched)
        .withColumn("order_date", local_date("order_timestamp", zone))
        .groupBy("order_date", "category", "order_currency")
        .agg(
            F.sum("line_total").alias("revenue"),
            F.count(F.lit(1)).alias("line_count"),
            F.count_distinct("order_id").alias("order_count"),
        )
    )


def customer_value(enriched: DataFrame) -> DataFrame:
    """Spend, distinct orders, lines and first/last order per (customer_id, order_currency)."""
    return (
        deal_lines(enriched.where(F.col("customer_id").isNotNull()))
        .groupBy("customer_id", "order_currency")
        .agg(
            F.sum("line_total").alias("total_spend"),
            F.count_distinct("order_id").alias("order_count"),
            F.count(F.lit(1)).alias("line_count"),
            F.min("order_timestamp").alias("first_order_at"),
            F.max("order_timestamp").alias("last_order_at"),
        )
    )


def country_state_sales(enriched: DataFrame) -> DataFrame:
    return enriched.groupBy("country", "state", "order_currency").agg(
        F.count_distinct("customer_id").alias("customers"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("line_total").alias("sales"),
    )


def loyalty_tier_sales(enriched: DataFrame, zone: str = UTC) -> DataFrame:
    grouped = (
        enriched.withColumns(
            {"month": month_start("order_timestamp", zone), "tier": F.lower(F.trim("loyalty_tier"))}
        )
        .groupBy("month", "tier", "order_currency")
        .agg(
            F.count_distinct("customer_id").alias("customers"),
            F.count_distinct("order_id").alias("orders"),
            F.sum("line_total").alias("sales"),
        )
    )
    aov = F.when(F.col("orders") > 0, F.round(F.col("sales") / F.col("orders"), 2))
    return grouped.withColumn("avg_order_value", aov.cast("decimal(31,2)"))


def monthly_category_revenue(enriched: DataFrame, zone: str = UTC) -> DataFrame:
    grouped = (
        enriched.withColumn("month", month_start("order_timestamp", zone))
        .groupBy("month", "category", "order_currency")
        .agg(F.sum("line_total").alias("revenue"), F.sum("quantity").cast("bigint").alias("units"))
    )
    w = Window.partitionBy("month", "order_currency")
    total = F.sum("revenue").over(w)
    share = F.when(total != 0, F.col("revenue").cast("double") / total.cast("double"))
    return grouped.withColumn("share", share)


def category_share_of_day(daily_revenue: DataFrame) -> DataFrame:
    """Share of each category in its day's revenue per currency, and its dense rank."""
    w = Window.partitionBy("order_date", "order_currency")
    total = F.sum("revenue").over(w)
    share = F.when((total != 0) & F.col("revenue").isNotNull(), F.col("revenue").cast("double") / total.cast("double"))
    rank = F.dense_rank().over(w.orderBy(F.col("revenue").desc_nulls_last()))
    return daily_revenue.select(
        "order_date",
        "order_currency",
        "category",
        "revenue",
        share.alias("share"),
        rank.cast("int").alias("rank"),
    )


def running_revenue_by_currency(enriched: DataFrame, zone: str = UTC) -> DataFrame:
    daily = (
        enriched.withColumn("order_date", local_date("order_timestamp", zone))
        .groupBy("order_currency", "order_date")
        .agg(F.coalesce(F.sum("line_total"), F.lit(0)).cast("decimal(31,2)").alias("revenue"))
    )
    w = Window.partitionBy("order_currency").orderBy("order_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("running_revenue", F.sum("revenue").over(w).cast("decimal(38,2)"))


def rolling_7day_category_revenue(enriched: DataFrame, zone: str = UTC) -> DataFrame:
    daily = (
        enriched.withColumn("order_date", local_date("order_timestamp", zone))
        .groupBy("category", "order_currency", "order_date")
        .agg(F.coalesce(F.sum("line_total"), F.lit(0)).cast("decimal(31,2)").alias("revenue"))
    )
    day_no = F.unix_date("order_date")
    w = (
        Window.partitionBy("category", "order_currency")
        .orderBy(day_no)
        .rangeBetween(-6, 0)
    )
    return daily.withColumn("rolling_7d", F.sum("revenue").over(w).cast("decimal(38,2)"))


ROLLUP_LEVELS = [
    ("month_channel_category", ["month", "channel", "category"]),
    ("month_channel", ["month", "channel"]),
    ("month_category", ["month", "category"]),
    ("month", ["month"]),
    ("all", []),
]


def sales_rollup(enriched: DataFrame, zone: str = UTC) -> DataFrame:
    """Totals at several grouping levels in one aggregation (grouping sets), per currency."""
    dims = ["month", "channel", "category"]
    lines = deal_lines(enriched).withColumn("month", month_start("order_timestamp", zone))
    sets = [[F.col(c) for c in cols] + [F.col("order_currency")] for _, cols in ROLLUP_LEVELS]
    grouped = lines.groupingSets(sets, *[F.col(c) for c in dims], F.col("order_currency")).agg(
        F.sum("line_total").alias("sales"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.count_distinct("order_id").alias("orders"),
        F.grouping_id().alias("__gid"),
    )
    level = None
    for name, cols in ROLLUP_LEVELS:
        gid = sum(1 << (len(dims) - i) for i, c in enumerate(dims) if c not in cols)
        cond = F.col("__gid") == gid
        level = F.when(cond, F.lit(name)) if level is None else level.when(cond, F.lit(name))
    return grouped.select(
        level.alias("level"), "month", "channel", "category", "order_currency", "sales", "units", "orders"
    )


def true_order_totals(enriched: DataFrame, zone: str = UTC) -> DataFrame:
    """True distinct orders per currency beside the dashboard's sum of per-group counts.

    Lines are grouped once by summary group and order. An order counts once for each group
    it appears in on the dashboard, and once for its currency in truth.
    """
    dated = deal_lines(enriched).withColumn("order_date", local_date("order_timestamp", zone))
    per_order = dated.groupBy(*schemas.SUMMARY_KEYS, "order_id").agg(F.sum("quantity").alias("units"), F.sum("line_total").alias("sales"))
    return per_order.groupBy("order_currency").agg(
        F.count_distinct("order_id").alias("distinct_orders"),
        F.count("order_id").alias("dashboard_orders"),
        F.sum("units").cast("bigint").alias("units"),
        F.sum("sales").cast("decimal(38,2)").alias("sales"),
    )


def inactive_product_sales(enriched: DataFrame) -> DataFrame:
    return (
        enriched.where(F.col("product_active") == F.lit(False))
        .groupBy("product_id", "order_currency")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("quantity").cast("bigint").alias("units"),
            F.sum("line_total").alias("sales"),
            F.min("order_timestamp").alias("first_order_at"),
            F.max("order_timestamp").alias("last_order_at"),
        )
    )


def top_products_per_category(enriched: DataFrame, k: int = 10, zone: str = UTC) -> DataFrame:
    per_product = (
        enriched.where(F.col("product_id").isNotNull())
        .withColumn("month", month_start("order_timestamp", zone))
        .groupBy("month", "category", "order_currency", "product_id")
        .agg(F.sum("line_total").alias("revenue"), F.sum("quantity").cast("bigint").alias("units"))
    )
    order = [F.coalesce("revenue", F.lit(0)).desc(), F.col("product_id").asc()]
    ranked = top_k(per_product, ["month", "category", "order_currency"], order, k, bucket_cols=["product_id"])
    return ranked.select(
        "month", "category", "order_currency", F.col("rank").cast("int").alias("rank"), "product_id", "revenue", "units"
    )
