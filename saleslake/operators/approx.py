"""Approximate aggregates for cheap refreshes at scale.

Distinct counts use mergeable HLL sketches (``hll_sketch_agg``), which are exact for small
sets and stay within a small relative error for large ones; quantiles use Spark's
percentile sketch with a fixed rank accuracy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslake import schemas
from saleslake.functions.dates import UTC, local_date, month_start
from saleslake.operators.events import search_events
from saleslake.operators.ranking import top_k

HLL_LG_K = 14
QUANTILE_ACCURACY = 10_000


def approx_distinct(c: str):
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(c), F.lit(HLL_LG_K))).cast("bigint")


def approx_daily_visitors(events: DataFrame, zone: str = UTC) -> DataFrame:
    return (
        events.withColumn("event_date", local_date(F.to_timestamp("event_timestamp"), zone))
        .groupBy("event_date")
        .agg(
            approx_distinct("customer_id").alias("visitors"),
            approx_distinct("session_id").alias("sessions"),
            F.count(F.lit(1)).alias("events"),
        )
    )


def approx_daily_order_count(enriched: DataFrame, zone: str = UTC) -> DataFrame:
    return (
        enriched.withColumn("order_date", local_date("order_timestamp", zone))
        .groupBy(*schemas.SUMMARY_KEYS)
        .agg(
            approx_distinct("order_id").alias("approx_order_count"),
            F.sum("quantity").cast("bigint").alias("units_sold"),
            F.sum("line_total").alias("gross_sales"),
            F.avg("line_total").alias("avg_line_total"),
        )
    )


def approx_line_total_quantiles(enriched: DataFrame) -> DataFrame:
    q = F.percentile_approx("line_total", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    out = (
        enriched.where(F.col("line_total").isNotNull())
        .groupBy("category", "order_currency")
        .agg(F.count(F.lit(1)).alias("lines"), F.avg("line_total").cast("double").alias("mean"), q.alias("__q"))
    )
    return out.select(
        "category",
        "order_currency",
        "lines",
        "mean",
        *[F.col("__q")[i].cast("double").alias(name) for i, name in enumerate(["p50", "p90", "p99"])],
    )


def approx_top_search_terms(events: DataFrame, k: int = 20, zone: str = UTC) -> DataFrame:
    """Top ``k`` search terms per month in one aggregation pass; counts are exact."""
    counts = (
        search_events(events)
        .withColumn("month", month_start("event_timestamp", zone))
        .groupBy("month", "term")
        .agg(F.count(F.lit(1)).alias("searches"))
    )
    ranked = top_k(counts, ["month"], [F.col("searches").desc(), F.col("term").asc()], k, bucket_cols=["term"])
    return ranked.select("month", F.col("rank").cast("int").alias("rank"), "term", "searches")
