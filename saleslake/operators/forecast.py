"""Daily revenue forecast per product category and currency.

A seasonal-mean model: the forecast for a future day is the mean revenue of the same
weekday over the last ``weeks`` weeks of history (days without sales count as zero),
with a band of one standard deviation. Series are short (one row per day), so each
series' history is small however many order lines it summarises.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslake.functions import casts
from saleslake.functions.dates import local_date
from saleslake.operators.enrich import left_join_dimension, type_orders

HORIZON_DAYS = 28
HISTORY_WEEKS = 8


def daily_category_series(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue per (category, currency, date) with every day from first to last sale filled.

    Each product id takes one category (the smallest, when the catalogue repeats an id),
    so repeated catalogue rows do not multiply revenue.
    """
    cats = products.groupBy(F.col("product_id").alias("__pid")).agg(F.min("category").alias("category"))
    typed = type_orders(orders).select("order_id", "order_timestamp", "product_id", "quantity", "unit_price", "currency")
    lines = left_join_dimension(typed, cats, "product_id", "__pid", ["order_id", "order_timestamp"])
    daily = (
        lines.where(F.col("order_timestamp").isNotNull())
        .withColumn("order_date", local_date("order_timestamp"))
        .groupBy("category", "currency", "order_date")
        .agg(F.coalesce(F.sum(casts.line_value("quantity", "unit_price")), F.lit(0)).alias("revenue"))
    )
    span = daily.groupBy("category", "currency").agg(F.min("order_date").alias("__lo"), F.max("order_date").alias("__hi"))
    last = daily.agg(F.max("order_date")).first()[0]
    spine = span.select("category", "currency", F.explode(F.sequence("__lo", F.lit(last))).alias("order_date"))
    keys = ["category", "currency", "order_date"]
    d = daily.select(*[F.col(c).alias(f"__{c}") for c in keys], "revenue")
    joined = spine.join(d, [spine[c].eqNullSafe(d[f"__{c}"]) for c in keys], "left")
    return joined.select(*keys, F.coalesce("revenue", F.lit(0)).cast("decimal(31,2)").alias("revenue"))


def seasonal_forecast(series: DataFrame, horizon: int = HORIZON_DAYS, weeks: int = HISTORY_WEEKS) -> DataFrame:
    last = series.agg(F.max("order_date")).first()[0]
    history = series.where(F.col("order_date") > F.date_sub(F.lit(last), 7 * weeks)).withColumn(
        "weekday", F.weekday("order_date")
    )
    profile = history.groupBy("category", "currency", "weekday").agg(
        F.avg(F.col("revenue").cast("double")).alias("mean"),
        F.coalesce(F.stddev_samp(F.col("revenue").cast("double")), F.lit(0.0)).alias("sd"),
        F.count(F.lit(1)).alias("weeks_used"),
    )
    future = profile.select("category", "currency").distinct().select(
        "category", "currency", F.explode(F.sequence(F.date_add(F.lit(last), 1), F.date_add(F.lit(last), horizon))).alias("forecast_date")
    ).withColumn("weekday", F.weekday("forecast_date"))
    keys = ["category", "currency", "weekday"]
    p = profile.select(*[F.col(c).alias(f"__{c}") for c in keys], "mean", "sd", "weeks_used")
    out = future.join(p, [future[c].eqNullSafe(p[f"__{c}"]) for c in keys])
    return out.select(
        "category",
        F.col("currency").alias("order_currency"),
        "forecast_date",
        F.col("mean").cast("decimal(31,2)").alias("forecast_revenue"),
        F.greatest(F.col("mean") - F.col("sd"), F.lit(0.0)).cast("decimal(31,2)").alias("lower"),
        (F.col("mean") + F.col("sd")).cast("decimal(31,2)").alias("upper"),
        F.col("weeks_used").cast("int").alias("weeks_used"),
    )
