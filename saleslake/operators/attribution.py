"""Last-touch attribution of orders to the traffic source of a customer's web events.

This is an as-of join: for every order, the customer's latest event at or before the
order time, if it is at most seven days older. Orders and events are put in one stream per
customer and time bucket and scanned in time order, so no order is ever paired with more
than one event; the latest event of earlier buckets is carried over in a table with one
row per (customer, bucket).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LOOKBACK_SECONDS = 7 * 86400
BUCKET_SECONDS = 86400


def last_touch(
    orders: DataFrame,
    events: DataFrame,
    lookback_seconds: int = LOOKBACK_SECONDS,
    bucket_seconds: int = BUCKET_SECONDS,
) -> DataFrame:
    """``orders``: order_id, customer_id, order_at, order_value. ``events``: event_id,
    customer_id, event_ts, utm_source (de-duplicated, non-NULL customer)."""
    o = orders.select(
        "customer_id",
        F.col("order_at").alias("__ts"),
        F.lit(1).alias("__kind"),
        F.lit(None).cast("string").alias("__eid"),
        "order_id",
        "order_at",
        "order_value",
        F.lit(None).cast("struct<ts:timestamp,event_id:string,utm_source:string>").alias("__touch"),
    )
    e = events.select(
        "customer_id",
        F.col("event_ts").alias("__ts"),
        F.lit(0).alias("__kind"),
        F.col("event_id").alias("__eid"),
        F.lit(None).cast("string").alias("order_id"),
        F.lit(None).cast("timestamp").alias("order_at"),
        F.lit(None).cast("decimal(31,2)").alias("order_value"),
        F.struct(F.col("event_ts").alias("ts"), "event_id", "utm_source").alias("__touch"),
    )
    rows = o.unionByName(e).withColumn("__bucket", F.floor(F.unix_micros("__ts") / F.lit(bucket_seconds * 1_000_000)))
    order = [F.col("__ts"), F.col("__kind"), F.col("__eid")]
    running = Window.partitionBy("customer_id", "__bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("__in_bucket", F.last("__touch", ignorenulls=True).over(running))
    is_event = F.col("__kind") == 0
    per_bucket = rows.groupBy("customer_id", "__bucket").agg(
        F.max_by("__touch", F.when(is_event, F.struct("__ts", "__eid"))).alias("__bucket_last")
    )
    earlier = Window.partitionBy("customer_id").orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.select(
        "customer_id", "__bucket", F.last("__bucket_last", ignorenulls=True).over(earlier).alias("__carried")
    )
    placed = rows.where(F.col("__kind") == 1).join(carried, ["customer_id", "__bucket"], "left")
    touch = F.coalesce(F.col("__in_bucket"), F.col("__carried"))
    within = touch.isNotNull() & (
        F.unix_micros(touch["ts"]) >= F.unix_micros("order_at") - F.lit(lookback_seconds * 1_000_000)
    )
    return placed.select(
        "order_id",
        "customer_id",
        "order_at",
        "order_value",
        F.coalesce(within, F.lit(False)).alias("attributed"),
        F.when(within, touch["event_id"]).alias("touch_event_id"),
        F.when(within, touch["ts"]).alias("touch_at"),
        F.when(within, touch["utm_source"]).alias("utm_source"),
    )
