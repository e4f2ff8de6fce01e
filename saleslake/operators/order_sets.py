"""Exact distinct orders of any group, from bitmaps stored for the finest groups.

Counts of distinct orders can't be added up, as an order has lines in several groups. Each order
therefore gets a number, and each daily sales group keeps the numbers of its orders as bitmaps of
32,768 bits. Bitmaps of several groups are merged bit by bit, so months, channels or the whole
lake are counted without reading an order line.

Orders are numbered by their first date, so a day's orders share few bitmaps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saleslake import schemas
from saleslake.functions.dates import UTC, local_date
from saleslake.operators.ranking import positions


def order_sets(enriched: DataFrame, zone: str = UTC) -> DataFrame:
    """``bucket`` and ``orders`` (a bitmap) for each daily sales group. Lines without an order id are left out."""
    dated = enriched.where(F.col("order_id").isNotNull()).withColumn("order_date", local_date("order_timestamp", zone))
    members = dated.select(*schemas.SUMMARY_KEYS, "order_id").distinct()
    first = members.groupBy("order_id").agg(F.min("order_date").alias("first_date"))
    numbers = positions(first, [], [F.col("first_date").asc_nulls_first(), F.col("order_id")], "number").select("order_id", "number")
    bits = members.join(numbers, "order_id").withColumn("bucket", F.bitmap_bucket_number("number"))
    return bits.groupBy(*schemas.SUMMARY_KEYS, "bucket").agg(F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("orders"))


def count_orders(sets: DataFrame, *by: Column | str) -> DataFrame:
    """``order_count``: distinct orders for each value of ``by``, which are columns made from the group's keys."""
    keys = [F.col(c) if isinstance(c, str) else c for c in by]
    rows = sets.select(*keys, "bucket", "orders")
    names = rows.columns[:-2]
    merged = rows.groupBy(*names, "bucket").agg(F.bitmap_count(F.bitmap_or_agg("orders")).alias("n"))
    return merged.groupBy(*names).agg(F.sum("n").alias("order_count"))
