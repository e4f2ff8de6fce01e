"""Data-quality reports on bronze order lines and dimension snapshots.

Each report is an aggregate or a join at key granularity, computed before any fan-out:
order lines are grouped per id first, so a very frequent id costs one partial aggregate
row per task rather than a skewed join partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslake import schemas
from saleslake.functions import casts
from saleslake.functions.dates import folder_date, local_date
from saleslake.operators.enrich import type_orders


def late_order_lines(orders: DataFrame) -> DataFrame:
    """Lines whose folder date differs from the UTC date of their order time."""
    typed = orders.withColumn("__ts", casts.to_instant("order_timestamp")).where(F.col("__ts").isNotNull())
    dated = typed.withColumns({"order_date": local_date("__ts"), "folder_date": folder_date()})
    return dated.where(F.col("order_date") != F.col("folder_date")).select(
        "order_id",
        "source_file",
        "product_id",
        "order_date",
        "folder_date",
        F.datediff("folder_date", "order_date").cast("int").alias("days_late"),
    )


def duplicate_order_lines(orders: DataFrame) -> DataFrame:
    """Groups of lines equal in all nine order fields (NULL equals NULL), with two or more rows."""
    return (
        orders.groupBy(*schemas.ORDER_FIELDS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def _duplicate_keys(df: DataFrame, key: str, dimension: str) -> DataFrame:
    return (
        df.groupBy(F.col(key).alias("id"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(F.struct(*df.columns)).alias("distinct_rows"),
        )
        .where(F.col("rows") >= 2)
        .select(F.lit(dimension).alias("dimension"), "id", "rows", "distinct_rows", (F.col("distinct_rows") > 1).alias("conflicting"))
    )


def duplicate_dimension_keys(customers: DataFrame, products: DataFrame) -> DataFrame:
    return _duplicate_keys(customers, "customer_id", "customer").unionByName(
        _duplicate_keys(products, "product_id", "product")
    )


def _orphans(typed: DataFrame, key: str, dim: DataFrame, dim_key: str, dimension: str) -> DataFrame:
    per_id = (
        typed.where(F.col(key).isNotNull())
        .groupBy(F.col(key).alias("id"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("order_id").alias("orders"),
            F.sum(casts.line_value("quantity", "unit_price")).alias("sales"),
        )
    )
    known = dim.select(F.col(dim_key).alias("id")).where(F.col("id").isNotNull())
    return per_id.join(known, "id", "left_anti").select(
        F.lit(dimension).alias("dimension"), "id", "lines", "orders", "sales"
    )


def orphan_order_keys(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    typed = type_orders(orders)
    return _orphans(typed, "customer_id", customers, "customer_id", "customer").unionByName(
        _orphans(typed, "product_id", products, "product_id", "product")
    )


def price_mismatch_lines(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Lines whose order price differs from a catalogue row's price for the same product."""
    o = orders.select(
        "order_id", "source_file", "product_id", casts.to_price("unit_price").alias("order_price")
    ).where(F.col("order_price").isNotNull() & F.col("product_id").isNotNull())
    p = products.select(
        F.col("product_id").alias("__pid"), casts.to_price("unit_price").alias("catalog_price")
    ).where(F.col("catalog_price").isNotNull())
    joined = o.join(p, o["product_id"] == p["__pid"]).where(F.col("order_price") != F.col("catalog_price"))
    diff = (F.col("order_price") - F.col("catalog_price")).cast("decimal(11,2)")
    pct = F.round(F.try_divide(diff, F.col("catalog_price")), 4).cast("decimal(12,4)")
    return joined.select(
        "order_id", "source_file", "product_id", "order_price", "catalog_price", diff.alias("difference"), pct.alias("pct")
    )
