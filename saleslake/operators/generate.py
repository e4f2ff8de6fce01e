"""Seeded synthetic order lines for load tests, drawn from real customers and products.

Rows are numbered 1..N with ``spark.range`` and every choice is a hash of (seed, field,
row number), so the same inputs give the same rows whatever the partitioning. Choices
pick an index into a pool (distinct customer ids; active catalogue rows with an id and a
price) whose rows are numbered in a fixed order by a distributed sort.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake import schemas
from saleslake.functions.text import strip
from saleslake.operators.ranking import positions

# Value pools of generated lines.
PAYMENT_METHODS = ["card", "paypal"]
CHANNELS = ["web", "mobile", "store"]
MIN_QUANTITY, MAX_QUANTITY = 1, 4
CURRENCY = "AUD"


def draw(seed: int, name: str, n: Column | int) -> Column:
    """A uniform integer in [0, n) from (seed, field name, row number)."""
    h = F.xxhash64(F.lit(seed), F.lit(name), F.col("i"))
    return F.pmod(h, n if isinstance(n, Column) else F.lit(n))


def pick(seed: int, name: str, values: list[str]) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), (draw(seed, name, len(values)) + 1).cast("int"))


def _pool(df: DataFrame, order: list[str], name: str) -> DataFrame:
    ranked = positions(df, [], [F.col(c).asc_nulls_first() for c in order], position_col=f"__{name}_idx", size_col=f"__{name}_n")
    return ranked.withColumn(f"__{name}_idx", F.col(f"__{name}_idx") - 1)


def customer_pool(customers: DataFrame) -> DataFrame:
    ids = customers.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    return _pool(ids, ["customer_id"], "c")


def product_pool(products: DataFrame) -> DataFrame:
    active = products.where(
        F.col("product_id").isNotNull() & F.col("unit_price").isNotNull() & (F.lower(strip("active")) == "true")
    ).select("product_id", "unit_price")
    return _pool(active, ["product_id", "unit_price"], "p")


def generate_orders(
    spark: SparkSession, customers: DataFrame, products: DataFrame, n: int, seed: int, run_at: datetime
) -> DataFrame:
    """``n`` (at least 1) text order lines stamped with the run instant ``run_at`` (UTC)."""
    if n < 1:
        raise ValueError("row count must be at least 1")
    batch = run_at.strftime("%Y%m%d%H%M%S")
    stamp = run_at.strftime("%Y-%m-%dT%H:%M:%S.%fZ")
    cpool = customer_pool(customers)
    ppool = product_pool(products)
    c_n = cpool.select("__c_n").first()
    p_n = ppool.select("__p_n").first()
    if c_n is None or p_n is None:
        raise ValueError("no customers or no active products to draw from")
    rows = spark.range(1, n + 1).withColumnRenamed("id", "i")
    rows = rows.withColumns(
        {"__c_idx": draw(seed, "customer", F.lit(c_n[0])), "__p_idx": draw(seed, "product", F.lit(p_n[0]))}
    )
    rows = rows.join(cpool.select("__c_idx", "customer_id"), "__c_idx").join(
        ppool.select("__p_idx", "product_id", "unit_price"), "__p_idx"
    )
    quantity = (draw(seed, "quantity", MAX_QUANTITY - MIN_QUANTITY + 1) + MIN_QUANTITY).cast("string")
    out = rows.select(
        F.concat(F.lit(f"ORD-{batch}-"), F.format_string("%04d", F.col("i"))).alias("order_id"),
        F.lit(stamp).alias("order_timestamp"),
        "customer_id",
        "product_id",
        quantity.alias("quantity"),
        "unit_price",
        F.lit(CURRENCY).alias("currency"),
        pick(seed, "payment_method", PAYMENT_METHODS).alias("payment_method"),
        pick(seed, "channel", CHANNELS).alias("channel"),
    )
    return out.select(*schemas.ORDER_FIELDS)
