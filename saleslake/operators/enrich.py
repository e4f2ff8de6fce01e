"""Bronze -> silver: type order lines and enrich them with customer and product snapshots.

Both joins are left equi-joins on exact id text, so every order line survives: unknown
and missing ids keep their own values and get NULL dimension columns, and a repeated
dimension key multiplies the line. Nothing is filtered or de-duplicated.

Scale notes. Customers grow with the business, so they are joined by a sort and never
broadcast: Spark would judge their size by the compressed columns it reads, while every
task then holds the whole table. Adaptive execution splits skewed partitions (a customer may
hold a large share of all lines) at run time. The catalogue is left to Spark's choice. Lines with a NULL id can match nothing, so they are given
a spread-out join key instead of all hashing to one partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saleslake import schemas
from saleslake.functions import casts
from saleslake.session import split_shuffles

NULL_KEY_SPREAD = 1024


def type_orders(orders: DataFrame) -> DataFrame:
    """Strictly type ``order_timestamp``, ``quantity`` and ``unit_price``; other columns stay."""
    return orders.withColumns(
        {
            "order_timestamp": casts.to_instant("order_timestamp"),
            "quantity": casts.to_quantity("quantity"),
            "unit_price": casts.to_price("unit_price"),
        }
    )


def type_products(products: DataFrame) -> DataFrame:
    """Type the catalogue price and active flag."""
    return products.withColumns(
        {"unit_price": casts.to_price("unit_price"), "active": casts.to_flag("active")}
    )


def spread_key(key: Column, *salt: Column) -> Column:
    """Join key that equals ``key`` but spreads NULL keys over many partitions.

    The join condition also requires the original key to be non-NULL, so a spread key can
    never match a dimension row.
    """
    bucket = F.pmod(F.xxhash64(*salt), F.lit(NULL_KEY_SPREAD)).cast("string")
    return F.coalesce(key, F.concat(F.lit("\u0000"), bucket))


def left_join_dimension(
    facts: DataFrame, dim: DataFrame, fact_key: str, dim_key: str, salt: list[str]
) -> DataFrame:
    """Left equi-join on exact text; NULL fact keys match nothing and do not skew the shuffle."""
    split_shuffles(facts.sparkSession)
    spread = f"__{fact_key}_join"
    facts = facts.withColumn(spread, spread_key(F.col(fact_key), *[F.col(c) for c in salt]))
    cond = (F.col(spread) == F.col(dim_key)) & F.col(fact_key).isNotNull()
    return facts.join(dim, cond, "left").drop(spread, dim_key)


def enrich(
    orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    extra: list[str] | None = None,
    typed: bool = False,
) -> DataFrame:
    """Silver ``orders_enriched``: the 22 columns, plus any ``extra`` order columns after them.

    ``orders`` holds text order lines as a CSV scan yields them (``typed=True`` when they
    are already typed).
    """
    extra = list(extra or [])
    o = orders if typed else type_orders(orders)
    o = o.select(*schemas.ORDER_FIELDS, *extra)
    c = customers.select(
        F.col("customer_id").alias("__c_id"),
        "first_name",
        "last_name",
        "email",
        "country",
        "state",
        "loyalty_tier",
    )
    p = products.select(
        F.col("product_id").alias("__p_id"),
        "sku",
        "product_name",
        "category",
        casts.to_price("unit_price").alias("product_unit_price"),
        F.col("currency").alias("product_currency"),
        casts.to_flag("active").alias("product_active"),
    )
    salt = ["order_id", "order_timestamp", "product_id"]
    joined = left_join_dimension(o, c.hint("merge"), "customer_id", "__c_id", salt)
    joined = left_join_dimension(joined, p, "product_id", "__p_id", ["order_id", "order_timestamp", "customer_id"])
    return joined.select(
        "order_id",
        "order_timestamp",
        "customer_id",
        "product_id",
        "quantity",
        F.col("unit_price").alias("order_unit_price"),
        casts.line_value("quantity", "unit_price").alias("line_total"),
        F.col("currency").alias("order_currency"),
        "payment_method",
        "channel",
        "first_name",
        "last_name",
        "email",
        "country",
        "state",
        "loyalty_tier",
        "sku",
        "product_name",
        "category",
        "product_unit_price",
        "product_currency",
        "product_active",
        *extra,
    )
