"""Streaming and incremental order jobs: silver appends, daily sales and customer value.

Order lines arrive as files (text columns as the bronze scan yields them, plus
``source_file``). Dimension snapshots are static DataFrames joined to every micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from saleslake import schemas
from saleslake.functions.dates import UTC, local_date
from saleslake.operators import enrich
from saleslake.operators.deal import deal_lines
from saleslake.sources.tables import ORDER_LINES
from saleslake.sources.zones import QUOTING
from saleslake.streaming.upsert import RangeUpsert, part_column, run_available

ORDER_LINE_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in schemas.ORDER_FIELDS]
    + [T.StructField(c, T.IntegerType()) for c in schemas.FOLDER_FIELDS]
    + [T.StructField("source_file", T.StringType())]
)
INCREMENTAL_COLUMNS = [
    "source_file",
    "order_id",
    "order_timestamp",
    "customer_id",
    "product_id",
    "quantity",
    "order_unit_price",
    "line_total",
    "order_currency",
    "category",
    "product_active",
    "loyalty_tier",
]


def order_file_stream(spark: SparkSession, root: str, fmt: str = "parquet", files_per_batch: int | None = None) -> DataFrame:
    """Order lines from files arriving below ``root``; ``fmt`` is 'parquet' or 'csv'."""
    reader = spark.readStream.schema(ORDER_LINE_SCHEMA if fmt == "parquet" else schemas.ORDERS_CSV_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if fmt == "csv":
        reader = reader.option("header", True).option("enforceSchema", False).options(**QUOTING)
        return reader.csv(root).withColumn("source_file", F.col("_metadata.file_path"))
    return reader.parquet(root).select(*ORDER_LINES)


def orders_to_silver(lines: DataFrame, customers: DataFrame, products: DataFrame, silver_path: str, checkpoint: str) -> None:
    """Enrich arriving lines and append the 22 silver columns; exactly once across restarts."""
    enriched = enrich.enrich(lines, customers, products)
    run_available(enriched.writeStream.format("parquet").option("path", silver_path).outputMode("append"), checkpoint)


def incremental_orders_enriched(
    lines: DataFrame, customers: DataFrame, products: DataFrame, silver_path: str, checkpoint: str
) -> None:
    """Enrich the order files not processed before and append them, with ``source_file``.

    The stream's checkpoint records every processed file, so a rerun adds nothing twice.
    """
    enriched = enrich.enrich(lines, customers, products, extra=["source_file"]).select(*INCREMENTAL_COLUMNS)
    run_available(enriched.writeStream.format("parquet").option("path", silver_path).outputMode("append"), checkpoint)


def daily_sales_partials(enriched: DataFrame, zone: str = UTC) -> DataFrame:
    """Per (date, channel, category, currency, order): sums and counts that merge exactly."""
    return (
        enriched.withColumn("order_date", local_date("order_timestamp", zone))
        .groupBy(*schemas.SUMMARY_KEYS, "order_id")
        .agg(
            F.sum("quantity").cast("bigint").alias("units"),
            F.sum("line_total").alias("total"),
            F.count("line_total").alias("valued_lines"),
        )
    )


def daily_sales_from_partials(partials: DataFrame) -> DataFrame:
    total = F.sum("total")
    valued = F.sum("valued_lines")
    avg = F.when(valued > 0, (total / valued.cast("decimal(20,0)")).cast("decimal(25,6)"))
    return partials.groupBy(*part_column(partials), *schemas.SUMMARY_KEYS).agg(
        F.count_distinct("order_id").alias("order_count"),
        F.sum("units").cast("bigint").alias("units_sold"),
        total.cast("decimal(31,2)").alias("gross_sales"),
        avg.alias("avg_line_total"),
    )


def daily_sales_upsert(customers: DataFrame, products: DataFrame, root: str, zone: str = UTC) -> RangeUpsert:
    """Handler keeping the daily sales summary below ``root`` current, one order date at a time."""

    def partials(batch: DataFrame) -> DataFrame:
        return daily_sales_partials(enrich.enrich(batch, customers, products), zone)

    return RangeUpsert(f"{root}/daily_sales_summary", "order_date", partials, daily_sales_from_partials, ("units", "total", "valued_lines"))


def customer_value_partials(enriched: DataFrame) -> DataFrame:
    """Per (customer, currency, order, time of the line): spend and lines, which add up exactly."""
    return (
        deal_lines(enriched.where(F.col("customer_id").isNotNull()))
        .groupBy("customer_id", "order_currency", "order_id", "order_timestamp")
        .agg(F.sum("line_total").alias("spend"), F.count(F.lit(1)).alias("lines"))
    )


def customer_value_from_partials(partials: DataFrame) -> DataFrame:
    return partials.groupBy(*part_column(partials), "customer_id", "order_currency").agg(
        F.sum("spend").cast("decimal(31,2)").alias("total_spend"),
        F.count_distinct("order_id").alias("order_count"),
        F.sum("lines").cast("bigint").alias("line_count"),
        F.min("order_timestamp").alias("first_order_at"),
        F.max("order_timestamp").alias("last_order_at"),
    )


def customer_value_upsert(customers: DataFrame, products: DataFrame, root: str) -> RangeUpsert:
    """Handler keeping customer value below ``root`` current, by ranges of customers that grow in number with them."""

    def partials(batch: DataFrame) -> DataFrame:
        return customer_value_partials(enrich.enrich(batch, customers, products))

    return RangeUpsert(f"{root}/customer_value", "customer_id", partials, customer_value_from_partials, ("spend", "lines"), hashed=True)


def run_upsert(lines: DataFrame, handler: RangeUpsert, checkpoint: str) -> None:
    run_available(lines.writeStream.foreachBatch(handler), checkpoint)
