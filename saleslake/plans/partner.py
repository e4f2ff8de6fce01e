"""Partner order batches from landing to gold."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake import schemas
from saleslake.operators.enrich import enrich, type_orders
from saleslake.plans import lake as lake_jobs
from saleslake.plans.gold import DEFAULT_RUN_AT
from saleslake.plans.quality import write_landing
from saleslake.session import work_dir
from saleslake.sources import tables, versions
from saleslake.streaming.upsert import overwrite_partitions


def partner_orders_to_gold(
    spark: SparkSession, tables_dir: str, lake_root: str | None = None, run_at: datetime = DEFAULT_RUN_AT
) -> DataFrame:
    """Clean landed batches, add accepted lines to bronze, and refresh silver and daily sales.

    Bronze ``partner_orders`` has one folder per landed file, and a batch replaces its own
    folder. So a rerun adds nothing twice, and batches of earlier runs stay.
    """
    lake = lake_jobs.Lake.under(lake_root or work_dir(spark, "partner-orders"))
    landing = f"{lake.bronze}/landing"
    write_landing(tables.order_landing(spark, tables_dir), landing)
    accepted = spark.read.parquet(f"{landing}/orders_clean").withColumnRenamed("order_ts", "order_timestamp")
    partner = f"{lake.bronze}/partner_orders"
    overwrite_partitions(accepted.select(*schemas.ORDER_FIELDS, F.col("source_file")), partner, ["source_file"])
    own = type_orders(tables.order_lines(spark, tables_dir)).select(*schemas.ORDER_FIELDS)
    added = spark.read.schema(own.schema).parquet(partner).select(*own.columns)
    customers, products = tables.customer_master(spark, tables_dir), tables.product_catalog(spark, tables_dir)
    versions.replace(enrich(own.unionByName(added), customers, products, typed=True), lake.orders_enriched)
    return lake_jobs.silver_to_gold(spark, lake, run_at).drop("processed_at")
