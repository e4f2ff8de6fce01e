"""Silver tables beside the enriched orders: customers and web events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from saleslake.operators import customers, events
from saleslake.session import work_dir
from saleslake.sources import tables, versions


def customers_to_silver(spark: SparkSession, tables_dir: str, silver_root: str | None = None) -> DataFrame:
    """Replace silver ``customers``: one cleaned row per customer id, safe to join to facts."""
    snapshot = tables.customer_master(spark, tables_dir)
    rows = customers.customer_dimension(snapshot, customers.customer_identity_groups(snapshot))
    return versions.replace(rows, f"{silver_root or work_dir(spark, 'silver-customers')}/customers")


def web_events_to_silver(spark: SparkSession, tables_dir: str, silver_root: str | None = None) -> DataFrame:
    """Replace silver ``customers`` and ``web_events``: each event once, with session and attributes."""
    root = silver_root or work_dir(spark, "silver-events")
    people = customers_to_silver(spark, tables_dir, root)
    sessions = events.sessionize(tables.web_events(spark, tables_dir))
    return versions.replace(events.enrich_events(sessions, people, tables.product_catalog(spark, tables_dir)), f"{root}/web_events")
