"""Refresh of the daily sales summary that computes only the days whose order lines changed.

A run takes a fingerprint of each day's lines: one cheap pass over the columns that the summary
depends on, added up before the shuffle. Days whose fingerprint is the same as at the last run keep their
summary rows; the distinct order counts, which shuffle every line, are made for the others only.

The fingerprints name the version of the summary that they belong to. If a run stops between writing
the summary and its fingerprints, or another job replaces the summary, or the time zone differs, the next run
computes all days.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake import schemas
from saleslake.functions.dates import UTC, local_date
from saleslake.operators import sales
from saleslake.plans.lake import Lake, summary_to_gold, utc_now
from saleslake.session import work_dir
from saleslake.sources import versions

#: Columns of silver, beside the order's time, that decide a day's summary rows.
DECIDING = ["order_id", "channel", "category", "order_currency", "quantity", "line_total"]
FINGERPRINT = ["n_lines", "low_sum", "high_sum"]
_DAY_SECONDS = 86_400


def day_fingerprints(enriched: DataFrame, zone: str = UTC) -> DataFrame:
    """One row per ``order_date`` (NULL included): number of lines and sums of both halves of their hashes.

    The order of lines doesn't matter, repeated lines do. NULL values are marked, as a hash skips them.
    """
    nulls = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in DECIDING])
    lines = enriched.select(local_date("order_timestamp", zone).alias("order_date"), F.xxhash64(*DECIDING, nulls).alias("line"))
    low, high = F.col("line").bitwiseAND(0x7FFFFFFF), F.shiftrightunsigned("line", 33)
    return lines.groupBy("order_date").agg(F.count("*").alias("n_lines"), F.sum(low).alias("low_sum"), F.sum(high).alias("high_sum"))


def lines_of_days(enriched: DataFrame, days: DataFrame, zone: str = UTC) -> DataFrame:
    """The lines whose date is among ``days``; the scan skips row groups before the first and after the last."""
    first, last, undated = days.agg(F.min("order_date"), F.max("order_date"), F.count_if(F.col("order_date").isNull())).first()
    if first and not undated:
        enriched = enriched.where(F.col("order_timestamp").between(_midnight(first, -1), _midnight(last, 2)))  # any zone
    wanted = days.select(F.col("order_date").alias("wanted_date"))
    return enriched.join(wanted, local_date("order_timestamp", zone).eqNullSafe(F.col("wanted_date")), "left_semi")


def _midnight(day: date, days_later: int) -> Column:
    return F.timestamp_seconds(F.lit((day.toordinal() - date(1970, 1, 1).toordinal() + days_later) * _DAY_SECONDS))


def _last_fingerprints(spark: SparkSession, lake: Lake, like: DataFrame, zone: str) -> DataFrame:
    """Fingerprints that belong to the present summary; none if it has none."""
    path = fingerprint_path(lake)
    if versions.current(path) == path:
        return like.limit(0)
    known = versions.read(spark, path)
    return known.where((F.col("summary") == versions.current(lake.daily_sales_summary)) & (F.col("zone") == zone)).select(*like.columns)


def fingerprint_path(lake: Lake) -> str:
    return f"{lake.gold}/daily_sales_days"


def refresh_daily_sales(spark: SparkSession, lake: Lake, run_at: datetime | None = None, zone: str = UTC, export_files: int = 1) -> DataFrame:
    """Bring gold ``daily_sales_summary`` and its export up to date with silver.

    The result equals that of ``lake.silver_to_gold``: days without lines go, and all rows carry this run's instant.
    """
    silver = versions.read(spark, lake.orders_enriched)
    path = f"{work_dir(spark, 'refresh')}/days"
    day_fingerprints(silver, zone).write.parquet(path)
    days = spark.read.parquet(path)

    last = _last_fingerprints(spark, lake, days, zone)
    old = last.select(*[F.col(c).alias(f"old_{c}") for c in last.columns])
    same = [F.col(c).eqNullSafe(F.col(f"old_{c}")) for c in days.columns]
    on = same[0]
    for condition in same[1:]:
        on = on & condition
    changed, unchanged = days.join(old, on, "left_anti"), days.join(old, on, "left_semi")

    summary = sales.daily_sales(lines_of_days(silver, changed, zone), zone)
    if not unchanged.isEmpty():
        kept = versions.read(spark, lake.daily_sales_summary)
        own = unchanged.select(F.col("order_date").alias("own_date"))
        kept = kept.join(own, F.col("order_date").eqNullSafe(F.col("own_date")), "left_semi")
        summary = summary.unionByName(kept.select(*schemas.SUMMARY_KEYS, *schemas.SUMMARY_MEASURES))
    written = summary_to_gold(summary, lake.daily_sales_summary, lake.summary_export, run_at or utc_now(), export_files)
    versions.replace(days.withColumns({"summary": F.lit(versions.current(lake.daily_sales_summary)), "zone": F.lit(zone)}), fingerprint_path(lake))
    return written
