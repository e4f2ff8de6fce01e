"""Daily sales refreshed by changed days, and distinct orders counted from bitmaps. All order lines are made up."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from saleslake import schemas
from saleslake.operators import order_sets, sales
from saleslake.plans import refresh

SCHEMA = "order_id string, order_timestamp timestamp, channel string, category string, order_currency string, quantity int, line_total decimal(21,2)"


def line(order, day, hour=12, channel="web", category="toys", currency="AUD", quantity=1, total="5.00"):
    return order, day and datetime(2026, 3, day, hour), channel, category, currency, quantity, total and Decimal(total)


LINES = [line("a", 1), line("a", 1, category="books"), line("b", 2), line("b", 2), line("c", 3, channel=None), line("d", None), line(None, 3, total=None)]


def summary_of(df):
    return sorted(map(str, df.select(*schemas.SUMMARY_KEYS, *schemas.SUMMARY_MEASURES).collect()))


@pytest.fixture
def computed(monkeypatch):
    """Dates whose lines each run reads to compute their summary."""
    runs, plain = [], refresh.lines_of_days

    def watched(enriched, days, zone):
        runs.append({r.order_date and r.order_date.day for r in days.collect()})
        return plain(enriched, days, zone)

    monkeypatch.setattr(refresh, "lines_of_days", watched)
    return runs


def test_orders_are_counted_from_bitmaps(spark):
    lines = spark.createDataFrame(LINES, SCHEMA)
    many = spark.range(100_000).select(
        F.concat(F.lit("n"), F.col("id") % 70_000).alias("order_id"), F.timestamp_seconds(F.col("id") % 40 * 86_400).alias("order_timestamp"),
        F.lit("web").alias("channel"), (F.col("id") % 3).cast("string").alias("category"), F.lit("AUD").alias("order_currency"),
        F.lit(1).alias("quantity"), F.lit(1).cast("decimal(21,2)").alias("line_total"),
    )
    sets = order_sets.order_sets(lines.unionByName(many)).cache()
    assert order_sets.count_orders(sets).first().order_count == 70_004
    assert {r.channel: r.order_count for r in order_sets.count_orders(sets, "channel").collect()} == {"web": 70_003, None: 1}
    assert order_sets.order_sets(lines.limit(0)).isEmpty()
