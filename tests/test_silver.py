"""Silver customers and events, partner orders and the comparison of zones."""

import pytest

from saleslake.operators import customers, events
from saleslake.plans import partner, reconcile, silver, silver_sql
from saleslake.sources import tables, versions
from tests.compare import assert_same_rows

CASES = [
    (silver.customers_to_silver, silver_sql.CUSTOMERS),
    (silver.web_events_to_silver, silver_sql.WEB_EVENTS),
    (reconcile.zone_reconciliation, silver_sql.ZONE_RECONCILIATION),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert assert_same_rows(job(spark, sf001), sf001, sql) > 0


def test_latest_profile_wins_and_gaps_stay(spark):
    # Made-up customers for the test.
    columns = "customer_id, first_name, last_name, email, country, state, loyalty_tier, created_at".split(", ")
    rows = [
        ("C1", " Ann ", "Old", "A@x.com", "au", "nsw", "Gold", "2026-01-01T00:00:00Z"),
        ("C1", "Ann", "New", " ", "au", None, "SILVER", "2026-02-01T00:00:00Z"),
        ("C2", None, "B", None, None, None, None, None),
        ("C2", "Zed", "A", None, None, None, None, None),
        (None, "No", "Id", None, None, None, None, None),
    ]
    snapshot = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns))
    groups = spark.createDataFrame([("C1", "C1"), ("C2", "C1")], "customer_id string, group_id string")
    got = {r["customer_id"]: tuple(r)[1:8] for r in customers.customer_dimension(snapshot, groups).collect()}
    assert got == {
        "C1": ("C1", "Ann", "New", None, "AU", None, "silver"),
        "C2": ("C1", "Zed", "A", None, None, None, None),
    }


def test_category_needs_agreement(spark):
    rows = [("P1", "a"), ("P1", "a"), ("P2", "a"), ("P2", "b"), ("P3", "a"), ("P3", None), (None, "a")]
    products = spark.createDataFrame(rows, "product_id string, category string")
    assert {tuple(r) for r in events.product_categories(products).collect()} == {("P1", "a"), ("P2", None), ("P3", None)}


def test_partner_batches_count_once(spark, sf0001, tmp_path):
    first = sorted(map(str, partner.partner_orders_to_gold(spark, sf0001, str(tmp_path)).collect()))
    again = partner.partner_orders_to_gold(spark, sf0001, str(tmp_path))
    assert sorted(map(str, again.collect())) == first
    accepted = spark.read.parquet(f"{tmp_path}/bronze/landing/orders_clean")
    own = tables.order_lines(spark, sf0001).selectExpr("sum(cast(quantity as int))").first()[0]
    bronze = spark.read.parquet(f"{tmp_path}/bronze/partner_orders")
    assert bronze.count() == accepted.count() > 0
    silver_lines = versions.read(spark, f"{tmp_path}/silver/orders_enriched")
    assert silver_lines.select("order_id").distinct().count() >= accepted.select("order_id").distinct().count()
    assert silver_lines.count() >= tables.order_lines(spark, sf0001).count() + accepted.count()
    assert again.selectExpr("sum(units_sold)").first()[0] >= own
