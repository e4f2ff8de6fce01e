"""Enrichment and daily-sales rules on small rows, including dirty ones."""

from decimal import Decimal

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

JOB_FAILED = (PySparkException, Py4JJavaError)
from pyspark.sql import functions as F

from saleslake import schemas
from saleslake.operators import enrich, sales
from tests.rows import customer, frames, order, product


@pytest.fixture(scope="module")
def dims(spark):
    customers = [customer("C1"), customer("C2", tier="silver"), customer("C2", tier="bronze"), customer("\u00000")]
    products = [product("P1"), product("P2", category="Toys", price="5.00", active="FALSE"), product("P3", active=None)]
    return customers, products


def test_dirty_lines_survive_and_keep_their_ids(spark, dims):
    rows = [
        order("O1", "2026-06-01T10:00:00Z", "C1", "P1", "2", "10.00"),
        order("O2", "2026-06-01T10:00:00Z", None, "P1", "1", "10.00"),
        order("O3", "2026-06-01T10:00:00Z", "CX", "P1", "1", "10.00"),
        order("O4", "2026-06-01T10:00:00Z", "C1", "PX", "1", "25.00"),
        order("O5", "2026-06-01T10:00:00Z", "C1", "P1", "-1", "18.00"),
        order("O6", "2026-06-01T10:00:00Z", "C1", None, None, None),
    ]
    o, c, p = frames(spark, rows, *dims)
    out = {r["order_id"]: r for r in enrich.enrich(o, c, p).collect()}
    assert len(out) == 6
    assert out["O2"]["customer_id"] is None and out["O2"]["first_name"] is None
    assert out["O3"]["customer_id"] == "CX" and out["O3"]["loyalty_tier"] is None
    assert out["O4"]["product_id"] == "PX" and out["O4"]["category"] is None
    assert out["O5"]["line_total"] == Decimal("-18.00")
    assert out["O6"]["line_total"] is None


def test_schema_is_the_22_silver_columns(spark, dims):
    o, c, p = frames(spark, [order("O1", "2026-06-01T10:00:00Z", "C1", "P1", "1", "1")], *dims)
    assert enrich.enrich(o, c, p).schema == schemas.ENRICHED_SCHEMA


def test_repeated_dimension_key_multiplies_and_repeated_line_doubles(spark, dims):
    line = order("O1", "2026-06-01T10:00:00Z", "C2", "P2", "3", "4.50", currency="NZD")
    o, c, p = frames(spark, [line, line], *dims)
    e = enrich.enrich(o, c, p)
    assert e.count() == 4
    row = sales.daily_sales(e).collect()[0]
    assert row["order_count"] == 1
    assert row["units_sold"] == 12
    assert row["gross_sales"] == Decimal("54.00")
    assert e.select("product_active").distinct().collect()[0][0] is False
    assert e.select("order_unit_price").first()[0] == Decimal("4.50")


def test_order_across_categories_and_currencies(spark, dims):
    rows = [
        order("O1", "2026-06-01T10:00:00Z", "C1", "P1", "1", "10"),
        order("O1", "2026-06-01T10:00:00Z", "C1", "P2", "1", "5"),
        order("O2", "2026-06-01T10:00:00Z", "C1", "P1", "1", "10", currency="NZD"),
    ]
    o, c, p = frames(spark, rows, *dims)
    summary = sales.daily_sales(enrich.enrich(o, c, p))
    assert summary.count() == 3
    assert summary.agg(F.sum("order_count")).first()[0] == 3


def test_null_key_spread_never_matches_a_dimension_row(spark, dims):
    o, c, p = frames(spark, [order("O1", "2026-06-01T10:00:00Z", None, "P1", "1", "1")], *dims)
    assert enrich.enrich(o, c, p).first()["first_name"] is None


def test_order_date_follows_the_zone_not_the_folder(spark, dims):
    rows = [
        order("O1", "2026-01-15T14:30:00Z", "C1", "P1", "1", "1"),
        order("O2", "2026-01-16T09:00:00+10:00", "C1", "P1", "1", "1", folder=(2026, 1, 16)),
    ]
    o, c, p = frames(spark, rows, *dims)
    e = enrich.enrich(o, c, p)
    utc = [(str(r["order_date"]), r["order_count"]) for r in sales.daily_sales(e).collect()]
    sydney = [(str(r["order_date"]), r["order_count"]) for r in sales.daily_sales(e, "Australia/Sydney").collect()]
    # 14:30Z and 23:00Z on the 15th are the 16th in Sydney (UTC+11 in January).
    assert utc == [("2026-01-15", 2)]
    assert sydney == [("2026-01-16", 2)]


@pytest.mark.parametrize("field,value", [("quantity", "1.5"), ("quantity", "x"), ("order_timestamp", "TBD")])
def test_strict_casts_fail_the_job(spark, dims, field, value):
    base = dict(zip(["order_id", "ts", "customer", "product", "qty", "price"], ["O1", "2026-06-01T10:00:00Z", "C1", "P1", "1", "1"]))
    base["qty" if field == "quantity" else "ts"] = value
    o, c, p = frames(spark, [order(*base.values())], *dims)
    with pytest.raises(JOB_FAILED):
        enrich.enrich(o, c, p).collect()


def test_average_is_per_line_and_rounded_half_up(spark, dims):
    rows = [order(f"O{i}", "2026-06-01T10:00:00Z", "C1", "P1", "1", v) for i, v in enumerate(["1.00", "1.00", "2.01"])]
    o, c, p = frames(spark, rows, *dims)
    row = sales.daily_sales(enrich.enrich(o, c, p)).first()
    assert row["avg_line_total"] == Decimal("1.336667")
