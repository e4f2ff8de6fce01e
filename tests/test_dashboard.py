"""Dashboard export parsing, coercion, totals and display text (lines made up for the tests)."""

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

JOB_FAILED = (PySparkException, Py4JJavaError)

from saleslake.operators import dashboard
from saleslake.sources.summary_json import read_export_lines

P = "gold/dashboard/daily_sales_summary_json/part-00000.json"
LINES = [
    (P, 1, '{"order_date":"2026-06-01","channel":"web","category":"Home","order_currency":"AUD","order_count":3,"units_sold":1234,"gross_sales":277.0,"avg_line_total":92.333333}'),
    (P, 2, "   "),
    (P, 3, '{"order_date":"2026-06-02","order_currency":"NZD","order_count":"17","units_sold":"n/a","gross_sales":" 1e3 ","avg_line_total":"12,5"}'),
    (P, 4, '{"channel":null,"order_currency":"AUD","order_count":"","gross_sales":-12.004,"avg_line_total":0.125}'),
    (P, 5, '{"order_currency":"AUD","gross_sales":"NaN","units_sold":1.5}'),
    ("gold/dashboard/daily_sales_summary_json/_SUCCESS", 1, ""),
    ("gold/dashboard/daily_sales_summary_json/.part-00000.json.crc", 1, "crc junk"),
]


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame(LINES, "path string, line_no int, line string")


def test_coercion(lines):
    got = {r["line_no"]: r for r in dashboard.coerce_metrics(lines).collect()}
    assert sorted(got) == [1, 3, 4, 5]
    assert got[3]["order_count"] == 17.0 and got[3]["units_sold"] == 0.0
    assert got[3]["gross_sales"] == 1000.0 and got[3]["avg_line_total"] == 0.0
    assert got[4]["order_count"] == 0.0 and got[4]["gross_sales"] == -12.004
    assert got[5]["gross_sales"] == 0.0 and got[5]["units_sold"] == 1.5


def test_totals_and_by_currency_add_up(lines):
    total = dashboard.dashboard_totals(lines).first()
    assert total["summary_rows"] == 4
    assert total["total_orders"] == 20.0
    by = dashboard.dashboard_totals_by_currency(lines).collect()
    assert sum(r["summary_rows"] for r in by) == 4
    assert abs(sum(r["total_sales"] for r in by) - total["total_sales"]) < 1e-9


def test_typed_scan_nulls_numbers_written_as_text(lines):
    got = {r["line_no"]: r for r in dashboard.scan_summary(lines).collect()}
    assert got[1]["order_count"] == 3 and str(got[1]["gross_sales"]) == "277.00"
    assert got[3]["order_count"] is None and got[3]["gross_sales"] is None
    assert got[4]["channel"] is None and got[4]["order_date"] is None


def test_display_text(lines):
    got = {r["line_no"]: r for r in dashboard.dashboard_rows(lines).collect()}
    assert got[1]["units"] == "1,234" and got[1]["orders"] == "3"
    assert got[1]["sales"] == "$277.00" and got[1]["average"] == "$92.33"
    assert got[4]["sales"] == "-$12.00" and got[4]["average"] == "$0.13"
    assert got[4]["channel"] == "" and got[4]["order_date"] == ""
    assert got[5]["units"] == "1.5"


def test_invalid_json_fails(spark):
    bad = spark.createDataFrame([(P, 1, '{"order_count": 1')], "path string, line_no int, line string")
    with pytest.raises(JOB_FAILED):
        dashboard.dashboard_totals(bad).collect()


def test_missing_export_gives_zeros(spark, tmp_path):
    lines = read_export_lines(spark, str(tmp_path / "no-export"))
    row = dashboard.dashboard_totals(lines).first()
    assert (row["total_sales"], row["total_orders"], row["total_units"], row["summary_rows"]) == (0.0, 0.0, 0.0, 0)
