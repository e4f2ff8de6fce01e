"""Single-step jobs against their SQL statement of the result on the sf0.01 tables."""

import json

import pytest

from saleslake import schemas
from saleslake.plans import gold_sql, steps, steps_sql
from tests.compare import assert_same_rows

CASES = [
    (steps.cast_orders, steps_sql.CAST_ORDERS),
    (steps.cast_products, steps_sql.CAST_PRODUCTS),
    (steps.line_total, steps_sql.LINE_TOTAL),
    (steps.join_customers, steps_sql.JOIN_CUSTOMERS),
    (steps.join_products, steps_sql.JOIN_PRODUCTS),
    (steps.order_date, steps_sql.ORDER_DATE),
    (steps.group_daily_sales, gold_sql.DAILY_SALES),
    (steps.order_count, steps_sql.measure("order_count")),
    (steps.avg_line_total, steps_sql.measure("avg_line_total")),
    (steps.stamp_processed_at, gold_sql.DAILY_SALES_SUMMARY),
    (steps.sort_summary, steps_sql.SORT_SUMMARY),
    (steps.scan_silver, gold_sql.ORDERS_ENRICHED),
    (steps.sink_gold, gold_sql.DAILY_SALES_SUMMARY),
    (steps.summary_row_count, steps_sql.SUMMARY_ROW_COUNT),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert assert_same_rows(job(spark, sf001), sf001, sql) > 0


def test_export_lines_are_sorted_and_complete(spark, sf001):
    lines = steps.export_summary_json(spark, sf001).orderBy("line_no").collect()
    summary = steps.group_daily_sales(spark, sf001).count()
    body = [r["line"] for r in lines if r["line"].strip()]
    assert len(body) == summary
    assert all(r["path"].startswith("dashboard/daily_sales_summary_json/part-") for r in lines)
    assert [r["line_no"] for r in lines] == list(range(1, len(lines) + 1))
    keys = [[json.loads(line).get(key) or "" for key in schemas.SUMMARY_KEYS] for line in body]
    assert keys == sorted(keys)
