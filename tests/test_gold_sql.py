"""Gold jobs against their SQL statement of the result on the sf0.01 tables."""

import pytest

from saleslake.plans import gold, gold_sql
from tests.compare import assert_same_rows

CASES = [
    (gold.bronze_to_silver_orders, gold_sql.ORDERS_ENRICHED),
    (gold.silver_to_gold_sales, gold_sql.DAILY_SALES_SUMMARY),
    (gold.daily_sales_in_zone, gold_sql.DAILY_SALES_IN_SYDNEY),
    (gold.daily_category_revenue, gold_sql.DAILY_CATEGORY_REVENUE),
    (gold.customer_value, gold_sql.CUSTOMER_VALUE),
    (gold.country_state_sales, gold_sql.COUNTRY_STATE_SALES),
    (gold.loyalty_tier_sales, gold_sql.LOYALTY_TIER_SALES),
    (gold.monthly_category_revenue, gold_sql.MONTHLY_CATEGORY_REVENUE),
    (gold.category_share_of_day, gold_sql.CATEGORY_SHARE_OF_DAY),
    (gold.running_revenue_by_currency, gold_sql.RUNNING_REVENUE_BY_CURRENCY),
    (gold.rolling_7day_category_revenue, gold_sql.ROLLING_7DAY_CATEGORY_REVENUE),
    (gold.sales_rollup, gold_sql.SALES_ROLLUP),
    (gold.true_order_totals, gold_sql.TRUE_ORDER_TOTALS),
    (gold.inactive_product_sales, gold_sql.INACTIVE_PRODUCT_SALES),
    (gold.top_products_per_category, gold_sql.TOP_PRODUCTS_PER_CATEGORY),
    (gold.monthly_order_counts, gold_sql.MONTHLY_ORDER_COUNTS),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert assert_same_rows(job(spark, sf001), sf001, sql) > 0
