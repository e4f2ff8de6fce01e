"""SQL (DuckDB dialect) stating what the single-step jobs return."""

from saleslake.plans.gold_sql import DAILY_SALES_MEASURES, ENRICHED

TYPED_COLUMNS = """
       order_id, timezone('UTC', cast(order_timestamp as timestamptz)) as order_timestamp, customer_id, product_id,
       cast(quantity as integer) as quantity, cast(unit_price as decimal(10,2)) as unit_price,
       currency, payment_method, channel, year, month, day, source_file
"""

CAST_ORDERS = f"select {TYPED_COLUMNS} from order_lines"

CAST_PRODUCTS = """
select product_id, sku, product_name, category, cast(unit_price as decimal(10,2)) as unit_price, currency,
       cast(active as boolean) as active
from product_catalog
"""

LINE_TOTAL = f"""
select {TYPED_COLUMNS}, cast(quantity as integer) * cast(unit_price as decimal(10,2)) as line_total
from order_lines
"""

JOIN_CUSTOMERS = f"""
with o as (select {TYPED_COLUMNS} from order_lines)
select o.*, c.first_name, c.last_name, c.email, c.country, c.state, c.loyalty_tier
from o left join customer_master c on o.customer_id = c.customer_id
"""

JOIN_PRODUCTS = f"""
with o as (select {TYPED_COLUMNS} from order_lines)
select o.*, p.sku, p.product_name, p.category, cast(p.unit_price as decimal(10,2)) as product_unit_price,
       p.currency as product_currency, cast(p.active as boolean) as product_active
from o left join product_catalog p on o.product_id = p.product_id
"""

ORDER_DATE = f"""
with {ENRICHED}
select order_id, order_timestamp, customer_id, product_id, quantity, order_unit_price,
       line_total, order_currency, payment_method, channel, first_name, last_name, email,
       country, state, loyalty_tier, sku, product_name, category, product_unit_price,
       product_currency, product_active, order_date
from enriched
"""

SUMMARY_CTE = f"""
{ENRICHED},
summary as (
    select order_date, channel, category, order_currency,
{DAILY_SALES_MEASURES}
    from enriched group by all
)
"""


def measure(name: str) -> str:
    return f"with {SUMMARY_CTE} select order_date, channel, category, order_currency, {name} from summary"


SORT_SUMMARY = f"""
with {SUMMARY_CTE}
select *, row_number() over (order by order_date nulls first, channel nulls first, category nulls first,
                                      order_currency nulls first) as position
from summary
"""

SUMMARY_ROW_COUNT = """
select count(*) as summary_rows from summary_exports
where contains(path, '/part-') and regexp_replace(line, '^\\s+|\\s+$', '', 'g') <> ''
"""
