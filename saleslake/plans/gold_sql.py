"""SQL (DuckDB dialect) stating what the gold jobs return.

Each constant is a complete query over the lake's tables registered as views under
their names (``order_lines``, ``customer_master``, ``product_catalog``). Timestamps are
returned as UTC wall-clock values and averages as doubles rounded to six places.
"""



def half_up(num: str, den: str, shift: int, places: int) -> str:
    """``num * 10^shift / den`` rounded half away from zero to ``places`` decimals, in exact
    integer arithmetic (``num`` and ``den`` are integer expressions), as a double."""
    units = (
        f"(sign({num}) * sign({den}) * ((2 * abs({num}) * {10 ** shift} + abs({den})) // (2 * abs({den}))))"
    )
    return f"(case when {den} <> 0 then {units} / {10 ** places}.0 end)"


ENRICHED = """
typed_orders as (
    select order_id,
           cast(order_timestamp as timestamptz) as order_ts,
           customer_id, product_id,
           cast(quantity as integer) as quantity,
           cast(unit_price as decimal(10,2)) as unit_price,
           currency, payment_method, channel
    from order_lines
),
enriched as (
    select o.order_id,
           o.order_ts,
           timezone('UTC', o.order_ts) as order_timestamp,
           cast(timezone('UTC', o.order_ts) as date) as order_date,
           cast(date_trunc('month', timezone('UTC', o.order_ts)) as date) as month,
           o.customer_id, o.product_id, o.quantity,
           o.unit_price as order_unit_price,
           o.quantity * o.unit_price as line_total,
           o.currency as order_currency, o.payment_method, o.channel,
           c.first_name, c.last_name, c.email, c.country, c.state, c.loyalty_tier,
           p.sku, p.product_name, p.category,
           cast(p.unit_price as decimal(10,2)) as product_unit_price,
           p.currency as product_currency,
           cast(p.active as boolean) as product_active
    from typed_orders o
    left join customer_master c on o.customer_id = c.customer_id
    left join product_catalog p on o.product_id = p.product_id
)
"""

ORDERS_ENRICHED = f"""
with {ENRICHED}
select order_id, order_timestamp, customer_id, product_id, quantity, order_unit_price,
       line_total, order_currency, payment_method, channel, first_name, last_name, email,
       country, state, loyalty_tier, sku, product_name, category, product_unit_price,
       product_currency, product_active
from enriched
"""

DAILY_SALES_MEASURES = f"""
       count(distinct order_id) as order_count,
       cast(sum(quantity) as bigint) as units_sold,
       sum(line_total) as gross_sales,
       {half_up("sum(cast(line_total * 100 as hugeint))", "count(line_total)", 4, 6)} as avg_line_total
"""

DAILY_SALES_SUMMARY = f"""
with {ENRICHED}
select order_date, channel, category, order_currency,
{DAILY_SALES_MEASURES},
       timestamp '2026-07-01 03:00:00' as processed_at
from enriched
group by all
"""

DAILY_SALES_IN_SYDNEY = f"""
with {ENRICHED}
select cast(timezone('Australia/Sydney', order_ts) as date) as order_date,
       channel, category, order_currency,
{DAILY_SALES_MEASURES}
from enriched
group by all
"""

DAILY_CATEGORY_REVENUE = f"""
with {ENRICHED}
select order_date, category, order_currency,
       sum(line_total) as revenue,
       count(*) as line_count,
       count(distinct order_id) as order_count
from enriched
group by all
"""

CUSTOMER_VALUE = f"""
with {ENRICHED}
select customer_id, order_currency,
       sum(line_total) as total_spend,
       count(distinct order_id) as order_count,
       count(*) as line_count,
       min(order_timestamp) as first_order_at,
       max(order_timestamp) as last_order_at
from enriched
where customer_id is not null
group by all
"""

COUNTRY_STATE_SALES = f"""
with {ENRICHED}
select country, state, order_currency,
       count(distinct customer_id) as customers,
       count(distinct order_id) as orders,
       cast(sum(quantity) as bigint) as units,
       sum(line_total) as sales
from enriched
group by all
"""

LOYALTY_TIER_SALES = f"""
with {ENRICHED},
grouped as (
    select month, lower(trim(loyalty_tier)) as tier, order_currency,
           count(distinct customer_id) as customers,
           count(distinct order_id) as orders,
           sum(line_total) as sales
    from enriched
    group by all
)
select month, tier, order_currency, customers, orders, sales,
       {half_up("cast(sales * 100 as hugeint)", "orders", 0, 2)} as avg_order_value
from grouped
"""

MONTHLY_CATEGORY_REVENUE = f"""
with {ENRICHED},
grouped as (
    select month, category, order_currency,
           sum(line_total) as revenue, cast(sum(quantity) as bigint) as units
    from enriched
    group by all
)
select month, category, order_currency, revenue, units,
       case when sum(revenue) over (partition by month, order_currency) <> 0
            then cast(revenue as double) / cast(sum(revenue) over (partition by month, order_currency) as double)
       end as share
from grouped
"""

CATEGORY_SHARE_OF_DAY = f"""
with {ENRICHED},
daily as (
    select order_date, category, order_currency, sum(line_total) as revenue
    from enriched
    group by all
)
select order_date, order_currency, category, revenue,
       case when sum(revenue) over w <> 0 and revenue is not null
            then cast(revenue as double) / cast(sum(revenue) over w as double) end as share,
       cast(dense_rank() over (partition by order_date, order_currency order by revenue desc nulls last) as integer) as rank
from daily
window w as (partition by order_date, order_currency)
"""

RUNNING_REVENUE_BY_CURRENCY = f"""
with {ENRICHED},
daily as (
    select order_currency, order_date, coalesce(sum(line_total), 0) as revenue
    from enriched
    group by all
)
select order_currency, order_date, revenue,
       sum(revenue) over (partition by order_currency order by order_date
                          rows between unbounded preceding and current row) as running_revenue
from daily
"""

ROLLING_7DAY_CATEGORY_REVENUE = f"""
with {ENRICHED},
daily as (
    select category, order_currency, order_date, coalesce(sum(line_total), 0) as revenue
    from enriched
    group by all
)
select d.category, d.order_currency, d.order_date, d.revenue,
       (select sum(x.revenue) from daily x
        where x.category is not distinct from d.category
          and x.order_currency is not distinct from d.order_currency
          and x.order_date between d.order_date - 6 and d.order_date) as rolling_7d
from daily d
"""

SALES_ROLLUP = f"""
with {ENRICHED}
select case grouping(month, channel, category)
           when 0 then 'month_channel_category'
           when 1 then 'month_channel'
           when 2 then 'month_category'
           when 3 then 'month'
           else 'all' end as level,
       month, channel, category, order_currency,
       sum(line_total) as sales,
       cast(sum(quantity) as bigint) as units,
       count(distinct order_id) as orders
from enriched
group by grouping sets ((month, channel, category, order_currency), (month, channel, order_currency),
                        (month, category, order_currency), (month, order_currency), (order_currency))
"""

TRUE_ORDER_TOTALS = f"""
with {ENRICHED},
summary as (
    select order_date, channel, category, order_currency, count(distinct order_id) as order_count
    from enriched
    group by all
),
dash as (
    select order_currency, cast(sum(order_count) as bigint) as dashboard_orders
    from summary group by all
),
totals as (
    select order_currency,
           count(distinct order_id) as distinct_orders,
           cast(sum(quantity) as bigint) as units,
           sum(line_total) as sales
    from enriched group by all
)
select t.order_currency, t.distinct_orders, coalesce(d.dashboard_orders, 0) as dashboard_orders, t.units, t.sales
from totals t left join dash d on t.order_currency is not distinct from d.order_currency
"""

INACTIVE_PRODUCT_SALES = f"""
with {ENRICHED}
select product_id, order_currency,
       count(*) as lines,
       cast(sum(quantity) as bigint) as units,
       sum(line_total) as sales,
       min(order_timestamp) as first_order_at,
       max(order_timestamp) as last_order_at
from enriched
where product_active = false
group by all
"""

TOP_PRODUCTS_PER_CATEGORY = f"""
with {ENRICHED},
per_product as (
    select month, category, order_currency, product_id,
           sum(line_total) as revenue, cast(sum(quantity) as bigint) as units
    from enriched
    where product_id is not null
    group by all
),
ranked as (
    select *, cast(row_number() over (partition by month, category, order_currency
                                      order by coalesce(revenue, 0) desc, product_id) as integer) as rank
    from per_product
)
select month, category, order_currency, rank, product_id, revenue, units
from ranked where rank <= 10
"""

DAILY_SALES = f"""
with {ENRICHED}
select order_date, channel, category, order_currency,
{DAILY_SALES_MEASURES}
from enriched
group by all
"""

MONTHLY_ORDER_COUNTS = f"""
with {ENRICHED}
select cast(date_trunc('month', order_date) as date) as month, channel, order_currency, count(distinct order_id) as order_count
from enriched
where order_id is not null
group by all
"""

INCREMENTAL_ORDERS_ENRICHED = f"""
with {ENRICHED.replace("currency, payment_method, channel\n    from order_lines", "currency, payment_method, channel, source_file\n    from order_lines").replace("o.currency as order_currency, o.payment_method, o.channel,", "o.currency as order_currency, o.payment_method, o.channel, o.source_file,")}
select source_file, order_id, order_timestamp, customer_id, product_id, quantity, order_unit_price,
       line_total, order_currency, category, product_active, loyalty_tier
from enriched
"""
