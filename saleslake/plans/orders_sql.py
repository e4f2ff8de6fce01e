"""SQL (DuckDB dialect) stating what the order- and customer-level jobs return."""

from saleslake.plans.gold_sql import ENRICHED

TYPED = """
typed as (
    select order_id, cast(order_timestamp as timestamptz) as ts, customer_id, product_id,
           cast(quantity as integer) as quantity, cast(unit_price as decimal(10,2)) as unit_price,
           cast(quantity as integer) * cast(unit_price as decimal(10,2)) as value,
           currency, payment_method, channel
    from order_lines
)
"""


def _agree(c: str) -> str:
    return (
        f"(min({c}) is not distinct from max({c}) and (count({c}) = 0 or count({c}) = count(*)))"
    )


ORDER_TOTALS = f"""
with {TYPED}
select order_id, count(*) as lines, cast(sum(quantity) as bigint) as units, sum(value) as order_value,
       case when {_agree('currency')} then min(currency) end as currency,
       case when {_agree('customer_id')} then min(customer_id) end as customer_id,
       case when {_agree('channel')} then min(channel) end as channel,
       case when {_agree('payment_method')} then min(payment_method) end as payment_method,
       not ({_agree('currency')} and {_agree('customer_id')} and {_agree('channel')} and {_agree('payment_method')}) as mixed,
       timezone('UTC', min(ts)) as order_at
from typed
group by order_id
"""

HOURLY_SALES_PROFILE = f"""
with {TYPED}
select cast(isodow(timezone('Australia/Sydney', ts)) as integer) as weekday,
       cast(hour(timezone('Australia/Sydney', ts)) as integer) as hour,
       currency, count(*) as lines, count(distinct order_id) as orders,
       cast(sum(quantity) as bigint) as units, sum(value) as sales
from typed
where ts is not null
group by all
"""

PAYMENT_METHOD_MIX = f"""
with {TYPED},
m as (select *, cast(date_trunc('month', timezone('UTC', ts)) as date) as month from typed),
detail as (
    select month, currency, channel, payment_method,
           count(distinct order_id) as orders, sum(value) as revenue
    from m group by all
),
total as (
    select month, currency, count(distinct order_id) as all_orders, sum(value) as all_revenue
    from m group by all
)
select d.month, d.currency, d.channel, d.payment_method, d.orders, d.revenue,
       case when t.all_orders <> 0 then d.orders / t.all_orders end as order_share,
       case when t.all_revenue <> 0 and d.revenue is not null
            then cast(d.revenue as double) / cast(t.all_revenue as double) end as revenue_share
from detail d join total t
  on d.month is not distinct from t.month and d.currency is not distinct from t.currency
"""

_CUSTOMER_LINES = """
    from typed
    where customer_id is not null and regexp_replace(customer_id, '^\\s+|\\s+$', '', 'g') <> '' and ts is not null
"""

NEW_VS_RETURNING_DAILY = f"""
with {TYPED},
days as (
    select customer_id, cast(timezone('UTC', ts) as date) as order_date, sum(value) as revenue
    {_CUSTOMER_LINES}
    group by all
),
flagged as (
    select *, order_date = min(order_date) over (partition by customer_id) as is_new from days
)
select order_date,
       count(*) filter (where is_new) as new_customers,
       count(*) filter (where not is_new) as returning_customers,
       cast(sum(revenue) filter (where is_new) as decimal(31,2)) as new_revenue,
       cast(sum(revenue) filter (where not is_new) as decimal(31,2)) as returning_revenue
from flagged
group by order_date
"""

MONTHLY_COHORT_RETENTION = f"""
with {TYPED},
months as (
    select distinct customer_id, cast(date_trunc('month', timezone('UTC', ts)) as date) as month
    {_CUSTOMER_LINES}
),
c as (
    select *, min(month) over (partition by customer_id) as cohort_month from months
),
counts as (
    select cohort_month,
           cast(datediff('month', cohort_month, month) as integer) as months_since,
           count(*) as active_customers
    from c group by all
)
select a.cohort_month, a.months_since, s.active_customers as cohort_size, a.active_customers,
       a.active_customers / s.active_customers as retention
from counts a join counts s on a.cohort_month = s.cohort_month and s.months_since = 0
"""

BASKET_PRODUCT_PAIRS = """
with baskets as (
    select distinct order_id, product_id from order_lines where product_id is not null
),
support as (select product_id, count(*) as n from baskets group by product_id),
total as (select count(distinct order_id) as total_orders from order_lines),
pairs as (
    select a.product_id as product_a, b.product_id as product_b, count(*) as together
    from baskets a join baskets b on a.order_id = b.order_id and a.product_id < b.product_id
    group by all
    having count(*) >= 5
)
select p.product_a, p.product_b, p.together, sa.n as orders_a, sb.n as orders_b,
       p.together / sa.n as confidence_a_to_b,
       p.together * t.total_orders / (sa.n * sb.n) as lift
from pairs p
join support sa on sa.product_id = p.product_a
join support sb on sb.product_id = p.product_b
cross join total t
"""

CUSTOMER_VALUE_CTE = f"""
{ENRICHED},
value as (
    select customer_id, order_currency, sum(line_total) as total_spend,
           count(distinct order_id) as order_count, min(order_timestamp) as first_order_at,
           max(order_timestamp) as last_order_at
    from enriched where customer_id is not null group by all
)
"""

CUSTOMER_RFM_SCORES = f"""
with {CUSTOMER_VALUE_CTE},
base as (
    select customer_id, order_currency,
           cast(floor((epoch_us((select max(last_order_at) from value)) - epoch_us(last_order_at)) / 86400000000) as integer)
               as recency_days,
           order_count as frequency, total_spend as monetary
    from value
),
ranked as (
    select *, count(*) over (partition by order_currency) as n,
           row_number() over (partition by order_currency order by recency_days desc, customer_id) as rp,
           row_number() over (partition by order_currency order by frequency, customer_id) as fp,
           row_number() over (partition by order_currency order by monetary nulls first, customer_id) as mp
    from base
)
select customer_id, order_currency, recency_days, frequency, monetary,
       cast(ceil(5 * rp / n) as integer) as r_score,
       cast(ceil(5 * fp / n) as integer) as f_score,
       cast(ceil(5 * mp / n) as integer) as m_score
from ranked
"""

TOP_CUSTOMERS_BY_SPEND = f"""
with {CUSTOMER_VALUE_CTE},
ranked as (
    select *, row_number() over (partition by order_currency order by total_spend desc nulls last, customer_id) as rank
    from value
),
tiers as (
    select customer_id, case when count(*) = 1 then min(loyalty_tier) end as loyalty_tier
    from customer_master group by customer_id
)
select r.order_currency, cast(r.rank as integer) as rank, r.customer_id, r.total_spend, r.order_count, t.loyalty_tier
from ranked r left join tiers t on r.customer_id = t.customer_id
where r.rank <= 100
"""

CUSTOMER_IDENTITY_GROUPS = """
with recursive edges as (
    select distinct customer_id, lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) as email
    from customer_master
    where email is not null and regexp_replace(email, '^\\s+|\\s+$', '', 'g') <> ''
),
links as (
    select distinct a.customer_id as src, b.customer_id as dst
    from edges a join edges b on a.email = b.email
),
reach(src, dst) as (
    select customer_id, customer_id from (select distinct customer_id from customer_master)
    union
    select r.src, l.dst from reach r join links l on r.dst = l.src
),
groups as (select src as customer_id, min(dst) as group_id from reach group by src)
select customer_id, group_id, count(*) over (partition by group_id) as group_size
from groups
"""
