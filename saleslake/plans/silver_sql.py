"""SQL statements (DuckDB) of the silver customer and event tables and of the zone comparison."""

from saleslake.plans.clickstream_sql import SESSIONIZE_EVENTS
from saleslake.plans.gold_sql import ORDERS_ENRICHED
from saleslake.plans.orders_sql import CUSTOMER_IDENTITY_GROUPS


def _text(column: str) -> str:
    return rf"nullif(regexp_replace({column}, '^\s+|\s+$', '', 'g'), '')"


CUSTOMERS = f"""
select c.customer_id, g.group_id as person_id, first_name, last_name, email, country, state, loyalty_tier, created_at
from (
    select customer_id, {_text("first_name")} as first_name, {_text("last_name")} as last_name,
           lower({_text("email")}) as email, upper({_text("country")}) as country, upper({_text("state")}) as state,
           lower({_text("loyalty_tier")}) as loyalty_tier,
           cast(cast({_text("created_at")} as timestamptz) at time zone 'UTC' as timestamp) as created_at
    from customer_master where customer_id is not null
) c
join ({CUSTOMER_IDENTITY_GROUPS}) g on g.customer_id = c.customer_id
qualify row_number() over (
    partition by c.customer_id
    order by created_at desc nulls last, first_name nulls last, last_name nulls last, email nulls last,
             country nulls last, state nulls last, loyalty_tier nulls last
) = 1
"""

WEB_EVENTS = f"""
with sessions as ({SESSIONIZE_EVENTS}),
people as ({CUSTOMERS}),
categories as (
    select product_id, case when count(category) = count(*) and min(category) = max(category) then min(category) end as category
    from product_catalog group by product_id
),
events as (
    select distinct event_id, customer_id, event_type, page, search_term, device, utm_source,
           coalesce(product_id, nullif(regexp_extract(split_part(page, '?', 1), '^/products/(.+)$', 1), '')) as product_id
    from web_events
)
select e.event_id, s.event_ts, s.session_key, e.customer_id, e.event_type, e.page, e.product_id, e.search_term,
       e.device, e.utm_source, c.category, p.country, p.loyalty_tier
from events e
join sessions s on s.event_id = e.event_id
left join categories c on c.product_id = e.product_id
left join people p on p.customer_id = e.customer_id
"""

ZONE_RECONCILIATION = f"""
with silver as (
    select cast(order_timestamp as date) as order_date, order_currency as currency,
           count(*) as silver_lines, cast(sum(line_total) as decimal(31,2)) as sales
    from ({ORDERS_ENRICHED}) group by all
),
bronze as (
    select cast(cast(order_timestamp as timestamptz) at time zone 'UTC' as date) as order_date, currency,
           count(*) as bronze_lines,
           cast(sum(cast(quantity as int) * cast(unit_price as decimal(10,2))) as decimal(31,2)) as sales,
           count(*) filter (not exists (select 1 from customer_master c where c.customer_id = o.customer_id)) as unmatched_customers,
           count(*) filter (not exists (select 1 from product_catalog p where p.product_id = o.product_id)) as unmatched_products
    from order_lines o group by all
)
select b.order_date, b.currency, bronze_lines, silver_lines, b.sales as bronze_sales, s.sales as silver_sales,
       s.sales as gold_sales, unmatched_customers, unmatched_products,
       bronze_lines = silver_lines and b.sales is not distinct from s.sales as balanced
from bronze b
join silver s on b.order_date is not distinct from s.order_date and b.currency is not distinct from s.currency
"""
