"""SQL (DuckDB dialect) stating what the clickstream jobs return."""

DEDUP = """
dedup as (
    select event_id,
           timezone('UTC', min(cast(event_timestamp as timestamptz))) as event_timestamp,
           min(customer_id) as customer_id, min(session_id) as session_id, min(event_type) as event_type,
           min(page) as page, min(product_id) as product_id, min(search_term) as search_term,
           min(device) as device, min(utm_source) as utm_source,
           min(year) as year, min(month) as month, min(day) as day, count(*) as copies
    from web_events
    group by event_id
)
"""

EVENT_DEDUP = f"""
with {DEDUP}
select * from dedup
"""

SESSIONIZED = f"""
{DEDUP},
inferred as (
    select *, lag(event_timestamp) over (partition by customer_id order by event_timestamp, event_id) as prev
    from dedup where session_id is null and customer_id is not null
),
starts as (
    select *, case when prev is null or epoch_us(event_timestamp) - epoch_us(prev) > 1800000000
                   then event_id end as start_id
    from inferred
),
keyed as (
    select *, last_value(start_id ignore nulls) over (partition by customer_id order by event_timestamp, event_id
                                                      rows between unbounded preceding and current row) as first_id
    from starts
),
sessionized as (
    select event_id, session_id as session_key, event_timestamp as event_ts, customer_id, event_type, device, utm_source
    from dedup where session_id is not null
    union all
    select event_id, '#' || event_id, event_timestamp, customer_id, event_type, device, utm_source
    from dedup where session_id is null and customer_id is null
    union all
    select event_id, customer_id || '#' || first_id, event_timestamp, customer_id, event_type, device, utm_source
    from keyed
)
"""

SESSIONIZE_EVENTS = f"""
with {SESSIONIZED}
select event_id, session_key, event_ts from sessionized
"""

SESSIONS = f"""
{SESSIONIZED},
sessions as (
    select session_key, min(customer_id) as customer_id, min(event_ts) as started_at, max(event_ts) as ended_at,
           cast(floor((epoch_us(max(event_ts)) - epoch_us(min(event_ts))) / 1000000) as bigint) as duration_seconds,
           count(*) as events,
           count(*) filter (where event_type = 'page_view') as page_views,
           count(*) filter (where event_type = 'search') as searches,
           count(*) filter (where event_type = 'add_to_cart') as cart_adds,
           count(*) filter (where event_type = 'remove_from_cart') as cart_removes,
           count(*) filter (where event_type = 'checkout') as checkouts,
           arg_min(device, (event_ts, event_id)) as device,
           arg_min(utm_source, (event_ts, event_id)) as utm_source
    from sessionized group by session_key
)
"""

SESSION_SUMMARY = f"""
with {SESSIONS}
select * from sessions
"""

CONVERSION_FUNNEL_DAILY = f"""
with {SESSIONS}
select cast(started_at as date) as session_date, device, count(*) as sessions,
       count(*) filter (where page_views > 0) as viewed,
       count(*) filter (where searches > 0) as searched,
       count(*) filter (where cart_adds > 0) as carted,
       count(*) filter (where checkouts > 0) as checked_out,
       (count(*) filter (where cart_adds > 0)) / count(*) as cart_rate,
       (count(*) filter (where checkouts > 0)) / count(*) as checkout_rate
from sessions group by all
"""

CART_ABANDONMENT = f"""
with {SESSIONS}
select cast(started_at as date) as session_date, count(*) as carted_sessions,
       count(*) filter (where checkouts = 0) as abandoned,
       (count(*) filter (where checkouts = 0)) / count(*) as abandonment_rate,
       count(*) filter (where checkouts = 0 and customer_id is not null) as abandoned_known_customer
from sessions where cart_adds > 0 group by all
"""

VIEWED_PRODUCT = (
    "case when starts_with(split_part(page, '?', 1), '/products/') "
    "then substr(split_part(page, '?', 1), 11) end"
)

PRODUCT_VIEW_CART_RATES = f"""
with {DEDUP},
keyed as (
    select *, case when event_type = 'page_view' then {VIEWED_PRODUCT}
                   when event_type in ('add_to_cart', 'remove_from_cart') then product_id end as pid
    from dedup
)
select pid as product_id,
       count(*) filter (where event_type = 'page_view') as views,
       count(distinct customer_id) filter (where event_type = 'page_view') as viewers,
       count(*) filter (where event_type = 'add_to_cart') as cart_adds,
       count(*) filter (where event_type = 'remove_from_cart') as cart_removes,
       case when count(*) filter (where event_type = 'page_view') > 0
            then (count(*) filter (where event_type = 'add_to_cart')) / (count(*) filter (where event_type = 'page_view'))
       end as view_to_cart
from keyed where pid is not null group by pid
"""

PAGE_VIEW_COUNTS = f"""
with {DEDUP}
select cast(date_trunc('month', event_timestamp) as date) as month, split_part(page, '?', 1) as path,
       count(*) as views, count(distinct session_id) as sessions, count(distinct customer_id) as customers
from dedup where event_type = 'page_view' and page is not null group by all
"""

UTM_LAST_TOUCH_ATTRIBUTION = f"""
with {DEDUP},
orders as (
    select order_id, min(customer_id) as customer_id, max(customer_id) as max_customer,
           count(customer_id) as n_customer, count(*) as n,
           timezone('UTC', min(cast(order_timestamp as timestamptz))) as order_at,
           sum(cast(quantity as integer) * cast(unit_price as decimal(10,2))) as order_value
    from order_lines group by order_id
),
o as (
    select order_id, customer_id, order_at, order_value from orders
    where customer_id = max_customer and n_customer = n
),
touch as (
    select o.order_id, arg_max(e.event_id, (e.event_timestamp, e.event_id)) as touch_event_id
    from o join dedup e
      on e.customer_id = o.customer_id
     and e.event_timestamp <= o.order_at
     and e.event_timestamp >= o.order_at - interval 7 days
    group by o.order_id
)
select o.order_id, o.customer_id, o.order_at, o.order_value, t.touch_event_id is not null as attributed,
       t.touch_event_id, e.event_timestamp as touch_at, e.utm_source
from o left join touch t on o.order_id = t.order_id
left join dedup e on e.event_id = t.touch_event_id
"""

PRODUCT_INTEREST_VS_SALES = f"""
with {DEDUP},
interest as (
    select cast(date_trunc('month', event_timestamp) as date) as month,
           case when event_type = 'page_view' then {VIEWED_PRODUCT}
                when event_type = 'add_to_cart' then product_id end as product_id,
           count(*) filter (where event_type = 'page_view') as views,
           count(*) filter (where event_type = 'add_to_cart') as cart_adds
    from dedup group by all
),
sold as (
    select cast(date_trunc('month', timezone('UTC', cast(order_timestamp as timestamptz))) as date) as month, product_id,
           cast(sum(cast(quantity as integer)) as bigint) as units_sold,
           sum(cast(quantity as integer) * cast(unit_price as decimal(10,2))) as revenue
    from order_lines where currency = 'AUD' and product_id is not null group by all
)
select coalesce(i.month, s.month) as month, coalesce(i.product_id, s.product_id) as product_id,
       coalesce(i.views, 0) as views, coalesce(i.cart_adds, 0) as cart_adds, s.units_sold, s.revenue
from (select * from interest where product_id is not null) i
full join sold s on i.month = s.month and i.product_id = s.product_id
"""

EVENTS_DEDUPED = f"""
with {DEDUP}
select event_id, event_timestamp, customer_id, session_id, event_type, page, product_id, search_term,
       device, utm_source, year, month, day
from dedup
"""

EVENT_COUNTS_5M = f"""
with {DEDUP},
w as (
    select *, make_timestamp(epoch_us(event_timestamp) - epoch_us(event_timestamp) % 300000000) as window_start
    from dedup
)
select window_start, window_start + interval 5 minutes as window_end, event_type,
       count(*) as events, count(distinct customer_id) as visitors
from w group by all
"""

SESSION_ACTIVITY = f"""
with {DEDUP},
s as (
    select *, lag(event_timestamp) over (partition by session_id order by event_timestamp, event_id) as prev
    from dedup where session_id is not null
),
p as (
    select *, sum(case when prev is null or epoch_us(event_timestamp) - epoch_us(prev) > 1800000000 then 1 else 0 end)
              over (partition by session_id order by event_timestamp, event_id
                    rows between unbounded preceding and current row) as piece
    from s
)
select session_id, min(event_timestamp) as started_at, max(event_timestamp) as ended_at, count(*) as events,
       count(*) filter (where event_type = 'add_to_cart') as cart_adds,
       count(*) filter (where event_type = 'checkout') as checkouts
from p group by session_id, piece
"""
