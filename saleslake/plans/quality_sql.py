"""SQL (DuckDB dialect) stating what the validation and data-quality jobs return."""

from saleslake.plans.gold_sql import DAILY_SALES_MEASURES, ENRICHED, half_up

STRIP = "regexp_replace({0}, '^\\s+|\\s+$', '', 'g')"
BLANK_CUSTOMER = f"(customer_id is null or {STRIP.format('customer_id')} = '')"

REJECT_MISSING_CUSTOMER = f"""
select order_id, order_timestamp, customer_id, product_id, quantity, unit_price, currency,
       payment_method, channel, year, month, day, source_file,
       not {BLANK_CUSTOMER} as accepted,
       case when {BLANK_CUSTOMER} then ['missing_customer'] else []::varchar[] end as reject_reasons
from order_lines
"""

REJECT_NEGATIVE_QUANTITY = """
select order_id, source_file, product_id, cast(quantity as integer) as quantity,
       coalesce(cast(quantity as integer) >= 0, true) as accepted,
       case when cast(quantity as integer) < 0 then ['negative_quantity'] else []::varchar[] end as reject_reasons
from order_lines
"""

FLAG_UNKNOWN_PRODUCT = """
select order_id, source_file, product_id,
       product_id is null or product_id not in (select product_id from product_catalog where product_id is not null)
           as unknown_product
from order_lines
"""

VALIDATE_ORDERS = f"""
with v as (
    select order_id, source_file, customer_id, product_id, cast(quantity as integer) as quantity,
           list_filter([case when {BLANK_CUSTOMER} then 'missing_customer' end,
                        case when cast(quantity as integer) < 0 then 'negative_quantity' end], lambda x: x is not null)
               as reject_reasons
    from order_lines
)
select order_id, source_file, customer_id, product_id, quantity,
       len(reject_reasons) = 0 as accepted, reject_reasons,
       product_id is null or product_id not in (select product_id from product_catalog where product_id is not null)
           as unknown_product
from v
"""

VALIDATED_DAILY_SALES = f"""
with {ENRICHED.replace("from order_lines", f"from order_lines where not {BLANK_CUSTOMER} and coalesce(cast(quantity as integer) >= 0, true)")}
select order_date, channel, category, order_currency,
{DAILY_SALES_MEASURES}
from enriched
group by all
"""

LATE_ORDER_LINES = """
with t as (
    select order_id, source_file, product_id,
           cast(timezone('UTC', cast(order_timestamp as timestamptz)) as date) as order_date,
           make_date(year, month, day) as folder_date
    from order_lines
    where order_timestamp is not null
)
select order_id, source_file, product_id, order_date, folder_date,
       cast(folder_date - order_date as integer) as days_late
from t
where order_date <> folder_date
"""

DUPLICATE_ORDER_LINES = """
select order_id, order_timestamp, customer_id, product_id, quantity, unit_price, currency,
       payment_method, channel, count(*) as copies
from order_lines
group by all
having count(*) >= 2
"""

DUPLICATE_DIMENSION_KEYS = """
select 'customer' as dimension, customer_id as id, count(*) as rows,
       count(distinct (customer_id, first_name, last_name, email, country, state, created_at, loyalty_tier)) as distinct_rows,
       count(distinct (customer_id, first_name, last_name, email, country, state, created_at, loyalty_tier)) > 1 as conflicting
from customer_master group by customer_id having count(*) >= 2
union all
select 'product', product_id, count(*),
       count(distinct (product_id, sku, product_name, category, unit_price, currency, active)),
       count(distinct (product_id, sku, product_name, category, unit_price, currency, active)) > 1
from product_catalog group by product_id having count(*) >= 2
"""

ORPHAN_ORDER_KEYS = """
with t as (
    select order_id, customer_id, product_id,
           cast(quantity as integer) * cast(unit_price as decimal(10,2)) as value
    from order_lines
)
select 'customer' as dimension, customer_id as id, count(*) as lines,
       count(distinct order_id) as orders, sum(value) as sales
from t
where customer_id is not null
  and customer_id not in (select customer_id from customer_master where customer_id is not null)
group by customer_id
union all
select 'product', product_id, count(*), count(distinct order_id), sum(value)
from t
where product_id is not null
  and product_id not in (select product_id from product_catalog where product_id is not null)
group by product_id
"""

PRICE_MISMATCH_LINES = f"""
with o as (
    select order_id, source_file, product_id, cast(unit_price as decimal(10,2)) as order_price from order_lines
), p as (
    select product_id, cast(unit_price as decimal(10,2)) as catalog_price from product_catalog
)
select o.order_id, o.source_file, o.product_id, o.order_price, p.catalog_price,
       cast(o.order_price - p.catalog_price as decimal(11,2)) as difference,
       {half_up("cast((o.order_price - p.catalog_price) * 100 as hugeint)", "cast(p.catalog_price * 100 as hugeint)", 4, 4)} as pct
from o join p on o.product_id = p.product_id
where o.order_price is not null and p.catalog_price is not null and o.order_price <> p.catalog_price
"""

STANDARDIZE_TIMESTAMPS = """
with t as (
    select source_file, line_no, order_timestamp as raw_timestamp,
           regexp_replace(order_timestamp, '^\\s+|\\s+$', '', 'g') as s
    from order_landing
)
select source_file, line_no, raw_timestamp,
       coalesce(
           case when regexp_full_match(s, '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}(:\\d{2}(\\.\\d{1,9})?)?(Z|[+-]\\d{2}:\\d{2})')
                then timezone('UTC', try_cast(s as timestamptz)) end,
           case when regexp_full_match(s, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
                then try_strptime(s, '%Y-%m-%d %H:%M:%S') end,
           case when regexp_full_match(s, '\\d{2}/\\d{2}/\\d{4} \\d{2}:\\d{2}')
                then try_strptime(s, '%d/%m/%Y %H:%M') end,
           case when regexp_full_match(s, '\\d{4}-\\d{2}-\\d{2}')
                then try_strptime(s, '%Y-%m-%d') end,
           case when regexp_full_match(s, '-?\\d{1,12}') and abs(cast(s as bigint)) <= 253402300799
                then timezone('UTC', to_timestamp(cast(s as bigint))) end
       ) as order_ts
from t
"""
