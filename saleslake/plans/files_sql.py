"""SQL (DuckDB dialect) stating what the file-zone jobs return over ``lake_files``."""

LIST_LAKE_FILES = """
select case when contains(path, '/') then regexp_extract(path, '^(.*)/[^/]*$', 1) else '' end as directory,
       regexp_extract(path, '[^/]*$') as name,
       path,
       octet_length(content) as bytes
from lake_files
"""

CREATE_BRONZE_COPY = """
select path as source_path, 'bronze/' || substr(path, 5) as target_path,
       octet_length(content) as bytes, sha256(content) as sha256, 'copied' as status
from lake_files
where starts_with(path, 'raw/')
"""

BRONZE_CSV_TO_PARQUET = """
select 'orders' as dataset,
       printf('year=%d/month=%02d/day=%02d', year, month, day) as partition,
       count(*) as row_count
from order_lines group by all
union all
select 'customers', '', count(*) from customer_master
union all
select 'products', '', count(*) from product_catalog
"""

LANDING_FILE_CHECK = """
with f as (
    select path, content, regexp_extract(path, '[^/]*$') as name, octet_length(content) as size
    from lake_files
),
k as (
    select *,
           case when starts_with(name, '.') or starts_with(name, '_') then 'hidden'
                when size = 0 then 'empty'
                when ends_with(lower(name), '.csv') and (starts_with(path, 'raw/orders/') or starts_with(path, 'landing/'))
                     then 'orders_csv'
                when ends_with(lower(name), '.jsonl') then 'events_jsonl'
                else 'other' end as kind
    from f
),
t as (
    select path, kind,
           case when kind = 'orders_csv' then string_split(decode(content), chr(10)) end as lines
    from k
),
h as (
    select path, kind, lines,
           regexp_replace(regexp_replace(lines[1], '^' || chr(65279), ''), chr(13) || '$', '') as first_line
    from t
)
select path, kind,
       case when kind = 'orders_csv' then first_line end as header,
       case when kind = 'orders_csv'
            then first_line = 'order_id,order_timestamp,customer_id,product_id,quantity,unit_price,currency,payment_method,channel'
       end as header_ok,
       case when kind = 'orders_csv'
            then cast(len(list_filter(lines[2:], lambda s: trim(regexp_replace(s, '\\s', ' ', 'g')) <> '')) as bigint)
       end as data_lines
from h
"""
