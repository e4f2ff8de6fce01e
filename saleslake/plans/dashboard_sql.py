"""SQL (DuckDB dialect) stating what the dashboard jobs return."""

OBJECTS = """
objects as (
    select path, line_no, cast(line as json) as j
    from summary_exports
    where contains(path, '/part-') and regexp_replace(line, '^\\s+|\\s+$', '', 'g') <> ''
)
"""


def coerce(field: str) -> str:
    j = f"j->'{field}'"
    text = f"regexp_replace(j->>'{field}', '^\\s+|\\s+$', '', 'g')"
    return (
        f"coalesce(case when json_type({j}) in ('UBIGINT', 'BIGINT', 'DOUBLE') then cast(j->>'{field}' as double) "
        f"when json_type({j}) = 'VARCHAR' and regexp_full_match({text}, '[+-]?(\\d+(\\.\\d*)?|\\.\\d+)([eE][+-]?\\d+)?') "
        f"and isfinite(cast({text} as double)) then cast({text} as double) end, 0)"
    )


COERCE_METRICS = f"""
with {OBJECTS}
select path, line_no,
       {coerce('order_count')} as order_count,
       {coerce('units_sold')} as units_sold,
       {coerce('gross_sales')} as gross_sales,
       {coerce('avg_line_total')} as avg_line_total
from objects
"""

DASHBOARD_REFRESH = f"""
with m as ({COERCE_METRICS})
select coalesce(sum(gross_sales), 0) as total_sales, coalesce(sum(order_count), 0) as total_orders,
       coalesce(sum(units_sold), 0) as total_units, count(*) as summary_rows
from m
"""

DASHBOARD_TOTALS_BY_CURRENCY = f"""
with {OBJECTS}
select j->>'order_currency' as order_currency,
       sum({coerce('gross_sales')}) as total_sales,
       sum({coerce('order_count')}) as total_orders,
       sum({coerce('units_sold')}) as total_units,
       count(*) as summary_rows
from objects group by all
"""


def typed(field: str, sql_type: str) -> str:
    return f"case when json_type(j->'{field}') in ('UBIGINT', 'BIGINT', 'DOUBLE') then try_cast(j->>'{field}' as {sql_type}) end"


SCAN_SUMMARY_JSON = f"""
with {OBJECTS}
select path, line_no,
       case when json_type(j->'order_date') = 'VARCHAR' then try_cast(j->>'order_date' as date) end as order_date,
       j->>'channel' as channel, j->>'category' as category, j->>'order_currency' as order_currency,
       {typed('order_count', 'bigint')} as order_count,
       {typed('units_sold', 'bigint')} as units_sold,
       {typed('gross_sales', 'decimal(31,2)')} as gross_sales,
       {typed('avg_line_total', 'decimal(25,6)')} as avg_line_total,
       case when json_type(j->'processed_at') = 'VARCHAR'
            then timezone('UTC', try_cast(j->>'processed_at' as timestamptz)) end as processed_at
from objects
"""
