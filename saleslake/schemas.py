"""Declared schemas of every dataset in the lake.

Raw and bronze data is text: each field is read as a string exactly as it appears in the
file (an empty field is NULL). Silver and gold columns are typed.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The nine order fields, in the order of the standard order CSV header.
ORDER_FIELDS = [
    "order_id",
    "order_timestamp",
    "customer_id",
    "product_id",
    "quantity",
    "unit_price",
    "currency",
    "payment_method",
    "channel",
]

# Folder columns found by partition discovery below raw/orders and raw/web_events.
FOLDER_FIELDS = ["year", "month", "day"]

CUSTOMER_FIELDS = [
    "customer_id",
    "first_name",
    "last_name",
    "email",
    "country",
    "state",
    "created_at",
    "loyalty_tier",
]

PRODUCT_FIELDS = [
    "product_id",
    "sku",
    "product_name",
    "category",
    "unit_price",
    "currency",
    "active",
]

EVENT_FIELDS = [
    "event_id",
    "event_timestamp",
    "customer_id",
    "session_id",
    "event_type",
    "page",
    "product_id",
    "search_term",
    "device",
    "utm_source",
]


def text_schema(fields: list[str]) -> T.StructType:
    """All-text schema with nullable string columns, in the given order."""
    return T.StructType([T.StructField(f, T.StringType(), True) for f in fields])


ORDERS_CSV_SCHEMA = text_schema(ORDER_FIELDS)
CUSTOMERS_CSV_SCHEMA = text_schema(CUSTOMER_FIELDS)
PRODUCTS_CSV_SCHEMA = text_schema(PRODUCT_FIELDS)
EVENTS_JSON_SCHEMA = text_schema(EVENT_FIELDS)

# Columns of silver orders_enriched, in order.
ENRICHED_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("order_timestamp", T.TimestampType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("order_unit_price", T.DecimalType(10, 2)),
        T.StructField("line_total", T.DecimalType(21, 2)),
        T.StructField("order_currency", T.StringType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("loyalty_tier", T.StringType()),
        T.StructField("sku", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("product_unit_price", T.DecimalType(10, 2)),
        T.StructField("product_currency", T.StringType()),
        T.StructField("product_active", T.BooleanType()),
    ]
)
ENRICHED_COLUMNS = [f.name for f in ENRICHED_SCHEMA.fields]

# Gold daily_sales_summary and its JSON export.
SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("order_date", T.DateType()),
        T.StructField("channel", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("order_currency", T.StringType()),
        T.StructField("order_count", T.LongType()),
        T.StructField("units_sold", T.LongType()),
        T.StructField("gross_sales", T.DecimalType(31, 2)),
        T.StructField("avg_line_total", T.DecimalType(25, 6)),
        T.StructField("processed_at", T.TimestampType()),
    ]
)
SUMMARY_KEYS = ["order_date", "channel", "category", "order_currency"]
SUMMARY_MEASURES = ["order_count", "units_sold", "gross_sales", "avg_line_total"]

# Typed web events (bronze events Parquet).
EVENTS_SCHEMA = T.StructType(
    [T.StructField("event_id", T.StringType()), T.StructField("event_timestamp", T.TimestampType())]
    + [T.StructField(f, T.StringType()) for f in EVENT_FIELDS[2:]]
    + [T.StructField(f, T.IntegerType()) for f in FOLDER_FIELDS]
)
