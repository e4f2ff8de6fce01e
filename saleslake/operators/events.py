"""Clickstream operators over web events.

Events are first de-duplicated by ``event_id`` (re-deliveries are exact copies). Session
reconstruction orders one customer's events in time; to keep a customer with a very
large share of events from landing in one task, the ordering is done within
(customer, time bucket) partitions and only a one-row-per-bucket summary crosses bucket
boundaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saleslake import schemas
from saleslake.functions import casts
from saleslake.functions.dates import UTC, local_date, month_start
from saleslake.functions.text import search_term, url_path
from saleslake.operators.enrich import left_join_dimension

SESSION_GAP_SECONDS = 30 * 60
BUCKET_SECONDS = 6 * 3600
PRODUCT_PAGE = "/products/"


def typed_events(events: DataFrame) -> DataFrame:
    """Parse ``event_timestamp`` to an instant; other fields stay text."""
    return events.withColumn("event_timestamp", casts.to_instant("event_timestamp"))


def event_dedup(events: DataFrame, with_copies: bool = True) -> DataFrame:
    """One row per event id with the event's fields and the number of copies received.

    Copies are equal in every field, so they are grouped by all of them: a hash aggregate, which
    also lets filters on any field move below it.
    """
    fields = [c for c in schemas.EVENT_FIELDS[1:]] + schemas.FOLDER_FIELDS
    out = typed_events(events).groupBy("event_id", *fields).agg(F.count(F.lit(1)).alias("copies"))
    return out if with_copies else out.drop("copies")


def sessionize(events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """De-duplicated events with a ``session_key`` and ``event_ts``.

    An event with a session id keeps it. Events with no session id but a customer id are
    split per customer into sessions at gaps over ``gap_seconds``; such a session's key is
    ``customer_id + '#' + first event_id``. An event with neither is keyed ``'#' + event_id``.
    """
    ev = event_dedup(events, with_copies=False).withColumnRenamed("event_timestamp", "event_ts")
    keyed = ev.where(F.col("session_id").isNotNull()).withColumn("session_key", F.col("session_id"))
    lone = ev.where(F.col("session_id").isNull() & F.col("customer_id").isNull()).withColumn(
        "session_key", F.concat(F.lit("#"), F.col("event_id"))
    )
    inferred = gap_sessions(
        ev.where(F.col("session_id").isNull() & F.col("customer_id").isNotNull()), "customer_id", gap_seconds, bucket_seconds
    ).withColumn("session_key", F.concat(F.col("customer_id"), F.lit("#"), F.col("session_start")))
    cols = [*ev.columns, "session_key"]
    return keyed.select(*cols).unionByName(lone.select(*cols)).unionByName(inferred.select(*cols))


def gap_sessions(
    ev: DataFrame, key: str, gap_seconds: int = SESSION_GAP_SECONDS, bucket_seconds: int = BUCKET_SECONDS
) -> DataFrame:
    """Add ``session_start``: the event_id opening the gap-separated piece of ``key``'s events.

    Events (``event_ts``, ``event_id``) of one key are ordered by time, then id; a piece
    starts at the first event and wherever the gap from the previous event exceeds
    ``gap_seconds``.
    """
    secs = F.unix_micros("event_ts") / 1_000_000
    ev = ev.withColumn("__bucket", F.floor(secs / bucket_seconds))
    order = [F.col("event_ts"), F.col("event_id")]
    in_bucket = Window.partitionBy(key, "__bucket").orderBy(*order)
    ev = ev.withColumn("__prev_ts", F.lag("event_ts").over(in_bucket))
    # Last event of each bucket, carried to the next bucket that has events.
    last = ev.groupBy(key, "__bucket").agg(F.max("event_ts").alias("__last_ts"))
    carry = last.withColumn(
        "__carried_ts", F.lag("__last_ts").over(Window.partitionBy(key).orderBy("__bucket"))
    ).select(key, "__bucket", "__carried_ts")
    ev = ev.join(carry, [key, "__bucket"])
    prev = F.coalesce(F.col("__prev_ts"), F.col("__carried_ts"))
    gap = F.unix_micros("event_ts") - F.unix_micros(prev)
    ev = ev.withColumn("__starts", prev.isNull() | (gap > F.lit(gap_seconds * 1_000_000)))
    start_id = F.when(F.col("__starts"), F.col("event_id"))
    ev = ev.withColumn(
        "__start_in_bucket", F.last(start_id, ignorenulls=True).over(in_bucket.rowsBetween(Window.unboundedPreceding, 0))
    )
    # The session start that is still open at the end of each bucket, carried forward.
    open_start = ev.groupBy(key, "__bucket").agg(
        F.max_by(F.when(F.col("__starts"), F.col("event_id")), F.when(F.col("__starts"), F.struct(*order))).alias("__last_start")
    )
    w_buckets = Window.partitionBy(key).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    open_start = open_start.withColumn("__open_start", F.last("__last_start", ignorenulls=True).over(w_buckets)).select(
        key, "__bucket", "__open_start"
    )
    ev = ev.join(open_start, [key, "__bucket"])
    first_id = F.coalesce(F.col("__start_in_bucket"), F.col("__open_start"))
    helpers = ["__bucket", "__prev_ts", "__carried_ts", "__starts", "__start_in_bucket", "__open_start"]
    return ev.withColumn("session_start", first_id).drop(*helpers)


def session_summary(sessionized: DataFrame) -> DataFrame:
    def n(kind: str) -> Column:
        return F.count(F.when(F.col("event_type") == kind, 1))

    first = F.struct("event_ts", "event_id")
    return sessionized.groupBy("session_key").agg(
        F.min("customer_id").alias("customer_id"),
        F.min("event_ts").alias("started_at"),
        F.max("event_ts").alias("ended_at"),
        F.floor((F.unix_micros(F.max("event_ts")) - F.unix_micros(F.min("event_ts"))) / 1_000_000)
        .cast("bigint")
        .alias("duration_seconds"),
        F.count(F.lit(1)).alias("events"),
        n("page_view").alias("page_views"),
        n("search").alias("searches"),
        n("add_to_cart").alias("cart_adds"),
        n("remove_from_cart").alias("cart_removes"),
        n("checkout").alias("checkouts"),
        F.min_by("device", first).alias("device"),
        F.min_by("utm_source", first).alias("utm_source"),
    )


def conversion_funnel_daily(sessions: DataFrame, zone: str = UTC) -> DataFrame:
    def having(c: str) -> Column:
        return F.count(F.when(F.col(c) > 0, 1))

    out = (
        sessions.withColumn("session_date", local_date("started_at", zone))
        .groupBy("session_date", "device")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            having("page_views").alias("viewed"),
            having("searches").alias("searched"),
            having("cart_adds").alias("carted"),
            having("checkouts").alias("checked_out"),
        )
    )
    return out.withColumns(
        {
            "cart_rate": F.col("carted") / F.col("sessions"),
            "checkout_rate": F.col("checked_out") / F.col("sessions"),
        }
    )


def cart_abandonment(sessions: DataFrame, zone: str = UTC) -> DataFrame:
    carted = sessions.where(F.col("cart_adds") > 0).withColumn("session_date", local_date("started_at", zone))
    abandoned = F.col("checkouts") == 0
    out = carted.groupBy("session_date").agg(
        F.count(F.lit(1)).alias("carted_sessions"),
        F.count(F.when(abandoned, 1)).alias("abandoned"),
        F.count(F.when(abandoned & F.col("customer_id").isNotNull(), 1)).alias("abandoned_known_customer"),
    )
    return out.select(
        "session_date",
        "carted_sessions",
        "abandoned",
        (F.col("abandoned") / F.col("carted_sessions")).alias("abandonment_rate"),
        "abandoned_known_customer",
    )


def viewed_product(page: Column) -> Column:
    """Product id of a product page view ('/products/<id>', query string ignored)."""
    path = url_path(page)
    return F.when(F.startswith(path, F.lit(PRODUCT_PAGE)), F.substring(path, len(PRODUCT_PAGE) + 1, 1 << 30))


def product_view_cart_rates(events: DataFrame) -> DataFrame:
    ev = event_dedup(events, with_copies=False)
    is_view = F.col("event_type") == "page_view"
    is_add = F.col("event_type") == "add_to_cart"
    is_remove = F.col("event_type") == "remove_from_cart"
    product = F.when(is_view, viewed_product(F.col("page"))).when(is_add | is_remove, F.col("product_id"))
    out = (
        ev.withColumn("__product", product)
        .where(F.col("__product").isNotNull())
        .groupBy(F.col("__product").alias("product_id"))
        .agg(
            F.count(F.when(is_view, 1)).alias("views"),
            F.count_distinct(F.when(is_view, F.col("customer_id"))).alias("viewers"),
            F.count(F.when(is_add, 1)).alias("cart_adds"),
            F.count(F.when(is_remove, 1)).alias("cart_removes"),
        )
    )
    return out.withColumn("view_to_cart", F.when(F.col("views") > 0, F.col("cart_adds") / F.col("views")))


def search_events(events: DataFrame) -> DataFrame:
    ev = event_dedup(events, with_copies=False).where(
        (F.col("event_type") == "search") & F.col("search_term").isNotNull()
    )
    return ev.withColumn("term", search_term("search_term")).where(F.col("term") != "")


def search_term_counts(events: DataFrame) -> DataFrame:
    return search_events(events).groupBy("term").agg(
        F.count(F.lit(1)).alias("searches"),
        F.count_distinct("session_id").alias("sessions"),
        F.count_distinct("customer_id").alias("customers"),
    )


def page_view_counts(events: DataFrame, zone: str = UTC) -> DataFrame:
    ev = event_dedup(events, with_copies=False).where((F.col("event_type") == "page_view") & F.col("page").isNotNull())
    return (
        ev.withColumns({"month": month_start("event_timestamp", zone), "path": url_path(F.col("page"))})
        .groupBy("month", "path")
        .agg(
            F.count(F.lit(1)).alias("views"),
            F.count_distinct("session_id").alias("sessions"),
            F.count_distinct("customer_id").alias("customers"),
        )
    )


def product_categories(products: DataFrame) -> DataFrame:
    """The category of each product id, NULL where its catalogue rows disagree."""
    agreed = (F.count("category") == F.count(F.lit(1))) & (F.min("category") == F.max("category"))
    rows = products.where(F.col("product_id").isNotNull())
    return rows.groupBy("product_id").agg(F.when(agreed, F.min("category")).alias("category"))


def enrich_events(sessionized: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Events with their product, its category, and the customer's country and tier.

    The product comes from the event or else from its page (``/products/<id>``). ``customers``
    has one row per id, so no event is multiplied; events with unknown ids stay.
    """
    path = url_path("page")
    on_page = F.when(F.startswith(path, F.lit(PRODUCT_PAGE)), F.substring(path, len(PRODUCT_PAGE) + 1, 2**31 - 1))
    events = sessionized.withColumn("product_id", F.coalesce("product_id", F.when(on_page != "", on_page)))
    categories = product_categories(products).withColumnRenamed("product_id", "__p_id")
    people = customers.select(F.col("customer_id").alias("__c_id"), "country", "loyalty_tier")
    joined = left_join_dimension(events, categories, "product_id", "__p_id", ["event_id"])
    return left_join_dimension(joined, people.hint("merge"), "customer_id", "__c_id", ["event_id"]).select(
        "event_id", "event_ts", "session_key", "customer_id", "event_type", "page", "product_id",
        "search_term", "device", "utm_source", "category", "country", "loyalty_tier",
    )
