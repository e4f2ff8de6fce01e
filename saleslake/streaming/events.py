"""Streaming clickstream jobs: de-duplication to bronze, 5-minute counts and sessions.

Events arrive late (up to ``LATENESS``) and re-delivered copies arrive up to
``COPY_DELAY`` after the first. De-duplication keeps each event id in state for the sum
of the two, so a copy is always recognised and no late event is dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from saleslake import schemas
from saleslake.functions import casts
from saleslake.functions.dates import local_date
from saleslake.operators.events import BUCKET_SECONDS, SESSION_GAP_SECONDS
from saleslake.streaming.upsert import RangeUpsert, part_column, run_available

LATENESS = "4 days"
COPY_DELAY = "4 days"
DEDUP_DELAY = "8 days"
WINDOW_SECONDS = 300

EVENT_TABLE_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in schemas.EVENT_FIELDS]
    + [T.StructField(c, T.IntegerType()) for c in schemas.FOLDER_FIELDS]
)


def event_file_stream(spark: SparkSession, root: str, fmt: str = "parquet", files_per_batch: int | None = None) -> DataFrame:
    """Web events from files arriving below ``root`` ('parquet' with text columns, or 'json')."""
    reader = spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if fmt == "json":
        return reader.schema(schemas.EVENTS_JSON_SCHEMA).json(root)
    return reader.schema(EVENT_TABLE_SCHEMA).parquet(root)


def dedup_events(events: DataFrame, delay: str = DEDUP_DELAY) -> DataFrame:
    typed = events.withColumn("event_timestamp", casts.to_instant("event_timestamp"))
    return typed.withWatermark("event_timestamp", delay).dropDuplicatesWithinWatermark(["event_id"])


def events_to_bronze(events: DataFrame, bronze_path: str, checkpoint: str) -> None:
    """Append each event once to bronze (partitioned by folder date), across batches and restarts."""
    unique = dedup_events(events).select(*[f.name for f in schemas.EVENTS_SCHEMA.fields])
    writer = unique.writeStream.format("parquet").option("path", bronze_path).partitionBy(*schemas.FOLDER_FIELDS)
    run_available(writer.outputMode("append"), checkpoint)


def _window_start(ts: F.Column) -> F.Column:
    micros = F.unix_micros(ts)
    step = WINDOW_SECONDS * 1_000_000
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))


def event_count_partials(batch: DataFrame) -> DataFrame:
    typed = batch.withColumn("event_timestamp", casts.to_instant("event_timestamp"))
    start = _window_start(F.col("event_timestamp"))
    return (
        typed.select(
            local_date(start).alias("window_date"),
            start.alias("window_start"),
            "event_type",
            "event_id",
            "customer_id",
        )
        .where(F.col("window_start").isNotNull())
        .distinct()
    )


def event_counts_from_partials(partials: DataFrame) -> DataFrame:
    part = part_column(partials)
    out = partials.groupBy(*part, "window_date", "window_start", "event_type").agg(
        F.count_distinct("event_id").alias("events"), F.count_distinct("customer_id").alias("visitors")
    )
    end = F.timestamp_micros(F.unix_micros("window_start") + F.lit(WINDOW_SECONDS * 1_000_000))
    return out.select(*part, "window_date", "window_start", end.alias("window_end"), "event_type", "events", "visitors")


def event_counts_upsert(root: str) -> RangeUpsert:
    """Five-minute counts per event type, made anew for each day a batch touches.

    Re-deliveries are removed because events are counted by distinct id.
    """
    return RangeUpsert(f"{root}/event_counts_5m", "window_date", event_count_partials, event_counts_from_partials)


def session_partials(batch: DataFrame) -> DataFrame:
    typed = batch.where(F.col("session_id").isNotNull()).withColumn("event_ts", casts.to_instant("event_timestamp"))
    return typed.select("session_id", "event_id", "event_ts", "event_type").distinct()


def _numbered(rows: DataFrame, keys: list[str], begin: str, end: str) -> DataFrame:
    """Add ``piece``: the same number for rows of one key with no idle time over ``SESSION_GAP_SECONDS`` between them."""
    order = Window.partitionBy(*keys).orderBy(begin)
    idle = F.unix_micros(begin) - F.unix_micros(F.lag(end).over(order))
    marked = rows.withColumn("breaks", F.coalesce(idle > SESSION_GAP_SECONDS * 1_000_000, F.lit(False)))
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    return marked.withColumn("piece", F.count_if("breaks").over(so_far)).drop("breaks")


def sessions_from_partials(partials: DataFrame) -> DataFrame:
    """Pieces are formed within ``BUCKET_SECONDS`` first, then joined where they go on in a later bucket.

    So events are sorted once, and a session with very many of them is spread over tasks.
    """
    keys = [*part_column(partials), "session_id"]
    bucket = F.floor(F.unix_micros("event_ts") / (BUCKET_SECONDS * 1_000_000))
    events = partials.dropDuplicates(["event_id"]).where(F.col("event_ts").isNotNull()).withColumn("bucket", bucket)
    short = _numbered(events, [*keys, "bucket"], "event_ts", "event_ts").groupBy(*keys, "bucket", "piece").agg(
        F.min("event_ts").alias("started_at"),
        F.max("event_ts").alias("ended_at"),
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("event_type") == "add_to_cart", 1)).alias("cart_adds"),
        F.count(F.when(F.col("event_type") == "checkout", 1)).alias("checkouts"),
    )
    counts = [F.sum(c).alias(c) for c in ("events", "cart_adds", "checkouts")]
    whole = _numbered(short.drop("bucket", "piece"), keys, "started_at", "ended_at").groupBy(*keys, "piece")
    return whole.agg(F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), *counts).drop("piece")


def session_activity_upsert(root: str) -> RangeUpsert:
    """Session pieces (30 idle minutes close a piece), made anew for the ranges of sessions a batch touches.

    A late event lands in its piece, merging or splitting pieces as needed, because every
    touched session is rebuilt from all of its events.
    """
    return RangeUpsert(f"{root}/session_activity", "session_id", session_partials, sessions_from_partials, hashed=True)


def run_upsert(events: DataFrame, handler: RangeUpsert, checkpoint: str) -> None:
    run_available(events.writeStream.foreachBatch(handler), checkpoint)


def closed_windows(counts: DataFrame, lateness_seconds: int = 4 * 86400) -> DataFrame:
    """The 5-minute count rows whose window can no longer change.

    A window is closed once it ends at least ``lateness_seconds`` before the newest window
    seen, because no event arrives later than that. The counts table has one row per
    window and event type, so its size follows time, not traffic.
    """
    newest = counts.agg(F.max("window_start")).first()[0]
    if newest is None:
        return counts
    limit = F.timestamp_micros(F.unix_micros(F.lit(newest)) - F.lit(lateness_seconds * 1_000_000))
    return counts.where(F.col("window_end") <= limit)


def emit_closed_windows(counts: DataFrame, path: str, lateness_seconds: int = 4 * 86400) -> None:
    """Append the windows that closed since the last call to the table at ``path``, each once.

    What is there already is left out by key, so a call that was stopped can simply be repeated.
    """
    counts.limit(0).write.mode("ignore").parquet(path)
    emitted = counts.sparkSession.read.schema(counts.schema).parquet(path).select("window_start", "event_type")
    known = emitted.withColumnsRenamed({"window_start": "known_start", "event_type": "known_type"})
    closed = closed_windows(counts, lateness_seconds)
    same = (closed["window_start"] == known["known_start"]) & closed["event_type"].eqNullSafe(known["known_type"])
    closed.join(known, same, "left_anti").write.mode("append").parquet(path)
