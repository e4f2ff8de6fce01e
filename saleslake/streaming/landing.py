"""Streaming validation of partner order batches as they land.

Each micro-batch is cleaned and judged, then its accepted typed lines and its rejected
lines (raw text, typed values and reasons) are written below ``batch_id=<id>`` folders of
the typed sink and the quarantine. A replayed batch replaces its own folders, so every
landed line ends up exactly once in one of the two sinks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from saleslake import schemas
from saleslake.operators import quality
from saleslake.streaming.upsert import BATCH, run_available

LANDING_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in schemas.ORDER_FIELDS]
    + [T.StructField("source_file", T.StringType()), T.StructField("line_no", T.IntegerType())]
)


def landing_file_stream(spark: SparkSession, root: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(LANDING_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(root)


class RouteLanding:
    def __init__(self, typed_path: str, quarantine_path: str):
        self.typed_path = typed_path
        self.quarantine_path = quarantine_path

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        cleaned = quality.clean_landing_orders(batch).withColumn(BATCH, F.lit(batch_id).cast("bigint"))
        typed = [c for c in quality.CLEAN_COLUMNS if c not in ("accepted", "reasons")]
        for path, accepted, cols in [
            (self.typed_path, True, typed),
            (self.quarantine_path, False, quality.CLEAN_COLUMNS + [c for c in cleaned.columns if c.startswith("raw_")]),
        ]:
            part = cleaned.where(F.col("accepted") == F.lit(accepted)).select(*cols, BATCH)
            part.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BATCH).parquet(path)


def validate_landing(landing: DataFrame, typed_path: str, quarantine_path: str, checkpoint: str) -> None:
    run_available(landing.writeStream.foreachBatch(RouteLanding(typed_path, quarantine_path)), checkpoint)


def read_routed(spark: SparkSession, typed_path: str, quarantine_path: str) -> DataFrame:
    """Both sinks as the cleaned rows, accepted and rejected together."""
    typed = spark.read.parquet(typed_path).drop(BATCH).withColumns(
        {"accepted": F.lit(True), "reasons": F.array().cast("array<string>")}
    )
    none = spark.createDataFrame([], LANDING_SCHEMA)
    cleaned = quality.clean_landing_orders(none)  # declares the quarantine's types, as it may hold no file
    rejected = spark.read.schema(cleaned.schema).parquet(quarantine_path).select(*quality.CLEAN_COLUMNS)
    return typed.select(*quality.CLEAN_COLUMNS).unionByName(rejected)
