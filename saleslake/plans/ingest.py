"""Synthetic order batches: generate seeded lines and land them in the raw orders zone."""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake import schemas
from saleslake.operators import generate
from saleslake.plans.compact import merged_path
from saleslake.session import work_dir
from saleslake.sources import files, tables
from saleslake.sources.zones import QUOTING

DEFAULT_SEED = 42
DEFAULT_RUN_AT = datetime(2026, 7, 1, 3, 0, 0)


def generate_orders(
    spark: SparkSession,
    tables_dir: str,
    n: int | None = None,
    seed: int = DEFAULT_SEED,
    run_at: datetime = DEFAULT_RUN_AT,
) -> DataFrame:
    """``n`` seeded order lines (by default one per customer_master row, for load tests)."""
    customers = tables.customer_master(spark, tables_dir)
    products = tables.product_catalog(spark, tables_dir)
    if n is None:
        n = max(customers.count(), 1)
    return generate.generate_orders(spark, customers, products, n, seed, run_at)


def batch_file(orders_root: str, run_at: datetime) -> str:
    """Path of a batch's CSV file below the orders root, from the run instant (UTC)."""
    return (
        f"{orders_root.rstrip('/')}/year={run_at:%Y}/month={run_at:%m}/day={run_at:%d}/"
        f"orders_extra_{run_at:%Y%m%d%H%M%S}.csv"
    )


def land_order_batch(spark: SparkSession, batch: DataFrame, orders_root: str, run_at: datetime) -> str:
    """Write a batch as one headed UTF-8 CSV file in its day folder; replace only that file.

    The file is written by one task to a staging folder whose name starts with '_' (so no
    scan sees it), then moved to its fixed name, which replaces an earlier landing of the
    same batch and leaves the folder's other files alone. If that landing has meanwhile become part
    of a merged file, its lines are there already: the same batch changes nothing, and another one
    under its name is an error. Returns the path of the file that holds the batch's lines alone.
    """
    target = batch_file(orders_root, run_at)
    staging = f"{orders_root.rstrip('/')}/_staging/{uuid.uuid4().hex}"
    batch.select(*schemas.ORDER_FIELDS).repartition(1).write.option("header", True).option("escape", '"').option("lineSep", "\n").csv(staging)
    fs, base = files.filesystem(staging)
    parts = [i for i in fs.get_file_info(files.pafs.FileSelector(base)) if i.base_name.startswith("part-")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one CSV part file, found {len(parts)}")
    merged = merged_path(orders_root, target)
    if files.exists(merged):
        same = files.same_content(f"{staging}/{parts[0].base_name}", merged)
        fs.delete_dir(base)
        if not same:
            raise ValueError(f"{target} was merged with other files and can't be replaced by other lines")
        return merged
    _, dst = files.filesystem(target)
    fs.create_dir(dst.rsplit("/", 1)[0], recursive=True)
    fs.move(parts[0].path, dst)
    fs.delete_dir(base)
    return target


def ingest_fake_orders(
    spark: SparkSession,
    tables_dir: str,
    orders_root: str | None = None,
    n: int = 5,
    seed: int = DEFAULT_SEED,
    run_at: datetime = DEFAULT_RUN_AT,
) -> DataFrame:
    """Generate a batch, land it under ``orders_root`` and return the file read back."""
    orders_root = orders_root or f"{work_dir(spark, 'raw')}/orders"
    batch = generate_orders(spark, tables_dir, n, seed, run_at)
    target = land_order_batch(spark, batch, orders_root, run_at)
    back = (
        spark.read.schema(schemas.ORDERS_CSV_SCHEMA)
        .option("header", True)
        .option("enforceSchema", False)
        .options(**QUOTING)
        .option("basePath", target.split("/year=")[0])
        .csv(target)
    )
    return back.select(*schemas.ORDER_FIELDS, *[F.col(c).cast("int").alias(c) for c in schemas.FOLDER_FIELDS])
