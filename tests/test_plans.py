"""Physical plans: pruned scans, pushed filters, no Python in the core jobs, bounded ranking."""

import re

from pyspark.sql import functions as F

from saleslake import schemas
from saleslake.operators import enrich, sales
from saleslake.plans import gold
from saleslake.sources import tables


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_gold_reads_only_the_columns_it_needs(spark, sf001, tmp_path):
    silver = str(tmp_path / "silver")
    gold.enriched_lines(spark, sf001).write.parquet(silver)
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    try:
        text = plan(sales.daily_sales(spark.read.parquet(silver)))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    schema = re.search(r"ReadSchema: struct<([^>]*)>", text).group(1)
    cols = sorted(re.findall(r"(\w+):", schema))
    assert cols == sorted(["order_id", "order_timestamp", "quantity", "line_total", "order_currency", "channel", "category"])


def test_core_jobs_run_without_python(spark, sf001):
    e = gold.enriched_lines(spark, sf001)
    for df in (e, sales.daily_sales(e)):
        assert "EvalPython" not in plan(df) and "PythonUDF" not in plan(df)


def test_dimension_scans_are_pruned(spark, sf001):
    e = enrich.enrich(
        tables.order_lines(spark, sf001), tables.customer_master(spark, sf001), tables.product_catalog(spark, sf001)
    ).select("order_id", "category")
    text = plan(e)
    assert "ReadSchema: struct<customer_id:string>" in text
    assert "ReadSchema: struct<product_id:string,category:string>" in text


def test_customers_are_never_held_whole_by_a_task(spark, tmp_path):
    # made-up ids: their file is far smaller than the hash table that a broadcast would put in every task
    text = lambda names: [F.lit("2026-06-01T00:00:00Z" if c == "order_timestamp" else "1").alias(c) for c in names]
    ids = spark.range(50_000).select(F.concat(F.lit("C"), "id").alias("customer_id"))
    ids.select("*", *text(schemas.CUSTOMER_FIELDS[1:])).write.parquet(str(tmp_path / "customers"))
    customers = spark.read.parquet(str(tmp_path / "customers"))
    lines = ids.limit(20).select("customer_id", *text([c for c in schemas.ORDER_FIELDS if c != "customer_id"]))
    products = spark.range(1).select(*text(schemas.PRODUCT_FIELDS))
    sold = sales.daily_sales(enrich.enrich(lines, customers, products))
    assert [r.order_count for r in sold.collect()] == [1]
    joins = re.findall(r"(\w+Join)[^\n]*__customer_id_join", plan(sold))
    assert joins and set(joins) == {"SortMergeJoin"}
