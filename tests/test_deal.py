"""Lines are dealt over the tasks before they are grouped by order, however few files hold them."""

import pytest
from pyspark.sql import functions as F

from saleslake.operators import enrich, sales
from saleslake.operators.deal import deal_lines
from saleslake.plans import clickstream
from saleslake.streaming import orders as order_streams


def _lines(spark):
    """8,000 lines of 4,000 orders in one partition."""
    return spark.range(0, 8000, 1, 1).select(
        (F.col("id") % 4000).cast("string").alias("order_id"),
        F.timestamp_seconds("id").alias("order_timestamp"),
        F.lit("C1").alias("customer_id"),
        F.lit(1).alias("quantity"),
        F.lit(1).cast("decimal(21,2)").alias("line_total"),
        *[F.lit("x").alias(c) for c in ("order_currency", "channel", "category")],
    )


def _assert_grouped_where_dealt(df):
    """Lines are dealt by order, and no later shuffle moves rows by order id again."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    by_order = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "order_id#" in line]
    assert len(by_order) == 1 and "REPARTITION_BY_NUM" in by_order[0], plan


def test_lines_of_one_file_reach_many_partitions(spark):
    dealt = deal_lines(_lines(spark))
    sizes = [r["count"] for r in dealt.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 8000 and max(sizes) < 200
    assert sorted(dealt.collect()) == sorted(_lines(spark).collect())


@pytest.mark.parametrize(
    "job", [sales.daily_sales, sales.daily_category_revenue, sales.true_order_totals, sales.customer_value, order_streams.customer_value_partials]
)
def test_groups_by_order_are_formed_where_lines_are_dealt(spark, job):
    _assert_grouped_where_dealt(job(_lines(spark)))


def test_sample_is_drawn_where_lines_are_dealt(spark, sf0001):
    _assert_grouped_where_dealt(clickstream.stratified_order_sample(spark, sf0001))


def test_sorted_join_of_lines_and_customers_is_not_bound_to_few_partitions(spark):
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k", "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
    previous = {name: spark.conf.get(name, None) for name in conf}
    for name, value in conf.items():
        spark.conf.set(name, value)
    try:
        facts = spark.range(20_000).select(F.col("id").cast("string").alias("order_id"), (F.col("id") % 5000).cast("string").alias("customer_id"))
        customers = spark.range(5000).select(F.col("id").cast("string").alias("__c_id"), F.lit("AU").alias("country"))
        joined = enrich.left_join_dimension(facts, customers, "customer_id", "__c_id", ["order_id"])
        sizes = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
        assert sum(sizes) == 20_000 and max(sizes) < 1000  # the session has 8 shuffle partitions
    finally:
        for name, value in previous.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def test_totals_at_several_levels_are_grouped_after_lines_are_dealt(spark):
    plan = sales.sales_rollup(_lines(spark))._jdf.queryExecution().executedPlan().toString()
    dealt = [k for k, line in enumerate(plan.splitlines()) if "Exchange hashpartitioning" in line and "order_id#" in line and "REPARTITION_BY_NUM" in line]
    assert dealt and all(k < dealt[0] for k, line in enumerate(plan.splitlines()) if "HashAggregate" in line), plan
