"""Hot keys: a customer holding a large share of the lines is split across tasks."""

from pyspark.sql import functions as F

from saleslake.operators import enrich
from saleslake.plans import clickstream, gold

SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def test_hot_customer_join_is_split(spark):
    previous = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    try:
        hot = spark.range(60000).select(
            F.col("id").cast("string").alias("order_id"),
            F.lit("2026-06-01T00:00:00Z").alias("order_timestamp"),
            F.when(F.col("id") % 3 == 0, F.lit("HOT")).otherwise(F.concat(F.lit("C"), (F.col("id") % 5000).cast("string"))).alias("customer_id"),
            F.lit("P1").alias("product_id"),
            F.lit("1").alias("quantity"),
            F.lit("1.00").alias("unit_price"),
            F.lit("AUD").alias("currency"),
            F.lit("card").alias("payment_method"),
            F.lit("web").alias("channel"),
        )
        customers = spark.range(5000).select(
            F.concat(F.lit("C"), F.col("id").cast("string")).alias("customer_id"),
            *[F.lit("x").alias(c) for c in ("first_name", "last_name", "email", "country", "state", "created_at", "loyalty_tier")],
        ).unionByName(spark.createDataFrame([("HOT", "a", "b", "c", "AU", "NSW", "t", "gold")], customers_schema()))
        products = spark.createDataFrame([("P1", "s", "n", "Home", "1.00", "AUD", "true")], "product_id string, sku string, product_name string, category string, unit_price string, currency string, active string")
        out = enrich.enrich(hot, customers, products)
        assert len(out.collect()) == 60000
        final = out._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin(skew=true)" in final and "AQEShuffleRead skewed" in final
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def customers_schema():
    return ", ".join(f"{c} string" for c in ("customer_id", "first_name", "last_name", "email", "country", "state", "created_at", "loyalty_tier"))


def test_sample_keeps_each_category_near_its_expected_count(spark, sf001):
    f = 0.05
    lines = gold.enriched_lines(spark, sf001).select(*clickstream.SAMPLE_COLUMNS)
    sizes = {r[0]: r[1] for r in lines.groupBy("category").count().collect()}
    kept = {r[0]: r[1] for r in clickstream.stratified_order_sample(spark, sf001, fraction=f, seed=3).groupBy("category").count().collect()}
    for cat, n in sizes.items():
        assert abs(kept.get(cat, 0) - n * f) <= 4 * (n * f * (1 - f)) ** 0.5 + 1
