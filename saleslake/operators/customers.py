"""Customer-level gold tables: RFM scores, top spenders and identity groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslake.functions import casts
from saleslake.functions.text import strip
from saleslake.operators.ranking import positions, top_k
from saleslake.session import checkpoint_root

MICROS_PER_DAY = 86_400_000_000


def customer_rfm_scores(value: DataFrame) -> DataFrame:
    """Recency, frequency and monetary quintile scores (1-5, higher is better) per currency.

    Scores come from exact positions within each currency (see
    :func:`saleslake.operators.ranking.positions`), so a currency with very many customers is
    sorted by the whole cluster, not by one task.
    """
    ref = value.agg(F.max("last_order_at")).first()[0]
    base = value.select(
        "customer_id",
        "order_currency",
        F.floor(
            (F.unix_micros(F.lit(ref).cast("timestamp")) - F.unix_micros("last_order_at")) / F.lit(MICROS_PER_DAY)
        ).cast("int").alias("recency_days"),
        F.col("order_count").alias("frequency"),
        F.col("total_spend").alias("monetary"),
    )
    cust = F.col("customer_id").asc()
    scored = base
    for score, order in [
        ("r_score", [F.col("recency_days").desc_nulls_first(), cust]),
        ("f_score", [F.col("frequency").asc_nulls_first(), cust]),
        ("m_score", [F.col("monetary").asc_nulls_first(), cust]),
    ]:
        ranked = positions(scored, ["order_currency"], order, position_col="__p", size_col="__n")
        scored = ranked.withColumn(score, F.ceil(F.col("__p") * 5 / F.col("__n")).cast("int")).drop("__p", "__n")
    return scored.select(
        "customer_id", "order_currency", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score"
    )


def top_customers_by_spend(value: DataFrame, customers: DataFrame, k: int = 100) -> DataFrame:
    order = [F.col("total_spend").desc_nulls_last(), F.col("customer_id").asc()]
    top = top_k(value, ["order_currency"], order, k, bucket_cols=["customer_id"])
    ranked_ids = top.select("customer_id").distinct()
    tiers = customers.join(ranked_ids, "customer_id", "left_semi").groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("__rows"), F.first("loyalty_tier").alias("__tier")
    )
    joined = top.join(tiers, "customer_id", "left")
    return joined.select(
        "order_currency",
        F.col("rank").cast("int").alias("rank"),
        "customer_id",
        "total_spend",
        "order_count",
        F.when(F.col("__rows") == 1, F.col("__tier")).alias("loyalty_tier"),
    )


def normalized_email(c: str = "email"):
    e = F.lower(strip(c))
    return F.when(e != "", e)


def customer_identity_groups(customers: DataFrame, max_rounds: int = 1000) -> DataFrame:
    """Connected components of customer ids linked by a shared normalized email.

    Labels propagate over the id-email graph: each email takes the smallest label of its
    ids, each id the smallest label of its emails, and then the label of its label (pointer
    jumping, which shortens long chains geometrically), until no label changes. Labels
    are always ids of the same component, so the fixpoint is the component's smallest id.
    Every round is written to the checkpoint folder, so the plan never grows with the
    number of rounds.
    """
    checkpoint_root(customers.sparkSession)
    ids = customers.select("customer_id").distinct()
    edges = (
        customers.select("customer_id", normalized_email().alias("email"))
        .where(F.col("email").isNotNull())
        .distinct()
        .checkpoint()
    )
    labels = ids.withColumn("label", F.col("customer_id")).checkpoint()
    for _ in range(max_rounds):
        email_label = edges.join(labels, "customer_id").groupBy("email").agg(F.min("label").alias("email_label"))
        offered = edges.join(email_label, "email").groupBy("customer_id").agg(F.min("email_label").alias("offer"))
        stepped = labels.join(offered, "customer_id", "left").select(
            "customer_id", "label", F.least("label", F.coalesce("offer", "label")).alias("__new")
        )
        jumps = stepped.select(F.col("customer_id").alias("__via"), F.col("__new").alias("__jump"))
        updated = (
            stepped.join(jumps, stepped["__new"] == jumps["__via"], "left")
            .select(
                "customer_id",
                F.least("__new", F.coalesce("__jump", "__new")).alias("__next"),
                "label",
            )
            .select(
                "customer_id",
                F.col("__next").alias("label"),
                (F.col("__next") < F.col("label")).alias("__changed"),
            )
            .checkpoint()
        )
        changed = updated.where("__changed").limit(1).count()
        labels = updated.drop("__changed")
        if changed == 0:
            break
    else:
        raise RuntimeError(f"identity groups did not converge in {max_rounds} rounds")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").select("customer_id", F.col("label").alias("group_id"), "group_size")


PROFILE = ["first_name", "last_name", "email", "country", "state", "loyalty_tier"]


def customer_dimension(customers: DataFrame, groups: DataFrame) -> DataFrame:
    """One cleaned row per customer id, with its identity group as ``person_id``.

    The row with the latest ``created_at`` gives all columns; ties go to the first row by its
    profile, NULLs last. Rows without an id are left out. The choice is an aggregate, so an id
    repeated very often is reduced before the shuffle.
    """
    text = lambda c: F.when(strip(c) != "", strip(c))
    folded = {"email": F.lower, "loyalty_tier": F.lower, "country": F.upper, "state": F.upper}
    clean = customers.where(F.col("customer_id").isNotNull()).select(
        "customer_id",
        *[folded.get(c, lambda value: value)(text(c)).alias(c) for c in PROFILE],
        casts.to_instant(text("created_at")).alias("created_at"),
    )
    age = F.coalesce(-F.unix_micros("created_at"), F.lit(2**63 - 1)).alias("age")
    order = [column for c in PROFILE for column in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))]
    best = clean.groupBy("customer_id").agg(F.min(F.struct(age, *order, "created_at")).alias("best"))
    people = groups.select("customer_id", F.col("group_id").alias("person_id"))
    return best.join(people, "customer_id").select("customer_id", "person_id", *[f"best.{c}" for c in [*PROFILE, "created_at"]])
