"""Approximate aggregates against exact counts, and search-term normalization by brute force."""

import math
import unicodedata
from collections import Counter

from pyspark.sql import functions as F

from saleslake.plans import clickstream
from tests.compare import duckdb_rows

EXACT_VISITORS = """
select cast(timezone('UTC', cast(event_timestamp as timestamptz)) as date) as d,
       count(distinct customer_id), count(distinct session_id), count(*)
from web_events group by 1
"""


def _within(est, exact, tol):
    return est == exact if exact < 100 else abs(est - exact) <= tol * exact


def test_approx_visitors_within_bounds(spark, sf001):
    _, rows = duckdb_rows(sf001, EXACT_VISITORS)
    exact = {r[0]: r[1:] for r in rows}
    got = clickstream.approx_daily_visitors(spark, sf001).collect()
    assert len(got) == len(exact)
    for r in got:
        v, s, n = exact[r["event_date"]]
        assert _within(r["visitors"], v, 0.10) and _within(r["sessions"], s, 0.10) and r["events"] == n


def test_approx_order_count_within_bounds(spark, sf001):
    from saleslake.plans import gold

    exact = {tuple(r[:4]): r["order_count"] for r in gold.daily_sales_summary(spark, sf001).collect()}
    got = clickstream.approx_daily_order_count(spark, sf001).collect()
    assert len(got) == len(exact)
    assert all(_within(r["approx_order_count"], exact[tuple(r[:4])], 0.10) for r in got)


def test_quantiles_are_values_within_one_percent_of_rank(spark, sf001):
    from saleslake.plans import gold

    lines = gold.enriched_lines(spark, sf001).where(F.col("line_total").isNotNull())
    values = {}
    for r in lines.select("category", "order_currency", F.col("line_total").cast("double").alias("v")).collect():
        values.setdefault((r[0], r[1]), []).append(r[2])
    for r in clickstream.approx_line_total_quantiles(spark, sf001).collect():
        vs = sorted(values[(r["category"], r["order_currency"])])
        n = len(vs)
        assert r["lines"] == n
        for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == r[name]]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def _norm(s):
    return " ".join(unicodedata.normalize("NFKC", s).lower().split())


def _exact_terms(spark, sf):
    ev = spark.read.parquet(f"{sf}/web_events.parquet").dropDuplicates(["event_id"])
    rows = ev.where((F.col("event_type") == "search") & F.col("search_term").isNotNull()).collect()
    out = {}
    for r in rows:
        t = _norm(r["search_term"])
        if t:
            out.setdefault(t, []).append(r)
    return out


def test_search_terms_match_brute_force(spark, sf001):
    exact = _exact_terms(spark, sf001)
    got = {r["term"]: r for r in clickstream.search_term_counts(spark, sf001).collect()}
    assert set(got) == set(exact)
    for t, rows in exact.items():
        assert got[t]["searches"] == len(rows)
        assert got[t]["sessions"] == len({r["session_id"] for r in rows if r["session_id"] is not None})
        assert got[t]["customers"] == len({r["customer_id"] for r in rows if r["customer_id"] is not None})


def test_full_width_and_spacing_fold_together(spark):
    from saleslake.functions.text import search_term

    # Made-up search texts for the test.
    df = spark.createDataFrame([("Wireless  Mouse ",), ("ｗｉｒｅｌｅｓｓ　ｍｏｕｓｅ",), ("   ",)], "s string")
    assert [r[0] for r in df.select(search_term("s")).collect()] == ["wireless mouse", "wireless mouse", ""]


def test_top_terms_contain_every_clear_winner(spark, sf001):
    exact = _exact_terms(spark, sf001)
    by_month = {}
    for t, rows in exact.items():
        for r in rows:
            m = r["event_timestamp"][:7]
            by_month.setdefault(m, Counter())[t] += 1
    got = {}
    for r in clickstream.approx_top_search_terms(spark, sf001).collect():
        got.setdefault(str(r["month"])[:7], {})[r["term"]] = r["searches"]
    for m, counts in by_month.items():
        n = sum(counts.values())
        ranked = counts.most_common()
        cutoff = ranked[min(19, len(ranked) - 1)][1]
        for t, c in ranked:
            if c > cutoff + 0.005 * n:
                assert t in got[m]
        assert all(abs(got[m][t] - counts[t]) <= 0.005 * n for t in got[m])
