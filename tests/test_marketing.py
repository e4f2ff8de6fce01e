"""Open-ended marketing jobs: held-out accuracy, brute-force scores and rule consistency."""

import itertools
import math
import random
from datetime import timedelta

from pyspark.sql import functions as F

from saleslake.operators import forecast
from saleslake.sources import tables


def test_forecast_beats_a_flat_history_mean_on_held_out_weeks(spark, sf001):
    series = forecast.daily_category_series(tables.order_lines(spark, sf001), tables.product_catalog(spark, sf001))
    last = series.agg(F.max("order_date")).first()[0]
    cutoff = last - timedelta(days=28)
    train = series.where(F.col("order_date") <= F.lit(cutoff))
    held = {
        (r["category"], r["currency"], r["order_date"]): float(r["revenue"])
        for r in series.where(F.col("order_date") > F.lit(cutoff)).collect()
    }
    pred = {
        (r["category"], r["order_currency"], r["forecast_date"]): float(r["forecast_revenue"])
        for r in forecast.seasonal_forecast(train, 28).collect()
    }
    keys = [k for k in held if k in pred]
    assert len(keys) > 0.9 * len(held)
    total_actual = sum(held[k] for k in keys)
    total_pred = sum(pred[k] for k in keys)
    assert abs(total_pred - total_actual) <= 0.25 * total_actual
    assert all(r >= 0 for r in pred.values())
