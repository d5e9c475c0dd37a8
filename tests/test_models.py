"""Fitted-model and approximate-summary checks on the small tables."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinerank.operators import approx
from cinerank.operators.splits import split_three_way
from cinerank.sources import tables


def test_approximate_distinct_counts_stay_within_bounds(spark, sf001):
    usable = tables.usable_ratings(spark, sf001)
    exact = {r.item_id: r.n for r in usable.groupBy("item_id").agg(
        F.countDistinct("user_id").alias("n")).collect()}
    est = {r.item_id: r.n_users_est for r in approx.approx_distinct_raters(usable).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[i] - exact[i]) <= 0.05 * exact[i] for i in exact)
    n = usable.select("user_id").distinct().count()
    assert abs(approx.approx_distinct_users(usable).first()[0] - n) <= 0.02 * n


def test_activity_quantiles_are_within_one_percent_in_rank(spark, sf001):
    usable = tables.usable_ratings(spark, sf001)
    acts = sorted(r.n for r in usable.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")).collect())
    n = len(acts)
    row = approx.approx_activity_quantiles(usable).first()
    for p, v in ((0.5, row.q50), (0.9, row.q90), (0.99, row.q99)):
        lo = next(i for i, a in enumerate(acts) if a == v)
        hi = max(i for i, a in enumerate(acts) if a == v) + 1
        assert lo - 0.01 * n <= p * n <= hi + 0.01 * n
