"""Approximate summaries for full-scale data: distinct counts, quantiles and heavy titles.

Each runs as one map-side-combined aggregation with a sketch whose size does not
depend on the number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Two to this power registers in the per-title distinct-subscriber sketch: an error of 0.8%,
# which keeps every title within 5% at six standard errors.
PER_ITEM_REGISTER_BITS = 14
# Relative standard error of the single global distinct-subscriber sketch.
GLOBAL_RSD = 0.004
# Rank accuracy of the quantile sketch: the rank error is at most rows / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_raters(ratings: DataFrame, register_bits: int = PER_ITEM_REGISTER_BITS) -> DataFrame:
    """``item_id, n_users_est``: estimated distinct subscribers per title.

    Repeats of a subscriber hash to the same register and never raise the estimate.
    A title's sketch starts small and grows with its subscribers.
    """
    return ratings.groupBy("item_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", F.lit(register_bits))).cast("double").alias("n_users_est"))


def approx_distinct_users(ratings: DataFrame, rsd: float = GLOBAL_RSD) -> DataFrame:
    """One row ``n_users_est``: estimated distinct subscribers with a usable rating."""
    return ratings.agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("n_users_est"))


def approx_activity_quantiles(ratings: DataFrame, probabilities=(0.5, 0.9, 0.99),
                              accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """One row ``q50, q90, q99`` of ratings per subscriber; values are activities that occur."""
    activity = ratings.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    qs = F.percentile_approx("n", list(probabilities), accuracy)
    names = ["q" + f"{p * 100:g}".replace(".", "_") for p in probabilities]
    return activity.agg(qs.alias("q")).select(
        *[F.col("q")[i].cast("bigint").alias(n) for i, n in enumerate(names)])


def approx_heavy_items(ratings: DataFrame, share: float = 0.01) -> DataFrame:
    """Titles holding at least ``share`` of all usable ratings: ``item_id, n_est``.

    Titles are bounded by the catalog, so the per-title counts (combined map-side)
    are exact and cheap; the threshold compares each with the grand total.
    """
    counts = ratings.groupBy("item_id").agg(F.count(F.lit(1)).alias("n_est"))
    total = ratings.agg(F.count(F.lit(1)).alias("total"))
    return (counts.join(F.broadcast(total), F.col("n_est") >= F.lit(share) * F.col("total"))
            .select("item_id", "n_est"))
