"""Repeatable train / validation / test splits and subscriber samples.

Assignment is a hash of the row's key, not a random draw, so it does not move
with partitioning, task retries or engine, and every repeat of a (user, item)
pair falls on the same side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.functions.expressions import SPLIT_SEED, sample_bucket, split_bucket


def split_column(weights: tuple[int, ...], names: tuple[str, ...], seed: int = SPLIT_SEED):
    """Column naming the part of each row; bucket = md5 hash mod sum(weights)."""
    if len(weights) != len(names):
        raise ValueError("one name per weight")
    bucket = split_bucket("user_id", "item_id", seed=seed, buckets=sum(weights))
    # A list of names by bucket needs the hash once a row; a chain of conditions would hash again for each.
    by_bucket = [F.lit(name) for weight, name in zip(weights, names) for _ in range(weight)]
    return F.get(F.array(*by_bucket), bucket)


def split_three_way(ratings: DataFrame, weights: tuple[int, int, int] = (6, 2, 2),
                    seed: int = SPLIT_SEED) -> DataFrame:
    """Adds ``split`` = train / validation / test (60/20/20 by default)."""
    return ratings.withColumn("split", split_column(weights, ("train", "validation", "test"), seed))


def split_holdout(ratings: DataFrame, weights: tuple[int, int] = (7, 3),
                  seed: int = SPLIT_SEED) -> DataFrame:
    """Adds ``split`` = train / test (70/30 by default)."""
    return ratings.withColumn("split", split_column(weights, ("train", "test"), seed))


def sample_ratings(ratings: DataFrame, percent: int = 10) -> DataFrame:
    """Every row of a repeatable ``percent``% sample of subscribers (by user id only)."""
    return ratings.where(sample_bucket("user_id") < F.lit(percent))
