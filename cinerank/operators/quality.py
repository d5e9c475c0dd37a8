"""Data-quality checks, quarantine and de-duplication of rating tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.functions.expressions import (MAX_STARS, MIN_STARS, ordering_key, utc_date,
                                            valid_rating)

# Ratings loaded more than this many days after they were given count as late.
LATE_AFTER_DAYS = 7

# Checks reported by validate_ratings, in report order.
RATING_CHECKS = ["rows", "null_rating", "rating_out_of_range", "null_rated_on",
                 "unknown_item", "repeated_rows", "repeated_pairs", "late_rows"]


def _with_catalog_flag(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``in_catalog``.  The catalog side is one row per title, so Spark
    broadcasts it when its size allows and otherwise shuffle-joins it."""
    ids = catalog.select("item_id").distinct().withColumn("in_catalog", F.lit(True))
    return (ratings.join(ids, "item_id", "left")
            .withColumn("in_catalog", F.coalesce(F.col("in_catalog"), F.lit(False))))


def is_late(rated_on: str = "rated_on", loaded_at: str = "loaded_at",
            days: int = LATE_AFTER_DAYS):
    """A dated row whose UTC load date is more than ``days`` after the day it was given."""
    return (F.col(rated_on).isNotNull()
            & (F.datediff(utc_date(loaded_at), F.col(rated_on)) > days))


def validate_ratings(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Counts per data-quality check: ``check, n_rows``; every check appears.

    Row-level checks come from one pass; repeated rows and pairs from one
    aggregation per pair that also counts the distinct versions of the pair.
    """
    flagged = _with_catalog_flag(ratings, catalog)
    row_level = flagged.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("rating").isNull()).alias("null_rating"),
        F.count_if(F.col("rating").isNotNull()
                   & ~F.col("rating").between(MIN_STARS, MAX_STARS)).alias("rating_out_of_range"),
        F.count_if(F.col("rated_on").isNull()).alias("null_rated_on"),
        F.count_if(~F.col("in_catalog")).alias("unknown_item"),
        F.count_if(is_late()).alias("late_rows"))
    versions = F.struct("rating", "rated_on", "loaded_at")
    per_pair = ratings.groupBy("user_id", "item_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct(versions).alias("n_versions"))
    pair_level = per_pair.agg(
        F.sum(F.col("n") - F.col("n_versions")).alias("repeated_rows"),
        F.count_if(F.col("n") > 1).alias("repeated_pairs"))

    def stack(df: DataFrame, names: list[str]) -> DataFrame:
        pairs = ", ".join(f"'{n}', CAST({n} AS BIGINT)" for n in names)
        return df.selectExpr(f"stack({len(names)}, {pairs}) AS (check, n_rows)")

    row_names = ["rows", "null_rating", "rating_out_of_range", "null_rated_on",
                 "unknown_item", "late_rows"]
    out = stack(row_level, row_names).unionByName(
        stack(pair_level, ["repeated_rows", "repeated_pairs"]))
    return out.select("check", F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"))


def quarantine_reason(catalog_flag: str = "in_catalog"):
    """First applicable reason a rating row cannot be used, else null."""
    r = F.col("rating")
    return (F.when(r.isNull(), F.lit("null_rating"))
            .when(~r.between(MIN_STARS, MAX_STARS), F.lit("bad_rating"))
            .when(~F.col(catalog_flag), F.lit("unknown_item")))


def split_quarantine(ratings: DataFrame, catalog: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rating rows into (clean, quarantined).  Quarantined rows keep all
    columns plus ``reason``; clean plus quarantined is exactly the input."""
    cols = ratings.columns
    flagged = _with_catalog_flag(ratings, catalog).withColumn("reason", quarantine_reason())
    clean = flagged.where(F.col("reason").isNull()).select(*cols)
    bad = flagged.where(F.col("reason").isNotNull()).select(*cols, "reason")
    return clean, bad


def validate_new_user_ratings(new_ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per (user, item) to be served: ``user_id, item_id, n_rows, rating, status``.

    ``status`` is the first of unknown_item, conflict, bad_rating that applies, else ok;
    ``rating`` is the pair's single distinct rating, null on a conflict.
    """
    per_pair = new_ratings.groupBy("user_id", "item_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.collect_set("rating").alias("stars"))
    flagged = _with_catalog_flag(per_pair, catalog)
    single = F.when(F.size("stars") == 1, F.col("stars")[0])
    status = (F.when(~F.col("in_catalog"), F.lit("unknown_item"))
              .when(F.size("stars") > 1, F.lit("conflict"))
              .when(~valid_rating(single), F.lit("bad_rating"))
              .otherwise(F.lit("ok")))
    return flagged.select("user_id", "item_id", "n_rows", single.cast("int").alias("rating"),
                          status.alias("status"))


def dedupe_latest_ratings(ratings: DataFrame) -> DataFrame:
    """One current rating per pair: ``user_id, item_id, rating, rated_on, n_rows``.

    The winner has the latest ``rated_on`` (null oldest), then the latest
    ``loaded_at``, then the higher rating.  ``max`` over an ordering struct is
    combined map-side, so a pair repeated many times never gathers in one task.
    """
    best = ratings.groupBy("user_id", "item_id").agg(
        F.max(ordering_key()).alias("best"), F.count(F.lit(1)).alias("n_rows"))
    return best.select(
        "user_id", "item_id", F.col("best.rating").alias("rating"),
        F.when(F.col("best.has_date"), F.col("best.rated_on")).alias("rated_on"), "n_rows")
