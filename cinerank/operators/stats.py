"""Per-title, per-subscriber and per-period rating statistics.

Inputs are rating frames already restricted to usable stars (see
``cinerank.sources.tables.usable_ratings``).  Every aggregate is algebraic or a
single distinct count, so Spark combines map-side before the shuffle and a hot
title (one item can hold a large share of all rows) is reduced to one partial
row per task before it crosses the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinerank.functions.expressions import four_digit_year, month_start

# Digits kept for reported means and errors; far below any meaningful difference.
METRIC_DIGITS = 9


def metric(c):
    return F.round(c, METRIC_DIGITS)


def item_rating_stats(ratings: DataFrame) -> DataFrame:
    """``item_id, n_ratings, avg_rating``: rows (not distinct users) and mean stars per title."""
    return ratings.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        metric(F.avg("rating")).alias("avg_rating"))


def item_rating_counts(ratings: DataFrame) -> DataFrame:
    """``item_id, n_ratings``: support of each title; a subscriber rating twice counts twice."""
    return ratings.groupBy("item_id").agg(F.count(F.lit(1)).alias("n_ratings"))


def filter_min_support(df: DataFrame, min_ratings: int = 25,
                       count_col: str = "n_ratings") -> DataFrame:
    """Rows whose support is at least ``min_ratings`` (exactly the floor qualifies)."""
    return df.where(F.col(count_col) >= F.lit(min_ratings))


def supported_titles(ratings: DataFrame, catalog: DataFrame, min_ratings: int = 25) -> DataFrame:
    """Catalog titles with at least ``min_ratings`` ratings: ``item_id, title, n_ratings``.

    Counts are reduced per title before they meet the catalog, so the join moves
    one row per title, never the rating rows.
    """
    counts = filter_min_support(item_rating_counts(ratings), min_ratings)
    return catalog.select("item_id", "title").join(counts, "item_id", "inner")


def catalog_titles(catalog: DataFrame) -> DataFrame:
    """The id-to-title lookup: ``item_id, title``."""
    return catalog.select("item_id", "title")


def read_catalog(catalog: DataFrame) -> DataFrame:
    """Typed catalog: ``item_id, release_year, title``; the year is null unless four digits."""
    return catalog.select("item_id", four_digit_year("year_text").alias("release_year"), "title")


def dataset_counts(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row: ``n_ratings, n_users, n_rated_items, n_items``.

    The two distinct counts are computed by their own partial aggregations and
    the four figures are merged by a union and one global aggregate.
    """
    nulls = {"n_ratings": None, "n_users": None, "n_rated_items": None, "n_items": None}

    def one(df: DataFrame, name: str) -> DataFrame:
        cols = [(F.col("n") if k == name else F.lit(v).cast("bigint")).alias(k)
                for k, v in nulls.items()]
        return df.select(*cols)

    n_ratings = ratings.agg(F.count(F.lit(1)).alias("n"))
    n_users = ratings.select("user_id").distinct().agg(F.count(F.lit(1)).alias("n"))
    n_rated = ratings.select("item_id").distinct().agg(F.count(F.lit(1)).alias("n"))
    n_items = catalog.agg(F.count(F.lit(1)).alias("n"))
    parts = (one(n_ratings, "n_ratings").unionByName(one(n_users, "n_users"))
             .unionByName(one(n_rated, "n_rated_items")).unionByName(one(n_items, "n_items")))
    return parts.agg(*[F.max(k).alias(k) for k in nulls])


def item_star_histogram(ratings: DataFrame) -> DataFrame:
    """``item_id, n1..n5``: rows per star value for each title."""
    return ratings.groupBy("item_id").agg(
        *[F.count_if(F.col("rating") == s).alias(f"n{s}") for s in range(1, 6)])


def item_yearly_counts(ratings: DataFrame) -> DataFrame:
    """``item_id, year, n_ratings, n_users, avg_rating`` by the year a rating was given."""
    dated = ratings.where(F.col("rated_on").isNotNull())
    return dated.groupBy("item_id", F.year("rated_on").alias("year")).agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.countDistinct("user_id").alias("n_users"),
        metric(F.avg("rating")).alias("avg_rating"))


def ratings_by_month(ratings: DataFrame) -> DataFrame:
    """``month, n_ratings, n_users, avg_rating`` by the month a rating was given."""
    dated = ratings.where(F.col("rated_on").isNotNull())
    return dated.groupBy(month_start("rated_on").alias("month")).agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.countDistinct("user_id").alias("n_users"),
        metric(F.avg("rating")).alias("avg_rating"))


def user_rating_stats(ratings: DataFrame) -> DataFrame:
    """``user_id, n_ratings, n_items, avg_rating, first_rated_on, last_rated_on``."""
    return ratings.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.countDistinct("item_id").alias("n_items"),
        metric(F.avg("rating")).alias("avg_rating"),
        F.min("rated_on").alias("first_rated_on"),
        F.max("rated_on").alias("last_rated_on"))


def user_first_rating_cohorts(ratings: DataFrame) -> DataFrame:
    """``cohort, n_users, n_ratings, avg_rating``: subscribers grouped by the month of
    their first dated rating.  Reduced per subscriber first, then per cohort."""
    dated = ratings.where(F.col("rated_on").isNotNull())
    per_user = dated.groupBy("user_id").agg(
        month_start(F.min("rated_on")).alias("cohort"),
        F.count(F.lit(1)).alias("n"),
        F.sum("rating").alias("stars"))
    return per_user.groupBy("cohort").agg(
        F.count(F.lit(1)).alias("n_users"),
        F.sum("n").alias("n_ratings"),
        metric(F.sum("stars") / F.sum("n")).alias("avg_rating"))


def release_decade_stats(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """``decade, n_items, n_ratings, avg_rating`` over catalog titles by release decade.

    Ratings are reduced per title before joining the catalog; titles outside the
    catalog drop out, titles without ratings count with zero rows.
    """
    per_item = ratings.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("stars"))
    year = four_digit_year("year_text")
    titles = catalog.select("item_id", (year - year % 10).alias("decade"))
    joined = titles.join(per_item, "item_id", "left")
    return joined.groupBy("decade").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_ratings"),
        metric(F.sum("stars") / F.sum("n")).alias("avg_rating"))


def unrated_titles(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Catalog titles with no usable rating: ``item_id, title``."""
    rated = ratings.select("item_id").distinct()
    return catalog.select("item_id", "title").join(rated, "item_id", "left_anti")


def popular_items_top_k(ratings: DataFrame, catalog: DataFrame, k: int = 25,
                        min_ratings: int = 25) -> DataFrame:
    """The ``k`` best-rated titles with enough support, the list for subscribers without history.

    ``position, item_id, title, avg_rating, n_ratings``; ties go to more ratings,
    then the smaller id.  Spark plans the ordered limit as a per-task top-k.
    """
    stats = ratings.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("avg_rating"))
    cands = catalog.select("item_id", "title").join(
        filter_min_support(stats, min_ratings), "item_id", "inner")
    order = [F.col("avg_rating").desc(), F.col("n_ratings").desc(), F.col("item_id").asc()]
    top = cands.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).alias("position"), "item_id", "title",
                      metric(F.col("avg_rating")).alias("avg_rating"), "n_ratings")


def orphan_item_ratings(all_ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Ratings (any stars) of titles missing from the catalog, per title:
    ``item_id, n_rows, n_users, first_rated_on, last_rated_on``."""
    orphans = all_ratings.join(catalog.select("item_id"), "item_id", "left_anti")
    return orphans.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("user_id").alias("n_users"),
        F.min("rated_on").alias("first_rated_on"),
        F.max("rated_on").alias("last_rated_on"))


def changed_ratings(ratings: DataFrame) -> DataFrame:
    """Pairs rated with at least two different star values:
    ``user_id, item_id, n_rows, n_distinct, min_rating, max_rating``.

    The distinct stars of a pair are at most five, so a small set per pair is
    combined map-side instead of a second distinct shuffle.
    """
    per_pair = ratings.groupBy("user_id", "item_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.size(F.collect_set("rating")).cast("bigint").alias("n_distinct"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"))
    return per_pair.where(F.col("n_distinct") >= 2)


def duplicate_titles(catalog: DataFrame) -> DataFrame:
    """Titles held by two or more ids once case and stray blanks are ignored:
    ``norm_title, n_items, item_ids`` (ids ascending)."""
    from cinerank.functions.expressions import normalise_title
    grouped = catalog.groupBy(normalise_title("title").alias("norm_title")).agg(
        F.count(F.lit(1)).alias("n_items"),
        F.array_sort(F.collect_list("item_id")).alias("item_ids"))
    return grouped.where(F.col("n_items") >= 2)


def append_ratings(ratings: DataFrame, new_ratings: DataFrame) -> DataFrame:
    """UNION ALL of two rating frames by column name; nothing is deduplicated.

    Columns one side lacks (``rated_on`` of the new ratings) come through as null.
    """
    cols = ["user_id", "item_id", "rating", "rated_on"]
    left = ratings.select(*[c for c in cols if c in ratings.columns])
    right = new_ratings.select(*[c for c in cols if c in new_ratings.columns])
    out = left.unionByName(right, allowMissingColumns=True)
    return out.select(*[c for c in cols if c in out.columns])


def rating_pairs(ratings: DataFrame) -> DataFrame:
    """Scoring input: ``user_id, item_id`` of every row, repeats kept."""
    return ratings.select("user_id", "item_id")


def preview(df: DataFrame, n: int, order_by: list) -> DataFrame:
    """The first ``n`` rows of ``df`` in a stated order (a per-task top-n, then a merge)."""
    return df.orderBy(*order_by).limit(n)
