"""Catalog and rating statistics jobs."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql import DataFrame, SparkSession, Window

from cinerank.operators import approx as approx_ops
from cinerank.operators import spelling
from cinerank.operators import stats as ops
from cinerank.sources import tables

# Usable ratings: whole stars 1 to 5.
_USABLE = "rating BETWEEN 1 AND 5"


def item_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and mean stars of every rated title, catalog or not."""
    return ops.item_rating_stats(tables.usable_ratings(spark, data_dir))


ITEM_RATING_STATS_SQL = f"""
SELECT item_id, count(*) AS n_ratings, round(avg(rating), 9) AS avg_rating
FROM movie_ratings WHERE {_USABLE} GROUP BY item_id
"""


def item_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Support of every rated title (rows, so a repeat counts twice)."""
    return ops.item_rating_counts(tables.usable_ratings(spark, data_dir))


ITEM_RATING_COUNTS_SQL = f"""
SELECT item_id, count(*) AS n_ratings FROM movie_ratings WHERE {_USABLE} GROUP BY item_id
"""


def filter_min_support(spark: SparkSession, data_dir: str, min_ratings: int = 25) -> DataFrame:
    """Catalog titles with at least ``min_ratings`` usable ratings."""
    return ops.supported_titles(tables.usable_ratings(spark, data_dir),
                                tables.movie_titles(spark, data_dir), min_ratings)


FILTER_MIN_SUPPORT_SQL = f"""
SELECT t.item_id, t.title, c.n_ratings
FROM movie_titles t
JOIN (SELECT item_id, count(*) AS n_ratings FROM movie_ratings WHERE {_USABLE}
      GROUP BY item_id) c ON c.item_id = t.item_id
WHERE c.n_ratings >= 25
"""


def dataset_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline sizes: ratings, subscribers, rated titles and catalog titles."""
    return ops.dataset_counts(tables.usable_ratings(spark, data_dir),
                              tables.movie_titles(spark, data_dir))


DATASET_COUNTS_SQL = f"""
SELECT (SELECT count(*) FROM movie_ratings WHERE {_USABLE}) AS n_ratings,
       (SELECT count(DISTINCT user_id) FROM movie_ratings WHERE {_USABLE}) AS n_users,
       (SELECT count(DISTINCT item_id) FROM movie_ratings WHERE {_USABLE}) AS n_rated_items,
       (SELECT count(*) FROM movie_titles) AS n_items
"""


def item_star_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per star value for each title."""
    return ops.item_star_histogram(tables.usable_ratings(spark, data_dir))


ITEM_STAR_HISTOGRAM_SQL = f"""
SELECT item_id,
       count(*) FILTER (WHERE rating = 1) AS n1, count(*) FILTER (WHERE rating = 2) AS n2,
       count(*) FILTER (WHERE rating = 3) AS n3, count(*) FILTER (WHERE rating = 4) AS n4,
       count(*) FILTER (WHERE rating = 5) AS n5
FROM movie_ratings WHERE {_USABLE} GROUP BY item_id
"""


def item_yearly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings, distinct raters and mean stars per title and year given."""
    return ops.item_yearly_counts(tables.usable_ratings(spark, data_dir))


ITEM_YEARLY_COUNTS_SQL = f"""
SELECT item_id, CAST(year(rated_on) AS INTEGER) AS year, count(*) AS n_ratings,
       count(DISTINCT user_id) AS n_users, round(avg(rating), 9) AS avg_rating
FROM movie_ratings WHERE {_USABLE} AND rated_on IS NOT NULL
GROUP BY item_id, year(rated_on)
"""


def ratings_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly volume, raters and mean stars by the date ratings were given."""
    return ops.ratings_by_month(tables.usable_ratings(spark, data_dir))


RATINGS_BY_MONTH_SQL = f"""
SELECT CAST(date_trunc('month', rated_on) AS DATE) AS month, count(*) AS n_ratings,
       count(DISTINCT user_id) AS n_users, round(avg(rating), 9) AS avg_rating
FROM movie_ratings WHERE {_USABLE} AND rated_on IS NOT NULL
GROUP BY 1
"""


def user_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each subscriber's activity: count, distinct titles, mean stars, date range."""
    return ops.user_rating_stats(tables.usable_ratings(spark, data_dir))


USER_RATING_STATS_SQL = f"""
SELECT user_id, count(*) AS n_ratings, count(DISTINCT item_id) AS n_items,
       round(avg(rating), 9) AS avg_rating, min(rated_on) AS first_rated_on,
       max(rated_on) AS last_rated_on
FROM movie_ratings WHERE {_USABLE} GROUP BY user_id
"""


def user_first_rating_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribers grouped by the month of their first rating."""
    return ops.user_first_rating_cohorts(tables.usable_ratings(spark, data_dir))


USER_FIRST_RATING_COHORTS_SQL = f"""
WITH u AS (
  SELECT user_id, CAST(date_trunc('month', min(rated_on)) AS DATE) AS cohort,
         count(*) AS n, sum(rating) AS stars
  FROM movie_ratings WHERE {_USABLE} AND rated_on IS NOT NULL GROUP BY user_id)
SELECT cohort, count(*) AS n_users, CAST(sum(n) AS BIGINT) AS n_ratings,
       round(sum(stars) / sum(n), 9) AS avg_rating
FROM u GROUP BY cohort
"""


def release_decade_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog titles and their ratings by release decade (unknown years together)."""
    return ops.release_decade_stats(tables.usable_ratings(spark, data_dir),
                                    tables.movie_titles(spark, data_dir))


RELEASE_DECADE_STATS_SQL = f"""
WITH t AS (
  SELECT item_id,
         CASE WHEN regexp_full_match(trim(year_text), '[0-9]{{4}}')
              THEN CAST(trim(year_text) AS INTEGER) END AS year
  FROM movie_titles),
r AS (SELECT item_id, count(*) AS n, sum(rating) AS stars
      FROM movie_ratings WHERE {_USABLE} GROUP BY item_id)
SELECT CAST(t.year - t.year % 10 AS INTEGER) AS decade, count(*) AS n_items,
       CAST(coalesce(sum(r.n), 0) AS BIGINT) AS n_ratings,
       round(sum(r.stars) / sum(r.n), 9) AS avg_rating
FROM t LEFT JOIN r ON r.item_id = t.item_id
GROUP BY 1
"""


def unrated_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog titles nobody rated."""
    return ops.unrated_titles(tables.usable_ratings(spark, data_dir),
                              tables.movie_titles(spark, data_dir))


UNRATED_TITLES_SQL = f"""
SELECT item_id, title FROM movie_titles t
WHERE NOT EXISTS (SELECT 1 FROM movie_ratings r WHERE r.item_id = t.item_id AND r.{_USABLE})
"""


def popular_items_top_k(spark: SparkSession, data_dir: str, k: int = 25,
                        min_ratings: int = 25) -> DataFrame:
    """Best-rated well-supported titles: the list for subscribers with no history."""
    return ops.popular_items_top_k(tables.usable_ratings(spark, data_dir),
                                   tables.movie_titles(spark, data_dir), k, min_ratings)


POPULAR_ITEMS_TOP_K_SQL = f"""
WITH s AS (
  SELECT t.item_id, t.title, avg(r.rating) AS avg_rating, count(*) AS n_ratings
  FROM movie_titles t JOIN movie_ratings r ON r.item_id = t.item_id AND r.{_USABLE}
  GROUP BY t.item_id, t.title HAVING count(*) >= 25)
SELECT CAST(row_number() OVER (ORDER BY avg_rating DESC, n_ratings DESC, item_id) AS INTEGER)
         AS position, item_id, title, round(avg_rating, 9) AS avg_rating, n_ratings
FROM s ORDER BY position LIMIT 25
"""


def orphan_item_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings (any stars) of titles the catalog does not carry."""
    return ops.orphan_item_ratings(tables.movie_ratings(spark, data_dir),
                                   tables.movie_titles(spark, data_dir))


ORPHAN_ITEM_RATINGS_SQL = """
SELECT item_id, count(*) AS n_rows, count(DISTINCT user_id) AS n_users,
       min(rated_on) AS first_rated_on, max(rated_on) AS last_rated_on
FROM movie_ratings r
WHERE NOT EXISTS (SELECT 1 FROM movie_titles t WHERE t.item_id = r.item_id)
GROUP BY item_id
"""


def changed_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscriber-title pairs rated with different stars over time."""
    return ops.changed_ratings(tables.usable_ratings(spark, data_dir))


CHANGED_RATINGS_SQL = f"""
SELECT user_id, item_id, count(*) AS n_rows, count(DISTINCT rating) AS n_distinct,
       min(rating) AS min_rating, max(rating) AS max_rating
FROM movie_ratings WHERE {_USABLE}
GROUP BY user_id, item_id HAVING count(DISTINCT rating) >= 2
"""


def duplicate_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog titles held by several ids once case and stray blanks are ignored."""
    return ops.duplicate_titles(tables.movie_titles(spark, data_dir))


DUPLICATE_TITLES_SQL = r"""
WITH n AS (
  SELECT item_id,
         lower(regexp_replace(regexp_replace(title, '^[ \t]+|[ \t]+$', '', 'g'),
                              '[ \t]+', ' ', 'g')) AS norm_title
  FROM movie_titles)
SELECT norm_title, count(*) AS n_items, list_sort(list(item_id)) AS item_ids
FROM n GROUP BY norm_title HAVING count(*) >= 2
"""


def misspelled_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of catalog titles at most two typing errors apart, to spot misspelled double entries."""
    return spelling.misspelled_titles(tables.movie_titles(spark, data_dir))


def read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed catalog: four-digit release years, full titles."""
    return ops.read_catalog(tables.movie_titles(spark, data_dir))


READ_CATALOG_SQL = """
SELECT item_id,
       CASE WHEN regexp_full_match(trim(year_text), '[0-9]{4}')
            THEN CAST(trim(year_text) AS INTEGER) END AS release_year,
       title
FROM movie_titles
"""


def append_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ratings plus the new subscribers' ratings, every row of both."""
    return ops.append_ratings(tables.movie_ratings(spark, data_dir),
                              tables.new_user_ratings(spark, data_dir))


APPEND_RATINGS_SQL = """
SELECT user_id, item_id, rating, rated_on FROM movie_ratings
UNION ALL
SELECT user_id, item_id, rating, CAST(NULL AS DATE) FROM new_user_ratings
"""


def catalog_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The id-to-title lookup of the catalog."""
    return ops.catalog_titles(tables.movie_titles(spark, data_dir))


CATALOG_TITLES_SQL = "SELECT item_id, title FROM movie_titles"


def rating_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring input: the (user, item) of every usable rating row, repeats kept."""
    return ops.rating_pairs(tables.usable_ratings(spark, data_dir))


RATING_PAIRS_SQL = f"SELECT user_id, item_id FROM movie_ratings WHERE {_USABLE}"


def approx_distinct_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct subscribers per title (HyperLogLog++, 1% standard error)."""
    return approx_ops.approx_distinct_raters(tables.usable_ratings(spark, data_dir))


def approx_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct subscribers with a usable rating."""
    return approx_ops.approx_distinct_users(tables.usable_ratings(spark, data_dir))


def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of ratings per subscriber."""
    return approx_ops.approx_activity_quantiles(tables.usable_ratings(spark, data_dir))


def approx_heavy_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles holding at least 1% of all usable ratings."""
    return approx_ops.approx_heavy_items(tables.usable_ratings(spark, data_dir))


APPROX_HEAVY_ITEMS_SQL = f"""
WITH c AS (SELECT item_id, count(*) AS n_est FROM movie_ratings WHERE {_USABLE} GROUP BY item_id)
SELECT item_id, n_est FROM c WHERE n_est >= 0.01 * (SELECT sum(n_est) FROM c)
"""


def preview_new_user_ratings(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` ratings of the subscribers to be served, by subscriber, title and stars."""
    order = ["user_id", "item_id", "rating"]
    first = ops.preview(tables.new_user_ratings(spark, data_dir), n, order)
    # the window runs over the n rows shown
    position = F.row_number().over(Window.orderBy(*order)).cast("int")
    return first.select(position.alias("position"), *order)


PREVIEW_NEW_USER_RATINGS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY user_id, item_id, rating) AS INT) AS position, user_id, item_id, rating
FROM new_user_ratings ORDER BY position LIMIT 10
"""
