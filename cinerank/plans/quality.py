"""Data-quality jobs: checks, quarantine, de-duplication and validation of new ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinerank.operators import quality as ops
from cinerank.session import work_dir
from cinerank.sources import sinks, tables


def validate_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of rows failing each data-quality check of the ratings table."""
    return ops.validate_ratings(tables.movie_ratings(spark, data_dir),
                                tables.movie_titles(spark, data_dir))


VALIDATE_RATINGS_SQL = """
WITH r AS (SELECT * FROM movie_ratings),
pairs AS (SELECT user_id, item_id, count(*) AS n FROM r GROUP BY 1, 2),
d AS (SELECT DISTINCT * FROM r)
SELECT 'rows' AS "check", (SELECT count(*) FROM r) AS n_rows
UNION ALL SELECT 'null_rating', (SELECT count(*) FROM r WHERE rating IS NULL)
UNION ALL SELECT 'rating_out_of_range',
  (SELECT count(*) FROM r WHERE rating IS NOT NULL AND rating NOT BETWEEN 1 AND 5)
UNION ALL SELECT 'null_rated_on', (SELECT count(*) FROM r WHERE rated_on IS NULL)
UNION ALL SELECT 'unknown_item',
  (SELECT count(*) FROM r WHERE item_id NOT IN (SELECT item_id FROM movie_titles))
UNION ALL SELECT 'repeated_rows', (SELECT count(*) FROM r) - (SELECT count(*) FROM d)
UNION ALL SELECT 'repeated_pairs', (SELECT count(*) FROM pairs WHERE n > 1)
UNION ALL SELECT 'late_rows',
  (SELECT count(*) FROM r WHERE rated_on IS NOT NULL
     AND CAST(timezone('UTC', loaded_at) AS DATE) - rated_on > 7)
"""


def quarantine_bad_ratings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split the ratings into usable and quarantined rows, write both tables, and
    return the quarantined rows with their reason."""
    out_dir = out_dir or work_dir(spark, "quarantine_bad_ratings")
    clean, bad = ops.split_quarantine(tables.movie_ratings(spark, data_dir),
                                      tables.movie_titles(spark, data_dir))
    sinks.write_table(clean, f"{out_dir}/clean_ratings")
    sinks.write_table(bad, f"{out_dir}/quarantined_ratings")
    return spark.read.parquet(f"{out_dir}/quarantined_ratings")


QUARANTINE_BAD_RATINGS_SQL = """
SELECT r.user_id, r.item_id, r.rating, r.rated_on, r.loaded_at,
       CASE WHEN r.rating IS NULL THEN 'null_rating'
            WHEN r.rating NOT BETWEEN 1 AND 5 THEN 'bad_rating'
            ELSE 'unknown_item' END AS reason
FROM movie_ratings r
WHERE r.rating IS NULL OR r.rating NOT BETWEEN 1 AND 5
   OR r.item_id NOT IN (SELECT item_id FROM movie_titles)
"""


def dedupe_latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current rating per subscriber and title, with the number of versions seen."""
    return ops.dedupe_latest_ratings(tables.usable_ratings(spark, data_dir))


DEDUPE_LATEST_RATINGS_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (
           PARTITION BY user_id, item_id
           ORDER BY rated_on IS NOT NULL DESC, rated_on DESC, loaded_at DESC, rating DESC) AS rn,
         count(*) OVER (PARTITION BY user_id, item_id) AS n_rows
  FROM movie_ratings WHERE rating BETWEEN 1 AND 5)
SELECT user_id, item_id, rating, rated_on, n_rows FROM r WHERE rn = 1
"""


def validate_new_user_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status of each (user, title) of the subscribers to be served."""
    return ops.validate_new_user_ratings(tables.new_user_ratings(spark, data_dir),
                                         tables.movie_titles(spark, data_dir))


VALIDATE_NEW_USER_RATINGS_SQL = """
WITH p AS (
  SELECT user_id, item_id, count(*) AS n_rows, count(DISTINCT rating) AS nd, min(rating) AS r
  FROM new_user_ratings GROUP BY 1, 2)
SELECT user_id, item_id, n_rows, CASE WHEN nd = 1 THEN r END AS rating,
       CASE WHEN item_id NOT IN (SELECT item_id FROM movie_titles) THEN 'unknown_item'
            WHEN nd > 1 THEN 'conflict'
            WHEN r NOT BETWEEN 1 AND 5 THEN 'bad_rating'
            ELSE 'ok' END AS status
FROM p
"""
