"""Repeatable splits, subscriber samples and baseline errors over them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinerank.operators import evaluation as ev
from cinerank.operators import splits as ops
from cinerank.sources import tables

_COLS = ["user_id", "item_id", "rating", "rated_on"]
# Bucket of a (user, item) pair: first 8 hex digits of md5('5:user:item') mod 10.
_BUCKET = "CAST(('0x' || substr(md5('5:' || user_id || ':' || item_id), 1, 8)) AS BIGINT) % 10"


def split_three_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each usable rating assigned to train, validation or test (60/20/20)."""
    return ops.split_three_way(tables.usable_ratings(spark, data_dir).select(*_COLS))


SPLIT_THREE_WAY_SQL = f"""
SELECT user_id, item_id, rating, rated_on,
       CASE WHEN {_BUCKET} < 6 THEN 'train' WHEN {_BUCKET} < 8 THEN 'validation'
            ELSE 'test' END AS split
FROM movie_ratings WHERE rating BETWEEN 1 AND 5
"""


def split_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each usable rating assigned to train or test (70/30)."""
    return ops.split_holdout(tables.usable_ratings(spark, data_dir).select(*_COLS))


SPLIT_HOLDOUT_SQL = f"""
SELECT user_id, item_id, rating, rated_on,
       CASE WHEN {_BUCKET} < 7 THEN 'train' ELSE 'test' END AS split
FROM movie_ratings WHERE rating BETWEEN 1 AND 5
"""


def sample_ratings(spark: SparkSession, data_dir: str, percent: int = 10) -> DataFrame:
    """All usable ratings of a repeatable sample of subscribers (10% by default)."""
    return ops.sample_ratings(tables.usable_ratings(spark, data_dir).select(*_COLS), percent)


SAMPLE_RATINGS_SQL = """
SELECT user_id, item_id, rating, rated_on FROM movie_ratings
WHERE rating BETWEEN 1 AND 5
  AND CAST(('0x' || substr(md5('sample:' || user_id), 1, 8)) AS BIGINT) % 100 < 10
"""


def global_mean_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of predicting the train mean on the validation and test parts."""
    return ev.global_mean_rmse(split_three_way(spark, data_dir))


GLOBAL_MEAN_RMSE_SQL = f"""
WITH s AS (SELECT rating, CASE WHEN {_BUCKET} < 6 THEN 'train' WHEN {_BUCKET} < 8
                               THEN 'validation' ELSE 'test' END AS split
           FROM movie_ratings WHERE rating BETWEEN 1 AND 5),
m AS (SELECT avg(rating) AS mu FROM s WHERE split = 'train')
SELECT split, round((SELECT mu FROM m), 9) AS train_mean, count(*) AS n_rows,
       round(sqrt(avg((rating - (SELECT mu FROM m)) ^ 2)), 9) AS rmse
FROM s WHERE split <> 'train' GROUP BY split
"""


def item_mean_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of predicting each title's train mean on the validation and test parts."""
    return ev.item_mean_rmse(split_three_way(spark, data_dir))


ITEM_MEAN_RMSE_SQL = f"""
WITH s AS (SELECT item_id, rating, CASE WHEN {_BUCKET} < 6 THEN 'train' WHEN {_BUCKET} < 8
                                        THEN 'validation' ELSE 'test' END AS split
           FROM movie_ratings WHERE rating BETWEEN 1 AND 5),
im AS (SELECT item_id, avg(rating) AS mu FROM s WHERE split = 'train' GROUP BY item_id),
g AS (SELECT avg(rating) AS mu FROM s WHERE split = 'train')
SELECT s.split, count(*) AS n_rows, count(*) FILTER (WHERE im.mu IS NULL) AS n_fallback,
       round(sqrt(avg((s.rating - coalesce(im.mu, (SELECT mu FROM g))) ^ 2)), 9) AS rmse
FROM s LEFT JOIN im ON im.item_id = s.item_id
WHERE s.split <> 'train' GROUP BY s.split
"""
