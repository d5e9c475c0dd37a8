"""Jobs over rating histories: pairs of liked titles, running means, sessions, core and offsets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.operators import histories as ops
from cinerank.operators import offsets
from cinerank.plans.splits import split_three_way
from cinerank.session import work_dir
from cinerank.sources import sinks, tables


def titles_liked_together(spark: SparkSession, data_dir: str, min_both: int = 25) -> DataFrame:
    """Titles liked by the same subscribers, with their lift over chance, for "also liked" lists."""
    return ops.titles_liked_together(tables.usable_ratings(spark, data_dir), min_both)


TITLES_LIKED_TOGETHER_SQL = """
WITH l AS (SELECT DISTINCT user_id, item_id FROM movie_ratings WHERE rating IN (4, 5)),
n AS (SELECT item_id, count(*) AS n FROM l GROUP BY item_id),
p AS (SELECT a.item_id, b.item_id AS other_item_id, count(*) AS n_both
      FROM l a JOIN l b ON a.user_id = b.user_id AND a.item_id < b.item_id GROUP BY ALL HAVING count(*) >= 25)
SELECT p.item_id, other_item_id, n_both, a.n AS n_item, b.n AS n_other,
       n_both * (SELECT count(DISTINCT user_id) FROM l)::DOUBLE / (a.n * b.n) AS lift
FROM p JOIN n a ON a.item_id = p.item_id JOIN n b ON b.item_id = p.other_item_id
"""


def item_mean_before_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dated rating with the mean stars its title had before that day."""
    return ops.item_mean_before_rating(tables.usable_ratings(spark, data_dir))


ITEM_MEAN_BEFORE_RATING_SQL = """
SELECT user_id, item_id, rating, rated_on, count(*) OVER earlier AS n_before, avg(rating) OVER earlier AS avg_before
FROM movie_ratings WHERE rating BETWEEN 1 AND 5 AND rated_on IS NOT NULL
WINDOW earlier AS (PARTITION BY item_id ORDER BY rated_on
                   RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING)
"""


def bulk_rating_sessions(spark: SparkSession, data_dir: str, gap: int = 7, min_ratings: int = 25) -> DataFrame:
    """Stretches of days in which a subscriber rated many titles."""
    return ops.bulk_rating_sessions(tables.usable_ratings(spark, data_dir), gap, min_ratings)


BULK_RATING_SESSIONS_SQL = """
WITH r AS (SELECT user_id, item_id, rated_on, lag(rated_on) OVER (PARTITION BY user_id ORDER BY rated_on) AS earlier
           FROM movie_ratings WHERE rating BETWEEN 1 AND 5 AND rated_on IS NOT NULL),
s AS (SELECT *, sum(CASE WHEN rated_on - earlier <= 7 THEN 0 ELSE 1 END)
                  OVER (PARTITION BY user_id ORDER BY rated_on, earlier NULLS FIRST ROWS UNBOUNDED PRECEDING) AS session
      FROM r)
SELECT user_id, min(rated_on) AS started_on, max(rated_on) AS ended_on, count(*) AS n_ratings,
       count(DISTINCT item_id) AS n_items
FROM s GROUP BY user_id, session HAVING count(*) >= 25
"""


def dense_rating_core(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ratings left when every subscriber and every title must keep at least ``k``."""
    return ops.dense_rating_core(tables.usable_ratings(spark, data_dir), k)


def baseline_offsets(spark: SparkSession, data_dir: str, damping: float = 5.0, out_dir: str | None = None) -> DataFrame:
    """Each subscriber's and each title's level, fitted on the train part.

    Writes ``levels`` and ``test_error`` (RMSE over the test part) under ``out_dir``.
    """
    out_dir = out_dir or work_dir(spark, "baseline_offsets")
    rows = split_three_way(spark, data_dir)
    train = rows.where("split = 'train'")
    sinks.write_table(offsets.baseline_offsets(train, damping), f"{out_dir}/levels")
    levels = spark.read.parquet(f"{out_dir}/levels")
    mean = train.agg(F.avg("rating")).first()[0]
    sinks.write_table(offsets.offsets_rmse(rows.where("split = 'test'"), levels, mean or 0.0), f"{out_dir}/test_error")
    return levels
