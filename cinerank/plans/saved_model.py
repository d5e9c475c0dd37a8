"""Jobs that score with the saved factor model (``user_vectors`` and ``item_vectors``)."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.functions.expressions import dot, squared_error, valid_rating
from cinerank.operators import evaluation as ev
from cinerank.operators import recommend as rec
from cinerank.operators import scoring
from cinerank.operators.foldin import explain_fold_in, fold_in_users
from cinerank.operators.splits import split_three_way as split_rows
from cinerank.operators.stats import metric, supported_titles
from cinerank.plans.splits import split_three_way
from cinerank.session import work_dir
from cinerank.sources import blocks, sinks, tables

SAVED_RANK = 12
# Ranks compared when choosing how many leading factors of the saved vectors to use.
CANDIDATE_RANKS = (4, 8, 12)

# Dot product of the two saved vectors, in double precision.
_DOT = "list_dot_product(CAST(u.features AS DOUBLE[]), CAST(i.features AS DOUBLE[]))"
_BUCKET = "CAST(('0x' || substr(md5('5:' || r.user_id || ':' || r.item_id), 1, 8)) AS BIGINT) % 10"


def saved_model(spark: SparkSession, data_dir: str) -> scoring.FactorModel:
    return scoring.FactorModel(SAVED_RANK, tables.user_vectors(spark, data_dir),
                               tables.item_vectors(spark, data_dir))


def join_actual_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each usable rating next to the saved model's prediction for its pair."""
    return scoring.join_actual_predicted(tables.usable_ratings(spark, data_dir),
                                         saved_model(spark, data_dir))


JOIN_ACTUAL_PREDICTED_SQL = f"""
SELECT r.user_id, r.item_id, r.rating, {_DOT} AS prediction
FROM movie_ratings r JOIN user_vectors u ON u.user_id = r.user_id
JOIN item_vectors i ON i.item_id = r.item_id
WHERE r.rating BETWEEN 1 AND 5
"""


def predict_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prediction for every distinct rated pair the saved model knows."""
    return scoring.predict_distinct_pairs(saved_model(spark, data_dir),
                                          tables.movie_ratings(spark, data_dir))


PREDICT_PAIRS_SQL = f"""
SELECT p.user_id, p.item_id, {_DOT} AS prediction
FROM (SELECT DISTINCT user_id, item_id FROM movie_ratings) p
JOIN user_vectors u ON u.user_id = p.user_id JOIN item_vectors i ON i.item_id = p.item_id
"""


def predict_one(spark: SparkSession, data_dir: str, user_id: int = 0,
                item_id: int = 500) -> DataFrame:
    """Prediction for one chosen subscriber and title (no row if either is unknown)."""
    return scoring.predict_one(saved_model(spark, data_dir), user_id, item_id)


PREDICT_ONE_SQL = f"""
SELECT u.user_id, i.item_id, {_DOT} AS prediction
FROM user_vectors u JOIN item_vectors i ON u.user_id = 0 AND i.item_id = 500
"""


def parsed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return blocks.parse_request_blocks(tables.request_lines(spark, data_dir))


def predict_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per request line with the saved model's score, null when it cannot score."""
    scored = scoring.predict_requests(saved_model(spark, data_dir),
                                      parsed_requests(spark, data_dir))
    return scored.select("file_name", "line_no", "user_id", "item_id", "prediction")


# Request lines: per file, a header 'ITEM:' sets the item; 'USER,DATE' lines are requests.
REQUESTS_SQL = r"""
WITH l AS (
  SELECT file_name, line_no,
         CASE WHEN suffix(line, chr(13)) THEN line[1:length(line) - 1] ELSE line END AS text
  FROM request_lines),
c AS (
  SELECT file_name, line_no, text,
         CASE WHEN regexp_full_match(text, '[ \t]*[0-9]+[ \t]*:[ \t]*')
              THEN TRY_CAST(regexp_extract(text, '[0-9]+') AS BIGINT) END AS hdr_item,
         CASE WHEN regexp_full_match(text, '[ \t]*[0-9]+[ \t]*,[ \t]*[0-9]{4}-[0-9]{2}-[0-9]{2}[ \t]*')
              THEN TRY_CAST(regexp_extract(text, '^[ \t]*([0-9]+)', 1) AS BIGINT) END AS q_user,
         TRY_CAST(regexp_extract(text, '([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE) AS q_day
  FROM l WHERE NOT regexp_full_match(text, '[ \t]*')),
f AS (
  SELECT *, max(CASE WHEN hdr_item IS NOT NULL THEN line_no END)
              OVER (PARTITION BY file_name ORDER BY line_no) AS header_line_no
  FROM c)
SELECT f.file_name, f.header_line_no, f.line_no, h.hdr_item AS item_id, f.q_user AS user_id,
       f.q_day AS requested_on
FROM f JOIN c h ON h.file_name = f.file_name AND h.line_no = f.header_line_no
WHERE f.hdr_item IS NULL AND f.q_user IS NOT NULL AND f.q_day IS NOT NULL
"""

PARSE_REQUEST_BLOCKS_SQL = REQUESTS_SQL

PREDICT_REQUESTS_SQL = f"""
WITH q AS ({REQUESTS_SQL})
SELECT q.file_name, q.line_no, q.user_id, q.item_id, {_DOT} AS prediction
FROM q LEFT JOIN user_vectors u ON u.user_id = q.user_id
LEFT JOIN item_vectors i ON i.item_id = q.item_id
"""


def rmse_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved model's error on each part of the 60/20/20 split."""
    rows = split_three_way(spark, data_dir)
    scored = scoring.attach_predictions(rows, saved_model(spark, data_dir), keep_cold=True)
    return ev.rmse_by_split(scored)


RMSE_SAVED_MODEL_SQL = f"""
WITH s AS (
  SELECT r.rating, {_DOT} AS prediction,
         CASE WHEN {_BUCKET} < 6 THEN 'train' WHEN {_BUCKET} < 8 THEN 'validation'
              ELSE 'test' END AS split
  FROM movie_ratings r LEFT JOIN user_vectors u ON u.user_id = r.user_id
  LEFT JOIN item_vectors i ON i.item_id = r.item_id
  WHERE r.rating BETWEEN 1 AND 5)
SELECT split, count(*) AS n_rows, count(prediction) AS n_scored,
       round(sqrt(avg((rating - prediction) ^ 2)), 9) AS rmse
FROM s GROUP BY split
"""


def rmse_error_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved model's error on each part of the split, with the range that chance alone explains."""
    return ev.rmse_error_ranges(scoring.attach_predictions(split_three_way(spark, data_dir), saved_model(spark, data_dir)))


def pick_best_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation RMSE of the saved vectors cut to 4, 8 and 12 factors, and the best cut.

    Validation rows meet the vectors once; the three truncated dot products are
    computed side by side in the same pass.
    """
    rows = split_three_way(spark, data_dir).where(F.col("split") == "validation")
    u = tables.user_vectors(spark, data_dir).withColumnRenamed("features", "uf")
    i = tables.item_vectors(spark, data_dir).withColumnRenamed("features", "if_")
    joined = rows.join(i, "item_id").join(u, "user_id")
    aggs = []
    for r in CANDIDATE_RANKS:
        p = dot("uf", "if_", r)
        aggs.append(F.avg(squared_error("rating", p)).alias(f"mse{r}"))
    per_rank = joined.agg(F.count(F.lit(1)).alias("n"), *aggs)
    stacked = ", ".join(f"{r}, mse{r}" for r in CANDIDATE_RANKS)
    results = per_rank.selectExpr(f"stack({len(CANDIDATE_RANKS)}, {stacked}) AS (rank, mse)", "n")
    results = results.select(F.col("rank").cast("int").alias("rank"),
                             F.sqrt("mse").alias("rmse"), F.col("n").alias("n_scored"))
    return ev.best_rank(results).withColumn("rmse", metric("rmse"))


PICK_BEST_RANK_SQL = f"""
WITH v AS (
  SELECT r.rating, CAST(u.features AS DOUBLE[]) AS uf, CAST(i.features AS DOUBLE[]) AS vf
  FROM movie_ratings r JOIN user_vectors u ON u.user_id = r.user_id
  JOIN item_vectors i ON i.item_id = r.item_id
  WHERE r.rating BETWEEN 1 AND 5 AND {_BUCKET} IN (6, 7)),
k AS (SELECT unnest([4, 8, 12]) AS rank),
e AS (
  SELECT k.rank, round(sqrt(avg((v.rating - list_dot_product(v.uf[1:k.rank], v.vf[1:k.rank])) ^ 2)), 9)
           AS rmse, count(*) AS n_scored
  FROM k, v GROUP BY k.rank)
SELECT CAST(rank AS INTEGER) AS rank, rmse, n_scored,
       row_number() OVER (ORDER BY rmse IS NULL OR isnan(rmse), rmse, rank) = 1
         AND rmse IS NOT NULL AND NOT isnan(rmse) AS is_best
FROM e
"""


def rmse_by_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved model's error by how many ratings a subscriber gave."""
    ratings = tables.usable_ratings(spark, data_dir).select("user_id", "item_id", "rating")
    scored = scoring.attach_predictions(ratings, saved_model(spark, data_dir), keep_cold=True)
    return ev.rmse_by_user_activity(ratings, scored)


RMSE_BY_USER_ACTIVITY_SQL = f"""
WITH s AS (
  SELECT r.user_id, r.rating, {_DOT} AS prediction
  FROM movie_ratings r LEFT JOIN user_vectors u ON u.user_id = r.user_id
  LEFT JOIN item_vectors i ON i.item_id = r.item_id
  WHERE r.rating BETWEEN 1 AND 5),
a AS (SELECT user_id, count(*) OVER (PARTITION BY user_id) AS n, rating, prediction FROM s),
b AS (SELECT *, CASE WHEN n < 10 THEN '1-9' WHEN n < 50 THEN '10-49'
                     WHEN n < 200 THEN '50-199' ELSE '200+' END AS band FROM a)
SELECT band, count(DISTINCT user_id) AS n_users, count(prediction) AS n_scored,
       round(sqrt(avg((rating - prediction) ^ 2)), 9) AS rmse
FROM b GROUP BY band
"""


def prediction_bias_by_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean prediction and error of the saved model for each true star value."""
    return ev.prediction_bias_by_star(join_actual_predicted(spark, data_dir))


PREDICTION_BIAS_BY_STAR_SQL = f"""
WITH s AS ({JOIN_ACTUAL_PREDICTED_SQL})
SELECT rating, count(*) AS n_scored, round(avg(prediction), 9) AS avg_prediction,
       round(sqrt(avg((rating - prediction) ^ 2)), 9) AS rmse
FROM s GROUP BY rating
"""


def cold_start_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests by what the saved model lacks to score them."""
    status = scoring.cold_start_status(saved_model(spark, data_dir),
                                       parsed_requests(spark, data_dir))
    return status.groupBy("status").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count_distinct(F.struct("user_id", "item_id")).alias("n_pairs"))


COLD_START_REPORT_SQL = f"""
WITH q AS ({REQUESTS_SQL}),
s AS (
  SELECT q.user_id, q.item_id,
         CASE WHEN u.user_id IS NOT NULL AND i.item_id IS NOT NULL THEN 'scored'
              WHEN i.item_id IS NOT NULL THEN 'no_user'
              WHEN u.user_id IS NOT NULL THEN 'no_item' ELSE 'neither' END AS status
  FROM q LEFT JOIN user_vectors u ON u.user_id = q.user_id
  LEFT JOIN item_vectors i ON i.item_id = q.item_id)
SELECT status, count(*) AS n_requests, count(DISTINCT (user_id, item_id)) AS n_pairs
FROM s GROUP BY status
"""


def new_users_without_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    new = tables.new_user_ratings(spark, data_dir)
    saved = tables.user_vectors(spark, data_dir).select("user_id")
    return new.join(saved, "user_id", "left_anti")


def fold_in_new_users(spark: SparkSession, data_dir: str, reg: float = 0.1) -> DataFrame:
    """Vectors for subscribers without a saved one, solved against the fixed item vectors."""
    ratings = new_users_without_vector(spark, data_dir).where(valid_rating("rating"))
    return fold_in_users(ratings, tables.item_vectors(spark, data_dir), reg)


def _served_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vector of each subscriber to be served: saved if any, else folded in."""
    targets = tables.new_user_ratings(spark, data_dir).select("user_id").distinct()
    saved = tables.user_vectors(spark, data_dir).join(targets, "user_id", "left_semi").select(
        "user_id", F.col("features").cast("array<double>").alias("features"))
    return saved.unionByName(fold_in_new_users(spark, data_dir).select("user_id", "features"))


def recommend_all_users_saved(spark: SparkSession, data_dir: str, k: int = 25,
                              min_ratings: int = 25, out_dir: str | None = None) -> DataFrame:
    """Top-k unrated, well-supported titles for every subscriber with a saved vector;
    the recommendations table is written and returned."""
    out_dir = out_dir or work_dir(spark, "recommend_all_users_saved")
    ratings = tables.movie_ratings(spark, data_dir)
    usable = tables.usable_ratings(spark, data_dir)
    catalog = tables.movie_titles(spark, data_dir)
    users = tables.user_vectors(spark, data_dir)
    result = rec.recommend(users, tables.item_vectors(spark, data_dir), usable, catalog,
                           rec.rated_items(ratings), k, min_ratings)
    sinks.write_table(result, out_dir)
    return spark.read.parquet(out_dir)


# Candidates of a served user: catalog titles with an item vector, enough support and no row.
_RECOMMEND_SQL = """
WITH n AS (SELECT item_id, count(*) AS n_ratings FROM {counted}
           WHERE rating BETWEEN 1 AND 5 GROUP BY item_id),
c AS (SELECT t.item_id, t.title, n.n_ratings, CAST(i.features AS DOUBLE[]) AS vf
      FROM movie_titles t JOIN n ON n.item_id = t.item_id
      JOIN item_vectors i ON i.item_id = t.item_id WHERE n.n_ratings >= 25),
rated AS ({rated}),
s AS (
  SELECT u.user_id, c.item_id, c.title, c.n_ratings,
         list_dot_product(CAST(u.features AS DOUBLE[]), c.vf) AS prediction
  FROM ({users}) u CROSS JOIN c
  WHERE NOT EXISTS (SELECT 1 FROM rated x WHERE x.user_id = u.user_id AND x.item_id = c.item_id)),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY prediction DESC, item_id) AS pos
      FROM s)
SELECT user_id, CAST(pos AS INTEGER) AS position, item_id, title, prediction, n_ratings
FROM r WHERE pos <= 25
"""

RECOMMEND_ALL_USERS_SAVED_SQL = _RECOMMEND_SQL.format(
    counted="movie_ratings",
    rated="SELECT DISTINCT user_id, item_id FROM movie_ratings",
    users="SELECT user_id, features FROM user_vectors")


def recommend_new_users_saved(spark: SparkSession, data_dir: str, k: int = 25,
                              min_ratings: int = 25) -> DataFrame:
    """Top-k titles for each subscriber to be served, from saved or folded-in vectors."""
    ratings = tables.movie_ratings(spark, data_dir)
    new = tables.new_user_ratings(spark, data_dir)
    usable = tables.usable_ratings(spark, data_dir)
    catalog = tables.movie_titles(spark, data_dir)
    users = _served_vectors(spark, data_dir)
    targets = new.select("user_id").distinct()
    rated = rec.rated_items(ratings.join(targets, "user_id", "left_semi"), new)
    n_users = targets.count()
    return rec.recommend(users, tables.item_vectors(spark, data_dir), usable, catalog, rated,
                         k, min_ratings, n_users=n_users)


def varied_recommendations(spark: SparkSession, data_dir: str, k: int = 25, max_similarity: float = 0.97,
                           min_ratings: int = 25) -> DataFrame:
    """Top-k titles for every subscriber with a saved vector, without near copies such as volumes of one series."""
    support = rec.stored_support(tables.usable_ratings(spark, data_dir), tables.movie_titles(spark, data_dir), min_ratings)
    return rec.varied_top_k(tables.user_vectors(spark, data_dir), tables.item_vectors(spark, data_dir), support,
                            rec.rated_items(tables.movie_ratings(spark, data_dir)), k, max_similarity)


def explain_recommendations(spark: SparkSession, data_dir: str, reg: float = 0.1) -> DataFrame:
    """How much each title that a folded-in subscriber rated adds to each of their recommendations."""
    used = new_users_without_vector(spark, data_dir).where(valid_rating("rating"))
    return explain_fold_in(recommend_new_users_saved(spark, data_dir), used, tables.item_vectors(spark, data_dir), reg)


def recommend_new_users_fixed_factors(spark: SparkSession, data_dir: str, k: int = 25,
                                      min_ratings: int = 25) -> DataFrame:
    """Top-k titles for each subscriber to be served, from the vectors that a fit with their ratings left."""
    ratings = tables.movie_ratings(spark, data_dir)
    new = tables.new_user_ratings(spark, data_dir)
    targets = new.select("user_id").distinct()
    users = tables.new_user_vectors(spark, data_dir).join(targets, "user_id", "left_semi")
    rated = rec.rated_items(ratings.join(targets, "user_id", "left_semi"), new)
    return rec.recommend(users, tables.item_vectors(spark, data_dir), ratings.where(valid_rating("rating")),
                         tables.movie_titles(spark, data_dir), rated, k, min_ratings)


RECOMMEND_NEW_USERS_FIXED_FACTORS_SQL = _RECOMMEND_SQL.format(
    counted="movie_ratings",
    rated="SELECT user_id, item_id FROM movie_ratings UNION SELECT user_id, item_id FROM new_user_ratings",
    users="SELECT user_id, features FROM new_user_vectors WHERE user_id IN (SELECT user_id FROM new_user_ratings)")


def ranking_quality_saved_model(spark: SparkSession, data_dir: str, k: int = 25, min_ratings: int = 25,
                                liked_from: int = 4) -> DataFrame:
    """How well the saved model's lists recover titles that subscribers liked in the test part.

    One row ``n_users, precision, recall, ndcg``, averaged over subscribers with a
    vector and a liked title; the lists are made from the other parts' ratings.
    """
    parts = split_rows(tables.usable_ratings(spark, data_dir))
    known = parts.where("split != 'test'")
    liked = parts.where((F.col("split") == "test") & (F.col("rating") >= liked_from)).select("user_id", "item_id").distinct()
    relevant = liked.groupBy("user_id").agg(F.count("*").alias("n_liked"))
    users = tables.user_vectors(spark, data_dir).join(relevant, "user_id", "left_semi")
    lists = rec.recommend(users, tables.item_vectors(spark, data_dir), known, tables.movie_titles(spark, data_dir),
                          rec.rated_items(known), k, min_ratings)
    hits = lists.join(liked, ["user_id", "item_id"]).groupBy("user_id").agg(
        F.count("*").alias("n_hits"), F.sum(1 / F.log2(F.col("position") + 1)).alias("gain"))
    best = F.array(*[F.lit(sum(1 / math.log2(p + 1) for p in range(1, n + 1))) for n in range(1, k + 1)])
    judged = relevant.join(users.select("user_id"), "user_id").join(hits, "user_id", "left").select(
        "n_liked", F.coalesce("n_hits", F.lit(0)).alias("n_hits"), F.coalesce("gain", F.lit(0.0)).alias("gain"))
    return judged.agg(
        F.count("*").alias("n_users"), F.avg(F.col("n_hits") / k).alias("precision"),
        F.avg(F.col("n_hits") / F.col("n_liked")).alias("recall"),
        F.avg(F.col("gain") / F.element_at(best, F.least("n_liked", F.lit(k)).cast("int"))).alias("ndcg"))


RANKING_QUALITY_SAVED_MODEL_SQL = f"""
WITH r AS (SELECT r.*, {_BUCKET} AS b FROM movie_ratings r WHERE r.rating BETWEEN 1 AND 5),
known AS (SELECT * FROM r WHERE b < 8),
liked AS (SELECT DISTINCT user_id, item_id FROM r WHERE b >= 8 AND rating >= 4),
lists AS ({_RECOMMEND_SQL.format(counted="known", rated="SELECT DISTINCT user_id, item_id FROM known",
                                 users="SELECT user_id, features FROM user_vectors")}),
u AS (SELECT user_id, count(*) AS n_liked FROM liked
      WHERE user_id IN (SELECT user_id FROM user_vectors) GROUP BY user_id),
h AS (SELECT user_id, count(*) AS n_hits, sum(1 / log2(position + 1)) AS gain
      FROM lists JOIN liked USING (user_id, item_id) GROUP BY user_id)
SELECT count(*) AS n_users, avg(coalesce(n_hits, 0) / 25) AS precision,
       avg(coalesce(n_hits, 0) / n_liked) AS recall,
       avg(coalesce(gain, 0) / (SELECT sum(1 / log2(p + 1)) FROM range(1, 26) t(p) WHERE p <= n_liked)) AS ndcg
FROM u LEFT JOIN h USING (user_id)
"""


def similar_titles(spark: SparkSession, data_dir: str, k: int = 25, min_ratings: int = 25) -> DataFrame:
    """For every title, the ``k`` well-supported titles whose saved vectors point most nearly the same way."""
    catalog = tables.movie_titles(spark, data_dir)
    length = F.sqrt(dot("features", "features", SAVED_RANK))
    unit = (tables.item_vectors(spark, data_dir).join(catalog.select("item_id").distinct(), "item_id", "left_semi")
            .withColumn("length", length).where("length > 0")
            .select("item_id", F.transform("features", lambda x: x.cast("double") / F.col("length")).alias("features")))
    support = supported_titles(tables.usable_ratings(spark, data_dir), catalog, min_ratings)
    n = catalog.count()
    top = rec.blocked_top_k(
        unit.select(F.col("item_id").alias("user_id"), "features", F.array("item_id").alias("rated")),
        unit.join(support.select("item_id"), "item_id", "left_semi"), k, n, n, decimals=9)
    named = catalog.select(F.col("item_id").alias("similar_item_id"), F.col("title").alias("similar_title"))
    return top.select(F.col("user_id").alias("item_id"), F.col("position").cast("int").alias("position"),
                      F.col("item_id").alias("similar_item_id"), F.col("prediction").alias("similarity")).join(
        named, "similar_item_id").select("item_id", "position", "similar_item_id", "similar_title", "similarity")


SIMILAR_TITLES_SQL = """
WITH v AS (
  SELECT t.item_id, t.title, CAST(i.features AS DOUBLE[]) AS f FROM movie_titles t JOIN item_vectors i USING (item_id)
  WHERE list_dot_product(CAST(i.features AS DOUBLE[]), CAST(i.features AS DOUBLE[])) > 0),
n AS (SELECT item_id FROM movie_ratings WHERE rating BETWEEN 1 AND 5 GROUP BY item_id HAVING count(*) >= 25),
s AS (
  SELECT a.item_id, b.item_id AS similar_item_id, b.title AS similar_title,
         round(list_dot_product(a.f, b.f) / (sqrt(list_dot_product(a.f, a.f)) * sqrt(list_dot_product(b.f, b.f))), 9)
           AS similarity
  FROM v a JOIN v b ON a.item_id <> b.item_id WHERE b.item_id IN (SELECT item_id FROM n)),
r AS (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY similarity DESC, similar_item_id) AS p FROM s)
SELECT item_id, CAST(p AS INTEGER) AS position, similar_item_id, similar_title, similarity FROM r WHERE p <= 25
"""


def unrated_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog titles each subscriber to be served has not rated anywhere."""
    new = tables.new_user_ratings(spark, data_dir)
    return rec.unrated_candidates(new, tables.movie_titles(spark, data_dir),
                                  new, tables.movie_ratings(spark, data_dir))


UNRATED_CANDIDATES_SQL = """
WITH u AS (SELECT DISTINCT user_id FROM new_user_ratings),
rated AS (SELECT user_id, item_id FROM new_user_ratings
          UNION SELECT user_id, item_id FROM movie_ratings)
SELECT u.user_id, t.item_id FROM u CROSS JOIN movie_titles t
WHERE NOT EXISTS (SELECT 1 FROM rated r WHERE r.user_id = u.user_id AND r.item_id = t.item_id)
"""
