"""Scoring (user, item) pairs with a factor model.

A model is its rank plus two factor tables, ``users(user_id, features)`` and
``items(item_id, features)``.  A prediction is the dot product of the two
vectors in double precision, never clipped.  The same scoring path serves
freshly fitted ALS models and saved vector tables.

Join plan: rows meet the item factors first (one row per title, bounded by the
catalog, so Spark broadcasts them and a hot title causes no skew), then the
user factors by a shuffle on ``user_id`` that adaptive execution splits when one
subscriber is heavy.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.functions.expressions import dot, head_features, one_decimal


@dataclass
class FactorModel:
    rank: int
    users: DataFrame   # user_id, features
    items: DataFrame   # item_id, features

    def truncated(self, rank: int) -> "FactorModel":
        """The model made of the first ``rank`` factors of each vector."""
        return FactorModel(
            rank,
            self.users.select("user_id", head_features("features", rank).alias("features")),
            self.items.select("item_id", head_features("features", rank).alias("features")))


def _factor_sides(model: FactorModel):
    u = model.users.select("user_id", F.col("features").alias("u_features"))
    i = model.items.select("item_id", F.col("features").alias("i_features"))
    return u, i


def attach_predictions(rows: DataFrame, model: FactorModel, keep_cold: bool = False) -> DataFrame:
    """``rows`` plus ``prediction``.  Without ``keep_cold`` rows lacking either vector
    drop out; with it they stay and get a null prediction."""
    u, i = _factor_sides(model)
    how = "left" if keep_cold else "inner"
    joined = rows.join(i, "item_id", how).join(u, "user_id", how)
    return (joined.withColumn("prediction", dot("u_features", "i_features", model.rank))
            .drop("u_features", "i_features"))


def predict_pairs(model: FactorModel, pairs: DataFrame, cold: str = "drop") -> DataFrame:
    """``user_id, item_id, prediction`` for each input pair (repeats kept).

    ``cold="drop"`` leaves out pairs the model cannot score; ``cold="keep"`` keeps
    them with a null prediction.
    """
    if cold not in ("drop", "keep"):
        raise ValueError("cold must be 'drop' or 'keep'")
    base = pairs.select("user_id", "item_id")
    return attach_predictions(base, model, keep_cold=(cold == "keep")).select(
        "user_id", "item_id", "prediction")


def predict_distinct_pairs(model: FactorModel, rated: DataFrame) -> DataFrame:
    """Score each distinct (user, item) pair of ``rated`` once."""
    return predict_pairs(model, rated.select("user_id", "item_id").distinct())


def predict_one(model: FactorModel, user_id: int, item_id: int) -> DataFrame:
    """One row ``user_id, item_id, prediction`` when both vectors exist, else none.

    Both id filters reach the Parquet scans, so only two vectors are read.
    """
    u = (model.users.where(F.col("user_id") == F.lit(user_id))
         .select("user_id", F.col("features").alias("u_features"),
                 F.lit(item_id).cast("bigint").alias("item_id")))
    i = (model.items.where(F.col("item_id") == F.lit(item_id))
         .select("item_id", F.col("features").alias("i_features")))
    return u.join(i, "item_id", "inner").select(
        "user_id", "item_id", dot("u_features", "i_features", model.rank).alias("prediction"))


def join_actual_predicted(ratings: DataFrame, model: FactorModel) -> DataFrame:
    """``user_id, item_id, rating, prediction`` for every rating row the model can score.

    Rating rows are scored directly, so a pair rated twice gives two rows that
    share one prediction and nothing is multiplied by a self-join.
    """
    return attach_predictions(ratings.select("user_id", "item_id", "rating"), model).select(
        "user_id", "item_id", "rating", "prediction")


def join_predictions(ratings: DataFrame, predictions: DataFrame) -> DataFrame:
    """Inner equi-join of rating rows with a table of one prediction per pair."""
    preds = predictions.select("user_id", "item_id", "prediction")
    return ratings.join(preds, ["user_id", "item_id"], "inner")


def predict_requests(model: FactorModel, requests: DataFrame) -> DataFrame:
    """Every request row plus ``prediction``; null when either vector is missing."""
    return attach_predictions(requests, model, keep_cold=True)


def prediction_lines(scored: DataFrame, fallback_score: float | None) -> DataFrame:
    """Lines of the prediction files for scored requests: ``file_name, line_no, value, fallback``.

    One line per request, numbered as in the request file, with its score to one decimal
    (``fallback_score`` where it has none), and ``ITEM:`` for each header that has requests.
    """
    score = F.coalesce(F.col("prediction"), F.lit(fallback_score).cast("double"))
    scores = scored.select("file_name", "line_no", one_decimal(score).alias("value"),
                           F.col("prediction").isNull().alias("fallback"))
    headers = scored.select(
        "file_name", F.col("header_line_no").alias("line_no"),
        F.concat(F.col("item_id").cast("string"), F.lit(":")).alias("value"), F.lit(False).alias("fallback")).distinct()
    return scores.unionByName(headers)


def cold_start_status(model: FactorModel, requests: DataFrame) -> DataFrame:
    """``requests`` plus ``status``: scored, no_user, no_item or neither."""
    u = model.users.select("user_id", F.lit(True).alias("has_user"))
    i = model.items.select("item_id", F.lit(True).alias("has_item"))
    j = requests.join(i, "item_id", "left").join(u, "user_id", "left")
    hu, hi = F.col("has_user").isNotNull(), F.col("has_item").isNotNull()
    status = (F.when(hu & hi, F.lit("scored")).when(hi, F.lit("no_user"))
              .when(hu, F.lit("no_item")).otherwise(F.lit("neither")))
    return j.withColumn("status", status).drop("has_user", "has_item")
