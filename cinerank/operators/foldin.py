"""Fold-in: a vector for a new subscriber from their ratings and fixed item vectors.

With the item vectors V held fixed, the user's vector is the ALS user step:
solve ``(V'V + reg * n * I) u = V'r`` over the user's n ratings.  Spark sums the
entries of ``V'V`` and ``V'r`` per user, combined before the shuffle, and numpy
then solves the small systems of many users at once.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.functions.expressions import dot

FOLD_IN_SCHEMA = "user_id long, n long, features array<double>"


def _regularised(pdf: pd.DataFrame, reg: float, rank: int) -> np.ndarray:
    """``V'V + reg * n * I`` of every row's user."""
    upper = np.triu_indices(rank)
    gram = np.zeros((len(pdf), rank, rank))
    gram[:, upper[0], upper[1]] = gram[:, upper[1], upper[0]] = np.vstack(pdf["gram"].to_numpy())
    return gram + (reg * pdf["n"].to_numpy())[:, None, None] * np.eye(rank)


def _solve(reg: float, rank: int, side: str, result: str):
    """Replace the column ``side`` by ``result``, the solution of the user's equations for it."""
    def run(batches):
        for pdf in batches:
            solved = np.linalg.solve(_regularised(pdf, reg, rank), np.vstack(pdf[side].to_numpy())[:, :, None])[:, :, 0]
            yield pdf.drop(columns=["gram", side]).assign(**{result: list(solved)})
    return run


def _rank(item_factors: DataFrame) -> int:
    return item_factors.select(F.max(F.size("features"))).first()[0] or 1


def _equations(ratings: DataFrame, item_factors: DataFrame, rank: int) -> DataFrame:
    """``user_id, n, gram, rhs``: the sums that each user's equations are made of."""
    v = [F.get("features", F.lit(k)).cast("double") for k in range(rank)]
    gram = [F.sum(v[i] * v[j]) for i, j in zip(*np.triu_indices(rank))]
    rhs = [F.sum(x * F.col("rating")) for x in v]
    joined = ratings.select("user_id", "item_id", "rating").join(item_factors.select("item_id", "features"), "item_id")
    return joined.groupBy("user_id").agg(F.count("*").alias("n"), F.array(*gram).alias("gram"), F.array(*rhs).alias("rhs"))


def fold_in_users(ratings: DataFrame, item_factors: DataFrame, reg: float = 0.1) -> DataFrame:
    """``user_id, n, features`` for every user in ``ratings`` with at least one row
    whose item has a vector.  ``ratings`` must hold only usable stars."""
    rank = _rank(item_factors)
    return _equations(ratings, item_factors, rank).mapInPandas(_solve(reg, rank, "rhs", "features"), FOLD_IN_SCHEMA)


def explain_fold_in(recommended: DataFrame, ratings: DataFrame, item_factors: DataFrame, reg: float = 0.1) -> DataFrame:
    """How much each rated title adds to each prediction of a folded-in user:
    ``user_id, position, item_id, because_item_id, contribution``.

    A folded-in vector is a sum with one term per rating, so a prediction is too.  The
    user's equations are solved once per recommended title instead of once per pair of a
    recommended and a rated one.  Contributions add up to the prediction.
    """
    rank = _rank(item_factors)
    factors = item_factors.select("item_id", F.col("features").cast("array<double>").alias("features"))
    asked = recommended.select("user_id", "position", "item_id").join(factors, "item_id").join(
        _equations(ratings, item_factors, rank).drop("rhs"), "user_id").select(
        "user_id", "position", "item_id", "n", "gram", "features")
    solved = asked.mapInPandas(_solve(reg, rank, "features", "answer"),
                               "user_id long, position int, item_id long, n long, answer array<double>")
    used = ratings.groupBy("user_id", "item_id").agg(F.sum("rating").alias("stars")).join(factors, "item_id").select(
        "user_id", F.col("item_id").alias("because_item_id"), "stars", "features")
    return solved.join(used, "user_id").select(
        "user_id", "position", "item_id", "because_item_id", (dot("answer", "features", rank) * F.col("stars")).alias("contribution"))
