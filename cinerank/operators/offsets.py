"""Baseline offsets: how generous a subscriber is, apart from how well a title is liked.

The offsets minimise the squared error of ``mean + subscriber's offset + title's
offset`` over the ratings plus ``damping`` times the square of every offset.  With the
titles' offsets given, each subscriber's best offset is a plain damped mean, so only the
titles' offsets are searched, by conjugate gradients.  A step is one pass over
subscribers' rated titles, in which every task adds up one number a title.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOLERANCE = 1e-5
MAX_STEPS = 500


def baseline_offsets(train: DataFrame, damping: float = 5.0) -> DataFrame:
    """``side, id, n_ratings, level`` of every subscriber and title in ``train``; level = mean + offset.

    Levels are within 0.0001 of the exact minimum: the search ends when the gradient,
    which is at least ``damping`` times the distance to it, is small enough.
    """
    spark = train.sparkSession
    mean = train.agg(F.avg("rating")).first()[0]
    titles = train.groupBy("item_id").agg(F.count("*").alias("n"), F.sum("rating").alias("stars")).orderBy("item_id").toPandas()
    schema = "side string, id long, n_ratings long, level double"
    if titles.empty:
        return spark.createDataFrame([], schema)
    ids, counts = titles["item_id"].to_numpy(np.int64), titles["n"].to_numpy(float)
    # Dealt out by subscriber once, into as many parts as are set: Spark would merge them into few, which keep
    # some cores idle in every step.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pairs = train.select("user_id", "item_id", "rating").repartition(parts, "user_id").groupBy(
        "user_id", "item_id").agg(F.count("*").alias("n"), F.sum("rating").alias("stars"))
    users = pairs.groupBy("user_id").agg(
        F.sum("n").alias("n"), F.sum("stars").alias("stars"), F.collect_list("item_id").alias("items"),
        F.collect_list(F.col("n").cast("double")).alias("times")).persist(StorageLevel.MEMORY_AND_DISK)

    def through_users(level: np.ndarray | None) -> np.ndarray:
        """What titles get back through their subscribers' damped means of ``level``, or of the stars beyond the mean."""
        def add_up(batches):
            total = np.zeros(len(ids))
            for batch in batches:
                n, items, times, user = _flat(batch)
                at = np.searchsorted(ids, items)
                if level is None:
                    own = batch.column("stars").to_numpy() - mean * n
                else:
                    own = np.bincount(user, times * level[at], batch.num_rows)
                total += np.bincount(at, times * (own / (n + damping))[user], len(ids))
            met = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(met), pa.array(total[met])], ["title", "total"])

        parts = users.select("n", "stars", "items", "times").mapInArrow(add_up, "title long, total double").groupBy(
            "title").agg(F.sum("total").alias("total")).toPandas()
        out = np.zeros(len(ids))
        out[parts["title"]] = parts["total"]
        return out

    try:
        offset = np.zeros(len(ids))
        rest = titles["stars"].to_numpy(float) - mean * counts - through_users(None)
        scale = 1 / (counts + damping)
        way, energy = scale * rest, rest @ (scale * rest)
        for _ in range(MAX_STEPS):
            if np.linalg.norm(rest) <= damping * TOLERANCE:
                break
            bent = (counts + damping) * way - through_users(way)
            step = energy / (way @ bent)
            offset, rest = offset + step * way, rest - step * bent
            before, energy = energy, rest @ (scale * rest)
            way = scale * rest + energy / before * way

        def levels(batches):
            for batch in batches:
                n, items, times, user = _flat(batch)
                liked = np.bincount(user, times * offset[np.searchsorted(ids, items)], batch.num_rows)
                own = (batch.column("stars").to_numpy() - mean * n - liked) / (n + damping)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(["user"] * batch.num_rows), batch.column("user_id"), batch.column("n"), pa.array(mean + own)],
                    ["side", "id", "n_ratings", "level"])

        found = users.select("user_id", "n", "stars", "items", "times").mapInArrow(levels, schema)
        side = spark.createDataFrame([("item", int(i), int(n), float(mean + o)) for i, n, o in zip(ids, counts, offset)], schema)
        return found.unionByName(side).checkpoint()
    finally:
        users.unpersist()


def _flat(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Subscribers' rating counts, and all their titles in a row with times rated and the subscriber's row."""
    items = batch.column("items")
    user = np.repeat(np.arange(batch.num_rows), items.value_lengths().to_numpy())
    return batch.column("n").to_numpy(), items.flatten().to_numpy(), batch.column("times").flatten().to_numpy(), user


def offsets_rmse(rows: DataFrame, levels: DataFrame, mean: float) -> DataFrame:
    """``rmse, n_rows`` of predicting ``mean`` plus both offsets; an id without an offset adds nothing."""
    side = lambda s, name: levels.where(F.col("side") == s).select(F.col("id").alias(name), (F.col("level") - mean).alias(s))
    scored = rows.join(side("item", "item_id"), "item_id", "left").join(side("user", "user_id"), "user_id", "left")
    guess = F.lit(mean) + F.coalesce("user", F.lit(0.0)) + F.coalesce("item", F.lit(0.0))
    return scored.agg(F.sqrt(F.avg(F.pow(F.col("rating") - guess, 2))).alias("rmse"), F.count("*").alias("n_rows"))
