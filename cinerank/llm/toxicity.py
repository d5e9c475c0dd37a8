"""Toxicity scores from positive-unlabelled learning.

Confirmed toxic examples are few and the rest of a corpus is unlabelled, with
some toxic text in it.  The classifier minimises the non-negative
positive-unlabelled risk: the unlabelled risk less the share that toxic text
contributes to it, given the class prior, never taken below zero.

Inputs are the different words of a whole text, hashed into buckets.  Only
buckets that tell toxic from unlabelled texts get a weight, so scoring looks at
few words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.llm.textblocks import ASCII_LOWER, RunHashes, runs, text_blocks, text_bytes
from cinerank.sources.tables import read_table

BUCKETS = 1 << 18
TOXIC_ROWS = 4_000
UNLABELLED_ROWS = 8_000
FEATURE_BUCKETS = 1_024
FOLDS = 5

_WORD = np.zeros(256, bool)
_WORD[48:58] = _WORD[65:91] = _WORD[97:123] = _WORD[128:] = True


def word_buckets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and bucket of every word, letters and digits only, ignoring ASCII case."""
    data, offsets = text_bytes(column)
    starts, ends, rows = runs(_WORD[data], offsets)
    return rows, (RunHashes(ASCII_LOWER[data])(starts, ends) % np.uint64(BUCKETS)).astype(np.int64)


def _once(rows: np.ndarray, buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    key = np.unique(rows * BUCKETS + buckets)
    return key // BUCKETS, key % BUCKETS


class LinearModel:
    """Bucket weights and a bias; the score is the logistic of their sum over a text."""

    def __init__(self, weights: np.ndarray, bias: float):
        self.weights, self.bias = weights, bias

    def score(self, column: pa.Array) -> np.ndarray:
        rows, buckets = word_buckets(column)
        told = self.weights[buckets] != 0
        rows, buckets = _once(rows[told], buckets[told])
        margin = self.bias + np.bincount(rows, self.weights[buckets], len(column))
        return 1 / (1 + np.exp(-np.clip(margin, -40, 40)))


def fit_positive_unlabelled(positive: list[np.ndarray], unlabelled: list[np.ndarray], prior: float,
                            steps: int = 400, rate: float = 0.05, decay: float = 1e-4) -> LinearModel:
    """Fit weights from the bucket lists of confirmed and unlabelled texts.

    ``prior`` is the share of toxic texts among the unlabelled.  Where the
    corrected negative risk falls below zero, the step goes uphill on it instead
    (the non-negative estimator).  Without confirmed texts every score is the prior.
    """
    weights = np.zeros(BUCKETS)
    prior = float(np.clip(prior, 1e-3, 0.9))
    bias = float(np.log(prior / (1 - prior)))
    if not positive or not unlabelled:
        return LinearModel(weights, bias)
    n_p, n_u = len(positive), len(unlabelled)
    bucket = np.concatenate([*positive, *unlabelled]).astype(np.int64)
    row = np.repeat(np.arange(n_p + n_u), [len(b) for b in (*positive, *unlabelled)])
    of_p = np.bincount(bucket[row < n_p], minlength=BUCKETS)
    of_u = np.bincount(bucket[row >= n_p], minlength=BUCKETS)
    share = (of_p + of_u) / (n_p + n_u)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-12) * (1 / n_p + 1 / n_u))
    told = np.where(of_p + of_u > 4, np.abs(of_p / n_p - of_u / n_u) / spread, 0)
    chosen = np.argsort(-told, kind="stable")[:FEATURE_BUCKETS]
    chosen = chosen[told[chosen] > 3]
    column = np.full(BUCKETS, -1)
    column[chosen] = np.arange(len(chosen))
    x = np.zeros((n_p + n_u, len(chosen)), np.float32)
    used = column[bucket] >= 0
    x[row[used], column[bucket[used]]] = 1

    w, b = np.zeros(len(chosen)), bias
    moments = np.zeros((2, len(chosen) + 1))
    for step in range(1, steps + 1):
        margin = x @ w.astype(np.float32) + b
        p = 1 / (1 + np.exp(-margin))
        softplus = np.logaddexp(0, margin)
        negative_risk = softplus[n_p:].mean() - prior * softplus[:n_p].mean()
        slope = np.empty(n_p + n_u)
        if negative_risk >= 0:
            slope[:n_p] = prior * (p[:n_p] - 1 - p[:n_p]) / n_p
            slope[n_p:] = p[n_p:] / n_u
        else:
            slope[:n_p] = prior * p[:n_p] / n_p
            slope[n_p:] = -p[n_p:] / n_u
        gradient = np.append(slope.astype(np.float32) @ x + decay * w, slope.sum())
        moments[0] = 0.9 * moments[0] + 0.1 * gradient
        moments[1] = 0.99 * moments[1] + 0.01 * gradient**2
        move = moments[0] / (1 - 0.9**step) / (np.sqrt(moments[1] / (1 - 0.99**step)) + 1e-9)
        w -= rate * move[:-1]
        b -= rate * move[-1]
    weights[chosen] = w
    return LinearModel(weights, float(b))


def train_toxicity(documents: DataFrame, labels: DataFrame, toxic_rows: int = TOXIC_ROWS,
                   unlabelled_rows: int = UNLABELLED_ROWS) -> LinearModel:
    """Fit on bounded samples of confirmed toxic and of all other texts.

    ``labels`` has ``doc_id`` and ``toxic``; only its ones mark examples, and its
    share of ones is the class prior.  Samples are chosen by a hash of the id, and
    words are hashed where the texts are read, so the driver gets bucket lists only.
    """
    order = [F.xxhash64(F.lit(7), F.col("doc_id")), F.col("doc_id")]
    known = labels.where("toxic is not null").select(F.col("doc_id").cast("long"), "toxic")
    prior = known.agg(F.avg(F.col("toxic").cast("double"))).first()[0] or 0.0
    toxic = known.where("toxic = 1").select("doc_id")
    others = documents.select(F.col("doc_id").cast("long")).where("doc_id is not null")
    chosen = toxic.orderBy(*order).limit(toxic_rows).withColumn("confirmed", F.lit(True)).unionByName(
        others.orderBy(*order).limit(unlabelled_rows).withColumn("confirmed", F.lit(False)))

    def lists(batches):
        for block in text_blocks(batches):
            rows, buckets = _once(*word_buckets(block.column("text")))
            ends = np.append(0, np.cumsum(np.bincount(rows, minlength=block.num_rows)))
            found = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(buckets.astype(np.int32)))
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), block.column("confirmed"), found], ["doc_id", "confirmed", "buckets"])

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    rows = texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "confirmed", "text").mapInArrow(
        lists, "doc_id long, confirmed boolean, buckets array<int>").toPandas()
    rows = rows.sort_values("doc_id", kind="stable")
    return fit_positive_unlabelled(list(rows.loc[rows["confirmed"], "buckets"]),
                                   list(rows.loc[~rows["confirmed"], "buckets"]), prior)


def score_toxicity(documents: DataFrame, model: LinearModel) -> DataFrame:
    """``doc_id, score, predicted`` for every row; empty and null texts get the bias alone."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        for block in text_blocks(batches):
            scores = shared.value.score(block.column("text"))
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))],
                ["doc_id", "score", "predicted"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        score, "doc_id long, score double, predicted int")


def drop_toxic(documents: DataFrame, model: LinearModel) -> DataFrame:
    """The documents that score below 0.5, with all their columns."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def keep(batches):
        for block in text_blocks(batches):
            yield block.filter(pa.array(shared.value.score(block.column("text")) < 0.5))

    return documents.mapInArrow(keep, documents.schema)


def held_out():
    """True for the fifth of ids whose labels are never learned from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS == 0


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn from four fifths of ``labels`` and score every row of ``documents``."""
    documents = read_table(spark, data_dir, "documents")
    model = train_toxicity(documents, read_table(spark, data_dir, "labels").where(~held_out()))
    return score_toxicity(documents, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")
