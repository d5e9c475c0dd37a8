"""Masked pseudo-likelihood: how well a text's own surroundings predict each of its words.

A small network sees the words within a window on both sides of a hidden word and
predicts the word in three choices among 32, each made from those surroundings:
its class, a group of that class and one of the group's outputs.  Frequent words
have an output each, and a place of their own among the surroundings.  The others share outputs, and a word's share of its output,
counted over the whole corpus, completes its probability.  A document's score is
the sum of the log-probabilities of all its words.

Every different word has its own count, in a table that grows with the corpus.
Tasks hold the counts of common words only, whose number is bounded; those of all
other words are joined to the documents that have them.

Training covers every document.  Documents are dealt into groups by a hash, as many
groups as the corpus needs, and put in order there, so a table's files and
partitions do not change the result.  Each group starts from the same weights and
learns from all its words; the results are averaged, weighted by words.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.llm.storage import stored
from cinerank.llm.textblocks import ASCII_LOWER, RunHashes, long_array, text_blocks, text_bytes, words
from cinerank.sources.tables import read_table

REACH = 2
SHARED_PLACES = 2_048
CLASSES = 32
OUTPUTS = CLASSES**3
HIDDEN = 16
BATCH = 4_096
STEP = 256
RATE = 0.1
WITHIN_RATE = 0.3
CHUNK = 8_192
SPREAD = 16
GROUP_WORDS = 1 << 22
MAX_GROUPS = 100_000  # beyond it, groups grow with the corpus
COMMON_SHARE = 1 / (1 << 21)  # so at most 2**21 words are common

_SIDES = np.array([*range(-REACH, 0), *range(1, REACH + 1)])


@dataclass
class WindowModel:
    """Network weights."""

    embedding: np.ndarray  # frequent words, shared places and one for positions outside the text x hidden
    side: np.ndarray  # window places x hidden
    output: np.ndarray  # hidden x classes
    bias: np.ndarray
    within: np.ndarray  # classes and their groups x hidden x choices

    @classmethod
    def start(cls, n_frequent: int) -> "WindowModel":
        rng = np.random.default_rng(11)
        return cls(rng.normal(0, 0.1, (n_frequent + SHARED_PLACES + 1, HIDDEN)).astype(np.float32),
                   np.ones((2 * REACH, HIDDEN), np.float32),
                   np.zeros((HIDDEN, CLASSES), np.float32), np.zeros(CLASSES, np.float32),
                   np.zeros((CLASSES + CLASSES**2, HIDDEN, CLASSES), np.float32))

    def flat(self) -> np.ndarray:
        return np.concatenate([getattr(self, f.name).ravel() for f in fields(self)]).astype(np.float64)

    @classmethod
    def from_flat(cls, values: np.ndarray, n_frequent: int) -> "WindowModel":
        model, at = cls.start(n_frequent), 0
        for f in fields(cls):
            like = getattr(model, f.name)
            setattr(model, f.name, values[at:at + like.size].reshape(like.shape).astype(like.dtype))
            at += like.size
        return model

    def forward(self, context: np.ndarray) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Embedded context places, hidden layer and class probabilities of each hidden word."""
        seen = [self.embedding.take(place, 0) for place in np.ascontiguousarray(context.T)]
        hidden = np.tanh(sum(e * side for e, side in zip(seen, self.side)))
        chance = hidden @ self.output + self.bias
        np.exp(np.clip(chance, -60, 60, out=chance), out=chance)
        chance /= (chance @ np.ones(CLASSES, np.float32))[:, None]
        return seen, hidden, chance

    def choose(self, hidden: np.ndarray, output: np.ndarray, prior: np.ndarray,
               squares: np.ndarray | None = None) -> np.ndarray:
        """Log-probability of each word's output within its class; learns from the words if given ``squares``."""
        chance, ones = np.zeros(len(output), np.float32), np.ones(CLASSES, np.float32)
        step = BATCH if squares is None else STEP
        for node, pick in ((output // CLASSES**2, output // CLASSES % CLASSES),
                           (output // CLASSES + CLASSES, output % CLASSES)):
            order = np.argsort(node.astype(np.int16), kind="stable")
            node, pick, inputs, found = node[order], pick[order], hidden[order], np.zeros(len(order), np.float32)
            edges = np.append(np.flatnonzero(np.diff(node, prepend=-1)), len(node)).tolist()
            for first, last in zip(edges, edges[1:]):
                k = node[first]
                for a in range(first, last, step):
                    b = min(a + step, last)
                    odds = inputs[a:b] @ self.within[k] + prior[k]
                    np.exp(np.minimum(odds, 60, out=odds), out=odds)
                    odds /= (odds @ ones)[:, None]
                    at = np.arange(b - a), pick[a:b]
                    found[a:b] = odds[at]
                    if squares is not None:
                        odds[at] -= 1
                        gradient = inputs[a:b].T @ odds
                        squares[k] += gradient**2
                        self.within[k] -= WITHIN_RATE * gradient / np.sqrt(squares[k])
            chance[order] += np.log(np.maximum(found, 1e-30))
        return chance

    def log_probability(self, context: np.ndarray, output: np.ndarray, prior: np.ndarray) -> np.ndarray:
        """Log-probability of each hidden word's output."""
        hidden, chance = np.zeros((len(output), HIDDEN), np.float32), np.zeros(len(output))
        for a in range(0, len(output), BATCH):
            _, hidden[a:a + BATCH], classes = self.forward(context[a:a + BATCH])
            chance[a:a + BATCH] = classes[np.arange(len(classes)), output[a:a + BATCH] // CLASSES**2]
        return np.log(np.maximum(chance, 1e-30)) + self.choose(hidden, output, prior)


@dataclass
class WordCounts:
    """How often a corpus has each word; one more is counted for every word and for one never met."""

    table: DataFrame  # word, n
    common: np.ndarray  # the common words, sorted
    times: np.ndarray
    frequent: np.ndarray  # those with an output of their own, sorted
    totals: np.ndarray  # per output
    n_words: int

    def prior(self) -> np.ndarray:
        """Log shares of the choices within each class and each group."""
        groups = self.totals.reshape(-1, CLASSES)
        counts = np.concatenate([groups.sum(1).reshape(-1, CLASSES), groups])
        return np.log(np.maximum(counts / counts.sum(1, keepdims=True), 1e-20)).astype(np.float32)


@dataclass
class LikelihoodModel:
    network: WindowModel
    counts: WordCounts


class Trainer:
    """Adaptive gradient steps on one model."""

    def __init__(self, model: WindowModel):
        self.model = model
        self.squares = [np.full(w.shape, 1e-6, np.float32) for w in self._weights()]
        self.within_squares = np.ones_like(model.within)

    def _weights(self) -> list[np.ndarray]:
        return [self.model.embedding, self.model.side, self.model.output, self.model.bias]

    def step(self, context: np.ndarray, kind: np.ndarray) -> np.ndarray:
        """Learn the words' classes; returns the hidden layer."""
        m, n = self.model, len(kind)
        seen, hidden, slope = m.forward(context)
        slope[np.arange(n), kind] -= 1
        slope /= n
        inner = (slope @ m.output.T) * (1 - hidden**2)
        embedding = np.zeros(m.embedding.size)
        for place, side in zip(context.T, m.side):
            cells = (place[:, None] * HIDDEN + np.arange(HIDDEN)).ravel()
            embedding += np.bincount(cells, (inner * side).ravel(), len(embedding))
        gradients = [embedding.reshape(m.embedding.shape).astype(np.float32),
                     np.stack([np.einsum("ij,ij->j", e, inner) for e in seen]),
                     hidden.T @ slope, np.ones(n, np.float32) @ slope]
        for weight, gradient, square in zip(self._weights(), gradients, self.squares):
            square += gradient**2
            weight -= RATE * gradient / np.sqrt(square)
        return hidden

    def learn(self, context: np.ndarray, output: np.ndarray, prior: np.ndarray) -> None:
        hidden = [self.step(context[a:a + BATCH], output[a:a + BATCH] // CLASSES**2)
                  for a in range(0, len(output), BATCH)]
        if hidden:
            self.model.choose(np.concatenate(hidden), output, prior, self.within_squares)


def masked_words(column: pa.Array, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, window of surrounding words and 64-bit hash, for every word of a column of texts."""
    data, offsets = text_bytes(column)
    starts, ends, rows = words(data, offsets)
    hashes = RunHashes(ASCII_LOWER[data])(starts, ends)
    word = hashes.view(np.int64)
    outside = len(frequent) + SHARED_PLACES
    own, place = find_words(frequent, word)
    shared = ((hashes >> np.uint64(40)) % np.uint64(SHARED_PLACES)).astype(np.int64) + len(frequent)
    seen = np.append(np.where(own, place, shared), outside)
    at = np.arange(len(word))[:, None] + _SIDES
    inside = (at >= 0) & (at < len(word))
    at[~inside] = len(word)
    inside &= np.append(rows, -1)[at] == rows[:, None]
    return rows, np.where(inside, seen[at], outside), word


def find_words(known: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which words are in the sorted array ``known``, and their places there."""
    at = np.searchsorted(known, word)
    return (np.append(known, 0)[at] == word) & (at < len(known)), at


def word_output(word: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """Even outputs belong to one frequent word each, odd ones are shared by the other words."""
    half = OUTPUTS // 2
    own, at = find_words(frequent, word)
    return np.where(own, at * (half // max(len(frequent), 1)) * 2, (word & (half - 1)) * 2 + 1)


def count_words(documents: DataFrame) -> WordCounts:
    """Count every different word of ``text``, by its 64-bit hash."""
    def count(batches):
        for block in text_blocks(batches):
            data, offsets = text_bytes(block.column("text"))
            starts, ends, _ = words(data, offsets)
            word, n = np.unique(RunHashes(ASCII_LOWER[data])(starts, ends).view(np.int64), return_counts=True)
            yield pa.RecordBatch.from_arrays([long_array(word), long_array(n)], ["word", "n"])

    table = stored(documents.select(F.col("text").cast("string")).mapInArrow(count, "word long, n long").groupBy(
        "word").agg(F.sum("n").alias("n")), "word-counts")
    half = OUTPUTS // 2
    total = float(table.agg(F.sum("n")).first()[0] or 0)
    common = table.where(F.col("n") >= total * COMMON_SHARE).toPandas().sort_values("word")
    word, times = common["word"].to_numpy(np.int64), common["n"].to_numpy(np.int64)
    own = times >= total / half
    shared = table.where(F.col("n") < total / half).groupBy(F.col("word").bitwiseAND(F.lit(half - 1)).alias("k")).agg(
        (F.sum("n") + F.count("*")).alias("n")).toPandas()
    totals = np.tile([0.0, 1.0], half)
    totals[shared["k"].to_numpy(np.int64) * 2 + 1] += shared["n"].to_numpy(np.float64)
    totals[word_output(word[own], word[own])] = times[own] + 1
    return WordCounts(table, word, times, word[own], totals, int(total))


def _add_up(parts: DataFrame, *keys: str) -> DataFrame:
    """Sum the arrays of each chunk, one running sum per chunk a task holds."""
    def add(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk, values in zip(batch.column("chunk").to_pylist(), batch.column("weights")):
                values = values.values.to_numpy()
                sums[chunk] = sums[chunk] + values if chunk in sums else values.copy()
        if sums:
            yield pa.RecordBatch.from_pydict(
                {"chunk": pa.array(list(sums), pa.int32()), "part": pa.array([0] * len(sums), pa.int32()),
                 "weights": pa.array(list(sums.values()), pa.list_(pa.float64()))})

    return parts.repartition(*keys).mapInArrow(add, parts.schema)


def train_network(documents: DataFrame, counts: WordCounts) -> WindowModel:
    """Learn from every word of ``text``; a corpus without words gives the starting weights."""
    shared = documents.sparkSession.sparkContext.broadcast((counts.frequent, counts.prior()))

    def learn(batches):
        frequent, prior = shared.value
        part = TaskContext.get().partitionId()
        trainer, rng, n = Trainer(WindowModel.start(len(frequent))), np.random.default_rng(part), 0
        for block in text_blocks(batches):
            _, context, word = masked_words(block.column("text"), frequent)
            n += len(word)
            order = rng.permutation(len(word))
            trainer.learn(context[order], word_output(word, frequent)[order], prior)
        if not n:
            return
        values = np.append(trainer.model.flat() * n, n)
        chunks = [values[a:a + CHUNK] for a in range(0, len(values), CHUNK)]
        yield pa.RecordBatch.from_pydict(
            {"chunk": pa.array(range(len(chunks)), pa.int32()),
             "part": pa.array([part % SPREAD] * len(chunks), pa.int32()),
             "weights": pa.array(chunks, pa.list_(pa.float64()))})

    groups = min(counts.n_words // GROUP_WORDS + 1, MAX_GROUPS)
    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    rows = rows.withColumn("place", F.xxhash64("doc_id", "text"))
    dealt = rows.repartitionById(groups, F.pmod("place", F.lit(groups)).cast("int")).sortWithinPartitions("place", "doc_id")
    parts = dealt.select("text").mapInArrow(
        learn, "chunk int, part int, weights array<double>")
    total = _add_up(_add_up(parts, "chunk", "part"), "chunk").toPandas().sort_values("chunk")
    if not len(total):
        return WindowModel.start(len(counts.frequent))
    values = np.concatenate(list(total["weights"]))
    return WindowModel.from_flat(values[:-1] / values[-1], len(counts.frequent))


def train_model(documents: DataFrame) -> LikelihoodModel:
    """Count the words of ``text`` and learn from every one of them."""
    counts = count_words(documents)
    return LikelihoodModel(train_network(documents, counts), counts)


def score_documents(documents: DataFrame, model: LikelihoodModel) -> DataFrame:
    """``doc_id, n_words, log_likelihood, mean_log_likelihood`` for every row.

    A text without words has likelihood 0 and a null mean.
    """
    counts = model.counts
    shared = documents.sparkSession.sparkContext.broadcast(
        (model.network, counts.common, np.log(counts.times + 1), counts.frequent, np.log(np.maximum(counts.totals, 1)),
         counts.prior()))

    def score(batches):
        network, common, log_times, frequent, log_totals, prior = shared.value
        first = TaskContext.get().partitionId() << 40
        for block in text_blocks(batches):
            rows, context, word = masked_words(block.column("text"), frequent)
            output = word_output(word, frequent)
            chance = network.log_probability(context, output, prior) - log_totals[output]
            known, at = find_words(common, word)
            chance[known] += log_times[at[known]]
            n = np.bincount(rows, minlength=block.num_rows)
            ends = np.append(0, np.cumsum(np.bincount(rows[~known], minlength=block.num_rows)))
            rare = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), long_array(word[~known]))
            yield pa.RecordBatch.from_arrays(
                [long_array(first + np.arange(block.num_rows)), block.column("doc_id"), long_array(n),
                 pa.array(np.bincount(rows, chance, block.num_rows).astype(np.float64)), rare],
                ["row", "doc_id", "n_words", "partial", "rare"])
            first += block.num_rows

    scored = stored(documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        score, "row long, doc_id long, n_words long, partial double, rare array<long>"), "partial-likelihoods")
    rest = scored.select("row", F.explode("rare").alias("word")).join(counts.table, "word", "left").groupBy("row").agg(
        F.sum(F.log(F.coalesce("n", F.lit(0)) + 1)).alias("rest"))
    total = F.col("partial") + F.coalesce("rest", F.lit(0.0))
    return scored.drop("rare").join(rest, "row", "left").select(
        "doc_id", "n_words", total.alias("log_likelihood"),
        F.when(F.col("n_words") > 0, total / F.col("n_words")).alias("mean_log_likelihood"))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on all of ``documents`` and score each of them."""
    documents = read_table(spark, data_dir, "documents")
    return score_documents(documents, train_model(documents))
