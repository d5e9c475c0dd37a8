"""Quality rules from gradient-boosted trees over document statistics.

One pass over the texts counts words, symbols, repeated lines and repeated
wording.  Fixed base rules reject very short and very repetitive texts; boosted
trees, fitted in numpy on a bounded sample of labelled documents, judge the rest.
Trees are complete and flattened into node arrays, so scoring is a few gathers
per level.  A document never gains quality by more symbols or repetition: those
features carry monotonic constraints.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.llm.textblocks import RunHashes, long_array, mix, runs, text_blocks, text_bytes, words
from cinerank.llm.storage import stored
from cinerank.sources.tables import read_table

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
LABELLED_ROWS = 20_000

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_lines", "n_distinct_words", "n_letters", "n_capitals", "n_digits"]

COUNTED = "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS)

#: Features and the direction in which each may move the quality (0: free).
FEATURES = {"log_words": 0, "word_length": 0, "symbol_share": -1, "dup_line_share": -1,
            "repeat_share": -1, "words_per_line": 0, "distinct_share": 0,
            "letter_share": 0, "capital_share": 0, "digit_share": 0}

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_CAPITAL = np.zeros(256, bool)
_CAPITAL[65:91] = True
_LETTER = _CAPITAL.copy()
_LETTER[97:123] = True
_LETTER[0xC2:0xF5] = True  # first byte of a character beyond ASCII
_DIGIT = np.zeros(256, bool)
_DIGIT[48:58] = True


def text_counts(column: pa.Array) -> dict[str, np.ndarray]:
    """The ``COUNTS`` of every text of a column; a null text has none of anything."""
    data, offsets = text_bytes(column)
    n = len(offsets) - 1

    def per_text(mask: np.ndarray) -> np.ndarray:
        total = np.append(0, np.cumsum(mask, dtype=np.int64))
        return total[offsets[1:]] - total[offsets[:-1]]

    starts, ends, rows = words(data, offsets)
    hashes = RunHashes(data)
    salt = mix(np.arange(1, n + 1, dtype=np.uint64))
    word = hashes(starts, ends)
    character = np.append(0, np.cumsum((data & 0xC0) != 0x80, dtype=np.int64))

    covered = np.zeros(len(word), bool)
    if len(word) > 2:
        same = rows[2:] == rows[:-2]
        triple = mix(word[:-2] * np.uint64(3) + word[1:-1] * np.uint64(5) + word[2:] * np.uint64(7) + salt[rows[2:]])
        at = np.flatnonzero(same)
        _, code, count = np.unique(triple[at], return_inverse=True, return_counts=True)
        again = at[count[code] > 1]
        for k in range(3):
            covered[again + k] = True

    line_start, line_end, line_row = runs(data != 10, offsets)
    word_bytes = np.zeros(len(data) + 1, np.int64)
    word_bytes[starts + 1] = 1
    np.cumsum(word_bytes, out=word_bytes)
    worded = word_bytes[line_end] > word_bytes[line_start]
    line_start, line_end, line_row = line_start[worded], line_end[worded], line_row[worded]
    _, first_line = np.unique(hashes(line_start, line_end) ^ salt[line_row], return_index=True)
    _, first_word = np.unique(word ^ salt[rows], return_index=True)

    by_row = lambda r, **k: np.bincount(r, minlength=n, **k).astype(np.int64)
    n_lines = by_row(line_row)
    return {"n_words": by_row(rows), "word_chars": by_row(rows, weights=character[ends] - character[starts]),
            "n_symbols": per_text(_SYMBOL[data]), "n_dup_lines": n_lines - by_row(line_row[first_line]),
            "n_repeat_words": by_row(rows[covered]), "n_lines": n_lines,
            "n_distinct_words": by_row(rows[first_word]), "n_letters": per_text(_LETTER[data]),
            "n_capitals": per_text(_CAPITAL[data]), "n_digits": per_text(_DIGIT[data])}


def document_counts(documents: DataFrame) -> DataFrame:
    """``doc_id`` and the ``COUNTS`` of every whole text; one row per input row."""
    def count(batches):
        for block in text_blocks(batches):
            columns = {k: long_array(v) for k, v in text_counts(block.column("text")).items()}
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), *columns.values()], ["doc_id", *columns])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(count, COUNTED)


def features(counts: pd.DataFrame) -> np.ndarray:
    """The ``FEATURES`` of counted documents, one row each."""
    c = {k: counts[k].to_numpy(np.float64) for k in COUNTS}
    word, line, char = (np.maximum(c[k], 1) for k in ("n_words", "n_lines", "word_chars"))
    return np.column_stack([
        np.log1p(c["n_words"]), c["word_chars"] / word, c["n_symbols"] / char, c["n_dup_lines"] / line,
        c["n_repeat_words"] / word, c["n_words"] / line, c["n_distinct_words"] / word,
        c["n_letters"] / char, c["n_capitals"] / char, c["n_digits"] / char])


@dataclass
class Trees:
    """Complete trees of one depth as node arrays; a row goes right when its value is above the cut."""

    base: float
    feature: np.ndarray  # trees x inner nodes
    cut: np.ndarray
    leaf: np.ndarray  # trees x leaves

    def margin(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.base)
        rows = np.arange(len(x))
        inner = self.feature.shape[1]
        for feature, cut, leaf in zip(self.feature, self.cut, self.leaf):
            node = np.zeros(len(x), np.int64)
            for _ in range(inner.bit_length()):
                node = 2 * node + 1 + (x[rows, feature[node]] > cut[node])
            total += leaf[node - inner]
        return total

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margin(x), -40, 40)))


def fit_trees(x: np.ndarray, y: np.ndarray, directions: list[int], trees: int = 60, depth: int = 3,
              rate: float = 0.2, bins: int = 64, penalty: float = 5.0) -> Trees:
    """Boost regression trees on the logistic loss with monotonic constraints.

    A constrained split must order its sides' values, and the sides then keep to
    their half of the range, so the whole model is monotonic in that feature.
    Without rows of both classes the model is the constant share of ones.
    """
    inner, n_features = 2**depth - 1, x.shape[1]
    share = np.clip(y.mean() if len(y) else 1.0, 1e-4, 1 - 1e-4)
    base = float(np.log(share / (1 - share)))
    if not len(y) or y.min() == y.max():
        return Trees(base, np.zeros((0, inner), int), np.zeros((0, inner)), np.zeros((0, inner + 1)))
    edges = np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1], axis=0).T
    binned = np.stack([np.searchsorted(e, v, "left") for e, v in zip(edges, x.T)], 1)
    flat = binned + np.arange(n_features) * bins
    signs = np.array(directions)
    model = Trees(base, np.zeros((trees, inner), int), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)))
    margin = np.full(len(y), base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-margin))
        slope, curve = y - p, p * (1 - p)
        node = np.zeros(len(y), np.int64)
        low, high = np.full(2 * inner + 1, -4.0), np.full(2 * inner + 1, 4.0)
        for level in range(depth):
            first = 2**level - 1
            place = ((node - first)[:, None] * (n_features * bins) + flat).ravel()
            shape = (2**level, n_features, bins)
            g = np.bincount(place, np.repeat(slope, n_features), np.prod(shape)).reshape(shape).cumsum(2)
            h = np.bincount(place, np.repeat(curve, n_features), np.prod(shape)).reshape(shape).cumsum(2)
            for k in range(2**level):
                at = first + k
                g_left, h_left, g_all, h_all = g[k, :, :-1], h[k, :, :-1], g[k, 0, -1], h[k, 0, -1]
                value = lambda a, b: np.clip(a / (b + penalty), low[at], high[at])
                left, right = value(g_left, h_left), value(g_all - g_left, h_all - h_left)
                gain = lambda v, a, b: a * v - (b + penalty) * v * v / 2
                better = gain(left, g_left, h_left) + gain(right, g_all - g_left, h_all - h_left)
                better = np.where(signs[:, None] * (right - left) < 0, -np.inf, better)
                best = np.unravel_index(better.argmax(), better.shape)
                whole = value(g_all, h_all)
                sides = 2 * at + 1, 2 * at + 2
                low[list(sides)], high[list(sides)] = low[at], high[at]
                if better[best] > gain(whole, g_all, h_all) + 1e-9:
                    f, cut = best
                    model.feature[t, at], model.cut[t, at] = f, edges[f, cut]
                    if signs[f]:
                        middle = (left[best] + right[best]) / 2
                        lower, upper = sides if signs[f] > 0 else sides[::-1]
                        high[lower] = low[upper] = middle
            node = 2 * node + 1 + (x[np.arange(len(x)), model.feature[t, node]] > model.cut[t, node])
        leaf = node - inner
        g = np.bincount(leaf, slope, inner + 1)
        h = np.bincount(leaf, curve, inner + 1)
        model.leaf[t] = rate * np.clip(g / (h + penalty), low[inner:], high[inner:])
        margin += model.leaf[t][leaf]
    return model


def train_quality(counts: DataFrame, labels: DataFrame, max_rows: int = LABELLED_ROWS) -> Trees:
    """Fit on at most ``max_rows`` labelled documents, chosen by a hash of their id.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad); null labels are left out.
    """
    known = labels.where("quality is not null").select(F.col("doc_id").cast("long"), F.col("quality").cast("double"))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    rows = counts.join(F.broadcast(sample), "doc_id").toPandas().sort_values(["doc_id", *COUNTS])
    return fit_trees(features(rows), rows["quality"].to_numpy(np.float64), list(FEATURES.values()))


def judge_quality(counts: DataFrame, model: Trees) -> DataFrame:
    """Add ``base_failed``, the trees' ``score`` (0 to 1) and ``kept`` to counted documents."""
    def judge(frames):
        for frame in frames:
            yield frame.assign(score=model.probability(features(frame)))

    scored = counts.select("doc_id", *COUNTS).mapInPandas(judge, COUNTED + ", score double")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return scored.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("score") >= 0.5))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, learn from ``labels`` and judge every row of ``documents``.

    Repeated rows are judged alike, and a null or empty text fails the base rules.
    """
    counts = stored(document_counts(read_table(spark, data_dir, "documents")), "document-counts")
    judged = judge_quality(counts, train_quality(counts, read_table(spark, data_dir, "labels")))
    return judged.select("doc_id", *COUNTS[:5], "base_failed", "kept", "score")
