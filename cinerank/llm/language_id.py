"""Language identification by character models with Kneser-Ney smoothing.

Every language has a model that predicts each letter of a word, and the word's end,
from up to four letters before it.  Counts of shorter contexts are interpolated the
Kneser-Ney way: a letter counts by how many different letters it follows, not how
often.  A text is in the language whose model needs the fewest bits a letter.

The grams of all languages lie in one sorted array of hashes per length, next to one
column of probabilities per language.  Different words of a block of texts are looked
up once each, so a corpus costs little more than finding its words.

Models are fitted on a bounded sample of labelled texts; a fifth of it is kept apart
to calibrate scores and the limit beyond which a text is in no learned language.
"""

from __future__ import annotations

import sys
import unicodedata
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinerank.llm.textblocks import RunHashes, gather_runs, mix, runs, text_blocks, text_bytes
from cinerank.sources.tables import read_table

ORDER = 5
SAMPLE_TEXTS = 1_000  # labelled texts a language, about
SAMPLE_WORDS = 50_000  # different words a language
LANGUAGES = 200
UNKNOWN = "und"
FOLDS = 4

_BEGIN, _END = 1, 2  # code points that no word contains
_ALPHABET = 10_000
_STEP = 0x9E3779B97F4A7C15


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For every code point: 2 for a letter, 1 for a mark that can follow one, else 0."""
    kinds = np.zeros(sys.maxunicode + 1, np.uint8)
    for point in range(sys.maxunicode + 1):
        kind = unicodedata.category(chr(point))[0]
        kinds[point] = 2 if kind == "L" else kind == "M"
    return kinds


def _code_points(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code points of UTF-8 bytes and the byte where each begins."""
    at = np.flatnonzero((data & 0xC0) != 0x80)
    padded = np.append(data, np.zeros(4, np.uint8))
    code = data[at].astype(np.int64)
    for length, lead in ((2, 0xC0), (3, 0xE0), (4, 0xF0)):
        long = np.flatnonzero(data[at] >= lead)
        value = data[at[long]].astype(np.int64) & (0x7F >> length)
        for k in range(1, length):
            value = value << 6 | padded[at[long] + k] & 0x3F
        code[long] = value
    return np.minimum(code, sys.maxunicode), at


def language_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of letters in lower-cased texts: the bytes, and each run's start, end and row."""
    data, offsets = text_bytes(pc.utf8_lower(column.cast(pa.large_string()).fill_null("")))
    code, at = _code_points(data)
    kind = np.repeat(_letters()[code], np.diff(np.append(at, len(data)))) if len(at) else np.zeros(len(data), np.uint8)
    starts, ends, rows = runs(kind > 0, offsets)
    lettered = np.append(0, np.cumsum(kind == 2))
    real = lettered[ends] > lettered[starts]
    return data, starts[real], ends[real], rows[real]


def _marked(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The bytes of all words, each between a begin and an end mark."""
    lengths = ends - starts
    first = np.cumsum(lengths + 2) - lengths - 2
    out = np.zeros(int((lengths + 2).sum()), np.uint8)
    out[first], out[first + lengths + 1] = _BEGIN, _END
    out[out == 0] = gather_runs(data, starts, lengths)
    return out


def _spelled(marked: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code points of marked words, each one's word and its place in it."""
    codes, _ = _code_points(marked)
    first = np.flatnonzero(codes == _BEGIN)
    lengths = np.diff(np.append(first, len(codes)))
    return codes.astype(np.uint64), np.repeat(np.arange(len(first)), lengths), np.arange(len(codes)) - np.repeat(first, lengths)


def _grams(codes: np.ndarray, longest: int):
    """Per length, the hash of the gram that ends at each place (of any letters before it)."""
    spread = mix(codes + np.uint64(7))
    total = np.zeros(len(codes), np.uint64)
    for k in range(longest):
        total[k:] += mix(spread[:len(codes) - k] + np.uint64((k + 1) * _STEP & 0xFFFFFFFFFFFFFFFF))
        yield total.copy()


@dataclass(frozen=True)
class LanguageModels:
    """Sorted gram hashes per length, with natural-log probabilities and back-off weights per language."""
    languages: list[str]
    hashes: list[np.ndarray]
    log_p: list[np.ndarray]
    log_backoff: list[np.ndarray]
    log_start: np.ndarray
    sharpness: float = 10.0
    limits: np.ndarray | None = None

    def _find(self, k: int, gram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(self.hashes[k], gram), len(self.hashes[k]) - 1)
        return at, self.hashes[k][at] == gram

    def word_scores(self, marked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log-probability of every marked word in every language, and its number of predicted signs.

        A sign takes the probability of the longest gram that is known, times the
        back-off weights of the longer contexts.
        """
        codes, owner, place = _spelled(marked)
        n = owner[-1] + 1
        grams = list(_grams(codes, ORDER))
        log_p = np.zeros((len(codes), len(self.languages)))
        left = np.flatnonzero(place > 0)
        signs = np.bincount(owner[left], minlength=n)
        for k in reversed(range(ORDER)):
            reach = place[left] >= k
            rows = left[reach]
            at, known = self._find(k, grams[k][rows])
            log_p[rows[known]] += self.log_p[k][at[known]]
            rows = rows[~known]
            if k:
                at, known = self._find(k - 1, grams[k - 1][rows - 1])
                log_p[rows[known]] += self.log_backoff[k - 1][at[known]]
            left = np.append(left[~reach], rows)
        log_p[left] += self.log_start
        return np.stack([np.bincount(owner, column, n) for column in log_p.T], 1), signs

    def entropies(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Cross-entropy a sign of every text in every language, and its number of signs (0 without letters)."""
        n = len(column)
        data, starts, ends, rows = language_words(column)
        if not len(starts):
            return np.zeros((n, len(self.languages))), np.zeros(n)
        _, first, code = np.unique(RunHashes(data)(starts, ends), return_index=True, return_inverse=True)
        scores, signs = self.word_scores(_marked(data, starts[first], ends[first]))
        total = np.stack([np.bincount(rows, column[code], n) for column in scores.T], 1)
        length = np.bincount(rows, signs[code], n)
        return -total / np.maximum(length, 1)[:, None], length

    def posterior(self, entropy: np.ndarray) -> np.ndarray:
        """Share of belief in each text's best language."""
        gap = entropy - entropy.min(1, keepdims=True)
        return 1 / np.exp(-self.sharpness * gap).sum(1)


def fit_models(words: list[str], counts: np.ndarray, languages: list[str]) -> LanguageModels:
    """Interpolated Kneser-Ney models from ``counts[word, language]``."""
    marked = "".join(f"{chr(_BEGIN)}{word}{chr(_END)}" for word in words).encode("utf-8", "replace")
    codes, owner, place = _spelled(np.frombuffer(marked, np.uint8))
    found, seen = [], None
    for k, gram in enumerate(_grams(codes, ORDER)):
        inside = np.flatnonzero(place >= k)
        hashes, first, code = np.unique(gram[inside], return_index=True, return_inverse=True)
        raw = np.stack([np.bincount(code, c[owner[inside]], len(hashes)) for c in counts.T], 1)
        at = np.full(len(codes), -1)
        at[inside] = code
        example = inside[first]
        # the same gram without its first letter, and without its last
        shorter = (seen[example], seen[example - 1]) if k else (None, np.zeros(len(hashes), np.int64))
        found.append((hashes, raw, codes[example] == _BEGIN, place[example] == k, *shorter))
        seen = at

    adjusted = [None] * ORDER
    for k in reversed(range(ORDER)):
        hashes, raw, begin_only, opens_word, _, _ = found[k]
        if k == ORDER - 1:
            adjusted[k] = raw
        else:
            longer_raw, suffix = found[k + 1][1], found[k + 1][4]
            follows = np.stack([np.bincount(suffix, c > 0, len(hashes)) for c in longer_raw.T], 1)
            adjusted[k] = np.where(opens_word[:, None], raw, follows)
        if k == 0:
            adjusted[k] = np.where(begin_only[:, None], 0, adjusted[k])  # a word's begin is never predicted

    start = np.full(len(languages), 1 / _ALPHABET)
    log_p, log_backoff, lower = [], [], start[None]
    for k in range(ORDER):
        count, suffix, context = adjusted[k], found[k][4], found[k][5]
        n_contexts = len(found[k - 1][0]) if k else 1
        once, twice = (count == 1).sum(0), (count == 2).sum(0)
        discount = np.clip(once / np.maximum(once + 2 * twice, 1), 0.1, 0.9)
        total = np.stack([np.bincount(context, c, n_contexts) for c in count.T], 1)
        kinds = np.stack([np.bincount(context, c > 0, n_contexts) for c in count.T], 1)
        backoff = np.where(total > 0, discount * kinds / np.maximum(total, 1), 1.0)
        own = np.maximum(count - discount, 0) / np.maximum(total, 1)[context]
        if k == 0:
            start = start * backoff[0]
            probability = own + start
        else:
            log_backoff.append(np.log(backoff))
            probability = own + backoff[context] * lower[suffix]
        log_p.append(np.log(probability))
        lower = probability
    return LanguageModels(languages, [f[0] for f in found], log_p, log_backoff, np.log(start))


def calibrated(models: LanguageModels, entropy: np.ndarray, truth: np.ndarray) -> LanguageModels:
    """Choose how sharply scores follow entropy, and each language's limit, from texts the models never saw.

    A language's limit lies as far above the 99th percentile of its texts as that lies
    above their median.
    """
    limits = np.full(len(models.languages), np.inf)
    if not len(truth):
        return LanguageModels(**{**models.__dict__, "limits": limits})
    gap = entropy - entropy.min(1, keepdims=True)
    loss = lambda s: (s * gap[np.arange(len(truth)), truth] + np.log(np.exp(-s * gap).sum(1))).mean()
    for i in range(len(limits)):
        own = entropy[truth == i, i]
        if len(own):
            middle, high = np.quantile(own, [0.5, 0.99])
            limits[i] = 2 * high - middle
    return LanguageModels(**{**models.__dict__, "limits": limits, "sharpness": min(np.geomspace(1, 100, 30), key=loss)})


def train_language_models(labelled: DataFrame) -> LanguageModels | None:
    """Fit and calibrate on a sample of ``doc_id, text, lang``; None without labelled words.

    Null texts and null languages teach nothing.  The ``LANGUAGES`` most frequent
    languages are learned, each from about ``SAMPLE_TEXTS`` whole texts chosen by a hash
    of their id and from its ``SAMPLE_WORDS`` most frequent words there.
    """
    texts = labelled.where("text is not null and lang is not null").select(
        F.col("doc_id").cast("long"), F.col("text").cast("string"), F.col("lang").cast("string"))
    sizes = texts.groupBy("lang").agg(F.count("*").alias("n_texts")).orderBy(F.desc("n_texts"), "lang").limit(LANGUAGES)
    share = F.pmod(F.xxhash64(F.lit(12), "doc_id"), F.lit(1 << 40)) / (1 << 40)
    chosen = texts.join(F.broadcast(sizes), "lang").where(share * F.col("n_texts") < SAMPLE_TEXTS).select(
        "lang", "text", (F.pmod(F.xxhash64(F.lit(13), "doc_id"), F.lit(5)) == 0).alias("apart"))

    def count(batches):
        for block in text_blocks(batches):
            data, starts, ends, rows = language_words(block.column("text"))
            lang = block.column("lang").dictionary_encode()
            key = mix(RunHashes(data)(starts, ends) + lang.indices.to_numpy()[rows].astype(np.uint64))
            _, first, n = np.unique(key, return_index=True, return_counts=True)
            raw = data.tobytes()
            yield pa.RecordBatch.from_arrays(
                [block.column("lang").take(pa.array(rows[first])), pa.array(n),
                 pa.array([raw[s:e].decode("utf-8", "replace") for s, e in zip(starts[first].tolist(), ends[first].tolist())],
                          pa.string())], ["lang", "n", "word"])

    counted = chosen.where("not apart").select("lang", "text").mapInArrow(count, "lang string, n long, word string")
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word"))
    table = counted.groupBy("lang", "word").agg(F.sum("n").alias("n")).withColumn("place", place).where(
        F.col("place") <= SAMPLE_WORDS).select("lang", "word", "n").toPandas().sort_values(["lang", "word"])
    if table.empty:
        return None
    word, words = table["word"].factorize(sort=True)
    lang, languages = table["lang"].factorize(sort=True)
    counts = np.zeros((len(words), len(languages)))
    counts[word, lang] = table["n"]
    models = fit_models(list(words), counts, list(languages))

    shared = labelled.sparkSession.sparkContext.broadcast(models)

    def measure(batches):
        for block in text_blocks(batches):
            entropy, signs = shared.value.entropies(block.column("text"))
            real = np.flatnonzero(signs > 0)
            yield pa.RecordBatch.from_arrays(
                [block.column("lang").take(pa.array(real)), pa.array(list(entropy[real]), pa.list_(pa.float64()))],
                ["lang", "entropy"])

    apart = chosen.where("apart").select("lang", "text").mapInArrow(measure, "lang string, entropy array<double>").toPandas()
    apart = apart[apart["lang"].isin(models.languages)]
    truth = np.searchsorted(models.languages, apart["lang"].to_numpy(str)) if len(apart) else np.zeros(0, int)
    return calibrated(models, np.array(apart["entropy"].tolist()).reshape(-1, len(models.languages)), truth)


def identify_languages(documents: DataFrame, models: LanguageModels | None, reject: bool = True) -> DataFrame:
    """``doc_id, lang_pred, score, cross_entropy, rejected`` for every row.

    ``rejected`` marks texts beyond their language's limit; with ``reject`` they are
    ``und``, as are null texts and texts without a letter always are, with score 0.
    The first language in alphabetical order wins a tie.  Other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(models)

    def identify(batches):
        models = shared.value
        for block in text_blocks(batches):
            n = block.num_rows
            if models is None:
                found = [pa.array([UNKNOWN] * n), pa.array(np.zeros(n)), pa.nulls(n, pa.float64()), pa.array([True] * n)]
            else:
                entropy, signs = models.entropies(block.column("text"))
                best = entropy.argmin(1)
                lowest = entropy[np.arange(n), best]
                beyond = (signs == 0) | (lowest > models.limits[best])
                unknown = beyond if reject else signs == 0
                found = [pa.array(np.where(unknown, UNKNOWN, np.array(models.languages)[best])),
                         pa.array(np.where(unknown, 0.0, models.posterior(entropy))),
                         pa.array(lowest, mask=signs == 0), pa.array(beyond)]
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), *found],
                                             ["doc_id", "lang_pred", "score", "cross_entropy", "rejected"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        identify, "doc_id long, lang_pred string, score double, cross_entropy double, rejected boolean")


def held_out():
    """True for the fourth of ids whose languages are never learned from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS == 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn from three fourths of ``documents`` and name the most likely learned language of every row."""
    documents = read_table(spark, data_dir, "documents")
    models = train_language_models(documents.where(~held_out()))
    return identify_languages(documents, models, reject=False).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "cross_entropy", "rejected")
