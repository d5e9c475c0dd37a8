"""Character models against a plain recursive version, and held-out accuracy on made-up languages."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from cinerank.llm import language_id

SCHEMA = "doc_id long, text string, lang string, score string"  # the last clashes with a result column


def plain_model(counts: dict[str, int], order: int = language_id.ORDER):
    """Interpolated Kneser-Ney over dictionaries: log-probability of a word."""
    raw = defaultdict(Counter)
    for word, n in counts.items():
        signs = "^" + word + "$"
        for i in range(1, len(signs)):
            for k in range(min(i + 1, order)):
                raw[signs[i - k:i]][signs[i]] += n
    before = defaultdict(lambda: defaultdict(set))
    for context, following in raw.items():
        for sign in following:
            if context:
                before[context[1:]][sign].add(context[0])
    table = {}
    for context, following in raw.items():
        exact = len(context) == order - 1 or context.startswith("^")
        table[context] = following if exact else Counter({c: len(x) for c, x in before[context].items()})
    discount = []
    for k in range(order):
        values = [n for context, following in table.items() if len(context) == k for n in following.values()]
        once, twice = values.count(1), values.count(2)
        discount.append(min(max(once / max(once + 2 * twice, 1), 0.1), 0.9))

    def chance(context: str, sign: str) -> float:
        lower = chance(context[1:], sign) if context else 1 / language_id._ALPHABET
        seen = table.get(context)
        if not seen:
            return lower
        cut, total = discount[len(context)], sum(seen.values())
        return max(seen[sign] - cut, 0) / total + cut * len(seen) / total * lower

    def score(word: str) -> float:
        signs = "^" + word + "$"
        return sum(math.log(chance(signs[max(0, i - order + 1):i], signs[i])) for i in range(1, len(signs)))
    return score


def test_probabilities_match_a_plain_version():
    rng = random.Random(2)
    make = lambda letters: "".join(rng.choice(letters) for _ in range(rng.randint(1, 7)))
    first, second = ({make(letters): rng.randint(1, 4) for _ in range(150)} for letters in ("abcd", "abçé"))
    words = sorted({*first, *second})
    counts = np.array([[table.get(w, 0) for table in (first, second)] for w in words], float)
    models = language_id.fit_models(words, counts, ["one", "two"])
    tried = [*words[:40], "zebra", "abz", "ça", "a"]
    entropy, signs = models.entropies(pa.array(tried))
    for column, table in enumerate((first, second)):
        score = plain_model(table)
        want = [-score(w) / (len(w) + 1) for w in tried]
        assert entropy[:, column] == pytest.approx(want, rel=1e-9)
    assert signs.tolist() == [len(w) + 1 for w in tried]


@pytest.fixture(scope="module")
def spoken():
    rng = random.Random(5)
    syllables = {"aa": ["ka", "to", "mi", "re"], "bb": ["schu", "gen", "ver", "ße"], "cc": ["ña", "ción", "que", "dad"]}
    def text(lang, n):
        return " ".join("".join(rng.choice(syllables[lang]) for _ in range(rng.randint(1, 4))) for _ in range(n))
    rows = [(i, text(lang, rng.choice([2, 30, 200])), lang, "x") for i in range(600) for lang in [rng.choice(list(syllables))]]
    odd = [(900, None, "aa", "x"), (901, "", "aa", "x"), (902, "12 — … 34 ☺ ́", "bb", "x"), (903, text("cc", 20000), None, "x"),
           (904, "ЖЩЮ ЪЫЭ ЖЖЩ", None, "x"), (None, text("bb", 20), "bb", "x"), (5, rows[5][1], rows[5][2], "x")]
    return rows + odd


def test_held_out_texts_and_odd_rows(spark, spoken):
    docs = spark.createDataFrame(spoken, SCHEMA).repartition(3)
    models = language_id.train_language_models(docs.where("doc_id < 400"))
    assert models.languages == ["aa", "bb", "cc"]
    found = language_id.identify_languages(docs, models).collect()
    assert len(found) == len(spoken) and all(0 <= r.score <= 1 for r in found)
    named = {r.doc_id: r for r in found}
    tested = [(named[i].lang_pred, lang) for i, _, lang, _ in spoken if i is not None and 400 <= i < 600]
    assert np.mean([a == b for a, b in tested]) > 0.97
    assert named[903].lang_pred == "cc" and named[None].lang_pred == "bb"
    assert all(named[i].lang_pred == "und" and named[i].rejected for i in (900, 901, 902, 904))
    guessed = {r.doc_id: r.lang_pred for r in language_id.identify_languages(docs, models, reject=False).collect()}
    assert guessed[904] in models.languages and guessed[902] == "und"


def test_without_labels_every_text_is_undetermined(spark, spoken):
    docs = spark.createDataFrame(spoken[:5], SCHEMA)
    assert language_id.train_language_models(docs.where("lang is null")) is None
    assert {r.lang_pred for r in language_id.identify_languages(docs, None).collect()} == {"und"}
    models = language_id.train_language_models(docs)
    assert language_id.identify_languages(docs.limit(0), models).count() == 0
