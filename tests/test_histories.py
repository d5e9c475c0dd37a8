"""Rating histories and title spelling against plain Python versions."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import numpy as np
import pytest

from cinerank.operators import histories as ops
from cinerank.operators import offsets
from cinerank.operators.spelling import misspelled_titles
from cinerank.operators.splits import split_three_way
from cinerank.plans import histories, splits
from cinerank.sources import tables

RATINGS = "user_id long, item_id long, rating int, rated_on date"


def made_up(n: int, seed: int = 1) -> list[tuple]:
    rng = random.Random(seed)
    rows = [(int(rng.paretovariate(0.5)) % 60, int(rng.paretovariate(0.5)) % 40, rng.randint(1, 5),
             dt.date(2005, 1, 1) + dt.timedelta(rng.randint(0, 90)) if rng.random() < 0.9 else None) for _ in range(n)]
    return rows + rows[:20]


def plain_core(rows: list[tuple], k: int) -> list[tuple]:
    while True:
        users, items = Counter(r[0] for r in rows), Counter(r[1] for r in rows)
        kept = [r for r in rows if users[r[0]] >= k and items[r[1]] >= k]
        if len(kept) == len(rows):
            return kept
        rows = kept


@pytest.mark.parametrize("k", [1, 8, 14, 500])
def test_core_matches_plain_pruning(spark, k):
    rows = made_up(700)
    core = ops.dense_rating_core(spark.createDataFrame(rows, RATINGS), k)
    assert Counter(map(tuple, core.collect())) == Counter(plain_core(rows, k))


def test_core_of_the_ratings_table(spark, sf001):
    rows = [tuple(r) for r in tables.usable_ratings(spark, sf001).select("user_id", "item_id", "rating", "rated_on").collect()]
    want = plain_core(rows, 10)
    assert Counter(map(tuple, histories.dense_rating_core(spark, sf001).collect())) == Counter(want) and want


@pytest.mark.parametrize("piece", [1, 3, 256])
def test_liked_pairs_do_not_depend_on_how_likes_are_cut(spark, piece):
    rows = made_up(900, 2)
    liked = {(u, i) for u, i, stars, _ in rows if stars >= 4}
    fans = {i: {u for u, j in liked if j == i} for _, i in liked}
    n_users = len({u for u, _ in liked})
    want = sorted((a, b, len(fans[a] & fans[b]), len(fans[a]), len(fans[b]),
                   len(fans[a] & fans[b]) * n_users / (len(fans[a]) * len(fans[b])))
                  for a in fans for b in fans if a < b and len(fans[a] & fans[b]) >= 4)
    got = sorted(map(tuple, ops.titles_liked_together(spark.createDataFrame(rows, RATINGS), 4, piece=piece).collect()))
    assert len(want) > 20 and [g[:5] for g in got] == [w[:5] for w in want]
    assert [g[5] for g in got] == pytest.approx([w[5] for w in want])


def exact_levels(rows: list[tuple], damping: float) -> dict:
    ids = sorted({("user", r[0]) for r in rows} | {("item", r[1]) for r in rows})
    at = {x: k for k, x in enumerate(ids)}
    mean = np.mean([r[2] for r in rows])
    normal, target = damping * np.eye(len(ids)), np.zeros(len(ids))
    for user, item, stars, *_ in rows:
        pair = [at["user", user], at["item", item]]
        normal[np.ix_(pair, pair)] += 1
        target[pair] += stars - mean
    return dict(zip(ids, mean + np.linalg.solve(normal, target)))


@pytest.mark.parametrize("damping", [5.0, 0.5])
def test_offsets_match_the_solved_equations(spark, damping):
    rows = made_up(1500, 3)
    want = exact_levels(rows, damping)
    got = offsets.baseline_offsets(spark.createDataFrame(rows, RATINGS), damping).collect()
    assert {(r.side, r.id) for r in got} == set(want)
    assert all(abs(r.level - want[r.side, r.id]) < 1e-4 for r in got)
    assert sum(r.n_ratings for r in got) == 2 * len(rows)
    assert offsets.baseline_offsets(spark.createDataFrame([], RATINGS)).count() == 0


def test_offsets_beat_title_means(spark, sf001, tmp_path):
    levels = histories.baseline_offsets(spark, sf001, out_dir=str(tmp_path))
    report = spark.read.parquet(f"{tmp_path}/test_error").first()
    title_means = {r.split: r.rmse for r in splits.item_mean_rmse(spark, sf001).collect()}
    assert report.rmse < title_means["test"]
    parts = split_three_way(tables.usable_ratings(spark, sf001))
    assert report.n_rows == parts.where("split = 'test'").count()
    train = parts.where("split = 'train'")
    assert levels.count() == train.select("user_id").distinct().count() + train.select("item_id").distinct().count()


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_every_pair_of_titles_within_two_edits_is_found(spark):
    rng = random.Random(6)
    letters = "abcé ☺"
    titles = ["", " ", "a", "ab", "Ab ", "ba", "abc", "x" * 400, "x" * 399 + "y", "y" + "x" * 397 + "z", "Part 1", "part 2", "Part 13"]
    titles += ["".join(rng.choice(letters) for _ in range(rng.randint(1, 9))) for _ in range(120)]
    for text in titles[20:60]:
        text = list(text * 3)
        titles.append("".join(text))
        for _ in range(rng.randint(1, 3)):
            text[rng.randrange(len(text))] = rng.choice(["", "d", "ab"])
        titles.append("".join(text))
    plain = [" ".join(t.replace("\t", " ").split(" ")).strip(" ").lower() for t in titles]
    while any("  " in t for t in plain):
        plain = [t.replace("  ", " ") for t in plain]
    want = {(i, j, titles[i], titles[j], edits(plain[i], plain[j])) for i in range(len(titles)) for j in range(i + 1, len(titles))
            if abs(len(plain[i]) - len(plain[j])) <= 2 and 1 <= edits(plain[i], plain[j]) <= 2}
    catalog = spark.createDataFrame(list(enumerate(titles)), "item_id long, title string")
    got = [tuple(r) for r in misspelled_titles(catalog).collect()]
    assert len(got) == len(set(got)) and set(got) == want
