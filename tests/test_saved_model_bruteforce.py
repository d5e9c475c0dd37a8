"""Fold-in vectors and new-subscriber recommendations against a numpy brute force."""

from __future__ import annotations

import numpy as np

from cinerank.plans import saved_model
from cinerank.sources import tables


def _load(spark, data_dir):
    items = {r.item_id: np.array(r.features, dtype=float)
             for r in tables.item_vectors(spark, data_dir).collect()}
    saved = {r.user_id: np.array(r.features, dtype=float)
             for r in tables.user_vectors(spark, data_dir).collect()}
    new = [tuple(r) for r in tables.new_user_ratings(spark, data_dir).collect()]
    return items, saved, new


def _folded(items, saved, new):
    out = {}
    for uid in {u for u, _, _ in new if u not in saved}:
        rows = [(i, r) for u, i, r in new if u == uid and 1 <= r <= 5 and i in items]
        if not rows:
            continue
        v = np.array([items[i] for i, _ in rows])
        y = np.array([float(r) for _, r in rows])
        out[uid] = np.linalg.solve(v.T @ v + 0.1 * len(rows) * np.eye(v.shape[1]), v.T @ y)
    return out


def test_fold_in_matches_numpy(spark, sf001):
    items, saved, new = _load(spark, sf001)
    want = _folded(items, saved, new)
    got = {r.user_id: (r.n, np.array(r.features)) for r in
           saved_model.fold_in_new_users(spark, sf001).collect()}
    assert set(got) == set(want)
    for uid, vec in want.items():
        assert np.allclose(got[uid][1], vec, atol=1e-9)


def test_new_user_recommendations_match_numpy(spark, sf001):
    items, saved, new = _load(spark, sf001)
    vectors = {u: saved[u] for u, _, _ in new if u in saved}
    vectors.update(_folded(items, saved, new))
    ratings = tables.movie_ratings(spark, sf001).collect()
    support = {}
    for r in ratings:
        if r.rating is not None and 1 <= r.rating <= 5:
            support[r.item_id] = support.get(r.item_id, 0) + 1
    catalog = {r.item_id for r in tables.movie_titles(spark, sf001).collect()}
    rated = {(r.user_id, r.item_id) for r in ratings} | {(u, i) for u, i, _ in new}
    want = []
    for uid, u in vectors.items():
        cands = [i for i in catalog if i in items and support.get(i, 0) >= 25
                 and (uid, i) not in rated]
        scored = sorted((-float(np.dot(u, items[i])), i) for i in cands)[:25]
        want += [(uid, pos, i) for pos, (_, i) in enumerate(scored, start=1)]
    got = [(r.user_id, r.position, r.item_id, r.prediction) for r in
           saved_model.recommend_new_users_saved(spark, sf001).collect()]
    assert sorted((u, p, i) for u, p, i, _ in got) == sorted(want)


def test_error_ranges_match_resampling(spark, sf001):
    rows = saved_model.scoring.attach_predictions(
        saved_model.split_three_way(spark, sf001), saved_model.saved_model(spark, sf001)).toPandas()
    few = rows[rows["split"] == "test"].head(150).assign(split="few")
    rng = np.random.default_rng(1)
    ranges = saved_model.ev.rmse_error_ranges(spark.createDataFrame(few[["split", "rating", "prediction"]])).collect()
    for r in saved_model.rmse_error_ranges(spark, sf001).collect() + ranges:
        part = few if r.split == "few" else rows[rows["split"] == r.split]
        errors = ((part["rating"] - part["prediction"]) ** 2).to_numpy()
        drawn = [np.sqrt(errors[rng.integers(0, len(errors), len(errors))].mean()) for _ in range(2000)]
        low, high = np.quantile(drawn, [0.025, 0.975])
        assert r.n_scored == len(errors) and abs(r.rmse - np.sqrt(errors.mean())) < 1e-8
        assert abs(r.low - low) < (high - low) / 8 and abs(r.high - high) < (high - low) / 8
    one = spark.createDataFrame([("x", 4, 3.0)], "split string, rating int, prediction double")
    assert tuple(saved_model.ev.rmse_error_ranges(one).first()) == ("x", 1, 1.0, 1.0, 1.0)


def test_varied_lists_match_a_plain_walk(spark, sf0001):
    items, saved, _ = _load(spark, sf0001)
    ratings = tables.movie_ratings(spark, sf0001).collect()
    support = {}
    for r in ratings:
        if r.rating is not None and 1 <= r.rating <= 5:
            support[r.item_id] = support.get(r.item_id, 0) + 1
    titles = {r.item_id: r.title for r in tables.movie_titles(spark, sf0001).collect()}
    rated = {(r.user_id, r.item_id) for r in ratings}
    cands = sorted(i for i in titles if i in items and support.get(i, 0) >= 5)
    lengths = {i: np.linalg.norm(items[i]) for i in cands}
    alike = lambda a, b: round(float(items[a] @ items[b] / (lengths[a] * lengths[b])), 9) if lengths[a] * lengths[b] else 0.0
    for limit, k in ((0.6, 8), (1.0, 8)):
        want = set()
        for uid, u in saved.items():
            taken = []
            for i in sorted((i for i in cands if (uid, i) not in rated), key=lambda i: (-float(u @ items[i]), i)):
                if len(taken) < k and all(alike(i, j) <= limit for j in taken):
                    taken.append(i)
            want |= {(uid, p, i, titles[i]) for p, i in enumerate(taken, start=1)}
        got = saved_model.varied_recommendations(spark, sf0001, k, limit, min_ratings=5).collect()
        assert {tuple(r)[:4] for r in got} == want and len(got) == len(want)


def test_contributions_match_numpy_and_add_up(spark, sf001):
    items, saved, new = _load(spark, sf001)
    rows = saved_model.explain_recommendations(spark, sf001).collect()
    recs = {(r.user_id, r.item_id): r for r in saved_model.recommend_new_users_saved(spark, sf001).collect()}
    total = {}
    for r in rows:
        total[r.user_id, r.item_id] = total.get((r.user_id, r.item_id), 0.0) + r.contribution
    assert set(total) == {key for key in recs if key[0] not in saved}
    assert all(abs(total[key] - recs[key].prediction) < 1e-9 for key in total)
    for r in rows[::7]:
        used = [(i, s) for u, i, s in new if u == r.user_id and 1 <= s <= 5 and i in items]
        v = np.array([items[i] for i, _ in used])
        inverse = np.linalg.inv(v.T @ v + 0.1 * len(used) * np.eye(v.shape[1]))
        want = sum(items[r.item_id] @ inverse @ items[i] * s for i, s in used if i == r.because_item_id)
        assert abs(r.contribution - want) < 1e-9 and recs[r.user_id, r.item_id].position == r.position
