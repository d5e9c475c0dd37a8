"""Vector codes against a plain Python version of the same rounds."""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter

import numpy as np

from cinerank.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code int"  # the last clashes with a result column


def plain(rows, rounds=6):
    kept = sorted((i, tuple(math.floor(4096 * float(np.float32(x))) for x in v), label) for i, v, label, _ in rows
                  if v is not None and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // 8
    cut = lambda v, p: v[p * width:(p + 1) * width]
    books = [[cut(v, p) for _, v, _ in kept[:16]] for p in range(8)]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda v, p: min((far(cut(v, p), e), k) for k, e in enumerate(books[p]))
    for _ in range(rounds):
        for p in range(8):
            members = {}
            for _, v, _ in kept:
                members.setdefault(nearest(v, p)[1], []).append(cut(v, p))
            books[p] = [tuple(sum(x) // len(members[k]) for x in zip(*members[k])) if k in members else e
                        for k, e in enumerate(books[p])]
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    coded = [(i, label, [nearest(v, p) for p in range(8)]) for i, v, label in kept]
    errors = Counter()
    for _, label, found in coded:
        errors[label] += sum(d for d, _ in found)
    return [(i, "".join(f"{k:02x}" for _, k in found), sum(d for d, _ in found), errors[label], digest)
            for i, label, found in coded]


def sample(n: int, length: int = 16):
    rng = random.Random(1)
    rows = [(i, [round(rng.gauss(0, 0.2), 1) for _ in range(length)], rng.choice([1, 1, 1, 2, None]), 0) for i in range(n)]
    rows[-1] = (n - 1, rows[0][1], 1, 0)
    return rows + [(n, None, 1, 0), (n + 1, [0.1] * (length - 1) + [None], 1, 0), (n + 2, [float("nan")] * length, 1, 0),
                   (n + 3, [float("-inf")] * length, 1, 0), (n + 4, [], 1, 0)]


def test_codes_match_a_plain_version(spark, tmp_path):
    for n in (400, 3):
        rows = sample(n)
        spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(f"{tmp_path}/{n}/embeddings.parquet")
        got = vector_codes.compress_vectors(spark, f"{tmp_path}/{n}").collect()
        assert sorted(map(tuple, got)) == plain([r for r in rows if r[1] != []])
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/none/embeddings.parquet")
    assert vector_codes.compress_vectors(spark, f"{tmp_path}/none").count() == 0


def test_search_finds_the_lowest_nearest_entry():
    rng = np.random.default_rng(3)
    for _ in range(30):
        entries = rng.integers(-3, 4, (16, 2))
        parts = rng.integers(-5, 6, (200, 2))
        gaps = ((parts[:, None] - entries[None]) ** 2).sum(2)
        best, distance = vector_codes.nearest_entries(parts, entries)
        assert (best == gaps.argmin(1)).all() and (distance == gaps.min(1)).all()


def test_decoded_vectors_are_as_far_as_reported(spark):
    rows = spark.createDataFrame(sample(300, 20), SCHEMA)  # 20 components fill 8 parts of 3 with zeros
    books = vector_codes.train_codebooks(rows)
    codes = vector_codes.encode_vectors(rows, books)
    back = {r.vec_id: np.array(r.embedding) for r in vector_codes.decode_vectors(codes, books).collect()}
    original = {r[0]: np.floor(4096 * np.array(r[1], np.float32).astype(float)) for r in sample(300, 20)[:300]}
    for r in codes.collect():
        assert ((4096 * back[r.vec_id] - original[r.vec_id]) ** 2).sum() == r.error
