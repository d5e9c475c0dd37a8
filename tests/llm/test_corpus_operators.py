"""Corpus operators against plain Python versions, on small made-up texts with odd rows."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cinerank.llm import (decontamination, line_dedup, near_duplicates, packing, pseudo_likelihood, quality_trees,
                          repeated_passages, token_files, toxicity, url_filter)
from cinerank.llm.tokens import default_tokenizer, encoder

SCHEMA = "doc_id long, text string, source string, text_key long"  # the last clashes with a working column


def prose(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice(["ka", "to", "mi", "re", "su", "ño", "é"]) for _ in range(rng.randint(1, 4)))
                    for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    rng = random.Random(4)
    rows = [(i, prose(rng, rng.choice([3, 60, 300])), f"s{i % 2}", 0) for i in range(40)]
    long = " ".join([rows[1][1], prose(rng, 9000), rows[2][1], prose(rng, 50), rows[2][1][3:], rows[4][1]])
    near = rows[5][1].split() + prose(rng, 200).split()
    edited = near[:100] + ["edit"] + near[101:]
    return rows + [(40, None, None, None), (41, "", "s0", 1), (42, "", "s0", 1), (43, long, "s1", 0), (43, long, "s1", 0),
                   (44, " ".join(near), "s0", 0), (45, " ".join(edited), "s1", 0), (46, "a" * 900, "s1", 0),
                   (None, "no id here", "s1", 0), (47, "<|endoftext|>, it's 12% Über\r\n\tx", "s0", 0)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(texts, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def ids_of(text: str | None) -> list[int]:
    return encoder(default_tokenizer()).tokenizer.encode(text or "", add_special_tokens=False).ids + [1]


def crc(ids) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_packing_places_every_token_once(docs, empty, texts):
    rows = packing.pack_documents(docs, capacity=256).collect()
    want = Counter()
    for doc_id, text, *_ in texts:
        ids = ids_of(text)
        want.update((doc_id, p, 256 * p, len(ids[256 * p:256 * p + 256]), crc(ids[256 * p:256 * p + 256]))
                    for p in range(-(-len(ids) // 256)))
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows) == want
    filled = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    least = max(sum(filled.values()) / 256, sum(r.length > 128 for r in rows))  # no two longer halves fit together
    assert max(filled.values()) <= 256 and len(filled) <= least + 2
    assert packing.pack_documents(empty).count() == 0


def test_token_files_round_trip(spark, docs, empty, texts, tmp_path):
    token_files.write_token_files(docs, f"{tmp_path}/t", default_tokenizer())
    rows = token_files.read_token_files(spark, f"{tmp_path}/t", with_ids=True).collect()
    rows.sort(key=lambda r: r.start)
    assert [r.doc_id for r in rows] == sorted((t[0] for t in texts), key=lambda x: -1 if x is None else x)
    assert Counter((r.doc_id, tuple(r.ids)) for r in rows) == Counter((t[0], tuple(ids_of(t[1]))) for t in texts)
    assert [r.start for r in rows] == [sum(len(q.ids) for q in rows[:i]) for i in range(len(rows))]
    token_files.write_token_files(empty, f"{tmp_path}/e", default_tokenizer())
    assert token_files.read_token_files(spark, f"{tmp_path}/e").count() == 0


@pytest.mark.parametrize("together", [repeated_passages.TOGETHER, 1])
def test_repeated_passages_match_brute_force(docs, texts, together):
    data = [(t[0], (t[1] or "").encode()) for t in texts]
    starts = Counter(b[i:i + 200] for _, b in data for i in range(len(b) - 199))
    want = Counter()
    for doc_id, b in data:
        gone = np.zeros(len(b) + 1, bool)
        for i in range(len(b) - 199):
            if starts[b[i:i + 200]] > 1:
                gone[i:i + 200] = True
        spans = int((gone[1:] & ~gone[:-1]).sum() + gone[0])
        kept = bytes(c for c, g in zip(b, gone) if not g)
        want[doc_id, len(b), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest()] += 1
    rows = repeated_passages._texts(docs)
    got = repeated_passages.remove_ranges(rows, repeated_passages.repeated_ranges(rows, together)).collect()
    assert Counter(map(tuple, got)) == want


def bag(text: str | None) -> Counter:
    words = (text or "").split()
    return Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()


def test_near_duplicate_classes_match_brute_force(docs, empty, texts):
    group = list(range(len(texts)))
    bags = [bag(t[1]) for t in texts]
    for i in range(len(texts)):
        for j in range(i):
            union = sum((bags[i] | bags[j]).values())
            if bags[i] == bags[j] or sum((bags[i] & bags[j]).values()) >= 0.8 * union:
                group = [group[j] if g == group[i] else g for g in group]
    want = Counter((t[0], min((u[0] for u, g in zip(texts, group) if g == own and u[0] is not None), default=None))
                   for t, own in zip(texts, group))
    assert Counter((r.doc_id, r.class_id) for r in near_duplicates.duplicate_classes(docs).collect()) == want
    kept = near_duplicates.keep_one_per_class(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(group))
    assert near_duplicates.duplicate_classes(empty).count() == 0


@pytest.mark.parametrize("pairs_per_unit", [0, near_duplicates.PAIRS_PER_UNIT])  # 0: always by the rarest shingles
def test_copies_are_found_among_pages_of_one_template(spark, monkeypatch, pairs_per_unit):
    monkeypatch.setattr(near_duplicates, "PAIRS_PER_UNIT", pairs_per_unit)
    rng = random.Random(12)
    menu = prose(rng, 160)
    own = [prose(rng, rng.randint(25, 60)) for _ in range(1500)]
    rows = [(i, f"{menu} {text}", "s", 0) for i, text in enumerate(own)]
    rows += [(2000 + i, f"{menu} {own[i]} edit", "s", 0) for i in range(300)]
    classes = {r.doc_id: r.class_id for r in near_duplicates.duplicate_classes(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert all(classes[i] == i for i in range(1500))
    assert all(classes[2000 + i] == i for i in range(300))


def test_minhash_estimates_weighted_overlap():
    words = [f"w{i % 90}" for i in range(500)]
    changed = ["x" if i % 60 == 0 else w for i, w in enumerate(words)]
    pair = [" ".join(words), " ".join(changed)]
    rows, elements, counts, _ = near_duplicates.shingles(pa.array(pair))
    a, b = near_duplicates.weighted_minhash(rows, elements, counts, 2, 8192)
    true = sum((bag(pair[0]) & bag(pair[1])).values()) / sum((bag(pair[0]) | bag(pair[1])).values())
    assert (a == b).mean() == pytest.approx(true, abs=0.03)


def test_benchmark_passages_are_found_with_small_edits(spark, docs, empty):
    rng = random.Random(8)
    item, other = prose(rng, 60), prose(rng, 60)
    edited = item.upper().replace(" ", "  ", 9)[:-1] + "q"
    rows = [(1, f"{prose(rng, 50)} {item}. {prose(rng, 9)}", "s", 0), (2, prose(rng, 300), "s", 0), (3, edited, "s", 0),
            (None, item, "s", 0), (4, None, "s", 0)]
    planted = spark.createDataFrame(rows, SCHEMA)
    benchmark = spark.createDataFrame([(7, item), (8, other), (9, None), (10, "short")], "item_id long, text string")
    found = decontamination.find_leaks(planted, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 7), (3, 7), (None, 7)}
    assert [r.doc_id for r in decontamination.drop_leaked(planted, benchmark).orderBy("doc_id").collect()] == [2, 4]
    assert decontamination.find_leaks(planted, benchmark.limit(0)).count() == 0
    assert decontamination.find_leaks(empty, benchmark).count() == 0


def test_short_benchmark_items_are_found_as_whole_words(spark):
    rows = [(1, "So: what IS  the capital?", "s", 0), (2, "what is the capitals", "s", 0), (3, "somewhat is the capital", "s", 0),
            (4, "what is", "s", 0), (5, "the capital", "s", 0)]
    benchmark = spark.createDataFrame([(7, "What is the capital?"), (8, "(what is the capital)"), (9, "?")],
                                      "item_id long, text string")
    docs = spark.createDataFrame(rows, SCHEMA).coalesce(1)
    found = decontamination.find_leaks(docs, benchmark).collect()
    assert sorted(map(tuple, found)) == [(1, 7, 1, 0, 4, 24), (1, 8, 1, 0, 4, 24)]
    assert decontamination.drop_leaked(docs, benchmark).count() == 4


def test_boilerplate_lines_go_and_copies_stay(spark, empty):
    rng = random.Random(2)
    rows = [(i, f"Menu | Home\n{prose(rng, 30)}\n{prose(rng, 30)}", None if i % 2 else "a", 0) for i in range(40)]
    rows += [(100 + i, "same text\nall over", "a", 0) for i in range(30)] + [(200, None, "a", 0)]
    cleaned = {r.doc_id: r for r in line_dedup.dedup_lines(spark.createDataFrame(rows, SCHEMA), "source").collect()}
    assert all(cleaned[i].text == rows[i][1].split("\n", 1)[1] and cleaned[i].n_dropped == 1 for i in range(40))
    assert cleaned[100].text == "same text\nall over" and cleaned[200].text is None
    assert line_dedup.dedup_lines(empty, "source").count() == 0


def test_short_pages_lose_their_template_and_near_copies_stay(spark):
    rng = random.Random(7)
    menu = "Home | News | Sport | Weather | Travel | Letters\nAll rights reserved by the publisher of these pages"
    rows = [(i, f"{menu}\nshort {i}", "a", 0) for i in range(30)] + [(30, menu, "a", 0)]
    article = [prose(rng, 12) for _ in range(20)]
    rows += [(100 + i, "\n".join([*article[:19], f"edited {i}"]), "a", 0) for i in range(30)]
    cleaned = {r.doc_id: r for r in line_dedup.dedup_lines(spark.createDataFrame(rows, SCHEMA), "source").collect()}
    assert all(cleaned[i].text == f"short {i}" and cleaned[i].n_dropped == 2 for i in range(30))
    assert cleaned[30].text == "" and cleaned[30].n_dropped == 2
    assert all(cleaned[r[0]].text == r[1] for r in rows[31:])


def test_sites_of_template_pages_follow_the_plain_ratio(spark):
    rng = random.Random(9)
    menu = [f"Menu entry {i} of this site" for i in range(12)]
    rows = [(i, "\n".join([*menu, f"own line {i}"]), "template", 0) for i in range(200)]
    rows += [(1000 + i, "\n".join([f"line {rng.randint(0, 60)}", f"line {rng.randint(0, 60)}", f"text {i}"]), "mixed", 0) for i in range(300)]
    pages = {(site, text) for _, text, site, _ in rows}
    total = Counter(site for site, _ in pages)
    having = Counter((site, line) for site, text in pages for line in set(text.split("\n")))
    often = {key for key, n in having.items() if n >= 5 and n > 0.05 * total[key[0]]}
    cleaned = line_dedup.dedup_lines(spark.createDataFrame(rows, SCHEMA), "source").collect()
    got = {r.doc_id: r.text for r in cleaned}
    assert got == {i: "\n".join(x for x in text.split("\n") if (site, x) not in often) for i, text, site, _ in rows}
    assert sum(r.n_dropped for r in cleaned if r.source == "template") == 12 * 200


def test_url_rules_and_learned_verdicts(spark):
    urls = ["http://A.org/x", "http://example.org/es/1", "http://w.example.org/en/12", "http://b.com/fr/9?q", "x", None,
            "http://b.org", "https://casino-royal.example.net/en/1", "http://notorg/", "http://town-library.example.net/a"]
    got = {r.url: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(
        spark.createDataFrame([(u,) for u in urls], "url string"), url_filter.example_urls(spark)).collect()}
    assert got["http://A.org/x"] == ("a.org", "/x", "org/", "allow")
    assert got["http://example.org/es/1"][2:] == ("example.org/es/", "block")
    assert got["http://w.example.org/en/12"][2:] == ("example.org/en/1", "block")
    assert got["http://b.com/fr/9?q"] == ("b.com", "/fr/9", "com/fr/", "allow")
    assert got["x"][:3] == got[None][:3] == ("", "", None)
    assert got["http://b.org"][:3] == ("b.org", "", None) and got["http://notorg/"][2] is None
    assert got["https://casino-royal.example.net/en/1"][3] == "block"
    assert got["http://town-library.example.net/a"][3] == "allow"


def test_toxicity_learns_from_positive_and_unlabelled_texts(spark, empty):
    rng = random.Random(6)
    rows = [(i, prose(rng, 80) + (" vile" if i % 5 == 0 else ""), "s", 0) for i in range(600)] + [(900, None, "s", 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(0, 400)], "doc_id long, toxic int")
    scores = {r.doc_id: r.predicted for r in toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, labels)).collect()}
    held_out = range(400, 600)
    assert np.mean([scores[i] == int(i % 5 == 0) for i in held_out]) > 0.97 and scores[900] == 0
    untrained = toxicity.train_toxicity(empty, labels.limit(0))
    assert toxicity.score_toxicity(docs, untrained).count() == len(rows)


def test_tree_scores_are_monotonic_and_accurate():
    rng = np.random.default_rng(1)
    x = rng.random((3000, 3))
    y = (x[:, 0] + 0.5 * np.sin(9 * x[:, 1]) < 0.8).astype(float)
    model = quality_trees.fit_trees(x[:2000], y[:2000], [-1, 0, 0])
    assert ((model.probability(x[2000:]) >= 0.5) == y[2000:]).mean() > 0.93
    line = np.column_stack([np.linspace(0, 1, 200), np.full(200, 0.3), np.full(200, 0.5)])
    assert (np.diff(model.probability(line)) <= 1e-12).all()
    assert quality_trees.fit_trees(x[:0], y[:0], [-1, 0, 0]).probability(x).shape == (3000,)


def test_quality_counts_match_a_plain_version(spark, docs, empty, texts):
    extra = [(60, "a b c\na b c\n\na b c d\n \n", "s", 0), (61, "# $ | <b> x\x85y\u00a0z\tq\rw", "s", 0), (62, "one " * 70, "s", 0)]

    def plain(text: str | None) -> tuple:
        text = text or ""
        found = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = Counter(tuple(found[i:i + 3]) for i in range(len(found) - 2))
        repeated = {j for i in range(len(found) - 2) if windows[tuple(found[i:i + 3])] > 1 for j in range(i, i + 3)}
        return (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))

    rows = docs.unionByName(spark.createDataFrame(extra, SCHEMA))
    counted = quality_trees.document_counts(rows)
    got = Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in counted.collect())
    assert got == Counter((t[0], *plain(t[1])) for t in texts + extra)
    judged = quality_trees.judge_quality(counted, quality_trees.train_quality(
        counted, spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, quality int"))).collect()
    for r in judged:
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words) and not (r.base_failed and r.kept)
    assert quality_trees.document_counts(empty).count() == 0


def test_toxic_documents_go_and_others_keep_their_columns(spark, docs, empty):
    rng = random.Random(6)
    rows = [(i, prose(rng, 80) + (" vile" if i % 5 == 0 else ""), "s", 7) for i in range(600)] + [(900, None, None, None)] * 2
    table = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(400)], "doc_id long, toxic int")
    model = toxicity.train_toxicity(table, labels)
    toxic = {r.doc_id for r in toxicity.score_toxicity(table, model).collect() if r.predicted}
    kept = toxicity.drop_toxic(table, model)
    assert kept.schema == table.schema and Counter(map(tuple, kept.collect())) == Counter(r for r in rows if r[0] not in toxic)
    assert 100 < len(toxic) < 140 and toxicity.drop_toxic(empty, model).count() == 0


def test_url_verdicts_follow_the_callers_own_labels(spark, tmp_path):
    rows = [(1, "http://red-barn.example.net/a"), (2, "http://blue-lake.example.net/a")]
    spark.createDataFrame(rows, "page_id long, url string").write.parquet(str(tmp_path / "pages.parquet"))
    for blocked, allowed, want in (("red", "blue", {1: "block", 2: "allow"}), ("blue", "red", {1: "allow", 2: "block"})):
        # made-up labels: one colour of site is to be blocked
        labelled = spark.createDataFrame([(f"{word}-{thing}.example.com", "/", label) for word, label in
                                          ((blocked, 1), (allowed, 0)) for thing in ("hill", "door", "car", "tree")],
                                         "host string, path string, label int")
        got = url_filter.url_verdicts(spark, str(tmp_path), labelled).collect()
        assert {r.page_id: r.verdict for r in got} == want


def test_odd_url_rows_each_get_a_verdict(spark):
    schema = "page_id long, url string, host string, verdict string"  # the last two clash with result columns
    rows = [(1, "http://a.org/", "h", "v"), (1, "http://a.org/", "h", "v"), (2, None, None, None), (3, "http://b.net/" + "x" * 9000, "h", "v")]
    judged = url_filter.judge_urls(spark.createDataFrame(rows, schema), url_filter.example_urls(spark)).collect()
    assert sorted((r.page_id, r.host) for r in judged) == [(1, "a.org"), (1, "a.org"), (2, ""), (3, "b.net")]
    assert {r.verdict for r in judged} <= {"allow", "block"}
    assert url_filter.judge_urls(spark.createDataFrame([], schema), url_filter.example_urls(spark)).count() == 0


def test_benchmark_items_without_an_id_are_left_out(spark):
    item = prose(random.Random(3), 40)
    benchmark = spark.createDataFrame([(None, item), (4, None)], "item_id long, text string")
    assert decontamination.find_leaks(spark.createDataFrame([(1, item, "s", 0)], SCHEMA), benchmark).count() == 0


def test_likelihood_prefers_the_order_it_learned(spark, empty):
    rng = random.Random(3)
    ordered = ["one two three four five six seven eight " * rng.randint(150, 250) for _ in range(30)]
    shuffled = [" ".join(rng.sample(t.split(), len(t.split()))) for t in ordered[:5]]
    corpus = spark.createDataFrame([(i, t, "s", 0) for i, t in enumerate(ordered)], SCHEMA).repartition(2)
    model = pseudo_likelihood.train_model(corpus)
    tried = spark.createDataFrame([(0, ordered[0], "s", 0), (1, None, "s", 0)]
                                  + [(2 + i, t, "s", 0) for i, t in enumerate(shuffled)], SCHEMA)
    mean = {r.doc_id: r.mean_log_likelihood for r in pseudo_likelihood.score_documents(tried, model).collect()}
    assert mean[1] is None and all(mean[0] > mean[2 + i] + 0.5 for i in range(5))
    assert pseudo_likelihood.score_documents(empty, pseudo_likelihood.train_model(empty)).count() == 0


def test_likelihood_counts_every_word_by_itself(spark, monkeypatch):
    monkeypatch.setattr(pseudo_likelihood, "COMMON_SHARE", 1 / 1000)
    rows = [(i, " ".join(f"w{j}" for j in range(1000 * i, 1000 * i + 1000)), "s", 0) for i in range(100)]
    rows += [(100, "often " * 5000 + "W7", "s", 0), (101, None, "s", 0)]
    counts = pseudo_likelihood.count_words(spark.createDataFrame(rows, SCHEMA))
    assert Counter(r.n for r in counts.table.collect()) == {1: 99_999, 2: 1, 5000: 1}
    assert counts.times.tolist() == [5000] and counts.totals.sum() == 105_001 + 100_001 + pseudo_likelihood.OUTPUTS // 2
    model = pseudo_likelihood.LikelihoodModel(pseudo_likelihood.WindowModel.start(len(counts.frequent)), counts)
    tried = [(0, "often", "s", 0), (1, "w7", "s", 0), (2, "w8", "s", 0), (3, "unmet", "s", 0), (3, "w8 w7 w8", "s", 0)]
    scores = pseudo_likelihood.score_documents(spark.createDataFrame(tried, SCHEMA), model).collect()
    _, _, word = pseudo_likelihood.masked_words(pa.array([t[1] for t in tried]), counts.frequent)
    kind = pseudo_likelihood.word_output(word, counts.frequent) // 1024
    share = np.log(np.array([5001, 3, 2, 1, 2, 3, 2]) / counts.totals.reshape(32, -1).sum(1)[kind] / 32)
    want = [*share[:4], share[4:].sum()]
    assert sorted(r.log_likelihood for r in scores) == pytest.approx(sorted(want), abs=1e-4)


def test_surroundings_choose_between_words_of_one_class(spark):
    rng = random.Random(5)
    lines = [f"before{i} word{i} after{i}" for i in range(80)]
    rows = [(i, " ".join(rng.sample(lines, 80) * 3), "s", 0) for i in range(800)]
    model = pseudo_likelihood.train_model(spark.createDataFrame(rows, SCHEMA).coalesce(1))
    _, context, word = pseudo_likelihood.masked_words(pa.array(lines), model.counts.frequent)
    context, output = context[1::3], pseudo_likelihood.word_output(word[1::3], model.counts.frequent)
    pairs = [(i, j) for i in range(80) for j in range(80) if i != j and output[i] // 1024 == output[j] // 1024]
    fitting, other = np.array(pairs).T
    chance = [model.network.log_probability(context[fitting], output[k], model.counts.prior()) for k in (fitting, other)]
    assert len(pairs) > 50 and (chance[0] > chance[1] + 0.5).mean() > 0.9


def test_likelihood_does_not_depend_on_partitions(spark, monkeypatch):
    monkeypatch.setattr(pseudo_likelihood, "GROUP_WORDS", 10_000)
    rng = random.Random(21)
    rows = [(i, prose(rng, rng.randint(0, 300)), "s", 0) for i in range(300)] + [(None, None, "s", 0), (7, "a b", "s", 0)] * 2
    table = spark.createDataFrame(rows, SCHEMA)
    one, eight = ({(r.doc_id, r.n_words): r.log_likelihood
                   for r in pseudo_likelihood.score_documents(t, pseudo_likelihood.train_model(t)).collect()}
                  for t in (table.coalesce(1), table.orderBy(F.rand(5)).repartition(8)))
    assert len(one) > 290 and one == pytest.approx(eight, rel=1e-5)
