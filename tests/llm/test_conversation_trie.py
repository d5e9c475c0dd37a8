"""The conversation trie against a plain dictionary of prefixes."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import defaultdict

import pytest

from cinerank.llm import conversation_trie as trie

SCHEMA = "conv_id long, turn long, role string, text string, place string"  # the last clashes with a working column


def plain_turns(rows) -> dict[int, list]:
    convs = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        convs[conv].append((turn is not None, turn or 0, role or "", text or ""))
    return {c: [t[2:] for t in sorted(turns)] for c, turns in convs.items()}


def rebuilt(convs: dict[int, list]) -> dict[int, list]:
    h = lambda c: zlib.crc32(str(c).encode()) % 4
    return {c: convs.get(c - c % 20, [])[:h(c)] + own[h(c):] for c, own in convs.items()}


def plain_trie(convs: dict[int, list]) -> list[tuple]:
    members, children = defaultdict(list), defaultdict(set)
    for c in sorted(convs):
        for d in range(len(convs[c]) + 1):
            members[tuple(convs[c][:d])].append(c)
    for node in members:
        if node:
            children[node[:-1]].add(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = (len(members[node]) - 1) * words + sum(saved[c] for c in children[node])
    ends = lambda n: hashlib.sha256(",".join(str(c) for c in members[n] if len(convs[c]) == len(n)).encode()).hexdigest()
    return sorted(((m[0], len(n), members[n[:-1]][0] if n else -1, len(m), len(children[n]), leaves[n], saved[n], ends(n))
                   for n, m in members.items()))


def result(df) -> list[tuple]:
    return sorted(tuple(-1 if v is None else v for v in r) for r in df.collect())


def conversations(seed: int) -> list[tuple]:
    """Made-up chats over few different turns, with copies, ties, nulls and one very long chat."""
    rng = random.Random(seed)
    say = ["yes", "no  thanks", "tell\tme more", "", None, "one two three"]
    rows = [(c, t, rng.choice(["user", "user", None]), rng.choice(say), "x")
            for c in range(90) if c % 7 for t in range(rng.choice([1, 2, 3, 5, 9]))]
    rows += [(c, t, "user", "same again", "x") for c in range(200, 260) for t in range(3)]
    rows += [(300, t, "user", f"turn {t % 5}", "x") for t in range(700)]
    return rows + [(5, 0, "user", "yes", "x"), (5, 0, "user", "yes", "x"), (6, None, "user", "no turn", "x")]


@pytest.mark.parametrize("chunk, block", [(trie.CHUNK_TURNS, trie.BLOCK_TURNS), (7, 10)])
def test_trie_matches_a_plain_version(spark, monkeypatch, chunk, block):
    monkeypatch.setattr(trie, "CHUNK_TURNS", chunk)
    rows = conversations(chunk)
    turns = trie.number_turns(spark.createDataFrame(rows, SCHEMA).repartition(4)).cache()
    monkeypatch.setattr(trie.math, "isqrt", lambda n: block)
    assert result(trie.prefix_trie(*trie.whole_conversations(turns), block=block)) == plain_trie(plain_turns(rows))
    assert result(trie.prefix_trie(*trie.with_shared_openings(turns), block=block)) == plain_trie(rebuilt(plain_turns(rows)))


def test_no_conversations_make_no_trie(spark):
    assert trie.conversation_trie(spark.createDataFrame([], SCHEMA)).count() == 0
    assert trie.conversation_trie(spark.createDataFrame([(None, 1, "user", "lost", "x")], SCHEMA)).count() == 0


def test_subtree_totals_of_deep_and_broad_trees():
    rng = random.Random(4)
    shapes = {"path": [i - 1 for i in range(3000)], "star": [-1] + [0] * 3000,
              "random": [-1] + [rng.randrange(i) for i in range(1, 3000)], "forest": [-1 if i % 9 == 0 else i - 1 for i in range(99)]}
    for parents in shapes.values():
        values = [(rng.randint(0, 5), rng.randint(-3, 9)) for _ in parents]
        want = [list(v) for v in values]
        for i in reversed(range(len(parents))):
            if parents[i] >= 0:
                want[parents[i]] = [a + b for a, b in zip(want[parents[i]], want[i])]
        assert trie.subtree_totals(parents, values) == want
