"""Near-duplicate components beside a comparison of all pairs, on made-up texts."""

from __future__ import annotations

import random

import pytest

from ledgerlens.llm import near_duplicates


def shingles(text, size):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").split()
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def brute_force(rows, size, percent):
    sets = [shingles(t, size) for _, t in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                root[find(i)] = find(j)
    groups = {}
    for i, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            groups[find(i)] = min(doc_id, groups.get(find(i), doc_id))
    return [(doc_id, len(sets[i]), groups.get(find(i))) for i, (doc_id, _) in enumerate(rows)]


def made_up(rng):
    """Chains of ever more edited copies, exact copies, short and empty texts."""
    rows, next_id = [], iter(rng.sample(range(1000), 1000))
    for _ in range(12):
        words = [f"w{rng.randint(0, 99999)}" for _ in range(rng.choice([2, 8, 60, 150]))]
        for _ in range(rng.randint(1, 12)):
            rows.append((next(next_id), " ".join(words)))
            if rng.random() < 0.7:
                words = words.copy()
                words[rng.randrange(len(words))] = f"W{rng.randint(0, 99999)}"
    rows += [(next(next_id), t) for t in (None, "", " \n", "one", "ONE", "one one one", "é é é é")]
    return [*rows, rows[0], (None, rows[0][1])]


@pytest.mark.parametrize("small_bucket", [40, 1])
def test_components(spark, monkeypatch, small_bucket):
    monkeypatch.setattr(near_duplicates, "SMALL_BUCKET", small_bucket)
    monkeypatch.setattr(near_duplicates, "BLOCK", 3)
    rows = made_up(random.Random(small_bucket))
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id bigint, text string, node int")
    found = near_duplicates.near_duplicates(docs, 3, 85).collect()
    assert sorted(map(repr, ((r.doc_id, r.n_shingles, r.component_id) for r in found))) == sorted(
        map(repr, brute_force(rows, 3, 85)))
    assert all(r.kept == (r.doc_id is not None and r.doc_id == r.component_id) for r in found)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert near_duplicates.near_duplicates(docs).count() == 0
