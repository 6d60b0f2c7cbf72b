"""Collocations beside a plain count of every phrase, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from ledgerlens.llm import collocations


def plain(rows, frequent, longest, top):
    counts, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            found = [w for w in re.split("[ \t]+", piece) if w]
            words[lang or "und"] += len(found)
            for size in range(1, longest + 1):
                counts[lang or "und"].update(tuple(found[i:i + size]) for i in range(len(found) - size + 1))
    result = []
    for lang, n in words.items():
        f = counts[lang]
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= frequent}
        inner = {p[i:j]: a for p, a in sorted(often.items(), key=lambda x: x[1])
                 for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p)}
        scored = []
        for p, a in often.items():
            if inner.get(p, 0) >= a:
                continue
            score, _, left, right = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), left, right))
        result += [(lang, i, p.decode(), -a, left, right, n, -s) for i, (s, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(result)


def made_up(rng, n):
    common = [" ".join(f"w{rng.randint(0, 40)}" for _ in range(rng.randint(2, 7))) for _ in range(15)]
    rows = []
    for _ in range(n):
        parts = [rng.choice(common) if rng.random() < 0.5 else rng.choice(["é", "Ab", "x", "the the the the", "中", "a b"])
                 for _ in range(rng.randint(0, 20))]
        rows.append((rng.choice(["en", "de", None]), "".join(p + rng.choice([" ", "  ", "\t", ". ", "\n", ",", "\x0b"]) for p in parts)))
    return [*rows, ("en", None), (None, ""), ("fr", ". ,"), ("en", "the " * 3000)]


@pytest.mark.parametrize("ranked", [16, 4096])
def test_beside_a_plain_count(spark, monkeypatch, ranked):
    monkeypatch.setattr(collocations, "RANKED", ranked)
    rows = made_up(random.Random(6), 400)
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, n int")
    found = collocations.collocations(docs, frequent=12, longest=5, top=40).collect()
    assert sorted(map(tuple, found)) == plain(rows, 12, 5, 40)


def test_crowded_tiles_count_like_coordinates(monkeypatch):
    rng = np.random.default_rng(1)
    keys = rng.integers(0, 1 << 63, 30, dtype=np.uint64) * np.uint64(2)
    words = keys[rng.integers(0, 30, 20_000)]
    bits = np.full(1 << collocations.MAP_BITS >> 3, 255, np.uint8)
    found = []
    for crowded in (1, 10**9):
        monkeypatch.setattr(collocations, "CROWDED", crowded)
        counter = collocations.PairCounter(1, bits, keys[:20])
        rows = [counter.add(words[:9000], np.ones(9000, bool)), counter.add(words[9000:], np.ones(11_000, bool)), *counter.dense()]
        assert bool(counter.tiles) == (crowded == 1)
        counts = Counter()
        for left, right, n in rows:
            for a, b, times in zip(left.tolist(), right.tolist(), n.tolist(), strict=True):
                counts[a, b] += times
        found.append(counts)
    plain_counts = Counter(zip(words[:8999].tolist(), words[1:9000].tolist(), strict=True))
    plain_counts.update(zip(words[9000:-1].tolist(), words[9001:].tolist(), strict=True))
    assert found[0] == found[1] == plain_counts


def test_no_documents(spark):
    assert collocations.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
