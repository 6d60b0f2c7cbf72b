"""Removal of repeated phrases and byte strings beside a search for every window."""

from __future__ import annotations

import random

import numpy as np
import pytest

from ledgerlens.llm import phrases, repeats, suffixes


def made_up(rng):
    """Texts that share passages with each other and with themselves, and odd rows."""
    pool = [" ".join(f"w{rng.randint(0, 500)}" for _ in range(rng.randint(5, 70))) for _ in range(12)]
    rows = [(i, "  ".join(rng.choice(pool) if rng.random() < 0.6 else f"x{rng.random()} é" for _ in range(rng.randint(1, 6))))
            for i in rng.sample(range(500), 40)]
    return [*rows, rows[3], (rows[5][0], rows[6][1]), (None, rows[2][1]), (600, None), (601, ""), (602, "a" * 900),
            (603, "ab " * 300), (604, "the the " * 40), (605, "the the " * 40)]


def brute_words(rows, size):
    first = {}
    split = [(i, (t or "").split()) for i, t in rows]
    for i, words in split:
        for s in range(len(words) - size + 1) if i is not None else ():
            key = tuple(words[s:s + size])
            first[key] = min(i, first.get(key, i))
    for i, words in split:
        gone = set()
        for s in range(len(words) - size + 1):
            if first.get(tuple(words[s:s + size]), 10**9) < (10**8 if i is None else i):
                gone.update(range(s, s + size))
        yield i, len(words), len(gone), " ".join(w for p, w in enumerate(words) if p not in gone).encode()


def brute_bytes(rows, size):
    seen = {}
    texts = [(i, (t or "").encode()) for i, t in rows]
    for _, t in texts:
        for s in range(len(t) - size + 1):
            seen[t[s:s + size]] = seen.get(t[s:s + size], 0) + 1
    for i, t in texts:
        gone = bytearray(len(t))
        for s in range(len(t) - size + 1):
            if seen[t[s:s + size]] > 1:
                gone[s:s + size] = b"\1" * size
        yield i, len(t), sum(gone), len([x for x in bytes(gone).split(b"\0") if x]), bytes(c for c, g in zip(t, gone, strict=True) if not g)


@pytest.mark.parametrize("seed", [1, 2])
def test_beside_every_window(spark, monkeypatch, seed):
    monkeypatch.setattr(phrases, "SHARD", 7 if seed == 1 else 5_000)
    rows = made_up(random.Random(seed))
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id bigint, text string, start int")
    found = [(r.doc_id, r.n_words, r.n_removed, bytes(r.kept)) for r in phrases.remove_repeated_phrases(docs).collect()]
    assert sorted(found, key=repr) == sorted(brute_words(rows, 13), key=repr)
    found = [(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in suffixes.remove_repeated_bytes(docs).collect()]
    assert sorted(found, key=repr) == sorted(brute_bytes(rows, 200), key=repr)


def around_one_line(rng):
    """Made-up texts that share a long line, each with other words around it; some share these too."""
    line = " ".join(f"w{rng.randint(0, 500)}" for _ in range(60))
    rows = [(i, f"{' '.join(f'x{rng.randint(0, 10**6)}' for _ in range(20))} {line} {' '.join(f'y{rng.randint(0, 10**6)}' for _ in range(20))}")
            for i in range(60)]
    return [*rows, *((i + 100, text[40:]) for i, text in rows[:9]), (200, rows[3][1]), (None, rows[4][1]), (201, line)]


def test_bytes_around_one_line(spark):
    rows = around_one_line(random.Random(3))
    found = [(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept))
             for r in suffixes.remove_repeated_bytes(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()]
    assert sorted(found, key=repr) == sorted(brute_bytes(rows, 200), key=repr)


def test_bytes_of_edited_copies(spark):
    """Made-up copies of one text, each changed in a few places, so that repeats begin and end anywhere."""
    rng = random.Random(4)
    text = "".join(rng.choice("abcdefgh ") for _ in range(2_000))
    rows = []
    for i in range(60):
        copy = list(text[rng.randint(0, 300):rng.randint(1_500, 2_000)])
        for _ in range(rng.randint(0, 9)):
            copy[rng.randrange(len(copy))] = rng.choice("xyz")
        rows.append((i, "".join(copy)))
    found = [(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept))
             for r in suffixes.remove_repeated_bytes(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()]
    assert sorted(found, key=repr) == sorted(brute_bytes(rows, 200), key=repr)


def test_stretches_of_a_text_longer_than_a_piece(monkeypatch):
    monkeypatch.setattr(repeats, "_PIECE", 500)
    rng = np.random.default_rng(5)
    # The same made-up passage twice, at different places of different pieces.
    passage = rng.integers(0, 256, 700, dtype=np.uint8)
    text = np.concatenate([rng.integers(0, 256, 333, dtype=np.uint8), passage, rng.integers(0, 256, 900, dtype=np.uint8), passage])
    found = [tuple(row) for piece in repeats.stretches(text, 200, 64) for row in zip(*(c.tolist() for c in piece), strict=True)]
    assert [start for start, *_ in found] == np.cumsum([0, *(size for _, size, *_ in found)])[:-1].tolist()
    assert sum(size for _, size, *_ in found) == len(text) - 199
    by_key = {}
    for start, size, _, _, key in found:
        by_key.setdefault(key, set()).add(text[start:start + size + 199].tobytes())
    assert all(len(texts) == 1 for texts in by_key.values()) and len(by_key) < len(found)


def test_phrases_around_one_line_are_spread_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(phrases, "SHARD", 10)

    def counted(size, judge=phrases.first_documents):
        def run(snippets):
            assert len(snippets) < 20, "one task holds all snippets of an anchor"
            return judge(size)(snippets)
        return run
    monkeypatch.setattr(phrases, "first_documents", counted)
    # Made-up texts: a line shorter than a phrase, between words that only some texts share.
    line = "all of these words stand in every text"
    rows = [(i, f"{' '.join(f'x{i % 30}-{n}' for n in range(9))} {line} {' '.join(f'y{i % 40}-{n}' for n in range(9))}") for i in range(90)]
    rows += around_one_line(random.Random(3))
    found = [(r.doc_id, r.n_words, r.n_removed, bytes(r.kept))
             for r in phrases.remove_repeated_phrases(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()]
    assert sorted(found, key=repr) == sorted(brute_words(rows, 13), key=repr)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert phrases.remove_repeated_phrases(docs).count() == suffixes.remove_repeated_bytes(docs).count() == 0
