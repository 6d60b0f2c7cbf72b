"""Benchmark passages: the automaton beside a plain search for every window."""

from __future__ import annotations

import hashlib
import random

from ledgerlens.llm import decontamination
from ledgerlens.llm.texts import plain_words


def brute_force(words, items, window):
    hit, names = set(), set()
    for name, item in items:
        size = min(window, len(item))
        for i in range(len(item) - size + 1 if item else 0):
            for j in range(len(words) - size + 1):
                if words[j:j + size] == item[i:i + size]:
                    hit.update(range(j, j + size))
                    names.add(name)
    return hit, names


def test_matches_every_window():
    rng = random.Random(3)
    for round_ in range(300):
        letters = [b"a", b"b", b"c", b"d"][:rng.randint(1, 4)]
        items = [(n, rng.choices(letters, k=rng.choice([0, 1, 2, 5, 12]))) for n in range(rng.randint(0, 6))]
        window = rng.choice([2, 3, 5])
        automaton = decontamination.ItemAutomaton(items, window)
        for _ in range(5):
            words = rng.choices([*letters, b"x"], k=rng.randint(0, 30))
            spans, names = automaton.matches(words)
            covered = {p for start, end in spans for p in range(start, end)}
            assert (covered, names) == brute_force(words, items, window), (round_, items, words)


PASSAGE = "one two three four five six seven eight nine ten eleven"


def test_overlap_counts(spark, tmp_path):
    docs = [(1, f"Intro, {PASSAGE.upper()}! outro"), (2, "nothing shared"), (3, None), (3, ""),
            (None, "short item"), (5, "x " * 20_000 + PASSAGE)]
    items = [(20, PASSAGE), (100, PASSAGE + " twelve"), (7, None), (8, "Short item."), (8, "Short item.")]
    spark.createDataFrame(docs, "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(items, "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = {(r.doc_id, r.n_words): r for r in decontamination.benchmark_overlap(spark, str(tmp_path)).collect()}
    first = rows[1, 13]
    assert (first.n_hit, first.n_items, first.contaminated) == (11, 2, True)
    assert first.items_sha256 == hashlib.sha256(b"100,20").hexdigest()
    assert (rows[2, 2].n_hit, rows[2, 2].contaminated) == (0, False)
    assert rows[None, 2].n_hit == 2 and rows[5, 20_011].n_hit == 11 and rows[3, 0].n_words == 0


def test_removal_keeps_the_rest(spark, monkeypatch):
    docs = spark.createDataFrame(
        [(1, f"Kept before: {PASSAGE}; kept behind, with more words than the passage has to show.", 1),
         (2, PASSAGE, 2), (3, None, 3), (4, "", 4)], "doc_id bigint, text string, item_id int")
    items = spark.createDataFrame([(1, PASSAGE), (2, "other words that never occur")], "item_id bigint, text string")
    for size in (decontamination.AUTOMATON_BYTES, 30):
        monkeypatch.setattr(decontamination, "AUTOMATON_BYTES", size)
        kept = {r.doc_id: r.text for r in decontamination.remove_benchmark_passages(docs, items).collect()}
        assert kept == {1: "Kept before: ; kept behind, with more words than the passage has to show.",
                        3: None, 4: ""}
    assert decontamination.remove_benchmark_passages(docs, items.limit(0)).count() == 4
    assert len(plain_words(PASSAGE.encode())) == 11
