"""Removal of benchmark passages from training texts.

The benchmark items, reduced to plain words, are compiled into a generalised
suffix automaton: one automaton that recognises every run of words of every
item.  A document is streamed through it word by word; the automaton keeps the
length of the longest run of item words that ends at the current word, so
every shared passage shows up wherever it lies, without any list of n-grams.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.texts import map_texts, plain_words, read_table, rewrite_texts, utf8

#: Consecutive item words that count as a shared passage.
WINDOW = 10
#: Bytes of item text in one automaton; a larger benchmark is split over several.
AUTOMATON_BYTES = 2_000_000
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")


class ItemAutomaton:
    """Generalised suffix automaton over the words of benchmark items.

    ``items`` holds (item id, words).  An item shorter than ``window`` words
    counts as one passage of its own length.
    """

    def __init__(self, items: list[tuple[object, list[bytes]]], window: int = WINDOW) -> None:
        self.window = window
        self.number: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        items = [(name, [self.number.setdefault(w, len(self.number)) for w in words])
                 for name, words in items if words]
        for _, words in items:
            last = 0
            for word in words:
                last = self._append(last, word)
        #: Passages by the state that recognises them: (length, ids of their items).
        self.passages: dict[int, dict[int, set]] = {}
        for name, words in items:
            size, state = min(window, len(words)), 0
            for position, word in enumerate(words):
                state = self.next[state][word]
                if position + 1 >= size:
                    found = state
                    while self.length[self.link[found]] >= size:
                        found = self.link[found]
                    self.passages.setdefault(found, {}).setdefault(size, set()).add(name)
        self.shortest = min((min(window, len(words)) for _, words in items), default=window)
        self.ending: dict[int, list[tuple[int, set]]] = {}

    def _append(self, last: int, word: int) -> int:
        """Add ``word`` behind state ``last``; the state of the longer run."""
        nexts, link, length = self.next, self.link, self.length
        known = nexts[last].get(word)
        if known is not None:
            return known if length[known] == length[last] + 1 else self._split(last, word, known)
        new = self._state(length[last] + 1, {}, 0)
        while last != -1 and word not in nexts[last]:
            nexts[last][word] = new
            last = link[last]
        if last != -1:
            known = nexts[last][word]
            link[new] = known if length[known] == length[last] + 1 else self._split(last, word, known)
        return new

    def _state(self, length: int, nexts: dict[int, int], link: int) -> int:
        self.next.append(nexts)
        self.link.append(link)
        self.length.append(length)
        return len(self.length) - 1

    def _split(self, before: int, word: int, state: int) -> int:
        """Separate the shorter runs of ``state`` that are read behind ``before``."""
        shorter = self._state(self.length[before] + 1, dict(self.next[state]), self.link[state])
        self.link[state] = shorter
        while before != -1 and self.next[before].get(word) == state:
            self.next[before][word] = shorter
            before = self.link[before]
        return shorter

    def _ending_at(self, state: int) -> list[tuple[int, set]]:
        """Passages that end wherever ``state`` is reached, longest first."""
        if state not in self.ending:
            found, at = [], state
            while at > 0:
                found += self.passages.get(at, {}).items()
                at = self.link[at]
            self.ending[state] = sorted(found, key=lambda p: -p[0])
        return self.ending[state]

    def matches(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set]:
        """Spans (first word, word behind the last) inside item passages, and these items' ids."""
        if len(words) < self.shortest or not self.number:
            return [], set()
        numbers = np.fromiter(map(self.number.get, words, repeat(-1)), dtype=np.int32, count=len(words))
        # Only runs of item words that are long enough are streamed through the automaton.
        edges = np.flatnonzero(np.diff(np.concatenate(([False], numbers >= 0, [False])).astype(np.int8)))
        spans: list[tuple[int, int]] = []
        items: set = set()
        nexts, link, length = self.next, self.link, self.length
        for first, end in edges.reshape(-1, 2).tolist():
            if end - first < self.shortest:
                continue
            state = matched = 0
            for position, word in enumerate(numbers[first:end].tolist(), first + 1):
                while word not in nexts[state]:
                    state = link[state]
                    matched = length[state]
                state = nexts[state][word]
                matched += 1
                if matched < self.shortest:
                    continue
                for size, names in self._ending_at(state):
                    if size <= matched:
                        items |= names
                        if spans and position - size <= spans[-1][1]:
                            start = min(position - size, spans.pop()[0])
                            while spans and spans[-1][1] >= start:
                                start = min(start, spans.pop()[0])
                            spans.append((start, position))
                        else:
                            spans.append((position - size, position))
        return spans, items


def item_automata(items: DataFrame, window: int = WINDOW) -> Iterator[ItemAutomaton]:
    """Automata that together hold every item (``item_id``, ``text``), each of bounded size.

    The items are read in parts by a hash of their text, so neither the driver
    nor a task ever holds more than about ``AUTOMATON_BYTES`` of them (one item
    is never split).
    """
    items = items.select("item_id", utf8())
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = -(-total // AUTOMATON_BYTES)
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).collect()
        yield ItemAutomaton([(r.item_id, plain_words(bytes(r.text))) for r in rows], window)


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def _all_matches(shared: list, words: list[bytes]) -> tuple[list[tuple[int, int]], set]:
    found = [automaton.value.matches(words) for automaton in shared]
    return _merged([s for spans, _ in found for s in spans]), set().union(*(i for _, i in found))


def remove_benchmark_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW,
                              max_coverage: float = 0.5) -> DataFrame:
    """``docs`` without passages of at least ``window`` words that also stand in an item.

    A document of which more than ``max_coverage`` of the words are such
    passages is dropped.  Null and empty texts are kept as they are, every copy
    of a row is treated alike, and all columns of ``docs`` are returned.  An item
    of fewer words is one passage; an empty benchmark removes nothing.
    """
    context = docs.sparkSession.sparkContext
    shared = [context.broadcast(a) for a in item_automata(items, window)]

    def clean(text: bytes) -> bytes | None:
        words = plain_words(text)
        spans, _ = _all_matches(shared, words)
        if not spans:
            return text
        if sum(end - start for start, end in spans) > max_coverage * len(words):
            return None
        places = [m.span() for m in _WORD.finditer(text)]
        pieces, at = [], 0
        for start, end in spans:
            pieces.append(text[at:places[start][0]])
            at = places[end - 1][1]
        return b"".join([*pieces, text[at:]])
    return rewrite_texts(docs, clean)


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that lie in benchmark passages, and the items they come from."""
    shared = [spark.sparkContext.broadcast(a)
              for a in item_automata(read_table(spark, tables_dir, "benchmark"))]

    def overlap(doc_id: int, text: bytes) -> tuple:
        words = plain_words(text)
        spans, items = _all_matches(shared, words)
        names = sorted(str(i) for i in items if i is not None)
        hit = sum(end - start for start, end in spans)
        return (doc_id, len(words), hit, len(names),
                hashlib.sha256(",".join(names).encode()).hexdigest(), hit > 0)
    return map_texts(read_table(spark, tables_dir, "documents"), overlap,
                     "doc_id bigint, n_words bigint, n_hit bigint, n_items bigint, items_sha256 string, "
                     "contaminated boolean")
