"""Byte-pair encoding and decoding with a deterministic tokenization automaton.

The merge rules of a byte-level vocabulary are compiled into an automaton over
tokens that accepts exactly the token sequences which applying the merges in
order can produce.  All arcs with one label end in the same state, so the
automaton is a table: row = state after a token, column = next token.

Compilation starts from one state looping on every byte and applies one gadget
per merge ``u v -> uv``: the state behind ``u`` is copied without its arc
``v``, and wherever ``u`` may be read an arc ``uv`` is added to the state behind
``v``.  Tokens with equal rows or columns share them.

A word has exactly one accepted token sequence.  It is found by following the
longest arc that the table allows and stepping back where no arc leads on;
positions found to be dead ends are not entered twice.  Decoding emits the
arcs' byte labels.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
from dataclasses import dataclass, field

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.texts import make_room, map_texts, read_table

#: How byte-level vocabularies split a text into words before merging.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words whose tokens a task remembers before it starts its memory afresh.
REMEMBERED_WORDS = 600_000


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabulary files.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on, in order.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@dataclass
class TokenAutomaton:
    """Transition table, arc labels and special strings of one vocabulary."""

    token_of: dict[bytes, int]
    row_of: list[int]
    column_of: list[int]
    arcs: list[bytes]
    special: dict[bytes, int]
    labels: list[bytes] = field(init=False)
    #: The length of the longest label that begins with each three bytes.
    reach: dict[bytes, int] = field(init=False)

    def __post_init__(self) -> None:
        size = 1 + max([*self.token_of.values(), *self.special.values()])
        self.labels = [b""] * size
        for label, token in [*self.token_of.items(), *self.special.items()]:
            self.labels[token] = label
        self.reach = {}
        for label in self.token_of:
            self.reach[label[:3]] = max(len(label), self.reach.get(label[:3], 0))

    def tokens_of_word(self, word: bytes) -> list[int]:
        """The only accepted token sequence that spells ``word``."""
        whole = self.token_of.get(word)
        if whole is not None:
            return [whole]
        token_of, row_of, column_of, arcs = self.token_of, self.row_of, self.column_of, self.arcs
        size, reach = len(word), self.reach.get
        tokens: list[int] = []
        ends: list[int] = []
        start, stop = 0, min(size, reach(word[:3], 2))
        dead: set[int] = set()
        while start < size:
            row = arcs[row_of[tokens[-1]]] if tokens else None
            while stop > start:
                token = token_of.get(word[start:stop])
                if token is not None and stop not in dead:
                    column = column_of[token]
                    if row is None or row[column >> 3] >> (column & 7) & 1:
                        break
                stop -= 1
            if stop > start:
                tokens.append(token)
                ends.append(stop)
                start, stop = stop, min(size, stop + reach(word[stop:stop + 3], 2))
            else:
                # No arc leads on from here: take the last one back and try a shorter one.
                dead.add(start)
                tokens.pop()
                stop = ends.pop() - 1
                start = ends[-1] if ends else 0
        return tokens


@functools.lru_cache(maxsize=1)
def compile_automaton(vocabulary_path: str) -> TokenAutomaton:
    """Compile a byte-level vocabulary file (JSON with ``vocab`` and ``merges``), once for repeated calls."""
    with open(vocabulary_path, encoding="utf-8") as file:
        content = json.load(file)
    symbols = byte_symbols()

    def label(token: str) -> bytes:
        return bytes(symbols[c] for c in token)

    token_of = {label(t): i for t, i in content["model"]["vocab"].items()}
    merges = [m if isinstance(m, list) else m.split(" ") for m in content["model"]["merges"]]
    merges = [(label(u), label(v)) for u, v in merges]
    size = 1 + max(token_of.values())
    row_of, column_of = [0] * size, [0] * size
    # How many tokens share each row and column of the table, whose columns are bits.
    rows, columns = [256], [256]
    table = np.full((1024, 128), 255, dtype=np.uint8)
    for u_label, v_label in merges:
        u, v, merged = token_of[u_label], token_of[v_label], token_of[u_label + v_label]
        row_of[merged] = row_of[v]
        rows[row_of[v]] += 1
        if rows[row_of[u]] > 1:
            if len(rows) == len(table):
                table = np.concatenate([table, np.full_like(table[:2048], 255)])
            rows[row_of[u]] -= 1
            table[len(rows)] = table[row_of[u]]
            row_of[u] = len(rows)
            rows.append(1)
        if columns[column_of[v]] > 1:
            if len(columns) == 8 * table.shape[1]:
                table = np.concatenate([table, np.full_like(table[:, :256], 255)], axis=1)
            columns[column_of[v]] -= 1
            old, new = column_of[v], len(columns)
            # Bits of new columns are set, so only those unset in the old one change.
            table[:len(rows), new >> 3] &= ~((~table[:len(rows), old >> 3] >> (old & 7) & 1) << (new & 7))
            column_of[v] = new
            columns.append(1)
        table[row_of[u], column_of[v] >> 3] &= 255 ^ 1 << (column_of[v] & 7)
        column_of[merged] = column_of[u]
        columns[column_of[u]] += 1
    packed = table[:len(rows), :(len(columns) + 7) >> 3]
    special = {t["content"].encode(): t["id"] for t in content.get("added_tokens", ())}
    return TokenAutomaton(token_of, row_of, column_of, [r.tobytes() for r in packed], special)


class Encoder:
    """Encodes texts with an automaton, remembering the tokens of the words it met."""

    def __init__(self, automaton: TokenAutomaton) -> None:
        self.automaton = automaton
        self.words = regex.compile(WORD_PATTERN)
        self.special = (regex.compile("(" + "|".join(
            regex.escape(s.decode()) for s in sorted(automaton.special, key=len, reverse=True)) + ")")
            if automaton.special else None)
        self.known = _Remembered(automaton)

    def encode(self, text: str) -> np.ndarray:
        """Token ids as little-endian unsigned 32-bit integers."""
        make_room(self.known, REMEMBERED_WORDS)
        parts = self.special.split(text) if self.special else [text]
        encoded = []
        for i, part in enumerate(parts):
            if i % 2:
                encoded.append(self.automaton.special[part.encode()].to_bytes(4, "little"))
            else:
                encoded.extend(map(self.known.__getitem__, self.words.findall(part)))
        return np.frombuffer(b"".join(encoded), dtype="<u4")

    def decode(self, tokens: np.ndarray) -> str:
        """The text that the tokens' labels spell."""
        return b"".join(map(self.automaton.labels.__getitem__, tokens.tolist())).decode("utf-8", "replace")


class _Remembered(dict):
    def __init__(self, automaton: TokenAutomaton) -> None:
        super().__init__()
        self.automaton = automaton

    def __missing__(self, word: str) -> bytes:
        tokens = np.array(self.automaton.tokens_of_word(word.encode()), dtype="<u4").tobytes()
        self[word] = tokens
        return tokens


_encoders: dict[int, Encoder] = {}


def _encoder(shared) -> Encoder:
    """This Python worker's encoder for a broadcast automaton."""
    if shared.value is not getattr(_encoders.get(0), "automaton", None):
        _encoders[0] = Encoder(shared.value)
    return _encoders[0]


def default_vocabulary() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encode_documents(docs: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """``doc_id``, ``tokens`` (array of ids) of every document.

    A null or empty text has no tokens.  The automaton's size depends on the
    vocabulary alone, so it is broadcast.  Equal rows each give a row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(
        compile_automaton(vocabulary_path or default_vocabulary()))
    return map_texts(docs, lambda doc_id, text: (
        doc_id, _encoder(shared).encode(text.decode()).astype("i4")), "doc_id bigint, tokens array<int>")


def decode_documents(encoded: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """``doc_id``, ``text`` spelled by the ``tokens`` of each row; null tokens spell nothing."""
    shared = encoded.sparkSession.sparkContext.broadcast(
        compile_automaton(vocabulary_path or default_vocabulary()))
    packed = encoded.select("doc_id", F.to_json(F.struct("tokens")).alias("text"))
    return map_texts(packed, lambda doc_id, row: (doc_id, _encoder(shared).decode(
        np.array(json.loads(row).get("tokens") or [], dtype="<u4"))), "doc_id bigint, text string")


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of the encoded and decoded form of every document."""
    shared = spark.sparkContext.broadcast(compile_automaton(default_vocabulary()))

    def digest(doc_id: int, text: bytes) -> tuple:
        encoder = _encoder(shared)
        tokens = encoder.encode(text.decode())
        return (doc_id, len(tokens), hashlib.sha256(tokens.tobytes()).hexdigest(),
                hashlib.sha256(encoder.decode(tokens).encode()).hexdigest())
    return map_texts(read_table(spark, tables_dir, "documents"), digest,
                     "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")
