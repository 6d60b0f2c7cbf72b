"""Repair of damaged conversations with the fewest edits.

A usable conversation is an optional system turn followed by one or more pairs of
a user and an assistant turn.  A dynamic program over the turns finds the cheapest
edits that lead there, and among equally cheap ones those whose letters come first
in the alphabet.

Edit sequences are persistent: each is a linked node that shares its prefix with
others and knows its ancestors at distances of powers of two and a rolling hash of
its letters.  A tie is settled at the first letter after the longest common prefix,
which is searched with these hashes and then verified.

Turns are streamed in order.  As soon as all sequences still in play agree on a
turn, it is written out and forgotten.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: What each edit costs; a truncated turn that stays costs ``TRUNCATED`` more.
COSTS = {"K": 0, "R": 3, "D": 4, "I": 3}
TRUNCATED = 3
ROLES = {"u": "user", "a": "assistant"}
#: The role that must follow a turn; an inserted or changed turn gets it.
_NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
#: Turns after which the edits that are already certain are looked for.
_HELD = 256
#: Sequences that cost this much more than the cheapest can't win: whatever follows them, the
#: cheapest can follow too, after two insertions, or after one and without a system turn.
_LEAD = max(2 * COSTS["I"], COSTS["I"] + COSTS["D"])
_BASE, _PRIME = 1_000_003, (1 << 61) - 1


class Edits:
    """A sequence of edit letters: its last letter and what came before."""

    __slots__ = ("ancestors", "depth", "hash", "letter")

    def __init__(self, before: Edits | None = None, letter: str = "") -> None:
        self.letter = letter
        self.ancestors: list[Edits] = []
        self.depth = self.hash = 0
        if before is not None:
            self.depth = before.depth + 1
            self.hash = (before.hash * _BASE + ord(letter)) % _PRIME
            while before is not None:
                self.ancestors.append(before)
                level = len(self.ancestors) - 1
                before = before.ancestors[level] if level < len(before.ancestors) else None

    def ancestor(self, depth: int) -> Edits:
        """The first ``depth`` edits."""
        found = self
        while found.depth > depth:
            found = found.ancestors[(found.depth - depth).bit_length() - 1]
        return found

    def letters(self, start: int = 0) -> str:
        """The letters from the edit at ``start`` on."""
        found, edits = [], self
        while edits.depth > start:
            found.append(edits.letter)
            edits = edits.ancestors[0]
        return "".join(reversed(found))

    def precedes(self, other: Edits) -> bool:
        """Whether these letters come before the other's in the alphabet."""
        depth = min(self.depth, other.depth)
        a, b = self.ancestor(depth), other.ancestor(depth)
        if a.hash == b.hash and _same(a, b):
            return self.depth < other.depth
        for level in reversed(range(len(a.ancestors))):
            if level < len(a.ancestors) and a.ancestors[level].hash != b.ancestors[level].hash:
                a, b = a.ancestors[level], b.ancestors[level]
        if a.hash == b.hash or not _same(a.ancestors[0], b.ancestors[0]):
            return self.letters() < other.letters()
        return a.letter < b.letter


def _same(a: Edits, b: Edits) -> bool:
    """Whether two sequences of one length and hash are equal; shared parts are not read."""
    while a is not b:
        if a.letter != b.letter:
            return False
        a, b = a.ancestors[0], b.ancestors[0]
    return True


class Repair:
    """One conversation, fed turn by turn in order; ``emit`` gets each repaired turn."""

    def __init__(self, emit: Callable[[int, str, str, bytes], None]) -> None:
        self.emit = emit
        #: The cheapest edits so far by the role of the last turn that they leave.
        self.best: dict[str, tuple[int, Edits]] = {"": (0, Edits())}
        self.waiting: deque[tuple[str, bytes]] = deque()
        self.seen: set[tuple[str, bytes]] = set()
        self.counts = {"blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0}
        self.turns: tuple[int, int, int] | None = None
        self.before: str | None = None
        self.last, self.place = "", 0
        self.audit: list[str] = []

    def add(self, turn: int | None, role: str, text: bytes) -> None:
        """Take the next turn and find its fault, if it has one."""
        if turn is not None:
            first, latest, different = self.turns or (turn, turn, 1)
            self.turns = (first, turn, different + (turn != latest))
        initial = role[:1]
        if self.before is not None and self.before + initial not in ("su", "ua", "au"):
            self.counts["illegal"] += 1
        self.before = initial
        end = text.rstrip()[-1:]
        key = (role, xxhash.xxh3_128_digest(text))
        fault = "blank" if not end else "duplicate" if key in self.seen else "truncated" if end not in b".!?" else None
        self.seen.add(key)
        if fault:
            self.counts[fault] += 1
        self.waiting.append((role, text))
        self._step(initial, fault)
        if len(self.waiting) >= _HELD and not len(self.waiting) % _HELD:
            self._write_certain()

    def _step(self, initial: str, fault: str | None) -> None:
        before = self._with_insertions()
        self.best = {}
        extra = TRUNCATED if fault == "truncated" else 0
        for last, (cost, edits) in before.items():
            self._offer(last, cost + COSTS["D"], edits, "D")
            if fault in ("blank", "duplicate"):
                continue
            self._offer(_NEXT[last], cost + COSTS["R"] + extra, edits, "R")
            if initial == _NEXT[last] or (initial == "s" and last == ""):
                self._offer(initial, cost + COSTS["K"] + extra, edits, "K")
        least = min(cost for cost, _ in self.best.values())
        self.best = {last: found for last, found in self.best.items() if found[0] <= least + _LEAD}

    def _offer(self, last: str, cost: int, edits: Edits, letter: str) -> bool:
        known = self.best.get(last)
        if known is not None and cost > known[0]:
            return False
        edits = Edits(edits, letter)
        if known is not None and cost == known[0] and not edits.precedes(known[1]):
            return False
        self.best[last] = (cost, edits)
        return True

    def _with_insertions(self) -> dict[str, tuple[int, Edits]]:
        open_ = list(self.best)
        while open_:
            last = open_.pop()
            cost, edits = self.best[last]
            if self._offer(_NEXT[last], cost + COSTS["I"], edits, "I"):
                open_.append(_NEXT[last])
        return self.best

    def _write_certain(self) -> None:
        """Write out the edits that all sequences share, and start them afresh from there."""
        sequences = [edits for _, edits in self.best.values()]
        depth = min(e.depth for e in sequences)
        sequences = [e.ancestor(depth) for e in sequences]
        while any(e is not sequences[0] for e in sequences):
            sequences = [e.ancestors[0] for e in sequences]
        certain = sequences[0]
        if not certain.depth:
            return
        fresh: dict[tuple[int, str], Edits] = {}
        root = Edits()
        for last, (cost, edits) in self.best.items():
            node = root
            for letter in edits.letters(certain.depth):
                node = fresh.setdefault((id(node), letter), Edits(node, letter))
            self.best[last] = (cost, node)
        self._write(certain.letters())

    def _write(self, letters: str) -> None:
        self.audit.append(letters)
        for letter in letters:
            role, text = self.waiting.popleft() if letter != "I" else ("", b"")
            if letter == "D":
                continue
            if letter != "K":
                role = ROLES[_NEXT[self.last]]
            self.last = role[:1]
            self.emit(self.place, letter, role, text)
            self.place += 1

    def finish(self) -> dict:
        """Write out the rest; counts, cost and the letters of all edits."""
        found = self._with_insertions()
        cost, edits = min((found[last] for last in ("", "a") if last in found), key=lambda f: f[0])
        self._write(edits.letters())
        first, latest, different = self.turns or (0, 0, 1)
        return {"gaps": latest - first + 1 - different, **self.counts, "cost": cost, "audit": "".join(self.audit)}


def _in_order(turns: DataFrame) -> DataFrame:
    """Turns of a conversation together and in order; nulls in ``role`` and ``text`` read as one space."""
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"),
                        F.coalesce(F.col("text").cast("binary"), F.lit(b" ")).alias("text"))
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")


def _map_conversations(turns: DataFrame, repaired: Callable[[object], tuple[Repair, Callable[[], Iterable[tuple]]]],
                       schema: StructType) -> DataFrame:
    """Feed every conversation to the ``Repair`` that ``repaired(conv_id)`` makes, and return the rows it gives."""
    target = to_arrow_schema(schema)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
        current, repair, take = None, None, None
        for batch in batches:
            found: list[tuple] = []
            for conv_id, turn, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if repair is None or conv_id != current:
                    if repair is not None:
                        found += take(repair.finish())
                    current = conv_id
                    repair, take = repaired(conv_id)
                repair.add(turn, role, text)
            if repair is not None:
                found += take(None)
            yield found
        if repair is not None:
            yield take(repair.finish())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in rows(batches):
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, type=f.type) for c, f in zip(
                    zip(*found, strict=True), target, strict=True)], schema=target)
    return _in_order(turns).mapInArrow(run, schema)


def repaired_turns(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``place``, ``edit``, ``role``, ``text`` of every turn that the repair leaves.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are not
    read.  Turns are taken by ``turn``, those without a number first, equal numbers by
    role and text.  ``edit`` is K for a kept turn, R for one with a new role, I for
    an inserted one without text.  Blank turns and repeated ones are always deleted.
    """
    def repaired(conv_id: object) -> tuple:
        left: list[tuple] = []

        def take(_: dict | None) -> list[tuple]:
            found = left[:]
            left.clear()
            return found
        return Repair(lambda *turn: left.append((conv_id, *turn[:3], turn[3].decode("utf-8", "replace")))), take
    schema = StructType([turns.schema["conv_id"]]).add("place", "long").add("edit", "string").add(
        "role", "string").add("text", "string")
    return _map_conversations(turns, repaired, schema)


def conversation_audits(turns: DataFrame) -> DataFrame:
    """One row per conversation: missing turn numbers, faults, cost and letters of its edits.

    ``gaps`` counts the numbers missing between the first and last turn; ``blank``,
    ``duplicate`` and ``truncated`` turns by their first fault; ``illegal`` the
    neighbouring turns whose roles may not follow each other.  ``audit`` has one
    letter per edit (K keep, R change the role, D delete, I insert), and
    ``repaired_sha256`` digests the lines ``role:text`` of ``repaired_turns``.
    """
    def repaired(conv_id: object) -> tuple:
        digest = hashlib.sha256()

        def line(place: int, edit: str, role: str, text: bytes) -> None:
            digest.update(b"%s%s:%s" % (b"\n" if place else b"", role.encode(), text))
        return Repair(line), lambda found: [(conv_id, *found.values(), digest.hexdigest())] if found else []
    schema = StructType([turns.schema["conv_id"]])
    for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost"):
        schema = schema.add(name, "long")
    return _map_conversations(turns, repaired, schema.add("audit", "string").add("repaired_sha256", "string"))
