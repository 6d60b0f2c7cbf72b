"""Document quality by a learned decision list.

Each text is measured in one pass.  From labelled documents, sequential covering
learns short rules: a rule grows, threshold by threshold, towards rows labelled bad,
is pruned on rows that it didn't see, and takes the rows that it covers out of play
for the next one.  The finished list is a chain of Spark conditions that anyone can
read: the first rule that holds rejects a document, and without one it is kept.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.texts import WordHashes, map_texts, read_table, run_hashes

#: Labelled documents that the rules are learned from, picked by a hash of their id.
SAMPLE = 20_000
#: Share of bad documents among those that a rule rejects, on rows it wasn't grown on.
PRECISION = 0.9
#: Most thresholds in a rule, and most rules in a list.
CONDITIONS, RULES = 4, 20
SYMBOLS, SPACE = b"#*$%&|<>", b" \t\n\x0b\x0c\r"
_LATER_BYTES, _CAPITALS = bytes(range(0x80, 0xC0)), bytes(range(0x41, 0x5B))
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_different", "n_lines")
_words = WordHashes()


def text_counts(text: bytes) -> tuple[int, ...]:
    """The counts of ``measured`` for one text."""
    words = _words.of(text.split())
    lines = [line for line in text.split(b"\n") if line.strip()]
    _, number, times = np.unique(run_hashes(words, 3), return_inverse=True, return_counts=True)
    repeated = np.zeros(len(words), dtype=bool)
    for place in range(3 if len(number) else 0):
        repeated[place:place + len(number)] |= times[number] > 1
    return (len(words), len(text.translate(None, SPACE + _LATER_BYTES)), len(text) - len(text.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), int(repeated.sum()), len(text) - len(text.translate(None, _CAPITALS)),
            len(np.unique(words)), len(lines))


def measured(docs: DataFrame) -> DataFrame:
    """``doc_id`` and counts over the whole text of every document; a null text has none.

    ``n_words``; ``word_chars``, their characters; ``n_symbols``, characters that prose
    rarely has; ``n_dup_lines``, lines equal to an earlier one; ``n_repeat_words``, words
    in runs of three that occur again; ``n_capitals`` (A to Z), ``n_different`` words and
    ``n_lines``.  Lines without words don't count.
    """
    return map_texts(docs, lambda doc_id, text: (doc_id, *text_counts(text)),
                     "doc_id bigint, " + ", ".join(f"{c} bigint" for c in _COUNTS))


def _share(part: str, whole: str) -> Column:
    return F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))


def rates() -> dict[str, Column]:
    """What rules may compare with a threshold, over the columns of ``measured``."""
    return {"n_words": F.col("n_words").cast("double"), "word_length": _share("word_chars", "n_words"),
            "symbols": _share("n_symbols", "word_chars"), "capitals": _share("n_capitals", "word_chars"),
            "repeated_words": _share("n_repeat_words", "n_words"), "different_words": _share("n_different", "n_words"),
            "repeated_lines": _share("n_dup_lines", "n_lines")}


@dataclass(frozen=True)
class Condition:
    """A rate at or above a threshold, or below it."""

    rate: str
    above: bool
    threshold: float

    def holds(self, values: dict[str, np.ndarray]) -> np.ndarray:
        return (values[self.rate] >= self.threshold) == self.above

    def column(self) -> Column:
        rate = rates()[self.rate]
        return rate >= self.threshold if self.above else rate < self.threshold

    def __str__(self) -> str:
        return f"{self.rate} {'>=' if self.above else '<'} {self.threshold:g}"


def _gain(bad: np.ndarray, good: np.ndarray, share: float) -> np.ndarray:
    """How much more certain the remaining bad rows are, times their number."""
    with np.errstate(divide="ignore", invalid="ignore"):
        return np.where(bad > 0, bad * (np.log2(bad / (bad + good)) - np.log2(share)), -np.inf)


def _grown(values: dict[str, np.ndarray], bad: np.ndarray) -> list[Condition]:
    """Conditions that together leave only bad rows, or as few others as possible."""
    rule: list[Condition] = []
    while len(rule) < CONDITIONS and bad.any() and not bad.all():
        best, chosen = 1e-9, None
        for rate, column in values.items():
            order = np.argsort(column, kind="stable")
            edges = np.flatnonzero(np.diff(column[order])) + 1
            below = np.cumsum(bad[order])[edges - 1]
            for above, n_bad, n in ((True, bad.sum() - below, len(bad) - edges), (False, below, edges)):
                gains = _gain(n_bad, n - n_bad, bad.mean())
                if len(gains) and gains.max() > best:
                    best, at = gains.max(), edges[gains.argmax()]
                    chosen = Condition(rate, above, float(column[order[at - 1]] + column[order[at]]) / 2)
        if chosen is None:
            break
        rule.append(chosen)
        left = chosen.holds(values)
        values, bad = {r: v[left] for r, v in values.items()}, bad[left]
    return rule


def _pruned(rule: list[Condition], values: dict[str, np.ndarray], bad: np.ndarray) -> tuple[list[Condition], float]:
    """The beginning of a rule that is right most often on other rows, and how often that is."""
    covered, best = np.ones(len(bad), dtype=bool), ([], 0.0)
    for length, condition in enumerate(rule, 1):
        covered = covered & condition.holds(values)
        right = bad[covered].mean() if covered.any() else 0.0
        if right > best[1]:
            best = (rule[:length], float(right))
    return best


def learn_rules(values: dict[str, np.ndarray], bad: np.ndarray, precision: float = PRECISION) -> list[list[Condition]]:
    """An ordered list of rules that reject bad rows; a third of the rows is kept for pruning."""
    held = np.random.default_rng(3).random(len(bad)) < 1 / 3
    rules: list[list[Condition]] = []
    while len(rules) < RULES:
        rule = _grown({r: v[~held] for r, v in values.items()}, bad[~held])
        rule, right = _pruned(rule, {r: v[held] for r, v in values.items()}, bad[held])
        if not rule or right < precision:
            break
        rules.append(rule)
        left = ~np.logical_and.reduce([c.holds(values) for c in rule])
        values, bad, held = {r: v[left] for r, v in values.items()}, bad[left], held[left]
    return rules


def train_rules(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, precision: float = PRECISION) -> list[list[Condition]]:
    """Learn from at most ``sample`` documents that ``labels`` (``doc_id``, ``quality`` 0 or 1) covers.

    Of several labels of a document the worst counts.  Without labels there are no rules.
    """
    chosen = (labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id")), "doc_id", "left_semi")
    rows = (measured(texts).join(chosen, "doc_id").select("quality", *(c.alias(r) for r, c in rates().items()))
            .orderBy(F.xxhash64("doc_id"), "n_words").limit(sample).toPandas())
    return learn_rules({r: rows[r].to_numpy(np.float64) for r in rates()}, rows["quality"].to_numpy() == 0, precision)


def first_rule(rules: list[list[Condition]]) -> Column:
    """The number, from 1, of the first rule that holds over the columns of ``measured``; null if none does."""
    found = F.lit(None).cast("int")
    for number in range(len(rules), 0, -1):
        holds = F.lit(True)
        for condition in rules[number - 1]:
            holds = holds & condition.column()
        found = F.when(holds, F.lit(number)).otherwise(found)
    return found


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of every document; ``rule`` is the learned rule that holds first.

    Documents of fewer than 50 words, or with more than half of their words in
    repeated runs, fail whatever the rules say.
    """
    docs = read_table(spark, tables_dir, "documents")
    rules = train_rules(docs, read_table(spark, tables_dir, "labels"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    found = measured(docs).withColumn("rule", first_rule(rules)).withColumn("base_failed", failed)
    return found.select("doc_id", *_COUNTS[:5], "base_failed", (~failed & F.isnull("rule")).alias("kept"), "rule")
