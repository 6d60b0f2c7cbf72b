"""Severity of toxic language by cumulative-link ordinal regression.

A document's severity grade is one of the ordered values 0 (clean) to 3.  One
weight vector over sparse text features is shared by all thresholds:
``P(grade > k) = sigmoid(score - threshold[k])``, and the expected severity is
the sum of these probabilities.

Features are the distinct words of a text and their beginnings, hashed into a
fixed number of weights.  The model is fitted on a bounded sample of labelled
documents; every document is scored over its whole text.
"""

from __future__ import annotations

import zlib
from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.texts import make_room, map_texts, plain_words, read_table, rewrite_texts, utf8

GRADES = 4
WEIGHTS = 1 << 18
#: Clean and toxic labelled documents that the model is fitted on, at most.
SAMPLE = (4_500, 1_500)
#: Strong words that raise a toxic document to grade 2 and 3.
GRADE_STEPS = (3, 8)
#: Expected severity from which a document is rejected.
REJECT_FROM = 0.5
#: Letters of a word's beginning that stand for its other forms.
_STEM = 5
_REMEMBERED_WORDS = 500_000


def _features(word: bytes) -> list[int]:
    """Hashed features of a word: itself and its beginning."""
    found = [zlib.crc32(word) % WEIGHTS]
    return [*found, zlib.crc32(word[:_STEM], 1) % WEIGHTS] if len(word) > _STEM else found


@dataclass
class SeverityModel:
    """Shared weights and increasing thresholds; ``weights`` has one entry per hashed feature."""

    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, score: np.ndarray | float) -> np.ndarray:
        """P(grade > k) for every threshold k, in the last axis."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - np.asarray(score)[..., None], -50, 50)))


def severity_grades(texts: list[bytes], toxic: list[int]) -> np.ndarray:
    """Grades of labelled texts: clean texts 0, toxic ones by how many strong words they hold.

    A strong word stands in at least three toxic texts and ten times as often in
    toxic texts as in clean ones.
    """
    words = [plain_words(t) for t in texts]
    seen = [Counter(), Counter()]
    for of_text, label in zip(words, toxic, strict=True):
        seen[label].update(set(of_text))
    clean, marked = max(1, toxic.count(0)), max(1, toxic.count(1))
    strong = {w for w, n in seen[1].items()
              if n >= 3 and n / marked >= 10 * (seen[0][w] + 0.1) / clean}
    counts = np.array([sum(w in strong for w in of_text) for of_text in words])
    return np.where(np.array(toxic) == 1, 1 + np.searchsorted(GRADE_STEPS, counts, side="right"), 0)


def fit_severity(texts: list[bytes], grades: np.ndarray, steps: int = 120,
                 sparsity: float = 3e-4) -> SeverityModel:
    """Fit the shared weights and the thresholds with a penalty that keeps the weights sparse.

    Every threshold's link ``P(grade > k)`` enters the likelihood on its own, so
    the problem is convex and its thresholds come out in order.  Solved by
    accelerated proximal gradient steps.  Without texts, or with one class
    only, nothing is learned and every text scores as clean.
    """
    if len(set(np.minimum(grades, 1).tolist())) < 2:
        return SeverityModel(np.zeros(WEIGHTS), np.full(GRADES - 1, 50.0))
    rows = [np.unique([f for w in set(plain_words(t)) for f in _features(w)]).astype(np.int64) for t in texts]
    sizes = np.array([len(r) for r in rows])
    columns, of_row = np.concatenate(rows), np.repeat(np.arange(len(rows)), sizes)
    above = (grades[:, None] > np.arange(GRADES - 1)).astype(float)
    model = SeverityModel(np.zeros(WEIGHTS), np.arange(1.0, GRADES))
    ahead, momentum = model, 1.0
    # A frequent feature moves in small steps, a rare one in large steps.
    frequency = np.bincount(columns, minlength=WEIGHTS) / len(rows)
    step = 4 / (GRADES * (1 + frequency * np.median(sizes)))
    for _ in range(steps):
        missed = above - ahead.above(np.bincount(of_row, weights=ahead.weights[columns], minlength=len(rows)))
        gradient = np.bincount(columns, weights=missed.sum(1)[of_row], minlength=WEIGHTS) / len(rows)
        weights = ahead.weights + step * gradient
        weights = np.sign(weights) * np.maximum(np.abs(weights) - step * sparsity, 0)
        thresholds = np.maximum.accumulate(ahead.thresholds - missed.mean(0))
        faster = (1 + np.sqrt(1 + 4 * momentum ** 2)) / 2
        push = (momentum - 1) / faster
        ahead = SeverityModel(weights + push * (weights - model.weights),
                              thresholds + push * (thresholds - model.thresholds))
        model, momentum = SeverityModel(weights, thresholds), faster
    return model


def labelled_sample(docs: DataFrame, labels: DataFrame, sample: tuple[int, int] = SAMPLE) -> DataFrame:
    """``text`` and ``toxic`` of some labelled documents, picked by a hash of their id."""
    chosen = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    clean, toxic = (chosen.where(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample[c])
                    for c in (0, 1))
    once = docs.select("doc_id", utf8()).join(F.broadcast(clean.union(toxic)), "doc_id")
    return once.select("text", "toxic").limit(2 * sum(sample))


def train_severity(docs: DataFrame, labels: DataFrame, sample: tuple[int, int] = SAMPLE) -> SeverityModel:
    """Fit the model on a bounded sample of the documents that ``labels`` (``doc_id``, ``toxic``) covers."""
    rows = labelled_sample(docs, labels, sample).collect()
    texts = [bytes(r.text) for r in rows]
    return fit_severity(texts, severity_grades(texts, [r.toxic for r in rows]))


class _WordScores(dict):
    """Summed weights of a word's features, remembered."""

    def __init__(self, model: SeverityModel) -> None:
        super().__init__()
        self.model = model

    def __missing__(self, word: bytes) -> float:
        self[word] = score = float(self.model.weights[_features(word)].sum())
        return score


_scores: dict[int, _WordScores] = {}


def expected_severity(shared, text: bytes) -> tuple[float, int]:
    """Expected grade and likeliest grade of one text under a broadcast model.

    A beginning that several words of the text share counts for each of them.
    """
    if _scores.get(0) is None or _scores[0].model is not shared.value:
        _scores[0] = _WordScores(shared.value)
    make_room(_scores[0], _REMEMBERED_WORDS)
    above = shared.value.above(sum(map(_scores[0].__getitem__, set(plain_words(text)))))
    chances = np.concatenate(([1.0], above)) - np.concatenate((above, [0.0]))
    return float(above.sum()), int(chances.argmax())


def reject_toxic(docs: DataFrame, labels: DataFrame, reject_from: float = REJECT_FROM) -> DataFrame:
    """``docs`` without those whose expected severity reaches ``reject_from``.

    Texts stay unchanged; null and empty texts are clean.  Without labels of
    both classes nothing is rejected.  All columns are returned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(train_severity(docs, labels))
    return rewrite_texts(docs, lambda text: None if expected_severity(shared, text)[0] >= reject_from else text)


def toxicity_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected severity, likeliest grade and verdict of every document."""
    docs = read_table(spark, tables_dir, "documents")
    shared = spark.sparkContext.broadcast(train_severity(docs, read_table(spark, tables_dir, "labels")))

    def judge(doc_id: int, text: bytes) -> tuple:
        severity, grade = expected_severity(shared, text)
        return doc_id, severity, grade, severity >= REJECT_FROM
    return map_texts(docs, judge, "doc_id bigint, severity double, grade int, toxic boolean")
