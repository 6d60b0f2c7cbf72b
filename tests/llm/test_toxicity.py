"""Ordinal severity model: held-out accuracy on made-up texts, thresholds in order, odd rows."""

from __future__ import annotations

import random

import numpy as np

from ledgerlens.llm import toxicity

#: Mild stand-ins for insults, made up for the test.
INSULTS = ["blorfen", "grumpish", "snarkel", "blorfens"]


def made_up(n, seed):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        words = [f"w{rng.randint(0, 400)}" for _ in range(rng.randint(20, 300))]
        bad = i % 4 == 0
        for _ in range(rng.choice([1, 4, 12]) if bad else 0):
            words.insert(rng.randint(0, len(words)), rng.choice(INSULTS))
        rows.append((i, " ".join(words), int(bad)))
    return rows


def test_held_out_accuracy():
    rows = made_up(2600, 1)
    texts, toxic = [t.encode() for _, t, _ in rows[:2000]], [y for _, _, y in rows[:2000]]
    grades = toxicity.severity_grades(texts, toxic)
    assert set(grades) == {0, 1, 2, 3}
    model = toxicity.fit_severity(texts, grades)
    assert np.all(np.diff(model.thresholds) >= 0)

    class Shared:
        value = model
    severity = np.array([toxicity.expected_severity(Shared, t.encode())[0] for _, t, _ in rows[2000:]])
    truth = np.array([y for _, _, y in rows[2000:]])
    assert (severity[truth == 1] >= toxicity.REJECT_FROM).mean() > 0.95
    assert (severity[truth == 0] >= toxicity.REJECT_FROM).mean() < 0.01


def test_rejects_only_toxic_documents(spark, tmp_path):
    rows = made_up(600, 2)
    docs = spark.createDataFrame([(i, t, 9) for i, t, _ in rows] + [(None, None, 9), (1000, "", 9), (1001, "word " * 50_000, 9)],
                                 "doc_id bigint, text string, toxic int")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows[:400]] + [(None, 1), (5, None), (4, 1)],
                                   "doc_id bigint, toxic int")
    kept = {r.doc_id for r in toxicity.reject_toxic(docs, labels).collect()}
    assert {None, 1000, 1001} <= kept
    assert len([i for i, _, y in rows if y and i in kept]) <= 5
    assert len([i for i, _, y in rows if not y and i not in kept]) <= 2
    assert toxicity.reject_toxic(docs, labels.where("toxic = 0")).count() == docs.count()
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels.limit(0).write.parquet(f"{tmp_path}/labels.parquet")
    assert {r.toxic for r in toxicity.toxicity_severity(spark, str(tmp_path)).collect()} == {False}
