"""Quality counts beside a plain count, and held-out accuracy of the learned rules, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from ledgerlens.llm import quality


def plain_counts(text):
    words = [w for w in re.split("[ \t-\r]+", text) if w]
    windows = Counter(zip(words, words[1:], words[2:], strict=False))
    again = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if line.strip(" \t-\r\x0b\x0c")]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again)


def test_counts():
    rng = random.Random(1)
    texts = ["", " \n ", "a b c a b c a", "é中🙂 #|\n\né中🙂 #|\r\né中🙂 #|", "x " * 5000, "one\x0btwo\x1cthree\xa0four"]
    texts += ["".join(rng.choice(["a ", "b ", "né", " ", "\n", "#", "c\n"]) for _ in range(rng.randint(1, 80))) for _ in range(400)]
    for text in texts:
        assert quality.text_counts(text.encode())[:5] == plain_counts(text), text


def made_up(n, seed):
    """Made-up documents; every fourth is shouted, full of bars or repeats a word."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        words = [f"w{rng.randint(0, 4000)}x" for _ in range(rng.randint(60, 300))]
        if i % 12 == 0:
            words = [w.upper() for w in words]
        elif i % 12 == 4:
            words = [w + " |" for w in words]
        elif i % 12 == 8:
            words = [words[0]] * (len(words) // 3) + words
        rows.append((i, " ".join(words), int(i % 4 != 0)))
    return rows


def test_held_out_accuracy(spark, tmp_path):
    rows = made_up(1200, 2)
    docs = [*((i, t, "clash") for i, t, _ in rows), (5000, None, None), (None, "few words", None), (1, rows[1][1], "again")]
    spark.createDataFrame(docs, "doc_id bigint, text string, rule string").write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, q) for i, _, q in rows[:800]] + [(None, 0), (3, None), (5, 1), (5, 1)]
    spark.createDataFrame(labels, "doc_id bigint, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    found = quality.document_quality(spark, str(tmp_path)).collect()
    assert len(found) == len(docs)
    kept = {r.doc_id: r.kept for r in found}
    right = np.mean([kept[i] == (q == 1) for i, _, q in rows[800:]])
    assert right > 0.97
    assert not kept[5000] and not kept[None]


def test_rules_read_alike_in_spark_and_numpy(spark):
    docs = spark.createDataFrame([(i, t) for i, t, _ in made_up(300, 3)], "doc_id bigint, text string")
    rows = quality.measured(docs).select("*", *(c.alias(f"rate_{r}") for r, c in quality.rates().items())).toPandas()
    values = {r: rows[f"rate_{r}"].to_numpy() for r in quality.rates()}
    rules = quality.learn_rules(values, rows["doc_id"].to_numpy() % 4 == 0)
    assert rules and all(str(c) for rule in rules for c in rule)
    expected = [next((n for n, rule in enumerate(rules, 1) if all(c.holds(values)[i] for c in rule)), None) for i in range(len(rows))]
    found = {r.doc_id: r.rule for r in quality.measured(docs).withColumn("rule", quality.first_rule(rules)).collect()}
    assert [found[i] for i in rows["doc_id"]] == expected


def test_without_labels_or_documents(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    assert quality.train_rules(docs, labels) == [] and quality.measured(docs).count() == 0
