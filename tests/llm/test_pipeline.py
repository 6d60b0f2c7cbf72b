"""The corpus stages on made-up documents: each decision takes effect, clean documents stay."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages(spark, tmp_path):
    rng = random.Random(8)

    def text(n):
        return " ".join(f"w{rng.randint(0, 5000)}" for _ in range(n))
    shared, item, copied = text(60), text(20), text(200)
    docs = [(i, text(100), "en", "s", 0) for i in range(200)]
    docs += [(300 + i, text(80) + " blorfen snarkel blorfen", "en", "s", 0) for i in range(60)]  # made-up insults
    docs += [(400, copied, "en", "s", 0), (401, copied + " end", "en", "s", 0), (402, f"{text(90)} {shared}", "en", "s", 0),
             (403, f"{text(90)} {shared}", "en", "s", 0), (404, f"{text(90)} {item} {text(5)}", "en", "s", 0),
             (405, None, None, None, None), (None, "", "en", "s", 0)]
    frames = {"documents": (docs, "doc_id bigint, text string, lang string, source string, n_chars bigint"),
              "labels": ([(i, 0) for i in range(150)] + [(300 + i, 1) for i in range(50)], "doc_id bigint, toxic int"),
              "benchmark": ([(1, item)], "item_id bigint, text string")}
    for name, (rows, schema) in frames.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    found = spark.read.parquet(f"{tmp_path}/documents.parquet")
    after = []
    for name, stage in corpus_pipeline.STAGES:
        found = corpus_pipeline.stored(stage(spark, found, str(tmp_path)), "test")
        after.append({r.doc_id: r for r in found.collect()})
        if name != "tokens":
            assert found.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    toxic, near, phrases, clean, tokens = after
    assert not [i for i in toxic if i and 300 <= i < 360] and set(range(200)) <= set(toxic)
    assert set(toxic) - set(near) == {401}
    assert shared in phrases[402].text and shared not in phrases[403].text
    assert item not in clean[404].text and len(clean[404].text) == clean[404].n_chars
    assert clean[405].text is None and set(tokens) == set(near) and len(tokens[0].tokens) > 100


def test_repeated_and_missing_ids_and_clashing_columns(spark, tmp_path):
    rng = random.Random(9)

    def text(n):
        return " ".join(f"w{rng.randint(0, 5000)}" for _ in range(n))
    copied, shared = text(100), text(40)
    rows = [(5, copied, 1, 2), (5, copied, 1, 2), (None, copied, 3, 4), (None, copied, 3, 4), (7, copied, 5, 6),
            (8, f"{text(60)} {shared}", 7, 8), (None, f"{text(60)} {shared}", 9, 10), (None, None, 11, 12), (None, "", 13, 14)]
    schema = "doc_id bigint, text string, _row bigint, _removed bigint, row bigint, kept bigint, document bigint, number bigint"
    docs = spark.createDataFrame([(*r, *r[2:], *r[2:]) for r in rows], schema)
    found = corpus_pipeline.keep_one_of_each_group(spark, docs, str(tmp_path))
    found = corpus_pipeline.stored(found, "test")
    assert found.columns == docs.columns
    assert sorted((r.doc_id or 0, r._row) for r in found.collect()) == [(0, 9), (0, 11), (0, 13), (5, 1), (8, 7)]
    cut = {r._row: r for r in corpus_pipeline.drop_repeated_phrases(spark, found, str(tmp_path)).collect()}
    assert {(r._row, r._removed, r.document, r.number) for r in cut.values()} == {(a, a + 1, a, a + 1) for a in (1, 7, 9, 11, 13)}
    assert shared in cut[7].text and shared not in cut[9].text and len(cut[9].text.split()) == 60
    assert cut[11].text is None and cut[13].text == ""


def test_no_documents(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id bigint, text string, lang string, source string, n_chars bigint")
    for name, schema in {"labels": "doc_id bigint, toxic int", "benchmark": "item_id bigint, text string"}.items():
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
