"""License rules: base phrases beside a plain search, suppression, odd texts."""

from __future__ import annotations

import random
from re import _parser

from ledgerlens.llm import licenses
from ledgerlens.llm.texts import plain_words


def test_base_places_beside_plain_search():
    rng = random.Random(4)
    for _ in range(400):
        words = rng.choices(["cc", "by", "all", "rights", "reserved", "general", "public", "license", "é"], k=rng.randint(0, 40))
        n_words, n_base, first, last, base, labels, score = licenses.scan_text(" - ".join(words).upper().encode())
        starts, names = [], set()
        for phrase, label in licenses.BASE_PHRASES.items():
            parts = phrase.decode().split()
            at = [i for i in range(len(words)) if words[i:i + len(parts)] == parts]
            starts += at
            names |= {label} if at else set()
        assert (n_words, n_base, first, last) == (len([w for w in words]), len(starts), min(starts, default=None), max(starts, default=None))
        assert base == ",".join(sorted(names)) and names <= set(filter(None, labels.split(","))) and 0 <= score <= 1


def test_notices_and_suppression():
    def labels(text):
        return licenses.scan_text(text.encode())[5]
    assert len(licenses.signature_rules()) > 250
    assert labels("Licensed under the Apache License, Version 2.0") == "apache"
    assert labels("Released under the MIT License.") == "mit"
    assert labels("SPDX-License-Identifier: MPL-2.0") == "mpl"
    assert labels("This is licensed under the GNU Lesser General Public License") == "gpl,lgpl"
    assert labels("Licensed under CC BY-NC 4.0") == "cc-by,cc-by-nc"
    assert labels("We by chance met at the license office; apache helicopters flew.") == ""
    found = licenses.detections(b" ".join(plain_words(b"Licensed under the Apache License, Version 2.0")))
    assert [r.priority for _, _, r in found] == [80]


def written(pattern, rng):
    """A text that the parsed ``pattern`` accepts, with its choices made at random."""
    text = b""
    for kind, given in pattern:
        kind = str(kind)
        if kind == "LITERAL":
            text += bytes([given])
        elif kind == "ANY":
            text += b"n"
        elif kind == "IN":
            of, value = rng.choice(given)
            text += {"CATEGORY": b"7", "RANGE": b"a"}.get(str(of)) or bytes([value])
        elif kind == "BRANCH":
            text += written(rng.choice(given[1]), rng)
        elif kind == "SUBPATTERN":
            text += written(given[3], rng)
        elif kind in ("MAX_REPEAT", "MIN_REPEAT"):
            low, high, part = given
            text += b"".join(written(part, rng) for _ in range(rng.randint(low, min(high, low + 1))))
        else:
            assert kind == "AT", kind
    return text


def test_every_written_form_is_found():
    rng = random.Random(5)
    for rule in licenses.signature_rules():
        parsed = _parser.parse(rule.pattern.pattern)
        for text in {written(parsed, rng) for _ in range(60)}:
            assert rule.pattern.fullmatch(text), (rule, text)
            found = licenses.detections(text)
            # The rule itself reports the text, or a stronger one inside or around it does.
            assert any(r == rule or r.priority >= rule.priority for _, _, r in found), (rule, text)
            assert all(any(k in text for k in words) for words in rule.keywords), (rule, text)


def test_notices_without_the_usual_words():
    def labels(text):
        return licenses.scan_text(text.encode())[5]
    assert labels("Licensed under the Creative Commons Attribution 4.0 International License") == "cc-by"
    assert labels("Released under the GPL v3") == "gpl"
    assert labels("X11 License") == "mit"
    assert labels("Copyright © 2024 Example") == labels("Copyright ©2024 Example") == "copyright"


def test_odd_rows(spark, tmp_path):
    docs = spark.createDataFrame([(1, None, "x"), (1, "", "x"), (None, "All rights reserved", "x"),
                                  (3, "word " * 100_000 + "cc by", "x")], "doc_id bigint, text string, labels string")
    rows = {(r.doc_id, r.n_words): r for r in licenses.scan_licenses(docs).collect()}
    assert (rows[1, 0].first_word, rows[1, 0].base_labels, rows[1, 0].score) == (None, "", 0.0)
    assert rows[None, 3].labels == "reserved" and rows[3, 100_002].first_word == 100_000
    assert licenses.scan_licenses(docs.limit(0)).count() == 0
