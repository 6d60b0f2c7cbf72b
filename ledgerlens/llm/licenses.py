"""License and copyright notices in texts, found by ordered signature rules.

A text is reduced to lower-case words with one space between them.  Each rule
is a pattern with a label, a priority and keywords without which it cannot
match; only rules whose keywords stand in the text are tried.  Of overlapping
detections, one that lies inside another of higher rank is dropped, so "Apache
License" inside "licensed under the Apache License version 2" counts once.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.llm.texts import map_texts, plain_words, read_table

#: Phrases that are always reported, with every place.
BASE_PHRASES = {b"cc by": "cc-by", b"general public license": "gpl", b"all rights reserved": "reserved"}

#: License families: label, how the name is written in plain words, keywords of which every form holds one.
FAMILIES = [
    ("afl", "academic free", "academic"), ("agpl", "(?:gnu )?(?:affero general public|agpl)", "affero|agpl"),
    ("apache", "apache(?: software)?", "apache"), ("apsl", "apple public source", "apple"),
    ("artistic", "(?:perl )?artistic", "artistic"), ("beerware", "beer ?ware", "beer"),
    ("blueoak", "blue oak model", "oak"), ("bsd", r"(?:(?:new|modified|simplified|revised|\d clause) )?bsd(?: \d clause)?", "bsd"),
    ("bsl", "boost(?: software)?", "boost"), ("busl", "business source", "business"),
    ("cc-by", "(?:creative commons|cc) (?:by|attribution)", "creative commons|cc"),
    ("cc-by-nc", "(?:creative commons|cc) (?:by|attribution) (?:nc|non ?commercial)", "creative commons|cc"),
    ("cc-by-nd", "(?:creative commons|cc) (?:by|attribution) (?:nd|no ?deriv[a-z]*)", "creative commons|cc"),
    ("cc-by-sa", "(?:creative commons|cc) (?:by|attribution) (?:sa|share ?alike)", "creative commons|cc"),
    ("cc0", "(?:creative commons zero|cc0|cc zero)", "creative commons zero|cc0|cc zero"),
    ("cddl", "(?:common development and distribution|cddl)", "common development|cddl"),
    ("cecill", "cecill", "cecill"), ("cpl", "common public", "common"), ("ecl", "educational community", "educational"),
    ("epl", "(?:eclipse public|epl)", "eclipse|epl"), ("eupl", "(?:european union public|eupl)", "european union|eupl"),
    ("fdl", "(?:gnu )?(?:free documentation|fdl|gfdl)", "free documentation|fdl"), ("ftl", "freetype(?: project)?", "freetype"),
    ("gpl", "(?:gnu )?(?:general public|gpl|gplv2|gplv3)", "general public|gpl"), ("hpnd", "historical permission notice", "historical"),
    ("ipl", "ibm public", "ibm"), ("isc", "isc", "isc"),
    ("lgpl", "(?:gnu )?(?:lesser general public|library general public|lgpl)", "lesser general|library general|lgpl"),
    ("lppl", "(?:latex project public|lppl)", "latex|lppl"),
    ("mit", "(?:mit|expat|x11)", "mit|expat|x11"), ("mpl", "(?:mozilla public|mpl)", "mozilla|mpl"),
    ("mspl", "(?:microsoft public|ms pl)", "microsoft|ms pl"), ("msrl", "(?:microsoft reciprocal|ms rl)", "microsoft|ms rl"),
    ("mulan", "mulan(?: permissive software)?", "mulan"),
    ("ncsa", "(?:university of illinois )?ncsa(?: open source)?", "ncsa"), ("odbl", "(?:open data(?:base)?|odbl)", "open data|odbl"),
    ("ofl", "(?:sil open font|open font|ofl)", "open font|ofl"), ("ogl", "open government", "government"), ("openssl", "openssl", "openssl"),
    ("osl", "open software", "software"), ("php", "php", "php"), ("postgresql", "postgresql", "postgresql"),
    ("psf", "(?:python software foundation|psf)", "python|psf"), ("qpl", "(?:q public|qpl)", "q public|qpl"), ("ruby", "ruby", "ruby"),
    ("sspl", "(?:server side public|sspl)", "server side|sspl"), ("unlicense", "unlicense", "unlicense"),
    ("upl", "universal permissive", "universal"),
    ("vim", "vim", "vim"), ("w3c", "w3c(?: software(?: notice)?)?", "w3c"), ("wtfpl", "wtfpl", "wtfpl"),
    ("zlib", "zlib(?: libpng)?", "zlib"), ("zpl", "(?:zope public|zpl)", "zope|zpl"),
]

_VERSION = r"(?: v(?:ersion)?)?(?: \d+)*"
#: How notices name a family: priority, pattern around the name, keywords.
NOTICES = [
    (90, r"spdx license identifier {name}" + _VERSION, "spdx"),
    (80, r"(?:dual |re)?licen[cs]ed under (?:the |a |an )?(?:terms of (?:the )?)?{name}(?: licen[cs]e)?" + _VERSION, "ed under"),
    (70, r"(?:released|distributed|published|available|provided|covered|governed) (?:under|by) (?:the |a |an )?"
         r"(?:terms of (?:the )?)?{name}(?: licen[cs]e)?" + _VERSION, "ed under|ed by|available under|available by"),
    (60, r"(?:subject to|see|under) (?:the )?(?:terms of (?:the )?)?{name} licen[cs]e" + _VERSION, "licen"),
    (50, r"{name} licen[cs]e" + _VERSION, "licen"),
]

#: Notices that name no family: label, priority, pattern, keywords.
TEXTS = [
    ("apache", 85, r"you may not use this file except in compliance with the license", "compliance"),
    ("bsd", 85, r"redistribution and use in source and binary forms with or without modification", "redistribution"),
    ("bsd", 65, r"neither the name of .{1,120}? may be used to endorse or promote products", "endorse"),
    ("cc0", 75, r"(?:no rights reserved|waived all copyright and related (?:or|and) neighbou?ring rights)", "rights"),
    ("copyright", 20, r"copyright (?:c |© ?)?(?:19|20)\d\d", "copyright"),
    ("copyright", 15, r"copyright (?:holder|owner)s?", "copyright"),
    ("gpl", 85, r"free software you can redistribute it and or modify it", "redistribute"),
    ("isc", 85, r"permission to use copy modify and or distribute this software for any purpose", "permission"),
    ("mit", 85, r"permission is hereby granted free of charge to any person obtaining a copy", "hereby"),
    ("no-warranty", 30, r"provided as is without (?:any )?(?:express or implied )?warrant(?:y|ies)", "warrant"),
    ("proprietary", 55, r"(?:proprietary and confidential|unauthori[sz]ed copying .{1,60}? prohibited)", "proprietary|prohibited"),
    ("public-domain", 55, r"(?:released|dedicated|placed) (?:in|in ?to|to) the public domain", "public domain"),
    ("reserved", 25, r"all rights reserved", "reserved"),
    ("unlicense", 85, r"free and unencumbered software released into the public domain", "unencumbered"),
    ("zlib", 80, r"altered source versions must be plainly marked as such", "altered"),
]


@dataclass(frozen=True)
class Rule:
    label: str
    priority: int
    pattern: re.Pattern
    #: Every match holds one keyword of each set; the first set is that of the notice.
    keywords: tuple[frozenset[bytes], ...]


def signature_rules() -> list[Rule]:
    """All rules, highest priority first: every notice form of every family, and the notice texts."""
    def rule(label: str, priority: int, pattern: str, *keywords: str) -> Rule:
        return Rule(label, priority, re.compile(rf"\b{pattern}\b".encode()), tuple(frozenset(k.encode().split(b"|")) for k in keywords))
    found = [rule(label, priority, form.format(name=name), near, keywords)
             for priority, form, near in NOTICES for label, name, keywords in FAMILIES]
    found += [rule(label, priority, pattern, keywords) for label, priority, pattern, keywords in TEXTS]
    return sorted(found, key=lambda r: -r.priority)


_RULES = signature_rules()
_KEYWORDS = frozenset().union(*(k for r in _RULES for k in r.keywords))
#: A text without any of these holds no notice.
_ANY_NOTICE = frozenset().union(*(r.keywords[0] for r in _RULES))


def detections(text: bytes) -> list[tuple[int, int, Rule]]:
    """(start, end, rule) of the notices in a text of plain words, without those inside a stronger one."""
    if not any(word in text for word in _ANY_NOTICE):
        return []
    held = {word for word in _KEYWORDS if word in text}
    hits = [(*match.span(), rule) for rule in _RULES if not any(held.isdisjoint(k) for k in rule.keywords)
            for match in rule.pattern.finditer(text)]
    # In order of start, longer first, a detection can only lie inside an earlier one.
    hits.sort(key=lambda h: (h[0], -h[1], -h[2].priority))
    kept: list[tuple[int, int, Rule]] = []
    open_: list[tuple[int, int, Rule]] = []
    for start, end, rule in hits:
        open_ = [h for h in open_ if h[1] > start]
        if not any(end <= h[1] and rule.priority <= h[2].priority for h in open_):
            kept.append((start, end, rule))
            open_.append((start, end, rule))
    # A short detection of higher priority wins over the longer one around it.
    return [h for i, h in enumerate(kept)
            if not any(k[0] < h[1] and h[0] <= k[0] and k[1] <= h[1] and k[2].priority > h[2].priority
                       for k in kept[i + 1:i + 50])]


def places(text: bytes, phrase: bytes) -> list[int]:
    """Numbers of the words at which ``phrase`` begins in a text of plain words."""
    framed, sought, found = b" %s " % text, b" %s " % phrase, []
    at, word, counted = framed.find(sought), 0, 0
    while at >= 0:
        word += framed.count(b" ", counted, at)
        counted = at
        found.append(word)
        at = framed.find(sought, at + 1)
    return found


def scan_text(text: bytes) -> tuple:
    """Word count, base phrase places and labels, all labels, and the strength of the best detection."""
    words = plain_words(text)
    plain = b" ".join(words)
    base = {label: found for phrase, label in BASE_PHRASES.items()
            if phrase in plain and (found := places(plain, phrase))}
    found = detections(plain)
    starts = [p for of_phrase in base.values() for p in of_phrase]
    labels = {r.label for _, _, r in found} | set(base)
    score = max([r.priority / 100 for _, _, r in found] + [0.25] * bool(base), default=0.0)
    return (len(words), len(starts), min(starts, default=None), max(starts, default=None),
            ",".join(sorted(base)), ",".join(sorted(labels)), score)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """License labels of every document (``doc_id``, ``text``), one row each.

    A null or empty text has no words, empty label lists and score 0; equal rows
    each give a row.
    """
    return map_texts(docs, lambda doc_id, text: (doc_id, *scan_text(text)),
                     "doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, "
                     "base_labels string, labels string, score double")


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License scan of the whole documents table."""
    return scan_licenses(read_table(spark, tables_dir, "documents"))
