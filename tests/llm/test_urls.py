"""URL verdicts: parsing and rules beside plain Python, segmentation, learned verdicts, odd rows."""

from __future__ import annotations

import itertools
import re

from ledgerlens.llm import urls


def brute_force(url):
    host, path = "", ""
    if url and "://" in url:
        rest = url[url.index("://") + 3:]
        host = re.split(r"[/?#]", rest)[0]
        path = re.split(r"[?#]", rest[len(host):])[0]
        host = re.sub("[A-Z]+", lambda m: m[0].lower(), host)
    fitting = [r for r in urls.RULES if (host == r.split("/")[0] or host.endswith("." + r.split("/")[0]))
               and path.startswith(r[r.index("/"):])]
    return host, path, max(fitting, key=len, default=None)


def split_best(name, counts, total):
    """Every way to split the name, scored."""
    import math
    ways = []
    for cuts in itertools.product([0, 1], repeat=len(name) - 1):
        at = [0, *[i + 1 for i, c in enumerate(cuts) if c], len(name)]
        words = [name[a:b] for a, b in itertools.pairwise(at)]
        ways.append((sum(math.log((counts.get(w) or 10.0 ** -len(w)) / total) for w in words), words))
    return max(ways)


def test_split_name():
    counts = {"news": 50, "new": 30, "paper": 20, "spa": 5, "per": 3, "papers": 1}
    for name in ("newspaper", "newspapers", "xnewsq", "a"):
        assert urls.split_name(name, counts, 109) == split_best(name, counts, 109)[1]


MADE_UP = [None, "", "no scheme", "http://", "http://Org", "https://a.ORG/x?y=/es/", "http://example.org/es/1",
           "http://m.example.org/en/17#top", "http://example.org/en/27", "http://notorg/es/", "x://b.com/fr/a://c",
           "http://b.com/de/9", "http://b.com#/de/", "http://b.com/\n/de/"]


def test_verdicts(spark):
    rows = [(i, u, None) for i, u in enumerate(MADE_UP)]
    rows += [(100 + i, f"http://goodnews{i % 3}.com/fr/{i}", "<b>good news</b> bad spam") for i in range(30)]
    rows += [(200 + i, f"http://badspam{i % 3}.com/de/{i}", "<p class=x>bad spam good</p>") for i in range(30)]
    rows += [(300, "http://badspam.net/de/4", ""), (301, "http://goodnews.net/fr/4", ""), (301, "http://goodnews.net/fr/4", "")]
    pages = spark.createDataFrame([(*r, "clash") for r in rows], "page_id bigint, url string, html string, host string")
    found = urls.judge_urls(pages).collect()
    assert len(found) == len(rows)
    by_id = {r.page_id: r for r in found}
    for page_id, url, _ in rows:
        r = by_id[page_id]
        assert (r.host, r.path, r.rule) == brute_force(url), url
        assert r.verdict == urls.RULES[r.rule] if r.rule else r.verdict in ("allow", "block")
    assert by_id[300].verdict == "block" and by_id[301].verdict == "allow"
    assert by_id[300].words == ["bad", "net", "spam"]


def test_nothing_to_learn_from(spark):
    pages = spark.createDataFrame([(1, "http://a.net/x", None)], "page_id bigint, url string, html string")
    assert urls.judge_urls(pages).first().verdict == "allow"
    assert urls.judge_urls(pages.limit(0)).count() == 0
