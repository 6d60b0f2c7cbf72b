"""URL verdicts: written rules first, a text classifier for the rest.

Host names run words together.  Each name is split by the Viterbi path of a
unigram model, whose word counts come from the pages' own texts.  Multinomial
naive Bayes then scores the host's words and the path's tokens; it is trained
on the URLs that the rules decide.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.texts import read_table
from ledgerlens.session import checkpoint_dir

#: Host and path prefix of each rule, with its verdict.
RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block",
         "com/fr/": "allow", "com/de/": "block"}
#: Letters of the longest word that a host name is split into.
LONGEST_WORD = 24
#: Hashed tokens that the classifier keeps weights for.
TOKEN_WEIGHTS = 1 << 16
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and raw path of a URL; both empty without ``://``."""
    pattern = r"(?s)\A.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, group), F.lit("")) for group in (1, 2))
    return F.translate(host, _UPPER, _LOWER), path


def matching_rule(rules: dict[str, str]) -> Column:
    """The longest rule that fits ``host`` (or a parent domain) and ``path``, else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        domain, prefix = rule[:rule.index("/")], rule[rule.index("/"):]
        fits = F.endswith(F.concat(F.lit("."), "host"), F.lit(f".{domain}")) & F.startswith("path", F.lit(prefix))
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def word_counts(texts: DataFrame) -> DataFrame:
    """``piece``, ``n``: how often each word stands in the HTML of ``texts`` (column ``html``), tags left out."""
    plain = F.lower(F.regexp_replace("html", r"(?s)<[^>]*>|&\w+;", " "))
    words = texts.select(F.explode(F.split(plain, r"[^\p{L}]+")).alias("piece"))
    return words.where(F.length("piece").between(2, LONGEST_WORD)).groupBy("piece").agg(F.count("*").alias("n"))


def split_name(name: str, counts: dict[str, int], total: int) -> list[str]:
    """The likeliest words that spell ``name``; unknown pieces cost more the longer they are."""
    best: list[tuple[float, int]] = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        best.append(max((best[start][0] + math.log((counts.get(name[start:end]) or 10.0 ** (start - end)) / total), start)
                        for start in range(max(0, end - LONGEST_WORD), end)))
    words, end = [], len(name)
    while end:
        words.append(name[best[end][1]:end])
        end = best[end][1]
    return words[::-1]


def host_words(hosts: DataFrame, counts: DataFrame) -> DataFrame:
    """``host``, ``words`` of every distinct host.

    Only counts of pieces that occur in a host name are joined to that name, so
    no vocabulary is sent to the tasks.
    """
    names = hosts.select("host").distinct().select("host", F.explode(F.array_distinct(F.split("host", r"[^\p{L}]+"))).alias("name"))
    names = names.where("name <> ''")
    distinct = names.select("name").distinct()
    starts = distinct.select("name", F.explode(F.sequence(F.lit(1), F.length("name"))).alias("start"))
    pieces = starts.select("name", F.explode(F.sequence(F.lit(1), F.least(
        F.lit(LONGEST_WORD), F.length("name") - F.col("start") + 1))).alias("size"), "start")
    pieces = pieces.select("name", F.substring("name", F.col("start"), F.col("size")).alias("piece")).distinct()
    known = (pieces.join(counts, "piece", "left").groupBy("name")
             .agg(F.collect_list(F.when(F.col("n").isNotNull(), F.struct("piece", "n"))).alias("known")))
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(1)).alias("total"))

    def segment(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"name": frame["name"], "words": [
                split_name(name, {k["piece"]: k["n"] for k in known}, size)
                for name, known, size in zip(frame["name"], frame["known"], frame["total"], strict=True)]})
    # ``total`` is a single row.
    segmented = known.crossJoin(F.broadcast(total)).mapInPandas(segment, "name string, words array<string>")
    return (names.join(segmented, "name").groupBy("host")
            .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("words")))).alias("words")))


def judge_urls(pages: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``block_chance`` and ``words`` of every page.

    ``pages`` has ``page_id``, ``url`` and ``html``; repeated rows are judged one
    by one.  A null URL or one without ``://`` has an empty host and path and is
    judged by the classifier's prior.  Where the rules decide no URL either way,
    there is nothing to learn and the other URLs take the only verdict known, or
    ``allow``.
    """
    checkpoint_dir(pages.sparkSession)
    host, path = host_and_path(F.col("url"))
    split = pages.select("page_id", host.alias("host"), path.alias("path"))
    split = split.withColumn("rule", matching_rule(rules))
    words = host_words(split, word_counts(pages)).checkpoint()
    path_tokens = F.filter(F.split(F.regexp_replace(F.lower("path"), r"\d+", "#"), r"[^\p{L}#]+"), lambda t: t != "")
    tokens = split.join(words, "host", "left").withColumn("words", F.coalesce("words", F.array().cast("array<string>")))
    tokens = tokens.withColumn("tokens", F.concat("words", F.transform(path_tokens, lambda t: F.concat(F.lit("/"), t))))
    counted = HashingTF(numFeatures=TOKEN_WEIGHTS, inputCol="tokens", outputCol="features").transform(tokens)
    by_rule = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        by_rule = F.when(F.col("rule") == rule, F.lit(verdict)).otherwise(by_rule)
    counted = counted.withColumn("decided", by_rule)
    classes = sorted(r[0] for r in counted.where("decided IS NOT NULL").select("decided").distinct().collect())
    if len(classes) == 2:
        training = counted.where("decided IS NOT NULL").select("features", (F.col("decided") == "block").cast("double").alias("label"))
        model = NaiveBayes(modelType="multinomial").fit(training)
        scored = model.transform(counted).withColumn("block_chance", vector_to_array("probability")[1])
    else:
        scored = counted.withColumn("block_chance", F.lit(float(classes == ["block"])))
    verdict = F.coalesce("decided", F.when(F.col("block_chance") > 0.5, "block").otherwise("allow"))
    return scored.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "block_chance", "words")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdicts on the URLs of the whole pages table."""
    return judge_urls(read_table(spark, tables_dir, "pages"))
