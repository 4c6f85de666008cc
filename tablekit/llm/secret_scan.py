"""Finds credentials in texts, with a trigram index in front of the regular expressions.

Each rule's expression yields a Boolean query of trigrams that a match must
contain. An inverted index of those trigrams gives postings of texts;
intersecting them leaves the few texts that the expression has to read. Rules
without a mandatory trigram read every text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm.key_filter import KeyFilter
from tablekit.llm.storage import saved
from tablekit.llm.trigrams import trigram_query
from tablekit.sources.catalog import read_table


@dataclass(frozen=True)
class Rule:
    """A kind of secret. A match counts if its ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    least: int = 0
    group: int = 0
    any_case: bool = False


RULES = [
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8, 2, True),
    Rule("access", r"AKIA[A-Z0-9]+", 16),
    Rule("hex", r"[0-9a-f]+", 32),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    Rule("git_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
]
BASE = 3  # the first rules, which are also counted


def _expression(rule: Rule) -> re.Pattern[str]:
    pattern = rule.pattern
    if not rule.group and rule.least and pattern.endswith("]+"):
        # a run of one class: asking for its least length at once skips the short ones
        head = pattern[: pattern.rindex("[")]
        pattern = f"{pattern[:-1]}{{{rule.least - len(head)},}}"
    return re.compile(pattern, re.ASCII | (re.IGNORECASE if rule.any_case else 0))


def finder(rules: list[Rule], indexed: list[int], suspects: KeyFilter | None):
    """Column function of (text, key): every match as ``[start, rule number, end]``, in characters and in order.

    The rules numbered in ``indexed`` only read texts whose key ``suspects`` may hold.
    """

    @F.pandas_udf("array<array<long>>")
    def find(texts: pd.Series, keys: pd.Series) -> pd.Series:
        compiled = [(k, rule, _expression(rule)) for k, rule in enumerate(rules)]
        everywhere = [c for c in compiled if c[0] not in indexed]
        suspected = suspects.holds(keys.to_numpy("int64").view("uint64")) if suspects else [False] * len(texts)
        return pd.Series([
            sorted(
                [m.start(), k, m.end()] for k, rule, pattern in (compiled if suspect else everywhere) for m in pattern.finditer(text)
                if m.end(rule.group) - m.start(rule.group) >= rule.least
            ) for text, suspect in zip(texts, suspected)
        ], dtype=object)

    return find


def postings(texts: DataFrame, trigrams: list[str]) -> DataFrame:
    """The inverted index: ``trigram`` and the ``key`` of each text that contains it, in any case."""
    low = texts.select("key", F.lower("text").alias("low"))
    held = F.filter(F.array(*map(F.lit, trigrams)), lambda t: F.contains("low", t))
    return saved(low.select(F.explode(held).alias("trigram"), "key").distinct().sortWithinPartitions("trigram"), "trigrams")


def candidates(texts: DataFrame, rules: list[Rule], numbers: list[int]) -> DataFrame:
    """The ``key`` of texts that satisfy the trigram query of at least one of the rules."""
    asked = [(f"{k}.{j}", t, len(alternative)) for k in numbers
             for j, alternative in enumerate(trigram_query(rules[k].pattern)) for t in sorted(alternative)]
    index = postings(texts, sorted({t for _, t, _ in asked}))
    queries = texts.sparkSession.createDataFrame(asked, "alternative string, trigram string, size int")
    return (
        index.join(F.broadcast(queries), "trigram")  # a few rows for each rule
        .groupBy("key", "alternative", "size").agg(F.count("*").alias("n")).filter("n = size")
        .select("key"))


def scan(docs: DataFrame, rules: list[Rule] = RULES) -> DataFrame:
    """``doc_id`` and ``spans``: ``[start, rule number, end]`` of every match, in order.

    The candidates go into a filter of fixed size, and each text is verified
    where it is read, so texts are never shuffled. A text that passes the filter by
    chance is read in vain, which changes no result. Texts are known by a hash, so
    rows may lack or repeat an id. A null text reads as empty.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("key", F.xxhash64("text"))
    indexed = [k for k, rule in enumerate(rules) if frozenset() not in trigram_query(rule.pattern)]
    suspects = KeyFilter(candidates(texts, rules, indexed)) if indexed else None
    return texts.select("doc_id", finder(rules, indexed, suspects)("text", "key").alias("spans"))


def secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: counts of the three common kinds, a digest of their spans, and all spans as text."""
    kinds = F.array(*[F.lit(r.kind) for r in RULES])
    as_text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s[1].cast("int")), s[0], s[2])), ",")
    count = lambda k: F.size(F.filter("spans", lambda s: s[1] == k)).cast("long")
    return scan(read_table(spark, base_dir, "documents")).select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(as_text(F.filter("spans", lambda s: s[1] < BASE)), 256).alias("base_sha256"), as_text(F.col("spans")).alias("spans"))
