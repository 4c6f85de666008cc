"""Learned decision lists that tell junk documents from good ones.

Every document gets a few counts that a person can check (words, symbols,
repeated lines and word runs, capitals). From labelled documents, sequential
covering learns short rules over those counts: a rule grows by adding the
threshold that best separates junk from good rows, loses its last conditions
while that helps on rows held back for pruning, and is kept only if it is
precise there. Rows it covers are set aside and the next rule is grown. The
result is an ordered Spark conditional expression.

Everything is written with DataFrame functions; the driver sees only the best
threshold of each search.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablekit.llm.words import filter_here, spaced, words
from tablekit.sources.catalog import checkpointed, read_table

SYMBOLS = "#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals"]

#: What rules may test, each computed from the counts.
FEATURES = {
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "repeated_share": "n_repeat_words / greatest(n_words, 1)",
    "dup_lines_per_word": "n_dup_lines / greatest(n_words, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "mean_word_length": "word_chars / greatest(n_words, 1)",
}


def with_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``row`` (a struct of all columns of ``docs``) and the counts of its text.

    Input columns stay inside ``row``, so they cannot clash with the counts. A
    null or empty text has zero for every count.

    - ``n_words``, ``word_chars``: words and the characters in them
    - ``n_symbols``, ``n_capitals``: characters of ``SYMBOLS`` and capitals A-Z
    - ``n_dup_lines``: lines with a word that equal an earlier line
    - ``n_repeat_words``: words inside three-word windows that occur at least
      twice in the text, the first occurrence included
    """
    body = F.coalesce(F.col("text"), F.lit(""))
    counted = docs.select(F.struct("*").alias("row"), F.col(text).alias("text")).select(
        "row",
        words(F.col("text")).alias("tokens"),
        F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^ \t\x0B\f\r]")).alias("lines"),
        F.regexp_count(body, F.lit(f"[{SYMBOLS}]")).cast("long").alias("n_symbols"),
        F.length(F.regexp_replace(body, "[^A-Z]+", "")).cast("long").alias("n_capitals"),
        F.length(F.replace(spaced(F.col("text")), F.lit(" "), F.lit(""))).cast("long").alias("word_chars"),
    ).select(
        "row", "tokens", "n_symbols", "n_capitals", "word_chars",
        F.size("tokens").cast("long").alias("n_words"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("tokens", lambda w: F.xxhash64(w)).alias("hashes"),
    )
    # a window's hash from those of its words; zip_with is far cheaper than looking words up by position
    joined = lambda a, b: F.xxhash64(a, b)
    rest = lambda skipped: F.slice("hashes", skipped + 1, F.greatest(F.size("hashes") - 2, F.lit(0)))
    counted = counted.withColumn("windows", F.zip_with(F.zip_with(rest(0), rest(1), joined), rest(2), joined))
    # only texts that repeat a window pay for the positions: equal windows become neighbours
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    placed = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    ordered = counted.select("row", *[c for c in COUNTS if c != "n_repeat_words"], F.when(repeats, placed).alias("windows"))
    starts = F.filter(
        "windows",
        lambda w, i: (w["h"] == F.get("windows", i - 1)["h"]) | (w["h"] == F.get("windows", i + 1)["h"]),
    )
    covered = F.array_distinct(F.flatten(F.transform(starts, lambda w: F.array(w["i"], w["i"] + 1, w["i"] + 2))))
    n_repeat = F.when(F.col("windows").isNull(), 0).otherwise(F.size(covered)).cast("long")
    return ordered.withColumn("n_repeat_words", n_repeat).select("row", *COUNTS)


def base_failed() -> Column:
    """Too short, or more than half of the words inside repeated windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


@dataclass(frozen=True)
class Condition:
    """``feature >= threshold``, or ``feature < threshold`` if not ``above``."""

    feature: str
    above: bool
    threshold: float

    def sql(self) -> str:
        return f"{FEATURES[self.feature]} {'>=' if self.above else '<'} {self.threshold!r}D"


def rejecting_rule(rules: list[list[Condition]]) -> Column:
    """The number (from 1) of the first rule that covers a row, or null."""
    verdict = F.lit(None).cast("int")
    for k in range(len(rules), 0, -1):
        verdict = F.when(F.expr(" AND ".join(f"({c.sql()})" for c in rules[k - 1])), F.lit(k)).otherwise(verdict)
    return verdict


def _gain(p: Column, n: Column, p0: int, n0: int) -> Column:
    """Information gain of covering ``p`` junk and ``n`` good rows out of ``p0`` and ``n0``."""
    return F.when(p > 0, p * (F.log2(p / (p + n)) - math.log2(p0 / (p0 + n0)))).otherwise(0.0)


def _best_condition(rows: DataFrame, p0: int, n0: int) -> Condition | None:
    """The condition of greatest information gain over ``rows``, with every value they hold tried as a threshold.

    Rows are counted per feature and value, and the counts are sorted into ranges.
    How many rows reach a value is then a running sum inside its range plus the
    totals of the ranges above. The threshold lies halfway to the next lower value.
    """
    values = F.array(*[F.struct(F.lit(f).alias("feature"), F.expr(e).alias("value")) for f, e in FEATURES.items()])
    counts = rows.select("junk", F.inline(values)).groupBy("feature", "value").agg(
        F.sum("junk").alias("p"), F.sum(1 - F.col("junk")).alias("n"))
    counts = checkpointed(counts.repartitionByRange("feature", "value").withColumn("range", F.spark_partition_id()))
    higher = Window.partitionBy("feature").orderBy(F.desc("range")).rowsBetween(Window.unboundedPreceding, -1)
    totals = counts.groupBy("feature", "range").agg(F.sum("p").alias("p"), F.sum("n").alias("n")).select(
        "feature", "range", *[F.coalesce(F.sum(c).over(higher), F.lit(0)).alias(f"{c}_higher") for c in "pn"])
    running = Window.partitionBy("feature", "range").orderBy(F.desc("value"))
    reached = counts.select("feature", "range", "value", *[F.sum(c).over(running).alias(c) for c in "pn"]).join(
        F.broadcast(totals), ["feature", "range"])
    p, n = F.col("p") + F.col("p_higher"), F.col("n") + F.col("n_higher")
    options = F.array(*[
        F.struct(_gain(a, b, p0, n0).alias("gain"), "feature", F.lit(above).alias("above"), "value")
        for above, a, b in ((True, p, n), (False, p0 - p, n0 - n))
    ])
    best = reached.agg(F.max(F.array_max(options)).alias("best")).first().best
    if best is None or best.gain <= 1e-9:
        return None
    lower = counts.filter((F.col("feature") == best.feature) & (F.col("value") < best.value)).agg(F.max("value")).first()[0]
    return Condition(best.feature, best.above, (lower + best.value) / 2)


def learn_rules(
    labelled: DataFrame, max_rules: int = 8, max_conditions: int = 4, min_precision: float = 0.95, min_covered: int = 10,
) -> list[list[Condition]]:
    """Learn an ordered list of rules that cover junk rows.

    ``labelled`` has the counts, ``id`` and ``junk`` (1 or 0). Rows whose hashed
    id is divisible by three are held back to prune and accept rules. A rule
    must cover ``min_covered`` of them with ``min_precision``, or learning ends;
    no labelled rows or no junk give an empty list. To stay readable, the list has at most
    ``max_rules`` rules of ``max_conditions`` conditions; junk of further kinds stays.
    """
    rows = checkpointed(labelled.withColumn("held", F.pmod(F.xxhash64("id"), F.lit(3)) == 0).drop("id"))
    rules: list[list[Condition]] = []
    while len(rules) < max_rules:
        rule: list[Condition] = []
        covered = rows.filter(~F.col("held"))
        while len(rule) < max_conditions:
            total = covered.agg(F.sum("junk").alias("p"), F.count("*").alias("all")).first()
            if not total.p or total.p == total["all"]:
                break
            condition = _best_condition(covered, total.p, total["all"] - total.p)
            if condition is None:
                break
            rule.append(condition)
            covered = covered.filter(F.expr(condition.sql()))
        if not rule:
            break
        prefixes = [F.expr(" AND ".join(f"({c.sql()})" for c in rule[: k + 1])) for k in range(len(rule))]
        seen = rows.filter("held").agg(*[
            F.struct(F.count_if(x & (F.col("junk") == 1)).alias("p"), F.count_if(x).alias("all")).alias(f"k{k}")
            for k, x in enumerate(prefixes)
        ]).first()
        score = lambda k: (2 * seen[k].p - seen[k]["all"]) / max(1, seen[k]["all"])
        k = max(range(len(rule)), key=lambda k: (round(score(k), 3), -k))
        if seen[k]["all"] < min_covered or seen[k].p < min_precision * seen[k]["all"]:
            break
        rules.append(rule[: k + 1])
        rows = rows.filter(~F.coalesce(prefixes[k], F.lit(False)))
    return rules


def _labelled(counts: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts of the labelled documents that pass the base checks; a repeated id counts once, as junk if any label says so."""
    known = labels.filter("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy(F.col("doc_id").alias("id")).agg(
        F.max(1 - F.col("quality")).alias("junk"))
    return counts.filter(~base_failed()).withColumnRenamed("doc_id", "id").join(known, "id")


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: its counts, ``base_failed``, ``kept`` and the ``rule`` that rejected it."""
    counts = checkpointed(with_counts(docs).select("row.doc_id", *COUNTS))
    rules = learn_rules(_labelled(counts, labels))
    return counts.select(
        "doc_id", *COUNTS[:5], base_failed().alias("base_failed"),
        (~base_failed() & rejecting_rule(rules).isNull()).alias("kept"),
        "n_capitals", rejecting_rule(rules).alias("rule"),
    )


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents that fail the base checks or a learned rule.

    The rules are learned from counts saved once; the filter then counts each
    text again where it is read, so no text is shuffled.
    """
    counts = checkpointed(with_counts(docs).select("row.doc_id", *COUNTS))
    rules = learn_rules(_labelled(counts, labels))
    return filter_here(with_counts(docs), ~base_failed() & rejecting_rule(rules).isNull()).select("row.*")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and verdict for every row of ``documents``, with rules learned from ``labels``."""
    return judge(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))
