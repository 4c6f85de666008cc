"""Phrases whose words occur together far more often than chance would have it.

A phrase of 2 to ``LONGEST`` words is scored by the cut that explains it best: how
much more often it occurs than its two parts would meet by chance. Phrases that
only ever occur inside one longer phrase are left to that phrase.

**Counting.** Only phrases found ``least`` times matter, and their parts are then
as frequent. Pairs of neighbouring words are counted first, by their hashes; longer
phrases are counted only where all pairs in them are frequent; and words are
spelled out only for what is left. All counts cover every text.

**Scoring.** The counts are kept as two sorted streams. In prefix order a phrase
stands right behind its beginnings, in suffix order right behind its endings. Merging
the cuts of all phrases with both gives the counts of their left and right
parts, and shows where a longer phrase is as frequent as a shorter one in it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablekit.llm.hashing import WordHashes, run_hashes
from tablekit.llm.key_filter import KeyFilter
from tablekit.llm.storage import saved
from tablekit.sources.catalog import read_table

LONGEST = 5
BREAK = b"\n"
#: Characters that end a piece of text, which phrases don't cross; a tab separates words like a space.
TO_BREAKS = bytes.maketrans(b".,;:!?\x0b\x0c\r\t", b"\n\n\n\n\n\n\n\n\n ")
WORDS_AT_ONCE = 4_000_000  # a task counts phrases after so many words, and again at the end
SLICES = 256  # of a language's phrases, ranked apart first: its last task then ranks at most so many times the phrases asked for
BREAK_HASH = np.uint64(xxhash.xxh64_intdigest(BREAK))


def tokens(text: str) -> list[bytes]:
    """The words of a text with A-Z in lower case, and a ``BREAK`` wherever a piece ends."""
    spaced = text.encode().lower().translate(TO_BREAKS).replace(BREAK, b" \n ")
    return [t for t in spaced.split(b" ") if t]


class Phrases:
    """The phrases in a run of hashed words of one language."""

    def __init__(self, lang: str, hashes: np.ndarray):
        self.lang, self.hashes = lang, hashes
        self.inside = hashes != BREAK_HASH
        self.salt = np.uint64(xxhash.xxh64_intdigest(lang.encode(), 7))

    def keys(self, size: int) -> np.ndarray:
        return run_hashes(self.hashes, size) ^ self.salt

    def starts(self, size: int, pairs: np.ndarray | None = None) -> np.ndarray:
        """Where phrases of ``size`` words start. ``pairs`` tells which words are frequent with the one behind them."""
        n = max(0, len(self.hashes) - size + 1)
        fits = np.ones(n, dtype=bool)
        for i in range(size):
            fits &= self.inside[i : i + n]
        for i in range(size - 1 if pairs is not None else 0):
            fits &= pairs[i : i + n]
        return np.flatnonzero(fits)


def _phrases(batch: pd.DataFrame, known: WordHashes) -> Iterator[Phrases]:
    """All texts of a batch by language, joined by breaks and cut between texts into runs of bounded length."""
    for lang, texts in batch.groupby("lang")["text"]:
        run, held = [], 0
        for text in texts:
            run.append(known.of([*tokens(text), BREAK]))
            held += len(run[-1])
            if held >= WORDS_AT_ONCE:
                yield Phrases(lang, np.concatenate(run))
                run, held = [], 0
        if run:
            yield Phrases(lang, np.concatenate(run))


def frequent_keys(texts: DataFrame, least: int, sizes: list[int], pairs: KeyFilter | None = None) -> DataFrame:
    """``key`` of the phrases of these sizes found ``least`` times; with ``pairs``, all neighbours in them must be there."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = WordHashes()
        for batch in batches:
            for found in _phrases(batch, known):
                good = pairs.holds(found.keys(2)) if pairs else None
                for size in sizes:
                    keys, times = np.unique(found.keys(size)[found.starts(size, good)], return_counts=True)
                    yield pd.DataFrame({"key": keys.view(np.int64), "n": times})

    rows = texts.mapInPandas(count, "key long, n long")
    return rows.groupBy("key").agg(F.sum("n").alias("n")).filter(F.col("n") >= least).select("key")


def phrase_counts(docs: DataFrame, least: int) -> DataFrame:
    """``lang``, ``phrase``, ``size`` and count ``n`` of every phrase of up to ``LONGEST`` words found ``least`` times.

    The row with an empty phrase has the number of all words of the language.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    of_two = saved(frequent_keys(texts, least, [2]), "frequent-pairs")
    of_more = frequent_keys(texts, least, list(range(3, LONGEST + 1)), KeyFilter(of_two))
    frequent = KeyFilter(of_two.union(of_more))

    def spell(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            known = WordHashes(np.inf)  # the words of one batch
            for found in _phrases(batch, known):
                word = {h: w for w, h in known.items()}
                rows = [(found.lang, "", 0, int(found.inside.sum()))]
                for size in range(1, LONGEST + 1):
                    starts = found.starts(size)
                    keys = found.keys(size)[starts]
                    if size > 1:
                        passed = frequent.holds(keys)
                        starts, keys = starts[passed], keys[passed]
                    _, first, times = np.unique(keys, return_index=True, return_counts=True)
                    for start, n in zip(starts[first].tolist(), times.tolist()):
                        phrase = b" ".join([word[h] for h in found.hashes[start : start + size].tolist()])
                        rows.append((found.lang, phrase.decode(), size, n))
                yield pd.DataFrame(rows, columns=["lang", "phrase", "size", "n"])

    rows = texts.mapInPandas(spell, "lang string, phrase string, size int, n long")
    return saved(rows.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n")).filter((F.col("n") >= least) | (F.col("size") == 0)), "phrase-counts")


def _backwards(phrase: Column) -> Column:
    return F.array_join(F.reverse(F.split(phrase, " ")), " ")


def _stream(counts: DataFrame, order: Column, label: str) -> DataFrame:
    """The counts as ``lang``, ``place`` and ``n``, sorted by place over the whole table."""
    rows = counts.select("lang", order.alias("place"), "n")
    return saved(rows.repartitionByRange("lang", "place").sortWithinPartitions("lang", "place"), label)


def scored_cuts(counts: DataFrame) -> DataFrame:
    """Every cut of every phrase of two or more words: ``k`` words on the left, both parts and their counts, and the score.

    ``score`` is 1000 times how much more often the phrase occurs than chance has it, rounded down.
    """
    phrases = counts.filter("size > 0")
    by_start = _stream(phrases, F.col("phrase"), "prefix-order")
    by_end = _stream(phrases, _backwards(F.col("phrase")), "suffix-order")
    cuts = phrases.filter("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    words = F.split("phrase", " ")
    cuts = cuts.withColumns({
        "left": F.array_join(F.slice(words, F.lit(1), F.col("k")), " "),
        "right": F.array_join(F.slice(words, F.col("k") + 1, F.col("size") - F.col("k")), " ")})
    totals = counts.filter("size = 0").select("lang", F.col("n").alias("total"))
    both = (
        cuts.join(by_start.select("lang", F.col("place").alias("left"), F.col("n").alias("l")).hint("merge"), ["lang", "left"])
        .withColumn("place", _backwards(F.col("right")))
        .join(by_end.select("lang", "place", F.col("n").alias("r")).hint("merge"), ["lang", "place"])
        .join(totals, "lang")
    )
    wide = lambda c: F.col(c).cast("decimal(19,0)")
    return saved(both.withColumns({"above": 1000 * (wide("a") * wide("total")), "below": wide("l") * wide("r")}).select(
        "lang", "phrase", "size", "k", "left", "right", "a", "l", "r", F.col("total").alias("n"), F.expr("above div below").alias("score")), "scored-cuts")


def collocations(docs: DataFrame, least: int = 100, most: int = 2000) -> DataFrame:
    """Per ``lang`` the ``most`` best phrases: ``rank``, ``phrase``, its count ``a``, those of its parts, all words ``n`` and ``score``.

    Null texts hold nothing; texts without a language count as ``und``; a
    repeated row counts each time. Ties go to the more frequent phrase, then to
    the first in byte order.
    """
    cuts = scored_cuts(phrase_counts(docs, least))
    best = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    # if a longer phrase is as frequent, so is one with a single word more
    inside = cuts.filter("k = size - 1 AND size > 2 AND l = a").select("lang", F.col("left").alias("phrase")).union(
        cuts.filter("k = 1 AND size > 2 AND r = a").select("lang", F.col("right").alias("phrase")))
    kept = best.join(inside.distinct(), ["lang", "phrase"], "left_anti").withColumn("slice", F.pmod(F.xxhash64("phrase"), F.lit(SLICES)))
    for group in (["lang", "slice"], ["lang"]):  # the best of a language are among the best of its slices
        place = F.row_number().over(Window.partitionBy(*group).orderBy(F.desc("cut.score"), F.desc("a"), "phrase"))
        kept = kept.withColumn("rank", place).filter(F.col("rank") <= most)
    return kept.select("lang", F.col("rank").cast("long"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def corpus_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The strongest collocations of every language."""
    return collocations(read_table(spark, base_dir, "documents"))
