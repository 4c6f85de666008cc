"""Scores documents for toxicity with a learned lexicon and the words around each hit.

Terms that occur almost only in toxic documents, out of all labelled ones, form the lexicon; a
fuzzy match also catches misspelled ones. A hit inside quotation marks, or close
to a word that reports speech, counts as quotation and not as abuse. A logistic
model weighs both kinds of hits.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm.fuzzy_lexicon import FuzzyLexicon
from tablekit.llm.key_filter import KeyFilter
from tablekit.llm.storage import saved
from tablekit.llm.words import filter_here
from tablekit.sources.catalog import read_table

TOKEN = r"\p{L}[\p{L}\p{M}\p{N}]*|[\"“”„«»]"
QUOTES = frozenset('"“”„«»')
#: Words that report what somebody else said, in English, German, French and Spanish.
REPORTING = frozenset("said says wrote writes called quote quoted sagte schrieb nannte zitat dit écrit appelé citation dijo escribió llamó cita".split())
WINDOW = 4
MOST_ROWS = 20_000  # labelled documents the model is fitted on


def _tokens(text: str | None) -> list[str]:
    return regex.findall(TOKEN, (text or "").lower())


def distinct_words(wanted: KeyFilter):
    """Column function of (text, key): the text's distinct words in lower case, or null where ``wanted`` lacks the key."""

    @F.pandas_udf("array<string>")
    def distinct(texts: pd.Series, keys: pd.Series) -> pd.Series:
        held = wanted.holds(keys.to_numpy("int64").view("uint64"))
        return pd.Series([sorted(set(_tokens(t)) - QUOTES) if h else None for t, h in zip(texts, held)], dtype=object)

    return distinct


@lru_cache(maxsize=1)
def _lexicon(terms: tuple[str, ...], others: tuple[str, ...]) -> tuple[FuzzyLexicon, dict[str, int]]:
    return FuzzyLexicon(list(terms), others=others), {}


def hit_features(terms: tuple[str, ...], others: tuple[str, ...] = ()):
    """Column function: [exact hits, misspelled hits, quoted hits, hits per 100 words], the first three as log(1 + n).

    Words in ``others`` are no misspellings, however near a term they are.
    """

    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        lexicon, known = _lexicon(terms, others)

        def of(text: str | None) -> list[float]:
            tokens = _tokens(text)
            counts, inside, last = [0, 0, 0], False, -WINDOW - 1
            closing = max((i for i, t in enumerate(tokens) if t in QUOTES), default=-1)
            for i, token in enumerate(tokens):
                if token in QUOTES:
                    inside = not inside
                    continue
                if token in REPORTING:
                    last = i
                found = known.get(token)
                if found is None:
                    if len(known) > 1_000_000:
                        known.clear()
                    found = known[token] = lexicon.distance(token)
                if found >= 0:
                    quoted = (inside and i < closing) or i - last <= WINDOW
                    counts[2 if quoted else min(found, 1)] += 1
            return [*np.log1p(counts).tolist(), 100 * (counts[0] + counts[1]) / max(10, len(tokens))]

        return texts.map(of)

    return features


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept away from learning: a fifth of them, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def known_labels(labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``toxic`` of the labelled documents that are not held out; a repeated id counts once."""
    known = labels.filter(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull() & ~held_out(F.col("doc_id")))
    return saved(known.groupBy("doc_id").agg(F.max("toxic").alias("toxic")), "known-labels")


def training_texts(docs: DataFrame, labels: DataFrame, most_rows: int) -> DataFrame:
    """``text`` and ``toxic`` of up to ``most_rows`` labelled documents that are not held out, drawn by hashed id.

    Those with the least hashes are taken. A first cut, at a hash below which
    somewhat more than enough lie, keeps the rows that meet in one task few.
    """
    known = known_labels(labels)
    share = (1.2 * most_rows + 100) / max(1, known.count())
    if share < 1:
        known = known.filter(F.xxhash64("doc_id") < int(share * 2**64) - 2**63)
    drawn = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows)
    return saved(docs.select("doc_id", "text").join(saved(drawn, "drawn-labels"), "doc_id").select("text", "toxic"), "labelled-texts")


def word_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per word of the labelled documents that are not held out: ``n`` documents with it, ``bad`` of them toxic.

    Texts stay where they are read. Only the distinct words of labelled
    documents meet the labels.
    """
    known = known_labels(labels)
    key = F.xxhash64("doc_id")
    terms = docs.select("doc_id", distinct_words(KeyFilter(known.select(key.alias("key"))))("text", key).alias("terms"))
    labelled = filter_here(terms, F.col("terms").isNotNull()).join(known.hint("merge"), "doc_id")
    words = labelled.select("toxic", F.explode("terms").alias("term"))
    return saved(words.groupBy("term").agg(F.sum("toxic").alias("bad"), F.count("*").alias("n")), "word-counts")


def learn_terms(counts: DataFrame, least_docs: int = 5, least_share: float = 0.9) -> tuple[str, ...]:
    """Words of at least three letters that are found in ``least_docs`` toxic texts and in few others.

    Among many rare words, some stand only in toxic texts by chance. A term must
    be so one-sided that less than one such word is expected, by Chernoff's bound.
    """
    counts = counts.filter(F.length("term") >= 3)
    usual = counts.agg((F.sum("bad") / F.sum("n")).alias("share"), F.count("*").alias("terms")).first()
    bad, n, share = F.col("bad"), F.col("n"), F.lit(usual.share)
    surprise = bad * F.ln(bad / (n * share)) + F.when(n > bad, (n - bad) * F.ln((n - bad) / (n * (1 - share)))).otherwise(0.0)
    terms = counts.filter((bad >= least_docs) & (bad >= least_share * n)).filter(surprise > math.log(max(1, usual.terms)))
    return tuple(sorted(r.term for r in terms.select("term").collect()))


def clean_neighbours(counts: DataFrame, terms: tuple[str, ...]) -> tuple[str, ...]:
    """Words that look like misspelled terms, but are found in clean texts more often than in toxic ones."""

    @F.pandas_udf("boolean")
    def near(words: pd.Series) -> pd.Series:
        lexicon, _ = _lexicon(terms, ())
        return words.map(lambda w: lexicon.distance(w) > 0)

    found = counts.filter(2 * F.col("bad") < F.col("n")).filter(near("term"))
    return tuple(sorted(r.term for r in found.select("term").collect()))


def score(docs: DataFrame, labels: DataFrame, most_rows: int = MOST_ROWS) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` from 0 to 1 and ``predicted`` for every row of ``docs``.

    The lexicon comes from all labelled documents that are not held out, the
    weights of the model from up to ``most_rows`` of them.
    Without labelled rows of both kinds there is nothing to learn, and every score is 0.
    A null text reads as empty. Rows without an id are scored like others and count as not held out.
    """
    texts = training_texts(docs, labels, most_rows)
    counts = word_counts(docs, labels)
    terms = learn_terms(counts)
    features = hit_features(terms, clean_neighbours(counts, terms) if terms else ())
    logit = F.lit(None).cast("double")
    if terms and texts.filter("toxic = 0").limit(1).count():
        rows = saved(texts.select(features("text").alias("x"), F.col("toxic").cast("double").alias("label")), "hits")
        model = LogisticRegression(regParam=1e-3).fit(rows.select("label", array_to_vector("x").alias("features")))
        logit = F.lit(float(model.intercept)) + sum(F.get("x", F.lit(k)) * float(w) for k, w in enumerate(model.coefficients))
    return (
        docs.select("doc_id", features("text").alias("x"))
        .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.coalesce(1 / (1 + F.exp(-logit)), F.lit(0.0)).alias("score"))
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
    )


def toxic_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, learned from ``labels``."""
    return score(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))
