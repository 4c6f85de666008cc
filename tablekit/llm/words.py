"""Column expressions shared by the text operators: words and shingles of whole texts.

Words are runs of characters other than ASCII white space. A null text has no words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = ["\t", "\n", "\x0b", "\x0c", "\r"]
PUNCTUATION = r"[\p{Punct}]+"


def spaced(text: Column) -> Column:
    """``text`` with every ASCII white space character turned into a space; empty for null."""
    out = F.coalesce(text, F.lit(""))
    for c in SPACES:  # a byte search each, far cheaper than translate()
        out = F.replace(out, F.lit(c), F.lit(" "))
    return out


def words(text: Column) -> Column:
    """The words of ``text`` in order; an empty array for null or blank text."""
    return F.array_remove(F.split(spaced(text), " "), "")


def plain_words(text: Column) -> Column:
    """Lower-case words with ASCII punctuation read as white space."""
    return words(F.regexp_replace(F.lower(text), PUNCTUATION, " "))


def filter_here(df: DataFrame, condition: Column) -> DataFrame:
    """``df.filter(condition)``, evaluated above the columns of ``df`` and not below them.

    Catalyst moves a filter below the projection it reads from and so computes
    the columns it needs twice. A row number that the filter depends on, and
    that always passes, keeps it in place.
    """
    numbered = df.withColumn("row_number_", F.monotonically_increasing_id())
    return numbered.filter((F.col("row_number_") >= 0) & condition).drop("row_number_")


def shingle_rows(df: DataFrame, tokens: str, size: int, keep: list[str]) -> DataFrame:
    """One row per run of ``size`` neighbouring words of the array column ``tokens``.

    The words stand in the columns ``w0`` to ``w{size-1}``, after the columns
    named in ``keep``. Arrays shorter than ``size`` give no rows.
    """
    n = F.greatest(F.size(tokens) - size + 1, F.lit(0))
    shifted = [F.slice(tokens, i + 1, n).alias(f"w{i}") for i in range(size)]
    return filter_here(df, F.size(tokens) >= size).select(*keep, F.inline(F.arrays_zip(*shifted)).alias(*[f"w{i}" for i in range(size)]))
