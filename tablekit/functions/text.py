"""String expressions, all built from JVM-side Spark functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"
_ASCII_FOLD = str.maketrans(_UPPER, _LOWER)


def ascii_lower(c: Column) -> Column:
    """Lower-case ASCII letters only; other characters are left exactly as is."""
    return F.translate(c, _UPPER, _LOWER)


def _case_variants(prefix: str, limit: int) -> list[str] | None:
    """Every spelling of ``prefix`` with its ASCII letters in either case, or None past ``limit``."""
    out = [""]
    for ch in prefix:
        forms = {ch.lower(), ch.upper()} if ch.isascii() and ch.isalpha() else {ch}
        out = [v + f for v in out for f in sorted(forms)]
        if len(out) > limit:
            return None
    return out


def like_ascii_ci(c: Column, pattern: str, max_prefix_variants: int = 8) -> Column:
    """SQL ``LIKE`` that ignores ASCII letter case and has no escape character.

    ``%`` matches any run of characters and ``_`` exactly one. Non-ASCII
    letters compare exactly (Spark's ``ilike`` would fold them too), and a
    backslash in the pattern is a literal character.

    When the pattern starts with a short literal prefix, the condition also
    carries the implied ``startswith`` over the prefix's case variants. That
    part is pushed into the Parquet scan (row groups whose value range holds
    no variant are skipped); the result is unchanged.
    """
    folded = pattern.translate(_ASCII_FOLD).replace("\\", "\\\\")
    cond = ascii_lower(c).like(folded)
    cut = min([i for i in (pattern.find("%"), pattern.find("_")) if i >= 0], default=len(pattern))
    variants = _case_variants(pattern[:cut], max_prefix_variants) if cut > 0 else None
    if variants:
        prefix_ok = c.startswith(variants[0])
        for v in variants[1:]:
            prefix_ok = prefix_ok | c.startswith(v)
        cond = prefix_ok & cond
    return cond


def strip_footnote_markers(c: Column) -> Column:
    """Remove every ``[word digits]`` marker such as ``[n 1]`` or ``[note 9]``.

    ``\\w`` is made Unicode-aware with ``(?U)``; a bare ``[1]`` is not a
    marker. Leading and trailing white space is trimmed afterwards.
    """
    no_marks = F.regexp_replace(c, r"(?U)\[\w+ \d+\]", "")
    return F.regexp_replace(no_marks, r"(?U)^\s+|\s+$", "")


def pair_label(a: Column, b: Column) -> Column:
    """Format two integer columns as the text ``(a, b)``."""
    return F.concat(F.lit("("), a.cast("string"), F.lit(", "), b.cast("string"), F.lit(")"))


def url_query_param(url: Column, name: str) -> Column:
    """The value of query-string parameter ``name`` in a URL, or empty text."""
    return F.regexp_extract(url, rf"[?&]{name}=([^&#]*)", 1)
