"""Numeric expressions: strict casts and the two rounding rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strict_cast(text: Column, type_name: str, what: str) -> Column:
    """Cast text to ``type_name``, failing the job on text that does not parse.

    Works the same whether or not ANSI mode is on: ``try_cast`` gives NULL for
    bad text and ``raise_error`` turns that into a task failure.
    """
    parsed = text.try_cast(type_name)
    return F.when(text.isNotNull() & parsed.isNull(), F.raise_error(
        F.concat(F.lit(f"cannot parse {what} from text: "), text)
    )).otherwise(parsed)


def millions_to_billions(v: Column) -> Column:
    """``round(v / 1000, 2)`` with half-to-even rounding of the scaled double."""
    return F.rint(v / 1000 * 100) / 100


def mean_half_up(values: Column, scale: int = 2) -> Column:
    """Exact mean of a decimal column rounded half away from zero, as a double.

    An aggregate expression. The sum is exact in decimal and the division is
    done in integers, so neither summation order nor an intermediate rounding
    step can move a value across a half. NULL when no value is present.
    """
    factor = 10 ** scale
    total = F.sum(values)
    n = F.count(values).cast("decimal(38,0)")
    scaled = (total * F.lit(factor)).cast("decimal(38,0)")
    # round-half-up of |scaled| / n == floor((2|scaled| + n) / 2n), in integers
    mag = F.abs(scaled) * 2 + n
    den = n * 2
    whole = ((mag - F.pmod(mag, den)) / den).cast("decimal(38,0)")
    signed = F.when(scaled < 0, -whole).otherwise(whole)
    return F.when(n > 0, signed.cast("double") / factor)
