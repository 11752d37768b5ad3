"""Exact measures and comparison helpers used by the loads and reports."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Grade bands: a band holds the letter alone, with "+" and with "-"; the match
# is exact, so case and blanks count.
GRADE_A = ("A+", "A", "A-")
GRADE_B = ("B+", "B", "B-")
GRADE_C = ("C+", "C", "C-")
BANDED_GRADES = GRADE_A + GRADE_B + GRADE_C


def text_or_empty(c: Column) -> Column:
    """A value as text with NULL read as the empty string (change comparison)."""
    return F.coalesce(c.cast("string"), F.lit(""))


def same_text(a: Column, b: Column) -> Column:
    """True when two values are equal as text, NULL counting as ''."""
    return text_or_empty(a) == text_or_empty(b)


def all_same_text(pairs: Sequence[tuple[Column, Column]]) -> Column:
    cond = F.lit(True)
    for a, b in pairs:
        cond = cond & same_text(a, b)
    return cond


def rounded_ratio(num: Column, den: Column, scale: int = 2, factor: int = 1) -> Column:
    """``factor * num / den`` rounded half away from zero to ``scale`` places.

    Computed in integer arithmetic so that no intermediate rounding happens;
    NULL when ``den`` is 0 or NULL. ``num`` and ``den`` must be integral.
    """
    m = 10**scale
    n = num.cast("long") * F.lit(factor).cast("long")
    d = den.cast("long")
    sign = F.signum(n) * F.signum(d)
    x = F.lit(2 * m) * F.abs(n) + F.abs(d)
    y = F.lit(2) * F.abs(d)
    q = ((x - F.pmod(x, y)).cast("decimal(38,0)") / y.cast("decimal(38,0)")).cast("decimal(38,0)")
    value = (q * sign.cast("decimal(38,0)")) * F.lit(Decimal(1).scaleb(-scale)).cast(f"decimal({scale + 1},{scale})")
    return F.when((d == 0) | d.isNull() | n.isNull(), F.lit(None)).otherwise(
        value.cast(f"decimal(10,{scale})")
    )


def exact_avg(c: Column, scale: int = 2) -> Column:
    """Aggregate: mean of the non-NULL integers in ``c``, rounded exactly."""
    return rounded_ratio(F.sum(c.cast("long")), F.count(c), scale)


def band_count(grade: Column, band: Sequence[str]) -> Column:
    """Aggregate: rows whose grade is exactly one of ``band``."""
    return F.count_if(grade.isin(*band)).cast("long")
