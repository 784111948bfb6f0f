"""Growth, projection and share arithmetic over three equally spaced periods.

``p0``, ``p1`` and ``p2`` are the counts of three censuses ten years apart.
The formulas are kept exactly as the analyses define them:

* growth rate  = ln(p2/p1) + 0.5 * ln(p2/p0)   (two per-decade log rates
  added, so it is about twice a single decade's rate)
* projection   = floor((p2^2/p1 + p2^1.5/p0^0.5) / 2), in double precision:
  the mean of a one-decade and a two-decade geometric extrapolation.

Division by zero gives null rather than an error (``try_divide``), and the
logarithm of a non-positive ratio is null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _d(c: Column) -> Column:
    return c.cast("double")


def growth_rate(p0: Column, p1: Column, p2: Column) -> Column:
    return F.ln(F.try_divide(_d(p2), _d(p1))) + F.lit(0.5) * F.ln(F.try_divide(_d(p2), _d(p0)))


def projection(p0: Column, p1: Column, p2: Column) -> Column:
    one_decade = F.try_divide(F.pow(_d(p2), 2.0), _d(p1))
    two_decades = F.try_divide(F.pow(_d(p2), 1.5), F.pow(_d(p0), 0.5))
    return F.floor((one_decade + two_decades) / F.lit(2.0)).cast("bigint")


def pct_growth(earlier: Column, later: Column, scale: int | None = 1) -> Column:
    """(later - earlier) / earlier * 100, divided before multiplying.

    Rounded half away from zero to ``scale`` decimals (``None`` keeps the
    unrounded value); null when ``earlier`` is 0 or either side is null.
    """
    value = F.try_divide(_d(later - earlier), _d(earlier)) * F.lit(100.0)
    return value if scale is None else F.round(value, scale)


def safe_share(part: Column, whole: Column) -> Column:
    """part / whole as a double; null when either is null or whole is 0."""
    return F.try_divide(_d(part), _d(whole))
