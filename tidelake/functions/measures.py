"""Derived measures and report rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_away(c, places: int) -> Column:
    """Round a double half away from zero; ``-0.0`` comes out as ``0.0``.

    ``sign(x) * floor(abs(x) * 10^n + 0.5) / 10^n`` is used instead of ``round`` so the same
    expression gives the same digits in any SQL engine.
    """
    x = _col(c).cast("double")
    scale = float(10 ** places)
    return F.signum(x) * F.floor(F.abs(x) * scale + 0.5) / scale + F.lit(0.0)


def pct(numerator, denominator, places: int = 1) -> Column:
    """``100 * numerator / denominator`` as a rounded double; null when the denominator is 0."""
    n, d = _col(numerator).cast("double"), _col(denominator).cast("double")
    return round_half_away(F.when(d != 0, n * 100.0 / d), places)


def seconds_between(start, end) -> Column:
    """Whole seconds from ``start`` to ``end``; null when either is null."""
    return F.timestamp_diff("SECOND", _col(start), _col(end))


def hours_between(start, end) -> Column:
    return seconds_between(start, end).cast("double") / 3600.0


def count_true(c) -> Column:
    """Rows where a boolean is true; null counts as false."""
    return F.count_if(F.coalesce(_col(c), F.lit(False)))
