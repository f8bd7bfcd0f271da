"""Percentage of positive mentions, rounded to two decimals as Python's ``round`` does.

The rule is ``round(100 * positive / total, 2)`` on the double: half to even on the double's exact
binary value. ``bround`` rounds the double's shortest decimal spelling instead and drifts for
large totals, so the rounding is done on integers:

* ``k = floor((20000 p + t) / (2 t))`` is the nearest hundredth of ``100 p / t``;
* on an exact tie of the rational value, a tie that is also exact in binary (the midpoint is a
  multiple of 1/8) goes to the even hundredth, and any other goes the way the double lies from
  the midpoint, which a fused multiply-add decides exactly.

Away from exact ties the double and the rational round alike for totals below about 10^11.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def percent_positive_sql(p: str, t: str) -> str:
    twice = f"(20000L * {p} + {t})"
    k = f"({twice} div (2L * {t}))"
    tie = f"({twice} % (2L * {t}) = 0)"
    even = f"({k} - CASE WHEN {twice} % (4L * {t}) = 2L * {t} THEN 1L ELSE 0L END)"
    mid = f"(2L * {k} - 1L)"
    approx = f"(100.0D * {p} / {t})"
    above = f"CAST(java_method('java.lang.Math', 'fma', {approx}, 200.0D, -CAST({mid} AS DOUBLE)) AS DOUBLE) > 0.0D"
    binary_tie = f"({mid} % 25L = 0L)"
    return (
        f"CASE WHEN {t} IS NULL OR {t} = 0 OR {p} IS NULL THEN CAST(NULL AS DOUBLE) "
        f"WHEN NOT {tie} OR {binary_tie} THEN CAST({even} AS DOUBLE) / 100.0D "
        f"WHEN {above} THEN CAST({k} AS DOUBLE) / 100.0D "
        f"ELSE CAST({k} - 1L AS DOUBLE) / 100.0D END"
    )


def percent_positive(positive: str = "positive", total: str = "total") -> Column:
    return F.expr(percent_positive_sql(f"`{positive}`", f"`{total}`"))
