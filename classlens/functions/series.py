"""Expressions over yearly participation series and school types."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def symmetric_change(p: Column, q: Column) -> Column:
    """Relative change between two shares ``q`` (earlier) and ``p`` (later).

    ``max(|p-q|/q, |q-p|/p)`` when both are positive, 0 when both are 0 and NULL when exactly
    one is 0 (the change is unbounded). The formula is kept as is: rewriting it as a ratio of
    the larger to the smaller share changes verdicts near the threshold in floating point.
    """
    both_positive = (p > 0) & (q > 0)
    return F.when(
        both_positive,
        F.greatest(F.abs(p - q) / q, F.abs(q - p) / p),
    ).when((p == 0) & (q == 0), F.lit(0.0))


def jump(change: Column, threshold: float) -> Column:
    """A pair jumps when its change is unbounded (NULL) or strictly above the threshold."""
    return change.isNull() | (change > F.lit(threshold))


def cycle_years(school_type: Column, ignore_case: bool = False) -> Column:
    """Length of a school cycle from its type text: 3 for lower secondary and pre-school.

    By default the test is case-sensitive lower-case substring matching, so upper-case
    registry types give 5; ``ignore_case`` lower-cases the type first. A NULL type gives 5.
    """
    text = F.lower(school_type) if ignore_case else school_type
    short = text.contains("primo grado") | text.contains("infanzia")
    return F.when(F.coalesce(short, F.lit(False)), F.lit(3)).otherwise(F.lit(5))


def history_line(year: Column, participants: Column, students: Column) -> Column:
    """One ``<year>: <participants>/<students>`` line of a school's history."""
    return F.format_string("%d: %d/%d", year, participants, students)
