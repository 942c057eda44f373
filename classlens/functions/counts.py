"""Decoding of published head counts.

Counts arrive as text: plain digits, the censored token ``<=3`` for a count of 1 to 3, or
something unusable (empty text, spaces, signs). Decoding never raises, so ANSI mode stays on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from classlens.config import (
    CENSORED_TOKEN,
    CENSORED_VALUE,
    FLAG_PARTICIPANTS_CENSORED,
    FLAG_STUDENTS_CENSORED,
)

# One or more ASCII digits and nothing else; \z also rejects a trailing newline.
_DIGITS = r"\A[0-9]+\z"


def is_digits(text: Column) -> Column:
    """True when the text is one or more ASCII digits; NULL text gives false."""
    return F.coalesce(text.rlike(_DIGITS), F.lit(False))


def parse_count(text: Column) -> Column:
    """The integer value of a digit-only text, else NULL (too large values are NULL too)."""
    return F.when(is_digits(text), text.try_cast("bigint"))


def digits_value(text: Column) -> Column:
    """A value that orders digit-only texts of any length by their number."""
    digits = F.ltrim(text, F.lit("0"))
    return F.struct(F.length(digits), digits)


def is_count_text(text: Column) -> Column:
    """True when the text is a usable count: digits, or the censored token exactly."""
    return is_digits(text) | F.coalesce(text == CENSORED_TOKEN, F.lit(False))


def _censored(text: Column) -> Column:
    return F.coalesce(text == CENSORED_TOKEN, F.lit(False))


def decoded_students(students: Column) -> Column:
    """Students as a number: a censored total becomes 3."""
    return F.when(_censored(students), F.lit(CENSORED_VALUE).cast("bigint")).otherwise(
        parse_count(students)
    )


def decoded_participants(students: Column, participants: Column) -> Column:
    """Participants as a number.

    Only one count is imputed per row: when the total is censored, censored participants stay
    undecoded (NULL); otherwise censored participants become 3.
    """
    return (
        F.when(_censored(students), parse_count(participants))
        .when(_censored(participants), F.lit(CENSORED_VALUE).cast("bigint"))
        .otherwise(parse_count(participants))
    )


def censoring_flag(students: Column, participants: Column) -> Column:
    """The quality flag naming the imputed count, NULL when nothing was imputed."""
    return F.when(_censored(students), F.lit(FLAG_STUDENTS_CENSORED)).when(
        _censored(participants), F.lit(FLAG_PARTICIPANTS_CENSORED)
    )
