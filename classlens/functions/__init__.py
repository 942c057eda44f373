"""Column expressions shared by the operators; all are built-in Spark functions."""

from classlens.functions.counts import (
    censoring_flag,
    decoded_participants,
    decoded_students,
    is_count_text,
    parse_count,
)
from classlens.functions.series import cycle_years, history_line, jump, symmetric_change

__all__ = [
    "censoring_flag", "decoded_participants", "decoded_students", "is_count_text",
    "parse_count", "cycle_years", "history_line", "jump", "symmetric_change",
]
