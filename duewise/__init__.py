"""PySpark DataFrame operators for computing due dates of recurring schedules on business calendars."""

from duewise.operators.calendars import BusinessCalendar
from duewise.operators.resolve import resolve_schedules, working_series
from duewise.operators.rules import parse_rules
from duewise.operators.series import (
    count_due_by,
    due_around,
    nth_due,
    occurrences_between,
)
from duewise.periods import Period

__all__ = [
    "BusinessCalendar",
    "Period",
    "count_due_by",
    "due_around",
    "nth_due",
    "occurrences_between",
    "parse_rules",
    "resolve_schedules",
    "working_series",
]
