"""Course week expressions. Days are offsets from the course start, and days 0 to 6 are week 1."""

from pyspark.sql import Column
from pyspark.sql.functions import col, floor, lit, pmod

from cohortlens.domain import DAYS_PER_WEEK, LAST_WEEK


def week_of(day_col: str) -> Column:
    """Return the course week of a day. Uses floor division, so day -1 is in week 0."""
    return (floor(col(day_col) / DAYS_PER_WEEK) + 1).cast("int")


def in_course_weeks(day_col: str, last_week: int = LAST_WEEK) -> Column:
    """Return whether a day is in weeks 1 to ``last_week``. Supports predicate pushdown."""
    return col(day_col).between(0, last_week * DAYS_PER_WEEK - 1)


def day_in_week(day_col: str) -> Column:
    """Return the index of a day within its course week, from 0 to 6."""
    return pmod(day_col, lit(DAYS_PER_WEEK))
