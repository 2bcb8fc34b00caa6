"""Arithmetic that behaves the same whether or not ANSI mode is on."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    greatest,
    isnan,
    least,
    lit,
    rint,
    try_divide,
    when,
)

# Scores that are equal to this many decimal places are treated as tied.
TIE_DECIMALS = 9


def sum_columns(cols: Iterable[Column]) -> Column:
    """Return the row-wise sum of the columns, or 0 if none are given."""
    cols = list(cols)
    return reduce(operator.add, cols) if cols else lit(0.0)


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either operand is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def clip(value: Column, low: float, high: float) -> Column:
    """Clip a value to ``low..high``. Fill nulls first, otherwise they become ``low``."""
    return least(greatest(value, lit(low)), lit(high))


def round_half_even(value: Column, decimals: int) -> Column:
    """Round to ``decimals`` places with ties to even, never returning negative zero."""
    scale = 10.0**decimals
    return rint(value * scale) / scale + 0.0


def sigmoid(value: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1.0 / (1.0 + exp(-value))


def nan_to_null(col_name: str) -> Column:
    """Replace NaN with null so that aggregate functions ignore it."""
    return when(~isnan(col_name), col(col_name))
