"""Column expressions shared by the corpus operators. All of them run in the JVM."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    expr,
    get,
    lit,
    regexp_extract_all,
    regexp_replace,
    size,
    transform,
    trim,
    zeroifnull,
)

# A word is a sequence of characters other than ASCII whitespace.
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(col_name: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(col_name).cast("string"), lit(""))


def split_words(text: Column) -> Column:
    """Split text into an array of words, preserving their order."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of whitespace to a single space and trim the result."""
    return trim(regexp_replace(text, rf"{WHITESPACE_PATTERN}{{2,}}|[\x09-\x0D]", " "))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass the result to ``body``.

    Spark otherwise re-evaluates an expression referenced in a lambda for every array element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def running(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute cumulative sums or maxima of an array of non-negative integers in O(n log n)."""

    def scan_step(acc: Column, stride: Column) -> Column:
        return transform(acc, lambda x, i: combine(x, zeroifnull(get(acc, i - stride))))

    def prefix_scan(values: Column) -> Column:
        strides = expr(f"array({', '.join(str(1 << power) for power in range(31))})")
        return aggregate(
            F.filter(strides, lambda s: s < size(values)), values, scan_step
        )

    return let(numbers, prefix_scan)


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate.lower() in existing_names:
        candidate += "_"
    return candidate
