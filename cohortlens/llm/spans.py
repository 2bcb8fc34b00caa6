"""Find and replace text spans in near-linear time using built-in Spark functions.

Offsets are zero-based and measured in code points. End offsets are exclusive.
"""

from collections.abc import Callable
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat_ws,
    element_at,
    floor,
    get,
    greatest,
    lit,
    regexp_extract_all,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from cohortlens.llm.columns import let, running

# Spark resolves an offset by scanning from the start of the string, so read long texts in blocks.
_BLOCK_SIZE = 1024


def find_match_spans(text: Column, pattern: str) -> Column:
    """Return the ``start``, ``end`` and ``value`` of each match. ``pattern`` must not match ''."""

    def build_spans(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        lengths = zip_with(
            gaps, matches, lambda gap, value: F.length(gap) + F.length(value)
        )
        ends = when(size(matches) > 0, running(lengths, add)).otherwise(array())
        return zip_with(
            matches,
            ends,
            lambda value, end: struct(
                (end - F.length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )

    return let(regexp_extract_all(text, lit(pattern), 0), build_spans)


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column, Column], Column]
) -> Column:
    """Replace each span in ``text``. Spans must be sorted by start offset.

    ``replacement`` receives the span and its length excluding any overlap with earlier spans.
    Spans fully covered by earlier ones produce no output.
    """

    def rebuild_text(blocks: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            first = floor(start / _BLOCK_SIZE).cast("int")
            last = floor(end / _BLOCK_SIZE).cast("int")
            block_text = array_join(F.slice(blocks, first + 1, last - first + 1), "")
            return when(
                end > start, substring(block_text, start % _BLOCK_SIZE + 1, end - start)
            )

        def build_segment(span: Column, index: Column) -> Column:
            prev_end = coalesce(get(max_ends, index - 1), lit(0))
            length = span["end"] - greatest(span["start"], prev_end)
            new_text = replacement(span, length)
            return concat_ws(
                "", slice_text(prev_end, span["start"]), when(length > 0, new_text)
            )

        tail = slice_text(element_at(max_ends, -1), F.length(text))
        return concat_ws("", transform(spans, build_segment), tail)

    blocks = regexp_extract_all(text, lit(f"(?s).{{1,{_BLOCK_SIZE}}}"), 0)
    max_ends = running(spans["end"], greatest)
    rebuilt = let(blocks, lambda b: let(max_ends, lambda ends: rebuild_text(b, ends)))
    return when(size(spans) > 0, rebuilt).otherwise(text)
