"""Parse raw lines into typed records for CSV exports whose column layout varies by file.

Spark's CSV reader applies one header to every file and silently repairs malformed quoting. This
parser maps each line using its own file's header and keeps invalid lines with a rejection reason.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_min,
    array_position,
    array_size,
    col,
    concat,
    get,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    substring,
    transform,
    when,
)

from cohortlens.operators.joins import join_summary
from cohortlens.sources.schemas import EXTRACT_HEADERS, Schema

LOADED = "loaded"

# A field is either fully quoted, with inner quotes doubled, or contains no quotes. Possessive
# quantifiers keep matching linear and prevent stack overflows on long lines.
_CSV_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'
_CSV_LINE_PATTERN = rf"\A(?:(?:{_CSV_FIELD_PATTERN}),)*+\z"
_INTEGER_PATTERN = r"\A-?[0-9]++\z"


def parse_export_lines(
    lines_df: DataFrame, schema: Schema, required_cols: Collection[str]
) -> DataFrame:
    """Return each non-header line with a ``status`` and the schema's columns (null if invalid).

    ``lines_df`` has ``file_name``, ``line_no`` and ``line_text``; line 1 is each file's header.
    Fields are never trimmed, and empty fields become null. The first matching status applies:

    * ``bad_header``: the header is missing, has malformed quoting or lacks a schema column
    * ``bad_shape``: the line has malformed quoting, or its field count differs from the header's
    * ``bad_value``: a required field is empty, or a number is not a valid integer of its type
    * ``loaded``
    """
    is_header = col("line_no") == 1
    records_df = join_summary(
        lines_df.filter(~is_header), _parse_headers(lines_df, schema), ["file_name"]
    )
    records_df = records_df.withColumn("fields", _split_fields(col("line_text")))
    raw_values = {
        name: nullif(get("fields", f"{name}_index"), lit("")) for name in schema
    }
    records_df = records_df.withColumns(raw_values)

    violations = [isnull(name) for name in required_cols]
    for name, data_type in schema.items():
        if data_type != "string":
            is_valid = (
                col(name).rlike(_INTEGER_PATTERN)
                & col(name).try_cast(data_type).isNotNull()
            )
            violations.append(isnotnull(name) & ~is_valid)
    status = (
        when(isnull("field_count"), "bad_header")
        .when(~array_size("fields").eqNullSafe(col("field_count")), "bad_shape")
        .when(array_contains(array(*violations), True), "bad_value")
        .otherwise(LOADED)
    )
    typed_cols = [
        when(col("status") == LOADED, col(name).try_cast(data_type)).alias(name)
        for name, data_type in schema.items()
    ]
    return records_df.withColumn("status", status).select(
        *lines_df.columns, "status", *typed_cols
    )


def _parse_headers(lines_df: DataFrame, schema: Schema) -> DataFrame:
    """Return each file's column indexes and, if its header is valid, its field count."""
    without_bom = regexp_replace("line_text", r"\A\x{FEFF}", "")
    headers_df = lines_df.filter(col("line_no") == 1).withColumn(
        "names", _split_fields(without_bom)
    )
    indexes = {
        f"{name}_index": array_position("names", EXTRACT_HEADERS.get(name, name)).cast(
            "int"
        )
        - 1
        for name in schema
    }
    field_count = when(array_min(array(*indexes)) >= 0, size("names"))
    indexed_df = headers_df.withColumns(indexes)
    return indexed_df.select("file_name", *indexes, field_count.alias("field_count"))


def _split_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields, returning null if its quoting is malformed."""

    def unquote(field: Column) -> Column:
        unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
        return when(field.startswith('"'), unescaped).otherwise(field)

    text = when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)
    terminated = concat(text, lit(","))
    quoted_fields = regexp_extract_all(terminated, lit(f"({_CSV_FIELD_PATTERN}),"), 1)
    return when(~text.contains('"'), split(text, ",")).when(
        terminated.rlike(_CSV_LINE_PATTERN), transform(quoted_fields, unquote)
    )
