"""Load source tables with their declared schemas and write result tables."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    assert_true,
    coalesce,
    col,
    concat,
    isnotnull,
    lit,
    raise_error,
    timestamp_add,
    unix_micros,
    when,
)

from cohortlens.runtime import files
from cohortlens.runtime.concurrency import run_concurrently
from cohortlens.sources import schemas
from cohortlens.sources.deliveries import open_clicks_table, open_enrolments_table
from cohortlens.sources.schemas import SCHEMAS, Schema, SchemaError

FORMATS = ("parquet", "csv")

# Use standard CSV quoting and preserve whitespace and microsecond precision.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# Disable column pruning: Spark only detects a wrong field count when it parses every field.
_STRICT_READ_OPTIONS = {
    "mode": "FAILFAST",
    "columnPruning": False,
    "enforceSchema": False,
}

# Compatible Parquet column types for each declared type.
_INTEGERS = ("tinyint", "smallint", "int", "bigint")
_ACCEPTED_TYPES = {
    "int": _INTEGERS,
    "bigint": _INTEGERS,
    "double": (*_INTEGERS, "float"),
    "timestamp_ntz": ("timestamp",),
}


class Tables:
    """The source tables in a directory, each loaded and validated on first access.

    Parquet tables are stored at ``<table>.parquet``. A CSV table is either a ``<table>`` directory,
    as written by :func:`write_table`, or a flat-file extract, such as ``studentVle.csv``.

    Clicks and enrolments ingested into ``deliveries`` (the same directory by default) are
    included in ``student_vle`` and ``student_info``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        file_format: str = "parquet",
        deliveries: str | None = None,
    ):
        if file_format not in FORMATS:
            raise ValueError(
                f"file_format must be one of {FORMATS}, not {file_format!r}"
            )
        self.spark = spark
        self.folder = str(folder)
        self.file_format = file_format
        self.deliveries = str(deliveries or folder)
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._open(name)
        return self._opened[name]

    def require(self, *names: str) -> dict[str, DataFrame]:
        """Open tables eagerly so that a missing column fails the job before it writes output."""
        dfs = run_concurrently(
            self.spark, [partial(self.__getitem__, name) for name in names]
        )
        return dict(zip(names, dfs))

    def stored(self, name: str) -> DataFrame:
        """Read a base table, excluding incrementally ingested data."""
        path = table_path(self.folder, name, self.file_format)
        if self.file_format == "parquet":
            return read_parquet(self.spark, path, SCHEMAS[name])
        if files.exists(self.spark, path):
            return read_csv(self.spark, path, SCHEMAS[name])
        file_name = schemas.EXTRACT_FILE_NAMES.get(name, name)
        return _read_extract(self.spark, f"{self.folder}/{file_name}.csv", name)

    def _open(self, name: str) -> DataFrame:
        enrolments_table = open_enrolments_table(self.spark, self.deliveries)
        if name == "student_info" and enrolments_table.batches():
            return enrolments_table.read().select(*SCHEMAS[name])
        clicks_table = open_clicks_table(self.spark, self.deliveries)
        if name == "student_vle" and clicks_table.batches():
            return self.stored(name).union(clicks_table.read().select(*SCHEMAS[name]))
        return self.stored(name)

    @property
    def courses(self) -> DataFrame:
        """One row per module presentation."""
        return self["courses"]

    @property
    def assessments(self) -> DataFrame:
        """One row per assessment, with its course and deadline."""
        return self["assessments"]

    @property
    def sites(self) -> DataFrame:
        """Virtual learning environment (VLE) sites. Site IDs may be duplicated."""
        return self["vle"]

    @property
    def enrolments(self) -> DataFrame:
        """One row per enrolment, with demographics and the final result."""
        return self["student_info"]

    @property
    def registrations(self) -> DataFrame:
        """At most one row per enrolment, with registration and unregistration day offsets."""
        return self["student_registration"]

    @property
    def submissions(self) -> DataFrame:
        """Assessment submissions. Duplicates and resubmissions are all counted."""
        return self["student_assessment"]

    @property
    def clicks(self) -> DataFrame:
        """Click records. There is no primary key; duplicate rows represent real activity."""
        return self["student_vle"]

    @property
    def requests(self) -> DataFrame:
        """Course recommendation requests. Retries appear as exact duplicate rows."""
        return self["recommendation_requests"]


def table_path(base_dir: str, name: str, file_format: str) -> str:
    """Return the path of a source table under ``base_dir`` for the given format."""
    return (
        f"{base_dir}/{name}.parquet"
        if file_format == "parquet"
        else f"{base_dir}/{name}"
    )


def read_parquet(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read and validate the declared columns of a Parquet table. Extra columns are ignored."""
    df = spark.read.parquet(path)
    for name, actual_type in df.dtypes:
        expected_type = schema.get(name, actual_type)
        if actual_type != expected_type and actual_type not in _ACCEPTED_TYPES.get(
            expected_type, ()
        ):
            raise SchemaError(
                f"{path}: column {name} is {actual_type}, expected {expected_type}"
            )
    return _conform_to_schema(df, schema, path)


def read_csv(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read the declared columns from CSV files by header name. Extra columns are ignored.

    Values may span lines, so each file is read by one task. Empty strings become null. The job
    fails if a value cannot be cast to its type, a record has the wrong number of fields, or
    headers differ between files.
    """
    df = spark.read.options(**_CSV_OPTIONS, **_STRICT_READ_OPTIONS, multiLine=True).csv(
        path
    )
    return _conform_to_schema(df, schema, path)


def write_table(
    rows: DataFrame, path: str, file_format: str = "csv", mode: str = "errorifexists"
) -> None:
    """Write a directory of Parquet files, or of CSV files with headers."""
    options = _CSV_OPTIONS if file_format == "csv" else {}
    rows.write.format(file_format).options(**options).mode(mode).save(path)


def _read_extract(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a flat-file extract. A record with a wrong field count or a null key fails the job.

    Files with one record per line are split across tasks; the others allow multiline values.
    """
    schema = SCHEMAS[table]
    is_multiline = table not in schemas.SINGLE_LINE_TABLES
    df = spark.read.options(
        **_CSV_OPTIONS, **_STRICT_READ_OPTIONS, multiLine=is_multiline
    ).csv(path)
    for name in set(schema) - set(df.columns):
        if name in schemas.EXTRACT_HEADERS:
            df = df.withColumnRenamed(schemas.EXTRACT_HEADERS[name], name)
        elif name in schemas.EXTRACT_OPTIONAL_COLUMNS:
            df = df.withColumn(name, lit(None).cast(schema[name]))
    for name in set(schemas.NON_NULL_COLUMNS.get(table, ())) & set(df.columns):
        not_null_check = assert_true(isnotnull(name), f"{path}: a record has no {name}")
        df = df.filter(not_null_check.isNull())
    return _conform_to_schema(df, schema, path)


def _conform_to_schema(df: DataFrame, schema: Schema, path: str) -> DataFrame:
    actual_types = dict(df.dtypes)
    missing_cols = [name for name in schema if name not in actual_types]
    if missing_cols:
        raise SchemaError(f"{path}: missing column(s) {', '.join(missing_cols)}")
    return df.select(
        *[_cast_column(name, actual_types[name], schema[name]) for name in schema]
    )


def _cast_column(name: str, actual_type: str, expected_type: str) -> Column:
    value = col(name)
    if actual_type == expected_type:
        return value
    if (actual_type, expected_type) == ("timestamp", "timestamp_ntz"):
        epoch = lit("1970-01-01").cast(expected_type)
        return timestamp_add("MICROSECOND", unix_micros(value), epoch).alias(name)
    error_message = concat(
        lit(f"column {name} is not {expected_type}: "), value.cast("string")
    )
    cast_error = when(value.isNotNull(), raise_error(error_message))
    return coalesce(value.try_cast(expected_type), cast_error).alias(name)
