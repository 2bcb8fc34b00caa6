"""Source table profiling and checks for rows the jobs silently drop, default or fail to join."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnull,
    length,
    lit,
    struct,
    when,
    zeroifnull,
)

from cohortlens.domain import COURSE_KEY, ENROLMENT_KEY
from cohortlens.functions.encoding import is_at_risk, result_level
from cohortlens.functions.numeric import nan_to_null
from cohortlens.functions.weeks import in_course_weeks
from cohortlens.operators.joins import join_lookup, union_by_name
from cohortlens.runtime.scratch import materialize


def build_dataset_overview(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Report row and column counts per table, plus enrolment outcome, module and student counts."""

    def aggregate_measures(name: str, agg_exprs: dict[str, Column]) -> DataFrame:
        totals = tables[name].agg(
            *[expr.alias(measure) for measure, expr in agg_exprs.items()]
        )
        unpivoted = totals.unpivot([], list(agg_exprs), "measure", "amount")
        return unpivoted.select("measure", lit(name).alias("item"), "amount")

    table_sizes = [
        aggregate_measures(name, {"rows": count("*"), "columns": lit(len(df.columns))})
        for name, df in tables.items()
    ]
    enrolment_measures = {
        "modules": count_distinct("code_module"),
        "students": count_distinct("id_student"),
        "at_risk": count_if(is_at_risk()),
    }
    outcome_counts = (
        tables["student_info"]
        .dropna(subset="final_result")
        .groupBy(col("final_result").alias("item"))
        .agg(lit("outcome").alias("measure"), count("*").alias("amount"))
    )
    return union_by_name(
        [
            *table_sizes,
            aggregate_measures("student_info", enrolment_measures),
            outcome_counts,
        ]
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null and exact distinct counts and total string length for every column."""

    def describe_column(name: str, data_type: str) -> Column:
        total_length = coalesce(F.sum(length(name)), lit(0))
        return struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            count_if(isnull(name)).alias("null_count"),
            count_distinct(name).alias("distinct_count"),
            (total_length if data_type == "string" else lit(None))
            .cast("bigint")
            .alias("total_length"),
        )

    def describe_table(name: str, df: DataFrame) -> DataFrame:
        column_stats = array(*[describe_column(*column) for column in df.dtypes])
        table_stats = df.agg(column_stats.alias("columns"))
        return table_stats.select(lit(name).alias("table_name"), inline("columns"))

    return union_by_name(describe_table(name, df) for name, df in tables.items())


def build_validation_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per data quality check, with checked and flagged row counts.

    Clicks and submissions are pre-aggregated by join key to avoid skew from hot keys.
    """
    clicks = tables["student_vle"]
    enrolments = tables["student_info"]
    in_weeks = in_course_weeks("date_clicked")
    row_count = col("rows")

    site_counts = _count_rows(tables["vle"], ["id_site"])
    clicks_by_site = _count_rows(clicks, ["id_site"])
    clicks_by_enrolment = materialize(
        _count_rows(clicks, ENROLMENT_KEY, click_outside_weeks=~in_weeks)
    )
    submissions_by_assessment = _count_rows(
        tables["student_assessment"],
        ["id_assessment"],
        submission_no_day=isnull("date_submitted"),
        submission_no_score=nan_to_null("score").isNull(),
    )
    enrolment_checks = enrolments.select(
        *ENROLMENT_KEY,
        lit(1).alias("rows"),
        when(result_level().isNull(), 1).alias("enrolment_no_outcome"),
    )
    for lookup_df, key, check_name in [
        (tables["courses"], COURSE_KEY, "enrolment_unknown_course"),
        (clicks_by_enrolment, ENROLMENT_KEY, "enrolment_no_clicks"),
        (tables["student_registration"], ENROLMENT_KEY, "enrolment_no_registration"),
    ]:
        enrolment_checks = _flag_unmatched(enrolment_checks, lookup_df, key, check_name)

    check_results = [
        site_counts.withColumn("site_repeated", when(row_count > 1, row_count)),
        _flag_unmatched(clicks_by_site, site_counts, ["id_site"], "click_unknown_site"),
        _flag_unmatched(
            clicks_by_enrolment, enrolments, ENROLMENT_KEY, "click_unknown_enrolment"
        ),
        _flag_unmatched(
            submissions_by_assessment,
            tables["assessments"],
            ["id_assessment"],
            "submission_unknown_assessment",
        ),
        enrolment_checks,
    ]
    return union_by_name(
        _sum_checks(df.drop(*ENROLMENT_KEY, "id_site", "id_assessment"))
        for df in check_results
    )


def _count_rows(df: DataFrame, key: Sequence[str], **checks: Column) -> DataFrame:
    """Count the total ``rows`` per key and the rows that match each check's condition."""
    check_counts = [
        count_if(condition).alias(name) for name, condition in checks.items()
    ]
    return df.groupBy(*key).agg(count("*").alias("rows"), *check_counts)


def _flag_unmatched(
    counts_df: DataFrame, lookup_df: DataFrame, key: Sequence[str], check_name: str
) -> DataFrame:
    """Add a check counting rows with no match in ``lookup_df``, which must be unique on ``key``."""
    lookup_keys = lookup_df.select(*key, lit(True).alias(check_name))
    return join_lookup(counts_df, lookup_keys, key).withColumn(
        check_name, when(isnull(check_name), col("rows"))
    )


def _sum_checks(counts_df: DataFrame) -> DataFrame:
    totals = counts_df.agg(
        *[zeroifnull(F.sum(name)).alias(name) for name in counts_df.columns]
    )
    report = totals.unpivot("rows", None, "check_name", "flagged_rows")
    return report.select(
        "check_name", col("rows").alias("checked_rows"), "flagged_rows"
    )
