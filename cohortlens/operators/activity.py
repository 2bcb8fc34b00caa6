"""Enrich clicks and submissions from the site and assessment tables."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, collect_set, lit, size

from cohortlens.domain import COURSE_KEY, ENROLMENT_KEY
from cohortlens.functions.bitsets import (
    WORD_BITS,
    bitset_agg,
    decode_bitset,
    bitset_size,
)
from cohortlens.functions.numeric import nan_to_null
from cohortlens.operators.joins import broadcast_if_small, join_lookup


@dataclass(frozen=True)
class TypedClicks:
    """Click ``rows`` enriched with their site's activity type, and two aggregate expressions.

    ``type_count`` is the number of distinct types in a group and ``type_names`` lists them.
    """

    rows: DataFrame
    type_count: Column
    type_names: Column


def with_activity_types(clicks: DataFrame, sites: DataFrame) -> TypedClicks:
    """Look up the activity type of each click.

    Sites are deduplicated by taking the maximum type, so the join never fans out. Clicks on
    unknown or untyped sites are kept with a null type.

    Up to 64 types are aggregated as a single-word bitset, and more as sets of names. The sites are
    broadcast if their row count is small enough; otherwise the join splits skewed site keys.
    """
    typed_sites = sites.filter(col("activity_type").isNotNull())
    sites_per_type = dict(
        typed_sites.groupBy("activity_type").count().take(WORD_BITS + 1)
    )
    type_names = sorted(sites_per_type) if len(sites_per_type) <= WORD_BITS else None
    site_count = (
        typed_sites.count() if type_names is None else sum(sites_per_type.values())
    )

    def join_site_types(activity: Column) -> DataFrame:
        site_types = typed_sites.groupBy("id_site").agg(
            F.max(activity).alias("activity")
        )
        return join_lookup(
            clicks, broadcast_if_small(site_types, 2 * site_count), ["id_site"]
        )

    if type_names is None:
        type_set = collect_set("activity")
        return TypedClicks(
            join_site_types(col("activity_type")),
            size(type_set).cast("bigint"),
            type_set,
        )

    sorted_types = lit(type_names).cast("array<string>")
    type_index = (array_position(sorted_types, col("activity_type")) - 1).cast("int")
    type_set = bitset_agg(col("activity"))
    return TypedClicks(
        join_site_types(type_index),
        bitset_size(type_set),
        decode_bitset(type_set, type_names),
    )


def course_submissions(submissions: DataFrame, assessments: DataFrame) -> DataFrame:
    """Return submissions keyed by enrolment, with ``lead_time`` in days before any deadline.

    Submissions to unknown assessments belong to no course and are dropped. NaN scores become null.
    """
    details = assessments.select(
        "id_assessment", *COURSE_KEY, "assessment_type", "date_due"
    )
    return submissions.join(details, "id_assessment").select(
        *ENROLMENT_KEY,
        "assessment_type",
        "date_submitted",
        nan_to_null("score").alias("score"),
        (col("date_due").cast("long") - col("date_submitted")).alias("lead_time"),
    )
