"""The module catalog, packed into arrays so that modules can be ranked within each request row."""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    collect_list,
    explode,
    explode_outer,
    flatten,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
)

from cohortlens.operators.joins import (
    broadcast_if_small,
    materialize_summary,
    join_lookup,
)

SHELF_SIZE = 512


class Catalog:
    """Modules and their attributes, hashed into buckets (``shelf``) of about ``SHELF_SIZE``.

    A request is joined to each bucket rather than each module, and keeps only its top modules per
    bucket. Request-module pairs are therefore never shuffled or sorted. The buckets are broadcast
    if the catalog's row count is small enough.
    """

    def __init__(self, modules: DataFrame):
        self.modules, self.size = materialize_summary(modules)
        self._shelf_count = max(1, math.ceil(self.size / SHELF_SIZE))

    def summarize(self, rows: DataFrame, codes: str, *aggregates: Column) -> DataFrame:
        """For each distinct row, add aggregates over every ``module`` listed in its ``codes``.

        An unknown code yields a null module, and an empty list yields a single null module.
        """
        modules = self.modules.select("code_module", struct("*").alias("module"))
        exploded = rows.withColumn("code_module", explode_outer(codes))
        joined = join_lookup(exploded, self._sized(modules), ["code_module"])
        return joined.groupBy(*rows.columns).agg(*aggregates)

    def unfold(self, rows: DataFrame) -> DataFrame:
        """Cross join the rows with every ``module``, for results that list the whole catalog."""
        return self._with_shelves(rows).select(
            *rows.columns, explode("shelf").alias("module")
        )

    def shortlist(
        self, requests: DataFrame, score_fn: Callable[[Column], Column]
    ) -> DataFrame:
        """Add each distinct request's ``list_size`` lowest scores as ``picks``, sorted ascending.

        ``score_fn`` maps a module to a struct that sorts best first, or to null to exclude it.
        """

        def take_top_k(scores: Column) -> Column:
            length = least(greatest("list_size", lit(0)), lit(self.size))
            return F.slice(sort_array(scores), 1, length).alias("picks")

        scores = array_compact(transform("shelf", score_fn))
        top_per_bucket = self._with_shelves(requests).select(
            *requests.columns, take_top_k(scores)
        )
        if self._shelf_count == 1:
            return top_per_bucket
        return top_per_bucket.groupBy(*requests.columns).agg(
            take_top_k(flatten(collect_list("picks")))
        )

    def _with_shelves(self, rows: DataFrame) -> DataFrame:
        bucket_id = pmod(F.hash("code_module"), lit(self._shelf_count)).alias(
            "shelf_no"
        )
        buckets = self.modules.groupBy(bucket_id).agg(
            collect_list(struct("*")).alias("shelf")
        )
        bucket_ids = sequence(lit(0), lit(self._shelf_count - 1))
        replicated = rows.withColumn("shelf_no", explode(bucket_ids))
        return join_lookup(replicated, self._sized(buckets), ["shelf_no"])

    def _sized(self, df: DataFrame) -> DataFrame:
        return broadcast_if_small(df, self.size * len(self.modules.columns))
