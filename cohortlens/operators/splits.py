"""Train/test splits, stratified folds and class weights for enrolments."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    concat_ws,
    count,
    count_if,
    lit,
    sort_array,
    try_divide,
    when,
)

from cohortlens.domain import (
    ENROLMENT_KEY,
    SEED,
    TEST_PRESENTATIONS,
    TRAIN_PRESENTATIONS,
)
from cohortlens.functions.encoding import encode_flag, is_at_risk
from cohortlens.functions.sampling import sampling_hash
from cohortlens.operators.joins import join_summary, union_by_name
from cohortlens.operators.running_totals import with_running_totals


class ClassCounts(NamedTuple):
    """Total and positive-class (label 1) row counts."""

    rows: int = 0
    positives: int = 0

    @property
    def has_both(self) -> bool:
        """Whether both classes are present."""
        return 0 < self.positives < self.rows


def count_classes(rows: DataFrame, label_col: str = "target") -> ClassCounts:
    """Count total and positive-class rows."""
    return ClassCounts(*rows.agg(count("*"), count_if(col(label_col) == 1)).first())


def temporal_split(
    rows: DataFrame,
    train: Sequence[str] = TRAIN_PRESENTATIONS,
    test: Sequence[str] = TEST_PRESENTATIONS,
) -> tuple[DataFrame, DataFrame]:
    """Split into earlier (train) and later (test) presentations. A student may appear in both."""
    presentation = col("code_presentation")
    return rows.filter(presentation.isin(*train)), rows.filter(presentation.isin(*test))


def summarize_split(train: DataFrame, test: DataFrame) -> DataFrame:
    """Return the enrolment count, at-risk rate and presentations of the train and test sets."""
    combined_df = union_by_name(
        df.withColumn("side", lit(split))
        for split, df in [("train", train), ("test", test)]
    )
    return combined_df.groupBy("side").agg(
        count("*").alias("enrolments"),
        count_if(is_at_risk()).alias("at_risk"),
        avg(encode_flag(is_at_risk())).alias("at_risk_rate"),
        concat_ws(",", sort_array(collect_set("code_presentation"))).alias(
            "presentations"
        ),
    )


def with_class_weights(train: DataFrame, false_negative_cost: float = 1.5) -> DataFrame:
    """Add ``class_weight`` so the total positive/negative weight ratio is ``false_negative_cost``."""
    is_positive = col("target") == 1
    positive_weight = try_divide(
        count_if(~is_positive) * false_negative_cost, count_if(is_positive)
    )
    weighted_df = join_summary(
        train, train.agg(positive_weight.alias("class_weight")), by=[]
    )
    return weighted_df.withColumn(
        "class_weight", when(is_positive, col("class_weight")).otherwise(1)
    )


def with_stratified_folds(
    train: DataFrame, num_folds: int, seed: int = SEED
) -> DataFrame:
    """Add a stratified ``fold``, assigned round-robin in seeded hash order within each class."""
    numbered_df = with_running_totals(
        train.withColumn("_card", lit(1)),
        ["target"],
        sampling_hash(ENROLMENT_KEY, seed),
        ["_card"],
    )
    return numbered_df.select(
        *train.columns, (col("_card_so_far") % num_folds).cast("int").alias("fold")
    )
