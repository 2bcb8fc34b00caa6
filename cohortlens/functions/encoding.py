"""Encoders for categorical enrolment columns. Strings match exactly; nulls map to the default."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, regexp_extract, when

from cohortlens import domain


def encode_flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def encode_ordinal(
    col_name: str, levels: Mapping[str, int], default: int | None = None
) -> Column:
    """Map a category to its ordinal level, using ``default`` for null and unknown values."""
    cases = [
        when(col(col_name) == category, level) for category, level in levels.items()
    ]
    return coalesce(*cases, lit(default).cast("int"))


def assign_band(value: Column, lower_bounds: Mapping[str, float], below: str) -> Column:
    """Return the name of the highest band with a lower bound <= ``value``, otherwise ``below``."""
    bands = sorted(lower_bounds, key=lower_bounds.get, reverse=True)
    return coalesce(
        *[when(value >= lower_bounds[band], band) for band in bands], lit(below)
    )


def is_success() -> Column:
    """Return whether the enrolment ended in a pass or a distinction."""
    return col("final_result").isin(*domain.SUCCESS_RESULTS)


def is_at_risk() -> Column:
    """Return whether the enrolment ended in failure or withdrawal."""
    return col("final_result").isin(*domain.AT_RISK_RESULTS)


def is_running() -> Column:
    """Return whether the enrolment has no final result yet."""
    return col("final_result").isNull()


def result_level() -> Column:
    """Encode the final result from 0 (withdrawn) to 3 (distinction), or null if unknown."""
    return encode_ordinal("final_result", domain.RESULT_LEVELS)


def education_level() -> Column:
    """Encode prior education from 0 to 4, defaulting to 1."""
    return encode_ordinal("highest_education", domain.EDUCATION_LEVELS, default=1)


def age_level() -> Column:
    """Encode the age band from 0 to 2, defaulting to 0."""
    return encode_ordinal("age_band", domain.AGE_LEVELS, default=0)


def gender_flag() -> Column:
    """Encode gender as 1 for ``M`` and 0 otherwise."""
    return encode_flag(col("gender") == "M")


def disability_flag() -> Column:
    """Encode disability as 1 for ``Y`` and 0 otherwise."""
    return encode_flag(col("disability") == "Y")


def deprivation_share() -> Column:
    """Parse the lower bound of ``imd_band`` as a fraction (``20-30%`` is 0.2); default to 0.5."""
    lower_bound = regexp_extract("imd_band", r"\A *\+?([0-9]{1,9}) *(?:-|\z)", 1)
    return coalesce(lower_bound.try_cast("int") / 100, lit(0.5))
