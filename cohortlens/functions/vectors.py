"""Low-dimensional vectors, represented as structs with one numeric field per dimension."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import sqrt, when

from cohortlens.functions.numeric import sum_columns

# Vectors with a smaller norm are treated as zero, so their cosine similarity is always 0.
MIN_NORM = 1e-9


def dot(left: Column, right: Column, fields: Sequence[str]) -> Column:
    """Return the dot product of two vectors."""
    return sum_columns(left[field] * right[field] for field in fields)


def inverse_norm(vector: Column, fields: Sequence[str]) -> Column:
    """Return the reciprocal of the L2 norm, or 0 if the norm is below ``MIN_NORM``."""
    norm = sqrt(dot(vector, vector, fields))
    return when(norm >= MIN_NORM, 1.0 / norm).otherwise(0.0)
