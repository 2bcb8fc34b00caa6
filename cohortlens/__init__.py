"""Learning analytics on Spark: engagement scores, early warnings and course recommendations."""

__version__ = "0.1.0"
