"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library depends on this package. Its code is pickled by value with each task,
so executors need its third-party dependencies but not the library itself.
"""

from cohortlens.runtime.arrow import register_pickle_by_value

register_pickle_by_value(__name__)
