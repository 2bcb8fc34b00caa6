"""Deduplicate passages across documents, using a count-min sketch as a prefilter.

1. A count-min sketch gives an upper bound on the frequency of each word window. Windows are keyed
   by their *anchor*, the minimum hash of the shorter n-grams they contain. Identical windows have
   identical anchors, so there are no false negatives. Adjacent windows usually share an anchor, so
   a run of about a third of the window length needs only one count and lookup.
2. Only candidate duplicates are grouped, by a 128-bit digest of their words, to find the first
   document containing each. Spark aggregates them map-side, however frequent a passage is.
3. Each candidate window is removed from every document except the first one containing it.

Nothing is broadcast or collected, and the texts are shuffled once.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, collect_set, lit, size, struct

from cohortlens.llm.buffers import (
    Words,
    to_binary_array,
    concat_ranges,
    mix64,
    split_batches,
    to_utf8_buffers,
)
from cohortlens.llm.columns import unique_column_name, text_or_empty, split_words
from cohortlens.llm.count_min import KEYS_PER_BLOCK, filter_probable_duplicates
from cohortlens.llm.workers import map_batches
from cohortlens.runtime.scratch import materialize


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 50,
    id_col: str = "doc_id",
    text_col: str = "text",
    count_cols: tuple[str, str] = ("n_words", "n_removed"),
    keys_per_block: int = KEYS_PER_BLOCK,
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller id.

    Returns the rows with rewritten text, plus the original and removed word counts in
    ``count_cols``. Existing columns with those names are overwritten; all others are preserved.
    Windows are matched against the original text. Whitespace after a removed word is also removed;
    other formatting is preserved. Null, empty and short texts are unchanged, and a text may become
    empty. Ids must be integers. Rows sharing an id are not deduplicated against each other, and
    rows with a null id are excluded from matching and keep their text.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    zero_counts = dict.fromkeys(count_cols, lit(0).cast("long"))
    docs = docs.withColumns({text_col: col(text_col).cast("string"), **zero_counts})
    key_col, runs_col, owned_col = (
        unique_column_name(docs, name) for name in ("key", "runs", "owned")
    )
    keyed = docs.filter(col(id_col).isNotNull()).withColumn(
        key_col, col(id_col).cast("long")
    )

    texts = keyed.select(col(key_col).alias("id"), col(text_col).alias("text"))
    anchor_runs = map_batches(
        texts,
        partial(_anchor_runs, window=window),
        "id long, start int, length int, anchor long",
    )
    candidate_runs = filter_probable_duplicates(
        materialize(anchor_runs), "anchor", keys_per_block
    )
    by_document = candidate_runs.groupBy(col("id").alias(key_col))
    runs_by_doc = by_document.agg(
        collect_set(struct("start", "length")).alias(runs_col)
    )
    docs_with_runs = keyed.join(runs_by_doc, key_col, "left")

    digests = map_batches(
        docs_with_runs.filter(col(runs_col).isNotNull()),
        partial(
            _digest_batches, key=key_col, text=text_col, runs=runs_col, window=window
        ),
        "id long, high long, low long",
    )
    first_occurrences = digests.groupBy("high", "low").agg(F.min("id").alias(key_col))
    retained_digests = first_occurrences.groupBy(key_col).agg(
        collect_list("low").alias(owned_col)
    )

    remove_fn = partial(
        _remove_passages_in_batches,
        text=text_col,
        runs=runs_col,
        owned=owned_col,
        counts=count_cols,
        window=window,
    )
    annotated = docs_with_runs.join(retained_digests, key_col, "left").drop(key_col)
    n_words = size(split_words(text_or_empty(text_col))).cast("long")
    null_id_docs = docs.filter(col(id_col).isNull()).withColumn(count_cols[0], n_words)
    return map_batches(annotated, remove_fn, docs.schema).union(null_id_docs)


def window_anchors(hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the minimum n-gram hash in each window, where n is a third of ``window``."""
    ngram_size = max(1, window // 3)
    ngram_hashes = _sliding_reduce(
        hashes, ngram_size, lambda left, right: mix64(left) + right
    )
    return _sliding_reduce(ngram_hashes, window - ngram_size + 1, np.minimum)


def _sliding_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by repeatedly doubling the covered range."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def _anchor_runs(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield each document's runs of consecutive windows that share an anchor."""
    for batch in split_batches(batches, "text"):
        words = Words.of(batch["text"])
        window_starts = concat_ranges(
            words.bounds[:-1], np.maximum(words.counts - window + 1, 0)
        )
        anchors = window_anchors(words.hashes(), window)[window_starts]
        row_idx = words.owners[window_starts]
        run_starts = np.ones(len(window_starts), bool)
        run_starts[1:] = (anchors[1:] != anchors[:-1]) | (row_idx[1:] != row_idx[:-1])
        run_starts = np.flatnonzero(run_starts)
        yield pa.record_batch(
            {
                "id": batch["id"].take(row_idx[run_starts]),
                "start": (
                    window_starts[run_starts] - words.bounds[row_idx[run_starts]]
                ).astype(np.int32),
                "length": np.diff(run_starts, append=len(window_starts)).astype(
                    np.int32
                ),
                "anchor": mix64(anchors[run_starts]).view(np.int64),
            }
        )


def _hash_candidate_windows(
    words: Words, runs: pa.ListArray, window: int
) -> tuple[np.ndarray, ...]:
    """Return the first word index, row index and two digest halves of each candidate window."""
    row_idx = np.repeat(np.arange(len(runs)), runs.value_lengths().fill_null(0))
    starts, lengths = (field.to_numpy() for field in runs.flatten().flatten())
    # Different texts with the same id share runs, so a run may extend past the shorter text.
    lengths = np.minimum(lengths, words.counts[row_idx] - window + 1 - starts).clip(
        min=0
    )
    window_starts = concat_ranges(words.bounds[row_idx] + starts, lengths)
    digests = b"".join(
        map(xxhash.xxh3_128_digest, words.phrases(window_starts, window))
    )
    return (
        window_starts,
        np.repeat(row_idx, lengths),
        *np.frombuffer(digests, "<i8").reshape(-1, 2).T,
    )


def _digest_batches(
    batches: Iterator[pa.RecordBatch], key: str, text: str, runs: str, window: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, text):
        _, row_idx, high, low = _hash_candidate_windows(
            Words.of(batch[text]), batch[runs], window
        )
        yield pa.record_batch(
            {"id": batch[key].take(row_idx), "high": high, "low": low}
        )


def _remove_passages_in_batches(
    batches: Iterator[pa.RecordBatch],
    text: str,
    runs: str,
    owned: str,
    counts: tuple[str, str],
    window: int,
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, text):
        words = Words.of(batch[text])
        window_starts, row_idx, _, low = _hash_candidate_windows(
            words, batch[runs], window
        )
        is_duplicate = np.ones(len(window_starts), bool)
        bounds = np.searchsorted(row_idx, np.arange(batch.num_rows + 1))
        for row in np.flatnonzero(batch[owned].is_valid()):
            row_windows = slice(bounds[row], bounds[row + 1])
            is_duplicate[row_windows] = ~np.isin(
                low[row_windows], batch[owned][row].values.to_numpy()
            )

        window_ends = np.zeros(len(words.starts), np.int64)
        window_ends[window_starts[is_duplicate]] = window_starts[is_duplicate] + window
        remove_mask = np.maximum.accumulate(window_ends) > np.arange(len(window_ends))
        results = {
            text: _remove_words(batch[text], words, remove_mask),
            counts[0]: words.counts,
            counts[1]: np.bincount(words.owners[remove_mask], minlength=batch.num_rows),
        }
        output_cols = [name for name in batch.schema.names if name not in (runs, owned)]
        yield pa.record_batch(
            {name: results.get(name, batch[name]) for name in output_cols}
        )


def _remove_words(texts: pa.Array, words: Words, remove_mask: np.ndarray) -> pa.Array:
    """Remove the words flagged in ``remove_mask``, along with their trailing whitespace."""
    data, offsets = to_utf8_buffers(texts)
    row_idx = words.owners[remove_mask]
    starts = words.starts[remove_mask]
    next_starts = np.append(words.starts, len(data))[1:][remove_mask]
    lengths = np.minimum(next_starts, offsets[row_idx + 1]) - starts
    output_data = np.delete(data, concat_ranges(starts, lengths))
    offsets[1:] -= np.cumsum(np.bincount(row_idx, lengths, len(texts)).astype(np.int64))
    return pc.if_else(
        texts.is_valid(), to_binary_array(output_data, offsets).cast(texts.type), texts
    )
