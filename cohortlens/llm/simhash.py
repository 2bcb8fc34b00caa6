"""Detect near-duplicate documents using SimHash fingerprints and Golay-code fuzzy keys.

Fingerprints are deduplicated before comparison, so any number of exact duplicates is processed as
a single row. Matching is exact: all fingerprints within the Hamming distance are connected.
"""

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    min_by,
    struct,
)

from cohortlens.llm import golay
from cohortlens.llm.buffers import Words, concat_ranges, split_batches
from cohortlens.llm.columns import unique_column_name, text_or_empty
from cohortlens.llm.components import connected_components
from cohortlens.llm.workers import map_batches
from cohortlens.operators.joins import broadcast_if_small, join_lookup
from cohortlens.runtime.scratch import materialize

SHINGLE_SEED = 42
MAX_DISTANCE = 4
# Buckets up to this size are compared pairwise; larger ones are matched through midpoints.
MAX_PAIRED_BUCKET = 32

# Each fingerprint expands to dozens of keys, so a full file split is too large for one task.
_FINGERPRINTS_PER_TASK = 50_000
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8)) & 1


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` (64 bits as a long) and ``component_id``.

    Fingerprints that differ in at most ``max_distance`` bits are linked, and each connected
    component is labelled with its minimum id. Texts that are null or have no words get fingerprint
    zero and are linked as usual. Ids must be integers, and rows with a null id are dropped.
    Duplicate rows are preserved and other columns are ignored. Empty input gives an empty result.
    """
    texts = docs.select(col(id_col).cast("long"), text_or_empty(text_col)).toDF(
        "id", "text"
    )
    hash_fn = partial(_fingerprint_batches, shingle_words=shingle_words)
    hashed = materialize(
        map_batches(texts.dropna(subset="id"), hash_fn, "id long, fingerprint long")
    )
    fingerprints = materialize(
        hashed.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    )

    components = connected_components(
        fingerprint_links(fingerprints.select("fingerprint"), max_distance)
    )
    roots = join_lookup(
        fingerprints,
        components.withColumnRenamed("node", "fingerprint"),
        ["fingerprint"],
    )
    roots = roots.withColumn("root", coalesce("root", "fingerprint"))
    component_ids = roots.groupBy("root").agg(F.min("first_id").alias("component_id"))
    labelled = join_lookup(roots, component_ids, ["root"]).select(
        "fingerprint", "component_id"
    )
    groups = join_lookup(hashed, labelled, ["fingerprint"])
    return groups.select(col("id").alias(id_col), "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the document with the minimum id in each near-duplicate group, with all its columns.

    Rows with a null id are dropped. If rows share an id, keep one whose text sorts first.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_distance, id_col, text_col)
    id_stats = groups.groupBy(col(id_col).alias("id")).agg(
        bool_and(col(id_col) != col("component_id")).alias("is_copy"),
        count("*").alias("rows"),
    )
    flagged = materialize(id_stats.filter("is_copy OR rows > 1"))
    n_drop_ids, n_repeated_ids = flagged.agg(
        count_if("is_copy"), count_if(~col("is_copy"))
    ).first()
    drop_ids = broadcast_if_small(flagged.filter("is_copy").select("id"), n_drop_ids)
    deduped = docs.filter(docs[id_col].isNotNull()).join(
        drop_ids, docs[id_col] == drop_ids["id"], "anti"
    )
    if not n_repeated_ids:
        return deduped
    row_col = unique_column_name(docs, "row")
    min_text_row = min_by(struct("*"), text_or_empty(text_col)).alias(row_col)
    return deduped.groupBy(id_col).agg(min_text_row).select(f"{row_col}.*")


def compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Compute each text's SimHash: the bits set in more than half of its shingle hashes.

    Shingles are word n-grams with ASCII letters lowercased, and every occurrence is counted. A text
    with fewer than ``shingle_words`` words is treated as a single shingle.
    """
    words = Words.of(pc.ascii_lower(texts))
    widths = np.minimum(words.counts, shingle_words)
    counts = np.where(widths > 0, words.counts - widths + 1, 0)
    shingles = words.phrases(
        concat_ranges(words.bounds[:-1], counts), np.repeat(widths, counts)
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), "<u8"
    )

    # Building a per-text histogram of each hash byte is cheaper than unpacking the bits.
    bin_offsets = np.repeat(np.arange(len(texts)) * 256, counts)
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=len(texts) * 256).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > counts[:, None]
    return np.packbits(majority, axis=1, bitorder="little").view("<u8").ravel()


def fingerprint_links(
    fingerprints: DataFrame,
    max_distance: int,
    max_paired_bucket: int = MAX_PAIRED_BUCKET,
) -> DataFrame:
    """Return verified edges that connect all distinct fingerprints within ``max_distance``."""
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must lie in 0..{MAX_DISTANCE}")
    key_fn = partial(_key_batches, max_distance=max_distance)
    # Use at least two partitions, or Spark would also count, sort and join all keys in one task.
    partitioned = fingerprints.repartition(
        max(fingerprints.count() // _FINGERPRINTS_PER_TASK + 1, 2)
    )
    keys = map_batches(partitioned, key_fn, "key long, fingerprint long")
    buckets = keys.groupBy("key").count().filter("count > 1")
    buckets = buckets.select("key", (col("count") > max_paired_bucket).alias("crowded"))
    # Force a sort-merge join: Spark estimates one key per fingerprint and would broadcast them all.
    members = materialize(join_lookup(keys, buckets.hint("merge"), ["key"], "inner"))

    small_buckets = members.filter("NOT crowded").drop("crowded")
    pairs = small_buckets.join(
        small_buckets.withColumnRenamed("fingerprint", "other"), "key"
    ).drop("key")
    skewed = members.filter("crowded").select("fingerprint").distinct()
    candidates = pairs.filter("fingerprint < other").union(
        _midpoint_links(skewed, max_distance)
    )
    return candidates.filter(expr("bit_count(fingerprint ^ other)") <= max_distance)


def _midpoint_links(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Link fingerprints from oversized buckets at a cost linear in their number.

    Two fingerprints are within ``max_distance`` if and only if they share a midpoint. Every
    fingerprint near a midpoint is linked to a representative at most half that distance from it.
    """
    masks = np.array(golay.bit_flip_masks(64, (max_distance + 1) // 2), np.uint64).view(
        np.int64
    )
    midpoints = fingerprints.withColumn("mask", explode(lit(masks.tolist())))
    midpoints = midpoints.withColumn("point", expr("fingerprint ^ mask"))
    within_radius = midpoints.filter(bit_count("mask") <= max_distance // 2)
    representatives = within_radius.groupBy("point").agg(
        F.min("fingerprint").alias("other")
    )
    # Force a sort-merge join: size estimates ignore the explode, so either side could be broadcast.
    links = join_lookup(
        midpoints, representatives.hint("merge"), ["point"], "inner"
    ).select("fingerprint", "other")
    return links.filter("fingerprint != other")


def _fingerprint_batches(
    batches: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        fingerprints = compute_fingerprints(batch["text"], shingle_words)
        yield pa.record_batch(
            {"id": batch["id"], "fingerprint": fingerprints.view(np.int64)}
        )


def _key_batches(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        row_idx, keys = golay.fuzzy_keys(fingerprints.view(np.uint64), max_distance)
        yield pa.record_batch(
            {"key": keys.view(np.int64), "fingerprint": fingerprints[row_idx]}
        )
