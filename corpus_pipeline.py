"""From raw documents to packed training sequences, in five stages.

Each stage is materialized as Parquet on shared storage and read back by the next, so losing an
executor never recomputes an earlier stage. All but the last preserve the ``documents`` schema.

Every stage treats null text as empty, processes long text without truncation, tolerates nulls in
other columns and extra columns of any name, and returns empty output for empty input. Duplicate
rows and rows with a null id get no special handling, except that near-deduplication drops them.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from cohortlens.llm.columns import unique_column_name
from cohortlens.llm.packing import pack_documents
from cohortlens.llm.quality_rules import filter_by_rules
from cohortlens.llm.queries import read_table
from cohortlens.llm.sanitise import sanitise
from cohortlens.llm.simhash import drop_near_duplicates
from cohortlens.llm.substring_dedup import remove_repeated_passages
from cohortlens.llm.tokenizing import BYTE_BPE_FILE, resolve_tokenizer_path
from cohortlens.runtime.scratch import materialize
from cohortlens.runtime.session import build_session


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return filter_by_rules(docs)


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate cluster. Null ids are dropped."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages of 50 or more words found in an earlier document. No rows are dropped."""
    count_cols = (
        unique_column_name(docs, "n_words"),
        unique_column_name(docs, "n_removed"),
    )
    return _recompute_n_chars(
        remove_repeated_passages(docs, window=50, count_cols=count_cols).drop(
            *count_cols
        )
    )


def pii(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII, credentials and the terms that reveal them. No rows are dropped."""
    spans_col = unique_column_name(docs, "spans")
    return _recompute_n_chars(sanitise(docs, spans_col=spans_col).drop(spans_col))


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and split the ids into pieces, each placed in a 1,024-token sequence."""
    packed = pack_documents(
        docs, resolve_tokenizer_path(BYTE_BPE_FILE), capacity=1024, end_id=2
    )
    return packed.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_rules", quality_rules),
    ("simhash_near_dedup", simhash_near_dedup),
    ("substring_dedup", substring_dedup),
    ("pii", pii),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Empty input yields no pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars``, if present, after the text has been modified."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output_dir", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(arguments.output_dir)
