"""Queries that run each corpus operator with production settings on a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    concat_ws,
    crc32,
    greatest,
    lower,
    lpad,
    sha2,
    size,
    transform,
    zeroifnull,
)

from cohortlens.llm import packing, pieces, quality_rules, simhash, top_k
from cohortlens.llm.columns import normalize_whitespace, text_or_empty
from cohortlens.llm.identifiers import BASE_DETECTORS
from cohortlens.llm.quality_classifier import fit_quality_model
from cohortlens.llm.sanitise import sanitise
from cohortlens.llm.substring_dedup import remove_repeated_passages
from cohortlens.llm.tokenizing import BYTE_BPE_FILE, resolve_tokenizer_path
from cohortlens.llm.wrappers import extract_main_text

# Dropping a good document costs more than keeping a poor one, so the threshold is below 0.5.
QUALITY_THRESHOLD = 0.3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its connected component.

    Fingerprints use 3-word shingles and are linked if their Hamming distance is at most 2.
    """
    groups = simhash.near_duplicate_groups(
        _read_texts(spark, data_dir), shingle_words=3, max_distance=2
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 other vectors by quantised inner product for each id divisible by 50."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", top_k.quantize(col("embedding")).alias("vector")
    )
    return top_k.top_k_inner_products(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, holding out 20% from training."""
    docs = _read_texts(spark, data_dir)
    labels = read_table(spark, data_dir, "labels")
    held_out = crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0
    scored = fit_quality_model(docs, labels.filter(~held_out)).score(docs)
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII counts by kind, PII span digest, all spans and sanitised text.

    Credentials and sensitive terms appear in the spans but are excluded from the counts and digest.
    """
    kinds = [detector.kind for detector in BASE_DETECTORS]

    def filter_spans(*selected_kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*selected_kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return sanitise(_read_texts(spark, data_dir)).select(
        "doc_id",
        *(size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        col("text").alias("sanitised_text"),
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page, removing site boilerplate."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics, whether it fails a base rule, and whether it is kept."""
    metrics = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    evaluated = quality_rules.evaluate_rules(
        _read_texts(spark, data_dir), report=metrics
    )
    metric_cols = {name: col(name) for name in metrics}
    base_failed = greatest(
        *(rule.rejects(metric_cols) for rule in quality_rules.BASE_RULES)
    )
    passed = col("failed_rule").isNull()
    return evaluated.select(
        "doc_id", *metrics, base_failed.alias("base_failed"), passed.alias("kept")
    )


def repeated_passage_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages that also occur in an earlier document.

    Returns each document's total and removed word counts, and a digest of the remaining text.
    """
    deduplicated = remove_repeated_passages(_read_texts(spark, data_dir), window=50)
    digest = sha2(normalize_whitespace(text_or_empty("text")), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def piece_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token ids and whether they decode to the original text."""
    model = pieces.PieceModel.from_file(
        resolve_tokenizer_path(pieces.PIECE_MODEL_FILE), ranked=True
    )
    encoded = pieces.encode_pieces(_read_texts(spark, data_dir), model)
    return pieces.decode_pieces(encoded, model, text_col="decoded").select(
        "doc_id",
        "ids",
        zeroifnull(array_size("ids")).cast("long").alias("n_tokens"),
        col("decoded").eqNullSafe(col("text")).alias("round_trips"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 1,024-token sequences and return their positions and checksums."""
    docs = _read_texts(spark, data_dir)
    tokenizer_path = resolve_tokenizer_path(BYTE_BPE_FILE)
    chunks = packing.chunk_documents(docs, tokenizer_path, capacity=1024, end_id=2)
    return packing.pack_pieces(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), 1024
    )
