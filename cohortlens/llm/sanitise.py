"""Mask personal identifiers, credentials, and correlated terms that could disclose them.

Implements information-theoretic sanitisation (Sanchez and Batet, 2016), with probabilities
estimated from the corpus. An identifier c has information content IC(c) = -log p(c). A term t
discloses PMI(c; t) = log(p(c, t) / (p(c) p(t))), which equals IC(c) if t never occurs without c.
High-risk terms are generalised to their stem, or redacted if the stem is also too rare.

Only built-in Spark functions are used. Texts without an identifier are never shuffled or modified.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    bit_xor,
    bool_and,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    explode_outer,
    flatten,
    format_string,
    inline,
    inline_outer,
    lit,
    log,
    lower,
    regexp_extract_all,
    regexp_replace,
    repeat,
    sha2,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    upper,
    when,
    xxhash64,
)

from cohortlens.llm.columns import let, unique_column_name, text_or_empty
from cohortlens.llm.identifiers import DEFAULT_DETECTORS, Detector, find_identifiers
from cohortlens.llm.spans import find_match_spans, replace_spans
from cohortlens.operators.joins import join_lookup
from cohortlens.runtime.scratch import materialize

TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, replacement: string>>"


@dataclass(frozen=True)
class DisclosureLimits:
    """Thresholds that determine when a term is a disclosure risk.

    A term is sanitised when it discloses at least the fraction ``threshold`` of an identifier's
    information content. The two must co-occur in at least ``min_texts`` distinct texts; otherwise
    every rare word in a single text, or in its exact duplicates, would be flagged. Terms that are
    part of the identifier, such as the name in an address, do not co-occur by chance and are scored
    even in a single text. A stem is the first ``stem_length`` characters of a term.
    """

    threshold: float = 0.95
    min_texts: int = 3
    stem_length: int = 3


def sanitise(
    docs: DataFrame,
    limits: DisclosureLimits = DisclosureLimits(),
    detectors: Sequence[Detector] = DEFAULT_DETECTORS,
    text_col: str = "text",
    spans_col: str = "spans",
) -> DataFrame:
    """Sanitise each row's text and record the replaced spans of the original in ``spans_col``.

    Each span has ``kind``, ``start``, ``end`` and ``replacement``; spans are ordered by start, then
    by detector. Identifiers are replaced with their kind in brackets, e.g. ``[EMAIL]``. In texts
    containing an identifier, terms that disclose it are ``generalised`` (e.g. ``Spr*``) or
    ``removed``. Null and empty texts are unchanged and have no spans. Duplicate rows all count
    towards the probabilities and produce identical output. An existing ``spans_col`` is
    overwritten; all other columns pass through unchanged, regardless of their contents.
    """
    docs = docs.withColumn(text_col, col(text_col).cast("string")).drop(spans_col)
    found_col, digest_col, risky_col = (
        unique_column_name(docs, name) for name in ("found", "digest", "revealing")
    )
    text = text_or_empty(text_col)
    # Use a generator expression so that downstream filters do not re-run identifier detection.
    scanned = docs.withColumn(
        found_col, explode_outer(array(find_identifiers(text, detectors)))
    )
    clean_docs = scanned.filter(F.size(found_col) == 0).withColumn(
        spans_col, array().cast(SPANS_SCHEMA)
    )
    sensitive_docs = materialize(
        scanned.filter(F.size(found_col) > 0).withColumn(
            digest_col, unhex(sha2(text, 256))
        )
    )

    projected = sensitive_docs.select(digest_col, text, found_col).toDF(
        "digest", "text", "found"
    )
    term_spans = _find_disclosure_spans(
        docs.select(text.alias("text")), projected, limits, len(detectors)
    )
    mask_spans = transform(
        found_col,
        lambda span: span.withField(
            "value", format_string("[%s]", upper(span["kind"]))
        ),
    )
    sorted_spans = sort_array(concat(mask_spans, coalesce(risky_col, array())))
    spans = transform(
        sorted_spans, lambda s: struct(s["kind"], s["start"], s["end"], s["value"])
    )
    annotated = join_lookup(
        sensitive_docs, term_spans.toDF(digest_col, risky_col), [digest_col]
    )
    annotated = annotated.withColumn(spans_col, spans.cast(SPANS_SCHEMA))
    sanitised_text = replace_spans(
        text, col(spans_col), lambda span, _: span["replacement"]
    )
    sanitised_docs = annotated.withColumn(text_col, sanitised_text).drop(
        digest_col, risky_col
    )
    return clean_docs.union(sanitised_docs).drop(found_col)


def _extract_terms(text: Column) -> Column:
    return array_distinct(regexp_extract_all(lower(text), lit(TERM_PATTERN), 0))


def _mask_identifiers() -> Column:
    """Return ``text`` with the identifier spans in ``found`` replaced by spaces."""
    return replace_spans(
        col("text"), col("found"), lambda _, size: repeat(lit(" "), size)
    )


def _find_disclosure_spans(
    corpus: DataFrame, sensitive_docs: DataFrame, limits: DisclosureLimits, rank: int
) -> DataFrame:
    """Return the spans of terms that disclose a text's identifiers, grouped by ``digest``."""
    candidates = materialize(_find_candidate_texts(sensitive_docs, limits))
    pairs = candidates.select(
        "digest", "copies", "entities", explode(_extract_terms("text")).alias("term")
    )
    pairs = pairs.select("digest", "copies", "term", inline("entities"))
    part_pairs = candidates.select(
        "digest", inline("echoes"), lit(True).alias("is_part")
    )
    pairs = pairs.unionByName(part_pairs, allowMissingColumns=True)
    risky_pairs = materialize(_find_risky_pairs(corpus, pairs, limits))
    risky_terms = (
        join_lookup(pairs, risky_pairs, ["entity", "term"], "inner")
        .groupBy("digest", "term")
        .agg(bool_and("stem_is_safe").alias("stem_is_safe"))
    )

    term_spans = let(
        _mask_identifiers(), lambda masked: find_match_spans(masked, TERM_PATTERN)
    )
    matches = candidates.select("digest", inline_outer(term_spans))
    matches = matches.withColumn("term", lower("value")).join(
        risky_terms, ["digest", "term"]
    )
    stem = concat(substring("value", 1, limits.stem_length), lit("*"))
    stem_is_safe = col("stem_is_safe")
    span = struct(
        "start",
        lit(rank).alias("rank"),
        "end",
        when(stem_is_safe, "generalised").otherwise("removed").alias("kind"),
        when(stem_is_safe, stem).otherwise("[REDACTED]").alias("value"),
    )
    return matches.groupBy("digest").agg(collect_list(span))


def _find_candidate_texts(
    sensitive_docs: DataFrame, limits: DisclosureLimits
) -> DataFrame:
    """Return the distinct texts in which a term may disclose an identifier.

    ``entities`` lists the identifiers that occur in at least ``limits.min_texts`` texts. ``echoes``
    pairs each identifier, however rare, with its own terms that appear elsewhere in the text.

    Identifiers that occur in exactly the same texts have the same statistics and are merged into
    one entity. This avoids pairing every term with every entry in a list of thousands of addresses.
    """
    mentions = materialize(_aggregate_mentions(sensitive_docs))
    entities = mentions.groupBy("value").agg(
        bit_xor(xxhash64("digest")).alias("entity"),
        F.sum("copies").alias("entity_docs"),
        count("*").alias("texts"),
    )
    is_frequent = col("texts") >= limits.min_texts
    entity = struct("entity", "entity_docs")
    candidates = join_lookup(mentions, entities, ["value"], "inner").filter(
        is_frequent | (F.size("echoed") > 0)
    )
    part_pairs = transform("echoed", lambda term: entity.withField("term", term))
    entities_by_text = candidates.groupBy("digest").agg(
        F.max("copies").alias("copies"),
        collect_set(when(is_frequent, entity)).alias("entities"),
        flatten(collect_set(part_pairs)).alias("echoes"),
    )
    return sensitive_docs.dropDuplicates(["digest"]).join(entities_by_text, "digest")


def _aggregate_mentions(sensitive_docs: DataFrame) -> DataFrame:
    """Aggregate mentions to one row per distinct text and identifier.

    ``copies`` is the number of rows with that text. ``echoed`` lists the identifier's terms that
    also appear elsewhere in the text.
    """

    def build_mentions(repeated_terms: Column) -> Column:
        def build_mention(value: Column) -> Column:
            terms = _extract_terms(regexp_replace(value, "^[^:]*", ""))
            return struct(
                value.alias("value"),
                array_intersect(terms, repeated_terms).alias("echoed"),
            )

        return transform(array_distinct(identifiers), build_mention)

    identifiers = transform(
        "found", lambda span: concat_ws(":", span["kind"], span["value"])
    )
    identifier_terms = _extract_terms(array_join("found.value", " "))
    repeated_terms = array_intersect(
        _extract_terms(_mask_identifiers()), identifier_terms
    )
    mentions = sensitive_docs.select(
        "digest", inline_outer(let(repeated_terms, build_mentions))
    )
    return mentions.groupBy("digest", "value", "echoed").agg(count("*").alias("copies"))


def _find_risky_pairs(
    corpus: DataFrame, pairs: DataFrame, limits: DisclosureLimits
) -> DataFrame:
    """Return the (``entity``, ``term``) pairs that reach the threshold, flagging safe stems."""
    total_docs = corpus.count()

    def information_content(doc_count_col: str) -> Column:
        return log(total_docs / col(doc_count_col))

    terms = corpus.select(explode(_extract_terms("text")).alias("term")).groupBy("term")
    terms = materialize(terms.agg(count("*").alias("term_docs")))
    terms = terms.withColumn("stem", substring("term", 1, limits.stem_length))
    # A term that is part of an identifier occurs in every document containing that identifier.
    is_part = count("is_part") > 0
    cooccurrences = pairs.groupBy("entity", "entity_docs", "term").agg(
        when(is_part, col("entity_docs"))
        .otherwise(F.sum("copies"))
        .alias("joint_docs"),
        (is_part | (count("*") >= limits.min_texts)).alias("beyond_chance"),
    )
    cooccurrences = join_lookup(
        cooccurrences.filter("beyond_chance"), terms, ["term"], "inner"
    )
    pmi = information_content("entity_docs") + log(col("joint_docs") / col("term_docs"))
    pmi_threshold = limits.threshold * information_content("entity_docs")
    risky_pairs = cooccurrences.filter((pmi >= pmi_threshold) & (pmi > 0))

    # A stem's document frequency is at least that of its most frequent term, and its PMI is
    # bounded above by its own information content.
    stems = terms.groupBy("stem").agg(F.max("term_docs").alias("stem_docs"))
    is_safe = (information_content("stem_docs") < pmi_threshold) & (
        col("stem") != col("term")
    )
    is_safe &= col("stem_docs") > col("term_docs")
    return join_lookup(risky_pairs, stems, ["stem"]).select(
        "entity", "term", is_safe.alias("stem_is_safe")
    )
