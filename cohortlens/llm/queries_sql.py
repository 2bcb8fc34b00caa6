"""Independent brute-force DuckDB implementations of the corpus queries expressible in SQL."""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scores QUALIFY rank <= 5
"""

REPEATED_PASSAGE_CUTS = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents
),
places AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place, len(words) AS size
    FROM split
),
windows AS (
    SELECT *, IF(place + 50 <= size, string_agg(word, ' ') OVER ahead, NULL) AS phrase
    FROM places
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
),
judged AS (
    SELECT doc_id, word, place,
           phrase IS NOT NULL AND min(doc_id) OVER (PARTITION BY phrase) < doc_id AS seen_before
    FROM windows
),
covered AS (
    SELECT *,
           bool_or(seen_before) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS cut
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (cut) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT cut), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""
