"""DuckDB equivalents of the corpus queries that can be expressed in SQL."""

MAX_INNER_PRODUCT_SQL = """
WITH quantized AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM quantized q JOIN quantized c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 20
"""

# Matches extend word by word from each occurrence of a window's first word, skipping at most two words in total.
BENCHMARK_OVERLAP_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark
    )
), tokens AS (
    SELECT id AS doc_id, unnest(words) AS word, unnest(range(len(words))) AS pos FROM texts WHERE NOT is_item
), windows AS (
    SELECT id AS item_id, words[start : start + 9] AS words
    FROM (SELECT *, unnest(range(1, greatest(len(words) - 8, 2))) AS start FROM texts WHERE is_item AND len(words) > 0)
), grown AS (
    SELECT doc_id, item_id, words, pos AS start, pos AS last, 1 AS n_matched FROM windows JOIN tokens ON word = words[1]
    UNION ALL
    SELECT tried.doc_id, item_id, words, start, min(pos), n_matched + 1
    FROM (SELECT *, unnest(range(last + 1, start + n_matched + 3)) AS next FROM grown) tried
    JOIN tokens ON tokens.doc_id = tried.doc_id AND pos = next AND word = words[n_matched + 1]
    GROUP BY tried.doc_id, item_id, words, start, n_matched
), covered AS (
    SELECT doc_id, item_id, last - start < n_matched AS is_exact, unnest(range(start, last + 1)) AS pos
    FROM grown WHERE n_matched = len(words)
)
SELECT id AS doc_id, n_words, count(DISTINCT pos) FILTER (is_exact) AS n_hit,
    count(DISTINCT item_id) FILTER (is_exact) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR) FILTER (is_exact), ''))
        AS items_sha256,
    n_hit > 0 AS contaminated, count(DISTINCT pos) - n_hit AS n_near
FROM (SELECT id, len(words) AS n_words FROM texts WHERE NOT is_item) LEFT JOIN covered ON doc_id = id
GROUP BY id, n_words
"""
