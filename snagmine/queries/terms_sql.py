"""DuckDB SQL for the queries in `terms`. Constants ending in ``_CTES`` are shared CTE definitions."""

from snagmine.queries.text_sql import CLEANING_CTES, CORPUS_CTES
from snagmine.queries.tracker_sql import EXPORT_CTES, FIRST_VALUE_CTES, MERGE_CTES

WEIGHT_CTES = f"""{CORPUS_CTES},
vocabulary AS (
    SELECT term, (row_number() OVER (ORDER BY count(*) DESC, term) - 1)::INT AS term_id, count(*) AS n,
        count(DISTINCT id) AS n_bugs
    FROM occurrences GROUP BY term
),
weights AS (
    SELECT id, term, tf,
        (if(tf > 3, 10, 0) + if(length(term) > 7, 100, 0)
            + if(list_contains(string_split(short_desc, ' '), term), 1000, 0)
            + if(list_contains(string_split(resolution, ' '), term), 10000, 0))::DOUBLE AS weight
    FROM bug_terms JOIN bugs USING (id)
)"""

HASH_CTES = f"""{CORPUS_CTES},
hashed AS (SELECT id, term, ('0x' || md5(term)[:8])::BIGINT AS term_hash FROM occurrences)"""

# Requires the `valid_reports` and `valid_history` CTEs.
INGESTED_CORPUS_CTES = f"""
reports AS (FROM valid_reports), history AS (FROM valid_history), {FIRST_VALUE_CTES}, {CLEANING_CTES}"""

TOP_TECHNICAL_TERMS = f"""WITH {WEIGHT_CTES}
SELECT term_id + 1 AS term_rank, term, n, n / (SELECT count(*) FROM occurrences) AS share
FROM vocabulary WHERE term_id < 100"""

VOCABULARY = f"WITH {WEIGHT_CTES} SELECT * FROM vocabulary"

ENCODE_CORPUS = f"""WITH {WEIGHT_CTES}
SELECT id, coalesce(list(term_id ORDER BY pos) FILTER (term_id IS NOT NULL), []) AS term_ids
FROM corpus LEFT JOIN occurrences USING (id) LEFT JOIN vocabulary USING (term) GROUP BY id"""

REFRESH_VOCABULARY = f"""WITH
earlier AS ({VOCABULARY}),
later AS (
    WITH {MERGE_CTES},
    reports AS (FROM merged_reports),
    history AS (FROM bug_history UNION ALL FROM added_history),
    {FIRST_VALUE_CTES}, {CLEANING_CTES}
    SELECT term, count(*) AS n FROM occurrences GROUP BY term
)
SELECT term,
    (row_number() OVER (ORDER BY earlier.term_id NULLS LAST, later.n DESC, term) - 1)::INT AS term_id,
    coalesce(earlier.n, 0) AS n_before, coalesce(later.n, 0) AS n_after
FROM earlier FULL JOIN later USING (term)"""

TERM_WEIGHTS = f"WITH {WEIGHT_CTES} SELECT * FROM weights"

BUG_VECTORS = f"""WITH {WEIGHT_CTES}
SELECT id, (SELECT count(*) FROM vocabulary)::INT AS vector_size,
    coalesce(list(term_id ORDER BY term_id) FILTER (weight > 0), []) AS indices,
    coalesce(list(weight ORDER BY term_id) FILTER (weight > 0), []) AS weights
FROM corpus LEFT JOIN weights USING (id) LEFT JOIN vocabulary USING (term) GROUP BY id"""

DECODE_TERMS = f"""WITH {WEIGHT_CTES}
SELECT id, coalesce(list(term_id ORDER BY weight DESC, term_id) FILTER (weight > 0), []) AS term_ids,
    coalesce(list(term ORDER BY weight DESC, term_id) FILTER (weight > 0), []) AS terms,
    coalesce(list(weight ORDER BY weight DESC, term_id) FILTER (weight > 0), []) AS weights
FROM corpus LEFT JOIN weights USING (id) LEFT JOIN vocabulary USING (term) GROUP BY id"""

TOP_TERMS_BY_PRODUCT = f"""WITH {WEIGHT_CTES}
SELECT product, (row_number() OVER (PARTITION BY product ORDER BY sum(weight) DESC, term))::INT AS term_rank,
    term, sum(weight) AS total_weight, count(*) AS n_bugs
FROM weights JOIN bugs USING (id) WHERE product IS NOT NULL GROUP BY product, term QUALIFY term_rank <= 10"""

EXACT_VOCABULARY_SIZES = f"""WITH {CORPUS_CTES}
SELECT product, count(DISTINCT id) AS n_bugs, count(term) AS n_occurrences, count(DISTINCT term) AS vocab_size
FROM bugs LEFT JOIN occurrences USING (id) WHERE product IS NOT NULL GROUP BY product"""

COMPARE_TRACKER_TERMS = f"""WITH
own AS (WITH {CORPUS_CTES} FROM corpus),
other AS (WITH {EXPORT_CTES}, {INGESTED_CORPUS_CTES} FROM corpus),
held AS (
    SELECT true AS is_own, unnest(list_distinct(terms)) AS term FROM own
    UNION ALL SELECT false, unnest(list_distinct(terms)) FROM other
)
SELECT term, count(*) FILTER (is_own) AS bugs_first, count(*) FILTER (NOT is_own) AS bugs_second,
    bugs_first / (SELECT nullif(count(*), 0) FROM own) AS share_first,
    bugs_second / (SELECT nullif(count(*), 0) FROM other) AS share_second
FROM held GROUP BY term"""

HASHED_TERM_COUNTS = (
    f"WITH {HASH_CTES} SELECT id, term_hash, count(*) AS tf FROM hashed GROUP BY ALL"
)

HASH_COLLISIONS = f"""WITH {HASH_CTES}
SELECT count(DISTINCT term) AS n_terms, count(DISTINCT term_hash) AS n_hashes,
    count(DISTINCT term) FILTER (collides) AS n_colliding_terms,
    count(*) FILTER (collides) AS n_colliding_occurrences,
    count(DISTINCT id) FILTER (collides) AS n_affected_bugs
FROM (SELECT *, count(DISTINCT term) OVER (PARTITION BY term_hash) > 1 AS collides FROM hashed)"""
