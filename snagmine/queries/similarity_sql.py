"""DuckDB SQL for the queries in `similarity`. Constants ending in ``_CTES`` are shared CTE definitions."""

from snagmine.queries.text_sql import CLEANED_DOCUMENTS, CORPUS_CTES
from snagmine.queries.tracker_sql import VALIDATED_LINES

TEMPLATE_CTES = f"""
templates AS (
    WITH documents AS (SELECT template_id, template_text AS raw_text FROM bug_templates) {CLEANED_DOCUMENTS}
),
template_terms AS (
    SELECT template_id, generate_subscripts(terms, 1) - 1 AS template_pos, unnest(terms) AS term
    FROM templates
),
template_vectors AS (
    SELECT template_id, term, count(*) AS template_tf,
        sum(count(*) * count(*)) OVER (PARTITION BY template_id) AS template_norm2
    FROM template_terms GROUP BY template_id, term
)"""

BUG_VECTOR_CTES = f"""{CORPUS_CTES},
count_vectors AS (SELECT *, sum(tf * tf) OVER (PARTITION BY id) AS norm2 FROM bug_terms)"""

MESSAGE_CTES = f"""
messages AS (SELECT msg_partition, msg_offset, sent_at, msg_value FROM bug_messages WHERE topic = 'bugs'),
arrivals AS (
    SELECT msg_partition, msg_offset, id, sent_at, time AS changed_at, record ->> 'what' AS what
    FROM (WITH lines AS (SELECT *, 'short_desc.json' AS file_name, msg_value AS raw_line FROM messages)
        {VALIDATED_LINES})
    WHERE outcome = 'valid'
),
arrival_corpus AS (
    WITH documents AS (SELECT msg_partition, msg_offset, id, sent_at, what AS raw_text FROM arrivals)
    {CLEANED_DOCUMENTS}
),
arrival_terms AS (
    SELECT *, sum(n * n) OVER (PARTITION BY msg_partition, msg_offset) AS arrival_norm2
    FROM (
        SELECT *, count(*) AS n FROM (SELECT * EXCLUDE (terms), unnest(terms) AS term FROM arrival_corpus)
        GROUP BY ALL
    )
)"""

TEMPLATE_MATCHES = f"""WITH {BUG_VECTOR_CTES}, {TEMPLATE_CTES}
SELECT id, template_id, sum(tf * template_tf)::BIGINT AS dot, sqrt(norm2 + template_norm2) AS joint_norm,
    dot / sqrt(norm2 * template_norm2) AS cosine
FROM count_vectors JOIN template_vectors USING (term) GROUP BY id, template_id, norm2, template_norm2"""

TEMPLATE_COVERAGE = f"""WITH {TEMPLATE_CTES},
pairs AS (SELECT *, cosine >= max(cosine) OVER (PARTITION BY id) - 1e-9 AS is_best FROM ({TEMPLATE_MATCHES}))
SELECT template_id, len(terms)::INT AS n_terms, count(id) AS n_matched, count(*) FILTER (is_best) AS n_best,
    max(cosine) AS cosine
FROM templates LEFT JOIN pairs USING (template_id) GROUP BY template_id, terms"""

TEMPLATE_COMMON_RUNS = f"""WITH RECURSIVE {CORPUS_CTES}, {TEMPLATE_CTES},
matches AS MATERIALIZED (FROM occurrences JOIN template_terms USING (term)),
runs AS (
    SELECT id, template_id, 1 AS run_length, pos::INT AS bug_pos, template_pos::INT AS template_pos,
        [term] AS run_terms
    FROM matches
    UNION ALL
    SELECT id, template_id, run_length + 1, bug_pos, runs.template_pos, list_append(run_terms, term)
    FROM runs JOIN matches USING (id, template_id)
    WHERE pos = bug_pos + run_length AND matches.template_pos = runs.template_pos + run_length
)
SELECT * FROM runs WHERE run_length > 1
QUALIFY row_number() OVER (PARTITION BY id, template_id ORDER BY run_length DESC, bug_pos, template_pos) = 1"""

DISCOVER_TEMPLATES = f"""WITH RECURSIVE {CORPUS_CTES}, {TEMPLATE_CTES},
placed AS MATERIALIZED (SELECT id, pos, term FROM occurrences),
grown AS (
    SELECT id, pos + 1 AS next, 1 AS n_terms, term AS key_words, NULL::BIGINT AS n_bugs FROM placed
    UNION ALL
    SELECT grown.id, next + 1, n_terms + 1, key_words || ' ' || term AS longer,
        count(DISTINCT grown.id) OVER (PARTITION BY longer) AS n
    FROM grown JOIN placed ON placed.id = grown.id AND pos = next QUALIFY n >= 5
),
frequent AS (SELECT DISTINCT key_words, n_terms, n_bugs FROM grown WHERE n_terms >= 3),
absorbed AS (
    SELECT unnest([regexp_replace(key_words, '^[^ ]+ ', ''), regexp_replace(key_words, ' [^ ]+$', '')]) AS key_words,
        n_bugs
    FROM frequent
)
SELECT key_words, n_terms, n_bugs, min(template_id) AS template_id
FROM frequent ANTI JOIN absorbed USING (key_words, n_bugs)
LEFT JOIN templates ON contains(' ' || array_to_string(terms, ' ') || ' ', ' ' || key_words || ' ')
GROUP BY key_words, n_terms, n_bugs"""

# Best-matching resolved bugs for each message, including ties. Compares all pairs that share a term.
BEST_RESOLVED_BUGS = f"""WITH {BUG_VECTOR_CTES}, {MESSAGE_CTES},
pairs AS (
    SELECT msg_partition, msg_offset, arrival_terms.id, count_vectors.id AS resolved_id,
        sum(n * tf) / sqrt(any_value(norm2) * any_value(arrival_norm2)) AS cosine
    FROM arrival_terms JOIN count_vectors USING (term) WHERE arrival_terms.id <> count_vectors.id GROUP BY ALL
)
SELECT * FROM pairs WHERE cosine >= 0.8 - 1e-9
QUALIFY cosine >= max(cosine) OVER (PARTITION BY msg_partition, msg_offset) - 1e-9"""

# Same as BEST_RESOLVED_BUGS, but for open bugs instead of messages.
BEST_DUPLICATES = f"""WITH {BUG_VECTOR_CTES},
documents AS (
    SELECT id AS open_id, short_desc AS raw_text FROM reports JOIN wide USING (id)
    WHERE current_status IN ('UNCONFIRMED', 'NEW', 'ASSIGNED', 'REOPENED')
),
open_terms AS (
    SELECT open_id, term, count(*) AS n, sum(count(*) * count(*)) OVER (PARTITION BY open_id) AS open_norm2
    FROM (SELECT open_id, unnest(terms) AS term FROM ({CLEANED_DOCUMENTS})) GROUP BY open_id, term
),
pairs AS (
    SELECT open_id, id AS resolved_id, sum(n * tf) / sqrt(any_value(norm2) * any_value(open_norm2)) AS cosine
    FROM open_terms JOIN count_vectors USING (term) GROUP BY ALL
)
SELECT * FROM pairs WHERE cosine >= 0.8 - 1e-9 QUALIFY cosine >= max(cosine) OVER (PARTITION BY open_id) - 1e-9"""
