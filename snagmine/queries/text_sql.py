"""DuckDB SQL for the queries in `text`. Constants ending in ``_CTES`` are shared CTE definitions."""

from snagmine.queries.tracker_sql import BUG_CTES

# DuckDB lowercases one character at a time, so handle the dotted capital I and the final sigma first.
NORMALIZED_TEXT = r"""translate(
    lower(regexp_replace(replace(raw_text, 'İ', 'i' || chr(775)), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')),
    '!"#()*+,;=?[]`{|}', '')"""

TOKEN_LIST = rf"""list_filter(
    list_transform(
        regexp_split_to_array({NORMALIZED_TEXT}, '[ \t\n\r]'),
        lambda piece: regexp_replace(regexp_replace(piece, '-?~?:?\.?$', ''), '^\.?:?~?-?', '')),
    lambda piece: length(piece) > 1)"""

NOISE_KIND = r"""CASE
    WHEN token SIMILAR TO '\d{4}-\d{4}-\d{4}' THEN 'ticket'
    WHEN token SIMILAR TO '\w+@[\w.]+' THEN 'email'
    WHEN token SIMILAR TO '(\d{1,3}[\x20-\x2E]){2}\d{4,10}' THEN 'phone'
    WHEN token SIMILAR TO '\d{10}' THEN 'number'
    WHEN token SIMILAR TO '(0?[1-9]|1[0-2])[-/](0?[1-9]|[12]\d|3[01])[-/.](\d\d){1,2}' THEN 'date'
    WHEN token SIMILAR TO '(0[1-9]|[12]\d)(:\d\d){2}' THEN 'time'
    WHEN token SIMILAR TO '\d\d?:\d\d' THEN 'short_time'
    WHEN token SIMILAR TO '(0[1-9]|[12]\d)(:\d\d){2}.\d{3}' THEN 'long_time'
    WHEN token SIMILAR TO '\.{3,}|>{3,}|-{3,}' THEN 'run'
    WHEN token SIMILAR TO '<.+>' THEN 'tag'
    WHEN token SIMILAR TO '\w*(ed|ly|ing)' THEN 'inflected'
    WHEN token SIMILAR TO '(http|ftp).*' THEN 'link' END"""

# Replaces `raw_text` with `terms` in a `documents` relation whose remaining columns form a unique key.
CLEANED_DOCUMENTS = f"""
SELECT * EXCLUDE (pos, token, kept), coalesce(list(token ORDER BY pos) FILTER (kept), []) AS terms
FROM (
    SELECT *, token IS NOT NULL AND {NOISE_KIND} IS NULL AND token NOT IN (FROM dictionary_words) AS kept
    FROM (
        SELECT * EXCLUDE (tokens), generate_subscripts(tokens, 1) AS pos, unnest(tokens) AS token
        FROM (SELECT * EXCLUDE (raw_text), list_append({TOKEN_LIST}, NULL) AS tokens FROM documents)
    )
) GROUP BY ALL"""

# Requires the `bugs` CTE.
CLEANING_CTES = f"""
texts AS (
    SELECT id, coalesce(nullif(concat_ws(' ', short_desc, resolution), ''), 'no history') AS raw_text
    FROM bugs
),
corpus AS (WITH documents AS (FROM texts) {CLEANED_DOCUMENTS}),
occurrences AS (SELECT id, generate_subscripts(terms, 1) - 1 AS pos, unnest(terms) AS term FROM corpus),
bug_terms AS (SELECT id, term, count(*) AS tf FROM occurrences GROUP BY id, term)"""

CORPUS_CTES = f"{BUG_CTES}, {CLEANING_CTES}"

TOKEN_CTES = f"""{CORPUS_CTES},
tokens AS (
    SELECT id, (generate_subscripts(list, 1) - 1)::INT AS pos, unnest(list) AS token
    FROM (SELECT id, {TOKEN_LIST} AS list FROM texts)
)"""

BUG_TEXT = f"WITH {CORPUS_CTES} SELECT id, raw_text, {NORMALIZED_TEXT} AS normal_text FROM texts"

BUG_TOKENS = f"WITH {TOKEN_CTES} SELECT * FROM tokens"

NOISE_TOKENS = f"""WITH {TOKEN_CTES}
SELECT token, {NOISE_KIND} AS kind, count(*) AS n FROM tokens WHERE kind IS NOT NULL GROUP BY token"""

BUG_CORPUS = f"WITH {CORPUS_CTES} SELECT * FROM corpus"

CORPUS_WITHOUT_STOP_WORDS = f"""WITH {CORPUS_CTES}
SELECT id, coalesce(list(term ORDER BY pos) FILTER (pos IS NOT NULL AND NOT stopped), []) AS terms,
    (count(*) FILTER (stopped))::INT AS n_removed
FROM corpus LEFT JOIN (SELECT *, term IN (FROM stop_words) AS stopped FROM occurrences) USING (id)
GROUP BY id"""

CLEANING_LOSSES = f"""WITH {TOKEN_CTES},
outcomes AS (
    SELECT *, if(token IN (FROM dictionary_words), 'dictionary', coalesce({NOISE_KIND}, 'kept')) AS outcome
    FROM tokens
)
SELECT outcome, count(*) AS n_tokens, count(DISTINCT token) AS n_distinct, count(DISTINCT id) AS n_bugs,
    count(*) / (SELECT count(*) FROM tokens) AS share
FROM outcomes GROUP BY outcome"""
