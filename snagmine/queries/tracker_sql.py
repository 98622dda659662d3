"""DuckDB SQL for the queries in `tracker`. Constants ending in ``_CTES`` are shared CTE definitions."""

ATTRIBUTE_LIST = """'assigned_to', 'cc', 'bug_status', 'priority', 'severity', 'product', 'component',
    'op_sys', 'version', 'short_desc', 'resolution'"""

STORED_TRACKER_CTES = """
reports AS (FROM bug_reports),
history AS (FROM bug_history)"""

# Requires the `reports` and `history` CTEs.
FIRST_VALUE_CTES = f"""
firsts AS (
    SELECT id, attr, changed_at, what FROM history WHERE what IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, attr ORDER BY changed_at NULLS LAST, what) = 1
),
wide AS (PIVOT firsts ON attr IN ({ATTRIBUTE_LIST}) USING max(what) GROUP BY id),
resolved AS (SELECT DISTINCT id FROM reports WHERE current_status = 'RESOLVED'),
bugs AS (FROM resolved LEFT JOIN wide USING (id))"""

BUG_CTES = f"{STORED_TRACKER_CTES}, {FIRST_VALUE_CTES}"

# Adds `outcome`, `id`, `time` and the parsed `record` to a `lines` relation with `file_name` and `raw_line`.
VALIDATED_LINES = f"""
SELECT * EXCLUDE (id_text, time_text),
    CASE WHEN regexp_extract(file_name, '^(.*)[.]json$', 1) NOT IN ('reports', {ATTRIBUTE_LIST})
              THEN 'unknown_file'
         WHEN regexp_full_match(raw_line, '[ \\t]*') THEN 'blank'
         WHEN record IS NULL THEN 'malformed'
         WHEN id IS NULL THEN 'bad_id'
         WHEN time_text IS NOT NULL AND time IS NULL THEN 'bad_time'
         ELSE 'valid' END AS outcome
FROM (
    SELECT *,
        CASE WHEN json_valid(raw_line) AND regexp_matches(raw_line, '^\\s*[{{]') THEN raw_line END AS record,
        record ->> 'id' AS id_text,
        record ->> if(file_name = 'reports.json', 'opening', 'when') AS time_text,
        CASE WHEN regexp_full_match(id_text, '-?[0-9]+') THEN try_cast(id_text AS BIGINT) END AS id,
        CASE WHEN regexp_full_match(time_text, '-?[0-9]+') THEN try_cast(time_text AS BIGINT) END AS time
    FROM lines
)"""

# Requires a `checked` CTE with an `origin` column.
RECORD_CTES = """
valid_reports AS (
    SELECT origin, id, time AS opening, record ->> 'reporter' AS reporter,
        record ->> 'current_status' AS current_status, record ->> 'current_resolution' AS current_resolution
    FROM checked WHERE outcome = 'valid' AND file_name = 'reports.json'
),
valid_history AS (
    SELECT origin, id, replace(file_name, '.json', '') AS attr, time AS changed_at,
        record ->> 'what' AS what, record ->> 'who' AS who
    FROM checked WHERE outcome = 'valid' AND file_name <> 'reports.json'
)"""

DUMP_CTES = f"""
checked AS (WITH lines AS (SELECT line_id AS origin, file_name, raw_line FROM dump_lines) {VALIDATED_LINES}),
{RECORD_CTES}"""

EXPORT_CTES = f"""
lists AS (
    SELECT export_id, file_name,
        CASE WHEN json_valid(file_text) THEN file_text::JSON -> replace(file_name, '.json', '') END AS list
    FROM export_files
),
checked AS (
    WITH lines AS (
        SELECT export_id AS origin, file_name, unnest(list -> '$[*]')::VARCHAR AS raw_line
        FROM lists WHERE json_type(list) = 'ARRAY'
    ) {VALIDATED_LINES}
),
{RECORD_CTES}"""

MERGE_CTES = f"""{DUMP_CTES},
offers AS (
    SELECT * EXCLUDE (origin) FROM valid_reports QUALIFY origin = max(origin) OVER (PARTITION BY id)
),
merged_reports AS (FROM offers UNION ALL FROM bug_reports ANTI JOIN offers USING (id)),
added_history AS (SELECT * EXCLUDE (origin) FROM valid_history EXCEPT FROM bug_history)"""

RESOLVED_REPORTS = "SELECT * FROM bug_reports WHERE current_status = 'RESOLVED'"

FIRST_VALUES = f"WITH {BUG_CTES} SELECT * FROM firsts"

BUG_ATTRIBUTES = f"WITH {BUG_CTES} SELECT * FROM reports LEFT JOIN wide USING (id)"

FIRST_VALUE_DRIFT = f"""WITH {BUG_CTES},
latest AS (
    SELECT id, attr, count(DISTINCT what) AS n_values,
        first(what ORDER BY changed_at DESC NULLS LAST, what DESC) AS last_what
    FROM history JOIN resolved USING (id) WHERE what IS NOT NULL GROUP BY id, attr
)
SELECT attr, count(*) AS n_bugs, count(*) FILTER (n_values > 1) AS n_edited,
    count(*) FILTER (last_what <> what) AS n_differs
FROM latest JOIN firsts USING (id, attr) GROUP BY attr"""

HISTORY_COVERAGE = f"""WITH {BUG_CTES}
SELECT attr, count(*) AS n_rows,
    count(*) - count(DISTINCT (id, changed_at, what, who)) AS n_repeats,
    count(*) - count(what) AS n_null_what,
    count(*) FILTER (id NOT IN (SELECT id FROM reports)) AS n_orphans,
    max(rows_of_bug) AS max_rows_per_bug,
    (SELECT count(*) FROM resolved)
        - count(DISTINCT id) FILTER (what IS NOT NULL AND id IN (FROM resolved)) AS n_resolved_missing
FROM (SELECT *, count(*) OVER (PARTITION BY id, attr) AS rows_of_bug FROM history) GROUP BY attr"""

VALIDATE_DUMP = f"""WITH {DUMP_CTES}
SELECT file_name, outcome, count(*) AS n_lines, count(DISTINCT raw_line) AS n_distinct,
    min(origin) AS first_line_id
FROM checked GROUP BY file_name, outcome"""

MERGE_DUMP_REPORTS = f"""WITH {MERGE_CTES}
SELECT merged.*,
    CASE WHEN stored.id IS NULL THEN 'inserted' WHEN merged IS DISTINCT FROM stored THEN 'updated'
         ELSE 'kept' END AS outcome
FROM merged_reports AS merged LEFT JOIN bug_reports AS stored ON merged.id = stored.id"""

MERGE_DUMP_HISTORY = f"WITH {MERGE_CTES} SELECT * FROM added_history"

BUG_LIFECYCLES = """
WITH steps AS (
    SELECT *, lag(what) OVER (PARTITION BY id, attr ORDER BY changed_at, what) AS previous
    FROM bug_history
    WHERE what IS NOT NULL AND changed_at IS NOT NULL
        AND (attr = 'bug_status' OR attr = 'assigned_to' AND what <> '' AND NOT ends_with(what, '-inbox'))
)
SELECT id, min(changed_at) FILTER (attr = 'bug_status' AND what = 'RESOLVED') AS resolved_at,
    try_cast(resolved_at::HUGEINT - opening AS BIGINT) AS seconds_to_resolve,
    count(*) FILTER (attr = 'bug_status' AND what = 'REOPENED' AND previous IS DISTINCT FROM what) AS n_reopened,
    count(*) FILTER (attr = 'assigned_to' AND previous <> what) AS n_handovers
FROM bug_reports LEFT JOIN steps USING (id) GROUP BY id, opening"""
