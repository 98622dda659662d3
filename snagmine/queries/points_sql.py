"""DuckDB SQL for the queries in `points`. Constants ending in ``_CTES`` are shared CTE definitions."""

from snagmine.queries.patterns_sql import FREQUENT_CTES

POINT_CTES = f"""{FREQUENT_CTES},
codes AS (
    SELECT DISTINCT attr, what, (dense_rank() OVER (PARTITION BY attr ORDER BY what) - 1)::INT AS code
    FROM history WHERE attr IN ('product', 'component', 'op_sys', 'version') AND what IS NOT NULL
),
metadata AS (
    SELECT id, max(code) FILTER (attr = 'product') AS product_code,
        max(code) FILTER (attr = 'component') AS component_code,
        max(code) FILTER (attr = 'op_sys') AS op_sys_code,
        max(code) FILTER (attr = 'version') AS version_code, coalesce(sum(code), 0)::DOUBLE AS x
    FROM resolved LEFT JOIN (FROM firsts JOIN codes USING (attr, what)) USING (id) GROUP BY id
),
triaged AS (
    SELECT id, if(priority IN ('P1', 'P2', 'P3'), 100, 0) AS priority_score,
        if(severity IN ('major', 'critical', 'enhancement'), 100, 0) AS severity_score,
        priority_score + severity_score AS triage
    FROM bugs
),
points AS MATERIALIZED (
    SELECT id, x, (triage + 10 * n_frequent)::DOUBLE AS y
    FROM metadata JOIN triaged USING (id) JOIN frequent_lists USING (id)
)"""

CATEGORY_CODES = f"WITH {POINT_CTES} SELECT * FROM codes"

TRIAGE_SCORES = f"WITH {POINT_CTES} SELECT * FROM triaged"

METADATA_SCORES = f"WITH {POINT_CTES} SELECT * FROM metadata"

RULE_POINTS = f"WITH {POINT_CTES} SELECT * FROM points"

UNSCALED_SIGNALS = f"""WITH {POINT_CTES}
SELECT id, coalesce(COLUMNS('_code$'), 0), priority_score, severity_score, n_frequent
FROM metadata JOIN triaged USING (id) JOIN frequent_lists USING (id)"""
