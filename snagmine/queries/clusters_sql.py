"""DuckDB SQL for the queries in `clusters`. Constants ending in ``_CTES`` are shared CTE definitions."""

from snagmine.queries.points_sql import POINT_CTES
from snagmine.queries.text_sql import CLEANING_CTES
from snagmine.queries.tracker_sql import BUG_CTES, FIRST_VALUE_CTES, MERGE_CTES

DISTANCES = "list_transform(centres, lambda c: (x - c[1]) * (x - c[1]) + (y - c[2]) * (y - c[2]))"
NEAREST = "list_position(list_transform(distances, lambda d: d <= least_distance + 1e-9), true)"

CLUSTER_CTES = f"""RECURSIVE {POINT_CTES},
starts AS (
    SELECT [min([x, y])] AS centres FROM points HAVING count(*) > 0
    UNION ALL
    SELECT list_append(centres, first([x, y] ORDER BY gap DESC, x, y))
    FROM (SELECT centres, x, y, list_min({DISTANCES}) AS gap FROM starts, points)
    WHERE len(centres) < 25 AND gap > 0 GROUP BY centres
),
moves AS (
    SELECT 0 AS n_moves, arg_max(centres, len(centres)) AS centres FROM starts
    UNION ALL
    SELECT n_moves + 1, list_transform(centres, lambda centre, i: coalesce(means[i], centre))
    FROM (
        SELECT n_moves, any_value(centres) AS centres, map(list(nearest), list(mean)) AS means
        FROM (
            SELECT n_moves, any_value(centres) AS centres, {NEAREST} AS nearest,
                [sum(x) / count(*), sum(y) / count(*)] AS mean
            FROM (SELECT *, {DISTANCES} AS distances, list_min(distances) AS least_distance FROM moves, points)
            WHERE n_moves < 20 GROUP BY n_moves, nearest
        ) GROUP BY n_moves
    )
),
fitted AS MATERIALIZED (SELECT centres FROM moves WHERE n_moves = 20),
final_centres AS (
    SELECT (generate_subscripts(centres, 1) - 1)::INT AS cluster_id, unnest(centres)[1] AS centre_x,
        unnest(centres)[2] AS centre_y
    FROM fitted
),
assigned AS (
    SELECT id, x, y, {NEAREST} - 1 AS cluster_id, distances[cluster_id + 1] AS squared_distance
    FROM (SELECT *, {DISTANCES} AS distances, list_min(distances) AS least_distance FROM fitted, points)
)"""

REPEATABLE_CENTRES = f"WITH {CLUSTER_CTES} SELECT * FROM final_centres"

ASSIGN_CLUSTERS = f"WITH {CLUSTER_CTES} SELECT * FROM assigned"

CLUSTER_COSTS = f"""WITH {CLUSTER_CTES}
SELECT *, sum(cost) OVER () AS total_cost
FROM (
    SELECT cluster_id, count(id) AS n_bugs, coalesce(sum(squared_distance), 0) AS cost
    FROM final_centres LEFT JOIN assigned USING (cluster_id) GROUP BY cluster_id
)"""

CLUSTER_MEMBERS = f"""WITH {CLUSTER_CTES}
SELECT cluster_id, list(id ORDER BY id) AS ids, count(*) AS n_bugs FROM assigned GROUP BY cluster_id"""

CLUSTER_MEMBER_BLOCKS = f"""WITH {CLUSTER_CTES}
SELECT cluster_id, id >> 20 AS block, list(id ORDER BY id) AS ids FROM assigned GROUP BY ALL"""

REFRESH_CLUSTERS = f"""WITH {CLUSTER_CTES},
later_points AS (
    WITH {MERGE_CTES},
    reports AS (FROM merged_reports),
    history AS (FROM bug_history UNION ALL FROM added_history),
    {FIRST_VALUE_CTES}, {CLEANING_CTES},
    categories AS (
        SELECT id, sum(code) AS code_sum, count(*) - count(code) AS n_uncoded
        FROM firsts LEFT JOIN codes USING (attr, what)
        WHERE attr IN ('product', 'component', 'op_sys', 'version') GROUP BY id
    ),
    hits AS (SELECT id, count(*) AS n FROM occurrences SEMI JOIN frequent USING (term) GROUP BY id)
    SELECT id, coalesce(code_sum, 0)::DOUBLE AS x,
        (if(priority IN ('P1', 'P2', 'P3'), 100, 0) + if(severity IN ('major', 'critical', 'enhancement'), 100, 0)
            + 10 * coalesce(n, 0))::DOUBLE AS y,
        coalesce(n_uncoded, 0)::INT AS n_uncoded
    FROM bugs LEFT JOIN categories USING (id) LEFT JOIN hits USING (id)
),
later AS (
    SELECT id, x, y, n_uncoded, {NEAREST} - 1 AS cluster_id
    FROM (SELECT *, {DISTANCES} AS distances, list_min(distances) AS least_distance
          FROM later_points LEFT JOIN fitted ON true)
)
SELECT id, later.x, later.y, n_uncoded, later.cluster_id, assigned.cluster_id AS cluster_before
FROM later FULL JOIN assigned USING (id)"""

CLUSTER_REPORT = f"""WITH {CLUSTER_CTES}
SELECT id, cluster_id, x, y, count(*) OVER (PARTITION BY cluster_id) AS n_bugs
FROM assigned QUALIFY n_bugs > 1"""

CLUSTER_PROFILES = f"""WITH {CLUSTER_CTES},
products AS (
    SELECT cluster_id, first(product ORDER BY n DESC, product) AS top_product
    FROM (SELECT cluster_id, product, count(*) AS n FROM assigned JOIN bugs USING (id) GROUP BY ALL)
    WHERE product IS NOT NULL GROUP BY cluster_id
),
widespread AS (
    SELECT cluster_id, list(term ORDER BY n DESC, term)[:10] AS terms
    FROM (SELECT cluster_id, term, count(*) AS n FROM assigned JOIN bug_terms USING (id) GROUP BY ALL)
    ANTI JOIN frequent USING (term) GROUP BY cluster_id
)
SELECT cluster_id, count(*) AS n_bugs, top_product, coalesce(terms, []) AS top_terms,
    avg(triage) AS mean_triage
FROM assigned JOIN triaged USING (id) LEFT JOIN products USING (cluster_id)
    LEFT JOIN widespread USING (cluster_id)
GROUP BY ALL"""

SUGGESTED_CLUSTER_COUNT = f"""WITH {BUG_CTES}
SELECT coalesce(sum(n), 0)::BIGINT AS n_bugs, count(*) AS n_products, avg(areas) AS mean_areas,
    coalesce(sum(areas), 0)::BIGINT AS suggested_k
FROM (
    SELECT count(*) AS n, count(DISTINCT component) AS areas
    FROM bugs WHERE product IS NOT NULL AND component IS NOT NULL GROUP BY product
)"""
