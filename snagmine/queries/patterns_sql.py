"""DuckDB SQL for the queries in `patterns`. Constants ending in ``_CTES`` are shared CTE definitions."""

from snagmine.queries.text_sql import CORPUS_CTES

FREQUENT_CTES = f"""{CORPUS_CTES},
frequent AS (
    SELECT term, count(*) AS n_bugs, count(*) / (SELECT count(*) FROM corpus) AS support
    FROM bug_terms GROUP BY term HAVING count(*) * 4 >= (SELECT count(*) FROM corpus)
),
frequent_lists AS (
    SELECT id, coalesce(list(term ORDER BY pos) FILTER (term IS NOT NULL), []) AS kept_terms,
        count(term)::INT AS n_frequent
    FROM corpus LEFT JOIN (FROM occurrences SEMI JOIN frequent USING (term)) USING (id) GROUP BY id
)"""

FREQUENT_ITEMSETS = f"""WITH RECURSIVE {FREQUENT_CTES},
items AS (SELECT id, term FROM bug_terms SEMI JOIN frequent USING (term)),
subsets AS (
    SELECT id, term AS itemset, term AS last_term, 1 AS n_items FROM items
    UNION ALL
    SELECT id, itemset || ' ' || term, term, n_items + 1
    FROM subsets JOIN items USING (id) WHERE term > last_term
)
SELECT itemset, n_items, count(*) AS freq FROM subsets GROUP BY itemset, n_items
HAVING count(*) * 4 >= (SELECT count(*) FROM corpus)"""

FREQUENT_TERMS = f"WITH {FREQUENT_CTES} SELECT * FROM frequent"

FREQUENT_TERM_OCCURRENCES = f"WITH {FREQUENT_CTES} SELECT * FROM frequent_lists"

PRODUCT_ITEMSETS = f"""WITH RECURSIVE {CORPUS_CTES},
sized AS (SELECT id, product, count(*) OVER (PARTITION BY product) AS n_bugs FROM bugs WHERE product NOTNULL),
items AS (
    SELECT id, term FROM bug_terms JOIN sized USING (id)
    QUALIFY count(*) OVER (PARTITION BY product, term) >= greatest(5, n_bugs / 4)
),
subsets AS (
    SELECT id, term AS itemset, term AS last_term, 1 AS n_items FROM items
    UNION ALL
    SELECT id, itemset || ' ' || term, term, n_items + 1
    FROM subsets JOIN items USING (id) WHERE term > last_term AND n_items < 3
)
SELECT product, itemset, count(*) AS freq, n_bugs FROM subsets JOIN sized USING (id)
GROUP BY product, itemset, n_bugs HAVING count(*) >= greatest(5, n_bugs / 4)"""
