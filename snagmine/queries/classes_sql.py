"""DuckDB SQL for the queries in `classes`. Constants ending in ``_CTES`` are shared CTE definitions."""

from snagmine.queries.clusters_sql import CLUSTER_CTES
from snagmine.queries.text_sql import CLEANED_DOCUMENTS, CORPUS_CTES

# Requires a `training` CTE. Fits one model per fold.
MODEL_CTES = """
class_terms AS (
    SELECT fold, label, term, count(*) AS tf FROM training JOIN occurrences USING (id) GROUP BY ALL
),
known_terms AS (SELECT DISTINCT fold, term FROM class_terms),
classes AS (
    SELECT fold, label, ln((n_docs + 1) / sum(n_docs + 1) OVER (PARTITION BY fold)) AS log_prior,
        n_terms + (SELECT count(*) FROM known_terms WHERE known_terms.fold = sizes.fold) AS divisor
    FROM (
        SELECT fold, label, count(*) AS n_docs, sum(len(terms)) AS n_terms
        FROM training JOIN corpus USING (id) GROUP BY fold, label
    ) AS sizes
)"""

# Requires MODEL_CTES and an `unseen` CTE (doc, fold, terms). Scores every document against every class.
PREDICTION_CTES = """
known AS (FROM (SELECT doc, fold, unnest(terms) AS term FROM unseen) SEMI JOIN known_terms USING (fold, term)),
scores AS (
    SELECT doc, label, count(term)::INT AS n_known,
        log_prior + sum(if(term IS NULL, 0, ln((coalesce(tf, 0) + 1) / divisor))) AS score
    FROM unseen LEFT JOIN classes USING (fold) LEFT JOIN known USING (doc, fold)
        LEFT JOIN class_terms USING (fold, label, term)
    GROUP BY doc, label, log_prior
),
predictions AS (
    SELECT doc, n_known, min(label) AS predicted, arg_min(score, label) AS score
    FROM (FROM scores QUALIFY score IS NULL OR score >= max(score) OVER (PARTITION BY doc) - 1e-9)
    GROUP BY doc, n_known
)"""

TRAINED_CTES = f"""{CORPUS_CTES},
training AS (SELECT id, 0 AS fold, problem_class AS label FROM bug_labels), {MODEL_CTES}"""

# Requires a `wanted` CTE with the ids of the bugs to classify by description.
DESCRIPTION_CTES = f"""
unseen AS (
    WITH documents AS (SELECT id AS doc, 0 AS fold, short_desc AS raw_text FROM wanted LEFT JOIN wide USING (id))
    {CLEANED_DOCUMENTS}
),
{PREDICTION_CTES}"""

# Requires a `truths` CTE of ground-truth labels (id, label).
HELD_OUT_CTES = f"""
unseen AS (
    SELECT id AS doc, ((id % 5 + 5) % 5)::INT AS fold, terms FROM corpus SEMI JOIN truths USING (id)
),
training AS (
    SELECT id, other.fold, label FROM truths JOIN unseen ON id = doc, range(5) AS other(fold)
    WHERE other.fold <> unseen.fold
),
{MODEL_CTES}, {PREDICTION_CTES},
held_out AS (SELECT id, fold, label, predicted FROM unseen JOIN predictions USING (doc) JOIN truths ON id = doc)"""

LABELLED_CTES = f"{CORPUS_CTES}, truths AS (SELECT id, problem_class AS label FROM bug_labels), {HELD_OUT_CTES}"

# Requires a `history` CTE.
ASSIGNEE_CTES = """
truths AS (
    SELECT id, first(what ORDER BY changed_at DESC NULLS LAST, what DESC) AS label
    FROM history WHERE attr = 'assigned_to' AND what IS NOT NULL
    GROUP BY id HAVING label <> '' AND label NOT LIKE '%-inbox'
)"""

# Requires a `held_out` CTE.
FOLD_ACCURACY = """
SELECT fold, count(*) AS n, count(*) FILTER (predicted = label) AS n_correct, n_correct / n AS accuracy,
    count(*) FILTER (guess = label) / n AS baseline_accuracy
FROM held_out LEFT JOIN (
    SELECT fold, first(label ORDER BY log_prior DESC, label) AS guess FROM classes GROUP BY fold
) USING (fold)
GROUP BY fold"""

TRAIN_CLASSIFIER = f"""WITH {TRAINED_CTES}
SELECT label AS problem_class, term, tf, ln((tf + 1) / divisor) AS log_likelihood, log_prior,
    ln(1 / divisor) AS log_unseen
FROM class_terms JOIN classes USING (fold, label)"""

CLASSIFY_UNLABELLED_BUGS = f"""WITH {TRAINED_CTES},
wanted AS (SELECT id FROM reports ANTI JOIN bug_labels USING (id)), {DESCRIPTION_CTES}
SELECT doc AS id, n_known, predicted, score FROM predictions"""

CLASSIFY_HELD_OUT_BUGS = f"""WITH {LABELLED_CTES}
SELECT id, fold, label AS problem_class, predicted FROM held_out"""

CLASSIFIER_ACCURACY = f"WITH {LABELLED_CTES} {FOLD_ACCURACY}"

CLUSTER_CONFUSION = f"""WITH {CLUSTER_CTES},
truths AS MATERIALIZED (SELECT id, cluster_id AS label FROM assigned), {HELD_OUT_CTES}
SELECT label AS cluster_id, coalesce(predicted, -1) AS predicted, count(*) AS n,
    count(*) / sum(count(*)) OVER (PARTITION BY label) AS share
FROM held_out GROUP BY label, held_out.predicted"""

RECOMMEND_ASSIGNEE = f"""WITH {CORPUS_CTES}, {ASSIGNEE_CTES},
training AS (SELECT *, 0 AS fold FROM truths), {MODEL_CTES},
wanted AS (SELECT id FROM reports WHERE current_status IN ('UNCONFIRMED', 'NEW', 'ASSIGNED', 'REOPENED')),
{DESCRIPTION_CTES}
SELECT doc AS id, predicted AS assignee, score FROM predictions"""

ASSIGNEE_ACCURACY = (
    f"WITH {CORPUS_CTES}, {ASSIGNEE_CTES}, {HELD_OUT_CTES} {FOLD_ACCURACY}"
)
