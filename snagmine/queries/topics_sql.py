"""DuckDB SQL for the only query in `topics` that does not depend on a stochastic model fit."""

from snagmine.queries.text_sql import CORPUS_CTES

CORPUS_PRIORS = f"""WITH {CORPUS_CTES}
SELECT (SELECT count(*) FROM corpus) AS n_docs, count(DISTINCT term) AS vocab_size, 50 / 5 + 1 AS alpha,
    200 / nullif(vocab_size, 0) + 1 AS beta
FROM occurrences"""
