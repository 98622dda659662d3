"""Compare every query expressible in SQL with an independent DuckDB reference query.

All queries also run with broadcast joins disabled. Those without reference SQL must return the same row count as
they do with broadcast joins enabled.
"""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from snagmine.queries.catalog import named_queries
from tests.support import LARGE_DATA_SETTINGS, assert_matches_sql, assert_scalable_plan

QUERIES = named_queries()
STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(
            import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}
QUERY_NAMES_BY_SCENARIO = {
    "messy": list(STATEMENTS),
    "empty": [
        "bug_vectors",
        "classifier_accuracy",
        "cluster_costs",
        "corpus_priors",
        "frequent_itemsets",
        "hash_collisions",
        "stream_archive",
        "stream_word_counts",
        "suggested_cluster_count",
        "top_technical_terms",
    ],
    "no_broadcast": list(QUERIES),
}
CASES = [
    (scenario, name)
    for scenario, names in QUERY_NAMES_BY_SCENARIO.items()
    for name in names
]


@pytest.fixture(scope="module")
def comparisons(request, spark, messy_tables, empty_tables):
    """Yield futures for the selected cases, run concurrently because tables this small leave most cores idle."""
    no_broadcast_session = spark.newSession()
    for key, value in LARGE_DATA_SETTINGS.items():
        no_broadcast_session.conf.set(key, value)

    def check_query(scenario: str, name: str) -> None:
        tables_dir = empty_tables if scenario == "empty" else messy_tables
        result_df = QUERIES[name](
            no_broadcast_session if scenario == "no_broadcast" else spark, tables_dir
        )
        assert_scalable_plan(result_df)
        if name in STATEMENTS:
            assert_matches_sql(result_df, STATEMENTS[name], tables_dir)
        else:
            assert (
                result_df.toArrow().num_rows == QUERIES[name](spark, tables_dir).count()
            )

    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(check_query, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_query_matches_reference(comparisons, case):
    comparisons[case].result()
