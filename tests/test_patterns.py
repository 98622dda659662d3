"""Test frequent itemset mining against brute-force enumeration."""

import math
import random
from collections import Counter
from itertools import combinations

import pytest

from snagmine.operators import patterns
from snagmine.scratch import create_local_df
from tests.support import assert_rows


@pytest.fixture(scope="module")
def bugs():
    rng = random.Random(4)
    vocabularies = {
        "big": ["aa", "ab", "b", "ｚ", "🐞"],
        "small": ["aa", "c", "d", "e", "f", "g"],
        "": ["z"],
        None: ["aa"],
    }
    products = rng.choices(list(vocabularies), [10, 4, 0.3, 1], k=300)
    return [
        (bug_id, product, rng.choices(vocabularies[product], k=rng.randrange(12)))
        for bug_id, product in enumerate(products)
    ]


@pytest.fixture
def corpus(spark, bugs):
    return create_local_df(
        spark, bugs, "id bigint, product string, terms array<string>"
    )


def count_subsets(term_lists: list[list[str]], max_items: int) -> Counter:
    transactions = [sorted(set(terms)) for terms in term_lists]
    return Counter(
        itemset
        for terms in transactions
        for size in range(max_items)
        for itemset in combinations(terms, size + 1)
    )


def test_frequent_itemsets_of_any_size(bugs, corpus):
    counts = count_subsets([terms for *_, terms in bugs], 12)
    expected = [
        (" ".join(itemset), len(itemset), n) for itemset, n in counts.items() if n >= 30
    ]
    assert max(size for _, size, _ in expected) == 5
    assert_rows(patterns.frequent_itemsets(corpus, 0.1), expected)


@pytest.mark.parametrize("max_items", [1, 4])
def test_itemsets_within_each_product(bugs, corpus, max_items):
    expected = []
    for product in ("big", "small", ""):
        term_lists = [terms for _, bug_product, terms in bugs if bug_product == product]
        min_count = max(8, math.ceil(0.2 * len(term_lists)))
        counts = count_subsets(term_lists, max_items)
        expected += [
            (product, " ".join(itemset), n, len(term_lists))
            for itemset, n in counts.items()
            if n >= min_count
        ]
    assert_rows(
        patterns.grouped_itemsets(
            corpus, max_items=max_items, min_support=0.2, min_bugs=8
        ),
        expected,
    )
