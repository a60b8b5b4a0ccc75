from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from blazeline.llm import mixing


def fill(budget, children):
    """Share a budget by weight among (capacity, weight) children, refilling until it is used."""
    got = dict.fromkeys(children, 0.0)
    left, open_ = budget, set(children)
    while left > 1e-6 and open_:
        total = sum(children[c][1] for c in open_)
        shares = {c: left * children[c][1] / total for c in open_}
        left = 0.0
        for c in list(open_):
            taken = min(shares[c], children[c][0] - got[c])
            got[c] += taken
            left += shares[c] - taken
            if got[c] >= children[c][0] - 1e-9:
                open_.discard(c)
    return got


@pytest.mark.parametrize("budget", [10, 900, 4000, 99_999])
def test_budgets_match_refilling_by_hand(spark, budget):
    leaves = {("d1", "en", "a"): 100, ("d1", "en", "b"): 2000, ("d1", None, "a"): 40, ("d2", "en", "a"): 700,
              ("d2", "fr", None): 50, ("d3", "de", "x"): 3}
    weights = {("d2",): 3, ("d1", "en"): 2, ("d1", "en", "b"): 5}

    expected = {(): budget}
    for depth in range(3):
        capacity = defaultdict(int)
        for leaf, held in leaves.items():
            capacity[leaf[:depth + 1]] += held
        for parent in {c[:-1] for c in capacity}:
            expected |= fill(min(expected[parent], sum(leaves.values())),
                             {c: (capacity[c], weights.get(c, 1)) for c in capacity if c[:-1] == parent})
    df = spark.createDataFrame([(*k, v) for k, v in leaves.items()], "domain string, lang string, source string, capacity long")
    for r in mixing.share_budget(df, F.lit(budget), weights).collect():
        assert abs(r.budget - expected[r.domain, r.lang, r.source]) <= 1


def test_selection_reaches_each_budget(spark):
    rows = [(i, "d", "en" if i % 3 else None, f"s{i % 4}" if i < 900 else "small", 5 + i % 11, "x") for i in range(920)]
    docs = spark.createDataFrame([*rows, (7, "d", "en", "s3", 0, None)],
                                 "doc_id long, domain string, lang string, source string, n_tokens long, epoch string")
    docs = docs.drop("epoch")
    chosen = mixing.mix_documents(docs, max_epochs=3).collect()
    again = mixing.mix_documents(docs.repartition(5), max_epochs=3).collect()
    assert sorted(map(str, chosen)) == sorted(map(str, again))
    total = sum(r[4] for r in rows)
    assert total <= sum(r.n_tokens for r in chosen) <= total + 15 * 10
    small = [r for r in chosen if r.source == "small"]
    assert {r.epoch for r in small} == {1, 2, 3} and len(small) == 60
    assert mixing.mix_documents(docs.limit(0)).count() == 0
