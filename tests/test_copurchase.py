"""Shared customers of products against plain counts, with customers who buy everything."""

from __future__ import annotations

from collections import Counter
from itertools import combinations, permutations

import pytest

from kcentric.operators import copurchase as cp
from kcentric.plans import copurchase as jobs
from tests.oracle import assert_same

SCHEMA = "product_id string, customer_id long, quantity long, country string"


def lines(spark, bought):
    """Invoice lines of ``(product, customer, quantity)``."""
    return spark.createDataFrame([(*b, None) for b in bought], SCHEMA)


def test_matches_sql(spark, sf01, odd_dir):
    for folder in (sf01, odd_dir):
        assert_same(jobs.also_bought_products_job(spark, folder), folder, jobs.ALSO_BOUGHT_PRODUCTS_SQL)


@pytest.mark.parametrize("list_products", [1, 7, 10, 60, 256])
def test_a_customer_who_bought_every_product(spark, list_products):
    baskets = {1: range(60), 2: range(0, 60, 3), 3: range(20), 4: [5], 5: [59, 0]}
    bought = [(f"p{p:02}", c, 1) for c, ps in baskets.items() for p in ps]
    plain = Counter()
    for products in baskets.values():
        plain.update(combinations([f"p{p:02}" for p in sorted(products)], 2))
    found = cp.shared_customers(cp.product_customer_pairs(lines(spark, bought + bought)), list_products)
    rows = found.collect()
    assert len(rows) == len(plain) == 60 * 59 / 2
    assert {(r.product_a, r.product_b): r.shared_customers for r in rows} == plain


@pytest.mark.parametrize("list_products", [4, 4096])
def test_no_row_is_made_for_each_pair_of_a_customer(spark, list_products):
    baskets = {c: range(c % 3, 40, 1 + c % 4) for c in range(30)}
    bought = lines(spark, [(f"p{p:02}", c, 1) for c, ps in baskets.items() for p in ps])
    plain = Counter(pair for ps in baskets.values() for pair in permutations([f"p{p:02}" for p in ps], 2))
    found = cp.also_bought_products(bought, 3, list_products)
    best = {}
    for (a, b), n in sorted(plain.items(), key=lambda x: (x[0][0], -x[1], x[0][1])):
        best.setdefault(a, []).append((b, n))
    expected = {(a, i + 1, b, n) for a, others in best.items() for i, (b, n) in enumerate(others[:3])}
    assert {tuple(r)[:4] for r in found.collect()} == expected
    assert "Generate" not in found._jdf.queryExecution().executedPlan().toString()


def test_ties_shares_and_lines_that_do_not_count(spark):
    bought = [("b", 1, 1), ("a", 1, 2), ("c", 1, 1), ("a", 2, 1), ("b", 2, 1), ("a", 3, 1), ("lone", 9, 1),
              ("c", 2, -1), ("c", 3, None), ("c", None, 1), ("b", None, 1)]
    found = cp.also_bought_products(lines(spark, bought), 1).collect()
    assert sorted(map(tuple, found)) == [("a", 1, "b", 2, 2 / 3), ("b", 1, "a", 2, 1.0), ("c", 1, "a", 1, 1.0)]
    with pytest.raises(ValueError):
        cp.also_bought_products(lines(spark, bought), 0)
    assert cp.also_bought_products(lines(spark, bought).limit(0), 3).count() == 0


def test_products_of_segments(spark):
    bought = [("x", 1, 1), ("x", 2, 1), ("y", 1, 1), ("z", 2, 1), ("x", 3, 1), ("z", 3, 1), ("z", 4, 1)]
    segments = spark.createDataFrame([(1, 0), (2, 0), (3, 1)], "customer_id long, center_idx int")
    found = cp.segment_top_products(lines(spark, bought), segments, 2)
    assert sorted(map(tuple, found.collect())) == [
        (0, 1, "x", 2, 2, 1.0), (0, 2, "y", 1, 2, 0.5), (1, 1, "x", 1, 1, 1.0), (1, 2, "z", 1, 1, 1.0)]


def test_segments_and_outliers_share_out_the_customers(spark, sf01):
    from kcentric.plans.clustering import customer_kcenter_segments_job
    from kcentric.plans.popularity import product_popularity_job

    found = jobs.segment_top_products_job(spark, sf01, h=1_000_000).collect()
    outliers = {r.customer_id for r in customer_kcenter_segments_job(spark, sf01).where("is_outlier").collect()}
    assert len(outliers) == 20
    total = Counter()
    for r in found:
        total[r.product_id] += r.popularity
        assert 0 < r.share <= 1
    pairs = cp.product_customer_pairs(jobs.invoice_lines(spark, sf01)).collect()
    kept = Counter(r.product_id for r in pairs if r.customer_id not in outliers)
    assert total == kept
    assert sum(r.popularity for r in product_popularity_job(spark, sf01).collect()) == len(pairs)
