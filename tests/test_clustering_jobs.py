"""Whole clustering and estimation jobs against plain versions over the same rows."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest
from kcentric.plans import clustering as jobs
from kcentric.plans import popularity
from kcentric.sources.tables import invoice_lines, point_sets

K, Z, SHARDS = 4, 30, 3


def rows_of(spark, folder, dataset):
    return [(r.point_id, r.coords) for r in point_sets(spark, folder, dataset).collect()]


def close(value):
    return pytest.approx(value, rel=1e-9, abs=1e-12)


def test_customers_are_clustered_on_what_they_bought(spark, sf001):
    bought = defaultdict(lambda: (set(), [], set()))
    for r in invoice_lines(spark, sf001).where("quantity > 0 AND customer_id IS NOT NULL").collect():
        invoices, units, products = bought[r.customer_id]
        invoices.add(r.transaction_id), units.append(r.quantity), products.add(r.product_id)
    measures = {c: [math.log(1 + x) for x in (len(i), sum(u), len(p))] for c, (i, u, p) in bought.items()}
    found = jobs.customer_kcenter_segments_job(spark, sf001, 3, 5, 2).collect()
    assert {r.customer_id for r in found} == set(measures)
    far = sorted(found, key=lambda r: (-r.dist, r.customer_id))
    assert [r.is_outlier for r in far] == [True] * 5 + [False] * (len(far) - 5)
    centers = {r.center_idx: measures[r.customer_id] for r in found if r.dist == 0}
    for r in found:
        away = {i: math.dist(measures[r.customer_id], c) for i, c in centers.items()}
        assert r.dist == close(away[r.center_idx]) == close(min(away.values()))


def test_estimates_are_near_the_exact_counts(spark, sf01):
    exact = {r.product_id: r.popularity for r in popularity.product_popularity_job(spark, sf01).collect()}
    found = {r.product_id: r.popularity_estimate for r in popularity.approx_product_popularity_job(spark, sf01).collect()}
    assert set(found) == set(exact)
    assert all(abs(found[p] - n) <= max(1, 0.06 * n) for p, n in exact.items())
    top = popularity.approx_top_products_job(spark, sf01).orderBy("rank").collect()
    assert [(r.product_id, r.popularity_estimate) for r in top] == sorted(found.items(), key=lambda x: (-x[1], x[0]))[: len(top)]
    customers = defaultdict(set)
    for r in invoice_lines(spark, sf01).where("quantity > 0 AND customer_id IS NOT NULL AND country IS NOT NULL").collect():
        customers[r.country].add(r.customer_id)
    found = popularity.approx_distinct_customers_by_country_job(spark, sf01).collect()
    assert {r.country for r in found} == set(customers)
    assert all(abs(r.customers_estimate - len(customers[r.country])) <= max(1, 0.06 * len(customers[r.country])) for r in found)
