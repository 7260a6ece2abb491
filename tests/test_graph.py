"""The bought-together graph: components and PageRank against brute force."""

from __future__ import annotations

from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from fixtures import order, write_source
from orderlake import jobs


def brute_components(baskets):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for products in baskets.values():
        products = sorted(products)
        for p in products:
            find(p)
        for a, b in zip(products, products[1:]):
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for p in parent:
        groups[find(p)].append(p)
    return {p: (min(g), len(g)) for g in groups.values() for p in g}


def brute_pagerank(baskets, damping=0.85):
    nodes = sorted({p for b in baskets.values() for p in b})
    index = {p: i for i, p in enumerate(nodes)}
    n = len(nodes)
    weights = np.zeros((n, n))
    for products in baskets.values():
        for a, b in combinations(sorted(products), 2):
            weights[index[a], index[b]] += 1
            weights[index[b], index[a]] += 1
    out = weights.sum(axis=1)
    rank = np.full(n, 1.0 / n)
    for _ in range(2000):
        dangling = rank[out == 0].sum()
        flow = (rank / np.where(out == 0, 1, out)) @ weights
        new = (1 - damping) / n + damping * (flow + dangling / n)
        if np.abs(new - rank).sum() < 1e-15:
            rank = new
            break
        rank = new
    return {p: rank[index[p]] for p in nodes}


@pytest.fixture(scope="module")
def small(spark, tmp_path_factory):
    # Two components {1,2,3} and {4,5}, a product bought alone (6), a null order id
    # and a large basket {10..19} that forms its own component.
    lines = [order(1, "20250101", 1, 1, "1.00", 1, "completed", "20250101"),
             order(1, "20250101", 2, 1, "1.00", 1, "completed", "20250101"),
             order(2, "20250101", 2, 1, "1.00", 1, "completed", "20250101"),
             order(2, "20250101", 3, 1, "1.00", 1, "returned", "20250101"),
             order(3, "20250101", 4, 1, "1.00", 1, "completed", "20250101"),
             order(3, "20250101", 5, 1, "1.00", 1, "completed", "20250101"),
             order(4, "20250101", 4, 1, "1.00", 1, "completed", "20250101"),
             order(4, "20250101", 5, 1, "1.00", 1, "completed", "20250101"),
             order(5, "20250101", 6, 1, "1.00", 1, "completed", "20250101"),
             order(None, "20250101", 7, 1, "1.00", 1, "completed", "20250101")]
    lines += [order(9, "20250101", p, 1, "1.00", 1, "completed", "20250101") for p in range(10, 20)]
    return write_source(spark, str(tmp_path_factory.mktemp("graph")), orders=lines)


def test_pairs_need_two_orders(spark, small):
    pairs = {(r.product_a, r.product_b): (r.orders_together, r.orders_a, r.orders_b)
             for r in jobs.co_purchased_product_pairs(spark, small).collect()}
    assert pairs == {(4, 5): (2, 2, 2)}
    rules = jobs.product_association_rules(spark, small).filter(F.col("antecedent") == 2).collect()
    assert {r.consequent for r in rules} == {1, 3}
