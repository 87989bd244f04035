"""Products bought together, against plain Python on baskets with very busy buyers."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from starmart.plans import sales


@pytest.mark.parametrize("busy", [sales.BUSY_BUYER, 20, 0])
def test_products_of_busy_buyers_are_all_found(spark, monkeypatch, busy):
    monkeypatch.setattr(sales, "BUSY_BUYER", busy)
    # Made up for this test: 4 buyers take nearly everything, the others a few products each.
    rng = random.Random(5)
    bought = {(p, b) for b in range(4) for p in range(60) if rng.random() < 0.9}
    bought |= {(rng.randrange(60), b) for b in range(4, 40) for _ in range(rng.randrange(1, 9))}
    orders = sorted(bought) + sorted(bought)[:50]
    # Products 58 and 59 are one product at two prices.
    names = [(p, "lamp" if p >= 58 else f"item {p}", None if p == 3 else "made by hand") for p in range(60)]
    star = {
        "f_order": spark.createDataFrame(orders, "product_id long, customer_id long"),
        "d_product": spark.createDataFrame(names, "product_id long, product_name string, product_description string"),
    }
    buyers = defaultdict(set)
    for product, buyer in bought:
        buyers[min(product, 58)].add(buyer)
    expected = []
    for x, of_x in buyers.items():
        pairs = [(len(of_x & of_y) / len(of_x | of_y), len(of_x & of_y), y) for y, of_y in buyers.items() if y != x and len(of_x & of_y) >= 3]
        best = sorted(pairs, key=lambda p: (-p[0], -p[1], p[2]))[:10]
        expected += [(x, i, y, common, score) for i, (score, common, y) in enumerate(best, 1)]
    assert len(expected) > 500
    assert sorted(tuple(r) for r in sales.also_bought_products(star).collect()) == sorted(expected)


def test_only_pairs_that_may_be_listed_are_kept(spark, monkeypatch):
    stored, stage = {}, sales.stage
    monkeypatch.setattr(sales, "stage", lambda rows, label: stored.setdefault(label, stage(rows, label)))
    orders = [(p, b) for b in range(3) for p in (1, 2)] + [(p, 9) for p in range(1, 30)]
    star = {
        "f_order": spark.createDataFrame(orders, "product_id long, customer_id long"),
        "d_product": spark.range(1, 30).selectExpr("id as product_id", "string(id) as product_name", "'' as product_description"),
    }
    assert sales.also_bought_products(star).count() == 2
    assert stored["pairs"].count() == 1


def test_empty_star_gives_no_pairs(spark):
    star = {
        "f_order": spark.createDataFrame([], "product_id long, customer_id long"),
        "d_product": spark.createDataFrame([], "product_id long, product_name string, product_description string"),
    }
    assert sales.also_bought_products(star).count() == 0
