"""Approximate summaries stay within their stated error of the exact answers;
the completion model meets its quality bar; the forecast matches a direct fit."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.functions.scalar import days_between, month_label
from starmart.operators import learning
from starmart.plans import analytics
from starmart.sources.store import read_star


@pytest.fixture(scope="module")
def star01(spark, data_root):
    return read_star(spark, str(data_root / "sf0.01"))


def test_distinct_buyers_within_five_percent(star01):
    exact = {r[0]: r[1] for r in star01["f_order"].groupBy(month_label("order_created_date"))
             .agg(F.count_distinct("customer_id")).collect()}
    for r in analytics.approx_distinct_buyers_by_month(star01).collect():
        assert abs(r.approx_buyers - exact[r.report_period]) <= 0.05 * exact[r.report_period]


def test_median_days_rank_error(star01):
    done = star01["f_order"].where("order_completion_date is not null").select(
        month_label("order_created_date").alias("m"),
        days_between("order_completion_date", "order_created_date").alias("d"),
    )
    values = {}
    for r in done.collect():
        values.setdefault(r.m, []).append(r.d)
    for r in analytics.approx_median_days_by_month(star01).collect():
        v, xs = r.approx_median_days, values[r.report_period]
        n = len(xs)
        assert r.completed == n
        assert sum(x < v for x in xs) <= n / 2 + 0.01 * n
        assert sum(x <= v for x in xs) >= n / 2 - 0.01 * n


def test_top_categories_bounds(star01):
    joined = star01["f_order"].join(star01["d_product"], "product_id").select(
        month_label("order_created_date").alias("m"), "product_type")
    counts, totals = {}, {}
    for r in joined.collect():
        counts[(r.m, r.product_type)] = counts.get((r.m, r.product_type), 0) + 1
        totals[r.m] = totals.get(r.m, 0) + 1
    got = {(r.report_period, r.product_type): r.approx_orders
           for r in analytics.approx_top_categories_by_month(star01).collect()}
    for (m, t), c in counts.items():
        n = totals[m]
        if c >= 0.06 * n:
            assert (m, t) in got
        if c < 0.04 * n:
            assert (m, t) not in got
        if (m, t) in got:
            assert abs(got[(m, t)] - c) <= 0.01 * n


def test_seller_revenue_quantile_ranks(star01):
    revenue = star01["f_order"].join(star01["d_product"], "product_id").groupBy(
        "craftsman_id", month_label("order_created_date").alias("m")).agg(F.sum("product_price").alias("r"))
    by_month = {}
    for r in revenue.collect():
        by_month.setdefault(r.m, []).append(r.r)
    for row in analytics.approx_seller_revenue_quantiles(star01).collect():
        xs = sorted(by_month[row.report_period])
        n = len(xs)
        assert row.sellers == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            # 1-based ranks the value occupies among the month's sorted revenues.
            ranks = range(sum(x < v for x in xs) + 1, sum(x <= v for x in xs) + 1)
            assert min(abs(r - q * n) for r in ranks) <= max(0.01 * n, 0.5) + 1e-9


def test_completion_model_beats_category_median_baseline(star01):
    split = dt.date(2023, 7, 1)
    preds = learning.predict_completion_days(star01, split)
    examples = learning.completion_examples(star01)
    train = examples.where(F.col("order_created_date") < F.lit(split))
    test = examples.where(F.col("order_created_date") >= F.lit(split))
    baseline = train.groupBy("product_type").agg(F.percentile("label", F.lit(0.5)).alias("b"))
    scored = test.join(preds, "order_id").join(baseline, "product_type", "left")
    mae, base = scored.agg(
        F.avg(F.abs(F.col("predicted_days") - F.col("label"))),
        F.avg(F.abs(F.col("b") - F.col("label"))),
    ).first()
    assert preds.count() == test.count()
    assert mae <= base + 1e-9


def test_forecast_matches_direct_least_squares(star01):
    out = learning.forecast_monthly_revenue(star01, history_months=12, horizon=3)
    monthly = learning.monthly_category_revenue(star01).collect()
    last = max(r.month for r in monthly)
    for ptype in {r.product_type for r in monthly}:
        pts = sorted((r.month, r.revenue) for r in monthly if r.product_type == ptype)
        t = [(m.year - last.year) * 12 + (m.month - last.month) for m, _ in pts]
        keep = [(ti, y) for ti, (_, y) in zip(t, pts) if ti >= -11]
        ts = np.array([k[0] for k in keep], dtype=float)
        ys = np.array([k[1] for k in keep], dtype=float)
        b, a = np.polyfit(ts, ys, 1) if len(ts) > 1 else (0.0, ys[0])
        got = sorted((r.report_period, r.forecast_revenue) for r in out.where(F.col("product_type") == ptype).collect())
        for h, (_, value) in enumerate(got, start=1):
            assert math.isclose(value, max(a + b * h, 0.0), rel_tol=1e-6, abs_tol=1e-6)
