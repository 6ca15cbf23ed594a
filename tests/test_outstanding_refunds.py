"""Refunds still to come, against a plain calculation over the same rows."""

from __future__ import annotations

from collections import defaultdict

import pytest

from storelens.plans.sales import outstanding_refund_estimate


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_estimate_equals_a_plain_calculation(spark, folder, request):
    location = request.getfixturevalue(folder)
    read = lambda name: spark.read.parquet(f"{location}/{name}.parquet").distinct().collect()
    month = lambda at: at.year * 12 + at.month - 1
    ordered = {r.order_id: month(r.created_at) for r in read("website_orders") if r.created_at}
    sold = {r.order_item_id: (ordered[r.order_id], float(r.price_usd or 0)) for r in read("website_order_items") if r.order_id in ordered}
    refunds = {r.refund_id: r for r in read("website_refunds") if r.order_item_id in sold}
    gross, so_far, aged = defaultdict(float), defaultdict(float), defaultdict(float)
    for m, price in sold.values():
        gross[m] += price
    latest = max(gross)
    for r in refunds.values():
        m = sold[r.order_item_id][0]
        so_far[m] += float(r.refund_usd)
        aged[max(0, month(r.created_at) - m)] += float(r.refund_usd)
        latest = max(latest, month(r.created_at))
    rate = lambda a: aged[a] / (sum(p for m, p in gross.items() if m <= latest - a) or 1)
    got = {r.year_month: r for r in outstanding_refund_estimate(spark, location).collect()}
    assert len(got) == len(gross)
    for m, price in gross.items():
        r = got[f"{m // 12:04d}-{m % 12 + 1:02d}"]
        expected = price * sum(rate(a) for a in range(latest - m + 1, latest - min(gross) + 1))
        assert float(r.gross_revenue) == pytest.approx(price) and float(r.refunds_so_far) == pytest.approx(so_far[m])
        assert r.expected_refunds == pytest.approx(expected) and r.expected_net_revenue == pytest.approx(price - so_far[m] - expected)
    assert got[min(got)].expected_refunds == 0
