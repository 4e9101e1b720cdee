"""Held-out quality of the models and error bounds of the estimates."""

from __future__ import annotations

import os
from pyspark.sql import functions as F

from quarry.plans import invoices, weblogs


def test_unique_hosts_within_five_percent(spark, sf001):
    approx = {r.day: r for r in weblogs.approx_daily_unique_hosts(spark, sf001).collect()}
    exact = (weblogs.timed_requests(spark, sf001).groupBy("day")
             .agg(F.count(F.lit(1)).alias("requests"), F.count_distinct("host").alias("hosts")).collect())
    for r in exact:
        assert approx[r.day].requests == r.requests
        assert abs(approx[r.day].unique_hosts - r.hosts) <= 0.05 * r.hosts


def test_quantiles_within_rank_error(spark, sf001):
    totals = invoices.invoice_totals(spark, sf001).collect()
    by_country = {}
    for r in totals:
        by_country.setdefault(r.Country, []).append(r.InvoiceValue)
    for r in invoices.approx_invoice_value_quantiles(spark, sf001).collect():
        values = sorted(by_country[r.Country])
        n = len(values)
        assert r.invoices == n
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            lo = values[max(0, min(n - 1, int((q - 0.01) * n) - 1))]
            hi = values[max(0, min(n - 1, int((q + 0.01) * n + 0.999999)))]
            assert lo <= got <= hi


def test_top_referrers_are_the_largest(spark, sf001):
    exact = sorted((r["count"] for r in weblogs.access_log_referrer_counts(spark, sf001).collect()), reverse=True)
    top = weblogs.approx_top_referrers(spark, sf001).orderBy("rank").collect()
    assert [r.approx_count for r in top] == exact[:10]


def test_stratified_sample_bounds(spark, data_root):
    import math

    from quarry.plans import flights
    sf = os.path.join(data_root, "sf0.1")
    sample = flights.flight_stratified_sample(spark, sf)
    kept = dict(map(tuple, sample.groupBy("OP_CARRIER").count().collect()))
    sizes = dict(map(tuple, flights.flights(spark, sf).groupBy("OP_CARRIER").count().collect()))
    for carrier, n in sizes.items():
        k = kept.get(carrier, 0)
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.01 * 0.99 * n) + 1
    assert sample.count() == flights.flight_stratified_sample(spark, sf).count()
