"""Approximate reports stay within their stated error bounds."""

from collections import defaultdict

from pyspark.sql import functions as F

from tidelake.plans import reporting
from tidelake.plans.layers import LakeView

from conftest import scale_dir


def test_daily_customers_within_bounds(spark):
    folder = scale_dir("sf0.01")
    orders = LakeView(spark, folder).processed("orders")
    exact = {(r[0], r[1]): r[2] for r in orders.groupBy("origin_warehouse_id", "ingest_date")
             .agg(F.count_distinct("customer_id")).collect()}
    for r in reporting.approx_daily_customers(spark, folder).collect():
        n = exact[(r["origin_warehouse_id"], r["ingest_date"])]
        if n < 100:
            assert r["approx_customers"] == n
        else:
            assert abs(r["approx_customers"] - n) <= 0.05 * n


def test_delay_quantiles_rank_error(spark):
    folder = scale_dir("sf0.01")
    values = defaultdict(list)
    for r in LakeView(spark, folder).fact.where(F.col("delivery_delay_hours").isNotNull()) \
            .select("carrier", "delivery_delay_hours").collect():
        values[r[0]].append(r[1])
    for r in reporting.approx_delay_quantiles(spark, folder).collect():
        xs = sorted(values[r["carrier"]])
        n = len(xs)
        assert r["delivered_shipments"] == n
        for q, col in ((0.5, "p50_delay_hours"), (0.9, "p90_delay_hours"), (0.99, "p99_delay_hours")):
            ranks = [i + 1 for i, x in enumerate(xs) if x == r[col]]
            assert ranks and any(abs(k - q * n) <= 0.01 * n for k in ranks)


def test_top_scan_cities(spark):
    folder = scale_dir("sf0.01")
    ev = LakeView(spark, folder).processed("delivery_events")
    exact = {r[0]: r[1] for r in ev.groupBy("location_city").count().collect()}
    got = {r[0]: r[1] for r in reporting.approx_top_scan_cities(spark, folder).collect()}
    assert len(got) == min(20, len(exact))
    cut = sorted(exact.values(), reverse=True)[len(got) - 1]
    assert all(exact[c] >= cut for c in got)
    assert all(got[c] == exact[c] for c in got)
