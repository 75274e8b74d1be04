"""Load forecasts against the delivered orders."""

from collections import Counter
from datetime import date, timedelta

from pyspark.sql import functions as F

from tidelake.plans.forecast import load_forecast
from tidelake.plans.layers import LakeView

from conftest import scale_dir

FIRST = date(2026, 6, 15)


def test_forecast_beats_last_week_and_ignores_later_orders(spark):
    orders = LakeView(spark, scale_dir("sf0.01")).processed("orders") \
        .select("origin_warehouse_id", "ingest_date", "num_packages").checkpoint()
    load = Counter()
    for r in orders.collect():
        load[r["origin_warehouse_id"], r["ingest_date"]] += r["num_packages"]
    rows = load_forecast(orders, FIRST.isoformat(), 14).collect()
    assert len(rows) == 14 * len({w for w, day in load if day < FIRST})
    for r in rows:
        day = r["forecast_date"]
        assert r["packages"] == load[r["origin_warehouse_id"], day]
        last = day - timedelta(7 if day < FIRST + timedelta(7) else 14)
        assert r["last_week_packages"] == load[r["origin_warehouse_id"], last]
    error = sum(abs(r["forecast_packages"] - r["packages"]) for r in rows)
    assert error <= 0.9 * sum(abs(r["last_week_packages"] - r["packages"]) for r in rows)
    known = load_forecast(orders.where(F.col("ingest_date") < F.lit(FIRST)), FIRST.isoformat(), 14).collect()
    assert {r[:2]: round(r[4], 6) for r in known} == {r[:2]: round(r[4], 6) for r in rows}
