"""Tracking analytics against brute-force Python over the valid events of a small scale."""

from collections import defaultdict

import pytest
from tidelake.plans.layers import LakeView
from tidelake.plans.tracking import publish_feed, tracking_records, valid_events
from tidelake.session import fresh_dir

from conftest import scale_dir


@pytest.fixture(scope="module")
def events(spark):
    df = valid_events(LakeView(spark, scale_dir("sf0.001"))).cache()
    return df, [r.asDict() for r in df.collect()]


def _by_shipment(rows):
    g = defaultdict(list)
    for r in rows:
        g[r["shipment_id"]].append(r)
    return g


def test_feed_lists_scans_in_order_and_keeps_characters(spark):
    time = "timestamp'2026-07-22 1{}:00:00'"
    fact = spark.sql("SELECT * FROM VALUES ('s1', 'created', date'2026-07-22'), ('s1', 'lost', date'2026-07-23'), "
                     "('s2', 'created', date'2026-07-22') AS t(shipment_id, status, ingest_date)").selectExpr(
        "*", "'o1' AS order_id", "'c1' AS customer_id", "'EuroLink' AS carrier", "timestamp'2026-07-24 08:00:00' AS planned_delivery_ts",
        "CAST(null AS timestamp) AS actual_delivery_ts")
    city = 'Ávila "A"\u2028\t\\ b'
    scans = [("e3", 1, "pickup", "x"), ("e1", 1, "in_transit", city), ("e2", 0, "delivered", " y "), ("e0", 1, "pickup", "z")]
    events = spark.createDataFrame([(e, "s1", k, t, c) for e, k, t, c in scans],
                                   "event_id string, shipment_id string, hour int, event_type string, location_city string") \
        .selectExpr("*", f"CASE hour WHEN 0 THEN {time.format(0)} ELSE {time.format(1)} END AS event_ts")
    feed = publish_feed(tracking_records(fact, events), fresh_dir(spark, "feed"))
    got = {r["shipment_id"]: r for r in feed.collect()}
    assert len(got) == 2 and got["s1"]["status"] == "lost" and got["s2"]["history"] == []
    assert [h["location_city"] for h in got["s1"]["history"]] == [" y ", "z", "x", city]
    assert got["s1"]["history"][0]["event_ts"].hour == got["s1"]["planned_delivery_ts"].hour + 2
