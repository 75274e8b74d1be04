"""Quality rules and file inventories on small made-up inputs."""

from datetime import datetime

from tidelake.operators import quality as q
from tidelake.sources import inventory


def test_ruleset_counts_and_score(spark):
    df = spark.createDataFrame(
        [("a", 1.0, "x"), ("a", 0.0, "y"), (None, -1.0, "z"), ("b", None, None)],
        "id string, w double, s string")
    rules = [q.complete("id"), q.unique("id"), q.in_set("s", ["x", "y"]), q.greater_than("w", 0)]
    out = [tuple(r) for r in q.score_ruleset(spark, df, rules).collect()]
    assert [r[3] for r in out] == [1, 2, 1, 2]
    assert all(r[4] is False for r in out) and out[0][5] == 0.0


def test_empty_table_passes(spark):
    df = spark.createDataFrame([], "id string, w double")
    out = q.score_ruleset(spark, df, [q.complete("id"), q.unique("id"), q.greater_than("w", 0)]).collect()
    assert all(r["passed"] for r in out) and out[0]["score"] == 1.0


def _listing(spark):
    t = datetime(2026, 5, 4, 8)
    # Made-up listing: two complete days, a missing manifest, a missing entity and stray keys.
    keys = [f"{e}/ingest_date=2026-05-04/{e}_1.csv" for e in
            ("warehouses", "routes", "orders", "shipments", "delivery_events")]
    keys += ["_manifests/errors_manifest_20260504.json", "orders/ingest_date=2026-05-05/orders_1.csv",
             "Orders/ingest_date=2026-05-05/x.csv", "orders/ingest_date=2026-02-30/x.csv", "notes.txt"]
    return spark.createDataFrame([(k, 10 + i, t) for i, k in enumerate(keys)],
                                 "file_key string, size_bytes bigint, modified_ts timestamp")


def test_day_inventory(spark):
    got = {(str(r["ingest_date"]), r["entity"]): (r["files"], r["severity"])
           for r in inventory.day_inventory(_listing(spark)).collect()}
    assert got[("2026-05-04", "manifest")] == (1, "ok")
    assert got[("2026-05-05", "manifest")] == (0, "warning")
    assert got[("2026-05-05", "routes")] == (0, "error")
    assert got[("2026-05-05", "orders")] == (1, "ok")
    assert len(got) == 12


def test_upload_decisions(spark):
    objects = spark.createDataFrame(
        [("landing/warehouses/ingest_date=2026-05-04/warehouses_1.csv", 10, datetime(2026, 5, 4), "e1"),
         ("landing/routes/ingest_date=2026-05-04/routes_1.csv", 99, datetime(2026, 5, 4), "e2"),
         ("landing/gone.csv", 1, datetime(2026, 5, 4), "e3")],
        "object_key string, size_bytes bigint, last_modified timestamp, etag string")
    dec = {r["file_key"]: r["status"] for r in inventory.compare_with_store(_listing(spark), objects).collect()}
    assert dec["warehouses/ingest_date=2026-05-04/warehouses_1.csv"] == "unchanged"
    assert dec["routes/ingest_date=2026-05-04/routes_1.csv"] == "changed"
    assert dec["orders/ingest_date=2026-05-05/orders_1.csv"] == "new"
    assert len(dec) == 7
