"""Snapshot diffs, type-2 history and current-state tables against brute-force Python."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tidelake.contracts.logistics import CONTRACTS
from tidelake.operators import history
from tidelake.plans import history as plans
from tidelake.plans.layers import LakeView
from tidelake.session import fresh_dir
from tidelake.sources import lake as storage
from tidelake.sources.lake import read_table, write_days

from conftest import scale_dir


@pytest.fixture(scope="module")
def view(spark):
    return LakeView(spark, scale_dir("odd"))


def test_warehouse_history_versions(spark, view):
    rows = [r.asDict() for r in view.processed("warehouses").collect()]
    attrs = plans.WAREHOUSE_ATTRS
    by_key = defaultdict(list)
    for r in rows:
        by_key[r["warehouse_id"]].append(r)
    want = set()
    for k, rs in by_key.items():
        rs.sort(key=lambda r: r["ingest_date"])
        starts = [r for i, r in enumerate(rs) if i == 0 or tuple(r[a] for a in attrs) != tuple(rs[i - 1][a] for a in attrs)]
        for i, r in enumerate(starts):
            nxt = starts[i + 1]["ingest_date"] if i + 1 < len(starts) else None
            want.add((k, r["ingest_date"], nxt))
    got = {(r["warehouse_id"], r["valid_from"], r["valid_to"])
           for r in plans.warehouse_dimension_history(spark, scale_dir("odd")).collect()}
    assert got == want


def test_snapshot_changes_compare_typed_values(spark, view):
    changes = plans.route_snapshot_changes(spark, scale_dir("odd"))
    rows = changes.collect()
    assert all(r["previous_ingest_date"] < r["ingest_date"] for r in rows)
    # Changes are reported only where typed values differ.
    for r in rows:
        assert r["old_value"] != r["new_value"]


def rows_of(table, *columns):
    return sorted((tuple(r) for r in table.select(*columns).collect()), key=str)


@pytest.fixture(scope="module")
def stored_days(spark, view):
    """Four processed days of every entity with a merged table, and a function that starts a lake on them."""
    days = sorted(r[0] for r in view.delivered["shipments"].select("ingest_date").distinct().collect())[:4]
    source = fresh_dir(spark, "few_days")
    for entity in ("routes", "shipments", "warehouses"):
        write_days(view.processed(entity).where(F.col("ingest_date").isin(days)), source, "processed", entity, days)

    def new_lake(entity):
        root = fresh_dir(spark, "merged")
        write_days(read_table(spark, source, "processed", entity), root, "processed", entity, days)
        return root
    return days, new_lake


@pytest.mark.parametrize("table", [plans.CURRENT_ROUTES, plans.CURRENT_SHIPMENTS], ids=lambda t: t.name)
def test_current_state_takes_days_again_and_in_any_order(spark, stored_days, table):
    days, new_lake = stored_days
    root = new_lake(table.entity)
    key, attrs = CONTRACTS[table.entity].key, table.merge.keywords["attrs"]
    state = [key, *attrs, "first_day", "ingest_date"]
    want = {}
    for r in sorted(read_table(spark, root, "processed", table.entity).collect(), key=lambda r: r["ingest_date"]):
        first = want[r[key]][-2] if r[key] in want else r["ingest_date"]
        want[r[key]] = (r[key], *(r[a] for a in attrs), first, r["ingest_date"])
    merged = table.load(spark, root, [days[2], days[0], days[3], days[1]], at_once=2)
    assert rows_of(merged, *state) == sorted(want.values(), key=str)
    assert rows_of(table.load(spark, root, [days[2]]), *state) == sorted(want.values(), key=str)


def test_warehouse_history_ignores_days_loaded_before(spark, stored_days):
    days, new_lake = stored_days
    root = new_lake("warehouses")
    columns = ["warehouse_id", "valid_from", "valid_to", "ingest_date"]
    once = rows_of(plans.WAREHOUSE_HISTORY.load(spark, root, days), *columns)
    assert rows_of(plans.WAREHOUSE_HISTORY.load(spark, root, [days[1]]), *columns) == once
    at_once = history.merge_versions(None, read_table(spark, root, "processed", "warehouses"), "warehouse_id", plans.WAREHOUSE_ATTRS)
    assert rows_of(at_once, *columns) == once


def test_interrupted_merge_is_finished_by_the_next(spark, stored_days, monkeypatch):
    days, new_lake = stored_days
    root, other = new_lake("shipments"), new_lake("shipments")
    plans.CURRENT_SHIPMENTS.load(spark, root, days[:2], at_once=2)

    def stop(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(storage, "_apply_rewrite", stop)
        with pytest.raises(KeyboardInterrupt):
            plans.CURRENT_SHIPMENTS.load(spark, root, days[2:3])
    columns = ["shipment_id", *plans.SHIPMENT_STATE, "first_day", "ingest_date"]
    got = rows_of(plans.CURRENT_SHIPMENTS.load(spark, root, days[3:4]), *columns)
    assert got == rows_of(plans.CURRENT_SHIPMENTS.load(spark, other, days, at_once=4), *columns)
