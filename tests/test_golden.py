"""Exact reasons, counts, measures and KPIs on the golden delivery."""

import tempfile
from datetime import date

import pytest

from tidelake.plans import cleansing, reporting
from tidelake.plans.layers import LakeView

from golden import DAY, write_golden


@pytest.fixture(scope="module")
def one_day():
    return write_golden(tempfile.mkdtemp(prefix="golden-"))


@pytest.fixture(scope="module")
def two_days():
    return write_golden(tempfile.mkdtemp(prefix="golden2-"), (DAY, date(2026, 7, 23)))


def test_counts_reconcile(spark, one_day):
    got = {r["entity"]: (r["raw_rows"], r["valid_rows"], r["quarantined_rows"], r["duplicates_removed"])
           for r in cleansing.cleanse_counts(spark, one_day).collect()}
    assert got == {
        "warehouses": (3, 1, 2, 0), "routes": (4, 2, 2, 0), "orders": (7, 4, 2, 1),
        "shipments": (7, 4, 3, 0), "delivery_events": (4, 1, 3, 0),
    }


def test_reasons(spark, one_day):
    got = {(r["entity"], r["record_key"]): list(r["error_reasons"])
           for r in cleansing.quarantine_records(spark, one_day).collect()}
    assert got == {
        ("warehouses", "wh2"): ["E01:city"],
        ("warehouses", "wh3"): ["E07:is_active"],
        ("routes", "rt2"): ["E03:origin_warehouse_id"],
        ("routes", "rt4"): ["E04:expected_transit_hours"],
        ("orders", "ord5"): ["E04:total_weight_kg"],
        ("orders", "ord6"): ["E01:customer_id", "E06:service_level"],
        ("shipments", "shp5"): ["E03:order_id"],
        ("shipments", "shp6"): ["E03:route_id"],
        ("shipments", "shp7"): ["E05:actual_delivery_ts"],
        ("delivery_events", "ev2"): ["E07:event_ts"],
        ("delivery_events", "ev3"): ["E03:shipment_id"],
        ("delivery_events", "ev4"): ["E01:shipment_id"],
    }


def test_optional_unparseable_value_becomes_null(spark, one_day):
    orders = {r["order_id"]: r for r in cleansing.processed_orders(spark, one_day).collect()}
    assert orders["ord3"]["declared_value_eur"] is None
    assert orders["ord2"]["num_packages"] == 200 and orders["ord2"]["total_weight_kg"] == 5000.0


def test_measures(spark, one_day):
    fact = {r["shipment_id"]: r for r in LakeView(spark, one_day).fact.collect()}
    assert set(fact) == {"shp1", "shp2", "shp3", "shp4"}
    want = {
        "shp1": (0.0, 24.0, True, False), "shp2": (3.0, 26.0, False, True),
        "shp3": (None, None, None, False), "shp4": (-1.5, 8.5, True, False),
    }
    for k, (delay, transit, on_time, incident) in want.items():
        r = fact[k]
        assert (r["delivery_delay_hours"], r["actual_transit_hours"], r["on_time"], r["is_incident"]) == \
            (delay, transit, on_time, incident)
    assert fact["shp4"]["origin_warehouse_id"] == "wh1" and fact["shp4"]["carrier"] == "LogiFast"


def test_kpis(spark, one_day):
    k1 = [tuple(r) for r in reporting.kpi_carrier_performance(spark, one_day).collect()]
    assert k1 == [("LogiFast", 1, 1, 100.0, -1.5, 12.5), ("EuroLink", 3, 1, 33.3, 1.5, 25.0)]
    k2 = [tuple(r) for r in reporting.kpi_warehouse_incidents(spark, one_day).collect()]
    assert k2 == [("wh1", "Bilbao", 4, 1, 25.0)]
    k3 = [tuple(r) for r in reporting.kpi_status_by_service(spark, one_day).collect()]
    assert k3 == [("express", "delivered", 1), ("same_day", "delivered", 1),
                  ("standard", "in_transit", 1), ("standard", "returned", 1)]
    k4 = [tuple(r) for r in reporting.kpi_slowest_routes(spark, one_day).collect()]
    assert k4 == [("rt1", "Bilbao", "Madrid", "EuroLink", 2, 25.0, 24.0, 1.5)]


def test_two_identical_days_do_not_multiply_lookups(spark, two_days):
    k2 = [tuple(r) for r in reporting.kpi_warehouse_incidents(spark, two_days).collect()]
    assert k2 == [("wh1", "Bilbao", 8, 2, 25.0)]
