"""A small hand-written delivery (made up for the tests) with known reasons, counts and KPIs."""

import os
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq

WAREHOUSES = [
    ["wh1", "North Hub", "Bilbao", "Bizkaia", "ES", "9000", "2019-03-01", "True"],
    ["wh2", "South Hub", "", "Sevilla", "ES", "7000", "2020-05-04", "1"],
    ["wh3", "East Hub", "Murcia", "Murcia", "ES", "6000", "2021-01-15", "yes"],
]
ROUTES = [
    ["rt1", "wh1", "Madrid", "Madrid", "400.0", "24", "EuroLink"],
    ["rt2", "wh2", "Vigo", "Pontevedra", "900.0", "48", "EuroLink"],
    ["rt3", "wh1", "Gijon", "Asturias", "5000", "10", "LogiFast"],
    ["rt4", "wh1", "Malaga", "Malaga", "950.0", "169", "LogiFast"],
]
ORDERS = [
    ["ord1", "cust1", "2026-07-22T06:00:00Z", "wh1", "Madrid", "28001", "1", "2.5", "40", "express"],
    ["ord1", "cust1", "2026-07-22T06:00:00Z", "wh1", "Madrid", "28001", "1", "2.5", "40", "express"],
    ["ord2", "cust2", "2026-07-22T06:10:00Z", "wh1", "Madrid", "28002", "200", "5000", "", "standard"],
    ["ord3", "cust3", "2026-07-22T06:20:00Z", "wh1", "Barcelona", "08001", "3", "9.0", "n/a", "standard"],
    ["ord4", "cust4", "2026-07-22T06:30:00Z", "wh1", "Gijon", "33201", "2", "4.0", "15", "same_day"],
    ["ord5", "cust5", "2026-07-22T06:40:00Z", "wh1", "Madrid", "28003", "1", "0", "10", "standard"],
    ["ord6", "", "2026-07-22T06:50:00Z", "wh1", "Madrid", "28004", "1", "1.0", "10", "overnight"],
]
SHIPMENTS = [
    ["shp1", "ord1", "rt1", "2026-07-22T10:00:00Z", "2026-07-23T10:00:00Z", "2026-07-22T10:00:00Z", "2026-07-23T10:00:00Z", "delivered", "20"],
    ["shp2", "ord2", "rt1", "2026-07-22T12:00:00Z", "2026-07-23T12:00:00Z", "2026-07-22T13:00:00Z", "2026-07-23T15:00:00Z", "returned", "30"],
    ["shp3", "ord3", "rt1", "2026-07-22T14:00:00Z", "2026-07-23T14:00:00Z", "2026-07-22T14:00:00Z", "", "in_transit", "25"],
    ["shp4", "ord4", "rt3", "2026-07-22T09:00:00Z", "2026-07-22T19:00:00Z", "2026-07-22T09:00:00Z", "2026-07-22T17:30:00Z", "delivered", "12.5"],
    ["shp5", "ord5", "rt1", "2026-07-22T10:00:00Z", "2026-07-23T10:00:00Z", "", "", "created", "10"],
    ["shp6", "ord1", "rt2", "2026-07-22T10:00:00Z", "2026-07-24T10:00:00Z", "", "", "created", "10"],
    ["shp7", "ord2", "rt1", "2026-07-22T10:00:00Z", "2026-07-23T10:00:00Z", "2026-07-22T11:00:00Z", "2026-07-22T11:00:00Z", "delivered", "10"],
]
EVENTS = [
    ["ev1", "shp1", "2026-07-22T10:30:00Z", "pickup", "Bilbao", ""],
    ["ev2", "shp1", "2026-02-31T10:00:00Z", "in_transit", "Madrid", ""],
    ["ev3", "shp6", "2026-07-22T11:00:00Z", "pickup", "Sevilla", ""],
    ["ev4", "", "2026-07-22T11:00:00Z", "pickup", "Bilbao", ""],
]
COLUMNS = {
    "warehouses": ["warehouse_id", "name", "city", "province", "country_code", "capacity_packages",
                   "opened_date", "is_active"],
    "routes": ["route_id", "origin_warehouse_id", "destination_city", "destination_province", "distance_km",
               "expected_transit_hours", "carrier"],
    "shipping_orders": ["order_id", "customer_id", "order_ts", "origin_warehouse_id", "destination_city",
                        "destination_postal_code", "num_packages", "total_weight_kg", "declared_value_eur",
                        "service_level"],
    "shipments": ["shipment_id", "order_id", "route_id", "planned_departure_ts", "planned_delivery_ts",
                  "actual_departure_ts", "actual_delivery_ts", "status", "cost_eur"],
    "delivery_events": ["event_id", "shipment_id", "event_ts", "event_type", "location_city", "notes"],
}
ROWS = {"warehouses": WAREHOUSES, "routes": ROUTES, "shipping_orders": ORDERS, "shipments": SHIPMENTS,
        "delivery_events": EVENTS}
DAY = date(2026, 7, 22)


def write_golden(folder: str, days=(DAY,)) -> str:
    """Write the golden delivery as one Parquet table per entity, once per day in ``days``."""
    os.makedirs(folder, exist_ok=True)
    for table, cols in COLUMNS.items():
        rows = [r for _ in days for r in ROWS[table]]
        data = {c: [r[i] for r in rows] for i, c in enumerate(cols)}
        data["ingest_date"] = [d for d in days for _ in ROWS[table]]
        arrays = [pa.array(data[c], pa.string()) for c in cols] + [pa.array(data["ingest_date"], pa.date32())]
        pq.write_table(pa.Table.from_arrays(arrays, names=cols + ["ingest_date"]), f"{folder}/{table}.parquet")
    return folder
