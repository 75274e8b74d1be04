"""The parcel-logistics domain: five entity contracts, quality rulesets and tracking stages."""

from __future__ import annotations

from .model import Contract, Field, Reference
from .rules import After, DuringParent, Matches, NotInFuture, OneOf, Within

# Carrier names accepted on routes.
CARRIERS = ("TransIberia", "RapidCargo", "EuroLink", "LogiFast")
# Service levels accepted on orders.
SERVICE_LEVELS = ("standard", "express", "same_day")
# Shipment statuses; the last three mark an incident.
STATUSES = ("created", "in_transit", "delivered", "delayed", "lost", "returned")
OPEN_STATUSES = ("created", "in_transit", "delayed")
INCIDENT_STATUSES = ("delayed", "lost", "returned")
# Tracking event types, in lifecycle order.
EVENT_TYPES = (
    "pickup", "depart_warehouse", "in_transit", "arrival_hub",
    "out_for_delivery", "delivered", "delivery_failed", "returned",
)
# Lifecycle rank of each event type: parallel stages share a rank.
LIFECYCLE_RANK = {
    "pickup": 1, "depart_warehouse": 2, "in_transit": 3, "arrival_hub": 3,
    "out_for_delivery": 4, "delivered": 5, "delivery_failed": 5, "returned": 6,
}
# Countries a warehouse may be in (documented, not enforced by cleansing).
COUNTRIES = ("ES", "PT", "FR")

# Documented identifier formats (whole value, case-sensitive).
ID_PATTERNS = {
    ("warehouses", "warehouse_id"): r"^WH-[0-9]{3}\z",
    ("routes", "route_id"): r"^RT-[0-9]{4}\z",
    ("orders", "order_id"): r"^ORD-[0-9]{8}-[0-9]{5}\z",
    ("orders", "customer_id"): r"^CUST-[0-9]{5}\z",
    ("orders", "destination_postal_code"): r"^[0-9]{5}\z",
    ("shipments", "shipment_id"): r"^SHP-[0-9]{8}-[0-9]{5}\z",
    ("delivery_events", "event_id"):
        r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}\z",
}


def _formats(entity: str) -> tuple[Matches, ...]:
    return tuple(Matches(name, pattern) for (of, name), pattern in ID_PATTERNS.items() if of == entity)


WAREHOUSES = Contract(
    entity="warehouses",
    key="warehouse_id",
    snapshot=True,
    fields=(
        Field("warehouse_id"), Field("name"), Field("city"), Field("province"),
        Field("country_code"), Field("capacity_packages", "int"),
        Field("opened_date", "date"), Field("is_active", "boolean"),
    ),
    rules=(Within("capacity_packages", above=0),),
    documented=(*_formats("warehouses"), OneOf("country_code", COUNTRIES), NotInFuture("opened_date")),
)

ROUTES = Contract(
    entity="routes",
    key="route_id",
    snapshot=True,
    fields=(
        Field("route_id"), Field("origin_warehouse_id"), Field("destination_city"),
        Field("destination_province"), Field("distance_km", "double"),
        Field("expected_transit_hours", "int"), Field("carrier"),
    ),
    rules=(OneOf("carrier", CARRIERS), Within("distance_km", above=0, most=5000),
           Within("expected_transit_hours", above=0, most=168)),
    references=(Reference("origin_warehouse_id", "warehouses"),),
    documented=(*_formats("routes"), Within("distance_km", below=5000)),
)

ORDERS = Contract(
    entity="orders",
    key="order_id",
    fields=(
        Field("order_id"), Field("customer_id"), Field("order_ts", "timestamp"),
        Field("origin_warehouse_id"), Field("destination_city"),
        Field("destination_postal_code"), Field("num_packages", "int"),
        Field("total_weight_kg", "double"), Field("declared_value_eur", "double", required=False),
        Field("service_level"),
    ),
    rules=(OneOf("service_level", SERVICE_LEVELS), Within("num_packages", above=0, most=200),
           Within("total_weight_kg", above=0, most=5000)),
    references=(Reference("origin_warehouse_id", "warehouses"),),
    documented=(*_formats("orders"), NotInFuture("order_ts"), Within("declared_value_eur", least=0, most=float("inf"))),
)

SHIPMENTS = Contract(
    entity="shipments",
    key="shipment_id",
    fields=(
        Field("shipment_id"), Field("order_id"), Field("route_id"),
        Field("planned_departure_ts", "timestamp"), Field("planned_delivery_ts", "timestamp"),
        Field("actual_departure_ts", "timestamp", required=False),
        Field("actual_delivery_ts", "timestamp", required=False),
        Field("status"), Field("cost_eur", "double"),
    ),
    rules=(OneOf("status", STATUSES), Within("cost_eur", above=0),
           After("planned_delivery_ts", "planned_departure_ts"), After("actual_delivery_ts", "actual_departure_ts")),
    references=(Reference("order_id", "orders"), Reference("route_id", "routes")),
    documented=_formats("shipments"),
)

DELIVERY_EVENTS = Contract(
    entity="delivery_events",
    key="event_id",
    file_format="jsonl",
    fields=(
        Field("event_id"), Field("shipment_id"), Field("event_ts", "timestamp"),
        Field("event_type"), Field("location_city"), Field("notes", required=False),
    ),
    rules=(OneOf("event_type", EVENT_TYPES),),
    references=(Reference("shipment_id", "shipments"),),
    documented=(*_formats("delivery_events"),
                DuringParent("event_ts", "shipment_id", "actual_departure_ts", "actual_delivery_ts")),
)

CONTRACTS = {
    c.entity: c for c in (WAREHOUSES, ROUTES, ORDERS, SHIPMENTS, DELIVERY_EVENTS)
}
ENTITIES = tuple(CONTRACTS)

# Name of the delivered table that feeds each entity.
SOURCE_TABLES = {
    "warehouses": "warehouses",
    "routes": "routes",
    "orders": "shipping_orders",
    "shipments": "shipments",
    "delivery_events": "delivery_events",
}
