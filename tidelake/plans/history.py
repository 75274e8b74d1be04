"""Snapshot diffs, slowly changing dimensions and current-state tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..contracts.logistics import CONTRACTS
from ..operators import history
from ..operators.cleanse import DELIVERED, TYPED, is_valid
from ..session import fresh_dir
from ..sources.lake import finish_rewrites, merge_into, read_table, write_days
from .layers import LakeView

DAY = "ingest_date"
WEEK = 7
WAREHOUSE_ATTRS = ["name", "city", "province", "country_code", "capacity_packages", "opened_date", "is_active"]
ROUTE_ATTRS = ["origin_warehouse_id", "destination_city", "destination_province", "distance_km",
               "expected_transit_hours", "carrier"]
SHIPMENT_STATE = ["order_id", "route_id", "status", "actual_departure_ts", "actual_delivery_ts", "cost_eur"]


def _snapshot_changes(view: LakeView, entity: str, fields: list[str]) -> DataFrame:
    contract = CONTRACTS[entity]
    valid = view.tagged[entity].where(is_valid()).select(DAY, F.col(DELIVERED)[contract.key].alias(contract.key), TYPED, DELIVERED)
    return history.snapshot_changes(valid, contract.key, fields, {f: f"{TYPED}.{f}" for f in fields},
                                    {f: f"{DELIVERED}.{f}" for f in fields})


def warehouse_snapshot_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attribute changes between consecutive valid snapshots of each warehouse."""
    return _snapshot_changes(LakeView(spark, tables_dir), "warehouses", WAREHOUSE_ATTRS)


def route_snapshot_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attribute changes between consecutive valid snapshots of each route."""
    return _snapshot_changes(LakeView(spark, tables_dir), "routes", ROUTE_ATTRS)


@dataclass(frozen=True)
class MergedTable:
    """A curated table that each processed day of an entity is merged into."""

    name: str
    entity: str
    merge: Callable[..., DataFrame]
    live: str = "true"

    def load(self, spark: SparkSession, root: str, days: list, at_once: int = 1) -> DataFrame:
        """Merge stored processed days, one after another, and return the table.

        Merging several days ``at_once`` gives the same table with fewer writes.
        """
        key = CONTRACTS[self.entity].key
        finish_rewrites(spark, root)
        for start in range(0, len(days), at_once):
            rows = read_table(spark, root, "processed", self.entity, days[start:start + at_once])
            merge_into(rows, root, self.name, key, lambda stored, new: self.merge(stored, new, key), self.live)
        return read_table(spark, root, "curated", self.name)


WAREHOUSE_HISTORY = MergedTable("warehouse_history", "warehouses", partial(history.merge_versions, attrs=WAREHOUSE_ATTRS),
                                live="valid_to IS NULL")
CURRENT_ROUTES = MergedTable("current_routes", "routes", partial(history.merge_latest, attrs=ROUTE_ATTRS))
CURRENT_SHIPMENTS = MergedTable("current_shipments", "shipments",
                                partial(history.merge_latest, attrs=SHIPMENT_STATE, with_days=True))


def _merged_from_tables(spark: SparkSession, tables_dir: str, table: MergedTable) -> DataFrame:
    """The table after all delivered days, cleansed and stored in a new lake, in date order."""
    root = fresh_dir(spark, table.name)
    view = LakeView(spark, tables_dir)
    days = sorted(r[0] for r in view.delivered[table.entity].select(DAY).distinct().collect())
    write_days(view.processed(table.entity), root, "processed", table.entity, days)
    stored = read_table(spark, root, "processed", table.entity).select(DAY).distinct()
    return table.load(spark, root, sorted(r[0] for r in stored.collect()), at_once=WEEK)


def warehouse_dimension_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type-2 warehouse dimension with validity intervals."""
    versions = _merged_from_tables(spark, tables_dir, WAREHOUSE_HISTORY)
    return versions.select("warehouse_id", *WAREHOUSE_ATTRS, "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"))


def upsert_current_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every route as it was last valid, and whether it still is on the last day."""
    routes = _merged_from_tables(spark, tables_dir, CURRENT_ROUTES)
    last_day = routes.agg(F.max(DAY)).first()[0]
    return routes.select("route_id", *ROUTE_ATTRS, F.col("first_day").alias("first_seen_date"),
                         F.col(DAY).alias("last_seen_date"), (F.col(DAY) == F.lit(last_day)).alias("is_current"))


def current_shipments(view: LakeView) -> DataFrame:
    ship = view.processed("shipments")
    latest = history.latest_by_day(ship, "shipment_id", SHIPMENT_STATE)
    return latest.select(
        "shipment_id", *SHIPMENT_STATE, F.col("first_day").alias("first_ingest_date"),
        F.col("last_day").alias("last_ingest_date"), F.col("days").alias("versions"),
    )


def shipment_current_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current state of every shipment: its latest valid record wins."""
    return _merged_from_tables(spark, tables_dir, CURRENT_SHIPMENTS).select(
        "shipment_id", *SHIPMENT_STATE, F.col("first_day").alias("first_ingest_date"),
        F.col(DAY).alias("last_ingest_date"), F.size("days").cast("long").alias("versions"))
