"""Delivery reports over the curated model and the processed orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.measures import round_half_away
from ..operators.lookup import look_up
from ..sources.lake import read_table
from . import kpis
from .layers import LakeView

DAY = "ingest_date"


def kpi_carrier_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume, punctuality, mean delay and mean cost per carrier over all days."""
    return kpis.carrier_performance(LakeView(spark, tables_dir).fact)


def kpi_warehouse_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incident rate per origin warehouse with the warehouse's city of the same day."""
    view = LakeView(spark, tables_dir)
    return kpis.warehouse_incidents(view.fact, view.dim_warehouse)


def kpi_status_by_service(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shipments per service level and status."""
    return kpis.status_by_service(LakeView(spark, tables_dir).fact)


def kpi_slowest_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten routes with the highest mean delay among routes with two or more deliveries."""
    view = LakeView(spark, tables_dir)
    return kpis.slowest_routes(view.fact, view.dim_route)


def kpi_report(spark: SparkSession, lake_root: str) -> DataFrame:
    """All four delivery KPIs, cell by cell, from a stored lake's curated tables."""
    fact, warehouses, routes = (read_table(spark, lake_root, "curated", t)
                                for t in ("fact_shipments", "dim_warehouse", "dim_route"))
    return kpis.report_cells({
        "kpi_carrier_performance": (kpis.carrier_performance(fact), ["carrier"]),
        "kpi_warehouse_incidents": (kpis.warehouse_incidents(fact, warehouses), ["origin_warehouse_id", "warehouse_city"]),
        "kpi_status_by_service": (kpis.status_by_service(fact), ["service_level", "status"]),
        "kpi_slowest_routes": (kpis.slowest_routes(fact, routes), ["route_id", "origin_city", "destination_city", "carrier"]),
    })


def delay_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether late deliveries come from late departures or from slow transport."""
    return kpis.delay_attribution(LakeView(spark, tables_dir).fact)


def kpi_service_level_punctuality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether faster service levels arrive on time."""
    return kpis.service_level_punctuality(LakeView(spark, tables_dir).fact)


def carrier_daily_on_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily on-time rate per carrier with a trailing seven-day rate."""
    return kpis.carrier_daily_on_time(LakeView(spark, tables_dir).fact)


def delay_percentiles_by_carrier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact nearest-rank median, 90th and 99th percentile of delivery delay per carrier."""
    return kpis.delay_percentiles(LakeView(spark, tables_dir).fact)


def approx_delay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based delay percentiles per carrier with rank error below 0.01 %."""
    return kpis.approx_delay_percentiles(LakeView(spark, tables_dir).fact)


def customer_shipping_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shipments, deliveries, punctuality, spend and incidents per customer."""
    return kpis.customer_summary(LakeView(spark, tables_dir).fact)


def dim_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily warehouse dimension."""
    return LakeView(spark, tables_dir).dim_warehouse.drop(DAY)


def dim_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily route dimension with the origin warehouse's city and province."""
    return LakeView(spark, tables_dir).dim_route.drop(DAY)


def fact_shipments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shipment fact with order and route attributes and delivery measures."""
    return LakeView(spark, tables_dir).fact.drop(DAY)


def warehouse_utilisation(orders: DataFrame, warehouses: DataFrame) -> DataFrame:
    daily = orders.groupBy("origin_warehouse_id", DAY).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("num_packages").cast("long").alias("packages")
    )
    joined = look_up(daily, "origin_warehouse_id", warehouses, "warehouse_id", {"capacity_packages": "capacity_packages"})
    return joined.select(
        "origin_warehouse_id", DAY, "orders", "packages", "capacity_packages",
        round_half_away(F.col("packages") * 100.0 / F.col("capacity_packages"), 2).alias("utilisation_pct"),
    )


def warehouse_daily_utilisation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Packages ordered from each warehouse per day against its capacity that day."""
    view = LakeView(spark, tables_dir)
    return warehouse_utilisation(view.processed("orders"), view.processed("warehouses"))


def destination_daily_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, packages and weight per destination city and day."""
    orders = LakeView(spark, tables_dir).processed("orders")
    return orders.groupBy("destination_city", DAY).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("num_packages").cast("long").alias("packages"),
        F.sum("total_weight_kg").alias("total_weight_kg"),
    )


def orders_without_shipments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid orders that no valid shipment of any day refers to (an anti join)."""
    view = LakeView(spark, tables_dir)
    used = view.processed("shipments").select(F.col("order_id").alias("__used")).distinct()
    orders = view.processed("orders")
    return orders.join(used, F.col("order_id") == F.col("__used"), "left_anti").select(
        "order_id", DAY, "customer_id", "service_level", "order_ts"
    )


def approx_daily_customers(spark: SparkSession, tables_dir: str, lg_entries: int = 14) -> DataFrame:
    """Distinct customers per warehouse and day from a theta sketch.

    The sketch is exact while a group has fewer distinct values than its nominal entries
    (2^lg_entries) and keeps a relative standard error near 1/sqrt(2^lg_entries) above that; it is
    merged map-side, so no group's customer list ever moves whole.
    """
    orders = LakeView(spark, tables_dir).processed("orders")
    return orders.groupBy("origin_warehouse_id", DAY).agg(
        F.count(F.lit(1)).alias("orders"),
        F.theta_sketch_estimate(F.theta_sketch_agg("customer_id", lg_entries)).cast("long").alias("approx_customers"),
    )


def approx_top_scan_cities(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` cities with most tracking scans.

    Counts per city are combined inside each map task before the shuffle, so only one partial
    count per city and task moves; city cardinality is small, making the per-city count exact at
    the cost of a sketch. The error bound therefore holds with zero error.
    """
    events = LakeView(spark, tables_dir).processed("delivery_events")
    return (
        events.groupBy("location_city").agg(F.count(F.lit(1)).alias("approx_scans"))
        .orderBy(F.col("approx_scans").desc(), F.col("location_city").asc_nulls_last()).limit(k)
    )
