"""Shipment tracking reports over the valid tracking events of all days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..contracts.logistics import OPEN_STATUSES
from ..functions.measures import hours_between
from ..functions.parse import parse_timestamp
from ..operators import tracking
from ..operators.history import latest_by_day
from ..session import fresh_dir
from .history import current_shipments
from .layers import LakeView


def valid_events(view: LakeView) -> DataFrame:
    ev = view.processed("delivery_events").select(
        "event_id", "shipment_id", "event_ts", "event_type", "location_city"
    )
    return tracking.once_per_event(ev)


def shipment_latest_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest tracking event of every shipment: its current position and state."""
    return tracking.latest_status(valid_events(LakeView(spark, tables_dir)))


def shipment_event_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seconds between consecutive tracking events of each shipment."""
    return tracking.event_gaps(valid_events(LakeView(spark, tables_dir)))


def event_order_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events that come after a later lifecycle stage of the same shipment."""
    return tracking.order_anomalies(valid_events(LakeView(spark, tables_dir)))


def double_scans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated scans of the same shipment, type and place within five minutes."""
    return tracking.repeated_scans(valid_events(LakeView(spark, tables_dir)), 300)


def hub_daily_throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scans and distinct shipments per city and UTC day."""
    return tracking.daily_throughput(valid_events(LakeView(spark, tables_dir)))


# Status rules: which last event type each recorded status allows.
def status_mismatches(current: DataFrame, latest: DataFrame) -> DataFrame:
    joined = current.select("shipment_id", "status").join(
        latest.select("shipment_id", "last_event_type", "events"), "shipment_id", "left"
    )
    last = F.col("last_event_type")
    events = F.coalesce(F.col("events"), F.lit(0).cast("long"))
    status = F.col("status")
    broken = (
        ((status == "created") & (events > 0))
        | ((status == "delivered") & ~F.coalesce(last == "delivered", F.lit(False)))
        | ((status == "returned") & ~F.coalesce(last == "returned", F.lit(False)))
        | (status.isin("in_transit", "delayed", "lost")
           & ((events == 0) | F.coalesce(last.isin("delivered", "returned"), F.lit(False))))
    )
    return joined.where(broken).select("shipment_id", "status", "last_event_type", events.alias("events"))


def status_event_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shipments whose recorded status disagrees with their tracking events."""
    view = LakeView(spark, tables_dir)
    return status_mismatches(current_shipments(view), tracking.latest_status(valid_events(view)))


def event_dwell_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median wait between consecutive scans per city and day, to see where parcels pile up."""
    return tracking.dwell_by_city(valid_events(LakeView(spark, tables_dir)))


def overdue(fact: DataFrame, latest: DataFrame, as_of: Column) -> DataFrame:
    """Open shipments whose planned delivery lies before ``as_of``, by the latest version of each."""
    fields = ["customer_id", "carrier", "service_level", "status", "planned_delivery_ts", "actual_delivery_ts"]
    now = latest_by_day(fact, "shipment_id", fields).where(
        F.col("actual_delivery_ts").isNull() & F.col("status").isin(*OPEN_STATUSES) & (F.col("planned_delivery_ts") < as_of))
    return now.join(latest.select("shipment_id", "last_location_city"), "shipment_id", "left").select(
        "shipment_id", *fields[:-1], hours_between("planned_delivery_ts", as_of).alias("hours_overdue"), "last_location_city")


def overdue_shipments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Worklist of overdue shipments at the end of the last delivery day, with where they were last seen."""
    view = LakeView(spark, tables_dir)
    last_day = view.delivered["shipments"].agg(F.max("ingest_date")).first()[0]
    as_of = parse_timestamp(F.date_format(F.date_add(F.lit(last_day), 1), "yyyy-MM-dd'T00:00:00Z'"))
    return overdue(view.fact, tracking.latest_status(valid_events(view)), as_of)


def tracking_records(fact: DataFrame, events: DataFrame) -> DataFrame:
    """One record per shipment: its latest version and all of its scans in order, an empty list if it has none."""
    fields = ["order_id", "customer_id", "carrier", "status", "planned_delivery_ts", "actual_delivery_ts"]
    scan = F.struct("event_ts", tracking.lifecycle_rank().alias("rank"), "event_id", "event_type", "location_city")
    scans = events.groupBy("shipment_id").agg(F.array_sort(F.collect_list(scan)).alias("scans"))
    history = F.transform("scans", lambda s: F.struct(s["event_ts"].alias("event_ts"), s["event_type"].alias("event_type"),
                                                      s["location_city"].alias("location_city")))
    return latest_by_day(fact, "shipment_id", fields).join(scans, "shipment_id", "left").select(
        "shipment_id", *fields, F.coalesce(history, F.array()).alias("history"))


def publish_feed(records: DataFrame, path: str) -> DataFrame:
    """Write records as JSON Lines and return them as a reader of the files sees them."""
    records.write.json(path)
    return records.sparkSession.read.schema(records.schema).json(path)


def shipment_tracking_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parcel-tracking feed: the state and scan history of every shipment, published as JSON Lines."""
    view = LakeView(spark, tables_dir)
    return publish_feed(tracking_records(view.fact, valid_events(view)), fresh_dir(spark, "tracking_feed"))
