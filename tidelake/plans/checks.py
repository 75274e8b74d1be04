"""Documented rules that cleansing does not enforce, run as reports over processed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.lookup import look_up
from .layers import LakeView

DAY = "ingest_date"


def _utc_midnight(day) -> F.Column:
    """00:00 UTC of a date, independent of the session time zone."""
    return F.to_timestamp(F.concat(F.date_format(day, "yyyy-MM-dd"), F.lit("T00:00:00Z")), "yyyy-MM-dd'T'HH:mm:ssX")


def not_future(processed: DataFrame, entity: str, key: str, field: str) -> DataFrame:
    """Rows whose date or time lies at or after the start of the day after delivery (UTC)."""
    value = F.col(field)
    as_of = F.date_add(F.col(DAY), 1)
    if dict(processed.dtypes)[field] == "date":
        late = value >= as_of
        value_ts = _utc_midnight(value)
    else:
        late = value >= _utc_midnight(as_of)
        value_ts = value
    return processed.where(late).select(
        F.lit(entity).alias("entity"), F.col(key).alias("record_key"), DAY,
        F.lit(field).alias("field_name"), value_ts.alias("value_ts"),
    )


def check_not_future(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warehouses opened, and orders placed, after the end of their delivery day."""
    view = LakeView(spark, tables_dir)
    return not_future(view.processed("warehouses"), "warehouses", "warehouse_id", "opened_date").unionByName(
        not_future(view.processed("orders"), "orders", "order_id", "order_ts"))


def check_bound_modes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stricter documented bounds: declared value not negative, distance strictly below 5000 km."""
    view = LakeView(spark, tables_dir)
    value = F.col("declared_value_eur")
    orders = view.processed("orders").where((value < 0) | F.isnan(value)).select(
        F.lit("orders").alias("entity"), F.col("order_id").alias("record_key"), DAY,
        F.lit("declared_value_eur").alias("field_name"), value.alias("value"),
    )
    routes = view.processed("routes").where(F.col("distance_km") >= 5000).select(
        F.lit("routes").alias("entity"), F.col("route_id").alias("record_key"), DAY,
        F.lit("distance_km").alias("field_name"), F.col("distance_km").alias("value"),
    )
    return orders.unionByName(routes)


def check_event_lifecycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid events outside their shipment's life: no departure, before it, or after delivery."""
    view = LakeView(spark, tables_dir)
    times = {c: c for c in ("actual_departure_ts", "actual_delivery_ts")}
    joined = look_up(view.processed("delivery_events"), "shipment_id", view.processed("shipments"), "shipment_id", times,
                     how="inner")
    violation = (
        F.when(F.col("actual_departure_ts").isNull(), F.lit("no_departure"))
        .when(F.col("event_ts") < F.col("actual_departure_ts"), F.lit("before_departure"))
        .when(F.col("actual_delivery_ts").isNotNull() & (F.col("event_ts") > F.col("actual_delivery_ts")),
              F.lit("after_delivery"))
    )
    return joined.select("event_id", DAY, "shipment_id", "event_ts", violation.alias("violation")) \
        .where(F.col("violation").isNotNull())
