"""Quality certification of processed tables and invariants of the curated model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..contracts.logistics import INCIDENT_STATUSES, SERVICE_LEVELS, STATUSES
from ..operators import quality as q
from .layers import LakeView

DAY = "ingest_date"

ORDERS_RULES = [
    q.complete("order_id"), q.complete("customer_id"), q.complete("order_ts"), q.unique("order_id"),
    q.in_set("service_level", SERVICE_LEVELS), q.greater_than("total_weight_kg", 0),
    q.greater_than("num_packages", 0),
]
SHIPMENTS_RULES = [
    q.complete("shipment_id"), q.complete("order_id"), q.complete("route_id"), q.unique("shipment_id"),
    q.in_set("status", STATUSES), q.greater_than("cost_eur", 0),
]


def dq_orders_ruleset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score processed orders (all days together) against the orders ruleset."""
    return q.score_ruleset(spark, LakeView(spark, tables_dir).processed("orders"), ORDERS_RULES)


def dq_shipments_ruleset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score processed shipments (all days together) against the shipments ruleset."""
    return q.score_ruleset(spark, LakeView(spark, tables_dir).processed("shipments"), SHIPMENTS_RULES)


INVARIANT_SCHEMA = T.StructType([
    T.StructField("invariant_no", T.IntegerType()), T.StructField("violations", T.LongType()),
    T.StructField("passed", T.BooleanType()),
])


def _extra_rows(df: DataFrame, keys: list[str]) -> int:
    """Rows beyond the first per key."""
    return int(df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).agg(F.sum(F.col("n") - 1)).first()[0] or 0)


def model_invariants(spark: SparkSession, dim_wh: DataFrame, dim_rt: DataFrame, fact: DataFrame,
                     processed_shipments: DataFrame) -> DataFrame:
    """Violation counts of the star schema's invariants (all zero on a correct model)."""
    delay = F.col("delivery_delay_hours")
    f = fact.agg(
        F.count_if(F.col("shipment_id").isNull() | F.col("order_id").isNull()).alias("i4"),
        F.count_if(F.col("on_time").isNotNull() & F.col("actual_delivery_ts").isNull()).alias("i5"),
        F.count_if(delay.isNotNull() & F.col("actual_delivery_ts").isNull()).alias("i6"),
        F.count_if(F.col("on_time") & (delay > 0)).alias("i7"),
        F.count_if(~F.col("on_time") & (delay <= 0)).alias("i8"),
        F.count_if(F.col("is_incident") & ~F.col("status").isin(*INCIDENT_STATUSES)).alias("i9"),
        F.count(F.lit(1)).alias("rows"),
    ).first()
    counts = {
        1: _extra_rows(dim_wh, ["warehouse_id", "_ingest_date"]),
        2: _extra_rows(dim_rt, ["route_id", "_ingest_date"]),
        3: int(dim_rt.where(F.col("origin_city").isNull()).count()),
        4: f["i4"], 5: f["i5"], 6: f["i6"], 7: f["i7"], 8: f["i8"], 9: f["i9"],
        10: int(f["rows"]) - int(processed_shipments.count()),
    }
    rows = [(n, int(v), int(v) == 0) for n, v in sorted(counts.items())]
    return spark.createDataFrame(rows, INVARIANT_SCHEMA)


def dq_model_invariants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invariants of dim_warehouse, dim_route and fact_shipments built from the delivered tables."""
    view = LakeView(spark, tables_dir)
    return model_invariants(spark, view.dim_warehouse, view.dim_route, view.fact, view.processed("shipments"))
