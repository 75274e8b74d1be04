"""Reports on the cleansing of delivered rows: processed and quarantine layers, reasons, cascades."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..contracts.logistics import CONTRACTS
from ..operators.cleanse import LINEAGE, entity_counts, rejected_rows
from .layers import LakeView

DAY = "ingest_date"


def _processed_output(spark: SparkSession, tables_dir: str, entity: str) -> DataFrame:
    contract = CONTRACTS[entity]
    return LakeView(spark, tables_dir).processed(entity).select(*contract.field_names, *LINEAGE)


def processed_warehouses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid, typed warehouse snapshot rows of every delivery day."""
    return _processed_output(spark, tables_dir, "warehouses")


def processed_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid, typed route snapshot rows of every delivery day."""
    return _processed_output(spark, tables_dir, "routes")


def processed_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid, typed orders of every delivery day."""
    return _processed_output(spark, tables_dir, "orders")


def processed_shipments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid, typed shipments of every delivery day."""
    return _processed_output(spark, tables_dir, "shipments")


def processed_delivery_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid, typed tracking events of every delivery day."""
    return _processed_output(spark, tables_dir, "delivery_events")


def quarantine_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rejected row with the ordered list of rules it breaks."""
    return LakeView(spark, tables_dir).quarantine_records()


def cleanse_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """raw = valid + quarantined + duplicates per entity and day, without writing anything."""
    view = LakeView(spark, tables_dir)
    frames = [entity_counts(view.tagged[e], e) for e in CONTRACTS]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def reason_summary(records: DataFrame) -> DataFrame:
    """Rows per (entity, day, reason) and their share of that entity-day's quarantine."""
    totals = records.groupBy("entity", "ingest_date").agg(F.count(F.lit(1)).alias("__total"))
    per_reason = (
        records.select("entity", "ingest_date", F.explode(F.array_distinct("error_reasons")).alias("reason"))
        .groupBy("entity", "ingest_date", "reason").agg(F.count(F.lit(1)).alias("rows"))
    )
    return per_reason.join(totals, ["entity", "ingest_date"]).select(
        "entity", "ingest_date", "reason", "rows",
        (F.col("rows").cast("double") / F.col("__total")).alias("share"),
    )


def quarantine_reason_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which rules reject most data, per entity and day."""
    return reason_summary(LakeView(spark, tables_dir).quarantine_records())


def cascade_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split reference failures into parents never delivered and parents delivered but rejected."""
    view = LakeView(spark, tables_dir)
    frames = []
    for entity, contract in CONTRACTS.items():
        for ref in contract.references:
            parent = CONTRACTS[ref.parent]
            refs = rejected_rows(view.tagged[entity]).where(
                F.array_contains("error_reasons", f"E03:{ref.field}")
            ).select(DAY, F.col(ref.field).alias("__ref"))
            delivered = view.delivered[ref.parent].select(
                F.col(DAY).alias("__pd"), F.col(parent.key).alias("__pk")
            ).distinct()
            matched = refs.join(
                delivered, (F.col("ingest_date") == F.col("__pd")) & (F.col("__ref") == F.col("__pk")), "left"
            )
            frames.append(matched.groupBy("ingest_date").agg(
                F.count_if(F.col("__pk").isNull()).alias("missing_parent"),
                F.count_if(F.col("__pk").isNotNull()).alias("rejected_parent"),
            ).select(F.lit(entity).alias("entity"), F.lit(ref.field).alias("field_name"),
                     "ingest_date", "missing_parent", "rejected_parent"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
