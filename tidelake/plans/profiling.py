"""Reports over delivered rows as they arrive, repeats and bad values included."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..contracts.logistics import CONTRACTS, COUNTRIES, ID_PATTERNS
from ..functions.parse import is_present, parse_as, parse_timestamp
from ..sources.landing import landing_table

DAY = "ingest_date"


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def id_pattern_mismatches(delivered: DataFrame, entity: str, patterns: dict[str, str]) -> DataFrame:
    """Checked (non-empty) values and pattern mismatches per field and day, in one scan."""
    aggs = []
    for name, pattern in patterns.items():
        c = F.col(name)
        aggs += [
            F.count_if(is_present(c)).alias(f"{name}__checked"),
            F.count_if(is_present(c) & ~c.rlike(pattern)).alias(f"{name}__bad"),
        ]
    per_day = delivered.groupBy(DAY).agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(n).alias("field_name"), F.col(f"{n}__checked").alias("checked_values"),
                 F.col(f"{n}__bad").alias("mismatches"))
        for n in patterns
    ])).alias("s")
    return per_day.select(DAY, stacked).select(
        F.lit(entity).alias("entity"), "s.field_name", DAY, "s.checked_values", "s.mismatches"
    )


def check_id_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identifiers and postal codes that break their documented formats, per field and day."""
    frames = []
    for entity in CONTRACTS:
        patterns = {f: p for (e, f), p in ID_PATTERNS.items() if e == entity}
        if patterns:
            frames.append(id_pattern_mismatches(landing_table(spark, tables_dir, entity), entity, patterns))
    return _union(frames)


def check_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warehouse snapshot rows whose country code is not a documented country."""
    wh = landing_table(spark, tables_dir, "warehouses")
    c = F.col("country_code")
    return wh.where(is_present(c) & ~c.isin(*COUNTRIES)).select("warehouse_id", DAY, "country_code")


def duplicate_keys(delivered: DataFrame, entity: str, key: str) -> DataFrame:
    """Keys delivered more than once in a day: copies and distinct versions among them.

    Exact copies collapse in the first (map-side combined) aggregation, so a heavily repeated
    row never reaches a reducer as many rows.
    """
    cols = [c for c in delivered.columns]
    versions = delivered.where(is_present(F.col(key))).groupBy(*cols).agg(F.count(F.lit(1)).alias("__n"))
    return versions.groupBy(DAY, key).agg(
        F.sum("__n").cast("long").alias("copies"), F.count(F.lit(1)).alias("versions")
    ).where(F.col("copies") >= 2).select(
        F.lit(entity).alias("entity"), DAY, F.col(key).alias("record_key"), "copies", "versions"
    )


def duplicate_key_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Same-day repeated keys per entity, with copies and distinct versions."""
    return _union([
        duplicate_keys(landing_table(spark, tables_dir, e), e, c.key) for e, c in CONTRACTS.items()
    ])


def cross_day_keys(delivered: DataFrame, entity: str, key: str) -> DataFrame:
    per_day = delivered.where(is_present(F.col(key))).groupBy(key, DAY).agg(F.count(F.lit(1)).alias("__n"))
    return per_day.groupBy(key).agg(
        F.count(F.lit(1)).alias("days"), F.min(DAY).alias("first_ingest_date"),
        F.max(DAY).alias("last_ingest_date"), F.sum("__n").cast("long").alias("rows"),
    ).where(F.col("days") >= 2).select(
        F.lit(entity).alias("entity"), F.col(key).alias("record_key"), "days",
        "first_ingest_date", "last_ingest_date", "rows",
    )


def cross_day_redeliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, shipments and events delivered on more than one day."""
    return _union([
        cross_day_keys(landing_table(spark, tables_dir, e), e, CONTRACTS[e].key)
        for e in ("orders", "shipments", "delivery_events")
    ])


def late_arriving_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Histogram of days between an event's UTC date and the day it was delivered."""
    ev = landing_table(spark, tables_dir, "delivery_events")
    ts = parse_timestamp(F.col("event_ts"))
    # A timestamp that parses has the strict UTC form, so its first ten characters are its UTC date.
    return ev.where(ts.isNotNull()).select(
        DAY, F.date_diff(F.col(DAY), F.to_date(F.substring("event_ts", 1, 10))).alias("lag_days")
    ).groupBy(DAY, "lag_days").agg(F.count(F.lit(1)).alias("events"))


def column_profile(delivered: DataFrame, entity: str) -> DataFrame:
    """Rows, nulls, empties, unparseable and distinct values per column and day.

    Each row is unpivoted into one (column, value) pair per contract column so the distinct
    count runs as one grouped aggregation over (day, column, value).
    """
    contract = CONTRACTS[entity]
    pairs = F.explode(F.array(*[
        F.struct(
            F.lit(f.name).alias("column_name"), F.col(f.name).alias("value"),
            (is_present(F.col(f.name)) & parse_as(F.col(f.name), f.type).isNull()).alias("bad"),
        )
        for f in contract.fields
    ])).alias("p")
    long = delivered.select(DAY, pairs).select(DAY, "p.column_name", "p.value", "p.bad")
    return long.groupBy(DAY, "column_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("value").isNull()).alias("nulls"),
        F.count_if(F.col("value") == "").alias("empties"),
        F.count_if(F.col("bad")).alias("unparseable"),
        F.count_distinct("value").alias("distinct_values"),
    ).select(F.lit(entity).alias("entity"), "column_name", DAY, "rows", "nulls", "empties",
             "unparseable", "distinct_values")


def landing_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile of every delivered contract column per entity and day."""
    return _union([column_profile(landing_table(spark, tables_dir, e), e) for e in CONTRACTS])
