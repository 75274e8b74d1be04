"""Change tracking over daily snapshots and increments: diffs, versions and current state."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY = "ingest_date"


def _changed(a: Column, b: Column) -> Column:
    return ~a.eqNullSafe(b)


def snapshot_changes(rows: DataFrame, key: str, fields: list[str],
                     typed: dict[str, str], raw: dict[str, str]) -> DataFrame:
    """Field changes between each row and the same key's row on its latest earlier day.

    ``typed`` and ``raw`` map a field to the column holding its typed value and its delivered
    string. Comparison is on typed values, null-safe; output shows the delivered strings.
    """
    w = Window.partitionBy(key).orderBy(DAY)
    prev = rows.select(
        key, DAY, F.lag(DAY).over(w).alias("previous_ingest_date"),
        *[F.struct(F.col(typed[f]).alias("t"), F.col(raw[f]).alias("s")).alias(f"__cur_{f}") for f in fields],
        *[F.lag(F.struct(F.col(typed[f]).alias("t"), F.col(raw[f]).alias("s"))).over(w).alias(f"__prev_{f}")
          for f in fields],
    ).where(F.col("previous_ingest_date").isNotNull())
    diffs = F.explode(F.array(*[
        F.when(_changed(F.col(f"__cur_{f}.t"), F.col(f"__prev_{f}.t")), F.struct(
            F.lit(f).alias("field_name"), F.col(f"__prev_{f}.s").alias("old_value"),
            F.col(f"__cur_{f}.s").alias("new_value"),
        ))
        for f in fields
    ])).alias("d")
    return prev.select(F.col(key).alias("record_key"), DAY, "previous_ingest_date", diffs) \
        .where(F.col("d").isNotNull()) \
        .select("record_key", DAY, "previous_ingest_date", "d.field_name", "d.old_value", "d.new_value")


def merge_versions(stored: DataFrame | None, rows: DataFrame, key: str, attrs: list[str]) -> DataFrame:
    """Type-2 history of (key, attrs, valid_from, valid_to) with the last day each version was seen.

    A version starts on a key's first day and on every day its attributes change; ``valid_to`` is the
    start of the next one, null for the current one. Days come in date order: rows of a day that a
    key's current version has reached already change nothing.
    """
    seen = rows.select(key, *attrs, F.col(DAY).alias("valid_from"), DAY)
    if stored is not None:
        current = stored.where("valid_to IS NULL").drop("valid_to")
        reached = current.select(key, F.col(DAY).alias("__reached"))
        later = F.col("__reached").isNull() | (F.col(DAY) > F.col("__reached"))
        seen = current.unionByName(seen.join(reached, key, "left").where(later).drop("__reached"))
    by_day = Window.partitionBy(key).orderBy(DAY)
    starts = _changed(F.lag(F.struct(*attrs)).over(by_day), F.struct(*attrs)).cast("int")
    versions = seen.withColumn("__starts", starts).withColumn("__version", F.sum("__starts").over(by_day)) \
        .groupBy(key, *attrs, "__version").agg(F.min("valid_from").alias("valid_from"), F.max(DAY).alias(DAY))
    merged = versions.drop("__version").withColumn(
        "valid_to", F.lead("valid_from").over(Window.partitionBy(key).orderBy("valid_from")))
    return merged if stored is None else merged.unionByName(stored.where("valid_to IS NOT NULL"))


def latest_by_day(rows: DataFrame, key: str, attrs: list[str]) -> DataFrame:
    """Attributes from each key's latest day, with first and last day and number of days.

    One aggregation with a map-side partial step (``max`` of a struct led by the day), so the
    result is the same whatever order days were loaded in, and loading a day twice changes
    nothing.
    """
    g = rows.groupBy(key).agg(
        F.max(F.struct(F.col(DAY).alias("__d"), *[F.col(a) for a in attrs])).alias("__last"),
        F.min(DAY).alias("first_day"), F.max(DAY).alias("last_day"),
        F.count_distinct(DAY).alias("days"),
    )
    return g.select(key, *[F.col(f"__last.{a}").alias(a) for a in attrs], "first_day", "last_day", "days")


def merge_latest(stored: DataFrame | None, rows: DataFrame, key: str, attrs: list[str], with_days: bool = False) -> DataFrame:
    """Current state of (key, attrs, first_day) with the last day each key was seen; its attributes come from there.

    Days may come again or out of order; of a day that comes again, the new rows count. ``with_days``
    also keeps the list of a key's days, for keys that come on few of them.
    """
    days = {"days": F.array(DAY)} if with_days else {}
    both = rows.select(key, *attrs, F.col(DAY).alias("first_day"), DAY).withColumns({"__new": F.lit(True), **days})
    if stored is not None:
        both = both.unionByName(stored.withColumn("__new", F.lit(False)))
    if with_days:
        days = {"days": F.array_distinct(F.flatten(F.collect_list("days")))}
    merged = both.groupBy(key).agg(F.max(F.struct(DAY, "__new", *attrs)).alias("__last"), F.min("first_day").alias("first_day"),
                                   *(c.alias(n) for n, c in days.items()))
    return merged.select(key, *(f"__last.{a}" for a in attrs), "first_day", f"__last.{DAY}", *days)
