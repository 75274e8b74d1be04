"""Revalidation of rows quarantined only for missing parents, once earlier days are accepted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DAY = "ingest_date"


def only_reference_failures(reasons: str | Column) -> Column:
    """Whether a stored list of reasons, joined by ';', names nothing but missing parents."""
    return F.regexp_like(reasons, F.lit(r"^E03:\w+(;E03:\w+)*\z"))


def latest_parent_day(children: DataFrame, field: str, parents: DataFrame, key: str, out: str) -> DataFrame:
    """Add ``out``: the latest day up to the child's own on which ``field`` was a valid parent's key.

    Each parent key comes with the list of its days, so a child stays one row however often its
    parent was delivered. Children without such a day get null.
    """
    days = parents.groupBy(F.col(key).alias("__key")).agg(F.collect_set(DAY).alias("__days"))
    found = children.join(days, F.col(field) == F.col("__key"), "left")
    return found.withColumn(out, F.array_max(F.filter("__days", lambda d: d <= F.col(DAY)))).drop("__key", "__days")
