"""Layered lake layout on Parquet: ``{root}/{layer}/{table}/ingest_date=YYYY-MM-DD/``.

Writes replace whole days and leave other days alone, so a rerun of a day is idempotent. A day
the caller asks for but whose frame has no rows is overwritten with an empty file, so stale rows
of an earlier run (old quarantine, for instance) never survive a rerun. A day that was never
written is not an empty one: reading it is an error.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DAY = "ingest_date"
LAYERS = ("landing", "raw", "processed", "quarantine", "curated")
#: Codec of stored tables, which take less room with it than with Parquet's default.
CODEC = "zstd"


class MissingDay(LookupError):
    """A day that was asked for has not been delivered or stored."""


def table_path(root: str, layer: str, table: str) -> str:
    if layer not in LAYERS:
        raise ValueError(f"unknown layer {layer!r}")
    return f"{root.rstrip('/')}/{layer}/{table}"


def day_path(root: str, layer: str, table: str, day) -> str:
    return f"{table_path(root, layer, table)}/{DAY}={_iso(day)}"


def _iso(day) -> str:
    return day.isoformat() if isinstance(day, date) else str(day)


def by_day(df: DataFrame, days: list) -> DataFrame:
    """Rows of several days brought together by day, so each day lands in a few files of the advisory size
    instead of one small file from every task."""
    return df.hint("rebalance", DAY) if len(days) > 1 else df


def write_days(df: DataFrame, root: str, layer: str, table: str, days: list, placed: bool = False) -> None:
    """Overwrite exactly ``days``, all of which ``df`` must be limited to.

    A single day goes straight to its folder. Several are brought together ``by_day`` first, unless
    they are ``placed`` so already.
    """
    if len(days) == 1:
        df.drop(DAY).write.mode("overwrite").parquet(day_path(root, layer, table, days[0]), compression=CODEC)
        return
    path = table_path(root, layer, table)
    rows = df if placed else by_day(df, days)
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(DAY).parquet(path, compression=CODEC)


def clear_days(df: DataFrame, root: str, layer: str, table: str, days: list) -> None:
    """Leave no rows on ``days``; ``df`` gives the columns."""
    for day in days:
        df.drop(DAY).limit(0).write.mode("overwrite").parquet(day_path(root, layer, table, day))


REWRITE_SCHEMA = f"id string, layer string, `table` string, {DAY} date, done boolean"


def _note_rewrite(spark: SparkSession, root: str, rewrite: tuple, days: list, done: bool) -> None:
    notes = spark.createDataFrame([(*rewrite, d, done) for d in days], REWRITE_SCHEMA)
    notes.coalesce(1).write.mode("append").parquet(f"{root.rstrip('/')}/_rewrites")


def _apply_rewrite(spark: SparkSession, root: str, rewrite: tuple, days: list) -> None:
    rows = spark.read.parquet(f"{root.rstrip('/')}/_staged/{rewrite[0]}").withColumn(DAY, F.col(DAY).cast("date"))
    filled = sorted(r[0] for r in rows.select(DAY).distinct().collect() if r[0])
    if filled:
        write_days(rows.where(F.col(DAY).isNotNull()), root, *rewrite[1:], filled, placed=True)
    clear_days(rows, root, *rewrite[1:], sorted({*days} - {*filled}))
    _note_rewrite(spark, root, rewrite, days, True)


def rewrite_days(df: DataFrame, root: str, layer: str, table: str, days: list, placed: bool = False) -> None:
    """Replace stored days by ``df``, whose rows may come from the very files that are replaced.

    Rows that weren't shuffled since they were read from stored days are ``placed``: they lie by day already.
    The rows are first written in full beside the layers. If a run stops while it replaces days,
    ``finish_rewrites`` does so again from there, so no row is lost.
    """
    if not days:
        return
    spark, rewrite = df.sparkSession, (uuid.uuid4().hex, layer, table)
    rows = df if placed else by_day(df, days)
    rows.write.parquet(f"{root.rstrip('/')}/_staged/{rewrite[0]}", compression=CODEC)
    _note_rewrite(spark, root, rewrite, days, False)
    _apply_rewrite(spark, root, rewrite, days)


def finish_rewrites(spark: SparkSession, root: str) -> None:
    """Complete the replacements that an earlier run had prepared but not finished."""
    path = f"{root.rstrip('/')}/_rewrites"
    if not folder_exists(spark, path):
        return
    open_days = spark.read.schema(REWRITE_SCHEMA).parquet(path).groupBy("id", "layer", "table", DAY) \
        .agg(F.bool_or("done").alias("done")).where("not done").collect()
    for rewrite in sorted({r[:3] for r in open_days}):
        _apply_rewrite(spark, root, rewrite, sorted(r[DAY] for r in open_days if r[:3] == rewrite))


def read_table(spark: SparkSession, root: str, layer: str, table: str, days: list | None = None,
               schema: str | None = None) -> DataFrame:
    """All days of a table, or just the folders of the given days, each of which must exist.

    A ``schema`` (DDL) that names the columns needed saves looking into the files for it.
    """
    path = table_path(root, layer, table)
    reader = spark.read.option("basePath", path)
    if schema:
        reader = reader.schema(schema)
    try:
        df = reader.parquet(*([day_path(root, layer, table, d) for d in days] if days else [path]))
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        raise MissingDay(f"{layer} {table} has no data for {', '.join(map(_iso, days or ['any day']))}") from e
    return df.withColumn(DAY, F.col(DAY).cast("date"))


def folder_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.schema(f"{DAY} date").parquet(path)
        return True
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return False


def table_exists(spark: SparkSession, root: str, layer: str, table: str) -> bool:
    return folder_exists(spark, table_path(root, layer, table))


def stored_counts(spark: SparkSession, root: str, tables: list[tuple[str, str]],
                  days: list | None = None) -> dict[tuple[str, str, date], int]:
    """Rows per layer, table and day, read back from the files of all tables in one go."""
    paths = [day_path(root, *t, d) for t in tables for d in days] if days else [table_path(root, *t) for t in tables]
    place = F.regexp_extract("file", f"/([^/]+/[^/]+)/{DAY}=[^/]+/[^/]+$", 1)
    day = F.regexp_extract("file", f"/{DAY}=([^/]+)/[^/]+$", 1)
    rows = spark.read.schema("_ingest_date string").option("recursiveFileLookup", True).parquet(*paths)
    # Paths are taken apart once for each file, not for each row.
    files = rows.groupBy(F.col("_metadata.file_path").alias("file")).agg(F.count(F.lit(1)).alias("n"))
    counts = files.groupBy(place.alias("place"), day.alias("day")).agg(F.sum("n").alias("n")).collect()
    return {(*r["place"].split("/"), date.fromisoformat(r["day"])): r["n"] for r in counts}


def merge_into(rows: DataFrame, root: str, table: str, key: str, merge: Callable[[DataFrame | None, DataFrame], DataFrame],
               live: str = "true") -> None:
    """Merge rows into a curated table that keeps each row under the last day it was seen.

    ``merge`` makes the new state of the stored rows and the new ones. Only days that hold a ``live``
    row with one of the new keys are rewritten, so the work follows the change and not the table.
    """
    spark, stored, touched = rows.sparkSession, None, set()
    new = {r[0] for r in rows.select(DAY).distinct().collect()}
    if new and table_exists(spark, root, "curated", table):
        stored = read_table(spark, root, "curated", table)
        held = stored.where(live).join(rows.select(key), key, "left_semi")
        touched = {r[0] for r in held.select(DAY).distinct().collect()}
        stored = stored.where(F.col(DAY).isin(touched | new))
    if new:
        rewrite_days(merge(stored, rows), root, "curated", table, sorted(touched | {max(new)}))
