"""File inventories of the landing folder and of the object store copy.

Listings are tables of ``(key, size, time)``; classifying keys and comparing two listings are
plain column expressions and joins, so they scale with the number of files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ENTITY_FOLDERS = ("warehouses", "routes", "orders", "shipments", "delivery_events")
ENTITY_KEY = r"^(warehouses|routes|orders|shipments|delivery_events)/ingest_date=([0-9]{4}-[0-9]{2}-[0-9]{2})/([^/]+)\z"
MANIFEST_KEY = r"^_manifests/errors_manifest_([0-9]{8})\.json\z"


def classify_keys(listing: DataFrame, key_col: str = "file_key") -> DataFrame:
    """Add ``entity`` (an entity folder or ``manifest``) and ``ingest_date``; other keys get nulls.

    Dates must be real calendar dates; keys are matched exactly (case-sensitive).
    """
    k = F.col(key_col)
    entity_day = F.try_to_date(F.regexp_extract(k, ENTITY_KEY, 2), "yyyy-MM-dd")
    manifest_day = F.try_to_date(F.regexp_extract(k, MANIFEST_KEY, 1), "yyyyMMdd")
    is_entity = k.rlike(ENTITY_KEY) & entity_day.isNotNull()
    is_manifest = k.rlike(MANIFEST_KEY) & manifest_day.isNotNull()
    return listing.withColumns({
        "entity": F.when(is_entity, F.regexp_extract(k, ENTITY_KEY, 1))
                   .when(is_manifest, F.lit("manifest")),
        "ingest_date": F.when(is_entity, entity_day).when(is_manifest, manifest_day),
    })


def local_files(listing: DataFrame) -> DataFrame:
    return classify_keys(listing).where(F.col("entity").isNotNull())


def day_inventory(listing: DataFrame) -> DataFrame:
    """Files and bytes per day and entity, with an error for a missing entity and a warning
    for a missing manifest. Days are those with at least one entity file."""
    files = local_files(listing)
    days = files.where(F.col("entity") != "manifest").select("ingest_date").distinct()
    expected = days.select("ingest_date", F.explode(F.array(*[F.lit(e) for e in (*ENTITY_FOLDERS, "manifest")]))
                           .alias("entity"))
    per = files.groupBy("ingest_date", "entity").agg(
        F.count(F.lit(1)).alias("files"), F.sum("size_bytes").alias("total_bytes")
    )
    joined = expected.join(per, ["ingest_date", "entity"], "left")
    n = F.coalesce(F.col("files"), F.lit(0).cast("long"))
    severity: Column = (
        F.when((n == 0) & (F.col("entity") == "manifest"), F.lit("warning"))
        .when(n == 0, F.lit("error")).otherwise(F.lit("ok"))
    )
    return joined.select(
        "ingest_date", "entity", n.alias("files"),
        F.coalesce(F.col("total_bytes"), F.lit(0).cast("long")).alias("total_bytes"), severity.alias("severity"),
    )


def compare_with_store(listing: DataFrame, objects: DataFrame, prefix: str = "landing/",
                       by_hash: bool = False) -> DataFrame:
    """Upload decision per local file: ``new``, ``changed`` (size differs) or ``unchanged``.

    With ``by_hash`` a file is also ``changed`` when its ``content_hash`` differs from the
    object's ``etag`` (both columns must then exist).
    """
    files = local_files(listing)
    store_cols = [F.col("object_key").alias("__okey"), F.col("size_bytes").alias("stored_size_bytes")]
    if by_hash:
        store_cols.append(F.col("etag").alias("__etag"))
    store = objects.select(*store_cols)
    joined = files.join(store, F.concat(F.lit(prefix), F.col("file_key")) == F.col("__okey"), "left")
    differs = F.col("stored_size_bytes") != F.col("size_bytes")
    if by_hash:
        differs = differs | (F.col("__etag") != F.col("content_hash"))
    status = (F.when(F.col("__okey").isNull(), F.lit("new"))
              .when(differs, F.lit("changed")).otherwise(F.lit("unchanged")))
    return joined.select("file_key", "size_bytes", "stored_size_bytes", status.alias("status"),
                         "entity", "ingest_date")


def days_to_reingest(decisions: DataFrame) -> DataFrame:
    """Entity-days with a new or changed file, with new, changed and total file counts."""
    ent = decisions.where(F.col("entity") != "manifest")
    g = ent.groupBy("ingest_date", "entity").agg(
        F.count_if(F.col("status") == "new").alias("new_files"),
        F.count_if(F.col("status") == "changed").alias("changed_files"),
        F.count(F.lit(1)).alias("total_files"),
    )
    return g.where((F.col("new_files") + F.col("changed_files")) > 0)
