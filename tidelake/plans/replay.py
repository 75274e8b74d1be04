"""Bring quarantined shipments and events back into a stored lake once their parents are known.

Rows rejected only because a parent was missing on their own day are accepted if it was valid then or on
an earlier day. A row is first added to processed and then taken out of quarantine. If a run
stops in between, the next one finds the row in both and completes the move.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..contracts.logistics import CONTRACTS
from ..contracts.rules import Row
from ..operators.cleanse import LINEAGE
from ..operators.replay import latest_parent_day, only_reference_failures
from ..session import fresh_dir
from ..sources.lake import finish_rewrites, read_table, rewrite_days, table_path

DAY = "ingest_date"
REPLAYED = ("shipments", "delivery_events")


def _keys(processed: DataFrame, key: str) -> DataFrame:
    return processed.select(key, DAY).distinct()


def promotable(spark: SparkSession, root: str, entity: str) -> DataFrame:
    """Quarantined rows whose parents are all valid by their day and whose key isn't processed yet.

    ``parent_ingest_date`` is the latest such day of the first parent.
    """
    contract = CONTRACTS[entity]
    rows = read_table(spark, root, "quarantine", entity).where(only_reference_failures("error_reasons"))
    days = []
    for ref in contract.references:
        days.append(f"__{ref.parent}_day")
        parents = read_table(spark, root, "processed", ref.parent)
        rows = latest_parent_day(rows, ref.field, parents, CONTRACTS[ref.parent].key, days[-1])
    known = reduce(lambda a, b: a & b, [F.col(d).isNotNull() for d in days])
    rows = rows.where(known).withColumn("parent_ingest_date", F.col(days[0])).drop(*days)
    return rows.join(_keys(read_table(spark, root, "processed", entity), contract.key), [contract.key, DAY], "left_anti")


def promote(rows: DataFrame, root: str, entity: str) -> None:
    """Add rows to the processed layer, typed, beside those that their days hold already."""
    row = Row(CONTRACTS[entity].types(), F.col, F.col(DAY))
    typed = rows.select(*(c.alias(n) for n, c in row.value.items()), *LINEAGE, DAY)
    typed.hint("rebalance", DAY).write.mode("append").partitionBy(DAY).parquet(table_path(root, "processed", entity))


def clear_promoted(spark: SparkSession, root: str, entity: str) -> None:
    """Take rows out of quarantine whose key now stands in processed on the same day."""
    key = CONTRACTS[entity].key
    rejected = read_table(spark, root, "quarantine", entity)
    accepted = _keys(read_table(spark, root, "processed", entity), key)
    days = [r[0] for r in rejected.join(accepted, [key, DAY], "left_semi").select(DAY).distinct().collect()]
    left = rejected.where(F.col(DAY).isin(days)).join(accepted, [key, DAY], "left_anti").select(*rejected.columns)
    rewrite_days(left, root, "quarantine", entity, days)


def replay(spark: SparkSession, root: str) -> DataFrame:
    """Promote what can be promoted in the lake at ``root``, shipments first, and list it.

    A second run promotes nothing. The shipment fact takes promoted shipments in when their day is
    curated again.
    """
    finish_rewrites(spark, root)
    promoted = []
    for entity in REPLAYED:
        path = fresh_dir(spark, "promoted")
        promotable(spark, root, entity).write.parquet(path)
        rows = spark.read.parquet(path)
        promote(rows, root, entity)
        clear_promoted(spark, root, entity)
        promoted.append(rows.select(F.lit(entity).alias("entity"), F.col(CONTRACTS[entity].key).alias("record_key"), DAY,
                                    "parent_ingest_date"))
    return reduce(DataFrame.unionByName, promoted)
