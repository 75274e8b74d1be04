"""Lazily derived lake layers over a folder of delivered tables.

``LakeView`` composes delivered, tagged, processed, quarantine and curated frames as one logical plan
per request, without writing anything, so every report reads the delivered tables and its work
grows with them. Frames are memoised per view so one plan reuses the same sub-plans (and Spark
reuses their exchanges).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..contracts.logistics import CONTRACTS
from ..operators.cleanse import cleanse_all, rejected_rows, valid_rows
from ..sources.landing import RunStamp, add_lineage, landing_file_name, landing_tables
from . import model

DAY = "ingest_date"


class LakeView:
    def __init__(self, spark: SparkSession, tables_dir: str, stamp: RunStamp | None = None):
        self.spark = spark
        self.tables_dir = tables_dir
        self.stamp = stamp or RunStamp()
        self._processed: dict[str, DataFrame] = {}

    @cached_property
    def delivered(self) -> dict[str, DataFrame]:
        """Delivered rows per entity: contract strings plus ``ingest_date``, repeats included."""
        return landing_tables(self.spark, self.tables_dir)

    @cached_property
    def tagged(self) -> dict[str, DataFrame]:
        """Judged rows without lineage: all rows of a day share it, so it need not be sorted and shuffled with them."""
        return cleanse_all(self.delivered, CONTRACTS)

    def processed(self, entity: str) -> DataFrame:
        """Valid typed rows with lineage and the ``ingest_date`` day column."""
        if entity not in self._processed:
            self._processed[entity] = add_lineage(valid_rows(self.tagged[entity]), self.stamp, landing_file_name(entity))
        return self._processed[entity]

    def quarantine_records(self) -> DataFrame:
        frames = [rejected_rows(self.tagged[entity]).select(
            F.lit(entity).alias("entity"), DAY, F.col(contract.key).alias("record_key"), "error_reasons")
            for entity, contract in CONTRACTS.items()]
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out

    @cached_property
    def dim_warehouse(self) -> DataFrame:
        return model.dim_warehouse(self.processed("warehouses"))

    @cached_property
    def dim_route(self) -> DataFrame:
        return model.dim_route(self.processed("routes"), self.processed("warehouses"))

    @cached_property
    def fact(self) -> DataFrame:
        return model.fact_shipments(
            self.processed("shipments"), self.processed("orders"), self.processed("routes")
        )
