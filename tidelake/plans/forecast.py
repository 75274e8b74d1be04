"""Forecast of the packages that each warehouse has to handle, to plan its capacity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .layers import LakeView

DAY = "ingest_date"


def load_forecast(orders: DataFrame, first_day: str, n_days: int) -> DataFrame:
    """Packages per warehouse for ``n_days`` from ``first_day`` on, from the orders delivered before.

    A warehouse's mean load a day, since its first order, is scaled by how busy the weekday is over all
    warehouses: single weekdays of small warehouses have too few orders to go by. The actual load
    and that of the same weekday in the last week before stand beside it.
    """
    start = F.to_date(F.lit(first_day))
    loads = orders.groupBy("origin_warehouse_id", DAY).agg(F.sum("num_packages").alias("load"))
    past = loads.where(F.col(DAY) < start)

    days = past.groupBy(DAY).agg(F.sum("load").alias("load"))
    weekdays = days.groupBy(F.weekday(DAY).alias("weekday")).agg(F.avg("load").alias("usual"))
    busy = weekdays.select("weekday", (F.col("usual") / days.agg(F.avg("load")).scalar()).alias("busy"))

    warehouses = past.groupBy("origin_warehouse_id").agg(
        (F.sum("load") / F.datediff(start, F.min(DAY))).alias("daily"))
    ahead = F.explode(F.sequence(start, F.date_add(start, n_days - 1))).alias("forecast_date")
    wanted = warehouses.select("*", ahead).withColumns({
        "weekday": F.weekday("forecast_date"),
        "last_week": F.date_add(start, F.datediff("forecast_date", start) % 7 - 7)})
    actual = loads.select("origin_warehouse_id", F.col(DAY).alias("forecast_date"), F.col("load").alias("packages"))
    before = past.select("origin_warehouse_id", F.col(DAY).alias("last_week"), F.col("load").alias("last_week_packages"))
    return (wanted.join(actual, ["origin_warehouse_id", "forecast_date"], "left")
            .join(before, ["origin_warehouse_id", "last_week"], "left").join(busy, "weekday", "left")
            .select("origin_warehouse_id", "forecast_date", F.coalesce("packages", F.lit(0)).alias("packages"),
                    F.coalesce("last_week_packages", F.lit(0)).alias("last_week_packages"),
                    (F.col("daily") * F.coalesce("busy", F.lit(1.0))).alias("forecast_packages")))


def warehouse_load_forecast(spark: SparkSession, tables_dir: str, first_day: str = "2026-06-15", n_days: int = 14) -> DataFrame:
    """Packages ordered from each warehouse over two weeks, forecast from the weeks before."""
    return load_forecast(LakeView(spark, tables_dir).processed("orders"), first_day, n_days)
