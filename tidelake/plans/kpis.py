"""Delivery KPIs over the shipment fact (all days unless the caller filters).

Measures are doubles rounded half away from zero; sorts use the rounded values, nulls last,
with group keys as tie-breakers so results are deterministic.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.measures import count_true, pct, round_half_away, seconds_between
from ..operators.lookup import look_up

DAY = "ingest_date"


def carrier_performance(fact: DataFrame) -> DataFrame:
    g = fact.groupBy("carrier").agg(
        F.count(F.lit(1)).alias("total_shipments"),
        count_true("on_time").alias("on_time_deliveries"),
        F.avg("delivery_delay_hours").alias("__delay"),
        F.avg("cost_eur").alias("__cost"),
    )
    return g.select(
        "carrier", "total_shipments", "on_time_deliveries",
        pct("on_time_deliveries", "total_shipments", 1).alias("on_time_pct"),
        round_half_away("__delay", 2).alias("avg_delay_hours"),
        round_half_away("__cost", 2).alias("avg_cost_eur"),
    ).orderBy(F.col("on_time_pct").desc_nulls_last(), F.col("carrier").asc_nulls_last())


def warehouse_incidents(fact: DataFrame, dim_wh: DataFrame) -> DataFrame:
    """Incident rate per origin warehouse, matched to the warehouse snapshot of the same day."""
    joined = look_up(fact, "origin_warehouse_id", dim_wh, "warehouse_id", {"city": "warehouse_city"})
    g = joined.groupBy("origin_warehouse_id", "warehouse_city").agg(
        F.count(F.lit(1)).alias("total_shipments"),
        count_true("is_incident").alias("incidents"),
    )
    return g.select(
        "origin_warehouse_id", "warehouse_city", "total_shipments", "incidents",
        pct("incidents", "total_shipments", 1).alias("incident_pct"),
    ).orderBy(F.col("incident_pct").desc_nulls_last(), F.col("origin_warehouse_id").asc_nulls_last(),
              F.col("warehouse_city").asc_nulls_last())


def status_by_service(fact: DataFrame) -> DataFrame:
    return (
        fact.groupBy("service_level", "status").agg(F.count(F.lit(1)).alias("shipments"))
        .orderBy(F.col("service_level").asc_nulls_last(), F.col("shipments").desc(),
                 F.col("status").asc_nulls_last())
    )


def slowest_routes(fact: DataFrame, dim_rt: DataFrame, min_delivered: int = 2, k: int = 10) -> DataFrame:
    """Top ``k`` routes by rounded mean delay among routes with ``min_delivered`` deliveries."""
    delivered = fact.where(F.col("actual_delivery_ts").isNotNull()).select(
        DAY, "route_id", "actual_transit_hours", "delivery_delay_hours"
    )
    columns = {c: c for c in ("origin_city", "destination_city", "carrier", "expected_transit_hours")}
    joined = look_up(delivered, "route_id", dim_rt, "route_id", columns, how="inner")
    g = joined.groupBy("route_id", "origin_city", "destination_city", "carrier").agg(
        F.count(F.lit(1)).alias("delivered_shipments"),
        F.avg("actual_transit_hours").alias("__transit"),
        F.avg("expected_transit_hours").alias("__expected"),
        F.avg("delivery_delay_hours").alias("__delay"),
    ).where(F.col("delivered_shipments") >= min_delivered)
    out = g.select(
        "route_id", "origin_city", "destination_city", "carrier", "delivered_shipments",
        round_half_away("__transit", 1).alias("avg_transit_hours"),
        round_half_away("__expected", 1).alias("expected_transit_hours"),
        round_half_away("__delay", 2).alias("avg_delay_hours"),
    )
    return out.orderBy(
        F.col("avg_delay_hours").desc_nulls_last(), F.col("route_id").asc_nulls_last(),
        F.col("origin_city").asc_nulls_last(), F.col("destination_city").asc_nulls_last(),
        F.col("carrier").asc_nulls_last(),
    ).limit(k)


def service_level_punctuality(fact: DataFrame) -> DataFrame:
    g = fact.groupBy("service_level").agg(
        F.count(F.lit(1)).alias("total_shipments"),
        F.count("actual_delivery_ts").alias("delivered_shipments"),
        count_true("on_time").alias("on_time_deliveries"),
        F.avg("delivery_delay_hours").alias("__delay"),
    )
    return g.select(
        "service_level", "total_shipments", "delivered_shipments", "on_time_deliveries",
        pct("on_time_deliveries", "total_shipments", 1).alias("on_time_pct"),
        round_half_away("__delay", 2).alias("avg_delay_hours"),
    ).orderBy(F.col("service_level").asc_nulls_last())


def carrier_daily_on_time(fact: DataFrame, trailing_days: int = 7) -> DataFrame:
    """Daily on-time rate per carrier and the rate over a trailing calendar window.

    The window runs over the per-day aggregates (one row per carrier and day), so its partitions
    hold days, not shipments, whatever the volume.
    """
    daily = fact.groupBy("carrier", DAY).agg(
        F.count(F.lit(1)).alias("total_shipments"),
        count_true("on_time").alias("on_time_deliveries"),
    )
    w = (Window.partitionBy("carrier").orderBy(F.unix_date(F.col(DAY)))
         .rangeBetween(-(trailing_days - 1), 0))
    return daily.select(
        "carrier", F.col(DAY).alias("ingest_date"), "total_shipments", "on_time_deliveries",
        pct("on_time_deliveries", "total_shipments", 1).alias("on_time_pct"),
        pct(F.sum("on_time_deliveries").over(w), F.sum("total_shipments").over(w), 1)
        .alias("trailing_7d_on_time_pct"),
    )


def nearest_rank_percentiles(values: DataFrame, group: str, value: str,
                             quantiles: dict[str, float]) -> DataFrame:
    """Exact nearest-rank percentiles (k-th smallest with k = ceil(q * n)) per group.

    Values are first collapsed to ``(group, value, count)`` with a partial aggregation, so the
    running count per group walks distinct values, not rows; its size is bounded by the value
    resolution, not the data volume.
    """
    hist = values.where(F.col(value).isNotNull()).groupBy(group, value).agg(
        F.count(F.lit(1)).alias("__c")
    )
    w = Window.partitionBy(group).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    cum = hist.select(
        group, value, F.sum("__c").over(w).alias("__cum"),
        F.sum("__c").over(Window.partitionBy(group)).alias("__n"),
    )
    aggs = [F.count(F.lit(1)).alias("__rows"), F.max("__n").alias("n")]
    for name, q in quantiles.items():
        k = F.ceil(F.col("__n") * F.lit(q))
        aggs.append(F.min(F.when(F.col("__cum") >= k, F.col(value))).alias(name))
    return cum.groupBy(group).agg(*aggs).drop("__rows")


def delay_percentiles(fact: DataFrame) -> DataFrame:
    p = nearest_rank_percentiles(
        fact, "carrier", "delivery_delay_hours",
        {"p50_delay_hours": 0.5, "p90_delay_hours": 0.9, "p99_delay_hours": 0.99},
    )
    return p.select("carrier", F.col("n").cast("long").alias("delivered_shipments"),
                    "p50_delay_hours", "p90_delay_hours", "p99_delay_hours")


def approx_delay_percentiles(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Greenwald-Khanna percentiles per carrier: rank error at most n / accuracy."""
    g = fact.where(F.col("delivery_delay_hours").isNotNull()).groupBy("carrier").agg(
        F.count(F.lit(1)).alias("delivered_shipments"),
        F.percentile_approx("delivery_delay_hours", [0.5, 0.9, 0.99], accuracy).alias("__p"),
    )
    return g.select(
        "carrier", "delivered_shipments", F.col("__p")[0].alias("p50_delay_hours"),
        F.col("__p")[1].alias("p90_delay_hours"), F.col("__p")[2].alias("p99_delay_hours"),
    )


def customer_summary(fact: DataFrame) -> DataFrame:
    return fact.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("shipments"),
        F.count("actual_delivery_ts").alias("delivered_shipments"),
        count_true("on_time").alias("on_time_deliveries"),
        F.sum("cost_eur").alias("total_cost_eur"),
        count_true("is_incident").alias("incidents"),
    )


def report_cells(results: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    """One row for each number of several results, which come with the names of their key columns."""
    parts = []
    for name, (result, keys) in results.items():
        numbers = [c for c in result.columns if c not in keys and dict(result.dtypes)[c] != "string"]
        cells = F.explode(F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in numbers]))
        parts.append(result.select(F.lit(name).alias("kpi"), F.array(*[F.col(k).cast("string") for k in keys]).alias("subject"),
                                   cells.alias("c")).select("kpi", "subject", "c.*"))
    return reduce(DataFrame.unionAll, parts)


def delay_attribution(fact: DataFrame) -> DataFrame:
    """Late deliveries per origin warehouse and carrier, by what made them late.

    Departing late and taking longer than planned add up to the whole delay. A late delivery has only
    one of both causes, or both.
    """
    departure = seconds_between("planned_departure_ts", "actual_departure_ts")
    overrun = seconds_between("actual_departure_ts", "actual_delivery_ts") - seconds_between("planned_departure_ts", "planned_delivery_ts")
    late = F.col("actual_delivery_ts") > F.col("planned_delivery_ts")
    rows = fact.where("actual_departure_ts is not null and actual_delivery_ts is not null")
    return rows.withColumns({"d": departure, "t": overrun, "late": late}).groupBy("origin_warehouse_id", "carrier").agg(
        F.count("*").alias("deliveries"), F.count_if("late").alias("late_deliveries"),
        F.count_if(F.col("late") & (F.col("t") <= 0)).alias("late_by_departure"),
        F.count_if(F.col("late") & (F.col("d") <= 0)).alias("late_by_transit"),
        F.count_if(F.col("late") & (F.col("t") > 0) & (F.col("d") > 0)).alias("late_by_both"),
        F.sum("d").alias("departure_delay_seconds"), F.sum("t").alias("transit_overrun_seconds"))
