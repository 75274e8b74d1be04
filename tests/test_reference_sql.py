"""Spark results against independent DuckDB statements of the same queries."""

import duckdb
import pytest

from tidelake.plans import checks, cleansed_sql as sql, cleansing, quality, reporting, tracking

from conftest import duck_rows, scale_dir, spark_rows

TABLES = ["warehouses", "routes", "shipping_orders", "shipments", "delivery_events"]

CASES = [
    ("kpi_carrier_performance", reporting.kpi_carrier_performance, sql.KPI_CARRIER_PERFORMANCE_SQL),
    ("kpi_warehouse_incidents", reporting.kpi_warehouse_incidents, sql.KPI_WAREHOUSE_INCIDENTS_SQL),
    ("kpi_status_by_service", reporting.kpi_status_by_service, sql.KPI_STATUS_BY_SERVICE_SQL),
    ("kpi_slowest_routes", reporting.kpi_slowest_routes, sql.KPI_SLOWEST_ROUTES_SQL),
    ("kpi_service_level_punctuality", reporting.kpi_service_level_punctuality, sql.KPI_SERVICE_LEVEL_PUNCTUALITY_SQL),
    ("carrier_daily_on_time", reporting.carrier_daily_on_time, sql.CARRIER_DAILY_ON_TIME_SQL),
    ("delay_percentiles_by_carrier", reporting.delay_percentiles_by_carrier, sql.DELAY_PERCENTILES_BY_CARRIER_SQL),
    ("fact_shipments", reporting.fact_shipments, sql.FACT_SHIPMENTS_SQL),
    ("dim_route", reporting.dim_route, sql.DIM_ROUTE_SQL),
    ("dim_warehouse", reporting.dim_warehouse, sql.DIM_WAREHOUSE_SQL),
    ("quarantine_records", cleansing.quarantine_records, sql.QUARANTINE_RECORDS_SQL),
    ("cleanse_counts", cleansing.cleanse_counts, sql.CLEANSE_COUNTS_SQL),
    ("customer_shipping_summary", reporting.customer_shipping_summary, sql.CUSTOMER_SHIPPING_SUMMARY_SQL),
    ("warehouse_daily_utilisation", reporting.warehouse_daily_utilisation, sql.WAREHOUSE_DAILY_UTILISATION_SQL),
    ("destination_daily_demand", reporting.destination_daily_demand, sql.DESTINATION_DAILY_DEMAND_SQL),
    ("orders_without_shipments", reporting.orders_without_shipments, sql.ORDERS_WITHOUT_SHIPMENTS_SQL),
    ("check_event_lifecycle", checks.check_event_lifecycle, sql.CHECK_EVENT_LIFECYCLE_SQL),
    ("check_bound_modes", checks.check_bound_modes, sql.CHECK_BOUND_MODES_SQL),
    ("delay_attribution", reporting.delay_attribution, sql.DELAY_ATTRIBUTION_SQL),
    ("event_dwell_by_city", tracking.event_dwell_by_city, sql.EVENT_DWELL_BY_CITY_SQL),
    ("overdue_shipments", tracking.overdue_shipments, sql.OVERDUE_SHIPMENTS_SQL),
    ("dq_orders_ruleset", quality.dq_orders_ruleset, sql.DQ_ORDERS_RULESET_SQL),
]


def _duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return scale_dir(request.param)


@pytest.mark.parametrize("name,query,statement", CASES, ids=[c[0] for c in CASES])
def test_query_matches_reference_sql(spark, folder, name, query, statement):
    df = query(spark, folder)
    got = spark_rows(df)
    want = duck_rows(_duck(folder), statement, df.columns)
    assert len(got) == len(want)
    assert got == want
