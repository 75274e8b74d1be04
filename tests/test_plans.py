"""Physical plans stay in the JVM: no Python UDFs, no cartesian products; filters reach the scan."""

import pytest

from tidelake.contracts.logistics import CONTRACTS
from tidelake.operators.cleanse import tag
from tidelake.plans import cleansing, reporting, tracking

from conftest import scale_dir

QUERIES = [reporting.kpi_carrier_performance, reporting.kpi_slowest_routes, cleansing.quarantine_records,
           tracking.shipment_latest_status, tracking.double_scans, reporting.approx_daily_customers]


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_no_python_or_cartesian_operators(spark, query):
    plan = query(spark, scale_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_only_the_days_asked_for_are_opened(spark, tmp_path):
    from tidelake.sources.lake import read_table, write_days

    df = spark.range(30).selectExpr("id", "date_add(DATE'2026-05-04', CAST(id % 3 AS INT)) AS ingest_date")
    write_days(df, str(tmp_path), "raw", "t", ["2026-05-04", "2026-05-05", "2026-05-06"])
    day = read_table(spark, str(tmp_path), "raw", "t", ["2026-05-05"])
    assert day.inputFiles() and all("ingest_date=2026-05-05" in f for f in day.inputFiles())
    assert day.count() == 10


def test_rows_are_typed_after_their_parents_are_found(spark):
    """Typed values repeat what the delivered strings hold, so they are not shuffled beside them."""
    contract = CONTRACTS["delivery_events"]
    raw = spark.createDataFrame([], ", ".join(f"{c} string" for c in contract.field_names) + ", ingest_date date")
    shipments = spark.createDataFrame([], "shipment_id string, ingest_date date")
    plan = tag(raw, contract, {"shipments": shipments}, CONTRACTS)._jdf.queryExecution().analyzed().toString()
    above, below = plan.split("Join", 1)
    assert "AS typed" in above and "AS typed" not in below
