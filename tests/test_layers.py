"""Layers derived from delivered tables."""

from golden import write_golden
from tidelake.operators.cleanse import DELIVERED, LINEAGE, TYPED
from tidelake.plans.layers import LakeView


def test_lineage_is_added_after_rows_are_judged(spark, tmp_path):
    view = LakeView(spark, write_golden(str(tmp_path)))
    for entity in ("orders", "delivery_events"):
        for part in (DELIVERED, TYPED):
            assert not {*LINEAGE} & {*view.tagged[entity].schema[part].dataType.names}
        rows = view.processed(entity).select("ingest_date", *LINEAGE).distinct().collect()
        assert rows
        for day, ingest_date, source, load_ts, batch in rows:
            assert ingest_date == str(day) and source.startswith(f"{entity}/ingest_date={day}/{entity}_")
            assert (load_ts, batch) == (view.stamp.load_ts, view.stamp.batch_id)
