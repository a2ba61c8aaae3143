"""Rejected export rows: every fault once, and the stored rows turn back into the source rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from freightlens.operators import rejects
from freightlens.plans import jobs
from freightlens.sources.tables import read_table
from test_cleaning import frame


def test_rows_with_two_faults_come_twice_and_sound_rows_never(spark):
    day = dt.datetime(2025, 3, 1)
    # Orders and trips made up for the test.
    orders = [dict(row_seq=i, ship_date=d, ship_serial=s, truck_no=t) for i, (d, s, t) in enumerate([
        (day, None, "3"), (None, 45000.5, "3"), (None, None, None), (None, 3.0e6, "3"), (None, 2958465.9, "3"),
        (None, float("inf"), "3"), (None, float("nan"), "3"), (None, -693593.0, "3"), (None, -693594.0, "3")])]
    pending = [dict(row_seq=1, customer_name=" ", city=None, state=" "), dict(row_seq=2, customer_name="A", city="B")]
    found = rejects.rejected_rows({
        "dedicated_orders": frame(spark, "dedicated_orders", orders), "pending_deliveries": frame(spark, "pending_deliveries", pending),
        "routes": frame(spark, "routes", [dict(row_seq=7), dict(row_seq=8, route_id="r", day=day)]),
        "partner_routes": frame(spark, "partner_routes", [dict(row_seq=9, day=day)])})
    assert sorted((r.table_name, r.row_seq, r.fault) for r in found.collect()) == [
        ("dedicated_orders", 2, "no_date"), ("dedicated_orders", 2, "no_truck"), ("dedicated_orders", 3, "no_date"),
        ("dedicated_orders", 5, "no_date"), ("dedicated_orders", 6, "no_date"), ("dedicated_orders", 8, "no_date"),
        ("pending_deliveries", 1, "no_customer"), ("pending_deliveries", 1, "no_place"),
        ("routes", 7, "no_date"), ("routes", 7, "no_id")]


@pytest.mark.parametrize("folder", ["odd"])
def test_stored_rows_turn_back_into_source_rows(spark, data_root, tmp_path, folder):
    d = f"{data_root}/{folder}"
    stored = jobs.rejected_rows_job(spark, d, f"file://{tmp_path}/rejected").persist()
    for table in rejects.CHECKED:
        back = rejects.restored_rows(stored, table)
        numbers = [r.row_seq for r in back.select("row_seq").collect()]
        source = read_table(spark, d, table).filter(F.col("row_seq").isin(numbers))
        assert back.schema == source.schema
        assert sorted(map(repr, back.collect())) == sorted(map(repr, source.collect()))
    assert stored.select("table_name").distinct().count() > 5
