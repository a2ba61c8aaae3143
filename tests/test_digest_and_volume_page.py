"""The daily digest with pages that end on different days, and the volume page for choices of several values."""

import datetime as dt

import duckdb
import pytest

from freightlens.operators import digest, volume, volume_page
from freightlens.plans.inputs import Inputs
from freightlens.sources.tables import read_table
from test_cleaning import frame

D = dt.datetime


def test_pages_end_on_their_own_days(spark, tmp_path):
    # Trips and vehicles made up for the test.
    trip = dict(weight=100.0, capacity=220.0, freight=11.0, stops=2.0, vehicle_type="VUC")
    tables = {
        "routes": [dict(trip, row_seq=1, route_id="a", day=D(2025, 3, 1), route_tag="VESPERTINA"),
                   dict(trip, row_seq=2, route_id="b", day=D(2025, 3, 5)), dict(trip, row_seq=3, route_id="c", day=D(2025, 2, 5))],
        "dedicated_orders": [dict(row_seq=1, ship_date=D(2025, 3, 2), truck_no="1", customer_name="A", weight=5.0),
                             dict(row_seq=2, ship_date=D(2025, 6, 2), truck_no="1", customer_name="A", weight=5.0)],
        "fleet_offered": [dict(row_seq=i, day=D(2025, 4, d), carrier_name="C") for i, d in enumerate([1, 1, 2])],
        "fleet_used": [dict(row_seq=1, day=D(2025, 4, 1), carrier_name="C"), dict(row_seq=2, day=D(2025, 4, 9), carrier_name="C")],
        "partner_routes": [], "invoices": [], "occurrences": []}
    for name, rows in tables.items():
        frame(spark, name, rows).write.parquet(f"{tmp_path}/{name}.parquet")
    i = Inputs(spark, str(tmp_path))
    rows = digest.daily_digest(i.routes, i.dedicated, i.combined_routes, i.attributed, i.scoped, i.fleet_offered, i.fleet_used)
    found = {(r.page, r.period_value, r.measure): round(r.value, 6) for r in rows.collect()}
    assert {(page, value) for page, value, _ in found} == {
        ("route", "2025-03-05"), ("route", "2025-03"), ("afternoon", "2025-03-01"), ("afternoon", "2025-03"),
        ("fleet", "2025-04-02"), ("fleet", "2025-04")}
    month = {m: v for (page, value, m), v in found.items() if (page, value) == ("route", "2025-03")}
    assert month == {"vehicles": 3, "deliveries": 5, "weight": 225, "occupancy": 50, "cost_per_kg": 0.1}
    assert found["route", "2025-03-05", "vehicles"] == found["afternoon", "2025-03", "vehicles"] == 1
    assert found["fleet", "2025-04-02", "used"] == 0 and found["fleet", "2025-04", "used"] == 2


@pytest.fixture(scope="module")
def stored_page(spark, data_root, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("page"))
    kept, _ = volume.split_internal(volume.volume_rows(read_table(spark, f"{data_root}/odd", "invoices")))
    fact = volume.volume_fact(kept).persist()
    volume_page.store_page(spark, fact, path)
    return path, fact.selectExpr("*", "date_format(day, 'yyyy-MM') AS month").toPandas()


@pytest.mark.parametrize("months, companies, regions", [
    (None, None, None), (["2025-08", "2025-11"], None, None), (None, ["09", "30"], None), (["2025-08", "2026-01"], ["09", "30"], ["Sudeste", "Sul"]),
    (["1999-01"], None, None)])
def test_any_choice_equals_a_recount(spark, stored_page, months, companies, regions):
    path, fact = stored_page
    own = fact
    for column, values in (("month", months), ("company", companies)):
        own = own if values is None else own[own[column].isin(values)]
    if regions:
        own = own[own["state"].isin(["ES", "MG", "RJ", "SP", "PR", "RS", "SC"])]
    expected = duckdb.sql("SELECT count(DISTINCT (day, customer_key, carrier_key)), sum(invoices) FROM own").fetchall()[0]
    row = volume_page.choice(spark, path, months, companies, regions).first()
    assert (row.deliveries, row.invoices) == (expected[0], expected[1] or 0)


def test_without_invoices_the_page_has_one_row_of_zeros(spark, tmp_path):
    volume_page.store_page(spark, volume.volume_fact(volume.volume_rows(frame(spark, "invoices", []))), str(tmp_path))
    assert [tuple(r) for r in spark.read.parquet(f"{tmp_path}/figures").collect()] == [("all", None, None, None, 0, 0.0, 0.0, 0)]
