"""The stored table of departures: loads in any order, stopped loads and attribution by it."""

import datetime as dt
import shutil

import pytest
from pyspark.sql import functions as F

from compare import frame_differences
from freightlens.operators import matching
from freightlens.operators.departure_table import DepartureTable
from freightlens.plans import queries
from freightlens.plans.inputs import Inputs
from freightlens.sources.tables import read_table
from test_attribution import inv
from test_cleaning import frame

D = dt.datetime


def rows_of(df):
    return sorted(map(tuple, df.collect()))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_loads_in_any_order_give_the_same_table(spark, data_root, tmp_path, folder):
    d = f"{data_root}/{folder}"
    invoices = read_table(spark, d, "invoices")
    table = DepartureTable(spark, f"file://{tmp_path}/table")
    part = F.pmod(F.xxhash64("row_seq"), F.lit(3))
    for number in (2, 0, 1, 0):
        table.add(invoices.filter(part == number))
    assert rows_of(table.departures()) == rows_of(queries.departures_table_job(spark, d))
    assert rows_of(table.carrier_names()) == rows_of(queries.carrier_name_lookup(spark, d))
    by_table = Inputs(spark, d, departures=table).attributed_all.toPandas()
    by_invoices = Inputs(spark, d).attributed_all.toPandas()
    assert not frame_differences(by_table, by_invoices)


def test_a_late_first_row_corrects_its_month_alone(spark, tmp_path):
    table = DepartureTable(spark, str(tmp_path))
    assert table.months() == [] and table.departures().collect() == table.carrier_names().collect() == []
    table.add(frame(spark, "invoices", [inv(5, D(2025, 3, 1, 8), 41001, name="OLD"), inv(6, D(2025, 4, 1), 41002)]))
    written = table.add(frame(spark, "invoices", [inv(2, D(2025, 3, 1, 20), 41003, plate="b-2"), inv(1, None, 41001, name="NEW")]))
    assert written == ["2025-03"] and table.months() == ["2025-03", "2025-04"]
    assert [(r.day.month, r.row_seq, r.carrier_code, r.plate) for r in table.departures().orderBy("day").collect()] == [
        (3, 2, 41003, "B2"), (4, 6, 41002, "AAA1111")]
    assert {r.carrier_code: r.carrier_name for r in table.carrier_names().collect()}[41001] == "NEW"
    assert [r.row_seq for r in table.departures(["2025-04", "2030-01"]).collect()] == [6]


def test_a_stopped_load_changes_nothing_and_can_be_run_again(spark, tmp_path):
    table = DepartureTable(spark, str(tmp_path))
    table.add(frame(spark, "invoices", [inv(5, D(2025, 3, 1), 41001)]))
    before = rows_of(table.departures())
    late = frame(spark, "invoices", [inv(2, D(2025, 3, 1), 41002), inv(3, D(2025, 3, 9), 41002)])
    table.add(late)
    after = rows_of(table.departures())
    # As if the job had stopped before it wrote its list of months.
    shutil.move(tmp_path / "change-000000002" / "months", tmp_path.parent / f"{tmp_path.name}-months")
    assert rows_of(table.departures()) == before != after
    table.add(late)
    assert rows_of(table.departures()) == after


def test_a_load_without_departures_is_fine(spark, tmp_path):
    table = DepartureTable(spark, str(tmp_path))
    assert table.add(frame(spark, "invoices", [inv(1, None, 41001)])) == []
    assert table.departures().collect() == []
    assert matching.match_stored_departure(
        matching.keyed_incidents(frame(spark, "occurrences", [])), table.departures()).collect() == []
