"""Redelivery figures per operation, channel and truck on hand-built exports."""

import datetime as dt

import pytest

from freightlens.operators import history, matching, redelivery
from test_attribution import inv, occ
from test_cleaning import frame

D = dt.datetime


@pytest.fixture(scope="module")
def tables(spark):
    """One customer served, and redelivered to, by both operations on one day (made up for the test)."""
    invoices = frame(spark, "invoices", [
        inv(1, D(2025, 3, 1), 41001), inv(2, D(2025, 3, 1), 41002, company="30", invoice=2, plate="BBB2222"),
        inv(3, D(2025, 4, 2), 41001, invoice=3, customer="200"), inv(4, D(2025, 4, 2), 41001, invoice=3, customer="200")])
    incidents = frame(spark, "occurrences", [
        occ(1, D(2025, 3, 1)), occ(2, D(2025, 3, 1), company="30", invoice=2, weight=2.0),
        occ(3, D(2025, 3, 1), reason="FECHADO")])
    customers = frame(spark, "customer_channels", [
        dict(customer_code="100", channel="VAREJO", row_seq=1)])
    return matching.redelivery_attribution(incidents, invoices), redelivery.scoped_deliveries(invoices), customers


def test_each_operation_has_its_own_rate(tables):
    rows = history.operation_redeliveries(*tables[:2]).collect()
    overall = {r.operation: (r.redeliveries, r.deliveries, r.rate) for r in rows if r.grain == "all"}
    assert overall == {"primary": (1, 2, 50.0), "partner": (1, 1, 100.0)}
    assert {(r.operation, r.reason): r.share for r in rows if r.grain == "reason"} == {
        ("primary", "FORA DE HORARIO"): 50.0, ("primary", "FECHADO"): 50.0, ("partner", "FORA DE HORARIO"): 100.0}


def test_operations_without_data_still_have_an_overall_row(tables):
    rows = history.operation_redeliveries(*(t.limit(0) for t in tables[:2])).collect()
    assert sorted((r.operation, r.grain, r.redeliveries, r.deliveries, r.rate) for r in rows) == [
        ("partner", "all", 0, 0, 0.0), ("primary", "all", 0, 0, 0.0)]


def test_customer_of_both_operations_is_redelivered_once_but_delivered_twice(tables):
    attributed, scoped, customers = tables
    rows = history.channel_history(matching.add_channel(attributed, customers), scoped, customers).collect()
    got = {(r.operation, r.day.month, r.channel): (r.deliveries, r.redeliveries, r.weight) for r in rows}
    assert got == {
        ("primary", 3, "VAREJO"): (1, 1, 2.0), ("partner", 3, "VAREJO"): (1, 1, 2.0), ("combined", 3, "VAREJO"): (2, 1, 4.0),
        ("primary", 4, "(sem cadastro)"): (1, 0, 0.0), ("combined", 4, "(sem cadastro)"): (1, 0, 0.0)}


def test_truck_rows_of_a_month_give_that_months_rate(tables):
    rows = history.truck_history(*tables[:2]).filter("plate = 'AAA1111'").collect()
    assert sorted((r.kind, r.day.month, r.reason or "", r["count"]) for r in rows) == [
        ("delivery", 3, "", 1), ("delivery", 4, "", 1),
        ("redelivery", 3, "FECHADO", 1), ("redelivery", 3, "FORA DE HORARIO", 1)]
