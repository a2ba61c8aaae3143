"""Route, fleet, loads, geography, volume and savings reports on hand-built rows."""

import datetime as dt

import pytest

from freightlens.operators import volume
from freightlens.plans import queries
from test_cleaning import frame

D = dt.datetime


def test_repeated_invoice_rows_all_count_but_deliver_once(spark):
    row = dict(company="9", invoice_no=1, ship_date=D(2025, 7, 1), customer_code="100", customer_name="X",
               state="SP", city="SAO PAULO", carrier_code=41001, carrier_name="T", gross_weight=2.5,
               goods_value=10.0)
    invoices = frame(spark, "invoices", [dict(row, row_seq=i) for i in range(3)])
    fact = volume.volume_fact(volume.volume_rows(invoices))
    f = fact.collect()[0]
    assert (f.invoices, f.weight, f.value) == (3, 7.5, 30.0)
    total = volume.volume_summary(fact, ["none"]).collect()[0]
    assert (total.invoices, total.deliveries) == (3, 1)


def test_branches_sharing_a_name_are_labelled_with_their_code(spark):
    base = dict(ship_date=D(2025, 7, 1), customer_code="1", customer_name="C", state="SP")
    invoices = frame(spark, "invoices", [dict(base, carrier_code=1, carrier_name="X", row_seq=1),
                                         dict(base, carrier_code=2, carrier_name="X ", row_seq=2),
                                         dict(base, carrier_code=3, carrier_name="A", row_seq=3)])
    dim = volume.carrier_dimension(volume.volume_rows(invoices))
    got = sorted((r.carrier_idx, r.label) for r in dim.collect())
    assert got == [(0, "A"), (1, "X (1)"), (2, "X (2)")]


def test_slice_period_filters_by_day_and_columns(spark):
    from freightlens.operators.views import slice_period

    df = spark.createDataFrame([(dt.date(2025, 7, 1), "A"), (dt.date(2025, 7, 2), "B"), (dt.date(2025, 8, 1), "A")],
                               "day date, carrier_name string")
    assert slice_period(df, month="2025-07").count() == 2
    assert slice_period(df, month="2025-07", carrier_name="A").count() == 1
    assert slice_period(df, month="2025-07", day="2025-08-01").count() == 1
    assert slice_period(df, carrier_name=None).count() == 3
