"""Departure matching, attribution and redelivery metrics on hand-built exports."""

import datetime as dt

import pytest

from freightlens.config import DEFAULT
from freightlens.operators import matching, redelivery
from test_cleaning import frame

D = dt.datetime

# The invoice and incident rows built below are made up for the tests.


def inv(row_seq, day, carrier, plate="AAA1111", company="09", invoice=1, customer="100", name=None,
        state="SP"):
    return dict(company=company, invoice_no=invoice, ship_date=day, customer_code=customer,
                customer_name="C", state=state, city="SAO PAULO", postcode="01310100",
                carrier_code=carrier, carrier_name=name or f"CARRIER {carrier}", plate=plate,
                gross_weight=1.0, goods_value=1.0, row_seq=row_seq)


def occ(row_seq, day, company="09", invoice=1, customer="100.0", carrier=None, reason="FORA DE HORARIO",
        weight=1.0, code=2014):
    return dict(company=company, state="SP", reason_code=code, invoice_no=invoice, logged_at=day,
                customer_code=customer, reason=reason, carrier_code=carrier, net_weight=weight,
                row_seq=row_seq)


def test_latest_departure_within_tolerance(spark):
    invoices = frame(spark, "invoices", [inv(1, D(2025, 3, 1, 8), 41001), inv(2, D(2025, 3, 5, 9), 41002)])
    incidents = frame(spark, "occurrences", [
        occ(10, D(2025, 2, 28)), occ(11, D(2025, 3, 4, 15)), occ(12, D(2025, 3, 5)),
        occ(13, D(2025, 3, 12)), occ(14, D(2025, 3, 13)),
        occ(15, D(2025, 3, 5), company="30"),  # same invoice number, other company
        occ(16, None),
    ])
    got = matching.match_departure(matching.keyed_incidents(incidents), invoices)
    by = {r.row_seq: r.departure_carrier for r in got.collect()}
    assert by == {10: None, 11: 41001, 12: 41002, 13: 41002, 14: None, 15: None, 16: None}


def test_first_departure_row_of_a_day_wins(spark):
    invoices = frame(spark, "invoices", [inv(5, D(2025, 3, 1, 8), 41001), inv(7, D(2025, 3, 1, 18), 41002),
                                         inv(6, D(2025, 3, 1, 9), 41003, plate=None)])
    incidents = frame(spark, "occurrences", [occ(1, D(2025, 3, 2))])
    got = matching.match_departure(matching.keyed_incidents(incidents), invoices).collect()
    assert (got[0].departure_carrier, got[0].departure_plate) == (41001, "AAA1111")


def test_unmatched_incident_uses_own_code_and_fallback_name(spark):
    invoices = frame(spark, "invoices", [inv(1, D(2025, 3, 1), 41001, name="TRANSLOG")])
    incidents = frame(spark, "occurrences", [
        occ(1, D(2025, 3, 2), invoice=99, carrier=41005),     # code not in invoices
        occ(2, D(2025, 3, 2), invoice=99, carrier=None),      # no code at all
        occ(3, D(2025, 3, 2), invoice=99, carrier=43001),     # unmonitored
        occ(4, D(2025, 3, 2)),                                # matched
    ])
    settings = DEFAULT
    all_rows = {r.row_seq: r for r in matching.attributed_incidents(incidents, invoices, settings).collect()}
    assert all_rows[1].carrier_name == "COD 41005" and all_rows[1].plate == "(sem placa)"
    assert all_rows[2].carrier_name == "(sem transportadora)"
    assert not all_rows[3].monitored
    kept = {r.row_seq: r for r in matching.redelivery_attribution(incidents, invoices, settings).collect()}
    assert sorted(kept) == [1, 4]
    assert kept[4].carrier_name == "TRANSLOG"


def test_partner_fleet_is_relabelled(spark):
    invoices = frame(spark, "invoices", [inv(1, D(2025, 3, 1), 41900, company="30", name="CD NORTE")])
    incidents = frame(spark, "occurrences", [occ(1, D(2025, 3, 1), company="30 ")])
    r = matching.redelivery_attribution(incidents, invoices).collect()[0]
    assert (r.operation, r.carrier_name) == ("partner", "FROTA PARCEIRA")


def test_channel_lookup_first_row_wins_and_misses_are_marked(spark):
    invoices = frame(spark, "invoices", [inv(1, D(2025, 3, 1), 41001)])
    incidents = frame(spark, "occurrences", [
        occ(1, D(2025, 3, 1), customer="100"), occ(2, D(2025, 3, 1), customer="200", carrier=41001),
        occ(3, D(2025, 3, 1), customer="3.188", carrier=41001)])
    customers = frame(spark, "customer_channels", [
        dict(customer_code="100.0", channel="VAREJO", row_seq=2),
        dict(customer_code="100", channel="ATACADO", row_seq=1),
        dict(customer_code="3.188", channel="X", row_seq=3)])
    rows = matching.add_channel(matching.redelivery_attribution(incidents, invoices), customers)
    assert {r.row_seq: r.channel for r in rows.collect()} == {
        1: "ATACADO", 2: "(sem cadastro)", 3: "(sem cadastro)"}


def test_weight_bands_weigh_each_delivery_once(spark):
    day = D(2025, 3, 1)
    invoices = frame(spark, "invoices", [inv(i, day, 41001, customer=str(100 + i), invoice=i) for i in range(1, 7)])
    incidents = frame(spark, "occurrences", [
        occ(1, day, invoice=1, customer="101", weight=15.0), occ(2, day, invoice=1, customer="101", weight=10.0),
        occ(3, day, invoice=2, customer="102", weight=20.0), occ(4, day, invoice=3, customer="103", weight=20.5),
        occ(5, day, invoice=4, customer="104", weight=100.0), occ(6, day, invoice=5, customer="105", weight=100.5),
    ])
    bands = redelivery.redelivery_weight_bands(matching.redelivery_attribution(incidents, invoices))
    got = {r.band: r.deliveries for r in bands.collect()}
    assert got == {"0 a 20 kg": 1, "21 a 50 kg": 2, "51 a 100 kg": 1, "+ 101 kg": 1}


def test_reason_share_counts_a_delivery_under_each_reason(spark):
    day = D(2025, 3, 1)
    invoices = frame(spark, "invoices", [inv(1, day, 41001)])
    incidents = frame(spark, "occurrences", [occ(1, day, reason="A"), occ(2, day, reason="B")])
    counts = redelivery.redelivery_counts(matching.redelivery_attribution(incidents, invoices))
    assert counts.filter("grain = 'all'").collect()[0].redeliveries == 1
    shares = redelivery.reason_share(counts.filter("grain = 'reason'").select("reason", "redeliveries"))
    assert {r.reason: r.share for r in shares.collect()} == {"A": 50.0, "B": 50.0}


def test_combined_rate_has_distinct_numerator_and_summed_denominator(spark):
    day = D(2025, 3, 1)
    invoices = frame(spark, "invoices", [inv(1, day, 41001, company="09"), inv(2, day, 41001, company="30")])
    incidents = frame(spark, "occurrences", [occ(1, day, company="09"), occ(2, day, company="30")])
    att = matching.redelivery_attribution(incidents, invoices)
    red = redelivery.redelivery_counts(att)
    dlv = redelivery.delivery_counts(redelivery.scoped_deliveries(invoices))
    rate = redelivery.redelivery_rate_by_period(red, dlv).filter("grain = 'all'").collect()[0]
    assert (rate.redeliveries, rate.deliveries, rate.rate) == (1, 2, 50.0)


def test_approximate_counts_are_exact_for_small_groups(spark, data_root):
    from freightlens.plans import queries

    d = f"{data_root}/sf0.01"
    approx = {(r.day, r.carrier_name): r.deliveries for r in queries.approx_daily_deliveries(spark, d).collect()}
    exact = {(r.day, r.carrier_name): r.deliveries
             for r in queries.delivery_counts(spark, d).filter("grain = 'day_carrier'").collect()}
    assert approx.keys() == exact.keys()
    for k, v in exact.items():
        if v < 100:
            assert approx[k] == v
        else:
            assert abs(approx[k] - v) <= 0.05 * v


@pytest.mark.parametrize("partitions", [1, 3, 17])
def test_counts_do_not_depend_on_partitioning(spark, data_root, partitions):
    from freightlens.sources.tables import read_table

    d = f"{data_root}/sf0.001"
    invoices = read_table(spark, d, "invoices")
    base = sorted(tuple(r) for r in redelivery.delivery_counts(redelivery.scoped_deliveries(invoices)).collect())
    moved = redelivery.delivery_counts(redelivery.scoped_deliveries(invoices.repartition(partitions)))
    assert sorted(tuple(r) for r in moved.collect()) == base
