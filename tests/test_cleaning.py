"""Cleansing jobs on small hand-built exports, including odd rows."""

import datetime as dt

import pytest
from pyspark.sql.types import StructType

from freightlens.functions.keys import company_key, customer_key, integral_code, plate_key
from freightlens.operators import cleaning
from freightlens.sources.tables import schema_of


def frame(spark, table, rows):
    schema: StructType = schema_of(table)
    names = schema.fieldNames()
    full = [tuple(r.get(n) for n in names) for r in rows]
    return spark.createDataFrame(full, schema)


def test_route_trip_adjusts_weight_and_zeroes_bad_measures(spark):
    rows = [
        dict(route_id="A", day=dt.datetime(2025, 7, 1), weight=1000.0, capacity=2000.0, freight=550.0,
             stops=10.0, vehicle_type=" truck ", route_tag="vespertina ", driver_tag=" tl", row_seq=1),
        dict(route_id="B", day=dt.datetime(2025, 7, 1), weight=None, capacity=None, freight=None,
             stops=None, distance_band=None, row_seq=2),
        dict(route_id=None, day=dt.datetime(2025, 7, 1), weight=5.0, row_seq=3),
        dict(route_id="C", day=None, weight=5.0, row_seq=4),
    ]
    out = {r.row_seq: r for r in cleaning.clean_routes(frame(spark, "routes", rows)).collect()}
    assert sorted(out) == [1, 2]
    assert out[1].adjusted_weight == pytest.approx(1100.0)
    assert (out[1].vehicle_type, out[1].route_tag, out[1].driver_tag) == ("TRUCK", "VESPERTINA", "TL")
    assert out[1].month == "2025-07" and out[1].day == dt.date(2025, 7, 1)
    assert (out[2].weight, out[2].capacity, out[2].freight, out[2].stops, out[2].distance_band) == (0, 0, 0, 0, 0)


def test_partner_trips_keep_missing_ids(spark):
    rows = [dict(route_id=None, day=dt.datetime(2025, 7, 2), weight=10.0, row_seq=1),
            dict(route_id="P", day=None, weight=10.0, row_seq=2)]
    out = cleaning.clean_partner_routes(frame(spark, "partner_routes", rows)).collect()
    assert [r.row_seq for r in out] == [1]
    assert out[0].adjusted_weight == 10.0


def test_keys_of_codes_and_plates(spark):
    df = spark.createDataFrame(
        [("9", "123.0", "abc-1234"), (" 09", "3.188", ""), ("9.0", "123", None), ("123", None, " ab c1D23")],
        "company string, code string, plate string")
    out = df.select(company_key("company").alias("c"), integral_code("code").alias("n"),
                    customer_key("code").alias("k"), plate_key("plate").alias("p")).collect()
    assert [r.c for r in out] == ["09", "09", "09", "123"]
    assert [r.n for r in out] == [123, None, 123, None]
    assert [r.k for r in out] == ["123", "3.188", "123", "(null)"]
    assert [r.p for r in out] == ["ABC1234", "(sem placa)", "(sem placa)", "ABC1D23"]


def test_load_orders_resolve_serial_days_and_truck_numbers(spark):
    rows = [
        dict(ship_date=None, ship_serial=45292.0, truck_no="3", customer_name=" x ", weight=1.0, row_seq=1),
        dict(ship_date=None, ship_serial=45292.0, truck_no="3.0", customer_name="X", weight=2.0, row_seq=2),
        dict(ship_date=dt.datetime(2024, 1, 2), truck_no=" 3 ", customer_name="X", weight=None, row_seq=3),
        dict(ship_date=dt.datetime(2024, 1, 2), truck_no="extra 1", customer_name=None, row_seq=4),
        dict(ship_date=None, ship_serial=None, truck_no="4", row_seq=5),
        dict(ship_date=dt.datetime(2024, 1, 2), truck_no=None, row_seq=6),
    ]
    out = {r.row_seq: r for r in cleaning.clean_load_orders(frame(spark, "dedicated_orders", rows)).collect()}
    assert sorted(out) == [1, 2, 3, 4]
    assert out[1].day == dt.date(2024, 1, 1)
    assert out[1].vehicle_key == out[2].vehicle_key == "2024-01-01|3"
    assert out[3].vehicle_key == "2024-01-02|3" and out[3].weight == 0
    assert out[4].truck == "EXTRA 1" and out[4].delivery_key == "2024-01-02|EXTRA 1|"


def test_pending_reads_ptbr_text_and_drops_footer(spark):
    rows = [
        dict(customer_name="a", city="x", weight_text="3.591,42", row_seq=1),
        dict(customer_name="b", state="sp", weight_text="3.5", row_seq=2),
        dict(customer_name="c", city="x", weight_num=3.5, row_seq=3),
        dict(customer_name="d", city="x", weight_text="abc", row_seq=4),
        dict(customer_name="31", city=None, state=" ", weight_num=999.0, row_seq=5),
        dict(customer_name=None, city="x", weight_num=1.0, row_seq=6),
    ]
    out = {r.row_seq: r.weight for r in cleaning.clean_pending(frame(spark, "pending_deliveries", rows)).collect()}
    assert out == {1: 3591.42, 2: 35.0, 3: 3.5, 4: 0.0}


def test_manifests_fail_without_any_valid_date(spark):
    rows = [dict(ship_date=None, manifest_no="1", row_seq=1)]
    with pytest.raises(ValueError):
        cleaning.clean_manifests(frame(spark, "manifests", rows))


def test_manifest_saving_may_be_negative(spark):
    rows = [dict(ship_date=dt.datetime(2025, 7, 1), shared_freight=200.0, dedicated_freight=300.0,
                 vehicles=None, vehicle_model=" toco ", row_seq=1)]
    r = cleaning.clean_manifests(frame(spark, "manifests", rows)).collect()[0]
    assert (r.saving, r.vehicles, r.vehicle_model) == (-100.0, 0.0, "TOCO")


def test_segments_of_trips(spark):
    rows = [
        dict(route_id="A", day=dt.datetime(2025, 7, 1), distance_band=1.0, route_tag="VESPERTINA",
             driver_tag="TL", row_seq=1),
        dict(route_id="B", day=dt.datetime(2025, 7, 1), distance_band=4.0, route_tag="FRESCAL", row_seq=2),
        dict(route_id="C", day=dt.datetime(2025, 7, 1), distance_band=0.0, row_seq=3),
    ]
    primary = cleaning.clean_routes(frame(spark, "routes", rows))
    partner = cleaning.clean_partner_routes(frame(spark, "partner_routes", [
        dict(route_id="P", day=dt.datetime(2025, 7, 1), row_seq=1)]))
    segs = cleaning.segment_routes(cleaning.combine_operations(primary, partner)).collect()
    got = sorted((r.row_seq, r.operation, r.segment) for r in segs)
    assert got == [(1, "primary", "afternoon"), (1, "primary", "afternoon_tl"), (1, "primary", "near"),
                   (2, "primary", "far"), (2, "primary", "fresh")]
