"""Shared column functions and the dense global index."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from freightlens.functions.dates import period_filter, serial_day
from freightlens.functions.indexing import dense_index
from freightlens.functions.numbers import ptbr_number, rounded_sum
from freightlens.functions.places import postcode_digits, title_place


def test_rounded_sum_breaks_ties_on_the_decimal_value(spark):
    # 68.335 is stored as 68.33499999...; summed in decimals it is an exact tie
    # and half-even rounding gives 68.34 whatever the order of the rows.
    df = spark.createDataFrame([(60.0,), (8.335,), (0.0,)], "w double")
    for parts in (1, 3):
        got = df.repartition(parts).agg(rounded_sum("w", 3, 2).alias("s")).collect()[0].s
        assert got == 68.34
    odd = spark.createDataFrame([(0.125,)], "w double").agg(rounded_sum("w", 3, 2).alias("s"))
    assert odd.collect()[0].s == 0.12


@pytest.mark.parametrize("partitions", [None, 1, 2, 7])
def test_dense_index_is_gap_free_and_follows_the_order(spark, partitions):
    rows = [(f"k{i % 13:02d}", i) for i in range(200)]
    df = spark.createDataFrame(rows, "name string, n long")
    out = dense_index(df, [F.col("name").asc(), F.col("n").desc()], "idx", start=1, partitions=partitions)
    got = [(r.idx, r.name, r.n) for r in out.orderBy("idx").collect()]
    expected = sorted(rows, key=lambda r: (r[0], -r[1]))
    assert [g[0] for g in got] == list(range(1, 201))
    assert [(g[1], g[2]) for g in got] == expected


def test_ptbr_numbers_and_serial_days(spark):
    df = spark.createDataFrame([("3.591,42", 45292.0), (" 35.5 ", 45292.9), ("x", None), (None, float("nan"))],
                               "t string, s double")
    out = df.select(ptbr_number("t").alias("n"), serial_day("s").alias("d")).collect()
    assert [r.n for r in out] == [3591.42, 355.0, None, None]
    assert [r.d for r in out] == [dt.date(2024, 1, 1), dt.date(2024, 1, 1), None, None]


def test_title_case_postcodes_and_periods(spark):
    df = spark.createDataFrame(
        [("SAO  BERNARDO DO CAMPO", "1310-100", dt.date(2025, 7, 31)),
         ("EMBU-GUACU", "01310100.0", dt.date(2025, 8, 1)),
         ("DE CIMA", None, None)],
        "c string, p string, d date")
    out = df.select(title_place("c").alias("t"), postcode_digits("p").alias("z"),
                    period_filter("d", month="2025-07").alias("in_july"),
                    period_filter("d", month="2025-07", on_day="2025-08-01").alias("on_day")).collect()
    assert [r.t for r in out] == ["Sao Bernardo do Campo", "Embu-guacu", "De Cima"]
    assert [r.z for r in out] == ["01310100", "01310100", "00000000"]
    assert [r.in_july for r in out] == [True, False, None]
    assert [r.on_day for r in out] == [False, True, None]
