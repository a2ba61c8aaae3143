"""What exports may lack, and text that only looks like a number."""

import pytest
from pyspark.sql import functions as F

from freightlens.functions.keys import as_number, integral_code
from freightlens.functions.numbers import ptbr_number
from freightlens.operators.cleaning import clean_manifests
from freightlens.plans import jobs
from freightlens.sources.headers import MissingColumns
from freightlens.sources.tables import read_export, read_table


def test_codes_keep_every_digit_and_letters_make_no_number(spark):
    texts = ["3D", "2F", "12345678901234567", " 7.0 ", "3.188", "1.5E3", "NaN", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(
        integral_code("t").alias("code"), as_number("t").alias("number")).collect()
    assert [r.code for r in rows] == [None, None, 12345678901234567, 7, None, 1500, None, None, None]
    assert [r.number for r in rows] == [None, None, 12345678901234567.0, 7.0, 3.188, 1500.0, None, None, None]
    weights = spark.createDataFrame([("35D",), ("3.591,42",)], "t string").select(ptbr_number("t").alias("n"))
    assert [r.n for r in weights.collect()] == [None, 3591.42]


def test_missing_columns_are_all_named_and_others_kept(spark, data_root, tmp_path):
    invoices = read_table(spark, f"{data_root}/sf0.001", "invoices").limit(20)
    invoices.drop("plate", "city").write.parquet(f"{tmp_path}/invoices.parquet")
    with pytest.raises(MissingColumns, match="plate.*city|city.*plate"):
        jobs.land_exports_job(spark, str(tmp_path), "invoices", f"{tmp_path}/landed")
    invoices.withColumn("remark", F.lit("x")).write.parquet(f"{tmp_path}/more/invoices.parquet")
    assert read_export(spark, f"{tmp_path}/more", "invoices").columns == [*invoices.columns, "remark"]


def test_nightly_job_writes_to_a_path_with_a_scheme(spark, data_root, tmp_path):
    data = f"{data_root}/sf0.001"
    jobs.dashboard_report_job(spark, data, f"file://{tmp_path}")
    audit = {r["check"]: r["count"] for r in spark.read.json(f"file://{tmp_path}/report/quality_report").collect()}
    undated = read_table(spark, data, "manifests").filter("ship_date is null").count()
    assert audit["bad_dates_manifests"] == undated
