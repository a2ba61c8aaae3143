"""End-to-end jobs: what they write equals the standalone reports."""

import tempfile

from compare import frame_differences
from freightlens.plans import jobs, queries
from freightlens.sources.tables import read_table


def _same(spark, written_path, expected_df):
    written = spark.read.schema(expected_df.schema).json(written_path)
    diff = frame_differences(written.toPandas(), expected_df.toPandas())
    assert not diff, "\n".join(diff)


def test_national_volume_adds_up_to_its_input(spark, data_root):
    d = f"{data_root}/sf0.001"
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    paths = jobs.national_volume_job(spark, d, out)
    fact = jobs.read_volume_fact(spark, paths["fact"])
    audit = spark.read.parquet(paths["audit"])
    excluded = audit.filter("check = 'internal_excluded'").collect()[0]
    dated = read_table(spark, d, "invoices").filter("ship_date is not null").count()
    assert fact.agg({"invoices": "sum"}).collect()[0][0] + excluded["count"] == dated
    locations = spark.read.parquet(paths["locations"])
    assert sorted(r.location_idx for r in locations.collect()) == list(range(locations.count()))


def test_fact_rows_carry_their_dimension_keys(spark, data_root):
    d = f"{data_root}/sf0.001"
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    paths = jobs.national_volume_job(spark, d, out)
    keyed = spark.read.parquet(paths["fact"])
    assert keyed.filter("location_idx is null or carrier_idx is null").count() == 0
    assert keyed.count() == jobs.read_volume_fact(spark, paths["fact"]).count()
