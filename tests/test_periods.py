"""Period-filtered reports against brute-force recomputation on the period's rows."""

import pytest
from pyspark.sql import functions as F

from compare import frame_differences
from freightlens.operators import redelivery
from freightlens.plans import queries
from freightlens.plans.inputs import Inputs


@pytest.fixture(scope="module")
def inputs(spark, data_root):
    return Inputs(spark, f"{data_root}/sf0.01")


def _same(a, b):
    diff = frame_differences(a.toPandas(), b.toPandas())
    assert not diff, "\n".join(diff)


def test_monthly_rollup_equals_distinct_counts_within_the_month(inputs):
    month = "2025-11"
    rollup = redelivery.monthly_redelivery_rollup(inputs.redelivery_counts, month=month)
    in_month = inputs.attributed.filter(F.col("month") == month)
    direct = redelivery.redelivery_counts(in_month, {"carrier": ["carrier_name"], "reason": ["reason"]})
    got = rollup.filter(F.col("grain").isin("carrier", "reason")).select(
        "grain", "carrier_name", "reason", "redeliveries")
    want = direct.select("grain", "carrier_name", "reason", "redeliveries")
    _same(got, want)


def test_plate_report_for_a_month_uses_only_that_month(inputs):
    month = "2026-02"
    got = redelivery.redelivery_by_plate(inputs.attributed, inputs.flagged_invoices, month=month)
    want = redelivery.redelivery_by_plate(inputs.attributed.filter(F.col("month") == month),
                                          inputs.flagged_invoices.filter(F.col("month") == month))
    _same(got, want)
