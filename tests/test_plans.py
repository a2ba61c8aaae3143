"""Plan shapes that must hold at scale."""

import pytest

from freightlens.plans import queries


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns_and_pushes_filters(spark, data_root):
    plan = plan_of(queries.scope_invoices(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters: [IsNotNull(state), EqualTo(state,SP)" in plan
    assert "goods_value" not in plan.split("ReadSchema:")[1].split("\n")[0]


SKEW_SPLITTING = {
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.mark.parametrize("name", ["redelivery_attribution", "delivery_counts", "redelivery_by_plate",
                                  "invoices_of_flagged_trucks", "redelivery_by_channel"])
def test_results_do_not_change_without_broadcasts_and_with_tiny_partitions(spark, data_root, name):
    """With broadcasts off and AQE's partition and skew thresholds at their
    smallest, every join runs as a sort-merge join over small partitions; the
    reports must come out the same as with the default plan."""
    from compare import frame_differences

    d = f"{data_root}/sf0.01"
    plain = getattr(queries, name)(spark, d).toPandas()
    before = {k: spark.conf.get(k, None) for k in SKEW_SPLITTING}
    try:
        for k, v in SKEW_SPLITTING.items():
            spark.conf.set(k, v)
        split = getattr(queries, name)(spark, d).toPandas()
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    diff = frame_differences(split, plain)
    assert not diff, "\n".join(diff)
