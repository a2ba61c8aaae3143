"""Writing a report: named datasets as JSON records plus a manifest.

Each dataset is written by the executors as its own JSON folder (nothing is
gathered on the driver); the manifest row per dataset records when the
report was generated so readers can check freshness.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def write_report(spark: SparkSession, datasets: Mapping[str, DataFrame], path: str,
                 generated_at: datetime | None = None, parallelism: int = 1) -> DataFrame:
    """Write every dataset under ``path/<name>`` and a ``path/_manifest`` table.

    With ``parallelism`` above 1 the datasets are written by that many
    concurrent Spark jobs, so small datasets do not leave the cluster idle
    between one another. Returns the manifest: dataset name, record count and
    generation time.
    """
    stamp = (generated_at or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_one(item: tuple[str, DataFrame]) -> tuple[str, int, str, str]:
        name, df = item
        target = f"{path}/{name}"
        # The record count is gathered while writing (one job per dataset).
        seen = Observation(f"report-{name}")
        df.observe(seen, F.count(F.lit(1)).alias("records")).write.mode("overwrite").json(target)
        return name, int(seen.get.get("records", 0)), target, stamp

    if parallelism > 1:
        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            rows = list(pool.map(write_one, datasets.items()))
    else:
        rows = [write_one(item) for item in datasets.items()]
    manifest = spark.createDataFrame(
        rows, "dataset string, records bigint, path string, generated_at string")
    manifest.coalesce(1).write.mode("overwrite").json(f"{path}/_manifest")
    return spark.read.schema(manifest.schema).json(f"{path}/_manifest")

