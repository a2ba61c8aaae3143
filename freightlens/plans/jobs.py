"""End-to-end batch jobs: read exports, compute, write tables.

Each job takes the export folder and an output folder on shared storage and
returns what a caller needs to check the run. Intermediate tables that feed
several outputs are persisted (memory, spilling to disk) so each output does
not re-run the shared work; if an executor is lost, Spark recomputes the
missing blocks from lineage.
"""

from __future__ import annotations

import logging
from datetime import datetime, timezone

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.config import DEFAULT, Settings
from freightlens.functions.dates import month_text
from freightlens.operators import (
    cleaning,
    fleet,
    geography,
    history,
    loads,
    quality,
    redelivery,
    rejects,
    routes,
    savings,
    views,
    volume,
)
from freightlens.operators.departure_table import DepartureTable
from freightlens.plans.inputs import Inputs
from freightlens.sources.landing import land_export
from freightlens.sources.report import write_report
from freightlens.sources.tables import DATE_COLUMNS, SCHEMAS, read_export, read_table, table_path
from freightlens.sources.workspace import path_exists

log = logging.getLogger(__name__)


def national_volume_job(spark: SparkSession, data_dir: str, out_dir: str,
                        settings: Settings = DEFAULT) -> dict[str, str]:
    """Nationwide invoice volume as a star schema.

    Writes ``fact`` (partitioned by month, with the dimensions' keys
    attached), ``locations``, ``carriers`` and an
    ``audit`` table (rows, weight and value excluded as internal transfers;
    internal-looking names missing from the exclusion list). Returns the
    written paths.
    """
    rows = volume.volume_rows(read_table(spark, data_dir, "invoices"))
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    kept, excluded = volume.split_internal(rows, settings.internal_customers)
    paths = {name: f"{out_dir}/{name}" for name in ("fact", "locations", "carriers", "audit")}

    # Dimensions first: the fact is written with their keys attached.
    volume.location_dimension(kept).write.mode("overwrite").parquet(paths["locations"])
    volume.carrier_dimension(kept).write.mode("overwrite").parquet(paths["carriers"])
    fact = volume.attach_dimension_keys(volume.volume_fact(kept), spark.read.parquet(paths["locations"]),
                                        spark.read.parquet(paths["carriers"]))
    fact.withColumn("month", month_text("day")).write.mode("overwrite").partitionBy("month").parquet(paths["fact"])

    excluded_totals = excluded.agg(
        F.count("*").cast("long").alias("count"),
        F.coalesce(F.sum("gross_weight"), F.lit(0.0)).alias("weight"),
        F.coalesce(F.sum("goods_value"), F.lit(0.0)).alias("value"),
    ).select(F.lit("internal_excluded").alias("check"), F.lit(None).cast("string").alias("value_text"),
             "count", "weight", "value")
    names = (geography.unmapped_values(read_table(spark, data_dir, "invoices"), settings)
             .filter(F.col("kind") == "internal_name")
             .select(F.lit("internal_name_not_listed").alias("check"), F.col("value").alias("value_text"),
                     F.lit(1).cast("long").alias("count"), F.lit(None).cast("double").alias("weight"),
                     F.lit(None).cast("double").alias("value")))
    excluded_totals.unionByName(names).write.mode("overwrite").parquet(paths["audit"])
    rows.unpersist()
    return paths


def read_volume_fact(spark: SparkSession, path: str) -> DataFrame:
    """The written volume fact with its natural keys and measures."""
    schema = ("day date, company string, carrier_key string, carrier_label string, customer_key string, "
              "customer_label string, state string, city string, invoices bigint, weight double, "
              "value double, location_idx bigint, carrier_idx bigint, month string")
    return spark.read.schema(schema).parquet(path).select(*volume.FACT_KEYS, "invoices", "weight", "value")


def freight_savings_job(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Cleaned manifests (by month), monthly totals and the covered date range.

    Fails when no manifest has a valid date.
    """
    manifests = cleaning.clean_manifests(read_table(spark, data_dir, "manifests"))
    paths = {name: f"{out_dir}/{name}" for name in ("manifests", "monthly", "range")}
    manifests.write.mode("overwrite").partitionBy("month").parquet(paths["manifests"])
    stored = spark.read.parquet(paths["manifests"])
    savings.savings_by_month(stored).write.mode("overwrite").parquet(paths["monthly"])
    stored.agg(F.min("day").alias("first_day"), F.max("day").alias("last_day")).write.mode(
        "overwrite").parquet(paths["range"])
    return paths


def loads_report_job(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """The loads tab: dedicated totals, planned deliveries, pending deliveries and backlog."""
    i = Inputs(spark, data_dir)
    planned = loads.planned_deliveries(i.planned)
    datasets = {
        "dedicated_totals": loads.dedicated_totals(i.dedicated),
        "planned_deliveries": planned,
        "pending_deliveries": i.pending,
        "backlog_totals": loads.backlog_totals(i.pending, planned),
    }
    return write_report(spark, datasets, out_dir, parallelism=4)


LANDED_TABLES = ("routes", "partner_routes", "invoices", "occurrences", "customer_channels",
                 "fleet_offered", "fleet_used", "dedicated_orders", "planned_orders",
                 "pending_deliveries", "manifests")
OPTIONAL_TABLES = ("manifests",)


def land_all(spark: SparkSession, data_dir: str, landed_dir: str,
             tables: tuple[str, ...] = LANDED_TABLES) -> str:
    """Land every export under ``landed_dir/<table>.parquet``; returns ``landed_dir``."""
    for t in tables:
        if t in OPTIONAL_TABLES and not path_exists(spark, table_path(data_dir, t)):
            continue
        df = read_export(spark, data_dir, t)
        target = f"{landed_dir}/{t}.parquet"
        if t in DATE_COLUMNS:
            land_export(df, t, target, whole=True)
        else:
            df.write.mode("overwrite").parquet(target)
    return landed_dir


def dashboard_datasets(i: Inputs) -> dict[str, DataFrame]:
    """Every dataset of the main dashboard over one set of inputs."""
    del_counts, red_counts = i.delivery_counts, i.redelivery_counts
    shares = redelivery.reason_share(
        red_counts.filter(F.col("grain") == "reason").select("reason", "redeliveries"))
    planned = loads.planned_deliveries(i.planned)
    return {
        "route_kpi_cube": routes.route_kpi_cube(i.combined_routes),
        "route_totals": routes.route_totals(i.combined_routes, i.settings),
        "vehicle_type_table": routes.vehicle_type_table(i.combined_routes),
        "shift_performance": routes.shift_performance(i.routes),
        "total_with_dedicated": routes.total_with_dedicated(i.routes, i.dedicated),
        "delivery_counts": del_counts,
        "redelivery_counts": red_counts,
        "redelivery_rate_by_carrier": redelivery.redelivery_rate_by_carrier(red_counts, del_counts),
        "redelivery_rate_by_period": redelivery.redelivery_rate_by_period(red_counts, del_counts),
        "redelivery_weight_bands": redelivery.redelivery_weight_bands(i.attributed, i.settings),
        "redelivery_by_channel": redelivery.redelivery_by_channel(
            i.attributed_with_channel, i.scoped, i.raw.customer_channels),
        "reason_share": shares,
        "top_reasons": redelivery.top_reasons(shares),
        "out_of_hours_by_channel": redelivery.redelivery_by_channel(
            i.attributed_with_channel, i.scoped, i.raw.customer_channels, reason=i.settings.out_of_hours_reason),
        "redelivery_by_plate": i.redelivery_by_plate,
        "ranked_plate_report": redelivery.ranked_plate_report(i.redelivery_by_plate),
        "operation_redeliveries": history.operation_redeliveries(i.attributed, i.scoped),
        "channel_history": history.channel_history(i.attributed_with_channel, i.scoped, i.raw.customer_channels),
        "truck_history": history.truck_history(i.attributed, i.scoped),
        "vehicle_types_by_operation": history.vehicle_types_by_operation(i.combined_routes),
        "fleet_utilisation": fleet.fleet_utilisation(i.fleet_offered, i.fleet_used),
        "fleet_totals": fleet.fleet_totals(i.fleet_offered, i.fleet_used),
        "dedicated_totals": loads.dedicated_totals(i.dedicated),
        "planned_deliveries": planned,
        "pending_deliveries": i.pending,
        "backlog_totals": loads.backlog_totals(i.pending, planned),
        "deliveries_by_area": geography.deliveries_by_area(geography.geography_scopes(i.raw.invoices, i.settings)),
        "dimension_values": views.dimension_values({
            "route": i.combined_routes, "redelivery": i.attributed, "fleet": i.fleet_offered}),
        "quality_report": quality.quality_report(
            i.attributed_all, i.raw.invoices, i.raw.occurrences, i.raw.routes,
            read_table(i.spark, i.raw.base_dir, "manifests", optional=True),
            i.raw.fleet_offered, i.raw.fleet_used, i.fleet_offered, i.fleet_used, i.settings),
    }


def dashboard_report_job(spark: SparkSession, data_dir: str, out_dir: str,
                         settings: Settings = DEFAULT,
                         generated_at: datetime | None = None,
                         report_parallelism: int = 4, departures_dir: str | None = None) -> DataFrame:
    """The nightly job: land the exports, then compute and write every dashboard dataset.

    The invoices are added to the table of departures in ``departures_dir``, by
    which redeliveries are attributed. Kept from night to night, it also serves
    exports that hold only the latest invoices; without it, the job builds its own.

    The attributed redeliveries and the scoped invoices feed most datasets, so
    they are persisted and computed once; the datasets are then written by
    ``report_parallelism`` concurrent jobs. Returns the report manifest.
    """
    landed = land_all(spark, data_dir, f"{out_dir}/landed")
    departures = DepartureTable(spark, departures_dir or f"{out_dir}/departures")
    departures.add(read_table(spark, landed, "invoices"))
    i = Inputs(spark, landed, settings, departures)
    shared = ("attributed_all", "scoped", "delivery_counts", "redelivery_counts", "redelivery_by_plate")
    for name in shared:
        # Computed once, before the concurrent writes that all read them.
        getattr(i, name).persist(StorageLevel.MEMORY_AND_DISK).count()
    try:
        manifest = write_report(spark, dashboard_datasets(i), f"{out_dir}/report",
                                generated_at or datetime.now(timezone.utc), parallelism=report_parallelism)
        # The audit is a handful of rows; log it so operators see fallbacks per run.
        audit = spark.read.schema("check string, count bigint, weight double, value double").json(
            f"{out_dir}/report/quality_report")
        for row in audit.collect():
            if row["count"]:
                log.warning("data quality: %s = %s", row["check"], row["count"])
        return manifest
    finally:
        for name in shared:
            getattr(i, name).unpersist()


def rejected_rows_job(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Store the export rows that the reports leave out, with their faults, and return the stored table."""
    exports = {t: read_export(spark, data_dir, t) for t in rejects.CHECKED}
    rejects.rejected_rows(exports).write.mode("overwrite").partitionBy("table_name").parquet(path)
    return spark.read.schema("table_name string, row_seq bigint, fault string, source_row variant").parquet(path)


def land_exports_job(spark: SparkSession, data_dir: str, table: str, path: str) -> None:
    """Land one export (checked, month-partitioned, only its months overwritten)."""
    if table not in SCHEMAS:
        raise ValueError(f"unknown export {table!r}")
    land_export(read_export(spark, data_dir, table), table, path)
