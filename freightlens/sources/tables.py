"""Typed reads of the raw export tables.

Each export has one declared schema. Reading with it (instead of inferring)
keeps plans stable and lets Parquet push filters and prune columns. Every
table carries ``row_seq``, the row's line in its source export: "first row
wins" rules order by it because Spark keeps no row order of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from freightlens.sources.headers import MissingColumns
from freightlens.sources.workspace import path_exists

SCHEMAS: dict[str, str] = {
    "invoices": (
        "company string, invoice_no bigint, ship_date timestamp_ntz, customer_code string, "
        "customer_name string, state string, city string, postcode string, carrier_code bigint, "
        "carrier_name string, plate string, gross_weight double, goods_value double, row_seq bigint"
    ),
    "occurrences": (
        "company string, state string, reason_code bigint, invoice_no bigint, "
        "logged_at timestamp_ntz, customer_code string, reason string, carrier_code bigint, "
        "net_weight double, row_seq bigint"
    ),
    "routes": (
        "route_id string, day timestamp_ntz, weight double, capacity double, freight double, "
        "stops double, vehicle_type string, distance_band double, route_tag string, "
        "driver_tag string, row_seq bigint"
    ),
    "partner_routes": (
        "route_id string, day timestamp_ntz, stops double, vehicle_type string, weight double, "
        "capacity double, freight double, row_seq bigint"
    ),
    "customer_channels": "customer_code string, channel string, row_seq bigint",
    "fleet_offered": "day timestamp_ntz, carrier_name string, vehicle_type string, row_seq bigint",
    "fleet_used": "day timestamp_ntz, carrier_name string, vehicle_type string, row_seq bigint",
    "dedicated_orders": (
        "ship_date timestamp_ntz, ship_serial double, truck_no string, customer_name string, "
        "weight double, city string, state string, row_seq bigint"
    ),
    "planned_orders": (
        "ship_date timestamp_ntz, ship_serial double, truck_no string, customer_name string, "
        "weight double, city string, state string, row_seq bigint"
    ),
    "pending_deliveries": (
        "customer_name string, city string, state string, weight_num double, "
        "weight_text string, row_seq bigint"
    ),
    "manifests": (
        "ship_date timestamp_ntz, manifest_no string, vehicle_model string, city string, "
        "invoice_count double, gross_weight double, goods_value double, vehicles double, "
        "dedicated_freight double, shared_freight double, row_seq bigint"
    ),
}

# The date column of each export, used for month partitions.
DATE_COLUMNS: dict[str, str] = {
    "invoices": "ship_date",
    "occurrences": "logged_at",
    "routes": "day",
    "partner_routes": "day",
    "fleet_offered": "day",
    "fleet_used": "day",
    "dedicated_orders": "ship_date",
    "planned_orders": "ship_date",
    "manifests": "ship_date",
}


# Columns that an export may lack, and what they hold then.
DEFAULTS: dict[str, dict[str, float]] = {"manifests": {"vehicles": 1.0}}


def schema_of(name: str) -> StructType:
    """Declared schema of one export."""
    return StructType.fromDDL(SCHEMAS[name])


def table_path(base_dir: str, name: str) -> str:
    """Path of one export under an export folder."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_export(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one export: its declared columns with their types, then any others it has.

    Fails naming every required column that the file lacks. A column with a
    default (``DEFAULTS``) may be absent and then holds that value.
    """
    found = spark.read.parquet(table_path(base_dir, name))
    declared, defaults = schema_of(name).fields, DEFAULTS.get(name, {})
    missing = [f.name for f in declared if f.name not in found.columns and f.name not in defaults]
    if missing:
        raise MissingColumns(f"{name}: missing required columns {missing}")
    typed = [(F.col(f.name) if f.name in found.columns else F.lit(defaults.get(f.name))).cast(f.dataType).alias(f.name)
             for f in declared]
    others = [c for c in found.columns if c not in schema_of(name).names]
    return found.select(*typed, *others)


def read_table(spark: SparkSession, base_dir: str, name: str, optional: bool = False) -> DataFrame:
    """The declared columns of one export.

    An ``optional`` export that is absent gives an empty table of the right
    type, so jobs whose side inputs are missing still run.
    """
    schema = schema_of(name)
    if optional and not path_exists(spark, table_path(base_dir, name)):
        return spark.createDataFrame([], schema)
    return read_export(spark, base_dir, name).select(*schema.names)


class Tables:
    """Lazy accessor for the exports under one folder: ``Tables(spark, d).invoices``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base_dir, name)
        return self._cache[name]
