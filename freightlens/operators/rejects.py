"""Export rows that the reports leave out, kept as they are.

The tables that are checked have different columns, yet their rejected rows go into
one table: each row is stored whole as a variant, beside its table, its line and its
fault. A stored row turns back into the row of its export with ``restored_rows``.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightlens.functions.dates import serial_day
from freightlens.functions.keys import trim_upper
from freightlens.sources.tables import DATE_COLUMNS, schema_of


def _blank(name: str) -> Column:
    return F.coalesce(trim_upper(name), F.lit("")) == ""


def _faults(table: str) -> dict[str, Column]:
    """The faults that a row of an export can have, each with the condition that shows it."""
    if table in ("dedicated_orders", "planned_orders"):
        return {"no_date": F.col("ship_date").isNull() & serial_day("ship_serial").isNull(),
                "no_truck": F.col("truck_no").isNull()}
    if table == "pending_deliveries":
        return {"no_customer": _blank("customer_name"), "no_place": _blank("city") & _blank("state")}
    faults = {"no_date": F.col(DATE_COLUMNS[table]).isNull()}
    return faults | {"no_id": F.col("route_id").isNull()} if table == "routes" else faults


CHECKED = ("invoices", "occurrences", "routes", "partner_routes", "fleet_offered", "fleet_used", "manifests",
           "dedicated_orders", "planned_orders", "pending_deliveries")


def rejected_rows(exports: Mapping[str, DataFrame]) -> DataFrame:
    """``table_name``, ``row_seq``, ``fault`` and ``source_row`` for every fault of every row of the exports.

    ``exports`` are raw exports by name. A row with two faults comes twice, a sound row never.
    """
    def of(table: str, rows: DataFrame) -> DataFrame:
        found = F.array_compact(F.array(*(F.when(shown, F.lit(fault)) for fault, shown in _faults(table).items())))
        return (rows.select(F.struct(*rows.columns).alias("source"), found.alias("faults"), "row_seq")
                .filter(F.size("faults") > 0)
                .select(F.lit(table).alias("table_name"), "row_seq", F.explode("faults").alias("fault"),
                        F.to_variant_object("source").alias("source_row")))

    return reduce(DataFrame.unionByName, (of(table, rows) for table, rows in exports.items()))


def restored_rows(rejected: DataFrame, table: str) -> DataFrame:
    """The rejected rows of one export with the export's own columns, each row once."""
    schema = schema_of(table)
    own = rejected.filter(F.col("table_name") == table).dropDuplicates(["row_seq"])
    return own.select(*(F.variant_get("source_row", f"$.{f.name}", f.dataType.simpleString()).alias(f.name)
                        for f in schema.fields))
