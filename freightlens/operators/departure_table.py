"""A stored table of departures that grows with each load of invoices.

Attributing a redelivery takes the departures of one week, not the invoice history.
So the departures (and the carriers' names) are kept in a table by month. A load adds
to the months that it names and leaves all others as they are; earlier invoices are
not read again.

The first invoice row of a departure counts, even if it arrives last. As that is a
minimum, it makes no difference how the rows are split into loads, or whether a load
comes twice.

A load that stops halfway changes nothing and can be run again (see
:mod:`freightlens.sources.monthly`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.functions.dates import day_of, month_text
from freightlens.functions.keys import company_key, integral_code, plate_key
from freightlens.sources.monthly import MonthlyTable
from freightlens.sources.workspace import stored

KEYS = ("company_key", "invoice_no", "customer_no", "day")
DEPARTURES = ("company_key string, invoice_no bigint, customer_no bigint, day date, row_seq bigint, "
              "carrier_code bigint, plate string")
CARRIERS = "carrier_code bigint, row_seq bigint, carrier_name string"


def _first_rows(rows: DataFrame, *keys: str) -> DataFrame:
    """The row with the smallest ``row_seq`` of each key."""
    others = [c for c in rows.columns if c not in keys]
    first = F.min(F.struct("row_seq", *(c for c in others if c != "row_seq")))
    return rows.groupBy(*keys).agg(first.alias("first")).select(*keys, *(F.col(f"first.{c}").alias(c) for c in others))


def departures_of(invoices: DataFrame) -> DataFrame:
    """The departures that invoice rows tell of; rows without a key or a carrier code tell of none."""
    keyed = invoices.select(
        company_key("company").alias("company_key"), "invoice_no", integral_code("customer_code").alias("customer_no"),
        day_of("ship_date").alias("day"), "row_seq", "carrier_code", plate_key("plate").alias("plate"))
    return _first_rows(keyed.dropna(subset=[*KEYS, "carrier_code"]), *KEYS)


def _names_of(invoices: DataFrame) -> DataFrame:
    named = invoices.select("carrier_code", "row_seq", "carrier_name").dropna()
    return _first_rows(named, "carrier_code")


class DepartureTable(MonthlyTable):
    """The table under ``path``; one job at a time may add to it, any number may read."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, DEPARTURES)

    def departures(self, months: list[str] | None = None) -> DataFrame:
        """One row per company, invoice, customer and day, of the given months or of all."""
        return self.read(months)

    def carrier_names(self) -> DataFrame:
        """``carrier_code`` and the name on its first invoice row."""
        return self.read_beside("carriers", CARRIERS).drop("row_seq")

    def add(self, invoices: DataFrame) -> list[str]:
        """Bring in a load of invoice rows; returns the months that it wrote."""
        new = stored(departures_of(invoices).withColumn("month", month_text("day")), "new-departures")
        touched = sorted(r.month for r in new.select("month").distinct().collect())
        merged = _first_rows(self.read(touched).unionByName(new.drop("month")), *KEYS)
        names = _first_rows(self.read_beside("carriers", CARRIERS).unionByName(_names_of(invoices)), "carrier_code")
        self.replace(merged.withColumn("month", month_text("day")), touched, {"carriers": names})
        return touched
