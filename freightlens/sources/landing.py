"""Landing raw exports as typed, month-partitioned Parquet tables.

Later jobs read the landed tables, so filters on month prune whole
partitions and typed columns push down into the Parquet reader. Landing
overwrites only the months present in the input (dynamic partition
overwrite), so re-landing one month's export leaves the others alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.functions.dates import month_text
from freightlens.sources.headers import MissingColumns
from freightlens.sources.tables import DATE_COLUMNS, schema_of


def check_columns(df: DataFrame, table: str) -> None:
    """Fail naming every column of the table's schema that ``df`` lacks."""
    missing = [f.name for f in schema_of(table).fields if f.name not in df.columns]
    if missing:
        raise MissingColumns(f"{table}: missing required columns {missing}")


def with_month(df: DataFrame, table: str) -> DataFrame:
    """All columns unchanged plus ``month`` (yyyy-MM of the table's date, null when absent)."""
    date_col = DATE_COLUMNS[table]
    return df.withColumn("month", month_text(F.to_date(F.col(date_col))))


def land_export(df: DataFrame, table: str, path: str, whole: bool = False) -> None:
    """Check, tag with month and write ``df`` under ``path`` partitioned by month.

    With ``whole``, the export replaces everything landed before, also months
    that it no longer holds.
    """
    check_columns(df, table)
    (with_month(df, table).write
     .mode("overwrite")
     .option("partitionOverwriteMode", "static" if whole else "dynamic")
     .partitionBy("month")
     .parquet(path))


def read_landed(spark, table: str, path: str) -> DataFrame:
    """Read a landed table back with its declared schema plus ``month``."""
    schema = schema_of(table).add("month", "string")
    return spark.read.schema(schema).parquet(path)
