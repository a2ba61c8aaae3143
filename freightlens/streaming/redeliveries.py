"""Attributing redelivery incidents as they are logged, and keeping daily counts current.

Attribution runs each micro-batch of incidents through the same batch
operators as the nightly job, against the stored departures of that moment. A
batch reads the months in which its incidents can have departed, and no invoices.
Results are added to a table by month; a replayed batch is dropped by ``row_seq``,
so a restart never duplicates an incident.

A departure may arrive after the incidents that it serves. A second stream follows
the months in which departures changed and attributes their incidents again, so
that in the end all arrival orders give the same table, however late a row comes.

Daily counts follow the months in which attributed incidents changed and count those
months afresh. Neither stream keeps state besides its progress.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.config import DEFAULT, Settings
from freightlens.functions.dates import day_of, month_text
from freightlens.operators import matching
from freightlens.operators.departure_table import DepartureTable
from freightlens.sources.monthly import MonthlyTable
from freightlens.sources.tables import schema_of
from freightlens.sources.workspace import matching_files

ATTRIBUTED_SCHEMA = (
    "row_seq bigint, operation string, day date, customer_key string, reason string, "
    "carrier_code bigint, carrier_name string, plate string, net_weight double, customer_code string")
COUNTS_SCHEMA = "day date, carrier_name string, redeliveries bigint"
#: Where incidents without a day are kept.
NO_MONTH = "none"


def attribute_batch(incidents: DataFrame, table: DepartureTable, settings: Settings = DEFAULT) -> DataFrame:
    """Attribution of one batch of incidents against the current departures."""
    first, last = matching.redelivery_incidents(incidents, settings).agg(F.min("day"), F.max("day")).first()
    months = []
    if first is not None:
        since = first - timedelta(days=settings.departure_tolerance_days)
        months = [m for m in table.months() if f"{since:%Y-%m}" <= m <= f"{last:%Y-%m}"]
    # Only monitored carriers survive, so only their names are looked up: at
    # most one row per configured carrier, a bound that makes the broadcast safe.
    names = F.broadcast(table.carrier_names().filter(F.col("carrier_code").isin(list(settings.monitored_carriers))))
    return matching.keep_monitored(
        matching.attributed_by_table(incidents, table.departures(months), names, settings), settings)


def _attributed(spark: SparkSession, path: str) -> MonthlyTable:
    return MonthlyTable(spark, path, ATTRIBUTED_SCHEMA)


def _with_month(rows: DataFrame) -> DataFrame:
    return rows.withColumn("month", F.coalesce(month_text("day"), F.lit(NO_MONTH)))


def append_unseen(spark: SparkSession, rows: DataFrame, table_path: str) -> None:
    """Add attributed rows whose ``row_seq`` is not stored yet.

    Only the months the batch touches are read for the check, so a
    replayed batch costs a scan of those months' keys, not of the table.
    """
    rows = _with_month(rows).persist()
    try:
        table = _attributed(spark, table_path)
        months = [r.month for r in rows.select("month").distinct().collect()]
        table.add_rows(rows.join(table.read(months).select("row_seq"), "row_seq", "left_anti"))
    finally:
        rows.unpersist()


def occurrence_stream(spark: SparkSession, source_dir: str, pattern: str = "occurrences*.parquet",
                      files_per_batch: int = 1) -> DataFrame:
    """Incident export files arriving under ``source_dir`` as a stream."""
    reader = spark.readStream.schema(schema_of("occurrences")).option("maxFilesPerTrigger", files_per_batch)
    return matching_files(spark, reader, source_dir, pattern)


def attribute_redeliveries_stream(spark: SparkSession, source_dir: str, departures_path: str,
                                  table_path: str, checkpoint: str,
                                  pattern: str = "occurrences*.parquet",
                                  settings: Settings = DEFAULT, until_done: bool = True,
                                  files_per_batch: int = 1):
    """Start (or resume) attributing streamed incidents into ``table_path``.

    ``departures_path`` names a :class:`DepartureTable`, which may grow meanwhile;
    :func:`correct_redeliveries_stream` then brings in late departures.
    """
    table = DepartureTable(spark, departures_path)

    def sink(batch: DataFrame, _: int) -> None:
        append_unseen(spark, attribute_batch(batch, table, settings), table_path)

    writer = (occurrence_stream(spark, source_dir, pattern, files_per_batch).writeStream
              .option("checkpointLocation", checkpoint).foreachBatch(sink))
    if until_done:
        q = writer.trigger(availableNow=True).start()
        q.awaitTermination()
        return q
    return writer.start()


def served_months(departures: list[str], settings: Settings = DEFAULT) -> list[str]:
    """The months whose incidents can refer to departures of the given months."""
    found = set(departures)
    for month in departures:
        next_month = (date.fromisoformat(f"{month}-01") + timedelta(days=31)).replace(day=1)
        last = next_month + timedelta(days=settings.departure_tolerance_days - 1)
        while next_month <= last:
            found.add(f"{next_month:%Y-%m}")
            next_month = (next_month + timedelta(days=31)).replace(day=1)
    return sorted(found)


def correct_redeliveries_stream(spark: SparkSession, source_dir: str, departures_path: str, table_path: str,
                                checkpoint: str, pattern: str = "occurrences*.parquet",
                                settings: Settings = DEFAULT, until_done: bool = True):
    """Start (or resume) attributing incidents again whose departures changed.

    Takes the same paths as :func:`attribute_redeliveries_stream`, with a
    ``checkpoint`` of its own. Only one of the two may run at a time. The first run
    takes every month that has departures.
    """
    departures, attributed = DepartureTable(spark, departures_path), _attributed(spark, table_path)

    def react(changed: list[str]) -> None:
        months = served_months(changed, settings)
        incidents = (matching_files(spark, spark.read.schema(schema_of("occurrences")), source_dir, pattern)
                     .filter(month_text(day_of("logged_at")).isin(months)).dropDuplicates(["row_seq"]))
        attributed.replace(_with_month(attribute_batch(incidents, departures, settings)), months)

    return departures.follow(react, checkpoint, until_done)


def daily_redeliveries_stream(spark: SparkSession, attributed_path: str, counts_path: str,
                              checkpoint: str, until_done: bool = True):
    """Start (or resume) keeping per-(day, carrier) distinct redelivery counts current.

    A batch that stops halfway changes nothing; replayed, it gives the same counts.
    """
    attributed, counts = _attributed(spark, attributed_path), MonthlyTable(spark, counts_path, COUNTS_SCHEMA)

    def react(changed: list[str]) -> None:
        keys = attributed.read(changed).select("day", "carrier_name", "customer_key").dropna(subset=["day", "carrier_name"])
        daily = keys.distinct().groupBy("day", "carrier_name").agg(F.count("*").alias("redeliveries"))
        counts.replace(daily.withColumn("month", month_text("day")), changed)

    return attributed.follow(react, checkpoint, until_done)


def read_attributed(spark: SparkSession, path: str) -> DataFrame:
    """The attributed incidents, with the month of each."""
    return _attributed(spark, path).read().withColumn("month", month_text("day"))


def read_counts(spark: SparkSession, path: str) -> DataFrame:
    """The stored per-(day, carrier) redelivery counts."""
    return MonthlyTable(spark, path, COUNTS_SCHEMA).read()
