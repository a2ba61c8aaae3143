"""Tables kept by month whose months are replaced without ever being missing.

Each change writes its rows to a new folder below the table and, last of all, the
list of all months with the folders that hold each one. A job that stops halfway
leaves no list and so changes nothing; run again, it starts afresh. Readers see the
table as of the latest list, also while a job writes. Folders that it no longer names
may be deleted when no job reads them.

The lists are a table too: read as a stream, they tell later jobs which months changed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from freightlens.sources.workspace import path_exists, subfolders

CHANGES = "change string, month string, folder string, changed boolean"


class MonthlyTable:
    """The table under ``path``; one job at a time may change it, any number may read."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema
        self._seen: str | None = None

    def _latest(self) -> str | None:
        """The folder of the latest complete change."""
        done = [f for f in subfolders(self.spark, self.path)
                if f == self._seen or path_exists(self.spark, f"{self.path}/{f}/months/_SUCCESS")]
        return max(done, default=None)

    def _folders(self) -> dict[str, list[str]]:
        """The folders that hold each month."""
        latest, found = self._latest(), {}
        if latest is not None:
            for r in self.spark.read.schema(CHANGES).parquet(f"{self.path}/{latest}/months").collect():
                if r.folder is not None:
                    found.setdefault(r.month, []).append(r.folder)
        return found

    def _read(self, schema: str, *paths: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def months(self) -> list[str]:
        """The months (``yyyy-MM``) that have rows."""
        return sorted(self._folders())

    def read(self, months: Iterable[str] | None = None) -> DataFrame:
        """The rows of the given months or of all."""
        return self._read(self.schema, *(f"{self.path}/{folder}/rows/month={month}"
                                         for month, folders in sorted(self._folders().items())
                                         if months is None or month in months for folder in folders))

    def read_beside(self, name: str, schema: str) -> DataFrame:
        """A table without months that the latest change wrote beside the rows."""
        latest = self._latest()
        return self._read(schema, *([f"{self.path}/{latest}/{name}"] if latest else []))

    def add_rows(self, rows: DataFrame) -> None:
        """Add ``rows``, which have a ``month`` too, to those of their months."""
        self.replace(rows, [])

    def replace(self, rows: DataFrame, months: Iterable[str], beside: Mapping[str, DataFrame] | None = None) -> None:
        """Put ``rows``, which have a ``month`` too, in place of all rows of ``months``.

        ``rows`` may be derived from what the table holds. A month for which there
        are none is empty afterwards. Tables given as ``beside`` are written whole.
        """
        taken = [int(f.removeprefix("change-")) for f in subfolders(self.spark, self.path)]
        change = f"change-{max(taken, default=0) + 1:09d}"
        before, replaced = self._folders(), set(months)
        rows.write.partitionBy("month").parquet(f"{self.path}/{change}/rows")
        written = {f.removeprefix("month=") for f in subfolders(self.spark, f"{self.path}/{change}/rows")}
        for name, table in (beside or {}).items():
            table.write.parquet(f"{self.path}/{change}/{name}")
        listed = [(change, month, folder, False) for month, folders in sorted(before.items())
                  if month not in replaced for folder in folders]
        listed += [(change, month, change if month in written else None, True) for month in sorted(written | replaced)]
        self.spark.createDataFrame(listed, CHANGES).coalesce(1).write.parquet(f"{self.path}/{change}/months")

    def follow(self, react: Callable[[list[str]], None], checkpoint: str, until_done: bool = True):
        """Start (or resume) calling ``react`` with the months that changed since the last call.

        After a stop, it may be called again with the same months.
        """
        def sink(batch: DataFrame, _: int) -> None:
            rows = batch.filter("changed").select("change", "month").distinct().collect()
            if rows:
                self._seen = max(r.change for r in rows)
                react(sorted({r.month for r in rows}))

        writer = (self.spark.readStream.schema(CHANGES).parquet(f"{self.path}/change-*/months")
                  .writeStream.option("checkpointLocation", checkpoint).foreachBatch(sink))
        if not until_done:
            return writer.start()
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
