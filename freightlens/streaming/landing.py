"""Landing invoice exports as they arrive in a folder.

A file stream source tracks which files were read in its checkpoint folder,
so a stopped job resumes with the next unread file. Each micro-batch is
written with ``foreachBatch``: rows whose ``row_seq`` is already in the
landed table (a batch replayed after a crash, or a file delivered twice) are
dropped by an anti-join restricted to the batch's months, so the table never
holds a row twice and only the touched month partitions are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from freightlens.sources.landing import check_columns, read_landed, with_month
from freightlens.sources.tables import schema_of
from freightlens.sources.workspace import matching_files, path_exists


def append_new_rows(spark: SparkSession, batch: DataFrame, table: str, path: str,
                    key: str = "row_seq") -> None:
    """Append the batch's rows whose key is not landed yet, partitioned by month."""
    rows = with_month(batch.dropDuplicates([key]), table)
    if path_exists(spark, path):
        months = [r["month"] for r in rows.select("month").distinct().collect()]
        landed = read_landed(spark, table, path)
        present = landed.filter(F.col("month").isin([m for m in months if m is not None])
                                | (F.col("month").isNull() if None in months else F.lit(False)))
        rows = rows.join(present.select(key), key, "left_anti")
    rows.write.mode("append").partitionBy("month").parquet(path)


def arriving_schema(spark: SparkSession, source_dir: str, pattern: str, table: str) -> StructType:
    """The table's own columns and any others that the files under ``source_dir`` have."""
    own = schema_of(table)
    if not matching_files(spark, spark.read.schema(own), source_dir, pattern).inputFiles():
        return own
    found = matching_files(spark, spark.read.option("mergeSchema", True), source_dir, pattern).schema
    return StructType([*own.fields, *(f for f in found if f.name not in own.names)])


def check_files(spark: SparkSession, batch: DataFrame, table: str) -> None:
    """Fail naming every required column that a file of the batch lacks.

    ``batch`` has each row's ``source_file``; a batch holds as many files as the stream was told.
    """
    for row in batch.select("source_file").distinct().collect():
        check_columns(spark.read.parquet(row.source_file), table)


def invoice_stream(spark: SparkSession, source_dir: str, pattern: str = "invoices*.parquet",
                   files_per_batch: int = 1) -> DataFrame:
    """Invoice export files arriving under ``source_dir`` as a stream, with all their columns."""
    reader = (spark.readStream.schema(arriving_schema(spark, source_dir, pattern, "invoices"))
              .option("maxFilesPerTrigger", files_per_batch))
    return matching_files(spark, reader, source_dir, pattern)


def land_invoices_stream(spark: SparkSession, source_dir: str, table_path: str, checkpoint: str,
                         pattern: str = "invoices*.parquet", until_done: bool = True, files_per_batch: int = 1):
    """Start (or resume) landing invoice files into the month-partitioned table.

    With ``until_done`` the query processes every file present and stops
    (``availableNow``); otherwise it keeps running and the caller manages it.
    """
    stream = invoice_stream(spark, source_dir, pattern, files_per_batch).select(
        "*", F.col("_metadata.file_path").alias("source_file"))

    def land(batch: DataFrame, _: int) -> None:
        check_files(spark, batch, "invoices")
        append_new_rows(spark, batch.drop("source_file"), "invoices", table_path)

    writer = (stream.writeStream
              .option("checkpointLocation", checkpoint)
              .foreachBatch(land))
    if until_done:
        q = writer.trigger(availableNow=True).start()
        q.awaitTermination()
        return q
    return writer.start()

