"""Dense, gap-free row numbers over a global order, without a single-task window.

``row_number()`` over a window without ``partitionBy`` moves the whole table
into one task. Here the table is range-partitioned on the order, sorted
within partitions and checkpointed (so both passes see identical
partitions). One small job counts rows per partition; each row's number is
then its partition's offset plus its position inside the partition, which
``monotonically_increasing_id`` already encodes. Only one row per partition
reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from freightlens.sources.workspace import ensure_checkpoint_dir


def dense_index(df: DataFrame, order: Sequence[Column], name: str, start: int = 0,
                partitions: int | None = None) -> DataFrame:
    """Add ``name``: ``start``, ``start + 1``, ... in ``order`` (which must be total)."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    # Without an explicit count AQE may merge adjacent ranges of a small
    # input; merged ranges stay in order, so the offsets remain correct.
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    ordered = ranged.sortWithinPartitions(*order)
    ordered = ordered.checkpoint(eager=True)
    tagged = ordered.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mono"),
    )
    counts = sorted(
        (r["_part"], r["count"]) for r in tagged.groupBy("_part").count().collect())
    offsets, running = [], start
    for part, cnt in counts:
        offsets.append((part, running))
        running += cnt
    schema = StructType([StructField("_part", LongType()), StructField("_offset", LongType())])
    offs = spark.createDataFrame([(int(p), int(o)) for p, o in offsets], schema)
    position = F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), 33)
    joined = tagged.withColumn("_part", F.col("_part").cast("long")).join(F.broadcast(offs), "_part")
    return joined.withColumn(name, (F.col("_offset") + position).cast("long")).drop(
        "_part", "_mono", "_offset")
