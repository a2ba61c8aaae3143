"""The national volume for any choice of months, companies and regions.

Invoices, weight and value add up over any choice, but deliveries do not: one
delivery can have invoices of several companies or regions. So every delivery gets a
number, and each month, company and region keeps its deliveries as bitmaps. The
bitmaps of a choice are merged and their bits counted, which is exact and takes one
bit per delivery instead of the invoices. Numbers follow month, company and region, so
that a cell's deliveries fill few bitmaps.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.functions.dates import month_text
from freightlens.functions.indexing import dense_index
from freightlens.operators.geography import region_of

CELL = ("month", "company", "region")
DELIVERY = ("day", "customer_key", "carrier_key")
MEASURES = ("invoices", "weight", "value")


def cell_sums(fact: DataFrame) -> DataFrame:
    """Invoices, weight and value of each month, company and region."""
    cells = fact.select(month_text("day").alias("month"), "company", region_of("state").alias("region"), *MEASURES)
    return cells.groupBy(*CELL).agg(*(F.sum(m).alias(m) for m in MEASURES))


def cell_bitmaps(fact: DataFrame) -> DataFrame:
    """The deliveries of each month, company and region: ``bucket`` and the ``bitmap`` of its 32,768 numbers."""
    places = F.sort_array(F.collect_set(F.struct("company", region_of("state").alias("region"))))
    deliveries = fact.groupBy(*DELIVERY).agg(places.alias("places"))
    order = [month_text("day"), F.col("places")[0]["company"], F.col("places")[0]["region"], *map(F.col, DELIVERY)]
    numbered = dense_index(deliveries, order, "number", start=1)
    return (numbered.select(month_text("day").alias("month"), F.explode("places").alias("place"), "number")
            .groupBy("month", "place.company", "place.region", F.bitmap_bucket_number("number").alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("bitmap")))


def page_figures(sums: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """The figures of every single choice of month, company and region, each chosen or left open.

    ``grain`` names what is chosen; ``all`` has one row, with zeros if there is no data.
    """
    chosen = [[c for k, c in enumerate(CELL) if bits >> k & 1] for bits in range(8)]
    # The id has a bit for each column that is left open, the first one the highest.
    names = {sum(1 << (len(CELL) - 1 - k) for k, c in enumerate(CELL) if c not in own): "_".join(own) or "all" for own in chosen}
    grain = F.element_at(F.create_map(*(F.lit(x) for pair in names.items() for x in pair)), F.col("open").cast("int"))
    totals = sums.cube(*CELL).agg(F.grouping_id(*CELL).alias("open"), *(F.sum(m).alias(m) for m in MEASURES))
    merged = (bitmaps.groupingSets([[*own, "bucket"] for own in chosen], *CELL, "bucket")
              .agg((F.grouping_id(*CELL, "bucket") / 2).alias("open"), F.bitmap_count(F.bitmap_or_agg("bitmap")).alias("deliveries")))
    nothing = sums.sparkSession.range(1).select(F.lit("all").alias("grain"), F.lit(0).alias("deliveries"), *(F.lit(0).alias(m) for m in MEASURES))
    rows = (totals.withColumn("grain", grain).unionByName(merged.withColumn("grain", grain), allowMissingColumns=True)
            .unionByName(nothing, allowMissingColumns=True))
    return rows.groupBy("grain", *CELL).agg(
        F.sum("invoices").cast("long").alias("invoices"), F.sum("weight").cast("double").alias("weight"),
        F.sum("value").cast("double").alias("value"), F.sum("deliveries").cast("long").alias("deliveries"))


def store_page(spark: SparkSession, fact: DataFrame, path: str) -> None:
    """Write what the page needs under ``path``: ``sums``, ``bitmaps`` and the ready ``figures``."""
    cell_sums(fact).write.parquet(f"{path}/sums")
    cell_bitmaps(fact).write.parquet(f"{path}/bitmaps")
    figures = page_figures(spark.read.parquet(f"{path}/sums"), spark.read.parquet(f"{path}/bitmaps"))
    figures.write.parquet(f"{path}/figures")


def choice(spark: SparkSession, path: str, months: Sequence[str] | None = None, companies: Sequence[str] | None = None,
           regions: Sequence[str] | None = None) -> DataFrame:
    """One row with the figures of several months, companies and regions together, from what ``store_page`` wrote.

    None leaves a column open; no given value matches a company that is null.
    """
    def chosen(table: str) -> DataFrame:
        rows = spark.read.parquet(f"{path}/{table}")
        for column, values in zip(CELL, (months, companies, regions)):
            rows = rows if values is None else rows.filter(F.col(column).isin(list(values)))
        return rows

    merged = chosen("bitmaps").groupBy("bucket").agg(F.bitmap_count(F.bitmap_or_agg("bitmap")).alias("n"))
    deliveries = merged.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("deliveries"))
    sums = chosen("sums").agg(*(F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in MEASURES))
    return sums.select("*", deliveries.scalar().alias("deliveries"))
