"""Figures that a reader can filter by operation, day or month.

Each table keeps the operation and the day, so that a dashboard can add its rows
up for any period. A delivery is a distinct (day, customer_key).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freightlens.functions.numbers import round_even
from freightlens.operators.grains import expand_grains
from freightlens.operators.matching import DEPARTURE_KEYS, departures
from freightlens.operators.redelivery import (
    DELIVERY_GRAINS,
    KEY_TYPES,
    REDELIVERY_GRAINS,
    deliveries_with_channel,
)
from freightlens.operators.routes import kpi_ratios, trip_sums

OPERATIONS = ("primary", "partner")
TRIP_MEASURES = ("weight", "capacity", "freight", "stops", "vehicles")


def every_operation(spark: SparkSession) -> DataFrame:
    """One row per operation."""
    return spark.range(1).select(F.explode(F.array(*map(F.lit, OPERATIONS))).alias("operation"))


def _percent(part: Column, whole: Column) -> Column:
    return F.when(whole > 0, round_even(F.lit(100.0) * part / whole, 2)).otherwise(F.lit(0.0))


def operation_redeliveries(attributed: DataFrame, scoped: DataFrame) -> DataFrame:
    """Redeliveries, deliveries, rate and reason share of each operation alone, at every grain.

    Grains by reason have no deliveries or rate, and only grain ``reason`` has a
    share. Grains ``day``, ``month`` and ``day_carrier`` also list groups with
    deliveries only; ``all`` has one row per operation in any case.
    """
    keys = ["day", "month", "carrier_name", "reason"]

    def counted(rows: DataFrame, grains: dict[str, list[str]], name: str) -> DataFrame:
        rows = rows.filter(F.col("day").isNotNull()).withColumn("_day", F.col("day"))
        return (expand_grains(rows, grains, keys, KEY_TYPES, keep=["operation", "_day", "customer_key"])
                .groupBy("operation", "grain", *keys)
                .agg(F.count_distinct("_day", "customer_key").alias(name)))

    red = counted(attributed.select("operation", *keys, "customer_key").distinct(), REDELIVERY_GRAINS, "redeliveries")
    dlv = counted(scoped.select("operation", "day", "month", "carrier_name", "customer_key").distinct()
                  .withColumn("reason", F.lit(None).cast("string")), DELIVERY_GRAINS, "deliveries")
    always = every_operation(attributed.sparkSession).withColumn("grain", F.lit("all"))
    both = (red.unionByName(dlv, allowMissingColumns=True).unionByName(always, allowMissingColumns=True)
            .groupBy("operation", "grain", *keys)
            .agg(*(F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ("redeliveries", "deliveries")))
            .filter((F.col("redeliveries") > 0) | F.col("grain").isin("all", "day", "month", "day_carrier")))
    by_reason = F.col("grain").contains("reason")
    # Only the few rows of grain "reason" are gathered; all others are groups of their own.
    reasons = Window.partitionBy("operation", "grain", F.when(F.col("grain") != "reason", F.xxhash64(*keys)))
    r, d = F.col("redeliveries"), F.col("deliveries")
    return both.select(
        "operation", "grain", *keys, r, F.when(~by_reason, d).alias("deliveries"),
        F.when(~by_reason, _percent(r, d)).alias("rate"),
        F.when(F.col("grain") == "reason", _percent(r, F.sum("redeliveries").over(reasons))).alias("share"))


def channel_history(attributed_with_channel: DataFrame, scoped: DataFrame, customers: DataFrame) -> DataFrame:
    """Deliveries, redeliveries and redelivered weight per operation, day and sales channel.

    Operation ``combined`` adds up both operations' deliveries and weight, but
    counts a customer that both redelivered to on one day once.
    """
    scopes = F.explode(F.array(F.lit("combined"), F.col("operation"))).alias("scope")
    keys = [F.col("scope").alias("operation"), "day", "channel"]
    dated = F.col("day").isNotNull()
    red = (attributed_with_channel.filter(dated).select(scopes, "day", "channel", "customer_key", "net_weight")
           .groupBy(*keys).agg(F.count_distinct("customer_key").alias("redeliveries"),
                               F.sum("net_weight").alias("weight")))
    dlv = (deliveries_with_channel(scoped, customers)
           .select(scopes, "operation", "day", "channel", "customer_key").withColumnRenamed("operation", "by")
           .groupBy(*keys).agg(F.count_distinct("by", "customer_key").alias("deliveries")))
    return (dlv.unionByName(red, allowMissingColumns=True).groupBy("operation", "day", "channel")
            .agg(*(F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ("deliveries", "redeliveries")),
                 F.coalesce(F.sum("weight"), F.lit(0.0)).alias("weight")))


def truck_history(attributed: DataFrame, scoped: DataFrame) -> DataFrame:
    """Daily redeliveries by reason, and daily deliveries, of every truck with a redelivery.

    Rows of kind ``delivery`` have no reason and cover all days of a truck
    (carrier and plate) that its operation has a redelivery of.
    """
    truck = ["operation", "carrier_name", "plate"]
    red = attributed.filter(F.col("day").isNotNull() & F.col("reason").isNotNull())
    deliveries = (scoped.filter(F.col("day").isNotNull())
                  .select("operation", "day", "carrier_name", F.col("plate_key").alias("plate"), "customer_key")
                  .distinct().join(red.select(*truck).distinct(), truck, "left_semi"))
    kinds = [red.withColumn("kind", F.lit("redelivery")),
             deliveries.withColumn("kind", F.lit("delivery")).withColumn("reason", F.lit(None).cast("string"))]
    columns = ["operation", "kind", "day", "carrier_name", "plate", "reason"]
    counts = [k.groupBy(*columns).agg(F.count_distinct("customer_key").alias("count")) for k in kinds]
    return counts[0].unionByName(counts[1])


def vehicle_types_by_operation(combined: DataFrame) -> DataFrame:
    """The vehicle-type table of each operation, with a TOTAL row that includes trips without a type."""
    by_type = combined.groupBy("operation", "vehicle_type").agg(*trip_sums())
    rows = F.explode(F.array(F.struct("vehicle_type", F.lit(False).alias("is_total")),
                             F.struct(F.lit("TOTAL").alias("vehicle_type"), F.lit(True).alias("is_total"))))
    spread = (by_type.select("operation", rows.alias("row"), *TRIP_MEASURES).select("operation", "row.*", *TRIP_MEASURES)
              .filter(F.col("vehicle_type").isNotNull()))
    always = every_operation(combined.sparkSession).select(
        "operation", F.lit("TOTAL").alias("vehicle_type"), F.lit(True).alias("is_total"))
    sums = (spread.unionByName(always, allowMissingColumns=True).groupBy("operation", "vehicle_type", "is_total")
            .agg(*(F.coalesce(F.sum(c), F.lit(0)).cast("long" if c == "vehicles" else "double").alias(c)
                   for c in TRIP_MEASURES)))
    return kpi_ratios(sums)


def filter_choices(manifests: DataFrame, attributed: DataFrame) -> DataFrame:
    """Vehicle models, carriers with redeliveries, and the reasons of each carrier and of all."""
    none = F.lit(None).cast("string")
    choice = lambda name, parent, value: F.struct(
        F.lit(name).alias("filter"), parent.alias("parent"), value.alias("value"))
    carrier, reason = F.col("carrier_name"), F.col("reason")
    pairs = (attributed.filter(F.col("day").isNotNull() & reason.isNotNull()).select("carrier_name", "reason").distinct()
             .select(F.explode(F.array(choice("carrier", none, carrier), choice("reason", none, reason),
                                       F.when(carrier.isNotNull(), choice("reason", carrier, reason)))).alias("c")))
    models = manifests.select(choice("vehicle_model", none, F.col("vehicle_model")).alias("c"))
    return models.union(pairs).select("c.*").filter(F.col("value").isNotNull()).distinct()


def repeat_departures(invoices: DataFrame, matched_redeliveries: DataFrame) -> DataFrame:
    """Invoices that left again on a later day, and whether the trip before has a logged redelivery.

    ``matched_redeliveries`` are redelivery incidents after
    :func:`freightlens.operators.matching.match_departure`.
    """
    keys = [k for k in DEPARTURE_KEYS if k != "departure_day"]
    trips = Window.partitionBy(*keys).orderBy("departure_day")
    again = (departures(invoices)
             .withColumn("previous_day", F.lag("departure_day").over(trips))
             .withColumn("previous_carrier_code", F.lag("departure_carrier").over(trips))
             .filter(F.col("previous_day").isNotNull()))
    logged = (matched_redeliveries.filter(F.col("departure_day").isNotNull())
              .select(*keys, F.col("departure_day").alias("previous_day")).distinct().withColumn("logged", F.lit(True)))
    return again.join(logged, [*keys, "previous_day"], "left").select(
        *keys, F.col("departure_day").alias("day"), "previous_day",
        F.date_diff("departure_day", "previous_day").alias("days_between"),
        F.col("departure_carrier").alias("carrier_code"), "previous_carrier_code",
        F.coalesce("logged", F.lit(False)).alias("logged"))


def repeated_invoice_rows(invoices: DataFrame) -> DataFrame:
    """Invoice rows that the export holds more than once, with the weight and value their copies add."""
    same = [c for c in invoices.columns if c != "row_seq"]
    extra = lambda c: (F.col("copies") - 1) * F.coalesce(F.col(c), F.lit(0.0))
    return (invoices.groupBy(*same).agg(F.min("row_seq").alias("first_row_seq"), F.count("*").alias("copies"))
            .filter(F.col("copies") > 1)
            .select("first_row_seq", "company", "invoice_no", "copies",
                    extra("gross_weight").alias("extra_weight"), extra("goods_value").alias("extra_value")))
