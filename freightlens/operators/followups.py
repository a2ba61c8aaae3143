"""What to do about redeliveries: which customers, areas and carriers they concern, what they cost, and how late they are logged.

Also the comparison of the schedule with the invoices that shows incomplete exports
before a report goes out. All figures are for each operation alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.config import DEFAULT, NO_PLATE, NULL_CUSTOMER, Settings
from freightlens.functions.dates import month_text
from freightlens.functions.numbers import ratio_or_null, zero_if_null
from freightlens.operators import matching, routes
from freightlens.operators.geography import classify_area

DELIVERY = ("day", "customer_key")


def customer_redeliveries(attributed: DataFrame, scoped: DataFrame, invoices: DataFrame, customers: DataFrame) -> DataFrame:
    """Every customer with a redelivery: days with deliveries and redeliveries, rate, channel and main reason.

    The name is that on the customer's last invoice row. The main reason is the one on most
    days; of equal ones the smallest text.
    """
    keys = ["operation", "customer_key"]
    incidents = attributed.filter(F.col("day").isNotNull() & (F.col("customer_key") != NULL_CUSTOMER))
    returned = incidents.groupBy(*keys).agg(F.count_distinct("day").alias("redeliveries"), F.max("day").alias("last_day"))
    reasons = incidents.filter(F.col("reason").isNotNull()).groupBy(*keys, "reason").agg(F.count_distinct("day").alias("n"))
    main = reasons.groupBy(*keys).agg(F.min(F.struct(-F.col("n"), "reason")).alias("main")).select(
        *keys, F.col("main.reason").alias("main_reason"))
    named = invoices.filter(F.col("customer_name").isNotNull()).select("row_seq", F.trim("customer_name").alias("customer_name"))
    own = scoped.join(returned.select(*keys), keys, "left_semi")
    days = own.groupBy(*keys).agg(F.count_distinct("day").alias("deliveries"))
    last = own.join(named.select("row_seq"), "row_seq").groupBy(*keys).agg(F.max("row_seq").alias("row_seq"))
    names = last.join(named, "row_seq").drop("row_seq")
    rows = returned.join(days, keys, "left").join(names, keys, "left").join(main, keys, "left")
    deliveries = F.coalesce("deliveries", F.lit(0))
    return matching.add_channel(rows.withColumn("customer_code", F.col("customer_key")), customers).select(
        *keys, "customer_name", "channel", deliveries.alias("deliveries"), "redeliveries",
        ratio_or_null(F.col("redeliveries"), deliveries, 100.0).alias("rate"), "main_reason", "last_day")


def logging_delay(occurrences: DataFrame, invoices: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Incidents by the days between the departure and its logging, and how many name another carrier.

    An incident belongs to the latest departure on or before its day, however long ago,
    else to the first one after it.
    """
    incidents = matching.redelivery_incidents(occurrences, settings)
    known = matching.departures(invoices)
    days = F.datediff("day", "departure_day")
    # One row per day on which the invoice left, so a repeated invoice row adds nothing.
    near = (incidents.select("row_seq", "company_key", "invoice_no", "customer_no", "day").dropna()
            .join(known, ["company_key", "invoice_no", "customer_no"])
            .select("row_seq", days.alias("days_late"), "departure_carrier")
            .groupBy("row_seq").agg(F.min(F.struct((F.col("days_late") < 0).alias("after"), F.abs("days_late").alias("apart"),
                                                   "days_late", "departure_carrier")).alias("nearest")))
    late = F.col("nearest.days_late")
    return (incidents.join(near, "row_seq", "left")
            .groupBy(F.when(F.col("company_key") == settings.primary_company, "primary").otherwise("partner").alias("operation"),
                     late.alias("days_late"))
            .agg(F.count("*").alias("incidents"), F.count_if(F.col("carrier_code") != F.col("nearest.departure_carrier")).alias("other"))
            .select("operation", "days_late", "incidents",
                    F.coalesce(F.col("days_late").between(0, settings.departure_tolerance_days), F.lit(False)).alias("within_limit"),
                    F.col("other").alias("other_carrier")))


def redelivery_by_area(attributed: DataFrame, occurrences: DataFrame, scoped: DataFrame, invoices: DataFrame,
                       settings: Settings = DEFAULT) -> DataFrame:
    """Deliveries, redeliveries and rate per operation, month, block and area.

    An incident has no address: it takes that of the invoice row behind its departure, or none.
    """
    group = ["operation", "month", "block", "area"]
    behind = matching.departure_rows(matching.redelivery_incidents(occurrences, settings), invoices,
                                     settings.departure_tolerance_days)
    places = classify_area(behind.join(invoices.select(F.col("row_seq").alias("departure_seq"), "city", "postcode"), "departure_seq"))
    returned = attributed.join(places.select("row_seq", "block", "area"), "row_seq", "left")
    rows = (classify_area(scoped).select(*group, *DELIVERY, F.lit(0).alias("again"))
            .union(returned.select(*group, *DELIVERY, F.lit(1))).filter(F.col("day").isNotNull()).distinct())
    counts = rows.groupBy(*group).agg(F.count_if(F.col("again") == 0).alias("deliveries"), F.sum("again").alias("redeliveries"))
    return counts.withColumn("rate", ratio_or_null(F.col("redeliveries"), F.col("deliveries"), 100.0))


def redelivery_cost(attributed: DataFrame, occurrences: DataFrame, combined: DataFrame) -> DataFrame:
    """What redeliveries cost per operation, month and carrier, at the freight per kilogram of that month's trips.

    A return that is logged twice, or for two reasons, is carried once: its largest weight counts.
    """
    incidents = (attributed.filter(F.col("day").isNotNull())
                 .join(occurrences.select("row_seq", "invoice_no"), "row_seq"))
    returns = incidents.groupBy("operation", "carrier_name", *DELIVERY, "invoice_no").agg(
        F.max(zero_if_null("net_weight")).alias("weight"))
    carried = returns.groupBy("operation", month_text("day").alias("month"), "carrier_name").agg(
        F.count_distinct(*DELIVERY).alias("redeliveries"), F.sum("weight").alias("weight"))
    costs = routes.route_kpis(combined, ["month", "operation"]).select("operation", "month", "cost_per_kg")
    return carried.join(costs, ["operation", "month"], "left").withColumn("cost", F.col("weight") * F.col("cost_per_kg"))


def schedule_check(combined: DataFrame, scoped: DataFrame) -> DataFrame:
    """Trips and invoices of each operation and day side by side; ``missing`` names the side that has none."""
    trips = combined.filter(F.col("day").isNotNull()).groupBy("operation", "day").agg(
        F.count("*").alias("trips"), F.sum("stops").alias("stops"), F.sum("adjusted_weight").alias("scheduled_weight"))
    sent = scoped.filter(F.col("day").isNotNull()).groupBy("operation", "day").agg(
        F.count_distinct("customer_key").alias("deliveries"),
        F.count_distinct(F.when(F.col("plate_key") != NO_PLATE, F.col("plate_key"))).alias("trucks"),
        F.sum(zero_if_null("gross_weight")).alias("invoiced_weight"))
    missing = F.when(F.col("trips").isNull(), "schedule").when(F.col("deliveries").isNull(), "invoices")
    return trips.join(sent, ["operation", "day"], "full").select(
        "operation", "day", *(F.coalesce(c, F.lit(0)).alias(c) for c in (
            "trips", "trucks", "stops", "deliveries", "scheduled_weight", "invoiced_weight")), missing.alias("missing"))
