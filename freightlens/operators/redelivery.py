"""Redelivery metrics: how often a delivery is repeated, by whom and why.

A delivery is a distinct (day, customer_key). Every count here is an exact
distinct count that Spark computes as two aggregates (deduplicate on the key
plus the group columns, then count), both with map-side partial aggregation,
so a customer or carrier that holds a large share of rows never lands whole
in one task. Counts add up over days, not over carriers, reasons or plates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freightlens.config import DEFAULT, NO_CHANNEL, Settings
from freightlens.functions.dates import period_filter
from freightlens.functions.indexing import dense_index
from freightlens.functions.keys import integral_code, plate_key
from freightlens.functions.numbers import round_even, round_up
from freightlens.operators.cleaning import scope_operations
from freightlens.operators.grains import stack_grains
from freightlens.operators.matching import channel_lookup

KEY_TYPES = {"day": "date", "month": "string", "carrier_name": "string", "reason": "string",
             "channel": "string", "plate": "string"}

DELIVERY_GRAINS = {
    "all": [],
    "day": ["day"],
    "month": ["month"],
    "carrier": ["carrier_name"],
    "day_carrier": ["day", "carrier_name"],
}

REDELIVERY_GRAINS = {
    "all": [],
    "day": ["day"],
    "month": ["month"],
    "carrier": ["carrier_name"],
    "reason": ["reason"],
    "carrier_reason": ["carrier_name", "reason"],
    "day_carrier": ["day", "carrier_name"],
    "day_reason": ["day", "reason"],
    "day_carrier_reason": ["day", "carrier_name", "reason"],
}


def scoped_deliveries(invoices: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Invoices of both operations' scopes, tagged by operation, with a plate key.

    primary: the primary carriers and company; partner: every monitored
    carrier for the partner company, its own fleet relabelled.
    """
    s = settings
    both = scope_operations(
        invoices,
        {"primary": (s.primary_carriers, s.primary_company),
         "partner": (s.monitored_carriers, s.partner_company)},
        s.home_state, renames={"partner": s.carrier_renames})
    return both.withColumn("plate_key", plate_key("plate"))


def delivery_counts(scoped: DataFrame, grains: dict[str, list[str]] | None = None) -> DataFrame:
    """Distinct deliveries per grain; the combined figure sums each operation's count.

    The two operations are counted separately and added, so a customer served
    by both on one day counts twice (each operation made a delivery). The sum
    over operations of distinct (day, customer) is the distinct count of
    (operation, day, customer), which one aggregate computes for all grains.
    """
    # Invoice rows are first reduced to distinct deliveries per carrier (map-side
    # combined, so repeated exports collapse early); only those are expanded.
    rows = (scoped.filter(F.col("day").isNotNull())
            .select("operation", "day", "month", "carrier_name", "customer_key").distinct()
            .withColumn("_day", F.col("day")))
    return stack_grains(
        rows, grains or DELIVERY_GRAINS, ["day", "month", "carrier_name"],
        lambda: [F.count_distinct("operation", "_day", "customer_key").cast("long").alias("deliveries")],
        KEY_TYPES, keep=["operation", "_day", "customer_key"])


def redelivery_counts(attributed: DataFrame, grains: dict[str, list[str]] | None = None) -> DataFrame:
    """Distinct redelivered deliveries per grain over both operations together.

    A delivery with two reasons counts once under each reason.
    """
    rows = attributed.filter(F.col("day").isNotNull()).withColumn("_day", F.col("day"))
    return stack_grains(
        rows, grains or REDELIVERY_GRAINS, ["day", "month", "carrier_name", "reason"],
        lambda: [F.count_distinct("_day", "customer_key").cast("long").alias("redeliveries")],
        KEY_TYPES, keep=["_day", "customer_key"])


def redelivery_weight_bands(attributed: DataFrame, settings: Settings = DEFAULT,
                            reason: str | None = None) -> DataFrame:
    """Weigh each redelivery of one reason, band it, and count per day and band.

    The weight of a delivery is the sum over all its incident rows, so a
    delivery falls in exactly one band and band counts add up to the reason's
    redelivery count for the day.
    """
    reason = settings.out_of_hours_reason if reason is None else reason
    lo, mid, hi = settings.weight_band_limits
    labels = settings.weight_band_labels
    per_delivery = (
        attributed.filter((F.col("reason") == F.lit(reason)) & F.col("day").isNotNull())
        .groupBy("day", "customer_key")
        .agg(F.sum(F.coalesce(F.col("net_weight"), F.lit(0.0))).alias("weight"))
    )
    band = (F.when(F.col("weight") <= lo, F.lit(labels[0]))
            .when(F.col("weight") <= mid, F.lit(labels[1]))
            .when(F.col("weight") <= hi, F.lit(labels[2]))
            .otherwise(F.lit(labels[3])))
    return (per_delivery.withColumn("band", band)
            .groupBy("day", "band")
            .agg(F.count("*").alias("deliveries"), F.sum("weight").alias("weight")))


def redelivery_rate_by_carrier(red_counts: DataFrame, del_counts: DataFrame) -> DataFrame:
    """Rate per carrier with a redelivery: 100 x redeliveries / deliveries (half-even, 2 places)."""
    red = red_counts.filter(F.col("grain") == "carrier").select("carrier_name", "redeliveries")
    dlv = del_counts.filter(F.col("grain") == "carrier").select("carrier_name", "deliveries")
    j = red.join(dlv, "carrier_name", "left").withColumn(
        "deliveries", F.coalesce(F.col("deliveries"), F.lit(0)).cast("long"))
    rate = F.when(F.col("deliveries") > 0,
                  round_even(F.lit(100.0) * F.col("redeliveries") / F.col("deliveries"), 2)).otherwise(F.lit(0.0))
    return j.select("carrier_name", "redeliveries", "deliveries", rate.alias("rate"))


def redelivery_rate_by_period(red_counts: DataFrame, del_counts: DataFrame) -> DataFrame:
    """Rate overall, by day and by month; a side missing for a period counts as 0.

    The numerator is distinct over both operations, the denominator the sum
    of each operation's deliveries. Half-up rounding to 2 places.
    """
    keep = F.col("grain").isin("all", "day", "month")
    period = F.coalesce(F.col("day").cast("string"), F.col("month"), F.lit("all")).alias("period")
    red = red_counts.filter(keep).select("grain", period, "day", "month", "redeliveries")
    dlv = del_counts.filter(keep).select(
        "grain", period, F.col("day").alias("d_day"), F.col("month").alias("d_month"), "deliveries")
    j = red.join(dlv, ["grain", "period"], "full")
    r = F.coalesce(F.col("redeliveries"), F.lit(0)).cast("long")
    d = F.coalesce(F.col("deliveries"), F.lit(0)).cast("long")
    rate = F.when(d > 0, round_up(F.lit(100.0) * r / d, 2)).otherwise(F.lit(0.0))
    return j.select(
        "grain",
        F.coalesce("day", "d_day").alias("day"),
        F.coalesce("month", "d_month").alias("month"),
        r.alias("redeliveries"), d.alias("deliveries"), rate.alias("rate"))


def deliveries_with_channel(scoped: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct dated deliveries per operation with the customer's sales channel.

    Invoices are reduced first, so the lookup join sees one row per delivery.
    """
    deliveries = (scoped.filter(F.col("day").isNotNull())
                  .select("operation", "day", "customer_key", integral_code("customer_code").alias("customer_no"))
                  .distinct())
    return (deliveries.join(channel_lookup(customers), "customer_no", "left")
            .withColumn("channel", F.coalesce(F.col("channel"), F.lit(NO_CHANNEL))))


def redelivery_by_channel(attributed_with_channel: DataFrame, scoped: DataFrame,
                          customers: DataFrame, reason: str | None = None) -> DataFrame:
    """Redeliveries and net weight per day and channel, with the channel's deliveries.

    ``reason`` None means all reasons. Deliveries count the scoped invoices
    whose customer has that channel, per operation, then summed.
    """
    rows = attributed_with_channel.filter(F.col("day").isNotNull())
    if reason is not None:
        rows = rows.filter(F.col("reason") == F.lit(reason))
    red = rows.groupBy("day", "channel").agg(
        F.count_distinct("customer_key").alias("redeliveries"),
        F.sum(F.coalesce(F.col("net_weight"), F.lit(0.0))).alias("weight"))
    dlv = deliveries_with_channel(scoped, customers).groupBy("day", "channel").agg(
        F.count_distinct("operation", "customer_key").cast("long").alias("deliveries"))
    j = red.join(dlv, ["day", "channel"], "left")
    return j.select("day", "channel", F.col("redeliveries").cast("long").alias("redeliveries"), "weight",
                    F.coalesce(F.col("deliveries"), F.lit(0)).cast("long").alias("deliveries"))


def monthly_redelivery_rollup(red_counts: DataFrame, month: str | None = None,
                              day: str | None = None) -> DataFrame:
    """Period views by carrier, reason and pair, re-summed from the daily counts.

    Exact: each daily count has the day in its key. Blank labels become N/A.
    """
    daily = red_counts.filter(F.col("grain").isin("day_carrier", "day_reason", "day_carrier_reason"))
    daily = daily.filter(period_filter("day", month, day))
    grain = F.regexp_replace(F.col("grain"), "^day_", "")

    def label(c: str) -> F.Column:
        return F.when(F.col(c).isNull(), F.lit(None).cast("string")).when(
            F.trim(F.col(c)) == "", F.lit("N/A")).otherwise(F.col(c))

    return (daily.select(grain.alias("grain"), label("carrier_name").alias("carrier_name"),
                         label("reason").alias("reason"), "redeliveries")
            .groupBy("grain", "carrier_name", "reason")
            .agg(F.sum("redeliveries").cast("long").alias("redeliveries")))


def reason_share(by_reason: DataFrame) -> DataFrame:
    """Each reason's percent of the sum of reason counts (2 places, half-even).

    ``by_reason`` has one row per reason with ``redeliveries``. The total is a
    scalar subquery (a one-row aggregate evaluated once), so neither a window
    nor a join gathers the table in one task.
    """
    total = F.coalesce(by_reason.agg(F.sum("redeliveries")).scalar(), F.lit(0))
    share = F.when(total > 0,
                   round_even(F.lit(100.0) * F.col("redeliveries") / total, 2)).otherwise(F.lit(0.0))
    return by_reason.select("reason", F.col("redeliveries").cast("long").alias("redeliveries"),
                            share.alias("share"))


def ranked_top(df: DataFrame, order: Sequence[F.Column], k: int, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based rank.

    ``orderBy(...).limit(k)`` plans as a distributed top-k (each partition
    keeps its best ``k``), so only ``k`` rows per partition move.
    """
    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.withColumn(rank_name, F.row_number().over(w).cast("int"))


def top_reasons(shares: DataFrame, k: int = 8) -> DataFrame:
    """The ``k`` reasons with most redeliveries; shares are among all reasons."""
    order = [F.col("redeliveries").desc(), F.col("reason").asc()]
    return ranked_top(shares, order, k).select("rank", "reason", "redeliveries", "share")


def top_carrier_reasons(pairs: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` carrier x reason pairs with most redeliveries."""
    order = [F.col("redeliveries").desc(), F.col("carrier_name").asc(), F.col("reason").asc()]
    return ranked_top(pairs, order, k).select("rank", "carrier_name", "reason", "redeliveries")


def invoices_of_flagged_trucks(scoped: DataFrame, attributed: DataFrame) -> DataFrame:
    """Scoped invoice rows of trucks (carrier x plate) with a redelivery on any day.

    A left-semi join per operation: each invoice row appears once however many
    redeliveries its truck had.
    """
    trucks = attributed.select("operation", "carrier_name", F.col("plate").alias("plate_key")).distinct()
    return scoped.join(trucks, ["operation", "carrier_name", "plate_key"], "left_semi")


def redelivery_by_plate(attributed: DataFrame, flagged: DataFrame,
                        month: str | None = None, day: str | None = None) -> DataFrame:
    """Redeliveries per (carrier, plate, reason) against the truck's deliveries in a period.

    Both counts are distinct (day, customer) per operation, summed over the
    operations (computed as distinct (operation, day, customer)); the rate is
    null when the truck had no delivery.
    """
    red = (attributed.filter(F.col("day").isNotNull() & period_filter("day", month, day))
           .groupBy("carrier_name", "plate", "reason")
           .agg(F.count_distinct("operation", "day", "customer_key").cast("long").alias("redeliveries")))
    dlv = (flagged.filter(F.col("day").isNotNull() & period_filter("day", month, day))
           .groupBy("carrier_name", F.col("plate_key").alias("plate"))
           .agg(F.count_distinct("operation", "day", "customer_key").cast("long").alias("deliveries")))
    j = red.join(dlv, ["carrier_name", "plate"], "left")
    d = F.coalesce(F.col("deliveries"), F.lit(0)).cast("long")
    rate = F.when(d > 0, F.lit(100.0) * F.col("redeliveries") / d)
    return j.select("carrier_name", "plate", "reason", "redeliveries", d.alias("deliveries"),
                    rate.alias("rate"))


def ranked_plate_report(by_plate: DataFrame) -> DataFrame:
    """Trucks ordered by redeliveries, then rate (null as 0), then carrier and plate.

    Redeliveries are summed over reasons; a truck's deliveries do not depend
    on the reason, so they are taken once. Ranking is a global sort (range
    partitioned), then a dense 1..n number from per-partition offsets.
    """
    trucks = by_plate.groupBy("carrier_name", "plate").agg(
        F.sum("redeliveries").cast("long").alias("redeliveries"),
        F.max("deliveries").cast("long").alias("deliveries"))
    rate = F.when(F.col("deliveries") > 0, F.lit(100.0) * F.col("redeliveries") / F.col("deliveries"))
    trucks = trucks.withColumn("rate", rate)
    order = [F.col("redeliveries").desc(), F.coalesce(F.col("rate"), F.lit(0.0)).desc(),
             F.col("carrier_name").asc(), F.col("plate").asc()]
    ranked = dense_index(trucks, order, "rank", start=1)
    return ranked.select("rank", "carrier_name", "plate", "redeliveries", "deliveries", "rate")


def carrier_ranking(rates: DataFrame) -> DataFrame:
    """Carriers ordered by redeliveries (most first), ties by name, ranked 1..n.

    ``rates`` is :func:`redelivery_rate_by_carrier` output.
    """
    order = [F.col("redeliveries").desc(), F.col("carrier_name").asc()]
    ranked = dense_index(rates, order, "rank", start=1)
    return ranked.select("rank", "carrier_name", "redeliveries", "deliveries", "rate")


def approx_daily_deliveries(scoped: DataFrame, rsd: float = 0.02, exact_below: int = 100) -> DataFrame:
    """Deliveries per day and carrier with a HyperLogLog++ sketch for big groups.

    Each (operation, day, carrier) gets a sketch estimate (relative standard
    deviation ``rsd``). Groups whose estimate is small enough that the true
    count could be under ``exact_below`` are recounted exactly, so small
    groups are always exact and the exact pass only touches small groups.
    """
    base = scoped.filter(F.col("day").isNotNull() & F.col("carrier_name").isNotNull())
    est = base.groupBy("operation", "day", "carrier_name").agg(
        F.approx_count_distinct("customer_key", rsd).alias("estimate"))
    # With rsd <= 0.02 an estimate over twice the limit is far beyond any
    # plausible error for a true count under the limit.
    small = est.filter(F.col("estimate") < F.lit(2 * exact_below)).select("operation", "day", "carrier_name")
    exact = (base.join(small, ["operation", "day", "carrier_name"], "left_semi")
             .groupBy("operation", "day", "carrier_name")
             .agg(F.count_distinct("customer_key").alias("exact")))
    per_op = est.join(exact, ["operation", "day", "carrier_name"], "left").select(
        "day", "carrier_name", F.coalesce(F.col("exact"), F.col("estimate")).alias("n"))
    return per_op.groupBy("day", "carrier_name").agg(F.sum("n").cast("long").alias("deliveries"))
