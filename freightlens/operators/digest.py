"""The figures of the daily indicator mail: each page's headline numbers for its latest day and that day's month.

Pages end on different days, because their exports arrive at different times. Each
page's rows are cut to its latest month before anything is added up.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightlens.functions.dates import day_text, month_text
from freightlens.operators import fleet, redelivery, routes, views
from freightlens.operators.cleaning import segment_tags

LEVELS = ("day", "month")


def _last(rows: DataFrame) -> Column:
    """The latest day of a page's rows, as a one-row subquery."""
    return rows.agg(F.max("day")).scalar()


def _page(name: str, last: Column, by_level: dict[str, DataFrame], measures: dict[str, str]) -> DataFrame:
    """One row per period and measure; ``by_level`` has a ``value`` of the period beside the measures."""
    def of(level: str) -> DataFrame:
        wanted = day_text(last) if level == "day" else month_text(last)
        return by_level[level].filter(F.col("value") == wanted).select(
            F.lit(name).alias("page"), F.lit(level).alias("period"), F.col("value").alias("period_value"),
            *(F.col(c).cast("double").alias(m) for m, c in measures.items()))

    return of("day").unionByName(of("month")).unpivot(["page", "period", "period_value"], list(measures), "measure", "value")


def route_page(primary: DataFrame, dedicated: DataFrame) -> DataFrame:
    """Vehicles, deliveries and weight with dedicated loads, and what the shared trips cost."""
    last = _last(primary)
    trips = views.latest_period(primary)
    orders = dedicated.filter(F.col("month") == month_text(last))
    totals = {level: routes.total_with_dedicated(trips, orders, level).withColumnRenamed("period", "value") for level in LEVELS}
    return _page("route", last, totals, {"vehicles": "total_vehicles", "deliveries": "total_deliveries", "weight": "total_weight",
                                         "occupancy": "occupancy", "cost_per_kg": "cost_per_kg"})


def segment_page(combined: DataFrame, segment: str) -> DataFrame:
    """Headline figures of the trips of one segment, such as ``afternoon`` or ``fresh``."""
    own = combined.filter(F.array_contains(segment_tags(), segment))
    trips = views.latest_period(own)
    kpis = {level: routes.route_kpis(trips, [level]).withColumn("value", F.col(level).cast("string")) for level in LEVELS}
    return _page(segment, _last(own), kpis, {"vehicles": "vehicles", "deliveries": "stops", "weight": "weight",
                                             "occupancy": "occupancy", "cost_per_kg": "cost_per_kg"})


def redelivery_page(attributed: DataFrame, scoped: DataFrame) -> DataFrame:
    """Redeliveries, deliveries and their rate over both operations."""
    last = _last(attributed)
    grains = {level: [level] for level in LEVELS}
    counts = redelivery.redelivery_rate_by_period(
        redelivery.redelivery_counts(views.latest_period(attributed), grains),
        redelivery.delivery_counts(scoped.filter(F.col("month") == month_text(last)), grains))
    rates = {level: counts.filter(F.col("grain") == level).withColumn("value", F.col(level).cast("string")) for level in LEVELS}
    return _page("redelivery", last, rates, {m: m for m in ("redeliveries", "deliveries", "rate")})


def fleet_page(offered: DataFrame, used: DataFrame) -> DataFrame:
    """Vehicles offered, used and idle, and the utilisation."""
    last = _last(offered)
    use = fleet.fleet_utilisation(views.latest_period(offered), used.filter(F.col("month") == month_text(last)),
                                  {level: [level] for level in LEVELS})
    by_level = {level: use.filter(F.col("grain") == level).withColumn("value", F.col(level).cast("string")) for level in LEVELS}
    return _page("fleet", last, by_level, {m: m for m in ("offered", "used", "idle", "utilisation")})


def daily_digest(primary: DataFrame, dedicated: DataFrame, combined: DataFrame, attributed: DataFrame, scoped: DataFrame,
                 offered: DataFrame, used: DataFrame) -> DataFrame:
    """``page``, ``period``, ``period_value``, ``measure`` and ``value`` of all pages.

    A page without dated rows has none.
    """
    pages = [route_page(primary, dedicated), segment_page(combined, "afternoon"), segment_page(combined, "fresh"),
             redelivery_page(attributed, scoped), fleet_page(offered, used)]
    return reduce(DataFrame.unionByName, pages)
