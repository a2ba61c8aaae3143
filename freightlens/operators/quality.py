"""Data-quality audit of the exports, as counts per check.

Each source is scanned once: every check on a table is a conditional count
in one global aggregate, and the per-table rows are stacked at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightlens.config import DEFAULT, Settings
from freightlens.functions.keys import as_number, trim_upper


def _rows(agg: DataFrame, checks: list[tuple[str, str, str | None, str | None]]) -> DataFrame:
    """Stack (check, count column, weight column, value column) out of a one-row aggregate."""
    structs = [
        F.struct(
            F.lit(name).alias("check"),
            F.coalesce(F.col(cnt), F.lit(0)).cast("long").alias("count"),
            (F.coalesce(F.col(w), F.lit(0.0)) if w else F.lit(None)).cast("double").alias("weight"),
            (F.coalesce(F.col(v), F.lit(0.0)) if v else F.lit(None)).cast("double").alias("value"),
        )
        for name, cnt, w, v in checks
    ]
    return agg.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def _count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0)))


def incident_checks(attributed: DataFrame) -> DataFrame:
    """Unmatched, own-code, unnamed and unmonitored redelivery incidents."""
    agg = attributed.agg(
        _count_if(F.col("unmatched")).alias("unmatched"),
        _count_if(F.col("own_code")).alias("own_code"),
        _count_if(F.col("unnamed")).alias("unnamed"),
        _count_if(~F.col("monitored") | F.col("monitored").isNull()).alias("unmonitored"),
    )
    return _rows(agg, [
        ("incidents_unmatched", "unmatched", None, None),
        ("incidents_own_code", "own_code", None, None),
        ("incidents_unnamed", "unnamed", None, None),
        ("incidents_unmonitored", "unmonitored", None, None),
    ])


def invoice_checks(invoices: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Odd customer codes, missing carriers, bad dates and internal rows of invoices."""
    n = as_number("customer_code")
    internal = (F.col("ship_date").isNotNull()
                & trim_upper("customer_name").isin(list(settings.internal_customers)))
    agg = invoices.agg(
        _count_if(n.isNotNull() & ~F.isnan(n) & (n != F.floor(n))).alias("non_integer"),
        _count_if(F.col("carrier_code").isNull()).alias("no_carrier"),
        _count_if(F.col("ship_date").isNull()).alias("bad_dates"),
        _count_if(internal).alias("internal"),
        F.sum(F.when(internal, F.coalesce(F.col("gross_weight"), F.lit(0.0)))).alias("internal_weight"),
        F.sum(F.when(internal, F.coalesce(F.col("goods_value"), F.lit(0.0)))).alias("internal_value"),
    )
    return _rows(agg, [
        ("non_integer_customer_codes", "non_integer", None, None),
        ("missing_carrier_codes", "no_carrier", None, None),
        ("internal_excluded", "internal", "internal_weight", "internal_value"),
        ("bad_dates_invoices", "bad_dates", None, None),
    ])


def bad_dates(df: DataFrame, date_col: str, table: str) -> DataFrame:
    """One check row: rows of ``table`` whose date column is null."""
    agg = df.agg(_count_if(F.col(date_col).isNull()).alias("bad"))
    return _rows(agg, [(f"bad_dates_{table}", "bad", None, None)])


def used_without_offer(offered: DataFrame, used: DataFrame) -> DataFrame:
    """Used-vehicle rows whose carrier offered nothing (they vanish from the breakdowns)."""
    carriers = offered.select("carrier_name").filter(F.col("carrier_name").isNotNull()).distinct()
    orphan = used.join(carriers, "carrier_name", "left_anti")
    return _rows(orphan.agg(F.count("*").alias("n")), [("used_without_offer", "n", None, None)])


def quality_report(attributed: DataFrame, invoices: DataFrame, occurrences: DataFrame,
                   routes: DataFrame, manifests: DataFrame, offered_raw: DataFrame,
                   used_raw: DataFrame, offered: DataFrame, used: DataFrame,
                   settings: Settings = DEFAULT) -> DataFrame:
    """All checks as (check, count, weight, value) rows."""
    parts = [
        incident_checks(attributed),
        invoice_checks(invoices, settings),
        bad_dates(occurrences, "logged_at", "occurrences"),
        bad_dates(routes, "day", "routes"),
        bad_dates(manifests, "ship_date", "manifests"),
        bad_dates(offered_raw, "day", "fleet_offered"),
        bad_dates(used_raw, "day", "fleet_used"),
        used_without_offer(offered, used),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
