"""National invoice volume as a star schema: a fact per day, company, carrier
and customer location, with location and carrier dimensions.

One invoice row is one invoice: nothing is deduplicated, so the fact adds up
exactly to the cleaned input. Identical rows (one invoice can be exported
thousands of times) collapse in the partial aggregation before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightlens.config import DEFAULT
from freightlens.functions.dates import day_of
from freightlens.functions.indexing import dense_index
from freightlens.functions.keys import as_number, company_key, integral_code
from freightlens.functions.numbers import rounded_sum
from freightlens.operators.geography import clean_state, region_of

FACT_KEYS = ["day", "company", "carrier_key", "carrier_label", "customer_key",
             "customer_label", "state", "city"]


def volume_customer_key(c: str = "customer_code") -> Column:
    """Integer text for integral codes, else the trimmed text, else ''."""
    integral = integral_code(c)
    return F.coalesce(integral.cast("string"), F.trim(F.col(c)), F.lit(""))


def volume_rows(invoices: DataFrame) -> DataFrame:
    """Dated invoice rows with the national-volume labels and an ``excluded`` flag source."""
    carrier_label = F.coalesce(F.trim("carrier_name"), F.lit("(SEM TRANSPORTADORA)"))
    carrier_key = F.coalesce(F.col("carrier_code").cast("string"),
                             F.concat(F.lit("S/"), carrier_label))
    return invoices.filter(F.col("ship_date").isNotNull()).select(
        "row_seq",
        day_of("ship_date").alias("day"),
        company_key("company").alias("company"),
        carrier_key.alias("carrier_key"),
        carrier_label.alias("carrier_label"),
        volume_customer_key().alias("customer_key"),
        F.coalesce(F.trim("customer_name"), F.lit("(SEM NOME)")).alias("customer_label"),
        clean_state("state").alias("state"),
        F.coalesce(F.trim("city"), F.lit("(SEM CIDADE)")).alias("city"),
        F.coalesce(F.col("gross_weight"), F.lit(0.0)).alias("gross_weight"),
        F.coalesce(F.col("goods_value"), F.lit(0.0)).alias("goods_value"),
        F.col("customer_code"),
        F.col("carrier_code"),
    )


def split_internal(rows: DataFrame, names: Iterable[str] = DEFAULT.internal_customers) -> tuple[DataFrame, DataFrame]:
    """(kept, excluded) rows by upper-cased customer label against the internal list."""
    is_internal = F.upper(F.col("customer_label")).isin(list(names))
    return rows.filter(~is_internal), rows.filter(is_internal)


def volume_fact(rows: DataFrame) -> DataFrame:
    """Row count, weight (3 places) and value (2 places) per fact key."""
    return rows.groupBy(*FACT_KEYS).agg(
        F.count("*").cast("long").alias("invoices"),
        rounded_sum("gross_weight", 3, 3).alias("weight"),
        rounded_sum("goods_value", 2, 2).alias("value"),
    )


def carrier_dimension(rows: DataFrame) -> DataFrame:
    """Distinct (carrier_key, carrier_label); branches sharing a label get ``label (key)``."""
    pairs = rows.select("carrier_key", "carrier_label").distinct()
    shared = (pairs.groupBy("carrier_label").agg(F.count("*").alias("n_keys"))
              .filter(F.col("n_keys") > 1).select("carrier_label", F.lit(True).alias("shared")))
    labelled = pairs.join(shared, "carrier_label", "left").select(
        "carrier_key", "carrier_label",
        F.when(F.col("shared"), F.concat(F.col("carrier_label"), F.lit(" ("), F.col("carrier_key"), F.lit(")")))
        .otherwise(F.col("carrier_label")).alias("label"))
    ordered = dense_index(labelled, [F.col("carrier_label").asc(), F.col("carrier_key").asc()], "carrier_idx")
    return ordered.select("carrier_idx", "carrier_key", "carrier_label", "label")


def location_dimension(rows: DataFrame) -> DataFrame:
    """Distinct customer locations with macro-region and a dense key in name, city order."""
    locs = rows.select("customer_key", "customer_label", "state", "city").distinct()
    order = [F.col(c).asc() for c in ("customer_label", "city", "customer_key", "state")]
    ordered = dense_index(locs, order, "location_idx")
    return ordered.select("location_idx", "customer_key", "customer_label", "state", "city",
                          region_of("state").alias("region"))


def attach_dimension_keys(fact: DataFrame, locations: DataFrame, carriers: DataFrame) -> DataFrame:
    """Add ``location_idx`` and ``carrier_idx`` to fact rows by their natural keys.

    Both are equi-joins on the full natural key; every fact key is present in
    its dimension (they are built from the same rows), so the row count is
    unchanged. The dimensions are joined, not broadcast blindly: AQE
    broadcasts them only when their measured size is under the threshold.
    """
    loc = locations.select("location_idx", "customer_key", "customer_label", "state", "city")
    car = carriers.select("carrier_idx", "carrier_key", "carrier_label")
    return (fact.join(loc, ["customer_key", "customer_label", "state", "city"], "left")
            .join(car, ["carrier_key", "carrier_label"], "left"))


SUMMARY_GROUPS = ("none", "region", "state", "carrier_key", "company")


def volume_summary(fact: DataFrame, groups: Iterable[str] = SUMMARY_GROUPS) -> DataFrame:
    """Invoices, weight, value and distinct (day, customer, carrier) deliveries per breakdown.

    Deliveries are not additive over groups: each breakdown counts its own.
    Every fact row is expanded once per breakdown and one aggregate computes
    all of them.
    """
    src = fact.withColumn("region", region_of("state"))
    variants = [F.struct(F.lit(g).alias("group_by"),
                         (F.lit(None).cast("string") if g == "none" else F.col(g)).alias("group_value"))
                for g in groups]
    expanded = src.select(F.explode(F.array(*variants)).alias("g"), "invoices", "weight", "value", "day",
                          "customer_key", "carrier_key").select("g.*", "*").drop("g")
    return expanded.groupBy("group_by", "group_value").agg(
        F.sum("invoices").cast("long").alias("invoices"),
        F.sum("weight").alias("weight"),
        F.sum("value").alias("value"),
        F.count_distinct("day", "customer_key", "carrier_key").cast("long").alias("deliveries"),
    )


def non_integer_codes(invoices: DataFrame) -> Column:
    """Predicate: customer code is a number that is not whole (``3.188``)."""
    n = as_number("customer_code")
    return n.isNotNull() & ~F.isnan(n) & (n != F.floor(n))
