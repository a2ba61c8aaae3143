"""Attributing incidents to the departure (carrier and truck) that caused them.

An invoice that is redelivered departs again, often with another carrier,
and incidents are logged up to several days after the trip. Each incident is
matched to the latest departure of the same (company, invoice, customer) that
left 0 to ``max_days`` days before the incident was logged: a backward as-of
join with a tolerance.

Plan shape, built for skewed invoice exports (one invoice can be a large share
of all rows):

1. Departures are reduced to one row per (company, invoice, customer, day)
   with a ``min(struct(row_seq, ...))`` aggregate. Partial aggregation runs
   before the shuffle, so a hot invoice collapses map-side instead of landing
   whole in one task.
2. Each incident is expanded to its ``max_days + 1`` candidate departure days
   and equi-joined on (company, invoice, customer, day). The departure side is
   unique on that key, so the join never fans out, and the day in the key
   spreads a hot invoice over many partitions. AQE splits any skewed
   partition that remains.
3. One aggregate per incident keeps the latest matched departure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.config import DEFAULT, NO_CARRIER, NO_CHANNEL, NO_PLATE, Settings
from freightlens.functions.dates import day_of, month_text
from freightlens.functions.keys import company_key, integral_code, padded_company, plate_key
from freightlens.operators.cleaning import scope_occurrences


DEPARTURE_KEYS = ("company_key", "invoice_no", "customer_no", "departure_day")


def departures(invoices: DataFrame) -> DataFrame:
    """One departure per (company_key, invoice_no, customer_no, day): its first row.

    Rows missing any key or the carrier code cannot identify a departure and
    are left out. Only fixed-width values are aggregated (the first row's
    ``row_seq`` and carrier), so Spark keeps a hash aggregate with map-side
    combining; the plate is fetched later for matched departures only.
    """
    keyed = invoices.select(
        company_key("company").alias("company_key"),
        F.col("invoice_no"),
        integral_code("customer_code").alias("customer_no"),
        day_of("ship_date").alias("departure_day"),
        F.col("carrier_code"),
        F.col("row_seq"),
    ).filter(
        F.col("company_key").isNotNull() & F.col("invoice_no").isNotNull()
        & F.col("customer_no").isNotNull() & F.col("departure_day").isNotNull()
        & F.col("carrier_code").isNotNull())
    return keyed.groupBy("company_key", "invoice_no", "customer_no", "departure_day").agg(
        F.min("row_seq").alias("departure_seq"),
        F.min_by("carrier_code", "row_seq").alias("departure_carrier"))


def _latest_departures(incidents: DataFrame, known: DataFrame, max_days: int, *columns: str) -> DataFrame:
    """``row_seq`` and the latest departure (day and ``columns``) of every incident that has one."""
    keys_ok = (F.col("company_key").isNotNull() & F.col("invoice_no").isNotNull()
               & F.col("customer_no").isNotNull() & F.col("day").isNotNull())
    probe = incidents.filter(keys_ok).select(
        "row_seq", "company_key", "invoice_no", "customer_no", "day",
        F.explode(F.sequence(F.lit(0), F.lit(int(max_days)))).alias("days_before"),
    ).select(
        "row_seq", "company_key", "invoice_no", "customer_no",
        F.date_sub("day", F.col("days_before")).alias("departure_day"),
    )
    # Equality on all four keys (the day included) lets Spark pick a hash
    # or sort-merge join; the departure side is unique on these keys.
    hits = probe.join(known, ["company_key", "invoice_no", "customer_no", "departure_day"])
    # Departures are unique per day, so the latest day identifies one departure.
    return hits.groupBy("row_seq").agg(
        F.max("departure_day").alias("departure_day"),
        *(F.max_by(c, "departure_day").alias(c) for c in columns))


def match_departure(incidents: DataFrame, invoices: DataFrame,
                    max_days: int = DEFAULT.departure_tolerance_days) -> DataFrame:
    """Latest departure 0 to ``max_days`` days before each incident, per incident row.

    ``incidents`` needs ``row_seq``, ``company_key``, ``invoice_no``,
    ``customer_no`` and ``day``; all its columns are kept and
    ``departure_day``, ``departure_carrier`` and ``departure_plate`` are added
    (null when nothing matches; null keys never match). Row count is unchanged.
    ``invoices`` may be any superset of the invoices the incidents can match.
    """
    best = _latest_departures(incidents, departures(invoices), max_days, "departure_carrier", "departure_seq")
    plates = invoices.select(F.col("row_seq").alias("departure_seq"),
                             plate_key("plate").alias("departure_plate"))
    best = best.join(plates, "departure_seq", "left").drop("departure_seq")
    return incidents.join(best, "row_seq", "left")


def departure_rows(incidents: DataFrame, invoices: DataFrame,
                   max_days: int = DEFAULT.departure_tolerance_days) -> DataFrame:
    """``row_seq`` of every incident that has a departure, and ``departure_seq``, the invoice row behind it."""
    return _latest_departures(incidents, departures(invoices), max_days, "departure_seq").drop("departure_day")


def match_stored_departure(incidents: DataFrame, stored: DataFrame,
                           max_days: int = DEFAULT.departure_tolerance_days) -> DataFrame:
    """:func:`match_departure` with the departures of a stored table, so that no invoice is read."""
    known = stored.select("company_key", "invoice_no", "customer_no", F.col("day").alias("departure_day"),
                          F.col("carrier_code").alias("departure_carrier"), F.col("plate").alias("departure_plate"))
    best = _latest_departures(incidents, known, max_days, "departure_carrier", "departure_plate")
    return incidents.join(best, "row_seq", "left")


def keyed_incidents(occurrences: DataFrame) -> DataFrame:
    """Every occurrence row with the typed keys the departure match uses."""
    return occurrences.select(
        "row_seq",
        padded_company("company").alias("company_key"),
        "invoice_no",
        integral_code("customer_code").alias("customer_no"),
        day_of("logged_at").alias("day"),
    )


def first_rows(df: DataFrame, key: str, value: str) -> DataFrame:
    """``value`` on the smallest-``row_seq`` row of each ``key``.

    The winning ``row_seq`` is a hash aggregate of longs; the (string) value
    is then fetched for the winners only, instead of sorting every row.
    """
    first = df.groupBy(key).agg(F.min("row_seq").alias("row_seq"))
    return first.join(df.select("row_seq", value), "row_seq").select(key, value)


def carrier_name_lookup(invoices: DataFrame) -> DataFrame:
    """Carrier code to name: the name on the code's first row (smallest ``row_seq``)."""
    named = invoices.filter(F.col("carrier_code").isNotNull() & F.col("carrier_name").isNotNull())
    return first_rows(named, "carrier_code", "carrier_name")


def redelivery_incidents(occurrences: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """The redelivery incidents of both operations in the home state."""
    return scope_occurrences(occurrences, [settings.primary_company, settings.partner_company],
                             settings.home_state, settings.redelivery_reason_code)


def attributed_incidents(occurrences: DataFrame, invoices: DataFrame,
                         settings: Settings = DEFAULT) -> DataFrame:
    """Redelivery incidents of both operations with carrier, plate and name, before the
    monitored-carrier filter. Carries audit flags used by the quality report.
    """
    matched = match_departure(redelivery_incidents(occurrences, settings), invoices, settings.departure_tolerance_days)
    return attribute(matched, carrier_name_lookup(invoices), settings)


def attributed_by_table(occurrences: DataFrame, stored: DataFrame, names: DataFrame,
                        settings: Settings = DEFAULT) -> DataFrame:
    """:func:`attributed_incidents` from stored departures and carrier names instead of the invoices."""
    matched = match_stored_departure(redelivery_incidents(occurrences, settings), stored, settings.departure_tolerance_days)
    return attribute(matched, names, settings)


def attribute(matched: DataFrame, names: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Carrier, plate and name of matched redelivery incidents (see :func:`attributed_incidents`).

    ``names`` is the carrier code to name lookup.
    """
    s = settings
    matched = matched.withColumn(
        "operation",
        F.when(F.col("company_key") == F.lit(s.primary_company), F.lit("primary")).otherwise(F.lit("partner")))
    code = F.coalesce(F.col("departure_carrier"), F.col("carrier_code"))
    with_code = matched.select(
        "row_seq", "operation", "day", "customer_key", "customer_code", "reason", "net_weight",
        code.alias("carrier_code"),
        F.coalesce(F.col("departure_plate"), F.lit(NO_PLATE)).alias("plate"),
        F.col("departure_day").isNull().alias("unmatched"),
        (F.col("departure_day").isNull() & F.col("carrier_code").isNotNull()).alias("own_code"),
    )
    named = with_code.join(names, "carrier_code", "left")
    name = (F.when(F.col("carrier_name").isNotNull(), F.col("carrier_name"))
            .when(F.col("carrier_code").isNotNull(),
                  F.concat(F.lit("COD "), F.col("carrier_code").cast("string")))
            .otherwise(F.lit(NO_CARRIER)))
    return named.select(
        "row_seq", "operation", "day", month_text("day").alias("month"), "customer_key",
        "customer_code", "reason", "carrier_code", name.alias("carrier_name"), "plate",
        "net_weight", "unmatched", "own_code",
        (F.col("carrier_name").isNull() & F.col("carrier_code").isNotNull()).alias("unnamed"),
        F.col("carrier_code").isin(list(s.monitored_carriers)).alias("monitored"),
    )


def rename_carriers(name: F.Column, renames: dict[str, str]) -> F.Column:
    """Carrier names relabelled by an exact-match map."""
    for old, new in renames.items():
        name = F.when(name == F.lit(old), F.lit(new)).otherwise(name)
    return name


def keep_monitored(attributed: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Monitored carriers only, with names relabelled (the partner's own fleet)."""
    return attributed.filter(F.col("monitored")).select(
        "row_seq", "operation", "day", "month", "customer_key", "reason", "carrier_code",
        rename_carriers(F.col("carrier_name"), settings.carrier_renames).alias("carrier_name"),
        "plate", "net_weight", "customer_code",
    )


def redelivery_attribution(occurrences: DataFrame, invoices: DataFrame,
                           settings: Settings = DEFAULT) -> DataFrame:
    """Redeliveries of both operations attributed to the carrier and truck that made the trip.

    Carrier: the matched departure's, else the incident's own code. Plate: the
    departure's, else ``(sem placa)``. Name: the lookup, else ``COD <code>``,
    else ``(sem transportadora)``. Only monitored carriers are kept, then names
    are relabelled (the partner's own fleet).
    """
    return keep_monitored(attributed_incidents(occurrences, invoices, settings), settings)


def channel_lookup(customers: DataFrame) -> DataFrame:
    """Integer customer code to sales channel; the first row per code wins."""
    keyed = (customers.select(integral_code("customer_code").alias("customer_no"), "channel", "row_seq")
             .filter(F.col("customer_no").isNotNull()))
    return first_rows(keyed, "customer_no", "channel")


def add_channel(rows: DataFrame, customers: DataFrame) -> DataFrame:
    """Add the sales channel by integer customer code; misses are ``(sem cadastro)``.

    ``rows`` needs ``customer_code``. Row count is unchanged because the
    lookup is unique per code and null codes never match.
    """
    keyed = rows.withColumn("customer_no", integral_code("customer_code"))
    joined = keyed.join(channel_lookup(customers), "customer_no", "left")
    return joined.withColumn("channel", F.coalesce(F.col("channel"), F.lit(NO_CHANNEL))).drop("customer_no")
