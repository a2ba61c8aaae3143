"""Cleansing jobs: raw exports in, typed rows with canonical keys out.

Each function is a narrow transformation (filter + projection) over one
export, so Spark fuses it into the scan's whole-stage code and pushes the
filters into the Parquet reader. None of them shuffles or deduplicates:
repeated rows are real rows in every export.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.config import DEFAULT
from freightlens.functions.dates import day_of, day_text, month_text, serial_day
from freightlens.functions.keys import (
    as_number,
    company_key,
    customer_key,
    integral_code,
    padded_company,
    plate_key,
    trim_upper,
)
from freightlens.functions.numbers import ptbr_number, round_even, zero_if_null

def clean_routes(routes: DataFrame, factor: float = DEFAULT.weight_factor) -> DataFrame:
    """Primary route schedule: drop trips without id or date, zero bad measures.

    ``adjusted_weight`` is the loaded weight times ``factor`` (the packaging
    allowance the occupancy figures use); tags are trimmed and upper-cased.
    """
    day = day_of("day")
    return (
        routes.filter(F.col("route_id").isNotNull() & F.col("day").isNotNull())
        .select(
            "row_seq",
            "route_id",
            day.alias("day"),
            month_text(day).alias("month"),
            zero_if_null("weight").alias("weight"),
            (zero_if_null("weight") * F.lit(float(factor))).alias("adjusted_weight"),
            zero_if_null("capacity").alias("capacity"),
            zero_if_null("freight").alias("freight"),
            zero_if_null("stops").alias("stops"),
            zero_if_null("distance_band").alias("distance_band"),
            trim_upper("vehicle_type").alias("vehicle_type"),
            trim_upper("route_tag").alias("route_tag"),
            trim_upper("driver_tag").alias("driver_tag"),
        )
    )


def clean_partner_routes(partner_routes: DataFrame) -> DataFrame:
    """Partner trips in the route shape: no weight factor, trips without id kept."""
    day = day_of("day")
    return (
        partner_routes.filter(F.col("day").isNotNull())
        .select(
            "row_seq",
            "route_id",
            day.alias("day"),
            month_text(day).alias("month"),
            zero_if_null("weight").alias("adjusted_weight"),
            zero_if_null("capacity").alias("capacity"),
            zero_if_null("freight").alias("freight"),
            zero_if_null("stops").alias("stops"),
            trim_upper("vehicle_type").alias("vehicle_type"),
        )
    )


def combine_operations(primary: DataFrame, partner: DataFrame) -> DataFrame:
    """Bag union of both operations' cleaned trips by name, tagged by operation.

    Columns one side lacks come out null on that side.
    """
    return (
        primary.withColumn("operation", F.lit("primary"))
        .unionByName(partner.withColumn("operation", F.lit("partner")), allowMissingColumns=True)
    )


def segment_routes(combined: DataFrame) -> DataFrame:
    """One row per (trip, operation, segment) for every analysis segment a trip is in.

    near: distance band 1 or 2; far: band 3 or more; afternoon: primary trips
    tagged VESPERTINA; afternoon_tl: afternoon trips with driver tag TL;
    fresh: primary trips tagged FRESCAL.
    """
    return combined.select(
        "row_seq", "operation", F.explode(segment_tags()).alias("segment"))


def segment_tags() -> F.Column:
    """Array of the segments a combined-trip row belongs to (possibly empty)."""
    band = F.coalesce(F.col("distance_band"), F.lit(0.0))
    tag = trim_upper(F.col("route_tag"))
    driver = trim_upper(F.col("driver_tag"))
    primary = F.col("operation") == "primary"
    afternoon = primary & (tag == "VESPERTINA")
    return F.array_compact(F.array(
        F.when(band.isin(1.0, 2.0), F.lit("near")),
        F.when(band >= 3.0, F.lit("far")),
        F.when(afternoon, F.lit("afternoon")),
        F.when(afternoon & (driver == "TL"), F.lit("afternoon_tl")),
        F.when(primary & (tag == "FRESCAL"), F.lit("fresh")),
    ))


def scope_invoices(
    invoices: DataFrame,
    carriers: Iterable[int],
    company: str | None = None,
    state: str = DEFAULT.home_state,
    renames: dict[str, str] | None = None,
) -> DataFrame:
    """Invoices of one operation's scope, each with its delivery key.

    Keeps one state (compared exactly), a carrier allow-list and optionally one
    company (compared after normalising ``9``/``9.0``/`` 09`` to ``09``). A
    delivery is a (day, customer_key); rows without a date stay but count as
    no delivery. ``renames`` relabels carrier names (e.g. the partner's own
    fleet).
    """
    cond = (F.col("state") == F.lit(state)) & F.col("carrier_code").isin(list(carriers))
    if company is not None:
        cond = cond & (company_key("company") == F.lit(company))
    day = day_of("ship_date")
    name = F.col("carrier_name")
    if renames:
        for old, new in renames.items():
            name = F.when(name == F.lit(old), F.lit(new)).otherwise(name)
    return invoices.filter(cond).select(
        "row_seq",
        "company",
        "invoice_no",
        day.alias("day"),
        month_text(day).alias("month"),
        customer_key("customer_code").alias("customer_key"),
        "carrier_code",
        name.alias("carrier_name"),
        "plate",
        "gross_weight",
        "customer_code",
        "city",
        "postcode",
    )


def scope_operations(
    invoices: DataFrame,
    scopes: dict[str, tuple[Iterable[int], str | None]],
    state: str = DEFAULT.home_state,
    renames: dict[str, dict[str, str]] | None = None,
) -> DataFrame:
    """Invoices of several disjoint operation scopes in one scan, tagged ``operation``.

    ``scopes`` maps an operation to (carriers, company or None). A row takes the
    first scope it falls in; scopes must not overlap (they are told apart by
    company or by carrier), so this equals the union of :func:`scope_invoices`
    per operation while reading the invoice table once.
    """
    comp = company_key("company")
    carrier = F.col("carrier_code")
    op = None
    for name, (carriers, company) in scopes.items():
        cond = carrier.isin(list(carriers))
        if company is not None:
            cond = cond & (comp == F.lit(company))
        op = F.when(cond, F.lit(name)) if op is None else op.when(cond, F.lit(name))
    # The plain IN on all scopes' carriers is pushed into the Parquet reader
    # (row groups skipped by statistics) before the per-scope tagging runs.
    carriers_all = sorted({int(c) for carriers, _ in scopes.values() for c in carriers})
    tagged = (invoices.filter((F.col("state") == F.lit(state)) & carrier.isin(carriers_all))
              .withColumn("operation", op))
    tagged = tagged.filter(F.col("operation").isNotNull())
    name = F.col("carrier_name")
    for operation, mapping in (renames or {}).items():
        for old, new in mapping.items():
            name = F.when((F.col("operation") == operation) & (name == F.lit(old)), F.lit(new)).otherwise(name)
    day = day_of("ship_date")
    return tagged.select(
        "row_seq", "company", "invoice_no", day.alias("day"), month_text(day).alias("month"),
        customer_key("customer_code").alias("customer_key"), "carrier_code",
        name.alias("carrier_name"), "plate", "gross_weight", "customer_code", "city", "postcode",
        "operation")


def normalize_invoice_keys(invoices: DataFrame) -> DataFrame:
    """Typed join keys of invoice rows: padded company, integer customer, canonical plate."""
    return invoices.select(
        "row_seq",
        company_key("company").alias("company_key"),
        integral_code("customer_code").alias("customer_no"),
        plate_key("plate").alias("plate_key"),
    )


def scope_occurrences(
    occurrences: DataFrame,
    companies: Iterable[str],
    state: str = DEFAULT.home_state,
    reason_code: int = DEFAULT.redelivery_reason_code,
) -> DataFrame:
    """Incidents of one reason in the home state for the given companies.

    The company is compared after trimming and zero-padding (``9`` matches
    ``09``; ``9.0`` does not). Keys each incident by logging day and customer
    and keeps the typed keys the departure match needs.
    """
    comp = padded_company("company")
    day = day_of("logged_at")
    return (
        occurrences.filter(
            comp.isin(list(companies))
            & (F.col("state") == F.lit(state))
            & (F.col("reason_code") == F.lit(reason_code)))
        .select(
            "row_seq",
            comp.alias("company_key"),
            "invoice_no",
            day.alias("day"),
            customer_key("customer_code").alias("customer_key"),
            integral_code("customer_code").alias("customer_no"),
            "customer_code",
            "reason",
            "carrier_code",
            "net_weight",
        )
    )


def scope_redelivery_occurrences(
    occurrences: DataFrame,
    company: str = DEFAULT.primary_company,
    state: str = DEFAULT.home_state,
    reason_code: int = DEFAULT.redelivery_reason_code,
) -> DataFrame:
    """Redelivery incidents of one company in the home state (see :func:`scope_occurrences`)."""
    return scope_occurrences(occurrences, [company], state, reason_code)


def clean_fleet(fleet: DataFrame) -> DataFrame:
    """Offered or used vehicles: dated rows only, vehicle type normalised, never deduplicated."""
    day = day_of("day")
    return fleet.filter(F.col("day").isNotNull()).select(
        "row_seq",
        day.alias("day"),
        month_text(day).alias("month"),
        "carrier_name",
        trim_upper("vehicle_type").alias("vehicle_type"),
    )


def truck_number(c: str = "truck_no") -> F.Column:
    """Truck number in canonical form: ``3``, ``3.0`` and `` 3 `` are all ``3``.

    Non-numeric text (``EXTRA 1``) is trimmed and upper-cased.
    """
    t = F.trim(F.col(c))
    n = as_number(t)
    integral = integral_code(t)
    numeric_text = F.when(integral.isNotNull(), integral.cast("string")).otherwise(
        F.when(~F.isnan(n), n.cast("string")))
    return F.coalesce(numeric_text, F.upper(t))


def clean_load_orders(orders: DataFrame) -> DataFrame:
    """Dedicated or planned truck orders with resolved dates and truck keys.

    The day is the ship date, else the spreadsheet serial; rows without day or
    truck are dropped. Truck numbers restart daily, so a vehicle is
    ``day|truck`` and a delivery ``day|truck|customer``.
    """
    day = F.coalesce(day_of("ship_date"), serial_day("ship_serial"))
    staged = orders.select(
        "row_seq",
        day.alias("day"),
        truck_number().alias("truck"),
        F.coalesce(trim_upper("customer_name"), F.lit("")).alias("customer"),
        F.coalesce(trim_upper("city"), F.lit("")).alias("city"),
        F.coalesce(trim_upper("state"), F.lit("")).alias("state"),
        zero_if_null("weight").alias("weight"),
    ).filter(F.col("day").isNotNull() & F.col("truck").isNotNull())
    vehicle = F.concat_ws("|", day_text("day"), F.col("truck"))
    return staged.select(
        "row_seq", "day", month_text("day").alias("month"), "truck", "customer",
        "city", "state", "weight",
        vehicle.alias("vehicle_key"),
        F.concat_ws("|", vehicle, F.col("customer")).alias("delivery_key"),
    )


def clean_pending(pending: DataFrame) -> DataFrame:
    """Pending deliveries with a numeric weight; drops the export's footer row.

    A number cell is used as is; a text cell is read as pt-BR (every ``.`` is a
    thousands mark). Rows need a customer and a city or a state.
    """
    weight = F.coalesce(F.col("weight_num"), ptbr_number("weight_text"), F.lit(0.0))
    cleaned = pending.select(
        "row_seq",
        F.coalesce(trim_upper("customer_name"), F.lit("")).alias("customer"),
        F.coalesce(trim_upper("city"), F.lit("")).alias("city"),
        F.coalesce(trim_upper("state"), F.lit("")).alias("state"),
        round_even(weight, 2).alias("weight"),
    )
    return cleaned.filter((F.col("customer") != "") & ((F.col("city") != "") | (F.col("state") != "")))


def clean_manifests(manifests: DataFrame, check: bool = True) -> DataFrame:
    """Dated manifests with each load's saving of dedicated over shared freight.

    Null measures count as 0; ``saving = shared - dedicated`` may be negative.
    With ``check`` the job fails when no row has a valid date (the export is
    unreadable rather than empty of savings).
    """
    day = day_of("ship_date")
    cleaned = manifests.filter(F.col("ship_date").isNotNull()).select(
        "row_seq",
        day.alias("day"),
        month_text(day).alias("month"),
        F.trim("manifest_no").alias("manifest_no"),
        trim_upper("vehicle_model").alias("vehicle_model"),
        trim_upper("city").alias("city"),
        zero_if_null("gross_weight").alias("gross_weight"),
        zero_if_null("vehicles").alias("vehicles"),
        zero_if_null("dedicated_freight").alias("dedicated_freight"),
        zero_if_null("shared_freight").alias("shared_freight"),
        (zero_if_null("shared_freight") - zero_if_null("dedicated_freight")).alias("saving"),
        zero_if_null("invoice_count").alias("invoice_count"),
        zero_if_null("goods_value").alias("goods_value"),
    )
    if check and cleaned.select("row_seq").isEmpty():
        raise ValueError("manifests: no row has a valid ship date")
    return cleaned
