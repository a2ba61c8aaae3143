"""Report queries over an export folder: ``query(spark, data_dir) -> DataFrame``.

Each function reads the exports it needs from ``data_dir`` (one Parquet file
per export), runs the operators with the default settings and returns the
report with its published columns. Period-filtered reports use the whole
history here; the operators take the period as an argument.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.config import DEFAULT
from freightlens.operators import (
    cleaning,
    digest,
    followups,
    history,
    matching,
    quality,
    redelivery,
    views,
    volume,
    volume_page,
)
from freightlens.operators.departure_table import DepartureTable
from freightlens.plans import jobs
from freightlens.plans.inputs import Inputs
from freightlens.sources.landing import read_landed
from freightlens.sources.report import write_report
from freightlens.sources.tables import read_export
from freightlens.sources.workspace import fresh_dir, stored
from freightlens.streaming import landing as landing_stream
from freightlens.streaming import redeliveries as redelivery_streams

C = {
    "clean_routes": ["row_seq", "route_id", "day", "month", "weight", "adjusted_weight", "capacity",
                     "freight", "stops", "distance_band", "vehicle_type", "route_tag", "driver_tag"],
    "clean_partner_routes": ["row_seq", "route_id", "day", "month", "adjusted_weight", "capacity",
                             "freight", "stops", "vehicle_type"],
    "scope_invoices": ["row_seq", "company", "invoice_no", "day", "month", "customer_key",
                       "carrier_code", "carrier_name", "plate", "gross_weight"],
    "scope_redelivery_occurrences": ["row_seq", "invoice_no", "day", "customer_key", "reason",
                                     "carrier_code", "net_weight"],
    "clean_manifests": ["row_seq", "day", "month", "manifest_no", "vehicle_model", "city",
                        "gross_weight", "vehicles", "dedicated_freight", "shared_freight", "saving"],
    "redelivery_attribution": ["row_seq", "operation", "day", "month", "customer_key", "reason",
                               "carrier_code", "carrier_name", "plate", "net_weight"],
}


# Cleansing ---------------------------------------------------------------

def clean_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Primary route schedule, cleaned (weight adjusted by the factor)."""
    return Inputs(spark, data_dir).routes.select(*C["clean_routes"])


def clean_partner_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partner trips in the route shape."""
    return Inputs(spark, data_dir).partner_routes.select(*C["clean_partner_routes"])


def scope_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Primary-operation invoices with their delivery keys."""
    s = DEFAULT
    inv = Inputs(spark, data_dir).raw.invoices
    return cleaning.scope_invoices(inv, s.primary_carriers, s.primary_company, s.home_state).select(
        *C["scope_invoices"])


def normalize_invoice_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed join keys of every invoice row."""
    return cleaning.normalize_invoice_keys(Inputs(spark, data_dir).raw.invoices)


def scope_redelivery_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Primary company's redelivery incidents in the home state."""
    occ = Inputs(spark, data_dir).raw.occurrences
    return cleaning.scope_redelivery_occurrences(occ).select(*C["scope_redelivery_occurrences"])


def clean_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offered fleet rows, cleaned."""
    return Inputs(spark, data_dir).fleet_offered


def clean_load_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dedicated truck orders with resolved days and truck keys."""
    return Inputs(spark, data_dir).dedicated


def clean_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pending deliveries without the export footer."""
    return Inputs(spark, data_dir).pending


def clean_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated manifests with each load's saving."""
    return Inputs(spark, data_dir).manifests.select(*C["clean_manifests"])


def segment_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analysis segments of every trip of both operations."""
    return cleaning.segment_routes(Inputs(spark, data_dir).combined_routes)


def combine_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both operations' trips stacked by name, tagged by operation."""
    return Inputs(spark, data_dir).combined_routes.select(
        "operation", "row_seq", "day", "adjusted_weight", "distance_band")


# Geography and national volume -------------------------------------------


def _volume_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = volume.volume_rows(Inputs(spark, data_dir).raw.invoices)
    kept, _ = volume.split_internal(rows)
    return kept


def carrier_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carrier dimension of the national volume."""
    return volume.carrier_dimension(_volume_rows(spark, data_dir))


def location_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location dimension of the national volume."""
    return volume.location_dimension(_volume_rows(spark, data_dir))


def volume_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """National totals and breakdowns by region, state, carrier and company."""
    return volume.volume_summary(volume.volume_fact(_volume_rows(spark, data_dir)))


# Savings ------------------------------------------------------------------


# Attribution and redeliveries ----------------------------------------------

def match_departure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched departure of every incident row."""
    raw = Inputs(spark, data_dir).raw
    matched = matching.match_departure(matching.keyed_incidents(raw.occurrences), raw.invoices)
    return matched.select("row_seq", "departure_day", "departure_carrier", "departure_plate")


def carrier_name_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carrier code to first-seen name."""
    return matching.carrier_name_lookup(Inputs(spark, data_dir).raw.invoices)


def redelivery_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redeliveries of both operations with carrier, truck and name."""
    return Inputs(spark, data_dir).attributed.select(*C["redelivery_attribution"])


def add_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales channel of every attributed redelivery."""
    return Inputs(spark, data_dir).attributed_with_channel.select("row_seq", "channel")


def delivery_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct deliveries at every grain."""
    return Inputs(spark, data_dir).delivery_counts


def redelivery_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct redeliveries at every grain."""
    return Inputs(spark, data_dir).redelivery_counts


def redelivery_weight_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-hours redeliveries by day and weight band."""
    return redelivery.redelivery_weight_bands(Inputs(spark, data_dir).attributed)


def _counts(i: Inputs, *grains: str) -> tuple[DataFrame, DataFrame]:
    """Redelivery and delivery counts at only the grains a report needs."""
    red = redelivery.redelivery_counts(i.attributed, {g: redelivery.REDELIVERY_GRAINS[g] for g in grains})
    dlv = redelivery.delivery_counts(i.scoped, {g: redelivery.DELIVERY_GRAINS[g] for g in grains})
    return red, dlv


def redelivery_rate_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redelivery rate of each carrier with a redelivery."""
    return redelivery.redelivery_rate_by_carrier(*_counts(Inputs(spark, data_dir), "carrier"))


def carrier_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carriers ranked by redeliveries, with their deliveries and rate."""
    rates = redelivery.redelivery_rate_by_carrier(*_counts(Inputs(spark, data_dir), "carrier"))
    return redelivery.carrier_ranking(rates)


def redelivery_rate_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redelivery rate overall, by day and by month."""
    return redelivery.redelivery_rate_by_period(*_counts(Inputs(spark, data_dir), "all", "day", "month"))


def redelivery_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redeliveries per day and sales channel, all reasons."""
    i = Inputs(spark, data_dir)
    return redelivery.redelivery_by_channel(i.attributed_with_channel, i.scoped, i.raw.customer_channels)


def out_of_hours_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-hours redeliveries and net weight per day and sales channel."""
    i = Inputs(spark, data_dir)
    return redelivery.redelivery_by_channel(i.attributed_with_channel, i.scoped, i.raw.customer_channels,
                                            reason=i.settings.out_of_hours_reason)


def monthly_redelivery_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redeliveries by carrier, reason and pair, re-summed from daily counts (all periods)."""
    i = Inputs(spark, data_dir)
    daily = {g: redelivery.REDELIVERY_GRAINS[g] for g in ("day_carrier", "day_reason", "day_carrier_reason")}
    return redelivery.monthly_redelivery_rollup(redelivery.redelivery_counts(i.attributed, daily))


def _reason_shares(i: Inputs) -> DataFrame:
    counts = redelivery.redelivery_counts(i.attributed, {"reason": ["reason"]})
    by_reason = counts.select("reason", "redeliveries")
    return redelivery.reason_share(by_reason)


def reason_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reason's share of all reason counts."""
    return _reason_shares(Inputs(spark, data_dir))


def top_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight most frequent redelivery reasons."""
    return redelivery.top_reasons(_reason_shares(Inputs(spark, data_dir)))


def top_carrier_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifty most frequent carrier x reason pairs."""
    pairs = redelivery.redelivery_counts(Inputs(spark, data_dir).attributed,
                                         {"carrier_reason": ["carrier_name", "reason"]})
    return redelivery.top_carrier_reasons(pairs.select("carrier_name", "reason", "redeliveries"))


def invoices_of_flagged_trucks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoped invoice rows of trucks that had a redelivery."""
    return Inputs(spark, data_dir).flagged_invoices.select("row_seq", "carrier_name", "plate_key")


def redelivery_by_plate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redeliveries per carrier, plate and reason against the truck's deliveries."""
    return Inputs(spark, data_dir).redelivery_by_plate


def ranked_plate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trucks ranked for the redelivery review."""
    return redelivery.ranked_plate_report(Inputs(spark, data_dir).redelivery_by_plate)


def approx_daily_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries per day and carrier from a sketch, exact for small groups."""
    return redelivery.approx_daily_deliveries(Inputs(spark, data_dir).scoped)


# Figures for the report's filters ---------------------------------------------

def operation_redelivery_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each operation's redelivery figures as a report and return them."""
    i = Inputs(spark, data_dir)
    figures = history.operation_redeliveries(i.attributed, i.scoped)
    return _written(spark, "operation_redeliveries", figures)


def channel_redelivery_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries and redeliveries per operation, day and sales channel."""
    i = Inputs(spark, data_dir)
    return history.channel_history(i.attributed_with_channel, i.scoped, i.raw.customer_channels)


def truck_redelivery_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily figures of every truck with a redelivery and return them."""
    i = Inputs(spark, data_dir)
    return _written(spark, "truck_history", history.truck_history(i.attributed, i.scoped))


def _written(spark: SparkSession, name: str, figures: DataFrame) -> DataFrame:
    path = fresh_dir(spark, name)
    write_report(spark, {name: figures}, path)
    return spark.read.schema(figures.schema).json(f"{path}/{name}")


def vehicle_type_table_by_operation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vehicle-type table of each operation over the whole history."""
    return history.vehicle_types_by_operation(Inputs(spark, data_dir).combined_routes)


def filter_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choices of the report's model, carrier and reason filters."""
    i = Inputs(spark, data_dir)
    return history.filter_choices(i.manifests, i.attributed)


def repeat_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoices that left again, and whether the trip before has a logged redelivery."""
    i = Inputs(spark, data_dir)
    logged = i.raw.occurrences.filter(F.col("reason_code") == i.settings.redelivery_reason_code)
    return history.repeat_departures(
        i.raw.invoices, matching.match_departure(matching.keyed_incidents(logged), i.raw.invoices, max_days=7))


def repeated_invoice_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice rows exported more than once, and what their copies add."""
    return history.repeated_invoice_rows(read_export(spark, data_dir, "invoices"))


# Following up redeliveries ------------------------------------------------------

def customer_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose deliveries had to be repeated, with the main reason."""
    i = Inputs(spark, data_dir)
    return followups.customer_redeliveries(i.attributed, i.scoped, i.raw.invoices, i.raw.customer_channels)


def logging_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many days after departure redeliveries are logged."""
    raw = Inputs(spark, data_dir).raw
    return followups.logging_delay(raw.occurrences, raw.invoices)


def redelivery_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries, redeliveries and rate per operation, month and area."""
    i = Inputs(spark, data_dir)
    return followups.redelivery_by_area(i.attributed, i.raw.occurrences, i.scoped, i.raw.invoices)


def redelivery_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """What redeliveries cost per operation, month and carrier."""
    i = Inputs(spark, data_dir)
    return followups.redelivery_cost(i.attributed, i.raw.occurrences, i.combined_routes)


def schedule_invoice_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the comparison of schedule and invoices, and the days that one side lacks; return the comparison."""
    i = Inputs(spark, data_dir)
    check = stored(followups.schedule_check(i.combined_routes, i.scoped), "schedule-check")
    write_report(spark, {"schedule_check": check, "missing_days": check.filter("missing IS NOT NULL")},
                 fresh_dir(spark, "schedule-report"))
    return check


# Routes ---------------------------------------------------------------------


# Fleet and loads --------------------------------------------------------------


# Cross-subject ------------------------------------------------------------------

def dimension_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month and day choices of each dashboard dataset."""
    i = Inputs(spark, data_dir)
    return views.dimension_values({
        "route": i.combined_routes, "redelivery": i.attributed,
        "fleet": i.fleet_offered, "savings": i.manifests,
    })


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data-quality counts across the exports."""
    i = Inputs(spark, data_dir)
    return quality.quality_report(
        i.attributed_all, i.raw.invoices, i.raw.occurrences, i.raw.routes, i.raw.manifests,
        i.raw.fleet_offered, i.raw.fleet_used, i.fleet_offered, i.fleet_used)


def rejected_export_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every export row that the reports leave out and list its faults."""
    rejected = jobs.rejected_rows_job(spark, data_dir, fresh_dir(spark, "rejected-rows"))
    return rejected.select("table_name", "row_seq", "fault")


# Jobs: each runs in a fresh folder under the session's shared checkpoint folder
# and returns what it wrote, read back. ---------------------------------------

def national_volume_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the national volume job and return its fact table."""
    paths = jobs.national_volume_job(spark, data_dir, fresh_dir(spark, "national-volume"))
    return jobs.read_volume_fact(spark, paths["fact"])


def freight_savings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the freight savings job and return its monthly totals."""
    paths = jobs.freight_savings_job(spark, data_dir, fresh_dir(spark, "freight-savings"))
    return spark.read.parquet(paths["monthly"]).select(
        "month", "saving", "dedicated_freight", "shared_freight", "weight", "vehicles", "manifests")


def dashboard_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly dashboard job and return the report manifest."""
    return jobs.dashboard_report_job(spark, data_dir, fresh_dir(spark, "dashboard"))


def daily_digest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the figures of the daily indicator mail and return them."""
    i = Inputs(spark, data_dir)
    # The attribution is read several times, so it is worked out once.
    attributed = stored(i.attributed, "attributed")
    return _written(spark, "daily_digest", digest.daily_digest(
        i.routes, i.dedicated, i.combined_routes, attributed, i.scoped, i.fleet_offered, i.fleet_used))


def volume_page_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the national volume page for every choice of month, company and region, and return its figures."""
    path = fresh_dir(spark, "volume-page")
    fact = stored(volume.volume_fact(_volume_rows(spark, data_dir)), "volume-fact")
    volume_page.store_page(spark, fact, path)
    return spark.read.parquet(f"{path}/figures")


def loads_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the loads tab and return its manifest."""
    return jobs.loads_report_job(spark, data_dir, fresh_dir(spark, "loads"))


def land_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the invoice export month by month and return its landed keys."""
    path = fresh_dir(spark, "landed-invoices")
    jobs.land_exports_job(spark, data_dir, "invoices", path)
    return read_landed(spark, "invoices", path).select("row_seq", "month")


def land_invoices_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the invoice files of ``data_dir`` as a stream and return the landed keys."""
    base = fresh_dir(spark, "invoice-stream")
    # An export may come in many part files.
    landing_stream.land_invoices_stream(spark, data_dir, f"{base}/table", f"{base}/checkpoint",
                                        pattern="invoices.parquet", files_per_batch=100)
    return read_landed(spark, "invoices", f"{base}/table").select("row_seq", "month")


def departures_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the invoices into a table of departures and return the table."""
    table = DepartureTable(spark, fresh_dir(spark, "departures"))
    table.add(read_export(spark, data_dir, "invoices"))
    return table.departures()


def _attributed_stream(spark: SparkSession, data_dir: str, base: str) -> str:
    DepartureTable(spark, f"{base}/departures").add(read_export(spark, data_dir, "invoices"))
    redelivery_streams.attribute_redeliveries_stream(
        spark, data_dir, f"{base}/departures", f"{base}/attributed", f"{base}/attributed-checkpoint",
        pattern="occurrences.parquet", files_per_batch=100)
    return f"{base}/attributed"


def attribute_redeliveries_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute the incidents of ``data_dir`` as a stream and return the appended table."""
    path = _attributed_stream(spark, data_dir, fresh_dir(spark, "attribution-stream"))
    return redelivery_streams.read_attributed(spark, path).select(
        "row_seq", "operation", "day", "customer_key", "reason", "carrier_code", "carrier_name", "plate")


def daily_redeliveries_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream attribution, then the daily per-carrier counts; return the stored counts."""
    base = fresh_dir(spark, "daily-redeliveries")
    attributed = _attributed_stream(spark, data_dir, base)
    redelivery_streams.daily_redeliveries_stream(spark, attributed, f"{base}/counts",
                                                 f"{base}/counts-checkpoint")
    return redelivery_streams.read_counts(spark, f"{base}/counts")
