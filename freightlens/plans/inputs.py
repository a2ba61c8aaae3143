"""Shared intermediate tables of the dashboard, built lazily from one export folder.

Every job starts from the same cleaned and attributed tables; this class
builds each once per plan (as lazy DataFrames) so the jobs read as a chain of
named steps. Nothing here runs until a job triggers an action.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from freightlens.config import DEFAULT, Settings
from freightlens.operators import cleaning, matching, redelivery
from freightlens.operators.departure_table import DepartureTable
from freightlens.sources.tables import Tables


class Inputs:
    """Cleaned, scoped and attributed tables over the exports in ``data_dir``.

    With a table of ``departures``, redeliveries are attributed by it and not by the invoices.
    """

    def __init__(self, spark: SparkSession, data_dir: str, settings: Settings = DEFAULT,
                 departures: DepartureTable | None = None):
        self.spark = spark
        self.departures = departures
        self.settings = settings
        self.raw = Tables(spark, data_dir)

    @cached_property
    def routes(self) -> DataFrame:
        return cleaning.clean_routes(self.raw.routes, self.settings.weight_factor)

    @cached_property
    def partner_routes(self) -> DataFrame:
        return cleaning.clean_partner_routes(self.raw.partner_routes)

    @cached_property
    def combined_routes(self) -> DataFrame:
        return cleaning.combine_operations(self.routes, self.partner_routes)

    @cached_property
    def scoped(self) -> DataFrame:
        return redelivery.scoped_deliveries(self.raw.invoices, self.settings)

    @cached_property
    def attributed_all(self) -> DataFrame:
        if self.departures:
            return matching.attributed_by_table(self.raw.occurrences, self.departures.departures(),
                                                self.departures.carrier_names(), self.settings)
        return matching.attributed_incidents(self.raw.occurrences, self.raw.invoices, self.settings)

    @cached_property
    def attributed(self) -> DataFrame:
        return matching.keep_monitored(self.attributed_all, self.settings)

    @cached_property
    def attributed_with_channel(self) -> DataFrame:
        return matching.add_channel(self.attributed, self.raw.customer_channels)

    @cached_property
    def delivery_counts(self) -> DataFrame:
        return redelivery.delivery_counts(self.scoped)

    @cached_property
    def redelivery_counts(self) -> DataFrame:
        return redelivery.redelivery_counts(self.attributed)

    @cached_property
    def fleet_offered(self) -> DataFrame:
        return cleaning.clean_fleet(self.raw.fleet_offered)

    @cached_property
    def fleet_used(self) -> DataFrame:
        return cleaning.clean_fleet(self.raw.fleet_used)

    @cached_property
    def dedicated(self) -> DataFrame:
        return cleaning.clean_load_orders(self.raw.dedicated_orders)

    @cached_property
    def planned(self) -> DataFrame:
        return cleaning.clean_load_orders(self.raw.planned_orders)

    @cached_property
    def pending(self) -> DataFrame:
        return cleaning.clean_pending(self.raw.pending_deliveries)

    @cached_property
    def manifests(self) -> DataFrame:
        return cleaning.clean_manifests(self.raw.manifests)

    @cached_property
    def flagged_invoices(self) -> DataFrame:
        return redelivery.invoices_of_flagged_trucks(self.scoped, self.attributed)

    @cached_property
    def redelivery_by_plate(self) -> DataFrame:
        # Only distinct truck deliveries matter here, so invoices are reduced to
        # them before the semi-join with the flagged trucks.
        truck_deliveries = self.scoped.select(
            "operation", "carrier_name", "plate_key", "day", "customer_key").distinct()
        flagged = redelivery.invoices_of_flagged_trucks(truck_deliveries, self.attributed)
        return redelivery.redelivery_by_plate(self.attributed, flagged)
