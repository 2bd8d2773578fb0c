"""Registry of the queries and reports that the CLI can run by name."""

import inspect
from collections.abc import Callable, Collection
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from meterhouse.audits import amounts, copies, feeds, rejects, resends
from meterhouse.months import Month
from meterhouse.operators import quality, star
from meterhouse.plans.lake import Lake
from meterhouse.reports import demand, estimates, fleet, marts, routes

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    "sources",
    "operators",
    "plans",
    "reports",
    "audits",
    "streaming",
    "network",
    "models",
)

# Reports that read a single lake table, grouped by input table.
FACT_REPORTS = {
    "revenue_by_month": marts.revenue_by_month,
    "trips_by_month": marts.trips_by_month,
    "peak_hours": marts.peak_hours,
    "avg_fare_by_weekday": marts.avg_fare_by_weekday,
    "monthly_revenue_trend": marts.monthly_revenue_trend,
    "revenue_cube": marts.revenue_cube,
    "payment_and_tip_mix": marts.payment_and_tip_mix,
    "fares_by_distance_decile": marts.fares_by_distance_decile,
    "top_routes_by_month": routes.top_routes_by_month,
    "route_travel_times": routes.route_travel_times,
    "zone_speed_and_yield": routes.zone_speed_and_yield,
    "approx_trip_quantiles": estimates.trip_quantiles,
    "approx_heavy_routes": estimates.heavy_routes,
    "fare_drift_by_month": amounts.fare_drift,
}
CURATED_REPORTS = {
    "weekday_hour_demand": demand.weekday_hour_demand,
    "demand_spikes": demand.demand_spikes,
    "zone_rolling_revenue": demand.zone_rolling_revenue,
    "zone_hourly_net_flow": fleet.zone_hourly_net_flow,
    "peak_concurrent_trips": fleet.peak_concurrent_trips,
    "shareable_trips": fleet.shareable_trips,
    "wait_for_next_pickup": fleet.wait_for_next_pickup,
    "approx_dimension_sizes": estimates.dimension_sizes,
    "total_amount_reconciliation": amounts.reconcile_totals,
    "fare_outliers_by_route": amounts.fare_outliers,
    "vendor_silences": feeds.vendor_silences,
    "resent_trip_groups": resends.resent_groups,
}
RAW_REPORTS = {
    "quality_report": quality.quality_report,
    "stage_counts": rejects.cleaning_funnel,
    "rejects_by_vendor": rejects.faults_by_vendor,
    "misfiled_trips": rejects.misfiled_trips,
    "duplicate_trips": copies.duplicate_trips,
    "refund_matching": copies.match_refunds,
    "net_revenue_by_month": copies.net_revenue,
    "column_profile": feeds.column_profile,
    "month_coverage": feeds.month_coverage,
}


def all_queries() -> dict[str, Query]:
    """Return the public functions of all ``queries`` modules by name. Each takes a session and a data directory."""
    modules = [import_module(f"meterhouse.{package}.queries") for package in _PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def lake_report_names() -> list[str]:
    """Return the sorted report names accepted by :func:`lake_report`."""
    return sorted([*FACT_REPORTS, *CURATED_REPORTS, *RAW_REPORTS, "trips_by_vendor"])


def lake_report(
    name: str, lake: Lake, months: Collection[Month] | None = None
) -> DataFrame:
    """Run a report over the given months, or all stored months by default. Its input tables must exist."""
    if name in RAW_REPORTS:
        return RAW_REPORTS[name](lake.raw.read_stored(months))
    if name in CURATED_REPORTS:
        return CURATED_REPORTS[name](lake.curated.read_stored(months))
    lake.warehouse.require_ready()
    fact = lake.warehouse.fact.read(months)
    if name == "trips_by_vendor":
        return marts.trips_by_vendor(fact, lake.warehouse.dimension(star.VENDOR))
    return FACT_REPORTS[name](fact)
