"""Report tables for the dashboard."""

from pyspark.sql import DataFrame

from thermoline.operators import reports, tradeoffs
from thermoline.operators.dimensions import exclude_unknown_member
from thermoline.plans.models import FACT
from thermoline.session import map_concurrently
from thermoline.sources.store import TableStore

OVERVIEW = "risk_overview"


def refresh_dashboard(gold: TableStore, dashboard: TableStore) -> DataFrame:
    """Build all reports from one release of the gold tables, publish them atomically and return the overview."""
    fact = gold.read(FACT)
    carriers = gold.read("dim_carrier")
    dates = gold.read("dim_date")
    routes = exclude_unknown_member(gold.read("dim_route"))
    products = exclude_unknown_member(gold.read("dim_product"))
    builders = {
        "risk_by_route_carrier": lambda: reports.risk_by_route_carrier(
            fact, routes, carriers
        ),
        "excursions_by_product": lambda: reports.excursions_by_product(fact, products),
        "route_tradeoff": lambda: tradeoffs.route_tradeoff(fact, routes),
        "risk_trend": lambda: reports.risk_trend(fact, dates),
        "safer_alternatives": lambda: tradeoffs.safer_alternatives(
            fact, routes, carriers
        ),
        OVERVIEW: lambda: reports.risk_overview(fact),
    }
    map_concurrently(
        gold.spark, builders, lambda name: dashboard.replace(name, builders[name]())
    )
    dashboard.publish()
    return dashboard.read(OVERVIEW)
