"""All-pairs shortest paths over the route graph, weighted by spoilage risk."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoline.sources.scratch import materialize

_HOPS_PER_CHECKPOINT = 6


def build_route_links(route_metrics: DataFrame, routes: DataFrame) -> DataFrame:
    """Build single-hop chains from routes with non-null endpoints, risk and emissions.

    `risk_points` is the number of at-risk legs per thousand scoreable legs.
    """
    return (
        route_metrics.join(routes, "route_id")
        .dropna(
            subset=["origin", "destination", "risk_rate", "emissions_kg_per_shipment"]
        )
        .selectExpr(
            "origin",
            "destination",
            "(1000 * at_risk_legs) div (legs - unscoreable_legs) AS risk_points",
            "1L AS hops",
            "emissions_kg_per_shipment AS emissions_kg",
            "route_id AS route_chain",
        )
    )


def safest_route_chains(links: DataFrame) -> DataFrame:
    """Find the optimal chain per origin-destination pair, minimizing risk points, then hops, then emissions.

    `links` is the output of `build_route_links`. Every subpath of an optimal chain is also optimal, so each iteration
    extends only the longest chains found so far. The search stops when no chain of the current length is optimal.
    """
    best_chains = links = materialize(_select_best_per_pair(links))
    hop_count = 1
    while not best_chains.filter(f"hops = {hop_count}").isEmpty():
        # Extending a chain preserves its origin, so no further shuffle is needed when the links are broadcast.
        best_chains = best_chains.repartition("origin")
        for _ in range(_HOPS_PER_CHECKPOINT):
            best_chains = _select_best_per_pair(
                _extend_chains(best_chains, links, hop_count)
            )
            hop_count += 1
        best_chains = materialize(best_chains)
    return best_chains


def _extend_chains(chains: DataFrame, links: DataFrame, hop_count: int) -> DataFrame:
    """Return all existing chains plus the one-link extensions of those with `hop_count` hops."""
    join_condition = F.expr(
        f"chain.destination = link.origin AND chain.hops = {hop_count}"
    )
    return (
        chains.alias("chain")
        .join(links.alias("link"), join_condition, "left")
        .selectExpr(
            "chain.origin",
            """stack(2,
                chain.destination, chain.risk_points, chain.hops, chain.emissions_kg, chain.route_chain,
                link.destination, chain.risk_points + link.risk_points, chain.hops + 1,
                chain.emissions_kg + link.emissions_kg, chain.route_chain || '>' || link.route_chain
            ) AS (destination, risk_points, hops, emissions_kg, route_chain)""",
        )
    )


def _select_best_per_pair(chains: DataFrame) -> DataFrame:
    return (
        chains.filter("origin <> destination")
        .groupBy("origin", "destination")
        .agg(
            F.expr("min(struct(risk_points, hops, emissions_kg, route_chain)) AS best")
        )
        .selectExpr("origin", "destination", "best.*")
    )
