"""Tests that the safest route chains match a brute-force search over all paths."""

from tests.support import assert_same_rows, collect_rows, fetch_sql_rows
from thermoline.operators.relational import create_literal_df
from thermoline.operators.route_chains import safest_route_chains
from thermoline.queries import reports

LINK_SCHEMA = "origin string, destination string, risk_points bigint, hops bigint, emissions_kg double, route_chain string"


def enumerate_paths(links, visited, risk_points=0, emissions=0.0, routes=()):
    for origin, destination, link_risk_points, _, link_emissions, route in links:
        if origin == visited[-1] and destination not in visited:
            path = (
                risk_points + link_risk_points,
                emissions + link_emissions,
                (*routes, route),
            )
            yield visited[0], destination, path[0], len(visited), path[1], ">".join(
                path[2]
            )
            yield from enumerate_paths(links, [*visited, destination], *path)


def reference_best_paths(links):
    paths = sorted(
        path
        for origin in {link[0] for link in links}
        for path in enumerate_paths(links, [origin])
    )
    return {path[:2]: path for path in reversed(paths)}.values()


def test_prefers_lower_risk_over_fewer_hops_and_terminates_on_zero_risk_cycles(spark):
    links = [(f"P{i}", f"P{(i + 1) % 15}", 0, 1, 1.0, f"R{i}") for i in range(15)]
    links += [
        ("P0", "P14", 1, 1, 0.5, "risky"),
        ("P3", "P5", 0, 1, 9.0, "direct"),
        ("P3", "P5", 0, 1, 8.0, "cleaner"),
        ("P7", "P7", 0, 1, -1.0, "loop"),
        ("Q", "P0", 5, 1, 1.0, "inbound"),
    ]
    assert_same_rows(
        collect_rows(safest_route_chains(create_literal_df(spark, links, LINK_SCHEMA))),
        reference_best_paths(links),
    )


def test_chains_match_brute_force_on_scored_routes(spark, awkward):
    links = fetch_sql_rows(
        awkward,
        """SELECT origin, destination, 1000 * at_risk_legs // (legs - unscoreable_legs), 1, emissions_kg_per_shipment,
                  route_id
           FROM {route_tradeoff} JOIN routes USING (route_id)
           WHERE origin || destination IS NOT NULL AND risk_rate + emissions_kg_per_shipment IS NOT NULL""",
    )
    assert links
    assert_same_rows(
        collect_rows(reports.safest_route_chains(spark, awkward)),
        reference_best_paths(links),
    )
