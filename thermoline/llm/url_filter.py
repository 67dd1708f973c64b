"""URL filtering using allow/block rules and trust/distrust propagation over the host link graph.

Trust is a personalised PageRank seeded from the hosts of allowed pages. Distrust is seeded from the hosts of blocked
pages and runs on the reversed graph, so a host is penalised for its outbound links rather than its inbound links.
Only DataFrame functions are used.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermoline.llm.columns import ascii_lower
from thermoline.llm.frames import hash_bucket, salted_join_groups, store

_LINK_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>]+)"""
)
_EDGES_PER_SLICE = 10_000
_STEPS_PER_CHECKPOINT = 5
_NODE_KEY = ["is_distrust", "host"]


class UrlRule(NamedTuple):
    """A rule matching URLs on `host` or any of its subdomains whose path starts with `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = ""


@dataclass(frozen=True)
class PropagationConfig:
    """Settings for trust and distrust propagation.

    Each host propagates the fraction `damping` of its score, and is blocked if its distrust exceeds its trust by at
    least `margin`. `link_parents` adds bidirectional edges between each subdomain and its parent domain.
    """

    damping: float = 0.85
    steps: int = 20
    margin: float = 0.1
    link_parents: bool = True


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    config: PropagationConfig = PropagationConfig(),
) -> DataFrame:
    """Return `host`, `path`, `rule`, `verdict`, `trust` and `distrust` for each page (`page_id`, `url`, `html`).

    The longest matching rule sets the verdict, with block rules winning ties. If no rule matches, the host's scores
    are used. A URL that is null or lacks `://` has an empty host and path, no scores, and is allowed. Null HTML yields
    no links, and long HTML is not truncated. `page_id` is passed through, so it may be null or duplicated. Links are
    deduplicated, other columns are ignored, and empty input produces empty output.
    """
    url_parts = [
        F.regexp_extract(F.coalesce("url", F.lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    ]
    links = F.array_distinct(
        F.transform(
            F.regexp_extract_all("html", F.lit(_LINK_HOST_PATTERN)), ascii_lower
        )
    )
    parsed = pages.select(
        "page_id",
        ascii_lower(url_parts[0]).alias("host"),
        url_parts[1].alias("path"),
        links.alias("links"),
    )
    parsed = store(parsed.withColumn("fit", _longest_matching_rule(rules)))

    hosts = parsed.groupBy("host").agg(
        F.count("*").alias("n_rows"),
        F.avg(F.expr("int(fit.verdict <=> 'allow')")).alias("trusted"),
        F.avg(F.expr("int(fit.verdict <=> 'block')")).alias("blocked"),
    )
    hosts = store(hosts)
    edges = parsed.filter("host <> ''").select(
        "host", F.explode("links").alias("target")
    )
    edges = store(edges.distinct())
    # A host that is linked to but was never crawled is a seed if a rule matches its root path.
    uncrawled_hosts = (
        edges.selectExpr("target AS host", "'/' AS path")
        .distinct()
        .join(hosts, "host", "left_anti")
    )
    root_verdict = _longest_matching_rule(rules)["verdict"]
    uncrawled_hosts = uncrawled_hosts.select(
        "host",
        *(
            root_verdict.eqNullSafe(verdict).cast("double")
            for verdict in ("allow", "block")
        ),
    )
    seeds = hosts.drop("n_rows").union(uncrawled_hosts)
    if config.link_parents:
        edges = edges.union(_build_parent_domain_links(seeds))

    scores = store(hosts.join(compute_host_scores(edges, seeds, config), "host"))
    score_verdict = F.when(
        F.col("distrust") - F.col("trust") >= config.margin, "block"
    ).otherwise("allow")
    verdict = F.coalesce("fit.verdict", score_verdict).alias("verdict")
    scored_pages = salted_join_groups(parsed, scores, ["host"], "page_id")
    return scored_pages.select(
        "page_id", "host", "path", "fit.rule", verdict, "trust", "distrust"
    )


def compute_host_scores(
    edges: DataFrame, seeds: DataFrame, config: PropagationConfig = PropagationConfig()
) -> DataFrame:
    """Compute (`host`, `trust`, `distrust`) from edges (`host`, `target`) and seeds (`host`, `trusted`, `blocked`).

    Each step sets score = seed + damping * inflow, where a host splits its score evenly over its outgoing edges. This
    is personalised PageRank scaled so that a seed keeps its weight, which makes thresholds independent of graph size.
    Both scores are computed in the same loop, over a graph that contains each edge once in each direction.
    """
    directed_edges = edges.filter("host <> target").selectExpr(
        "stack(2, false, host, target, true, target, host) AS (is_distrust, host, target)"
    )
    directed_edges = store(directed_edges.distinct())
    out_degrees = store(
        directed_edges.groupBy(_NODE_KEY).agg(F.count("*").alias("n_rows"))
    )
    num_slices = F.ceil(F.col("n_rows") / _EDGES_PER_SLICE).alias("slices")
    # To limit skew, salt a high-degree host's edges into slices and replicate its score to each slice.
    directed_edges = salted_join_groups(
        directed_edges, out_degrees, _NODE_KEY, "target"
    ).withColumn("slice", hash_bucket(num_slices, "target"))
    directed_edges = store(
        directed_edges.select(
            *_NODE_KEY,
            "slice",
            "target",
            (config.damping / F.col("n_rows")).alias("share"),
        )
    )

    def sum_scores(base_scores: DataFrame, updates: DataFrame) -> DataFrame:
        combined = base_scores.unionByName(updates, allowMissingColumns=True)
        return combined.groupBy(_NODE_KEY).agg(
            F.sum("score").alias("score"), F.max("slices").alias("slices")
        )

    seed_weights = seeds.selectExpr(
        "host", "stack(2, false, trusted, true, blocked) AS (is_distrust, score)"
    )
    scores = initial_scores = store(
        sum_scores(seed_weights, out_degrees.select(*_NODE_KEY, num_slices))
    )
    for step in range(1, config.steps + 1):
        source_scores = scores.filter("score > 0 AND slices > 0").selectExpr(
            "*", "explode(sequence(0, slices - 1)) AS slice"
        )
        contributions = directed_edges.join(source_scores, [*_NODE_KEY, "slice"])
        scores = sum_scores(
            initial_scores,
            contributions.selectExpr(
                "is_distrust", "target AS host", "score * share AS score"
            ),
        )
        if step % _STEPS_PER_CHECKPOINT == 0:
            scores = store(scores)
    # Round to hide floating-point differences caused by summation order.
    return scores.groupBy("host").agg(
        F.round(
            F.coalesce(
                F.sum(F.when(~F.col("is_distrust"), F.col("score"))), F.lit(0.0)
            ),
            9,
        ).alias("trust"),
        F.round(
            F.coalesce(F.sum(F.when(F.col("is_distrust"), F.col("score"))), F.lit(0.0)),
            9,
        ).alias("distrust"),
    )


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    """Return (`rule`, `verdict`) for the longest rule matching the `host` and `path` columns, or null if none match."""
    sorted_rules = sorted(
        rules,
        key=lambda rule: (-len(rule.host + rule.path), rule.verdict != "block", rule),
    )
    dotted_host = F.concat(F.lit("."), "host")
    match_exprs = [
        F.when(
            dotted_host.endswith(ascii_lower(F.lit(f".{rule.host}")))
            & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted_rules
    ]
    return F.coalesce(
        *match_exprs, F.lit(None).cast("struct<rule string, verdict string>")
    )


def _build_parent_domain_links(hosts: DataFrame) -> DataFrame:
    """Build bidirectional edges between each host of three or more labels and its parent, skipping IP addresses."""
    parents = hosts.select(
        "host",
        F.regexp_extract("host", r"^[^.]+\.(.+\.[a-z][^.]*)$", 1).alias("parent"),
    )
    return parents.filter("parent <> ''").selectExpr(
        "stack(2, host, parent, parent, host) AS (host, target)"
    )
