"""End-to-end jobs that build, validate, publish and refresh the star schema."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from thermoline.functions.times import arrived_before
from thermoline.plans import build, catalog, daily, incremental, restatements
from thermoline.plans.dashboard import refresh_dashboard
from thermoline.plans.models import FACT, FACT_SOURCES, Models
from thermoline.plans.quarantine import quarantine
from thermoline.session import run_concurrently
from thermoline.sources.raw import Sources
from thermoline.sources.scratch import scratch_path, scratch_scope
from thermoline.sources.store import TableStore


def build_star_schema(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Build, validate and publish all 17 models, and return their sizes."""
    return build.build_star_schema(
        spark, source, destination or scratch_path(spark, "warehouse")
    ).report


def publish_views(spark: SparkSession, source: str) -> DataFrame:
    """Register only the bronze and silver models as SQL views, and return their sizes."""
    models = Models(Sources(spark, source).verified())
    layers = ["bronze", "silver"]
    for layer in layers:
        build.publish_views(models.layer(layer), layer)
    return build.describe_published(spark, layers)


def publish_tables(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Overwrite only the gold tables, without running quality checks, and return their sizes."""
    build.publish_tables(spark, source, destination or scratch_path(spark, "warehouse"))
    return build.describe_published(spark, ["gold"])


def publish_catalog(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    target: str = "dev",
    base: str | None = None,
) -> DataFrame:
    """Replace the gold tables under lasting names such as `gold.shipment_conditions`, and list their columns.

    Without a destination the files last as long as the catalog: in the warehouse, or else in scratch space.
    """
    is_persistent = spark.conf.get("spark.sql.catalogImplementation") != "in-memory"
    build_target = build.Target(target, base)
    if not destination:
        destination = (
            spark.conf.get("spark.sql.warehouse.dir")
            if is_persistent
            else scratch_path(spark, "warehouse")
        )
    build.publish_tables(spark, source, destination, build_target)
    return catalog.describe_gold(
        spark, catalog.register_gold(spark, destination, build_target)
    )


def isolated_check_build(
    spark: SparkSession, source: str, base: str = "ci_pr_7"
) -> DataFrame:
    """Run a build in temporary namespaces and return the check results for each layer."""
    return build.check_in_isolation(spark, source, build.Target("ci", base)).report


def gated_publish(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Run write-audit-publish twice: first without the quarantined rows, then with all raw rows.

    The builds are independent, so the second is built and validated concurrently; only its promotion has to wait.
    """
    destination = destination or scratch_path(spark, "warehouse")
    validated_path = f"{destination}/quarantine"

    def publish_valid_rows() -> build.Outcome:
        quarantine(spark, Sources(spark, source).verified(), validated_path)
        return build.publish_if_clean(spark, validated_path, destination)

    valid_rows_result, candidate = run_concurrently(
        spark,
        publish_valid_rows,
        lambda: build.build_candidate(spark, source, destination),
    )
    all_rows_result = build.promote_candidate(candidate, destination)
    return valid_rows_result.report.union(all_rows_result.report)


def daily_batch_run(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Ingest the landed batch, rebuild, and summarise row counts, check results and newly at-risk legs."""
    lines = Sources(spark, source)["landing_lines"]
    return daily.run_daily_batch(
        spark, source, lines, destination or scratch_path(spark, "daily")
    )


def explain_restatements(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Write and return the landed batch's fact table inserts, deletes and updates, with changed columns and causes."""
    sources = Sources(spark, source)
    store = TableStore(spark, destination or scratch_path(spark, "changes"))
    with scratch_scope(spark):
        changes = restatements.explain_restatements(
            sources.verified(FACT_SOURCES), sources["landing_lines"]
        )
        stored_changes = store.replace(restatements.RESTATEMENTS, changes)
    store.publish()
    return stored_changes


def refresh_dashboard_tables(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Rebuild the gold tables and dashboard reports, and return the risk overview by route, carrier and product."""
    destination = destination or scratch_path(spark, "warehouse")
    gold = build.publish_tables(spark, source, destination)
    return refresh_dashboard(
        gold, build.get_layer_store(spark, destination, "dashboard")
    )


def incremental_fact_refresh(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    cutoff: date = date(2024, 5, 1),
) -> DataFrame:
    """Snapshot the fact table as of `cutoff`, apply later-arriving readings, and mark legs whose risk flag changed."""
    raw = Sources(spark, source).verified(FACT_SOURCES)
    store = TableStore(spark, destination or scratch_path(spark, "incremental"))
    scorer = incremental.Scores(raw)
    readings = raw["sensor_readings"]
    is_before_cutoff = arrived_before(cutoff)
    if FACT not in store:
        scorer.refresh(
            store, incremental.append_history(store, readings.filter(is_before_cutoff))
        )
        store.snapshot(FACT, "first_fact")
        store.publish()
    scorer.refresh(
        store, incremental.append_history(store, readings.filter(~is_before_cutoff))
    )
    store.publish()
    previous_flags = store.read("first_fact").selectExpr(
        "leg_id", "spoilage_risk_flag AS previous_risk_flag"
    )
    joined = store.read(FACT).join(previous_flags, "leg_id", "left")
    return joined.selectExpr(
        "*", "spoilage_risk_flag IS DISTINCT FROM previous_risk_flag AS verdict_changed"
    )
