"""Build, validate and publish the star schema."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoline.operators.profiling import profile_volumes
from thermoline.operators.relational import Tables, create_literal_df, union_all
from thermoline.plans.models import LAYERS, ROW_COUNT_SOURCES, Models
from thermoline.plans.quality import quality_report
from thermoline.rules import DEFAULT_RULES, Rules
from thermoline.session import run_concurrently
from thermoline.sources.raw import Sources
from thermoline.sources.scratch import materialize, scratch_path, scratch_scope
from thermoline.sources.store import TableStore

log = logging.getLogger(__name__)

CHECK_RESULTS = "check_results"
MAIN_TARGET = "dev"


@dataclass(frozen=True)
class Target:
    """A build's target environment. The main target uses unprefixed layer names; others prefix them with `base`.

    A namespace is both the prefix of a layer's view names, as in `silver_device_drift`, and its table directory.
    """

    name: str = MAIN_TARGET
    base: str | None = None

    def __post_init__(self):
        if self.name != MAIN_TARGET and not (self.base or "").isidentifier():
            raise ValueError(
                f"Target {self.name} needs a base name made of letters, digits and underscores."
            )

    def namespace(self, layer: str | None = None) -> str | None:
        if layer is None:
            return self.base
        return (
            layer.strip()
            if self.name == MAIN_TARGET
            else f"{self.base}_{layer.strip()}"
        )

    def sql_name(self, layer: str, model: str) -> str:
        return f"{self.namespace(layer)}_{model}"


@dataclass(frozen=True)
class Outcome:
    """A job's report and its number of failed data quality checks."""

    report: DataFrame
    failed_checks: int


def publish_views(models: Tables, layer: str, target: Target = Target()) -> None:
    """Register a layer's models as temporary views without materializing them."""
    for name, df in models.items():
        df.createOrReplaceTempView(target.sql_name(layer, name))


def get_layer_store(
    spark: SparkSession, destination: str, layer: str, target: Target = Target()
) -> TableStore:
    """Return the table store for a layer."""
    return TableStore(spark, f"{destination}/{target.namespace(layer)}")


def publish_tables(
    spark: SparkSession,
    source: str,
    destination: str,
    target: Target = Target(),
    rules: Rules = DEFAULT_RULES,
) -> TableStore:
    """Replace the five gold tables without running quality checks, register their views, and return their store."""
    store = get_layer_store(spark, destination, "gold", target)
    tables = store.replace_all(
        Models(Sources(spark, source).verified(), rules).layer("gold")
    )
    store.publish()
    publish_views(tables, "gold", target)
    return store


def register_models(
    spark: SparkSession,
    source: str,
    destination: str,
    target: Target = Target(),
    rules: Rules = DEFAULT_RULES,
    statement: str | None = None,
) -> None:
    """Register an earlier build's models as temporary views, limited to those referenced in `statement` if given.

    Planning a silver model reads its source, so skipping unreferenced models avoids unnecessary reads.
    """
    models = Models.at(spark, source, rules)
    gold_store = get_layer_store(spark, destination, "gold", target)
    for layer, names in LAYERS.items():
        selected = [
            name
            for name in names
            if not statement
            or target.sql_name(layer, name).lower() in statement.lower()
        ]
        load_model = gold_store.read if layer == "gold" else models.named
        publish_views({name: load_model(name) for name in selected}, layer, target)


def describe_published(
    spark: SparkSession, layers: list[str], target: Target = Target()
) -> DataFrame:
    """Report the materialization type, row count and column count of each model in `layers`.

    Counts come from the registered views. Models that share the same rows reuse a single row count.
    """
    model_layers = {model: layer for layer in layers for model in LAYERS[layer]}
    tables = {
        model: spark.table(target.sql_name(layer, model))
        for model, layer in model_layers.items()
    }
    volumes = profile_volumes(
        {model: df for model, df in tables.items() if model not in ROW_COUNT_SOURCES}
    )
    row_counts = {row.table_name: row.n_rows for row in volumes.collect()}
    kinds = {"bronze": "view", "silver": "view", "gold": "table"}
    return create_literal_df(
        spark,
        [
            (
                layer,
                model,
                kinds[layer],
                row_counts[ROW_COUNT_SOURCES.get(model, model)],
                len(tables[model].columns),
            )
            for model, layer in model_layers.items()
        ],
        "layer string, model string, kind string, n_rows bigint, n_columns bigint",
    )


def rebuild(store: TableStore, raw: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Write the gold tables and check results for `raw` to `store` without publishing, and return the check results."""
    # Materializing the cleaned readings prevents column pruning, so drop this column that no check or gold table reads.
    models = Models(
        {**raw, "sensor_readings": raw["sensor_readings"].drop("ingested_at")}, rules
    )
    with scratch_scope(store.spark), models.cleaning_once():
        return _write_and_check(store, models)


def build_star_schema(
    spark: SparkSession,
    source: str,
    destination: str,
    target: Target = Target(),
    rules: Rules = DEFAULT_RULES,
) -> Outcome:
    """Publish all 17 models even if checks fail, and report their sizes. Failed checks are logged and stored."""
    models = Models(Sources(spark, source).verified(), rules)
    with models.cleaning_once():
        results = _build_layers(
            models, get_layer_store(spark, destination, "gold", target), target
        )
        return Outcome(
            describe_published(spark, list(LAYERS), target), _log_failures(results)
        )


def check_in_isolation(
    spark: SparkSession, source: str, target: Target, rules: Rules = DEFAULT_RULES
) -> Outcome:
    """Build and validate all models in the target's isolated namespaces, clean up, and report results per layer."""
    if target.name == MAIN_TARGET:
        raise ValueError(
            f"A trial build would drop the namespaces of {MAIN_TARGET}; choose another target."
        )
    with scratch_scope(spark):
        try:
            models = Models(Sources(spark, source).verified(), rules)
            with models.cleaning_once():
                results = _build_layers(
                    models,
                    get_layer_store(
                        spark, scratch_path(spark, "trial"), "gold", target
                    ),
                    target,
                )
            failed_checks = _log_failures(results)
            result_rows = results.collect()
        finally:
            for layer, names in LAYERS.items():
                for name in names:
                    spark.catalog.dropTempView(target.sql_name(layer, name))
    report_rows = []
    for layer, names in LAYERS.items():
        failure_counts = [
            row.failures for row in result_rows if row.table_name in names
        ]
        counts = (
            len(names),
            len(failure_counts),
            sum(map(bool, failure_counts)),
            sum(failure_counts),
        )
        report_rows.append(
            (layer, target.namespace(layer), *counts, failed_checks == 0)
        )
    schema = "layer string, namespace string, models bigint, checks bigint, failed_checks bigint, failures bigint"
    return Outcome(
        create_literal_df(spark, report_rows, f"{schema}, accepted boolean"),
        failed_checks,
    )


def publish_if_clean(
    spark: SparkSession, source: str, destination: str, rules: Rules = DEFAULT_RULES
) -> Outcome:
    """Run write-audit-publish: stage the gold tables and publish all five only if every check passes."""
    return promote_candidate(
        build_candidate(spark, source, destination, rules), destination
    )


def build_candidate(
    spark: SparkSession, source: str, destination: str, rules: Rules = DEFAULT_RULES
) -> TableStore:
    """Stage and validate the gold tables. Nothing is published, so multiple builds can run concurrently."""
    candidate = get_layer_store(spark, destination, "gold")
    rebuild(candidate, Sources(spark, source).verified(), rules)
    return candidate


def promote_candidate(candidate: TableStore, destination: str) -> Outcome:
    """Replace the five currently published gold tables with those from `build_candidate` if every check passed.

    Every attempt appends its check results to the `audit` layer. The report compares candidate and live row counts.
    """
    spark = candidate.spark
    results = candidate.read(CHECK_RESULTS)
    gold_store = get_layer_store(spark, destination, "gold")
    gold_store.adopt(candidate, [*LAYERS["gold"], CHECK_RESULTS])
    audit_store = get_layer_store(spark, destination, "audit")
    attempt = audit_store.notes.get("attempts", 0) + 1
    audit_store.append(CHECK_RESULTS, results.withColumn("attempt", F.lit(attempt)))
    audit_store.publish(attempts=attempt)
    failed_checks = _log_failures(results)
    if not failed_checks:
        gold_store.publish()
    staged = _gold_row_counts(gold_store)
    live = _gold_row_counts(get_layer_store(spark, destination, "gold"))
    report = create_literal_df(
        spark,
        [
            (attempt, model, count, failed_checks, not failed_checks, live.get(model))
            for model, count in staged.items()
        ],
        "attempt bigint, model string, candidate_rows bigint, failed_checks bigint, published boolean, "
        "live_rows bigint",
    )
    return Outcome(report, failed_checks)


def read_gold_tables(store: TableStore) -> dict[str, DataFrame]:
    """Read the gold tables that exist in `store`, keyed by name."""
    return {name: store.read(name) for name in LAYERS["gold"] if name in store}


def _write_and_check(store: TableStore, models: Models) -> DataFrame:
    """Write the gold tables and check results, validating each layer concurrently with building the next."""
    spark = store.spark
    bronze = models.layer("bronze")

    def check_layer(layer: str, tables: Tables) -> DataFrame:
        return materialize(
            quality_report(
                tables,
                models.rules,
                layer,
                models.deduped if layer == "silver" else None,
            )
        )

    def check_derived_layers() -> list[DataFrame]:
        models.store_verdicts()
        gold = models.layer("gold")
        views = bronze | models.layer("silver")
        return run_concurrently(
            spark,
            lambda: check_layer("silver", views),
            lambda: check_layer("gold", views | store.replace_all(gold)),
        )

    raw_results, derived_results = run_concurrently(
        spark, lambda: check_layer("bronze", bronze), check_derived_layers
    )
    return store.replace(CHECK_RESULTS, union_all([raw_results, *derived_results]))


def _build_layers(models: Models, store: TableStore, target: Target) -> DataFrame:
    results = _write_and_check(store, models)
    store.publish()
    _register_layer_views(models, store, target)
    return results


def _register_layer_views(models: Models, gold: TableStore, target: Target) -> None:
    for layer in LAYERS:
        publish_views(
            read_gold_tables(gold) if layer == "gold" else models.layer(layer),
            layer,
            target,
        )


def _gold_row_counts(store: TableStore) -> dict[str, int]:
    tables = read_gold_tables(store)
    return (
        {row.table_name: row.n_rows for row in profile_volumes(tables).collect()}
        if tables
        else {}
    )


def _log_failures(results: DataFrame) -> int:
    failed_results = results.filter("NOT passed").collect()
    if failed_results:
        details = (
            f"{check} on {table}{f'.{column}' if column else ''} ({failure_count})"
            for check, table, column, failure_count, _ in failed_results
        )
        log.warning(
            "%d data checks failed: %s", len(failed_results), ", ".join(sorted(details))
        )
    return len(failed_results)
