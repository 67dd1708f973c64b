"""Run a job on temperature-controlled shipment data. The exit status is 1 if data checks fail."""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from thermoline.operators.staging import stage_table
from thermoline.plans import build, csv_load, daily, incremental
from thermoline.plans.dashboard import refresh_dashboard
from thermoline.plans.landing import read_new_files
from thermoline.plans.models import FACT_SOURCES
from thermoline.plans.quarantine import quarantine
from thermoline.queries import catalog
from thermoline.queries.builds import publish_catalog
from thermoline.rules import DEFAULT_RULES, Rules
from thermoline.session import create_session
from thermoline.sources.csv_files import export_csv, list_superseded_exports
from thermoline.sources.raw import Sources
from thermoline.sources.store import TableStore
from thermoline.streaming.jobs import JOBS

_MAX_DISPLAY_ROWS = 100

Options = argparse.Namespace


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run the command in `argv`, write its report or show the start of it, and return the exit status."""
    logging.basicConfig(format="%(levelname)s %(message)s")
    options = _build_parser().parse_args(argv)
    result = options.run(spark or create_session(options.master), options)
    outcome = (
        result
        if isinstance(result, build.Outcome)
        else build.Outcome(result, failed_checks=0)
    )
    if options.output:
        outcome.report.write.parquet(options.output)
    elif outcome.report is not None:
        outcome.report.show(_MAX_DISPLAY_ROWS, truncate=60)
    return 1 if outcome.failed_checks else 0


def _ingest(spark: SparkSession, options: Options) -> DataFrame:
    """Load the seven CSV sources into raw tables."""
    load = (
        csv_load.ingest_csv_detecting_types
        if options.detect_types
        else csv_load.ingest_csv
    )
    return load(spark, options.source, options.destination)


def _export(spark: SparkSession, options: Options) -> None:
    """Export the raw tables as CSV, and print the folder that holds them."""
    print(
        export_csv(
            spark, Sources(spark, options.source).verified(), options.destination
        )
    )


def _quarantine(spark: SparkSession, options: Options) -> DataFrame:
    """Split the raw tables into rows that pass the checks and rows set aside."""
    set_aside = quarantine(
        spark, Sources(spark, options.source).verified(), options.destination
    )
    return (
        set_aside.groupBy("table_name", "reason")
        .count()
        .orderBy("table_name", "reason")
    )


def _build(spark: SparkSession, options: Options) -> build.Outcome:
    """Build, check and publish all models, whatever the checks say."""
    return build.build_star_schema(
        spark,
        options.source,
        options.destination,
        _get_target(options),
        _rules(options),
    )


def _check(spark: SparkSession, options: Options) -> build.Outcome:
    """Build and check all models in throwaway namespaces."""
    return build.check_in_isolation(
        spark, options.source, _get_target(options), _rules(options)
    )


def _sql(spark: SparkSession, options: Options) -> DataFrame:
    """Run a statement on the models of an earlier build, named like gold_dim_route."""
    build.register_models(
        spark,
        options.source,
        options.destination,
        _get_target(options),
        statement=options.statement,
    )
    return spark.sql(options.statement)


def _catalog(spark: SparkSession, options: Options) -> DataFrame:
    """Replace the gold tables, and give them lasting catalog names such as gold.shipment_conditions."""
    return publish_catalog(
        spark, options.source, options.destination, options.target, options.base
    )


def _publish(spark: SparkSession, options: Options) -> build.Outcome:
    """Build the gold tables, and publish them only if every check passes."""
    return build.publish_if_clean(
        spark, options.source, options.destination, _rules(options)
    )


def _daily(spark: SparkSession, options: Options) -> DataFrame:
    """Merge a landed batch, rebuild everything and summarise the changes."""
    if options.landing:
        lines = read_new_files(TableStore(spark, options.destination), options.landing)
    else:
        lines = Sources(spark, options.source)["landing_lines"]
    summary = daily.run_daily_batch(
        spark, options.source, lines, options.destination, _rules(options)
    )
    return summary.orderBy(summary.section == "new_risk", "section", "item")


def _refresh(spark: SparkSession, options: Options) -> None:
    """Update a stored fact table with the readings that it has not seen, and with changed legs or rules."""
    raw = Sources(spark, options.source).verified(FACT_SOURCES)
    store = TableStore(spark, options.destination)
    if options.readings:
        raw["sensor_readings"] = stage_table(
            spark.read.parquet(options.readings), "sensor_readings"
        )
    incremental.Scores(raw, _rules(options)).refresh(
        store, incremental.append_history(store, raw["sensor_readings"])
    )
    store.publish()


def _dashboard(spark: SparkSession, options: Options) -> DataFrame:
    """Refresh the report tables from the gold tables stored in the source."""
    return refresh_dashboard(
        TableStore(spark, options.source), TableStore(spark, options.destination)
    )


def _stream(spark: SparkSession, options: Options) -> None:
    """Run a streaming job, until it has caught up or else at an interval."""
    job = JOBS[options.job](spark, options.source)
    if options.every:
        job.start(options.destination, options.every).awaitTermination()
    else:
        job.catch_up(options.destination)


def _query(spark: SparkSession, options: Options) -> DataFrame:
    """Run a ready-made query."""
    return catalog()[options.name](spark, options.source)


def _superseded(spark: SparkSession, options: Options) -> None:
    """Print the folders that a store, or the destination of exports, no longer uses."""
    for folder in TableStore(
        spark, options.source
    ).superseded_folders() + list_superseded_exports(spark, options.source):
        print(folder)


def _get_target(options: Options) -> build.Target:
    return build.Target(options.target, options.base)


def _rules(options: Options) -> Rules:
    return Rules(
        risk_threshold_minutes=options.threshold_minutes,
        unknown_range_unscoreable=options.strict_range,
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="thermoline", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default the one that spark-submit names"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable, stores: bool = True, scores: bool = False, target: str = ""
    ) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, description=run.__doc__
        )
        sub.set_defaults(run=run, output=None)
        sub.add_argument("source", help="folder to read")
        if stores:
            sub.add_argument("destination", help="folder of the stored tables")
        if scores:
            sub.add_argument(
                "--threshold-minutes",
                type=int,
                default=DEFAULT_RULES.risk_threshold_minutes,
            )
            sub.add_argument(
                "--strict-range",
                action="store_true",
                help="give no verdict without a known safe range",
            )
        if target:
            sub.add_argument("--target", default=target)
            sub.add_argument(
                "--base",
                required=target != build.MAIN_TARGET,
                help="namespace prefix, except for dev",
            )
        return sub

    command(_ingest).add_argument(
        "--detect-types", action="store_true", help="do without the declared schemas"
    )
    command(_export)
    command(_quarantine)
    command(_build, scores=True, target=build.MAIN_TARGET)
    command(_check, stores=False, scores=True, target="ci")
    sql = command(_sql, target=build.MAIN_TARGET)
    sql.add_argument("statement")
    command(_catalog, target=build.MAIN_TARGET)
    command(_publish, scores=True)
    command(_daily, scores=True).add_argument(
        "--landing", help="folder of <day>/<table>.csv files"
    )
    command(_refresh, scores=True).add_argument(
        "--readings", help="Parquet path of the new readings"
    )
    command(_dashboard)
    stream = command(_stream)
    stream.add_argument("job", choices=JOBS)
    stream.add_argument("--every", help="interval between batches, such as '1 minute'")
    query = command(_query, stores=False)
    query.add_argument(
        "name", choices=sorted(catalog()), metavar="name", help="one of: %(choices)s"
    )
    for sub in (sql, query):
        sub.add_argument("--output", help="new Parquet folder for the whole result")
    command(_superseded, stores=False)
    return parser
