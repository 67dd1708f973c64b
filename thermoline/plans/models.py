"""The model DAG, from the raw tables to the star schema."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from thermoline.operators import (
    cleaning,
    dimensions,
    drift,
    events,
    excursions,
    scoring,
)
from thermoline.operators.ordered_groups import OrderedGroups
from thermoline.operators.relational import Tables
from thermoline.rules import DEFAULT_RULES, Rules
from thermoline.schemas import RAW_TABLES
from thermoline.sources.raw import Sources
from thermoline.sources.scratch import materialize

FACT = "shipment_conditions"
FACT_SOURCES = ("sensor_readings", "shipment_legs", "shipments", "products", "carriers")
# Maps a model to a wider model with the same rows, which can be used instead for checks and row counts.
ROW_COUNT_SOURCES = {
    "dedup_readings": "flag_readings",
    "normalize_units": "flag_readings",
}
LAYERS = {
    "bronze": RAW_TABLES,
    "silver": (
        "dedup_readings",
        "normalize_units",
        "device_drift",
        "flag_readings",
        "sequence_events",
    ),
    "gold": ("dim_product", "dim_route", "dim_carrier", "dim_date", FACT),
}


class Models:
    """Exposes each model as a DataFrame, built on first access and shared with downstream models.

    Most are lazy. On first access, readings and events are sampled for skewed keys and the leg totals are materialized.
    """

    def __init__(self, raw: Tables, rules: Rules = DEFAULT_RULES):
        self.raw = raw
        self.rules = rules

    @classmethod
    def at(cls, spark: SparkSession, root: str, rules: Rules = DEFAULT_RULES) -> Models:
        """Create the models from the raw tables under `root`."""
        return cls(Sources(spark, root), rules)

    def layer(self, layer: str) -> dict[str, DataFrame]:
        """Return the models in the 'bronze', 'silver' or 'gold' layer, keyed by name."""
        return {name: self.named(name) for name in LAYERS[layer]}

    def named(self, name: str) -> DataFrame:
        """Return a model from any layer by name, using a plan that does not materialize the readings."""
        if name == "flag_readings":
            return self._flagged_view
        return self.raw[name] if name in RAW_TABLES else getattr(self, name)

    @contextmanager
    def cleaning_once(self) -> Iterator[None]:
        """Persist the deduplicated readings, partitioned by leg, while a job both scores and validates them."""
        with self.deduped.persisted():
            yield

    def store_verdicts(self) -> None:
        """Materialize device drift status once for reuse in leg scoring, reading flags and quality checks."""
        self.scored_drift = materialize(self.scored_drift)

    # Intermediate steps

    @cached_property
    def timelines(self) -> OrderedGroups:
        return cleaning.build_leg_timelines(self.raw["sensor_readings"])

    @cached_property
    def deduped(self) -> OrderedGroups:
        return cleaning.drop_duplicates(self.timelines, self.rules)

    @cached_property
    def deduped_on_legs(self) -> OrderedGroups:
        """`deduped` for steps that need a leg. Reuses it if already built, else drops null leg ids before sorting."""
        if "deduped" in vars(self):
            return self.deduped
        timelines = cleaning.build_leg_timelines(
            self.raw["sensor_readings"].filter("leg_id IS NOT NULL")
        )
        return cleaning.drop_duplicates(timelines, self.rules)

    @cached_property
    def leg_context(self) -> DataFrame:
        return scoring.leg_context(self.raw["shipment_legs"], self.raw["shipments"])

    @cached_property
    def leg_ranges(self) -> DataFrame:
        return scoring.leg_ranges(
            self.raw["shipment_legs"], self.raw["shipments"], self.raw["products"]
        )

    @cached_property
    def measured(self) -> OrderedGroups:
        """Cleaned readings for known legs, with metrics relative to their safe range."""
        return scoring.compute_reading_metrics(self.deduped_on_legs, self.leg_ranges)

    @cached_property
    def intervals(self) -> OrderedGroups:
        """`measured`, with each reading's interval duration in minutes."""
        return scoring.reading_intervals(self.deduped_on_legs, self.leg_ranges)

    @cached_property
    def placed_intervals(self) -> OrderedGroups:
        """`intervals`, with each reading's position within its leg (`place`) computed from the same sort."""
        return scoring.reading_intervals(
            excursions.with_reading_positions(self.deduped_on_legs), self.leg_ranges
        )

    @cached_property
    def device_leg_totals(self) -> DataFrame:
        return materialize(scoring.device_leg_totals(self.intervals.rows()))

    @cached_property
    def scored_drift(self) -> DataFrame:
        return drift.device_drift(self.device_leg_totals, self.rules)

    @cached_property
    def midpoint_offsets(self) -> DataFrame:
        return drift.midpoint_offsets(self.measured.rows())

    @cached_property
    def leg_excursions(self) -> DataFrame:
        return scoring.leg_excursions(self.device_leg_totals, self.scored_drift)

    # Silver

    @cached_property
    def dedup_readings(self) -> DataFrame:
        return self.deduped.rows()

    @cached_property
    def normalize_units(self) -> DataFrame:
        return cleaning.normalize_units(self.dedup_readings)

    @cached_property
    def device_drift(self) -> DataFrame:
        """Drift status per device. Reuses the leg totals if materialized, else is computed without intervals."""
        if "device_leg_totals" in vars(self):
            return self.scored_drift
        return drift.device_drift(
            drift.aggregate_offsets_per_leg(self.measured.rows()), self.rules
        )

    @cached_property
    def flag_readings(self) -> DataFrame:
        """Readings with drift flags. Materializes them so one cleaning pass feeds drift detection and the output."""
        reading_metrics = scoring.compute_reading_metrics(
            self.deduped, self.leg_ranges, "left"
        ).rows()
        return drift.compute_and_flag_drift(
            reading_metrics, self.normalize_units.columns, self.rules
        )

    @cached_property
    def _flagged_view(self) -> DataFrame:
        return drift.flag_drifted(self.normalize_units, self.device_drift)

    @cached_property
    def sequence_events(self) -> DataFrame:
        return events.sequence_events(self.raw["shipment_events"])

    # Gold

    @cached_property
    def dim_product(self) -> DataFrame:
        return dimensions.dim_product(self.raw["products"])

    @cached_property
    def dim_route(self) -> DataFrame:
        return dimensions.dim_route(self.raw["routes"])

    @cached_property
    def dim_carrier(self) -> DataFrame:
        return dimensions.dim_carrier(self.raw["carriers"])

    @cached_property
    def dim_date(self) -> DataFrame:
        return dimensions.dim_date(self.raw["shipments"], self.raw["shipment_legs"])

    @cached_property
    def shipment_conditions(self) -> DataFrame:
        return scoring.shipment_conditions(
            self.leg_context, self.leg_excursions, self.raw["carriers"], self.rules
        )
