"""Incremental updates of device drift status and the fact table, with support for out-of-order readings.

A late-arriving reading can displace an existing one or shorten its interval, so each leg affected by a batch is
recomputed from its full reading history. The resulting deltas are applied to the per-device totals. If a device's drift
flag changes, its other legs are rescored from their stored totals without rescanning their readings.

Scoring inputs from the other raw tables are stored per leg. If those tables or the rules have changed since the last
refresh, the affected legs are also recomputed, so the result always matches a full rebuild.

These steps only stage changes in a `TableStore`; the caller publishes it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoline.operators import cleaning, drift, scoring
from thermoline.operators.relational import (
    Tables,
    filter_by_keys,
    join_aggregate,
    join_null_safe,
    union_all,
)
from thermoline.plans.models import FACT
from thermoline.rules import DEFAULT_RULES, Rules
from thermoline.sources.files import get_source_fingerprint
from thermoline.sources.partitioned import Partitioned
from thermoline.sources.scratch import materialize
from thermoline.sources.store import TableStore

READING_HISTORY = "reading_history"
LEG_INPUTS = "leg_inputs"
DEVICE_DRIFT = "device_drift"

_HISTORY = Partitioned(READING_HISTORY, "day", ("leg_id",))
_LEG_DAYS = Partitioned("leg_days", "day", ("leg_id",))
_TOTALS = Partitioned("device_leg_totals", "ship_date", ("leg_id",))
_DRIFT_STATUS = Partitioned(DEVICE_DRIFT, "device_id", ("device_id",))
_FACT = Partitioned(FACT, "ship_date", ("leg_id",))
_DRIFT_TOTAL_COLUMNS = ("legs_observed", "offset_readings", "offset_millionths")


def append_history(
    store: TableStore, readings: DataFrame, skip_known: bool = True
) -> DataFrame:
    """Append `readings` to the history and return all readings for the affected legs.

    `skip_known` drops reading ids loaded by an earlier batch, which makes redelivery idempotent. Callers that never
    replay a batch can disable it, in which case duplicates are appended regardless of the batch they arrive in.
    """
    readings = readings.filter("leg_id IS NOT NULL")
    existing = readings.limit(0)
    if READING_HISTORY in store:
        existing = _read_leg_history(store, readings)
        if skip_known:
            readings = join_aggregate(
                readings,
                existing.select("reading_id").distinct(),
                "reading_id",
                "left_anti",
            )
    appended = _HISTORY.append(
        store, readings.withColumn("day", F.to_date("reading_ts"))
    )
    _LEG_DAYS.append(store, appended.select("leg_id", "day").distinct())
    return appended.drop("day").unionByName(existing)


class Scores:
    """Refreshes the stored drift status and, if `with_fact` is set, the fact table against the current `raw` tables."""

    def __init__(
        self, raw: Tables, rules: Rules = DEFAULT_RULES, with_fact: bool = True
    ):
        self._rules, self._with_fact = rules, with_fact
        legs_with_ranges = scoring.join_safe_ranges(
            raw["shipment_legs"], raw["shipments"], raw["products"]
        )
        inputs = (
            scoring.with_leg_emissions(legs_with_ranges, raw["carriers"])
            if with_fact
            else legs_with_ranges
        )
        self._inputs = inputs.withColumn("rules", F.lit(repr(rules)))
        self._version = f"{get_source_fingerprint(inputs)} {rules}"

    def refresh(self, store: TableStore, readings: DataFrame) -> None:
        """Update the store from the `readings` returned by `append_history`. The first call scores every leg."""
        legs, previous_legs, readings = self._outdated_legs(store, readings)
        intervals = scoring.reading_intervals(
            cleaning.drop_duplicates(
                cleaning.build_leg_timelines(readings), self._rules
            ),
            legs.select(*scoring.RANGE_COLUMNS, "ship_date"),
        )
        totals = scoring.device_leg_totals(
            intervals.rows(), F.expr("max(ship_date) AS ship_date")
        )
        if _TOTALS.name not in store:
            totals = _TOTALS.upsert(store, totals)
            drift_status = _DRIFT_STATUS.upsert(
                store, self._judge(_compute_drift_deltas(totals, 1))
            )
            if self._with_fact:
                _FACT.upsert(store, self._score(legs, totals, drift_status))
            return

        previous_totals = filter_by_keys(
            _TOTALS.around(store, previous_legs), previous_legs, "leg_id"
        )
        totals = _TOTALS.upsert(store, totals, withdraw=previous_legs)
        changed_devices = self._revise_verdicts(
            store,
            _compute_drift_deltas(totals, 1).union(
                _compute_drift_deltas(previous_totals, -1)
            ),
        )
        if self._with_fact:
            if not changed_devices.isEmpty():
                affected_leg_ids = filter_by_keys(
                    store.read(_TOTALS.name), changed_devices, "device_id"
                ).select("leg_id")
                legs = materialize(
                    filter_by_keys(
                        store.read(LEG_INPUTS),
                        affected_leg_ids.union(legs.select("leg_id")),
                        "leg_id",
                    )
                )
                totals = filter_by_keys(_TOTALS.around(store, legs), legs, "leg_id")
            _FACT.upsert(
                store,
                self._score(legs, totals, _DRIFT_STATUS.around(store, totals)),
                withdraw=previous_legs,
            )

    def _outdated_legs(
        self, store: TableStore, readings: DataFrame
    ) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return the current inputs, previously stored inputs and all readings for the legs to recompute."""
        if store.notes.get(LEG_INPUTS) == self._version:
            legs = materialize(
                filter_by_keys(store.read(LEG_INPUTS), readings, "leg_id")
            )
            return legs, legs, readings
        previous = store.read(LEG_INPUTS) if LEG_INPUTS in store else None
        current = store.replace(LEG_INPUTS, self._inputs.sortWithinPartitions("leg_id"))
        store.notes[LEG_INPUTS] = self._version
        if previous is None:
            return current, current, readings
        changes = (current.exceptAll(previous), previous.exceptAll(current), readings)
        leg_ids = materialize(
            union_all(df.select("leg_id") for df in changes).distinct()
        )
        legs, previous_legs = (
            materialize(filter_by_keys(inputs, leg_ids, "leg_id"))
            for inputs in (current, previous)
        )
        return legs, previous_legs, _read_leg_history(store, leg_ids)

    def _revise_verdicts(self, store: TableStore, deltas: DataFrame) -> DataFrame:
        """Apply `deltas` to the stored drift totals and return the devices whose drift flag changed."""
        devices = deltas.select("device_id").distinct()
        before = materialize(
            join_null_safe(_DRIFT_STATUS.around(store, deltas), devices, ["device_id"])
        )
        after = _DRIFT_STATUS.upsert(
            store,
            self._judge(deltas.union(before.select(*deltas.columns))),
            withdraw=before,
        )
        flagged = before.union(after).filter("is_drift_flagged")
        return flagged.groupBy("device_id").count().filter("count = 1")

    def _judge(self, subtotals: DataFrame) -> DataFrame:
        totals = subtotals.groupBy("device_id").agg(
            *(F.expr(f"sum({name}) AS {name}") for name in _DRIFT_TOTAL_COLUMNS)
        )
        return totals.filter("legs_observed > 0").withColumns(
            drift.drift_status_columns(self._rules)
        )

    def _score(
        self, legs: DataFrame, totals: DataFrame, drift_status: DataFrame
    ) -> DataFrame:
        return scoring.score_legs(
            legs, scoring.leg_excursions(totals, drift_status), self._rules
        )


def _read_leg_history(store: TableStore, legs: DataFrame) -> DataFrame:
    """Read all stored readings for `legs`, using the leg-to-day index for partition pruning."""
    days = filter_by_keys(store.read(_LEG_DAYS.name), legs, "leg_id")
    return materialize(
        filter_by_keys(_HISTORY.around(store, days), legs, "leg_id").drop("day")
    )


def _compute_drift_deltas(totals: DataFrame, sign: int) -> DataFrame:
    """Convert totals per device and leg to deltas for the device drift totals. `sign` is 1 to add or -1 to retract."""
    eligible = totals.filter("has_listed_product").withColumn("legs_observed", F.lit(1))
    return eligible.selectExpr(
        "device_id", *(f"{sign} * {name} AS {name}" for name in _DRIFT_TOTAL_COLUMNS)
    )
