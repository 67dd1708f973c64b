"""The 69 data quality checks run on every build: 33 on the raw tables, 31 on model columns and five assertions."""

from pyspark.sql import DataFrame

from thermoline.operators import checks
from thermoline.operators.check_suite import Check, run_checks
from thermoline.operators.cleaning import build_leg_timelines
from thermoline.operators.events import EVENT_TYPES
from thermoline.operators.ordered_groups import OrderedGroups
from thermoline.operators.relational import Tables
from thermoline.plans.models import FACT, LAYERS, ROW_COUNT_SOURCES
from thermoline.rules import DEFAULT_RULES, Rules
from thermoline.schemas import RAW_TABLES, get_key_column

# Accepted values for categorical source columns.
FUEL_TYPES = ("diesel", "biodiesel", "electric", "jet_fuel", "marine_diesel")
TRANSPORT_MODES = ("truck", "rail", "air", "sea")
TEMPERATURE_UNITS = ("C", "F")


def _primary_key_checks(table: str, column: str) -> list[Check]:
    return [Check("unique", table, column), Check("not_null", table, column)]


def _not_null_checks(table: str, *columns: str) -> list[Check]:
    return [Check("not_null", table, column) for column in columns]


def _foreign_key_checks(table: str, **parents: str) -> list[Check]:
    return [
        Check("relationship", table, column, parent=parent)
        for column, parent in parents.items()
    ]


# A shipment's product and route are nullable; nulls map to the dimension's unknown member.
RAW_CHECKS = (
    *(
        check
        for table in RAW_TABLES
        for check in _primary_key_checks(table, get_key_column(table))
    ),
    *_not_null_checks("products", "safe_temp_min_c", "safe_temp_max_c"),
    *_not_null_checks("shipments", "carrier_id"),
    *_not_null_checks("shipment_legs", "shipment_id", "device_id"),
    *_not_null_checks("sensor_readings", "leg_id"),
    *_not_null_checks("shipment_events", "shipment_id", "leg_id"),
    Check("accepted_values", "carriers", "fuel_type", allowed=FUEL_TYPES),
    Check("accepted_values", "routes", "transport_mode", allowed=TRANSPORT_MODES),
    Check(
        "accepted_values",
        "sensor_readings",
        "temperature_unit",
        allowed=TEMPERATURE_UNITS,
    ),
    Check("accepted_values", "shipment_events", "event_type", allowed=EVENT_TYPES),
    *_foreign_key_checks(
        "shipments", product_id="products", route_id="routes", carrier_id="carriers"
    ),
    *_foreign_key_checks("shipment_legs", shipment_id="shipments"),
    *_foreign_key_checks("sensor_readings", leg_id="shipment_legs"),
    *_foreign_key_checks(
        "shipment_events", shipment_id="shipments", leg_id="shipment_legs"
    ),
)

MODEL_CHECKS = (
    *_primary_key_checks("dedup_readings", "reading_id"),
    *_primary_key_checks("normalize_units", "reading_id"),
    *_primary_key_checks("device_drift", "device_id"),
    *_primary_key_checks("flag_readings", "reading_id"),
    *_primary_key_checks("sequence_events", "event_id"),
    *_primary_key_checks("dim_product", "product_id"),
    *_primary_key_checks("dim_route", "route_id"),
    *_primary_key_checks("dim_carrier", "carrier_id"),
    *_primary_key_checks("dim_date", "date_day"),
    *_primary_key_checks(FACT, "leg_id"),
    *_not_null_checks("normalize_units", "temperature_value_c"),
    *_not_null_checks("device_drift", "is_drift_flagged"),
    *_not_null_checks("flag_readings", "is_drift_flagged"),
    *_not_null_checks("sequence_events", "event_sequence"),
    *_not_null_checks(
        FACT,
        "has_cold_chain_break",
        "has_missing_metadata",
        "has_drift_affected_readings",
    ),
    *_foreign_key_checks(
        FACT,
        shipment_id="shipments",
        product_id="dim_product",
        route_id="dim_route",
        carrier_id="dim_carrier",
    ),
)


def build_assertions(
    rules: Rules = DEFAULT_RULES, deduped: OrderedGroups | None = None
) -> list[Check]:
    """Build the checks that validate the output of the cleaning and scoring steps."""

    def check_reading_spacing(tables: Tables) -> DataFrame:
        timelines = deduped or build_leg_timelines(
            tables["dedup_readings"], sized_by=tables["sensor_readings"]
        )
        return checks.check_reading_spacing(timelines, rules)

    def check_unit_conversion(tables: Tables) -> DataFrame:
        return checks.check_unit_conversion(tables["normalize_units"])

    def check_row_parity(tables: Tables) -> DataFrame:
        return checks.check_row_parity(
            tables["shipment_events"], tables["sequence_events"]
        )

    def check_unscoreable_legs(tables: Tables) -> DataFrame:
        return checks.check_unscoreable_legs(tables[FACT], tables["flag_readings"])

    def check_metadata_resolution(tables: Tables) -> DataFrame:
        return checks.check_metadata_resolution(tables[FACT])

    return [
        Check("reading_spacing", "dedup_readings", violations=check_reading_spacing),
        Check("unit_conversion", "normalize_units", violations=check_unit_conversion),
        Check("row_parity", "sequence_events", violations=check_row_parity),
        Check("unscoreable_legs", FACT, violations=check_unscoreable_legs),
        Check("metadata_resolution", FACT, violations=check_metadata_resolution),
    ]


def quality_report(
    tables: Tables,
    rules: Rules = DEFAULT_RULES,
    layer: str | None = None,
    deduped: OrderedGroups | None = None,
) -> DataFrame:
    """Run all checks, or only those for `layer`, against the models in `tables`.

    Pass the timelines underlying 'dedup_readings' as `deduped` to avoid another shuffle by leg.
    """
    suite = [*RAW_CHECKS, *MODEL_CHECKS, *build_assertions(rules, deduped)]
    return run_checks(
        [check for check in suite if layer is None or check.table in LAYERS[layer]],
        tables,
        ROW_COUNT_SOURCES,
    )
