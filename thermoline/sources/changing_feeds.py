"""Parsing of temperature feeds with schema drift between files.

Each file is parsed using its own header. Columns are matched by name regardless of position, and unrecognised ones
are preserved as extra fields. Each line's declared unit is validated against readings from the feed's other legs
over the same period.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoline.functions.csv_text import parse_csv_fields
from thermoline.functions.times import from_epoch_millis
from thermoline.operators.carrier_records import READING_STATUS, with_consigned_leg
from thermoline.operators.feed_units import SCALES, with_validated_unit
from thermoline.sources.scratch import materialize

# Multiplier that converts a raw value to degrees, keyed by the resolution in the temperature column's name.
RESOLUTIONS = {"": 1, "tenths": 0.1, "hundredths": 0.01}

# Header patterns for each canonical column, used when no alias exists. Matched against lowercase, '_'-separated names.
COLUMN_NAMES = {
    "named_leg": "leg_id",
    "consignment_ref": "(consignment|shipment)(_ref|_id)?",
    "stage_no": "stage(_no)?|leg_(no|sequence)",
    "logger_serial": "(device|logger|sensor)(_id|_serial)?",
    "measured_at": "reading_ts|measured_at|timestamp",
    "measured_epoch_ms": "(measured_)?epoch_(ms|s|seconds)",
    "temp_tenths": "temp(?:erature)?(?:_value)?(?:_(tenths|hundredths))?(?:_(c|f|k|celsius|fahrenheit|kelvin))?",
    "temp_scale": "(temp(erature)?_)?(unit|scale)",
}
# Smaller epoch values would predate March 1973 as milliseconds, so they are read as seconds regardless of the header.
_MIN_EPOCH_MILLIS = 10**11


def normalize_feed_lines(
    lines: DataFrame, aliases: DataFrame, legs: DataFrame, leg_ranges: DataFrame
) -> DataFrame:
    """Normalize feed lines to the sensor readings format, returning one row per non-header line.

    `lines` and `aliases` follow the `carrier_feed_lines` and `feed_columns` schemas, and `leg_ranges` holds each
    leg's safe range. `declared_value_c` is the temperature based on the declared unit; it differs from
    `temperature_value_c` only when `is_unit_inferred` is true. The status `unit_undecided` marks a value whose unit
    looks mislabelled but is left unchanged for lack of evidence. `extra_fields` holds the unrecognised columns as JSON.
    """
    records = materialize(
        with_consigned_leg(
            _parse_lines_by_header(lines, aliases), legs, "consigned_leg"
        )
        .withColumn("leg_id", F.coalesce("named_leg", "consigned_leg"))
        .join(
            leg_ranges.select("leg_id", "safe_temp_min_c", "safe_temp_max_c"),
            "leg_id",
            "left",
        )
    )
    return with_validated_unit(records).selectExpr(
        "line_id",
        "feed_id",
        "file_name",
        "line_no",
        "leg_id",
        "device_id",
        "reading_ts",
        "temperature_value_c",
        "declared_value_c",
        "is_unit_inferred",
        "extra_fields",
        f"CASE WHEN NOT is_readable THEN 'malformed' WHEN is_unit_undecided THEN 'unit_undecided'"
        f" ELSE {READING_STATUS} END AS status",
    )


def _parse_headers(lines: DataFrame, aliases: DataFrame) -> DataFrame:
    """Parse each file's header into a column layout.

    The layout holds the column count (`width`), the index of each recognised column (`<column>_at`), a name-to-index
    map of the remaining columns (`extras`), and the temperature resolution (`step`) and unit (`named_scale`).
    If several header names map to the same column, the first is used. If no temperature column is found and exactly
    one column is unrecognised, that column is used as the temperature and its resolution must be inferred.
    """
    temp_regex = f"'^{COLUMN_NAMES['temp_tenths']}$'"
    role_cases = " ".join(
        f"WHEN tidy RLIKE '^({pattern})$' THEN '{name}'"
        for name, pattern in COLUMN_NAMES.items()
    )
    step_cases = " ".join(
        f"WHEN '{resolution}' THEN {step}D" for resolution, step in RESOLUTIONS.items()
    )
    alias_lookup = aliases.groupBy(F.expr("lower(trim(header_name)) AS name")).agg(
        F.expr("min(struct(column_name, factor)) AS listed")
    )
    header_columns = (
        lines.filter("line_no = 1")
        .groupBy("feed_id", "file_name")
        .agg(F.expr("min(line_text) AS header"))
        .select("*", F.posexplode(parse_csv_fields("header")).alias("at", "name"))
        .withColumn("name", F.expr("lower(trim(name))"))
        .join(alias_lookup, "name", "left")
        .withColumn(
            "tidy", F.expr("btrim(regexp_replace(name, '[^a-z0-9]+', '_'), '_')")
        )
        .withColumn("role", F.expr(f"nvl(listed.column_name, CASE {role_cases} END)"))
    )
    step_expr = f"nvl(listed.factor / 10, CASE regexp_extract(tidy, {temp_regex}, 1) {step_cases} END)"
    layouts = header_columns.groupBy("feed_id", "file_name", "header").agg(
        F.expr("count(*) AS width"),
        *(
            F.expr(f"min(at) FILTER (WHERE role = '{name}') AS {name}_at")
            for name in COLUMN_NAMES
        ),
        F.expr(f"min_by({step_expr}, at) FILTER (WHERE role = 'temp_tenths') AS step"),
        F.expr(
            f"min_by(regexp_extract(tidy, {temp_regex}, 2), at) FILTER (WHERE role = 'temp_tenths') named_scale"
        ),
        F.expr(
            "IF(count_if(role IS NULL) = 1, min(at) FILTER (WHERE role IS NULL), NULL) AS lone_unknown"
        ),
        F.expr("sort_array(collect_list(struct(at, name))).name AS names"),
    )
    unmapped_expr = f"array_distinct(filter(names, (name, at) -> (at IN ({'_at, '.join(COLUMN_NAMES)}_at)) IS NOT TRUE))"
    extras_expr = f"map_from_entries(transform({unmapped_expr}, name -> (name, int(array_position(names, name)) - 1)))"
    resolved_layouts = layouts.withColumn(
        "temp_tenths_at", F.coalesce("temp_tenths_at", "lone_unknown")
    )
    return materialize(
        resolved_layouts.withColumn("extras", F.expr(extras_expr)).drop("names")
    )


def _parse_lines_by_header(lines: DataFrame, aliases: DataFrame) -> DataFrame:
    """Parse each data line into typed fields, with its declared temperature unit (`scale`) and resolution (`step`)."""
    scale_cases = " ".join(
        f"WHEN '{label}' THEN '{scale}'"
        for scale in SCALES
        for label in (scale, scale[0])
    )
    epoch_expr = "try_cast(measured_epoch_ms AS DECIMAL(21, 3))"
    millis_expr = (
        f"bigint({epoch_expr} * IF(abs({epoch_expr}) < {_MIN_EPOCH_MILLIS}, 1000, 1))"
    )
    extras_json_expr = (
        "to_json(transform_values(extras, (name, at) -> get(fields, at)))"
    )
    return (
        lines.filter("line_no > 1")
        .join(_parse_headers(lines, aliases), ["feed_id", "file_name"], "left")
        .filter("(line_text = header) IS NOT TRUE")
        .withColumn("fields", parse_csv_fields("line_text"))
        .withColumn("fields", F.expr("IF(array_size(fields) = width, fields, NULL)"))
        .withColumns(
            {
                column: F.expr(f"nullif(get(fields, {column}_at), '')")
                for column in COLUMN_NAMES
            }
        )
        .withColumn("millis", F.expr(millis_expr))
        .withColumn("counted_ts", from_epoch_millis("millis"))
        .selectExpr(
            "line_id",
            "feed_id",
            "file_name",
            "line_no",
            "header",
            "fields IS NOT NULL AS is_readable",
            "named_leg",
            "consignment_ref",
            "try_cast(stage_no AS BIGINT) AS stage_no",
            "logger_serial AS device_id",
            "coalesce(try_cast(measured_at AS TIMESTAMP_NTZ), counted_ts) AS reading_ts",
            "double(try_cast(temp_tenths AS DECIMAL(18, 6))) AS number",
            "step",
            f"CASE nvl(lower(btrim(temp_scale, ' °')), named_scale) {scale_cases} END AS scale",
            f"IF(fields IS NOT NULL AND size(extras) > 0, {extras_json_expr}, NULL) AS extra_fields",
        )
    )
