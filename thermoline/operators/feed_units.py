"""Unit inference that distinguishes a feed's unit change from a real temperature excursion.

A single leg is ambiguous: 20 degrees Celsius on chilled cargo is either a failure or 2.0 degrees reported in tenths.
However, a unit change affects all of a feed's legs at once, and most cargo is within its safe range. Each segment (one
device on one leg for one day) therefore votes for the units that put its readings in range, and the declared unit is
overridden only by a clear majority across several legs and devices. Votes are aggregated by feed, header, declared
scale and time window, regardless of how the records are split into files.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoline.functions.temperature import convert_to_celsius
from thermoline.functions.text import sql_string
from thermoline.operators.relational import join_aggregate, join_null_safe
from thermoline.sources.scratch import materialize

SCALES = ("celsius", "fahrenheit", "kelvin")
STEPS = (1.0, 0.1, 0.01)
# Candidate units as (degrees per step, scale), where None means the declared value. Unit 0 is the declared unit, and
# ties go to the lower index.
UNITS = (
    (None, None),
    *((None, scale) for scale in SCALES),
    *((step, None) for step in STEPS),
    *((step, scale) for step in STEPS for scale in SCALES),
)

MARGIN_C = 1
MIN_SUPPORTING_SEGMENTS = 3
MAJORITY_THRESHOLD = 0.6
# Lookback and lookahead window sizes. Each direction uses the smallest window that gives a conclusive vote.
WINDOW_DAYS = (0, 2, 6, 14, 30)

_SEGMENT_KEYS = ["source", "day", "leg_id", "device_id"]


def with_validated_unit(records: DataFrame) -> DataFrame:
    """Add `declared_value_c`, `temperature_value_c`, `is_unit_inferred` and `is_unit_undecided` to stored records.

    Each record must have `feed_id`, `header`, `leg_id`, `device_id`, `reading_ts`, the safe range, and a `number` with
    its declared `step` and `scale`.
    """
    records = records.selectExpr(
        "*", "xxhash64(feed_id, header, scale) AS source", "to_date(reading_ts) AS day"
    )
    segments = materialize(_aggregate_segments(records))
    # Near a unit change the lookback and lookahead windows disagree, so each segment uses the unit that fits it.
    segment_units = join_aggregate(
        segments, _infer_daily_units(segments), ["source", "day"]
    ).selectExpr(
        *_SEGMENT_KEYS,
        """CASE
            WHEN arrays_overlap(in_force, fitting) THEN array_min(array_intersect(in_force, fitting))
            WHEN size(in_force) = 1 AND NOT array_contains(fitting, 0) THEN in_force[0]
            WHEN in_force IS NULL AND (array_contains(fitting, 0) OR size(fitting) = 0) THEN 0
            ELSE -1
        END AS unit_no""",
    )
    units_sql = ", ".join(
        f"(double({step or 'NULL'}) AS step, {sql_string(scale)} AS scale)"
        for step, scale in UNITS
    )
    return (
        join_null_safe(records, segment_units, _SEGMENT_KEYS, "left")
        .withColumn("unit", F.expr(f"get(array({units_sql}), unit_no)"))
        .withColumns(
            {
                "declared_value_c": convert_to_celsius("number * step", "scale"),
                "temperature_value_c": convert_to_celsius(
                    "number * nvl(unit.step, step)", "nvl(unit.scale, scale)"
                ),
                "is_unit_inferred": F.expr(
                    "(unit_no > 0 AND number IS NOT NULL) IS TRUE"
                ),
                "is_unit_undecided": F.expr(
                    "(unit_no < 0 AND number IS NOT NULL AND leg_id IS NOT NULL) IS TRUE"
                ),
            }
        )
    )


def _aggregate_segments(records: DataFrame) -> DataFrame:
    """Return one row per segment, with `fitting` listing the units that put at least half of its readings in range."""

    def build_unit_match_sql(
        unit_index: int, step: float | None, scale: str | None
    ) -> str:
        degrees = f"number * {f'{step}D' if step else 'step'}"
        celsius = (
            f"CASE {sql_string(scale) if scale else 'scale'} WHEN 'celsius' THEN {degrees}"
            f" WHEN 'kelvin' THEN {degrees} - 273.15D WHEN 'fahrenheit' THEN ({degrees} - 32) / 1.8D END"
        )
        in_range = f"{celsius} BETWEEN safe_temp_min_c - {MARGIN_C} AND safe_temp_max_c + {MARGIN_C}"
        return f"IF(2 * count_if({in_range}) >= count(*), {unit_index}, NULL)"

    matches_sql = f"array_compact(array({', '.join(build_unit_match_sql(i, *unit) for i, unit in enumerate(UNITS))})) AS fitting"
    return (
        records.dropna(subset=["day", "number"])
        .groupBy(_SEGMENT_KEYS)
        .agg(F.expr(matches_sql))
    )


def _infer_daily_units(segments: DataFrame) -> DataFrame:
    """Return the units that win the vote in the lookback and lookahead windows of each source and day."""
    # Unit -1 counts all segments that match at least one unit. The rest reflect real failures or sensor bias and give
    # no evidence about the unit.
    votes = (
        segments.filter("size(fitting) > 0")
        .selectExpr("*", "explode(array_append(fitting, -1)) AS unit_no")
        .groupBy("source", "day", "unit_no")
        .agg(
            *map(
                F.expr,
                (
                    "count(*) AS n",
                    "hll_sketch_agg(leg_id) AS legs",
                    "hll_sketch_agg(device_id) AS devices",
                ),
            )
        )
    )
    window_votes = (
        votes.selectExpr("*", "explode(array(-1, 1)) AS side")
        .selectExpr("*", f"explode(array{WINDOW_DAYS}) AS reach")
        .withColumn("day", F.expr("explode(sequence(day, day + side * reach))"))
        .groupBy("source", "day", "side", "reach", "unit_no")
        .agg(
            F.expr("sum(n) AS n"),
            F.least(
                *(
                    F.hll_sketch_estimate(F.hll_union_agg(name))
                    for name in ("legs", "devices")
                )
            ).alias("witnesses"),
        )
        .groupBy("source", "day", "side", "reach")
        .agg(
            F.expr("max(n) AS voters"),
            F.expr("nvl(max(n) FILTER (WHERE unit_no = 0), 0) AS for_declared"),
            F.expr("max(witnesses) AS witnesses"),
            F.expr(
                "max(struct(n, -unit_no, unit_no, witnesses)) FILTER (WHERE unit_no > 0) AS rival"
            ),
        )
    )
    majority_unit_sql = f"""CASE
        WHEN 2 * for_declared >= voters AND witnesses >= {MIN_SUPPORTING_SEGMENTS} THEN 0
        WHEN rival.n >= {MAJORITY_THRESHOLD} * voters AND rival.witnesses >= {MIN_SUPPORTING_SEGMENTS} THEN rival.unit_no
    END"""
    return (
        window_votes.withColumn("unit_no", F.expr(majority_unit_sql))
        .dropna(subset="unit_no")
        .groupBy("source", "day", "side")
        .agg(F.expr("min_by(unit_no, reach) AS unit_no"))
        .groupBy("source", "day")
        .agg(F.expr("collect_set(unit_no) AS in_force"))
    )
