"""Device bias estimates that are robust to real temperature excursions, error values and warm cargo."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermoline.functions.exact import MILLION, abs_mean_at_least, to_millionths
from thermoline.operators.ordered_groups import OrderedGroups
from thermoline.operators.relational import union_all
from thermoline.rules import DEFAULT_RULES, Rules
from thermoline.sources.scratch import materialize

CLIP_SIGMAS = 3
_ITERATIONS_PER_CHECKPOINT = 4


def offset_quartiles(offsets: DataFrame) -> DataFrame:
    """Return `legs_observed` and the exact offset quartiles `q1`, `q2` and `q3` for each device.

    Quartiles are looked up by position in the sorted offsets, so a device's values do not have to fit in memory.
    """
    valid_offsets = _select_non_null_offsets(offsets)
    ranked = (
        OrderedGroups.of(valid_offsets, "device_id", ["offset_c"])
        .with_running(place=("sum", "1"))
        .join(_sizes(valid_offsets))
    )

    def quantile_sql(probability: float) -> str:
        position = f"{probability}D * (readings - 1)"
        lower, upper = (
            f"max(IF(place - 1 = {round_fn}({position}), offset_c, NULL))"
            for round_fn in ("floor", "ceil")
        )
        return f"{lower} + ({position} - floor({position})) * ({upper} - {lower})"

    return (
        ranked.rows()
        .groupBy("device_id", "readings", "legs_observed")
        .agg(
            *(
                F.expr(f"{quantile_sql(quartile / 4)} AS q{quartile}")
                for quartile in (1, 2, 3)
            )
        )
    )


def robust_device_drift(
    offsets: DataFrame, rules: Rules = DEFAULT_RULES, max_iterations: int = 5
) -> DataFrame:
    """Detect drift after iteratively sigma-clipping offsets more than three standard deviations from the mean.

    The offsets are partitioned by device once. Each iteration reprocesses only the devices that still have outliers.
    """
    valid_offsets = _select_non_null_offsets(offsets)
    scaled_offsets = valid_offsets.select(
        "device_id", to_millionths("offset_c").alias("x")
    )
    group_columns = ("device_id", "readings", "legs_observed")
    pending_devices = _sizes(valid_offsets).selectExpr(
        *group_columns, "double('-Infinity') AS low", "double('Infinity') AS high"
    )
    result_dfs = []
    with OrderedGroups.of(scaled_offsets, "device_id", ["x"]).cached() as by_device:
        for iteration in range(max_iterations + 1):
            inliers = (
                by_device.join(pending_devices).rows().filter("x BETWEEN low AND high")
            )
            device_stats = materialize(
                _with_clip_bounds(inliers.groupBy(*group_columns).agg(*_moments()))
            )
            has_outlier = (
                "smallest < low OR largest > high"
                if iteration < max_iterations
                else "false"
            )
            result_dfs.append(
                device_stats.filter(f"NOT ({has_outlier})").selectExpr(
                    "*", f"{iteration}L AS rounds"
                )
            )
            pending_devices = device_stats.filter(has_outlier).select(
                *group_columns, "low", "high"
            )
            if pending_devices.isEmpty():
                break
    is_biased = abs_mean_at_least("total", "n", rules.drift_limit_c)
    return union_all(result_dfs).select(
        *group_columns,
        F.expr("n AS kept_readings"),
        "rounds",
        F.expr(f"total / n / {MILLION} AS robust_deviation_c"),
        (F.expr(f"legs_observed >= {rules.drift_min_legs}") & is_biased).alias(
            "is_drift_flagged"
        ),
    )


def cross_calibrate(measured_readings: DataFrame, iterations: int = 10) -> DataFrame:
    """Decompose each device's mean offset on a shipment into a device bias and a shipment effect.

    The two are estimated alternately, each from the other's residuals. The observations are partitioned by shipment
    and by device up front, so each iteration shuffles only the estimates.
    """
    observations = materialize(
        measured_readings.filter("has_listed_product")
        .dropna(subset=["device_id", "deviation_from_midpoint_c"])
        .groupBy("device_id", "shipment_id")
        .agg(F.expr("avg(deviation_from_midpoint_c) AS observed"))
    )
    devices = observations.groupBy("device_id").agg(
        F.expr("count(*) AS shipments_observed"),
        F.expr("avg(observed) AS raw_offset_c"),
    )

    def fit_residuals(
        grouped_observations: OrderedGroups, estimates: DataFrame, group_key: str
    ) -> DataFrame:
        # Regularize with one pseudo-observation of zero, shrinking estimates from small samples toward zero.
        residuals = grouped_observations.join(estimates).rows().groupBy(group_key)
        return residuals.agg(
            F.expr("sum(observed - estimate) / (count(*) + 1) AS estimate")
        )

    biases = devices.selectExpr("device_id", "0D AS estimate")
    with (
        OrderedGroups.of(
            observations, "shipment_id", ["device_id"]
        ).cached() as by_shipment,
        OrderedGroups.of(
            observations, "device_id", ["shipment_id"]
        ).cached() as by_device,
    ):
        for remaining_iterations in reversed(range(iterations)):
            biases = fit_residuals(
                by_shipment,
                fit_residuals(by_device, biases, "shipment_id"),
                "device_id",
            )
            if remaining_iterations % _ITERATIONS_PER_CHECKPOINT == 0:
                biases = materialize(biases)
    return devices.join(biases.withColumnRenamed("estimate", "bias_c"), "device_id")


def _select_non_null_offsets(offsets: DataFrame) -> DataFrame:
    return materialize(
        offsets.selectExpr(
            "device_id", "leg_id", "deviation_from_midpoint_c AS offset_c"
        ).dropna()
    )


def _sizes(offsets: DataFrame) -> DataFrame:
    return offsets.groupBy("device_id").agg(
        F.expr("count(*) AS readings"),
        F.expr("count(DISTINCT leg_id) AS legs_observed"),
    )


def _moments() -> list[Column]:
    """Return aggregates of `x`, in integer millionths. The exact sums are null if they overflow 38 digits."""
    x_decimal = "CAST(try_cast(x AS BIGINT) AS DECIMAL(19, 0))"
    return [
        F.expr("count(*) AS n"),
        F.expr("sum(x) AS total"),
        F.expr("stddev_pop(x) AS deviation"),
        F.expr("min(x) AS smallest"),
        F.expr("max(x) AS largest"),
        F.expr(f"IF(max(abs(x)) < 9e18, try_sum({x_decimal}), NULL) AS exact_sum"),
        F.expr(f"try_sum(try_multiply({x_decimal}, {x_decimal})) AS exact_squares"),
    ]


def _with_clip_bounds(moments: DataFrame) -> DataFrame:
    """Add `low` and `high`, the inclusive clipping bounds for the next iteration, in integer millionths.

    Each bound is computed in floating point and rounded to the nearest integer c. Because a value can lie exactly on
    the bound, c itself is then tested with integer arithmetic: it is an outlier if
    (n * c - sum)^2 > 9 * (n * sum_of_squares - sum^2).
    """
    scaled_variance = "try_subtract(try_multiply(n, exact_squares), try_multiply(exact_sum, exact_sum))"

    def is_outlier_sql(candidate: str) -> str:
        distance = f"try_subtract(try_multiply(n, try_cast({candidate} AS DECIMAL(19, 0))), exact_sum)"
        return f"(try_multiply({distance}, {distance}) > try_multiply({CLIP_SIGMAS**2}, {scaled_variance})) IS TRUE"

    return moments.withColumns(
        {
            "low": F.expr(
                f"nanvl(rint(total / n - {CLIP_SIGMAS} * deviation), smallest)"
            ),
            "high": F.expr(
                f"nanvl(rint(total / n + {CLIP_SIGMAS} * deviation), largest)"
            ),
        }
    ).withColumns(
        {
            "low": F.expr(f"greatest(smallest, low + int({is_outlier_sql('low')}))"),
            "high": F.expr(f"least(largest, high - int({is_outlier_sql('high')}))"),
        }
    )
