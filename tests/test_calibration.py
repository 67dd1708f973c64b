"""Test iterative device bias estimates against pure-Python references, using exact arithmetic for sigma clipping."""

from collections import defaultdict
from fractions import Fraction
from statistics import fmean, mean, pvariance

import pytest

from tests.support import assert_same_rows, collect_rows, fetch_sql_rows
from thermoline.operators.calibration import robust_device_drift
from thermoline.operators.relational import create_literal_df
from thermoline.queries import devices

KNOWN_OFFSET_FILTER = "device_id IS NOT NULL AND deviation_from_midpoint_c IS NOT NULL"
EDGE_CASES = {
    "exactly three deviations out": [0.1] * 9 + [7.3],
    "exactly three deviations below": [0.07] * 9 + [-123.45],
    "just beyond": [0.1] * 10 + [7.3],
    "constant on the limit": [1.5] * 4,
    "single": [-2.0],
    "more passes than allowed": [0.0, 0.01] * 10 + [5.0**power for power in range(7)],
    "absurd error value": [2.0] * 20 + [3e38],
}


def reference_sigma_clipping(rows):
    by_device = defaultdict(list)
    for device, leg, offset in rows:
        by_device[device].append((leg, Fraction(round(offset * 1e6), 10**6)))
    for device, readings in by_device.items():
        values, leg_count, iterations = (
            [value for _, value in readings],
            len({leg for leg, _ in readings}),
            0,
        )
        while iterations < 5:
            mean_offset, max_squared_deviation = mean(values), 9 * pvariance(values)
            inliers = [
                value
                for value in values
                if (value - mean_offset) ** 2 <= max_squared_deviation
            ]
            if inliers == values:
                break
            values, iterations = inliers, iterations + 1
        is_flagged = leg_count >= 3 and abs(mean(values)) >= 1.5
        yield device, len(readings), leg_count, len(values), iterations, float(
            mean(values)
        ), is_flagged


def reference_cross_calibration(observations):
    by_device = defaultdict(dict)
    by_shipment = defaultdict(dict)
    for device, shipment, observed in observations:
        by_device[device][shipment] = by_shipment[shipment][device] = observed

    def estimate_effects(groups, other_effects):
        return {
            key: sum(
                observed - other_effects[other_key]
                for other_key, observed in offsets.items()
            )
            / (len(offsets) + 1)
            for key, offsets in groups.items()
        }

    biases = dict.fromkeys(by_device, 0)
    for _ in range(10):
        biases = estimate_effects(by_device, estimate_effects(by_shipment, biases))
    return [
        (device, len(offsets), fmean(offsets.values()), biases[device])
        for device, offsets in by_device.items()
    ]


def test_sigma_clipping_edge_cases(spark):
    rows = [
        (case, f"L{i}", offset)
        for case, offsets in EDGE_CASES.items()
        for i, offset in enumerate(offsets)
    ]
    offsets_df = create_literal_df(
        spark, rows, "device_id string, leg_id string, deviation_from_midpoint_c double"
    )
    assert_same_rows(
        collect_rows(robust_device_drift(offsets_df)), reference_sigma_clipping(rows)
    )


def test_sigma_clipping_with_skewed_device_key(spark, awkward, at_scale):
    sql = f"SELECT device_id, leg_id, deviation_from_midpoint_c FROM {{midpoint_offsets}} WHERE {KNOWN_OFFSET_FILTER}"
    assert_same_rows(
        collect_rows(devices.robust_device_drift(spark, awkward)),
        reference_sigma_clipping(fetch_sql_rows(awkward, sql)),
    )


@pytest.mark.usefixtures("at_scale")
def test_cross_calibration(spark, awkward):
    sql = f"""SELECT device_id, shipment_id, avg(deviation_from_midpoint_c)
              FROM {{midpoint_offsets}} JOIN (SELECT leg_id, shipment_id FROM shipment_legs) USING (leg_id)
              WHERE {KNOWN_OFFSET_FILTER} GROUP BY ALL"""
    bias_df = devices.device_bias_cross_calibration(spark, awkward)
    assert_same_rows(
        collect_rows(bias_df), reference_cross_calibration(fetch_sql_rows(awkward, sql))
    )
