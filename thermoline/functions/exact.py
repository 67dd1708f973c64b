"""Fixed-point means that do not depend on row order.

Means of two-decimal temperatures often fall exactly on a threshold or a rounding tie, where floating-point error in
the sum would decide the result. Values are therefore summed as whole millionths. These are stored as doubles, which
add whole numbers exactly up to 2**53 and, unlike integer types, cannot overflow on a sensor's error value.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MILLION = 1_000_000


def to_millionths(value: str) -> Column:
    """Scale a value to a whole number of millionths, keeping six decimal places of precision."""
    return F.expr(f"rint(({value}) * {MILLION})")


def mean_to_hundredths(total: str, count: str) -> Column:
    """Return the mean of `count` values summing to `total` millionths, rounded half away from zero to two decimals."""
    adjusted_total = f"(abs({total}) + 5000D * {count})"
    divisor = f"nullif(10000D * {count}, 0)"
    # Adding zero normalises the -0.0 produced by a tiny negative mean to 0.0.
    return F.expr(
        f"signum({total}) * ({adjusted_total} - {adjusted_total} % {divisor}) / {divisor} / 100 + 0D"
    )


def abs_mean_at_least(total: str, count: str, threshold: float) -> Column:
    """Check that the absolute unrounded mean is at least `threshold`; null if `count` is 0. `total` is in millionths."""
    return F.expr(f"abs({total}) >= {round(threshold * MILLION)}D * nullif({count}, 0)")
