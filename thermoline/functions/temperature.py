"""Temperature conversions and comparisons. Arguments are column names or SQL expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def fahrenheit_to_celsius(degrees: str) -> Column:
    """Convert Fahrenheit to Celsius, rounded to two decimals."""
    celsius = f"(double({degrees}) - 32) * 5 / 9"
    hundredths = f"{celsius} * 100"
    # `round` converts each double to a decimal, which is slow and only needed near a rounding tie or for huge values.
    can_use_rint = (
        f"abs({hundredths}) < 1e9 AND abs({hundredths} - rint({hundredths})) < 0.499D"
    )
    return F.expr(
        f"IF({can_use_rint}, rint({hundredths}) / 100 + 0D, round({celsius}, 2))"
    )


def convert_to_celsius(degrees: str, unit: str) -> Column:
    """Convert 'celsius', 'fahrenheit' or 'kelvin' values to Celsius, rounded to two decimals; null for other units."""
    return (
        F.when(F.expr(f"{unit} = 'celsius'"), F.expr(f"round({degrees}, 2)"))
        .when(F.expr(f"{unit} = 'fahrenheit'"), fahrenheit_to_celsius(degrees))
        .when(F.expr(f"{unit} = 'kelvin'"), F.expr(f"round(({degrees}) - 273.15D, 2)"))
    )


def distance_outside_range(degrees: str, low: str, high: str) -> Column:
    """Return the distance outside [low, high]: 0 for an in-range or null value, null if either bound is null."""
    distance = (
        f"IF({degrees} < {low}, {low} - {degrees}, greatest({degrees} - {high}, 0D))"
    )
    return F.expr(f"IF({low} IS NOT NULL AND {high} IS NOT NULL, {distance}, NULL)")
