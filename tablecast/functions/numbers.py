"""Target transforms, powers and exact decimal rounding."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, exp, expm1, isnan, log1p, pmod, when


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null so that aggregates skip it instead of propagating it."""
    return when(~isnan(value), value)


def log_count(count: Column) -> Column:
    """Return ``ln(1 + count)``, the target transform for counts, or null for a negative count."""
    return when(count >= 0, log1p(count))


def count_from_log(value: Column) -> Column:
    """Invert the :func:`log_count` transform."""
    return expm1(value)


def fractional_power(value: Column, exponent: float) -> Column:
    """Raise ``value`` to a fractional power. Negative values have no real result and yield null."""
    return when(value >= 0, F.pow(value, exponent))


def sigmoid(value: Column) -> Column:
    """Apply the logistic function."""
    return 1.0 / (1.0 + exp(-value))


def vector_element(vector: Column, index: int) -> Column:
    """Extract one element of an ML vector, such as a class probability."""
    return vector_to_array(vector)[index]


def fixed_decimals(value: Column, scale: int) -> Column:
    """Round half to even and cast to a decimal with exactly ``scale`` fractional digits."""
    return bround(value, scale).cast(f"decimal(38,{scale})")


def rounded_quotient(dividend: Column, divisor: Column, scale: int) -> Column:
    """Divide two integers exactly and round half to even. ``divisor`` must be positive.

    Dividing and then rounding causes double rounding, which can change values at or near a tie.
    The remainder determines the rounding direction instead.
    """
    scaled = dividend.cast("decimal(30,0)") * 10**scale
    remainder = pmod(scaled, divisor)
    floor = ((scaled - remainder) / divisor).cast("decimal(26,0)")
    round_up = (2 * remainder > divisor) | (
        (2 * remainder == divisor) & (pmod(floor, 2) == 1)
    )
    return ((floor + round_up.cast("int")) / 10**scale).cast(f"decimal(38,{scale})")
