"""Column expressions for strong-scaling metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F

INFINITY = float("inf")


def is_usable_time(seconds: Column) -> Column:
    """Check whether a duration is finite and non-negative; never null. NaN fails as Spark orders it above infinity."""
    return ((seconds >= 0) & (seconds < INFINITY)).eqNullSafe(True)


def sample_stddev(seconds: Column | str) -> Column:
    """Compute the sample standard deviation of a group. Returns 0 for a single value and null for no values."""
    return F.when(F.count(seconds) == 1, 0.0).otherwise(F.stddev_samp(seconds))


def speedup(baseline: Column, seconds: Column) -> Column:
    """Compute the speedup over the baseline. Returns infinity if ``seconds`` is 0 and null if either input is null."""
    return F.when(
        (baseline + seconds).isNotNull(),
        F.coalesce(F.try_divide(baseline, seconds), F.lit(INFINITY)),
    )


def ideal_speedup(cores: Column) -> Column:
    return cores.cast("double")


def karp_flatt(measured_speedup: Column, cores: Column) -> Column:
    """Estimate the serial fraction from a measured speedup (Karp and Flatt, CACM 33(5), 1990).

    Returns 0 for a single core, a negative value for a superlinear speedup, and null for a speedup of 0 or null.
    """
    one = F.lit(1.0)
    inv_cores = F.try_divide(one, cores)
    return F.when(cores == 1, 0.0).otherwise(
        (F.try_divide(one, measured_speedup) - inv_cores) / (one - inv_cores)
    )


def format_decimals(value: Column, precision: int) -> Column:
    """Format a number to ``precision`` decimal places. Infinity becomes 'inf' and nulls are preserved."""
    return F.when(value == INFINITY, "inf").when(
        value.isNotNull(), F.format_string(f"%.{precision}f", value)
    )
