"""Scalar and aggregate column helpers.

Money and distances arrive as doubles holding whole cents. Summing doubles
gives a result that depends on the order of addition, so it changes with the
partitioning of the input. ``exact_sum`` adds the values as whole cents
instead; the sum is then exact and the same on every layout, and it
is rounded to a double only once at the end.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_positive(c: ColumnOrName) -> Column:
    """True when the value is a number above zero; NULL and NaN are not.

    Spark orders NaN above every number, so ``NaN > 0`` alone would be true.
    The comparison part is simple enough to be pushed down to a Parquet scan.
    """
    c = _col(c)
    return (c > 0) & ~F.isnan(c)


def guarded_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """numerator / denominator when the denominator is above zero, else 0.0.

    A zero, negative or NULL denominator gives 0.0 rather than NULL.
    """
    den = _col(denominator)
    return F.when(den > 0, _col(numerator) / den).otherwise(F.lit(0.0))


def whole_seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Seconds from start to end after dropping each stamp's fraction of a second.

    On zone-less timestamps ``unix_timestamp`` reads the wall clock, so a
    daylight-saving change does not shift the result. NULL if either is NULL.
    """
    return F.unix_timestamp(_col(end)) - F.unix_timestamp(_col(start))


def hour_start(stamp: ColumnOrName, with_minute: bool = False) -> Column:
    """The zone-less stamp cut to its hour, or minute, on the wall clock.

    ``date_trunc`` would pass through the session's time zone and shift stamps around a change of
    the clock.
    """
    stamp = _col(stamp)
    minute = F.minute(stamp) if with_minute else F.lit(0)
    return F.to_date(stamp).cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.hour(stamp), minute)


def severity_band(
    value: ColumnOrName, high: float = 0.5, medium: float = 0.1
) -> Column:
    """'HIGH' above ``high``, 'MEDIUM' above ``medium``, else 'LOW' (NULL included).

    Both bounds are strict: a value equal to a bound falls in the band below.
    """
    v = _col(value)
    return (
        F.when(v > F.lit(high), F.lit("HIGH"))
        .when(v > F.lit(medium), F.lit("MEDIUM"))
        .otherwise(F.lit("LOW"))
    )


# Up to this size, a double times a power of ten is rounded to the right whole number.
MOST_UNITS = 2**50


def _fixed(c: ColumnOrName, scale: int) -> tuple[Column, Column, Column]:
    """The column as doubles without NaN, as decimals, and whether all decimals are exact."""
    value = F.nanvl(_col(c).cast("double"), F.lit(None).cast("double"))
    fixed = value.try_cast(f"decimal(18,{scale})")
    lost = value.isNotNull() & ~fixed.cast("double").eqNullSafe(value)
    return value, fixed, F.count_if(lost) == 0


def exact_sum(c: ColumnOrName, scale: int = 2) -> Column:
    """Sum of a column, exact if every value has at most ``scale`` decimal places.

    Such values are added as whole numbers of their last place (cents), so the order of addition
    doesn't matter. If any value has more places, is infinite or too large, all are added as
    doubles and none is cut or left out. NaN counts as missing; the sum of no values is NULL.
    """
    value = F.nanvl(_col(c).cast("double"), F.lit(None).cast("double"))
    units = F.rint(value * 10.0**scale)
    whole = F.when((F.abs(units) <= MOST_UNITS) & (units / 10.0**scale == value), units.cast("bigint"))
    total = F.when(F.count(whole) == F.count(value), F.try_sum(whole).cast("decimal(19,0)") * F.lit(Decimal(1).scaleb(-scale)))
    return F.coalesce(total.cast("double"), F.sum(value))


def exact_mean(c: ColumnOrName, scale: int = 2) -> Column:
    """Mean of the values, from the same sum as ``exact_sum``; NULL if none."""
    return F.try_divide(exact_sum(c, scale), F.count(F.nanvl(_col(c).cast("double"), F.lit(None).cast("double"))))


def exact_stddev(c: ColumnOrName, scale: int = 2) -> Column:
    """Sample standard deviation; NULL for fewer than two values.

    For values with at most ``scale`` places, n * sum(x^2) - sum(x)^2 is computed without
    rounding; others, and values so large that this exceeds 38 digits, take Spark's own deviation.
    """
    value, x, exact = _fixed(c, scale)
    n = F.count(x)
    squares, total = F.try_sum(x * x), F.try_sum(x)
    spread = F.try_subtract(F.try_multiply(n, squares), F.try_multiply(total, total)).cast("double")
    variance = F.try_divide(spread, n.cast("double") * (n - 1))
    return F.when(F.count(value) > 1, F.coalesce(F.when(exact, F.sqrt(variance)), F.stddev_samp(value)))


def mean_minutes(minutes: ColumnOrName) -> Column:
    """Mean of a whole-second duration held in minutes, from exact second sums."""
    m = _col(minutes)
    seconds = F.when(~F.isnan(m), F.rint(m * 60).cast("bigint"))
    return F.try_divide(F.sum(seconds).cast("double"), F.count(seconds) * 60)


def names_where(flags: Sequence[tuple[str, Column]]) -> Column:
    """Array of the names whose condition is true, in the given order."""
    tagged = F.array(*[F.when(cond, F.lit(name)) for name, cond in flags])
    return F.filter(tagged, lambda x: x.isNotNull())
