"""Typed parsing of raw text and exact decimal means.

Raw sensor values arrive as CSV text. A numeric field is accepted only when it
is plain decimal text once surrounding spaces are trimmed; ``nan``, ``ERR``,
empty text and (for whole numbers) exponent notation become null. Spark's own
``cast`` would accept ``NaN``/``Infinity`` and exponents, so the shape is checked
with a regular expression first, which stays inside whole-stage codegen.

Means are exact, whatever the order and partitioning of the rows. Ordinary values
(up to six decimals, below 100,000) are summed as whole millionths in 64-bit
integers, which is cheap; values with more decimals, or larger ones, as decimals of
17 places. Readings from ten billion up, which no sensor can mean, are summed as
doubles, so that one of them can spoil its own hour but never stop a job. The mean
is rounded half away from zero once per group.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
WHOLE_TEXT = r"^[+-]?[0-9]+$"

MILLION = 10**6
# Decimal places kept by exact sums; a double just below a half hundredth has no more.
SUM_PLACES = 17
WIDE = 1e5  # from here on values are summed as decimals; 64-bit millionths hold 9e7 smaller ones
HUGE = 1e10  # from here on as doubles


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_decimal(c: Column | str) -> Column:
    """Decimal text (spaces trimmed) to double; anything else to null."""
    t = F.trim(_col(c))
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))


def parse_whole(c: Column | str) -> Column:
    """Whole-number text (spaces trimmed) to a 64-bit integer; else null.

    Values that do not fit in 64 bits also give null.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(WHOLE_TEXT), t.try_cast("long"))


def empty_as_null(c: Column | str) -> Column:
    """Keep text exactly as sent, except that the empty string becomes null."""
    c = _col(c)
    return F.when(c != F.lit(""), c)


def millionths(c: Column | str) -> Column:
    """A double as a whole number of millionths, rounded half away from zero."""
    c = _col(c)
    return (F.signum(c) * F.floor(F.abs(c) * F.lit(float(MILLION)) + F.lit(0.5))).cast("long")


def exact_sum(c: Column | str) -> Column:
    """Aggregate: the sum of the non-null values of a double column.

    A struct of ``units`` (an exact number of units of 1e-17) and ``huge`` (the sum of
    values that no exact sum can hold, null without any). Add several with :func:`merged_sum`.
    """
    c = _col(c)
    short = (F.abs(c) < WIDE) & (millionths(F.when(F.abs(c) < WIDE, c)) / F.lit(float(MILLION)) == c)
    narrow = F.coalesce(F.sum(F.when(short, millionths(c))), F.lit(0)).cast("decimal(20,0)")
    long = F.coalesce(F.sum(F.when(~short & (F.abs(c) < HUGE), c.cast("decimal(27,17)"))), F.lit(0))
    units = narrow * F.lit(10 ** (SUM_PLACES - 6)) + (long * F.lit(10**SUM_PLACES)).cast("decimal(38,0)")
    return F.struct(units.cast("decimal(38,0)").alias("units"), F.sum(F.when(F.abs(c) >= HUGE, c)).alias("huge"))


def merged_sum(total: str) -> Column:
    """Aggregate: sums made by :func:`exact_sum`, added up."""
    return F.struct(F.sum(f"{total}.units").cast("decimal(38,0)").alias("units"), F.sum(f"{total}.huge").alias("huge"))


def rounded_mean(total: Column | str, count: Column | str, places: int = 2) -> Column:
    """Mean of ``count`` values with the exact sum ``total``, rounded half away from zero.

    The quotient is formed in decimals as ``(num - pmod(num, den)) / den``, an exact
    multiple, so no intermediate rounding can move a value across a half. A zero count
    gives null.
    """
    total, count = _col(total), _col(count)
    unit = 10 ** (SUM_PLACES - places)
    k = total["units"]
    num = F.abs(k) * F.lit(2) + count.cast("decimal(20,0)") * F.lit(unit)
    den = count.cast("decimal(20,0)") * F.lit(2 * unit)
    quotient = ((num - F.pmod(num, den)) / den).cast("double") / F.lit(float(10**places))
    exact = F.when((k < 0) & (quotient > 0), -quotient).otherwise(quotient)
    rough = F.round((total["huge"] + k.cast("double") / F.lit(float(10**SUM_PLACES))) / count, places)
    return F.when(count > 0, F.when(total["huge"].isNull(), exact).otherwise(rough))


def whole_mean(total: Column | str, count: Column | str) -> Column:
    """Mean of whole numbers such as index values, rounded half away from zero to 2 places.

    Their plain double sum is exact, so 64-bit integers do the rest. A zero count gives null.
    """
    total, count = _col(total), _col(count)
    num = F.abs(total).cast("long") * 200 + count
    hundredths = (num - F.pmod(num, 2 * count)) / (2 * count)
    return F.when(count > 0, F.when((total < 0) & (hundredths > 0), -hundredths).otherwise(hundredths) / F.lit(100.0))


def exact_mean(c: Column | str, places: int = 2) -> Column:
    """Aggregate: mean of the non-null values, exact, rounded half up to ``places``."""
    c = _col(c)
    return rounded_mean(exact_sum(c), F.count(c), places)


def steady_mean(c: Column | str) -> Column:
    """Aggregate: the mean as a double that does not depend on the order of the rows, unlike ``avg``."""
    c = _col(c)
    total = exact_sum(c)
    value = (total["units"].cast("double") / F.lit(float(10**SUM_PLACES)) + F.coalesce(total["huge"], F.lit(0.0))) / F.count(c)
    return F.when(F.count(c) > 0, value)
