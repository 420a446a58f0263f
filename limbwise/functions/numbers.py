"""Column helpers for predicates, null handling and exact integer arithmetic."""

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical AND."""
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical OR."""
    return reduce(operator.or_, conditions, F.lit(False))


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinities with null. Relies on Spark ordering NaN above infinity."""
    if isinstance(value, str):
        # Every job cleans nine columns by name, and a SQL string needs a tenth of the JVM calls.
        return F.expr(f"CASE WHEN abs({value}) < double('inf') THEN {value} END")
    return F.when(F.abs(value) < math.inf, value)


def missing_last(value: ColumnOrName) -> Column:
    """Return an ascending sort key that puts nulls after every finite number."""
    return F.coalesce(value, F.lit(math.inf))


def snap_to_zero(value: ColumnOrName, tolerance: float = 1e-12) -> Column:
    """Set values with magnitude below ``tolerance`` to zero to remove floating-point noise."""
    value = as_column(value)
    return F.when(F.abs(value) < tolerance, 0.0).otherwise(value)


def floor_to(value: ColumnOrName, multiple: Column | int) -> Column:
    """Round an integer value down to a multiple of ``multiple``."""
    value = as_column(value)
    return value - F.pmod(value, multiple)


def floor_div(value: ColumnOrName, divisor: Column | int) -> Column:
    """Divide integers, rounding towards negative infinity. Exact beyond double precision."""
    return F.call_function("div", floor_to(value, divisor), F.lit(divisor))


def ceil_div(value: ColumnOrName, divisor: Column | int) -> Column:
    """Divide integers, rounding towards positive infinity."""
    return -floor_div(-as_column(value), divisor)


def integer_sequence(first: Column, last: Column) -> Column:
    """Return the array ``first, ..., last``, or an empty array if ``last < first``."""
    return F.when(first <= last, F.sequence(first, last, F.lit(1))).otherwise(F.array())


def single_bit_mask(position: Column) -> Column:
    """Return a 64-bit mask with one bit set. Aggregate with ``bit_or`` to build a bitset."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), position.cast("int"))


def array_mean(values: ColumnOrName) -> Column:
    """Return the mean of an array's non-null elements, or null if there are none."""
    non_null_values = F.array_compact(values)
    total = F.aggregate(non_null_values, F.lit(0.0), lambda acc, value: acc + value)
    return F.try_divide(total, F.size(non_null_values))
