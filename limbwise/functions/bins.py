"""Right-closed bins, indexed in ascending order from 0.

Bin ``k`` is the interval ``(edge k, edge k + 1]``. A value that is missing, on the first edge or
out of range has no bin, and values never wrap around. Spark's ``width_bucket`` and ``Bucketizer``
use left-closed intervals, so they cannot be used instead.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from limbwise.functions.numbers import ColumnOrName, as_column
from limbwise.settings import require_positive

_MAX_BINS = 2**31 - 1
# Up to this many bins, double-precision rounding error stays well below one bin width.
_MAX_WIDE_BINS = 2 * 10**14


class Bins(ABC):
    """A layout of ``count`` bins along one dimension."""

    count: int

    @abstractmethod
    def covers(self, value: ColumnOrName) -> Column:
        """Return whether a value falls in a bin. Cheaper to filter on than the bin index."""

    @abstractmethod
    def index(self, value: ColumnOrName) -> Column:
        """Return a value's bin index, or null if it has no bin."""

    @abstractmethod
    def lower(self, index: ColumnOrName) -> Column:
        """Return the lower edge of a bin."""

    def upper(self, index: ColumnOrName) -> Column:
        """Return the upper edge of a bin."""
        return self.lower(as_column(index) + 1)

    def midpoint(self, index: ColumnOrName) -> Column:
        """Return the arithmetic midpoint of a bin, even for log-spaced bins."""
        return (self.lower(index) + self.upper(index)) / 2


@dataclass(frozen=True)
class LinearBins(Bins):
    """Equal-width bins, with edge ``k`` at ``start + k * step`` and the last edge at ``end``.

    Bin indices are 32-bit integers, and a layout that would overflow them is an error. A ``wide``
    layout uses longs instead and is capped at 2e14 bins.
    """

    start: float
    end: float
    step: float
    count: int
    include_lowest: bool = False
    wide: bool = False

    @classmethod
    def stepped(
        cls, start: float, stop: float, step: float, *, wide: bool = False
    ) -> LinearBins:
        """Create bins with edges ``start, start + step, ...`` strictly below ``stop``."""
        count = min(
            max(_count_steps_to_reach(start, stop, step, wide) - 1, 0), _MAX_WIDE_BINS
        )
        return cls(
            float(start), float(start + count * step), float(step), count, wide=wide
        )

    @classmethod
    def covering(
        cls, low: float, high: float, step: float, *, wide: bool = False
    ) -> LinearBins:
        """Create enough bins of width ``step`` to cover ``low`` to ``high`` inclusive."""
        count = min(
            max(_count_steps_to_reach(low, high, step, wide), 1), _MAX_WIDE_BINS
        )
        end = float(low + count * step)
        return cls(float(low), end, float(step), count, include_lowest=True, wide=wide)

    @classmethod
    def spanning(
        cls, low: float, high: float, count: int, *, include_lowest: bool = False
    ) -> LinearBins:
        """Create ``count`` equal-width bins from exactly ``low`` to exactly ``high``."""
        require_positive(bin_count=count, span=high - low)
        return cls(float(low), float(high), (high - low) / count, count, include_lowest)

    def covers(self, value: ColumnOrName) -> Column:
        value = as_column(value)
        above_start = value >= self.start if self.include_lowest else value > self.start
        return above_start & (value <= self.end)

    def index(self, value: ColumnOrName) -> Column:
        value = as_column(value)
        # Division alone can pick the wrong bin for values within an ulp of an edge, so use it only
        # to find the nearest edge, then compare with that edge to choose the bin.
        nearest_edge = F.rint((value - self.start) / self.step)
        index = nearest_edge - (value <= self.lower(nearest_edge)).cast("int")
        clamped = F.greatest(F.least(index, F.lit(self.count - 1)), F.lit(0))
        return F.when(self.covers(value), clamped.cast("long" if self.wide else "int"))

    def lower(self, index: ColumnOrName) -> Column:
        return as_column(index) * self.step + self.start


@dataclass(frozen=True)
class EdgeBins(Bins):
    """Bins defined by a short list of ascending edges."""

    edges: tuple[float, ...]

    @classmethod
    def geometric(cls, low: float, high: float, count: int) -> EdgeBins:
        """Create ``count`` log-spaced bins from exactly ``low`` to exactly ``high``."""
        require_positive(bin_count=count, lowest_edge=low)
        return cls(tuple(np.geomspace(low, high, count + 1).tolist()))

    @property
    def count(self) -> int:
        return len(self.edges) - 1

    def covers(self, value: ColumnOrName) -> Column:
        value = as_column(value)
        return (value > self.edges[0]) & (value <= self.edges[-1])

    def index(self, value: ColumnOrName) -> Column:
        value = as_column(value)
        index = F.when(value <= self.edges[0], None)
        for bin_index, upper_edge in enumerate(self.edges[1:]):
            index = index.when(value <= upper_edge, bin_index)
        return index

    def lower(self, index: ColumnOrName) -> Column:
        return F.get(F.lit([float(edge) for edge in self.edges]), as_column(index))


def _count_steps_to_reach(start: float, stop: float, step: float, wide: bool) -> int:
    """Return the smallest ``k`` such that ``start + k * step >= stop`` in double precision."""
    require_positive(step=step)
    steps = (stop - start) / step
    if wide and steps > _MAX_WIDE_BINS + 1:
        return _MAX_WIDE_BINS + 1
    if not (wide or steps < _MAX_BINS):
        raise ValueError(
            f"bins of {step} from {start} to {stop} are too many to number; "
            "if an extreme is a fill value, give the range explicitly"
        )
    rounded_steps = math.floor(steps + 0.5)
    return rounded_steps if start + rounded_steps * step >= stop else rounded_steps + 1
