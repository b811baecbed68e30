"""Study grid definitions: cell extents and the mapping from timestamps to time steps."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    date_add,
    datediff,
    dayofmonth,
    dayofyear,
    hour,
    lit,
)

from embergrid.functions.clock import hour_of_week


@dataclass(frozen=True)
class Span:
    """An inclusive range of cell indexes along one axis."""

    first: int
    last: int

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(
                f"An axis cannot run from {self.first} down to {self.last}"
            )

    @property
    def size(self) -> int:
        return self.last - self.first + 1


@dataclass(frozen=True)
class TimeAxis:
    """A mapping from timestamps to steps. If ``wraps``, the first and last steps are adjacent."""

    step_of: Callable[[Column], Column]
    span: Span
    wraps: bool = False


DAY_OF_MONTH = TimeAxis(dayofmonth, Span(1, 31))
DAY_OF_YEAR = TimeAxis(dayofyear, Span(1, 366))
HOUR_OF_WEEK = TimeAxis(hour_of_week, Span(0, 167), wraps=True)


@dataclass(frozen=True)
class Period:
    """An inclusive date range. Its time axes are zero-based and non-cyclic."""

    first_day: date
    last_day: date

    @property
    def days(self) -> int:
        return (self.last_day - self.first_day).days + 1

    @property
    def daily(self) -> TimeAxis:
        return TimeAxis(self.day_number, Span(0, self.days - 1))

    @property
    def hourly(self) -> TimeAxis:
        return TimeAxis(self.hour_number, Span(0, self.days * 24 - 1))

    def day_number(self, ts: Column) -> Column:
        """Return the number of days from the start of the period to ``ts``."""
        return datediff(ts.cast("date"), lit(self.first_day))

    def hour_number(self, ts: Column) -> Column:
        """Return the number of whole hours from the start of the period to ``ts``."""
        return self.day_number(ts) * 24 + hour(ts)

    def date_of(self, day_number: Column) -> Column:
        """Convert a day offset to a date. Inverse of :meth:`day_number`."""
        return date_add(lit(self.first_day), day_number)


@dataclass(frozen=True)
class Grid:
    """A rectangular grid of square cells ``step`` degrees wide, with optional time axis ``z``."""

    step: float
    x: Span
    y: Span
    time: TimeAxis | None = None

    def __post_init__(self) -> None:
        if not self.step > 0:
            raise ValueError(f"The step of a grid must be positive, not {self.step}")

    @classmethod
    def over(
        cls,
        bounds: tuple[float, float, float, float],
        step: float,
        time: TimeAxis | None = None,
    ) -> Grid:
        """The grid whose first and last cells start at the corners ``xmin, ymin, xmax, ymax``."""
        xmin, ymin, xmax, ymax = (round(bound / step) for bound in bounds)
        return cls(step, Span(xmin, xmax), Span(ymin, ymax), time)

    def with_time(self, time: TimeAxis | None) -> Grid:
        """Return a copy with the time axis replaced, or removed if ``time`` is ``None``."""
        return replace(self, time=time)

    @property
    def spans(self) -> dict[str, Span]:
        spatial_spans = {"x": self.x, "y": self.y}
        return {**spatial_spans, "z": self.time.span} if self.time else spatial_spans

    @property
    def axes(self) -> list[str]:
        return list(self.spans)

    @property
    def cells(self) -> int:
        """The total number of cells, including empty ones."""
        return math.prod(span.size for span in self.spans.values())

    @property
    def wraps(self) -> bool:
        return bool(self.time and self.time.wraps)

    def surroundings(self, margin: int) -> tuple[float, ...]:
        """``xmin, ymin, xmax, ymax`` in degrees, ``margin`` cells beyond the grid on each side."""
        low = (self.x.first - margin, self.y.first - margin)
        high = (self.x.last + 1 + margin, self.y.last + 1 + margin)
        return tuple(index * self.step for index in low + high)

    def contains(self) -> Column:
        """Check whether a row's axis columns are within the grid bounds."""
        in_bounds = (
            col(axis).between(span.first, span.last)
            for axis, span in self.spans.items()
        )
        return reduce(and_, in_bounds)

    def cell_number(self) -> Column:
        """Return the zero-based flat index of a row's cell, ordered by time, then x, then y."""
        flat_index = lit(0).cast("long")
        for axis, span in self._numbering_order():
            flat_index = flat_index * span.size + (col(axis) - span.first)
        return flat_index

    def cell_at(self, flat_index: Column) -> dict[str, Column]:
        """Convert a flat index to indexes keyed by axis name. Inverse of :meth:`cell_number`."""
        indexes = {}
        for axis, span in reversed(self._numbering_order()):
            indexes[axis] = (flat_index % span.size + span.first).cast("int")
            flat_index = call_function("div", flat_index, lit(span.size))
        return {axis: indexes[axis] for axis in self.axes}

    def _numbering_order(self) -> list[tuple[str, Span]]:
        return [
            (axis, self.spans[axis]) for axis in ("z", "x", "y") if axis in self.spans
        ]


# Default study area (xmin, ymin, xmax, ymax) and cell size, both in degrees.
STUDY_AREA = (-74.50, 40.50, -73.70, 40.90)
CELL_STEP = 0.01

STUDY_PLANE = Grid.over(STUDY_AREA, CELL_STEP)
STUDY_GRID = STUDY_PLANE.with_time(DAY_OF_MONTH)
