"""Planar geometry for points and axis-aligned rectangles."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import col, greatest, least, lit

BOUNDS = ("xmin", "ymin", "xmax", "ymax")


class Box(NamedTuple):
    """A bounding box defined by four column expressions. All bounds are inclusive."""

    xmin: Column
    ymin: Column
    xmax: Column
    ymax: Column

    @classmethod
    def from_columns(cls, suffix: str = "") -> Box:
        """Build a box from columns ``xmin``, ``ymin``, ``xmax``, ``ymax``, optionally suffixed."""
        return cls(*(col(name + suffix) for name in BOUNDS))

    @classmethod
    def from_struct(cls, struct: Column) -> Box:
        """Build a box from the fields of a struct column."""
        return cls(*(struct[name] for name in BOUNDS))

    @classmethod
    def from_numbers(cls, bounds: Sequence[float]) -> Box:
        """Build a box from literals, which allows predicate pushdown to Parquet scans."""
        return cls(*(lit(float(bound)) for bound in bounds))

    @property
    def width(self) -> Column:
        return self.xmax - self.xmin

    @property
    def height(self) -> Column:
        return self.ymax - self.ymin

    @property
    def area(self) -> Column:
        return self.width * self.height

    @property
    def is_inverted(self) -> Column:
        return (self.xmin > self.xmax) | (self.ymin > self.ymax)

    @property
    def has_area(self) -> Column:
        return (self.xmin < self.xmax) & (self.ymin < self.ymax)

    def contains(self, lon: Column, lat: Column) -> Column:
        """Check if a point is inside or on the boundary. An inverted box contains no points."""
        return lon.between(self.xmin, self.xmax) & lat.between(self.ymin, self.ymax)

    def intersection(self, other: Box) -> Box:
        """Return the intersection, which is inverted if the boxes are disjoint."""
        return Box(
            greatest(self.xmin, other.xmin),
            greatest(self.ymin, other.ymin),
            least(self.xmax, other.xmax),
            least(self.ymax, other.ymax),
        )


def squared_length(dx: Column, dy: Column) -> Column:
    """Return the squared Euclidean length, ``dx*dx + dy*dy``."""
    return dx * dx + dy * dy


def squared_radius(radius: float) -> float:
    """Square a radius, rounding to 15 significant digits so 0.005 gives the double 0.000025."""
    return float(f"{radius * radius:.15g}")


def pad_radius(radius: float) -> float:
    """Add a small tolerance to ``radius`` so that a coarse prefilter has no false negatives."""
    return radius * (1 + 1e-6)
