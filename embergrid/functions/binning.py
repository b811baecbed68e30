"""Spatial binning into analysis cells and index tiles.

*Cells* have a user-defined step and appear in results. *Tiles* are only used as join keys.
They form a pyramid: a level-0 tile is one *unit* wide, about a millionth of a degree, and
the side length doubles at each level.

Like :mod:`embergrid.functions.formats`, these functions take and return SQL expression strings.
"""

UNITS_PER_DEGREE = 2**20
TOP_LEVEL = 29

_INT_MIN, _INT_MAX = -(2**31), 2**31 - 1
_HALF_WORLD = 2 ** (TOP_LEVEL - 1)


def cell_index(coordinate: str, step: float) -> str:
    """Compute ``floor(coordinate / step)`` in double precision, clamped to the 32-bit range.

    Floating-point rounding applies, so 40.76 with a step of 0.01 falls in cell 4075.
    """
    index = f"least(greatest(floor({coordinate} / {float(step)!r}D), {_INT_MIN}), {_INT_MAX})"
    return f"if({coordinate} IS NULL, NULL, int({index}))"


def unit_index(coordinate: str) -> str:
    """Return a coordinate's level-0 tile index, from 0 to ``2**TOP_LEVEL - 1``.

    Coordinates beyond 256 degrees are clamped to the outermost tiles. The mapping is monotonically
    non-decreasing, which is enough to guarantee that tile joins never miss a matching pair.
    """
    units = f"floor({coordinate} * {UNITS_PER_DEGREE})"
    return (
        f"(least(greatest({units}, {-_HALF_WORLD}), {_HALF_WORLD - 1}) + {_HALF_WORLD})"
    )


def tile_index(coordinate: str, level: str | int) -> str:
    """Return the tile column or row containing a coordinate at ``level``."""
    return f"shiftright({unit_index(coordinate)}, {level})"


def tile_center(index: str, level: int) -> str:
    """Return the center coordinate of a tile column or row."""
    return f"(({index} + 0.5D) * {2**level} - {_HALF_WORLD}) / {UNITS_PER_DEGREE}"


def tile_key(level: str | int, column: str, row: str) -> str:
    """Pack a tile's level, column and row into one long, so that joins hash a single key."""
    return f"shiftleft(shiftleft(bigint({level}), {TOP_LEVEL}) + {column}, {TOP_LEVEL}) + {row}"


def point_tile_key(lon: str, lat: str, level: str | int) -> str:
    """Return the key of the tile containing a point at ``level``."""
    return tile_key(level, tile_index(lon, level), tile_index(lat, level))
