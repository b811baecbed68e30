"""Embergrid detects spatiotemporal hotspots in point events such as taxi pickups.

The top-level API covers the two main analyses, hot zones and hot cells. See
``embergrid.operators``, ``.models``, ``.jobs`` and ``.streaming`` for everything else.
"""

import sys

from pyspark import cloudpickle

from embergrid.functions.sql import register_functions
from embergrid.grid import (
    DAY_OF_MONTH,
    DAY_OF_YEAR,
    HOUR_OF_WEEK,
    STUDY_GRID,
    Grid,
    Period,
)
from embergrid.operators.cells import cell_counts
from embergrid.operators.getis_ord import gi_star, hot_cells, top_cells
from embergrid.operators.parsing import (
    parse_events,
    parse_points,
    parse_times,
    parse_zones,
)
from embergrid.operators.zones import hot_zones, index_zones, zone_counts, zone_join
from embergrid.sources.text_files import read_trips, read_zones, write_result

__all__ = [
    "DAY_OF_MONTH",
    "DAY_OF_YEAR",
    "HOUR_OF_WEEK",
    "STUDY_GRID",
    "Grid",
    "Period",
    "cell_counts",
    "gi_star",
    "index_zones",
    "parse_events",
    "parse_points",
    "parse_times",
    "parse_zones",
    "register_functions",
    "top_cells",
    "zone_counts",
    "zone_join",
]

# Pickle executor-side functions by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
