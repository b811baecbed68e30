"""DataFrame transformations.

All operators use these column conventions:

* *points* have ``lon`` and ``lat``, in degrees, treated as planar coordinates;
* *events* are points with a timezone-naive timestamp ``ts``;
* *rectangles* have ``xmin``, ``ymin``, ``xmax`` and ``ymax``;
* a *cube* has one row per occupied grid cell: ``x``, ``y``, optionally ``z``, and ``trips``.
"""
