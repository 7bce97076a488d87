"""Joins of points on the globe by distance.

Points become places on the unit sphere, and space is cut into cubes as wide as the reach.  All
points in reach then lie in the 27 cubes around a point, at the poles and across the 180th meridian too.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomkit.session import stored

EARTH_KM = 6371.0


def totals_in_reach(points: DataFrame, lat: str, lon: str, value: str, km: float) -> DataFrame:
    """``points`` with ``n_near`` and ``near``: how many points lie within ``km``, and their summed ``value``.

    A point is in its own reach.  Points without a place on the globe are left out; null values
    add nothing, and a sum of nulls only is null.  Points at one place are summed up before places are
    compared.  ``km`` is at most a quarter of the way round the globe.
    """
    chord = 2 * math.sin(km / (2 * EARTH_KM))
    on_globe = points.where(F.col(lat).between(-90, 90) & F.col(lon).between(-180, 180))
    phi, lam = F.radians(F.col(lat).cast("double")), F.radians(F.col(lon).cast("double"))
    axes = {"x": F.cos(phi) * F.cos(lam), "y": F.cos(phi) * F.sin(lam), "z": F.sin(phi)}
    places = stored(on_globe.groupBy(lat, lon).agg(F.count("*").alias("n"), F.sum(value).alias("total")).select(
        "*", *(axis.alias(name) for name, axis in axes.items())), "places")

    def cube(axis: str):
        return F.floor(F.col(axis) / (chord * (1 + 1e-9)))

    around = places.select(lat, lon, *axes, *(cube(a).alias(f"c{a}") for a in axes))
    for axis in axes:
        around = around.withColumn(f"c{axis}", F.explode(F.array(*(F.col(f"c{axis}") + step for step in (-1, 0, 1)))))
    others = places.select("n", "total", *(F.col(a).alias(f"o{a}") for a in axes), *(cube(a).alias(f"c{a}") for a in axes))
    apart = sum((F.col(a) - F.col(f"o{a}")) * (F.col(a) - F.col(f"o{a}")) for a in axes)
    near = around.join(others, [f"c{a}" for a in axes]).where(apart <= chord * chord).groupBy(lat, lon).agg(
        F.sum("n").alias("n_near"), F.sum("total").alias("near"))
    return on_globe.join(near, [lat, lon])
