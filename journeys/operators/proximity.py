"""Joining points by distance and time without comparing all with all.

The globe is laid into a grid of cubes, in which distances are the same everywhere, at the poles and the
date line too. Each point on the left is sent to the cubes, and to the time slots, that its reach
touches; each on the right lies in one. Pairs then meet by equality of cube and slot, exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from journeys.functions.columns import EARTH_RADIUS_KM, great_circle_km


def _axes(lon: Column, lat: Column) -> dict[str, Column]:
    """Coordinates in kilometres from the centre of the globe."""
    lon, lat = F.radians(lon), F.radians(lat)
    axes = {"_x": F.cos(lat) * F.cos(lon), "_y": F.cos(lat) * F.sin(lon), "_z": F.sin(lat)}
    return {name: axis * EARTH_RADIUS_KM for name, axis in axes.items()}


def _every(low: Column, high: Column, size: float) -> Column:
    return F.explode(F.sequence(F.floor(low / size), F.floor(high / size)))


def join_nearby(left: DataFrame, right: DataFrame, km: float, before_us: int, cube_km: float | None = None) -> DataFrame:
    """Pairs at most ``km`` apart where the right's time is up to ``before_us`` before the left's.

    Both sides have ``lon``, ``lat`` and ``us`` (microseconds); rows missing any of them pair with none. Gives
    the structs ``left`` and ``right``, with ``distance_km`` and ``gap_us``. Cubes are four times as wide as
    the distance, so that most points touch one or two.
    """
    size, reach = cube_km or 4 * km, km * 1.001  # a straight line is never longer than the way over ground
    keys = ["_x", "_y", "_z", "_slot"]
    left = left.select(F.struct("*").alias("left"), _every(F.col("us") - before_us, F.col("us"), before_us).alias("_slot"))
    for name, axis in _axes(F.col("left.lon"), F.col("left.lat")).items():
        left = left.select("*", _every(axis - reach, axis + reach, size).alias(name))
    places = {name: F.floor(axis / size) for name, axis in _axes(F.col("lon"), F.col("lat")).items()}
    right = right.select(F.struct("*").alias("right"), F.floor(F.col("us") / before_us).alias("_slot"), *[c.alias(n) for n, c in places.items()])
    gap = F.col("left.us") - F.col("right.us")
    distance = great_circle_km("left.lon", "left.lat", "right.lon", "right.lat")
    pairs = left.join(right, keys).select("left", "right", distance.alias("distance_km"), gap.alias("gap_us"))
    return pairs.where((F.col("distance_km") <= km) & F.col("gap_us").between(0, before_us))
