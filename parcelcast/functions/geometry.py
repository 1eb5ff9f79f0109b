"""Geospatial regions and point expressions."""

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Box:
    """A longitude/latitude bounding box, including its boundary."""

    west: float
    south: float
    east: float
    north: float

    def __post_init__(self) -> None:
        if self.west > self.east or self.south > self.north:
            raise ValueError(f"{self} is empty")

    def contains(self, lon: Column, lat: Column) -> Column:
        """Check whether the point is in the box. Return false if either coordinate is null."""
        inside = lon.between(self.west, self.east) & lat.between(self.south, self.north)
        return F.coalesce(inside, F.lit(False))


@dataclass(frozen=True)
class Polygon:
    """A convex or concave polygon of (longitude, latitude) vertices, including its boundary."""

    corners: tuple[tuple[float, float], ...]

    def __post_init__(self) -> None:
        if len(self.corners) < 3:
            raise ValueError("A polygon needs at least three corners")

    def contains(self, lon: Column, lat: Column) -> Column:
        """Run a point-in-polygon test using the even-odd rule. Return false if either coordinate is null.

        The test avoids division, so integer coordinates on a diagonal edge are detected exactly.
        """
        crossing_checks, boundary_checks = [], []
        for edge in zip(self.corners, (*self.corners[1:], self.corners[0])):
            (x0, y0), (x1, y1) = sorted(edge, key=lambda vertex: vertex[1])
            cross_product = (lat - float(y0)) * (x1 - x0) - (lon - float(x0)) * (
                y1 - y0
            )
            crossing_checks.append((lat >= y0) & (lat < y1) & (cross_product > 0))
            boundary_checks.append(
                (cross_product == 0)
                & Box(min(x0, x1), y0, max(x0, x1), y1).contains(lon, lat)
            )
        return F.coalesce(
            reduce(operator.ne, crossing_checks)
            | reduce(operator.or_, boundary_checks),
            F.lit(False),
        )


def make_point(lon: Column, lat: Column, values: Column) -> Column:
    """Build the array ``[lon, lat, values...]``, preserving null elements. A null ``values`` is treated as empty."""
    return F.concat(F.array(lon, lat), F.coalesce(values, F.array()))
