"""Great-circle distances, and a 3D spatial grid with no discontinuity at the antimeridian or the poles."""

import math
from itertools import product

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    asin,
    col,
    cos,
    floor,
    least,
    lit,
    radians,
    sin,
    sqrt,
    struct,
)

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")


def is_valid_coordinate(
    latitude: str = "latitude", longitude: str = "longitude"
) -> Column:
    return col(latitude).between(-90, 90) & col(longitude).between(-180, 180)


def great_circle_km(
    lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column
) -> Column:
    sin_half_dlat = sin(radians(lat_b - lat_a) / 2)
    sin_half_dlon = sin(radians(lon_b - lon_a) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + cos(radians(lat_a)) * cos(radians(lat_b)) * sin_half_dlon * sin_half_dlon
    )
    return 2 * EARTH_RADIUS_KM * asin(sqrt(least(haversine, lit(1.0))))


def point(latitude: str = "latitude", longitude: str = "longitude") -> Column:
    """Build a struct of latitude and longitude in degrees and Earth-centred x, y and z coordinates in kilometres."""
    lat_rad = radians(latitude)
    lon_rad = radians(longitude)
    return struct(
        col(latitude).alias("latitude"),
        col(longitude).alias("longitude"),
        (EARTH_RADIUS_KM * cos(lat_rad) * cos(lon_rad)).alias("x"),
        (EARTH_RADIUS_KM * cos(lat_rad) * sin(lon_rad)).alias("y"),
        (EARTH_RADIUS_KM * sin(lat_rad)).alias("z"),
    )


def distance_km(a: Column, b: Column) -> Column:
    """Return the great-circle distance between two `point` structs."""
    return great_circle_km(a["latitude"], a["longitude"], b["latitude"], b["longitude"])


def chord_km(arc_km: float) -> float:
    """Convert a great-circle arc length to its chord length."""
    return 2 * EARTH_RADIUS_KM * math.sin(arc_km / (2 * EARTH_RADIUS_KM))


def cube(location: Column, cell_size_km: float) -> Column:
    """Return the grid cell that contains a `point`."""
    return struct(*(floor(location[axis] / cell_size_km).alias(axis) for axis in AXES))


def neighbouring_grid_cells(location: Column, cell_size_km: float) -> Column:
    """Return the eight grid cells that together cover a radius of half the cell size around a `point`."""
    min_cell = {axis: floor(location[axis] / cell_size_km - 0.5) for axis in AXES}
    cells = [
        struct(
            *(
                (min_cell[axis] + offset).alias(axis)
                for axis, offset in zip(AXES, offsets)
            )
        )
        for offsets in product((0, 1), repeat=3)
    ]
    return array(*cells)
