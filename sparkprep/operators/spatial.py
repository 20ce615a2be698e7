"""Spatial joins between points and the geometries that contain them.

Each geometry is indexed by the few grid cells it overlaps, at a resolution suited to its size, and each point
probes one cell per resolution in use. This turns a spatial join into an equi-join with no duplicate pairs
and needs no tuning for very large or very small geometries. Coordinates are in degrees.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkprep.functions.columns import ColumnOrName, column, columns
from sparkprep.operators.joins import prefix_colliding_columns
from sparkprep.operators.skew import skew_safe_join
from sparkprep.workspace import materialize

EARTH_RADIUS_KM = 6371.0

# Cell widths are powers of four, so there are at most ten grid resolutions and dividing by a width is exact.
_MIN_CELL_WIDTH = 4.0**-4
# Polygon cells are thin horizontal bands, so ray casting only has to test a few edges per cell.
_BANDS_PER_WIDTH = 16
_MARGIN_DEGREES = 1e-7
_CELL_KEYS = ["_width", "_column", "_row"]


def is_valid_coordinate(lon: ColumnOrName, lat: ColumnOrName) -> Column:
    return column(lon).between(-180, 180) & column(lat).between(-90, 90)


def haversine_km(
    lon_a: ColumnOrName, lat_a: ColumnOrName, lon_b: ColumnOrName, lat_b: ColumnOrName
) -> Column:
    """Return the great-circle distance between two points in kilometres."""
    x_a, y_a, x_b, y_b = (
        F.radians(degrees) for degrees in columns([lon_a, lat_a, lon_b, lat_b])
    )
    haversine = (
        F.sin((y_b - y_a) / 2) ** 2
        + F.cos(y_a) * F.cos(y_b) * F.sin((x_b - x_a) / 2) ** 2
    )
    return (
        2
        * EARTH_RADIUS_KM
        * F.asin(F.sqrt(F.when(haversine > 1, 1.0).otherwise(haversine)))
    )


def spatial_match(
    points_df: DataFrame,
    polygons_df: DataFrame,
    lon: str = "lon",
    lat: str = "lat",
    vertices: str = "vertices",
) -> DataFrame:
    """Join each point to the polygons that contain it (even-odd rule), keeping the other columns of both sides.

    A polygon is a single planar ring of `struct<x, y>` vertices. Rings with fewer than three vertices or a
    non-finite vertex never match, nor do points with invalid coordinates.
    """
    ring = column(vertices)
    is_finite = F.forall(
        ring,
        lambda vertex: (F.abs(vertex.x) < float("inf"))
        & (F.abs(vertex.y) < float("inf")),
    )
    xs, ys = ring["x"], ring["y"]
    next_vertices = F.concat(F.slice(ring, 2, F.size(ring)), F.slice(ring, 1, 1))
    bbox_df = polygons_df.filter((F.size(ring) >= 3) & is_finite).withColumns(
        {
            "_west": F.greatest(F.array_min(xs), F.lit(-180.0)),
            "_east": F.least(F.array_max(xs), F.lit(180.0)),
            "_south": F.greatest(F.array_min(ys), F.lit(-90.0)),
            "_north": F.least(F.array_max(ys), F.lit(90.0)),
            "_edges": F.zip_with(
                ring, next_vertices, lambda a, b: F.struct(a.alias("a"), b.alias("b"))
            ),
        }
    )
    west, east, south, north = columns(["_west", "_east", "_south", "_north"])
    band_height = F.col("_width") / _BANDS_PER_WIDTH
    band_min = F.col("_row") * band_height
    band_max = (F.col("_row") + 1) * band_height
    band_edges = F.filter(
        "_edges",
        lambda e: (F.greatest(e.a.y, e.b.y) >= band_min)
        & (F.least(e.a.y, e.b.y) < band_max),
    )
    cells_df = (
        bbox_df.drop(vertices)
        .filter((west <= east) & (south <= north))
        .withColumn("_width", _cell_width(F.greatest(east - west, north - south) / 4))
        .withColumn("_row", F.explode(_cells_between(south, north, band_height)))
        .withColumn("_edges", band_edges)
        .withColumn("_column", F.explode(_cells_between(west, east, F.col("_width"))))
        .drop("_west", "_east", "_south", "_north")
    )
    x, y = column(lon), column(lat)

    def crosses_ray(e: Column) -> Column:
        return ((e.a.y > y) != (e.b.y > y)) & (
            x < e.a.x + (e.b.x - e.a.x) * F.try_divide(y - e.a.y, e.b.y - e.a.y)
        )

    candidates_df = _join_cells(points_df, cells_df, lon, lat, _BANDS_PER_WIDTH)
    return candidates_df.filter(F.size(F.filter("_edges", crosses_ray)) % 2 == 1).drop(
        "_edges"
    )


def trade_area(
    centres_df: DataFrame,
    points_df: DataFrame,
    radius_km: ColumnOrName = "radius_km",
    lon: str = "lon",
    lat: str = "lat",
) -> DataFrame:
    """Join each centre to the points within its radius, adding `distance_km` to the other columns of both sides.

    Circles may span the antimeridian or a pole. Centres need valid coordinates and a finite, non-negative radius.
    """
    radius = column(radius_km)
    circles_df = centres_df.filter(
        is_valid_coordinate(lon, lat) & (radius >= 0) & (radius < float("inf"))
    )
    circles_df = circles_df.withColumns(
        {"_lon": column(lon), "_lat": column(lat), "_radius": radius}
    ).drop(lon, lat)
    x = F.col("_lon")
    y = F.col("_lat")
    angular_radius = F.col("_radius") / EARTH_RADIUS_KM
    lat_delta, lon_delta, width = columns(["_lat_reach", "_lon_reach", "_width"])
    max_lon_delta = (
        F.degrees(
            F.asin(F.least(F.sin(angular_radius) / F.cos(F.radians(y)), F.lit(1.0)))
        )
        + _MARGIN_DEGREES
    )

    def get_grid_columns(lon_offset: int) -> Column:
        west = F.greatest(x + lon_offset - lon_delta, F.lit(-180.0))
        east = F.least(x + lon_offset + lon_delta, F.lit(180.0))
        return F.when(west <= east, _cells_between(west, east, width)).otherwise(
            F.array()
        )

    south = F.greatest(y - lat_delta, F.lit(-90.0))
    north = F.least(y + lat_delta, F.lit(90.0))
    cells_df = (
        circles_df.withColumn("_lat_reach", F.degrees(angular_radius) + _MARGIN_DEGREES)
        .withColumn(
            "_lon_reach",
            F.when(F.abs(y) + lat_delta < 90, max_lon_delta).otherwise(180.0),
        )
        .withColumn("_width", _cell_width(F.greatest(lat_delta / 2, lon_delta / 16)))
        .withColumn("_row", F.explode(_cells_between(south, north, width)))
        .withColumn(
            "_column",
            F.explode(
                F.array_distinct(F.concat(*map(get_grid_columns, (-360, 0, 360))))
            ),
        )
        .drop("_lat_reach", "_lon_reach")
    )
    candidates_df = _join_cells(points_df, cells_df, lon, lat, 1)
    distances_df = candidates_df.withColumn("distance_km", haversine_km(x, y, lon, lat))
    return distances_df.filter(F.col("distance_km") <= F.col("_radius")).drop(
        "_lon", "_lat", "_radius"
    )


def _cell_width(min_width: Column) -> Column:
    return F.pow(
        4.0,
        F.ceil(
            F.log(
                4.0,
                F.least(F.greatest(min_width, F.lit(_MIN_CELL_WIDTH)), F.lit(360.0)),
            )
        ),
    )


def _cells_between(low: Column, high: Column, cell_size: Column) -> Column:
    return F.sequence(F.floor(low / cell_size), F.floor(high / cell_size))


def _join_cells(
    points_df: DataFrame, cells_df: DataFrame, lon: str, lat: str, rows_per_width: int
) -> DataFrame:
    cells_df = materialize(prefix_colliding_columns(cells_df, points_df), "cells")
    widths = cells_df.agg(F.collect_set("_width")).first()[0]
    width = F.col("_width")
    probes_df = (
        points_df.filter(is_valid_coordinate(lon, lat))
        .withColumn("_width", F.explode(F.lit(widths).cast("array<double>")))
        .withColumns(
            {
                "_column": F.floor(column(lon) / width),
                "_row": F.floor(column(lat) / (width / rows_per_width)),
            }
        )
    )
    return skew_safe_join(probes_df, cells_df, _CELL_KEYS).drop(*_CELL_KEYS)
