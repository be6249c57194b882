"""Spatial functions for polygon columns.

A geometry is `array<array<array<struct<lon, lat>>>>`, nested as polygons, rings and points.
The first ring of a polygon is its exterior and the others are holes. Each geometry is stored in one
row, so every function here is a narrow transformation and needs no shuffle.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import expr

# WGS84 ellipsoid parameters, and the scale factor and false easting shared by all UTM zones.
_EQUATORIAL_RADIUS_M = 6378137.0
_FLATTENING = 1 / 298.257223563
_UTM_SCALE = 0.9996
_FALSE_EASTING_M = 500_000

# Krüger's series for the transverse Mercator projection, to fourth order in the third flattening
# (Karney, "Transverse Mercator with an accuracy of a few nanometers", 2011).
_N = _FLATTENING / (2 - _FLATTENING)
_METRES_PER_RADIAN = (
    _UTM_SCALE * _EQUATORIAL_RADIUS_M / (1 + _N) * (1 + _N**2 / 4 + _N**4 / 64)
)
_FORWARD_SERIES = (
    _N / 2 - 2 * _N**2 / 3 + 5 * _N**3 / 16 + 41 * _N**4 / 180,
    13 * _N**2 / 48 - 3 * _N**3 / 5 + 557 * _N**4 / 1440,
    61 * _N**3 / 240 - 103 * _N**4 / 140,
    49561 * _N**4 / 161280,
)
_INVERSE_SERIES = (
    _N / 2 - 2 * _N**2 / 3 + 37 * _N**3 / 96 - _N**4 / 360,
    _N**2 / 48 + _N**3 / 15 - 437 * _N**4 / 1440,
    17 * _N**3 / 480 - 37 * _N**4 / 840,
    4397 * _N**4 / 161280,
)
_LATITUDE_SERIES = (
    2 * _N - 2 * _N**2 / 3 - 2 * _N**3 + 116 * _N**4 / 45,
    7 * _N**2 / 3 - 8 * _N**3 / 5 - 227 * _N**4 / 45,
    56 * _N**3 / 15 - 136 * _N**4 / 35,
    4279 * _N**4 / 630,
)
_ECCENTRICITY = (_FLATTENING * (2 - _FLATTENING)) ** 0.5


@dataclass(frozen=True)
class UtmZone:
    """A UTM zone. The default is 19 south (EPSG:32719)."""

    central_meridian: int = -69
    false_northing_m: int = 10_000_000


@dataclass(frozen=True)
class BoundingBox:
    """A bounding box in degrees with inclusive bounds. Omitted sides are unbounded."""

    west: float = -360.0
    south: float = -90.0
    east: float = 360.0
    north: float = 90.0


def _harmonic_series_sql(coefficients: tuple[float, ...], term: str) -> str:
    """Build SQL for the sum of `coefficient * term`, substituting 2, 4, ... for `{k}` in `term`."""
    terms = [
        f"{c!r}D * {term.format(k=2 * order)}"
        for order, c in enumerate(coefficients, start=1)
    ]
    return f"({' + '.join(terms)})"


def point_count(geometry: str) -> Column:
    """Count the points in all rings, including closing points. An empty geometry has 0."""
    return expr(f"CAST(size(flatten(flatten({geometry}))) AS bigint)")


def edges(geometry: str) -> Column:
    """Return the edges of all rings as an array of `struct<x0, y0, x1, y1>`."""
    return expr(f"""
        flatten(transform(filter(flatten({geometry}), ring -> size(ring) > 1), ring ->
            transform(sequence(1, size(ring) - 1), i -> struct(
                ring[i - 1].lon AS x0, ring[i - 1].lat AS y0, ring[i].lon AS x1, ring[i].lat AS y1))))
    """)


def to_utm(geometry: str, zone: UtmZone = UtmZone()) -> Column:
    """Project every point to UTM as `struct<x, y>` in metres, including points far outside the zone."""
    sin_lat = "sin(radians(p.lat))"
    conformal = f"""struct(
        sinh(atanh({sin_lat}) - {_ECCENTRICITY!r}D * atanh({_ECCENTRICITY!r}D * {sin_lat})) AS tangent,
        radians(p.lon - ({zone.central_meridian})) AS angle)"""
    spherical = """struct(
        atan2(c.tangent, cos(c.angle)) AS xi,
        atanh(sin(c.angle) / sqrt(1 + c.tangent * c.tangent)) AS eta)"""
    easting = "s.eta + " + _harmonic_series_sql(
        _FORWARD_SERIES, "cos({k} * s.xi) * sinh({k} * s.eta)"
    )
    northing = "s.xi + " + _harmonic_series_sql(
        _FORWARD_SERIES, "sin({k} * s.xi) * cosh({k} * s.eta)"
    )
    projected = f"""struct(
        {_FALSE_EASTING_M} + {_METRES_PER_RADIAN!r}D * ({easting}) AS x,
        {zone.false_northing_m} + {_METRES_PER_RADIAN!r}D * ({northing}) AS y)"""
    return expr(f"""
        transform({geometry}, polygon -> transform(polygon, ring ->
            transform(transform(transform(ring, p -> {conformal}), c -> {spherical}), s -> {projected})))
    """)


def from_utm(x: str, y: str, zone: UtmZone = UtmZone()) -> Column:
    """Convert UTM coordinates in metres to `struct<lon, lat>` in degrees."""
    scaled = f"""struct(
        ({y} - {zone.false_northing_m}) / {_METRES_PER_RADIAN!r}D AS xi,
        ({x} - {_FALSE_EASTING_M}) / {_METRES_PER_RADIAN!r}D AS eta)"""
    spherical = f"""struct(
        p.xi - {_harmonic_series_sql(_INVERSE_SERIES, "sin({k} * p.xi) * cosh({k} * p.eta)")} AS xi,
        p.eta - {_harmonic_series_sql(_INVERSE_SERIES, "cos({k} * p.xi) * sinh({k} * p.eta)")} AS eta)"""
    conformal = "struct(atan2(sinh(s.eta), cos(s.xi)) AS angle, asin(sin(s.xi) / cosh(s.eta)) AS chi)"
    geographic = f"""struct(
        {zone.central_meridian} + degrees(c.angle) AS lon,
        degrees(c.chi + {_harmonic_series_sql(_LATITUDE_SERIES, "sin({k} * c.chi)")}) AS lat)"""
    return expr(
        f"transform(transform(transform(array({scaled}), p -> {spherical}), s -> {conformal}),"
        f" c -> {geographic})[0]"
    )


def area_and_centroid(geometry: str, x: str = "lon", y: str = "lat") -> Column:
    """Compute planar area and centroid from the point fields `x` and `y` as `struct<area, x, y>`, excluding holes.

    Each ring is fan-triangulated from its first point using signed areas, which preserves precision for
    small geometries far from the origin. An empty geometry has area 0 and a null centroid.
    """
    triangle = f"""struct(
        ((ring[i].{x} - ring[0].{x}) * (ring[i + 1].{y} - ring[0].{y})
            - (ring[i + 1].{x} - ring[0].{x}) * (ring[i].{y} - ring[0].{y})) / 2 AS area,
        (ring[0].{x} + ring[i].{x} + ring[i + 1].{x}) / 3 AS x,
        (ring[0].{y} + ring[i].{y} + ring[i + 1].{y}) / 3 AS y)"""

    def weighted_centroid_sql(parts: str, area: str) -> str:
        return f"""aggregate(
            {parts},
            struct(0D AS area, 0D AS x, 0D AS y),
            (total, piece) -> IF(piece.area = 0, total, struct(
                total.area + piece.area AS area,
                total.x + piece.area * piece.x AS x,
                total.y + piece.area * piece.y AS y)),
            total -> struct(
                {area} AS area, try_divide(total.x, total.area) AS x, try_divide(total.y, total.area) AS y))"""

    triangles = f"transform(IF(size(ring) < 3, array(), sequence(1, size(ring) - 2)), i -> {triangle})"
    ring = weighted_centroid_sql(triangles, "IF(ring_no = 0, 1, -1) * abs(total.area)")
    rings = f"flatten(transform({geometry}, polygon -> transform(polygon, (ring, ring_no) -> {ring})))"
    return expr(weighted_centroid_sql(rings, "total.area"))


def intersects_box(edge_array: str, box: BoundingBox) -> Column:
    """Check whether a geometry, given as the output of `edges`, intersects `box`.

    Either an edge intersects the box, or the geometry contains the whole box. The second case is
    detected by ray casting from the box's south-west corner.
    """
    west, south, east, north = (
        f"({float(side)!r}D)" for side in (box.west, box.south, box.east, box.north)
    )
    y_terms = f"(e.x1 - e.x0) * ({south} - e.y0), (e.x1 - e.x0) * ({north} - e.y0)"
    x_terms = f"(e.y1 - e.y0) * ({west} - e.x0), (e.y1 - e.y0) * ({east} - e.x0)"
    return expr(f"""
        exists({edge_array}, e ->
            greatest(e.x0, e.x1) >= {west} AND least(e.x0, e.x1) <= {east}
            AND greatest(e.y0, e.y1) >= {south} AND least(e.y0, e.y1) <= {north}
            AND least({y_terms}) <= greatest({x_terms}) AND greatest({y_terms}) >= least({x_terms}))
        OR size(filter({edge_array}, e ->
            (e.y0 <= {south}) != (e.y1 <= {south})
            AND e.x0 + (e.x1 - e.x0) * try_divide({south} - e.y0, e.y1 - e.y0) < {west})) % 2 = 1
    """)


def to_wkt(geometry: str) -> Column:
    """Serialize a geometry as well-known text (WKT) for loading into spatial databases."""
    ring = "concat('(', array_join(transform(ring, p -> concat(p.lon, ' ', p.lat)), ', '), ')')"
    polygon = f"concat('(', array_join(transform(polygon, ring -> {ring}), ', '), ')')"
    body = f"concat('(', array_join(transform({geometry}, polygon -> {polygon}), ', '), ')')"
    return expr(f"concat('MULTIPOLYGON ', IF(size({geometry}) = 0, 'EMPTY', {body}))")
