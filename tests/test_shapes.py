"""Tests for polygon metrics, bounding-box filters and grid cell intersection."""

import math
import random
from fractions import Fraction
from itertools import pairwise, product

import pytest

from tests.support import make_box_ring, make_ring, rows
from wattshed.functions.geometry import (
    BoundingBox,
    from_utm,
    point_count,
    to_utm,
    to_wkt,
)
from wattshed.operators.shapes import (
    with_shape_metrics,
    intersecting_cells,
    filter_by_bbox,
)
from wattshed.sources.schemas import GEOMETRY_TYPE


@pytest.fixture
def layer(frame):
    return lambda **shapes: frame(
        shapes.items(), f"name string, geometry {GEOMETRY_TYPE}"
    )


def test_utm_projection_matches_reference_values_and_round_trips(layer):
    points = make_ring((-69, 0), (-69, -45), (-66, 0), (-109.35, -27.12))
    projected = (
        layer(a=[[points]])
        .select(to_utm("geometry").alias("g"))
        .selectExpr("inline(g[0][0])")
    )
    origin, south, east, *_ = projected.collect()
    assert origin == pytest.approx((500_000, 10_000_000), abs=1e-6)
    # Reference values: the WGS84 meridian arc to 45 degrees, and the easting of a UTM zone's edge on the equator.
    assert south.y == pytest.approx(10_000_000 - 0.9996 * 4_984_944.378, abs=1e-3)
    assert east.x == pytest.approx(833_978.557, abs=1e-3)
    for (actual,), point in zip(projected.select(from_utm("x", "y")).collect(), points):
        assert actual.asDict() == pytest.approx(point, abs=1e-8)


def test_shape_metrics_subtract_holes_and_ignore_winding_order(layer):
    exterior = make_box_ring(-70, -34, -69, -33)
    hole = make_box_ring(-70 + 0.1, -33.6, -69.7, -33.4)
    island = make_box_ring(-68, -34, -67.8, -33.8)
    shapes = layer(
        a=[[exterior, hole], [island]],
        b=[[exterior[::-1], hole], [island[::-1]]],
        empty=[],
    )
    a, b, empty = with_shape_metrics(shapes).orderBy("name").collect()
    assert (a.polygons, a.holes) == (2, 1)
    assert (a.lon, a.lat) == pytest.approx(
        (-69.5 + 0.04 * (69.8 - 67.9), -33.5 + 0.04 * (33.5 - 33.9))
    )
    assert a.area_km2 == pytest.approx(10_297, rel=1e-3)
    assert b[1:] == pytest.approx(a[1:], rel=1e-12)
    assert empty[1:] == (0, 0, 0.0, None, None, None, None)


def test_bbox_filter_handles_edges_holes_and_unbounded_sides(layer):
    shapes = layer(
        corner_cut=[[make_ring((-1, 2), (2, -1), (-5, -5))]],
        envelope_only=[[make_ring((-3, 2), (2, -3), (-5, -5))]],
        touching=[[make_box_ring(-1, -1, 0, 0)]],
        around=[[make_box_ring(-9, -9, 9, 9)]],
        hollow=[[make_box_ring(-9, -9, 9, 9), make_box_ring(-8, -8, 8, 8)]],
        empty=[],
    )
    assert rows(filter_by_bbox(shapes, BoundingBox(0, 0, 1, 1)), "name") == [
        ("around",),
        ("corner_cut",),
        ("touching",),
    ]
    assert ("hollow",) in rows(
        filter_by_bbox(shapes, BoundingBox(west=0, south=0)), "name"
    )


def test_wkt_and_point_count(layer):
    shapes = layer(a=[[make_ring((0, 0), (1, 0), (0, 1.5))]], b=[])
    assert rows(shapes.select(point_count("geometry"), to_wkt("geometry"))) == [
        (0, "MULTIPOLYGON EMPTY"),
        (4, "MULTIPOLYGON (((0.0 0.0, 1.0 0.0, 0.0 1.5, 0.0 0.0)))"),
    ]


def intersects_cell_exact(geometry: list, row: int, column: int) -> bool:
    """Return whether an edge intersects the cell or the geometry contains its centre, using rational arithmetic."""
    half, crossings = Fraction(1, 2), 0
    for ring in (ring for polygon in geometry for ring in polygon):
        offsets = [
            (10 * Fraction(str(p["lon"])) - column, 10 * Fraction(str(p["lat"])) - row)
            for p in ring
        ]
        for a, b in pairwise(offsets):
            t_enter, t_exit = 0, 1
            for start, end in zip(a, b):
                if start != end:
                    t_near, t_far = sorted(
                        (side - start) / (end - start) for side in (-half, half)
                    )
                    t_enter = max(t_enter, t_near)
                    t_exit = min(t_exit, t_far)
                elif abs(start) > half:
                    t_exit = -1
            if t_enter <= t_exit:
                return True
            crossings += (a[1] > 0) != (b[1] > 0) and a[0] - a[1] * (b[0] - a[0]) / (
                b[1] - a[1]
            ) > 0
    return crossings % 2 == 1


def test_intersecting_cells_equals_brute_force(layer):
    rng = random.Random(7)

    def make_star_ring(
        min_radius: float, max_radius: float, num_vertices: int
    ) -> list[dict]:
        polar = [
            (rng.uniform(min_radius, max_radius), 2 * math.pi * i / num_vertices)
            for i in range(num_vertices)
        ]
        return make_ring(
            *(
                (round(r * math.cos(angle), 2), round(r * math.sin(angle), 2))
                for r, angle in polar
            )
        )

    shapes = {f"star{n}": [[make_star_ring(0.05, 0.8, 9)]] for n in range(5)}
    shapes |= {
        f"holed{n}": [[make_star_ring(0.6, 0.8, 12), make_star_ring(0.2, 0.4, 7)[::-1]]]
        for n in range(3)
    }
    shapes |= {
        "speck": [[make_box_ring(0.01, 0.01, 0.02, 0.02)]],
        "on_borders": [[make_box_ring(-0.05, -0.15, 0.25, 0.35)]],
        "two_parts": [
            [make_box_ring(-0.7, -0.2, -0.4, 0.2)],
            [make_box_ring(0.4, -0.2, 0.7, 0.2)],
        ],
        "empty": [],
    }
    grid_cells = list(product(range(-9, 10), repeat=2))
    expected = [
        (name, *cell)
        for name, shape in shapes.items()
        for cell in grid_cells
        if intersects_cell_exact(shape, *cell)
    ]
    assert rows(intersecting_cells(layer(**shapes), ["name"])) == sorted(expected)
