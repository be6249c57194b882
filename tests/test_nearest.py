"""Tests for the k-nearest-neighbour join, checked against a brute-force search."""

import math
import random

import pytest

from tests.support import rows
from wattshed.operators.nearest import nearest_sites

RANKING_COLUMNS = ("point", "rank", "site")


def generate_skewed_points(seed: int, count: int) -> list[tuple]:
    """Generate points with a third tightly clustered, a tenth co-located, five outliers and the rest spread out."""
    rng = random.Random(seed)
    stddevs = [1e-3] * (count // 3) + [0.0] * (count // 10) + [1e6] * 5
    stddevs += [100.0] * (count - len(stddevs))
    return [
        (n, rng.gauss(5, s), rng.gauss(-5, s), rng.lognormvariate(0, 1.5))
        for n, s in enumerate(stddevs)
    ]


def brute_force_nearest(
    points: list[tuple], sites: list[tuple], k: int, band: tuple | None
) -> list[tuple]:
    ranking = []
    for point, x, y, size in points:
        candidates = [
            site
            for site in sites
            if not band or band[0] * size <= site[3] <= band[1] * size
        ]
        candidates.sort(
            key=lambda site: (
                round(math.hypot(site[1] - x, site[2] - y) * 1e9),
                site[0],
            )
        )
        ranking += [
            (point, rank, site[0]) for rank, site in enumerate(candidates[:k], start=1)
        ]
    return sorted(ranking)


@pytest.fixture
def join(frame):
    def run_nearest_join(points, sites, **options):
        schema = "int, x double, y double, size double"
        return rows(
            nearest_sites(
                frame(points, f"point {schema}"),
                frame(sites, f"site {schema}"),
                **options,
            ),
            *RANKING_COLUMNS,
        )

    return run_nearest_join


@pytest.mark.parametrize("k, band", [(3, None), (1, (0.7, 1.3)), (2, (0.9, 1.1))])
@pytest.mark.parametrize("top_size", [1000, 8])
def test_equals_brute_force_with_and_without_tree_descent(join, k, band, top_size):
    points = generate_skewed_points(1, 150)
    sites = generate_skewed_points(2, 400)
    actual = join(points, sites, k=k, size_band=band, top_size=top_size, leaf_size=8)
    assert actual == brute_force_nearest(points, sites, k, band)


def test_ties_break_on_lowest_site_id_despite_float_error(join):
    assert join(
        [(0, -69.45, 0.0, 1.0)], [(2, -69.5, 0.0, 1.0), (1, -69.4, 0.0, 1.0)]
    ) == [(0, 1, 1)]


def test_handles_fewer_than_k_sites_and_null_coordinates(join):
    points = [(0, 0.0, 0.0, 1.0), (1, None, None, 1.0)]
    assert join(points, [(7, 3.0, 4.0, 1.0), (8, None, None, 1.0)], k=3) == [(0, 1, 7)]
    assert join(points, []) == []
