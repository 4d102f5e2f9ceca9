"""Zone centroids against shapes with known answers."""

import pytest

from meterlake.operators.geo import zone_centroids
from meterlake.schemas import ZONE_VERTICES


def ring(loc, part, ring_no, pts):
    return [(loc, part, ring_no, i, float(x), float(y)) for i, (x, y) in enumerate(pts)]


def square(x0, y0, x1, y1, clockwise=True):
    pts = [(x0, y0), (x0, y1), (x1, y1), (x1, y0), (x0, y0)]
    return pts if clockwise else list(reversed(pts))


def test_square_with_hole(spark):
    rows = ring(1, 0, 0, square(0, 0, 4, 4)) + ring(1, 0, 1, square(0.5, 0.5, 1.5, 1.5, clockwise=False))
    r = zone_centroids(spark.createDataFrame(rows, ZONE_VERTICES)).collect()[0]
    assert r["lon"] == pytest.approx(31 / 15)
    assert r["lat"] == pytest.approx(31 / 15)


def test_two_parts(spark):
    rows = ring(2, 0, 0, square(0, 0, 1, 1)) + ring(2, 1, 0, square(2, 0, 4, 2))
    r = zone_centroids(spark.createDataFrame(rows, ZONE_VERTICES)).collect()[0]
    assert r["lon"] == pytest.approx(2.5)
    assert r["lat"] == pytest.approx(0.9)


def test_winding_and_repeated_vertex_do_not_matter(spark):
    pts = square(-74.0, 40.5, -73.9, 40.6, clockwise=False)
    pts = pts[:2] + [pts[1]] + pts[2:]
    r = zone_centroids(spark.createDataFrame(ring(3, 0, 0, pts), ZONE_VERTICES)).collect()[0]
    assert r["lon"] == pytest.approx(-73.95, abs=1e-12)
    assert r["lat"] == pytest.approx(40.55, abs=1e-12)


def test_zone_without_vertices_absent(spark):
    rows = ring(4, 0, 0, square(0, 0, 1, 1))
    ids = [r["location_id"] for r in zone_centroids(spark.createDataFrame(rows, ZONE_VERTICES)).collect()]
    assert ids == [4]
