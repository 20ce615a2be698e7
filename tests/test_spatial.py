import math
import random

from sparkprep.operators.spatial import spatial_match, trade_area
from tests import brute_force
from tests.support import assert_rows

INVALID_POSITIONS = [
    (None, 0.0),
    (0.0, None),
    (181.0, 0.0),
    (0.0, -91.0),
    (math.nan, 0.0),
    (math.inf, 0.0),
]
RINGS_SCHEMA = "zone int, vertices array<struct<x: double, y: double>>"


def make_points_table(table, positions):
    return table(
        [
            (point_id, *position)
            for point_id, position in enumerate(positions + INVALID_POSITIONS)
        ],
        "id int, lon double, lat double",
    )


def test_spatial_match_equals_brute_force(table, any_size):
    rng = random.Random(1)
    star = [
        (
            math.cos(i * math.pi / 50) * (1 + i % 2),
            math.sin(i * math.pi / 50) * (1 + i % 2),
        )
        for i in range(100)
    ]
    rings = [
        star,
        [*reversed(star), star[-1]],
        [(-2.0, -1.9), (2.0, 2.1), (2.0, -1.9), (-2.0, 2.1)],
        [(-1e-4, -1e-4), (1e-4, -1e-4), (0.0, 1e-4)],
        [(-1e9, -1e9), (1e9, -1e9), (0.0, 1e9)],
        [(500.0, 0.0), (600.0, 0.0), (600.0, 9.0)],
        [(1.0, 1.0)] * 3,
    ]
    square = [(-9.0, -9.0), (9.0, -9.0), (9.0, 9.0), (-9.0, 9.0)]
    invalid_rings = [
        None,
        [],
        square[:2],
        *(
            [*square, invalid_vertex]
            for invalid_vertex in (None, (None, 0.0), (math.nan, 0.0), (0.0, -math.inf))
        ),
    ]
    positions = [(0.0, 0.0), (180.0, 90.0), (-180.0, -90.0), *[(0.25, 0.5)] * 9]
    positions += [(rng.uniform(-2.5, 2.5), rng.uniform(-2.5, 2.5)) for _ in range(400)]

    matched_df = spatial_match(
        make_points_table(table, positions),
        table(enumerate(rings + invalid_rings), RINGS_SCHEMA),
    )
    expected = [
        (point_id, zone)
        for point_id, position in enumerate(positions)
        for zone, ring in enumerate(rings)
        if brute_force.ring_contains(ring, *position)
    ]
    assert {zone for _, zone in expected} == {0, 1, 2, 3, 4}
    assert_rows(matched_df.select("id", "zone"), expected)


def test_trade_area_equals_brute_force(table, any_size):
    rng = random.Random(2)
    circles = [
        (179.9, 10.0, 60.0),
        (-180.0, 10.0, 30.0),
        (20.0, 89.8, 60.0),
        (0.0, -90.0, 40.0),
        (100.0, 80.0, 50.0),
    ]
    circles += [
        (5.0, 5.0, 0.0),
        (5.0, 5.0, 0.5),
        (-60.0, 40.0, 4_000.0),
        (-60.0, -20.0, 30_000.0),
    ]
    invalid_circles = [
        (5.0, 5.0, radius) for radius in (None, -1.0, math.nan, math.inf)
    ] + [(*p, 9e3) for p in INVALID_POSITIONS]
    positions = [
        (5.0, 5.0),
        (5.002, 5.002),
        (180.0, 10.1),
        (-180.0, 10.1),
        (77.0, 90.0),
    ]
    for lon, lat, _ in circles:
        lon_spread = 0.7 if abs(lat) < 70 else 5 if abs(lat) < 85 else 180
        for _ in range(50):
            nearby_point = (
                lon + rng.uniform(-lon_spread, lon_spread) + 180
            ) % 360 - 180, lat + rng.uniform(-0.7, 0.7)
            positions.append((nearby_point[0], max(-90.0, min(90.0, nearby_point[1]))))

    centres_df = table(
        [(centre_id, *c) for centre_id, c in enumerate(circles + invalid_circles)],
        "centre int, lon double, lat double, radius_km double",
    )
    expected = [
        (centre_id, point_id, distance)
        for centre_id, (*centre, radius) in enumerate(circles)
        for point_id, position in enumerate(positions)
        if (distance := brute_force.distance_km(centre, position)) <= radius
    ]
    assert {centre_id for centre_id, *_ in expected} == set(range(len(circles)))
    assert_rows(
        trade_area(centres_df, make_points_table(table, positions)).select(
            "centre", "id", "distance_km"
        ),
        expected,
    )


def test_spatial_match_without_polygons_returns_no_rows(table):
    assert spatial_match(
        make_points_table(table, [(0.0, 0.0)]), table([], RINGS_SCHEMA)
    ).isEmpty()
