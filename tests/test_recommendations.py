"""Test nearby-business search and recommendation list evaluation against brute force."""

from __future__ import annotations

import math
import random

from pytest import approx

from starcast.operators.nearby import join_within_distance
from tests.support import make_df, collect_tuples


def great_circle_km(a, b):
    def to_unit_vector(latitude, longitude):
        lat = math.radians(latitude)
        lon = math.radians(longitude)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return (
        2
        * 6371
        * math.asin(min(math.dist(to_unit_vector(*a), to_unit_vector(*b)) / 2, 1))
    )


def test_distance_join_within_town_near_pole_and_across_antimeridian(any_spark):
    uniform = random.Random(0).uniform
    points = [(uniform(48, 48.06), uniform(11, 11.06)) for _ in range(40)]
    points += [(uniform(89.97, 90), uniform(-180, 180)) for _ in range(40)]
    points += [
        (uniform(-0.02, 0.02), sign * uniform(179.98, 180)) for sign in (1, -1) * 20
    ]
    rows = [
        (i, *point) for i, point in enumerate([*points, (None, 11.0), (90.001, 0.0)])
    ]
    locations_df = make_df(
        any_spark, rows, "business_id int, latitude double, longitude double"
    )
    distances = [
        (i, j, great_circle_km(a, b))
        for i, a in enumerate(points)
        for j, b in enumerate(points)
    ]
    expected = [(i, j, approx(km, abs=1e-6)) for i, j, km in distances if km <= 2]
    assert (
        collect_tuples(join_within_distance(locations_df, locations_df, 2.0))
        == expected
    )
