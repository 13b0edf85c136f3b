"""Nearest places against brute force."""

import math
import random

from ampline.operators import nearest
from ampline.plans import jobs


def haversine(a, b):
    (la, lo), (lb, lp) = [(math.radians(x), math.radians(y)) for x, y in (a, b)]
    h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lp - lo) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def test_nearest_place(spark):
    draw = random.Random(2)
    anywhere = lambda n: [(math.degrees(math.asin(draw.uniform(-1, 1))), draw.uniform(-180, 180)) for _ in range(n)]
    town = [(47.6 + draw.gauss(0, 0.01), -122.3 + draw.gauss(0, 0.01)) for _ in range(60)]
    edges = [(0.0, 179.999), (0.0, -179.999), (90.0, 0.0), (-90.0, 12.0), (89.99, 90.0), (0.0, 0.0), (0.0, 180.0), (47.6, -122.3)]
    places, points = anywhere(40) + town + edges[1:3], anywhere(150) + town[:20] + edges
    frame = lambda rows: spark.createDataFrame(rows, "latitude double, longitude double")
    found = {(r.latitude, r.longitude): r.km for r in nearest.nearest_km(frame(points + points[:3]), frame(places)).collect()}
    assert set(found) == set(points)
    for point, km in found.items():
        assert math.isclose(km, min(haversine(point, p) for p in places), rel_tol=1e-6, abs_tol=1e-4)
    assert nearest.nearest_km(frame(points), frame([])).count() == 0


def test_fast_charger_distance(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    fast = [(float(r.latitude), float(r.longitude)) for r in jobs.build_station_dimension(spark, root).collect()
            if r.charging_tier == "DC Fast Charging" and r.latitude is not None and r.longitude is not None]
    expected = {}
    for r in jobs.build_registration_fact(spark, root).collect():
        group = expected.setdefault((r.state, r.county, r.city), [0, []])
        group[0] += 1
        if r.vehicle_location and r.vehicle_location.startswith("POINT ("):
            longitude, latitude = map(float, r.vehicle_location[7:-1].split())
            group[1].append(min(haversine((latitude, longitude), p) for p in fast))
    found = jobs.fast_charger_distance(spark, root).collect()
    assert len(found) == len(expected)
    for r in found:
        total, distances = expected[r.state, r.county, r.city]
        assert (r.total_evs, r.located_evs) == (total, len(distances))
        if distances:
            assert math.isclose(r.avg_distance_km, sum(distances) / len(distances), rel_tol=1e-6, abs_tol=1e-4)
            assert math.isclose(r.max_distance_km, max(distances), rel_tol=1e-6, abs_tol=1e-4)
        else:
            assert r.avg_distance_km is None and r.max_distance_km is None
