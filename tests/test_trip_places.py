"""The nearest station of every trip end against a comparison with all stations. All places are made up for the test."""

import datetime as dt
import math
import random

import pytest

from ridelens.plans import trip_places
from ridelens.schema import CSV_FIELDS, RAW_SCHEMA

DIRECTORY_SCHEMA = "station_id string, station_name string, lat double, lng double"


def metres(a, b):
    (lat_a, lng_a), (lat_b, lng_b) = ([math.radians(x) for x in place] for place in (a, b))
    across = math.cos(lat_a) * math.cos(lat_b) * math.sin((lng_b - lng_a) / 2) ** 2
    return 2 * 6_371_000 * math.asin(math.sqrt(min(1, math.sin((lat_b - lat_a) / 2) ** 2 + across)))


def test_nearest_station_at_any_distance(spark):
    draw = random.Random(3)
    near = lambda spread: (45 + draw.gauss(0, spread), 7 + draw.gauss(0, spread))
    known = [(f"s{n}", None, *near(0.05)) for n in range(150)] + [("far", "Far", -17.0, 179.99), ("pole", "Pole", 89.99, 10.0)]
    asked = [near(draw.choice([0.01, 0.1, 2, 20])) for _ in range(300)] + [(-17.0, -179.99), (90.0, -120.0), (-90.0, 0.0), (-45.0, -173.0), known[0][2:]]
    found = trip_places.nearest_stations(
        spark.createDataFrame(asked * 2, "lat double, lng double"), spark.createDataFrame([*known, ("nowhere", "N", None, 7.0)], DIRECTORY_SCHEMA)).collect()
    assert len(found) == len(asked)
    for row in found:
        gap, station = min((metres((row.lat, row.lng), x[2:]), x[0]) for x in known)
        assert row.station_id == station and row.gap_m == pytest.approx(gap, abs=1e-3)


def test_only_ends_without_a_station_are_completed(spark):
    def row(**fields):
        return tuple(({"started_at": "2025-01-01 08:00:00"} | fields).get(c) for c in CSV_FIELDS) + ("a.csv", dt.datetime(2025, 2, 1))

    place = {"start_lat": "45.0", "start_lng": "7.0"}
    rows = [row(ride_id="done", **place), row(ride_id="done", **place), row(ride_id="named", start_station_name="Own", **place),
            row(ride_id="numbered", start_station_id="own", **place), row(ride_id="blank", start_station_id=" ", end_lat="45", end_lng="7.11"),
            row(ride_id="zero", start_lat="0.0", start_lng="0"), row(ride_id="half", start_lat="45"), row(ride_id="undated", **(place | {"started_at": "x"}))]
    known = spark.createDataFrame([("b", "B", 45.0, 7.1), ("a", None, 45.0, 7.1), ("c", "C", 45.0, 7.3)], DIRECTORY_SCHEMA)
    raw = spark.createDataFrame(rows, RAW_SCHEMA)
    found = [(r.ride_id, r.start_station_id, r.start_station_name, r.end_station_id, r.start_gap_m is None, r.end_gap_m is None)
             for r in trip_places.complete_trip_stations(raw, known).collect()]
    assert sorted(found) == sorted([
        ("done", "a", None, None, False, True), ("done", "a", None, None, False, True), ("named", None, "Own", None, True, True),
        ("numbered", "own", None, None, True, True), ("blank", None, None, "a", True, False),
        ("zero", None, None, None, True, True), ("half", None, None, None, True, True)])
    assert all(r.start_gap_m is None and r.start_station_id is None for r in trip_places.complete_trip_stations(raw, known.limit(0)).where("ride_id = 'done'").collect())
