"""Districts of planted groups of stations; all trips are made up for the test."""

import itertools

from ridelens.plans import districts


def grouped(spark, trips):
    rows = districts.station_districts(spark.createDataFrame(trips, "start_station_id string, end_station_id string")).collect()
    return {r.station_id: (r.district, r.trips, r.inside_trips) for r in rows}


def test_planted_groups_are_found_in_any_row_order(spark):
    groups = [[f"{name}{n}" for n in range(5)] for name in "abcd"]
    trips = [pair for group in groups for pair in itertools.permutations(group, 2)]
    trips += [(one[0], other[1]) for one, other in itertools.pairwise(groups)] * 2  # repeated rows count
    trips += [("x", "y"), ("y", "x"), ("alone", "alone"), ("a0", None), (None, "new"), (None, None)]
    found = grouped(spark, trips)
    assert {s: d for s, (d, _, _) in found.items()} == {s: g[0] for g in [*groups, ["x", "y"]] for s in g}
    assert found["a0"] == ("a0", 10, 8) and found["b0"] == ("b0", 10, 8) and found["b2"] == ("b0", 8, 8) and found["x"] == ("x", 2, 2)
    assert grouped(spark, trips[::-1]) == found


def test_no_trips_between_stations(spark):
    assert grouped(spark, [("a", "a"), (None, "b")]) == {}
