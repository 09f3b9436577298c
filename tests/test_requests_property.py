"""Per-request answers from running totals equal direct filtering of the trips."""

import datetime as dt
import re
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ridelens.operators.filters import TripFilter
from ridelens.plans import dashboard, requests, rollup
from tests.fixtures import mart_frame

DAY0 = dt.date(2024, 1, 1)
RIDERS = ["member", "casual", "Member", None]
BIKES = ["classic_bike", "electric_bike", "Electric_Scooter", None]

trip = st.tuples(
    st.integers(0, 120).map(lambda d: DAY0 + dt.timedelta(days=d)),
    st.sampled_from(RIDERS),
    st.sampled_from(BIKES),
    st.sampled_from(["A St", "B St", "C St", None]),
    st.one_of(st.none(), st.integers(-60, 5000)),
)
selection = st.one_of(st.none(), st.just([]), st.lists(st.sampled_from(["member", "casual", "Member", "guest", "classic_bike", "electric_bike", "e-bike"]), min_size=1, max_size=3))
request = st.tuples(st.integers(-20, 140), st.integers(-5, 130), selection, selection)


def request_frame(spark, reqs):
    rows = [
        (i + 1, dt.datetime(2025, 1, 1), DAY0 + dt.timedelta(days=s), DAY0 + dt.timedelta(days=s + span), None, r, b)
        for i, (s, span, r, b) in enumerate(reqs)
    ]
    schema = (
        "request_id bigint, requested_at timestamp_ntz, start_date date, end_date date, grain string, "
        "rider_types array<string>, bike_types array<string>"
    )
    return spark.createDataFrame(rows, schema)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(trip, min_size=1, max_size=40), st.lists(request, min_size=1, max_size=6))
def test_kpis_per_request_match_direct_filtering(spark, trips, reqs):
    mart = mart_frame(spark, trips).cache()
    got = {r.request_id: tuple(r)[1:] for r in requests.kpi_summary_per_request(mart, request_frame(spark, reqs)).drop("weekend_trips").collect()}
    for i, (s, span, riders, bikes) in enumerate(reqs):
        if span < 0:
            assert i + 1 not in got
            continue
        flt = TripFilter(DAY0 + dt.timedelta(days=s), DAY0 + dt.timedelta(days=s + span), riders, bikes)
        want = tuple(dashboard.kpi_summary(mart, flt).collect()[0])
        assert got[i + 1][0] == want[0]
        for a, b in zip(got[i + 1][1:], want[1:]):
            assert (a is None and b is None) or a == b or abs(a - b) < 1e-9
    mart.unpersist()


def test_repeated_selections_get_the_rows_of_one_run(spark):
    trips = [
        (DAY0, "member", "classic_bike", "A St", 300),
        (DAY0 + dt.timedelta(days=3), "casual", "electric_bike", "B St", 600),
        (DAY0 + dt.timedelta(days=3), None, "electric_bike", None, None),
    ]
    mart = mart_frame(spark, trips)
    # Requests 1 and 3 repeat one selection; 2 differs from them only by an
    # empty rider list (no condition) instead of NULL (known riders only).
    reqs = [(0, 10, None, None), (0, 10, [], None), (0, 10, None, None), (0, -1, None, None)]
    frame = request_frame(spark, reqs)
    once = requests.once_per_selection(requests.kpi_summary_per_request, mart, frame)
    direct = requests.kpi_summary_per_request(mart, frame)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, direct.collect()))
    got = {r.request_id: r.trips for r in once.collect()}
    assert got == {1: 2, 2: 3, 3: 2}


def test_busiest_stations_are_counted_where_their_trips_lie(spark, monkeypatch):
    trips = [(DAY0 + dt.timedelta(days=i % 9), RIDERS[i % 4], BIKES[i % 3], f"{i * i % 17} St" if i % 5 else None, 60) for i in range(300)]
    trips += trips[:40]
    reqs = [(0, 10, None, None), (2, 3, [], None), (-9, 5, ["member"], []), (4, 90, [], []), (5, -1, None, None), (40, 2, None, None), (0, 10, None, None)]
    daily = rollup.station_rollup(mart_frame(spark, trips)).localCheckpoint()
    saved = request_frame(spark, reqs)

    def rows(found):
        return sorted(tuple(r) for r in found.select("request_id", "rank", "start_station_name", "trip_count").collect())

    want = []
    for i, (first, span, riders, bikes) in enumerate(reqs):
        chosen = [
            name for day, rider, bike, name, _ in trips
            if name is not None and first <= (day - DAY0).days <= first + span
            and (not riders and (riders is not None or rider is not None) or rider in (riders or []))
            and (not bikes and (bikes is not None or bike is not None) or bike in (bikes or []))
        ]
        top = sorted(Counter(chosen).items(), key=lambda x: (-x[1], x[0]))[:10]
        want += [(i + 1, rank, name, n) for rank, (name, n) in enumerate(top, 1)]
    found = requests.top_start_stations_per_request(daily, saved)
    assert rows(found) == want
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(start_station_name" in plan
    assert "hashpartitioning(request_id#" in plan and not re.search(r"hashpartitioning\(request_id#\d+L?, start_station_name", plan)
    monkeypatch.setattr(requests, "REQUESTS_AT_ONCE", 3)
    monkeypatch.setattr(requests, "PAIRS_PER_TASK", 5)
    assert rows(requests.top_start_stations_per_request(daily, saved)) == want
