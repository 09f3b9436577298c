"""Bikes under way and rebalancing needs equal a plain replay of made-up trips."""

import datetime as dt
import random
from collections import defaultdict

from ridelens.plans import fleet

T0 = dt.datetime(2024, 3, 30, 22, 0)
DAY = dt.timedelta(days=1)


def made_up_trips():
    """Trips with ties, midnight ends, long spans, negative and unknown durations, and one station with half of the rows."""
    draw, out = random.Random(4), []
    for _ in range(400):
        start = T0 + dt.timedelta(minutes=10 * draw.randint(0, 400))
        end = draw.choice([None, start, start - DAY, start + dt.timedelta(minutes=draw.choice([10, 20, 300])), start.replace(hour=0, minute=0) + DAY])
        out.append((draw.choice(["hot", "hot", "hot", "a", "b", None]), start, draw.choice(["hot", "a", "b", None]), end))
    return [*out, *out[:40], ("a", T0, "b", T0 + 9 * DAY), ("a", T0, "b", T0 + 3 * DAY + dt.timedelta(microseconds=1))]


def frame(spark, trips):
    schema = "start_station_id string, started_at timestamp_ntz, end_station_id string, ended_at timestamp_ntz"
    return spark.createDataFrame(trips, schema).repartition(5)


def test_peak_equals_a_count_at_every_moment(spark):
    trips = made_up_trips()
    under_way = [(s, e) for _, s, _, e in trips if e and e > s]
    moments = {m for pair in under_way for m in pair}
    day = min(moments).replace(hour=0, minute=0)
    while day <= max(moments):
        moments.add(day)
        day += DAY
    want = {}
    for m in sorted(moments):
        n = sum(s <= m < e for s, e in under_way)
        if n > want.get(m.date(), (0,))[0]:
            want[m.date()] = n, m
    rows = fleet.peak_bikes_in_use(frame(spark, trips)).collect()
    assert {r.day: (r.peak_trips, r.peak_at) for r in rows} == want and len(rows) == len(want)
    assert fleet.peak_bikes_in_use(frame(spark, [])).collect() == []


def test_rebalancing_equals_a_replay_of_each_day(spark):
    trips, changes, counts = made_up_trips(), defaultdict(lambda: defaultdict(int)), defaultdict(lambda: [0, 0])
    for start, s, end, e in trips:
        for station, at, kind in ((start, s, 0), (end, e, 1)):
            if station and at:
                changes[station, at.date()][at] += 1 - 2 * kind
                counts[station, at.date()][kind] += 1
    want = {}
    for key, moments in changes.items():
        missing, most, least = 0, 0, 0
        for _, change in sorted(moments.items()):
            missing += change
            most, least = max(most, missing), min(least, missing)
        want[key] = (*counts[key], most, -least)
    rows = fleet.rebalancing_plan(frame(spark, trips)).collect()
    assert {(r.station_id, r.day): tuple(r)[2:] for r in rows} == want and len(rows) == len(want)
    assert fleet.rebalancing_plan(frame(spark, [])).collect() == []
