"""Saved requests against a replay that builds the mart anew at every delivery. All rows are made up for the test."""

import datetime as dt
import random

from ridelens.plans import saved_answers
from ridelens.schema import CSV_FIELDS, MART_COLUMNS, MART_SCHEMA, RAW_SCHEMA

REQUEST_SCHEMA = "request_id long, requested_at timestamp_ntz, start_date date, end_date date, grain string, rider_types array<string>, bike_types array<string>"


def moment(day):
    return dt.datetime(2025, 1, 1) + dt.timedelta(days=day)


def trip(file, day, rider, bike):
    values = {"ride_date": moment(day).date(), "started_at": moment(day), "member_casual": rider, "rideable_type": bike,
              "source_file": file, "ride_duration_sec": 60, "ended_at": moment(day) + dt.timedelta(seconds=60)}
    return tuple(values.get(c) for c in MART_COLUMNS)


def delivered(file, at, day, rider, bike):
    values = {"started_at": "junk" if day is None else f"{moment(day)}", "ended_at": "" if day is None else f"{moment(day)}",
              "member_casual": rider, "rideable_type": bike}
    return tuple(values.get(c) for c in CSV_FIELDS) + (file, moment(at))


def test_answers_equal_a_replay_of_all_loads(spark, scratch):
    draw = random.Random(4)
    kinds = lambda: (draw.choice(["m", "c", None]), draw.choice(["e", "k", None]))
    mart = [(f, draw.randint(0, 9), *kinds()) for f in "abz" for _ in range(20)]
    # One file twice, two files at one moment, one delivery without a usable row.
    deliveries = {("a", 20): (3, 4), ("b", 30): (8, 12), ("c", 30): (5, 5), ("a", 40): (4, 4), ("b", 50): None}
    raw = [(f, at, None if days is None else draw.randint(*days), *kinds()) for (f, at), days in deliveries.items() for _ in range(6)]
    saved = []
    for n in range(150):
        start = draw.choice([0, 0, 3, 6, 11, 60])
        types = [draw.choice([None, [], ["m"], ["m", None]]), draw.choice([None, ["e", "k"]])]
        saved.append((n, moment(draw.choice([10, 20, 25, 30, 45, 50, 60])), moment(start).date(), moment(start + draw.choice([-1, 0, 2, 40])).date(), draw.choice(["Daily", None]), *types))
    found = saved_answers.requests_as_saved(
        spark, spark.createDataFrame([trip(*x) for x in mart], MART_SCHEMA), spark.createDataFrame([delivered(*x) for x in raw], RAW_SCHEMA),
        spark.createDataFrame(saved, REQUEST_SCHEMA), scratch)
    found = {r.request_id: (r.answered_by, r.trips) for r in found.collect()}

    wanted, kept, due = {}, {}, sorted(deliveries, key=lambda x: x[1])
    for n, at, start, end, _, riders, bikes in sorted(saved, key=lambda r: (r[1], r[0])):
        if start > end:
            continue
        while due and moment(due[0][1]) <= at:
            file, when = due.pop(0)
            new = [(f, day, *rest) for f, moved, day, *rest in raw if (f, moved) == (file, when) and day is not None]
            days = {moment(x[1]).date() for x in [*new, *(x for x in mart if x[0] == file)]}
            mart = [x for x in mart if x[0] != file] + new
            kept = {k: v for k, v in kept.items() if not any(k[0] <= d <= k[1] for d in days)}
        fits = lambda value, listed: value is not None if listed is None else not listed or (value is not None and value in listed)
        count = sum(start <= moment(day).date() <= end and fits(rider, riders) and fits(bike, bikes) for _, day, rider, bike in mart)
        wanted[n] = kept.setdefault((start, end, repr(riders), repr(bikes)), (n, count))
    assert found == wanted and len({x[0] for x in wanted.values()}) < len(wanted)


def test_no_deliveries_leave_every_answer_valid(spark, scratch):
    day = moment(1).date()
    saved = [(n, moment(n), day, day, None, None, None) for n in (3, 1, 2)]
    found = saved_answers.requests_as_saved(
        spark, spark.createDataFrame([trip("a", 1, "m", "e")] * 2, MART_SCHEMA), spark.createDataFrame([], RAW_SCHEMA),
        spark.createDataFrame(saved, REQUEST_SCHEMA), scratch)
    assert {(r.request_id, r.answered_by, r.trips, r.top_bike_type) for r in found.collect()} == {(n, 1, 2, "e") for n in (1, 2, 3)}
