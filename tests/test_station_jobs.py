"""Station directory, delivery changes, trend breaks and duration quantiles against plain versions on made-up trips."""

import datetime as dt
import itertools
import random
import statistics

import numpy as np
import pytest

from ridelens.plans import delivery_changes, durations, stations, trend_breaks
from ridelens.schema import CSV_FIELDS, RAW_SCHEMA

FIRST, SECOND = dt.datetime(2024, 2, 1), dt.datetime(2024, 2, 5)


def delivered(at=FIRST, file="a.csv", **fields):
    return tuple(fields.get(c) for c in CSV_FIELDS) + (file, at)


def test_directory_takes_medians_and_most_frequent_names(spark):
    draw, rows, seen = random.Random(2), [], []
    for n in range(401):  # one station with an odd, one with an even number of readable places
        lat = f"{45 + draw.random() / 100:.6f}"
        rows.append(delivered(start_station_id=" hot ", start_station_name=draw.choice(["B", "A"]) if n else None, start_lat=lat, start_lng="7"))
        seen.append(float(lat))
    rows += [delivered(end_station_id="even", end_lat=x, end_lng=y) for x, y in (("1", "2"), ("3", "190"), ("x", "4"), ("0", "0"), ("1e1", None))]
    rows += [delivered(end_station_id="tie", end_station_name=x) for x in ("b", "a", "b ", "a", "", None, None, None)]
    rows += [delivered(end_station_id=" "), delivered(at=dt.datetime(2024, 1, 1), end_station_id="old")]
    found = {r.station_id: r for r in stations.station_directory(spark.createDataFrame(rows, RAW_SCHEMA)).collect()}
    assert set(found) == {"hot", "even", "tie"}
    assert found["hot"].lat == pytest.approx(statistics.median(seen), abs=1e-12) and found["hot"].sightings == 401
    assert tuple(found["even"])[1:] == (None, 2.0, 3.0, 5)
    assert tuple(found["tie"])[1:] == ("a", None, None, 8)


def test_changes_between_deliveries(spark):
    before = [delivered(ride_id=x, member_casual="m") for x in ("same", "gone", "fixed", "split", None, None)]
    before += [delivered(ride_id="swap", member_casual=a, rideable_type=b) for a, b in (("1", "x"), ("2", "y"))]
    after = [delivered(SECOND, ride_id=x, member_casual=y) for x, y in (
        ("new", "m"), ("fixed", "c"), ("same", "m"), ("same", "m"), ("split", "m"), ("split", None), (None, "m"), (None, "other"))]
    after += [delivered(SECOND, ride_id="swap", member_casual=a, rideable_type=b) for a, b in (("2", "x"), ("1", "y"))]
    again = [(*row[:-1], dt.datetime(2024, 3, 1)) for row in reversed(after)]  # the same rows once more
    once = [delivered(file="b.csv", ride_id="only")]
    found = delivery_changes.delivery_changes(spark.createDataFrame(before + after + again + once, RAW_SCHEMA)).collect()
    assert {r.ride_id: (r.file_modified_at, r.change, r.changed_columns) for r in found} == {
        "new": (SECOND, "added", None), "gone": (SECOND, "removed", None), "fixed": (SECOND, "changed", ["member_casual"]),
        "split": (SECOND, "changed", ["member_casual"]), None: (SECOND, "changed", ["member_casual"]), "swap": (SECOND, "changed", [])}
    assert len(found) == 6


def cheapest_cutting(counts, totals):
    def cost(a, b):
        c, t = counts[a:b].sum(), totals[a:b].sum()
        return 10 - (c * np.log(c / t) if c else 0)

    cuttings = [(0, *breaks, len(counts)) for k in range(len(counts)) for breaks in itertools.combinations(range(1, len(counts)), k)]
    best = min(cuttings, key=lambda x: (round(sum(cost(a, b) for a, b in itertools.pairwise(x)), 7), len(x), x))
    return list(itertools.pairwise(best))


@pytest.mark.parametrize("seed", range(12))
def test_stretches_equal_all_cuttings(seed):
    draw = np.random.default_rng(seed)
    counts = np.concatenate([draw.poisson(x, 3) for x in draw.choice([0, 0, 3, 30, 60], 3)]).astype(float)
    totals = counts + draw.integers(1, 100, 9)
    assert trend_breaks.steady_stretches(counts, totals) == cheapest_cutting(counts, totals)


def test_planted_break_is_found(spark):
    first = dt.date(2024, 1, 1)
    rows = [(name, "bike", first + dt.timedelta(days=d)) for d in range(60) for name, n in (("rest", 80), ("moved", 4 if d < 40 else 15)) for _ in range(n)]
    rows += [(None, "bike", first), ("steady", None, first)]
    found = trend_breaks.station_trend_breaks(spark.createDataFrame(rows, "start_station_name string, rideable_type string, ride_date date"))
    moved = sorted((r.first_day, r.last_day, r.trips) for r in found.collect() if r.start_station_name == "moved")
    assert moved == [(first, dt.date(2024, 2, 9), 160), (dt.date(2024, 2, 10), dt.date(2024, 2, 29), 300)]


def test_quantiles_stay_within_one_percent(spark):
    draw = random.Random(5)
    first = dt.date(2023, 1, 1)
    trips = [(first + dt.timedelta(days=draw.randint(0, 700)), draw.choice(["m", "c", None]), draw.choice(["e", "k"]),
              draw.choice([None, 0, -5, int(draw.lognormvariate(6, 2))])) for _ in range(30_000)]
    day = lambda n: first + dt.timedelta(days=n)
    spans = [(0, 700), (-500, 9000), (3, 3), (5, 620), (255, 513), (100, 163), (9000, 9001), (8, 5)]
    saved = [(n, None, day(a), day(b), None, types, []) for n, ((a, b), types) in enumerate(itertools.product(spans, (None, [], ["c"])))]
    schema = "request_id long, requested_at timestamp_ntz, start_date date, end_date date, grain string, rider_types array<string>, bike_types array<string>"
    mart = spark.createDataFrame(trips, "ride_date date, member_casual string, rideable_type string, ride_duration_sec long")
    found = {r.request_id: r for r in durations.duration_quantiles_per_request(
        durations.duration_summaries(mart), spark.createDataFrame(saved, schema)).collect()}
    assert set(found) == {x[0] for x in saved if x[2] <= x[3]}
    for number, _, start, end, _, types, _ in saved:
        if number in found:
            known = sorted(t[3] for t in trips if start <= t[0] <= end and t[3] is not None
                           and (types == [] or (t[1] is not None if types is None else t[1] in types)))
            row = found[number]
            assert row.known_durations == len(known)
            for name, q in durations.QUANTILES.items():
                value = row[name]
                assert (value is None) == (not known)
                if known:
                    assert value in known
                    assert sum(x < value for x in known) <= (q + 0.01) * len(known)
                    assert sum(x <= value for x in known) >= (q - 0.01) * len(known)


def test_sketches_are_merged_per_span_and_not_per_request(spark):
    mart = spark.createDataFrame([(dt.date(2024, 1, 1), "m", "e", 60)], "ride_date date, member_casual string, rideable_type string, ride_duration_sec long")
    schema = "request_id long, requested_at timestamp_ntz, start_date date, end_date date, grain string, rider_types array<string>, bike_types array<string>"
    saved = spark.createDataFrame([(1, None, dt.date(2024, 1, 1), dt.date(2024, 1, 5), None, None, [])], schema)
    answers = durations.duration_quantiles_per_request(durations.duration_summaries(mart).checkpoint(), saved)
    merges = [x for x in answers._jdf.queryExecution().optimizedPlan().toString().splitlines() if "kll_merge_agg_bigint" in x]
    assert merges and not any("request_id" in x for x in merges)
    assert [tuple(r) for r in answers.collect()] == [(1, 1, 60, 60, 60, 60)]
