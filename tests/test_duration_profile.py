"""Duration profile: exact counts, and quantiles within the sketch's rank error."""

import datetime as dt

import pytest

from ridelens.plans import quality
from ridelens.sources.tables import read_ride_mart
from tests.conftest import table_folder
from tests.fixtures import mart_frame

D = dt.date

# Made-up trips for the test: unknown, zero, negative and multi-day durations,
# a month with a single trip and a month with only unknown durations.
ODD_TRIPS = (
    [(D(2024, 1, d % 28 + 1), "member", "classic_bike", "A St", d * 37) for d in range(300)]
    + [
        (D(2024, 1, 3), "casual", None, None, None),
        (D(2024, 1, 4), None, "electric_bike", "B St", 0),
        (D(2024, 1, 5), "member", "classic_bike", "B St", -5),
        (D(2024, 1, 6), "member", "classic_bike", "B St", 90_000),
        (D(2024, 2, 29), "casual", "electric_bike", "C St", 420),
        (D(2024, 3, 1), "casual", "electric_bike", "C St", None),
    ]
)


def brute_force(rows):
    """Per month: (trips, unknown, zero, negative, over one day, sorted known durations)."""
    out = {}
    for r in rows:
        month = r.ride_date.replace(day=1)
        d = r.ride_duration_sec
        trips, unknown, zero, negative, long_, known = out.get(month, (0, 0, 0, 0, 0, []))
        if d is not None:
            known = known + [d]
        out[month] = (
            trips + 1,
            unknown + (d is None),
            zero + (d == 0),
            negative + (d is not None and d < 0),
            long_ + (d is not None and d > quality.ONE_DAY_SEC),
            known,
        )
    return {m: v[:5] + (sorted(v[5]),) for m, v in out.items()}


def assert_profile_matches(profile, rows):
    want = brute_force(rows)
    got = {r.month: r for r in profile.collect()}
    assert set(got) == set(want)
    columns = ("p25_sec", "median_sec", "p75_sec", "p99_sec")
    for month, (trips, unknown, zero, negative, long_, known) in want.items():
        r = got[month]
        assert (r.trips, r.unknown_durations, r.zero_durations, r.negative_durations, r.over_one_day) == (
            trips,
            unknown,
            zero,
            negative,
            long_,
        )
        n = len(known)
        for q, name in zip(quality.DURATION_QUANTILES, columns):
            value = getattr(r, name)
            if n == 0:
                assert value is None
                continue
            assert value in known
            # Rank of the reported value against the exact rank, within the
            # sketch's error (at least one position).
            slack = max(1.0, n / quality.DURATION_QUANTILE_ACCURACY)
            below = sum(x < value for x in known)
            upto = sum(x <= value for x in known)
            target = q * n
            assert below - slack <= target <= upto + slack, (month, name, value, below, upto, target)


def test_duration_profile_on_odd_durations(spark):
    mart = mart_frame(spark, ODD_TRIPS)
    assert_profile_matches(quality.duration_profile(mart), mart.collect())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_duration_profile_on_tables(spark, scale):
    mart = read_ride_mart(spark, table_folder(scale))
    assert_profile_matches(quality.duration_profile(mart), mart.collect())
