"""Dashboard reports on eleven hand-made trips covering the edge cases."""

import datetime as dt

import pytest

from ridelens.operators import mix, ranking, series
from ridelens.operators.filters import TripFilter, filter_trips
from ridelens.plans import dashboard
from tests.fixtures import EDGE_TRIPS, mart_frame

D = dt.date
RANGE = TripFilter(D(2024, 1, 1), D(2024, 4, 30))


@pytest.fixture(scope="module")
def trips(spark):
    return mart_frame(spark, EDGE_TRIPS).cache()


def test_filter_domains_ignore_dates_and_sort_by_code_point(trips):
    row = dashboard.filter_domains(trips).collect()[0]
    assert row.rider_types == ["Member", "casual", "member"]
    assert row.bike_types == ["Electric_Scooter", "classic_bike", "docked_bike", "electric_bike"]


def test_kpi_summary_counts_inclusive_ends_and_breaks_ties_by_name(trips):
    row = dashboard.kpi_summary(trips, RANGE).collect()[0]
    assert row.trips == 7
    assert row.avg_duration_sec == pytest.approx(735.0)
    assert row.member_share == pytest.approx(4 / 7)
    assert row.electric_share == pytest.approx(4 / 7)
    assert (row.top_bike_type, row.top_bike_trips) == ("classic_bike", 3)


def test_kpi_cards_round_half_to_even(trips):
    cards = dict(dashboard.kpi_cards(trips, RANGE).collect())
    assert cards == {
        "Total trips": "7",
        "Avg duration": "12.2 min",
        "Member share": "57.1%",
        "Electric share": "57.1%",
        "Top bike type": "classic_bike (3)",
    }


def test_rider_types_largest_first(trips):
    rows = mix.trips_by_rider_type(filter_trips(trips, RANGE)).collect()
    assert [tuple(r) for r in rows] == [("member", 4), ("casual", 2), ("Member", 1)]


def test_monthly_series_leaves_gaps(trips):
    rows = series.trips_monthly(filter_trips(trips, RANGE)).collect()
    assert [tuple(r) for r in rows] == [(D(2024, 1, 1), 3), (D(2024, 2, 1), 1), (D(2024, 4, 1), 3)]


def test_bike_mix_pivot_fills_zeros(trips):
    rows = series.bike_mix_pivot(filter_trips(trips, RANGE), types=None)
    assert rows.columns == ["month", "Electric_Scooter", "classic_bike", "electric_bike"]
    assert [tuple(r) for r in rows.collect()] == [
        (D(2024, 1, 1), 0, 1, 2),
        (D(2024, 2, 1), 1, 0, 0),
        (D(2024, 4, 1), 0, 2, 1),
    ]


def test_weekday_split_uses_saturday_and_sunday(trips):
    rows = mix.weekday_weekend_split(filter_trips(trips, RANGE)).collect()
    assert [tuple(r) for r in rows] == [("Weekday", 4, 57.14), ("Weekend", 3, 42.86)]


def test_top_stations_drop_null_and_break_ties_by_name(trips):
    rows = ranking.top_start_stations(filter_trips(trips, RANGE)).collect()
    assert [tuple(r) for r in rows] == [("A St", 2), ("B St", 2), ("C St", 1), ("O'Neil Sq", 1)]


def test_month_over_month_skips_empty_month_and_ignores_categories(trips):
    row = series.month_over_month(trips, RANGE).collect()[0]
    assert (row.curr_month, row.curr_trips, row.prev_month, row.prev_trips) == (D(2024, 4, 1), 3, D(2024, 2, 1), 2)
    assert (row.delta_trips, row.pct_change, row.change_label, row.delta_label) == (1, 0.5, "50.0%", "1 trips")


def test_overall_trend_ignores_categories(trips):
    rows = series.overall_trend(trips, RANGE).collect()
    assert [tuple(r) for r in rows] == [(4, 3, -1, "decreased")]


def test_insight_bullets_wording(trips):
    rows = dashboard.insight_bullets(trips, RANGE).collect()
    assert [tuple(r) for r in rows] == [
        (0, "Total trips in selected period: **7**."),
        (1, "Average trip duration: **12.2 minutes**."),
        (2, "Rider mix: **57.1% members** (and 42.9% casual)."),
        (3, "Trip timing: **42.9%** of trips occur on weekends."),
        (4, "Most used bike type: **classic_bike** with **3** trips."),
        (5, "Overall trend: trips **decreased** from first to last month (Δ -1)."),
    ]


@pytest.mark.parametrize(
    "riders, bikes, expected",
    [((), (), 9), (("casual",), None, 2), (("casual",), (), 3), (None, None, 7)],
)
def test_three_state_category_selections(trips, riders, bikes, expected):
    flt = TripFilter(D(2024, 1, 1), D(2024, 4, 30), riders, bikes)
    assert dashboard.kpi_summary(trips, flt).collect()[0].trips == expected


def test_single_day_range(trips):
    flt = TripFilter(D(2024, 2, 29), D(2024, 2, 29))
    assert dashboard.kpi_summary(trips, flt).collect()[0].trips == 1
    row = series.month_over_month(trips, flt).collect()[0]
    assert row.curr_trips == 2 and row.prev_month is None and row.prev_trips is None
    assert row.change_label == "N/A" and row.delta_label is None


def test_empty_range_keeps_row_counts(trips):
    flt = TripFilter(D(2024, 3, 1), D(2024, 3, 31))
    kpi = dashboard.kpi_summary(trips, flt).collect()
    assert [tuple(r) for r in kpi] == [(0, None, None, None, None, None)]
    cards = dict(dashboard.kpi_cards(trips, flt).collect())
    assert cards["Avg duration"] is None and cards["Top bike type"] == "N/A (0)"
    mom = series.month_over_month(trips, flt).collect()
    assert [tuple(r) for r in mom] == [(None, None, None, None, None, None, "N/A", None)]
    assert dashboard.insight_bullets(trips, flt).count() == 0
    assert dashboard.insights_summary(trips, flt).count() == 0


def test_grain_and_trend_thresholds():
    assert TripFilter(D(2024, 1, 1), D(2024, 2, 15)).default_grain == "Daily"
    assert TripFilter(D(2024, 1, 1), D(2024, 2, 16)).default_grain == "Monthly"
    assert not TripFilter(D(2024, 1, 1), D(2024, 2, 29)).has_trend
    assert TripFilter(D(2024, 1, 1), D(2024, 3, 1)).has_trend


def test_trend_needs_sixty_days(trips):
    assert series.overall_trend(trips, TripFilter(D(2024, 1, 1), D(2024, 2, 29))).count() == 0
    assert series.overall_trend(trips, TripFilter(D(2024, 1, 1), D(2024, 3, 1))).count() == 1


def test_reversed_range_raises():
    with pytest.raises(ValueError):
        TripFilter(D(2024, 2, 1), D(2024, 1, 1))


def test_single_measure_operators_agree_with_headline_figures(trips):
    from ridelens.operators import measures

    sel = filter_trips(trips, RANGE)
    assert measures.total_trips(sel).collect()[0][0] == 7
    assert measures.avg_duration(sel).collect()[0][0] == pytest.approx(735.0)
    assert measures.member_share(sel).collect()[0][0] == pytest.approx(4 / 7)
    assert measures.electric_share(sel).collect()[0][0] == pytest.approx(4 / 7)
    assert measures.weekend_share(sel).collect()[0][0] == pytest.approx(3 / 7)
    assert [tuple(r) for r in measures.top_bike_type(sel).collect()] == [("classic_bike", 3)]
    empty = filter_trips(trips, TripFilter(D(2024, 3, 1), D(2024, 3, 31)))
    assert measures.top_bike_type(empty).count() == 0
    assert measures.total_trips(empty).collect()[0][0] == 0


def test_latest_month_helpers(trips):
    monthly = series.monthly_totals(trips.where(RANGE.date_predicate()))
    assert [tuple(r) for r in series.last_two_months(monthly).collect()] == [(D(2024, 4, 1), 3), (D(2024, 2, 1), 2)]
    assert [tuple(r) for r in series.nth_latest_month(monthly, 1).collect()] == [(D(2024, 2, 1), 2)]
    assert [tuple(r) for r in series.first_last_month(monthly).collect()] == [(4, 3)]
