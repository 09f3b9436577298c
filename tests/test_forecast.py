"""The demand forecast beats last year's trips and learns from nothing that came later."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ridelens.plans.forecast import LEARN_UNTIL, forecast_station_demand
from ridelens.sources.tables import read_ride_mart
from tests.conftest import table_folder
from tests.fixtures import mart_frame


def test_forecast_error_is_well_below_that_of_the_year_before(spark):
    trips = read_ride_mart(spark, table_folder("sf0.01")).where("start_station_name is not null")
    rows = forecast_station_demand(trips).collect()
    counts = {(r.start_station_name, r.ride_date): r["count"] for r in trips.groupBy("start_station_name", "ride_date").count().collect()}
    stations = {name for name, day in counts if day <= LEARN_UNTIL}
    assert len(rows) == len(stations) * 92 and {r.start_station_name for r in rows} == stations
    assert all(r.actual_trips == counts.get((r.start_station_name, r.ride_date), 0) and r.forecast_trips >= 0 for r in rows)
    year = dt.timedelta(days=364)
    before = sum((counts.get((r.start_station_name, r.ride_date - year), 0) - r.actual_trips) ** 2 for r in rows)
    assert sum((r.forecast_trips - r.actual_trips) ** 2 for r in rows) <= 0.8 * before
    cut = trips.where(F.col("ride_date") <= F.lit(LEARN_UNTIL))
    later = {(r.start_station_name, r.ride_date): r.forecast_trips for r in forecast_station_demand(cut).collect()}
    assert all(later[r.start_station_name, r.ride_date] == pytest.approx(r.forecast_trips) for r in rows)


def test_forecast_from_few_days_and_from_none(spark):
    day = dt.date(2024, 9, 29)
    trips = [(day, "member", "classic_bike", name, 60) for name in ("A St", "a st", "A St", None)]
    trips.append((dt.date(2024, 11, 1), "member", "classic_bike", "New St", 60))
    rows = forecast_station_demand(mart_frame(spark, trips)).collect()
    assert {r.start_station_name for r in rows} == {"A St", "a st"} and len(rows) == 184
    assert all(0 <= r.forecast_trips < 10 for r in rows)
    assert forecast_station_demand(mart_frame(spark, trips[-1:])).collect() == []
