"""Small hand-made inputs for unit tests."""

from __future__ import annotations

import datetime as dt

from ridelens.schema import MART_COLUMNS, MART_SCHEMA

D = dt.date

# Eleven edge-case trips: NULL categories and station, a tie between bike
# types, a missing month (March), a leap day, a quote in a station name, a
# case variant of "member" and a mean duration of 12.25 minutes.
EDGE_TRIPS = [
    (D(2023, 12, 31), "member", "classic_bike", "A St", 100),
    (D(2024, 1, 1), "member", "classic_bike", "A St", 600),
    (D(2024, 1, 6), "casual", "electric_bike", "B St", 1200),
    (D(2024, 1, 7), "member", "electric_bike", "A St", 300),
    (D(2024, 1, 31), None, "classic_bike", "B St", 900),
    (D(2024, 2, 29), "member", "Electric_Scooter", None, None),
    (D(2024, 2, 29), "casual", None, "O'Neil Sq", 450),
    (D(2024, 4, 5), "Member", "classic_bike", "O'Neil Sq", 0),
    (D(2024, 4, 6), "casual", "electric_bike", "B St", 1500),
    (D(2024, 4, 30), "member", "classic_bike", "C St", 810),
    (D(2024, 5, 1), "casual", "docked_bike", "C St", 60),
]


def mart_rows(trips, source_file="trips_2024_01.csv"):
    """Full mart rows from (ride_date, member_casual, rideable_type, station, duration) tuples."""
    out = []
    for i, (day, rider, bike, station, duration) in enumerate(trips):
        start = dt.datetime.combine(day, dt.time(12, 0))
        end = None if duration is None else start + dt.timedelta(seconds=duration)
        values = {
            "ride_id": f"{i:016X}",
            "ride_date": day,
            "started_at": start,
            "ended_at": end,
            "member_casual": rider,
            "rideable_type": bike,
            "start_station_id": None,
            "start_station_name": station,
            "end_station_id": None,
            "end_station_name": None,
            "ride_duration_sec": duration,
            "source_file": source_file,
        }
        out.append(tuple(values[c] for c in MART_COLUMNS))
    return out


def mart_frame(spark, trips):
    return spark.createDataFrame(mart_rows(trips), MART_SCHEMA)
