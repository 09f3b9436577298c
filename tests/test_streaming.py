"""Streaming load and daily counts over delivery files arriving in an inbox folder."""

import datetime as dt
import glob
import posixpath
import shutil

from ridelens.plans import load, rollup
from ridelens.schema import RAW_COLUMNS, RAW_SCHEMA
from ridelens.streaming import deliveries, jobs
from tests.fixtures import EDGE_TRIPS, mart_frame


def delivery(file_name, modified, rows):
    """Raw rows of one made-up delivery: (ride_id, started_at, ended_at, rider, bike)."""
    out = []
    for ride_id, start, end, rider, bike in rows:
        values = dict.fromkeys(RAW_COLUMNS)
        values.update(
            ride_id=ride_id, started_at=start, ended_at=end, member_casual=rider, rideable_type=bike,
            source_file=file_name, file_modified_at=modified,
        )
        out.append(tuple(values[c] for c in RAW_COLUMNS))
    return out


FIRST = delivery(
    "trips_2025_01.csv",
    dt.datetime(2025, 2, 3, 6, 0),
    [
        ("A", "2025-01-05 08:00:00", "2025-01-05 08:10:00", "member", "classic_bike"),
        ("B", "2025-01-06 08:00:00", "2025-01-06 08:00:30.900", " casual", "electric_bike"),
        ("C", "not-a-time", "2025-01-06 08:00:00", "member", "classic_bike"),
    ],
)
SECOND = delivery(
    "trips_2025_01.csv",
    dt.datetime(2025, 2, 10, 17, 0),
    [
        ("A", "2025-01-05 08:00:00", "2025-01-05 08:20:00", "member", "classic_bike"),
        ("D", "2025-01-07 09:00:00", "", "member", "electric_bike"),
    ],
)
OTHER = delivery(
    "trips_2025_02.csv",
    dt.datetime(2025, 3, 4, 5, 0),
    [("E", "2025-02-01 10:00:00", "2025-02-01 10:01:00", "casual", "classic_bike")],
)


def drop_file(spark, inbox, name, rows):
    spark.createDataFrame(rows, RAW_SCHEMA).coalesce(1).write.parquet(posixpath.join(inbox, name))


def test_stream_load_applies_deliveries_and_survives_restarts(spark, scratch):
    inbox = posixpath.join(scratch, "inbox")
    mart_location = posixpath.join(scratch, "mart")
    checkpoint = posixpath.join(scratch, "checkpoint")
    load.write_partitioned_mart(mart_frame(spark, EDGE_TRIPS), mart_location)
    base_rows = mart_frame(spark, EDGE_TRIPS).count()

    def run():
        stream = deliveries.read_delivery_stream(spark, inbox + "/*", max_files_per_trigger=1)
        deliveries.start_delivery_load(spark, stream, mart_location, scratch, checkpoint).awaitTermination()
        return load.read_partitioned_mart(spark, mart_location)

    drop_file(spark, inbox, "d1", FIRST)
    mart = run()
    assert sorted(mart.where("source_file = 'trips_2025_01.csv'").select("ride_id").collect()) == [("A",), ("B",)]

    drop_file(spark, inbox, "d2", SECOND)
    drop_file(spark, inbox, "d3", OTHER)
    mart = run()
    new = {r.ride_id: r.ride_duration_sec for r in mart.where("source_file LIKE 'trips_2025%'").collect()}
    assert new == {"A": 1200, "D": None, "E": 60}
    assert mart.count() == base_rows + 3

    # The older version of January arrives late: it must not replace the newer one.
    drop_file(spark, inbox, "d4", FIRST)
    mart = run()
    assert {r.ride_id for r in mart.where("source_file = 'trips_2025_01.csv'").collect()} == {"A", "D"}

    # A rerun with nothing new changes nothing.
    assert run().count() == base_rows + 3


def test_daily_counts_follow_latest_delivery(spark, scratch):
    inbox = posixpath.join(scratch, "inbox")
    counts_location = posixpath.join(scratch, "counts")
    checkpoint = posixpath.join(scratch, "checkpoint")

    def run():
        stream = deliveries.read_delivery_stream(spark, inbox + "/*", max_files_per_trigger=1)
        deliveries.start_daily_counts(stream, counts_location, checkpoint).awaitTermination()
        return deliveries.current_daily_counts(spark.read.parquet(counts_location))

    drop_file(spark, inbox, "d1", FIRST)
    first = {(r.ride_date, r.member_casual): (r.trips, r.duration_sum) for r in run().collect()}
    assert first == {(dt.date(2025, 1, 5), "member"): (1, 600), (dt.date(2025, 1, 6), "casual"): (1, 30)}

    drop_file(spark, inbox, "d2", SECOND)
    drop_file(spark, inbox, "d3", OTHER)
    got = sorted(map(tuple, run().collect()), key=repr)
    expected_mart = mart_frame(spark, []).unionByName(
        spark.createDataFrame(
            [
                ("A", dt.date(2025, 1, 5), "member", "classic_bike", 1200),
                ("D", dt.date(2025, 1, 7), "member", "electric_bike", None),
                ("E", dt.date(2025, 2, 1), "casual", "classic_bike", 60),
            ],
            "ride_id string, ride_date date, member_casual string, rideable_type string, ride_duration_sec bigint",
        ),
        allowMissingColumns=True,
    )
    want = sorted(map(tuple, rollup.daily_rollup(expected_mart).collect()), key=repr)
    assert got == want
    # Restarting on the same checkpoint neither loses nor doubles counts.
    assert sorted(map(tuple, run().collect()), key=repr) == want


def test_jobs_stream_tables_of_one_or_many_files(spark, scratch):
    rows = spark.createDataFrame(FIRST + SECOND + OTHER, RAW_SCHEMA)
    many, one = posixpath.join(scratch, "many"), posixpath.join(scratch, "one")
    rows.repartition(3).write.parquet(posixpath.join(many, "ride_landing.parquet"))
    mart_frame(spark, EDGE_TRIPS).write.parquet(posixpath.join(many, "ride_mart.parquet"))
    mart_frame(spark, EDGE_TRIPS).write.parquet(posixpath.join(one, "ride_mart.parquet"))
    rows.coalesce(1).write.parquet(posixpath.join(scratch, "rows"))
    shutil.copy(*glob.glob(posixpath.join(scratch, "rows", "part-*.parquet")), posixpath.join(one, "ride_landing.parquet"))
    for folder in (many, one):
        counts = jobs.stream_daily_counts_from_tables(spark, folder).collect()
        assert sorted((r.ride_date.isoformat(), r.trips, r.duration_sum) for r in counts) == [
            ("2025-01-05", 1, 1200), ("2025-01-07", 1, None), ("2025-02-01", 1, 60)]
        mart = jobs.stream_load_landing_from_tables(spark, folder)
        assert {r.ride_id for r in mart.where("source_file like 'trips_2025%'").collect()} == {"A", "D", "E"}
