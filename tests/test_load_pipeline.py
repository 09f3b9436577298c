"""The load pipeline on small CSV deliveries written by the tests."""

import datetime as dt
import glob
import os
import posixpath

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ridelens.plans import journal, load, rollup, staging
from ridelens.schema import CSV_FIELDS
from ridelens.sources.csv_files import read_monthly_csv
from tests.fixtures import EDGE_TRIPS, mart_frame, mart_rows
from ridelens.schema import MART_SCHEMA

HEADER = ",".join(CSV_FIELDS)

# Made-up trips for the tests. Fields in header order; the station name of
# the first row holds a comma and doubled quotes, the second row pads its
# rider type with spaces and its station is a single space, the third row's
# start is not a time.
JANUARY = [
    'R1,classic_bike,2024-01-31 08:00:00,2024-01-31 08:10:00,"A St, ""North""",S1,,,,,,,member',
    'R2,electric_bike,2024-01-15 09:00:00.250,2024-01-15 09:05:00.750," ",S2,,,,,,, casual ',
    "R3,classic_bike,not-a-time,2024-01-20 10:00:00,B St,S3,,,,,,,member",
]
FEBRUARY = [
    "R4,electric_bike,2024-01-31 23:55:00,2024-02-01 00:10:00,B St,S3,,,,,,,member",
    "R5,classic_bike,2024-02-29 12:00:00,,C St,S4,,,,,,,casual",
]


def write_csv(folder, name, lines, modified: dt.datetime):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write(HEADER + "\n" + "\n".join(lines) + "\n")
    stamp = modified.replace(tzinfo=dt.timezone.utc).timestamp()
    os.utime(path, (stamp, stamp))
    return path


@pytest.fixture
def deliveries(scratch):
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)
    jan = write_csv(inbox, "trips_2024_01.csv", JANUARY, dt.datetime(2024, 2, 2, 1, 0))
    feb = write_csv(inbox, "trips_2024_02.csv", FEBRUARY, dt.datetime(2024, 3, 4, 7, 0))
    return jan, feb


def empty_mart(spark, location):
    load.write_partitioned_mart(mart_frame(spark, []), location)


def test_csv_read_keeps_text_and_tags_delivery(spark, deliveries):
    raw = read_monthly_csv(spark, list(deliveries)).orderBy("ride_id").collect()
    assert len(raw) == 5
    assert raw[0].start_station_name == 'A St, "North"'
    assert raw[1].member_casual == " casual " and raw[1].start_station_name == " "
    assert raw[0].source_file == "trips_2024_01.csv"
    assert raw[0].file_modified_at == dt.datetime(2024, 2, 2, 1, 0)


def test_staging_sets_aside_unusable_starts(spark, deliveries):
    raw = read_monthly_csv(spark, list(deliveries))
    staged = staging.staged_rows(raw).orderBy("ride_id").collect()
    quarantined = staging.quarantined_rows(raw).collect()
    assert [r.ride_id for r in staged] == ["R1", "R2", "R4", "R5"]
    assert [r.ride_id for r in quarantined] == ["R3"]
    r2 = staged[1]
    assert r2.member_casual == "casual" and r2.start_station_name is None
    assert r2.started_at == dt.datetime(2024, 1, 15, 9, 0, 0, 250000)


def test_facts_date_by_start_and_truncate_durations(spark, deliveries):
    facts = staging.build_fact_trips(read_monthly_csv(spark, list(deliveries)))
    got = {r.ride_id: (r.ride_date, r.ride_duration_sec) for r in facts.collect()}
    assert got == {
        "R1": (dt.date(2024, 1, 31), 600),
        "R2": (dt.date(2024, 1, 15), 300),
        "R4": (dt.date(2024, 1, 31), 900),
        "R5": (dt.date(2024, 2, 29), None),
    }


def _day_counts(spark, mart_location):
    mart = load.read_partitioned_mart(spark, mart_location)
    return {r.ride_date: r["count"] for r in mart.groupBy("ride_date").count().collect()}


@pytest.mark.parametrize("order", [("jan", "feb"), ("feb", "jan")])
def test_merge_in_any_order_and_reload_changes_nothing(spark, deliveries, scratch, order):
    mart_location = posixpath.join(scratch, "mart")
    empty_mart(spark, mart_location)
    paths = dict(zip(("jan", "feb"), deliveries))
    for key in order + order:
        load.merge_deliveries(spark, mart_location, read_monthly_csv(spark, paths[key]), scratch)
    assert _day_counts(spark, mart_location) == {dt.date(2024, 1, 31): 2, dt.date(2024, 1, 15): 1, dt.date(2024, 2, 29): 1}
    days = sorted(os.listdir(mart_location))
    assert [d for d in days if d.startswith("ride_date=")] == [
        "ride_date=2024-01-15",
        "ride_date=2024-01-31",
        "ride_date=2024-02-29",
    ]


def test_redelivery_withdraws_old_rows_and_drops_emptied_days(spark, deliveries, scratch):
    mart_location = posixpath.join(scratch, "mart")
    empty_mart(spark, mart_location)
    jan, feb = deliveries
    load.merge_deliveries(spark, mart_location, read_monthly_csv(spark, [jan, feb]), scratch)
    # A corrected February file without the late January row and with a new day.
    inbox2 = posixpath.join(scratch, "inbox2")
    os.makedirs(inbox2)
    fixed = write_csv(
        inbox2,
        "trips_2024_02.csv",
        ["R6,classic_bike,2024-02-10 12:00:00,2024-02-10 12:01:00,C St,S4,,,,,,,casual"],
        dt.datetime(2024, 3, 10, 7, 0),
    )
    result = load.merge_deliveries(spark, mart_location, read_monthly_csv(spark, fixed), scratch)
    assert result.emptied_days == [dt.date(2024, 2, 29)]
    assert _day_counts(spark, mart_location) == {dt.date(2024, 1, 31): 1, dt.date(2024, 1, 15): 1, dt.date(2024, 2, 10): 1}
    assert "ride_date=2024-02-29" not in os.listdir(mart_location)


def files_per_day_in_order(location) -> int:
    """Check the order of every day over its files, one after the other; returns the largest number of files of a day."""
    most = 0
    for day in glob.glob(f"{location}/ride_date=*"):
        files = sorted(glob.glob(f"{day}/*.parquet"))
        rows = [row for file in files for row in pq.ParquetFile(file).read(["member_casual", "rideable_type"]).to_pylist()]
        keys = [tuple((value is not None, value or "") for value in row.values()) for row in rows]
        assert keys == sorted(keys)
        most = max(most, len(files))
    return most


@pytest.fixture
def many_writers(spark):
    """Shuffle partitions stay apart for one test, so large days are written by several tasks."""
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(key, "false")
    yield spark
    spark.conf.set(key, "true")


def test_mart_days_are_ordered_by_rider_then_bike_also_after_a_merge(many_writers, deliveries, scratch):
    spark, location = many_writers, posixpath.join(scratch, "mart")
    trips = [(dt.date(2024, 1, 31), rider, bike, "A", n) for n in range(200) for rider in ("member", "casual", None) for bike in ("x", "y")]
    load.write_partitioned_mart(mart_frame(spark, EDGE_TRIPS * 3 + trips), location)
    assert files_per_day_in_order(location) > 1
    load.merge_deliveries(spark, location, read_monthly_csv(spark, [deliveries[1]]), scratch)
    assert files_per_day_in_order(location) > 1


def test_rollup_refresh_equals_rollup_of_merged_mart(spark, deliveries, scratch):
    mart_location = posixpath.join(scratch, "mart")
    rollup_location = posixpath.join(scratch, "rollup")
    load.write_partitioned_mart(mart_frame(spark, EDGE_TRIPS), mart_location)
    rollup.store_rollup(rollup.daily_rollup(load.read_partitioned_mart(spark, mart_location)), rollup_location)
    result = load.merge_deliveries(spark, mart_location, read_monthly_csv(spark, list(deliveries)), scratch)
    mart = load.read_partitioned_mart(spark, mart_location)
    rollup.refresh_rollup(spark, rollup_location, mart, result)
    got = sorted(map(tuple, rollup.read_rollup(spark, rollup_location).collect()), key=repr)
    want = sorted(map(tuple, rollup.daily_rollup(mart).collect()), key=repr)
    assert got == want


@pytest.fixture
def static_overwrite(spark):
    """The session's default partition overwrite mode set to static for one test."""
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key)
    spark.conf.set(key, "static")
    yield spark
    spark.conf.set(key, before)


def test_merge_and_rollup_refresh_keep_untouched_partitions_in_a_static_session(static_overwrite, deliveries, scratch):
    spark = static_overwrite
    mart_location = posixpath.join(scratch, "mart")
    rollup_location = posixpath.join(scratch, "rollup")
    older = spark.createDataFrame(mart_rows(EDGE_TRIPS, "trips_2023_older.csv"), MART_SCHEMA)
    load.write_partitioned_mart(older, mart_location)
    before = _day_counts(spark, mart_location)
    rollup.store_rollup(rollup.daily_rollup(load.read_partitioned_mart(spark, mart_location)), rollup_location)

    result = load.merge_deliveries(spark, mart_location, read_monthly_csv(spark, list(deliveries)), scratch)
    changed = {r.ride_date for r in result.changed_days.collect()}
    after = _day_counts(spark, mart_location)
    assert changed and set(before) - changed
    assert {d: n for d, n in after.items() if d not in changed} == {d: n for d, n in before.items() if d not in changed}
    assert sum(after.values()) == sum(before.values()) + 4

    mart = load.read_partitioned_mart(spark, mart_location)
    rollup.refresh_rollup(spark, rollup_location, mart, result)
    got = sorted(map(tuple, rollup.read_rollup(spark, rollup_location).collect()), key=repr)
    want = sorted(map(tuple, rollup.daily_rollup(mart).collect()), key=repr)
    assert got == want


def test_resume_loads_pending_deliveries_and_restart_converges(spark, deliveries, scratch):
    jan, feb = deliveries
    raw = read_monthly_csv(spark, [jan, feb])
    log = spark.createDataFrame(
        [
            ("trips_2024_01.csv", dt.datetime(2024, 2, 2, 1, 0), "2024-01"),
            ("trips_2024_02.csv", dt.datetime(2024, 3, 4, 7, 0), "2024-02"),
        ],
        "file_name string, file_modified_at timestamp_ntz, data_month string",
    )
    journal_location = posixpath.join(scratch, "journal")
    # January was committed earlier; February's run started and was stopped.
    entries = spark.createDataFrame(
        [
            (7, "trips_2024_01.csv", dt.datetime(2024, 2, 2, 1, 0), "started", dt.datetime(2024, 2, 2, 2, 0), None),
            (7, "trips_2024_01.csv", dt.datetime(2024, 2, 2, 1, 0), "committed", dt.datetime(2024, 2, 2, 2, 5), None),
            (8, "trips_2024_02.csv", dt.datetime(2024, 3, 4, 7, 0), "started", dt.datetime(2024, 3, 4, 8, 0), None),
        ],
        journal.JOURNAL_SCHEMA,
    )
    journal.write_journal_entries(entries, journal_location)
    mart_location = posixpath.join(scratch, "mart")
    load.write_partitioned_mart(staging.build_fact_trips(read_monthly_csv(spark, jan)), mart_location)

    counts = journal.resume_interrupted_load(spark, log, raw, journal_location, mart_location, scratch)
    assert [tuple(r) for r in counts.collect()] == [("trips_2024_02.csv", dt.datetime(2024, 3, 4, 7, 0), 2, 0)]
    first_mart = sorted(map(tuple, load.read_partitioned_mart(spark, mart_location).collect()), key=repr)
    first_journal = journal.read_journal(spark, journal_location).drop("logged_at").collect()

    # A restart after the run: nothing is pending and nothing changes.
    again = journal.resume_interrupted_load(spark, log, raw, journal_location, mart_location, scratch)
    assert again.count() == 0
    assert sorted(map(tuple, load.read_partitioned_mart(spark, mart_location).collect()), key=repr) == first_mart
    assert sorted(journal.read_journal(spark, journal_location).drop("logged_at").collect()) == sorted(first_journal)
    statuses = {(r.run_id, r.status) for r in first_journal}
    assert statuses == {(7, "started"), (7, "committed"), (8, "started"), (8, "committed")}
    assert _day_counts(spark, mart_location) == {dt.date(2024, 1, 31): 2, dt.date(2024, 1, 15): 1, dt.date(2024, 2, 29): 1}


def test_landing_twice_leaves_raw_layer_unchanged(spark, deliveries, scratch):
    raw_location = posixpath.join(scratch, "raw")
    raw = read_monthly_csv(spark, list(deliveries))
    load.land_raw_files(raw, raw_location)
    once = sorted(map(tuple, load.read_raw_layer(spark, raw_location).collect()), key=repr)
    load.land_raw_files(raw, raw_location)
    assert sorted(map(tuple, load.read_raw_layer(spark, raw_location).collect()), key=repr) == once
    assert len(once) == 5


def test_batch_pipeline_from_csv_files_is_repeatable(spark, deliveries, scratch):
    root = posixpath.join(scratch, "layers")
    load.run_batch_pipeline(spark, list(deliveries), root)
    load.run_batch_pipeline(spark, list(deliveries), root)
    assert _day_counts(spark, posixpath.join(root, "mart")) == {
        dt.date(2024, 1, 31): 2,
        dt.date(2024, 1, 15): 1,
        dt.date(2024, 2, 29): 1,
    }
    assert load.read_quarantine(spark, posixpath.join(root, "work", "quarantine")).count() == 1
