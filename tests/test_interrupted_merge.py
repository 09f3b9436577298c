"""A merge loses nothing when it is stopped, repeated or run beside another writer."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ridelens.plans import journal, load, rollup
from ridelens.schema import MART_COLUMNS, RAW_SCHEMA

# All trips and files below are made up for the tests.


def raw_rows(spark, name, starts, delivered="2025-02-01 00:00:00"):
    values = [{"ride_id": f"{name}-{i}", "started_at": s, "ended_at": s, "rideable_type": "classic_bike",
               "member_casual": "member", "source_file": name, "file_modified_at": dt.datetime.fromisoformat(delivered)}
              for i, s in enumerate(starts)]
    names = RAW_SCHEMA.fieldNames()
    return spark.createDataFrame([tuple(v.get(c) for c in names) for v in values], RAW_SCHEMA)


def files_by_day(spark, location):
    rows = load.read_partitioned_mart(spark, location).groupBy("ride_date", "source_file").count().collect()
    return {(r.ride_date.isoformat(), r.source_file): r["count"] for r in rows}


def test_merge_keeps_days_added_by_another_writer(spark, scratch):
    mart, work = f"{scratch}/mart", f"{scratch}/work"
    load.merge_deliveries(spark, mart, raw_rows(spark, "a.csv", ["2025-01-01 08:00:00"]), work)
    trip = load.read_partitioned_mart(spark, mart).withColumns(
        {"ride_date": F.lit("2025-01-05").cast("date"), "source_file": F.lit("other.csv")})
    trip.select(*MART_COLUMNS).write.mode("append").partitionBy("ride_date").parquet(mart)
    load.merge_deliveries(spark, mart, raw_rows(spark, "b.csv", ["2025-01-05 09:00:00"]), work)
    assert files_by_day(spark, mart) == {
        ("2025-01-01", "a.csv"): 1, ("2025-01-05", "other.csv"): 1, ("2025-01-05", "b.csv"): 1}


def test_next_merge_completes_a_stopped_overwrite(spark, scratch, monkeypatch):
    mart, work = f"{scratch}/mart", f"{scratch}/work"
    load.merge_deliveries(spark, mart, raw_rows(spark, "a.csv", ["2025-01-01 08:00:00", "2025-01-02 08:00:00"]), work)
    second = raw_rows(spark, "b.csv", ["2025-01-01 09:00:00"])
    finish, calls = load.finish_overwrite, []

    def stop_halfway(session, table, location, *args):
        calls.append(table)
        if len(calls) == 2:  # the day's old files are gone and the new ones are not there yet
            load.drop_partitions(session, table, "ride_date", [dt.date(2025, 1, 1)])
            raise KeyboardInterrupt
        finish(session, table, location, *args)

    monkeypatch.setattr(load, "finish_overwrite", stop_halfway)
    with pytest.raises(KeyboardInterrupt):
        load.merge_deliveries(spark, mart, second, work)
    assert ("2025-01-01", "a.csv") not in files_by_day(spark, mart)
    monkeypatch.setattr(load, "finish_overwrite", finish)
    load.merge_deliveries(spark, mart, second, work)
    assert files_by_day(spark, mart) == {
        ("2025-01-01", "a.csv"): 1, ("2025-01-02", "a.csv"): 1, ("2025-01-01", "b.csv"): 1}


def test_each_delivery_keeps_its_quarantined_rows(spark, scratch):
    for delivered, bad in (("2025-02-01 00:00:00", "not-a-time"), ("2025-02-09 00:00:00", "")):
        for _ in range(2):
            load.stage_deliveries(raw_rows(spark, "a.csv", [bad], delivered), f"{scratch}/staging", f"{scratch}/quarantine")
    assert {r.started_at for r in load.read_quarantine(spark, f"{scratch}/quarantine").collect()} >= {"not-a-time"}
    assert load.read_quarantine(spark, f"{scratch}/quarantine").count() == 2


def test_next_refresh_completes_a_stopped_rollup_refresh(spark, scratch, monkeypatch):
    mart, work, stored = f"{scratch}/mart", f"{scratch}/work", f"{scratch}/rollup"
    load.merge_deliveries(spark, mart, raw_rows(spark, "a.csv", ["2025-01-01 08:00:00", "2025-02-02 08:00:00"]), work)
    rollup.store_rollup(rollup.daily_rollup(load.read_partitioned_mart(spark, mart)), stored)
    result = load.merge_deliveries(spark, mart, raw_rows(spark, "b.csv", ["2025-01-05 09:00:00"]), work)
    finish, calls = load.finish_overwrite, []

    def stop_halfway(session, table, *args):
        calls.append(table)
        if len(calls) == 2:  # January's old file is gone and the new one is not there yet
            load.drop_partitions(session, table, "month", [dt.date(2025, 1, 1)])
            raise KeyboardInterrupt
        finish(session, table, *args)

    monkeypatch.setattr(load, "finish_overwrite", stop_halfway)
    with pytest.raises(KeyboardInterrupt):
        rollup.refresh_rollup(spark, stored, load.read_partitioned_mart(spark, mart), result)
    monkeypatch.setattr(load, "finish_overwrite", finish)
    rollup.refresh_rollup(spark, stored, load.read_partitioned_mart(spark, mart), result)
    expected = rollup.daily_rollup(load.read_partitioned_mart(spark, mart)).collect()
    assert sorted(rollup.read_rollup(spark, stored).collect()) == sorted(expected)


def test_runs_keep_their_ids_after_a_stop_between_started_entries(spark, scratch, monkeypatch):
    names = ["c.csv", "a.csv", "b.csv"]
    raw = raw_rows(spark, names[0], ["2025-01-01 08:00:00"])
    for name in names[1:]:
        raw = raw.unionByName(raw_rows(spark, name, ["2025-01-02 08:00:00"]))
    at = dt.datetime(2025, 2, 1)
    log = spark.createDataFrame([(name, at, "2025-01") for name in names], "file_name string, file_modified_at timestamp_ntz, data_month string")
    journals = {}
    for case in ("whole", "stopped"):
        mart, entries, work = (f"{scratch}/{case}/{part}" for part in ("mart", "journal", "work"))
        journal.write_journal_entries(spark.createDataFrame([(10, "old.csv", at, "committed", at, None)], journal.JOURNAL_SCHEMA), entries)
        if case == "stopped":
            write = journal.write_journal_entries

            def write_some(rows, location, write=write):
                write(rows.where("file_name = 'b.csv'"), location)
                raise KeyboardInterrupt

            monkeypatch.setattr(journal, "write_journal_entries", write_some)
            with pytest.raises(KeyboardInterrupt):
                journal.resume_interrupted_load(spark, log, raw, entries, mart, work)
            monkeypatch.setattr(journal, "write_journal_entries", write)
        journal.resume_interrupted_load(spark, log, raw, entries, mart, work)
        journals[case] = sorted(map(tuple, journal.read_journal(spark, entries).select("run_id", "file_name", "status").collect()))
    assert journals["stopped"] == journals["whole"] and len(journals["whole"]) == 7
