"""Stored results are read again while their table stays as it is, and renewed once it changes."""

import datetime as dt

from ridelens.plans import load, rollup
from ridelens.plans.store import stored_result, table_stamp
from tests.fixtures import EDGE_TRIPS, mart_frame


def test_second_call_reads_no_trips_and_a_changed_mart_is_read_again(spark, scratch, monkeypatch):
    mart, store = f"{scratch}/mart", f"{scratch}/store"
    load.write_partitioned_mart(mart_frame(spark, EDGE_TRIPS), mart)
    first = sorted(map(tuple, rollup.cached_rollup(spark, mart, store).collect()), key=repr)
    assert sum(r[3] for r in first) == len(EDGE_TRIPS)
    with monkeypatch.context() as m:
        m.setattr(rollup, "store_rollup", lambda *_: 1 / 0)
        again = rollup.cached_rollup(spark, mart, store)
    assert not any("/mart/" in f for f in again.inputFiles())
    assert sorted(map(tuple, again.collect()), key=repr) == first
    more = [*EDGE_TRIPS, (dt.date(2024, 7, 1), "member", "classic_bike", "A St", 5)]
    load.write_partitioned_mart(mart_frame(spark, more), mart)
    assert sum(r.trips for r in rollup.cached_rollup(spark, mart, store).collect()) == len(more)


def test_a_result_whose_writing_stopped_is_computed_again(spark, scratch):
    source, store, written = f"{scratch}/source", f"{scratch}/store", []
    spark.range(5).write.parquet(source)

    def stopped(to):
        spark.range(3).write.parquet(to)
        raise KeyboardInterrupt

    def whole(to):
        written.append(to)
        spark.range(5).write.parquet(to)

    try:
        stored_result(spark, store, "rows", source, stopped)
    except KeyboardInterrupt:
        pass
    assert spark.read.parquet(stored_result(spark, store, "rows", source, whole)).count() == 5
    assert stored_result(spark, store, "rows", source, whole) == written[0] and len(written) == 1
    before = table_stamp(spark, source)
    spark.range(1).write.mode("append").parquet(source)
    assert table_stamp(spark, source) != before
