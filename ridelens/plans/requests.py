"""Serve saved dashboard filter requests in batch.

Every request selects trips by an inclusive date range and two category
selections held in array columns (NULL: any known value; empty: no filter;
otherwise the listed values exactly). Requests whose start is after their
end are rejected and give no rows.

Trips are never joined to requests directly: that would be a range join
multiplying every trip by every request that covers its day. Instead trips
are aggregated once into a daily rollup keyed by day and categories, whose
size is bounded by days times category combinations. It is stored until the
mart changes, and turned into running totals per key. The sum over any date range is then the running
total at its end minus the running total the day before its start: two
equi-join lookups per request and key, however long the range. Monthly
panels use the same lookups per month piece of a range.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelens.functions.columns import month_start, pct_change, rounded_percent, trend_direction
from ridelens.operators import measures
from ridelens.operators.filters import MONTHLY_GRAIN_ABOVE_DAYS, TREND_FROM_DAYS, category_match
from ridelens.operators.ranking import TOP_STATIONS, top_stations_per_group
from ridelens.plans import dashboard, rollup
from ridelens.session import result_store
from ridelens.sources.tables import read_panel_requests, table_path

CATEGORY_KEYS = ("member_casual", "rideable_type")
REQUESTS_AT_ONCE = 50_000  # each is sent to every executor as two short rows
PAIRS_PER_TASK = 500_000  # of a request and a station, each with its count in the task's memory


# ---------------------------------------------------------------- request checks


def _checks(requests: DataFrame) -> dict:
    span = F.datediff("end_date", "start_date")
    valid = F.col("start_date") <= F.col("end_date")
    derived = F.when(span > MONTHLY_GRAIN_ABOVE_DAYS, F.lit("Monthly")).otherwise(F.lit("Daily"))
    return {
        "valid": valid,
        "reason": F.when(~valid, F.lit("start after end")),
        "span_days": span.cast("int"),
        "grain": F.when(valid, F.when(F.col("grain").isin("Daily", "Monthly"), F.col("grain")).otherwise(derived)),
        "trend": valid & (span >= TREND_FROM_DAYS),
    }


def validate_panel_requests(requests: DataFrame) -> DataFrame:
    """(request_id, valid, reason, span_days, grain, trend) for every request.

    A request is valid when its start is not after its end; its grain is the
    requested one when that is Daily or Monthly, else Monthly for spans above
    45 days; it gets a trend from a span of 60 days.
    """
    checks = _checks(requests)
    return requests.select("request_id", *[c.alias(name) for name, c in checks.items()])


def served_requests(requests: DataFrame) -> DataFrame:
    """Valid requests with their resolved grain and trend flag; the others are rejected."""
    checks = _checks(requests)
    return requests.where(checks["valid"]).select(
        "request_id",
        "start_date",
        "end_date",
        "rider_types",
        "bike_types",
        checks["grain"].alias("grain"),
        checks["trend"].alias("trend"),
    )


def selection(request_rows: DataFrame) -> Column:
    """The request's category selection applied to joined rollup rows."""
    return category_match("member_casual", "rider_types") & category_match("rideable_type", "bike_types")


# ---------------------------------------------------------------- running totals


def last_trip_day(trips: DataFrame) -> Column:
    """The latest ride date, as a scalar subquery over one column of the trips."""
    return trips.select(F.max("ride_date")).scalar()


def running_totals(daily: DataFrame, keys, sums, last_day: Column) -> DataFrame:
    """Per key, running sums of ``sums`` on every day from the key's first day to the data's last day.

    The sums run over the key's days with trips (one window, partitioned by
    key, over the small daily rollup); each total then stands for every day
    up to the key's next day with trips, so a lookup on any day of that span
    finds a row. Before a key's first day there is no row, which stands for
    a total of 0.
    """
    keys = list(keys)
    by_day = Window.partitionBy(*keys).orderBy("ride_date")
    running = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = daily.select(
        "ride_date",
        *keys,
        *[F.sum(m).over(running).alias(m) for m in sums],
        F.lead("ride_date").over(by_day).alias("next_day"),
    )
    until = F.coalesce(F.date_sub("next_day", 1), last_day)
    return totals.select(F.explode(F.sequence("ride_date", until)).alias("ride_date"), *keys, *sums)


def range_sums(
    running: DataFrame, ranges: DataFrame, range_keys, group_keys, sums, last_day: Column, where: Column | None = None
):
    """Sum ``sums`` over each range [range_start, range_end], grouped by range and ``group_keys``.

    ``ranges`` holds ``range_keys`` plus range_start and range_end (and any
    columns ``where`` needs). Each range looks up the running total at its
    end (+) and on the day before its start (-), both capped at the data's
    last day.
    """
    ends = F.array(
        F.struct(F.least(F.col("range_end"), last_day).alias("ride_date"), F.lit(1).alias("sign")),
        F.struct(F.least(F.date_sub("range_start", 1), last_day).alias("ride_date"), F.lit(-1).alias("sign")),
    )
    extra = [c for c in ranges.columns if c not in ("range_start", "range_end")]
    lookups = ranges.select(*extra, F.inline(ends))
    joined = lookups.join(running, "ride_date")
    if where is not None:
        joined = joined.where(where)
    return joined.groupBy(*range_keys, *group_keys).agg(
        *[F.sum(F.col(m) * F.col("sign")).cast("long").alias(m) for m in sums]
    )


def category_running_totals(trips: DataFrame) -> DataFrame:
    """Running totals of every trip measure per rider and bike type."""
    daily = rollup.rollup_measures(rollup.as_rollup(trips))
    return running_totals(daily, CATEGORY_KEYS, measures.MEASURES, last_trip_day(trips))


def request_ranges(served: DataFrame) -> DataFrame:
    return served.select(
        "request_id",
        "rider_types",
        "bike_types",
        F.col("start_date").alias("range_start"),
        F.col("end_date").alias("range_end"),
    )


def month_ranges(served: DataFrame, trips: DataFrame) -> DataFrame:
    """One range per request and calendar month of its dates within the data's days."""
    first_day = trips.select(F.min("ride_date")).scalar()
    last_day = trips.select(F.max("ride_date")).scalar()
    lo = F.greatest(F.col("start_date"), first_day)
    hi = F.least(F.col("end_date"), last_day)
    months = F.when(lo <= hi, F.sequence(F.trunc(lo, "month"), F.trunc(hi, "month"), F.expr("INTERVAL 1 MONTH")))
    pieces = served.select("*", F.explode(months).alias("month"))
    return pieces.select(
        "request_id",
        "rider_types",
        "bike_types",
        "month",
        F.greatest(F.col("start_date"), F.col("month")).alias("range_start"),
        F.least(F.col("end_date"), F.last_day("month")).alias("range_end"),
    )


# ---------------------------------------------------------------- panels per request


def headline_rows(served: DataFrame, by_bike: DataFrame) -> DataFrame:
    """Headline figures of every served request from its measures per bike type."""
    figures = measures.headline_figures(by_bike, ["request_id"])
    out = served.select("request_id").join(figures, "request_id", "left")
    return out.select(
        "request_id",
        F.coalesce(F.col("trips"), F.lit(0)).alias("trips"),
        *[c for c in measures.KPI_COLUMNS if c != "trips"],
        F.col("weekend_trips"),
    )


def kpi_summary_per_request(trips: DataFrame, requests: DataFrame) -> DataFrame:
    """Headline figures per served request; an empty selection gives trips 0 and NULLs."""
    served = served_requests(requests)
    by_bike = range_sums(
        category_running_totals(trips), request_ranges(served), ["request_id"], ["rideable_type"],
        measures.MEASURES, last_trip_day(trips), selection(served),
    )
    return headline_rows(served, by_bike)


def kpi_cards_per_request(trips: DataFrame, requests: DataFrame) -> DataFrame:
    kpi = kpi_summary_per_request(trips, requests).drop("weekend_trips")
    return dashboard.kpi_cards_from_summary(kpi)


def trips_by_rider_type_per_request(trips: DataFrame, requests: DataFrame) -> DataFrame:
    served = served_requests(requests)
    by_rider = range_sums(
        category_running_totals(trips), request_ranges(served), ["request_id"], ["member_casual"],
        ["trips"], last_trip_day(trips), selection(served),
    )
    return by_rider.where(F.col("trips") > 0).select("request_id", "member_casual", F.col("trips").alias("trip_count"))


def weekday_weekend_per_request(trips: DataFrame, requests: DataFrame) -> DataFrame:
    kpi = kpi_summary_per_request(trips, requests)
    parts = kpi.select(
        "request_id",
        "trips",
        F.inline(
            F.array(
                F.struct(F.lit("Weekday").alias("day_type"), (F.col("trips") - F.col("weekend_trips")).alias("n")),
                F.struct(F.lit("Weekend").alias("day_type"), F.col("weekend_trips").alias("n")),
            )
        ),
    )
    return parts.where(F.col("n") > 0).select(
        "request_id", "day_type", F.col("n").alias("trip_count"), rounded_percent("n", "trips").alias("pct_share")
    )


def _monthly_per_request(trips, served, group_keys, filtered: bool) -> DataFrame:
    return range_sums(
        category_running_totals(trips), month_ranges(served, trips), ["request_id", "month"], group_keys,
        ["trips"], last_trip_day(trips), selection(served) if filtered else None,
    ).where(F.col("trips") > 0)


def bike_mix_per_request(trips: DataFrame, requests: DataFrame) -> DataFrame:
    served = served_requests(requests)
    mix = _monthly_per_request(trips, served, ["rideable_type"], True)
    return mix.select("request_id", "month", "rideable_type", F.col("trips").alias("trip_count"))


def trips_over_time_per_request(trips: DataFrame, requests: DataFrame) -> DataFrame:
    """Series per served request at its requested grain, else monthly above 45 days."""
    served = served_requests(requests)
    monthly = _monthly_per_request(trips, served.where(F.col("grain") == "Monthly"), [], True).select(
        "request_id", F.col("month").alias("period"), F.col("trips").alias("trip_count")
    )
    daily_requests = served.where(F.col("grain") == "Daily")
    first_day = trips.select(F.min("ride_date")).scalar()
    last_day = trips.select(F.max("ride_date")).scalar()
    lo = F.greatest(F.col("start_date"), first_day)
    hi = F.least(F.col("end_date"), last_day)
    days = daily_requests.select(
        "request_id", "rider_types", "bike_types", F.explode(F.when(lo <= hi, F.sequence(lo, hi))).alias("ride_date")
    )
    day_rollup = rollup.as_rollup(trips).select("ride_date", *CATEGORY_KEYS, "trips")
    daily = (
        days.join(day_rollup, "ride_date")
        .where(selection(days))
        .groupBy("request_id", F.col("ride_date").alias("period"))
        .agg(F.sum("trips").alias("trip_count"))
    )
    return monthly.unionByName(daily)


def _monthly_totals_per_request(trips, served) -> DataFrame:
    """Trips per request and month with trips, categories ignored."""
    return _monthly_per_request(trips, served, [], False)


def month_over_month_per_request(trips: DataFrame, requests: DataFrame) -> DataFrame:
    served = served_requests(requests)
    monthly = _monthly_totals_per_request(trips, served)
    latest = monthly.groupBy("request_id").agg(
        F.slice(F.sort_array(F.collect_list(F.struct("month", "trips")), asc=False), 1, 2).alias("months")
    )
    out = served.select("request_id").join(latest, "request_id", "left")
    curr = F.try_element_at(F.col("months"), F.lit(1))
    prev = F.try_element_at(F.col("months"), F.lit(2))
    two = out.select(
        "request_id",
        curr.getField("month").alias("curr_month"),
        curr.getField("trips").alias("curr_trips"),
        prev.getField("month").alias("prev_month"),
        prev.getField("trips").alias("prev_trips"),
    )
    return two.select(
        "*",
        (F.col("curr_trips") - F.col("prev_trips")).alias("delta_trips"),
        pct_change("curr_trips", "prev_trips").alias("pct_change"),
    )


def overall_trend_per_request(trips: DataFrame, requests: DataFrame) -> DataFrame:
    served = served_requests(requests).where("trend")
    monthly = _monthly_totals_per_request(trips, served)
    trend = monthly.groupBy("request_id").agg(
        F.min_by("trips", "month").alias("first_trips"), F.max_by("trips", "month").alias("last_trips")
    )
    delta = F.col("last_trips") - F.col("first_trips")
    return trend.select("request_id", "first_trips", "last_trips", delta.alias("delta"), trend_direction(delta).alias("direction"))


def top_start_stations_per_request(daily: DataFrame, requests: DataFrame, k: int = TOP_STATIONS) -> DataFrame:
    """The busiest start stations per served request, from the daily rollup by station.

    All rows of a station stay in one task, and the requests are sent there, so
    only each task's busiest stations are moved. Tasks become more as requests
    and stations do; many requests are ranked in several blocks.
    """
    served = served_requests(requests)
    asked, stations = served.count(), daily.select("start_station_name").distinct().count()
    blocks = 1 + asked // REQUESTS_AT_ONCE
    tasks = max(daily.sparkSession.sparkContext.defaultParallelism, asked * stations // (blocks * PAIRS_PER_TASK))
    keys = [*CATEGORY_KEYS, "start_station_name"]
    last_day = last_trip_day(daily)
    running = running_totals(daily.repartition(tasks, "start_station_name"), keys, ["trips"], last_day)

    def ranked(block: int) -> DataFrame:
        some = served.where(F.pmod(F.xxhash64("request_id"), F.lit(blocks)) == block)
        counts = range_sums(
            running, F.broadcast(request_ranges(some)), ["request_id"], ["start_station_name"], ["trips"], last_day,
            selection(some),
        ).where(F.col("trips") > 0)
        return top_stations_per_group(counts.withColumnRenamed("trips", "trip_count"), ["request_id"], k)

    return reduce(DataFrame.unionByName, map(ranked, range(blocks)))


def insight_bullets_per_request(trips: DataFrame, requests: DataFrame) -> DataFrame:
    """Insight sentences per served request with trips; the trend only for spans of 60 days or more."""
    kpi = kpi_summary_per_request(trips, requests).where(F.col("trips") > 0)
    trend = overall_trend_per_request(trips, requests)
    frame = kpi.join(trend, "request_id", "left").select(
        "request_id",
        "trips",
        F.col("avg_duration_sec").alias("avg_dur"),
        "member_share",
        measures.ratio_columns()[3],
        "top_bike_type",
        "top_bike_trips",
        F.col("delta").alias("trend_delta"),
        F.col("direction").alias("trend_direction"),
    )
    return dashboard.bullet_sentences(frame, ["request_id"])


# ---------------------------------------------------------------- one run per distinct selection

# The request columns a panel's answer depends on; requests equal in all of
# them get the same rows.
SELECTION_COLUMNS = ("start_date", "end_date", "grain", "rider_types", "bike_types")


def once_per_selection(panel, trips: DataFrame, requests: DataFrame, *args) -> DataFrame:
    """Run ``panel(trips, requests, *args)`` once per distinct selection and give every request its rows.

    Saved requests often repeat a filter state. The lowest request id of
    each distinct selection stands for it; the panel runs over these
    representatives only, and its rows are then copied to every request with
    the same selection (an equi-join on the representative id). The key is
    the selection as JSON text, which keeps NULL apart from an empty list
    and compares values exactly.
    """
    keyed = requests.withColumn("selection", F.to_json(F.struct(*SELECTION_COLUMNS)))
    lowest = keyed.groupBy("selection").agg(F.min("request_id").alias("representative"))
    representatives = requests.join(lowest.select(F.col("representative").alias("request_id")), "request_id", "left_semi")
    out = panel(trips, representatives, *args)
    members = keyed.join(lowest, "selection").select("request_id", "representative")
    return members.join(out.withColumnRenamed("request_id", "representative"), "representative").select(
        *out.columns
    )


# ---------------------------------------------------------------- table-level jobs


def _inputs(spark: SparkSession, folder: str):
    """The stored rollup of the folder's mart, computed if the mart has changed, and the saved requests."""
    daily = rollup.cached_rollup(spark, table_path(folder, "ride_mart"), result_store(spark))
    return daily, read_panel_requests(spark, folder)


def validate_panel_requests_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return validate_panel_requests(read_panel_requests(spark, folder))


def kpi_summary_per_request_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return once_per_selection(kpi_summary_per_request, *_inputs(spark, folder)).drop("weekend_trips")


def kpi_cards_per_request_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return once_per_selection(kpi_cards_per_request, *_inputs(spark, folder))


def month_over_month_per_request_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return once_per_selection(month_over_month_per_request, *_inputs(spark, folder))


def trips_by_rider_type_per_request_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return once_per_selection(trips_by_rider_type_per_request, *_inputs(spark, folder))


def trips_over_time_per_request_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return once_per_selection(trips_over_time_per_request, *_inputs(spark, folder))


def bike_mix_per_request_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return once_per_selection(bike_mix_per_request, *_inputs(spark, folder))


def weekday_weekend_per_request_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return once_per_selection(weekday_weekend_per_request, *_inputs(spark, folder))


def top_start_stations_per_request_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    daily = rollup.cached_station_rollup(spark, table_path(folder, "ride_mart"), result_store(spark))
    return once_per_selection(top_start_stations_per_request, daily, read_panel_requests(spark, folder))


def overall_trend_per_request_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return once_per_selection(overall_trend_per_request, *_inputs(spark, folder))


def insight_bullets_per_request_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return once_per_selection(insight_bullets_per_request, *_inputs(spark, folder))
