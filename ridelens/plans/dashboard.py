"""Dashboard reports for one filter state.

Each report is a lazy DataFrame over the trip mart. ``*_from_tables``
functions read the mart from a data folder and apply the dashboard's
default selection (2024, known rider and bike type) unless stated.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.functions.columns import (
    day_of_week,
    day_type,
    is_electric,
    is_member,
    month_start,
    seconds_to_minutes,
    top_key_struct,
    trend_direction,
)
from ridelens.functions.formatting import format_count, format_minutes, format_one_decimal, format_percent
from ridelens.operators import measures, mix, ranking, series
from ridelens.operators.filters import DEFAULT_FILTER, TripFilter, filter_default_selection, filter_trips
from ridelens.sources.tables import read_ride_mart

# ---------------------------------------------------------------- KPI row


def kpi_summary(trips: DataFrame, flt: TripFilter = DEFAULT_FILTER) -> DataFrame:
    """Headline figures in one row: trips, mean duration, member and electric
    shares, top bike type and its trips. An empty selection gives trips 0 and
    NULL elsewhere."""
    return measures.kpis(filter_trips(trips, flt))


def kpi_cards_from_summary(kpi: DataFrame) -> DataFrame:
    """Five labelled text cards from a headline-figures row: (label, value)."""
    top = F.when(F.col("top_bike_trips").isNull(), F.lit("N/A (0)")).otherwise(
        F.concat(F.col("top_bike_type"), F.lit(" ("), format_count("top_bike_trips"), F.lit(")"))
    )
    keys = [c for c in kpi.columns if c not in measures.KPI_COLUMNS]
    return card_rows(
        kpi,
        keys,
        [
            ("Total trips", format_count("trips")),
            ("Avg duration", format_minutes("avg_duration_sec")),
            ("Member share", format_percent("member_share")),
            ("Electric share", format_percent("electric_share")),
            ("Top bike type", top),
        ],
    )


def card_rows(df: DataFrame, keys, cards: list[tuple[str, Column]]) -> DataFrame:
    """Turn labelled value expressions of each row into (keys..., label, value) rows."""
    items = F.array(*[F.struct(F.lit(label).alias("label"), value.alias("value")) for label, value in cards])
    return df.select(*keys, F.inline(items))


def kpi_cards(trips: DataFrame, flt: TripFilter = DEFAULT_FILTER) -> DataFrame:
    return kpi_cards_from_summary(kpi_summary(trips, flt))


# ---------------------------------------------------------------- insights


INSIGHT_COLUMNS = ("trips", "avg_dur", "member_share", "weekend_share", "top_bike_type", "top_bike_trips")


def insights_summary(trips: DataFrame, flt: TripFilter = DEFAULT_FILTER) -> DataFrame:
    """The figures behind the written insights; no row for an empty selection."""
    by_bike = measures.trip_measures(filter_trips(trips, flt), ["rideable_type"])
    return (
        measures.headline_figures(by_bike)
        .where(F.col("trips") > 0)
        .select(
            "trips",
            F.col("avg_duration_sec").alias("avg_dur"),
            "member_share",
            "weekend_share",
            "top_bike_type",
            "top_bike_trips",
        )
    )


def insight_frame(trips: DataFrame, flt: TripFilter = DEFAULT_FILTER) -> DataFrame:
    """Insight figures and the first/last month trend in one row (none when empty).

    One scan feeds both: trips of the date range are grouped by month and
    bike type, with the selected trips' measures kept apart from the all-trip
    count. See :func:`insight_frame_from_base`.
    """
    selected = flt.predicate()
    base = (
        trips.where(flt.date_predicate())
        .groupBy(month_start().alias("month"), "rideable_type")
        .agg(
            F.count(F.lit(1)).alias("all_trips"),
            F.count_if(selected).alias("trips"),
            F.sum(F.when(selected, F.col("ride_duration_sec"))).alias("duration_sum"),
            F.count(F.when(selected, F.col("ride_duration_sec"))).alias("duration_count"),
            F.sum(F.when(selected, is_member()).otherwise(F.lit(0))).cast("long").alias("member_trips"),
            F.sum(F.when(selected, is_electric()).otherwise(F.lit(0))).cast("long").alias("electric_trips"),
            F.count_if(selected & F.dayofweek("ride_date").isin(1, 7)).alias("weekend_trips"),
        )
    )
    return insight_frame_from_base(base, flt.has_trend)


def insight_frame_from_base(base: DataFrame, has_trend: bool) -> DataFrame:
    """Merge (month, rideable_type, all_trips, selected measures...) rows into the insight row.

    Bike-level rows (for the summary) and month-level rows (for the trend,
    which ignores categories) come from two grouping sets over the same small
    input, so the trips behind it are read once.
    """
    both = base.groupingSets([["rideable_type"], ["month"]], "rideable_type", "month").agg(
        *measures.merge_aggregates(),
        F.sum("all_trips").alias("month_trips"),
        F.grouping("rideable_type").alias("without_bike"),
    )
    is_bike = F.col("without_bike") == 0
    is_month = F.col("without_bike") == 1
    merged = both.agg(
        *[F.coalesce(F.sum(F.when(is_bike, F.col(m))), F.lit(0)).cast("long").alias(m) for m in measures.MEASURES],
        F.min(F.when(is_bike & (F.col("trips") > 0), top_key_struct("trips", "rideable_type"))).alias("top"),
        F.min_by(F.when(is_month, F.col("month_trips")), F.when(is_month, F.col("month"))).alias("first_trips"),
        F.max_by(F.when(is_month, F.col("month_trips")), F.when(is_month, F.col("month"))).alias("last_trips"),
    ).where(F.col("trips") > 0)
    delta = F.when(F.lit(has_trend), F.col("last_trips") - F.col("first_trips"))
    ratios = measures.ratio_columns()
    return merged.select(
        "trips",
        ratios[0].alias("avg_dur"),
        ratios[1],
        ratios[3],
        F.col("top.key").alias("top_bike_type"),
        F.col("top.count").cast("long").alias("top_bike_trips"),
        delta.alias("trend_delta"),
        trend_direction(delta).alias("trend_direction"),
    )


def bullet_sentences(frame: DataFrame, keys=()) -> DataFrame:
    """Ordered insight sentences (keys..., position, bullet) from an insight frame.

    A sentence whose input is NULL is left out and the others keep their
    positions.
    """
    member_pct = F.col("member_share") * F.lit(100.0)
    sentences = [
        F.concat(F.lit("Total trips in selected period: **"), format_count("trips"), F.lit("**.")),
        F.concat(
            F.lit("Average trip duration: **"),
            format_one_decimal(seconds_to_minutes("avg_dur")),
            F.lit(" minutes**."),
        ),
        F.concat(
            F.lit("Rider mix: **"),
            format_one_decimal(member_pct),
            F.lit("% members** (and "),
            format_one_decimal(F.lit(100.0) - member_pct),
            F.lit("% casual)."),
        ),
        F.concat(
            F.lit("Trip timing: **"),
            format_one_decimal(F.col("weekend_share") * F.lit(100.0)),
            F.lit("%** of trips occur on weekends."),
        ),
        F.concat(
            F.lit("Most used bike type: **"),
            F.col("top_bike_type"),
            F.lit("** with **"),
            format_count("top_bike_trips"),
            F.lit("** trips."),
        ),
        F.concat(
            F.lit("Overall trend: trips **"),
            F.col("trend_direction"),
            F.lit("** from first to last month (Δ "),
            format_count("trend_delta"),
            F.lit(")."),
        ),
    ]
    exploded = frame.select(*keys, F.posexplode(F.array(*sentences)).alias("position", "bullet"))
    return exploded.where(F.col("bullet").isNotNull()).select(
        *keys, F.col("position").cast("int").alias("position"), "bullet"
    )


def insight_bullets(trips: DataFrame, flt: TripFilter = DEFAULT_FILTER) -> DataFrame:
    """Up to six Markdown sentences: total, duration, rider mix, weekend share,
    top bike, trend. No rows for an empty selection."""
    return bullet_sentences(insight_frame(trips, flt))


# ---------------------------------------------------------------- other reports


def filter_domains(trips: DataFrame) -> DataFrame:
    """Distinct non-NULL rider and bike types over the whole mart, sorted by code point."""
    return trips.agg(
        F.sort_array(F.collect_set("member_casual")).alias("rider_types"),
        F.sort_array(F.collect_set("rideable_type")).alias("bike_types"),
    )


def station_kpis(sel: DataFrame) -> DataFrame:
    """Headline figures per start station (NULL names dropped)."""
    by_station = measures.trip_measures(sel.where(F.col("start_station_name").isNotNull()), ["start_station_name"])
    r = measures.ratio_columns()
    return by_station.select("start_station_name", "trips", r[0], r[1], r[2])


def station_flows(sel: DataFrame) -> DataFrame:
    """Trips per (start station, end station) pair with both names known.

    Per pair: trips, member trips and the mean of known durations, busiest
    pair first (ties by start then end name). One aggregation, combined in
    every task before the shuffle, so a pair holding a large share of all
    trips is never gathered row by row.
    """
    known = sel.where(F.col("start_station_name").isNotNull() & F.col("end_station_name").isNotNull())
    flows = known.groupBy("start_station_name", "end_station_name").agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.sum(is_member()).cast("long").alias("member_trips"),
        F.avg("ride_duration_sec").alias("avg_duration_sec"),
    )
    return flows.orderBy(F.desc("trip_count"), "start_station_name", "end_station_name")


def trip_day_attributes(trips: DataFrame) -> DataFrame:
    """Every trip with calendar and category flags and its duration in minutes."""
    return trips.select(
        "ride_id",
        "ride_date",
        month_start().alias("month_start"),
        day_of_week().alias("day_of_week"),
        day_type().alias("day_type"),
        is_member().alias("is_member"),
        is_electric().alias("is_electric"),
        seconds_to_minutes("ride_duration_sec").alias("duration_min"),
    )


def known_categories(trips: DataFrame) -> DataFrame:
    """Trips of any date with both rider and bike type known."""
    return trips.where(F.col("member_casual").isNotNull() & F.col("rideable_type").isNotNull())


def kpi_summary_by_month(trips: DataFrame) -> DataFrame:
    sel = known_categories(trips).withColumn("month", month_start())
    return measures.kpis(sel, ["month"])


def top_start_stations_by_month(trips: DataFrame, k: int = ranking.TOP_STATIONS) -> DataFrame:
    sel = known_categories(trips).where(F.col("start_station_name").isNotNull())
    counts = sel.groupBy(month_start().alias("month"), "start_station_name").agg(F.count(F.lit(1)).alias("trip_count"))
    return ranking.top_stations_per_group(counts, ["month"], k)


# ---------------------------------------------------------------- table-level jobs


def _mart(spark: SparkSession, folder: str) -> DataFrame:
    return read_ride_mart(spark, folder)


def _default(spark, folder) -> DataFrame:
    return filter_default_selection(_mart(spark, folder))


def kpi_summary_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return kpi_summary(_mart(spark, folder))


def kpi_summary_no_category_filter_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return kpi_summary(_mart(spark, folder), TripFilter(rider_types=(), bike_types=()))


EXPLICIT_FILTER = TripFilter(
    dt.date(2024, 4, 1), dt.date(2024, 9, 30), rider_types=("casual",), bike_types=("electric_bike", "Electric_Scooter")
)


def kpi_summary_explicit_filter_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Casual riders on electric vehicles, April to September 2024."""
    return kpi_summary(_mart(spark, folder), EXPLICIT_FILTER)


def kpi_cards_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return kpi_cards(_mart(spark, folder))


def filter_default_selection_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return _default(spark, folder)


def filter_domains_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return filter_domains(_mart(spark, folder))


def month_over_month_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return series.month_over_month(_mart(spark, folder))


def trips_by_rider_type_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return mix.trips_by_rider_type(_default(spark, folder))


def trips_by_bike_type_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return mix.trips_by_bike_type(_default(spark, folder))


def trips_daily_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return series.trips_daily(_default(spark, folder))


def trips_over_time_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return series.trips_over_time(_mart(spark, folder))


def bike_mix_monthly_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return series.bike_mix_monthly(_default(spark, folder))


def bike_mix_pivot_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return series.bike_mix_pivot(_default(spark, folder))


def weekday_weekend_split_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return mix.weekday_weekend_split(_default(spark, folder))


def top_start_stations_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return ranking.top_start_stations(_default(spark, folder))


def insights_summary_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return insights_summary(_mart(spark, folder))


def overall_trend_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return series.overall_trend(_mart(spark, folder))


def insight_bullets_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return insight_bullets(_mart(spark, folder))


def station_kpis_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return station_kpis(_default(spark, folder))


def station_flows_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return station_flows(_default(spark, folder))


def trip_day_attributes_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return trip_day_attributes(_mart(spark, folder))


def kpi_summary_by_month_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return kpi_summary_by_month(_mart(spark, folder))


def top_start_stations_by_month_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return top_start_stations_by_month(_mart(spark, folder))


def rider_mix_by_month_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return mix.rider_mix_by_month(known_categories(_mart(spark, folder)))


def weekday_weekend_by_month_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return mix.weekday_weekend_by_month(known_categories(_mart(spark, folder)))


def month_over_month_series_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return series.month_over_month_series(_mart(spark, folder))
