"""Every panel of the dashboard for one filter state, in one run.

The page reads no trips. Two rollups are stored until the mart changes: the
daily one by rider and bike type, which every panel but the station ranking
can be answered from (member, electric and weekend flags follow from the keys
and the date), and one by start station as well. Their sizes are bounded by
days times categories (and stations), not by trips.

The result has one row per panel row: (panel, row, payload) where payload
is the panel row as JSON, so all panels travel in one DataFrame. The first
panel, ``filter_domains``, holds the choices that the filters offer.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelens.functions.columns import day_type, month_start, rounded_percent
from ridelens.operators import measures, ranking, series
from ridelens.operators.filters import DEFAULT_FILTER, TripFilter, category_predicate, filter_trips
from ridelens.plans import dashboard, rollup
from ridelens.session import result_store
from ridelens.sources.tables import table_path


def _category_selection(flt: TripFilter) -> Column:
    parts = [
        p
        for p in (
            category_predicate("member_casual", flt.rider_types),
            category_predicate("rideable_type", flt.bike_types),
        )
        if p is not None
    ]
    out = F.lit(True)
    for p in parts:
        out = out & p
    return out


def _panel(name: str, df: DataFrame, order) -> DataFrame:
    row = F.row_number().over(Window.orderBy(*order)) if order else F.lit(1)
    return df.select(
        F.lit(name).alias("panel"),
        row.cast("int").alias("row"),
        F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("payload"),
    )


def dashboard_panels(day_rollup: DataFrame, top_stations: DataFrame, flt: TripFilter, grain: str | None = None):
    """The panels as named DataFrames, from a daily rollup (with measures) of the date range."""
    chosen = _category_selection(flt)
    selected = day_rollup.where(chosen)
    by_bike = selected.groupBy("rideable_type").agg(*measures.merge_aggregates())
    kpi = measures.headline_figures(by_bike).select(*measures.KPI_COLUMNS)
    monthly_all = day_rollup.groupBy(month_start().alias("month")).agg(F.sum("trips").alias("trips"))
    grain = grain or flt.default_grain
    period = F.col("ride_date") if grain == "Daily" else month_start()
    series_df = selected.groupBy(period.alias("period")).agg(F.sum("trips").alias("trip_count"))
    riders = selected.groupBy("member_casual").agg(F.sum("trips").alias("trip_count"))
    mix = selected.groupBy(month_start().alias("month"), "rideable_type").agg(F.sum("trips").alias("trip_count"))
    days = selected.groupBy(day_type().alias("day_type")).agg(F.sum("trips").alias("trip_count"))
    split = days.select(
        "day_type", "trip_count", rounded_percent("trip_count", F.sum("trip_count").over(Window.partitionBy())).alias("pct_share")
    )
    base = day_rollup.groupBy(month_start().alias("month"), "rideable_type").agg(
        F.sum("trips").alias("all_trips"),
        *[F.sum(F.when(chosen, F.col(m)).otherwise(F.lit(0))).cast("long").alias(m) for m in measures.MEASURES],
    )
    insights = dashboard.bullet_sentences(dashboard.insight_frame_from_base(base, flt.has_trend))
    trend = monthly_all.agg(
        F.min_by("trips", "month").alias("first_trips"),
        F.max_by("trips", "month").alias("last_trips"),
        F.count(F.lit(1)).alias("months"),
    ).where((F.col("months") > 0) & F.lit(flt.has_trend))
    trend = trend.select(
        "first_trips",
        "last_trips",
        (F.col("last_trips") - F.col("first_trips")).alias("delta"),
        dashboard.trend_direction(F.col("last_trips") - F.col("first_trips")).alias("direction"),
    )
    return [
        ("kpi_summary", kpi, None),
        ("kpi_cards", dashboard.kpi_cards_from_summary(kpi), None),
        ("month_over_month", series.month_over_month_from_monthly(monthly_all), None),
        ("trips_by_rider_type", riders, [F.desc("trip_count"), F.asc_nulls_last("member_casual")]),
        ("trips_over_time", series_df, ["period"]),
        ("bike_mix_monthly", mix, ["month", F.asc_nulls_first("rideable_type")]),
        ("weekday_weekend_split", split, [F.desc("trip_count"), "day_type"]),
        ("top_start_stations", top_stations, ranking.station_order()),
        ("insight_bullets", insights, ["position"]),
        ("overall_trend", trend, None),
    ]


def dashboard_page(daily: DataFrame, stations: DataFrame, flt: TripFilter = DEFAULT_FILTER, grain=None) -> DataFrame:
    """All panels for one filter state as (panel, row, payload) rows, from the daily and the station rollup."""
    counts = filter_trips(stations, flt).groupBy("start_station_name").agg(F.sum("trips").alias("trip_count"))
    top = counts.orderBy(*ranking.station_order()).limit(ranking.TOP_STATIONS)
    dated = rollup.rollup_measures(daily.where(flt.date_predicate()))
    panels = [("filter_domains", dashboard.filter_domains(daily), None), *dashboard_panels(dated, top, flt, grain)]
    return reduce(DataFrame.unionByName, [_panel(*panel) for panel in panels])


def dashboard_page_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Every panel of the default selection, from the stored rollups of the folder's mart."""
    mart, store = table_path(folder, "ride_mart"), result_store(spark)
    return dashboard_page(rollup.cached_rollup(spark, mart, store), rollup.cached_station_rollup(spark, mart, store))
