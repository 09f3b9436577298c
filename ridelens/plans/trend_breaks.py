"""Find the days on which a station's share of all trips changed for good.

Season, weather and growth move all stations together, so each day is judged
by the station's share of that day's trips. The history of a station is cut
into stretches of steady share, with as few cuts as the counts call for: a
cut has to explain the counts better by more than its price.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.sources.tables import read_ride_mart

STRETCH_COST = 10.0
SERIES = ("start_station_name", "rideable_type")


def steady_stretches(counts: np.ndarray, totals: np.ndarray, price: float = STRETCH_COST) -> list[tuple[int, int]]:
    """The cheapest cutting of a series into stretches [a, b) of days.

    A stretch with c of t trips costs ``price - c ln(c / t)``. Of equally cheap
    cuttings that with fewer stretches is taken, then that with earlier breaks.
    Inside a run of days without trips a cut never pays more than at its ends,
    so only days next to one with trips are tried.
    """
    busy = np.flatnonzero(counts)
    places = np.unique(np.concatenate([[0, len(counts)], busy, busy + 1]))
    c, t = (np.concatenate([[0.0], np.cumsum(x)])[places] for x in (counts, totals))
    costs, stretches = np.zeros(len(places)), np.zeros(len(places), np.int64)
    following = np.zeros(len(places), np.int64)
    for a in range(len(places) - 2, -1, -1):
        own, of = c[a + 1 :] - c[a], t[a + 1 :] - t[a]
        cost = price - own * np.log(np.where(own > 0, own, of) / of) + costs[a + 1 :]
        low = cost.min()
        equal = np.flatnonzero(cost <= low + 1e-9 * max(1.0, abs(low)))
        best = equal[np.argmin(stretches[a + 1 :][equal])]
        costs[a], stretches[a], following[a] = cost[best], stretches[a + 1 + best] + 1, a + 1 + best
    out, a = [], 0
    while a < len(places) - 1:
        out.append((int(places[a]), int(places[following[a]])))
        a = following[a]
    return out


def station_trend_breaks(trips: DataFrame) -> DataFrame:
    """The stretches of steady share of every start station and bike type, both known: days, trips and share.

    The days are those on which any trip was made; repeated rows count. Trips
    are counted per day first, so a series is a few numbers for each day of the
    calendar, and the daily totals, as short as the calendar, go to every task.
    """
    per_day = trips.groupBy("ride_date").agg(F.count(F.lit(1)).alias("n")).orderBy("ride_date").collect()
    days: list[dt.date] = [r.ride_date for r in per_day]
    place = {day: n for n, day in enumerate(days)}
    totals = np.array([r.n for r in per_day], np.float64)

    def cut(series: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros(len(days))
        counts[[place[day] for day in series["ride_date"]]] = series["n"]
        rows = [
            (days[a], days[b - 1], int(counts[a:b].sum()), counts[a:b].sum() / totals[a:b].sum())
            for a, b in steady_stretches(counts, totals)
        ]
        out = pd.DataFrame(rows, columns=["first_day", "last_day", "trips", "share"])
        return out.assign(**{key: series[key].iloc[0] for key in SERIES})[[*SERIES, *out.columns]]

    counted = trips.dropna(subset=list(SERIES)).groupBy(*SERIES, "ride_date").agg(F.count(F.lit(1)).alias("n"))
    return counted.groupBy(*SERIES).applyInPandas(
        cut, "start_station_name string, rideable_type string, first_day date, last_day date, trips long, share double")


def station_trend_breaks_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return station_trend_breaks(read_ride_mart(spark, folder))
