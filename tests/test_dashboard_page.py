"""The page, served from one rollup, shows what each panel's own query gives."""

import json

import pytest
from pyspark.sql import functions as F

from ridelens.plans import dashboard, page
from tests.conftest import table_folder

PANELS = ("filter_domains", "kpi_summary", "kpi_cards", "month_over_month", "trips_by_rider_type", "trips_over_time", "bike_mix_monthly",
          "weekday_weekend_split", "top_start_stations", "insight_bullets", "overall_trend")


def values(payload):
    return sorted(map(str, json.loads(payload).values()))


@pytest.fixture(scope="module")
def page_rows(spark):
    return page.dashboard_page_from_tables(spark, table_folder("sf0.001")).collect()


@pytest.mark.parametrize("panel", PANELS)
def test_panel_equals_its_own_query(spark, page_rows, panel):
    shown = [values(r.payload) for r in page_rows if r.panel == panel]
    direct = getattr(dashboard, f"{panel}_from_tables")(spark, table_folder("sf0.001"))
    expected = [values(r[0]) for r in direct.select(F.to_json(F.struct(*direct.columns))).collect()]
    assert shown and sorted(shown) == sorted(expected)
