"""Page figures that need several levels of detail still read the trips once."""

from ridelens.plans import dashboard
from tests.conftest import table_folder


def test_insight_bullets_read_the_trips_once(spark):
    bullets = dashboard.insight_bullets_from_tables(spark, table_folder("sf0.001"))
    plan = bullets._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 1
    assert bullets.count() > 0
