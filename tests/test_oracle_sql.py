"""Every query that has reference SQL beside its code matches DuckDB on the same tables."""

import pytest

from ridelens.plans import answers, dashboard, delivery_changes, fleet, load_jobs, requests, stations
from ridelens.streaming import jobs as streaming_jobs
from tests.conftest import table_folder
from tests.oracle import compare, duck, oracle_names, oracle_sql

JOB_MODULES = (answers, dashboard, delivery_changes, fleet, load_jobs, requests, stations, streaming_jobs)


def job(name):
    for module in JOB_MODULES:
        fn = getattr(module, f"{name}_from_tables", None)
        if fn is not None:
            return fn
    raise LookupError(name)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", oracle_names())
def test_query_matches_reference_sql(spark, name, scale):
    folder = table_folder(scale)
    compare(job(name)(spark, folder), duck(folder), oracle_sql(name))
