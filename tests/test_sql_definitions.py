"""Every job with a SQL definition matches its result on typical, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from sparehouse.plans.catalog import JOBS
from sparehouse.session import override_settings
from tests.support import CLUSTER_LIKE_CONF, SQL_DEFINITIONS, assert_matches_sql

SPARK_CONF_BY_DATASET = {
    "medium_dir": {},
    "awkward_dir": CLUSTER_LIKE_CONF
    | {"spark.sql.session.timeZone": "Pacific/Auckland"},
    "empty_dir": {},
}


@pytest.fixture(scope="module", params=SPARK_CONF_BY_DATASET)
def comparisons(request, spark):
    """Return a future for each selected comparison. They run concurrently because small jobs are latency-bound."""
    data_dir = request.getfixturevalue(request.param)
    selected_jobs = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }

    def compare(name):
        assert_matches_sql(JOBS[name](spark, data_dir), name, data_dir)

    with override_settings(
        spark, SPARK_CONF_BY_DATASET[request.param]
    ), ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(compare, name)
            for name in sorted(selected_jobs, reverse=True)
        }


@pytest.mark.parametrize("name", sorted(SQL_DEFINITIONS))
def test_job_matches_sql_definition(comparisons, name):
    comparisons[name].result()
