"""Tests that compare each plan's result with its equivalent SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparing import assert_matches_sql
from ticklake.plans import live
from ticklake.plans.catalog import PLANS
from ticklake.plans.equivalent_sql import get_equivalent_sql

PLANS_WITH_SQL = [name for name, plan in PLANS.items() if get_equivalent_sql(plan)]

# Query planning for these tiny jobs uses only one core, so check several plans concurrently.
MAX_CONCURRENT_PLANS = 4


def check(spark, name, data):
    assert_matches_sql(PLANS[name](spark, data), PLANS[name], data)


@pytest.fixture(scope="module")
def checks(request, spark):
    """Run each selected check in its own session and yield futures keyed by (folder, plan name)."""
    selected_cases = [
        (item.callspec.params["folder"], item.callspec.params["name"])
        for item in request.session.items
        if "checks" in item.fixturenames
    ]
    # Run one stream up front to initialize PySpark's callbacks, as that setup is not thread-safe.
    live.latest_price_stream(spark, request.getfixturevalue("empty"))
    pool = ThreadPoolExecutor(MAX_CONCURRENT_PLANS)
    yield {
        (folder, name): pool.submit(
            check, spark.newSession(), name, request.getfixturevalue(folder)
        )
        for folder, name in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", PLANS_WITH_SQL)
@pytest.mark.parametrize("folder", ["recorded", "awkward", "empty"])
def test_plan_matches_equivalent_sql(checks, folder, name):
    checks[folder, name].result()


@pytest.mark.parametrize("name", [name for name in PLANS if name not in PLANS_WITH_SQL])
def test_plan_without_sql_handles_empty_input(spark, empty, name):
    assert PLANS[name](spark, empty).collect() == []


def test_new_session_inherits_non_utc_time_zone(spark):
    assert (
        spark.newSession().conf.get("spark.sql.session.timeZone") == "America/St_Johns"
    )
