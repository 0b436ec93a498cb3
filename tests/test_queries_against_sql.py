"""Check that each query with a reference SQL statement matches DuckDB's result for that statement."""

import pytest

from tests.brute_force import REFERENCE_SQL, assert_same_rows, run_sql


@pytest.fixture(scope="module", params=["small_tables", "awkward"])
def started(request, spark, start_queries):
    data_dir = request.getfixturevalue(request.param)
    session = spark.newSession()
    if request.param == "awkward":
        # Disable partition coalescing and automatic broadcast joins to simulate large tables.
        session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return data_dir, start_queries(session, data_dir, REFERENCE_SQL)


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_query_matches_reference_sql(started, name):
    data_dir, futures = started
    expected = run_sql(data_dir, REFERENCE_SQL[name])
    assert expected.num_rows > 0
    assert_same_rows(futures[name].result(), expected)
