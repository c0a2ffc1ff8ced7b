"""Check that every query with an exact result matches its reference SQL definition."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from ablens.queries.catalog import discover_queries, has_sql, load_sql_definition
from tests.helpers import LARGE_TABLE_CONF, assert_matches_sql, settings

QUERIES = {name: query for name, query in discover_queries().items() if has_sql(name)}

SPARK_CONF_BY_DATASET = {
    "sf0.01": {"spark.sql.ansi.enabled": "false"},
    "awkward": LARGE_TABLE_CONF,
    "empty": {"spark.sql.shuffle.partitions": "2"},
}


@pytest.fixture(scope="module", params=SPARK_CONF_BY_DATASET)
def comparisons(request, spark, data_dirs):
    """Run the selected comparisons on one dataset concurrently, since each leaves most cores idle."""
    data_dir = data_dirs[request.param]
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]

    def compare_with_sql(name):
        assert_matches_sql(
            QUERIES[name](spark, data_dir), data_dir, load_sql_definition(name)
        )

    with settings(spark, SPARK_CONF_BY_DATASET[request.param]), ThreadPoolExecutor(
        6
    ) as pool:
        query_names = [
            case["name"] for case in cases if case["comparisons"] == request.param
        ]
        return {name: pool.submit(compare_with_sql, name) for name in query_names}


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql_definition(comparisons, name):
    comparisons[name].result()
