"""Test every catalog query against its reference SQL on the sample, adversarial and empty datasets."""

import re

import pytest

from tests.support import (
    LARGE_SCALE_CONF,
    data_dir,
    create_session_with_conf,
    run_concurrently,
    run_reference_sql,
    watching_writes,
)
from tillhouse.catalog import all_queries
from tillhouse.scratch import materialize
from tillhouse.statements import statement_files

QUERIES = all_queries()

# The adversarial ("hostile") dataset also exercises large-scale settings and a time zone far from UTC.
NON_DEFAULT_CONF = {**LARGE_SCALE_CONF, "spark.sql.session.timeZone": "Asia/Kathmandu"}

UNSCALABLE_OPERATORS = (
    "CartesianProduct|BroadcastNestedLoopJoin|EvalPython|InPandas|InArrow"
)


def assert_scalable(rows):
    assert not re.search(
        UNSCALABLE_OPERATORS, rows._jdf.queryExecution().sparkPlan().toString()
    )


@pytest.fixture(scope="module")
def outcomes(request, spark, hostile_dir, empty_dir):
    """Yield actual and reference results for each selected case, checking the physical plans of the query and all its writes."""
    datasets = {
        "sample": (spark, data_dir("sf0.001")),
        "hostile": (create_session_with_conf(spark, NON_DEFAULT_CONF), hostile_dir),
        "empty": (spark, empty_dir),
    }

    def run_query(name: str, dataset: str):
        session, dataset_dir = datasets[dataset]
        result_df = QUERIES[name](session, dataset_dir)
        assert_scalable(result_df)
        return result_df.toArrow(), (
            run_reference_sql(name, dataset_dir) if name in statement_files() else None
        )

    with watching_writes(assert_scalable):
        yield from run_concurrently(request, run_query)


def test_detects_unscalable_operator_in_materialized_intermediate(spark):
    with watching_writes(assert_scalable), pytest.raises(AssertionError):
        materialize(spark.range(3).crossJoin(spark.range(3).toDF("other")))


def test_every_query_has_docstring():
    assert all(query.__doc__ for query in QUERIES.values())
