"""Test that each analysis of warehouse tables matches the query of the same name on the same input."""

import pytest

from tests.support import (
    assert_data_equal,
    data_dir,
    run_concurrently,
    run_reference_sql,
)
from tillhouse.catalog import all_queries
from tillhouse.cli.analyses import ANALYSES, AnalysisInputs
from tillhouse.models import CUTOFF_DATE
from tillhouse.plans.silver import publish_silver_tables
from tillhouse.quality.rule_checks import PROPOSED_CUSTOMERS, PROPOSED_ORDERS
from tillhouse.reports import REPORT_DATE
from tillhouse.rules import RuleSet
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.warehouse import Warehouse
from tillhouse.statements import statement_files

PREDICTIVE_ANALYSES = {
    "repeat_purchase_model",
    "order_return_risk",
    "category_demand_forecast",
    "product_recommendations",
}
FEED_DEPENDENT_ANALYSES = {"best_known_customers", "customer_match_model"}


@pytest.fixture(scope="module")
def outcomes(request, spark):
    """Run the selected analyses concurrently and yield futures of their (actual, expected) results."""
    dataset = Dataset(spark, data_dir("sf0.001"))
    warehouse = Warehouse.temporary(spark)
    orders_df = warehouse.write("bronze_orders", dataset.landed_orders)
    publish_silver_tables(
        warehouse,
        orders_df,
        warehouse.write("bronze_customers", dataset.landed_customers),
    )
    feed_warehouse = Warehouse.temporary(spark)
    feed_warehouse.write(
        "bronze_customers", dataset.landed_customers.union(dataset.customer_feed)
    )

    def run_analysis_and_query(name: str):
        rules = (
            RuleSet(PROPOSED_ORDERS, PROPOSED_CUSTOMERS)
            if name == "rule_change_preview"
            else RuleSet()
        )
        source = feed_warehouse if name in FEED_DEPENDENT_ANALYSES else warehouse
        inputs = AnalysisInputs(
            source,
            rules,
            CUTOFF_DATE if name in PREDICTIVE_ANALYSES else REPORT_DATE,
            merged=False,
        )
        actual = ANALYSES[name](inputs).toArrow()
        if name in statement_files():
            return actual, run_reference_sql(name, dataset.folder)
        return actual, all_queries()[name](spark, dataset.folder).toArrow()

    yield from run_concurrently(request, run_analysis_and_query)


@pytest.mark.parametrize("name", ANALYSES)
def test_analysis_matches_query(request, outcomes, name):
    assert_data_equal(*outcomes.pop(request.node).result())
