"""Reports, data quality checks and models that depend only on warehouse tables, keyed by query name."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from tillhouse.identity import best_known, clusters, lookalikes, match_model
from tillhouse.incremental.silver import MergedSilver
from tillhouse.models import categories, demand, recommendations
from tillhouse.models.customers import repeat_purchases, segment_customers
from tillhouse.models.orders import discount_response, return_risk
from tillhouse.plans import gold, silver, star
from tillhouse.quality import orders as order_checks
from tillhouse.quality import rule_checks
from tillhouse.quality.customers import find_date_violations, find_unmatched_buyers
from tillhouse.reports import customers, finance, products, sales, stores
from tillhouse.rules import CleaningRules, RuleSet
from tillhouse.sources.warehouse import Warehouse


@dataclass(frozen=True)
class AnalysisInputs:
    """Inputs to an analysis. If ``merged`` is set, use the silver tables maintained by merge and streaming jobs.

    ``day`` is the as-of date for reports. Predictive models train on orders before that date.
    """

    warehouse: Warehouse
    rules: RuleSet
    day: date
    merged: bool

    @property
    def raw_orders(self) -> DataFrame:
        return self.warehouse.read("bronze_orders")

    @property
    def raw_customers(self) -> DataFrame:
        return self.warehouse.read("bronze_customers")

    @property
    def orders(self) -> DataFrame:
        return self._silver(self.rules.orders)

    @property
    def customers(self) -> DataFrame:
        return self._silver(self.rules.customers)

    def for_both_sources(
        self, check: Callable[[DataFrame, CleaningRules], DataFrame]
    ) -> DataFrame:
        """Run ``check`` on each bronze table with its cleaning rules and union the results."""
        return check(self.raw_orders, self.rules.orders).union(
            check(self.raw_customers, self.rules.customers)
        )

    def _silver(self, rules: CleaningRules) -> DataFrame:
        if self.merged:
            return MergedSilver(self.warehouse, rules).read()
        return self.warehouse.read(f"silver_{rules.source}")


def _diff_against_default_rules(bronze: DataFrame, rules: CleaningRules) -> DataFrame:
    return rule_checks.preview_rule_change(
        bronze, getattr(RuleSet(), rules.source), rules
    )


ANALYSES: dict[str, Callable[[AnalysisInputs], DataFrame]] = {
    # Business reports
    "sales_enriched": lambda x: gold.enrich_sales(x.orders, x.customers),
    "revenue_kpis": lambda x: sales.sales_kpis(x.orders),
    "monthly_sales_trend": lambda x: sales.monthly_trend(x.orders),
    "category_sales_summary": lambda x: sales.category_summary(x.orders),
    "sales_cube": lambda x: sales.sales_cube(x.orders, x.customers),
    "sales_by_age_and_gender": lambda x: sales.by_age_and_gender(x.orders, x.customers),
    "stratified_order_sample": lambda x: sales.stratified_sample(x.orders),
    "monthly_net_sales": lambda x: finance.net_sales(x.orders),
    "category_revenue_bridge": lambda x: finance.revenue_bridge(
        x.orders, x.day.year - 1
    ),
    "store_status_counts": lambda x: stores.status_counts(x.orders),
    "store_daily_revenue": lambda x: stores.daily_revenue(x.orders),
    "payment_mix_by_store": lambda x: stores.payment_mix(x.orders),
    "approx_order_value_quantiles": lambda x: stores.order_value_quantiles(x.orders),
    "top_products_by_category_month": lambda x: products.top_by_category_month(
        x.orders
    ),
    "product_abc_classes": lambda x: products.abc_classes(x.orders),
    "product_price_history": lambda x: products.price_history(x.orders),
    "products_bought_together": lambda x: products.frequently_bought_together(x.orders),
    "frequent_product_sets": lambda x: products.bundle_candidates(x.orders),
    "customer_order_summary": lambda x: customers.order_summary(x.orders, x.customers),
    "customer_rfm_scores": lambda x: customers.rfm_scores(x.orders, x.day),
    "cohort_retention": lambda x: customers.cohort_retention(x.orders, x.customers),
    "lapsed_active_customers": lambda x: customers.find_lapsed_customers(
        x.orders, x.customers, x.day
    ),
    "rolling_active_customers": lambda x: customers.rolling_buyer_counts(x.orders),
    # Quality checks
    "order_id_duplicate_check": lambda x: silver.deduplication_report(
        x.raw_orders, x.rules.orders
    ),
    "order_cleaning_trace": lambda x: rule_checks.trace_cleaning(
        x.raw_orders, x.rules.orders
    ),
    "customer_cleaning_trace": lambda x: rule_checks.trace_cleaning(
        x.raw_customers, x.rules.customers
    ),
    "category_spellings": lambda x: rule_checks.category_spellings(
        x.raw_orders, x.rules.orders
    ),
    "top_cleaning_losses": lambda x: x.for_both_sources(rule_checks.cleaning_losses),
    "raw_value_shapes": lambda x: x.for_both_sources(rule_checks.value_shapes),
    "rule_change_preview": lambda x: x.for_both_sources(_diff_against_default_rules),
    "duplicate_order_conflicts": lambda x: order_checks.find_duplicate_conflicts(
        x.raw_orders
    ),
    "double_entered_orders": lambda x: order_checks.find_duplicate_entries(x.orders),
    "stated_total_mismatches": lambda x: order_checks.find_total_mismatches(
        x.raw_orders, x.rules.orders
    ),
    "discount_mapping_impact": lambda x: order_checks.discount_impact(
        x.raw_orders, x.rules.orders
    ),
    "unit_price_outliers": lambda x: order_checks.find_price_outliers(x.orders),
    "missing_price_fill": lambda x: order_checks.impute_missing_prices(x.orders),
    "unmatched_orders": lambda x: find_unmatched_buyers(
        x.orders, x.customers, x.raw_customers
    ),
    "customer_date_violations": lambda x: find_date_violations(x.customers, x.orders),
    # Customer identity
    "best_known_customers": lambda x: best_known.build_golden_records(
        x.raw_customers, x.rules.customers
    ),
    "customer_identity_clusters": lambda x: clusters.identity_clusters(x.raw_customers),
    "similar_customer_pairs": lambda x: lookalikes.find_similar_pairs(x.customers),
    "customer_match_model": lambda x: match_model.match_probabilities(
        x.raw_customers, x.rules.customers
    ),
    # Models
    "customer_segments": lambda x: segment_customers(x.orders, report_date=x.day),
    "repeat_purchase_model": lambda x: repeat_purchases(x.orders, x.day),
    "order_return_risk": lambda x: return_risk(x.orders, x.day),
    "discount_response": lambda x: discount_response(x.orders),
    "product_demand_smoothing": lambda x: demand.forecast_product_demand(
        x.orders, x.day
    ),
    "category_demand_forecast": lambda x: demand.category_forecast(x.orders, x.day),
    "product_category_model": lambda x: categories.predict_categories(
        star.build_product_dimension(x.orders)
    ),
    "product_recommendations": lambda x: recommendations.recommend(
        x.orders, cut_off=x.day
    ),
}
