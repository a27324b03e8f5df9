"""Reference SQL for DuckDB, by query name, gathered from beside each operator.

Each statement runs over the raw tables registered as views under their
names and states what the query must return; tests compare the two.
"""

from shelfspark.operators import (customers, dashboard, experiments, governance, kpis, merchandise, model,
                                  seasonality, selections, stock, stores)
from shelfspark.sources import keys
from shelfspark.streaming import close, feed, line_table, merge, restate

ORACLE_SQL: dict[str, str] = {
    "retained_customer_gmv": customers.RETAINED_CUSTOMER_GMV_SQL,
    "store_kpis_by_period": kpis.STORE_KPIS_BY_PERIOD_SQL,
    "basket_affinity": merchandise.BASKET_AFFINITY_SQL,
    "cost_change_margin_by_vendor": merchandise.COST_CHANGE_MARGIN_BY_VENDOR_SQL,
    "unusual_stock_gaps": stock.UNUSUAL_STOCK_GAPS_SQL,
    "active_customers_by_selection": selections.ACTIVE_CUSTOMERS_BY_SELECTION_SQL,
    "selection_dashboard": selections.SELECTION_DASHBOARD_SQL,
    "placebo_test_effects": experiments.PLACEBO_TEST_EFFECTS_SQL,
    "erase_inactive_customers": line_table.ERASED_CUSTOMERS_SQL,
    "customer_key_table": keys.CUSTOMER_KEYS_SQL,
    "item_affinity": merchandise.ITEM_AFFINITY_SQL,
    "dashboard_slicer_cube": dashboard.DASHBOARD_SLICER_CUBE_SQL,
    "gmv_day_boundary": restate.GMV_DAY_BOUNDARY_SQL,
    "category_mix_by_format": merchandise.CATEGORY_MIX_BY_FORMAT_SQL,
    "cost_change_margin_impact": merchandise.COST_CHANGE_MARGIN_IMPACT_SQL,
    "returns_by_category": merchandise.RETURNS_BY_CATEGORY_SQL,
    "promo_line_share": merchandise.PROMO_LINE_SHARE_SQL,
    "vendor_tier_margin": merchandise.VENDOR_TIER_MARGIN_SQL,
    "comp_sales_by_store": stores.COMP_SALES_BY_STORE_SQL,
    "comp_sales_summary": stores.COMP_SALES_SUMMARY_SQL,
    "store_productivity": stores.STORE_PRODUCTIVITY_SQL,
    "customer_cohorts": customers.CUSTOMER_COHORTS_SQL,
    "cohort_sizes": customers.COHORT_SIZES_SQL,
    "cohort_retention": customers.COHORT_RETENTION_SQL,
    "cohort_ticket": customers.COHORT_TICKET_SQL,
    "customer_concentration": customers.CUSTOMER_CONCENTRATION_SQL,
    "top_customer_share": customers.TOP_CUSTOMER_SHARE_SQL,
    "daily_item_sales": stock.DAILY_ITEM_SALES_SQL,
    "selling_pairs": stock.SELLING_PAIRS_SQL,
    "stock_gaps": stock.STOCK_GAPS_SQL,
    "lost_gmv_by_line": stock.LOST_GMV_BY_LINE_SQL,
    "lost_gmv_by_day": stock.LOST_GMV_BY_DAY_SQL,
    "days_without_sale": stock.DAYS_WITHOUT_SALE_SQL,
    "weekly_gmv": seasonality.WEEKLY_GMV_SQL,
    "week_coverage": seasonality.WEEK_COVERAGE_SQL,
    "seasonal_volatility": seasonality.SEASONAL_VOLATILITY_SQL,
    "peak_and_trough_weeks": seasonality.PEAK_AND_TROUGH_WEEKS_SQL,
    "vendor_gmroi": merchandise.VENDOR_GMROI_SQL,
    "promo_basket_impact": merchandise.PROMO_BASKET_IMPACT_SQL,
    "category_pareto": merchandise.CATEGORY_PARETO_SQL,
    "pareto_head": merchandise.PARETO_HEAD_SQL,
    "top_skus": merchandise.TOP_SKUS_SQL,
    "comp_sales_rank": stores.COMP_SALES_RANK_SQL,
    "productivity_flags": stores.PRODUCTIVITY_FLAGS_SQL,
    "gmv_per_sqm": kpis.GMV_PER_SQM_SQL,
    "transactions_per_sqm": kpis.TRANSACTIONS_PER_SQM_SQL,
    "return_rate": kpis.RETURN_RATE_SQL,
    "loyalty_penetration": kpis.LOYALTY_PENETRATION_SQL,
    "average_ticket": kpis.AVERAGE_TICKET_SQL,
    "clean_assignments": experiments.CLEAN_ASSIGNMENTS_SQL,
    "numeric_balance": experiments.NUMERIC_BALANCE_SQL,
    "categorical_balance": experiments.CATEGORICAL_BALANCE_SQL,
    "pre_period_gmv": experiments.PRE_PERIOD_GMV_SQL,
    "comparable_stores": stores.COMPARABLE_STORES_SQL,
    "top_stock_gaps": stock.TOP_STOCK_GAPS_SQL,
    "lost_gmv_by_group": stock.LOST_GMV_BY_GROUP_SQL,
    "lost_gmv_plausibility": stock.LOST_GMV_PLAUSIBILITY_SQL,
    "base_measures": dashboard.BASE_MEASURES_SQL,
    "retention_grid": dashboard.RETENTION_GRID_SQL,
    "cohort_matrix": customers.COHORT_MATRIX_SQL,
    "active_stockouts": stock.ACTIVE_STOCKOUTS_SQL,
    "dim_date": model.DIM_DATE_SQL,
    "attach_experiment": model.ATTACH_EXPERIMENT_SQL,
    "store_week_panel": experiments.STORE_WEEK_PANEL_SQL,
    "did_store_changes": experiments.DID_STORE_CHANGES_SQL,
    "did_arm_summary": experiments.DID_ARM_SUMMARY_SQL,
    "peer_performance": dashboard.PEER_PERFORMANCE_SQL,
    "stores_in_alert": dashboard.STORES_IN_ALERT_SQL,
    "format_ranking": dashboard.FORMAT_RANKING_SQL,
    "sales_lines": model.SALES_LINES_SQL,
    "week_over_week": dashboard.WEEK_OVER_WEEK_SQL,
    "comp_sales_trend": dashboard.COMP_SALES_TREND_SQL,
    "comp_gmv_per_sqm": kpis.COMP_GMV_PER_SQM_SQL,
    "store_age_correlation": kpis.STORE_AGE_CORRELATION_SQL,
    "headline_cards": dashboard.HEADLINE_CARDS_SQL,
    "freeze_cost": model.FREEZE_COST_SQL,
    "relative_gmroi": kpis.RELATIVE_GMROI_SQL,
    "persistent_low_gmroi": kpis.PERSISTENT_LOW_GMROI_SQL,
    "weighted_stockout_days": stock.WEIGHTED_STOCKOUT_DAYS_SQL,
    "stockout_false_positives": stock.STOCKOUT_FALSE_POSITIVES_SQL,
    "peer_benchmarks": kpis.PEER_BENCHMARKS_SQL,
    "experiment_assignments": model.EXPERIMENT_ASSIGNMENTS_SQL,
    "apply_cleaning_rules": model.APPLY_CLEANING_RULES_SQL,
    "validate_sale_feed": feed.VALIDATE_SALE_FEED_SQL,
    "preliminary_sales": feed.PRELIMINARY_SALES_SQL,
    "overwrite_cost_dimension": model.OVERWRITE_COST_DIMENSION_SQL,
    "sale_line_merge": line_table.SALE_LINE_MERGE_SQL,
    "upsert_transactions": merge.UPSERT_TRANSACTIONS_SQL,
    "high_water_marks": merge.HIGH_WATER_MARKS_SQL,
    "incremental_extract": merge.INCREMENTAL_EXTRACT_SQL,
    "close_day": close.CLOSE_DAY_SQL,
    "assignment_conflicts": model.ASSIGNMENT_CONFLICTS_SQL,
    "weekly_store_kpis": kpis.WEEKLY_STORE_KPIS_SQL,
    "silent_stores": merge.SILENT_STORES_SQL,
    "anonymize_inactive": governance.ANONYMIZE_INACTIVE_SQL,
    "store_health_index": kpis.STORE_HEALTH_INDEX_SQL,
    "kpi_scorecard": kpis.KPI_SCORECARD_SQL,
}
