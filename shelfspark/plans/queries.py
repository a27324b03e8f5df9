"""Runnable jobs: each function takes a session and the folder of raw tables.

These are the entry points a scheduler or notebook calls. Each loads the
tables lazily, runs one report and returns its DataFrame without
collecting it. If the session setting ``spark.shelfspark.saleLines`` names a
stored sale-line table, reports read their lines from it, and only the
days that they cover.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.operators import (customers, dashboard, experiments, governance, kpis, merchandise, model,
                                  seasonality, selections, stock, stores, units)
from shelfspark.functions.columns import utc_timestamp
from shelfspark.operators import basis
from shelfspark.operators.basis import headers
from shelfspark.session import saved, work_dir
from shelfspark.sources import ingest, keys
from shelfspark.sources.tables import Tables, table_path
from shelfspark.sources.tables import load_tables as raw_tables
from shelfspark.streaming import close, feed, line_table, merge, restate

SALE_LINES_SETTING = "spark.shelfspark.saleLines"


def load_tables(spark: SparkSession, path: str) -> Tables:
    """The raw tables under ``path``, with sale lines from the stored table that the session names, if it does."""
    t, stored = raw_tables(spark, path), spark.conf.get(SALE_LINES_SETTING, None)
    return t.replace(stored_lines=line_table.SaleLineTable(spark, stored).lines()) if stored else t


def comparable_stores(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return stores.comparable_stores(t.stores.dropDuplicates(["store_id"]))


def comp_sales_by_store(spark: SparkSession, path: str) -> DataFrame:
    return stores.comp_sales_by_store(load_tables(spark, path))


def comp_sales_summary(spark: SparkSession, path: str) -> DataFrame:
    return stores.comp_sales_summary(comp_sales_by_store(spark, path))


def comp_sales_rank(spark: SparkSession, path: str) -> DataFrame:
    return stores.comp_sales_rank(comp_sales_by_store(spark, path))


def store_productivity(spark: SparkSession, path: str) -> DataFrame:
    return stores.store_productivity(load_tables(spark, path))


def productivity_flags(spark: SparkSession, path: str) -> DataFrame:
    return stores.productivity_flags(store_productivity(spark, path))


# Customers and cohorts

def customer_cohorts(spark: SparkSession, path: str) -> DataFrame:
    return customers.customer_cohorts(load_tables(spark, path))


def cohort_sizes(spark: SparkSession, path: str) -> DataFrame:
    return customers.cohort_sizes(customer_cohorts(spark, path))


def cohort_retention(spark: SparkSession, path: str) -> DataFrame:
    return customers.cohort_retention(load_tables(spark, path))


def cohort_ticket(spark: SparkSession, path: str) -> DataFrame:
    return customers.cohort_ticket(load_tables(spark, path))


def cohort_matrix(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return customers.cohort_matrix(customers.cohort_retention(t), customers.cohort_ticket(t))


def customer_concentration(spark: SparkSession, path: str) -> DataFrame:
    return customers.customer_concentration(load_tables(spark, path))


def top_customer_share(spark: SparkSession, path: str) -> DataFrame:
    return customers.top_customer_share(load_tables(spark, path))


# Stock gaps

def daily_item_sales(spark: SparkSession, path: str) -> DataFrame:
    return stock.daily_item_sales(load_tables(spark, path))


def selling_pairs(spark: SparkSession, path: str) -> DataFrame:
    return stock.selling_pairs(load_tables(spark, path))


def stock_gaps(spark: SparkSession, path: str) -> DataFrame:
    return stock.stock_gaps(load_tables(spark, path))


def lost_gmv_by_line(spark: SparkSession, path: str) -> DataFrame:
    return stock.lost_gmv_by_line(load_tables(spark, path))


def lost_gmv_by_day(spark: SparkSession, path: str) -> DataFrame:
    return stock.lost_gmv_by_day(load_tables(spark, path))


def top_stock_gaps(spark: SparkSession, path: str) -> DataFrame:
    return stock.top_stock_gaps(lost_gmv_by_day(spark, path))


def lost_gmv_by_group(spark: SparkSession, path: str) -> DataFrame:
    return stock.lost_gmv_by_group(lost_gmv_by_day(spark, path))


def lost_gmv_plausibility(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return stock.lost_gmv_plausibility(t, stock.lost_gmv_by_day(t))


def days_without_sale(spark: SparkSession, path: str) -> DataFrame:
    return stock.days_without_sale(load_tables(spark, path))


def active_stockouts(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return stock.active_stockouts(t, merchandise.top_skus(t))


def weighted_stockout_days(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return stock.weighted_stockout_days(stock.lost_gmv_by_day(t), merchandise.top_skus(t))


def stockout_false_positives(spark: SparkSession, path: str) -> DataFrame:
    return stock.stockout_false_positives(load_tables(spark, path))


# Seasonality

def weekly_gmv(spark: SparkSession, path: str) -> DataFrame:
    return seasonality.weekly_gmv(load_tables(spark, path))


def week_coverage(spark: SparkSession, path: str) -> DataFrame:
    return seasonality.week_coverage(load_tables(spark, path))


def seasonal_volatility(spark: SparkSession, path: str) -> DataFrame:
    return seasonality.seasonal_volatility(weekly_gmv(spark, path))


def peak_and_trough_weeks(spark: SparkSession, path: str) -> DataFrame:
    return seasonality.peak_and_trough_weeks(weekly_gmv(spark, path))


# Vendors, categories, promotions

def vendor_gmroi(spark: SparkSession, path: str) -> DataFrame:
    return merchandise.vendor_gmroi(load_tables(spark, path))


def promo_basket_impact(spark: SparkSession, path: str) -> DataFrame:
    return merchandise.promo_basket_impact(merchandise.promo_baskets(load_tables(spark, path)))


def promo_uplift_class(spark: SparkSession, path: str) -> DataFrame:
    return merchandise.promo_uplift_class(merchandise.promo_baskets(load_tables(spark, path)))


def category_mix_by_format(spark: SparkSession, path: str) -> DataFrame:
    return merchandise.category_mix_by_format(load_tables(spark, path))


def returns_by_category(spark: SparkSession, path: str) -> DataFrame:
    return merchandise.returns_by_category(load_tables(spark, path))


def promo_line_share(spark: SparkSession, path: str) -> DataFrame:
    return merchandise.promo_line_share(load_tables(spark, path))


def cost_change_margin_impact(spark: SparkSession, path: str) -> DataFrame:
    return merchandise.cost_change_margin_impact(load_tables(spark, path))


def vendor_tier_margin(spark: SparkSession, path: str) -> DataFrame:
    return merchandise.vendor_tier_margin(load_tables(spark, path))


def category_pareto(spark: SparkSession, path: str) -> DataFrame:
    return merchandise.category_pareto(load_tables(spark, path))


def pareto_head(spark: SparkSession, path: str) -> DataFrame:
    return merchandise.pareto_head(category_pareto(spark, path))


def top_skus(spark: SparkSession, path: str) -> DataFrame:
    return merchandise.top_skus(load_tables(spark, path))


# Experiments

def clean_assignments(spark: SparkSession, path: str) -> DataFrame:
    return experiments.clean_assignments(load_tables(spark, path).store_promotions)


def numeric_balance(spark: SparkSession, path: str) -> DataFrame:
    return experiments.numeric_balance(experiments.arms(load_tables(spark, path)))


def categorical_balance(spark: SparkSession, path: str) -> DataFrame:
    return experiments.categorical_balance(experiments.arms(load_tables(spark, path)))


def pre_period_gmv(spark: SparkSession, path: str) -> DataFrame:
    return experiments.pre_period_gmv(load_tables(spark, path))


def pre_period_balance_test(spark: SparkSession, path: str) -> DataFrame:
    return experiments.pre_period_balance_test(pre_period_gmv(spark, path))


def store_week_panel(spark: SparkSession, path: str) -> DataFrame:
    return experiments.store_week_panel(load_tables(spark, path))


def ab_lift(spark: SparkSession, path: str) -> DataFrame:
    return experiments.ab_lift(store_week_panel(spark, path))


def did_store_changes(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return experiments.did_store_changes(t, experiments.store_week_panel(t))


def did_arm_summary(spark: SparkSession, path: str) -> DataFrame:
    return experiments.did_arm_summary(did_store_changes(spark, path))


def did_effect(spark: SparkSession, path: str) -> DataFrame:
    return experiments.did_effect(did_store_changes(spark, path))


def effect_decomposition(spark: SparkSession, path: str) -> DataFrame:
    return experiments.effect_decomposition(store_week_panel(spark, path))


def loyalty_ticket_test(spark: SparkSession, path: str) -> DataFrame:
    return experiments.loyalty_ticket_test(load_tables(spark, path))


# KPI framework

def gmv_per_sqm(spark: SparkSession, path: str) -> DataFrame:
    return kpis.gmv_per_sqm(load_tables(spark, path))


def average_ticket(spark: SparkSession, path: str) -> DataFrame:
    return kpis.average_ticket(load_tables(spark, path))


def transactions_per_sqm(spark: SparkSession, path: str) -> DataFrame:
    return kpis.transactions_per_sqm(load_tables(spark, path))


def return_rate(spark: SparkSession, path: str) -> DataFrame:
    return kpis.return_rate(load_tables(spark, path))


def loyalty_penetration(spark: SparkSession, path: str) -> DataFrame:
    return kpis.loyalty_penetration(load_tables(spark, path))


def weekly_store_kpis(spark: SparkSession, path: str) -> DataFrame:
    return kpis.weekly_store_kpis(load_tables(spark, path))


def relative_gmroi(spark: SparkSession, path: str) -> DataFrame:
    return kpis.relative_gmroi(load_tables(spark, path))


def persistent_low_gmroi(spark: SparkSession, path: str) -> DataFrame:
    return kpis.persistent_low_gmroi(load_tables(spark, path))


def store_health_index(spark: SparkSession, path: str) -> DataFrame:
    return kpis.store_health_index(load_tables(spark, path))


def comp_gmv_per_sqm(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return kpis.comp_gmv_per_sqm(stores.comp_sales_by_store(t), t)


def peer_benchmarks(spark: SparkSession, path: str) -> DataFrame:
    return kpis.peer_benchmarks(store_productivity(spark, path))


def kpi_scorecard(spark: SparkSession, path: str) -> DataFrame:
    return kpis.kpi_scorecard(load_tables(spark, path))


def store_age_correlation(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return kpis.store_age_correlation(stores.store_productivity(t), t)


# Dashboard measures

def base_measures(spark: SparkSession, path: str) -> DataFrame:
    return dashboard.base_measures(load_tables(spark, path))


def week_over_week(spark: SparkSession, path: str) -> DataFrame:
    return dashboard.week_over_week(base_measures(spark, path))


def headline_cards(spark: SparkSession, path: str) -> DataFrame:
    return dashboard.headline_cards(load_tables(spark, path))


def comp_sales_trend(spark: SparkSession, path: str) -> DataFrame:
    return dashboard.comp_sales_trend(load_tables(spark, path))


def peer_performance(spark: SparkSession, path: str) -> DataFrame:
    return dashboard.peer_performance(load_tables(spark, path))


def stores_in_alert(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return dashboard.stores_in_alert(dashboard.peer_performance(t), t)


def format_ranking(spark: SparkSession, path: str) -> DataFrame:
    return dashboard.format_ranking(peer_performance(spark, path))


def retention_grid(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return dashboard.retention_grid(t, model.dim_customer(t))


# Dimensional model

def sales_lines(spark: SparkSession, path: str) -> DataFrame:
    return model.sales_lines(load_tables(spark, path))


def apply_cleaning_rules(spark: SparkSession, path: str) -> DataFrame:
    return model.apply_cleaning_rules(load_tables(spark, path))


def build_dimensions(spark: SparkSession, path: str) -> DataFrame:
    return model.build_dimensions(load_tables(spark, path))


def dim_customer(spark: SparkSession, path: str) -> DataFrame:
    return model.dim_customer(load_tables(spark, path))


def dim_date(spark: SparkSession, path: str) -> DataFrame:
    return model.dim_date(load_tables(spark, path))


def freeze_cost(spark: SparkSession, path: str) -> DataFrame:
    return model.freeze_cost(load_tables(spark, path))


def overwrite_cost_dimension(spark: SparkSession, path: str) -> DataFrame:
    return model.overwrite_cost_dimension(load_tables(spark, path))


def experiment_assignments(spark: SparkSession, path: str) -> DataFrame:
    return model.experiment_assignments(load_tables(spark, path).store_promotions)


def attach_experiment(spark: SparkSession, path: str) -> DataFrame:
    return model.attach_experiment(load_tables(spark, path))


# Data-quality audit


def assignment_conflicts(spark: SparkSession, path: str) -> DataFrame:
    return model.assignment_conflicts(load_tables(spark, path).store_promotions)


# Monitors


# Governance

DEFAULT_SALT = "shelfspark"


def pseudonymize_customers(spark: SparkSession, path: str, salt: str = DEFAULT_SALT) -> DataFrame:
    return governance.pseudonymize_customers(load_tables(spark, path), salt)


def masked_view(spark: SparkSession, path: str, mode: str = "hashed", salt: str = DEFAULT_SALT) -> DataFrame:
    return governance.masked_view(load_tables(spark, path), mode, salt)


def anonymize_inactive(spark: SparkSession, path: str) -> DataFrame:
    return governance.anonymize_inactive(load_tables(spark, path))


def erase_inactive_customers(spark: SparkSession, path: str, as_of: str = "2025-06-30") -> DataFrame:
    """Erase customers beyond the retention limit from the stored sale lines, rewriting only days that name them."""
    t = raw_tables(spark, path)
    table = line_table.SaleLineTable.open(spark, work_dir(spark, "sale_lines"), t)
    table.erase(f"inactive by {as_of}", governance.expired_customers(t, as_of=as_of), dt.date.fromisoformat(as_of))
    return line_table.lines_by_day(table)


def customer_key_table(spark: SparkSession, path: str) -> DataFrame:
    """Number the customers of the sale history, then those that only the feed brings; earlier keys stay."""
    t = raw_tables(spark, path)
    table = keys.KeyTable(spark, work_dir(spark, "customer_keys"))
    table.add("history", t.transactions, "customer_id")
    table.add("feed", t.sale_events, "customer_id")
    return table.keys().select(F.col("natural_key").alias("customer_id"), F.col("surrogate_key").alias("customer_key"), "batch")


def reconcile_gmv(spark: SparkSession, path: str) -> DataFrame:
    """Reconcile a header-based daily GMV report with the line-based one."""
    t = load_tables(spark, path)
    defs = governance.store_day_gmv_definitions(t)
    report_a = defs.select("store_id", "transaction_date", F.col("header_completed").alias("gmv"))
    report_b = defs.select("store_id", "transaction_date", F.col("lines_completed").alias("gmv"))
    return governance.reconcile_gmv(t, report_a, report_b)


# Curated tables and exports

def ingest_raw_tables(spark: SparkSession, path: str) -> DataFrame:
    return ingest.ingest_raw_tables(spark, path, work_dir(spark, "curated"))


def build_sales_fact(spark: SparkSession, path: str) -> DataFrame:
    """Write the line-grain fact partitioned by sale date and return it as read back."""
    out = work_dir(spark, "sales_fact")
    t = load_tables(spark, path)
    ingest.write_fact(basis.dealt_by_date(t, basis.sales_fact(t)), out, dealt=True)
    return ingest.read_fact(spark, out).select(*[F.col(c) for c in basis.FACT_COLUMNS])


def export_figure_tables(spark: SparkSession, path: str) -> DataFrame:
    """Write the table behind each of the seven analysis figures and report their row counts.

    The figures share one stored join of lines and headers, and one estimate of lost sales.
    """
    t = basis.with_joined_lines(load_tables(spark, path))
    lost = saved(stock.lost_gmv_by_day(t), "lost-gmv")
    figures = {
        "weekly_gmv_by_format": ("weekly_gmv", lambda: seasonality.weekly_gmv(t)),
        "category_pareto": ("category_pareto", lambda: merchandise.category_pareto(t)),
        "cohort_retention": ("cohort_retention", lambda: customers.cohort_retention(t)),
        "stock_gap_losses": ("top_stock_gaps", lambda: stock.top_stock_gaps(lost)),
        "vendor_losses": ("lost_gmv_by_group", lambda: stock.lost_gmv_by_group(lost)
                          .where(F.col("dimension") == "vendor")),
        "customer_concentration": ("customer_concentration", lambda: customers.customer_concentration(t)),
        "ab_test_panel": ("store_week_panel", lambda: experiments.store_week_panel(t)),
    }
    return ingest.export_tables(spark, work_dir(spark, "figures"), figures)


# Sale feed

FEED_AS_OF = "2025-08-05 00:00:00"
SILENT_AS_OF = "2025-08-01 03:00:00"


def _feed_source(path: str) -> str:
    return table_path(path, "sale_events")


def land_raw(spark: SparkSession, path: str) -> DataFrame:
    """Land the feed into an append-only table (drained) and return the landed records."""
    root = work_dir(spark, "land_raw")
    landing = f"{root}/landing"
    feed.land_raw(feed.read_feed_stream(spark, _feed_source(path)), landing, f"{root}/_checkpoint",
                  drain=True).awaitTermination()
    return feed.read_landing(spark, landing)


def preliminary_sales(spark: SparkSession, path: str) -> DataFrame:
    root = work_dir(spark, "preliminary")
    feed.preliminary_sales_stream(feed.read_feed_stream(spark, _feed_source(path)), root,
                                  f"{root}/_checkpoint", drain=True).awaitTermination()
    return feed.read_preliminary(spark, root)


def close_day(spark: SparkSession, path: str, as_of: str = FEED_AS_OF) -> DataFrame:
    """Certify closed feed days from the landing table."""
    landed = land_raw(spark, path)
    return close.close_day(landed, utc_timestamp(as_of))


def validate_sale_feed(spark: SparkSession, path: str) -> DataFrame:
    """Check the feed; valid records go into the stored sale lines, the others into quarantine."""
    t = load_tables(spark, path)
    checked = saved(feed.validate_records(t.sale_events, t.stores, t.products), "checked-records")
    root = work_dir(spark, "validated")
    valid = feed.split_valid(checked, f"{root}/quarantine")
    line_table.SaleLineTable.open(spark, f"{root}/sale_lines", t).merge("valid records", valid, t)
    return checked.select("transaction_item_id", "version", "ingest_ts", "valid", "reason")


def upsert_transactions(spark: SparkSession, path: str) -> DataFrame:
    """Merge the feed, micro-batch by micro-batch, into the stored sale-line table."""
    return line_table.with_gmv(_merged_stream(spark, path)[0].lines()).select(*merge.LINE_COLUMNS, "line_gmv")


def high_water_marks(spark: SparkSession, path: str) -> DataFrame:
    """Marks saved by the merge job after each successful write, read back."""
    return spark.read.parquet(_merged_stream(spark, path, marks=True)[1])


def _merged_stream(spark: SparkSession, path: str, marks: bool = False) -> tuple[line_table.SaleLineTable, str]:
    t, root = raw_tables(spark, path), work_dir(spark, "sale_lines")
    table = line_table.SaleLineTable.open(spark, f"{root}/table", t)
    line_table.merge_stream(feed.read_feed_stream(spark, _feed_source(path)), table, t, f"{root}/_checkpoint", drain=True,
                            marks=f"{root}/marks" if marks else None).awaitTermination()
    return table, f"{root}/marks"


def sale_line_merge(spark: SparkSession, path: str) -> DataFrame:
    """Merge the feed into the stored sale-line table in one batch for each day of arrival."""
    t = raw_tables(spark, path)
    table = line_table.SaleLineTable.open(spark, work_dir(spark, "sale_lines"), t)
    line_table.merge_by_arrival(table, t.sale_events, t)
    return line_table.with_gmv(table.lines()).select(
        "transaction_item_id", "transaction_id", "version", "transaction_date", "store_id", "customer_id", "status",
        "item_id", "quantity", "unit_price", "was_on_promo", "line_gmv", "unit_cost", "rewritten_on")


def incremental_extract(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    marks = headers(t).groupBy("store_id").agg(F.max("transaction_date").alias("last_date"))
    return merge.incremental_extract(t.sale_events, marks)


def silent_stores(spark: SparkSession, path: str, as_of: str = SILENT_AS_OF) -> DataFrame:
    t = load_tables(spark, path)
    ts = utc_timestamp(as_of)
    lines = merge.upsert_transactions(merge.history_lines(t), t.sale_events.where(F.col("ingest_ts") <= ts))
    return merge.silent_stores(t.stores, lines, ts)


def nightly_feed_refresh(spark: SparkSession, path: str, as_of: str = FEED_AS_OF) -> DataFrame:
    t = raw_tables(spark, path)
    return close.nightly_feed_refresh(spark, t, _feed_source(path), work_dir(spark, "nightly"), as_of)


# Growth, periods and restatements

def retained_customer_gmv(spark: SparkSession, path: str) -> DataFrame:
    return customers.retained_customer_gmv(load_tables(spark, path))


def store_kpis_by_period(spark: SparkSession, path: str) -> DataFrame:
    return kpis.store_kpis_by_period(load_tables(spark, path))


def item_affinity(spark: SparkSession, path: str) -> DataFrame:
    return merchandise.item_affinity(load_tables(spark, path))


def basket_affinity(spark: SparkSession, path: str) -> DataFrame:
    return merchandise.basket_affinity(load_tables(spark, path))


def cost_change_margin_by_vendor(spark: SparkSession, path: str) -> DataFrame:
    return merchandise.cost_change_margin_by_vendor(load_tables(spark, path))


def unusual_stock_gaps(spark: SparkSession, path: str) -> DataFrame:
    return stock.unusual_stock_gaps(load_tables(spark, path))


def dashboard_slicer_cube(spark: SparkSession, path: str) -> DataFrame:
    return dashboard.dashboard_slicer_cube(load_tables(spark, path))


def active_customers_by_selection(spark: SparkSession, path: str) -> DataFrame:
    return selections.active_customers_by_selection(load_tables(spark, path))


def selection_dashboard(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return selections.selection_dashboard(t, merchandise.top_skus(t))


def placebo_test_effects(spark: SparkSession, path: str) -> DataFrame:
    return experiments.placebo_test_effects(load_tables(spark, path))


def units_forecast(spark: SparkSession, path: str) -> DataFrame:
    return units.units_forecast(load_tables(spark, path))


def restate_closed_months(spark: SparkSession, path: str) -> DataFrame:
    return restate.restate_closed_months(load_tables(spark, path))


def gmv_day_boundary(spark: SparkSession, path: str) -> DataFrame:
    return restate.gmv_day_boundary(load_tables(spark, path).sale_events)
