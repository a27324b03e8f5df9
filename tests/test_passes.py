"""How often reports read the sale lines, and how copies among them are found (all rows are made up)."""

from __future__ import annotations

import pytest

from shelfspark.operators import basis, governance, kpis, merchandise, selections, stock, stores, units
from shelfspark.plans import queries

from builders import Sales, product, store, tables


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def line_scans(df) -> int:
    return sum("Scan" in row and "transaction_item_id" in row for row in plan_of(df).splitlines())


@pytest.fixture(scope="module")
def shop(spark):
    s = Sales()
    for day, price in (("2024-01-02", 10), ("2024-01-09", 30), ("2024-01-23", 10)):
        s.sale("S1", day, [("I1", 1, price, False), ("I2", 1, price, False)], customer="A")
    s.lines += s.lines[:3]  # copies
    s.headers += s.headers[:2]
    return tables(spark, [store("S1")], [product("I1", "X"), product("I2", "Y")], s)


def test_shared_store_days_spare_the_lines(shop):
    days = kpis.with_store_days(shop)
    for report in (kpis.gmv_per_sqm, kpis.return_rate, kpis.loyalty_penetration, kpis.store_health_index):
        assert line_scans(report(days)) == 0
        assert sorted(map(tuple, report(days).collect())) == sorted(map(tuple, report(shop).collect()))


def test_copies_count_once(shop):
    assert basis.distinct_lines(shop).count() == 6 and basis.headers(shop).count() == 3


def test_long_histories_are_dealt_to_more_tasks(shop, monkeypatch):
    monkeypatch.setattr(basis, "LINES_PER_TASK", 1)
    for rows in (basis.distinct_lines(shop), basis.headers(shop)):
        assert rows.rdd.getNumPartitions() == shop.line_count + 1 == 10
    assert basis.distinct_lines(shop).count() == 6 and basis.header_lines(shop).count() == 6


def test_last_sales_are_found_without_a_table_of_selling_days(shop):
    keys = [row.split("keys=[")[1].split("]")[0] for row in plan_of(stock.days_without_sale(shop)).splitlines() if "Aggregate(keys=[" in row]
    assert keys and not [k for k in keys if "item_id" in k and "transaction_date" in k]


def test_expired_customers_are_found_without_dealing_headers_by_sale(shop):
    assert "hashpartitioning(transaction_id" not in plan_of(governance.expired_customers(shop))
    assert [r.customer_id for r in governance.expired_customers(shop, as_of="2025-06-30").collect()] == ["A"]


def test_visits_of_a_customer_are_dealt_once_for_all_selections(shop):
    plan = plan_of(selections.active_customers_by_selection(shop))
    assert not [row for row in plan.splitlines() if "Exchange hashpartitioning(country" in row and "customer_id" in row.split("), ")[0]]


def test_baskets_are_stored_once(shop):
    assert line_scans(merchandise.basket_affinity(shop)) == 0
    pairs = merchandise.basket_affinity(shop, min_baskets=3, min_lift=1, deviations=0).collect()
    assert [(r.item_a, r.item_b, r.baskets, r.expected) for r in pairs] == [("I1", "I2", 3, 3.0)]


def test_unit_signals_are_stored_once(shop):
    assert line_scans(units.units_forecast(shop)) == 0


def test_figures_share_one_join_of_lines_and_headers(spark, shop, monkeypatch, tmp_path):
    for name in ("stores", "products", "vendor_master", "store_promotions", "cost_changes", "transactions", "transaction_items"):
        getattr(shop, name).write.parquet(str(tmp_path / f"{name}.parquet"))
    joins, distinct_lines = [], basis.distinct_lines
    monkeypatch.setattr(basis, "distinct_lines", lambda t: joins.append(t) or distinct_lines(t))
    rows = {r.figure: r.rows for r in queries.export_figure_tables(spark, str(tmp_path)).collect()}
    assert len(joins) == 1 and len(rows) == 7 and rows["customer_concentration"] == 1
