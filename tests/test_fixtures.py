"""Hand-worked fixtures for the thresholds and rules the reports depend on."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from shelfspark.operators import (basis, customers, dashboard, experiments, merchandise, model,
                                  stock, stores)
from shelfspark.operators.governance import anonymize_inactive, pseudonymize_customers

from builders import D, M, Sales, product, store, tables


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_stock_gaps_and_both_loss_estimates(spark):
    s = Sales()
    for day, q, p in [(1, 10, 10), (2, 2, 10), (3, 2, 10), (15, 1, 10), (15, 3, 20), (19, 1, 10)]:
        s.sale("S1", f"2024-01-{day:02d}", [("I1", q, p, False)])
    s.sale("S1", "2024-01-14", [("I1", 6, 10, False)], status="RETURNED")
    t = tables(spark, [store("S1")], [product("I1")], s)
    gaps = {r.last_sale_before.day: r.gap_days for r in stock.stock_gaps(t).collect()}
    assert gaps == {3: 11, 15: 3}
    by_line = {r.last_sale_before.day: r.lost_gmv for r in stock.lost_gmv_by_line(t).collect()}
    assert by_line == {3: pytest.approx(513.70), 15: pytest.approx(140.04)}
    by_day = {r.last_sale_before.day: r.lost_gmv for r in stock.lost_gmv_by_day(t).collect()}
    assert by_day[3] == pytest.approx(513.33, abs=0.01)
    assert by_day[15] == pytest.approx(100.00, abs=1e-9)


def test_pair_without_fifth_selling_day_does_not_qualify(spark):
    s = Sales()
    for day, q, p in [(2, 2, 10), (3, 2, 10), (15, 1, 10), (15, 3, 20), (19, 1, 10)]:
        s.sale("S1", f"2024-01-{day:02d}", [("I1", q, p, False)])
    t = tables(spark, [store("S1")], [product("I1")], s)
    assert stock.stock_gaps(t).count() == 0


def test_welch_lift_and_pooled_balance(spark):
    panel = spark.createDataFrame([("TREATMENT", v) for v in (4.0, 6.0, 8.0)] + [("CONTROL", v) for v in (1.0, 2.0, 3.0)],
                                  "variant string, gmv double")
    r = one(experiments.ab_lift(panel))
    assert r.diff == pytest.approx(4) and r.lift_pct == pytest.approx(200)
    assert r.t_stat == pytest.approx(3.098387, abs=1e-6) and r.df == pytest.approx(2.941176, abs=1e-6)
    assert r.p_value == pytest.approx(0.054787, abs=1e-6)
    assert (r.ci_low, r.ci_high) == (pytest.approx(1.469651, abs=1e-6), pytest.approx(6.530349, abs=1e-6))
    pre = panel.withColumnRenamed("gmv", "pre_gmv")
    b = one(experiments.pre_period_balance_test(pre))
    assert b.t_stat == pytest.approx(-3.098387, abs=1e-6) and b.p_value == pytest.approx(0.036278, abs=1e-6)
    assert b.df == 4


def test_swapping_arms_negates_t_and_keeps_p(spark):
    rows = [("TREATMENT", v) for v in (4.0, 6.0, 9.0, 1.0)] + [("CONTROL", v) for v in (1.0, 2.0, 3.0)]
    swapped = [("CONTROL" if a == "TREATMENT" else "TREATMENT", v) for a, v in rows]
    a = one(experiments.ab_lift(spark.createDataFrame(rows, "variant string, gmv double")))
    b = one(experiments.ab_lift(spark.createDataFrame(swapped, "variant string, gmv double")))
    assert a.t_stat == pytest.approx(-b.t_stat) and a.p_value == pytest.approx(b.p_value)


def test_test_statistics_are_null_for_single_observation_arms(spark):
    panel = spark.createDataFrame([("TREATMENT", 4.0), ("CONTROL", 1.0), ("CONTROL", 2.0)], "variant string, gmv double")
    r = one(experiments.ab_lift(panel))
    assert r.t_stat is None and r.p_value is None


def test_comparable_store_growth_and_rank(spark):
    s = Sales()
    s.sale("A", "2024-02-01", [("I1", 1, 100, False)])
    s.sale("A", "2025-02-01", [("I1", 1, 120, False)])
    s.sale("B", "2025-02-01", [("I1", 1, 50, False)])
    s.sale("C", "2025-02-01", [("I1", 1, 70, False)])
    st = [store("A", opening="2024-05-30"), store("B", opening="2020-01-01"), store("C", opening="2024-05-31")]
    t = tables(spark, st, [product("I1")], s)
    comp = stores.comp_sales_by_store(t)
    got = {r.store_id: r.growth_pct for r in comp.collect()}
    assert got == {"A": pytest.approx(20.0), "B": None}
    ranks = {r.store_id: r.rank_in_format for r in stores.comp_sales_rank(comp).collect()}
    assert ranks == {"A": 1, "B": 2}
    assert one(stores.comp_sales_summary(comp)).growth_pct == pytest.approx(70.0)


def test_productivity_flags_and_peer_ranks(spark):
    prod = spark.createDataFrame([(f"S{i}", "F", v) for i, v in enumerate([40.0, 20.0, 20.0, 10.0, None])],
                                 "store_id string, format string, gmv_per_sqm double")
    flags = {r.store_id: (r.p25_format, r.rank_in_format, r.flag) for r in stores.productivity_flags(prod).collect()}
    assert flags["S3"] == (pytest.approx(17.5), 4, "BAJO_RENDIMIENTO")
    assert [flags[f"S{i}"][1] for i in range(5)] == [1, 2, 2, 4, 5]
    assert [flags[f"S{i}"][2] for i in range(5)] == ["OK", "OK", "OK", "BAJO_RENDIMIENTO", "OK"]
    s = Sales()
    for i, g in enumerate([40, 20, 20, 10]):
        s.sale(f"S{i}", "2025-05-01", [("I1", 1, g, False)])
    t = tables(spark, [store(f"S{i}", fmt="F", size=1) for i in range(5)], [product("I1")], s)
    peer = dashboard.peer_performance(t)
    flags = {r.store_id: r.flag for r in peer.collect()}
    assert flags == {"S0": "OK", "S1": "OK", "S2": "OK", "S3": "BAJO_RENDIMIENTO", "S4": "BAJO_RENDIMIENTO"}
    dense = {r.store_id: r.rank_in_format for r in dashboard.format_ranking(peer).collect()}
    assert [dense[f"S{i}"] for i in range(5)] == [1, 2, 2, 3, 4]


def test_cohort_retention_cells(spark):
    s = Sales()
    s.sale("S1", "2024-01-31", [("I1", 1, 10, False)], customer="A")
    s.sale("S1", "2024-02-01", [("I1", 1, 10, False)], customer="A")
    s.sale("S1", "2024-01-05", [("I1", 1, 10, False)], customer="B")
    s.sale("S1", "2024-04-10", [("I1", 1, 10, False)], customer="B")
    t = tables(spark, [store("S1")], [product("I1")], s)
    m = one(customers.cohort_matrix(customers.cohort_retention(t), customers.cohort_ticket(t)))
    assert m.cohort_month == D("2024-01-01") and m.cohort_customers == 2
    assert (m.retention_m1, m.retention_m2, m.retention_m3) == (50.0, None, 50.0)
    offset0 = [r for r in customers.cohort_retention(t).collect() if r.month_offset == 0][0]
    assert offset0.retention_pct == 100.0


def test_pareto_head_keeps_the_crossing_category(spark):
    s = Sales()
    for cat, g in [("A", 50), ("B", 30), ("C", 15), ("D", 5)]:
        s.sale("S1", "2024-03-01", [(f"I{cat}", 1, g, False)])
    t = tables(spark, [store("S1")], [product(f"I{c}", category=c) for c in "ABCD"], s)
    pareto = merchandise.category_pareto(t)
    head = merchandise.pareto_head(pareto).where(F.col("format").isNull())
    assert sorted(r.category for r in head.collect()) == ["A", "B", "C"]
    last = pareto.where(F.col("format").isNull() & (F.col("position") == 4)).collect()[0]
    assert last.cum_pct == pytest.approx(100.0)


def test_top_customer_share_off_by_one(spark):
    s = Sales()
    for i in range(10):
        s.sale("S1", "2024-03-01", [("I1", 1, 10 - i, False)], customer=f"C{i}")
    t = tables(spark, [store("S1")], [product("I1")], s)
    share = {r.fraction: (r.top_customers, r.share_pct)
             for r in customers.top_customer_share(t).collect()}
    assert share[0.1] == (2, pytest.approx(1900 / 55))
    conc = customers.customer_concentration(t).orderBy("position").collect()
    assert conc[-1].cum_gmv_pct == pytest.approx(100) and conc[-1].cum_customer_pct == pytest.approx(100)


def test_vendor_gmroi_flags_only_below_one(spark):
    s = Sales()
    s.sale("S1", "2024-03-01", [("IA", 1, "200.00", False), ("IB", 1, "199.60", False), ("IO", 1, 150, False)])
    prods = [product("IA", vendor="VA", cost=100), product("IB", vendor="VB", cost=100),
             product("IO", vendor="VX", cost=100)]
    vendors = [("VA", "A", "A", "CR"), ("VB", "B", "B", "CR"), ("VB", "B", "B", "CR")]
    t = tables(spark, [store("S1")], prods, s, vendors=vendors)
    rows = {r.vendor_id: (r.gmroi, r.flag) for r in merchandise.vendor_gmroi(t).collect()}
    assert rows == {"VA": (1.0, "OK"), "VB": (1.0, "ALERTA_GMROI_BAJO")}


def test_promo_basket_difference(spark):
    s = Sales()
    s.sale("S1", "2024-03-01", [("X1", 1, 10, True), ("X2", 1, 20, False), ("Y1", 1, 5, False)])
    s.sale("S1", "2024-03-02", [("X1", 1, 12, False)])
    prods = [product("X1", category="X"), product("X2", category="X"), product("Y1", category="Y")]
    t = tables(spark, [store("S1")], prods, s)
    rows = {(r.category, r.has_promo): (r.mean_gmv, r.gmv_diff)
            for r in merchandise.promo_basket_impact(merchandise.promo_baskets(t)).collect()}
    assert rows == {("X", True): (30.0, 18.0), ("X", False): (12.0, None), ("Y", False): (5.0, None)}


def test_difference_in_differences(spark):
    rows = [("c1", "CONTROL", 200.0, 190.0), ("c2", "CONTROL", 400.0, 380.0),
            ("t1", "TREATMENT", 100.0, 110.0), ("t2", "TREATMENT", 150.0, 165.0)]
    ch = (spark.createDataFrame(rows, "store_id string, variant string, pre_weekly_avg double, post_weekly_avg double")
          .withColumn("delta", F.col("post_weekly_avg") - F.col("pre_weekly_avg"))
          .withColumn("pct_change", F.col("delta") * 100 / F.col("pre_weekly_avg")))
    e = one(experiments.did_effect(ch))
    assert e.effect == pytest.approx(27.5) and e.pp_effect == pytest.approx(15.0)
    summary = {r.variant: r.post_weekly_avg for r in experiments.did_arm_summary(ch).collect()}
    assert summary["TREATMENT"] - summary["CONTROL"] == pytest.approx(-147.5)


def test_area_is_summed_on_the_store_dimension(spark):
    s = Sales()
    s.sale("S1", "2024-03-04", [("I1", 1, 100, False), ("I1", 1, 200, False), ("I1", 1, 300, False)])
    t = tables(spark, [store("S1", size=100), store("S2", size=100)], [product("I1")], s)
    r = one(dashboard.base_measures(t))
    assert (r.area, r.gmv_per_sqm, r.transactions) == (200, pytest.approx(3.0), 1)


def test_customer_dimension_and_salted_hash(spark):
    s = Sales()
    for c in ("A", "A", None):
        s.sale("S1", "2024-03-04", [("I1", 1, 1, False)], customer=c)
    t = tables(spark, [store("S1")], [product("I1")], s)
    dim = model.dim_customer(t).collect()
    assert len(dim) == 2 and sorted(r.customer_key == -1 for r in dim) == [False, True]
    hashes = [r.customer_hash for r in pseudonymize_customers(t, "salt").collect()]
    assert hashes.count(None) == 1
    real = [h for h in hashes if h is not None]
    import hashlib
    assert real[0] == real[1] == hashlib.sha256(b"saltA").hexdigest()


def test_week_number_counts_the_week_holding_new_year(spark):
    s = Sales()
    s.sale("S1", "2024-12-29", [("I1", 1, 1, False)])
    s.sale("S1", "2025-01-01", [("I1", 1, 1, False)])
    t = tables(spark, [store("S1")], [product("I1")], s)
    weeks = {r.date: (r.week_number, r.weekday, r.month_name) for r in model.dim_date(t).collect()}
    assert weeks[D("2024-12-30")] == (53, 1, "Dec")
    assert weeks[D("2025-01-01")][0] == 1


def test_categorical_balance_keeps_every_arm_present(spark):
    exp = experiments.EXPERIMENT
    promos = [(exp, "S1", "control", D("2024-09-01"), D("2024-10-12")),
              (exp, "S2", "treatment", D("2024-09-01"), D("2024-10-12")),
              (exp, "S3", "holdout", D("2024-09-01"), D("2024-10-12"))]
    t = tables(spark, [store("S1", fmt="HIPER"), store("S2", fmt="EXPRESS"), store("S3", fmt="HIPER")],
               promotions=promos)
    rows = {(r.variant, r.attribute, r.value): r.stores
            for r in experiments.categorical_balance(experiments.arms(t)).collect()}
    assert rows[("holdout", "format", "HIPER")] == 1
    assert rows[("holdout", "format", "EXPRESS")] == 0
    assert rows[("treatment", "format", "HIPER")] == 0
    assert {v for v, _, _ in rows} == {"control", "treatment", "holdout"}


def test_reversed_assignment_range_overlaps_nothing(spark):
    promos = [("E1", "S1", "A", D("2024-09-01"), D("2024-09-10")),
              ("E1", "S1", "B", D("2024-09-08"), D("2024-09-02"))]
    t = tables(spark, [store("S1")], promotions=promos)
    rows = {r.variant: (r.days, r.conflicting) for r in model.experiment_assignments(t.store_promotions).collect()}
    assert rows == {"A": (10, False), "B": (-5, False)}
    assert model.assignment_conflicts(t.store_promotions).count() == 0


def test_inactive_customers_lose_their_id_unless_their_country_is_unknown(spark):
    s = Sales()
    s.sale("S1", "2024-01-10", [("I1", 1, 5, False)], customer="C1", tid="T1")
    s.sale("S1", "2025-06-01", [("I1", 1, 5, False)], customer="C2", tid="T2")
    s.sale("S9", "2024-01-10", [("I1", 1, 5, False)], customer="C3", tid="T3")
    t = tables(spark, [store("S1", country="CR")], [product("I1")], s)
    rows = {r.transaction_id: (r.customer_id, r.anonymized) for r in anonymize_inactive(t).collect()}
    assert rows == {"T1": (None, True), "T2": ("C2", False), "T3": ("C3", False)}
    limited = {r.transaction_id: r.anonymized for r in anonymize_inactive(t, policy={"PA": 1}).collect()}
    assert limited == {"T1": False, "T2": False, "T3": False}


def test_unknown_item_has_no_cost_even_if_the_log_names_it(spark):
    s = Sales()
    s.sale("S1", "2024-02-01", [("GONE", 1, 10, False)])
    t = tables(spark, [store("S1")], [product("I1")], s)
    log = spark.createDataFrame([("GONE", M(1), M(2), D("2024-01-01"), None)], t.cost_changes.schema)
    t = t.replace(cost_changes=log)
    assert one(basis.with_cost_at_sale(basis.header_lines(t), t)).cost_at_sale is None


def test_experiment_without_stores_has_no_balance_rows(spark):
    arms = spark.createDataFrame([], "variant string, format string, country string")
    assert experiments.categorical_balance(arms).count() == 0


def test_single_basket_side_is_inconclusive(spark):
    baskets = spark.createDataFrame([("C", True, 1.0, 5.0), ("C", False, 2.0, 9.0), ("C", False, 3.0, 9.0)],
                                    "category string, has_promo boolean, units double, gmv double")
    r = one(merchandise.promo_uplift_class(baskets))
    assert r.units_p is None and r["class"] == "inconclusive"


def test_date_and_status_filters_reach_the_header_scan(spark, tmp_path):
    s = Sales()
    s.sale("S1", "2025-05-01", [("I1", 1, 10, False)])
    t = tables(spark, [store("S1")], [product("I1")], s)
    t.transactions.write.parquet(str(tmp_path / "h"))
    t = t.replace(transactions=spark.read.parquet(str(tmp_path / "h")))
    spark.conf.set("spark.sql.maxMetadataStringLength", 5000)
    plan = stores.store_productivity(t)._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "GreaterThanOrEqual(transaction_date" in plan and "EqualTo(status,COMPLETED)" in plan


def test_cost_change_compares_margins_around_its_date(spark):
    s = Sales()
    s.sale("S1", "2024-02-01", [("I1", 9, 10, False)])  # 29 days before
    s.sale("S1", "2024-02-29", [("I1", 2, 10, False), ("I1", 5, 0, False)])
    s.sale("S1", "2024-03-01", [("I1", 1, 10, False)])
    s.sale("S1", "2024-03-02", [("I1", 7, 10, False)], status="RETURNED")
    keyed = lambda hour: dt.datetime(2024, 2, 28, hour)
    log = [("I1", M(4), M(5), D("2024-03-01"), keyed(9)), ("I1", M(5), M(6), D("2024-03-01"), keyed(12)),
           ("I2", M(1), M(2), D("2024-03-01"), keyed(9)), ("GONE", M(1), M(2), D("2024-03-01"), keyed(9))]
    t = tables(spark, stores=[store("S1")], products=[product("I1", cost=9), product("I2")], sales=s, cost_changes=log)
    got = {r.item_id: tuple(r)[2:] for r in merchandise.cost_change_margin_impact(t).collect()}
    assert got == {"I1": (2, 1, 6.0, 4.0, -2.0, 1.5, pytest.approx(4 / 6)), "I2": (0, 0, None, None, None, None, None)}
