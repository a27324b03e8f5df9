"""Running sums over value ranges, and costs in force from long change logs (all rows are made up)."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shelfspark.operators import basis, customers, model
from shelfspark.operators.ranking import global_running_sum

from builders import D, M, Sales, product, store, tables


def plan_of(df) -> str:
    return df._jdf.queryExecution().toString()


@pytest.mark.parametrize("ranges", [1, 7])
def test_running_sum_equals_a_plain_loop(spark, ranges):
    rng = random.Random(4)
    values = [Decimal(0)] * 300 + [None] * 20 + [Decimal(rng.randrange(-500, 9000)) / 100 for _ in range(400)]
    rows = [(f"K{k:04d}", v) for k, v in enumerate(values)]
    df = spark.createDataFrame(rows, "key string, amount decimal(18,2)").repartition(5)
    got = global_running_sum(df, "amount", [F.col("amount").desc_nulls_last(), F.col("key").asc()], ranges)
    assert "Python" not in plan_of(got) and "InPandas" not in plan_of(got)

    want, total = {}, 0
    order = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))
    for position, (key, amount) in enumerate(order, 1):
        total += int((amount or 0) * 100)
        want[key] = (position, total)
    found = got.collect()
    assert {r.key: (r.position, r.running_cents) for r in found} == want
    assert {(r.total_rows, r.total_cents) for r in found} == {(len(rows), total)}


def test_running_sum_of_no_rows(spark):
    df = spark.createDataFrame([], "key string, amount decimal(18,2)")
    assert global_running_sum(df, "amount", [F.col("amount").desc(), F.col("key").asc()]).collect() == []


def test_customer_concentration_has_no_python_step(spark):
    s = Sales()
    for customer, price in (("A", 30), ("B", 60), ("C", 10)):
        s.sale("S1", "2024-01-05", [("I1", 1, price, False)], customer=customer)
    got = customers.customer_concentration(tables(spark, [store("S1")], [product("I1")], s))
    assert "InPandas" not in plan_of(got)
    assert [(r.customer_id, round(r.cum_gmv_pct)) for r in got.orderBy("position").collect()] == [
        ("B", 60), ("A", 90), ("C", 100)]


def log_of(spark, t, entries):
    return t.replace(cost_changes=spark.createDataFrame(entries, t.cost_changes.schema))


def test_cost_in_force_around_every_change(spark):
    changes = [("2024-01-10", 1, 2), ("2024-01-20", 2, 3), ("2024-04-01", 3, 4), ("2024-04-02", 4, 5)]
    want = {"2023-12-31": 1, "2024-01-09": 1, "2024-01-10": 2, "2024-01-19": 2, "2024-01-20": 3, "2024-02-29": 3,
            "2024-03-31": 3, "2024-04-01": 4, "2024-04-02": 5, "2025-01-01": 5}
    s = Sales()
    for day in want:
        s.sale("S1", day, [("I1", 2, 10, False), ("I2", 1, 10, False)])
    t = tables(spark, [store("S1")], [product("I1", cost=9), product("I2", cost=7)], s)
    t = log_of(spark, t, [("I1", M(old), M(new), D(day), None) for day, old, new in changes])
    rows = basis.with_cost_at_sale(basis.header_lines(t), t).collect()
    assert {str(r.transaction_date): r.cost_at_sale for r in rows if r.item_id == "I1"} == {
        day: M(cost) for day, cost in want.items()}
    assert {r.cost_at_sale for r in rows if r.item_id == "I2"} == {M(7)}


def test_an_item_with_ten_thousand_changes(spark):
    first = D("1995-01-01")
    entries = [("I1", M(k), M(k + 1), first + dt.timedelta(days=k), None) for k in range(10_000)]
    s = Sales()
    days = [first + dt.timedelta(days=k) for k in range(-3, 10_003, 97)]
    for day in days:
        s.sale("S1", day.isoformat(), [("I1", 1, 10, False)])
    t = log_of(spark, tables(spark, [store("S1")], [product("I1")], s), entries)
    got = {r.transaction_date: r.cost_at_sale for r in model.freeze_cost(t).collect()}
    assert got == {day: M(min(max((day - first).days + 1, 0), 10_000)) for day in days}


def test_dimensions_have_one_stable_key_for_each_member(spark):
    t = tables(spark, [store("S1"), store("S2"), store("S1")], [product("I1"), product("S1")])
    first = model.build_dimensions(t)
    rows = first.collect()
    assert sorted((r.dimension, r.natural_key, r["name"]) for r in rows) == [
        ("product", "I1", "Item I1"), ("product", "S1", "Item S1"), ("store", "S1", "Store S1"),
        ("store", "S2", "Store S2"), ("vendor", "V1", "Vendor 1")]
    assert len({r.surrogate_key for r in rows}) == 5 and model.key_collisions(first).count() == 0
    more = tables(spark, [store("S0"), store("S1"), store("S2")], [product("I1"), product("S1")])
    again = {(r.dimension, r.natural_key): r.surrogate_key for r in model.build_dimensions(more).collect()}
    assert all(again[r.dimension, r.natural_key] == r.surrogate_key for r in rows)
