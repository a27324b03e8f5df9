"""The stored sale-line table: restarts, replays, untouched days, frozen costs and reports that read it."""

from __future__ import annotations

import datetime as dt
import os
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shelfspark.plans import queries as q
from shelfspark.sources.schemas import SALE_EVENTS
from shelfspark.sources.tables import load_tables
from shelfspark.streaming.line_table import SaleLineTable, merge_by_arrival

from builders import M, Sales, product, store, tables
from helpers import assert_same

COSTS = "item_id string, old_cost decimal(18,2), new_cost decimal(18,2), effective_date date, changed_at timestamp"


def _record(line, sale, version, day, arrived, item="I1", qty=1, status="COMPLETED"):
    """One made-up feed record."""
    at = dt.datetime.fromisoformat(arrived + " 12:00:00").replace(tzinfo=dt.timezone.utc)
    return (line, sale, version, "S1", None, False, status, dt.date.fromisoformat(day), item, qty, M(10), False, M(10 * qty), at, at)


def _files(root) -> dict[str, float]:
    return {str(f): f.stat().st_mtime for f in root.rglob("*.parquet") if "lines" in f.parts}


@pytest.fixture
def chain(spark):
    """Three made-up sales on three days; item I1 becomes dearer on 2 July."""
    s = Sales()
    for n, day in enumerate(("2025-06-28", "2025-06-29", "2025-06-30"), 1):
        s.sale("S1", day, [("I1", 1, 10, False), ("I2", 1, 10, False)], tid=f"T{n}")
    log = [("I1", M(3), M(5), dt.date(2025, 7, 2), dt.datetime(2025, 7, 1))]
    return tables(spark, [store("S1")], [product("I1", cost=9), product("I2", cost=4)], s).replace(
        cost_changes=spark.createDataFrame(log, COSTS))


def test_batch_rewrites_only_its_days_and_replays_change_nothing(spark, chain, tmp_path):
    table = SaleLineTable.create(spark, str(tmp_path), chain)
    before = _files(tmp_path)
    late = spark.createDataFrame([_record("T2-0", "T2", 1, "2025-06-29", "2025-07-03", status="RETURNED")] * 2, SALE_EVENTS)
    assert table.merge("a", late, chain, dt.date(2025, 7, 3)) == [dt.date(2025, 6, 29)]
    after = _files(tmp_path)
    assert all(after[f] == at for f, at in before.items())
    assert {f.split("transaction_date=")[1][:10] for f in after if f not in before} == {"2025-06-29"}
    rows = sorted(map(tuple, table.lines().collect()))
    assert [(r[0], r[2], r[-1]) for r in rows] == [
        ("T1-0", 0, None), ("T1-1", 0, None), ("T2-0", 1, dt.date(2025, 7, 3)), ("T3-0", 0, None), ("T3-1", 0, None)]

    again = SaleLineTable.open(spark, str(tmp_path), chain)
    assert again.merge("a", late, chain) == [] and again.merge("same records", late, chain) == []
    assert _files(tmp_path) == after and sorted(map(tuple, again.lines().collect())) == rows


def test_merge_that_stops_before_its_end_runs_again(spark, chain, tmp_path, monkeypatch):
    from shelfspark.streaming import line_table

    table = SaleLineTable.create(spark, str(tmp_path), chain)
    rows = sorted(map(tuple, table.lines().collect()))
    moved = spark.createDataFrame([_record("T1-0", "T1", 1, "2025-07-05", "2025-07-06")], SALE_EVENTS)
    with monkeypatch.context() as m:
        m.setattr(line_table, "_log", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            table.merge("a", moved, chain)
    table = SaleLineTable(spark, str(tmp_path))
    assert sorted(map(tuple, table.lines().collect())) == rows
    assert table.merge("a", moved, chain) == [dt.date(2025, 6, 28), dt.date(2025, 7, 5)]
    table = SaleLineTable(spark, str(tmp_path))  # 28 June is empty now
    assert sorted((r.transaction_id, str(r.transaction_date), r.unit_cost) for r in table.lines().collect()) == [
        ("T1", "2025-07-05", M(3)), *[(s, d, c) for s, d in (("T2", "2025-06-29"), ("T3", "2025-06-30")) for c in (M(3), M(4))]]


def test_stored_costs_outlive_changes_of_the_log(spark, chain, tmp_path):
    table = SaleLineTable.create(spark, str(tmp_path), chain)
    new = spark.createDataFrame([_record("N-0", "N", 1, "2025-07-03", "2025-07-03")], SALE_EVENTS)
    table.merge("a", new, chain)
    log = [("I1", M(70), M(80), dt.date(2020, 1, 1), dt.datetime(2020, 1, 1))]  # the log is rewritten afterwards
    changed = chain.replace(cost_changes=spark.createDataFrame(log, COSTS))
    corrected = [_record("N-0", "N", 2, "2025-07-03", "2025-07-09", qty=2), _record("N-1", "N", 2, "2025-07-03", "2025-07-09", "I2"),
                 _record("T3-0", "T3", 2, "2025-06-30", "2025-07-09"), _record("X-0", "X", 1, "2025-07-09", "2025-07-09")]
    table.merge("b", spark.createDataFrame(corrected, SALE_EVENTS), changed)
    cost = {r.transaction_item_id: r.unit_cost for r in table.lines().collect()}
    assert (cost["N-0"], cost["N-1"], cost["T3-0"], cost["T1-0"], cost["X-0"]) == (M(5), M(4), M(3), M(3), Decimal("80.00"))
    assert "T3-1" not in cost


PERIOD_REPORTS = ["store_productivity", "productivity_flags", "pre_period_gmv", "store_week_panel", "peer_performance",
                  "comp_sales_by_store", "vendor_gmroi", "cohort_ticket"]


def test_reports_read_only_their_days_from_the_stored_table(spark, data_dir, tmp_path):
    path = os.path.join(data_dir, "sf0.001")
    want = {name: getattr(q, name)(spark, path).toPandas() for name in PERIOD_REPORTS}
    SaleLineTable.create(spark, str(tmp_path), load_tables(spark, path))
    spark.conf.set(q.SALE_LINES_SETTING, str(tmp_path))
    try:
        for name in PERIOD_REPORTS:
            got = getattr(q, name)(spark, path)
            assert_same(got, want[name], got.columns)
        plan = q.store_productivity(spark, path)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset(q.SALE_LINES_SETTING)
    assert "transaction_items" not in plan and "hashpartitioning(transaction_id" not in plan
    assert any("transaction_date" in part[:300] and ">=" in part[:300] for part in plan.split("PartitionFilters: [")[1:])


def test_feed_merges_by_day_of_arrival(spark, chain, tmp_path):
    table = SaleLineTable.create(spark, str(tmp_path), chain)
    feed = [_record("A", "A", 1, "2025-07-01", "2025-07-01"), _record("A", "A", 2, "2025-07-01", "2025-07-04"),
            _record("B", "B", 1, "2025-07-02", "2025-07-02"), _record("B", "B", 1, "2025-07-02", "2025-07-04")]
    for _ in range(2):
        merge_by_arrival(table, spark.createDataFrame(feed, SALE_EVENTS), chain)
    got = {r.transaction_item_id: (r.version, str(r.rewritten_on)) for r in table.lines().where("version > 0").collect()}
    assert got == {"A": (2, "2025-07-04"), "B": (1, "2025-07-02")}


def test_erased_customers_leave_only_files_that_may_be_deleted(spark, chain, tmp_path):
    import pyarrow.parquet as pq

    s = Sales()
    for n, (day, customer) in enumerate((("2025-06-28", "old"), ("2025-06-28", "new"), ("2025-06-29", "new"), ("2025-06-30", None)), 1):
        s.sale("S1", day, [("I1", n, 10, False)], customer=customer, tid=f"T{n}")
    t = tables(spark, [store("S1")], [product("I1")], s)
    table, day = SaleLineTable.create(spark, str(tmp_path), t), dt.date(2025, 7, 1)
    table.merge("a", spark.createDataFrame([_record("T4-0", "T4", 1, "2025-06-30", "2025-07-01")], SALE_EVENTS), t)
    before = _files(tmp_path)
    gone = spark.createDataFrame([("old",), ("old",), (None,), ("unknown",)], "customer_id string")
    assert table.erase("year", gone, day) == [dt.date(2025, 6, 28)]
    assert table.erase("year", gone, day) == [] and table.erase("again", gone, day) == []
    table = SaleLineTable(spark, str(tmp_path))
    got = {r.transaction_id: (r.customer_id, r.quantity, r.rewritten_on) for r in table.lines().collect()}
    assert got == {"T1": (None, 1, day), "T2": ("new", 2, day), "T3": ("new", 3, None), "T4": (None, 1, None)}
    assert before.items() <= _files(tmp_path).items()

    unused = {f.removeprefix("file://") for f in table.unused_files()}
    kept = [f for f in map(str, tmp_path.rglob("*.parquet")) if f not in unused]
    named = lambda files: {c for f in files for c in (pq.ParquetFile(f).read().to_pydict().get("customer_id") or [])}
    assert "old" not in named(kept) and "old" in named(unused)
    assert all("/log/" in f or "/lines/" in f for f in kept) and any("/changes/" in f for f in unused)


def test_changes_of_all_arrivals_are_found_at_once(spark, chain, tmp_path, monkeypatch):
    """Also after a stop, the table equals one that was merged batch after batch."""
    rng = random.Random(3)
    feed = [_record(f"T{sale}-{line}", f"T{sale}", version, f"2025-07-0{rng.randrange(1, 4)}", f"2025-07-0{rng.randrange(3, 8)}",
                    item=rng.choice(["I1", "I2"]), qty=version)
            for sale in range(1, 7) for version in (1, 2, 3) for line in range(rng.randrange(1, 3))]
    records = spark.createDataFrame(feed, SALE_EVENTS).cache()
    one_by_one = SaleLineTable.create(spark, str(tmp_path / "a"), chain)
    for day in sorted({r[14].date() for r in feed}):
        one_by_one.merge(str(day), records.where(F.to_date("ingest_ts") == F.lit(day)), chain, day)

    table, passes, changes, apply = SaleLineTable.create(spark, str(tmp_path / "b"), chain), [], SaleLineTable.changes, SaleLineTable.apply

    def stop_at_third(self, batch, *args):
        if len(self.batches) == 3:
            raise RuntimeError("stopped")
        apply(self, batch, *args)

    monkeypatch.setattr(SaleLineTable, "changes", lambda *args: passes.append(1) or changes(*args))
    with monkeypatch.context() as m, pytest.raises(RuntimeError, match="stopped"):
        m.setattr(SaleLineTable, "apply", stop_at_third)
        merge_by_arrival(table, records, chain)
    merge_by_arrival(SaleLineTable(spark, str(tmp_path / "b")), records, chain)
    assert len(passes) == 2  # one for each run
    assert_same(SaleLineTable(spark, str(tmp_path / "b")).lines(), one_by_one.lines(), one_by_one.lines().columns)


def test_merges_look_only_at_days_that_hold_their_sales(spark, chain, tmp_path, monkeypatch):
    table, seen, changes = SaleLineTable.create(spark, str(tmp_path), chain), [], SaleLineTable.changes
    monkeypatch.setattr(SaleLineTable, "changes",
                        lambda self, records, t, among=None: seen.append(among) or changes(self, records, t, among))
    late = [_record("T2-0", "T2", 1, "2025-06-29", "2025-07-03"), _record("T9-0", "T9", 1, "2025-07-02", "2025-07-03")]
    days = table.merge("a", spark.createDataFrame(late, SALE_EVENTS), chain)
    assert seen == [{dt.date(2025, 6, 29)}] and days == [dt.date(2025, 6, 29), dt.date(2025, 7, 2)]
    assert sorted(r.transaction_item_id for r in table.lines().collect()) == ["T1-0", "T1-1", "T2-0", "T3-0", "T3-1", "T9-0"]


def test_merges_do_not_shuffle_the_lines_of_sales_that_stay(spark, chain, tmp_path):
    table = SaleLineTable.create(spark, str(tmp_path), chain)
    late = spark.createDataFrame([_record("T2-0", "T2", 1, "2025-06-29", "2025-07-03")], SALE_EVENTS).withColumn("step", F.lit(0))
    plan = table.changes(late, chain, table.days_of(late))._jdf.queryExecution().executedPlan().toString()
    joins = [line for line in plan.splitlines() if "LeftSemi" in line]
    assert joins and all("BroadcastHashJoin" in line for line in joins)


def test_busy_days_are_written_by_several_tasks(spark, tmp_path, monkeypatch):
    import pyarrow.parquet as pq

    from shelfspark.operators import basis

    s = Sales()
    for n in range(400):
        s.sale("S1", "2025-06-28" if n % 10 else "2025-06-29", [("I1", 1, 10, False)])
    monkeypatch.setattr(basis, "LINES_PER_TASK", 40)
    table = SaleLineTable.create(spark, str(tmp_path), tables(spark, [store("S1")], [product("I1")], s))
    rows = [pq.ParquetFile(f).metadata.num_rows for f in _files(tmp_path)]
    assert sum(rows) == table.lines().count() == 400 and max(rows) < 80
