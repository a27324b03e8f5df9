"""Hand-worked results of published tables, masked headers, reconciliations and the nightly job."""

from __future__ import annotations

import datetime as dt
import hashlib
import os

import pytest
from pyspark.sql import functions as F

from shelfspark.operators import experiments, governance
from shelfspark.sources import ingest
from shelfspark.sources.schemas import SALE_EVENTS
from shelfspark.sources.tables import MissingColumnsError
from shelfspark.streaming import close
from shelfspark.streaming.line_table import SaleLineTable

from builders import D, M, Sales, product, store, tables


def test_writing_a_day_again_replaces_that_day_only(spark, tmp_path):
    out = str(tmp_path / "fact")
    schema = "store_id string, item_id string, quantity int, transaction_date date"
    ingest.write_fact(spark.createDataFrame([("S1", "I1", 1, D("2025-01-01")), ("S1", "I1", 2, D("2025-01-02"))],
                                            schema), out)
    ingest.write_fact(spark.createDataFrame([("S2", "I9", 7, D("2025-01-02"))], schema), out)
    got = {(r.store_id, r.item_id, r.quantity, r.transaction_date.day) for r in ingest.read_fact(spark, out).collect()}
    assert got == {("S1", "I1", 1, 1), ("S2", "I9", 7, 2)}


def test_rows_are_computed_once_when_they_are_stored(spark, tmp_path):
    seen = spark.sparkContext.accumulator(0)
    count = F.udf(lambda item: seen.add(1) or item, "string").asNondeterministic()
    rows = spark.createDataFrame([("S1", f"I{n}", D(f"2025-01-0{n % 3 + 1}")) for n in range(30)],
                                 "store_id string, item_id string, transaction_date date")
    ingest.write_fact(rows.withColumn("item_id", count("item_id")), str(tmp_path / "fact"))
    assert seen.value == 30 and ingest.read_fact(spark, str(tmp_path / "fact")).count() == 30


def test_certifying_removes_repeated_records_once(spark, tmp_path, monkeypatch):
    at = dt.datetime(2025, 7, 1, 12, tzinfo=dt.timezone.utc)
    record = ("L", "T", 1, "S1", None, False, "COMPLETED", D("2025-07-01"), "I1", 2, M(10), False, M(20), at, at)  # made up
    passes, landed_as_of = [], close.landed_as_of
    monkeypatch.setattr(close, "landed_as_of", lambda *args: passes.append(1) or landed_as_of(*args))
    close.certify_days(spark.createDataFrame([record] * 3, SALE_EVENTS), str(tmp_path), "2025-07-05 00:00:00")
    assert [(r.gmv, r.completed_tx) for r in close.read_certified(spark, str(tmp_path)).collect()] == [(M(20), 1)]
    assert len(passes) == 1


def test_raw_load_counts_rows_and_publishes_nothing_if_a_column_is_missing(spark, tmp_path):
    source, out = str(tmp_path / "raw"), str(tmp_path / "out")
    t = tables(spark, [store("S1"), store("S1"), store("S2")], [product("I1")])
    t.stores.write.parquet(f"{source}/stores.parquet")
    t.products.write.parquet(f"{source}/products.parquet")
    [r] = ingest.ingest_raw_tables(spark, source, out, ("stores",)).collect()
    assert tuple(r) == ("stores", 3, 3, 2)
    t.vendor_master.drop("tier").write.parquet(f"{source}/vendor_master.parquet")
    with pytest.raises(MissingColumnsError):
        ingest.ingest_raw_tables(spark, source, out, ("products", "vendor_master"))
    assert os.listdir(out) == ["stores"]


def test_exports_replace_earlier_ones(spark, tmp_path):
    for n in (5, 3):
        [r] = ingest.export_tables(spark, str(tmp_path), {"figure": ("report", lambda: spark.range(n))}).collect()
        assert tuple(r) == ("figure", "report", n)


def test_card_tickets_against_tickets_without_card(spark):
    s = Sales()
    for card, prices in ((True, (4, 6, 8)), (False, (1, 2, 3))):
        for price in prices:
            s.sale("S1", "2025-01-01", [("I1", 1, price, False)], card=card)
    s.sale("S1", "2025-01-01", [("I1", 1, 99, False)], status="RETURNED", card=True)
    [r] = experiments.loyalty_ticket_test(tables(spark, [store("S1")], [product("I1")], s)).collect()
    assert (r.n_card, r.n_no_card, r.mean_card, r.mean_no_card) == (3, 3, 6, 2)
    assert r.lift_pct == pytest.approx(200) and r.t_stat == pytest.approx(3.098387, abs=1e-6)
    assert r.p_value == pytest.approx(0.054787, abs=1e-6)


def test_effect_is_split_into_ticket_and_traffic(spark):
    panel = [("TREATMENT", t, n) for t, n in ((4.0, 1), (6.0, 2), (8.0, 3))]
    panel += [("CONTROL", t, n) for t, n in ((1.0, 4), (2.0, 6), (3.0, 8))]
    rows = experiments.effect_decomposition(spark.createDataFrame(panel, "variant string, avg_ticket double, num_tx long"))
    got = {r.metric: (r.mean_control, r.mean_treatment, round(r.t_stat, 6)) for r in rows.collect()}
    assert got == {"avg_ticket": (2, 6, 3.098387), "num_tx": (6, 2, -3.098387)}


def test_masks_change_the_customer_only(spark):
    s = Sales()
    s.sale("S1", "2025-01-01", [("I1", 1, 5, False)], customer="C1", tid="T1")
    s.sale("S1", "2025-01-01", [("I1", 1, 5, False)], tid="T2")
    t = tables(spark, [store("S1")], [product("I1")], s)
    views = {m: governance.masked_view(t, m, "pepper").orderBy("transaction_id") for m in ("clear", "hashed", "dropped")}
    refs = {m: [r.customer_ref for r in v.collect()] for m, v in views.items()}
    assert refs == {"clear": ["C1", None], "hashed": [hashlib.sha256(b"pepperC1").hexdigest(), None],
                    "dropped": [None, None]}
    rest = [v.drop("customer_ref").collect() for v in views.values()]
    assert rest[0] == rest[1] == rest[2]


def test_differing_reports_name_the_definition_they_follow(spark):
    s = Sales()
    s.sale("S1", "2025-01-01", [("I1", 1, 10, False)], total=12)
    s.sale("S1", "2025-01-01", [("I1", 1, 3, False)], status="RETURNED")
    t = tables(spark, [store("S1")], [product("I1")], s)
    report = lambda *gmv: spark.createDataFrame([("S1", D(f"2025-01-0{i + 1}"), M(g)) for i, g in enumerate(gmv)],
                                                "store_id string, transaction_date date, gmv decimal(18,2)")
    [r] = governance.reconcile_gmv(t, report(12, 4), report(7, 4)).collect()
    assert (r.difference, r.a_matches, r.b_matches) == (M(5), ["header_completed"], ["lines_net"])


def test_nightly_job_gives_the_same_tables_when_run_again(spark, tmp_path):
    # Made-up feed: T1 is returned later; the last record names a store that doesn't exist.
    def event(tid, version, status, store_id="S1"):
        at = dt.datetime(2025, 3, 1 + version, 10, tzinfo=dt.timezone.utc)
        return (f"{tid}-0", tid, version, store_id, None, False, status, D("2025-03-01"), "I1", 2, M(10), False, M(20),
                dt.datetime(2025, 3, 1, 9, tzinfo=dt.timezone.utc), at)
    source, root = str(tmp_path / "feed"), str(tmp_path / "job")
    events = [event("T1", 1, "COMPLETED"), event("T1", 2, "RETURNED"), event("T2", 1, "COMPLETED"),
              event("T3", 1, "COMPLETED", "NOPE")]
    spark.createDataFrame(events, SALE_EVENTS).write.parquet(source)
    t = tables(spark, [store("S1")], [product("I1")])
    for _ in range(2):
        [r] = close.nightly_feed_refresh(spark, t, source, root, "2025-03-09 00:00:00").collect()
        assert (r.store_id, r.gmv, r.completed_tx, r.returned_tx) == ("S1", M(20), 1, 1)
        lines = SaleLineTable(spark, f"{root}/sale_lines").lines().collect()
        assert {(x.transaction_id, x.version, x.status) for x in lines} == {("T1", 2, "RETURNED"), ("T2", 1, "COMPLETED")}
