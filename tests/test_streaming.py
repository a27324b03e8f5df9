"""The sale feed: landing restarts, version merges and day certification."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

from shelfspark.functions.columns import utc_timestamp
from shelfspark.sources.schemas import SALE_EVENTS
from shelfspark.sources.tables import read_retail_csv
from shelfspark.streaming import close, feed, merge, restate

from builders import M, Sales, product, store, tables

UTC = dt.timezone.utc


def _event(tiid, tid, version, status, day, ingest, qty=1, price="10.00", store="S1"):
    """One made-up feed record."""
    ts = dt.datetime.fromisoformat(day + " 10:00:00").replace(tzinfo=UTC)
    return (tiid, tid, version, store, None, False, status, dt.date.fromisoformat(day), "I1", qty, Decimal(price),
            False, Decimal(price) * qty, ts, dt.datetime.fromisoformat(ingest).replace(tzinfo=UTC))


def _write(spark, rows, folder, name):
    spark.createDataFrame(rows, SALE_EVENTS).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def test_landing_resumes_after_restart_without_loss_or_duplicates(spark, sf001):
    events = spark.read.parquet(os.path.join(sf001, "sale_events.parquet"))
    work = tempfile.mkdtemp(prefix="land-")
    source, landing, ckpt = (os.path.join(work, x) for x in ("feed", "landing", "ckpt"))
    os.makedirs(source)
    parts = events.randomSplit([1.0, 1.0, 1.0], seed=7)
    for i, part in enumerate(parts[:2]):
        part.write.parquet(os.path.join(source, f"part{i}"))
    stream = feed.read_feed_stream(spark, os.path.join(source, "*"), max_files_per_trigger=1)
    feed.land_raw(stream, landing, ckpt, drain=True).awaitTermination()
    parts[2].write.parquet(os.path.join(source, "part2"))
    for _ in range(2):
        stream = feed.read_feed_stream(spark, os.path.join(source, "*"), max_files_per_trigger=1)
        feed.land_raw(stream, landing, ckpt, drain=True).awaitTermination()
    landed = feed.read_landing(spark, landing)
    assert landed.count() == events.count()
    assert landed.exceptAll(events.select(*landed.columns)).count() == 0
    assert events.select(*landed.columns).exceptAll(landed).count() == 0


def test_late_return_replaces_the_whole_sale_and_replay_changes_nothing(spark):
    rows = [_event("L1", "T1", 1, "COMPLETED", "2025-03-01", "2025-03-01 10:05:00"),
            _event("L2", "T1", 1, "COMPLETED", "2025-03-01", "2025-03-01 10:05:00", qty=2)]
    replay = rows + rows
    later = [_event("L1", "T1", 2, "RETURNED", "2025-03-01", "2025-03-05 09:00:00"),
             _event("L2", "T1", 2, "RETURNED", "2025-03-01", "2025-03-05 09:00:00", qty=2)]
    empty = spark.createDataFrame([], SALE_EVENTS).select(*merge.LINE_COLUMNS)
    once = merge.upsert_transactions(empty, spark.createDataFrame(replay + later, SALE_EVENTS))
    got = sorted((r.transaction_item_id, r.status, r.version) for r in once.collect())
    assert got == [("L1", "RETURNED", 2), ("L2", "RETURNED", 2)]
    step1 = merge.upsert_transactions(empty, spark.createDataFrame(rows, SALE_EVENTS))
    step2 = merge.upsert_transactions(step1, spark.createDataFrame(later + rows, SALE_EVENTS))
    assert sorted(tuple(r) for r in step2.collect()) == sorted(tuple(r) for r in once.collect())


def test_day_closes_at_half_past_two_next_day(spark):
    rows = [_event("L1", "T1", 1, "COMPLETED", "2025-03-01", "2025-03-01 10:05:00"),
            _event("L2", "T1", 1, "COMPLETED", "2025-03-01", "2025-03-01 10:05:00", qty=2)]
    recs = spark.createDataFrame(rows, SALE_EVENTS)
    assert close.close_day(recs, utc_timestamp("2025-03-02 02:29:00")).count() == 0
    r = close.close_day(recs, utc_timestamp("2025-03-02 02:30:00")).collect()
    assert [(x.gmv, x.completed_tx, x.returned_tx, x.label) for x in r] == [(Decimal("30.00"), 1, 0, "CERTIFIED")]


def test_certified_day_is_rebuilt_when_a_late_version_lands(spark):
    rows = [_event("L1", "T1", 1, "COMPLETED", "2025-03-01", "2025-03-01 10:05:00"),
            _event("L1", "T1", 2, "RETURNED", "2025-03-01", "2025-03-04 08:00:00")]
    recs = spark.createDataFrame(rows, SALE_EVENTS)
    before = close.close_day(recs, utc_timestamp("2025-03-03 00:00:00")).collect()[0]
    after = close.close_day(recs, utc_timestamp("2025-03-05 00:00:00")).collect()[0]
    assert (before.completed_tx, before.returned_tx) == (1, 0)
    assert (after.completed_tx, after.returned_tx, after.gmv) == (0, 1, Decimal("0.00"))


def test_certifying_rebuilds_only_changed_days(spark, tmp_path):
    rows = [_event("L1", "T1", 1, "COMPLETED", "2025-03-01", "2025-03-01 10:05:00"),
            _event("L2", "T2", 1, "COMPLETED", "2025-03-02", "2025-03-02 10:05:00"),
            _event("L1", "T1", 2, "RETURNED", "2025-03-01", "2025-03-04 08:00:00"),
            _event("L3", "T3", 1, "COMPLETED", "2025-03-05", "2025-03-05 10:05:00")]
    recs, root, day = spark.createDataFrame(rows, SALE_EVENTS), str(tmp_path), dt.date
    files = lambda: {str(f): f.stat().st_mtime for f in (tmp_path / "days").rglob("*.parquet")}
    assert close.certify_days(recs, root, "2025-03-03 03:00:00") == [day(2025, 3, 1), day(2025, 3, 2)]
    before = files()
    assert close.certify_days(recs, root, "2025-03-05 03:00:00") == [day(2025, 3, 1)]
    assert [f for f, at in before.items() if files().get(f) == at] == [f for f in before if "2025-03-02" in f]
    assert close.certify_days(recs, root, "2025-03-06 03:00:00") == [day(2025, 3, 5)]
    whole = close.close_day(recs, utc_timestamp("2025-03-06 03:00:00"))
    assert sorted(map(tuple, close.read_certified(spark, root).collect())) == sorted(map(tuple, whole.collect()))


def test_preliminary_sales_remember_lines_over_a_restart(spark, tmp_path):
    first = _event("L1", "T1", 1, "COMPLETED", "2025-03-01", "2025-03-01 11:00:00")
    source, out, state = (str(tmp_path / x) for x in ("feed", "out", "state"))
    for name, rows in {"a": [first], "b": [first, _event("L2", "T1", 1, "COMPLETED", "2025-03-01", "2025-03-01 11:00:00")]}.items():
        _write(spark, rows, source, name)
        feed.preliminary_sales_stream(feed.read_feed_stream(spark, source + "/*"), out, state, drain=True).awaitTermination()
    r = feed.read_preliminary(spark, out).collect()
    assert [(x.gmv, x.transactions, x.lines) for x in r] == [(Decimal("20.00"), 1, 2)]


def test_preliminary_sales_ignore_late_and_later_versions(spark):
    work = tempfile.mkdtemp(prefix="prelim-")
    rows = [_event("L1", "T1", 1, "COMPLETED", "2025-03-01", "2025-03-01 11:00:00"),
            _event("L1", "T1", 1, "COMPLETED", "2025-03-01", "2025-03-01 11:00:00"),
            _event("L2", "T2", 1, "COMPLETED", "2025-03-01", "2025-03-01 13:00:01"),
            _event("L1", "T1", 2, "RETURNED", "2025-03-01", "2025-03-02 09:00:00")]
    _write(spark, rows[:2], os.path.join(work, "feed"), "a")
    _write(spark, rows[2:], os.path.join(work, "feed"), "b")
    stream = feed.read_feed_stream(spark, os.path.join(work, "feed", "*"), max_files_per_trigger=1)
    feed.preliminary_sales_stream(stream, os.path.join(work, "out"), os.path.join(work, "ck"),
                                  drain=True).awaitTermination()
    r = feed.read_preliminary(spark, os.path.join(work, "out")).collect()
    assert [(x.gmv, x.transactions, x.lines, x.label) for x in r] == [(Decimal("10.00"), 1, 1, "PRELIMINARY")]


def test_validation_names_the_first_failing_rule(spark):
    # Made-up feed records, each breaking one sale rule.
    good = _event("L1", "T1", 1, "COMPLETED", "2025-03-01", "2025-03-01 10:05:00")
    bad_store = _event("L2", "T2", 1, "COMPLETED", "2025-03-01", "2025-03-01 10:05:00", store="NOPE")
    bad_qty = _event("L3", "T3", 1, "COMPLETED", "2025-03-01", "2025-03-01 10:05:00", qty=0)
    early = _event("L4", "T4", 1, "COMPLETED", "2025-03-01", "2025-03-01 09:00:00")
    recs = spark.createDataFrame([good, good, bad_store, bad_qty, early], SALE_EVENTS)
    stores = spark.createDataFrame([("S1",)], "store_id string")
    products = spark.createDataFrame([("I1",)], "item_id string")
    got = {r.transaction_item_id: r.reason for r in feed.validate_records(recs, stores, products).collect()}
    assert got == {"L1": None, "L2": "UNKNOWN_STORE", "L3": "BAD_QUANTITY", "L4": "BAD_TIME"}


def test_silent_stores_use_the_last_closed_day(spark):
    lines = spark.createDataFrame([("S1", dt.date(2025, 7, 31)), ("S2", dt.date(2025, 7, 29))],
                                  "store_id string, transaction_date date")
    stores = spark.createDataFrame([("S1",), ("S2",), ("S3",)], "store_id string")
    got = {r.store_id: (r.closed_day, r.lag_days) for r in
           merge.silent_stores(stores, lines, utc_timestamp("2025-08-01 03:00:00")).collect()}
    assert got == {"S2": (dt.date(2025, 7, 31), 2), "S3": (dt.date(2025, 7, 31), None)}


def test_restated_month_keeps_the_cost_of_the_first_load(spark):
    # Made-up sales: T1 is corrected by the feed into March, after its item became dearer.
    s = Sales()
    s.sale("S1", "2025-02-10", [("I1", 2, 10, False)], tid="T1")
    s.sale("S1", "2025-02-11", [("I1", 1, 10, False)], tid="T2")
    log = [("I1", M(3), M(5), dt.date(2025, 3, 1), dt.datetime(2025, 2, 28))]
    changes = spark.createDataFrame(log, "item_id string, old_cost decimal(18,2), new_cost decimal(18,2), "
                                         "effective_date date, changed_at timestamp")
    feed_rows = [_event("T1-0", "T1", 1, "COMPLETED", "2025-03-02", "2025-03-02 10:05:00", qty=4)] * 2
    t = tables(spark, [store("S1")], [product("I1", cost=9)], s, sale_events=feed_rows).replace(cost_changes=changes)
    got = {r.month_start.month: tuple(map(int, r[2:])) for r in restate.restate_closed_months(t).collect()}
    assert got == {2: (30, 10, 9, 3, 21, 7), 3: (0, 40, 0, 12, 0, 28)}


def test_csv_extract_keeps_null_empty_text_quotes_and_line_breaks(spark, tmp_path):
    (tmp_path / "vendor_master.csv").write_bytes(
        'vendor_id,vendor_name,tier,country\nV1,"",A,\nV2," a ""b"", c\r\nd ",B,CR\n'.encode())
    got = [tuple(r) for r in read_retail_csv(spark, str(tmp_path), "vendor_master").collect()]
    assert got == [("V1", "", "A", None), ("V2", ' a "b", c\r\nd ', "B", "CR")]
