"""Surrogate keys are given once, are consecutive, and survive a load that stops halfway."""

from __future__ import annotations

import pytest

from shelfspark.sources import keys
from shelfspark.sources.keys import KeyTable


def _ids(spark, *ids):
    return spark.createDataFrame([(i,) for i in ids], "id string")


def _stored(table):
    return {r.natural_key: r.surrogate_key for r in table.keys().collect()}


def test_keys_are_consecutive_and_stay(spark, tmp_path):
    table = KeyTable(spark, str(tmp_path))
    assert _stored(table) == {}
    first = [f"c{i:04}" for i in range(0, 2000, 2)]
    assert table.add("a", _ids(spark, *first, None, "c0000").repartition(7), "id") == 1000
    before = _stored(table)
    assert before == {c: n for n, c in enumerate(first, 1)}
    table = KeyTable(spark, str(tmp_path))
    assert table.add("b", _ids(spark, *(f"c{i:04}" for i in range(2000)), ""), "id") == 1001
    assert table.add("b", _ids(spark, "another"), "id") == 0  # the batch is known
    assert table.add("c", _ids(spark, None, "c0001"), "id") == 0
    after = _stored(KeyTable(spark, str(tmp_path)))
    assert before.items() <= after.items() and sorted(after.values()) == list(range(1, 2002))


def test_load_that_stops_halfway_changes_nothing(spark, tmp_path, monkeypatch):
    table = KeyTable(spark, str(tmp_path))
    table.add("a", _ids(spark, "x"), "id")
    with monkeypatch.context() as m:
        m.setattr(keys, "LOG_SCHEMA", "no schema at all")
        with pytest.raises(Exception):
            table.add("b", _ids(spark, "y", "z"), "id")
    table = KeyTable(spark, str(tmp_path))
    assert _stored(table) == {"x": 1}
    table.add("b", _ids(spark, "y", "z"), "id")
    assert _stored(table) == {"x": 1, "y": 2, "z": 3}
