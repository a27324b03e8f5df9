"""The weekly unit forecast against plain sums, and what it may learn from."""

from __future__ import annotations

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from builders import Sales, product, store, tables
from shelfspark.operators.units import units_forecast
from shelfspark.sources.tables import load_tables

KEY = ["store_id", "item_id", "week_start"]


@pytest.fixture(scope="module")
def raw(spark, data_dir):
    return load_tables(spark, os.path.join(data_dir, "sf0.01"))


@pytest.fixture(scope="module")
def forecast(raw):
    return units_forecast(raw).toPandas().sort_values(KEY, ignore_index=True)


def test_forecast_errs_less_than_recent_sales(forecast):
    error = lambda c: ((forecast[c] - forecast.actual_units) ** 2).sum()
    assert error("forecast_units") < 0.95 * error("usual_units")
    assert (forecast.forecast_units >= 0).all() and not forecast.duplicated(KEY).any()


def test_units_are_those_of_the_lines(raw, forecast):
    read = lambda name: getattr(raw, name).toPandas().drop_duplicates()
    lines = read("transaction_items").merge(read("transactions"), on="transaction_id")
    lines = lines[(lines.status == "COMPLETED") & lines.store_id.isin(read("stores").store_id) & lines.item_id.isin(read("products").item_id)]
    day = pd.to_datetime(lines.transaction_date)
    assert len(forecast) == 4 * len(lines[day < "2025-06-02"][["store_id", "item_id"]].drop_duplicates())
    usual = lines[(day >= "2025-04-07") & (day < "2025-06-02")].groupby(["store_id", "item_id"]).quantity.sum() / 8
    first = forecast[forecast.week_start == pd.Timestamp("2025-06-02").date()].set_index(["store_id", "item_id"])
    assert (first.usual_units - usual.reindex(first.index).fillna(0)).abs().max() < 1e-9
    week = lines[(day >= "2025-06-02") & (day < "2025-06-09")].groupby(["store_id", "item_id"]).quantity.sum()
    assert (first.actual_units == week.reindex(first.index).fillna(0)).all()


def test_later_sales_change_no_forecast(raw, forecast):
    late = F.col("transaction_date") >= "2025-06-02"
    fewer = raw.replace(transactions=raw.transactions.where(~late | (F.crc32("transaction_id") % 2 == 0)))
    again = units_forecast(fewer).toPandas().sort_values(KEY, ignore_index=True)
    assert (again.forecast_units - forecast.forecast_units).abs().max() < 1e-9
    assert again.actual_units.sum() < forecast.actual_units.sum()


def test_few_sales_and_none(spark):
    sales = Sales()
    sales.sale("S1", "2025-05-20", [("I1", 8, 1, False)])
    sales.sale("S1", "2025-06-03", [("I1", None, 1, False), ("I2", 1, 1, False)])
    got = units_forecast(tables(spark, [store("S1")], [product("I1"), product("I2")], sales)).collect()
    assert [(r.item_id, r.actual_units, r.usual_units) for r in got] == [("I1", 0, 1.0)] * 4
    assert all(0 <= r.forecast_units <= 1.01 for r in got)
    assert units_forecast(tables(spark)).count() == 0
