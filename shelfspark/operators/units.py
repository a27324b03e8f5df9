"""Weekly units of each store and item, forecast from earlier sales."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.operators.basis import COMPLETED, known_lines
from shelfspark.session import saved
from shelfspark.sources.tables import Tables

FIRST_WEEK, WEEKS = dt.date(2025, 6, 2), 4
RECENT, LONG = 8, 52
SIGNALS = ("usual", "yearly", "shared")
#: So many earlier periods of WEEKS weeks teach the weights of the signals.
LESSONS = 6


def unit_signals(t: Tables, starts: list[dt.date], weeks: int = WEEKS) -> DataFrame:
    """What was known of each store-item pair before each of ``starts``, and the units ``sold`` in each week from then on.

    In units a week, usual is the pair's mean of the last eight weeks, and yearly that of the last year. Shared is what the
    pair would sell if the item had the same share of sales in every store. The lines are read once for all starts.
    """
    day = F.col("transaction_date")

    def units(begin: dt.date, end: dt.date):
        return F.coalesce(F.sum(F.when((day >= F.lit(begin)) & (day < F.lit(end)), F.col("quantity"))), F.lit(0))

    back = lambda start, n: units(start - dt.timedelta(weeks=n), start) / n
    week = lambda start, n: units(start + dt.timedelta(weeks=n), start + dt.timedelta(weeks=n + 1))
    pairs = known_lines(t, COMPLETED).groupBy("store_id", "item_id").agg(F.array(*[F.struct(
        F.lit(s).alias("start"), back(s, RECENT).alias("usual"), back(s, LONG).alias("yearly"),
        F.array(*[week(s, n) for n in range(weeks)]).alias("sold"), (F.min(day) < F.lit(s)).alias("known"))
        for s in starts]).alias("at"))
    pairs = pairs.select("store_id", "item_id", F.inline("at")).where("known").drop("known")
    stores = pairs.groupBy("start", "store_id").agg(F.sum("usual").alias("store_units"))
    items = pairs.groupBy("start", "item_id").agg(F.sum("usual").alias("item_units"))
    every = stores.groupBy("start").agg(F.sum("store_units").alias("all_units"))
    shared = F.coalesce(F.try_divide(F.col("store_units") * F.col("item_units"), F.col("all_units")), F.lit(0.0))
    return (pairs.join(stores, ["start", "store_id"]).join(items, ["start", "item_id"]).join(every, "start")
            .select("start", "store_id", "item_id", "usual", "yearly", shared.alias("shared"), "sold"))


def signal_weights(known: DataFrame) -> np.ndarray:
    """Least-squares weights of SIGNALS for the units sold in a week.

    Only sums of products leave the executors. With few sales, the weights stay near those of the usual units.
    """
    sold = F.aggregate("sold", F.lit(0).cast("long"), lambda a, b: a + b) / F.size("sold")
    row = known.withColumn("mean", sold).agg(*[F.coalesce(F.sum(F.col(a) * F.col(b)), F.lit(0.0))
                                               for a in SIGNALS for b in (*SIGNALS, "mean")]).first()
    sums = np.array(row, float).reshape(len(SIGNALS), -1)
    return np.linalg.solve(np.eye(len(SIGNALS)) + sums[:, :-1], np.eye(len(SIGNALS))[0] + sums[:, -1])


def units_forecast(t: Tables, start: dt.date = FIRST_WEEK, weeks: int = WEEKS, lessons: int = LESSONS) -> DataFrame:
    """Expected units of every pair that sold before ``start``, for each of the ``weeks`` from then on, beside the real ones."""
    earlier = [start - dt.timedelta(weeks=weeks * k) for k in range(1, lessons + 1)]
    signals = saved(unit_signals(t, [start, *earlier], weeks), "unit-signals")
    now = F.col("start") == F.lit(start)
    weights = signal_weights(signals.where(~now))
    forecast = F.greatest(sum(F.col(c) * float(w) for c, w in zip(SIGNALS, weights)), F.lit(0.0))
    return signals.where(now).select(
        "store_id", "item_id", F.posexplode("sold").alias("week", "actual_units"), F.col("usual").alias("usual_units"),
        forecast.alias("forecast_units")).select(
        "store_id", "item_id", F.date_add(F.lit(start), F.col("week") * 7).alias("week_start"),
        F.col("actual_units").cast("long").alias("actual_units"), "usual_units", "forecast_units")
