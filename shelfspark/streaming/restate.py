"""What the feed's late versions and the choice of day change in figures already reported."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.functions.columns import MONEY, line_gmv, month_start
from shelfspark.operators.basis import COMPLETED, headers, with_cost_at_sale
from shelfspark.sources.tables import Tables
from shelfspark.streaming.merge import history_lines, latest_versions


def _sum(value, condition=True):
    return F.coalesce(F.sum(F.when(condition, value)), F.lit(0)).cast(MONEY)


def restate_closed_months(t: Tables) -> DataFrame:
    """GMV, cost and margin of each store month before and after the feed is merged.

    A sale keeps the unit cost of the date it was first loaded with, whatever later versions say.
    """
    fed = t.sale_events.groupBy("transaction_id").agg(F.min_by("transaction_date", "version").alias("fed_date"))
    known = headers(t).select("transaction_id", F.col("transaction_date").alias("known_date"))
    fed = fed.join(known, "transaction_id", "left").select(
        "transaction_id", F.coalesce("known_date", "fed_date").alias("first_date"))
    columns = ["store_id", "transaction_date", "item_id", "quantity", line_gmv().alias("gmv")]
    old = history_lines(t).where(F.col("status") == COMPLETED).join(fed, "transaction_id", "left").select(
        *columns, F.coalesce("first_date", "transaction_date").alias("first_date"), F.lit(True).alias("before"),
        F.col("first_date").isNull().alias("after"))
    new = latest_versions(t.sale_events).where(F.col("status") == COMPLETED).join(fed, "transaction_id").select(
        *columns, "first_date", F.lit(False).alias("before"), F.lit(True).alias("after"))
    lines = with_cost_at_sale(old.union(new), t, "first_date")
    cost = line_gmv("quantity", "cost_at_sale")
    out = lines.groupBy("store_id", month_start("transaction_date").alias("month_start")).agg(
        _sum(F.col("gmv"), F.col("before")).alias("gmv_before"), _sum(F.col("gmv"), F.col("after")).alias("gmv_after"),
        _sum(cost, F.col("before")).alias("cost_before"), _sum(cost, F.col("after")).alias("cost_after"))
    return out.select("store_id", "month_start", "gmv_before", "gmv_after", "cost_before", "cost_after",
                      (F.col("gmv_before") - F.col("cost_before")).cast(MONEY).alias("margin_before"),
                      (F.col("gmv_after") - F.col("cost_after")).cast(MONEY).alias("margin_after"))


def gmv_day_boundary(records: DataFrame, utc_ahead_hours: int = 6) -> DataFrame:
    """Store-day GMV by the store's local day and by the UTC day, with what moves between days.

    ``event_ts`` shows the store's local time; UTC is ``utc_ahead_hours`` later.
    """
    lines = records.select("transaction_id", "version", "transaction_item_id", "store_id", "status", "item_id",
                           "quantity", "unit_price", "event_ts").distinct()
    top = lines.groupBy("transaction_id").agg(F.max("version").alias("version"))
    day = lambda hours: F.date_from_unix_date(
        F.floor((F.unix_seconds("event_ts") + hours * 3600) / 86400).cast("int"))
    sales = (lines.join(top, ["transaction_id", "version"]).where(F.col("status") == COMPLETED)
             .groupBy("store_id", day(0).alias("local"), day(utc_ahead_hours).alias("utc"))
             .agg(F.sum(line_gmv()).alias("value")).where("local is not null"))
    side = F.explode(F.create_map(F.lit("local"), F.col("local"), F.lit("utc"), F.col("utc")))
    both = sales.select("store_id", "value", (F.col("local") != F.col("utc")).alias("moved"),
                        side.alias("by", "business_date"))
    local, utc = F.col("by") == "local", F.col("by") == "utc"
    return both.groupBy("store_id", "business_date").agg(
        _sum(F.col("value"), local).alias("gmv_local"), _sum(F.col("value"), utc).alias("gmv_utc"),
        _sum(F.col("value"), local & F.col("moved")).alias("moved_out"),
        _sum(F.col("value"), utc & F.col("moved")).alias("moved_in"))


GMV_DAY_BOUNDARY_SQL = """
WITH e AS (SELECT DISTINCT transaction_id, version, transaction_item_id, store_id, status, quantity * unit_price AS v,
                           event_ts::TIMESTAMP AS ts FROM sale_events),
c AS (SELECT * FROM e WHERE status = 'COMPLETED'
      AND version = (SELECT MAX(version) FROM sale_events x WHERE x.transaction_id = e.transaction_id)),
d AS (SELECT store_id, COALESCE(v, 0) AS v, ts::DATE AS l, (ts + INTERVAL 6 HOUR)::DATE AS u FROM c),
b AS (SELECT store_id, l AS business_date, v AS a, 0 AS b, IF(l <> u, v, 0) AS o, 0 AS i FROM d
      UNION ALL SELECT store_id, u, 0, v, 0, IF(l <> u, v, 0) FROM d)
SELECT store_id, business_date, SUM(a) AS gmv_local, SUM(b) AS gmv_utc, SUM(o) AS moved_out, SUM(i) AS moved_in
FROM b GROUP BY store_id, business_date
"""
