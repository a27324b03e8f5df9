"""Feed versions merged into sale lines as one plan, high-water marks and incremental extracts.

``upsert_transactions`` gives the merged lines without storing them, for reports as of a moment.
The stored table that the feed is merged into is in ``line_table``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.functions.columns import line_gmv, utc_instant
from shelfspark.operators.basis import distinct_lines, headers
from shelfspark.sources.tables import Tables

LINE_COLUMNS = ["transaction_item_id", "transaction_id", "version", "store_id", "transaction_date", "status",
                "item_id", "quantity", "unit_price"]


def history_lines(t: Tables) -> DataFrame:
    """Distinct history lines with their header, as version 0."""
    return (distinct_lines(t).join(headers(t), "transaction_id")
            .select("transaction_item_id", "transaction_id", F.lit(0).cast("long").alias("version"), "store_id",
                    "transaction_date", "status", "item_id", "quantity", "unit_price"))


def latest_versions(records: DataFrame) -> DataFrame:
    """Lines of the highest version of each transaction in the feed records (exact repeats once)."""
    r = records.select(*LINE_COLUMNS).distinct()
    top = r.groupBy("transaction_id").agg(F.max("version").alias("version"))
    return r.join(top, ["transaction_id", "version"]).select(*LINE_COLUMNS)


def upsert_transactions(target: DataFrame, records: DataFrame) -> DataFrame:
    """Target lines with each transaction in ``records`` replaced whole by its highest version.

    Applying the same records twice, or in any split, gives the same table.
    """
    latest = latest_versions(records)
    replaced = latest.select("transaction_id").distinct()
    kept = target.select(*LINE_COLUMNS).join(replaced, "transaction_id", "left_anti")
    return kept.unionByName(latest).select(*LINE_COLUMNS, line_gmv().alias("line_gmv"))


def high_water_marks(lines: DataFrame) -> DataFrame:
    """Latest line date per store, any status."""
    return lines.groupBy("store_id").agg(F.max("transaction_date").alias("last_date"))


def incremental_extract(records: DataFrame, marks: DataFrame, lookback_days: int = 0) -> DataFrame:
    """Feed records at or after their store's mark minus ``lookback_days``; all records of unmarked stores.

    The marks hold one row per store, a bound set by the store count.
    """
    m = marks.select("store_id", F.col("last_date").alias("_mark"))
    keep = F.col("_mark").isNull() | (F.col("transaction_date") >= F.date_sub("_mark", lookback_days))
    return (records.join(m, "store_id", "left").where(keep)
            .select("transaction_item_id", "transaction_id", "version", "store_id", "transaction_date", "status",
                    "item_id", "quantity", "unit_price", "event_ts", "ingest_ts"))


def last_closed_day(as_of: F.Column, grace_minutes: int = 150) -> F.Column:
    """Latest day D whose close (D + 1 day + grace) is at or before ``as_of``."""
    shifted = as_of - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(grace_minutes), F.lit(0))
    utc_day = F.date_from_unix_date(F.floor(F.unix_seconds(shifted) / 86400).cast("int"))
    return F.date_sub(utc_day, 1)


def is_closed(day: F.Column, as_of: F.Column, grace_minutes: int = 150) -> F.Column:
    return utc_instant(F.date_add(day, 1), 0, grace_minutes) <= as_of


def silent_stores(stores: DataFrame, lines: DataFrame, as_of: F.Column) -> DataFrame:
    """Stores with no line on the last closed day, with their last reported date and lag."""
    closed = last_closed_day(as_of)
    per_store = lines.groupBy("store_id").agg(
        F.max("transaction_date").alias("last_date"),
        F.max(F.when(F.col("transaction_date") == closed, True)).alias("_reported"))
    return (stores.select("store_id").distinct().join(per_store, "store_id", "left")
            .where(F.col("_reported").isNull())
            .select("store_id", closed.alias("closed_day"), "last_date",
                    F.datediff(closed, F.col("last_date")).cast("int").alias("lag_days")))


# Reference SQL (DuckDB) for tests.
def upsert_sql(feed_filter: str = "") -> str:
    """Sale lines after merging the feed records passing ``feed_filter`` (a WHERE clause) into the history."""
    return f"""
WITH h AS (SELECT DISTINCT * FROM transactions), l AS (SELECT DISTINCT * FROM transaction_items),
tgt AS (SELECT l.transaction_item_id, l.transaction_id, CAST(0 AS BIGINT) AS version, h.store_id, h.transaction_date,
               h.status, l.item_id, l.quantity, l.unit_price
        FROM l JOIN h ON h.transaction_id = l.transaction_id),
e AS (SELECT DISTINCT transaction_item_id, transaction_id, version, store_id, transaction_date, status, item_id,
                      quantity, unit_price FROM sale_events {feed_filter}),
top AS (SELECT transaction_id, MAX(version) AS v FROM e GROUP BY transaction_id),
fresh AS (SELECT e.* FROM e JOIN top ON top.transaction_id = e.transaction_id AND e.version = top.v),
kept AS (SELECT * FROM tgt WHERE transaction_id NOT IN (SELECT transaction_id FROM top)),
u AS (SELECT * FROM kept UNION ALL SELECT * FROM fresh)
SELECT *, CAST(quantity * unit_price AS DECIMAL(18,2)) AS line_gmv FROM u
"""


UPSERT_TRANSACTIONS_SQL = upsert_sql()

HIGH_WATER_MARKS_SQL = "WITH u AS (" + UPSERT_TRANSACTIONS_SQL + """)
SELECT store_id, MAX(transaction_date) AS last_date FROM u GROUP BY store_id
"""

INCREMENTAL_EXTRACT_SQL = """
WITH m AS (SELECT store_id, MAX(transaction_date) AS mark FROM transactions GROUP BY store_id)
SELECT e.transaction_item_id, e.transaction_id, e.version, e.store_id, e.transaction_date, e.status, e.item_id,
       e.quantity, e.unit_price, e.event_ts, e.ingest_ts
FROM sale_events e LEFT JOIN m ON m.store_id = e.store_id
WHERE m.mark IS NULL OR e.transaction_date >= m.mark
"""

# Stores silent on the last day closed by 2025-08-01 03:00 UTC (closing at 02:30 the next day).
SILENT_STORES_SQL = "WITH u AS (" + upsert_sql("WHERE ingest_ts <= TIMESTAMP '2025-08-01 03:00:00'") + """),
cd AS (SELECT CAST(TIMESTAMP '2025-08-01 03:00:00' - INTERVAL 150 MINUTE - INTERVAL 1 DAY AS DATE) AS closed_day),
st AS (SELECT DISTINCT store_id FROM stores),
per AS (SELECT store_id, MAX(transaction_date) AS last_date,
               MAX(CASE WHEN transaction_date = (SELECT closed_day FROM cd) THEN 1 ELSE 0 END) AS hit
        FROM u GROUP BY store_id)
SELECT st.store_id, (SELECT closed_day FROM cd) AS closed_day, per.last_date,
       CAST((SELECT closed_day FROM cd) - per.last_date AS INTEGER) AS lag_days
FROM st LEFT JOIN per ON per.store_id = st.store_id
WHERE COALESCE(per.hit, 0) = 0
"""
