"""Certifying closed days and the nightly feed job.

A day D closes at 02:30 UTC on D + 1 (two hours of allowed lateness plus
30 minutes). Certification is a batch read of the landing table with an
explicit ``as_of``, so records that land late still reach the day when
it is rebuilt, and nothing depends on a watermark.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfspark.functions.columns import MONEY, line_gmv, utc_timestamp
from shelfspark.session import saved
from shelfspark.sources.tables import Tables
from shelfspark.streaming import feed, merge
from shelfspark.streaming.line_table import SaleLineTable

CLOSE_GRACE_MINUTES = 150
#: A record may land so long after the feed emitted it.
LANDING_LAG = "2 hours"
CERTIFIED_SCHEMA = ("store_id string, transaction_date date, gmv decimal(18,2), completed_tx long, returned_tx long, "
                    "label string")


def landed_as_of(records: DataFrame, as_of: F.Column) -> DataFrame:
    """Records landed by ``as_of``, exact repeats once."""
    return records.where(F.col("ingest_ts") <= as_of).distinct()


def current_lines(records: DataFrame) -> DataFrame:
    """Lines of each transaction's highest landed version."""
    w = Window.partitionBy("transaction_id")
    return (records.withColumn("_top", F.max("version").over(w))
            .where(F.col("version") == F.col("_top")).drop("_top"))


def close_day(records: DataFrame, as_of: F.Column) -> DataFrame:
    """Certified store-day aggregates of every closed day with a landed record.

    The version that counts is the highest landed of any day, so a sale moved to
    another day leaves its old one, which stays in the result even if nothing else is there.
    """
    landed = landed_as_of(records, as_of)
    closed = merge.is_closed(F.col("transaction_date"), as_of, CLOSE_GRACE_MINUTES)
    days = landed.where(closed).select("store_id", "transaction_date").distinct()
    cur = days.join(current_lines(landed).where(closed), ["store_id", "transaction_date"], "left")
    done = F.col("status") == "COMPLETED"
    return (cur.groupBy("store_id", "transaction_date")
            .agg(F.coalesce(F.sum(F.when(done, line_gmv())), F.lit(0)).cast(MONEY).alias("gmv"),
                 F.count_distinct(F.when(done, F.col("transaction_id"))).alias("completed_tx"),
                 F.count_distinct(F.when(F.col("status") == "RETURNED", F.col("transaction_id"))).alias("returned_tx"))
            .withColumn("label", F.lit("CERTIFIED")))


def certify_days(records: DataFrame, root: str, as_of: str | dt.datetime) -> list[dt.date]:
    """Bring the certified table under ``root`` up to ``as_of`` and return the days that were rebuilt.

    Rebuilt are days that closed since the last run, and closed days that have, or had, a sale of
    which a record came in since. The files of all other days stay as they are. The table equals
    ``close_day`` over all records.
    """
    spark, done = records.sparkSession, os.path.join(root, "runs")
    try:
        since = spark.read.schema("as_of timestamp").parquet(done).agg(F.unix_micros(F.max("as_of"))).first()[0]
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        since = None
    now = utc_timestamp(as_of)
    landed, day = records.where(F.col("ingest_ts") <= now), F.col("transaction_date")  # close_day removes repeats
    changed = landed.where(merge.is_closed(day, now, CLOSE_GRACE_MINUTES))
    if since is not None:
        last = F.timestamp_micros(F.lit(since))
        late = landed.where(F.col("ingest_ts") > last - F.expr(f"INTERVAL {LANDING_LAG}")).select("transaction_id").distinct()
        changed = (changed.join(late, "transaction_id", "left_semi").select(day)
                   .union(changed.where(~merge.is_closed(day, last, CLOSE_GRACE_MINUTES)).select(day)))
    days = sorted(r[0] for r in changed.select(day).distinct().collect())
    if days:
        sales = landed.where(day.isin(days)).select("transaction_id").distinct()
        (close_day(landed.join(sales, "transaction_id", "left_semi"), now).where(day.isin(days))
         .repartition("transaction_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("transaction_date").parquet(os.path.join(root, "days")))
    spark.range(1).select(now.alias("as_of")).write.mode("append").parquet(done)
    return days


def read_certified(spark: SparkSession, root: str) -> DataFrame:
    """The certified store-day aggregates under ``root``."""
    return spark.read.schema(CERTIFIED_SCHEMA).parquet(os.path.join(root, "days")).select(
        *(c.split()[0] for c in CERTIFIED_SCHEMA.split(", ")))


def nightly_feed_refresh(spark: SparkSession, t: Tables, source: str, root: str,
                         as_of: str | dt.datetime = "2025-08-05 00:00:00") -> DataFrame:
    """The nightly job over the feed folder ``source``; side tables live under ``root``.

    1. land new feed records (append-only, checkpointed);
    2. validate landed records and quarantine the invalid ones;
    3. merge valid records into the stored sale-line table, which skips what it holds;
    4. certify the days that closed or changed since the last night;
    5. save high-water marks after the merge write;
    6. write the silent-store report.
    Every step replaces its own output, so a rerun or a restart after a stop
    gives the same tables and rows.
    """
    ts = utc_timestamp(as_of)
    landing = os.path.join(root, "landing")
    land = feed.land_raw(feed.read_feed_stream(spark, source), landing,
                         os.path.join(root, "_checkpoints", "landing"), drain=True)
    land.awaitTermination()
    landed = landed_as_of(feed.read_landing(spark, landing), ts)
    checked = saved(feed.validate_records(landed, t.stores, t.products), "checked-records")
    valid = feed.split_valid(checked, os.path.join(root, "quarantine"))
    table = SaleLineTable.open(spark, os.path.join(root, "sale_lines"), t)
    table.merge(f"as of {as_of}", valid, t)
    merged = table.lines()
    merge.high_water_marks(merged).write.mode("overwrite").parquet(os.path.join(root, "marks"))
    merge.silent_stores(t.stores, merged, ts).write.mode("overwrite").parquet(os.path.join(root, "silent_stores"))
    certify_days(valid, os.path.join(root, "certified"), as_of)
    return read_certified(spark, os.path.join(root, "certified"))


# Reference SQL (DuckDB) for tests: days closed by 2025-08-05 00:00 UTC.
CLOSE_DAY_SQL = """
WITH e AS (SELECT DISTINCT * FROM sale_events WHERE ingest_ts <= TIMESTAMP '2025-08-05 00:00:00'),
top AS (SELECT transaction_id, MAX(version) AS v FROM e GROUP BY transaction_id),
cur AS (SELECT e.* FROM e JOIN top ON top.transaction_id = e.transaction_id AND e.version = top.v),
days AS (SELECT DISTINCT store_id, transaction_date FROM e
         WHERE transaction_date + INTERVAL 1 DAY + INTERVAL 150 MINUTE <= TIMESTAMP '2025-08-05 00:00:00')
SELECT d.store_id, d.transaction_date,
       CAST(COALESCE(SUM(CASE WHEN c.status = 'COMPLETED' THEN c.quantity * c.unit_price END), 0) AS DECIMAL(18,2))
         AS gmv,
       COUNT(DISTINCT CASE WHEN c.status = 'COMPLETED' THEN c.transaction_id END) AS completed_tx,
       COUNT(DISTINCT CASE WHEN c.status = 'RETURNED' THEN c.transaction_id END) AS returned_tx,
       'CERTIFIED' AS label
FROM days d LEFT JOIN cur c ON c.store_id = d.store_id AND c.transaction_date = d.transaction_date
GROUP BY d.store_id, d.transaction_date
"""
