"""The store sale feed: landing, validation and preliminary intraday sales.

The feed carries one row per line of one version of a sale, with the
moment of sale (``event_ts``) and the moment the feed emitted it
(``ingest_ts``). Landing is append-only and untransformed; its file sink
and checkpoint make a restart resume without loss or duplicates.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfspark.functions.columns import MONEY, line_gmv
from shelfspark.sources.schemas import SALE_EVENTS

FEED_COLUMNS = [f.name for f in SALE_EVENTS.fields]
LANDING_TRIGGER = "30 minutes"
MAX_ON_TIME = "2 hours"
#: How long the state of preliminary sales remembers a line; counted records are at most two hours late.
STATE_KEPT = "1 day"


def read_feed_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed as a stream with the declared schema, files picked up in arrival order.

    ``source`` is a folder of feed files, or one file (read through its
    folder with a file-name filter).
    """
    reader = spark.readStream.schema(SALE_EVENTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if os.path.isfile(source):
        reader = reader.option("pathGlobFilter", os.path.basename(source))
        source = os.path.dirname(source)
    return reader.parquet(source)


def _trigger(writer, drain: bool):
    return writer.trigger(availableNow=True) if drain else writer.trigger(processingTime=LANDING_TRIGGER)


def land_raw(stream: DataFrame, landing: str, checkpoint: str, drain: bool = False) -> StreamingQuery:
    """Append every feed record unchanged to the landing table.

    ``drain=True`` processes what is available and stops (tests, catch-up);
    otherwise the query triggers every 30 minutes.
    """
    writer = (stream.select(*FEED_COLUMNS).writeStream.format("parquet")
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return _trigger(writer, drain).start(landing)


def read_landing(spark: SparkSession, landing: str) -> DataFrame:
    return spark.read.schema(SALE_EVENTS).parquet(landing)


VALID_STATUSES = ("COMPLETED", "RETURNED")
REQUIRED = ("transaction_item_id", "transaction_id", "version", "store_id", "status", "transaction_date",
            "item_id", "quantity", "unit_price", "event_ts", "ingest_ts")


def validation_reason(store_known: F.Column, item_known: F.Column) -> F.Column:
    """First failing sale rule of a record, NULL when all hold."""
    missing = F.lit(False)
    for c in REQUIRED:
        missing = missing | F.col(c).isNull()
    return (F.when(missing, F.lit("MISSING_FIELD"))
            .when(~store_known, F.lit("UNKNOWN_STORE"))
            .when(~item_known, F.lit("UNKNOWN_ITEM"))
            .when(~F.col("status").isin(*VALID_STATUSES), F.lit("BAD_STATUS"))
            .when(F.col("quantity") <= 0, F.lit("BAD_QUANTITY"))
            .when(F.col("unit_price") < 0, F.lit("BAD_PRICE"))
            .when(F.col("version") < 1, F.lit("BAD_VERSION"))
            .when(F.col("ingest_ts") < F.col("event_ts"), F.lit("BAD_TIME")))


def validate_records(records: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """Every distinct record with ``valid`` and the first failing rule as ``reason``."""
    s = stores.select(F.col("store_id").alias("_s")).distinct().withColumn("_store_ok", F.lit(True))
    p = products.select(F.col("item_id").alias("_i")).distinct().withColumn("_item_ok", F.lit(True))
    checked = (records.distinct()
               .join(s, F.col("store_id") == F.col("_s"), "left")
               .join(p, F.col("item_id") == F.col("_i"), "left"))
    reason = validation_reason(F.col("_store_ok").isNotNull(), F.col("_item_ok").isNotNull())
    return (checked.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())
            .drop("_s", "_i", "_store_ok", "_item_ok"))


def split_valid(checked: DataFrame, quarantine: str | None = None) -> DataFrame:
    """Valid records; invalid ones are written to ``quarantine`` with their reason (replacing it)."""
    if quarantine is not None:
        checked.where(~F.col("valid")).write.mode("overwrite").parquet(quarantine)
    return checked.where(F.col("valid")).select(*FEED_COLUMNS)


def on_time_first_versions(records: DataFrame) -> DataFrame:
    """Records that count for preliminary sales: version 1, completed, at most 2 hours late."""
    late = F.col("ingest_ts") - F.col("event_ts")
    return (records.where((F.col("version") == 1) & (F.col("status") == "COMPLETED")
                          & (late <= F.expr(f"INTERVAL {MAX_ON_TIME}")))
            .select(*FEED_COLUMNS))


def preliminary_sales_stream(stream: DataFrame, root: str, checkpoint: str, drain: bool = False) -> StreamingQuery:
    """Maintain the preliminary store-day figures as feed records arrive, without reading earlier ones again.

    The stream's state store remembers the ids of lines and sales until the watermark has passed
    them, so each counts once however often it is sent. A micro-batch writes what it adds to each
    store and day under its batch id (a replayed batch overwrites itself). The preliminary table
    never shares a path with certified figures.
    """
    what = F.explode(F.array(*(F.struct(F.lit(kind).alias("kind"), F.col(key).alias("id"))
                               for kind, key in (("line", "transaction_item_id"), ("sale", "transaction_id"))))).alias("what")
    first = (on_time_first_versions(stream).withWatermark("event_ts", STATE_KEPT)
             .select("store_id", "transaction_date", "event_ts", line_gmv().alias("value"), what)
             .select("store_id", "transaction_date", "event_ts", "value", "what.*")
             .dropDuplicatesWithinWatermark(["store_id", "transaction_date", "kind", "id"]))

    def add(batch: DataFrame, batch_id: int) -> None:
        line = F.col("kind") == "line"
        (batch.groupBy("store_id", "transaction_date")
         .agg(F.coalesce(F.sum(F.when(line, F.col("value"))), F.lit(0)).cast(MONEY).alias("gmv"),
              F.count_if(~line).alias("transactions"), F.count_if(line).alias("lines"))
         .write.mode("overwrite").parquet(os.path.join(root, "additions", f"batch_id={batch_id}")))

    writer = first.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint)
    return _trigger(writer, drain).start()


def read_preliminary(spark: SparkSession, root: str) -> DataFrame:
    """Store-day GMV, transactions and lines so far, labelled PRELIMINARY."""
    return (spark.read.parquet(os.path.join(root, "additions")).groupBy("store_id", "transaction_date")
            .agg(F.sum("gmv").cast(MONEY).alias("gmv"), F.sum("transactions").alias("transactions"),
                 F.sum("lines").alias("lines"))
            .withColumn("label", F.lit("PRELIMINARY")))


# Reference SQL (DuckDB) for tests.
VALIDATE_SALE_FEED_SQL = """
WITH e AS (SELECT DISTINCT * FROM sale_events),
r AS (SELECT e.*,
        CASE WHEN transaction_item_id IS NULL OR transaction_id IS NULL OR version IS NULL OR store_id IS NULL
                  OR status IS NULL OR transaction_date IS NULL OR item_id IS NULL OR quantity IS NULL
                  OR unit_price IS NULL OR event_ts IS NULL OR ingest_ts IS NULL THEN 'MISSING_FIELD'
             WHEN store_id NOT IN (SELECT store_id FROM stores WHERE store_id IS NOT NULL) THEN 'UNKNOWN_STORE'
             WHEN item_id NOT IN (SELECT item_id FROM products WHERE item_id IS NOT NULL) THEN 'UNKNOWN_ITEM'
             WHEN status NOT IN ('COMPLETED', 'RETURNED') THEN 'BAD_STATUS'
             WHEN quantity <= 0 THEN 'BAD_QUANTITY'
             WHEN unit_price < 0 THEN 'BAD_PRICE'
             WHEN version < 1 THEN 'BAD_VERSION'
             WHEN ingest_ts < event_ts THEN 'BAD_TIME' END AS reason
      FROM e)
SELECT transaction_item_id, version, ingest_ts, reason IS NULL AS valid, reason FROM r
"""

PRELIMINARY_SALES_SQL = """
WITH e AS (SELECT DISTINCT * FROM sale_events
           WHERE version = 1 AND status = 'COMPLETED' AND ingest_ts - event_ts <= INTERVAL 2 HOUR)
SELECT store_id, transaction_date, CAST(COALESCE(SUM(quantity * unit_price), 0) AS DECIMAL(18,2)) AS gmv,
       COUNT(DISTINCT transaction_id) AS transactions, COUNT(DISTINCT transaction_item_id) AS lines,
       'PRELIMINARY' AS label
FROM e GROUP BY store_id, transaction_date
"""
