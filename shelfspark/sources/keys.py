"""Stored surrogate keys: ids get consecutive numbers when they first appear, and keep them.

A hash of an id can clash with another's, and a number given anew on each load changes when ids are added. Here, each load
adds numbers for new ids only. A load takes effect with one small file in the table's log, so one that stops
halfway changes nothing and can simply run again.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

KEY_SCHEMA = "natural_key string, surrogate_key long, batch string"
LOG_SCHEMA = "batch string, written string, last_key long"
IN_PARTITION = (1 << 33) - 1


class KeyTable:
    """Keys of one dimension under ``root``, from 1 on; a single job at a time may add to it."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root.rstrip("/")
        try:
            log = spark.read.schema(LOG_SCHEMA).parquet(f"{self.root}/log").collect()
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            log = []
        self.written = {r.batch: r.written for r in log}
        self.last_key = max((r.last_key for r in log), default=0)

    def keys(self) -> DataFrame:
        """natural_key, surrogate_key, and the batch that brought the id."""
        if not self.written:
            return self.spark.createDataFrame([], KEY_SCHEMA)
        return self.spark.read.schema(KEY_SCHEMA).parquet(*(f"{self.root}/keys/{w}" for w in self.written.values()))

    def add(self, batch: str, rows: DataFrame, column: str) -> int:
        """Numbers the ids in ``column`` that have no key yet, in their order, and returns how many there were.

        Null ids get no key. A batch that is added already is skipped. The new ids are sorted over all tasks and stored with
        their place in their partition; the sizes of the partitions before it then give each id's number.
        """
        if batch in self.written:
            return 0
        token = uuid.uuid4().hex[:12]
        ids = rows.select(F.col(column).cast("string").alias("natural_key")).where("natural_key is not null").distinct()
        new = ids.join(self.keys().select("natural_key"), "natural_key", "left_anti").orderBy("natural_key")
        new.withColumn("place", F.monotonically_increasing_id()).write.parquet(f"{self.root}/sorted/{token}")
        placed = (self.spark.read.schema("natural_key string, place long").parquet(f"{self.root}/sorted/{token}")
                  .withColumn("part", F.shiftright("place", 33)))
        sizes = placed.groupBy("part").agg(F.count("*").alias("ids"))  # one row for each task of the sort
        before = F.coalesce(F.sum("ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        starts = sizes.select("part", (before + self.last_key + 1).alias("start"))
        (placed.join(F.broadcast(starts), "part")
         .select("natural_key", (F.col("start") + F.col("place").bitwiseAND(IN_PARTITION)).alias("surrogate_key"),
                 F.lit(batch).alias("batch")).write.parquet(f"{self.root}/keys/{token}"))
        added = placed.count()
        row = [(batch, token, self.last_key + added)]
        self.spark.createDataFrame(row, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.root}/log")
        self.written[batch], self.last_key = token, self.last_key + added
        return added


# Reference SQL (DuckDB): customers of the history in order of their ids, then those that only the feed brings.
CUSTOMER_KEYS_SQL = """
WITH c AS (SELECT customer_id, 'history' AS batch FROM transactions UNION ALL SELECT customer_id, 'feed' FROM sale_events),
f AS (SELECT customer_id, MAX(batch) AS batch FROM c WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT customer_id, ROW_NUMBER() OVER (ORDER BY batch DESC, customer_id) AS customer_key, batch FROM f
"""
