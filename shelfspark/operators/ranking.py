"""Global positions and running sums without a single-partition window.

A window with no ``partitionBy`` moves every row into one task. Instead:

1. Rows are dealt to value ranges in the wanted order. The bounds are sampled,
   as in any distributed sort, and cover all order columns, so rows that tie on
   the first one are split too. The result is checkpointed: ranges stay as they
   are if an executor is lost or a later step reads them twice.
2. An ordinary window numbers the rows of each range and sums their values.
3. The count and sum of each range (one row per range, whatever the size of the
   data) turn into offsets, which are broadcast back.

Values are summed as integer cents, so the running sum is exact for money. The
same offsets give the row count and the grand total, so callers that need shares
get them without another pass over the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.session import checkpoint_root


def global_running_sum(df: DataFrame, value: str, order: list[Column], ranges: int | None = None) -> DataFrame:
    """Add ``position`` (1-based, in ``order``), ``running_cents`` (sum of ``value`` through it),
    ``total_rows`` and ``total_cents`` (count and sum over all rows).

    ``value`` is a decimal money column, null counts as 0; ``order`` must be a total order
    (end it with a unique key) so positions are deterministic. ``ranges`` is the number of
    value ranges, by default that of shuffle partitions.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    ranges = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = (df.withColumn("_cents", (F.coalesce(F.col(value), F.lit(0)) * 100).cast("long"))
             .repartitionByRange(ranges, *order).withColumn("_range", F.spark_partition_id()).checkpoint())
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    sums = dealt.groupBy("_range").agg(F.count("*").alias("_n"), F.sum("_cents").alias("_s"))
    offsets = sums.select(
        "_range",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_rows_before"),
        F.coalesce(F.sum("_s").over(before), F.lit(0)).alias("_cents_before"),
        F.sum("_n").over(every).alias("total_rows"), F.sum("_s").over(every).alias("total_cents"))
    within = Window.partitionBy("_range").orderBy(*order)
    through = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (dealt.withColumns({"position": F.row_number().over(within).cast("long"),
                               "running_cents": F.sum("_cents").over(through)})
            .join(F.broadcast(offsets), "_range")
            .withColumns({"position": F.col("position") + F.col("_rows_before"),
                          "running_cents": F.col("running_cents") + F.col("_cents_before")})
            .drop("_range", "_cents", "_rows_before", "_cents_before"))
