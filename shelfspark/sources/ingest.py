"""Publishing curated tables: raw ingest, the partitioned sales fact, figure exports.

Writes always replace what a previous run wrote at the same place, so a
rerun gives the same tables.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfspark.sources.schemas import RAW_SCHEMAS
from shelfspark.sources.tables import conform, read_retail_csv, table_path


def ingest_raw_tables(spark: SparkSession, source: str, target: str,
                      tables: tuple[str, ...] = tuple(RAW_SCHEMAS)) -> DataFrame:
    """Load the raw extracts with declared schemas and publish them unchanged under ``target``.

    Every table is checked for its required columns before anything is
    written, so a missing column fails the whole load with nothing
    published. Returns per table the rows read, rows written (read back)
    and distinct rows.
    """
    raw = {name: spark.read.parquet(table_path(source, name)) for name in tables}
    typed = {name: conform(df, RAW_SCHEMAS[name], name) for name, df in raw.items()}
    for name, df in typed.items():
        df.write.mode("overwrite").parquet(os.path.join(target, name))
    rows = []
    for name in tables:
        written = spark.read.schema(RAW_SCHEMAS[name]).parquet(os.path.join(target, name))
        rows.append(spark.range(1).select(
            F.lit(name).alias("table_name"),
            raw[name].agg(F.count(F.lit(1))).scalar().alias("rows_read"),
            written.agg(F.count(F.lit(1))).scalar().alias("rows_written"),
            typed[name].distinct().agg(F.count(F.lit(1))).scalar().alias("distinct_rows")))
    return reduce(DataFrame.unionByName, rows)


CSV_EXTRACTS = ("transactions", "transaction_items", "stores", "products", "vendor_master", "store_promotions")


def load_csv_extracts(spark: SparkSession, source: str, target: str,
                      tables: tuple[str, ...] = CSV_EXTRACTS) -> DataFrame:
    """Publish the CSV extracts under ``source`` as typed tables under ``target``, and profile what was loaded.

    Loading again replaces the tables. The profile has a row per table: rows, distinct rows, NULL
    fields, characters of text, the sum of its money column, and its earliest and latest date.
    """
    rows = []
    for name in tables:
        out = os.path.join(target, name)
        read_retail_csv(spark, source, name).write.mode("overwrite").parquet(out)
        df = spark.read.schema(RAW_SCHEMAS[name]).parquet(out)
        of = lambda kind: [F.col(f.name) for f in df.schema.fields if isinstance(f.dataType, kind)]
        total = lambda cols: reduce(lambda a, b: a + b, cols, F.lit(0).cast("long"))
        money, dates = of(T.DecimalType), of(T.DateType)
        edge = lambda pick, most: pick(most(*dates) if len(dates) > 1 else dates[0]) if dates else F.lit(None)
        rows.append(df.agg(
            F.lit(name).alias("table_name"), F.count("*").alias("row_count"),
            F.lit(df.distinct().agg(F.count("*")).scalar()).alias("distinct_rows"),
            F.coalesce(F.sum(total(c.isNull().cast("long") for c in of(T.DataType))), F.lit(0)).alias("null_values"),
            F.coalesce(F.sum(total(F.coalesce(F.char_length(c), F.lit(0)) for c in of(T.StringType))), F.lit(0))
            .alias("text_chars"),
            (F.sum(money[0]) if money else F.lit(None)).cast("decimal(18,2)").alias("money_total"),
            edge(F.min, F.least).cast("date").alias("first_date"), edge(F.max, F.greatest).cast("date").alias("last_date")))
    return reduce(DataFrame.unionByName, rows)


def write_fact(fact: DataFrame, path: str, date_col: str = "transaction_date",
               cluster: tuple[str, ...] = ("store_id", "item_id"), dealt: bool = False) -> None:
    """Write the fact partitioned by date, rows clustered by store and item in each file.

    Rows are dealt by date, and Spark splits dates that are too heavy for one task. Each task
    writes few date folders. Dealing by ranges instead would compute ``fact`` twice, once to
    find the ranges. Rows that are ``dealt`` by date already stay in their tasks. Only the date
    partitions present in ``fact`` are replaced (dynamic partition overwrite).
    """
    ((fact if dealt else fact.hint("rebalance", date_col))
     .sortWithinPartitions(date_col, *cluster)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(date_col).parquet(path))


def read_fact(spark: SparkSession, path: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def export_tables(spark: SparkSession, target: str,
                  figures: dict[str, tuple[str, Callable[[], DataFrame]]]) -> DataFrame:
    """Write each figure's table under ``target`` (replacing earlier exports) and report row counts.

    ``figures`` maps a dataset name to (source query name, DataFrame builder).
    """
    rows = []
    for figure, (query, build) in figures.items():
        out = os.path.join(target, figure)
        build().write.mode("overwrite").parquet(out)
        rows.append(spark.range(1).select(
            F.lit(figure).alias("figure"), F.lit(query).alias("source_query"),
            spark.read.parquet(out).agg(F.count(F.lit(1))).scalar().alias("rows")))
    return reduce(DataFrame.unionByName, rows)
