"""Reading the raw extracts.

``load_tables`` returns a lazy bundle: nothing is read until an operator
triggers an action, and Catalyst prunes every scan to the columns and
rows the final plan needs.
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfspark.sources.schemas import RAW_SCHEMAS


class MissingColumnsError(ValueError):
    """A raw extract lacks columns its declared schema requires."""


def table_path(path: str, name: str) -> str:
    """Location of table ``name`` under ``path``: ``name.parquet`` if it exists, else ``name``."""
    candidate = os.path.join(path, f"{name}.parquet")
    if "://" in path or os.path.exists(candidate):
        return candidate
    return os.path.join(path, name)


def conform(df: DataFrame, schema: T.StructType, name: str = "table") -> DataFrame:
    """Check that ``df`` has every column of ``schema`` and cast to the declared types.

    Extra columns are dropped; missing ones raise ``MissingColumnsError``.
    """
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise MissingColumnsError(f"{name} lacks required columns: {', '.join(missing)}")
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one raw Parquet table and conform it to its declared schema."""
    df = spark.read.parquet(table_path(path, name))
    return conform(df, RAW_SCHEMAS[name], name)


def read_retail_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one headed CSV extract with its declared schema (all columns nullable).

    An empty field is NULL and a quoted empty one is empty text. Quotes are doubled inside quoted
    text, which may hold line breaks; blanks and line breaks are kept as they are. One task
    reads a file, so large extracts come as folders of files.
    """
    return (spark.read.schema(RAW_SCHEMAS[name])
            .options(header=True, mode="FAILFAST", multiLine=True, lineSep="\n", escape='"', nullValue="\0",
                     dateFormat="yyyy-MM-dd", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
            .csv(os.path.join(path, f"{name}.csv")))


class Tables:
    """The eight raw tables of the chain, each a lazy DataFrame.

    A table is resolved on first access, so a query touching two tables
    never lists the files of the other six.
    """

    stores: DataFrame
    products: DataFrame
    vendor_master: DataFrame
    store_promotions: DataFrame
    cost_changes: DataFrame
    transactions: DataFrame
    transaction_items: DataFrame
    sale_events: DataFrame

    def __init__(self, spark: SparkSession | None = None, path: str | None = None,
                 **frames: DataFrame):
        self._spark = spark
        self._path = path
        self._frames: dict[str, DataFrame] = dict(frames)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in RAW_SCHEMAS:
            raise AttributeError(name)
        frames = self.__dict__["_frames"]
        if name not in frames:
            if self._spark is None:
                raise AttributeError(f"table {name} was not supplied")
            frames[name] = read_table(self._spark, self._path, name)
        return frames[name]

    @cached_property
    def line_count(self) -> int:
        """Number of raw sale lines, copies included; Parquet files tell it without being read."""
        return self.transaction_items.count()

    @property
    def stored_lines(self) -> DataFrame | None:
        """Sale lines with their headers from a stored table, if reports are to read that one."""
        return self._frames.get("stored_lines")

    @property
    def store_days(self) -> DataFrame | None:
        """Stored measures of each store and day, if several reports are to share them."""
        return self._frames.get("store_days")

    def replace(self, **frames: DataFrame) -> "Tables":
        """A copy of the bundle with some tables swapped."""
        out = Tables(self._spark, self._path, **self._frames)
        out._frames.update(frames)
        return out


def load_tables(spark: SparkSession, path: str) -> Tables:
    """Bundle of the raw tables stored under ``path`` (one Parquet dataset each)."""
    return Tables(spark, path)


def tables_from_frames(**frames: DataFrame) -> Tables:
    """Bundle built from DataFrames already in hand, conformed to the declared schemas."""
    return Tables(**{k: conform(v, RAW_SCHEMAS[k], k) for k, v in frames.items()})
