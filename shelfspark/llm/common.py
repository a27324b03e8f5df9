"""Helpers shared by the corpus operators: table access, free column names, files in any store."""

from __future__ import annotations

import os
import tempfile
import zipfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of a folder of Parquet tables."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to the TOKENIZER_DIR variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def free_name(df: DataFrame, base: str) -> str:
    """``base``, with underscores added until no column of ``df`` has that name (in any case)."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def documents_of(docs: DataFrame, *columns: str) -> DataFrame:
    """Only the named columns, so that others in ``docs`` can neither clash nor be read."""
    return docs.select(*(docs[f"`{c}`"] for c in columns))


def crc32_of_id(column) -> F.Column:
    """Unsigned crc32 of an id written as decimal text."""
    return F.crc32(F.col(column).cast("string") if isinstance(column, str) else column.cast("string"))


_SHIPPED: set[str] = set()
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def _ship(df: DataFrame) -> None:
    """Sends this library to the workers, once, so that they need not have it installed.

    Arrow batches on the way to them hold 8 MB, unless the session sets another size:
    an executor keeps a few for each task, outside its heap.
    """
    if BATCH_BYTES not in df.sparkSession.conf.getAll:
        df.sparkSession.conf.set(BATCH_BYTES, "8m")
    context = df.sparkSession.sparkContext
    if context.applicationId not in _SHIPPED:
        package = Path(__file__).resolve().parents[1]
        archive = Path(tempfile.mkdtemp(prefix=f"{package.name}-")) / f"{package.name}.zip"
        with zipfile.ZipFile(archive, "w") as z:
            for source in sorted(package.rglob("*.py")):
                z.write(source, source.relative_to(package.parent))
        context.addPyFile(str(archive))
        _SHIPPED.add(context.applicationId)


def map_arrow(df: DataFrame, function, schema: str) -> DataFrame:
    """``df.mapInArrow`` with this library at hand in the workers."""
    _ship(df)
    return df.mapInArrow(function, schema)


def map_groups(df: DataFrame, keys: list[str], function, schema: str) -> DataFrame:
    """``df.groupBy(*keys).applyInArrow`` with this library at hand in the workers."""
    _ship(df)
    return df.groupBy(*keys).applyInArrow(function, schema)
