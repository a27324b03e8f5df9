"""The stored sale-line table: partitioned by sale date, kept current by merging the feed.

Each merge writes the days that it changes to a new folder, and then adds one small file to
the table's log. The log says which folder holds each day, and which batches are merged. So

* a merge that stops halfway leaves the table as it was, and can simply run again;
* a batch that comes again is skipped, and records that come again change nothing;
* files of days that a batch does not touch stay as they are;
* readers see the table before or after a merge. Replaced folders stay until someone deletes them.

A line keeps the unit cost that it was first stored with. When a later version brings new items
into a sale, they get the cost of the day that the sale first had.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfspark.functions.columns import line_gmv
from shelfspark.operators.basis import LINES_PER_TASK, dealt_by_date, header_lines, with_cost_at_sale
from shelfspark.operators.governance import ANONYMIZE_INACTIVE_SQL
from shelfspark.sources.ingest import write_fact
from shelfspark.sources.tables import Tables
from shelfspark.streaming.merge import high_water_marks

FEED_SCHEMA = ("transaction_item_id string, transaction_id string, version long, transaction_date date, store_id string, "
               "customer_id string, loyalty_card boolean, status string, item_id string, quantity int, "
               "unit_price decimal(18,2), was_on_promo boolean, total_amount decimal(18,2)")
FEED_COLUMNS = [c.split()[0] for c in FEED_SCHEMA.split(", ")]
STORED_SCHEMA = FEED_SCHEMA + ", unit_cost decimal(18,2), cost_date date, rewritten_on date"
STORED_COLUMNS = [*FEED_COLUMNS, "unit_cost", "cost_date", "rewritten_on"]
CHANGE_SCHEMA = STORED_SCHEMA + ", added boolean"
#: Finding what feed records change takes a task several sorts of wide rows.
RECORDS_PER_TASK = 200_000
#: Lines that the table holds already come before every batch.
STORED_STEP = -(1 << 62)
LOG_SCHEMA = "batch string, step long, transaction_date date, written string"


class SaleLineTable:
    """One stored table of sale lines under ``root``; a single job at a time may merge into it."""

    def __init__(self, spark: SparkSession, root: str):
        """Opens the table; raises AnalysisException if there is none."""
        self.spark, self.root = spark, root.rstrip("/")
        log = spark.read.schema(LOG_SCHEMA).parquet(f"{self.root}/log").orderBy("step").collect()
        self.batches = {r.batch for r in log}
        self.first = log[0].written
        self.days: dict[dt.date, str] = {}
        for r in log:
            if r.transaction_date is not None:
                self.days[r.transaction_date] = r.written
        self._base = self._read(f"written={self.first}")
        self._known: tuple[DataFrame, DataFrame] | None = None

    @classmethod
    def create(cls, spark: SparkSession, root: str, t: Tables) -> SaleLineTable:
        """Stores the sale history as version 0 of every sale, each line with its cost on the sale date."""
        token, root = uuid.uuid4().hex[:12], root.rstrip("/")
        history = dealt_by_date(t, header_lines(t, with_gmv=False)).withColumns({
            "version": F.lit(0).cast("long"), "cost_date": F.col("transaction_date"), "rewritten_on": F.lit(None).cast("date")})
        history = with_cost_at_sale(history, t).withColumnRenamed("cost_at_sale", "unit_cost")
        write_fact(history.select(*STORED_COLUMNS), f"{root}/lines/written={token}", dealt=True)
        days = _days_written(spark, f"{root}/lines/written={token}")
        _log(spark, root, "history", 0, {d: token for d in days}, token)
        return cls(spark, root)

    @classmethod
    def open(cls, spark: SparkSession, root: str, t: Tables) -> SaleLineTable:
        """The table under ``root``, made from the sale history if it isn't there yet."""
        try:
            return cls(spark, root)
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return cls.create(spark, root, t)

    def _read(self, *folders: str) -> DataFrame:
        base = f"{self.root}/lines"
        return (self.spark.read.schema(STORED_SCHEMA + ", written string").option("basePath", base)
                .parquet(*(f"{base}/{f}" for f in folders)).select(*STORED_COLUMNS))

    def lines(self) -> DataFrame:
        """All current lines. Filters on ``transaction_date`` decide which folders are read."""
        later = {d: w for d, w in self.days.items() if w != self.first}
        if not later:
            return self._base
        kept = self._base.where(~F.col("transaction_date").isin(sorted(later)))
        return kept.unionByName(self.lines_of([d for d, w in later.items() if w]))

    def lines_of(self, days: list[dt.date]) -> DataFrame:
        """Current lines of the given days."""
        folders = [f"written={self.days[d]}/transaction_date={d}" for d in sorted(days) if self.days.get(d)]
        return self._read(*folders) if folders else self.spark.createDataFrame([], STORED_SCHEMA)

    def days_of(self, records: DataFrame) -> set[dt.date]:
        """Days that hold lines of the sales in ``records``.

        Most sales of a feed are new. Those that the table holds are kept in a file, usually a small one, so that
        ``changes`` of the same records need not shuffle the lines of these days.
        """
        sales, folder = records.select("transaction_id").distinct(), f"{self.root}/changes/known={uuid.uuid4().hex[:12]}"
        if records.count() > LINES_PER_TASK:  # too many to broadcast; hashing them saves sorting all lines
            sales = sales.hint("shuffle_hash")
        found = self.lines().select("transaction_id", "transaction_date").join(sales, "transaction_id", "left_semi")
        found.distinct().write.parquet(folder)
        known = self.spark.read.schema(found.schema).parquet(folder)
        self._known = records, known.select("transaction_id")
        return {r[0] for r in known.select("transaction_date").distinct().collect()}

    def changes(self, records: DataFrame, t: Tables, among: set[dt.date] | None = None) -> DataFrame:
        """What merging feed ``records`` adds to the table and removes from it (column ``added``).

        Records come in batches, numbered by ``step``; one pass finds the changes of all of them.
        The highest version of a sale so far counts, stored or new. Its lines replace those of lower versions.
        ``among`` names the days to look in, if it is known which ones held these sales at first.
        """
        tasks = max(records.count() // RECORDS_PER_TASK + 1, self.spark.sparkContext.defaultParallelism)
        new = (records.select(*FEED_COLUMNS, "step").repartition(tasks, "transaction_id")
               .groupBy(*FEED_COLUMNS).agg(F.min("step").cast("long").alias("step")))
        rewritten = {d for d, w in self.days.items() if w != self.first}
        stored = self.lines() if among is None else self.lines_of(among | rewritten)
        known = self._known[1] if self._known and self._known[0] is records else records.select("transaction_id").distinct()
        stored = stored.join(known, "transaction_id", "left_semi").repartition(tasks, "transaction_id")
        none = F.lit(None)
        both = stored.select(*STORED_COLUMNS, F.lit(STORED_STEP).alias("step"), F.lit(True).alias("old")).unionByName(
            new.withColumns({"unit_cost": none.cast("decimal(18,2)"), "cost_date": none.cast("date"),
                             "rewritten_on": none.cast("date"), "old": F.lit(False)}))
        sale, line = Window.partitionBy("transaction_id"), Window.partitionBy("transaction_id", "transaction_item_id", "version")
        item = Window.partitionBy("transaction_id", "item_id")
        so_far = sale.orderBy("step").rangeBetween(Window.unboundedPreceding, Window.currentRow)
        higher = sale.orderBy("version").rangeBetween(1, Window.unboundedFollowing)
        both = both.withColumns({
            "top": F.max("version").over(so_far), "first_step": F.min("step").over(sale), "replaced": F.min("step").over(higher),
            "known": F.min("step").over(line) < F.col("step"), "priced": F.max("old").over(item),
            "kept_cost": F.max("unit_cost").over(item)})
        at_first = (F.col("step") == F.col("first_step")) & (F.col("version") == F.col("top"))
        first_day = F.min(F.when(at_first, F.col("transaction_date"))).over(sale)
        both = both.withColumn("cost_date", F.coalesce(F.min("cost_date").over(sale), first_day)).drop("unit_cost")
        held = both.where(F.col("old") | ((F.col("version") == F.col("top")) & ~F.col("known")))
        held = held.where(~F.col("old") | F.col("replaced").isNotNull())
        cost = F.when(F.col("priced"), F.col("kept_cost")).otherwise(F.col("cost_at_sale"))
        event = lambda step, added: F.struct(F.col(step).alias("step"), F.lit(added).alias("added"))
        events = F.array_compact(F.array(F.when(~F.col("old"), event("step", True)),
                                         F.when(F.col("replaced").isNotNull(), event("replaced", False))))
        return (with_cost_at_sale(held, t, "cost_date").withColumn("unit_cost", cost)
                .select(*STORED_COLUMNS, F.inline(events)))

    def merge(self, batch: str, records: DataFrame, t: Tables, on: dt.date | None = None) -> list[dt.date]:
        """Merges one batch of valid feed records, and returns the days that it changed.

        ``batch`` names the batch; one that is merged already is skipped. ``on`` is kept as the
        date on which the changed days were rewritten.
        """
        if batch in self.batches:
            return []
        folder, records = f"{self.root}/changes/written={uuid.uuid4().hex[:12]}", records.withColumn("step", F.lit(0))
        self.changes(records, t, self.days_of(records)).drop("step").write.partitionBy("added").parquet(folder)
        changes = self.spark.read.schema(CHANGE_SCHEMA).parquet(folder)
        days: dict[bool, set[dt.date]] = {True: set(), False: set()}
        for r in changes.select("transaction_date", "added").distinct().collect():
            days[r.added].add(r.transaction_date)
        return self.apply(batch, folder, days, on)

    def apply(self, batch: str, folder: str, changed: dict[bool, set[dt.date]], on: dt.date | None = None) -> list[dt.date]:
        """Writes the days that the changes of one batch concern anew, and enters the batch in the log.

        ``folder`` holds added and removed lines apart, and ``changed`` the days of either. Spark thus sees how
        few lines are removed, and drops them without shuffling all lines of these days.
        """
        token, days = uuid.uuid4().hex[:12], sorted(changed[True] | changed[False])
        written: dict[dt.date, str | None] = {}
        if days:
            lines = self.lines_of(days)
            if changed[False]:
                removed = self.spark.read.schema(STORED_SCHEMA).parquet(f"{folder}/added=false")
                key = ["transaction_id", "transaction_item_id", "version"]
                lines = lines.join(removed.select(*key), key, "left_anti").select(*STORED_COLUMNS)
            if changed[True]:
                lines = lines.unionByName(self.spark.read.schema(STORED_SCHEMA).parquet(f"{folder}/added=true"))
            out = f"{self.root}/lines/written={token}"
            lines.withColumn("rewritten_on", F.lit(on).cast("date")).write.partitionBy("transaction_date").parquet(out)
            filled = _days_written(self.spark, out)
            written = {d: token if d in filled else None for d in days}
        _log(self.spark, self.root, batch, len(self.batches), written, token)
        self.batches.add(batch)
        self.days.update(written)
        self._known = None
        return days

    def erase(self, batch: str, customers: DataFrame, on: dt.date | None = None) -> list[dt.date]:
        """Clears the ids of ``customers`` (customer_id) from all lines, and returns the days that held any.

        Only those days are written anew. Their old files still hold the ids until someone deletes them: see
        ``unused_files``. A batch that ran already is skipped.
        """
        if batch in self.batches:
            return []
        folder = f"{self.root}/changes/written={uuid.uuid4().hex[:12]}"
        customers.select("customer_id").distinct().write.parquet(folder)
        gone = self.spark.read.schema("customer_id string").parquet(folder)
        held = self.lines().join(gone, "customer_id", "left_semi")
        days = sorted(r[0] for r in held.select("transaction_date").distinct().collect())
        token = uuid.uuid4().hex[:12]
        if days:
            known = self.lines_of(days).where("customer_id is not null").join(gone.withColumn("gone", F.lit(True)), "customer_id", "left")
            nameless = self.lines_of(days).where("customer_id is null").withColumn("gone", F.lit(None).cast("boolean"))
            out = known.unionByName(nameless).withColumns({
                "customer_id": F.when(F.col("gone").isNull(), F.col("customer_id")), "rewritten_on": F.lit(on).cast("date")})
            out.select(*STORED_COLUMNS).write.partitionBy("transaction_date").parquet(f"{self.root}/lines/written={token}")
        written = {d: token for d in days}
        _log(self.spark, self.root, batch, len(self.batches), written, token)
        self.batches.add(batch)
        self.days.update(written)
        return days

    def unused_files(self) -> list[str]:
        """Files that the table no longer reads, to be deleted by whoever looks after the folder, while no merge is running."""
        files = self.spark.read.schema(STORED_SCHEMA).option("recursiveFileLookup", True).parquet(self.root).inputFiles()
        used = {("lines", f"written={w}", f"transaction_date={d}") for d, w in self.days.items() if w}
        return sorted(f for f in files if f.split("/")[-2] != "log" and tuple(f.split("/")[-4:-1]) not in used)


def _days_written(spark: SparkSession, folder: str) -> set[dt.date]:
    """The days that have files in ``folder``, from the names of its folders."""
    files = spark.read.schema(STORED_SCHEMA).parquet(folder).inputFiles()
    return {dt.date.fromisoformat(f.rsplit("transaction_date=", 1)[1][:10]) for f in files if "transaction_date=" in f}


def _log(spark: SparkSession, root: str, batch: str, step: int, days: dict, token: str) -> None:
    """Makes a merge take effect: the file that this adds appears whole or not at all."""
    rows = [(batch, step, None, token), *((batch, step, d, w) for d, w in days.items())]
    spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/log")


def merge_by_arrival(table: SaleLineTable, records: DataFrame, t: Tables) -> None:
    """Merges feed records in one batch for each UTC day on which they arrived, oldest first.

    One pass finds what every batch changes; a batch then only writes the days that it changes.
    Batches merged by an earlier run are left out.
    """
    records = records.withColumn("step", F.floor(F.unix_seconds("ingest_ts") / 86400).cast("int"))
    arrived = {r[0]: dt.date(1970, 1, 1) + dt.timedelta(days=r[0]) for r in records.select("step").distinct().collect()}
    steps = sorted(n for n, day in arrived.items() if str(day) not in table.batches)
    if not steps:
        return
    records = records.where(F.col("step").isin(steps))
    folder = f"{table.root}/changes/written={uuid.uuid4().hex[:12]}"
    (table.changes(records, t, table.days_of(records)).repartitionByRange("step", "transaction_date", "transaction_id")
     .write.partitionBy("step", "added").parquet(folder))
    changes = table.spark.read.schema(CHANGE_SCHEMA + ", step long").parquet(folder)
    days: dict[int, dict[bool, set[dt.date]]] = {n: {True: set(), False: set()} for n in steps}
    for r in changes.select("step", "added", "transaction_date").distinct().collect():
        days[r.step][r.added].add(r.transaction_date)
    for n in steps:
        table.apply(str(arrived[n]), f"{folder}/step={n}", days[n], arrived[n])


def merge_stream(stream: DataFrame, table: SaleLineTable, t: Tables, checkpoint: str, drain: bool = False,
                 marks: str | None = None) -> StreamingQuery:
    """Merges every micro-batch of the feed into the table; a restart with the same folders goes on where it stopped.

    After each merge, the latest sale date of every store is saved under ``marks``.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        table.merge(f"stream-{batch_id}", batch, t)
        if marks:
            high_water_marks(table.lines()).write.mode("overwrite").parquet(marks)

    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if drain else writer.trigger(processingTime="30 minutes")).start()


def with_gmv(lines: DataFrame) -> DataFrame:
    """Stored lines with ``line_gmv``, without the columns that only serve merging."""
    return lines.withColumn("line_gmv", line_gmv()).drop("cost_date")


def lines_by_day(table: SaleLineTable) -> DataFrame:
    """Lines of each stored day, those that still name a customer, and when the day was last rewritten."""
    return table.lines().groupBy("transaction_date").agg(
        F.count("*").alias("lines"), F.count("customer_id").alias("lines_with_customer"), F.max("rewritten_on").alias("rewritten_on"))


# Reference SQL (DuckDB): days of the sale history after customers without a sale for a year were erased.
ERASED_CUSTOMERS_SQL = f"""
WITH a AS ({ANONYMIZE_INACTIVE_SQL}), l AS (SELECT DISTINCT * FROM transaction_items)
SELECT a.transaction_date, COUNT(*) AS lines, COUNT(a.customer_id) AS lines_with_customer,
       CASE WHEN BOOL_OR(a.anonymized) THEN DATE '2025-06-30' END AS rewritten_on
FROM l JOIN a USING (transaction_id) GROUP BY ALL
"""

# Reference SQL (DuckDB): the table after merging the feed in one batch for each UTC day of arrival. A day was
# last rewritten by the last batch that raised the version of a sale with a line, old or new, on that day.
SALE_LINE_MERGE_SQL = """
WITH h AS (SELECT DISTINCT * FROM transactions), l AS (SELECT DISTINCT * FROM transaction_items),
u AS (SELECT l.transaction_item_id, l.transaction_id, 0::BIGINT AS version, h.transaction_date, h.store_id, h.customer_id,
             h.status, l.item_id, l.quantity, l.unit_price, l.was_on_promo, NULL::DATE AS arrived
      FROM l JOIN h ON h.transaction_id = l.transaction_id
      UNION ALL
      SELECT DISTINCT transaction_item_id, transaction_id, version, transaction_date, store_id, customer_id, status,
             item_id, quantity, unit_price, was_on_promo, ingest_ts::TIMESTAMP::DATE FROM sale_events),
v AS (SELECT transaction_id, version, MIN(arrived) AS arrived, MIN(transaction_date) AS first_date FROM u GROUP BY ALL),
steps AS (  -- versions that were the highest when their batch had been merged
  SELECT *, LAG(version) OVER w AS before FROM (
    SELECT * FROM v a WHERE NOT EXISTS (
      SELECT 1 FROM v b WHERE b.transaction_id = a.transaction_id AND b.version > a.version
                          AND (b.arrived IS NULL OR b.arrived <= a.arrived)))
  WINDOW w AS (PARTITION BY transaction_id ORDER BY arrived NULLS FIRST)),
touched AS (SELECT u.transaction_date, MAX(s.arrived) AS rewritten_on
            FROM steps s JOIN u ON u.transaction_id = s.transaction_id AND u.version IN (s.version, s.before)
            WHERE s.arrived IS NOT NULL GROUP BY ALL),
last AS (SELECT transaction_id, MAX(version) AS version, ARG_MIN(first_date, COALESCE(arrived, DATE '1900-01-01')) AS cost_date
         FROM steps GROUP BY transaction_id),
c AS (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY effective_date, changed_at, new_cost, old_cost) AS n
      FROM cost_changes),
f AS (SELECT DISTINCT u.* EXCLUDE (arrived), last.cost_date FROM u JOIN last USING (transaction_id, version))
SELECT f.* EXCLUDE (cost_date), CAST(f.quantity * f.unit_price AS DECIMAL(18,2)) AS line_gmv,
       CASE WHEN f.item_id IN (SELECT item_id FROM products) THEN COALESCE(
         (SELECT ARG_MAX(new_cost, n) FROM c WHERE c.item_id = f.item_id AND c.effective_date <= f.cost_date),
         (SELECT ARG_MIN(old_cost, n) FROM c WHERE c.item_id = f.item_id),
         (SELECT MAX(cost) FROM products p WHERE p.item_id = f.item_id)) END AS unit_cost,
       t.rewritten_on
FROM f LEFT JOIN touched t ON t.transaction_date = f.transaction_date
"""
