"""The deduplicated sale bases every report starts from.

Raw extracts carry identical repeated rows, lines of unknown headers or
items, and headers without lines. Each report names one of three bases:

* ``header_lines`` - distinct lines inner-joined to their header;
* ``known_lines`` - the same, restricted to known stores and items;
* ``sales_fact`` - ``known_lines`` minus pre-opening sales, with frozen
  cost at sale and a customer key (the line-grain fact).

Partitioning: the line table is hash-partitioned on ``transaction_id``
once; deduplication and the header join both run on that partitioning,
so lines cross the network a single time. Stores and products are
dimension tables of bounded size and reach the join through Spark's
size-checked broadcast; beyond the threshold the join falls back to a
sort-merge join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.functions.columns import MONEY, line_gmv
from shelfspark.session import saved
from shelfspark.sources.tables import Tables

COMPLETED = "COMPLETED"
RETURNED = "RETURNED"

HEADER_COLUMNS = ["transaction_id", "store_id", "customer_id", "transaction_date",
                  "total_amount", "loyalty_card", "status"]
LINE_COLUMNS = ["transaction_item_id", "transaction_id", "item_id", "quantity",
                "unit_price", "was_on_promo"]

#: Sorting so many lines and joining them to their headers takes a task 100 to 250 MB.
LINES_PER_TASK = 500_000

_KEY_MASK = 0x7FFFFFFFFFFFFFFF


def stable_key(*parts: str | Column) -> Column:
    """Non-negative 63-bit key derived from the values; equal on every rerun."""
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    return F.xxhash64(*cols).bitwiseAND(F.lit(_KEY_MASK))


def headers(t: Tables) -> DataFrame:
    """One row per transaction_id (repeated header rows are identical copies).

    Grouping on whole rows lets later filters on date or status reach the scan. The rows are
    dealt by transaction first, as joins with lines need them, so they are shuffled once.
    """
    return dealt(t, t.transactions.select(*HEADER_COLUMNS), "transaction_id").distinct()


def dealt(t: Tables, rows: DataFrame, key: str) -> DataFrame:
    """Sale lines or headers hash-partitioned on ``key``, at most about LINES_PER_TASK lines to a task.

    The memory of a task thus stays the same however long the history is. Spark deals a short one by itself.
    """
    tasks = t.line_count // LINES_PER_TASK + 1
    return rows.repartition(tasks, key) if tasks > rows.sparkSession.sparkContext.defaultParallelism else rows.repartition(key)


def dealt_by_date(t: Tables, lines: DataFrame) -> DataFrame:
    """Sale lines dealt to tasks in order of date, about LINES_PER_TASK to a task; busy dates are split.

    Sorting a task's lines thus fits its memory, however long the history is. How the headers
    spread over the dates tells where each date goes.
    """
    tasks = max(t.line_count // LINES_PER_TASK + 1, lines.sparkSession.sparkContext.defaultParallelism)
    sales = t.transactions if t.stored_lines is None else t.stored_lines
    dates = sales.groupBy(F.col("transaction_date").alias("_date")).agg(F.count("*").alias("_sales"))
    so_far, every = Window.orderBy("_date"), Window.partitionBy()  # one row for each date
    dates = dates.withColumns({"_end": F.sum("_sales").over(so_far), "_all": F.sum("_sales").over(every)})
    within = F.pmod(F.xxhash64("transaction_id"), F.lit(1000)) / 1000
    task = F.floor((F.col("_end") - F.col("_sales") * (1 - within)) * tasks / F.col("_all")).cast("int")
    return (lines.join(F.broadcast(dates), F.col("transaction_date") == F.col("_date"), "left").withColumn("_task", task)
            .drop(*dates.columns).repartitionById(tasks, "_task").drop("_task"))


def one_of_each(t: Tables, rows: DataFrame, *key: str) -> DataFrame:
    """One of the sale lines ``rows`` for each value of ``key``, partitioned on its first column and sorted by ``key``.

    Copies are found by sorting: a hash table of nearly as many keys as rows takes far more memory.
    """
    copies = Window.partitionBy(*key).orderBy(key[-1])
    return (dealt(t, rows, key[0]).withColumn("_copy", F.row_number().over(copies))
            .where("_copy = 1").drop("_copy"))


def distinct_lines(t: Tables) -> DataFrame:
    """One row per distinct line, hash-partitioned on transaction_id, in the order of the join with headers."""
    return one_of_each(t, t.transaction_items, "transaction_id", "transaction_item_id")


def stores_dim(t: Tables) -> DataFrame:
    return t.stores.dropDuplicates(["store_id"])


def products_dim(t: Tables) -> DataFrame:
    return t.products.dropDuplicates(["item_id"])


def vendors_dim(t: Tables) -> DataFrame:
    return t.vendor_master.dropDuplicates(["vendor_id"])


def header_lines(t: Tables, status: str | None = None, with_gmv: bool = True) -> DataFrame:
    """Distinct lines inner-joined to their header; unknown stores and items are kept.

    Stored lines are joined already and partitioned by sale date: nothing is shuffled, and a
    filter on the date decides which folders are read. They bring their stored ``unit_cost``.
    """
    if t.stored_lines is not None:
        out = t.stored_lines.select(*LINE_COLUMNS, *HEADER_COLUMNS[1:], "unit_cost")
        if status is not None:
            out = out.where(F.col("status") == status)
    else:
        h = headers(t)
        if status is not None:
            h = h.where(F.col("status") == status)
        out = distinct_lines(t).join(h, "transaction_id")
    if with_gmv:
        out = out.withColumn("line_gmv", line_gmv())
    return out


def with_joined_lines(t: Tables) -> Tables:
    """The tables with lines, headers and frozen costs joined and stored once, for several reports in a row."""
    if t.stored_lines is not None:
        return t
    lines = with_cost_at_sale(header_lines(t, with_gmv=False), t).withColumnRenamed("cost_at_sale", "unit_cost")
    return t.replace(stored_lines=saved(lines, "joined-lines"))


def known_lines(t: Tables, status: str | None = None,
                store_cols: tuple[str, ...] = (), product_cols: tuple[str, ...] = ()) -> DataFrame:
    """Lines whose header, store and item all exist, with chosen store and product columns."""
    s = stores_dim(t).select("store_id", *store_cols)
    p = products_dim(t).select("item_id", *product_cols)
    return header_lines(t, status).join(s, "store_id").join(p, "item_id")


def cost_intervals(t: Tables) -> DataFrame:
    """Validity intervals of unit cost per item, from the cost-change log.

    Each log entry opens ``[effective_date, next effective_date)`` at its
    new cost; before the first entry the old cost of that entry applies.
    Identical repeated entries count once. Of entries sharing an effective
    date, the one keyed last sets the new cost and the one keyed first the old cost.
    """
    log = t.cost_changes.where(F.col("item_id").isNotNull() & F.col("effective_date").isNotNull())
    w_day = Window.partitionBy("item_id", "effective_date").orderBy(
        F.col("changed_at").desc_nulls_last(), F.col("new_cost").desc_nulls_last())
    per_day = (log.withColumn("_r", F.row_number().over(w_day)).where("_r = 1").drop("_r"))
    w_item = Window.partitionBy("item_id").orderBy("effective_date")
    later = per_day.select(
        "item_id", F.col("effective_date").alias("valid_from"),
        F.lead("effective_date").over(w_item).alias("valid_to"),
        F.col("new_cost").alias("cost"))
    w_first = Window.partitionBy("item_id").orderBy("effective_date", F.col("changed_at").asc_nulls_last(),
                                                       "new_cost", "old_cost")
    first = (log.withColumn("_r", F.row_number().over(w_first)).where("_r = 1")
             .select("item_id", F.lit(None).cast("date").alias("valid_from"),
                     F.col("effective_date").alias("valid_to"), F.col("old_cost").alias("cost")))
    return later.unionByName(first)


def with_cost_at_sale(lines: DataFrame, t: Tables, date_col: str = "transaction_date") -> DataFrame:
    """Add ``cost_at_sale``: the cost in force on the sale date, else ``products.cost``.

    An item unknown to the products has no cost, even if the log names it. Lines that
    carry a stored ``unit_cost`` keep it, whatever the log says by now.

    Costs before an item's first change and from its last one on come with the item. Costs in
    between are cut at month ends, so that lines meet them by item and month: a line is compared
    with the changes of its own month only, however long the log of its item is. If the log is
    too large to broadcast, the lines of a much-sold item are spread over its months.
    """
    if "unit_cost" in lines.columns:
        return lines.withColumnRenamed("unit_cost", "cost_at_sale")
    log = t.cost_changes.where(F.col("item_id").isNotNull() & F.col("effective_date").isNotNull())
    ends = log.groupBy(F.col("item_id").alias("_p_item")).agg(
        F.min("effective_date").alias("_first"), F.max("effective_date").alias("_last"),
        F.min_by("old_cost", F.struct("effective_date", F.col("changed_at").isNull(), "changed_at", "new_cost", "old_cost"))
        .alias("_before"),
        F.max_by("new_cost", F.struct("effective_date", "changed_at", "new_cost")).alias("_after"))
    items = products_dim(t).select(F.col("item_id").alias("_p_item"), F.col("cost").alias("_p_cost")).join(
        ends, "_p_item", "left")
    months = F.sequence(F.trunc("valid_from", "month"), F.date_sub("valid_to", 1), F.expr("INTERVAL 1 MONTH"))
    between = (cost_intervals(t).where("valid_from is not null and valid_to is not null")
               .select(F.col("item_id").alias("_iv_item"), F.explode(months).alias("_iv_month"),
                       F.col("valid_from").alias("_from"), F.col("valid_to").alias("_to"), F.col("cost").alias("_between")))
    day = F.col(date_col)
    in_force = ((F.col("item_id") == F.col("_iv_item")) & (F.trunc(day, "month") == F.col("_iv_month"))
                & (day >= F.col("_from")) & (day < F.col("_to")))
    cost = (F.when(F.col("_first").isNull(), F.col("_p_cost"))
            .when(F.coalesce(day < F.col("_first"), F.lit(True)), F.col("_before"))
            .when(day >= F.col("_last"), F.col("_after")).otherwise(F.col("_between")))
    return (lines.join(between, in_force, "left").join(items, F.col("item_id") == F.col("_p_item"), "left")
            .withColumn("cost_at_sale", cost.cast(MONEY))
            .drop("_iv_item", "_iv_month", "_from", "_to", "_between", "_p_item", "_p_cost", "_first", "_last",
                  "_before", "_after"))


FACT_COLUMNS = ["transaction_item_id", "transaction_id", "transaction_date", "store_id", "item_id",
                "customer_id", "customer_key", "status", "quantity", "unit_price", "was_on_promo",
                "line_gmv", "cost_at_sale"]


def sales_fact(t: Tables, with_cost: bool = True, extra: tuple[str, ...] = ()) -> DataFrame:
    """Line-grain sales fact: known lines of every status, pre-opening sales dropped.

    ``extra`` adds header, store or product columns (for example
    ``loyalty_card``, ``format``, ``category``) without another join.
    """
    store_extra = [c for c in extra if c in ("country", "region", "format", "size_sqm", "store_name")]
    product_extra = [c for c in extra if c in ("category", "vendor_id", "item_name")]
    header_extra = [c for c in extra if c in ("loyalty_card", "total_amount")]
    base = known_lines(t, store_cols=("opening_date", *store_extra), product_cols=tuple(product_extra))
    base = base.where(F.col("opening_date").isNull() | (F.col("transaction_date") >= F.col("opening_date")))
    base = base.withColumn("customer_key", F.when(F.col("customer_id").isNull(), F.lit(-1).cast("long"))
                           .otherwise(stable_key(F.lit("customer"), F.col("customer_id"))))
    if with_cost:
        base = with_cost_at_sale(base, t)
    cols = [c for c in FACT_COLUMNS if with_cost or c != "cost_at_sale"]
    return base.select(*cols, *store_extra, *product_extra, *header_extra)


# Reference SQL (DuckDB) of the three bases, over the raw tables as views.
BASIS_SQL = """
WITH h AS (SELECT DISTINCT * FROM transactions),
l AS (SELECT DISTINCT * FROM transaction_items),
s AS (SELECT DISTINCT * FROM stores),
p AS (SELECT DISTINCT * FROM products),
v AS (SELECT DISTINCT * FROM vendor_master),
hl AS (
  SELECT l.transaction_item_id, l.transaction_id, l.item_id, l.quantity, l.unit_price, l.was_on_promo,
         h.store_id, h.customer_id, h.transaction_date, h.total_amount, h.loyalty_card, h.status,
         CAST(l.quantity * l.unit_price AS DECIMAL(18,2)) AS line_gmv
  FROM l JOIN h ON l.transaction_id = h.transaction_id),
kl AS (
  SELECT hl.*, s.country, s.region, s.format, s.size_sqm, s.opening_date, p.category, p.vendor_id, p.cost
  FROM hl JOIN s ON hl.store_id = s.store_id JOIN p ON hl.item_id = p.item_id),
fact AS (SELECT * FROM kl WHERE opening_date IS NULL OR transaction_date >= opening_date)
"""

# Cost in force per line, over BASIS_SQL: the latest log entry on or before the sale date,
# else the old cost of the item's earliest entry, else the product's cost.
COST_AT_SALE_CTE = """,
ce AS (SELECT DISTINCT * FROM cost_changes),
c1 AS (SELECT item_id, effective_date, new_cost, old_cost FROM (
         SELECT *, ROW_NUMBER() OVER (PARTITION BY item_id, effective_date
                                      ORDER BY changed_at DESC NULLS LAST, new_cost DESC NULLS LAST) AS rn FROM ce)
       WHERE rn = 1),
fst AS (SELECT item_id, old_cost FROM (
          SELECT item_id, old_cost, ROW_NUMBER() OVER (PARTITION BY item_id
                                                       ORDER BY effective_date, changed_at, new_cost, old_cost) AS rn FROM ce)
        WHERE rn = 1),
hc AS (SELECT hl.*, CAST(CASE WHEN p.item_id IS NULL THEN NULL
                              WHEN a.item_id IS NOT NULL THEN a.new_cost
                              WHEN fst.item_id IS NOT NULL THEN fst.old_cost
                              ELSE p.cost END AS DECIMAL(18,2)) AS cost_at_sale
       FROM hl ASOF LEFT JOIN c1 a ON hl.item_id = a.item_id AND hl.transaction_date >= a.effective_date
       LEFT JOIN fst ON fst.item_id = hl.item_id
       LEFT JOIN p ON p.item_id = hl.item_id)
"""
