"""Stock gaps inferred from missing sales (there is no inventory feed).

A regularly sold store-item pair that stops selling for three or more
days between two sales is treated as a probable stock-out. Every window
here is partitioned by store and item over daily rows, so a window
partition holds at most one row per calendar day of the history, however
large the chain or however popular the item.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.functions.columns import MONEY, month_start, round_half_away
from shelfspark.operators.basis import BASIS_SQL, COMPLETED, header_lines, headers, known_lines, products_dim, stores_dim
from shelfspark.operators.merchandise import TOP_SKUS_SQL
from shelfspark.sources.tables import Tables

PAIR = ["store_id", "item_id"]


def daily_item_sales(t: Tables) -> DataFrame:
    """Units, GMV and average unit price per store, item and selling day."""
    return (known_lines(t, COMPLETED)
            .groupBy("store_id", "item_id", F.col("transaction_date").alias("sale_date"))
            .agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("units"),
                 F.coalesce(F.sum("line_gmv"), F.lit(0)).cast(MONEY).alias("gmv"))
            .withColumn("avg_price", F.try_divide(F.col("gmv").cast("double"),
                                                  F.when(F.col("units") != 0, F.col("units")).cast("double"))))


def selling_days(t: Tables) -> DataFrame:
    """Distinct (store, item, date) with a completed line; unknown items count."""
    return (header_lines(t, COMPLETED, with_gmv=False)
            .select("store_id", "item_id", F.col("transaction_date").alias("sale_date")).distinct())


def selling_pairs(t: Tables, min_days: int = 5) -> DataFrame:
    """Pairs sold on at least ``min_days`` distinct days, with their share of the history's days."""
    days = selling_days(t)
    span = days.agg(F.datediff(F.max("sale_date"), F.min("sale_date")) + 1).scalar()
    return (days.groupBy(*PAIR).agg(F.count("*").alias("selling_days"),
                                    F.min("sale_date").alias("first_sale"),
                                    F.max("sale_date").alias("last_sale"))
            .where(F.col("selling_days") >= min_days)
            .withColumn("share_days_pct", F.col("selling_days") * 100.0 / span))


def gaps_from_days(days: DataFrame, min_gap: int = 3, min_days: int = 5) -> DataFrame:
    """Runs of ``min_gap``+ empty days between consecutive selling days of qualifying pairs."""
    by_pair = Window.partitionBy(*PAIR)
    ordered = by_pair.orderBy("sale_date")
    return (days.select(*PAIR, "sale_date",
                        F.lead("sale_date").over(ordered).alias("first_sale_after"),
                        F.count("*").over(by_pair).alias("selling_days"))
            .where(F.col("selling_days") >= min_days)
            .withColumn("gap_days", (F.datediff("first_sale_after", "sale_date") - 1).cast("int"))
            .where(F.col("gap_days") >= min_gap)
            .select(*PAIR, F.col("sale_date").alias("last_sale_before"), "first_sale_after",
                    "gap_days", "selling_days"))


def stock_gaps(t: Tables, min_gap: int = 3, min_days: int = 5) -> DataFrame:
    return gaps_from_days(selling_days(t), min_gap, min_days)


def lost_gmv_by_line(t: Tables, lookback: int = 14, min_gap: int = 3, min_days: int = 5) -> DataFrame:
    """Lost GMV per gap from line-level means over the 15 days ending on the last sale.

    One daily aggregate per store, item and date (lines of any status,
    with a count of completed lines) feeds both the gap detection, on the
    days with a completed line, and the look-back, a range window over the
    daily sums and counts. That equals joining each gap to its lines but
    needs neither a range join nor a second pass over the lines.
    """
    daily = header_lines(t, with_gmv=False).groupBy("store_id", "item_id", "transaction_date").agg(
        F.sum("quantity").alias("q_sum"), F.count("quantity").alias("q_n"),
        F.sum("unit_price").alias("p_sum"), F.count("unit_price").alias("p_n"),
        F.count_if(F.col("status") == COMPLETED).alias("completed"))
    w = (Window.partitionBy(*PAIR).orderBy(F.unix_date("transaction_date"))
         .rangeBetween(-lookback, 0))
    rolled = daily.select(
        *PAIR, F.col("transaction_date").alias("last_sale_before"),
        F.round(F.try_divide(F.sum("q_sum").over(w).cast("decimal(24,4)"),
                             F.sum("q_n").over(w).cast("decimal(20,2)")), 2).alias("avg_qty"),
        F.round(F.try_divide(F.sum("p_sum").over(w).cast("decimal(24,4)"),
                             F.sum("p_n").over(w).cast("decimal(20,2)")), 2).alias("avg_price"))
    days = daily.where(F.col("completed") > 0).select(*PAIR, F.col("transaction_date").alias("sale_date"))
    gaps = gaps_from_days(days, min_gap, min_days)
    cat = products_dim(t).select("item_id", "category")
    return (gaps.join(rolled, PAIR + ["last_sale_before"]).join(cat, "item_id")
            .select(*PAIR, "category", "last_sale_before", "first_sale_after", "gap_days",
                    F.col("avg_qty").cast("double").alias("avg_qty"),
                    F.col("avg_price").cast("double").alias("avg_price"),
                    round_half_away(F.col("avg_qty") * F.col("gap_days") * F.col("avg_price"), 2)
                    .alias("lost_gmv")))


def lost_gmv_by_day(t: Tables, window_days: int = 14, min_gap: int = 3, min_days: int = 5) -> DataFrame:
    """Lost GMV per gap from 14-day rolling means of daily units and price over selling days."""
    daily = daily_item_sales(t)
    by_pair = Window.partitionBy(*PAIR)
    ordered = by_pair.orderBy("sale_date")
    rolling = by_pair.orderBy(F.unix_date("sale_date")).rangeBetween(-(window_days - 1), 0)
    gaps = (daily.select(*PAIR, "sale_date",
                         F.lead("sale_date").over(ordered).alias("first_sale_after"),
                         F.count("*").over(by_pair).alias("_days"),
                         F.avg(F.col("units").cast("double")).over(rolling).alias("roll_units"),
                         F.avg("avg_price").over(rolling).alias("roll_price"))
            .where(F.col("_days") >= min_days)
            .withColumn("gap_days", (F.datediff("first_sale_after", "sale_date") - 1).cast("int"))
            .where(F.col("gap_days") >= min_gap))
    prod = products_dim(t).select("item_id", "category", "vendor_id")
    return (gaps.join(prod, "item_id", "left")
            .select(*PAIR, "category", "vendor_id", F.col("sale_date").alias("last_sale_before"),
                    "first_sale_after", "gap_days", "roll_units", "roll_price",
                    (F.col("roll_units") * F.col("gap_days") * F.col("roll_price")).alias("lost_gmv")))


def top_stock_gaps(lost: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` gaps with the largest lost GMV (a distributed top-k, then numbered)."""
    order = [F.col("lost_gmv").desc_nulls_last(), F.col("store_id"), F.col("item_id"), F.col("last_sale_before")]
    top = lost.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
                      "store_id", "item_id", "category", "gap_days", "lost_gmv")


def lost_gmv_by_group(lost: DataFrame, vendors: int = 5) -> DataFrame:
    """Lost GMV per category, and for the top vendors (orphan ids kept, NULL left out)."""
    by_cat = (lost.groupBy(F.col("category").alias("group_value"))
              .agg(F.count("*").alias("gaps"), F.sum("lost_gmv").alias("lost_gmv"))
              .withColumn("dimension", F.lit("category")))
    by_vendor = (lost.where(F.col("vendor_id").isNotNull())
                 .groupBy(F.col("vendor_id").alias("group_value"))
                 .agg(F.count("*").alias("gaps"), F.sum("lost_gmv").alias("lost_gmv"))
                 .orderBy(F.col("lost_gmv").desc_nulls_last(), "group_value").limit(vendors)
                 .withColumn("dimension", F.lit("vendor")))
    w = Window.partitionBy("dimension").orderBy(F.col("lost_gmv").desc_nulls_last(), "group_value")
    return (by_cat.unionByName(by_vendor)
            .select("dimension", "group_value", "gaps", "lost_gmv",
                    F.row_number().over(w).cast("int").alias("position")))


def lost_gmv_plausibility(t: Tables, lost: DataFrame) -> DataFrame:
    """Summed lost GMV against real GMV: a ranking signal, not a loss figure.

    Real GMV is summed from the same store-item-day aggregate the daily
    estimate starts from, so the two share one shuffle of the lines.
    """
    real = daily_item_sales(t).agg(F.coalesce(F.sum("gmv"), F.lit(0)).cast(MONEY)).scalar()
    summary = lost.agg(F.count("*").alias("gaps"), F.sum("lost_gmv").alias("total_lost"))
    return summary.select("gaps", "total_lost", real.alias("real_gmv"),
                          F.try_divide(F.col("total_lost") * 100.0, real.cast("double")).alias("lost_pct"))


def days_without_sale(t: Tables) -> DataFrame:
    """Days since each pair last sold, against the latest completed sale date of the chain."""
    last = (header_lines(t, COMPLETED, with_gmv=False)
            .groupBy(*PAIR).agg(F.max("transaction_date").alias("last_sale_date")))
    as_of = last.agg(F.max("last_sale_date")).scalar()
    return (last.withColumn("days_without_sale", F.datediff(as_of, F.col("last_sale_date")).cast("int"))
            .withColumn("active_stockout", F.col("days_without_sale") >= 3))


def top_item_ids(top: DataFrame) -> DataFrame:
    return top.select("item_id")


def active_stockouts(t: Tables, top: DataFrame) -> DataFrame:
    """Active stock-outs on top items, with names; severe beyond 14 days."""
    act = days_without_sale(t).where("active_stockout").join(top_item_ids(top), "item_id", "left_semi")
    return (act.join(stores_dim(t).select("store_id", "store_name"), "store_id")
            .join(products_dim(t).select("item_id", "item_name", "category"), "item_id")
            .select("store_id", "store_name", "item_id", "item_name", "category", "days_without_sale",
                    (F.col("days_without_sale") > 14).alias("severe")))


def weighted_stockout_days(lost: DataFrame, top: DataFrame) -> DataFrame:
    """Gap days weighted by pre-gap units and price, on top items, per store and month."""
    return (lost.join(top_item_ids(top), "item_id", "left_semi")
            .groupBy("store_id", month_start("last_sale_before").alias("month"))
            .agg(F.count("*").alias("gaps"), F.sum("gap_days").cast("long").alias("gap_days"),
                 F.sum(F.col("gap_days") * F.col("roll_units") * F.col("roll_price")).alias("weighted_days"),
                 F.count(F.when(F.col("gap_days") > 3, True)).alias("long_gaps")))


def stockout_false_positives(t: Tables, min_gap: int = 3, min_history: int = 5) -> DataFrame:
    """Gaps explained by a store-wide outage or by too little pair history.

    The outage test needs no range join: the store has a header on the
    gap's first sale day, so the store is silent across the gap exactly
    when its next header date is on or after the next sale.
    """
    gaps = gaps_from_days(selling_days(t), min_gap, 1)
    store_days = headers(t).select("store_id", F.col("transaction_date").alias("last_sale_before")).distinct()
    nxt = store_days.withColumn(
        "_next_header", F.lead("last_sale_before").over(Window.partitionBy("store_id").orderBy("last_sale_before")))
    joined = gaps.join(nxt, ["store_id", "last_sale_before"], "left")
    outage = F.col("_next_header").isNull() | (F.col("_next_header") >= F.col("first_sale_after"))
    reason = (F.when(outage, F.lit("STORE_OUTAGE"))
              .when(F.col("selling_days") < min_history, F.lit("SHORT_HISTORY")))
    return (joined.select(*PAIR, "last_sale_before", "gap_days", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


# Reference SQL (DuckDB) for tests.
_DAYS_CTE = BASIS_SQL + """,
d AS (SELECT DISTINCT store_id, item_id, transaction_date FROM hl WHERE status = 'COMPLETED'),
ds AS (SELECT store_id, item_id, transaction_date AS sale_date,
              CAST(COALESCE(SUM(quantity), 0) AS BIGINT) AS units,
              CAST(COALESCE(SUM(line_gmv), 0) AS DECIMAL(18,2)) AS gmv
       FROM kl WHERE status = 'COMPLETED' GROUP BY store_id, item_id, transaction_date),
gaps AS (SELECT store_id, item_id, transaction_date AS last_sale_before,
                LEAD(transaction_date) OVER (PARTITION BY store_id, item_id ORDER BY transaction_date)
                  AS first_sale_after,
                COUNT(*) OVER (PARTITION BY store_id, item_id) AS selling_days
         FROM d)
"""

DAILY_ITEM_SALES_SQL = _DAYS_CTE + """
SELECT store_id, item_id, sale_date, units, gmv, CAST(gmv AS DOUBLE) / NULLIF(units, 0) AS avg_price FROM ds
"""

SELLING_PAIRS_SQL = _DAYS_CTE + """
SELECT store_id, item_id, COUNT(*) AS selling_days, MIN(transaction_date) AS first_sale,
       MAX(transaction_date) AS last_sale,
       100.0 * COUNT(*) / (SELECT MAX(transaction_date) - MIN(transaction_date) + 1 FROM d) AS share_days_pct
FROM d GROUP BY store_id, item_id HAVING COUNT(*) >= 5
"""

STOCK_GAPS_SQL = _DAYS_CTE + """
SELECT store_id, item_id, last_sale_before, first_sale_after,
       CAST(first_sale_after - last_sale_before - 1 AS INTEGER) AS gap_days, selling_days
FROM gaps WHERE selling_days >= 5 AND first_sale_after - last_sale_before - 1 >= 3
"""

LOST_GMV_BY_LINE_SQL = _DAYS_CTE + """,
g AS (SELECT * FROM gaps WHERE selling_days >= 5 AND first_sale_after - last_sale_before - 1 >= 3),
m AS (SELECT g.store_id, g.item_id, g.last_sale_before, g.first_sale_after,
             CAST(g.first_sale_after - g.last_sale_before - 1 AS BIGINT) AS gap_days,
             (200 * SUM(hl.quantity) + COUNT(hl.quantity)) // (2 * COUNT(hl.quantity)) AS qty_c,
             (2 * CAST(SUM(hl.unit_price) * 100 AS BIGINT) + COUNT(hl.unit_price)) // (2 * COUNT(hl.unit_price))
               AS price_c
      FROM g JOIN hl ON hl.store_id = g.store_id AND hl.item_id = g.item_id
                    AND hl.transaction_date BETWEEN g.last_sale_before - 14 AND g.last_sale_before
      GROUP BY g.store_id, g.item_id, g.last_sale_before, g.first_sale_after)
SELECT m.store_id, m.item_id, p.category, last_sale_before, first_sale_after, CAST(gap_days AS INTEGER) AS gap_days,
       qty_c / 100.0 AS avg_qty, price_c / 100.0 AS avg_price,
       ((2 * qty_c * gap_days * price_c + 100) // 200) / 100.0 AS lost_gmv
FROM m JOIN p ON p.item_id = m.item_id
"""

LOST_GMV_BY_DAY_SQL = _DAYS_CTE + """,
w AS (SELECT store_id, item_id, sale_date,
             LEAD(sale_date) OVER (PARTITION BY store_id, item_id ORDER BY sale_date) AS first_sale_after,
             COUNT(*) OVER (PARTITION BY store_id, item_id) AS n,
             AVG(CAST(units AS DOUBLE)) OVER (PARTITION BY store_id, item_id ORDER BY sale_date
                 RANGE BETWEEN INTERVAL 13 DAYS PRECEDING AND CURRENT ROW) AS roll_units,
             AVG(CAST(gmv AS DOUBLE) / NULLIF(units, 0)) OVER (PARTITION BY store_id, item_id ORDER BY sale_date
                 RANGE BETWEEN INTERVAL 13 DAYS PRECEDING AND CURRENT ROW) AS roll_price
      FROM ds)
SELECT w.store_id, w.item_id, p.category, p.vendor_id, sale_date AS last_sale_before, first_sale_after,
       CAST(first_sale_after - sale_date - 1 AS INTEGER) AS gap_days, roll_units, roll_price,
       roll_units * (first_sale_after - sale_date - 1) * roll_price AS lost_gmv
FROM w LEFT JOIN p ON p.item_id = w.item_id
WHERE n >= 5 AND first_sale_after - sale_date - 1 >= 3
"""

DAYS_WITHOUT_SALE_SQL = _DAYS_CTE + """
SELECT store_id, item_id, MAX(transaction_date) AS last_sale_date,
       CAST((SELECT MAX(transaction_date) FROM d) - MAX(transaction_date) AS INTEGER) AS days_without_sale,
       (SELECT MAX(transaction_date) FROM d) - MAX(transaction_date) >= 3 AS active_stockout
FROM d GROUP BY store_id, item_id
"""

TOP_STOCK_GAPS_SQL = "WITH lg AS (" + LOST_GMV_BY_DAY_SQL + """)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY lost_gmv DESC NULLS LAST, store_id, item_id, last_sale_before) AS INTEGER)
         AS position, store_id, item_id, category, gap_days, lost_gmv
FROM lg ORDER BY position LIMIT 10
"""

LOST_GMV_BY_GROUP_SQL = "WITH lg AS (" + LOST_GMV_BY_DAY_SQL + """),
c AS (SELECT 'category' AS dimension, category AS group_value, COUNT(*) AS gaps, SUM(lost_gmv) AS lost_gmv
      FROM lg GROUP BY category),
v AS (SELECT 'vendor' AS dimension, vendor_id AS group_value, COUNT(*) AS gaps, SUM(lost_gmv) AS lost_gmv
      FROM lg WHERE vendor_id IS NOT NULL GROUP BY vendor_id
      ORDER BY lost_gmv DESC NULLS LAST, vendor_id LIMIT 5),
u AS (SELECT * FROM c UNION ALL SELECT * FROM v)
SELECT dimension, group_value, gaps, lost_gmv,
       CAST(ROW_NUMBER() OVER (PARTITION BY dimension ORDER BY lost_gmv DESC NULLS LAST, group_value) AS INTEGER)
         AS position
FROM u
"""

LOST_GMV_PLAUSIBILITY_SQL = "WITH lg AS (" + LOST_GMV_BY_DAY_SQL + "), real AS (" + BASIS_SQL + """
SELECT CAST(COALESCE(SUM(line_gmv), 0) AS DECIMAL(18,2)) AS real_gmv FROM kl WHERE status = 'COMPLETED')
SELECT COUNT(*) AS gaps, SUM(lost_gmv) AS total_lost, (SELECT real_gmv FROM real) AS real_gmv,
       100.0 * SUM(lost_gmv) / NULLIF(CAST((SELECT real_gmv FROM real) AS DOUBLE), 0) AS lost_pct
FROM lg
"""

ACTIVE_STOCKOUTS_SQL = "WITH dws AS (" + DAYS_WITHOUT_SALE_SQL + "), ts AS (" + TOP_SKUS_SQL + """)
SELECT dws.store_id, st.store_name, dws.item_id, pr.item_name, pr.category, dws.days_without_sale,
       dws.days_without_sale > 14 AS severe
FROM dws
JOIN (SELECT DISTINCT item_id FROM ts) top ON top.item_id = dws.item_id
JOIN (SELECT DISTINCT store_id, store_name FROM stores) st ON st.store_id = dws.store_id
JOIN (SELECT DISTINCT item_id, item_name, category FROM products) pr ON pr.item_id = dws.item_id
WHERE dws.active_stockout
"""

WEIGHTED_STOCKOUT_DAYS_SQL = "WITH lg AS (" + LOST_GMV_BY_DAY_SQL + "), ts AS (" + TOP_SKUS_SQL + """)
SELECT store_id, CAST(date_trunc('month', last_sale_before) AS DATE) AS month, COUNT(*) AS gaps,
       SUM(gap_days) AS gap_days, SUM(gap_days * roll_units * roll_price) AS weighted_days,
       COUNT(*) FILTER (WHERE gap_days > 3) AS long_gaps
FROM lg WHERE item_id IN (SELECT item_id FROM ts)
GROUP BY 1, 2
"""

STOCKOUT_FALSE_POSITIVES_SQL = _DAYS_CTE + """,
g AS (SELECT store_id, item_id, last_sale_before, first_sale_after, selling_days,
             CAST(first_sale_after - last_sale_before - 1 AS INTEGER) AS gap_days
      FROM gaps WHERE first_sale_after - last_sale_before - 1 >= 3),
hd AS (SELECT DISTINCT store_id, transaction_date FROM transactions),
cov AS (SELECT g.store_id, g.item_id, g.last_sale_before, COUNT(hd.transaction_date) AS header_days
        FROM g LEFT JOIN hd ON hd.store_id = g.store_id AND hd.transaction_date > g.last_sale_before
                           AND hd.transaction_date < g.first_sale_after
        GROUP BY 1, 2, 3)
SELECT g.store_id, g.item_id, g.last_sale_before, g.gap_days,
       CASE WHEN c.header_days = 0 THEN 'STORE_OUTAGE' WHEN g.selling_days < 5 THEN 'SHORT_HISTORY' END AS reason
FROM g JOIN cov c ON c.store_id = g.store_id AND c.item_id = g.item_id AND c.last_sale_before = g.last_sale_before
WHERE c.header_days = 0 OR g.selling_days < 5
"""


def unusual_stock_gaps(t: Tables, min_gap: int = 3, min_days: int = 5, max_chance: float = 0.0005) -> DataFrame:
    """Stock gaps too long for the pair's own selling rhythm, with the GMV lost at its usual pace.

    Days count only when the store was open, that is, recorded any sale. A gap is unusual if a pair
    that sells as often as this one does outside the gap would hardly ever pause so long.
    """
    of_store = Window.partitionBy("store_id").orderBy("transaction_date")  # a row for each day of the history
    opened = headers(t).select("store_id", "transaction_date").distinct().withColumn("at", F.row_number().over(of_store))
    days = header_lines(t, COMPLETED).groupBy(*PAIR, "transaction_date").agg(F.sum("line_gmv").alias("gmv"))
    pair = Window.partitionBy(*PAIR)
    following = pair.orderBy("transaction_date")
    gaps = days.join(opened, ["store_id", "transaction_date"]).select(
        *PAIR, F.col("transaction_date").alias("last_sale_before"),
        F.lead("transaction_date").over(following).alias("first_sale_after"),
        (F.lead("at").over(following) - F.col("at") - 1).cast("int").alias("gap_days"),
        F.count("*").over(pair).alias("sold_days"), (F.max("at").over(pair) - F.min("at").over(pair) + 1).alias("open_days"),
        F.coalesce(F.sum("gmv").over(pair), F.lit(0)).cast("double").alias("gmv"))
    other = F.col("open_days") - F.col("gap_days")
    return (gaps.where((F.col("sold_days") >= min_days) & (F.col("gap_days") >= min_gap))
            .withColumn("rate", F.col("sold_days") / other).withColumn("chance", F.pow(1 - F.col("rate"), F.col("gap_days")))
            .where(F.col("chance") < max_chance)
            .select(*PAIR, "last_sale_before", "first_sale_after", "gap_days", "rate", "chance",
                    (F.col("gap_days") * F.col("gmv") / other).alias("lost_gmv")))


UNUSUAL_STOCK_GAPS_SQL = BASIS_SQL + """,
o AS (SELECT DISTINCT store_id, transaction_date AS d FROM h),
days AS (SELECT store_id, item_id, transaction_date AS d, SUM(line_gmv) AS g FROM hl WHERE status = 'COMPLETED' GROUP BY ALL),
a AS (SELECT store_id, item_id, COUNT(*) AS n, MIN(d) AS lo, MAX(d) AS hi, COALESCE(SUM(g), 0)::DOUBLE AS g FROM days GROUP BY ALL),
x AS (SELECT store_id, item_id, d, LEAD(d) OVER (PARTITION BY store_id, item_id ORDER BY d) AS e FROM days),
c AS (SELECT *, SUM(1) OVER (PARTITION BY store_id ORDER BY d) AS k FROM o),
y AS (SELECT x.*, a.n, a.g, c2.k - c1.k - 1 AS gap, c4.k - c3.k + 1 - (c2.k - c1.k - 1) AS other
      FROM x JOIN a ON a.store_id = x.store_id AND a.item_id = x.item_id
      JOIN c c1 ON c1.store_id = x.store_id AND c1.d = x.d JOIN c c2 ON c2.store_id = x.store_id AND c2.d = x.e
      JOIN c c3 ON c3.store_id = x.store_id AND c3.d = a.lo JOIN c c4 ON c4.store_id = x.store_id AND c4.d = a.hi)
SELECT store_id, item_id, d AS last_sale_before, e AS first_sale_after, CAST(gap AS INTEGER) AS gap_days, n / other AS rate,
       POW(1 - n / other, gap) AS chance, gap * g / other AS lost_gmv
FROM y WHERE n >= 5 AND gap >= 3 AND POW(1 - n / other, gap) < 0.0005
"""
