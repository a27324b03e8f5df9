"""Dashboard pages for every choice of country, format and region, so that all pages follow the same slicers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.functions.columns import MONEY, as_date, change_pct, safe_div
from shelfspark.operators.basis import BASIS_SQL, COMPLETED, dealt, header_lines, sales_fact, stores_dim
from shelfspark.operators.dashboard import SLICERS, each_selection
from shelfspark.operators.stores import COMP_CUTOFF
from shelfspark.sources.tables import Tables

ACTIVE_DAYS = (7, 28, 91)
MONTHS = tuple(dt.date(2025, m, 1) for m in range(1, 7))


def active_customers_by_selection(t: Tables, spans: tuple[int, ...] = ACTIVE_DAYS) -> DataFrame:
    """Distinct loyalty customers who bought on each day, and in the days up to it, for every selection of stores.

    A customer is active for a span of days from one purchase on, until a whole span passes
    without another. So it is enough to count, for each day, who becomes active and whose last purchase
    before such a pause was made; the running difference is the number of active customers.
    All visits of a customer are dealt to one task before they are repeated for each selection.
    """
    bought = header_lines(t, COMPLETED, with_gmv=False).where(F.col("loyalty_card") & F.col("customer_id").isNotNull())
    stores = stores_dim(t).select("store_id", *SLICERS)
    visits = (bought.select("store_id", "customer_id", F.col("transaction_date").alias("activity_date")).distinct()
              .join(stores, "store_id"))
    customer = Window.partitionBy(*SLICERS, "customer_id").orderBy("activity_date")
    pause = lambda since, until: F.coalesce(F.datediff(until, since), F.lit(max(spans) + 1))
    days = (each_selection(dealt(t, visits, "customer_id"), "customer_id", "activity_date").distinct()
            .withColumn("before", pause(F.lag("activity_date").over(customer), F.col("activity_date")))
            .withColumn("after", pause(F.col("activity_date"), F.lead("activity_date").over(customer))))
    daily = days.groupBy(*SLICERS, "activity_date").agg(
        F.count("*").alias("active_1d"), *[F.count_if(F.col("before") > n).alias(f"in_{n}") for n in spans],
        *[F.count_if(F.col("after") > n).alias(f"out_{n}") for n in spans])

    span = visits.agg(F.sequence(F.min("activity_date"), F.max("activity_date"))).scalar()
    calendar = each_selection(stores).distinct().withColumn("activity_date", F.explode(span))
    counts = [c for c in daily.columns if c not in (*SLICERS, "activity_date")]
    every_day = daily.unionByName(calendar, allowMissingColumns=True).groupBy(*SLICERS, "activity_date").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts])
    so_far = Window.partitionBy(*SLICERS).orderBy("activity_date").rowsBetween(Window.unboundedPreceding, 0)
    past = lambda n: Window.partitionBy(*SLICERS).orderBy("activity_date").rowsBetween(Window.unboundedPreceding, -n)
    return every_day.select(*SLICERS, "activity_date", "active_1d", *[
        (F.sum(f"in_{n}").over(so_far) - F.coalesce(F.sum(f"out_{n}").over(past(n)), F.lit(0))).alias(f"active_{n}d")
        for n in spans])


def selection_dashboard(t: Tables, top: DataFrame, months: tuple[dt.date, ...] = MONTHS, cutoff: str = COMP_CUTOFF) -> DataFrame:
    """Comparable sales, stores in alert and open stock-outs of each month, for every selection of stores.

    One aggregate by store and item feeds all three: sales of each month and of the year before, and
    the last sale up to each month's end. ``top`` holds the items whose stock-outs count. Peers of a store
    are all stores of its format, whatever is selected.
    """
    sold, total = F.col("transaction_date"), lambda c: F.coalesce(F.sum(c), F.lit(0)).cast(MONEY)
    fact = sales_fact(t, with_cost=False).where((F.col("status") == COMPLETED) & (sold <= F.last_day(F.lit(max(months)))))
    of_month = lambda m: sold.between(m, F.last_day(m))
    pairs = fact.groupBy("store_id", "item_id").agg(*[c for i, m in enumerate(map(F.lit, months)) for c in (
        F.sum(F.when(of_month(m), F.col("line_gmv"))).alias(f"gmv_{i}"),
        F.sum(F.when(of_month(F.add_months(m, -12)), F.col("line_gmv"))).alias(f"prior_{i}"),
        (F.datediff(F.last_day(m), F.max(F.when(sold <= F.last_day(m), sold))) >= 3).alias(f"open_{i}"))])
    pairs = pairs.join(top.select("item_id", F.lit(True).alias("top")), "item_id", "left")
    by_store = pairs.groupBy("store_id").agg(F.array(*[F.struct(
        F.lit(m).alias("month_start"), total(f"gmv_{i}").alias("gmv"), total(f"prior_{i}").alias("prior"),
        F.count_if(F.col(f"open_{i}") & F.col("top")).alias("open")) for i, m in enumerate(months)]).alias("sales"))
    none = F.array(*[F.struct(F.lit(m).alias("month_start"), F.lit(0).cast(MONEY).alias("gmv"), F.lit(0).cast(MONEY).alias("prior"),
                              F.lit(0).cast("long").alias("open")) for m in months])
    stores = stores_dim(t).join(by_store, "store_id", "left").select(
        "store_id", *SLICERS, "size_sqm", F.coalesce(F.col("opening_date") <= as_date(cutoff), F.lit(False)).alias("comparable"),
        F.inline(F.coalesce("sales", none)))
    per_sqm = safe_div("gmv", F.when(F.col("size_sqm") > 0, F.col("size_sqm")))
    p25 = F.percentile(F.when(F.col("gmv") > 0, per_sqm), F.lit(0.25)).over(Window.partitionBy("format", "month_start"))
    stores = stores.withColumn("alert", F.coalesce(per_sqm, F.lit(0.0)) < p25)
    comp = lambda c: total(F.when(F.col("comparable"), F.col(c)))
    return (each_selection(stores, "month_start", "comparable", "gmv", "prior", "alert", "open").groupBy(*SLICERS, "month_start")
            .agg(comp("gmv").alias("comp_gmv"), comp("prior").alias("comp_gmv_prior"),
                 F.count_if("alert").alias("stores_in_alert"), F.sum("open").alias("open_stockouts"))
            .select(*SLICERS, "month_start", "comp_gmv", "comp_gmv_prior",
                    change_pct("comp_gmv", "comp_gmv_prior").alias("comp_growth_pct"), "stores_in_alert", "open_stockouts"))


# Reference SQL (DuckDB): stores of every selection, then plain counts over them.
SELECTED_STORES_CTE = """,
ss AS (SELECT DISTINCT CASE WHEN m & 1 > 0 THEN country END AS country, CASE WHEN m & 2 > 0 THEN format END AS format,
              CASE WHEN m & 4 > 0 THEN region END AS region, store_id FROM s, range(8) r(m)),
sel AS (SELECT DISTINCT country, format, region FROM ss)"""

ACTIVE_CUSTOMERS_BY_SELECTION_SQL = BASIS_SQL + SELECTED_STORES_CTE + """,
b AS (SELECT DISTINCT store_id, customer_id, transaction_date AS d FROM hl JOIN s USING (store_id)
      WHERE status = 'COMPLETED' AND hl.loyalty_card AND customer_id IS NOT NULL),
cal AS (SELECT unnest(generate_series(MIN(d), MAX(d), INTERVAL 1 DAY))::DATE AS day FROM b),
sb AS (SELECT DISTINCT country, format, region, customer_id, d FROM ss JOIN b USING (store_id)),
n AS (SELECT country, format, region, day, COUNT(DISTINCT customer_id) FILTER (d = day) AS a1,
             COUNT(DISTINCT customer_id) FILTER (d > day - 7) AS a7, COUNT(DISTINCT customer_id) FILTER (d > day - 28) AS a28,
             COUNT(DISTINCT customer_id) AS a91
      FROM sb JOIN cal ON d BETWEEN day - 90 AND day GROUP BY ALL)
SELECT sel.country, sel.format, sel.region, cal.day AS activity_date, COALESCE(a1, 0) AS active_1d, COALESCE(a7, 0) AS active_7d,
       COALESCE(a28, 0) AS active_28d, COALESCE(a91, 0) AS active_91d
FROM sel CROSS JOIN cal LEFT JOIN n ON n.day = cal.day AND n.country IS NOT DISTINCT FROM sel.country
  AND n.format IS NOT DISTINCT FROM sel.format AND n.region IS NOT DISTINCT FROM sel.region
"""

SELECTION_DASHBOARD_SQL = BASIS_SQL + SELECTED_STORES_CTE + """,
f AS (SELECT * FROM fact WHERE status = 'COMPLETED'),
i AS (SELECT item_id, ROW_NUMBER() OVER (ORDER BY COALESCE(SUM(line_gmv), 0) DESC, item_id) AS pos, COUNT(*) OVER () AS n
      FROM kl WHERE status = 'COMPLETED' GROUP BY item_id),
m AS (SELECT unnest(generate_series(DATE '2025-01-01', DATE '2025-06-01', INTERVAL 1 MONTH))::DATE AS m),
sm AS (SELECT s.*, m, COALESCE((SELECT SUM(line_gmv) FROM f WHERE f.store_id = s.store_id
                                AND date_trunc('month', f.transaction_date) = m), 0) AS gmv,
              COALESCE((SELECT SUM(line_gmv) FROM f WHERE f.store_id = s.store_id
                        AND date_trunc('month', f.transaction_date) = m - INTERVAL 12 MONTH), 0) AS prior
       FROM s, m),
peers AS (SELECT format, m, QUANTILE_CONT(gmv::DOUBLE / size_sqm, 0.25) AS p25 FROM sm WHERE gmv > 0 AND size_sqm > 0 GROUP BY ALL),
o AS (SELECT store_id, m, COUNT(*) AS open FROM (
        SELECT store_id, item_id, m, MAX(transaction_date) AS last FROM f, m WHERE transaction_date <= last_day(m)
          AND item_id IN (SELECT item_id FROM i WHERE pos <= CEIL(0.2 * n)) GROUP BY ALL)
      WHERE last_day(m) - last >= 3 GROUP BY ALL),
x AS (SELECT sm.store_id, sm.m, gmv, prior, opening_date <= DATE '2024-05-30' AS comp, COALESCE(open, 0) AS open,
             COALESCE(CASE WHEN size_sqm > 0 THEN gmv::DOUBLE / size_sqm END, 0) < p25 AS alert
      FROM sm LEFT JOIN peers ON peers.format = sm.format AND peers.m = sm.m LEFT JOIN o ON o.store_id = sm.store_id AND o.m = sm.m)
SELECT country, format, region, m AS month_start, COALESCE(SUM(gmv) FILTER (comp), 0) AS comp_gmv,
       COALESCE(SUM(prior) FILTER (comp), 0) AS comp_gmv_prior,
       100 * (comp_gmv - comp_gmv_prior)::DOUBLE / NULLIF(comp_gmv_prior, 0) AS comp_growth_pct,
       COUNT(*) FILTER (alert) AS stores_in_alert, SUM(open) AS open_stockouts
FROM ss JOIN x USING (store_id) GROUP BY ALL
"""
