"""Dashboard measures materialised as tables.

Each function fixes the grain a dashboard visual shows and applies its
filters in the order the measures define: peer percentiles are computed
over all stores of a format before any store filter, and area is summed
on the store dimension, never after joining to the fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.functions.columns import MONEY, as_date, change_pct, month_start, safe_div, week_start
from shelfspark.operators.basis import BASIS_SQL, COMPLETED, sales_fact, stores_dim
from shelfspark.operators.kpis import transaction_facts
from shelfspark.operators.stores import COMP_CUTOFF, CURRENT, QUARTER
from shelfspark.sources.tables import Tables

BAJO = "BAJO_RENDIMIENTO"
RED, GREEN = "#C0392B", "#27AE60"


def format_area(t: Tables) -> DataFrame:
    """Sum of store areas per format, idle stores included, NULL skipped."""
    return stores_dim(t).groupBy("format").agg(F.sum("size_sqm").cast("long").alias("area"))


def base_measures(t: Tables) -> DataFrame:
    """GMV, transactions, ticket, area and space productivity per format and week."""
    tx = (transaction_facts(t).where(F.col("status") == COMPLETED)
          .join(stores_dim(t).select("store_id", "format"), "store_id"))
    agg = (tx.groupBy("format", week_start("transaction_date").alias("week_start"))
           .agg(F.coalesce(F.sum("tx_gmv"), F.lit(0)).cast(MONEY).alias("gmv"), F.count("*").alias("transactions")))
    area = F.when(F.col("area") > 0, F.col("area"))
    return (agg.join(format_area(t), "format", "left")
            .select("format", "week_start", "gmv", "transactions", safe_div("gmv", "transactions").alias("ticket"),
                    "area", safe_div("gmv", area).alias("gmv_per_sqm"),
                    safe_div("transactions", area).alias("tx_per_sqm")))


def week_over_week(base: DataFrame) -> DataFrame:
    """Change against the week 7 days earlier; an empty current week counts as 0 (-100%)."""
    cur = base.select("format", "week_start", "gmv", "ticket", "transactions", "gmv_per_sqm")
    prev = base.select("format", F.date_add("week_start", 7).alias("week_start"),
                       F.col("gmv").alias("gmv_prev"), F.col("ticket").alias("ticket_prev"),
                       F.col("transactions").alias("tx_prev"), F.col("gmv_per_sqm").alias("gmv_per_sqm_prev"))
    j = cur.join(prev, ["format", "week_start"], "full")
    gmv = F.coalesce(F.col("gmv"), F.lit(0)).cast(MONEY)
    return j.select(
        "format", "week_start", gmv.alias("gmv"), F.col("gmv_prev").cast(MONEY).alias("gmv_prev"),
        change_pct(gmv, "gmv_prev").alias("gmv_wow_pct"),
        F.coalesce(F.col("ticket"), F.lit(0.0)).alias("ticket"), "ticket_prev",
        change_pct(F.coalesce(F.col("ticket"), F.lit(0.0)), "ticket_prev").alias("ticket_wow_pct"),
        change_pct(F.coalesce(F.col("transactions"), F.lit(0)), "tx_prev").alias("tx_wow_pct"),
        change_pct(F.coalesce(F.col("gmv_per_sqm"), F.lit(0.0)), "gmv_per_sqm_prev").alias("gmv_per_sqm_wow_pct"))


def headline_cards(t: Tables) -> DataFrame:
    """Four chain-wide cards for the latest week: value, change against the previous week, direction."""
    tx = transaction_facts(t).where(F.col("status") == COMPLETED)
    latest = week_start(tx.agg(F.max("transaction_date")).scalar())
    area = stores_dim(t).agg(F.sum("size_sqm")).scalar()
    wk = week_start("transaction_date")
    is_cur, is_prev = wk == latest, wk == F.date_sub(latest, 7)
    s = tx.where(is_cur | is_prev).agg(
        F.coalesce(F.sum(F.when(is_cur, F.col("tx_gmv"))), F.lit(0)).cast("double").alias("gmv"),
        F.coalesce(F.sum(F.when(is_prev, F.col("tx_gmv"))), F.lit(0)).cast("double").alias("gmv_p"),
        F.count(F.when(is_cur, True)).cast("double").alias("tx"),
        F.count(F.when(is_prev, True)).cast("double").alias("tx_p"))
    def card(name: str, value, prev):
        return F.struct(F.lit(name).alias("metric"), value.cast("double").alias("value"),
                        prev.cast("double").alias("prev_value"))

    cards = F.explode(F.array(
        card("gmv", F.col("gmv"), F.col("gmv_p")),
        card("transactions", F.col("tx"), F.col("tx_p")),
        card("ticket", safe_div("gmv", "tx"), safe_div("gmv_p", "tx_p")),
        card("gmv_per_sqm", safe_div("gmv", area), safe_div("gmv_p", area))))
    out = s.select(cards.alias("c")).select("c.metric", "c.value", "c.prev_value")
    chg = change_pct("value", "prev_value")
    return out.select("metric", "value", "prev_value", chg.alias("change_pct"),
                      F.when(chg > 0, "UP").when(chg < 0, "DOWN").when(chg == 0, "FLAT").alias("direction"))


def comp_sales_trend(t: Tables, current=CURRENT, cutoff=COMP_CUTOFF) -> DataFrame:
    """Weekly comparable-store GMV against the same calendar days a year earlier, per format.

    Each prior-year day is moved forward one calendar year (29 February
    lands on 28 February), so both years bucket into the current weeks
    in one aggregation. Weeks without sales have a row of zeros.
    """
    comp = stores_dim(t).where(F.col("opening_date") <= as_date(cutoff)).select("store_id", "format")
    fact = (sales_fact(t, with_cost=False).where(F.col("status") == COMPLETED)
            .join(comp, "store_id"))
    lo, hi = as_date(current[0]), as_date(current[1])
    d = F.col("transaction_date")
    moved = F.add_months(d, 12)
    in_cur = d.between(lo, hi)
    in_ly = moved.between(lo, hi)
    day = F.when(in_cur, d).when(in_ly, moved)
    agg = (fact.where(in_cur | in_ly)
           .groupBy("format", week_start(day).alias("week_start"))
           .agg(F.coalesce(F.sum(F.when(in_cur, F.col("line_gmv"))), F.lit(0)).cast(MONEY).alias("gmv_comp"),
                F.coalesce(F.sum(F.when(in_ly, F.col("line_gmv"))), F.lit(0)).cast(MONEY).alias("gmv_comp_ly")))
    weeks = comp.select("format").distinct().withColumn(
        "week_start", F.explode(F.sequence(week_start(lo), hi, F.expr("INTERVAL 7 DAYS"))))
    money = lambda c: F.coalesce(c, F.lit(0)).cast(MONEY).alias(c)
    return (weeks.join(agg, ["format", "week_start"], "left")
            .select("format", "week_start", money("gmv_comp"), money("gmv_comp_ly"))
            .withColumn("growth_pct", change_pct("gmv_comp", "gmv_comp_ly")))


def peer_performance(t: Tables, quarter=QUARTER) -> DataFrame:
    """Quarterly GMV per square metre against the p25 of all stores of the format."""
    fact = (sales_fact(t, with_cost=False).where(F.col("status") == COMPLETED)
            .where(F.col("transaction_date").between(as_date(quarter[0]), as_date(quarter[1]))))
    g = fact.groupBy("store_id").agg(F.sum("line_gmv").alias("_g"))
    s = (stores_dim(t).select("store_id", "format", "size_sqm").join(g, "store_id", "left")
         .select("store_id", "format", F.coalesce(F.col("_g"), F.lit(0)).cast(MONEY).alias("gmv"), "size_sqm"))
    s = s.withColumn("gmv_per_sqm", safe_div("gmv", F.when(F.col("size_sqm") > 0, F.col("size_sqm"))))
    peer_value = F.when(F.col("gmv") > 0, F.col("gmv_per_sqm"))
    p25 = F.percentile(peer_value, F.lit(0.25)).over(Window.partitionBy("format"))
    s = s.withColumn("p25_format", p25)
    flag = F.when(F.coalesce(F.col("gmv_per_sqm"), F.lit(0.0)) < F.col("p25_format"), F.lit(BAJO)).otherwise(F.lit("OK"))
    return s.select("store_id", "format", "gmv", "gmv_per_sqm", "p25_format", flag.alias("flag"),
                    F.when(flag == BAJO, F.lit(RED)).otherwise(F.lit(GREEN)).alias("color"))


def stores_in_alert(peer: DataFrame, t: Tables) -> DataFrame:
    return (peer.join(stores_dim(t).select("store_id", "country"), "store_id")
            .groupBy("country", "format")
            .agg(F.count("*").alias("stores"), F.count(F.when(F.col("flag") == BAJO, True)).alias("stores_in_alert")))


def format_ranking(peer: DataFrame) -> DataFrame:
    w = Window.partitionBy("format").orderBy(F.coalesce(F.col("gmv_per_sqm"), F.lit(0.0)).desc())
    return peer.select("store_id", "format", "gmv_per_sqm", F.dense_rank().over(w).cast("int").alias("rank_in_format"))


def retention_grid(t: Tables, customers: DataFrame, offsets=(0, 1, 2, 3, 6)) -> DataFrame:
    """Cohort retention over fixed offsets counting sales of any status.

    ``customers`` is the customer dimension (``dim_customer``). Cells are
    generated per cohort by exploding the offsets, so no grid join is needed.
    """
    every = sales_fact(t, with_cost=False)
    last_month = every.agg(F.max(month_start("transaction_date"))).scalar()
    fact = every.where(F.col("customer_id").isNotNull())
    cohort = (customers.where(F.col("is_identified"))
              .select("customer_id", month_start("first_purchase_date").alias("cohort_month")))
    sizes = cohort.groupBy("cohort_month").agg(F.count("*").alias("cohort_customers"))
    grid = (sizes.select("cohort_month", "cohort_customers",
                         F.explode(F.array(*[F.lit(k) for k in offsets])).alias("month_offset"))
            .where(F.add_months("cohort_month", F.col("month_offset")) <= last_month))
    active = (fact.select("customer_id", month_start("transaction_date").alias("_m")).distinct()
              .join(cohort, "customer_id")
              .withColumn("month_offset", (F.year("_m") * 12 + F.month("_m")
                                           - F.year("cohort_month") * 12 - F.month("cohort_month")).cast("int"))
              .where(F.col("month_offset").isin(list(offsets)))
              .groupBy("cohort_month", "month_offset").agg(F.count("*").alias("retained")))
    return (grid.join(active, ["cohort_month", "month_offset"], "left")
            .select("cohort_month", F.col("month_offset").cast("int").alias("month_offset"), "cohort_customers",
                    F.coalesce(F.col("retained"), F.lit(0)).alias("retained"))
            .withColumn("retention_pct", F.col("retained") * 100.0 / F.col("cohort_customers")))


# Reference SQL (DuckDB) for tests.
BASE_MEASURES_SQL = BASIS_SQL + """,
ar AS (SELECT format, SUM(size_sqm) AS area FROM s GROUP BY format),
m AS (SELECT format, CAST(date_trunc('week', transaction_date) AS DATE) AS week_start,
             COALESCE(SUM(line_gmv), 0) AS gmv, COUNT(DISTINCT transaction_id) AS transactions
      FROM fact WHERE status = 'COMPLETED' GROUP BY format, week_start)
SELECT m.format, m.week_start, CAST(m.gmv AS DECIMAL(18,2)) AS gmv, m.transactions,
       CAST(m.gmv AS DOUBLE) / m.transactions AS ticket, CAST(ar.area AS BIGINT) AS area,
       CAST(m.gmv AS DOUBLE) / NULLIF(ar.area, 0) AS gmv_per_sqm, m.transactions / NULLIF(ar.area, 0) AS tx_per_sqm
FROM m LEFT JOIN ar ON ar.format = m.format
"""

RETENTION_GRID_SQL = BASIS_SQL + """,
dc AS (SELECT customer_id, CAST(date_trunc('month', MIN(transaction_date)) AS DATE) AS cohort_month
       FROM h WHERE customer_id IS NOT NULL GROUP BY customer_id),
sz AS (SELECT cohort_month, COUNT(*) AS cohort_customers FROM dc GROUP BY cohort_month),
lm AS (SELECT MAX(year(transaction_date) * 12 + month(transaction_date)) AS last_m FROM fact),
offs AS (SELECT UNNEST([0, 1, 2, 3, 6]) AS month_offset),
act AS (SELECT DISTINCT customer_id, year(transaction_date) * 12 + month(transaction_date) AS m
        FROM fact WHERE customer_id IS NOT NULL),
ret AS (SELECT dc.cohort_month, a.m - (year(dc.cohort_month) * 12 + month(dc.cohort_month)) AS month_offset,
               COUNT(*) AS retained
        FROM act a JOIN dc ON dc.customer_id = a.customer_id GROUP BY 1, 2)
SELECT sz.cohort_month, CAST(offs.month_offset AS INTEGER) AS month_offset, sz.cohort_customers,
       COALESCE(ret.retained, 0) AS retained, 100.0 * COALESCE(ret.retained, 0) / sz.cohort_customers AS retention_pct
FROM sz CROSS JOIN offs
LEFT JOIN ret ON ret.cohort_month = sz.cohort_month AND ret.month_offset = offs.month_offset
WHERE year(sz.cohort_month) * 12 + month(sz.cohort_month) + offs.month_offset <= (SELECT last_m FROM lm)
"""

PEER_PERFORMANCE_SQL = BASIS_SQL + """,
q AS (SELECT store_id, SUM(line_gmv) AS gmv FROM fact
      WHERE status = 'COMPLETED' AND transaction_date BETWEEN DATE '2025-04-01' AND DATE '2025-06-30'
      GROUP BY store_id),
pp AS (SELECT s.store_id, s.format, CAST(COALESCE(q.gmv, 0) AS DECIMAL(18,2)) AS gmv,
              CAST(COALESCE(q.gmv, 0) AS DOUBLE) / NULLIF(s.size_sqm, 0) AS gmv_per_sqm
       FROM s LEFT JOIN q ON q.store_id = s.store_id),
p25 AS (SELECT format, quantile_cont(gmv_per_sqm, 0.25) AS p25_format FROM pp
        WHERE gmv > 0 AND gmv_per_sqm IS NOT NULL GROUP BY format)
SELECT pp.store_id, pp.format, pp.gmv, pp.gmv_per_sqm, p25.p25_format,
       CASE WHEN COALESCE(pp.gmv_per_sqm, 0) < p25.p25_format THEN 'BAJO_RENDIMIENTO' ELSE 'OK' END AS flag,
       CASE WHEN COALESCE(pp.gmv_per_sqm, 0) < p25.p25_format THEN '#C0392B' ELSE '#27AE60' END AS color
FROM pp LEFT JOIN p25 ON p25.format = pp.format
"""

STORES_IN_ALERT_SQL = "WITH pp AS (" + PEER_PERFORMANCE_SQL + """)
SELECT st.country, pp.format, COUNT(*) AS stores, COUNT(*) FILTER (WHERE pp.flag = 'BAJO_RENDIMIENTO') AS stores_in_alert
FROM pp JOIN (SELECT DISTINCT store_id, country FROM stores) st ON st.store_id = pp.store_id
GROUP BY st.country, pp.format
"""

FORMAT_RANKING_SQL = "WITH pp AS (" + PEER_PERFORMANCE_SQL + """)
SELECT store_id, format, gmv_per_sqm,
       CAST(DENSE_RANK() OVER (PARTITION BY format ORDER BY COALESCE(gmv_per_sqm, 0) DESC) AS INTEGER) AS rank_in_format
FROM pp
"""

WEEK_OVER_WEEK_SQL = "WITH b AS (" + BASE_MEASURES_SQL + """),
k AS (SELECT format, week_start FROM b UNION SELECT format, CAST(week_start + INTERVAL 7 DAY AS DATE) FROM b),
j AS (SELECT k.format, k.week_start,
             COALESCE(c.gmv, 0) AS gmv, p.gmv AS gmv_prev,
             CAST(COALESCE(c.ticket, 0) AS DOUBLE) AS ticket, CAST(p.ticket AS DOUBLE) AS ticket_prev,
             CAST(COALESCE(c.transactions, 0) AS DOUBLE) AS tx, CAST(p.transactions AS DOUBLE) AS tx_prev,
             CAST(COALESCE(c.gmv_per_sqm, 0) AS DOUBLE) AS gps, CAST(p.gmv_per_sqm AS DOUBLE) AS gps_prev
      FROM k LEFT JOIN b c ON c.format = k.format AND c.week_start = k.week_start
             LEFT JOIN b p ON p.format = k.format AND p.week_start = CAST(k.week_start - INTERVAL 7 DAY AS DATE))
SELECT format, week_start, CAST(gmv AS DECIMAL(18,2)) AS gmv, CAST(gmv_prev AS DECIMAL(18,2)) AS gmv_prev,
       100.0 * (CAST(gmv AS DOUBLE) - CAST(gmv_prev AS DOUBLE)) / NULLIF(CAST(gmv_prev AS DOUBLE), 0) AS gmv_wow_pct,
       ticket, ticket_prev, 100.0 * (ticket - ticket_prev) / NULLIF(ticket_prev, 0) AS ticket_wow_pct,
       100.0 * (tx - tx_prev) / NULLIF(tx_prev, 0) AS tx_wow_pct,
       100.0 * (gps - gps_prev) / NULLIF(gps_prev, 0) AS gmv_per_sqm_wow_pct
FROM j
"""

COMP_SALES_TREND_SQL = BASIS_SQL + """,
cs AS (SELECT store_id, format FROM s WHERE opening_date <= DATE '2024-05-30'),
cf AS (SELECT cs.format, f.transaction_date AS d, CAST(f.transaction_date + INTERVAL 1 YEAR AS DATE) AS moved, f.line_gmv
       FROM fact f JOIN cs ON cs.store_id = f.store_id WHERE f.status = 'COMPLETED'),
cur AS (SELECT format, CAST(date_trunc('week', d) AS DATE) AS week_start, SUM(line_gmv) AS g FROM cf
        WHERE d BETWEEN DATE '2025-01-01' AND DATE '2025-06-30' GROUP BY 1, 2),
prv AS (SELECT format, CAST(date_trunc('week', moved) AS DATE) AS week_start, SUM(line_gmv) AS g FROM cf
        WHERE moved BETWEEN DATE '2025-01-01' AND DATE '2025-06-30' GROUP BY 1, 2),
k AS (SELECT DISTINCT cs.format, CAST(w AS DATE) AS week_start
      FROM cs, generate_series(DATE '2024-12-30', DATE '2025-06-30', INTERVAL 7 DAY) g(w))
SELECT k.format, k.week_start, CAST(COALESCE(c.g, 0) AS DECIMAL(18,2)) AS gmv_comp,
       CAST(COALESCE(p.g, 0) AS DECIMAL(18,2)) AS gmv_comp_ly,
       100.0 * (CAST(COALESCE(c.g, 0) AS DOUBLE) - CAST(COALESCE(p.g, 0) AS DOUBLE))
             / NULLIF(CAST(COALESCE(p.g, 0) AS DOUBLE), 0) AS growth_pct
FROM k LEFT JOIN cur c ON c.format = k.format AND c.week_start = k.week_start
       LEFT JOIN prv p ON p.format = k.format AND p.week_start = k.week_start
"""

HEADLINE_CARDS_SQL = BASIS_SQL + """,
done AS (SELECT * FROM fact WHERE status = 'COMPLETED'),
wk AS (SELECT CAST(date_trunc('week', MAX(transaction_date)) AS DATE) AS w FROM done),
ar AS (SELECT SUM(size_sqm) AS area FROM s),
cur AS (SELECT CAST(COALESCE(SUM(line_gmv), 0) AS DOUBLE) AS gmv, COUNT(DISTINCT transaction_id) AS tx FROM done
        WHERE transaction_date BETWEEN (SELECT w FROM wk) AND (SELECT w FROM wk) + 6),
prv AS (SELECT CAST(COALESCE(SUM(line_gmv), 0) AS DOUBLE) AS gmv, COUNT(DISTINCT transaction_id) AS tx FROM done
        WHERE transaction_date BETWEEN (SELECT w FROM wk) - 7 AND (SELECT w FROM wk) - 1),
m AS (SELECT 'gmv' AS metric, cur.gmv AS value, prv.gmv AS prev FROM cur, prv
      UNION ALL SELECT 'transactions', CAST(cur.tx AS DOUBLE), CAST(prv.tx AS DOUBLE) FROM cur, prv
      UNION ALL SELECT 'ticket', cur.gmv / NULLIF(cur.tx, 0), prv.gmv / NULLIF(prv.tx, 0) FROM cur, prv
      UNION ALL SELECT 'gmv_per_sqm', cur.gmv / NULLIF(ar.area, 0), prv.gmv / NULLIF(ar.area, 0) FROM cur, prv, ar),
c AS (SELECT metric, value, prev, 100.0 * (value - prev) / NULLIF(prev, 0) AS change_pct FROM m)
SELECT metric, value, prev AS prev_value, change_pct,
       CASE WHEN change_pct > 0 THEN 'UP' WHEN change_pct < 0 THEN 'DOWN' WHEN change_pct = 0 THEN 'FLAT' END
         AS direction
FROM c
"""


SLICERS = ("country", "format", "region")


def each_selection(df: DataFrame, *columns) -> DataFrame:
    """Each row once for every set of slicers that it has values for; NULL leaves a slicer open."""
    masks = df.withColumn("mask", F.explode(F.array(*map(F.lit, range(8)))))
    chosen = {c: F.when(F.col("mask").bitwiseAND(1 << i) > 0, F.col(c)) for i, c in enumerate(SLICERS)}
    held = [(F.col("mask").bitwiseAND(1 << i) == 0) | F.col(c).isNotNull() for i, c in enumerate(SLICERS)]
    return masks.where(held[0] & held[1] & held[2]).select(*[v.alias(c) for c, v in chosen.items()], *columns)


def dashboard_slicer_cube(t: Tables) -> DataFrame:
    """Daily measures for every choice of country, format and region; NULL leaves a slicer open.

    Sales are summed per store and day first. Every selection that has a store gets each
    calendar day of the history, so the values of a week before are seven rows back.
    """
    tx = transaction_facts(t).where(F.col("status") == COMPLETED)
    daily = (tx.groupBy("store_id", "transaction_date")
             .agg(F.coalesce(F.sum("tx_gmv"), F.lit(0)).cast(MONEY).alias("gmv"), F.count("*").alias("transactions")))
    stores = stores_dim(t).select("store_id", *SLICERS, "size_sqm")
    sales = each_selection(daily.join(stores, "store_id"), "transaction_date", "gmv", "transactions",
                           F.lit(None).cast("long").alias("area"))
    span = daily.agg(F.sequence(F.min("transaction_date"), F.max("transaction_date"))).scalar()
    areas = each_selection(stores, "size_sqm").groupBy(*SLICERS).agg(F.sum("size_sqm").cast("long").alias("area"))
    calendar = areas.select(*SLICERS, F.explode(span).alias("transaction_date"), F.lit(0).cast(MONEY).alias("gmv"),
                            F.lit(0).cast("long").alias("transactions"), "area")
    days = sales.union(calendar).groupBy(*SLICERS, "transaction_date").agg(
        F.sum("gmv").cast(MONEY).alias("gmv"), F.sum("transactions").alias("transactions"), F.max("area").alias("area"))
    w = Window.partitionBy(*SLICERS).orderBy("transaction_date")
    return days.select(*SLICERS, "transaction_date", "gmv", "transactions", safe_div("gmv", "transactions").alias("ticket"),
                       "area", safe_div("gmv", "area").alias("gmv_per_sqm"),
                       safe_div("transactions", "area").alias("tx_per_sqm"),
                       F.coalesce(F.lag("gmv", 7).over(w), F.lit(0)).cast(MONEY).alias("gmv_prev"),
                       F.coalesce(F.lag("transactions", 7).over(w), F.lit(0)).alias("transactions_prev"))


DASHBOARD_SLICER_CUBE_SQL = BASIS_SQL + """,
f AS (SELECT * FROM fact WHERE status = 'COMPLETED'),
cal AS (SELECT unnest(generate_series(MIN(transaction_date), MAX(transaction_date), INTERVAL 1 DAY))::DATE AS d FROM f),
c AS (SELECT DISTINCT country AS x FROM s UNION SELECT NULL), m AS (SELECT DISTINCT format AS x FROM s UNION SELECT NULL),
r AS (SELECT DISTINCT region AS x FROM s UNION SELECT NULL),
sel AS (SELECT c.x AS country, m.x AS format, r.x AS region, SUM(s.size_sqm) AS area, LIST(s.store_id) AS ids
        FROM c, m, r, s WHERE (c.x IS NULL OR c.x = s.country) AND (m.x IS NULL OR m.x = s.format)
                          AND (r.x IS NULL OR r.x = s.region) GROUP BY ALL),
sd AS (SELECT store_id, transaction_date AS d, SUM(line_gmv) AS g, COUNT(DISTINCT transaction_id) AS n FROM f GROUP BY ALL),
ss AS (SELECT country, format, region, unnest(ids) AS store_id FROM sel),
y AS (SELECT country, format, region, d, SUM(g) AS g, SUM(n) AS n FROM ss JOIN sd USING (store_id) GROUP BY ALL),
z AS (SELECT sel.country, sel.format, sel.region, cal.d, COALESCE(y.g, 0) AS gmv, COALESCE(y.n, 0) AS tx, area
      FROM sel CROSS JOIN cal LEFT JOIN y ON y.country IS NOT DISTINCT FROM sel.country AND y.d = cal.d
       AND y.format IS NOT DISTINCT FROM sel.format AND y.region IS NOT DISTINCT FROM sel.region)
SELECT country, format, region, d AS transaction_date, gmv, tx AS transactions, gmv::DOUBLE / NULLIF(tx, 0) AS ticket,
       area, gmv::DOUBLE / NULLIF(area, 0) AS gmv_per_sqm, tx::DOUBLE / NULLIF(area, 0) AS tx_per_sqm,
       LAG(gmv, 7, 0) OVER w AS gmv_prev, LAG(tx, 7, 0) OVER w AS transactions_prev
FROM z WINDOW w AS (PARTITION BY country, format, region ORDER BY d)
"""
