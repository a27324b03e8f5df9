"""Store KPIs of the framework: productivity, ticket, traffic, returns, loyalty, GMROI, health.

Distinct-transaction counts are the expensive part of these KPIs. The
fact is first reduced to one row per transaction on the transaction
partitioning the line join already has (no extra shuffle), after which
every KPI is a plain sum or count with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.functions.columns import (MONEY, as_date, change_pct, month_diff, month_start, pct,
                                          quarter_start, safe_div, week_start)
from shelfspark.operators.basis import (BASIS_SQL, COMPLETED, COST_AT_SALE_CTE, RETURNED, sales_fact, stores_dim,
                                        vendors_dim)
from shelfspark.operators.stores import COMP_SALES_BY_STORE_SQL, STORE_PRODUCTIVITY_SQL
from shelfspark.session import saved
from shelfspark.sources.tables import Tables

QUARTER = ("2025-04-01", "2025-06-30")
PRIOR_QUARTER = ("2024-04-01", "2024-06-30")

_GRAINS = {"week": week_start, "month": month_start, "quarter": quarter_start}


def period_start(grain: str, d: str | Column) -> Column:
    return _GRAINS[grain](d)


def transaction_facts(t: Tables, period: tuple[str, str] | None = None) -> DataFrame:
    """One row per transaction of the sales fact: store, date, status, card flag and GMV."""
    fact = sales_fact(t, with_cost=False, extra=("loyalty_card",))
    if period:
        fact = fact.where(F.col("transaction_date").between(as_date(period[0]), as_date(period[1])))
    return (fact.groupBy("transaction_id", "store_id", "transaction_date", "status", "loyalty_card")
            .agg(F.sum("line_gmv").alias("tx_gmv")))


COUNTS = ("transactions", "all_transactions", "returned", "card_transactions")


def store_day_measures(t: Tables, period: tuple[str, str] | None = None) -> DataFrame:
    """Per store and day: completed GMV and transactions, all, returned and card transactions."""
    done = F.col("status") == COMPLETED
    return (transaction_facts(t, period).groupBy("store_id", "transaction_date")
            .agg(F.sum(F.when(done, F.coalesce(F.col("tx_gmv"), F.lit(0)))).cast(MONEY).alias("gmv"),
                 F.count(F.when(done, True)).alias("transactions"),
                 F.count("*").alias("all_transactions"),
                 F.count(F.when(F.col("status") == RETURNED, True)).alias("returned"),
                 F.count(F.when(F.col("loyalty_card"), True)).alias("card_transactions")))


def with_store_days(t: Tables) -> Tables:
    """``t`` with its store-day measures stored, so that reports which share them read the lines once."""
    return t.replace(store_days=saved(store_day_measures(t), "store-days"))


def store_period_measures(t: Tables, grain: str = "week", period: tuple[str, str] | None = None) -> DataFrame:
    """The measures of ``store_day_measures`` per store and period. A transaction has one date, so days add up."""
    days = t.store_days
    if days is None:
        days = store_day_measures(t, period)
    elif period:
        days = days.where(F.col("transaction_date").between(as_date(period[0]), as_date(period[1])))
    return (days.groupBy("store_id", period_start(grain, "transaction_date").alias("period_start"))
            .agg(F.sum("gmv").cast(MONEY).alias("gmv"), *[F.sum(c).alias(c) for c in COUNTS]))


def days_before(value: str, days: int) -> Column:
    """``value`` of the same store in the week that starts ``days`` earlier; NULL without one."""
    w = Window.partitionBy("store_id").orderBy(F.unix_date("week_start")).rangeBetween(-days, -days)
    return F.when(F.col("week_start").isNotNull(), F.first(value).over(w))


def _with_area(measures: DataFrame, t: Tables, cols=("size_sqm",)) -> DataFrame:
    return measures.join(stores_dim(t).select("store_id", *cols), "store_id")


def _area(c: str = "size_sqm") -> Column:
    return F.when(F.col(c) > 0, F.col(c))


def gmv_per_sqm(t: Tables, grain: str = "week") -> DataFrame:
    m = _with_area(store_period_measures(t, grain), t).where(F.col("transactions") > 0)
    return m.select("store_id", F.col("period_start").alias(f"{grain}_start"), "gmv", "size_sqm",
                    safe_div("gmv", _area()).alias("gmv_per_sqm"))


def average_ticket(t: Tables, grain: str = "week", lag_days: int = 364) -> DataFrame:
    """Ticket per store and week from line sums, against the week ``lag_days`` earlier."""
    m = (store_period_measures(t, grain).where(F.col("transactions") > 0)
         .select("store_id", F.col("period_start").alias("week_start"), "gmv", "transactions",
                 safe_div("gmv", "transactions").alias("ticket")))
    return (m.withColumn("prior_ticket", days_before("ticket", lag_days))
            .withColumn("yoy_pct", change_pct("ticket", "prior_ticket")))


def transactions_per_sqm(t: Tables) -> DataFrame:
    m = _with_area(store_period_measures(t), t).where(F.col("transactions") > 0)
    return m.select("store_id", F.col("period_start").alias("week_start"), "transactions",
                    safe_div("transactions", _area()).alias("tx_per_sqm"))


def return_rate(t: Tables) -> DataFrame:
    m = store_period_measures(t)
    return m.select("store_id", F.col("period_start").alias("week_start"),
                    F.col("all_transactions").alias("transactions"), "returned",
                    pct("returned", "all_transactions").alias("return_rate_pct"))


def loyalty_penetration(t: Tables) -> DataFrame:
    m = store_period_measures(t)
    return m.select("store_id", F.col("period_start").alias("week_start"),
                    F.col("all_transactions").alias("transactions"), "card_transactions",
                    pct("card_transactions", "all_transactions").alias("penetration_pct"))


def weekly_store_kpis(t: Tables) -> DataFrame:
    """The five store KPIs side by side per store-week; KPIs without a row are NULL."""
    m = _with_area(store_period_measures(t), t)
    has_sales = F.col("transactions") > 0
    return m.select(
        "store_id", F.col("period_start").alias("week_start"),
        F.when(has_sales, F.col("gmv")).alias("gmv"),
        F.when(has_sales, safe_div("gmv", _area())).alias("gmv_per_sqm"),
        F.when(has_sales, safe_div("gmv", "transactions")).alias("ticket"),
        F.when(has_sales, safe_div("transactions", _area())).alias("tx_per_sqm"),
        pct("returned", "all_transactions").alias("return_rate_pct"),
        pct("card_transactions", "all_transactions").alias("penetration_pct"))


def vendor_period_gmroi(t: Tables, grain: str = "month") -> DataFrame:
    """GMV, cost of goods and GMROI per vendor and period on frozen cost at sale.

    Completed lines only, without unpromoted zero prices, of vendors in the
    vendor master, with quantity and cost known.
    """
    fact = sales_fact(t, with_cost=True, extra=("vendor_id",))
    zero_unpromoted = (F.col("unit_price") == 0) & ~F.col("was_on_promo")
    basis = (fact.where((F.col("status") == COMPLETED) & ~F.coalesce(zero_unpromoted, F.lit(False))
                        & F.col("quantity").isNotNull() & F.col("cost_at_sale").isNotNull())
             .join(vendors_dim(t).select("vendor_id"), "vendor_id", "left_semi"))
    agg = (basis.groupBy(period_start(grain, "transaction_date").alias("period_start"), "vendor_id")
           .agg(F.sum("line_gmv").cast(MONEY).alias("gmv"),
                F.sum(F.col("cost_at_sale") * F.col("quantity").cast("decimal(10,0)")).cast(MONEY).alias("cogs")))
    return agg.withColumn("gmroi", safe_div(F.col("gmv") - F.col("cogs"), "cogs"))


def percent_rank_non_null(value: str, by: list[str], lone: float | None = 0.0) -> Column:
    """(rank - 1) / (n - 1) among non-NULL values of the group, ascending; ``lone`` when n = 1."""
    grp = [*by, F.col(value).isNull()]
    pr = F.percent_rank().over(Window.partitionBy(*grp).orderBy(value))
    n = F.count(value).over(Window.partitionBy(*grp))
    return F.when(F.col(value).isNull(), F.lit(None)).when(n == 1, F.lit(lone)).otherwise(pr)


def relative_gmroi(t: Tables, grain: str = "month") -> DataFrame:
    """Vendor GMROI per period, its percentile rank among vendors and a bottom-quartile flag."""
    g = vendor_period_gmroi(t, grain)
    p25 = F.percentile(F.col("gmroi"), F.lit(0.25)).over(Window.partitionBy("period_start"))
    return g.select(F.col("period_start").alias(f"{grain}_start"), "vendor_id", "gmv", "cogs", "gmroi",
                    percent_rank_non_null("gmroi", ["period_start"]).alias("pct_rank"),
                    F.coalesce(F.col("gmroi") < p25, F.lit(False)).alias("bottom_quartile"))


def runs(df: DataFrame, key: list[str], period: str, step: Column, flag: str) -> DataFrame:
    """Maximal runs of consecutive flagged periods per key (gaps and islands).

    ``step`` is the period's integer index; a missing period breaks a run.
    """
    w = Window.partitionBy(*key).orderBy(step)
    flagged = df.where(F.col(flag)).withColumn("_island", step - F.row_number().over(w))
    return (flagged.groupBy(*key, "_island")
            .agg(F.min(period).alias("first"), F.max(period).alias("last"), F.count("*").cast("int").alias("length"))
            .drop("_island"))


def persistent_low_gmroi(t: Tables, min_quarters: int = 3) -> DataFrame:
    """Vendors in the bottom GMROI quartile for ``min_quarters`` or more consecutive quarters."""
    rel = relative_gmroi(t, "quarter")
    idx = F.year("quarter_start") * 4 + F.quarter("quarter_start")
    r = runs(rel, ["vendor_id"], "quarter_start", idx, "bottom_quartile")
    return r.where(F.col("length") >= min_quarters).select(
        "vendor_id", F.col("first").alias("first_quarter"), F.col("last").alias("last_quarter"),
        F.col("length").alias("quarters"))


def store_health_index(t: Tables, min_age_days: int = 28) -> DataFrame:
    """Monthly 0-100 health score per store from within-format percentiles of five KPIs."""
    m = _with_area(store_period_measures(t, "month"), t, ("size_sqm", "format", "opening_date"))
    m = m.where(F.col("opening_date").isNotNull()
                & (F.col("opening_date") <= F.date_sub(F.last_day("period_start"), min_age_days)))
    has_sales = F.col("transactions") > 0
    comp = m.select(
        "store_id", F.col("period_start").alias("month_start"), "format",
        F.when(has_sales, safe_div("gmv", _area())).alias("c_gmv"),
        F.when(has_sales, safe_div("transactions", _area())).alias("c_tx"),
        F.when(has_sales, safe_div("gmv", "transactions")).alias("c_ticket"),
        pct("returned", "all_transactions").alias("c_return"),
        pct("card_transactions", "all_transactions").alias("c_loyalty"))
    by = ["format", "month_start"]
    for c in ("c_gmv", "c_tx", "c_ticket", "c_return", "c_loyalty"):
        comp = comp.withColumn("p" + c[1:], percent_rank_non_null(c, by, lone=0.5) * 100.0)
    health = (F.lit(0.40) * F.col("p_gmv") + F.lit(0.20) * F.col("p_ticket") + F.lit(0.15) * F.col("p_tx")
              + F.lit(0.15) * (F.lit(100.0) - F.col("p_return")) + F.lit(0.10) * F.col("p_loyalty"))
    return comp.select("store_id", "month_start", "format", health.alias("health"),
                       (health < 40).alias("intervene"))


def comp_gmv_per_sqm(comp: DataFrame, t: Tables) -> DataFrame:
    """Comparable-store GMV per square metre per format, current against prior period."""
    c = comp.join(stores_dim(t).select("store_id", "size_sqm"), "store_id").where(F.col("size_sqm") > 0)
    agg = c.groupBy("format").agg(F.count("*").alias("stores"), F.sum("size_sqm").cast("long").alias("area"),
                                  F.sum("gmv_current").cast(MONEY).alias("gmv_current"),
                                  F.sum("gmv_prior").cast(MONEY).alias("gmv_prior"))
    return agg.select("format", "stores", "area", "gmv_current", "gmv_prior",
                      safe_div("gmv_current", "area").alias("gmv_per_sqm_current"),
                      safe_div("gmv_prior", "area").alias("gmv_per_sqm_prior"),
                      change_pct("gmv_current", "gmv_prior").alias("growth_pct"))


def peer_benchmarks(productivity: DataFrame, value: str = "gmv_per_sqm") -> DataFrame:
    """Minimum, p25, median and maximum of a store figure per format (NULL skipped)."""
    v = F.col(value).cast("double")
    return productivity.groupBy("format").agg(
        F.count(v).alias("stores"), F.min(v).alias("min_value"),
        F.percentile(v, F.lit(0.25)).alias("p25"), F.percentile(v, F.lit(0.5)).alias("median"),
        F.max(v).alias("max_value"))


def kpi_scorecard(t: Tables, quarter=QUARTER, prior=PRIOR_QUARTER) -> DataFrame:
    """Met or missed per store and KPI for one quarter, against the framework's targets."""
    cur = store_period_measures(t, "quarter", quarter).drop("period_start")
    pri = (store_period_measures(t, "quarter", prior)
           .select("store_id", safe_div("gmv", F.when(F.col("transactions") > 0, F.col("transactions")))
                   .alias("prior_ticket")))
    s = (stores_dim(t).select("store_id", "format", "size_sqm")
         .join(cur, "store_id", "left").join(pri, "store_id", "left"))
    has_sales = F.col("transactions") > 0
    s = s.select(
        "store_id", "format", "prior_ticket",
        F.when(has_sales, safe_div("gmv", _area())).alias("gmv_per_sqm"),
        F.when(has_sales, safe_div("transactions", _area())).alias("tx_per_sqm"),
        F.when(has_sales, safe_div("gmv", "transactions")).alias("ticket"),
        pct("returned", "all_transactions").alias("return_rate"),
        pct("card_transactions", "all_transactions").alias("loyalty"))
    fmt = Window.partitionBy("format")
    s = (s.withColumn("_p25", F.percentile("gmv_per_sqm", F.lit(0.25)).over(fmt))
         .withColumn("_p50", F.percentile("tx_per_sqm", F.lit(0.5)).over(fmt)))
    kpis = [
        ("gmv_per_sqm", F.col("gmv_per_sqm"), F.col("_p25"), lambda v, g: v > g),
        ("ticket", F.col("ticket"), F.col("prior_ticket") * 1.03, lambda v, g: v >= g),
        ("tx_per_sqm", F.col("tx_per_sqm"), F.col("_p50"), lambda v, g: v >= g),
        ("return_rate", F.col("return_rate"), F.lit(2.5), lambda v, g: v < g),
        ("loyalty", F.col("loyalty"), F.lit(50.0), lambda v, g: v >= g),
    ]
    cells = F.explode(F.array(*[
        F.struct(F.lit(name).alias("kpi"), v.cast("double").alias("value"), g.cast("double").alias("target"),
                 test(v, g).alias("met"))
        for name, v, g, test in kpis]))
    return s.select("store_id", cells.alias("_k")).select("store_id", "_k.kpi", "_k.value", "_k.target", "_k.met")


def store_age_correlation(productivity: DataFrame, t: Tables, as_of_month: str = "2025-06-01") -> DataFrame:
    """Pearson correlation of store age in months with GMV per square metre."""
    p = (productivity.select("store_id", "gmv_per_sqm")
         .join(stores_dim(t).select("store_id", "opening_date"), "store_id")
         .select(month_diff(as_date(as_of_month), "opening_date").cast("double").alias("age"),
                 F.col("gmv_per_sqm").cast("double").alias("v"))
         .where(F.col("age").isNotNull() & F.col("v").isNotNull()))
    return p.agg(F.count("*").alias("stores"),
                 F.try_divide(F.covar_samp("age", "v"), F.stddev_samp("age") * F.stddev_samp("v")).alias("r"))


# Reference SQL (DuckDB) for tests: weekly store KPIs over the fact basis.
WEEKLY_FACT_CTE = BASIS_SQL + """,
wk AS (SELECT f.*, CAST(date_trunc('week', f.transaction_date) AS DATE) AS week_start FROM fact f)
"""

GMV_PER_SQM_SQL = WEEKLY_FACT_CTE + """
SELECT store_id, week_start, CAST(COALESCE(SUM(line_gmv), 0) AS DECIMAL(18,2)) AS gmv, size_sqm,
       CAST(COALESCE(SUM(line_gmv), 0) AS DOUBLE) / NULLIF(size_sqm, 0) AS gmv_per_sqm
FROM wk WHERE status = 'COMPLETED' GROUP BY store_id, week_start, size_sqm
"""

TRANSACTIONS_PER_SQM_SQL = WEEKLY_FACT_CTE + """
SELECT store_id, week_start, COUNT(DISTINCT transaction_id) AS transactions,
       COUNT(DISTINCT transaction_id) / NULLIF(size_sqm, 0) AS tx_per_sqm
FROM wk WHERE status = 'COMPLETED' GROUP BY store_id, week_start, size_sqm
"""

RETURN_RATE_SQL = WEEKLY_FACT_CTE + """
SELECT store_id, week_start, COUNT(DISTINCT transaction_id) AS transactions,
       COUNT(DISTINCT CASE WHEN status = 'RETURNED' THEN transaction_id END) AS returned,
       100.0 * COUNT(DISTINCT CASE WHEN status = 'RETURNED' THEN transaction_id END)
             / COUNT(DISTINCT transaction_id) AS return_rate_pct
FROM wk GROUP BY store_id, week_start
"""

LOYALTY_PENETRATION_SQL = WEEKLY_FACT_CTE + """
SELECT store_id, week_start, COUNT(DISTINCT transaction_id) AS transactions,
       COUNT(DISTINCT CASE WHEN loyalty_card THEN transaction_id END) AS card_transactions,
       100.0 * COUNT(DISTINCT CASE WHEN loyalty_card THEN transaction_id END)
             / COUNT(DISTINCT transaction_id) AS penetration_pct
FROM wk GROUP BY store_id, week_start
"""

AVERAGE_TICKET_SQL = WEEKLY_FACT_CTE + """,
m AS (SELECT store_id, week_start, CAST(COALESCE(SUM(line_gmv), 0) AS DECIMAL(18,2)) AS gmv,
             COUNT(DISTINCT transaction_id) AS transactions
      FROM wk WHERE status = 'COMPLETED' GROUP BY store_id, week_start),
tk AS (SELECT *, CAST(gmv AS DOUBLE) / transactions AS ticket FROM m)
SELECT c.store_id, c.week_start, c.gmv, c.transactions, c.ticket, p.ticket AS prior_ticket,
       100.0 * (c.ticket - p.ticket) / NULLIF(p.ticket, 0) AS yoy_pct
FROM tk c LEFT JOIN tk p ON p.store_id = c.store_id AND p.week_start = CAST(c.week_start - INTERVAL 364 DAY AS DATE)
"""

COMP_GMV_PER_SQM_SQL = "WITH c AS (" + COMP_SALES_BY_STORE_SQL + """),
j AS (SELECT c.format, c.gmv_current, c.gmv_prior, st.size_sqm
      FROM c JOIN (SELECT DISTINCT store_id, size_sqm FROM stores) st ON st.store_id = c.store_id
      WHERE st.size_sqm > 0)
SELECT format, COUNT(*) AS stores, CAST(SUM(size_sqm) AS BIGINT) AS area,
       CAST(SUM(gmv_current) AS DECIMAL(18,2)) AS gmv_current, CAST(SUM(gmv_prior) AS DECIMAL(18,2)) AS gmv_prior,
       CAST(SUM(gmv_current) AS DOUBLE) / SUM(size_sqm) AS gmv_per_sqm_current,
       CAST(SUM(gmv_prior) AS DOUBLE) / SUM(size_sqm) AS gmv_per_sqm_prior,
       100.0 * (CAST(SUM(gmv_current) AS DOUBLE) - CAST(SUM(gmv_prior) AS DOUBLE))
             / NULLIF(CAST(SUM(gmv_prior) AS DOUBLE), 0) AS growth_pct
FROM j GROUP BY format
"""

STORE_AGE_CORRELATION_SQL = "WITH sp AS (" + STORE_PRODUCTIVITY_SQL + """),
a AS (SELECT CAST((2025 * 12 + 6) - (year(st.opening_date) * 12 + month(st.opening_date)) AS DOUBLE) AS age,
             sp.gmv_per_sqm AS v
      FROM sp JOIN (SELECT DISTINCT store_id, opening_date FROM stores) st ON st.store_id = sp.store_id
      WHERE st.opening_date IS NOT NULL AND sp.gmv_per_sqm IS NOT NULL)
SELECT COUNT(*) AS stores,
       CASE WHEN COUNT(*) >= 2 THEN covar_samp(age, v) / NULLIF(stddev_samp(age) * stddev_samp(v), 0) END AS r
FROM a
"""


def vendor_gmroi_sql(grain: str) -> str:
    """Vendor GMROI per calendar ``grain`` ('month' or 'quarter') with percentile and bottom-quartile flag."""
    return BASIS_SQL + COST_AT_SALE_CTE + f""",
fb AS (SELECT hc.*, p.vendor_id FROM hc JOIN s ON s.store_id = hc.store_id JOIN p ON p.item_id = hc.item_id
       WHERE s.opening_date IS NULL OR hc.transaction_date >= s.opening_date),
g AS (SELECT CAST(date_trunc('{grain}', transaction_date) AS DATE) AS period_start, vendor_id,
             CAST(SUM(line_gmv) AS DECIMAL(18,2)) AS gmv, CAST(SUM(cost_at_sale * quantity) AS DECIMAL(18,2)) AS cogs
      FROM fb
      WHERE status = 'COMPLETED' AND NOT (unit_price = 0 AND NOT was_on_promo)
        AND vendor_id IN (SELECT vendor_id FROM v) AND quantity IS NOT NULL AND cost_at_sale IS NOT NULL
      GROUP BY 1, 2),
r AS (SELECT *, CAST(gmv - cogs AS DOUBLE) / NULLIF(CAST(cogs AS DOUBLE), 0) AS gmroi FROM g),
pr AS (SELECT period_start, vendor_id, PERCENT_RANK() OVER (PARTITION BY period_start ORDER BY gmroi) AS pct_rank
       FROM r WHERE gmroi IS NOT NULL),
q AS (SELECT period_start, quantile_cont(gmroi, 0.25) AS p25 FROM r GROUP BY period_start),
rel AS (SELECT r.period_start, r.vendor_id, r.gmv, r.cogs, r.gmroi, pr.pct_rank,
               COALESCE(r.gmroi < q.p25, false) AS bottom_quartile
        FROM r LEFT JOIN pr ON pr.period_start = r.period_start AND pr.vendor_id = r.vendor_id
               LEFT JOIN q ON q.period_start = r.period_start)
"""


RELATIVE_GMROI_SQL = vendor_gmroi_sql("month") + """
SELECT period_start AS month_start, vendor_id, gmv, cogs, gmroi, pct_rank, bottom_quartile FROM rel
"""

PERSISTENT_LOW_GMROI_SQL = vendor_gmroi_sql("quarter") + """,
f AS (SELECT vendor_id, period_start,
             year(period_start) * 4 + quarter(period_start)
               - ROW_NUMBER() OVER (PARTITION BY vendor_id ORDER BY period_start) AS grp
      FROM rel WHERE bottom_quartile)
SELECT vendor_id, MIN(period_start) AS first_quarter, MAX(period_start) AS last_quarter,
       CAST(COUNT(*) AS INTEGER) AS quarters
FROM f GROUP BY vendor_id, grp HAVING COUNT(*) > 2
"""

PEER_BENCHMARKS_SQL = "WITH sp AS (" + STORE_PRODUCTIVITY_SQL + """)
SELECT format, COUNT(gmv_per_sqm) AS stores, MIN(gmv_per_sqm) AS min_value,
       quantile_cont(gmv_per_sqm, 0.25) AS p25, quantile_cont(gmv_per_sqm, 0.5) AS median,
       MAX(gmv_per_sqm) AS max_value
FROM sp GROUP BY format
"""

WEEKLY_STORE_KPIS_SQL = ("WITH g AS (" + GMV_PER_SQM_SQL + "), a AS (" + AVERAGE_TICKET_SQL
                         + "), x AS (" + TRANSACTIONS_PER_SQM_SQL + "), r AS (" + RETURN_RATE_SQL
                         + "), lp AS (" + LOYALTY_PENETRATION_SQL + """)
SELECT r.store_id, r.week_start, g.gmv, g.gmv_per_sqm, a.ticket, x.tx_per_sqm, r.return_rate_pct, lp.penetration_pct
FROM r
LEFT JOIN g ON g.store_id = r.store_id AND g.week_start = r.week_start
LEFT JOIN a ON a.store_id = r.store_id AND a.week_start = r.week_start
LEFT JOIN x ON x.store_id = r.store_id AND x.week_start = r.week_start
LEFT JOIN lp ON lp.store_id = r.store_id AND lp.week_start = r.week_start
""")

_HEALTH_PCT = """CASE WHEN {c} IS NULL THEN NULL
            WHEN COUNT({c}) OVER (PARTITION BY format, month_start) = 1 THEN 50.0
            ELSE 100.0 * PERCENT_RANK() OVER (PARTITION BY format, month_start, {c} IS NULL ORDER BY {c}) END"""

STORE_HEALTH_INDEX_SQL = BASIS_SQL + """,
mo AS (SELECT f.store_id, CAST(date_trunc('month', f.transaction_date) AS DATE) AS month_start,
              COALESCE(SUM(CASE WHEN f.status = 'COMPLETED' THEN f.line_gmv END), 0) AS gmv,
              COUNT(DISTINCT CASE WHEN f.status = 'COMPLETED' THEN f.transaction_id END) AS tx,
              COUNT(DISTINCT f.transaction_id) AS all_tx,
              COUNT(DISTINCT CASE WHEN f.status = 'RETURNED' THEN f.transaction_id END) AS returned,
              COUNT(DISTINCT CASE WHEN f.loyalty_card THEN f.transaction_id END) AS card
       FROM fact f GROUP BY 1, 2),
c AS (SELECT mo.store_id, mo.month_start, s.format,
             CASE WHEN mo.tx > 0 THEN CAST(mo.gmv AS DOUBLE) / NULLIF(s.size_sqm, 0) END AS c_gmv,
             CASE WHEN mo.tx > 0 THEN mo.tx / NULLIF(s.size_sqm, 0) END AS c_tx,
             CASE WHEN mo.tx > 0 THEN CAST(mo.gmv AS DOUBLE) / mo.tx END AS c_ticket,
             100.0 * mo.returned / mo.all_tx AS c_return, 100.0 * mo.card / mo.all_tx AS c_loyalty
      FROM mo JOIN s ON s.store_id = mo.store_id
      WHERE s.opening_date IS NOT NULL AND s.opening_date <= last_day(mo.month_start) - INTERVAL 28 DAY),
pc AS (SELECT store_id, month_start, format,
             """ + _HEALTH_PCT.format(c="c_gmv") + """ AS p_gmv,
             """ + _HEALTH_PCT.format(c="c_tx") + """ AS p_tx,
             """ + _HEALTH_PCT.format(c="c_ticket") + """ AS p_ticket,
             """ + _HEALTH_PCT.format(c="c_return") + """ AS p_return,
             """ + _HEALTH_PCT.format(c="c_loyalty") + """ AS p_loyalty
      FROM c),
hx AS (SELECT store_id, month_start, format,
             0.40 * p_gmv + 0.20 * p_ticket + 0.15 * p_tx + 0.15 * (100.0 - p_return) + 0.10 * p_loyalty AS health
      FROM pc)
SELECT store_id, month_start, format, CAST(health AS DOUBLE) AS health, health < 40 AS intervene FROM hx
"""

KPI_SCORECARD_SQL = BASIS_SQL + """,
q AS (SELECT store_id, COALESCE(SUM(CASE WHEN status = 'COMPLETED' THEN line_gmv END), 0) AS gmv,
             COUNT(DISTINCT CASE WHEN status = 'COMPLETED' THEN transaction_id END) AS tx,
             COUNT(DISTINCT transaction_id) AS all_tx,
             COUNT(DISTINCT CASE WHEN status = 'RETURNED' THEN transaction_id END) AS returned,
             COUNT(DISTINCT CASE WHEN loyalty_card THEN transaction_id END) AS card
      FROM fact WHERE transaction_date BETWEEN DATE '2025-04-01' AND DATE '2025-06-30' GROUP BY store_id),
pq AS (SELECT store_id, CAST(COALESCE(SUM(line_gmv), 0) AS DOUBLE) / COUNT(DISTINCT transaction_id) AS prior_ticket
       FROM fact WHERE status = 'COMPLETED' AND transaction_date BETWEEN DATE '2024-04-01' AND DATE '2024-06-30'
       GROUP BY store_id),
m AS (SELECT s.store_id, s.format, pq.prior_ticket,
             CASE WHEN q.tx > 0 THEN CAST(q.gmv AS DOUBLE) / NULLIF(s.size_sqm, 0) END AS gps,
             CASE WHEN q.tx > 0 THEN q.tx / NULLIF(s.size_sqm, 0) END AS tps,
             CASE WHEN q.tx > 0 THEN CAST(q.gmv AS DOUBLE) / q.tx END AS ticket,
             100.0 * q.returned / q.all_tx AS return_rate, 100.0 * q.card / q.all_tx AS loyalty
      FROM s LEFT JOIN q ON q.store_id = s.store_id LEFT JOIN pq ON pq.store_id = s.store_id),
tg AS (SELECT m.*, quantile_cont(gps, 0.25) OVER (PARTITION BY format) AS p25,
              quantile_cont(tps, 0.5) OVER (PARTITION BY format) AS p50
       FROM m)
SELECT store_id, 'gmv_per_sqm' AS kpi, gps AS value, p25 AS target, gps > p25 AS met FROM tg
UNION ALL SELECT store_id, 'ticket', ticket, prior_ticket * 1.03, ticket >= prior_ticket * 1.03 FROM tg
UNION ALL SELECT store_id, 'tx_per_sqm', tps, p50, tps >= p50 FROM tg
UNION ALL SELECT store_id, 'return_rate', CAST(return_rate AS DOUBLE), 2.5, return_rate < 2.5 FROM tg
UNION ALL SELECT store_id, 'loyalty', CAST(loyalty AS DOUBLE), 50.0, loyalty >= 50 FROM tg
"""


def store_kpis_by_period(t: Tables) -> DataFrame:
    """The five store KPIs per calendar month and quarter, with the ticket's change on a year earlier.

    Quarters are summed from the months: a transaction has one date, so its counts add up.
    """
    done = F.col("status") == COMPLETED
    months = transaction_facts(t).groupBy("store_id", month_start("transaction_date").alias("month")).agg(
        F.coalesce(F.sum(F.when(done, F.col("tx_gmv"))), F.lit(0)).alias("gmv"),
        F.count_if(done).alias("transactions"), F.count("*").alias("every"),
        F.count_if(F.col("status") == RETURNED).alias("returned"), F.count_if("loyalty_card").alias("card"))
    grain = F.explode(F.create_map(F.lit("MONTH"), F.col("month"), F.lit("QUARTER"), quarter_start("month")))
    periods = months.select("*", grain.alias("grain", "period_start")).groupBy("store_id", "grain", "period_start").agg(
        F.sum("gmv").cast(MONEY).alias("gmv"),
        *[F.sum(c).alias(c) for c in ("transactions", "every", "returned", "card")])
    periods = periods.withColumn("ticket", safe_div("gmv", "transactions"))
    prior = periods.select("store_id", "grain", F.add_months("period_start", 12).alias("period_start"),
                           F.col("ticket").alias("prior"))
    sizes = stores_dim(t).select("store_id", "size_sqm")
    return (periods.join(prior, ["store_id", "grain", "period_start"], "left").join(sizes, "store_id")
            .select("store_id", "grain", "period_start", "gmv", "transactions", "ticket",
                    change_pct("ticket", "prior").alias("ticket_yoy_pct"), safe_div("gmv", "size_sqm").alias("gmv_per_sqm"),
                    safe_div("transactions", "size_sqm").alias("tx_per_sqm"),
                    pct("returned", "every").alias("return_rate_pct"), pct("card", "every").alias("loyalty_pct")))


STORE_KPIS_BY_PERIOD_SQL = BASIS_SQL + """,
g AS (SELECT *, 'MONTH' AS grain, date_trunc('month', transaction_date)::DATE AS ps FROM fact
      UNION ALL SELECT *, 'QUARTER', date_trunc('quarter', transaction_date)::DATE FROM fact),
a AS (SELECT store_id, grain, ps, MAX(size_sqm) AS sqm,
             COALESCE(SUM(CASE WHEN status = 'COMPLETED' THEN line_gmv END), 0) AS gmv,
             COUNT(DISTINCT CASE WHEN status = 'COMPLETED' THEN transaction_id END) AS tx,
             COUNT(DISTINCT transaction_id) AS n,
             COUNT(DISTINCT CASE WHEN status = 'RETURNED' THEN transaction_id END) AS r,
             COUNT(DISTINCT CASE WHEN loyalty_card THEN transaction_id END) AS c
      FROM g GROUP BY store_id, grain, ps),
b AS (SELECT *, gmv::DOUBLE / NULLIF(tx, 0) AS ticket FROM a)
SELECT b.store_id, b.grain, b.ps AS period_start, b.gmv, b.tx AS transactions, b.ticket,
       100.0 * (b.ticket - y.ticket) / NULLIF(y.ticket, 0) AS ticket_yoy_pct,
       b.gmv::DOUBLE / NULLIF(b.sqm, 0) AS gmv_per_sqm, b.tx::DOUBLE / NULLIF(b.sqm, 0) AS tx_per_sqm,
       100.0 * b.r / b.n AS return_rate_pct, 100.0 * b.c / b.n AS loyalty_pct
FROM b LEFT JOIN b y ON y.store_id = b.store_id AND y.grain = b.grain AND y.ps + INTERVAL 1 YEAR = b.ps
"""
