"""Loyalty customers: monthly cohorts, retention, ticket and spend concentration.

Cohorts use completed card sales with a customer id that have at least
one line. Month offsets are whole calendar months between month starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.functions.columns import MONEY, exact_ratio, month_diff, month_start, pct, round_half_away
from shelfspark.operators.basis import BASIS_SQL, COMPLETED, header_lines, headers, known_lines
from shelfspark.operators.ranking import global_running_sum
from shelfspark.sources.tables import Tables

OFFSETS = (0, 1, 2, 3, 6)


def cohort_sales(t: Tables) -> DataFrame:
    """Completed card sales with a customer id, and the value of their distinct lines."""
    return (header_lines(t, COMPLETED)
            .where(F.col("loyalty_card") & F.col("customer_id").isNotNull())
            .groupBy("transaction_id", "customer_id", "transaction_date").agg(F.sum("line_gmv").alias("value")))


def customer_cohorts(t: Tables) -> DataFrame:
    """First purchase date and month per identified loyalty customer."""
    with_lines = t.transaction_items.select("transaction_id")
    basis = (headers(t).where((F.col("status") == COMPLETED) & F.col("loyalty_card")
                              & F.col("customer_id").isNotNull())
             .join(with_lines, "transaction_id", "left_semi"))
    return (basis.groupBy("customer_id").agg(F.min("transaction_date").alias("first_purchase_date"))
            .select("customer_id", month_start("first_purchase_date").alias("cohort_month"),
                    "first_purchase_date"))


def cohort_sizes(cohorts: DataFrame) -> DataFrame:
    return cohorts.groupBy("cohort_month").agg(F.count("*").alias("customers"))


def _cohort_activity(t: Tables, cohorts: DataFrame, offsets) -> DataFrame:
    sales = cohort_sales(t).join(cohorts.select("customer_id", "cohort_month"), "customer_id")
    return (sales.withColumn("month_offset", month_diff("transaction_date", "cohort_month"))
            .where(F.col("month_offset").isin(list(offsets))))


def cohort_retention(t: Tables, offsets=OFFSETS) -> DataFrame:
    """Customers active at exactly each month offset, and their share of the cohort."""
    cohorts = customer_cohorts(t)
    active = (_cohort_activity(t, cohorts, offsets)
              .select("cohort_month", "month_offset", "customer_id").distinct()
              .groupBy("cohort_month", "month_offset").agg(F.count("*").alias("active_customers")))
    sizes = cohort_sizes(cohorts).withColumnRenamed("customers", "cohort_customers")
    return (active.join(sizes, "cohort_month")
            .select("cohort_month", "month_offset", "cohort_customers", "active_customers",
                    (F.col("active_customers") * 100.0 / F.col("cohort_customers")).alias("retention_pct")))


def cohort_ticket(t: Tables, offsets=OFFSETS) -> DataFrame:
    """Mean transaction value per cohort and month offset (2 dp, half away from zero)."""
    act = _cohort_activity(t, customer_cohorts(t), offsets)
    agg = act.groupBy("cohort_month", "month_offset").agg(
        F.count_distinct("transaction_id").alias("transactions"),
        F.coalesce(F.sum("value"), F.lit(0)).cast(MONEY).alias("gmv"))
    return agg.withColumn("ticket", round_half_away(exact_ratio("gmv", "transactions"), 2))


def cohort_matrix(retention: DataFrame, ticket: DataFrame) -> DataFrame:
    """One row per cohort: size, retention at 1/2/3/6 (1 dp) and ticket at 0/1/3/6; empty cells NULL."""
    r = retention.select("cohort_month", "month_offset", "cohort_customers",
                         round_half_away(exact_ratio(F.col("active_customers") * 100, "cohort_customers"), 1)
                         .alias("ret"))
    k = ticket.select("cohort_month", "month_offset", "ticket")
    cells = r.join(k, ["cohort_month", "month_offset"], "full")
    aggs = [F.max("cohort_customers").alias("cohort_customers")]
    aggs += [F.max(F.when(F.col("month_offset") == m, F.col("ret"))).alias(f"retention_m{m}") for m in (1, 2, 3, 6)]
    aggs += [F.max(F.when(F.col("month_offset") == m, F.col("ticket"))).alias(f"ticket_m{m}") for m in (0, 1, 3, 6)]
    return cells.groupBy("cohort_month").agg(*aggs)


def customer_spend(t: Tables) -> DataFrame:
    """Completed GMV per identified customer over known stores and items."""
    return (known_lines(t, COMPLETED).where(F.col("customer_id").isNotNull())
            .groupBy("customer_id").agg(F.coalesce(F.sum("line_gmv"), F.lit(0)).cast(MONEY).alias("gmv")))


def ranked_spend(t: Tables) -> DataFrame:
    """Customers by completed GMV, biggest first, with position, running and total cents."""
    return global_running_sum(customer_spend(t), "gmv", [F.col("gmv").desc(), F.col("customer_id").asc()])


def customer_concentration(t: Tables) -> DataFrame:
    """Cumulative GMV share against cumulative customer share, biggest spender first."""
    return ranked_spend(t).select(
        "customer_id", "gmv", "position",
        F.try_divide(F.col("running_cents").cast("double") * 100.0, F.col("total_cents").cast("double"))
        .alias("cum_gmv_pct"),
        (F.col("position").cast("double") * 100.0 / F.col("total_rows").cast("double")).alias("cum_customer_pct"))


def top_customer_share(t: Tables, fractions=(0.1, 0.2)) -> DataFrame:
    """GMV share of the top floor(n x p) + 1 customers (capped at n) for each fraction."""
    rows = ranked_spend(t).select(
        "position", "gmv", "total_rows", "total_cents",
        F.explode(F.array(*[F.lit(float(p)) for p in fractions])).alias("fraction"))
    n = F.col("total_rows")
    top = F.least(n, F.floor(n * F.col("fraction")) + 1).cast("long")
    picked = rows.where(F.col("position") <= top)
    return (picked.groupBy("fraction")
            .agg(F.sum("gmv").alias("_top_gmv"), F.count("*").alias("top_customers"),
                 F.max("total_rows").alias("customers"), F.max("total_cents").alias("_total_cents"))
            .select("fraction", "customers", "top_customers",
                    F.try_divide(F.col("_top_gmv").cast("double") * 10000.0, F.col("_total_cents").cast("double"))
                    .alias("share_pct")))


# Reference SQL (DuckDB) for tests.
_COHORTS_CTE = BASIS_SQL + """,
coh AS (SELECT customer_id, CAST(date_trunc('month', MIN(transaction_date)) AS DATE) AS cohort_month,
               MIN(transaction_date) AS first_purchase_date
        FROM h WHERE loyalty_card AND customer_id IS NOT NULL AND status = 'COMPLETED'
          AND EXISTS (SELECT 1 FROM l WHERE l.transaction_id = h.transaction_id)
        GROUP BY customer_id),
sizes AS (SELECT cohort_month, COUNT(*) AS cohort_customers FROM coh GROUP BY cohort_month),
act AS (SELECT c.cohort_month, hl.customer_id, hl.transaction_id, hl.line_gmv,
               CAST(year(hl.transaction_date) * 12 + month(hl.transaction_date)
                    - year(c.cohort_month) * 12 - month(c.cohort_month) AS INTEGER) AS month_offset
        FROM hl JOIN coh c ON hl.customer_id = c.customer_id
        WHERE hl.status = 'COMPLETED' AND hl.loyalty_card)
"""

CUSTOMER_COHORTS_SQL = _COHORTS_CTE + "SELECT customer_id, cohort_month, first_purchase_date FROM coh"

COHORT_SIZES_SQL = _COHORTS_CTE + "SELECT cohort_month, cohort_customers AS customers FROM sizes"

COHORT_RETENTION_SQL = _COHORTS_CTE + """
SELECT a.cohort_month, a.month_offset, s.cohort_customers, COUNT(DISTINCT a.customer_id) AS active_customers,
       100.0 * COUNT(DISTINCT a.customer_id) / s.cohort_customers AS retention_pct
FROM act a JOIN sizes s USING (cohort_month)
WHERE a.month_offset IN (0, 1, 2, 3, 6)
GROUP BY a.cohort_month, a.month_offset, s.cohort_customers
"""

COHORT_TICKET_SQL = _COHORTS_CTE + """
SELECT cohort_month, month_offset, COUNT(DISTINCT transaction_id) AS transactions,
       CAST(COALESCE(SUM(line_gmv), 0) AS DECIMAL(18,2)) AS gmv,
       CAST(ROUND(CAST(COALESCE(SUM(line_gmv), 0) AS DECIMAL(24,4)) / COUNT(DISTINCT transaction_id), 2) AS DOUBLE)
         AS ticket
FROM act WHERE month_offset IN (0, 1, 2, 3, 6)
GROUP BY cohort_month, month_offset
"""

_SPEND_CTE = BASIS_SQL + """,
g AS (SELECT customer_id, CAST(COALESCE(SUM(line_gmv), 0) AS DECIMAL(18,2)) AS gmv
      FROM kl WHERE status = 'COMPLETED' AND customer_id IS NOT NULL GROUP BY customer_id),
r AS (SELECT customer_id, gmv, ROW_NUMBER() OVER (ORDER BY gmv DESC, customer_id) AS position,
             SUM(gmv) OVER (ORDER BY gmv DESC, customer_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
             SUM(gmv) OVER () AS tot, COUNT(*) OVER () AS n
      FROM g)
"""

CUSTOMER_CONCENTRATION_SQL = _SPEND_CTE + """
SELECT customer_id, gmv, position, 100.0 * CAST(cum AS DOUBLE) / CAST(tot AS DOUBLE) AS cum_gmv_pct,
       100.0 * position / n AS cum_customer_pct
FROM r
"""

TOP_CUSTOMER_SHARE_SQL = _SPEND_CTE + """,
f AS (SELECT UNNEST([0.1, 0.2]) AS fraction)
SELECT CAST(f.fraction AS DOUBLE) AS fraction, MAX(r.n) AS customers,
       COUNT(*) AS top_customers, 100.0 * CAST(SUM(r.gmv) AS DOUBLE) / CAST(MAX(r.tot) AS DOUBLE) AS share_pct
FROM f JOIN r ON r.position <= LEAST(r.n, FLOOR(r.n * f.fraction) + 1)
GROUP BY f.fraction
"""

COHORT_MATRIX_SQL = "WITH r AS (" + COHORT_RETENTION_SQL + "), k AS (" + COHORT_TICKET_SQL + """)
SELECT r.cohort_month, MAX(r.cohort_customers) AS cohort_customers,
       MAX(CASE WHEN r.month_offset = 1 THEN ROUND(100.0 * r.active_customers / r.cohort_customers, 1) END)
         AS retention_m1,
       MAX(CASE WHEN r.month_offset = 2 THEN ROUND(100.0 * r.active_customers / r.cohort_customers, 1) END)
         AS retention_m2,
       MAX(CASE WHEN r.month_offset = 3 THEN ROUND(100.0 * r.active_customers / r.cohort_customers, 1) END)
         AS retention_m3,
       MAX(CASE WHEN r.month_offset = 6 THEN ROUND(100.0 * r.active_customers / r.cohort_customers, 1) END)
         AS retention_m6,
       MAX(CASE WHEN r.month_offset = 0 THEN k.ticket END) AS ticket_m0,
       MAX(CASE WHEN r.month_offset = 1 THEN k.ticket END) AS ticket_m1,
       MAX(CASE WHEN r.month_offset = 3 THEN k.ticket END) AS ticket_m3,
       MAX(CASE WHEN r.month_offset = 6 THEN k.ticket END) AS ticket_m6
FROM r LEFT JOIN k ON k.cohort_month = r.cohort_month AND k.month_offset = r.month_offset
GROUP BY r.cohort_month
"""


def retained_customer_gmv(t: Tables) -> DataFrame:
    """Monthly GMV of retained, new and unidentified customers.

    A sale is identified when it has a card and a customer id. Lines are summed per customer
    and month before customers are followed over time, so unidentified sales are one row a month.
    """
    customer = F.when(F.col("loyalty_card"), F.col("customer_id"))
    months = (header_lines(t, COMPLETED)
              .groupBy(month_start("transaction_date").alias("month_start"), customer.alias("customer"))
              .agg(F.coalesce(F.sum("line_gmv"), F.lit(0)).alias("gmv")))
    first = F.min("month_start").over(Window.partitionBy("customer"))
    kind = (F.when(F.col("customer").isNull(), "unidentified").when(F.col("month_start") == first, "new")
            .otherwise("retained"))
    part = lambda k: F.coalesce(F.sum(F.when(F.col("kind") == k, F.col("gmv"))), F.lit(0)).cast(MONEY)
    return (months.withColumn("kind", kind).groupBy("month_start")
            .agg(part("new").alias("gmv_new"), part("retained").alias("gmv_retained"),
                 part("unidentified").alias("gmv_unidentified"),
                 F.count_if(F.col("kind") == "new").alias("new_customers"),
                 F.count_if(F.col("kind") == "retained").alias("retained_customers"),
                 pct(part("retained"), F.sum("gmv")).alias("retained_share_pct")))


RETAINED_CUSTOMER_GMV_SQL = BASIS_SQL + """,
x AS (SELECT date_trunc('month', transaction_date)::DATE AS m, COALESCE(line_gmv, 0) AS v,
             CASE WHEN loyalty_card THEN customer_id END AS c FROM hl WHERE status = 'COMPLETED'),
f AS (SELECT c, MIN(m) AS fm FROM x WHERE c IS NOT NULL GROUP BY c)
SELECT m AS month_start, SUM(CASE WHEN m = fm THEN v ELSE 0 END) AS gmv_new,
       SUM(CASE WHEN m > fm THEN v ELSE 0 END) AS gmv_retained,
       SUM(CASE WHEN fm IS NULL THEN v ELSE 0 END) AS gmv_unidentified,
       COUNT(DISTINCT CASE WHEN m = fm THEN x.c END) AS new_customers,
       COUNT(DISTINCT CASE WHEN m > fm THEN x.c END) AS retained_customers,
       100.0 * SUM(CASE WHEN m > fm THEN v ELSE 0 END)::DOUBLE / NULLIF(SUM(v), 0)::DOUBLE AS retained_share_pct
FROM x LEFT JOIN f ON f.c = x.c GROUP BY m
"""
