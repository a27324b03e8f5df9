"""Store performance: comparable-store sales and space productivity.

A store is comparable when it opened at least 13 months before the end
of the current period. Current and prior periods are summed in one scan
with conditional sums, so the fact is read once for both.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.functions.columns import (MONEY, as_date, change_pct, exact_change_pct, exact_ratio,
                                          round_half_away)
from shelfspark.operators.basis import BASIS_SQL, COMPLETED, header_lines, stores_dim
from shelfspark.sources.tables import Tables

CURRENT = ("2025-01-01", "2025-06-30")
PRIOR = ("2024-01-01", "2024-06-30")
COMP_CUTOFF = "2024-05-30"
QUARTER = ("2025-04-01", "2025-06-30")


def comparable_stores(stores: DataFrame, cutoff: str | dt.date = COMP_CUTOFF,
                      exclude: tuple[str, ...] = ()) -> DataFrame:
    """Flag stores opened on or before ``cutoff`` and not excluded; NULL opening is not comparable."""
    flag = (F.col("opening_date") <= as_date(cutoff))
    if exclude:
        flag = flag & ~F.col("store_id").isin(list(exclude))
    return stores.select("store_id", "opening_date",
                         F.coalesce(flag, F.lit(False)).alias("is_comparable"))


def comp_sales_by_store(t: Tables, current=CURRENT, prior=PRIOR, cutoff=COMP_CUTOFF,
                        exclude: tuple[str, ...] = ()) -> DataFrame:
    """Current and prior GMV and growth per comparable store with any completed line."""
    sales = header_lines(t, COMPLETED)
    in_cur = F.col("transaction_date").between(as_date(current[0]), as_date(current[1]))
    in_pri = F.col("transaction_date").between(as_date(prior[0]), as_date(prior[1]))
    per_store = sales.groupBy("store_id").agg(
        F.coalesce(F.sum(F.when(in_cur, F.col("line_gmv"))), F.lit(0)).cast(MONEY).alias("gmv_current"),
        F.coalesce(F.sum(F.when(in_pri, F.col("line_gmv"))), F.lit(0)).cast(MONEY).alias("gmv_prior"))
    comp = (comparable_stores(stores_dim(t), cutoff, exclude).where("is_comparable")
            .join(stores_dim(t).select("store_id", "store_name", "country", "format"), "store_id"))
    return (comp.join(per_store, "store_id")
            .select("store_id", "store_name", "country", "format", "gmv_current", "gmv_prior",
                    change_pct("gmv_current", "gmv_prior").alias("growth_pct")))


def comp_sales_summary(comp: DataFrame, by: tuple[str, ...] = ("country", "format")) -> DataFrame:
    """Store count, summed GMVs and growth of the sums per group (2 dp)."""
    agg = comp.groupBy(*by).agg(F.count("*").alias("stores"),
                                F.sum("gmv_current").cast(MONEY).alias("gmv_current"),
                                F.sum("gmv_prior").cast(MONEY).alias("gmv_prior"))
    return agg.select(*by, "stores", "gmv_current", "gmv_prior",
                      round_half_away(exact_change_pct("gmv_current", "gmv_prior"), 2).alias("growth_pct"))


def comp_sales_rank(comp: DataFrame) -> DataFrame:
    """Rank within format by unrounded growth, highest first, NULL growth last (ranks skip)."""
    w = Window.partitionBy("format").orderBy(F.col("growth_pct").desc_nulls_last())
    return comp.select("country", "format", "store_id", "store_name", "gmv_current", "gmv_prior",
                       round_half_away(exact_change_pct("gmv_current", "gmv_prior"), 2).alias("growth_pct"),
                       F.rank().over(w).cast("int").alias("rank_in_format"))


def store_productivity(t: Tables, period=QUARTER) -> DataFrame:
    """Quarterly GMV, transactions, GMV/m2 (2 dp), transactions/m2 (4 dp) and ticket per store.

    Every store appears; idle stores keep NULL GMV and 0 transactions.
    """
    sales = header_lines(t, COMPLETED).where(
        F.col("transaction_date").between(as_date(period[0]), as_date(period[1])))
    per_store = sales.groupBy("store_id").agg(
        F.sum("line_gmv").cast(MONEY).alias("gmv"),
        F.count_distinct("transaction_id").alias("transactions"))
    area = F.when(F.col("size_sqm") > 0, F.col("size_sqm"))
    return (stores_dim(t).select("store_id", "store_name", "country", "format", "size_sqm")
            .join(per_store, "store_id", "left")
            .select("store_id", "store_name", "country", "format", "size_sqm", "gmv",
                    F.coalesce(F.col("transactions"), F.lit(0)).cast("long").alias("transactions"))
            .withColumn("gmv_per_sqm", round_half_away(exact_ratio("gmv", area), 2))
            .withColumn("transactions_per_sqm", round_half_away(
                F.try_divide(F.col("transactions").cast("decimal(20,0)"), area.cast("decimal(20,0)")), 4))
            .withColumn("ticket", round_half_away(exact_ratio("gmv", F.when(F.col("transactions") > 0,
                                                                            F.col("transactions"))), 2)))


def productivity_flags(productivity: DataFrame, p: float = 0.25) -> DataFrame:
    """Rank within format by rounded GMV/m2 and flag stores strictly below the format's p25."""
    by_format = Window.partitionBy("format")
    ranked = Window.partitionBy("format").orderBy(F.col("gmv_per_sqm").desc_nulls_last())
    return productivity.select(
        "store_id", "format", "gmv_per_sqm",
        F.percentile(F.col("gmv_per_sqm"), F.lit(p)).over(by_format).alias("p25_format"),
        F.rank().over(ranked).cast("int").alias("rank_in_format"),
    ).withColumn("flag", F.when(F.col("gmv_per_sqm") < F.col("p25_format"), F.lit("BAJO_RENDIMIENTO"))
                 .otherwise(F.lit("OK")))


# Reference SQL (DuckDB) for tests.
COMP_SALES_BY_STORE_SQL = BASIS_SQL + """
SELECT s.store_id, s.store_name, s.country, s.format,
  CAST(COALESCE(SUM(CASE WHEN hl.transaction_date BETWEEN DATE '2025-01-01' AND DATE '2025-06-30'
                         THEN hl.line_gmv END), 0) AS DECIMAL(18,2)) AS gmv_current,
  CAST(COALESCE(SUM(CASE WHEN hl.transaction_date BETWEEN DATE '2024-01-01' AND DATE '2024-06-30'
                         THEN hl.line_gmv END), 0) AS DECIMAL(18,2)) AS gmv_prior,
  100.0 * (CAST(COALESCE(SUM(CASE WHEN hl.transaction_date BETWEEN DATE '2025-01-01' AND DATE '2025-06-30'
                                  THEN hl.line_gmv END), 0) AS DOUBLE)
         - CAST(COALESCE(SUM(CASE WHEN hl.transaction_date BETWEEN DATE '2024-01-01' AND DATE '2024-06-30'
                                  THEN hl.line_gmv END), 0) AS DOUBLE))
    / NULLIF(CAST(COALESCE(SUM(CASE WHEN hl.transaction_date BETWEEN DATE '2024-01-01' AND DATE '2024-06-30'
                                    THEN hl.line_gmv END), 0) AS DOUBLE), 0) AS growth_pct
FROM s JOIN hl ON hl.store_id = s.store_id AND hl.status = 'COMPLETED'
WHERE s.opening_date <= DATE '2024-05-30'
GROUP BY s.store_id, s.store_name, s.country, s.format
"""

COMP_SALES_SUMMARY_SQL = """
WITH c AS (""" + COMP_SALES_BY_STORE_SQL + """)
SELECT country, format, COUNT(*) AS stores, CAST(SUM(gmv_current) AS DECIMAL(18,2)) AS gmv_current,
       CAST(SUM(gmv_prior) AS DECIMAL(18,2)) AS gmv_prior,
       CAST(ROUND(CAST((SUM(gmv_current) - SUM(gmv_prior)) * 100 AS DECIMAL(38,4))
                  / NULLIF(CAST(SUM(gmv_prior) AS DECIMAL(38,4)), 0), 2) AS DOUBLE) AS growth_pct
FROM c GROUP BY country, format
"""

STORE_PRODUCTIVITY_SQL = BASIS_SQL + """,
q AS (SELECT store_id, SUM(line_gmv) AS gmv, COUNT(DISTINCT transaction_id) AS tx
      FROM hl WHERE status = 'COMPLETED' AND transaction_date BETWEEN DATE '2025-04-01' AND DATE '2025-06-30'
      GROUP BY store_id)
SELECT s.store_id, s.store_name, s.country, s.format, s.size_sqm, CAST(q.gmv AS DECIMAL(18,2)) AS gmv,
       COALESCE(q.tx, 0) AS transactions,
       CAST(ROUND(CAST(q.gmv AS DECIMAL(24,4)) / NULLIF(s.size_sqm, 0), 2) AS DOUBLE) AS gmv_per_sqm,
       CAST(ROUND(CAST(COALESCE(q.tx, 0) AS DECIMAL(24,4)) / NULLIF(s.size_sqm, 0), 4) AS DOUBLE)
         AS transactions_per_sqm,
       CAST(ROUND(CAST(q.gmv AS DECIMAL(24,4)) / NULLIF(q.tx, 0), 2) AS DOUBLE) AS ticket
FROM s LEFT JOIN q ON s.store_id = q.store_id
"""

COMP_SALES_RANK_SQL = """
WITH c AS (""" + COMP_SALES_BY_STORE_SQL + """)
SELECT country, format, store_id, store_name, gmv_current, gmv_prior,
       CAST(ROUND(CAST((gmv_current - gmv_prior) * 100 AS DECIMAL(38,4))
                  / NULLIF(CAST(gmv_prior AS DECIMAL(38,4)), 0), 2) AS DOUBLE) AS growth_pct,
       CAST(RANK() OVER (PARTITION BY format ORDER BY growth_pct DESC NULLS LAST) AS INTEGER) AS rank_in_format
FROM c
"""

PRODUCTIVITY_FLAGS_SQL = """
WITH sp AS (""" + STORE_PRODUCTIVITY_SQL + """),
r AS (SELECT store_id, format, gmv_per_sqm,
             quantile_cont(gmv_per_sqm, 0.25) OVER (PARTITION BY format) AS p25_format,
             CAST(RANK() OVER (PARTITION BY format ORDER BY gmv_per_sqm DESC NULLS LAST) AS INTEGER)
               AS rank_in_format
      FROM sp)
SELECT *, CASE WHEN gmv_per_sqm < p25_format THEN 'BAJO_RENDIMIENTO' ELSE 'OK' END AS flag FROM r
"""

COMPARABLE_STORES_SQL = """
SELECT store_id, opening_date, COALESCE(opening_date <= DATE '2024-05-30', false) AS is_comparable
FROM (SELECT DISTINCT * FROM stores)
"""
