"""Weekly seasonality of chain and format GMV (weeks start on Monday)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.functions.columns import MONEY, safe_div, week_start
from shelfspark.operators.basis import BASIS_SQL, COMPLETED, known_lines
from shelfspark.sources.tables import Tables


def weekly_gmv(t: Tables) -> DataFrame:
    """GMV and transactions per week and format, plus chain rows with format NULL.

    One pass: ``rollup`` expands each row into its format and chain grouping.
    """
    sales = known_lines(t, COMPLETED, store_cols=("format",)).withColumn("week_start", week_start("transaction_date"))
    return (sales.rollup("week_start", "format")
            .agg(F.coalesce(F.sum("line_gmv"), F.lit(0)).cast(MONEY).alias("gmv"),
                 F.count_distinct("transaction_id").alias("transactions"),
                 F.grouping_id().alias("_gid"))
            .where(F.col("_gid") < 3)
            .select("week_start", "format", "gmv", "transactions"))


def chain_weeks(weekly: DataFrame) -> DataFrame:
    return weekly.where(F.col("format").isNull())


def week_coverage(t: Tables) -> DataFrame:
    """Distinct selling days per week; the latest week is marked."""
    sales = known_lines(t, COMPLETED).withColumn("week_start", week_start("transaction_date"))
    per_week = sales.groupBy("week_start").agg(F.count_distinct("transaction_date").cast("int").alias("selling_days"))
    last = per_week.agg(F.max("week_start")).scalar()
    return per_week.withColumn("is_last", F.col("week_start") == last)


def seasonal_volatility(weekly: DataFrame) -> DataFrame:
    """Coefficient of variation of weekly GMV per format, most volatile first."""
    g = weekly.where(F.col("format").isNotNull()).withColumn("_g", F.col("gmv").cast("double"))
    return (g.groupBy("format")
            .agg(F.count("*").alias("weeks"), F.avg("_g").alias("mean_weekly_gmv"),
                 F.stddev_samp("_g").alias("sd_weekly_gmv"))
            .withColumn("sd_weekly_gmv", F.when(F.col("weeks") >= 2, F.col("sd_weekly_gmv")))
            .withColumn("cv", safe_div("sd_weekly_gmv", "mean_weekly_gmv"))
            .orderBy(F.col("cv").desc_nulls_last()))


def peak_and_trough_weeks(weekly: DataFrame, k: int = 3, drop_last_week: bool = True) -> DataFrame:
    """The ``k`` highest and lowest chain weeks, leaving out the latest week."""
    chain = chain_weeks(weekly)
    if drop_last_week:
        last = chain.agg(F.max("week_start")).scalar()
        chain = chain.where(F.col("week_start") < last)
    peaks = chain.orderBy(F.col("gmv").desc(), "week_start").limit(k).withColumn("kind", F.lit("peak"))
    troughs = chain.orderBy(F.col("gmv").asc(), "week_start").limit(k).withColumn("kind", F.lit("trough"))
    both = peaks.unionByName(troughs)
    w = Window.partitionBy("kind").orderBy(
        F.when(F.col("kind") == "peak", -F.col("gmv")).otherwise(F.col("gmv")), "week_start")
    return both.select("kind", F.row_number().over(w).cast("int").alias("position"), "week_start", "gmv")


# Reference SQL (DuckDB) for tests.
WEEKLY_GMV_SQL = BASIS_SQL + """
SELECT CAST(date_trunc('week', transaction_date) AS DATE) AS week_start, format,
       CAST(COALESCE(SUM(line_gmv), 0) AS DECIMAL(18,2)) AS gmv, COUNT(DISTINCT transaction_id) AS transactions
FROM kl WHERE status = 'COMPLETED'
GROUP BY GROUPING SETS ((CAST(date_trunc('week', transaction_date) AS DATE), format),
                        (CAST(date_trunc('week', transaction_date) AS DATE)))
"""

WEEK_COVERAGE_SQL = BASIS_SQL + """,
w AS (SELECT CAST(date_trunc('week', transaction_date) AS DATE) AS week_start,
             CAST(COUNT(DISTINCT transaction_date) AS INTEGER) AS selling_days
      FROM kl WHERE status = 'COMPLETED' GROUP BY 1)
SELECT week_start, selling_days, week_start = (SELECT MAX(week_start) FROM w) AS is_last FROM w
"""

SEASONAL_VOLATILITY_SQL = """
WITH wk AS (""" + WEEKLY_GMV_SQL + """)
SELECT format, COUNT(*) AS weeks, AVG(CAST(gmv AS DOUBLE)) AS mean_weekly_gmv,
       STDDEV_SAMP(CAST(gmv AS DOUBLE)) AS sd_weekly_gmv,
       STDDEV_SAMP(CAST(gmv AS DOUBLE)) / NULLIF(AVG(CAST(gmv AS DOUBLE)), 0) AS cv
FROM wk WHERE format IS NOT NULL GROUP BY format
"""

PEAK_AND_TROUGH_WEEKS_SQL = """
WITH wk AS (""" + WEEKLY_GMV_SQL + """),
c AS (SELECT week_start, gmv FROM wk WHERE format IS NULL
      AND week_start < (SELECT MAX(week_start) FROM wk WHERE format IS NULL)),
r AS (SELECT 'peak' AS kind, CAST(ROW_NUMBER() OVER (ORDER BY gmv DESC, week_start) AS INTEGER) AS position,
             week_start, gmv FROM c
      UNION ALL
      SELECT 'trough', CAST(ROW_NUMBER() OVER (ORDER BY gmv ASC, week_start) AS INTEGER), week_start, gmv FROM c)
SELECT kind, position, week_start, gmv FROM r WHERE position <= 3
"""
