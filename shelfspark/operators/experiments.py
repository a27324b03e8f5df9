"""Store experiments: clean arms, balance checks, naive A/B test and difference-in-differences.

Statistics come from grouped aggregates (count, mean, sample variance)
followed by column expressions; nothing is collected to the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.functions.columns import MONEY, as_date, change_pct, safe_div, week_start
from shelfspark.functions.stats import arm_moments, pooled, welch
from shelfspark.operators.basis import BASIS_SQL, COMPLETED, header_lines, known_lines, stores_dim
from shelfspark.sources.tables import Tables

EXPERIMENT = "PROMO_OTONO_2024"
PRE_PERIOD = ("2024-07-21", "2024-08-31")
TEST_PERIOD = ("2024-09-01", "2024-10-12")
CONTROL, TREATMENT = "CONTROL", "TREATMENT"


def clean_assignments(promotions: DataFrame, experiment: str = EXPERIMENT) -> DataFrame:
    """One row per store of one experiment holding a single variant, with arm sizes."""
    rows = promotions.where(F.col("experiment") == experiment)
    per_store = (rows.groupBy("store_id").agg(F.count_distinct("variant").alias("_variants"),
                                              F.min("variant").alias("variant"))
                 .where(F.col("_variants") == 1).drop("_variants"))
    sizes = per_store.groupBy("variant").agg(F.count("*").alias("arm_stores"))
    return per_store.join(sizes, "variant").select("store_id", "variant", "arm_stores")


def arms(t: Tables, experiment: str = EXPERIMENT) -> DataFrame:
    """Clean arms restricted to known stores, with the store attributes used for balance."""
    return (clean_assignments(t.store_promotions, experiment).select("store_id", "variant")
            .join(stores_dim(t).select("store_id", "format", "country", "size_sqm"), "store_id"))


def numeric_balance(arm_stores: DataFrame, col: str = "size_sqm") -> DataFrame:
    """Mean and sample deviation of a store attribute per arm."""
    v = F.col(col).cast("double")
    return (arm_stores.groupBy("variant")
            .agg(F.count("*").alias("stores"), F.avg(v).alias(f"mean_{col}"),
                 F.when(F.count(v) >= 2, F.stddev_samp(v)).alias(f"sd_{col}")))


def categorical_balance(arm_stores: DataFrame, cols=("format", "country")) -> DataFrame:
    """Store counts per arm and attribute value, zeros included; no rows for an experiment without stores."""
    long = arm_stores.select("variant", F.explode(F.array(*[
        F.struct(F.lit(c).alias("attribute"), F.col(c).cast("string").alias("value")) for c in cols
    ])).alias("_a")).select("variant", "_a.attribute", "_a.value").where(F.col("value").isNotNull())
    arms = arm_stores.agg(F.collect_set("variant")).scalar()
    cells = long.select("attribute", "value").distinct().withColumn("variant", F.explode(arms))
    counts = long.groupBy("variant", "attribute", "value").agg(F.count("*").alias("_n"))
    return cells.join(counts, ["variant", "attribute", "value"], "left").select(
        "variant", "attribute", "value", F.coalesce("_n", F.lit(0)).alias("stores"))


def pre_period_gmv(t: Tables, period=PRE_PERIOD, experiment: str = EXPERIMENT) -> DataFrame:
    """GMV of each clean store in the pre-period; 0 when it sold nothing."""
    sales = known_lines(t, COMPLETED).where(
        F.col("transaction_date").between(as_date(period[0]), as_date(period[1])))
    per_store = sales.groupBy("store_id").agg(F.sum("line_gmv").alias("_g"))
    return (arms(t, experiment).select("store_id", "variant").join(per_store, "store_id", "left")
            .select("store_id", "variant", F.coalesce(F.col("_g"), F.lit(0)).cast(MONEY).alias("pre_gmv")))


def placebo_test_effects(t: Tables, period=TEST_PERIOD, history=("2024-01-01", "2025-06-30"),
                         experiment: str = EXPERIMENT) -> DataFrame:
    """The before-after effect at the test's start, and at every date whole weeks away from it when no test ran.

    How often a date without a test shows as large an effect tells how much chance alone can do.
    Sales are summed per store and week, counted from the test's start. Each week then counts as
    "after" for the dates up to it, and as "before" for later ones.
    """
    start, end = map(as_date, period)
    weeks = (dt.date.fromisoformat(period[1]) - dt.date.fromisoformat(period[0])).days // 7 + 1
    away = lambda d: F.floor(F.datediff(d, start) / 7).cast("int")
    first, last = map(as_date, history)
    starts = (t.stores.sparkSession.range(1)
              .select(F.explode(F.sequence(away(first), away(last))).alias("week"))
              .withColumn("start_date", F.date_add(start, F.col("week") * 7)).withColumn("is_real", F.col("week") == 0))
    before, after = F.date_sub("start_date", weeks * 7), F.date_add("start_date", weeks * 7 - 1)
    starts = starts.where(F.col("is_real") | ((before >= first) & (after <= last) & ((after < start) | (before > end))))

    stores = clean_assignments(t.store_promotions, experiment).select("store_id", "variant")
    sales = known_lines(t, COMPLETED).groupBy("store_id", away("transaction_date").alias("sold")).agg(
        F.sum("line_gmv").alias("gmv"))
    sales = sales.withColumn("week", F.explode(F.sequence(F.col("sold") - weeks + 1, F.col("sold") + weeks)))
    in_week = lambda after: F.coalesce(F.sum(F.when((F.col("week") <= F.col("sold")) == after, F.col("gmv"))), F.lit(0))
    change = (sales.groupBy("store_id", "week").agg(in_week(True).alias("after"), in_week(False).alias("before"))
              .where("after > 0 and before > 0").join(stores, "store_id")
              .select("week", "variant", change_pct("after", "before").alias("change")))
    arm = lambda name: F.when(F.col("variant") == name, F.col("change"))
    effects = starts.join(change, "week", "left").groupBy("start_date", "is_real").agg(
        F.count(arm(CONTROL)).alias("control_stores"), F.count(arm(TREATMENT)).alias("treatment_stores"),
        F.avg(arm(CONTROL)).alias("control_change_pct"), F.avg(arm(TREATMENT)).alias("treatment_change_pct"))
    effects = effects.withColumn("effect_pp", F.col("treatment_change_pct") - F.col("control_change_pct"))
    every = Window.partitionBy()  # one row for each start date
    real = F.max(F.when(F.col("is_real"), F.abs("effect_pp"))).over(every)
    effects = effects.withColumn("large", F.when(~F.col("is_real"), (F.abs("effect_pp") >= real).cast("double")))
    return effects.withColumn("as_large_pct", F.when(F.col("is_real"), 100 * F.avg("large").over(every))).drop("large")


PLACEBO_TEST_EFFECTS_SQL = BASIS_SQL + """,
a AS (SELECT store_id, MIN(variant) AS variant FROM store_promotions WHERE experiment = 'PROMO_OTONO_2024'
      GROUP BY store_id HAVING COUNT(DISTINCT variant) = 1),
d AS (SELECT unnest(generate_series(DATE '2024-09-01' - 7 * 60, DATE '2024-09-01' + 7 * 60, INTERVAL 7 DAY))::DATE AS start_date),
st AS (SELECT start_date, start_date = DATE '2024-09-01' AS is_real FROM d
       WHERE start_date = DATE '2024-09-01' OR (start_date - 42 >= DATE '2024-01-01' AND start_date + 41 <= DATE '2025-06-30'
         AND (start_date + 41 < DATE '2024-09-01' OR start_date - 42 > DATE '2024-10-12'))),
g AS (SELECT store_id, transaction_date AS day, SUM(line_gmv)::DOUBLE AS g FROM kl WHERE status = 'COMPLETED' GROUP BY ALL),
c AS (SELECT start_date, variant, SUM(g) FILTER (day >= start_date) AS post, SUM(g) FILTER (day < start_date) AS pre
      FROM st JOIN g ON day BETWEEN start_date - 42 AND start_date + 41 JOIN a USING (store_id)
      GROUP BY start_date, variant, store_id HAVING post > 0 AND pre > 0),
e AS (SELECT start_date, is_real, COUNT(*) FILTER (variant = 'CONTROL') AS control_stores,
             COUNT(*) FILTER (variant = 'TREATMENT') AS treatment_stores,
             AVG(100 * (post - pre) / pre) FILTER (variant = 'CONTROL') AS control_change_pct,
             AVG(100 * (post - pre) / pre) FILTER (variant = 'TREATMENT') AS treatment_change_pct,
             treatment_change_pct - control_change_pct AS effect_pp
      FROM st LEFT JOIN c USING (start_date) GROUP BY ALL)
SELECT *, CASE WHEN is_real THEN (SELECT 100 * AVG((ABS(o.effect_pp) >= ABS(e.effect_pp))::INT) FROM e o WHERE NOT o.is_real)
          END AS as_large_pct FROM e
"""


def pre_period_balance_test(pre: DataFrame) -> DataFrame:
    """Pooled two-sample t-test of pre-period GMV, control minus treatment."""
    m = arm_moments(pre, "variant", "pre_gmv", {"c": CONTROL, "t": TREATMENT})
    test = pooled(F.col("n_c"), F.col("mean_c"), F.col("var_c"), F.col("n_t"), F.col("mean_t"), F.col("var_t"))
    return m.select("n_c", "mean_c", F.sqrt("var_c"), "n_t", "mean_t", F.sqrt("var_t"),
                    test["t_stat"], test["df"], test["p_value"]).toDF(
        "n_control", "mean_control", "sd_control", "n_treatment", "mean_treatment", "sd_treatment",
        "t_stat", "df", "p_value")


def store_week_panel(t: Tables, period=TEST_PERIOD, experiment: str = EXPERIMENT) -> DataFrame:
    """GMV, transactions and ticket per clean store and Monday week of the test period."""
    sales = known_lines(t, COMPLETED).where(
        F.col("transaction_date").between(as_date(period[0]), as_date(period[1])))
    a = arms(t, experiment).select("store_id", "variant")
    return (sales.join(a, "store_id")
            .groupBy("store_id", "variant", week_start("transaction_date").alias("week_start"))
            .agg(F.coalesce(F.sum("line_gmv"), F.lit(0)).cast(MONEY).alias("gmv"),
                 F.count_distinct("transaction_id").alias("num_tx"))
            .withColumn("avg_ticket", safe_div("gmv", "num_tx")))


def _welch_row(moments: DataFrame, extra: list = ()) -> DataFrame:
    test = welch(F.col("n_t"), F.col("mean_t"), F.col("var_t"), F.col("n_c"), F.col("mean_c"), F.col("var_c"))
    return moments.select(*extra, "n_c", "n_t", "mean_c", "mean_t",
                          (F.col("mean_t") - F.col("mean_c")).alias("diff"),
                          test["t_stat"].alias("t_stat"), test["df"].alias("df"),
                          test["p_value"].alias("p_value"), test["se"].alias("se"))


def ab_lift(panel: DataFrame, metric: str = "gmv") -> DataFrame:
    """Arm means of weekly store GMV, difference, lift, Welch test and a 1.96 x se interval."""
    r = _welch_row(arm_moments(panel, "variant", metric, {"c": CONTROL, "t": TREATMENT}))
    return r.select(F.col("n_c").alias("n_control"), F.col("n_t").alias("n_treatment"),
                    F.col("mean_c").alias("mean_control"), F.col("mean_t").alias("mean_treatment"),
                    "diff", F.try_divide(F.col("diff") * 100.0, F.col("mean_c")).alias("lift_pct"),
                    "t_stat", "df", "p_value",
                    (F.col("diff") - F.lit(1.96) * F.col("se")).alias("ci_low"),
                    (F.col("diff") + F.lit(1.96) * F.col("se")).alias("ci_high"))


def did_store_changes(t: Tables, panel: DataFrame, pre=PRE_PERIOD, experiment: str = EXPERIMENT) -> DataFrame:
    """Mean weekly GMV before and during the test per clean store with sales in both periods."""
    pre_weeks = store_week_panel(t, pre, experiment)
    before = pre_weeks.groupBy("store_id").agg(F.avg(F.col("gmv").cast("double")).alias("pre_weekly_avg"))
    during = panel.groupBy("store_id", "variant").agg(F.avg(F.col("gmv").cast("double")).alias("post_weekly_avg"))
    return (during.join(before, "store_id")
            .select("store_id", "variant", "pre_weekly_avg", "post_weekly_avg",
                    (F.col("post_weekly_avg") - F.col("pre_weekly_avg")).alias("delta"))
            .withColumn("pct_change", F.try_divide(F.col("delta") * 100.0, F.col("pre_weekly_avg"))))


def did_arm_summary(changes: DataFrame) -> DataFrame:
    """Unweighted per-arm means of the store-level figures."""
    return changes.groupBy("variant").agg(
        F.count("*").alias("stores"), *[F.avg(c).alias(c) for c in
                                        ("pre_weekly_avg", "post_weekly_avg", "delta", "pct_change")])


def did_effect(changes: DataFrame) -> DataFrame:
    """Difference in mean delta with a Welch test, and the percentage-point effect."""
    def arm(v: str, c: str):
        return F.when(F.col("variant") == v, F.col(c).cast("double"))

    m = changes.groupBy().agg(
        F.count(arm(CONTROL, "delta")).alias("n_c"), F.avg(arm(CONTROL, "delta")).alias("mean_c"),
        F.var_samp(arm(CONTROL, "delta")).alias("var_c"),
        F.count(arm(TREATMENT, "delta")).alias("n_t"), F.avg(arm(TREATMENT, "delta")).alias("mean_t"),
        F.var_samp(arm(TREATMENT, "delta")).alias("var_t"),
        F.avg(arm(CONTROL, "pct_change")).alias("mean_pc"), F.avg(arm(TREATMENT, "pct_change")).alias("mean_pt"))
    r = _welch_row(m, ["mean_pc", "mean_pt"])
    return r.select(F.col("diff").alias("effect"), "t_stat", "df", "p_value",
                    (F.col("mean_pt") - F.col("mean_pc")).alias("pp_effect"))


def effect_decomposition(panel: DataFrame) -> DataFrame:
    """Welch tests on weekly ticket and weekly transactions, treatment first."""
    long = panel.select("variant", F.explode(F.array(
        F.struct(F.lit("avg_ticket").alias("metric"), F.col("avg_ticket").cast("double").alias("value")),
        F.struct(F.lit("num_tx").alias("metric"), F.col("num_tx").cast("double").alias("value")),
    )).alias("_m")).select("variant", "_m.metric", "_m.value")
    m = arm_moments(long, "variant", "value", {"c": CONTROL, "t": TREATMENT}, by=["metric"])
    return _welch_row(m, ["metric"]).select(
        "metric", F.col("mean_c").alias("mean_control"), F.col("mean_t").alias("mean_treatment"),
        "diff", "t_stat", "df", "p_value")


def loyalty_ticket_test(t: Tables) -> DataFrame:
    """Ticket of card sales against sales without a card, two-sided Welch test (card first).

    Tickets are summed per transaction on the transaction partitioning the
    line join already produced.
    """
    tickets = (header_lines(t, COMPLETED).where(F.col("loyalty_card").isNotNull())
               .groupBy("transaction_id", "loyalty_card")
               .agg(F.coalesce(F.sum("line_gmv"), F.lit(0)).alias("ticket")))
    m = arm_moments(tickets, "loyalty_card", "ticket", {"t": True, "c": False})
    r = _welch_row(m)
    return r.select(F.col("n_t").alias("n_card"), F.col("n_c").alias("n_no_card"),
                    F.col("mean_t").alias("mean_card"), F.col("mean_c").alias("mean_no_card"),
                    "diff", F.try_divide(F.col("diff") * 100.0, F.col("mean_c")).alias("lift_pct"),
                    "t_stat", "df", "p_value")


# Reference SQL (DuckDB) for tests: clean arms of the autumn promotion test.
_ARMS = """
pr AS (SELECT DISTINCT store_id, variant FROM store_promotions WHERE experiment = 'PROMO_OTONO_2024'),
ca AS (SELECT store_id, MIN(variant) AS variant FROM pr GROUP BY store_id HAVING COUNT(DISTINCT variant) = 1),
ar AS (SELECT ca.store_id, ca.variant, s.format, s.country, s.size_sqm FROM ca JOIN s ON s.store_id = ca.store_id)
"""
_ARMS_CTE = "WITH s AS (SELECT DISTINCT * FROM stores)," + _ARMS

CLEAN_ASSIGNMENTS_SQL = _ARMS_CTE + """
SELECT store_id, variant, COUNT(*) OVER (PARTITION BY variant) AS arm_stores FROM ca
"""

NUMERIC_BALANCE_SQL = _ARMS_CTE + """
SELECT variant, COUNT(*) AS stores, AVG(CAST(size_sqm AS DOUBLE)) AS mean_size_sqm,
       STDDEV_SAMP(CAST(size_sqm AS DOUBLE)) AS sd_size_sqm
FROM ar GROUP BY variant
"""

CATEGORICAL_BALANCE_SQL = _ARMS_CTE + """,
lv AS (SELECT variant, 'format' AS attribute, CAST(format AS VARCHAR) AS value FROM ar WHERE format IS NOT NULL
       UNION ALL
       SELECT variant, 'country', CAST(country AS VARCHAR) FROM ar WHERE country IS NOT NULL),
vals AS (SELECT DISTINCT attribute, value FROM lv),
vs AS (SELECT DISTINCT variant FROM ar)
SELECT vs.variant, vals.attribute, vals.value, COUNT(lv.variant) AS stores
FROM vs CROSS JOIN vals
LEFT JOIN lv ON lv.variant = vs.variant AND lv.attribute = vals.attribute AND lv.value = vals.value
GROUP BY vs.variant, vals.attribute, vals.value
"""

PRE_PERIOD_GMV_SQL = BASIS_SQL + "," + _ARMS + """
SELECT ar.store_id, ar.variant, CAST(COALESCE(SUM(kl.line_gmv), 0) AS DECIMAL(18,2)) AS pre_gmv
FROM ar LEFT JOIN kl ON kl.store_id = ar.store_id AND kl.status = 'COMPLETED'
                     AND kl.transaction_date BETWEEN DATE '2024-07-21' AND DATE '2024-08-31'
GROUP BY ar.store_id, ar.variant
"""

_PANEL_CTE = BASIS_SQL + "," + _ARMS + """,
bl AS (SELECT ar.store_id, ar.variant, kl.transaction_id, kl.transaction_date, kl.line_gmv
       FROM ar JOIN kl ON kl.store_id = ar.store_id WHERE kl.status = 'COMPLETED'),
panel AS (SELECT store_id, variant, CAST(date_trunc('week', transaction_date) AS DATE) AS week_start,
                 CAST(COALESCE(SUM(line_gmv), 0) AS DECIMAL(18,2)) AS gmv, COUNT(DISTINCT transaction_id) AS num_tx
          FROM bl WHERE transaction_date BETWEEN DATE '2024-09-01' AND DATE '2024-10-12'
          GROUP BY store_id, variant, week_start),
pre AS (SELECT store_id, variant, CAST(date_trunc('week', transaction_date) AS DATE) AS week_start,
               CAST(COALESCE(SUM(line_gmv), 0) AS DECIMAL(18,2)) AS gmv
        FROM bl WHERE transaction_date BETWEEN DATE '2024-07-21' AND DATE '2024-08-31'
        GROUP BY store_id, variant, week_start)
"""

STORE_WEEK_PANEL_SQL = _PANEL_CTE + """
SELECT store_id, variant, week_start, gmv, num_tx, CAST(gmv AS DOUBLE) / num_tx AS avg_ticket FROM panel
"""

DID_STORE_CHANGES_SQL = _PANEL_CTE + """,
pa AS (SELECT store_id, variant, AVG(CAST(gmv AS DOUBLE)) AS pre_avg FROM pre GROUP BY store_id, variant),
po AS (SELECT store_id, variant, AVG(CAST(gmv AS DOUBLE)) AS post_avg FROM panel GROUP BY store_id, variant)
SELECT pa.store_id, pa.variant, pa.pre_avg AS pre_weekly_avg, po.post_avg AS post_weekly_avg,
       po.post_avg - pa.pre_avg AS delta, 100.0 * (po.post_avg - pa.pre_avg) / NULLIF(pa.pre_avg, 0) AS pct_change
FROM pa JOIN po ON po.store_id = pa.store_id AND po.variant = pa.variant
"""

DID_ARM_SUMMARY_SQL = "WITH d AS (" + DID_STORE_CHANGES_SQL + """)
SELECT variant, COUNT(*) AS stores, AVG(pre_weekly_avg) AS pre_weekly_avg, AVG(post_weekly_avg) AS post_weekly_avg,
       AVG(delta) AS delta, AVG(pct_change) AS pct_change
FROM d GROUP BY variant
"""
