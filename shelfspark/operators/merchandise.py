"""Vendors, categories and promotions: GMROI, Pareto shares, top items and promotion baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.functions.columns import (MONEY, exact_ratio, money, month_start, pct, quarter_start, round_half_away,
                                          week_start)
from shelfspark.functions.stats import arm_moments, welch
from shelfspark.operators.basis import (BASIS_SQL, COMPLETED, COST_AT_SALE_CTE, RETURNED, cost_intervals, header_lines, known_lines,
                                        products_dim, sales_fact, stores_dim, vendors_dim, with_cost_at_sale)
from shelfspark.operators.ranking import global_running_sum
from shelfspark.session import saved
from shelfspark.sources.tables import Tables


def vendor_gmroi(t: Tables, threshold: float = 1.0) -> DataFrame:
    """GMV, cost, margin, GMROI, active SKUs and units per day per vendor and category.

    Only items of vendors in the vendor master count; units per day divide
    by one inclusive day span shared by all rows.
    """
    prod = products_dim(t).select("item_id", "category", "vendor_id", F.col("cost").alias("_unit_cost"))
    vend = vendors_dim(t).select("vendor_id", "vendor_name")
    sales = (header_lines(t, COMPLETED).join(prod, "item_id").join(vend, "vendor_id")
             .withColumn("_line_cost", (F.col("quantity").cast("decimal(10,0)") * F.col("_unit_cost")).cast(MONEY)))
    days = sales.agg(F.datediff(F.max("transaction_date"), F.min("transaction_date")) + 1).scalar()
    agg = sales.groupBy("vendor_id", "vendor_name", "category").agg(
        F.coalesce(F.sum("line_gmv"), F.lit(0)).cast(MONEY).alias("gmv"),
        F.coalesce(F.sum("_line_cost"), F.lit(0)).cast(MONEY).alias("cost"),
        F.count_distinct("item_id").alias("active_skus"),
        F.coalesce(F.sum("quantity"), F.lit(0)).alias("_units"))
    ratio = exact_ratio(F.col("gmv") - F.col("cost"), "cost")
    return agg.select(
        "vendor_id", "vendor_name", "category", "gmv", "cost",
        money(F.col("gmv") - F.col("cost")).alias("margin"),
        round_half_away(ratio, 2).alias("gmroi"), "active_skus",
        round_half_away(exact_ratio("_units", days), 2).alias("units_per_day"),
        F.when(ratio < threshold, F.lit("ALERTA_GMROI_BAJO")).otherwise(F.lit("OK")).alias("flag"))


def promo_baskets(t: Tables) -> DataFrame:
    """One row per transaction and category: promoted flag, GMV and units.

    Lines are already partitioned by transaction, so this aggregation adds
    no shuffle.
    """
    cat = products_dim(t).select("item_id", "category")
    return (header_lines(t, COMPLETED).join(cat, "item_id")
            .groupBy("transaction_id", "category")
            .agg(F.coalesce(F.max(F.col("was_on_promo").cast("int")), F.lit(0)).cast("boolean").alias("has_promo"),
                 F.coalesce(F.sum("line_gmv"), F.lit(0)).cast(MONEY).alias("gmv"),
                 F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("units")))


def promo_basket_impact(baskets: DataFrame) -> DataFrame:
    """Per category and promoted flag: baskets, mean GMV and units, GMV difference vs unpromoted."""
    agg = baskets.groupBy("category", "has_promo").agg(
        F.count("*").alias("baskets"), F.sum("gmv").alias("_gmv"), F.sum("units").alias("_units"))
    means = agg.select("category", "has_promo", "baskets",
                       exact_ratio("_gmv", "baskets").alias("_mean_gmv"),
                       exact_ratio("_units", "baskets").alias("_mean_units"))
    w = Window.partitionBy("category")
    without = F.max(F.when(~F.col("has_promo"), F.col("_mean_gmv"))).over(w)
    return means.select(
        "category", "has_promo", "baskets",
        round_half_away("_mean_gmv", 2).alias("mean_gmv"),
        round_half_away("_mean_units", 2).alias("mean_units"),
        F.when(F.col("has_promo"), round_half_away(F.col("_mean_gmv") - without, 2)).alias("gmv_diff"))


def promo_uplift_class(baskets: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Classify each category's promotions: uplift, discount_only or inconclusive."""
    arms = {"p": True, "u": False}
    units = arm_moments(baskets, "has_promo", "units", arms, by=["category"])
    gmv = arm_moments(baskets, "has_promo", "gmv", arms, by=["category"]).select(
        "category", F.col("mean_p").alias("gmv_p"), F.col("mean_u").alias("gmv_u"))
    s = units.join(gmv, "category")
    test = welch(F.col("n_p"), F.col("mean_p"), F.col("var_p"), F.col("n_u"), F.col("mean_u"), F.col("var_u"))
    out = s.select("category", (F.col("mean_p") - F.col("mean_u")).alias("units_diff"),
                   (F.col("gmv_p") - F.col("gmv_u")).alias("gmv_diff"),
                   test["p_value"].alias("units_p"))
    significant = (F.col("units_diff") > 0) & (F.col("units_p") < alpha)
    cls = (F.when(F.col("units_p").isNull(), F.lit("inconclusive"))
           .when(significant & (F.col("gmv_diff") > 0), F.lit("uplift"))
           .when((F.col("gmv_diff") < 0) & ~F.coalesce(significant, F.lit(False)), F.lit("discount_only"))
           .otherwise(F.lit("inconclusive")))
    return out.withColumn("class", cls)


def category_mix_by_format(t: Tables) -> DataFrame:
    """Each category's share of completed GMV within a store format and quarter."""
    sales = known_lines(t, COMPLETED, store_cols=("format",), product_cols=("category",))
    mix = (sales.groupBy("format", quarter_start("transaction_date").alias("quarter_start"), "category")
           .agg(F.coalesce(F.sum("line_gmv"), F.lit(0)).cast(MONEY).alias("gmv")))
    total = F.sum("gmv").over(Window.partitionBy("format", "quarter_start"))
    return mix.withColumn("share_pct", F.try_divide(F.col("gmv").cast("double") * 100, total.cast("double")))


def returns_by_category(t: Tables) -> DataFrame:
    """Returned lines, value and transactions per category and month, next to all of them."""
    fact = sales_fact(t, with_cost=False, extra=("category",))
    back = F.col("status") == RETURNED
    out = fact.groupBy("category", month_start("transaction_date").alias("month_start")).agg(
        F.count("*").alias("line_count"), F.count_if(back).alias("returned_lines"),
        F.coalesce(F.sum(F.when(back, F.col("line_gmv"))), F.lit(0)).cast(MONEY).alias("returned_value"),
        F.count_distinct("transaction_id").alias("transactions"),
        F.count_distinct(F.when(back, F.col("transaction_id"))).alias("returned_transactions"))
    return out.withColumn("return_rate_pct", F.col("returned_transactions") * 100.0 / F.col("transactions"))


def promo_line_share(t: Tables, experiment: str = "PROMO_OTONO_2024") -> DataFrame:
    """Promoted share of completed lines and GMV per store and week, with the store's arm in one experiment.

    A store without an arm there, or in several, has none.
    """
    sales = known_lines(t, COMPLETED)
    gmv = lambda v: F.coalesce(F.sum(v), F.lit(0)).cast(MONEY)
    weeks = sales.groupBy("store_id", week_start("transaction_date").alias("week_start")).agg(
        F.count("*").alias("line_count"), F.count_if("was_on_promo").alias("promo_lines"), gmv("line_gmv").alias("gmv"),
        gmv(F.when(F.col("was_on_promo"), F.col("line_gmv"))).alias("promo_gmv"))
    arms = (t.store_promotions.where(F.col("experiment") == experiment).groupBy("store_id")
            .agg(F.min("variant").alias("variant"), F.max("variant").alias("_last"))
            .where(F.col("variant") == F.col("_last")).drop("_last"))
    return weeks.join(arms, "store_id", "left").select(
        "store_id", "week_start", "variant", "line_count", "promo_lines",
        (F.col("promo_lines") * 100.0 / F.col("line_count")).alias("promo_line_pct"), "gmv", "promo_gmv",
        F.try_divide(F.col("promo_gmv").cast("double") * 100, F.col("gmv").cast("double")).alias("promo_gmv_pct"))


def vendor_tier_margin(t: Tables) -> DataFrame:
    """GMV, cost of goods, margin and GMROI per vendor tier and country, at the cost in force on each sale's date.

    Lines without quantity or cost, and unpromoted ones at price 0, are left out.
    """
    vendors = vendors_dim(t).select("vendor_id", "tier", "country")
    items = products_dim(t).select("item_id", "vendor_id").join(vendors, "vendor_id")
    sold = with_cost_at_sale(header_lines(t, COMPLETED).join(items, "item_id"), t).where(
        F.col("quantity").isNotNull() & F.col("cost_at_sale").isNotNull()
        & ~((F.col("unit_price") == 0) & ~F.coalesce("was_on_promo", F.lit(False))))
    out = sold.groupBy("tier", "country").agg(
        F.coalesce(F.sum("line_gmv"), F.lit(0)).cast(MONEY).alias("gmv"),
        F.sum(F.col("quantity") * F.col("cost_at_sale")).cast(MONEY).alias("cogs"))
    out = out.withColumn("margin", (F.col("gmv") - F.col("cogs")).cast(MONEY))
    return out.withColumn("gmroi", F.try_divide(F.col("margin").cast("double"), F.col("cogs").cast("double")))


def cost_change_margin_impact(t: Tables, days: int = 28) -> DataFrame:
    """Unit margin and GMROI of each item in the ``days`` before and from each cost change on.

    A row for each change date of a known item, sold or not. Sales are summed per item and day before
    they meet the windows, so a day that serves several changes is added up once.
    """
    log = t.cost_changes.where(F.col("effective_date").isNotNull()).select("item_id", "effective_date").distinct()
    changes = log.join(products_dim(t), "item_id", "left_semi")
    lines = header_lines(t, COMPLETED).join(changes, "item_id", "left_semi")
    sold = with_cost_at_sale(lines, t).where(
        F.col("quantity").isNotNull() & ~((F.col("unit_price") == 0) & ~F.coalesce("was_on_promo", F.lit(False))))
    cost = F.col("quantity") * F.col("cost_at_sale")
    daily = sold.groupBy(F.col("item_id").alias("sold_item"), "transaction_date").agg(
        F.sum("quantity").alias("units"), F.sum(F.col("line_gmv") - cost).alias("margin"), F.sum(cost).alias("cogs"))
    near = ((F.col("item_id") == F.col("sold_item"))
            & F.col("transaction_date").between(F.date_sub("effective_date", days), F.date_add("effective_date", days - 1)))
    after = F.col("transaction_date") >= F.col("effective_date")
    sides = {"before": ~after, "after": after}
    sums = changes.join(daily, near, "left").groupBy("item_id", "effective_date").agg(
        *(F.sum(F.when(side, F.col(c))).alias(f"{c}_{name}") for name, side in sides.items()
          for c in ("units", "margin", "cogs")))
    ratio = lambda a, b: F.try_divide(F.col(a).cast("double"), F.col(b).cast("double"))
    sums = sums.withColumns({f"unit_margin_{name}": ratio(f"margin_{name}", f"units_{name}") for name in sides})
    return sums.select(
        "item_id", "effective_date",
        *(F.coalesce(f"units_{name}", F.lit(0)).cast("long").alias(f"units_{name}") for name in sides),
        "unit_margin_before", "unit_margin_after",
        (F.col("unit_margin_after") - F.col("unit_margin_before")).alias("margin_change"),
        *(ratio(f"margin_{name}", f"cogs_{name}").alias(f"gmroi_{name}") for name in sides))


def category_pareto(t: Tables) -> DataFrame:
    """Category GMV per format (and chain, format NULL), descending, with cumulative share."""
    sales = known_lines(t, COMPLETED, store_cols=("format",), product_cols=("category",))
    # grouping id 0: format and category; 2: category over the whole chain.
    agg = (sales.cube("format", "category")
           .agg(F.coalesce(F.sum("line_gmv"), F.lit(0)).cast(MONEY).alias("gmv"), F.grouping_id().alias("_gid"))
           .where(F.col("_gid").isin(0, 2)))
    grp = F.when(F.col("_gid") == 2, F.lit("\u0000chain")).otherwise(F.col("format"))
    w_all = Window.partitionBy(grp)
    w_pos = Window.partitionBy(grp).orderBy(F.col("gmv").desc(), F.col("category").asc_nulls_last())
    w_run = w_pos.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    share = F.try_divide(F.col("gmv").cast("double") * 100.0, F.sum("gmv").over(w_all).cast("double"))
    return (agg.select(F.when(F.col("_gid") == 0, F.col("format")).alias("format"), "category", "gmv",
                       F.row_number().over(w_pos).cast("int").alias("position"),
                       share.alias("share_pct"),
                       F.try_divide(F.sum("gmv").over(w_run).cast("double") * 100.0,
                                    F.sum("gmv").over(w_all).cast("double")).alias("cum_pct")))


def pareto_head(pareto: DataFrame, threshold: float = 80.0) -> DataFrame:
    """Rows whose previous cumulative share is at or under the threshold (the crossing row kept)."""
    prev = F.lag("cum_pct").over(Window.partitionBy("format").orderBy("position"))
    return (pareto.withColumn("_prev", F.coalesce(prev, F.lit(0.0)))
            .where(F.col("_prev") <= threshold)
            .select("format", "category", "gmv", "position", "cum_pct"))


def item_gmv(t: Tables) -> DataFrame:
    return (known_lines(t, COMPLETED).groupBy("item_id")
            .agg(F.coalesce(F.sum("line_gmv"), F.lit(0)).cast(MONEY).alias("gmv")))


def top_skus(t: Tables, fraction: float = 0.2) -> DataFrame:
    """Top ``ceil(fraction x n)`` items by GMV with their share and cumulative share."""
    ranked = global_running_sum(item_gmv(t), "gmv", [F.col("gmv").desc(), F.col("item_id").asc()])
    keep = F.ceil(F.col("total_rows") * F.lit(float(fraction)) - F.lit(1e-9))
    total = F.col("total_cents").cast("double")
    names = products_dim(t).select("item_id", "item_name", "category")
    return (ranked.where(F.col("position") <= keep).join(names, "item_id")
            .select("item_id", "item_name", "category", "gmv", F.col("position").cast("int").alias("position"),
                    F.try_divide(F.col("gmv").cast("double") * 10000.0, total).alias("share_pct"),
                    F.try_divide(F.col("running_cents").cast("double") * 100.0, total).alias("cum_share_pct")))



# Reference SQL (DuckDB) for tests.
VENDOR_GMROI_SQL = BASIS_SQL + """,
b AS (SELECT hl.*, p.category, p.vendor_id, p.cost FROM hl JOIN p ON hl.item_id = p.item_id
      WHERE hl.status = 'COMPLETED' AND p.vendor_id IN (SELECT vendor_id FROM v)),
a AS (SELECT vendor_id, category, CAST(COALESCE(SUM(line_gmv), 0) AS DECIMAL(18,2)) AS gmv,
             CAST(COALESCE(SUM(CAST(quantity * cost AS DECIMAL(18,2))), 0) AS DECIMAL(18,2)) AS cost,
             COUNT(DISTINCT item_id) AS active_skus, COALESCE(SUM(quantity), 0) AS units
      FROM b GROUP BY vendor_id, category)
SELECT a.vendor_id, vn.vendor_name, a.category, a.gmv, a.cost, CAST(a.gmv - a.cost AS DECIMAL(18,2)) AS margin,
       CAST(ROUND(CAST(a.gmv - a.cost AS DECIMAL(24,4)) / NULLIF(a.cost, 0), 2) AS DOUBLE) AS gmroi,
       a.active_skus,
       CAST(ROUND(CAST(a.units AS DECIMAL(24,4)) / (SELECT MAX(transaction_date) - MIN(transaction_date) + 1 FROM b), 2)
            AS DOUBLE) AS units_per_day,
       CASE WHEN CAST(a.gmv - a.cost AS DOUBLE) / NULLIF(CAST(a.cost AS DOUBLE), 0) < 1
            THEN 'ALERTA_GMROI_BAJO' ELSE 'OK' END AS flag
FROM a JOIN (SELECT DISTINCT vendor_id, vendor_name FROM v) vn ON a.vendor_id = vn.vendor_id
"""

_BASKETS_CTE = BASIS_SQL + """,
bk AS (SELECT transaction_id, category, bool_or(was_on_promo) AS has_promo,
              COALESCE(SUM(line_gmv), 0) AS gmv, COALESCE(SUM(quantity), 0) AS units
       FROM hl JOIN p ON hl.item_id = p.item_id WHERE status = 'COMPLETED' GROUP BY transaction_id, category),
ag AS (SELECT category, has_promo, COUNT(*) AS baskets,
              CAST(SUM(gmv) AS DECIMAL(24,4)) / COUNT(*) AS mg, CAST(SUM(units) AS DECIMAL(24,4)) / COUNT(*) AS mu
       FROM bk GROUP BY category, has_promo)
"""

PROMO_BASKET_IMPACT_SQL = _BASKETS_CTE + """
SELECT category, has_promo, baskets, CAST(ROUND(mg, 2) AS DOUBLE) AS mean_gmv, CAST(ROUND(mu, 2) AS DOUBLE) AS mean_units,
       CASE WHEN has_promo THEN CAST(ROUND(mg - (SELECT a2.mg FROM ag a2 WHERE a2.category = ag.category
                                                 AND NOT a2.has_promo), 2) AS DOUBLE) END AS gmv_diff
FROM ag
"""

_PARETO_CTE = BASIS_SQL + """,
g AS (SELECT format, category, CAST(COALESCE(SUM(line_gmv), 0) AS DECIMAL(18,2)) AS gmv
      FROM kl WHERE status = 'COMPLETED' GROUP BY GROUPING SETS ((format, category), (category))),
pa AS (SELECT format, category, gmv,
              CAST(ROW_NUMBER() OVER (PARTITION BY format ORDER BY gmv DESC, category) AS INTEGER) AS position,
              100.0 * CAST(gmv AS DOUBLE) / CAST(SUM(gmv) OVER (PARTITION BY format) AS DOUBLE) AS share_pct,
              100.0 * CAST(SUM(gmv) OVER (PARTITION BY format ORDER BY gmv DESC, category
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE)
                    / CAST(SUM(gmv) OVER (PARTITION BY format) AS DOUBLE) AS cum_pct
       FROM g)
"""

CATEGORY_PARETO_SQL = _PARETO_CTE + "SELECT format, category, gmv, position, share_pct, cum_pct FROM pa"

PARETO_HEAD_SQL = _PARETO_CTE + """
SELECT format, category, gmv, position, cum_pct FROM (
  SELECT *, COALESCE(LAG(cum_pct) OVER (PARTITION BY format ORDER BY position), 0) AS prev FROM pa) x
WHERE prev <= 80
"""

TOP_SKUS_SQL = BASIS_SQL + """,
ig AS (SELECT item_id, CAST(COALESCE(SUM(line_gmv), 0) AS DECIMAL(18,2)) AS gmv
       FROM kl WHERE status = 'COMPLETED' GROUP BY item_id),
r AS (SELECT item_id, gmv, ROW_NUMBER() OVER (ORDER BY gmv DESC, item_id) AS position,
             SUM(gmv) OVER (ORDER BY gmv DESC, item_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
             SUM(gmv) OVER () AS tot, COUNT(*) OVER () AS n FROM ig)
SELECT r.item_id, p.item_name, p.category, r.gmv, CAST(r.position AS INTEGER) AS position,
       100.0 * CAST(r.gmv AS DOUBLE) / CAST(r.tot AS DOUBLE) AS share_pct,
       100.0 * CAST(r.cum AS DOUBLE) / CAST(r.tot AS DOUBLE) AS cum_share_pct
FROM r JOIN p ON p.item_id = r.item_id WHERE r.position <= CEIL(r.n * 0.2)
"""

CATEGORY_MIX_BY_FORMAT_SQL = BASIS_SQL + """,
m AS (SELECT format, CAST(date_trunc('quarter', transaction_date) AS DATE) AS quarter_start, category,
             CAST(COALESCE(SUM(line_gmv), 0) AS DECIMAL(18,2)) AS gmv
      FROM kl WHERE status = 'COMPLETED' GROUP BY 1, 2, 3)
SELECT *, 100.0 * CAST(gmv AS DOUBLE)
          / NULLIF(CAST(SUM(gmv) OVER (PARTITION BY format, quarter_start) AS DOUBLE), 0) AS share_pct FROM m
"""

RETURNS_BY_CATEGORY_SQL = BASIS_SQL + """
SELECT category, CAST(date_trunc('month', transaction_date) AS DATE) AS month_start, COUNT(*) AS line_count,
       COUNT(*) FILTER (status = 'RETURNED') AS returned_lines,
       CAST(COALESCE(SUM(line_gmv) FILTER (status = 'RETURNED'), 0) AS DECIMAL(18,2)) AS returned_value,
       COUNT(DISTINCT transaction_id) AS transactions,
       COUNT(DISTINCT transaction_id) FILTER (status = 'RETURNED') AS returned_transactions,
       100.0 * COUNT(DISTINCT transaction_id) FILTER (status = 'RETURNED') / COUNT(DISTINCT transaction_id)
         AS return_rate_pct
FROM fact GROUP BY 1, 2
"""

PROMO_LINE_SHARE_SQL = BASIS_SQL + """,
a AS (SELECT store_id, MIN(variant) AS variant FROM store_promotions WHERE experiment = 'PROMO_OTONO_2024'
      GROUP BY 1 HAVING COUNT(DISTINCT variant) = 1),
w AS (SELECT store_id, CAST(date_trunc('week', transaction_date) AS DATE) AS week_start, COUNT(*) AS line_count,
             COUNT(*) FILTER (was_on_promo) AS promo_lines,
             CAST(COALESCE(SUM(line_gmv), 0) AS DECIMAL(18,2)) AS gmv,
             CAST(COALESCE(SUM(line_gmv) FILTER (was_on_promo), 0) AS DECIMAL(18,2)) AS promo_gmv
      FROM kl WHERE status = 'COMPLETED' GROUP BY 1, 2)
SELECT w.store_id, w.week_start, a.variant, line_count, promo_lines, 100.0 * promo_lines / line_count AS promo_line_pct,
       gmv, promo_gmv, 100.0 * CAST(promo_gmv AS DOUBLE) / NULLIF(CAST(gmv AS DOUBLE), 0) AS promo_gmv_pct
FROM w LEFT JOIN a ON a.store_id = w.store_id
"""

VENDOR_TIER_MARGIN_SQL = BASIS_SQL + COST_AT_SALE_CTE + """,
x AS (SELECT v.tier, v.country, SUM(hc.line_gmv) AS gmv, SUM(hc.quantity * hc.cost_at_sale) AS cogs
      FROM hc JOIN p ON p.item_id = hc.item_id JOIN v ON v.vendor_id = p.vendor_id
      WHERE hc.status = 'COMPLETED' AND hc.quantity IS NOT NULL AND hc.cost_at_sale IS NOT NULL
        AND NOT (hc.unit_price = 0 AND NOT COALESCE(hc.was_on_promo, FALSE))
      GROUP BY 1, 2)
SELECT tier, country, CAST(gmv AS DECIMAL(18,2)) AS gmv, CAST(cogs AS DECIMAL(18,2)) AS cogs,
       CAST(gmv - cogs AS DECIMAL(18,2)) AS margin, CAST(gmv - cogs AS DOUBLE) / NULLIF(CAST(cogs AS DOUBLE), 0) AS gmroi
FROM x
"""

COST_CHANGE_MARGIN_IMPACT_SQL = BASIS_SQL + COST_AT_SALE_CTE + """,
x AS (SELECT item_id, transaction_date AS d, quantity AS q, quantity * (unit_price - cost_at_sale) AS m,
             quantity * cost_at_sale AS c
      FROM hc WHERE status = 'COMPLETED' AND quantity IS NOT NULL
        AND NOT (unit_price = 0 AND NOT COALESCE(was_on_promo, FALSE))),
e AS (SELECT DISTINCT item_id, effective_date AS f FROM cost_changes
      WHERE effective_date IS NOT NULL AND item_id IN (SELECT item_id FROM products)),
b AS (SELECT e.item_id, f, SUM(q) AS q, CAST(SUM(m) AS DOUBLE) AS m, CAST(SUM(c) AS DOUBLE) AS c
      FROM e LEFT JOIN x ON x.item_id = e.item_id AND d >= f - 28 AND d < f GROUP BY 1, 2),
a AS (SELECT e.item_id, f, SUM(q) AS q, CAST(SUM(m) AS DOUBLE) AS m, CAST(SUM(c) AS DOUBLE) AS c
      FROM e LEFT JOIN x ON x.item_id = e.item_id AND d >= f AND d < f + 28 GROUP BY 1, 2)
SELECT b.item_id, b.f AS effective_date, CAST(COALESCE(b.q, 0) AS BIGINT) AS units_before,
       CAST(COALESCE(a.q, 0) AS BIGINT) AS units_after, b.m / NULLIF(b.q, 0) AS unit_margin_before,
       a.m / NULLIF(a.q, 0) AS unit_margin_after, a.m / NULLIF(a.q, 0) - b.m / NULLIF(b.q, 0) AS margin_change,
       b.m / NULLIF(b.c, 0) AS gmroi_before, a.m / NULLIF(a.c, 0) AS gmroi_after
FROM b JOIN a ON a.item_id = b.item_id AND a.f = b.f
"""


def item_affinity(t: Tables) -> DataFrame:
    """How often two items share a basket, measured against chance.

    A basket is the set of known items on a completed transaction. Pairs form within one basket,
    whose size a single sale bounds, and are counted before they are shuffled.
    """
    baskets = (header_lines(t, COMPLETED, with_gmv=False).join(products_dim(t).select("item_id"), "item_id")
               .groupBy("transaction_id").agg(F.array_sort(F.collect_set("item_id")).alias("items")))
    each = baskets.select("items", F.posexplode("items").alias("at", "item_a"))
    pairs = (each.select("item_a", F.explode(F.slice("items", F.col("at") + 2, F.size("items"))).alias("item_b"))
             .groupBy("item_a", "item_b").agg(F.count("*").alias("baskets")))
    held = each.groupBy("item_a").agg(F.count("*").alias("held"))
    every = baskets.agg(F.count("*")).scalar()
    return (pairs.join(held.withColumnRenamed("held", "held_a"), "item_a")
            .join(held.toDF("item_b", "held_b"), "item_b").withColumn("every", every)
            .select("item_a", "item_b", "baskets", pct("baskets", "every").alias("support_pct"),
                    pct("baskets", "held_a").alias("confidence_ab_pct"), pct("baskets", "held_b").alias("confidence_ba_pct"),
                    (F.col("baskets").cast("double") * F.col("every") / (F.col("held_a").cast("double") * F.col("held_b")))
                    .alias("lift")))


ITEM_AFFINITY_SQL = BASIS_SQL + """,
b AS (SELECT DISTINCT hl.transaction_id, hl.item_id FROM hl JOIN p ON p.item_id = hl.item_id
      WHERE hl.status = 'COMPLETED'),
n AS (SELECT COUNT(DISTINCT transaction_id)::DOUBLE AS n FROM b),
i AS (SELECT item_id, COUNT(*)::DOUBLE AS k FROM b GROUP BY item_id),
q AS (SELECT x.item_id AS item_a, y.item_id AS item_b, COUNT(*) AS baskets
      FROM b x JOIN b y ON x.transaction_id = y.transaction_id AND x.item_id < y.item_id GROUP BY ALL)
SELECT item_a, item_b, baskets, 100 * baskets / n AS support_pct, 100 * baskets / ia.k AS confidence_ab_pct,
       100 * baskets / ib.k AS confidence_ba_pct, baskets * n / (ia.k * ib.k) AS lift
FROM q JOIN i ia ON ia.item_id = item_a JOIN i ib ON ib.item_id = item_b CROSS JOIN n
"""


def basket_affinity(t: Tables, min_baskets: int = 5, min_lift: float = 2, deviations: float = 3) -> DataFrame:
    """Item pairs bought together far more often than their popularity explains, per store format.

    A pair stays if it shares at least ``min_baskets`` baskets, ``min_lift`` times as many as chance
    gives, and ``deviations`` standard deviations more. The baskets are stored once, as lists of items:
    popularity and pairs are counted from them, and pairs form within each basket without shuffling its lines again.
    """
    baskets = saved(header_lines(t, COMPLETED, with_gmv=False).join(products_dim(t).select("item_id"), "item_id")
                    .join(stores_dim(t).select("store_id", "format"), "store_id").groupBy("format", "transaction_id")
                    .agg(F.array_sort(F.collect_set("item_id")).alias("items")).drop("transaction_id"), "baskets")
    every = baskets.groupBy("format").agg(F.count("*").alias("every"))
    held = baskets.select("format", F.explode("items").alias("item_id")).groupBy("format", "item_id").agg(F.count("*").alias("held"))
    each = baskets.select("format", "items", F.posexplode("items").alias("at", "item_a"))
    pairs = (each.select("format", "item_a", F.explode(F.slice("items", F.col("at") + 2, F.size("items"))).alias("item_b"))
             .groupBy("format", "item_a", "item_b").agg(F.count("*").alias("baskets"))
             .where(F.col("baskets") >= min_baskets))
    out = (pairs.join(held.toDF("format", "item_a", "held_a"), ["format", "item_a"])
           .join(held.toDF("format", "item_b", "held_b"), ["format", "item_b"]).join(every, "format")
           .withColumn("expected", F.col("held_a").cast("double") * F.col("held_b") / F.col("every")))
    return (out.where((F.col("baskets") >= min_lift * F.col("expected"))
                      & (F.col("baskets") >= F.col("expected") + deviations * F.sqrt("expected")))
            .select("format", "item_a", "item_b", "baskets", "expected", (F.col("baskets") / F.col("expected")).alias("lift")))


BASKET_AFFINITY_SQL = BASIS_SQL + """,
b AS (SELECT DISTINCT format, transaction_id, item_id FROM kl WHERE status = 'COMPLETED'),
n AS (SELECT format, COUNT(DISTINCT transaction_id)::DOUBLE AS n FROM b GROUP BY format),
i AS (SELECT format, item_id, COUNT(*)::DOUBLE AS k FROM b GROUP BY ALL),
q AS (SELECT x.format, x.item_id AS item_a, y.item_id AS item_b, COUNT(*) AS baskets
      FROM b x JOIN b y ON x.transaction_id = y.transaction_id AND x.item_id < y.item_id GROUP BY ALL),
e AS (SELECT q.*, ia.k * ib.k / n.n AS expected FROM q JOIN n ON n.format = q.format
      JOIN i ia ON ia.format = q.format AND ia.item_id = item_a JOIN i ib ON ib.format = q.format AND ib.item_id = item_b)
SELECT *, baskets / expected AS lift FROM e
WHERE baskets >= 5 AND baskets >= 2 * expected AND baskets >= expected + 3 * sqrt(expected)
"""


def cost_change_margin_by_vendor(t: Tables) -> DataFrame:
    """Margin gained or lost through logged cost changes, summed per vendor.

    Units sold since an item's first change are priced at the cost of their day and at the cost before
    that change. A row for each vendor with an item in the log, sold or not. Lines without quantity,
    and unpromoted ones at price 0, are left out.
    """
    vendors = vendors_dim(t).select("vendor_id", "vendor_name")
    steps = cost_intervals(t)
    first = steps.where(F.col("valid_from").isNull()).select("item_id", F.col("cost").alias("first_cost"))
    items = first.join(products_dim(t).select("item_id", "vendor_id"), "item_id").join(vendors, "vendor_id")
    later = steps.where(F.col("valid_from").isNotNull()).withColumnRenamed("item_id", "changed_item")
    sold = header_lines(t, COMPLETED).where(
        F.col("quantity").isNotNull() & ~((F.col("unit_price") == 0) & ~F.coalesce("was_on_promo", F.lit(False))))
    day = F.col("transaction_date")
    in_force = (F.col("item_id") == F.col("changed_item")) & (day >= F.col("valid_from")) & (
        F.col("valid_to").isNull() | (day < F.col("valid_to")))
    daily = sold.groupBy("item_id", day).agg(F.sum("quantity").alias("units"), F.sum("line_gmv").alias("value"))
    priced = daily.join(later, in_force).select("item_id", "units", "value", "cost")
    effect = F.col("units") * (F.col("first_cost") - F.col("cost"))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast(MONEY)
    out = items.join(priced, "item_id", "left").groupBy("vendor_id", "vendor_name").agg(
        F.count_distinct("item_id").alias("changed_items"), F.coalesce(F.sum("units"), F.lit(0)).cast("long").alias("units"),
        total("value").alias("gmv"), total(F.when(F.col("cost") > F.col("first_cost"), -effect)).alias("margin_lost"),
        total(F.when(F.col("cost") < F.col("first_cost"), effect)).alias("margin_gained"))
    out = out.withColumn("margin_effect", (F.col("margin_gained") - F.col("margin_lost")).cast(MONEY))
    return out.withColumn("effect_pct", F.try_divide(F.col("margin_effect").cast("double") * 100, F.col("gmv").cast("double")))


COST_CHANGE_MARGIN_BY_VENDOR_SQL = BASIS_SQL + """,
c AS (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY effective_date, changed_at, new_cost, old_cost) AS n
      FROM cost_changes),
i AS (SELECT c.item_id, ANY_VALUE(v.vendor_id) AS vendor_id, ANY_VALUE(v.vendor_name) AS vendor_name,
             ARG_MIN(c.old_cost, n) AS first_cost, MIN(c.effective_date) AS since
      FROM c JOIN p ON p.item_id = c.item_id JOIN v ON v.vendor_id = p.vendor_id GROUP BY c.item_id),
sold AS (SELECT i.item_id, hl.quantity AS q, hl.line_gmv AS g,
             hl.quantity * ((SELECT ARG_MAX(new_cost, n) FROM c WHERE c.item_id = hl.item_id
                             AND c.effective_date <= hl.transaction_date) - i.first_cost) AS more
      FROM hl JOIN i ON i.item_id = hl.item_id AND hl.transaction_date >= i.since
      WHERE status = 'COMPLETED' AND quantity IS NOT NULL AND NOT (unit_price = 0 AND NOT was_on_promo)),
r AS (SELECT vendor_id, vendor_name, COUNT(DISTINCT i.item_id) AS changed_items, CAST(COALESCE(SUM(q), 0) AS BIGINT) AS units,
             COALESCE(SUM(g), 0) AS gmv, COALESCE(SUM(GREATEST(more, 0)), 0) AS margin_lost,
             COALESCE(SUM(GREATEST(-more, 0)), 0) AS margin_gained
      FROM i LEFT JOIN sold s ON s.item_id = i.item_id GROUP BY ALL)
SELECT *, margin_gained - margin_lost AS margin_effect,
       100 * CAST(margin_gained - margin_lost AS DOUBLE) / NULLIF(CAST(gmv AS DOUBLE), 0) AS effect_pct FROM r
"""
