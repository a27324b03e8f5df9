"""Star-schema model: dimensions, the wide sale-line table, cleaning flags and experiment facts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.functions.columns import MONEY, as_date, week_start
from shelfspark.operators.basis import (BASIS_SQL, COMPLETED, COST_AT_SALE_CTE, header_lines, headers, known_lines,
                                        products_dim, stable_key, stores_dim, vendors_dim, with_cost_at_sale)
from shelfspark.sources.tables import Tables


def build_dimensions(t: Tables) -> DataFrame:
    """Store, product and vendor dimensions in one long table with stable surrogate keys."""
    def dim(df: DataFrame, name: str, key: str, label: str) -> DataFrame:
        return df.select(F.lit(name).alias("dimension"), F.col(key).alias("natural_key"),
                         stable_key(F.lit(name), F.col(key)).alias("surrogate_key"),
                         F.col(label).alias("name"))
    return (dim(stores_dim(t), "store", "store_id", "store_name")
            .unionByName(dim(products_dim(t), "product", "item_id", "item_name"))
            .unionByName(dim(vendors_dim(t), "vendor", "vendor_id", "vendor_name")))


def key_collisions(dim: DataFrame) -> DataFrame:
    """Surrogate keys shared by two natural keys of one dimension (expected empty)."""
    return (dim.groupBy("dimension", "surrogate_key").agg(F.count_distinct("natural_key").alias("natural_keys"))
            .where(F.col("natural_keys") > 1))


def dim_customer(t: Tables) -> DataFrame:
    """Identified customers with first purchase and cohort label, plus the unknown member (-1)."""
    known = (headers(t).where(F.col("customer_id").isNotNull())
             .groupBy("customer_id").agg(F.min("transaction_date").alias("first_purchase_date"))
             .select(stable_key(F.lit("customer"), F.col("customer_id")).alias("customer_key"), "customer_id",
                     F.lit(True).alias("is_identified"), "first_purchase_date",
                     F.date_format("first_purchase_date", "yyyy-MM").alias("cohort_label")))
    unknown = known.sparkSession.range(1).select(
        F.lit(-1).cast("long").alias("customer_key"), F.lit(None).cast("string").alias("customer_id"),
        F.lit(False).alias("is_identified"), F.lit(None).cast("date").alias("first_purchase_date"),
        F.lit(None).cast("string").alias("cohort_label"))
    return known.unionByName(unknown)


def dim_date(t: Tables) -> DataFrame:
    """One row per day from the first to the last header date, with calendar attributes."""
    bounds = headers(t).agg(F.min("transaction_date").alias("lo"), F.max("transaction_date").alias("hi"))
    d = F.col("date")
    jan1 = F.trunc(d, "year")
    week_number = (F.floor((F.dayofyear(d) + F.weekday(jan1) - 1) / 7) + 1).cast("int")
    return (bounds.select(F.explode(F.sequence("lo", "hi")).alias("date"))
            .select("date", F.year(d).alias("year"), F.month(d).alias("month"),
                    F.date_format(d, "MMM").alias("month_name"), F.date_format(d, "yyyy-MM").alias("year_month"),
                    F.quarter(d).alias("quarter"), week_number.alias("week_number"),
                    week_start(d).alias("week_start"), (F.weekday(d) + 1).alias("weekday")))


def sales_lines(t: Tables) -> DataFrame:
    """Wide line table: line, header, store and product columns with line GMV, every status."""
    return known_lines(t, store_cols=("country", "region", "format", "size_sqm"),
                       product_cols=("category", "vendor_id")).select(
        "transaction_item_id", "transaction_id", "item_id", "quantity", "unit_price", "was_on_promo",
        "store_id", "customer_id", "transaction_date", "status", "loyalty_card", "country", "region", "format",
        "size_sqm", "category", "vendor_id", "line_gmv")


def apply_cleaning_rules(t: Tables) -> DataFrame:
    """Per-purpose inclusion flags on every sale line; no row is removed."""
    lines = known_lines(t, store_cols=("opening_date",), product_cols=("vendor_id",))
    vendors = vendors_dim(t).select(F.col("vendor_id").alias("_v"), F.lit(True).alias("_known_vendor"))
    double = (t.store_promotions.groupBy("experiment", "store_id")
              .agg(F.count_distinct("variant").alias("_n")).where("_n > 1")
              .select("store_id").distinct().withColumn("_double", F.lit(True)))
    in_ticket = ~F.coalesce((F.col("unit_price") == 0) & ~F.col("was_on_promo"), F.lit(False))
    return (lines.join(vendors, F.col("vendor_id") == F.col("_v"), "left").join(double, "store_id", "left")
            .select("transaction_item_id",
                    F.coalesce(F.col("total_amount") > 0, F.lit(False)).alias("in_gmv"),
                    in_ticket.alias("in_ticket"),
                    (in_ticket & F.coalesce(F.col("_known_vendor"), F.lit(False))).alias("in_gmroi"),
                    F.coalesce(F.col("transaction_date") >= F.col("opening_date"), F.lit(True)).alias("in_comp"),
                    F.col("_double").isNull().alias("in_experiment")))


def freeze_cost(t: Tables) -> DataFrame:
    """Unit cost in force on each line's sale date, and the line cost."""
    lines = header_lines(t, with_gmv=False).select("transaction_item_id", "item_id", "transaction_date", "quantity")
    return (with_cost_at_sale(lines, t)
            .select("transaction_item_id", "item_id", "transaction_date", "cost_at_sale",
                    (F.col("quantity").cast("decimal(10,0)") * F.col("cost_at_sale")).cast(MONEY).alias("line_cost")))


def overwrite_cost_dimension(t: Tables, as_of: str = "2025-06-30") -> DataFrame:
    """Type-1 refresh of each product's current cost from the cost-change log."""
    log = (t.cost_changes.where(F.col("effective_date") <= as_date(as_of))
           .groupBy("item_id")
           .agg(F.max_by("new_cost", F.struct("effective_date", "changed_at")).alias("_latest")))
    p = products_dim(t)
    cur = F.coalesce(F.col("_latest"), F.col("cost")).cast(MONEY)
    changed = F.coalesce(cur != F.col("cost"), cur.isNull() != F.col("cost").isNull())
    return (p.join(log, "item_id", "left")
            .select("item_id", "item_name", "category", "vendor_id", cur.alias("current_cost"),
                    changed.alias("changed")))


def experiment_assignments(promotions: DataFrame) -> DataFrame:
    """Distinct assignment rows; ``conflicting`` marks rows overlapping another variant.

    A row conflicts exactly when one of its days is covered by two variants
    of the same store and experiment. Days are expanded per row (bounded
    by the length of an experiment), so no pairs of rows are formed.
    """
    rows = promotions.select("experiment", "store_id", "variant", "start_date", "end_date").distinct()
    conflict_days = _conflict_days(rows)
    days = rows.where("start_date <= end_date").select("*", F.explode(F.sequence("start_date", "end_date")).alias("day"))
    flagged = (days.join(conflict_days.select("experiment", "store_id", "day"),
                         ["experiment", "store_id", "day"], "left_semi")
               .select("experiment", "store_id", "variant", "start_date", "end_date").distinct()
               .withColumn("conflicting", F.lit(True)))
    return (rows.join(flagged, ["experiment", "store_id", "variant", "start_date", "end_date"], "left")
            .select("experiment", "store_id", "variant", "start_date", "end_date",
                    (F.datediff("end_date", "start_date") + 1).cast("int").alias("days"),
                    F.coalesce(F.col("conflicting"), F.lit(False)).alias("conflicting")))


def _conflict_days(rows: DataFrame) -> DataFrame:
    """Days on which a store holds two or more variants of one experiment (reversed ranges hold no day)."""
    days = rows.where(F.col("start_date") <= F.col("end_date")).select("experiment", "store_id", "variant",
                       F.explode(F.sequence("start_date", "end_date")).alias("day"))
    return (days.groupBy("experiment", "store_id", "day")
            .agg(F.array_sort(F.collect_set("variant")).alias("variants"))
            .where(F.size("variants") > 1))


def assignment_conflicts(promotions: DataFrame) -> DataFrame:
    """Stores holding two variants of one experiment on overlapping days."""
    rows = promotions.select("experiment", "store_id", "variant", "start_date", "end_date").distinct()
    return (_conflict_days(rows).select("experiment", "store_id", "day", F.explode("variants").alias("v"))
            .groupBy("experiment", "store_id")
            .agg(F.array_sort(F.collect_set("v")).alias("variants"), F.min("day").alias("overlap_start"),
                 F.max("day").alias("overlap_end")))


def attach_experiment(t: Tables) -> DataFrame:
    """Every completed line matched to each experiment assignment active for its store that day.

    Assignments are expanded into their days (at most the length of an
    experiment per row), so lines meet them on an equi-join of store and
    date. A store holding a large share of the lines is then spread over
    its sale dates instead of landing in one join partition.
    """
    assign = (t.store_promotions.select("experiment", "store_id", "variant", "start_date", "end_date").distinct()
              .where(F.col("start_date") <= F.col("end_date"))
              .select("experiment", "store_id", "variant", "start_date",
                      F.explode(F.sequence("start_date", "end_date")).alias("transaction_date")))
    lines = header_lines(t, COMPLETED)
    return lines.join(assign, ["store_id", "transaction_date"]).select(
        "transaction_item_id", "experiment", "variant", "start_date", "store_id", "transaction_date", "line_gmv")


# Reference SQL (DuckDB) for tests.
DIM_DATE_SQL = """
WITH b AS (SELECT MIN(transaction_date) AS lo, MAX(transaction_date) AS hi FROM transactions),
d AS (SELECT CAST(UNNEST(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE)
               AS date FROM b)
SELECT date, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       strftime(date, '%b') AS month_name, strftime(date, '%Y-%m') AS year_month,
       CAST(quarter(date) AS INTEGER) AS quarter,
       CAST(floor((dayofyear(date) + isodow(CAST(date_trunc('year', date) AS DATE)) - 2) / 7) + 1 AS INTEGER)
         AS week_number,
       CAST(date_trunc('week', date) AS DATE) AS week_start, CAST(isodow(date) AS INTEGER) AS weekday
FROM d
"""

ATTACH_EXPERIMENT_SQL = BASIS_SQL + """,
a AS (SELECT DISTINCT experiment, store_id, variant, start_date, end_date FROM store_promotions)
SELECT hl.transaction_item_id, a.experiment, a.variant, a.start_date, hl.store_id, hl.transaction_date, hl.line_gmv
FROM hl JOIN a ON a.store_id = hl.store_id AND hl.transaction_date BETWEEN a.start_date AND a.end_date
WHERE hl.status = 'COMPLETED'
"""

SALES_LINES_SQL = BASIS_SQL + """
SELECT transaction_item_id, transaction_id, item_id, quantity, unit_price, was_on_promo, store_id, customer_id,
       transaction_date, status, loyalty_card, country, region, format, size_sqm, category, vendor_id, line_gmv
FROM kl
"""

FREEZE_COST_SQL = BASIS_SQL + COST_AT_SALE_CTE + """
SELECT transaction_item_id, item_id, transaction_date, cost_at_sale,
       CAST(quantity * cost_at_sale AS DECIMAL(18,2)) AS line_cost
FROM hc
"""

EXPERIMENT_ASSIGNMENTS_SQL = """
WITH r AS (SELECT DISTINCT experiment, store_id, variant, start_date, end_date FROM store_promotions)
SELECT a.experiment, a.store_id, a.variant, a.start_date, a.end_date,
       CAST(a.end_date - a.start_date + 1 AS INTEGER) AS days,
       EXISTS (SELECT 1 FROM r b
               WHERE b.experiment = a.experiment AND b.store_id = a.store_id AND b.variant <> a.variant
                 AND a.start_date <= a.end_date AND b.start_date <= b.end_date
                 AND b.start_date <= a.end_date AND a.start_date <= b.end_date) AS conflicting
FROM r a
"""

APPLY_CLEANING_RULES_SQL = BASIS_SQL + """,
multi AS (SELECT DISTINCT store_id FROM store_promotions GROUP BY experiment, store_id
          HAVING COUNT(DISTINCT variant) > 1)
SELECT transaction_item_id,
       COALESCE(total_amount > 0, false) AS in_gmv,
       NOT (unit_price = 0 AND NOT was_on_promo) AS in_ticket,
       NOT (unit_price = 0 AND NOT was_on_promo)
         AND COALESCE(vendor_id IN (SELECT vendor_id FROM v WHERE vendor_id IS NOT NULL), false) AS in_gmroi,
       opening_date IS NULL OR transaction_date >= opening_date AS in_comp,
       store_id NOT IN (SELECT store_id FROM multi) AS in_experiment
FROM kl
"""

OVERWRITE_COST_DIMENSION_SQL = """
WITH p AS (SELECT DISTINCT * FROM products),
c AS (SELECT item_id, new_cost FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY item_id ORDER BY effective_date DESC, changed_at DESC) AS rn
        FROM (SELECT DISTINCT * FROM cost_changes) WHERE effective_date <= DATE '2025-06-30')
      WHERE rn = 1)
SELECT p.item_id, p.item_name, p.category, p.vendor_id,
       CAST(CASE WHEN c.item_id IS NOT NULL THEN c.new_cost ELSE p.cost END AS DECIMAL(18,2)) AS current_cost,
       (CASE WHEN c.item_id IS NOT NULL THEN c.new_cost ELSE p.cost END) IS DISTINCT FROM p.cost AS changed
FROM p LEFT JOIN c ON c.item_id = p.item_id
"""

ASSIGNMENT_CONFLICTS_SQL = """
WITH r AS (SELECT DISTINCT experiment, store_id, variant, start_date, end_date FROM store_promotions
           WHERE start_date <= end_date),
pairs AS (SELECT a.experiment, a.store_id, a.variant AS va, b.variant AS vb,
                 GREATEST(a.start_date, b.start_date) AS os, LEAST(a.end_date, b.end_date) AS oe
          FROM r a JOIN r b ON a.experiment = b.experiment AND a.store_id = b.store_id AND a.variant < b.variant
                           AND a.start_date <= b.end_date AND b.start_date <= a.end_date),
v AS (SELECT experiment, store_id, va AS v FROM pairs UNION SELECT experiment, store_id, vb FROM pairs)
SELECT x.experiment, x.store_id, x.variants, y.overlap_start, y.overlap_end
FROM (SELECT experiment, store_id, list_sort(list(v)) AS variants FROM v GROUP BY experiment, store_id) x
JOIN (SELECT experiment, store_id, MIN(os) AS overlap_start, MAX(oe) AS overlap_end
      FROM pairs GROUP BY experiment, store_id) y
  ON y.experiment = x.experiment AND y.store_id = x.store_id
"""
