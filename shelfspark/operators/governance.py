"""Governance of personal data: pseudonyms, masked views, retention limits, report reconciliation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.functions.columns import MONEY, as_date
from shelfspark.operators.basis import COMPLETED, RETURNED, header_lines, headers, stores_dim
from shelfspark.sources.tables import Tables

MODES = ("clear", "hashed", "dropped")


def salted_hash(value: str | Column, salt: str) -> Column:
    """Lower-case hex SHA-256 of salt followed by the value; NULL stays NULL.

    ``concat`` (not ``concat_ws``) keeps a NULL id NULL instead of hashing the salt alone.
    """
    v = F.col(value) if isinstance(value, str) else value
    return F.sha2(F.concat(F.lit(salt), v), 256)


def pseudonymize_customers(t: Tables, salt: str) -> DataFrame:
    """Headers with the customer id replaced by its salted hash."""
    return headers(t).select("transaction_id", "store_id", salted_hash("customer_id", salt).alias("customer_hash"),
                             "transaction_date", "total_amount", "loyalty_card", "status")


def masked_view(t: Tables, mode: str = "hashed", salt: str = "") -> DataFrame:
    """Headers with the customer id shown in clear, hashed or removed, per audience."""
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}")
    ref = {"clear": F.col("customer_id"), "hashed": salted_hash("customer_id", salt),
           "dropped": F.lit(None).cast("string")}[mode]
    return headers(t).select("transaction_id", "store_id", ref.alias("customer_ref"), "transaction_date",
                             "total_amount", "loyalty_card", "status")


def expired_customers(t: Tables, policy: dict[str, int] | None = None, as_of: str = "2025-06-30",
                      default_months: int = 12) -> DataFrame:
    """Ids of customers inactive longer than their country's limit.

    A customer's last activity is their latest header date; their country is
    that of the store of their latest header (ties: smallest store id).
    ``policy`` maps country to a limit in months; when it is None every
    country gets ``default_months``. A country without a limit, and a
    customer whose latest store has no known country, never expires.
    Copies of a header change none of this, so they are not removed first.
    """
    country = stores_dim(t).select("store_id", "country")
    per_customer = (t.transactions.where(F.col("customer_id").isNotNull()).join(country, "store_id", "left")
                    .groupBy("customer_id")
                    .agg(F.max("transaction_date").alias("_last"),
                         F.min_by("country", F.struct(F.lit(0) - F.unix_date("transaction_date"),
                                                      F.col("store_id"))).alias("_country")))
    if policy is None:
        limit = F.when(F.col("_country").isNotNull(), F.lit(default_months))
    else:
        limit = F.lit(None).cast("int")
        for c, months in policy.items():
            limit = F.when(F.col("_country") == c, F.lit(int(months))).otherwise(limit)
    return per_customer.where(F.col("_last") < F.add_months(as_date(as_of), -limit)).select("customer_id")


def anonymize_inactive(t: Tables, policy: dict[str, int] | None = None, as_of: str = "2025-06-30",
                       default_months: int = 12) -> DataFrame:
    """Headers without the customer id of customers who are inactive for too long (see ``expired_customers``)."""
    h = headers(t)
    expired = expired_customers(t, policy, as_of, default_months).withColumn("_expired", F.lit(True))
    anon = F.coalesce(F.col("_expired"), F.lit(False))
    known, anonymous = h.where(F.col("customer_id").isNotNull()), h.where(F.col("customer_id").isNull())
    return (known.join(expired, "customer_id", "left")
            .unionByName(anonymous.withColumn("_expired", F.lit(False)))
            .select("transaction_id",
                    F.when(anon, F.lit(None).cast("string")).otherwise(F.col("customer_id")).alias("customer_id"),
                    anon.alias("anonymized"), "transaction_date", "store_id"))


def store_day_gmv_definitions(t: Tables) -> DataFrame:
    """Store-day GMV under each definition a report may follow.

    header_completed: keyed totals of completed headers; lines_completed:
    line sums of completed sales (returns excluded); lines_all: returns
    counted as sales; lines_net: returns subtracted.
    """
    h = headers(t)
    head = (h.where(F.col("status") == COMPLETED).groupBy("store_id", "transaction_date")
            .agg(F.sum("total_amount").alias("header_completed")))
    lines = (header_lines(t).groupBy("store_id", "transaction_date").agg(
        F.sum(F.when(F.col("status") == COMPLETED, F.col("line_gmv"))).alias("lines_completed"),
        F.sum("line_gmv").alias("lines_all"),
        F.sum(F.when(F.col("status") == COMPLETED, F.col("line_gmv"))
              .when(F.col("status") == RETURNED, -F.col("line_gmv"))).alias("lines_net")))
    out = head.join(lines, ["store_id", "transaction_date"], "full")
    return out.select("store_id", "transaction_date",
                      *[F.coalesce(F.col(c), F.lit(0)).cast(MONEY).alias(c)
                        for c in ("header_completed", "lines_completed", "lines_all", "lines_net")])


DEFINITIONS = ("header_completed", "lines_completed", "lines_all", "lines_net")


def reconcile_gmv(t: Tables, report_a: DataFrame, report_b: DataFrame) -> DataFrame:
    """Store-days where two GMV reports differ, with the definitions each report matches.

    Reports are (store_id, transaction_date, gmv). A definition matches a
    report value when they agree to the cent.
    """
    a = report_a.select("store_id", "transaction_date", F.col("gmv").cast(MONEY).alias("gmv_a"))
    b = report_b.select("store_id", "transaction_date", F.col("gmv").cast(MONEY).alias("gmv_b"))
    diff = (a.join(b, ["store_id", "transaction_date"], "full")
            .where(~F.coalesce(F.col("gmv_a"), F.lit(0)).eqNullSafe(F.coalesce(F.col("gmv_b"), F.lit(0)))))
    defs = store_day_gmv_definitions(t)
    j = diff.join(defs, ["store_id", "transaction_date"], "left")

    def matches(c: str) -> Column:
        return F.filter(F.array(*[F.when(F.coalesce(F.col(d), F.lit(0)) == F.coalesce(F.col(c), F.lit(0)),
                                         F.lit(d)) for d in DEFINITIONS]), lambda x: x.isNotNull())
    return j.select("store_id", "transaction_date", "gmv_a", "gmv_b",
                    (F.coalesce(F.col("gmv_a"), F.lit(0)) - F.coalesce(F.col("gmv_b"), F.lit(0))).cast(MONEY)
                    .alias("difference"),
                    matches("gmv_a").alias("a_matches"), matches("gmv_b").alias("b_matches"))


# Reference SQL (DuckDB) for tests: a 12-month limit for every country, as of 2025-06-30.
ANONYMIZE_INACTIVE_SQL = """
WITH h AS (SELECT DISTINCT * FROM transactions), s AS (SELECT DISTINCT store_id, country FROM stores),
last AS (SELECT customer_id, MAX(transaction_date) AS last_act FROM h WHERE customer_id IS NOT NULL
         GROUP BY customer_id),
ctry AS (SELECT customer_id, country FROM (
           SELECT h.customer_id, s.country,
                  ROW_NUMBER() OVER (PARTITION BY h.customer_id ORDER BY h.transaction_date DESC, h.store_id) AS rn
           FROM h LEFT JOIN s ON s.store_id = h.store_id WHERE h.customer_id IS NOT NULL)
         WHERE rn = 1),
expired AS (SELECT l.customer_id FROM last l JOIN ctry c ON c.customer_id = l.customer_id
            WHERE c.country IS NOT NULL AND l.last_act < DATE '2025-06-30' - INTERVAL 12 MONTH)
SELECT h.transaction_id, CASE WHEN x.customer_id IS NULL THEN h.customer_id END AS customer_id,
       x.customer_id IS NOT NULL AS anonymized, h.transaction_date, h.store_id
FROM h LEFT JOIN expired x ON x.customer_id = h.customer_id
"""
