"""Lender selection: normalise loan criteria, rank offers, keep the Pareto front."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln import session
from kiln.operators import clean, ranking, windows

# Criterion directions in priority order: larger loan and tenure are better,
# the rest better smaller.
DIRECTIONS = {
    "interest_rate": "min",
    "max_loan": "max",
    "origination_fee": "min",
    "late_fee": "min",
    "max_tenure_years": "max",
    "prepayment_penalty": "min",
}


def offers(spark: SparkSession, base: str) -> DataFrame:
    session.prepare(spark)
    return session.table(spark, base, "loan_offers")


def normalize_offer_criteria(spark: SparkSession, base: str) -> DataFrame:
    df = clean.normalize_criteria(offers(spark, base), DIRECTIONS, ["market"])
    return df.select("offer_id", "market", *[f"{c}_score" for c in DIRECTIONS])


def rank_offers_lexicographic(spark: SparkSession, base: str) -> DataFrame:
    df = ranking.lexicographic_rank(offers(spark, base), DIRECTIONS, ["market"], ["offer_id"])
    return df.select("offer_id", "market", "rank")


def undominated(listed: DataFrame) -> DataFrame:
    """Offers that no other offer of their market beats on every criterion."""
    front = ranking.pareto_front(listed, DIRECTIONS, ["market"], "offer_id")
    return front.select("offer_id", "market", "lender")


def pareto_offers(spark: SparkSession, base: str) -> DataFrame:
    return undominated(offers(spark, base))


def sort_offers_by_rate(spark: SparkSession, base: str) -> DataFrame:
    df = offers(spark, base).select("offer_id", "interest_rate")
    order = [F.col("interest_rate").asc_nulls_last(), F.col("offer_id").asc()]
    return clean.dense_position(df, order, "position")


def best_rate_history(spark: SparkSession, base: str) -> DataFrame:
    """Per market, the lowest rate offered so far at every listing, and which listings set it."""
    listed = offers(spark, base).select("offer_id", "market", "listed_at", "interest_rate")
    found = windows.running_low(listed, "market", ["listed_at", "offer_id"], "interest_rate")
    return found.select("offer_id", "market", "step", F.col("best").alias("best_rate"), "improved")


BEST_RATE_HISTORY_SQL = """
WITH r AS (SELECT *, CASE WHEN NOT isnan(interest_rate) THEN interest_rate END AS rate FROM loan_offers),
b AS (SELECT offer_id, market, rate, row_number() OVER w AS step, min(rate) OVER w AS best_rate,
             min(rate) OVER (PARTITION BY market ORDER BY listed_at, offer_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
      FROM r WINDOW w AS (PARTITION BY market ORDER BY listed_at, offer_id ROWS UNBOUNDED PRECEDING))
SELECT offer_id, market, step, best_rate, rate IS NOT NULL AND (before IS NULL OR rate < before) AS improved FROM b
"""

NORMALIZE_OFFER_CRITERIA_SQL = """
SELECT offer_id, market,
""" + ",\n".join(
    f"CASE WHEN {c} IS NULL THEN NULL WHEN max({c}) OVER m = min({c}) OVER m THEN 1.0 "
    + (
        f"ELSE ({c} - min({c}) OVER m) / (max({c}) OVER m - min({c}) OVER m) END AS {c}_score"
        if d == "max"
        else f"ELSE (max({c}) OVER m - {c}) / (max({c}) OVER m - min({c}) OVER m) END AS {c}_score"
    )
    for c, d in DIRECTIONS.items()
) + """
FROM loan_offers WINDOW m AS (PARTITION BY market)
"""

RANK_OFFERS_LEXICOGRAPHIC_SQL = """
SELECT offer_id, market, CAST(row_number() OVER (PARTITION BY market ORDER BY
  interest_rate ASC NULLS LAST, max_loan DESC NULLS LAST, origination_fee ASC NULLS LAST,
  late_fee ASC NULLS LAST, max_tenure_years DESC NULLS LAST, prepayment_penalty ASC NULLS LAST, offer_id) AS INTEGER) AS rank
FROM loan_offers
"""

PARETO_OFFERS_SQL = """
WITH o AS (SELECT * FROM loan_offers WHERE interest_rate IS NOT NULL AND max_loan IS NOT NULL
           AND origination_fee IS NOT NULL AND late_fee IS NOT NULL AND max_tenure_years IS NOT NULL
           AND prepayment_penalty IS NOT NULL)
SELECT l.offer_id, l.market, l.lender FROM o l
WHERE NOT EXISTS (
  SELECT 1 FROM o r WHERE r.market = l.market
    AND r.interest_rate <= l.interest_rate AND r.max_loan >= l.max_loan AND r.origination_fee <= l.origination_fee
    AND r.late_fee <= l.late_fee AND r.max_tenure_years >= l.max_tenure_years AND r.prepayment_penalty <= l.prepayment_penalty
    AND (r.interest_rate < l.interest_rate OR r.max_loan > l.max_loan OR r.origination_fee < l.origination_fee
         OR r.late_fee < l.late_fee OR r.max_tenure_years > l.max_tenure_years OR r.prepayment_penalty < l.prepayment_penalty))
"""

SORT_OFFERS_BY_RATE_SQL = """
SELECT offer_id, interest_rate, row_number() OVER (ORDER BY interest_rate ASC NULLS LAST, offer_id) AS position
FROM loan_offers
"""
