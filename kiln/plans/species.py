"""Predator-prey series per site: long form, shared scaling, interaction rates, fit error."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln import session
from kiln.operators import clean, fitting


def counts(spark: SparkSession, base: str) -> DataFrame:
    """Yearly counts; rows at the same site and year are copies, kept once."""
    session.prepare(spark)
    return session.table(spark, base, "wildlife_counts").dropDuplicates(["site_id", "year"])


def stack_species_series(spark: SparkSession, base: str) -> DataFrame:
    df = counts(spark, base)
    series = F.array(
        F.struct(F.lit("prey").alias("species"), F.col("prey").cast("double").alias("count")),
        F.struct(F.lit("predator").alias("species"), F.col("predator").cast("double").alias("count")),
    )
    return df.select("site_id", "year", F.inline(series))


def scale_by_shared_max(spark: SparkSession, base: str) -> DataFrame:
    df = clean.scale_by_shared_max(counts(spark, base), ["prey", "predator"], ["site_id"])
    return df.select("site_id", "year", "prey_scaled", "predator_scaled")


def fit_interaction_rates(spark: SparkSession, base: str) -> DataFrame:
    return fitting.interaction_rates(counts(spark, base), "site_id", "year", "prey", "predator")


def weighted_fit_error(spark: SparkSession, base: str) -> DataFrame:
    """Error of the fitted growth model's trajectory per site and species.

    The model runs forward from a site's first counts with the rates of
    ``fit_interaction_rates``; residuals are weighted by ``1 + 2|y - mean| / std``
    (population std of the observed series) so that extremes count more.
    """
    df = counts(spark, base)
    rates = fitting.interaction_rates(df, "site_id", "year", "prey", "predator")
    return fitting.weighted_growth_error(df, rates, "site_id", "year", "prey", "predator")


STACK_SPECIES_SERIES_SQL = """
WITH d AS (SELECT DISTINCT ON (site_id, year) * FROM wildlife_counts)
SELECT site_id, year, 'prey' AS species, CAST(prey AS DOUBLE) AS count FROM d
UNION ALL SELECT site_id, year, 'predator', CAST(predator AS DOUBLE) FROM d
"""

SCALE_BY_SHARED_MAX_SQL = """
WITH d AS (SELECT DISTINCT ON (site_id, year) * FROM wildlife_counts),
m AS (SELECT site_id, max(greatest(prey, predator)) AS mx FROM (
        SELECT site_id, CAST(prey AS DOUBLE) prey, CAST(predator AS DOUBLE) predator FROM d) GROUP BY 1)
SELECT d.site_id, d.year,
       CASE WHEN m.mx IS NULL OR m.mx = 0 THEN NULL ELSE prey / m.mx END AS prey_scaled,
       CASE WHEN m.mx IS NULL OR m.mx = 0 THEN NULL ELSE predator / m.mx END AS predator_scaled
FROM d JOIN m USING (site_id)
"""

FIT_INTERACTION_RATES_SQL = """
WITH d AS (SELECT DISTINCT ON (site_id, year) site_id, year, CAST(prey AS DOUBLE) AS p, CAST(predator AS DOUBLE) AS q FROM wildlife_counts),
pr AS (SELECT a.site_id, ln(b.p / a.p) AS gp, ln(b.q / a.q) AS gq, a.p AS p0, a.q AS q0
       FROM d a JOIN d b ON a.site_id = b.site_id AND b.year = a.year + 1
       WHERE a.p > 0 AND a.q > 0 AND b.p > 0 AND b.q > 0),
f AS (SELECT site_id, count(*) AS pairs, regr_slope(gp, q0) AS s1, regr_intercept(gp, q0) AS i1,
             regr_slope(gq, p0) AS s2, regr_intercept(gq, p0) AS i2, var_pop(q0) AS vq, var_pop(p0) AS vp FROM pr GROUP BY 1)
SELECT s.site_id, CAST(coalesce(f.pairs, 0) AS BIGINT) AS pairs,
       CASE WHEN f.pairs >= 3 AND f.vq > 0 THEN f.i1 END AS alpha, CASE WHEN f.pairs >= 3 AND f.vq > 0 THEN -f.s1 END AS beta,
       CASE WHEN f.pairs >= 3 AND f.vp > 0 THEN -f.i2 END AS gamma, CASE WHEN f.pairs >= 3 AND f.vp > 0 THEN f.s2 END AS delta
FROM (SELECT DISTINCT site_id FROM d) s LEFT JOIN f USING (site_id)
"""
