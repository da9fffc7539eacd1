"""Population report: census sheets cleaned and stacked, ratios, as-of totals, projection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln import session
from kiln.operators import joins, population
from kiln.operators.clean import threshold_class

# Census age-band columns, youngest first.
AGE_BANDS = [
    "a00_04", "a05_09", "a10_14", "a15_19", "a20_24", "a25_29", "a30_34", "a35_39", "a40_44", "a45_49",
    "a50_54", "a55_59", "a60_64", "a65_69", "a70_74", "a75_79", "a80_84", "a85_89", "a90_94", "a95_99",
    "a100_plus",
]
# Lower edges of the colour classes of the emissions map, in megatonnes.
CO2_EDGES = (0, 10, 50, 100, 500, 1000)
IDS = ["country_code", "country_name", "sex", "year"]


def census(spark: SparkSession, base: str) -> DataFrame:
    session.prepare(spark)
    return session.table(spark, base, "census")


def census_long(spark: SparkSession, base: str) -> DataFrame:
    return population.stack_bands(census(spark, base), IDS, AGE_BANDS)


def cohort_survival(spark: SparkSession, base: str) -> DataFrame:
    return population.cohort_survival(census_long(spark, base), ["country_code", "sex"])


def fertility_ratios(spark: SparkSession, base: str) -> DataFrame:
    return population.fertility_ratios(census_long(spark, base))


def child_sex_ratio(spark: SparkSession, base: str) -> DataFrame:
    return population.child_sex_ratio(census_long(spark, base)).select("country_code", "year", "boys", "girls", "ratio")


def population_as_of(spark: SparkSession, base: str, first: int = 1950, last: int = 2025) -> DataFrame:
    long = census_long(spark, base)
    totals = population.census_totals(long)
    keys = long.select("country_code").distinct()
    req = population.calendar_requests(spark, keys, first, last)
    return joins.value_as_of(req, totals, "country_code", "year", "total").select(
        "country_code", "year", "source_year", "total"
    )


def population_projection(spark: SparkSession, base: str, start: int = 2005) -> DataFrame:
    as_of = population_as_of(spark, base).filter(F.col("year") == start)
    return population.projection(as_of, "country_code", start)


def emission_lookup(spark: SparkSession, base: str, year: int = 2020) -> DataFrame:
    features = census(spark, base).select("country_code", "country_name").distinct()
    values = session.table(spark, base, "emissions").filter(F.col("year") == year)
    out = joins.enrich(features, values, "country_name", "country", "co2", ["reported_at", "co2"], default=0.0)
    return out.select("country_code", "country_name", "co2", "matched")


def emissions_on_map(countries: DataFrame, emissions: DataFrame, year: int = 2023) -> DataFrame:
    """``countries`` (by ``name``) with their latest reported CO2 of a year, 0 where there is none,
    and its colour class."""
    values = emissions.filter((F.col("year") == year) & ~F.isnan("co2") & F.col("co2").isNotNull())
    found = joins.enrich(countries, values, "name", "country", "co2", ["reported_at", "co2"], default=0.0)
    return found.withColumn("value_class", threshold_class(F.col("co2"), CO2_EDGES))


_LONG_CTE = (
    "WITH long AS (SELECT country_code, country_name, sex, year, CAST(idx AS INTEGER) AS age_idx, "
    "CASE WHEN regexp_full_match(trim(cell), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN CAST(trim(cell) AS DOUBLE) END AS pop "
    "FROM (SELECT country_code, country_name, sex, year, unnest(["
    + ", ".join(AGE_BANDS)
    + "]) AS cell, unnest(range(21)) AS idx FROM census))\n"
)

CENSUS_LONG_SQL = _LONG_CTE + "SELECT * FROM long"

COHORT_SURVIVAL_SQL = _LONG_CTE + """
SELECT a.country_code, a.sex, a.year, a.age_idx,
       CASE WHEN a.pop = 0 THEN NULL ELSE b.pop / a.pop END AS ratio
FROM long a JOIN long b ON a.country_code = b.country_code AND a.sex = b.sex
  AND b.year = a.year + 5 AND b.age_idx = a.age_idx + 1
WHERE a.pop IS NOT NULL AND b.pop IS NOT NULL
"""

CHILD_SEX_RATIO_SQL = _LONG_CTE + """
SELECT country_code, year, boys, girls, CASE WHEN girls = 0 THEN NULL ELSE boys / girls END AS ratio FROM (
  SELECT country_code, year, max(pop) FILTER (WHERE sex = 'male' AND age_idx = 0) AS boys,
         max(pop) FILTER (WHERE sex = 'female' AND age_idx = 0) AS girls
  FROM long GROUP BY 1, 2)
"""

FERTILITY_RATIOS_SQL = _LONG_CTE + """
, y AS (SELECT country_code, year,
         max(pop) FILTER (WHERE sex = 'both' AND age_idx = 0) AS children,
         CASE WHEN count(pop) FILTER (WHERE sex = 'female' AND age_idx BETWEEN 4 AND 7) = 4
              THEN sum(pop) FILTER (WHERE sex = 'female' AND age_idx BETWEEN 4 AND 7) END AS women
       FROM long GROUP BY 1, 2),
p AS (SELECT *, CASE WHEN women = 0 THEN NULL ELSE children / women END AS pooled FROM y)
SELECT country_code, year, children, women, pooled, median(pooled) OVER (PARTITION BY country_code) AS median_pooled FROM p
"""

POPULATION_AS_OF_SQL = _LONG_CTE + """
, t AS (SELECT country_code, year, sum(pop) AS total FROM long WHERE sex = 'both' GROUP BY 1, 2),
r AS (SELECT DISTINCT country_code, CAST(y.range AS INTEGER) AS year FROM long, range(1950, 2026) y)
SELECT r.country_code, r.year,
       (SELECT max(t.year) FROM t WHERE t.country_code = r.country_code AND t.year <= r.year AND t.total IS NOT NULL) AS source_year,
       (SELECT t.total FROM t WHERE t.country_code = r.country_code AND t.total IS NOT NULL AND t.year <= r.year
        ORDER BY t.year DESC LIMIT 1) AS total
FROM r
"""

EMISSION_LOOKUP_SQL = """
WITH f AS (SELECT DISTINCT country_code, country_name FROM census),
v AS (SELECT country, arg_max(co2, (reported_at, co2)) AS co2 FROM emissions WHERE year = 2020 GROUP BY country)
SELECT f.country_code, f.country_name,
       CASE WHEN v.country IS NULL THEN 0.0 ELSE v.co2 END AS co2, v.country IS NOT NULL AS matched
FROM f LEFT JOIN v ON f.country_name = v.country
"""

POPULATION_PROJECTION_SQL = (
    "WITH a AS (" + POPULATION_AS_OF_SQL + ")\n"
    "SELECT country_code, CAST(2005 + 5 * i AS INTEGER) AS year, total * pow(0.99, i) AS projected\n"
    "FROM a, range(21) t(i) WHERE a.year = 2005 AND a.total IS NOT NULL"
)
