"""Crash-report dashboard: the chart tables, each one aggregation over ``crashes``."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln import session
from kiln.operators import stats

INJURY_COLUMNS = [
    "injuries_total",
    "injuries_fatal",
    "injuries_incapacitating",
    "injuries_non_incapacitating",
    "crash_hour",
]


def crashes(spark: SparkSession, base: str) -> DataFrame:
    session.prepare(spark)
    return session.table(spark, base, "crashes")


def crashes_by_weekday(spark: SparkSession, base: str) -> DataFrame:
    vc = stats.value_counts(crashes(spark, base), "crash_day_of_week", "crashes", "share")
    return stats.ranked(vc, [F.desc("crashes"), F.asc("crash_day_of_week")]).select(
        "crash_day_of_week", "crashes", "share", "rank"
    )


def crash_hour_histogram(spark: SparkSession, base: str) -> DataFrame:
    return stats.fixed_histogram(spark, crashes(spark, base), "crash_hour", 0, 23, "crashes")


def weather_shares(spark: SparkSession, base: str) -> DataFrame:
    return stats.collapse_rare(crashes(spark, base), "weather_condition", 0.02, "Other", "crashes", "share")


def injury_box_by_speed(spark: SparkSession, base: str) -> DataFrame:
    return stats.box_stats(crashes(spark, base), ["posted_speed_limit"], "injuries_total")


def injury_correlations(spark: SparkSession, base: str) -> DataFrame:
    return stats.correlation_matrix(crashes(spark, base), INJURY_COLUMNS)


def crash_density_grid(spark: SparkSession, base: str) -> DataFrame:
    df = crashes(spark, base).filter(
        F.col("latitude").isNotNull()
        & F.col("longitude").isNotNull()
        & ~((F.col("latitude") == 0) & (F.col("longitude") == 0))
    )
    return stats.density_grid(df, ["latitude", "longitude"], 100, ["lighting_condition"], "crashes").select(
        F.col("latitude_cell").alias("lat_cell"),
        F.col("longitude_cell").alias("lon_cell"),
        "lighting_condition",
        "crashes",
    )


def crash_dashboard(spark: SparkSession, base: str) -> DataFrame:
    """Every chart table of the dashboard in one long table: ``chart, label, measure, value``,
    each chart with all figures that its table has."""
    charts = {
        "weekday": (crashes_by_weekday(spark, base), ["crash_day_of_week"]),
        "hour": (crash_hour_histogram(spark, base), ["crash_hour"]),
        "weather": (weather_shares(spark, base), ["weather_condition"]),
        "injuries_by_speed": (injury_box_by_speed(spark, base), ["posted_speed_limit"]),
        "injury_correlation": (injury_correlations(spark, base), ["col_a", "col_b"]),
        "density": (crash_density_grid(spark, base), ["lat_cell", "lon_cell", "lighting_condition"]),
    }
    parts = []
    for name, (table, labels) in charts.items():
        figures = [F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in table.columns if c not in labels]
        parts.append(table.select(F.lit(name).alias("chart"), F.concat_ws("~", *labels).alias("label"), F.inline(F.array(*figures))))
    return reduce(DataFrame.unionByName, parts)


CRASHES_BY_WEEKDAY_SQL = """
SELECT crash_day_of_week, crashes, share,
       CAST(row_number() OVER (ORDER BY crashes DESC, crash_day_of_week) AS INTEGER) AS rank
FROM (SELECT crash_day_of_week, count(*) AS crashes,
             count(*) / sum(count(*)) OVER () AS share
      FROM crashes WHERE crash_day_of_week IS NOT NULL GROUP BY 1)
"""

CRASH_HOUR_HISTOGRAM_SQL = """
SELECT CAST(h.range AS INTEGER) AS crash_hour, CAST(coalesce(c.n, 0) AS BIGINT) AS crashes
FROM range(24) h LEFT JOIN (SELECT crash_hour, count(*) n FROM crashes GROUP BY 1) c ON c.crash_hour = h.range
"""

WEATHER_SHARES_SQL = """
WITH v AS (SELECT weather_condition, count(*) AS n FROM crashes WHERE weather_condition IS NOT NULL GROUP BY 1),
t AS (SELECT sum(n) AS total FROM v),
l AS (SELECT CASE WHEN n / total < 0.02 OR weather_condition = 'Other' THEN 'Other' ELSE weather_condition END AS w, n, n / total AS s FROM v, t)
SELECT w AS weather_condition, CAST(sum(n) AS BIGINT) AS crashes, sum(s) AS share FROM (
  SELECT w, n, s FROM l UNION ALL SELECT 'Other', 0, 0.0) GROUP BY 1
"""

INJURY_BOX_BY_SPEED_SQL = """
WITH d AS (SELECT posted_speed_limit, injuries_total AS x FROM crashes
           WHERE injuries_total IS NOT NULL AND posted_speed_limit IS NOT NULL),
q AS (SELECT posted_speed_limit, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
             quantile_cont(x, 0.75) AS q3 FROM d GROUP BY 1),
w AS (SELECT q.*, min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
             max(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)) AS upper_whisker
      FROM q JOIN d USING (posted_speed_limit) GROUP BY ALL)
SELECT w.posted_speed_limit, n, q1, median, q3, lower_whisker, upper_whisker,
       count(*) FILTER (WHERE x < lower_whisker OR x > upper_whisker) AS outliers
FROM w JOIN d USING (posted_speed_limit) GROUP BY ALL
"""

CRASH_DENSITY_GRID_SQL = """
SELECT CAST(floor(latitude * 100) AS BIGINT) AS lat_cell, CAST(floor(longitude * 100) AS BIGINT) AS lon_cell,
       lighting_condition, count(*) AS crashes
FROM crashes WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT (latitude = 0 AND longitude = 0)
GROUP BY 1, 2, 3
"""

INJURY_CORRELATIONS_SQL = (
    "WITH c AS (SELECT " + ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in INJURY_COLUMNS) + " FROM crashes)\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{a}' AS col_a, '{b}' AS col_b, CASE WHEN count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) < 2 "
        f"OR stddev_samp({a}) FILTER (WHERE {b} IS NOT NULL) = 0 OR stddev_samp({b}) FILTER (WHERE {a} IS NOT NULL) = 0 THEN NULL "
        f"ELSE covar_samp({a}, {b}) / (stddev_samp({a}) FILTER (WHERE {b} IS NOT NULL) * stddev_samp({b}) FILTER (WHERE {a} IS NOT NULL)) END AS corr FROM c"
        for a in INJURY_COLUMNS
        for b in INJURY_COLUMNS
    )
)
