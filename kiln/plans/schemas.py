"""Schema registry catalogue: latest version per subject and version compatibility."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln import session


def fields(spark: SparkSession, base: str) -> DataFrame:
    """Registered fields; rows at the same subject, version and position are copies."""
    session.prepare(spark)
    return session.table(spark, base, "schema_fields").dropDuplicates(["subject", "version", "position"])


def latest_schema(spark: SparkSession, base: str) -> DataFrame:
    f = fields(spark, base)
    top = f.groupBy("subject").agg(F.max("version").alias("version"))
    return f.join(top, ["subject", "version"]).select("subject", "version", "position", "field", "type", "nullable")


def schema_changes(f: DataFrame) -> DataFrame:
    """Compare each version of a subject with its highest earlier version.

    removed: field names of the earlier version missing from the later one;
    retyped: names in both whose type changed while the earlier field was not
    nullable.  Both sorted; compatible when both are empty.
    """
    versions = f.select("subject", "version").distinct()
    versions = versions.withColumn(
        "previous_version", F.lag("version").over(Window.partitionBy("subject").orderBy("version"))
    ).filter(F.col("previous_version").isNotNull())
    new = f.select("subject", "version", F.col("field").alias("name"), F.col("type").alias("new_type"))
    old = f.select(
        "subject",
        F.col("version").alias("previous_version"),
        F.col("field").alias("name"),
        F.col("type").alias("old_type"),
        F.col("nullable").alias("old_nullable"),
    )
    pairs_old = versions.join(old, ["subject", "previous_version"])
    cmp = pairs_old.join(new, ["subject", "version", "name"], "left")
    issues = cmp.groupBy("subject", "version", "previous_version").agg(
        F.array_sort(F.collect_set(F.when(F.col("new_type").isNull(), F.col("name")))).alias("removed"),
        F.array_sort(
            F.collect_set(
                F.when(
                    F.col("new_type").isNotNull() & (F.col("new_type") != F.col("old_type")) & ~F.col("old_nullable"),
                    F.col("name"),
                )
            )
        ).alias("retyped"),
    )
    out = versions.join(issues, ["subject", "version", "previous_version"], "left").select(
        "subject",
        "version",
        "previous_version",
        F.coalesce("removed", F.array().cast("array<string>")).alias("removed"),
        F.coalesce("retyped", F.array().cast("array<string>")).alias("retyped"),
    )
    return out.withColumn("compatible", (F.size("removed") == 0) & (F.size("retyped") == 0)).select(
        "subject", "version", "previous_version", "compatible", "removed", "retyped"
    )


def schema_compatibility(spark: SparkSession, base: str) -> DataFrame:
    return schema_changes(fields(spark, base))


LATEST_SCHEMA_SQL = """
WITH f AS (SELECT DISTINCT ON (subject, version, position) * FROM schema_fields)
SELECT subject, version, position, field, type, nullable FROM f
WHERE version = (SELECT max(version) FROM f g WHERE g.subject = f.subject)
"""

SCHEMA_COMPATIBILITY_SQL = """
WITH f AS (SELECT DISTINCT ON (subject, version, position) * FROM schema_fields),
v AS (SELECT subject, version, lag(version) OVER (PARTITION BY subject ORDER BY version) AS previous_version
      FROM (SELECT DISTINCT subject, version FROM f)),
p AS (SELECT v.subject, v.version, v.previous_version, o.field, o.type AS old_type, o.nullable AS old_nullable, n.type AS new_type
      FROM v JOIN f o ON o.subject = v.subject AND o.version = v.previous_version
      LEFT JOIN f n ON n.subject = v.subject AND n.version = v.version AND n.field = o.field),
r AS (SELECT subject, version, previous_version,
             coalesce(list_sort(list_distinct(list(field) FILTER (WHERE new_type IS NULL))), []) AS removed,
             coalesce(list_sort(list_distinct(list(field) FILTER (WHERE new_type IS NOT NULL AND new_type <> old_type AND NOT old_nullable))), []) AS retyped
      FROM p GROUP BY 1, 2, 3)
SELECT v.subject, v.version, v.previous_version,
       len(coalesce(r.removed, [])) = 0 AND len(coalesce(r.retyped, [])) = 0 AS compatible,
       coalesce(r.removed, []) AS removed, coalesce(r.retyped, []) AS retyped
FROM v LEFT JOIN r USING (subject, version, previous_version) WHERE v.previous_version IS NOT NULL
"""
