"""Operations-service log: request metrics, latency against a limit, repeated calls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln import session
from kiln.operators import requests as R
from kiln.sources import topic


def audit_log(spark: SparkSession, base: str) -> DataFrame:
    session.prepare(spark)
    return R.distinct_records(session.table(spark, base, "audit_log"))


def read_audit_lines(spark: SparkSession, path: str) -> DataFrame:
    """The JSON-lines audit files themselves, read with the one fixed record schema."""
    return R.distinct_records(spark.read.schema(R.AUDIT_SCHEMA).json(path))


def request_metrics(spark: SparkSession, base: str) -> DataFrame:
    return R.request_counts(audit_log(spark, base), ["source", "tool"])


def request_latency(spark: SparkSession, base: str, sla_seconds: float = 60.0) -> DataFrame:
    return R.latency_report(R.request_durations(audit_log(spark, base)), "tool", R.LATENCY_BUCKETS, sla_seconds)


def duplicate_requests_ttl(spark: SparkSession, base: str, ttl_seconds: float = 3600.0) -> DataFrame:
    started = audit_log(spark, base).filter(F.col("status") == "STARTED")
    started = started.withColumn("fingerprint", R.fingerprint(F.col("tool"), F.col("args")))
    t = F.unix_micros(F.col("ts").try_cast("timestamp")) / F.lit(1_000_000.0)
    tie = [F.col("request_id").isNotNull(), F.col("request_id")]
    calls = started.select("ts", "request_id", "tool", "fingerprint")
    return R.accept_within_ttl(calls, "fingerprint", t, tie, ttl_seconds)


def job_topic_report(spark: SparkSession, base: str) -> DataFrame:
    """Per day, how often each job was submitted on a topic and how it ended, beside the
    messages that the topic took in on that day."""
    job, read = F.col("args")["job"], F.col("args")["input_topic"]
    calls = audit_log(spark, base).filter((F.col("tool") == "spark.submit_job") & job.isNotNull() & read.isNotNull())
    jobs = calls.groupBy(F.col("ts").cast("timestamp").cast("date").alias("day"), job.alias("job"), read.alias("topic")).agg(
        *[F.count_if(F.col("status") == s).alias(s.lower()) for s in ("STARTED", "OK", "ERROR")]
    )
    raw = topic.read_topic(spark, f"{base.rstrip('/')}/raw_events.parquet").select(*topic.POSITION, "timestamp")
    traffic = topic.distinct_messages(raw).groupBy("topic", F.col("timestamp").cast("date").alias("day")).agg(
        F.count(F.lit(1)).alias("topic_messages")
    )
    found = jobs.join(traffic, ["day", "topic"], "left").fillna(0, ["topic_messages"])
    return found.select("day", "job", "topic", "started", "ok", "error", "topic_messages")


JOB_TOPIC_REPORT_SQL = """
WITH d AS (SELECT DISTINCT ts, user_id, request_id, source, tool, CAST(args AS VARCHAR) AS a, args['job'] AS job,
                  args['input_topic'] AS topic, status, error, result_preview FROM audit_log WHERE tool = 'spark.submit_job'),
j AS (SELECT CAST(CAST(ts AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS DATE) AS day, job, topic, count(*) FILTER (WHERE status = 'STARTED') AS started,
             count(*) FILTER (WHERE status = 'OK') AS ok, count(*) FILTER (WHERE status = 'ERROR') AS error
      FROM d WHERE job IS NOT NULL AND topic IS NOT NULL GROUP BY ALL),
m AS (SELECT DISTINCT topic, "partition", "offset", CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS day FROM raw_events),
t AS (SELECT topic, day, count(*) AS topic_messages FROM m GROUP BY ALL)
SELECT j.day, job, j.topic, started, ok, error, coalesce(topic_messages, 0) AS topic_messages
FROM j LEFT JOIN t ON t.topic = j.topic AND t.day = j.day
"""

REQUEST_METRICS_SQL = """
WITH d AS (SELECT DISTINCT ts, user_id, request_id, source, tool, CAST(args AS VARCHAR) AS a, status, error, result_preview FROM audit_log)
SELECT source, tool, count(*) FILTER (WHERE status = 'STARTED') AS started, count(*) FILTER (WHERE status = 'OK') AS ok,
       count(*) FILTER (WHERE status = 'ERROR') AS error,
       count(*) FILTER (WHERE status = 'STARTED') - count(*) FILTER (WHERE status = 'OK') - count(*) FILTER (WHERE status = 'ERROR') AS open,
       count(*) AS records
FROM d GROUP BY 1, 2
"""
