"""Batch forms of the work-message intake and the control ledger.

Queries take a ``SparkSession`` and the folder of input tables and return a
DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.operators import ledger as led
from gridledger.operators import messages as msg
from gridledger.session import cut_lineage, work_folder
from gridledger.sources.tables import Tables

REJECT_BASELINE_AT = dt.datetime(2024, 3, 10)


def dedupe_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids of accepted deliveries."""
    return msg.dedupe_messages(Tables(spark, tables_dir).site_messages).select("delivery_id")


def unpack_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Work entries of every delivery."""
    return (msg.unpack_envelopes(Tables(spark, tables_dir).site_messages)
            .select("delivery_id", "entry_index", "run_type", "identifier", "attempts", "result", "db_snapshot"))


def quarantine_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bodies and entries that cannot be processed, with cause and stage; stored with their payload by stage."""
    rejects = cut_lineage(msg.quarantine_rejects(Tables(spark, tables_dir).site_messages))
    rejects.write.partitionBy("stage").json(work_folder(spark, "quarantine"))
    return rejects.select("delivery_id", "entry_index", "stage", "cause")


def new_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejects per stage beyond those recorded before the baseline time."""
    rejects = msg.quarantine_rejects(Tables(spark, tables_dir).site_messages)
    baseline = rejects.filter(F.col("received_at") < F.lit(REJECT_BASELINE_AT))
    return led.new_rejects(rejects, baseline, 0)


def run_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries per run type and run date among accepted deliveries."""
    feed = Tables(spark, tables_dir).site_messages
    return led.run_log(msg.unpack_envelopes(msg.dedupe_messages(feed)))


def run_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filled run dates of every distinct run named by the work messages."""
    e = msg.entry_dates(msg.unpack_envelopes(Tables(spark, tables_dir).site_messages))
    runs = e.select(F.try_to_timestamp(F.nullif(F.col("run_date"), F.lit("")),
                                       F.lit("yyyy-MM-dd'T'HH:mm:ss")).alias("run_date"),
                    F.lit(None).cast("date").alias("today"), "start_inclusive", "end_exclusive")
    return led.run_window(runs).distinct()


def _ledger_inputs(t: Tables):
    entries = msg.entry_dates(msg.unpack_envelopes(t.site_messages))
    return entries, led.ledger_from_entries(entries)


def upsert_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger after each work item's latest delivery is recorded as its outcome."""
    entries, ledger = _ledger_inputs(Tables(spark, tables_dir))
    return led.upsert_ledger(ledger, led.latest_outcomes(entries.filter(F.col("identifier").isNotNull())))


def update_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger with matching rows set to done and their reason cleared."""
    entries, ledger = _ledger_inputs(Tables(spark, tables_dir))
    return led.update_ledger(ledger, led.latest_outcomes(entries, with_reason=False))


def job_status_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Jobs by type and status, with the decision to retry, give up, hold or complete; 1% of errors are accepted."""
    t = Tables(spark, tables_dir)
    return led.job_status_report(t.jobs, t.job_types, 0, {"error_rate": 1})


def transient_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed jobs to submit again, as their errors are transient."""
    t = Tables(spark, tables_dir)
    return led.transient_failures(t.jobs, t.job_errors, led.TRANSIENT_ERRORS, 0)


def job_failure_causes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Why workflow jobs fail: errors by job type and cause."""
    t = Tables(spark, tables_dir)
    return led.job_failure_causes(t.jobs, t.job_types, t.job_errors)


JOB_FAILURE_CAUSES_SQL = r"""
WITH logged AS (
    SELECT t.name AS job_type, e.job_id, e.logged_at, coalesce(j.status = 'ERROR' AND e.logged_at >= j.start_time, false) AS counts,
           trim(regexp_replace(lower(split_part(coalesce(e.payload, ''), chr(10), 1)), '[0-9]+', '#', 'g'), chr(32) || chr(9) || chr(13)) AS cause
    FROM job_errors e LEFT JOIN jobs j ON j.id = e.job_id LEFT JOIN job_types t ON t.id = j.job_type_id)
SELECT job_type, cause, count(*) AS errors, count(DISTINCT job_id) AS jobs, count(DISTINCT job_id) FILTER (counts) AS failed_jobs,
       min(logged_at) AS first_logged_at, max(logged_at) AS last_logged_at
FROM logged GROUP BY job_type, cause
UNION ALL
SELECT t.name, NULL, 0, count(*), count(*), NULL, NULL
FROM jobs j LEFT JOIN job_types t ON t.id = j.job_type_id
WHERE j.status = 'ERROR' AND j.id NOT IN (SELECT job_id FROM logged WHERE counts)
GROUP BY t.name
"""

JOB_STATUS_REPORT_SQL = """
WITH counted AS (
    SELECT t.name, count(*) AS total, count(*) FILTER (j.status IN ('NEW', 'READY', 'INPROG')) AS open,
           count(*) FILTER (j.status = 'ERROR') AS errors, count(*) FILTER (j.status = 'EXIT') AS exits, count(*) FILTER (j.status = 'HOLD') AS held
    FROM jobs j JOIN job_types t ON t.id = j.job_type_id GROUP BY t.name)
SELECT name, total, CASE WHEN open > 0 THEN 'retry' WHEN errors > total / 100 OR exits > 0 THEN 'failed'
                         WHEN held > 0 THEN 'on_hold' ELSE 'complete' END AS decision
FROM counted
"""

TRANSIENT_FAILURES_SQL = f"""
SELECT id FROM jobs j
WHERE status = 'ERROR' AND EXISTS (SELECT 1 FROM job_errors e WHERE e.job_id = j.id AND e.logged_at >= j.start_time
                                   AND regexp_matches(e.payload, '{"|".join(led.TRANSIENT_ERRORS)}', 'i'))
"""
