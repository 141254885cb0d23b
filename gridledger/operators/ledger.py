"""The control ledger and run audits.

The ledger holds one status row per work item, keyed by run type, site (or
account) and range start.  Outcomes replace or update ledger rows; audits
count statuses against error budgets.  All key comparisons are null-safe,
so a missing part of a key is an ordinary value.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LEDGER_KEY = ("run_type", "identifier", "start_inclusive")
TEXT_LIMIT = 255


def _null_safe_keys(left: DataFrame, right: DataFrame, keys) -> F.Column:
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def ledger_from_entries(entries: DataFrame) -> DataFrame:
    """A ``PREP`` ledger row per distinct work-item key of entries that name a site."""
    return (entries.filter(F.col("identifier").isNotNull()).select(*LEDGER_KEY).distinct()
            .withColumn("status", F.lit("PREP")).withColumn("reason", F.lit("")))


def latest_outcomes(entries: DataFrame, status: str = "DONE", with_reason: bool = True) -> DataFrame:
    """The latest received delivery per work-item key as an outcome (its body as the reason)."""
    w = Window.partitionBy(*LEDGER_KEY).orderBy(F.col("received_at").desc(), F.col("delivery_id").desc())
    latest = entries.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1")
    cols = [*LEDGER_KEY, F.lit(status).alias("status")]
    if with_reason:
        cols.append(F.col("body").alias("reason"))
    return latest.select(*cols)


def upsert_ledger(ledger: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Outcomes replace ledger rows with the same key; other rows stay.  Text is cut to 255 characters."""
    o = outcomes.select(*LEDGER_KEY, "status", "reason")
    kept = ledger.join(o, _null_safe_keys(ledger, o, LEDGER_KEY), "left_anti")
    return (kept.unionByName(o, allowMissingColumns=True)
            .withColumn("reason", F.substr(F.col("reason"), F.lit(1), F.lit(TEXT_LIMIT))))


def update_ledger(ledger: DataFrame, outcomes: DataFrame, fields=("status", "reason")) -> DataFrame:
    """Update matching ledger rows only: fields an outcome omits become null; unmatched outcomes add nothing."""
    o = outcomes.select(*LEDGER_KEY, *[F.col(f).alias(f"_o_{f}") for f in fields if f in outcomes.columns],
                        F.lit(True).alias("_matched"))
    j = ledger.join(o, _null_safe_keys(ledger, o, LEDGER_KEY), "left")
    out = [ledger[k] for k in LEDGER_KEY]
    for f in fields:
        new = F.col(f"_o_{f}") if f in outcomes.columns else F.lit(None).cast("string")
        out.append(F.when(F.col("_matched"), new).otherwise(ledger[f]).alias(f))
    return j.select(*out)


def error_budget(ledger: DataFrame, rate: float = 1.0, max_errors: int = 0, group: str = "run_type") -> DataFrame:
    """Verdict per group: ``failed`` when FAIL > max((DONE + FAIL) * rate / 100, max_errors).

    Statuses other than DONE and FAIL count in neither.
    """
    g = ledger.groupBy(group).agg(F.count_if(F.col("status") == "DONE").alias("done"),
                                  F.count_if(F.col("status") == "FAIL").alias("fail"))
    limit = F.greatest((F.col("done") + F.col("fail")) * F.lit(rate) / 100, F.lit(max_errors).cast("double"))
    return g.withColumn("verdict", F.when(F.col("fail") > limit, "failed").otherwise("complete"))


def new_rejects(rejects: DataFrame, baseline: DataFrame, max_errors: int = 0) -> DataFrame:
    """Rejects per stage beyond a recorded baseline; ``failed`` when the increase exceeds ``max_errors``."""
    now = rejects.groupBy("stage").agg(F.count(F.lit(1)).alias("now_count"))
    base = baseline.groupBy("stage").agg(F.count(F.lit(1)).alias("base_count"))
    j = now.join(base, "stage", "full")
    return j.select("stage", F.coalesce("now_count", F.lit(0)).alias("now_count"),
                    F.coalesce("base_count", F.lit(0)).alias("base_count")).withColumn(
        "verdict", F.when(F.col("now_count") - F.col("base_count") > max_errors, "failed").otherwise("complete"))


def run_log(entries: DataFrame) -> DataFrame:
    """Work items per run type and run date (as given)."""
    return entries.groupBy("run_type", "run_date").agg(F.count(F.lit(1)).alias("items"))


def processing_summary(work_items: DataFrame, output: DataFrame, window, key: str = "identifier") -> DataFrame:
    """Rows produced per work item, 0 when none, dated at the window start."""
    counts = output.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    return (work_items.select(key).distinct().join(counts, key, "left")
            .select(key, F.lit(window.start_inclusive).alias("interval_date"),
                    F.coalesce("rows", F.lit(0)).cast("long").alias("rows")))


def run_window(runs: DataFrame) -> DataFrame:
    """Fill a run's missing dates from its run date; a given bound is never moved.

    ``today`` is the first of the run month; the exclusive end the first of
    ``today``'s month; the start twelve months before the exclusive end; the
    inclusive end the day before the exclusive end; the source date the run date.
    """
    today = F.coalesce(F.col("today"), F.trunc(F.to_date("run_date"), "month"))
    end_excl = F.coalesce(F.col("end_exclusive"), F.trunc(F.col("_today"), "month"))
    start = F.coalesce(F.col("start_inclusive"), F.add_months(F.col("_end"), -12))
    return (runs.withColumn("_today", today).withColumn("_end", end_excl)
            .select("run_date", F.col("_today").alias("today"), start.alias("start_inclusive"),
                    F.date_sub(F.col("_end"), 1).alias("end_inclusive"), F.col("_end").alias("end_exclusive"),
                    F.col("run_date").alias("source_date")))


#: Parts of error messages of connections and services that may work on the next attempt.
TRANSIENT_ERRORS = ("request timeout", "Remotely closed", "Connection reset", "IllegalStateException", "AbruptTerminationException",
                    "Could not acquire a connection")
JOB_STATUSES = ("NEW", "READY", "INPROG", "ERROR", "EXIT", "HOLD", "DONE")


def job_status_report(jobs: DataFrame, job_types: DataFrame, after_id: int, limits: dict) -> DataFrame:
    """Job counts by type and status above a high-water mark, with a decision per type.

    The first breached limit decides, in this order: NEW, READY or INPROG
    above their limit give ``retry``; ERROR above max(total * rate / 100,
    limit) or EXIT above its limit give ``failed``; HOLD gives ``on_hold``;
    otherwise ``complete``.  ``limits`` maps status to a count; ``error_rate``
    is the percentage used for ERROR.
    """
    j = (jobs.filter(F.col("id") > after_id)
         .join(job_types.select(F.col("id").alias("job_type_id"), F.col("name")), "job_type_id"))
    counts = j.groupBy("name").pivot("status", list(JOB_STATUSES)).agg(F.count(F.lit(1))).na.fill(0)
    total = reduce(lambda a, b: a + b, [F.col(s) for s in JOB_STATUSES])
    rate = limits.get("error_rate", 0)

    def over(s):
        return F.col(s) > F.lit(limits.get(s, 0))

    error_limit = F.greatest(total * F.lit(rate) / 100, F.lit(limits.get("ERROR", 0)).cast("double"))
    decision = (F.when(over("NEW") | over("READY") | over("INPROG"), "retry")
                .when((F.col("ERROR") > error_limit) | over("EXIT"), "failed")
                .when(over("HOLD"), "on_hold")
                .otherwise("complete"))
    return (counts.withColumn("total", total).withColumn("decision", decision)
            .withColumn("high_water_mark", F.lit(after_id).cast("long")))


def high_water_mark(jobs: DataFrame) -> DataFrame:
    """The greatest job id, 0 when there are no jobs."""
    return jobs.agg(F.coalesce(F.max("id"), F.lit(0)).alias("high_water_mark"))


def transient_failures(jobs: DataFrame, errors: DataFrame, patterns, after_id: int) -> DataFrame:
    """Failed jobs above a mark with an error logged at or after their start that contains a transient pattern in any case.

    A job's last such error decides, so each job is compared with one row, however often it failed.
    """
    payload = F.lower("payload")
    match = reduce(lambda a, b: a | b, [payload.contains(p.lower()) for p in patterns])
    last = errors.filter(match).groupBy(F.col("job_id").alias("id")).agg(F.max("logged_at").alias("_last"))
    failed = jobs.filter((F.col("status") == "ERROR") & (F.col("id") > after_id))
    return failed.join(last, "id").filter(F.col("_last") >= F.col("start_time")).select(*jobs.columns)


def error_cause(payload):
    """The first line of an error in lower case, with numbers replaced by ``#``, so that errors of one cause read alike."""
    first = F.lower(F.substring_index(F.coalesce(payload, F.lit("")), "\n", 1))
    return F.regexp_replace(F.regexp_replace(first, "[0-9]+", "#"), r"^[ \t\r]+|[ \t\r]+$", "")


def job_failure_causes(jobs: DataFrame, job_types: DataFrame, errors: DataFrame) -> DataFrame:
    """Logged errors by job type and cause, with the jobs that each cause still keeps failed.

    A job is kept failed by the errors logged since its last start.  Failed jobs
    without any such error are counted under a null cause.  Errors are added up per
    job first, so a cause that most jobs share does not gather its errors in one task.
    """
    named = jobs.join(job_types.select(F.col("id").alias("job_type_id"), F.col("name").alias("job_type")), "job_type_id", "left")
    named = named.select(F.col("id").alias("job_id"), "job_type", "start_time", (F.col("status") == "ERROR").alias("failed"))
    current = F.coalesce(F.col("failed") & (F.col("logged_at") >= F.col("start_time")), F.lit(False))
    per_job = (errors.join(named, "job_id", "left").groupBy("job_type", error_cause(F.col("payload")).alias("cause"), "job_id")
               .agg(F.count(F.lit(1)).alias("errors"), F.bool_or(current).alias("failed"),
                    F.min("logged_at").alias("first_logged_at"), F.max("logged_at").alias("last_logged_at")))
    unexplained = (named.filter("failed").join(per_job.filter("failed").select("job_id"), "job_id", "left_anti")
                   .select("job_type", F.lit(None).cast("string").alias("cause"), "job_id", F.lit(0).cast("long").alias("errors"), "failed",
                           *[F.lit(None).cast("timestamp_ntz").alias(c) for c in ("first_logged_at", "last_logged_at")]))
    return (per_job.unionByName(unexplained).groupBy("job_type", "cause")
            .agg(F.sum("errors").alias("errors"), F.count(F.lit(1)).alias("jobs"), F.count(F.when(F.col("failed"), 1)).alias("failed_jobs"),
                 F.min("first_logged_at").alias("first_logged_at"), F.max("last_logged_at").alias("last_logged_at")))


def run_sql(spark, statements, tables: dict, params: dict | None = None) -> DataFrame:
    """Run the caller's SQL statements in order over the given tables (as temporary views).

    The result of the last statement is returned; earlier statements may
    create views the later ones read.  Parameters are bound by name.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    result = None
    for stmt in statements:
        result = spark.sql(stmt, args=params or None)
    return result
