"""The estimate jobs: unbilled ranges, band scalars, NEM12 estimate files,
basic reads, pricing, segment checks and fills, macro scalars and gas profiles.

Queries take a ``SparkSession`` and the folder of input tables and return a
DataFrame for the March 2024 monthly run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.config import MONTHLY_RUN
from gridledger.operators import estimates as est
from gridledger.operators import nem12
from gridledger.plans.profile_run import segments_for
from gridledger.session import cut_lineage, work_folder
from gridledger.sources.tables import Tables
from gridledger.streaming import intake

NEM12_CLOCK = dt.datetime(2024, 3, 15, 2, 0, 0)


def _unbilled(t: Tables) -> DataFrame:
    return est.unbilled_accounts(t.accounts, t.billed_reads, MONTHLY_RUN)


def _sites(t: Tables) -> DataFrame:
    return est.sites_needing_estimates(_unbilled(t), t.account_utilities, t.meter_registers, t.utilities)


def _scalars(t: Tables, segments: DataFrame) -> DataFrame:
    return est.micro_scalars(t.billed_reads, t.meter_registers, t.utilities, t.tariffs, segments, MONTHLY_RUN)


def _gaps(t: Tables) -> DataFrame:
    # Segments feed both the scalars and the gap rows: computed once.
    segments = cut_lineage(segments_for(t))
    filled = cut_lineage(est.fill_marked_segments(est.mark_invalid_segments(segments, MONTHLY_RUN)))
    gaps = est.unprofiled_gaps(_sites(t), t.meter_registers, t.utilities, t.billed_reads, _scalars(t, segments))
    # The files read the gap rows several times. They are kept without profiles, which are many times their size.
    return est.missing_periods(cut_lineage(gaps), filled)


def _files(t: Tables):
    return nem12.build_files(_gaps(t), _sites(t), NEM12_CLOCK, MONTHLY_RUN.run_date.isoformat())


def unbilled_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unbilled day range of every open account up to the window end."""
    return _unbilled(Tables(spark, tables_dir))


def sites_needing_estimates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Interval-metered sites with their unbilled ranges."""
    return _sites(Tables(spark, tables_dir))


def micro_scalars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Band scalars per account and register."""
    t = Tables(spark, tables_dir)
    return _scalars(t, segments_for(t))


def missing_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gap rows: register-days without a current billed read, with segment profile and band scalars."""
    return _gaps(Tables(spark, tables_dir))


def nem12_file_content(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate file per site: name, content, MD5 and length."""
    files, _ = _files(Tables(spark, tables_dir))
    return files.select("nmi", "nmi_range_start", "file_name", "rows_written", "content", "content_md5",
                        "content_length")


def nem12_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger outcome of every site range of the estimate run."""
    _, outcomes = _files(Tables(spark, tables_dir))
    return outcomes.drop("file_name", "content_md5", "content_length")


def nem12_missing_day_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The estimate job's result: each site range's outcome with its file's name, MD5 and length."""
    _, outcomes = _files(Tables(spark, tables_dir))
    return outcomes.select("identifier", "start_inclusive", *[c for c in outcomes.columns if c not in ("identifier", "start_inclusive")])


def nem12_files_written(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write each site's estimate file under its exact name; names, MD5s and lengths as read back from storage."""
    files, _ = _files(Tables(spark, tables_dir))
    folder = work_folder(spark, "nem12")
    nem12.write_files(files, folder)
    stored = spark.read.format("binaryFile").load(folder)
    return stored.select(F.element_at(F.split("path", "/"), -1).alias("file_name"),
                         F.base64(F.unhex(F.md5("content"))).alias("content_md5"), F.col("length").alias("content_length"))


def pending_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Work list of a resumed estimate run; skipped items are recorded in the ledger with their reason."""
    t = Tables(spark, tables_dir)
    finished = intake.site_message_intake(spark, tables_dir).filter("run_type = 'NEM12'")
    items = cut_lineage(est.pending_items(t.accounts, t.account_utilities, t.utilities, finished, MONTHLY_RUN))
    items.filter("status = 'SKIP'").write.parquet(work_folder(spark, "ledger"))
    return items


def basic_read_estimates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated reads of basic registers over the unbilled ranges."""
    t = Tables(spark, tables_dir)
    return est.basic_read_estimates(_unbilled(t), t.account_utilities, t.meter_registers, t.utilities,
                                    t.billed_reads, segments_for(t), MONTHLY_RUN)


def reset_basic_reads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids of billed reads kept when the unbilled accounts' generated basic reads are cleared."""
    t = Tables(spark, tables_dir)
    return est.reset_basic_reads(t.billed_reads, _unbilled(t)).select("id")


def price_unbilled_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usage and daily accrual lines priced at the effective tariffs."""
    t = Tables(spark, tables_dir)
    return est.price_unbilled_usage(_unbilled(t), t.account_utilities, t.utilities, t.meter_registers,
                                    t.billed_reads, t.tariffs, MONTHLY_RUN)


def gas_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gas usage profile per jurisdiction, class and day."""
    t = Tables(spark, tables_dir)
    return est.gas_profile(t.billed_reads, t.accounts, t.account_utilities, t.utilities, MONTHLY_RUN)


def mark_invalid_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segment-days of the window marked valid or invalid with a reason."""
    return est.mark_invalid_segments(segments_for(Tables(spark, tables_dir)), MONTHLY_RUN)


def fill_marked_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segment-days with invalid ones replaced from a donor day of the same weekday."""
    marked = est.mark_invalid_segments(segments_for(Tables(spark, tables_dir)), MONTHLY_RUN)
    return est.fill_marked_segments(marked)


def macro_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Macro scalars: each segment-day total relative to the segment's mean day."""
    return est.macro_profile(segments_for(Tables(spark, tables_dir)))
