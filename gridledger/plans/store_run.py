"""Storing jobs: profiles per run date with the quarantine of undecodable winners, segments, and refreshes of single sites.

``store_profile_run`` is the job a scheduler calls each month; it decodes
the winners once (checkpointed into the shared checkpoint folder when one is
configured), writes the run's profiles as a replaceable slice and writes the
rejected winners next to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.config import MONTHLY_RUN, RunWindow
from gridledger.operators import profiles as prof
from gridledger.operators import reads
from gridledger.operators import segments as seg
from gridledger.plans import profile_run
from gridledger.session import cut_lineage, work_folder
from gridledger.sources import store
from gridledger.sources.tables import Tables
from gridledger.streaming import intake


def items_of_sites(raw: DataFrame, sites: DataFrame, window: RunWindow) -> DataFrame:
    """Valid items of the window that belong to the sites in column ``identifier``.

    The list is stored first, which tells the planner its size.  A short list is sent to
    all tasks, so items of other sites are dropped as they are read; with a long one, the
    join can split the items of a large site.
    """
    folder = work_folder(raw.sparkSession, "sites")
    store.overwrite_table(sites.select(F.col("identifier").alias("_site")), folder)
    listed = store.read_table(raw.sparkSession, folder)
    return reads.items_of(reads.in_window(reads.valid_reads(raw), window), listed, F.col("ident") == F.col("_site"))


def store_profile_run(spark: SparkSession, tables_dir: str, store_root: str, window: RunWindow = MONTHLY_RUN,
                      sites: DataFrame | None = None, received_before: str | None = None) -> DataFrame:
    """Build the run's profiles, replace its slice of the store and quarantine rejected winners.

    With ``sites``, the run covers only the sites in its column ``identifier``.
    ``received_before``, an update stamp, leaves out later items, to repeat a run
    on the data of that time.  Readers see the slice's earlier rows until the new
    ones are complete, so a run that was stopped can simply be started again.
    Returns the stored slice as read back from the store.
    """
    raw = Tables(spark, tables_dir).meter_reads
    if received_before is not None:
        raw = raw.filter(F.col("updt") < received_before)
    if sites is not None:
        raw = items_of_sites(raw, sites, window)
    items = cut_lineage(prof.profile_items(raw, window).select(*prof.PROFILE_COLUMNS, "file_stamp", "read_id", "idate", "reject_reason"))
    profiles = prof.profiles_from_items(items).select(*prof.PROFILE_COLUMNS, "file_stamp")
    store.replace_slice(profiles, f"{store_root.rstrip('/')}/profiles", window.run_date)
    store.replace_slice(prof.rejects_from_items(items), f"{store_root.rstrip('/')}/rejects", window.run_date)
    return store.read_slice(spark, f"{store_root.rstrip('/')}/profiles", window.run_date)


def stored_profiles(spark: SparkSession, store_root: str) -> DataFrame:
    return store.read_store(spark, f"{store_root.rstrip('/')}/profiles")


def store_segment_run(spark: SparkSession, tables_dir: str, store_root: str,
                      window: RunWindow = MONTHLY_RUN) -> DataFrame:
    """Store the run's exclusions and its scheduled segment profiles, each replacing the run's slice.

    Returns the stored segments as read back from the store.
    """
    t, root = Tables(spark, tables_dir), store_root.rstrip("/")
    profiles = cut_lineage(profile_run.site_day_profiles_for(t, window).select(*profile_run.SEGMENT_PROFILE_COLUMNS))
    store.replace_slice(profile_run.exclusions_for(t, profiles, window), f"{root}/exclusions", window.run_date)
    excluded = store.read_slice(spark, f"{root}/exclusions", window.run_date)
    tagged = seg.tag_segments(seg.segment_inputs(profiles, excluded, window), t.utilities, t.meter_registers)
    segments = seg.segment_profiles(tagged).withColumn("segment_identifier", seg.segment_identifier(False))
    store.replace_slice(segments, f"{root}/segments", window.run_date)
    return store.read_slice(spark, f"{root}/segments", window.run_date)


def refresh_sites(spark: SparkSession, tables_dir: str, store_root: str, requests: DataFrame,
                  window: RunWindow = MONTHLY_RUN) -> DataFrame:
    """Rebuild the site-day profiles that ``requests`` cover and put them into the run's slice of the store.

    A request has ``identifier``, ``start_inclusive`` and ``end_exclusive``; a missing
    date is the window's.  Requested days get exactly their new profiles; those of
    other sites, days and runs stay as they are.  The number of new profiles of
    every requested site is stored too.  Returns the new profiles.
    """
    t, root = Tables(spark, tables_dir), store_root.rstrip("/")
    ranges = cut_lineage(requests.select(
        F.col("identifier").alias("site"), F.coalesce("start_inclusive", F.lit(window.start_inclusive)).alias("first"),
        F.coalesce("end_exclusive", F.lit(window.end_exclusive)).alias("end")).distinct())

    def requested(site: str, day: str, key_format: str | None = None):
        first, end = (F.date_format(c, key_format) if key_format else F.col(c) for c in ("first", "end"))
        return (F.col(site) == F.col("site")) & (F.col(day) >= first) & (F.col(day) < end)

    items = reads.items_of(reads.valid_reads(t.meter_reads), ranges, requested("ident", "idate", "yyyyMMdd"))
    fresh = cut_lineage(prof.profiles_from_items(prof.checked_items(reads.with_slots(reads.latest_reads(items))))
                        .select(*prof.PROFILE_COLUMNS, "file_stamp"))
    whole = fresh
    if store.slice_exists(spark, f"{root}/profiles", window.run_date):
        stored = store.read_slice(spark, f"{root}/profiles", window.run_date).drop(store.PARTITION)
        whole = stored.join(ranges, requested("identifier", "interval_date"), "left_anti").unionByName(fresh)
    store.replace_slice(whole, f"{root}/profiles", window.run_date)
    made = fresh.groupBy("identifier").agg(F.count(F.lit(1)).alias("profiles"))
    sites = ranges.select(F.col("site").alias("identifier")).distinct()
    store.replace_slice(sites.join(made, "identifier", "left").fillna(0, ["profiles"]), f"{root}/refreshed", window.run_date)
    return fresh


# ---------------------------------------------------------------------------
# Queries: each stores its run in a new folder below the shared one
# ---------------------------------------------------------------------------

def site_day_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One 48-slot profile per site, channel and day of the monthly run, as stored."""
    return store_profile_run(spark, tables_dir, work_folder(spark, "profiles")).select(*prof.PROFILE_COLUMNS)


def segment_profiles_jurisdiction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scheduled segment profile: average excluding estimates per jurisdiction segment, as stored."""
    return (store_segment_run(spark, tables_dir, work_folder(spark, "segments"))
            .select("segment_identifier", *seg.SEGMENT_KEY, "slot_values", "slot_counts"))


def refresh_requested_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profiles of the sites and days that the work feed asks to rebuild."""
    requests = intake.site_message_intake(spark, tables_dir).filter("run_type = 'Utility'")
    return refresh_sites(spark, tables_dir, work_folder(spark, "refresh"), requests).select(*prof.PROFILE_COLUMNS)
