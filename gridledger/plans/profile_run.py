"""The monthly profile and segment jobs over a folder of input tables.

Each function takes a ``SparkSession`` and the folder that holds the input
tables, runs one stage for the configured run (the March 2024 monthly run by
default) and returns its result as a DataFrame.  The stages compose: the
segment job starts from the same site-day profiles the profile job stores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.config import MONTHLY_RUN, PREVIOUS_RUN, RunWindow
from gridledger.operators import profiles as prof
from gridledger.operators import reads
from gridledger.operators import registers as regs
from gridledger.operators import segments as seg
from gridledger.session import cut_lineage
from gridledger.sources.tables import Tables

ALL_DAYS = MONTHLY_RUN.with_dates(start_inclusive=MONTHLY_RUN.start_inclusive.replace(year=1900),
                                  end_exclusive=MONTHLY_RUN.end_exclusive.replace(year=9999))


def valid_read_items(t: Tables) -> DataFrame:
    return reads.valid_reads(t.meter_reads)


def winners(t: Tables) -> DataFrame:
    return reads.latest_reads(valid_read_items(t))


def site_day_profiles_for(t: Tables, window: RunWindow = MONTHLY_RUN) -> DataFrame:
    return prof.site_day_profiles(t.meter_reads, window)


def listing_for(t: Tables, window: RunWindow = MONTHLY_RUN) -> DataFrame:
    return regs.profile_registers(t.meter_registers, t.register_details, t.utilities,
                                  t.utility_details, window)


def exclusions_for(t: Tables, profiles: DataFrame, window: RunWindow = MONTHLY_RUN) -> DataFrame:
    return seg.auto_exclusions(profiles, t.utilities, t.utility_details, window)


# Profile columns the exclusions, inputs, tagging and aggregation read.
SEGMENT_PROFILE_COLUMNS = ("identifier", "nmi_suffix", "interval_date", "slot_values", "slot_qualities")


def segment_input_profiles(t: Tables, window: RunWindow = MONTHLY_RUN, with_tni: bool = False) -> DataFrame:
    """Window profiles on E/B channels, without excluded sites, tagged with their segment.

    The profiles feed both the exclusions and the inputs; they are cut from
    their lineage (checkpointed) when the cluster names a checkpoint folder,
    so the items are decoded once.  Only the columns the segment steps read
    are kept before the checkpoint, which column pruning cannot see through.
    """
    profiles = cut_lineage(site_day_profiles_for(t, window).select(*SEGMENT_PROFILE_COLUMNS))
    inputs = seg.segment_inputs(profiles, exclusions_for(t, profiles, window), window)
    tni = seg.listing_tni(listing_for(t, window)) if with_tni else None
    return seg.tag_segments(inputs, t.utilities, t.meter_registers, tni)


def segment_items(t: Tables, window: RunWindow = MONTHLY_RUN, with_tni: bool = False) -> DataFrame:
    """The winning items behind :func:`segment_input_profiles`, tagged with their segment and still packed.

    Exclusions only need the profiles of the few sites that can be excluded; the
    excluded ones are broadcast, so items are not dealt out by site.
    """
    excludable = seg.excludable_sites(t.utilities, t.utility_details)
    profiles = prof.site_day_profiles(reads.items_of(t.meter_reads, excludable, F.col("ident") == F.col("identifier")), window)
    items = prof.keyed_items(reads.latest_reads(reads.in_window(valid_read_items(t), window)))
    inputs = seg.segment_inputs(items, F.broadcast(exclusions_for(t, profiles, window)), window)
    tni = seg.listing_tni(listing_for(t, window)) if with_tni else None
    return seg.tag_segments(inputs, t.utilities, t.meter_registers, tni)


def segments_for(t: Tables, window: RunWindow = MONTHLY_RUN, measure: str = "avg",
                 include_estimates: bool = False, with_tni: bool = False,
                 with_quality: bool = False) -> DataFrame:
    keys = seg.TNI_KEY if with_tni else seg.SEGMENT_KEY
    if with_quality:
        out = seg.segment_profiles(segment_input_profiles(t, window, with_tni), keys, measure, include_estimates, with_quality)
    else:
        out = seg.segment_profiles_of_items(segment_items(t, window, with_tni), keys, measure, include_estimates)
    return out.withColumn("segment_identifier", seg.segment_identifier(with_tni))


# ---------------------------------------------------------------------------
# Queries: (spark, tables_dir) -> DataFrame
# ---------------------------------------------------------------------------

def valid_reads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids of meter-data items that are NEM12, name a site and avoid the excluded party."""
    return valid_read_items(Tables(spark, tables_dir)).select("read_id")


def latest_reads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The winning version of each site, channel and day."""
    return winners(Tables(spark, tables_dir)).select("ident", "sufx", "idate", "read_id")


def union_read_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The actual and estimated stores combined, each item tagged with its store rank."""
    actual, estimated = reads.split_stores(Tables(spark, tables_dir).meter_reads)
    return reads.union_read_sources(actual, estimated).select("read_id", "source_rank")


def read_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions, distinct payloads and lateness of the winner per site, channel and day."""
    return reads.read_versions(valid_read_items(Tables(spark, tables_dir)))


def decode_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every item's packed data decoded at its own interval length."""
    return reads.decode_intervals(Tables(spark, tables_dir).meter_reads)


def expand_qualities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every item's quality ranges expanded to one flag per interval."""
    return reads.expand_qualities(Tables(spark, tables_dir).meter_reads)


def resample_to_half_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items that decode completely, brought onto 48 half-hour slots."""
    return reads.resample_to_half_hours(Tables(spark, tables_dir).meter_reads)


def quality_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day totals and counts per quality family of every winning item."""
    return reads.quality_totals(winners(Tables(spark, tables_dir)))


def derive_direction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Energy direction of every item."""
    return reads.derive_direction(Tables(spark, tables_dir).meter_reads)


def rejected_reads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Winning items that cannot become profiles, with the first reason."""
    return prof.rejects_from_items(prof.checked_items(reads.with_slots(winners(Tables(spark, tables_dir)))))


def channel_config(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sorted, concatenated channels of each site-day."""
    return reads.channel_config(valid_read_items(Tables(spark, tables_dir)))


def to_kwh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Winning day totals in kilowatt-hours."""
    w = reads.with_slots(winners(Tables(spark, tables_dir))).filter(F.col("reject_reason").isNull())
    total = w.select("ident", "sufx", "idate", "uom", *reads.quality_totals_cols()[:1])
    return total.select("ident", "sufx", "idate",
                        reads.to_kwh(F.col("total_interval_value"), F.col("uom")).alias("total_kwh"))


def profiles_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profiles in the wide export layout."""
    return prof.profiles_wide(site_day_profiles_for(Tables(spark, tables_dir)))


def active_registers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registers with a current status period overlapping the run window."""
    t = Tables(spark, tables_dir)
    return (regs.active_registers(t.meter_registers, t.register_details, MONTHLY_RUN)
            .select(F.col("id").alias("meter_register_id")))


def interval_meters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Electricity registers on interval meters of well-formed sites."""
    t = Tables(spark, tables_dir)
    return (regs.interval_meters(t.meter_registers, t.utilities)
            .select(F.col("id").alias("meter_register_id"), "identifier"))


def classify_registers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream class and residential/business code of each register."""
    t = Tables(spark, tables_dir)
    return (regs.classify_registers(t.meter_registers, t.utilities)
            .select(F.col("id").alias("meter_register_id"), "identifier", "suffix_id",
                    "stream_class", "res_bus"))


def profile_registers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The register listing of the profile run."""
    return listing_for(Tables(spark, tables_dir))


def site_streams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listed site, its suffix-to-stream map and attributes."""
    return regs.site_streams(listing_for(Tables(spark, tables_dir)))


def first_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All listing rows of the first 25 sites, for a trial run."""
    return (regs.first_sites(listing_for(Tables(spark, tables_dir)), 25)
            .select("identifier", "suffix_id", "stream_mapping", "stream_class"))


def resolve_stream_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream type of every winning item of a listed site."""
    t = Tables(spark, tables_dir)
    streams = regs.site_streams(listing_for(t)).select(F.col("identifier").alias("ident"), "stream_map")
    return (winners(t).join(streams, "ident")
            .select("read_id", regs.resolve_stream_type(F.col("sufx"), F.col("stream_map"),
                                                        F.col("cfg")).alias("stream_type")))


def auto_exclusions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sites left out of segments because of generator or embedded-profile periods."""
    t = Tables(spark, tables_dir)
    return exclusions_for(t, site_day_profiles_for(t))


def segment_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys of the profiles that feed the segment run."""
    t = Tables(spark, tables_dir)
    p = site_day_profiles_for(t)
    return seg.segment_inputs(p, exclusions_for(t, p), MONTHLY_RUN).select(*prof.PROFILE_KEY)


def segment_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct segment-days of the run window."""
    t = Tables(spark, tables_dir)
    tagged = seg.tag_segments(site_day_profiles_for(t), t.utilities, t.meter_registers,
                              seg.listing_tni(listing_for(t)))
    return seg.segment_keys(tagged, MONTHLY_RUN)


def segment_avg_incl_est(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segment average including estimates, with counts and the dominant flag."""
    out = segments_for(Tables(spark, tables_dir), measure="avg", include_estimates=True, with_quality=True)
    return out.select(*seg.SEGMENT_KEY, "slot_values", "slot_counts", "slot_qualities")


def segment_sum_incl_est(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segment sum including estimates."""
    out = segments_for(Tables(spark, tables_dir), measure="sum", include_estimates=True, with_quality=True)
    return out.select(*seg.SEGMENT_KEY, "slot_values", "slot_counts", "slot_qualities")


def segment_sum_excl_est(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segment sum of non-estimated values, the scheduled total profile."""
    out = segments_for(Tables(spark, tables_dir), measure="sum", include_estimates=False, with_quality=True)
    return out.select(*seg.SEGMENT_KEY, "slot_values", "slot_counts", "slot_qualities")


def segment_profiles_tni(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segment average excluding estimates at network-node grain."""
    out = segments_for(Tables(spark, tables_dir), measure="avg", include_estimates=False, with_tni=True)
    return out.select("segment_identifier", *seg.TNI_KEY, "slot_values", "slot_counts")


def distinct_sites_per_segment_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate number of sites behind each segment-day."""
    return seg.distinct_sites(segment_input_profiles(Tables(spark, tables_dir)))


def profile_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segment profiles in long form, one row per slot."""
    return seg.profile_rows(segments_for(Tables(spark, tables_dir)))


def profile_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days, total and peak per segment and month."""
    return seg.profile_summary(segments_for(Tables(spark, tables_dir)))


def processing_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profiles produced per listed site, including sites with none, dated at the window start."""
    from gridledger.operators import ledger as led
    t = Tables(spark, tables_dir)
    return led.processing_summary(listing_for(t), site_day_profiles_for(t), MONTHLY_RUN)


def profile_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Site-day profiles that data received since the previous monthly run added, removed or changed."""
    both = MONTHLY_RUN.with_dates(end_exclusive=PREVIOUS_RUN.end_exclusive)
    valid = reads.in_window(valid_read_items(Tables(spark, tables_dir)), both)
    restated = reads.restated_winners(valid, PREVIOUS_RUN.now.strftime("%Y%m%d%H%M%S"))
    return prof.restatements(cut_lineage(reads.with_slots(restated)))


def estimate_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far scaled segment profiles miss the metered totals of days with known usage."""
    tagged = cut_lineage(segment_input_profiles(Tables(spark, tables_dir)))
    return seg.estimate_backtest(tagged, seg.segment_profiles(tagged))


# Reference SQL (DuckDB dialect, tables as views under their names) stating
# what the register and item queries above return; tests compare each query
# with its statement.
VALID_CONDITION = ("ver = 'NEM12' AND ident IS NOT NULL AND (from_party IS NULL OR from_party <> 'CORE') "
                   "AND (to_party IS NULL OR to_party <> 'CORE')")

VALID_READS_SQL = f"SELECT read_id FROM meter_reads WHERE {VALID_CONDITION}"

LATEST_READS_SQL = f"""
SELECT ident, sufx, idate, read_id FROM (
  SELECT ident, sufx, idate, read_id,
         row_number() OVER (PARTITION BY ident, sufx, idate
                            ORDER BY updt DESC NULLS LAST, fdte DESC NULLS LAST, source_rank ASC, read_id ASC) AS rn
  FROM meter_reads WHERE {VALID_CONDITION}) WHERE rn = 1
"""

UNION_READ_SOURCES_SQL = """
SELECT read_id, source_rank FROM meter_reads WHERE source_rank = 0
UNION ALL
SELECT read_id, source_rank FROM meter_reads WHERE source_rank = 1
"""

DERIVE_DIRECTION_SQL = """
SELECT read_id,
       coalesce(di, CASE WHEN substr(sufx, 1, 1) IN ('A', 'B', 'C', 'J', 'K', 'L') THEN 'I' END, 'E') AS direction
FROM meter_reads
"""

CHANNEL_CONFIG_SQL = f"""
SELECT ident, idate, string_agg(DISTINCT sufx, '' ORDER BY sufx) AS config
FROM meter_reads WHERE {VALID_CONDITION} AND sufx IS NOT NULL GROUP BY ident, idate
"""

ACTIVE_REGISTERS_SQL = """
SELECT r.id AS meter_register_id FROM meter_registers r
WHERE EXISTS (SELECT 1 FROM register_details d
              WHERE d.meter_register_id = r.id AND d.status = 'C' AND d.start_date < DATE '2024-03-01'
                AND coalesce(d.end_date, DATE '2024-03-15') >= DATE '2023-03-01')
"""

INTERVAL_METERS_SQL = """
SELECT r.id AS meter_register_id, u.identifier FROM meter_registers r JOIN utilities u ON u.id = r.utility_id
WHERE (r.meter_installation_type LIKE 'COMMS%' OR r.meter_installation_type LIKE 'MR%')
  AND u.service_type = 'ELECTRICITY' AND strlen(u.identifier) = 10
"""

CLASSIFY_REGISTERS_SQL = """
SELECT r.id AS meter_register_id, u.identifier, r.suffix_id,
       CASE WHEN r.controlled_load = 'YES' THEN 'CONTROL'
            WHEN substr(r.suffix_id, 1, 1) IN ('A', 'B', 'C', 'J', 'K', 'L')
              OR (substr(r.suffix_id, 1, 1) IN ('N', 'X') AND r.direction_indicator = 'I') THEN 'SOLAR'
            ELSE 'PRIMARY' END AS stream_class,
       substr(coalesce(u.cust_class_code, 'RESIDENTIAL'), 1, 3) AS res_bus
FROM meter_registers r JOIN utilities u ON u.id = r.utility_id
"""

PROFILE_REGISTERS_SQL = f"""
WITH classified AS ({CLASSIFY_REGISTERS_SQL}),
     site_tni AS (
       SELECT u.id AS utility_id,
              coalesce(max(CASE WHEN d.utility_status = 'A' THEN d.utility_tni_name END), '') AS tni
       FROM utilities u LEFT JOIN utility_details d ON d.utility_id = u.id GROUP BY u.id)
SELECT DISTINCT c.identifier, c.res_bus, u.jurisdiction_name, t.tni, c.suffix_id, r.stream_mapping,
       r.direction_indicator, c.stream_class
FROM classified c
JOIN meter_registers r ON r.id = c.meter_register_id
JOIN utilities u ON u.id = r.utility_id
JOIN site_tni t ON t.utility_id = r.utility_id
WHERE c.meter_register_id IN (SELECT meter_register_id FROM ({ACTIVE_REGISTERS_SQL}))
  AND c.meter_register_id IN (SELECT meter_register_id FROM ({INTERVAL_METERS_SQL}))
"""

READ_VERSIONS_SQL = f"""
SELECT ident, sufx, idate, count(*) AS versions,
       count(DISTINCT data) + max(CASE WHEN data IS NULL THEN 1 ELSE 0 END) AS distinct_payloads,
       CAST(date_diff('day', CAST(try_strptime(idate, '%Y%m%d') AS DATE),
                      CAST(try_strptime(substr(max(updt), 1, 8), '%Y%m%d') AS DATE)) AS INTEGER) AS winner_lag_days
FROM meter_reads WHERE {VALID_CONDITION}
GROUP BY ident, sufx, idate
"""

# Statements over the input tables and a ``site_day_profiles`` view holding
# the run's profiles (identifier, nmi_suffix, interval_date, ...).
AUTO_EXCLUSIONS_SQL = """
SELECT DISTINCT p.identifier, d.utility_classification AS exclusion_reason
FROM site_day_profiles p
JOIN utilities u ON u.identifier = p.identifier
JOIN utility_details d ON d.utility_id = u.id
WHERE d.utility_classification IN ('GENERATR', 'EPROFILE')
  AND p.interval_date BETWEEN d.start_date AND coalesce(d.end_date, DATE '2024-03-15')
"""

FIRST_SITES_SQL = f"""
WITH listing AS ({PROFILE_REGISTERS_SQL})
SELECT identifier, suffix_id, stream_mapping, stream_class FROM listing
WHERE identifier IN (SELECT DISTINCT identifier FROM listing ORDER BY identifier LIMIT 25)
"""

SEGMENT_INPUTS_SQL = f"""
SELECT p.identifier, p.nmi_suffix, p.interval_date FROM site_day_profiles p
WHERE p.interval_date >= DATE '2023-03-01' AND p.interval_date < DATE '2024-03-01'
  AND (substr(p.nmi_suffix, 1, 1) IN ('E', 'B') OR p.nmi_suffix = '')
  AND p.identifier NOT IN (SELECT identifier FROM ({AUTO_EXCLUSIONS_SQL}))
"""

PROCESSING_SUMMARY_SQL = f"""
WITH sites AS (SELECT DISTINCT identifier FROM ({PROFILE_REGISTERS_SQL}))
SELECT s.identifier, DATE '2023-03-01' AS interval_date,
       (SELECT count(*) FROM site_day_profiles p WHERE p.identifier = s.identifier) AS rows
FROM sites s
"""


def missing_meter_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests to data providers: ranges of days for which active interval channels have no usable data."""
    t = Tables(spark, tables_dir)
    items = prof.profile_items(t.meter_reads, MONTHLY_RUN)
    usable = prof.profiles_from_items(items).select(*prof.PROFILE_KEY, F.lit(None).cast("string").alias("reason"))
    unusable = prof.rejects_from_items(items).select("ident", "sufx", "idate", "reason")
    return prof.missing_ranges(regs.interval_meters(t.meter_registers, t.utilities), t.register_details, cut_lineage(usable),
                               cut_lineage(unusable), MONTHLY_RUN)


#: Over a view ``profiles`` of the site-day profiles and a view ``rejects`` of the rejected items.
MISSING_METER_DATA_SQL = """
WITH expected AS (
    SELECT DISTINCT u.identifier, r.suffix_id AS nmi_suffix, CAST(d.day AS DATE) AS day
    FROM meter_registers r JOIN utilities u ON u.id = r.utility_id JOIN register_details p ON p.meter_register_id = r.id,
         range(DATE '2023-03-01', DATE '2024-03-01', INTERVAL 1 DAY) d(day)
    WHERE (r.meter_installation_type LIKE 'COMMS%' OR r.meter_installation_type LIKE 'MR%') AND u.service_type = 'ELECTRICITY'
      AND strlen(u.identifier) = 10 AND p.status = 'C' AND d.day >= p.start_date AND (p.end_date IS NULL OR d.day <= p.end_date)),
missing AS (
    SELECT e.*, EXISTS (SELECT 1 FROM rejects x WHERE x.ident = e.identifier AND x.sufx = e.nmi_suffix
                        AND x.idate = strftime(e.day, '%Y%m%d')) AS rejected
    FROM expected e WHERE NOT EXISTS (SELECT 1 FROM profiles p WHERE p.identifier = e.identifier AND p.nmi_suffix = e.nmi_suffix
                                      AND p.interval_date = e.day)),
marked AS (
    SELECT *, sum(CASE WHEN day = before + 1 THEN 0 ELSE 1 END) OVER (PARTITION BY identifier, nmi_suffix ORDER BY day) AS run
    FROM (SELECT *, lag(day) OVER (PARTITION BY identifier, nmi_suffix ORDER BY day) AS before FROM missing))
SELECT identifier, nmi_suffix, min(day) AS start_inclusive, max(day) + 1 AS end_exclusive, count(*) AS days,
       count(*) FILTER (rejected) AS rejected_days
FROM marked GROUP BY identifier, nmi_suffix, run
"""
