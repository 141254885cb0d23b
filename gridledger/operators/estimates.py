"""Estimates for days that are used but not yet billed.

The formulas in this module are this library's own definitions of the
estimate stage (unbilled ranges, band scalars, missing register-days, basic
reads, pricing, calendar checks and fills, macro scalars and gas profiles);
their constants are parameters.

Scale notes.  Day ranges are expanded with ``explode(sequence(...))`` per
account or register, so rows grow with accounts x unbilled days, never with
pairs of accounts.  Segment profiles and tariff bands are small (segments x
days; a fixed tariff table) and are joined on equality keys, which adaptive
execution broadcasts when they are small; the tariff table is broadcast
explicitly because it does not grow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridledger.functions.codec import SLOTS, decimal_sum
from gridledger.operators import reconcile as rec
from gridledger.operators import registers as regs
from gridledger.operators import segments as seg

GENERATED_BASIC_PROCESS = "BASIC_READ_GEN"
GAS_RUN_DATE = "2099-01-01"
ENERGY = "decimal(20,8)"
SCALAR = "decimal(12,6)"
SEGMENT = seg.SEGMENT_KEY[:3]


def day_type(day):
    """``WEEKEND`` for Saturday and Sunday, else ``WEEKDAY``."""
    return F.when(F.dayofweek(day).isin(1, 7), "WEEKEND").otherwise("WEEKDAY")


def calendar_dates(spark, window) -> DataFrame:
    """Every day of the window with its day type."""
    days = spark.range(1).select(F.explode(F.sequence(F.lit(window.start_inclusive),
                                                      F.date_sub(F.lit(window.end_exclusive), 1))).alias("interval_date"))
    return days.withColumn("day_type", day_type(F.col("interval_date")))


def _days_of(start, end_exclusive):
    """Days ``[start, end)``; an empty range gives no day."""
    return F.when(end_exclusive > start, F.sequence(start, F.date_sub(end_exclusive, 1))).otherwise(F.array())


def unbilled_accounts(accounts: DataFrame, billed: DataFrame, window) -> DataFrame:
    """Per open account, the days after its last invoiced usage read up to closing or the window end.

    Only non-empty ranges are returned.
    """
    invoiced = (rec.billable_reads(billed).filter(F.col("invoice_run_id") != rec.NOT_INVOICED)
                .groupBy("account_id").agg(F.max("read_date").alias("last_billed_date")))
    a = accounts.select(F.col("id").alias("account_id"), "service_type", "open_date", "close_date")
    d = a.join(invoiced, "account_id", "left")
    start = F.greatest(F.coalesce(F.date_add("last_billed_date", 1), F.col("open_date")), F.col("open_date"))
    end = F.least(F.coalesce(F.date_add("close_date", 1), F.lit(window.end_exclusive)), F.lit(window.end_exclusive))
    return (d.select("account_id", "service_type", "last_billed_date", start.alias("start_inclusive"),
                     end.alias("end_exclusive"))
            .filter(F.col("start_inclusive") < F.col("end_exclusive")))


def sites_needing_estimates(unbilled: DataFrame, account_utilities: DataFrame, registers: DataFrame,
                            utilities: DataFrame) -> DataFrame:
    """Interval-metered sites with the union of their accounts' unbilled ranges (earliest start, latest end)."""
    interval_sites = regs.interval_meters(registers, utilities).select("utility_id", "identifier").distinct()
    return (unbilled.join(account_utilities.select("account_id", "utility_id"), "account_id")
            .join(interval_sites, "utility_id")
            .groupBy("identifier").agg(F.min("start_inclusive").alias("start_inclusive"),
                                       F.max("end_exclusive").alias("end_exclusive")))


def pending_items(accounts: DataFrame, links: DataFrame, utilities: DataFrame, finished: DataFrame, window) -> DataFrame:
    """Site ranges still to prepare: ``PREP``, or ``SKIP`` with a reason when a range starts after it ends.

    An item covers an account's days at one site within the window.  Sites in
    ``finished`` (column ``identifier``) have none left.
    """
    start = F.greatest("open_date", F.lit(window.start_inclusive))
    end = F.least(F.date_add("close_date", 1), F.lit(window.end_exclusive))  # an open account has no closing date
    reversed_range = F.col("start_inclusive") > F.col("end_exclusive")
    return (links.select("account_id", "utility_id")
            .join(accounts.select(F.col("id").alias("account_id"), "open_date", "close_date"), "account_id")
            .join(utilities.select(F.col("id").alias("utility_id"), "identifier"), "utility_id")
            .select("identifier", start.alias("start_inclusive"), end.alias("end_exclusive")).distinct()
            .join(finished.select("identifier"), "identifier", "left_anti")
            .withColumn("status", F.when(reversed_range, "SKIP").otherwise("PREP"))
            .withColumn("reason", F.when(reversed_range, "Start date after end date")))


def register_segments(registers: DataFrame, utilities: DataFrame) -> DataFrame:
    """Each register with its site and the segment whose profile shapes its estimates."""
    streams = regs.site_suffix_streams(registers, utilities).withColumnRenamed("stream_mapping", "_mapping")
    c = regs.classify_registers(registers, utilities).join(streams, ["identifier", "suffix_id"], "left")
    stream = regs.profile_stream_type(F.col("suffix_id"), F.col("_mapping"))
    return c.select(F.col("id").alias("meter_register_id"), "utility_id", "identifier", "meter_id",
                    "meter_serial", "meter_installation_type", "suffix_id", "register_id", "unit_of_measure",
                    "time_set_id", "jurisdiction_name", "res_bus", stream.alias("stream_type"))


def usage_bands(tariffs: DataFrame) -> DataFrame:
    """Distinct usage bands per jurisdiction and time set: class, day type and slot range ``[start, end)``."""
    return (tariffs.filter((F.col("plan_item_type_name") == "USAGE_RETAIL") & F.col("time_set_id").isNotNull())
            .select("jurisdiction_name", "time_set_id", "time_class_name", "day_type", "start_row", "end_row")
            .distinct())


def band_applies(band_day_type, day):
    return (band_day_type == "ALL") | (band_day_type == day_type(day))


def _band_sum(values, start_row, end_row):
    lo = F.coalesce(start_row, F.lit(0))
    hi = F.coalesce(end_row, F.lit(SLOTS))
    sliced = F.slice(values, lo + 1, F.greatest(hi - lo, F.lit(0)))
    return decimal_sum(sliced, 8)


def _day_total(values):
    return decimal_sum(values, 8)


def segment_day_totals(segments: DataFrame) -> DataFrame:
    return segments.select(*seg.SEGMENT_KEY, "slot_values", _day_total(F.col("slot_values")).alias("segment_total"))


def micro_scalars(billed: DataFrame, registers: DataFrame, utilities: DataFrame, tariffs: DataFrame,
                  segments: DataFrame, window) -> DataFrame:
    """Per account, register and usage band: billed usage over segment usage on the same days.

    Each day's billed read is apportioned to the band by the segment's band
    share of that day; the scalar is the apportioned billed usage over the
    segment's band usage, summed over days that have both a current billed
    read and a positive segment total.  Days run to the window's inclusive end.
    Band usage is summed once per segment-day, not for every read.
    """
    reads = (rec.latest_billed_reads(billed)
             .filter((F.col("read_date") >= F.lit(window.start_inclusive)) & (F.col("read_date") < F.lit(window.end_exclusive)))
             .groupBy("account_id", "meter_register_id", F.col("read_date").alias("interval_date"))
             .agg(F.sum("read_value").alias("billed")))
    rs = register_segments(registers, utilities).filter(F.col("time_set_id").isNotNull())
    usage = (segment_day_totals(segments).filter(F.col("segment_total") > 0)
             .join(F.broadcast(usage_bands(tariffs)), "jurisdiction_name")
             .filter(band_applies(F.col("day_type"), F.col("interval_date")))
             .withColumn("band", _band_sum(F.col("slot_values"), F.col("start_row"), F.col("end_row"))).drop("slot_values"))
    d = reads.join(rs, "meter_register_id").join(usage, [*seg.SEGMENT_KEY, "time_set_id"])
    band = F.col("band")
    apportioned = (F.col("billed") * band / F.col("segment_total")).cast("decimal(38,10)")
    return (d.groupBy("account_id", "meter_register_id", "identifier", "time_set_id", "time_class_name",
                      "day_type", "start_row", "end_row")
            .agg(F.sum(apportioned).alias("_billed"), F.sum(band).alias("_segment"),
                 F.count(F.lit(1)).alias("days"))
            .withColumn("scalar", F.round(F.try_divide(F.col("_billed"), F.col("_segment")), 6).cast(SCALAR))
            .drop("_billed", "_segment"))


def unprofiled_gaps(sites: DataFrame, registers: DataFrame, utilities: DataFrame, billed: DataFrame, scalars: DataFrame) -> DataFrame:
    """Register-days of each site range with no current billed read, with the day's segment but not its profile.

    Each gap row carries the register and, for each band of the register's time set
    that applies that day, its scalar and slot range; a register-day without bands
    gives one row with null band.  A register that several accounts used takes each
    band's scalar from the latest account.
    ``seq`` orders the rows of one site so a reading's rows are adjacent.
    """
    rs = register_segments(registers, utilities).join(
        regs.interval_meters(registers, utilities).select(F.col("id").alias("meter_register_id")), "meter_register_id")
    days = (sites.join(rs, "identifier")
            .select("*", F.explode(_days_of(F.col("start_inclusive"), F.col("end_exclusive"))).alias("read_date")))
    present = rec.latest_billed_reads(billed).select("meter_register_id", "read_date").distinct()
    gaps = days.join(present, ["meter_register_id", "read_date"], "left_anti")
    sc = (scalars.groupBy(F.col("meter_register_id").alias("_register"), F.col("time_set_id").alias("_set"), "time_class_name",
                          F.col("day_type").alias("band_day_type"), "start_row", "end_row")
          .agg(F.max_by("scalar", "account_id").alias("scalar")))
    j = gaps.join(sc, (F.col("meter_register_id") == F.col("_register")) & (F.col("time_set_id") == F.col("_set"))
                  & band_applies(F.col("band_day_type"), F.col("read_date")), "left")
    order = Window.partitionBy("identifier").orderBy("read_date", "suffix_id", "meter_serial", "register_id",
                                                    "unit_of_measure", "meter_register_id",
                                                    F.col("start_row").asc_nulls_first(), "time_class_name")
    return j.withColumn("seq", F.row_number().over(order)).select(
        *SEGMENT, F.col("identifier").alias("nmi"), "suffix_id", "register_id", F.col("meter_serial").alias("serial"),
        "unit_of_measure", day_type(F.col("read_date")).alias("day_type"), "read_date", "scalar", "time_set_id",
        "start_row", "end_row", "time_class_name", "meter_register_id", "start_inclusive", "end_exclusive", "seq")


def missing_periods(gaps: DataFrame, segments: DataFrame) -> DataFrame:
    """Gap rows for estimate files: those of :func:`unprofiled_gaps` with the segment profile of their day.

    ``slot_values`` is null where the segment has no profile that day.  The profiles are
    broadcast: there is one for each segment and day, however many sites there are.
    """
    profiles = segments.select(*SEGMENT, F.col("interval_date").alias("read_date"), "slot_values", "segment_identifier")
    return gaps.join(F.broadcast(profiles), [*SEGMENT, "read_date"], "left").select(
        "nmi", "suffix_id", "register_id", "serial", "unit_of_measure", "segment_identifier", "day_type", "read_date",
        "scalar", "time_set_id", "start_row", "end_row", "time_class_name", "slot_values", "meter_register_id",
        "start_inclusive", "end_exclusive", "seq")


def running_segment_totals(segments: DataFrame, window) -> DataFrame:
    """Each segment's ``usage_before`` and ``days_before`` (days with a profile) for every day of the window and its end.

    The usage of a period is the difference of two rows, however long it is.
    """
    days = segments.select(*SEGMENT).distinct().select(
        *SEGMENT, F.explode(F.sequence(F.lit(window.start_inclusive), F.lit(window.end_exclusive))).alias("day"))
    totals = segment_day_totals(segments).select(*SEGMENT, F.date_add("interval_date", 1).alias("day"), "segment_total")
    so_far = Window.partitionBy(*SEGMENT).orderBy("day")
    return days.join(totals, [*SEGMENT, "day"], "left").select(
        *SEGMENT, "day", F.coalesce(F.sum("segment_total").over(so_far), F.lit(0)).alias("usage_before"),
        F.count("segment_total").over(so_far).alias("days_before"))


def with_segment_usage(periods: DataFrame, running: DataFrame, window) -> DataFrame:
    """Add ``segment_usage`` and ``profile_days`` of each period ``[first, end)`` as far as it lies in the window.

    Both are 0 for a period outside the window or of a segment without profiles.
    """
    d = (periods.withColumn("_first", F.greatest("first", F.lit(window.start_inclusive)))
         .withColumn("_end", F.greatest("_first", F.least("end", F.lit(window.end_exclusive)))))
    for edge in ("_first", "_end"):
        d = d.withColumn(edge, F.least(edge, F.lit(window.end_exclusive))).join(
            running.select(*SEGMENT, F.col("day").alias(edge), F.col("usage_before").alias(f"{edge}_usage"),
                           F.col("days_before").alias(f"{edge}_days")), [*SEGMENT, edge], "left")
    return (d.withColumn("segment_usage", F.coalesce(F.col("_end_usage") - F.col("_first_usage"), F.lit(0)))
            .withColumn("profile_days", F.coalesce(F.col("_end_days") - F.col("_first_days"), F.lit(0)))
            .drop(*[edge + part for edge in ("_first", "_end") for part in ("", "_usage", "_days")]))


def read_periods(reads: DataFrame, first_days: int = 91) -> DataFrame:
    """Add the days ``[first, end)`` that each read of an accumulation register covers: those since the read before it.

    The first read, whose start is not known, counts as ``first_days``, a quarter.
    """
    register = Window.partitionBy("account_id", "meter_register_id", "time_set_id").orderBy("read_date", "id")
    first = F.coalesce(F.date_add(F.lag("read_date").over(register), 1), F.date_sub("read_date", first_days - 1))
    return reads.withColumn("first", first).withColumn("end", F.date_add("read_date", 1))


def basic_read_estimates(unbilled: DataFrame, account_utilities: DataFrame, registers: DataFrame, utilities: DataFrame,
                         billed: DataFrame, segments: DataFrame, window, most_seasonal: float = 2.0) -> DataFrame:
    """Estimated reads for accumulation (basic) registers over each account's unbilled range.

    A billed read is spread evenly over the days since the read before it, which
    gives the register's usual day.  The account scalar brings it to the season:
    the segment's mean day in the unbilled range over its mean day in the periods
    of the reads.  As the sites behind a segment change too, the scalar stays
    between ``1 / most_seasonal`` and ``most_seasonal``; it is 1 where either mean
    is missing or not positive.  A register without billed usage of the account
    before the window's end has no estimate.
    """
    rs = (register_segments(registers, utilities).filter(F.col("meter_installation_type") == "BASIC")
          .select("meter_register_id", "utility_id", "identifier", *SEGMENT))
    running = running_segment_totals(segments, window)
    reads = rec.latest_billed_reads(billed).filter(F.col("read_date") < F.lit(window.end_exclusive))
    periods = with_segment_usage(read_periods(reads.join(rs, "meter_register_id")), running, window)
    usual = (periods.groupBy("account_id", "meter_register_id")
             .agg(F.sum("read_value").alias("used"), F.sum(F.datediff("end", "first")).alias("used_days"),
                  F.try_divide(F.sum("segment_usage"), F.sum("profile_days")).cast("double").alias("usual_segment_day"))
             .filter("used > 0"))
    ranges = (unbilled.join(account_utilities.select("account_id", "utility_id").distinct(), "account_id").join(rs, "utility_id")
              .withColumn("first", F.col("start_inclusive")).withColumn("end", F.col("end_exclusive"))
              .withColumn("days", F.datediff("end", "first").cast("long")))
    season = F.try_divide(F.try_divide("segment_usage", "profile_days").cast("double"), F.col("usual_segment_day"))
    scalar = F.when(season > 0, F.least(F.greatest(season, F.lit(1 / most_seasonal)), F.lit(most_seasonal))).otherwise(1.0)
    return (with_segment_usage(ranges, running, window).join(usual, ["account_id", "meter_register_id"])
            .withColumn("scalar", F.round(scalar, 6).cast(SCALAR))
            .select("account_id", "meter_register_id", "identifier", "start_inclusive", "end_exclusive", "days",
                    F.date_sub("end_exclusive", 1).alias("read_date"), "scalar",
                    (F.col("used") * F.col("days") / F.col("used_days") * F.col("scalar")).cast(ENERGY).alias("read_value"),
                    F.lit("BASICREAD").alias("generation_type"),
                    F.lit(GENERATED_BASIC_PROCESS).alias("cr_process")))


def reset_basic_reads(billed: DataFrame, accounts: DataFrame) -> DataFrame:
    """Billed reads without the listed accounts' uninvoiced generated basic reads."""
    doomed = (billed.filter((F.col("cr_process") == GENERATED_BASIC_PROCESS)
                            & (F.col("invoice_run_id") == rec.NOT_INVOICED))
              .join(accounts.select("account_id"), "account_id", "left_semi"))
    return billed.join(doomed.select("id"), "id", "left_anti")


def fuel_of(service_type):
    return F.when(F.upper(service_type) == "GAS", "GAS").otherwise("ELEC")


def band_slot_shares(tariffs: DataFrame) -> DataFrame:
    """Share of the day each usage band prices: its slots not overridden by a later-starting band.

    Overlapping bands of one time set and day type give each slot to the band
    that starts last.  The tariff table is fixed, so this expansion is tiny.
    """
    t = tariffs.filter(F.col("plan_item_type_name") == "USAGE_RETAIL")
    slots = t.select("*", F.explode(F.sequence(F.coalesce("start_row", F.lit(0)),
                                               F.coalesce("end_row", F.lit(SLOTS)) - 1)).alias("slot"))
    w = Window.partitionBy("jurisdiction_name", "fuel", "time_set_id", "day_type", "start_date", "slot").orderBy(
        F.coalesce("start_row", F.lit(0)).desc(), F.col("id").desc())
    won = slots.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1")
    return won.groupBy("id").agg((F.count(F.lit(1)) / F.lit(SLOTS)).alias("share"))


def daily_billed_usage(reads: DataFrame, registers: DataFrame, window, first_days: int = 91) -> DataFrame:
    """Average billed usage per day of each account, from current billed reads.

    A read of an interval register covers its own day.  A read of a basic register
    covers the days since the read before it; the first one, whose start is not
    known, counts as ``first_days``, a quarter.
    """
    register = Window.partitionBy("account_id", "meter_register_id", "time_set_id").orderBy("read_date")
    kinds = registers.select(F.col("id").alias("meter_register_id"), (F.col("meter_installation_type") == "BASIC").alias("_basic"))
    covered = F.coalesce(F.datediff("read_date", F.lag("read_date").over(register)), F.lit(first_days))
    spread = (reads.join(kinds, "meter_register_id", "left")
              .withColumn("_days", F.when(F.col("_basic"), covered).otherwise(1))
              .filter((F.col("read_date") >= F.lit(window.start_inclusive)) & (F.col("read_date") < F.lit(window.end_exclusive))))
    return (spread.groupBy("account_id", "meter_register_id", "time_set_id")
            .agg((F.sum("read_value") / F.sum("_days")).alias("_daily"))
            .groupBy("account_id").agg(F.sum("_daily").cast("decimal(38,8)").alias("daily_usage")))


def price_unbilled_usage(unbilled: DataFrame, account_utilities: DataFrame, utilities: DataFrame,
                         registers: DataFrame, billed: DataFrame, tariffs: DataFrame, window,
                         min_days: int = 1) -> DataFrame:
    """Usage and daily accrual lines for each account's unbilled days at the tariffs in effect.

    Estimated usage per day is the sum over the account's registers of their
    average daily billed usage in the window (:func:`daily_billed_usage`).  An
    account with several sites is priced once, at its first site.  A usage line per band: usage x band share x rate;
    a daily line: days x the daily rate.  Ranges shorter than ``min_days`` are
    skipped.
    """
    daily_usage = daily_billed_usage(rec.latest_billed_reads(billed), registers, window)
    time_sets = (registers.filter(F.col("time_set_id").isNotNull())
                 .join(account_utilities.select("account_id", "utility_id"), "utility_id")
                 .groupBy("account_id").agg(F.min("time_set_id").alias("time_set_id")))
    site = (account_utilities.join(utilities.select(F.col("id").alias("utility_id"), "jurisdiction_name"), "utility_id")
            .groupBy("account_id").agg(F.min_by("jurisdiction_name", "utility_id").alias("jurisdiction_name")))
    days = (unbilled.filter(F.datediff("end_exclusive", "start_inclusive") >= min_days)
            .join(site.select("account_id", "jurisdiction_name"), "account_id")
            .join(time_sets, "account_id", "left")
            .join(daily_usage, "account_id", "left")
            .withColumn("fuel", fuel_of(F.col("service_type")))
            .select("*", F.explode(_days_of(F.col("start_inclusive"), F.col("end_exclusive"))).alias("day")))
    t = F.broadcast(tariffs.join(band_slot_shares(tariffs), "id", "left"))
    priced = (days.join(t.withColumnRenamed("time_set_id", "_ts"), ["jurisdiction_name", "fuel"])
              .filter(F.col("day").between(F.col("start_date"), F.coalesce("end_date", F.lit("9999-12-31").cast("date")))
                      & band_applies(F.col("day_type"), F.col("day"))
                      & (((F.col("plan_item_type_name") == "USAGE_RETAIL")
                          & (F.col("_ts") == F.coalesce(F.col("time_set_id"), F.lit(101))))
                         | (F.col("plan_item_type_name") == "DAILY_RETAIL"))))
    qty = F.when(F.col("plan_item_type_name") == "DAILY_RETAIL", F.lit(1).cast("decimal(38,8)")).otherwise(
        F.coalesce(F.col("daily_usage"), F.lit(0)) * F.col("share"))
    return (priced.groupBy("account_id", "jurisdiction_name", "fuel", "plan_item_type_name", "time_class_name",
                           "start_inclusive", "end_exclusive")
            .agg(F.sum(qty).cast(ENERGY).alias("quantity"),
                 F.sum(qty * F.col("rate")).cast("decimal(18,4)").alias("net_amount"))
            .withColumn("ili_state", F.lit("ACCRUED")))


def mark_invalid_segments(segments: DataFrame, window, min_count: int = 1) -> DataFrame:
    """Every segment-day of the window with ``invalid`` and its reason.

    A segment-day is invalid when absent, or when a slot is null, negative or
    has fewer than ``min_count`` contributing values.  Each segment's days are
    generated from its own key (a generator per segment, not a cross join).
    """
    keys = segments.select("segment_identifier", *seg.SEGMENT_KEY[:3]).distinct()
    all_days = keys.select("*", F.explode(F.sequence(F.lit(window.start_inclusive),
                                                     F.date_sub(F.lit(window.end_exclusive), 1))).alias("interval_date"))
    d = all_days.join(segments.select("segment_identifier", "interval_date", "slot_values", "slot_counts"),
                      ["segment_identifier", "interval_date"], "left")
    reason = (F.when(F.col("slot_values").isNull(), "missing")
              .when(F.exists("slot_values", lambda v: v.isNull()), "null_slot")
              .when(F.exists("slot_values", lambda v: v < 0), "negative_slot")
              .when(F.exists("slot_counts", lambda c: c < min_count), "low_count"))
    return d.withColumn("reason", reason).withColumn("invalid", F.col("reason").isNotNull()).withColumn(
        "day_type", day_type(F.col("interval_date")))


def fill_marked_segments(marked: DataFrame) -> DataFrame:
    """Replace invalid segment-days by the nearest earlier valid day of the same weekday, else the nearest later.

    The window per segment and weekday holds one row per week of the run.
    """
    wd = F.dayofweek("interval_date")
    w = Window.partitionBy("segment_identifier", wd.alias("_wd")).orderBy("interval_date")
    valid_day = F.when(~F.col("invalid"), F.col("interval_date"))
    d = (marked.withColumn("_wd", wd)
         .withColumn("_prev", F.last(valid_day, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1)))
         .withColumn("_next", F.first(valid_day, ignorenulls=True).over(w.rowsBetween(1, Window.unboundedFollowing))))
    donor_day = F.when(F.col("invalid"), F.coalesce("_prev", "_next")).otherwise(F.col("interval_date"))
    d = d.withColumn("donor_date", donor_day)
    donors = marked.filter(~F.col("invalid")).select("segment_identifier", F.col("interval_date").alias("donor_date"),
                                                     F.col("slot_values").alias("_dv"), F.col("slot_counts").alias("_dc"))
    return (d.join(donors, ["segment_identifier", "donor_date"], "left")
            .select("segment_identifier", "jurisdiction_name", "res_bus", "stream_type", "interval_date",
                    "invalid", "reason", "donor_date",
                    F.col("_dv").alias("slot_values"), F.col("_dc").alias("slot_counts")))


def macro_profile(segments: DataFrame) -> DataFrame:
    """Each segment-day total and its ratio to the segment's mean day (the macro scalar)."""
    w = Window.partitionBy("segment_identifier")
    d = segments.select("segment_identifier", "stream_type", "interval_date",
                        _day_total(F.col("slot_values")).cast("decimal(38,6)").alias("day_total"))
    return (d.withColumn("mean_day_total", F.avg("day_total").over(w).cast("decimal(38,6)"))
            .withColumn("macro_scalar", F.round(F.try_divide(F.col("day_total"), F.col("mean_day_total")), 6)
                        .cast(SCALAR)))


def gas_profile(billed: DataFrame, accounts: DataFrame, account_utilities: DataFrame, utilities: DataFrame,
                window, first_days: int = 91) -> DataFrame:
    """Mean daily billed gas usage per jurisdiction, class and day, as stream ``GAS`` of the fixed gas run.

    A read is spread evenly over the days since the one before it; the first read of
    a register counts as ``first_days``, a quarter.
    """
    gas_accounts = accounts.filter(F.upper("service_type") == "GAS").select(F.col("id").alias("account_id"))
    sites = (account_utilities.join(gas_accounts, "account_id", "left_semi")
             .join(utilities.select(F.col("id").alias("utility_id"), "identifier", "jurisdiction_name",
                                    regs.res_bus(F.col("cust_class_code")).alias("res_bus")), "utility_id"))
    register = Window.partitionBy("account_id", "meter_register_id", "time_set_id").orderBy("read_date", "id")
    covered = F.greatest(F.coalesce(F.datediff("read_date", F.lag("read_date").over(register)), F.lit(first_days)), F.lit(1))
    reads = (rec.latest_billed_reads(billed).join(gas_accounts, "account_id", "left_semi").withColumn("_days", covered)
             .select("account_id", (F.col("read_value") / F.col("_days")).alias("daily"),
                     F.explode(F.sequence(F.date_sub("read_date", F.col("_days") - 1), "read_date")).alias("read_date"))
             .filter((F.col("read_date") >= F.lit(window.start_inclusive)) & (F.col("read_date") < F.lit(window.end_exclusive))))
    per_site = (reads.join(sites.select("account_id", "identifier", "jurisdiction_name", "res_bus"), "account_id")
                .groupBy("identifier", "jurisdiction_name", "res_bus", "read_date")
                .agg(F.sum("daily").alias("volume")))
    return (per_site.groupBy("jurisdiction_name", "res_bus", F.col("read_date").alias("interval_date"))
            .agg(F.round(F.avg("volume"), 6).cast("decimal(20,6)").alias("value"),
                 F.count(F.lit(1)).alias("sites"))
            .withColumn("stream_type", F.lit("GAS"))
            .withColumn("run_date", F.lit(GAS_RUN_DATE).cast("date")))
