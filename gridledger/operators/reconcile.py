"""Validation: metered energy against the usage the billing system holds.

For every site-day profile the day total is moved onto local-day boundaries
(daylight-saving days borrow or give back the half-hours at midnight) and
compared with the sum of current billed usage reads of the site's accounts.
Billed usage on interval meters for which no profile exists is listed as
well.

Scale notes.  Neighbouring days come from ``lag``/``lead`` over a window
partitioned by site and channel, which holds at most one row per day of the
window, so no window partition grows with the data.  Only the four slots the
shift needs are carried through that shuffle, not the 48-slot arrays.  The
current version of a billed read is a window over its natural key (account,
day, register, time set), equally bounded.  Time shifts are a fixed,
jurisdiction-level table and are broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridledger.functions.codec import decimal_sum
from gridledger.operators import reads
from gridledger.operators import registers as regs

PLAN_RETAIL = 1
ITEM_USAGE = 2
NOT_REVERSED = -1
NOT_INVOICED = -1
ZERO_FILLER = "ZEROREADFILLER"
BASIC_READ_PROCESS = "BASIC_READ_GEN"
METER_ORIGIN = "METER_CHECK"
BILLED_ORIGIN = "BILLED_CHECK"
BILLED_KEY = ("account_id", "read_date", "meter_register_id", "time_set_id")


def _current(df: DataFrame) -> DataFrame:
    return df.filter((F.col("plan_type_id") == PLAN_RETAIL) & (F.col("rev_invoice_id") == NOT_REVERSED)
                     & F.col("generation_type").isNotNull() & (F.col("generation_type") != ZERO_FILLER))


def billable_reads(billed: DataFrame) -> DataFrame:
    """Main-plan, unreversed usage reads that are not zero-read fillers (a null type is dropped)."""
    return _current(billed).filter(F.col("plan_item_type_id") == ITEM_USAGE)


def latest_billed_reads(billed: DataFrame, any_item_supersedes: bool = False) -> DataFrame:
    """The current version of each billed usage read: the highest id per key.

    With ``any_item_supersedes`` a later current row of any item type hides a
    usage row (the comparison the meter-side validation makes); otherwise only
    a later usage row does.  A null time set never matches, so such rows are
    never superseded.
    """
    pool = _current(billed) if any_item_supersedes else billable_reads(billed)
    w = Window.partitionBy(*BILLED_KEY)
    ranked = pool.withColumn("_max_id", F.max("id").over(w))
    keep = F.col("time_set_id").isNull() | (F.col("id") == F.col("_max_id"))
    return ranked.filter(keep & (F.col("plan_item_type_id") == ITEM_USAGE)).drop("_max_id")


def hidden_flagged_usage(billed: DataFrame) -> DataFrame:
    """Usage reads with ``hidden`` set when a later current row of any item type shares the key."""
    w = Window.partitionBy(*BILLED_KEY)
    return (_current(billed).withColumn("_max_id", F.max("id").over(w))
            .filter(F.col("plan_item_type_id") == ITEM_USAGE)
            .withColumn("hidden", F.col("time_set_id").isNotNull() & (F.col("id") < F.col("_max_id")))
            .drop("_max_id"))


def with_jurisdiction(profiles: DataFrame, utilities: DataFrame) -> DataFrame:
    return profiles.join(utilities.select("identifier", "jurisdiction_name"), "identifier")


def attach_time_shift(profiles: DataFrame, utilities: DataFrame, time_shifts: DataFrame) -> DataFrame:
    """Each profile with the shift codes of its jurisdiction covering the day (range join).

    Time shifts are a fixed table of a few rows per jurisdiction and year, so
    they are broadcast and matched with an equi-join on jurisdiction plus a
    residual range test.
    """
    ts = time_shifts.select(F.col("id").alias("time_shift_id"), "jurisdiction_name", "start_date",
                            "end_date", "prev_time_shift", "next_time_shift", "left_time_shift",
                            "right_time_shift")
    return (with_jurisdiction(profiles, utilities).join(F.broadcast(ts), "jurisdiction_name")
            .filter(F.col("interval_date").between(F.col("start_date"), F.col("end_date")))
            .drop("start_date", "end_date"))


def adjacent_days(profiles: DataFrame) -> DataFrame:
    """Each profile with the previous day's slots 47-48 and the next day's slot 1.

    Days lacking either calendar neighbour are dropped.  Only the slots needed
    are projected before the window, so the shuffle carries narrow rows.
    """
    w = Window.partitionBy("identifier", "nmi_suffix").orderBy("interval_date")
    narrow = profiles.select("identifier", "nmi_suffix", "interval_date", "unit_of_measure",
                             F.col("slot_values")[46].alias("v47"), F.col("slot_values")[47].alias("v48"),
                             F.col("slot_values")[0].alias("v01"))
    d = narrow.select(
        "identifier", "nmi_suffix", "interval_date",
        F.lag("interval_date").over(w).alias("_pd"), F.lead("interval_date").over(w).alias("_nd"),
        F.lag("v47").over(w).alias("prev_47"), F.lag("v48").over(w).alias("prev_48"),
        F.lag("unit_of_measure").over(w).alias("prev_unit"),
        F.lead("v01").over(w).alias("next_01"), F.lead("unit_of_measure").over(w).alias("next_unit"))
    return (d.filter((F.datediff("interval_date", "_pd") == 1) & (F.datediff("_nd", "interval_date") == 1))
            .drop("_pd", "_nd"))


def _kwh(v, unit):
    """kWh at scale 11, narrow enough that sums of a few terms keep every digit."""
    return reads.to_kwh(v, unit, scale=8).cast("decimal(28,11)")


def shifted_totals(profiles: DataFrame, utilities: DataFrame, time_shifts: DataFrame) -> DataFrame:
    """Day totals in kWh moved onto local-day boundaries.

    ``+ prev[48]`` for a previous shift of 48, ``+ prev[47] + prev[48]`` for 47;
    ``+ next[1]`` for a next shift of 1; ``- cur[1]`` for a left shift of -1;
    ``- cur[47] - cur[48]`` for a right shift of -47 and ``- cur[48]`` for -48.
    Neighbours are converted with their own unit.
    """
    adj = adjacent_days(profiles)
    cur = attach_time_shift(profiles, utilities, time_shifts).join(
        adj, ["identifier", "nmi_suffix", "interval_date"])
    u = F.col("unit_of_measure")
    zero = F.lit(0).cast("decimal(38,11)")
    c1, c47, c48 = (_kwh(F.col("slot_values")[i], u) for i in (0, 46, 47))
    p47, p48 = _kwh(F.col("prev_47"), F.col("prev_unit")), _kwh(F.col("prev_48"), F.col("prev_unit"))
    n1 = _kwh(F.col("next_01"), F.col("next_unit"))
    shifted = (_kwh(F.col("total_interval_value"), u)
               + F.when(F.col("prev_time_shift") == 48, p48).when(F.col("prev_time_shift") == 47, p47 + p48).otherwise(zero)
               + F.when(F.col("next_time_shift") == 1, n1).otherwise(zero)
               - F.when(F.col("left_time_shift") == -1, c1).otherwise(zero)
               - F.when(F.col("right_time_shift") == -47, c47 + c48)
                  .when(F.col("right_time_shift") == -48, c48).otherwise(zero))
    return cur.withColumn("shifted_interval_value", shifted.cast("decimal(38,11)"))


def meter_vs_billed(profiles: DataFrame, billed: DataFrame, registers: DataFrame,
                    utilities: DataFrame, account_utilities: DataFrame, time_shifts: DataFrame,
                    window) -> DataFrame:
    """Site-days whose shifted meter total differs from current billed usage.

    The billed sum covers every account linked to the site and the registers
    of the profile's channel.  A later current row of any item type hides a
    usage row; hidden rows are dropped after the join, so a day whose matching
    rows are all hidden is not reported.  A missing billed sum stays null and
    counts as 0 in the comparison.
    """
    day = F.col("interval_date")
    shifted = shifted_totals(profiles, utilities, time_shifts).filter(
        (day >= F.lit(window.start_inclusive)) & (day < F.lit(window.end_exclusive)))
    u = F.col("unit_of_measure")
    fam = shifted.select(
        "identifier", "nmi_suffix", "interval_date", "register_identifier", "jurisdiction_name",
        "time_shift_id", "shifted_interval_value",
        _kwh(F.col("total_interval_value"), u).alias("total_interval_value"),
        *[c for c in _family_totals(u)])
    accounts = (utilities.select(F.col("id").alias("utility_id"), "identifier")
                .join(account_utilities.select("utility_id", "account_id"), "utility_id")
                .select("identifier", "account_id"))
    usage = (hidden_flagged_usage(billed)
             .join(registers.select(F.col("id").alias("meter_register_id"),
                                    F.col("suffix_id").alias("nmi_suffix")), "meter_register_id")
             .select("account_id", F.col("read_date").alias("interval_date"), "nmi_suffix",
                     "read_value", "hidden"))
    joined = (fam.join(accounts, "identifier")
              .join(usage, ["account_id", "interval_date", "nmi_suffix"], "left")
              .filter(~F.coalesce(F.col("hidden"), F.lit(False))))
    keys = [c for c in fam.columns]
    out = joined.groupBy(*keys).agg(F.sum("read_value").cast("decimal(38,8)").alias("agg_read_value"))
    return (out.filter(F.coalesce(F.col("agg_read_value"), F.lit(0)) != F.col("shifted_interval_value"))
            .withColumn("cr_process", F.lit(METER_ORIGIN)))


def _family_totals(unit):
    pairs = F.arrays_zip(F.col("slot_values").alias("v"), F.col("slot_qualities").alias("q"))
    out = []
    for name, letter in reads.QUALITY_FAMILIES:
        fam = reads.flagged(pairs, letter)
        total = decimal_sum(fam, 8, "v")
        out.append(_kwh(total, unit).alias(f"total_{name}_value"))
        out.append(F.size(fam).alias(f"total_{name}_count"))
    return out


def billed_only(billed: DataFrame, profiles: DataFrame, registers: DataFrame, utilities: DataFrame,
                window) -> DataFrame:
    """Current billed usage on interval meters for site-days without a profile, per register.

    Zero sums are dropped.
    """
    current = latest_billed_reads(billed).filter(
        (F.col("read_date") >= F.lit(window.start_inclusive)) & (F.col("read_date") < F.lit(window.end_exclusive)))
    meters = regs.interval_meters(registers, utilities).select(
        F.col("id").alias("meter_register_id"), "identifier", "suffix_id", "register_id")
    keyed = current.join(meters, "meter_register_id").select(
        "identifier", F.col("read_date").alias("interval_date"), F.col("suffix_id").alias("nmi_suffix"),
        F.col("register_id").alias("register_identifier"), "read_value")
    present = profiles.select("identifier", "nmi_suffix", "interval_date")
    return (keyed.join(present, ["identifier", "nmi_suffix", "interval_date"], "left_anti")
            .groupBy("identifier", "interval_date", "nmi_suffix", "register_identifier")
            .agg(F.sum("read_value").cast("decimal(38,8)").alias("agg_read_value"))
            .filter(F.col("agg_read_value") != 0))


def all_variances(meter: DataFrame | None, billed_only_rows: DataFrame | None,
                  utilities: DataFrame) -> DataFrame:
    """Union of both checks, each tagged with its origin; billed-only rows have null meter columns."""
    parts = []
    if meter is not None:
        parts.append(meter)
    if billed_only_rows is not None:
        parts.append(with_jurisdiction(billed_only_rows, utilities).withColumn("cr_process", F.lit(BILLED_ORIGIN)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


def resolve_variances(variances: DataFrame, tolerance: str = "0") -> DataFrame:
    """Label each variance and give the adjustment to book (metered minus billed, kWh).

    Labels, first that applies: ``no_meter_data`` (billed usage without a
    profile), ``not_billed`` (no billed usage), ``within_tolerance`` (absolute
    difference at most ``tolerance``), ``mismatch``.  Within tolerance the
    adjustment is 0.  This labelling is this library's own definition.
    """
    diff = (F.coalesce(F.col("shifted_interval_value"), F.lit(0)) - F.coalesce(F.col("agg_read_value"), F.lit(0)))
    tol = F.lit(tolerance).cast("decimal(38,11)")
    label = (F.when(F.col("cr_process") == BILLED_ORIGIN, "no_meter_data")
             .when(F.col("agg_read_value").isNull(), "not_billed")
             .when(F.abs(diff) <= tol, "within_tolerance")
             .otherwise("mismatch"))
    return (variances.withColumn("resolution", label)
            .withColumn("adjustment", F.when(F.col("resolution") == "within_tolerance", F.lit(0))
                        .otherwise(diff).cast("decimal(38,11)")))


def variance_summary(variances: DataFrame) -> DataFrame:
    """Count, distinct sites, net and absolute difference by jurisdiction, month and origin."""
    diff = (F.coalesce(F.col("shifted_interval_value"), F.lit(0)) - F.coalesce(F.col("agg_read_value"), F.lit(0)))
    return (variances.groupBy("jurisdiction_name", F.date_format("interval_date", "yyyyMM").alias("month"),
                              F.col("cr_process").alias("origin"))
            .agg(F.count(F.lit(1)).alias("variances"), F.count_distinct("identifier").alias("sites"),
                 F.sum(diff).cast("decimal(38,11)").alias("net_difference"),
                 F.sum(F.abs(diff)).cast("decimal(38,11)").alias("absolute_difference")))


def reset_generated_reads(billed: DataFrame, accounts: DataFrame | None, run_date) -> DataFrame:
    """Billed reads without the uninvoiced rows an estimate run created on or after the run date.

    Generated basic reads are kept.  With ``accounts`` only those accounts' rows are removed.
    """
    generated = ((F.col("invoice_run_id") == NOT_INVOICED) & (F.col("cr_date") >= F.lit(run_date).cast("timestamp"))
                 & ~F.coalesce(F.col("cr_process") == BASIC_READ_PROCESS, F.lit(False)))
    if accounts is None:
        return billed.filter(~F.coalesce(generated, F.lit(False)))
    doomed = billed.filter(generated).join(accounts.select("account_id"), "account_id", "left_semi")
    return billed.join(doomed.select("id"), "id", "left_anti")
