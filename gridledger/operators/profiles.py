"""Site-day profiles: one 48-slot half-hour vector per site, channel and day.

A profile is built from the winning version of a meter-data item in the
run window.  Winners that cannot be decoded are not replaced by an older
version: they are returned separately with the first reason that applies,
so the data provider can be asked for a corrected file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridledger.functions import codec
from gridledger.operators import reads

ENERGY = T.DecimalType(20, 8)
PROFILE_KEY = ("identifier", "nmi_suffix", "interval_date")
IDENTIFIER_TYPE = "Utility"


def profile_items(raw: DataFrame, window) -> DataFrame:
    """Winning valid items of the window, decoded and checked as in :func:`checked_items`."""
    valid = reads.in_window(reads.valid_reads(raw), window)
    return checked_items(reads.with_slots(reads.latest_reads(valid)))


def _day(col: str):
    return F.to_date(F.try_to_timestamp(F.col(col), F.lit("yyyyMMdd")))


def keyed_items(items: DataFrame) -> DataFrame:
    """Items with the key that their profiles have."""
    return items.select(F.col("ident").alias("identifier"), F.col("sufx").alias("nmi_suffix"), _day("idate").alias("interval_date"),
                        "ilen", "ps", "data", "qm", "si", "ei")


def stored_slots(values):
    """Slot values in the stored type, null where one does not fit."""
    return F.transform(values, lambda v: v.try_cast(ENERGY))


def stored_total(slots):
    """The day total in the stored type, null when it or any slot does not fit."""
    return codec.decimal_sum(slots, 8).try_cast(ENERGY)


def checked_items(items: DataFrame) -> DataFrame:
    """Decoded winners in the columns of a profile, with ``idate`` and the ``reject_reason`` of those that give none.

    Slot values and their total are stored as ``decimal(20,8)``; a winner whose values
    do not fit is rejected for ``value_overflow``, after all other reasons.  Values and
    total are computed once, also when both profiles and rejects are taken from the rows.
    """
    d = reads.materialize(items.withColumn("slot_values", stored_slots(F.col("slot_values"))), "slot_values")
    d = reads.materialize(d.withColumn("_total", stored_total(F.col("slot_values"))), "_total")
    overflow = F.when(F.col("_total").isNull(), "value_overflow")
    return d.select(
        F.col("ident").alias("identifier"),
        F.col("sufx").alias("nmi_suffix"),
        _day("idate").alias("interval_date"),
        F.col("uom").alias("unit_of_measure"),
        F.col("slot_values"),
        F.col("slot_qualities"),
        F.col("_total").alias("total_interval_value"),
        F.col("updt").alias("mdp_update_date_time"),
        F.col("fdte").alias("file_stamp"),
        F.col("msat").alias("msats_stamp"),
        F.col("cfg").alias("mdm_config"),
        F.col("sn").alias("meter_serial"),
        F.col("reg").alias("register_identifier"),
        F.col("mdm").alias("mdm_data_stream_identifier"),
        codec.direction(F.col("di"), F.col("sufx")).alias("direction_indicator"),
        F.col("read_id"),
        F.col("idate"),
        F.coalesce("reject_reason", overflow).alias("reject_reason"),
    )


def profiles_from_items(items: DataFrame) -> DataFrame:
    """Profile rows of the checked winners that passed every check."""
    return items.filter(F.col("reject_reason").isNull()).drop("idate", "reject_reason")


def rejects_from_items(items: DataFrame) -> DataFrame:
    """Checked winners that give no profile, with the first reason."""
    return items.filter(F.col("reject_reason").isNotNull()).select(
        "read_id", F.col("identifier").alias("ident"), F.col("nmi_suffix").alias("sufx"), "idate", F.col("reject_reason").alias("reason"))


def site_day_profiles(raw: DataFrame, window) -> DataFrame:
    return profiles_from_items(profile_items(raw, window))


PROFILE_COLUMNS = ("identifier", "nmi_suffix", "interval_date", "unit_of_measure", "slot_values",
                   "slot_qualities", "total_interval_value", "mdp_update_date_time")


def stamp_to_timestamp(stamp):
    """A 14-digit ``yyyyMMddHHmmss`` stamp, or a 12-digit one with ``00`` seconds added."""
    full = F.when(F.length(stamp) == 12, F.concat(stamp, F.lit("00"))).otherwise(stamp)
    return F.try_to_timestamp(full, F.lit("yyyyMMddHHmmss"))


def profiles_wide(profiles: DataFrame) -> DataFrame:
    """Interleaved ``value_NN``, ``quality_NN`` columns for slots 1..48 in one projection."""
    cols = [F.col(c) for c in PROFILE_KEY]
    for i in range(1, codec.SLOTS + 1):
        cols.append(F.col("slot_values")[i - 1].alias(f"value_{i:02d}"))
        cols.append(F.col("slot_qualities")[i - 1].alias(f"quality_{i:02d}"))
    cols.append(stamp_to_timestamp(F.col("file_stamp")).alias("file_date_time"))
    return profiles.select(*cols)


def insert_missing(existing: DataFrame, new: DataFrame, keys=PROFILE_KEY) -> DataFrame:
    """Insert-ignore: rows of ``new`` whose key is absent from ``existing`` are added.

    Existing rows always win.  Keys repeated inside ``new`` keep one row, so the
    result has one row per key when ``existing`` does.
    """
    fresh = new.dropDuplicates(list(keys)).join(existing.select(*keys), list(keys), "left_anti")
    return existing.unionByName(fresh)


def missing_ranges(registers: DataFrame, details: DataFrame, profiles: DataFrame, rejects: DataFrame, window) -> DataFrame:
    """Unbroken ranges of days on which an active channel of ``registers`` has no profile.

    A channel is expected on the days of the window that a current status period of
    one of its registers covers.  ``rejected_days`` counts days whose data came but was
    unusable.  A range ends at a day with a profile or one that is not expected.
    """
    day, channel = F.col("interval_date"), ["identifier", "nmi_suffix"]
    last = F.date_sub(F.lit(window.end_exclusive), 1)
    start, end = F.greatest("start_date", F.lit(window.start_inclusive)), F.least(F.coalesce("end_date", last), last)
    expected = (registers.select(F.col("id").alias("meter_register_id"), "identifier", F.col("suffix_id").alias("nmi_suffix"))
                .join(details.filter("status = 'C'"), "meter_register_id").filter(start <= end)
                .select(*channel, F.explode(F.sequence(start, end)).alias("interval_date")).distinct())
    unusable = rejects.select(F.col("ident").alias("identifier"), F.col("sufx").alias("nmi_suffix"), _day("idate").alias("interval_date"),
                              F.lit(1).alias("rejected")).distinct()
    missing = (expected.join(profiles.select(*PROFILE_KEY), list(PROFILE_KEY), "left_anti").join(unusable, list(PROFILE_KEY), "left"))
    # Days of one range are as far apart as their numbers, so day less number is the same for all of them.
    number = F.row_number().over(Window.partitionBy(*channel).orderBy("interval_date"))
    return (missing.withColumn("_range", F.date_sub(day, number)).groupBy(*channel, "_range")
            .agg(F.min(day).alias("start_inclusive"), F.date_add(F.max(day), 1).alias("end_exclusive"),
                 F.count(F.lit(1)).cast("int").alias("days"), F.count("rejected").cast("int").alias("rejected_days"))
            .drop("_range"))


def restatements(items: DataFrame) -> DataFrame:
    """Site-days whose profile was added, removed or changed, from the decoded winners before and after.

    ``items`` come from :func:`gridledger.operators.reads.restated_winners`.  A newer
    version with the same unit, values and flags is no restatement.
    """
    compared = ("unit_of_measure", "slot_values", "slot_qualities")
    before, after = (profiles_from_items(checked_items(side)).select(*PROFILE_KEY, F.struct(*compared).alias(name),
                                                      F.col("total_interval_value").alias(f"{name}_total"))
                     for name, side in (("before", items.filter("superseded")), ("after", items.filter("NOT superseded"))))
    change = (F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed")
              .when(~F.col("before").eqNullSafe(F.col("after")), "changed"))
    return (before.join(after, list(PROFILE_KEY), "full").withColumn("change", change).filter(F.col("change").isNotNull())
            .select(*PROFILE_KEY, "change", "before_total", "after_total"))
