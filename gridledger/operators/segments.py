"""Segment load profiles: site-day profiles averaged or summed per customer segment and day.

A segment is jurisdiction [x network node] x residential/business class x
stream type.  Sites classed as generators or embedded profiles are left out
for the whole run.

Scale notes.  A segment-day can hold a large share of all sites, so the
aggregation must never gather a segment's rows in one task.  The 48 slots
are aggregated in wide form - one sum and count per slot - in a single hash
aggregate, which combines rows map-side before the shuffle: each map task
sends one partial row per segment-day, however hot the segment is.  Rows
are never exploded 48-fold.  Segment profiles without flags are summed from
the packed items themselves (:func:`segment_profiles_of_items`), so that no
profile is turned into Spark rows first.  The dominant quality flag needs a string
minimum, which Spark cannot keep in a hash-aggregate buffer; it is encoded
as a rank-prefixed string only for the variants that report flags.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridledger.functions import codec
from gridledger.functions.codec import SLOTS, decimal_sum
from gridledger.operators import reads
from gridledger.operators import registers as regs

SEGMENT_KEY = ("jurisdiction_name", "res_bus", "stream_type", "interval_date")
TNI_KEY = ("jurisdiction_name", "tni_name", "res_bus", "stream_type", "interval_date")
EXCLUDED_CLASSES = ("GENERATR", "EPROFILE")
SEGMENT_CHANNEL_LETTERS = ("E", "B")

# Flag preference when estimates are included: estimate, substitute, actual.
RANK_INCLUDING = {"E": 1, "S": 2, "A": 3}
# Flag preference when estimates are excluded: substitute, actual, final.
RANK_EXCLUDING = {"S": 1, "A": 2, "F": 3}


def site_attributes(utilities: DataFrame) -> DataFrame:
    """Jurisdiction and residential/business class of each site."""
    return utilities.select("identifier", "jurisdiction_name",
                            regs.res_bus(F.col("cust_class_code")).alias("res_bus"))


def auto_exclusions(profiles: DataFrame, utilities: DataFrame, utility_details: DataFrame,
                    window) -> DataFrame:
    """Distinct (site, classification) where a profile day lies in a generator or embedded-profile period.

    Profiles are first reduced to distinct site-days (combined map-side), so
    the range join sees at most one row per site and day.
    """
    days = profiles.select("identifier", "interval_date").distinct()
    periods = (utility_details.filter(F.col("utility_classification").isin(*EXCLUDED_CLASSES))
               .join(utilities.select(F.col("id").alias("utility_id"), "identifier"), "utility_id")
               .select("identifier", "utility_classification", "start_date",
                       F.coalesce("end_date", F.lit(window.now_date)).alias("_end")))
    return (days.join(periods, "identifier")
            .filter(F.col("interval_date").between(F.col("start_date"), F.col("_end")))
            .select("identifier", F.col("utility_classification").alias("exclusion_reason"))
            .distinct())


def excludable_sites(utilities: DataFrame, utility_details: DataFrame) -> DataFrame:
    """Identifiers of the sites with a generator or embedded-profile period: no other site can be excluded."""
    periods = utility_details.filter(F.col("utility_classification").isin(*EXCLUDED_CLASSES))
    return utilities.join(periods, utilities["id"] == periods["utility_id"], "left_semi").select("identifier")


def segment_inputs(profiles: DataFrame, exclusions: DataFrame, window) -> DataFrame:
    """Profiles of the window on consumption or solar channels, excluded sites removed.

    An empty suffix passes the channel test; one matching day excludes a site
    for the whole run.
    """
    first = F.substr(F.col("nmi_suffix"), F.lit(1), F.lit(1))
    return (profiles
            .filter((F.col("interval_date") >= F.lit(window.start_inclusive))
                    & (F.col("interval_date") < F.lit(window.end_exclusive))
                    & (first.isin(*SEGMENT_CHANNEL_LETTERS) | (F.col("nmi_suffix") == "")))
            .join(exclusions.select("identifier"), "identifier", "left_anti"))


def tag_segments(profiles: DataFrame, utilities: DataFrame, registers: DataFrame,
                 tni: DataFrame | None = None) -> DataFrame:
    """Add jurisdiction, class, stream type and optionally the site's network node.

    The join to site master data is on the site id; a site holding a large
    share of the profiles makes one skewed partition, which adaptive execution
    splits (skew join) or avoids by broadcasting the master side when small.
    """
    streams = regs.site_suffix_streams(registers, utilities).withColumnRenamed("suffix_id", "nmi_suffix")
    out = (profiles.join(site_attributes(utilities), "identifier")
           .join(streams, ["identifier", "nmi_suffix"], "left")
           .withColumn("stream_type", regs.profile_stream_type(F.col("nmi_suffix"), F.col("stream_mapping"))))
    if tni is not None:
        out = (out.join(tni.select("identifier", F.col("tni").alias("_tni")), "identifier", "left")
               .withColumn("tni_name", F.coalesce("_tni", F.lit(""))).drop("_tni"))
    return out


def listing_tni(listing: DataFrame) -> DataFrame:
    """The network node of each listed site."""
    return listing.groupBy("identifier").agg(F.max("tni").alias("tni"))


def segment_keys(tagged: DataFrame, window) -> DataFrame:
    """Distinct segment-days of the window, before channel and exclusion filters."""
    return (tagged.filter((F.col("interval_date") >= F.lit(window.start_inclusive))
                          & (F.col("interval_date") < F.lit(window.end_exclusive)))
            .select(*TNI_KEY).distinct())


def _rank_prefixed(flag, ranks: dict[str, int]):
    first = F.substr(flag, F.lit(1), F.lit(1))
    rank = F.lit("4")
    for letter, r in sorted(ranks.items(), key=lambda kv: -kv[1]):
        rank = F.when(first == letter, F.lit(str(r))).otherwise(rank)
    return F.when(flag.isNotNull(), F.concat(rank, flag))


def segment_profiles(tagged: DataFrame, keys=SEGMENT_KEY, measure: str = "avg",
                     include_estimates: bool = False, with_quality: bool = False) -> DataFrame:
    """Aggregate tagged profiles per segment-day and slot.

    ``measure`` is ``avg`` (rounded half-up to 6 places) or ``sum`` (exact).
    Excluding estimates, a slot whose flag starts with ``E`` contributes 0 to
    the value; for the average it stays in the denominator.  ``slot_counts``
    counts the values that contribute (non-estimates when excluding).  A null
    flag is not an estimate.  ``slot_qualities`` is the flag with the lowest
    (rank of first letter, flag).
    """
    aggs = []
    for i in range(SLOTS):
        v = F.col("slot_values")[i]
        q = F.col("slot_qualities")[i]
        est = F.coalesce(F.startswith(q, F.lit("E")), F.lit(False))
        contributing = v if include_estimates else F.when(~est, v)
        aggs.append(F.sum(v if include_estimates else F.when(est, F.lit(0)).otherwise(v)).alias(f"s{i}"))
        aggs.append(F.count(v).alias(f"n{i}"))
        if not include_estimates:
            aggs.append(F.count(contributing).alias(f"c{i}"))
        if with_quality:
            ranks = RANK_INCLUDING if include_estimates else RANK_EXCLUDING
            aggs.append(F.min(_rank_prefixed(q, ranks)).alias(f"q{i}"))
    return _averaged(tagged.groupBy(*keys).agg(*aggs), keys, measure, include_estimates, with_quality)


def _averaged(g: DataFrame, keys, measure: str, include_estimates: bool, with_quality: bool) -> DataFrame:
    """Segment profiles from each segment-day's sums ``s0``.., value counts ``n0``.., counts without estimates ``c0``.. and flags ``q0``.."""
    def value(i):
        s, n = F.col(f"s{i}"), F.col(f"n{i}")
        if measure == "avg":
            return F.round(s / n.cast("decimal(20,0)"), 6).cast(T.DecimalType(20, 6))
        if include_estimates:
            return s.cast(T.DecimalType(38, 8))
        return F.coalesce(s, F.lit(0)).cast(T.DecimalType(38, 8))

    counts = [F.col(f"n{i}") if include_estimates else F.col(f"c{i}") for i in range(SLOTS)]
    cols = [*keys, F.array(*[value(i) for i in range(SLOTS)]).alias("slot_values"),
            F.array(*counts).alias("slot_counts")]
    if with_quality:
        cols.append(F.array(*[F.substr(F.col(f"q{i}"), F.lit(2), F.lit(1 << 20)) for i in range(SLOTS)])
                    .alias("slot_qualities"))
    return g.select(*cols)


def run_summer():
    """The function that adds up rows of whole numbers per run of equal keys, across batches.

    It takes and gives pairs of key columns and a matrix.  Only the last run of a
    batch is held back, so memory does not grow with a run's length.

    The function is built in a closure so that executors receive it by value and
    need only numpy and pyarrow.
    """
    def add(batches):
        held = None
        for keys, rows in batches:
            if held:
                keys, rows = [pa.concat_arrays(pair) for pair in zip(held[0], keys)], np.concatenate([held[1], rows])
            if not len(rows):
                continue
            first = np.arange(len(rows)) == 0
            for key in keys:
                first[1:] |= np.diff(key.dictionary_encode("encode").indices.to_numpy()) != 0
            starts = np.flatnonzero(first)
            keys, rows = [key.take(pa.array(starts)) for key in keys], np.add.reduceat(rows, starts, axis=0)
            held = [key.slice(len(starts) - 1) for key in keys], rows[-1:]
            yield [key.slice(0, len(starts) - 1) for key in keys], rows[:-1]
        if held:
            yield held

    return add


def profile_summer(include_estimates: bool):
    """The Arrow function that decodes meter-data items, sorted by segment-day, and sums their profiles per segment-day.

    Batches hold the segment-day's columns and the arguments of
    :func:`gridledger.functions.codec.item_decoder`.  An item counts if it is a profile:
    its flags are complete, and its slots and their total fit ``decimal(20,8)``.

    ``sums`` holds the number of profiles, then three numbers for each slot: two parts of
    the sum in units of ``10**-8``, ``high * 2**32 + low``, which 64 bits hold for any number
    of profiles that a run can have, and the number of values that contribute.
    """
    slots, decode, half = SLOTS, codec.item_decoder(half_hours=True), (1 << 32) - 1
    add, sums_batch = run_summer(), batch_maker()
    most_high, most_low = divmod(10 ** 20, 1 << 32)

    def fits(high, low):
        return (high < most_high) | ((high == most_high) & (low < most_low))

    def profiles(batch: pa.RecordBatch) -> tuple[list[pa.Array], np.ndarray]:
        items = decode(*batch.columns[-7:])
        decoded = pc.and_(items.field("complete"), items.field("values").is_valid())
        items, keys = items.filter(decoded), [key.filter(decoded) for key in batch.columns[:-7]]
        values = pc.round(items.field("values").flatten(), 8, "half_towards_infinity").cast(pa.decimal128(38, 8))
        words = np.frombuffer(values.buffers()[1], np.int64).reshape(-1, 2)[values.offset:values.offset + len(values)]
        low = (words[:, 0] & half).reshape(-1, slots)
        high = (words[:, 0] >> 32 & half | words[:, 1] << 32).reshape(-1, slots)
        whole = (fits(high, low) & values.is_valid().to_numpy(False).reshape(-1, slots)).all(axis=1)
        total = low.sum(axis=1)
        whole &= fits(np.where(whole[:, None], high, 0).sum(axis=1) + (total >> 32), total & half)
        counted = np.ones(low.shape, np.int64)
        if not include_estimates:
            counted -= pc.starts_with(items.field("flags").flatten(), "E").fill_null(False).to_numpy(False).reshape(-1, slots)
        rows = np.concatenate([np.ones((len(low), 1), np.int64), high * counted, low * counted, counted], axis=1)
        return [key.filter(pa.array(whole)) for key in keys], rows[whole]

    def sums(batches):
        for keys, rows in add(map(profiles, batches)):
            yield sums_batch(keys, rows)

    return sums


def batch_maker():
    """The function that makes a record batch of key columns and a matrix, whose rows become the lists ``sums``."""
    def batch(keys, rows):
        ends = pa.array(np.arange(len(rows) + 1) * rows.shape[1], pa.int32())
        columns = [*keys, pa.ListArray.from_arrays(ends, pa.array(rows.ravel()))]
        return pa.RecordBatch.from_arrays(columns, names=[*map(str, range(len(keys))), "sums"])

    return batch


def sums_merger():
    """The Arrow function that adds up the ``sums`` of equal segment-days, sorted by segment-day."""
    add, sums_batch = run_summer(), batch_maker()

    def merge(batches):
        parts = ((batch.columns[:-1], batch.columns[-1].flatten().to_numpy().reshape(len(batch), -1)) for batch in batches if len(batch))
        for keys, rows in add(parts):
            yield sums_batch(keys, rows)

    return merge


def segment_profiles_of_items(tagged: DataFrame, keys=SEGMENT_KEY, measure: str = "avg", include_estimates: bool = False) -> DataFrame:
    """What :func:`segment_profiles` gives for the profiles of tagged items that are not decoded yet.

    Each task sorts its items by segment-day and sends one row for each segment-day,
    however many items that has; these rows are then merged.
    """
    d = reads.with_layout(tagged)
    d = d.filter(codec.resample_ok(F.col("interval_count")) & F.col("_scale").isNotNull() & F.col("_width").isNotNull())
    d = d.sortWithinPartitions(*keys).select(*keys, "data", "interval_count", "_width", "_scale",
                                            *codec.quality_ranges(*[F.col(c) for c in ("qm", "si", "ei")]))
    returns = T.StructType([*[d.schema[c] for c in keys], T.StructField("sums", T.ArrayType(T.LongType()))])
    parts = d.mapInArrow(profile_summer(include_estimates), returns)
    sums = parts.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(sums_merger(), returns)

    def part(k, i):
        return F.col("sums")[1 + k * SLOTS + i]

    def total(i):
        units = part(0, i).cast("decimal(26,0)") * F.lit(1 << 32).cast("decimal(10,0)") + part(1, i)
        return (units.cast("decimal(29,0)") * F.lit("0.00000001").cast("decimal(8,8)")).cast("decimal(30,8)")

    g = sums.select(*keys, *[c for i in range(SLOTS) for c in (total(i).alias(f"s{i}"), F.col("sums")[0].alias(f"n{i}"),
                                                               part(2, i).alias(f"c{i}"))])
    return _averaged(g, keys, measure, include_estimates, with_quality=False)


def segment_identifier(with_tni: bool = False):
    """Non-date segment keys joined by ``|``; an empty network node is left out."""
    base = [F.col("jurisdiction_name"), F.col("res_bus"), F.col("stream_type")]
    if not with_tni:
        return F.concat_ws("|", *base)
    return F.when(F.col("tni_name") == "", F.concat_ws("|", *base)).otherwise(
        F.concat_ws("|", F.col("jurisdiction_name"), F.col("tni_name"), F.col("res_bus"), F.col("stream_type")))


def distinct_sites(tagged: DataFrame, keys=SEGMENT_KEY, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct sites per segment-day (HyperLogLog++, mergeable map-side)."""
    return tagged.groupBy(*keys).agg(F.approx_count_distinct("identifier", rsd).cast("double").alias("sites"))


def profile_rows(segments: DataFrame) -> DataFrame:
    """One row per segment-day and slot with the slot's start time."""
    z = F.arrays_zip(F.col("slot_values").alias("value"), F.col("slot_counts").alias("count"))
    return (segments.select("segment_identifier", "interval_date", F.posexplode(z).alias("pos", "p"))
            .select("segment_identifier", "interval_date", (F.col("pos") + 1).alias("slot"),
                    (F.col("interval_date").cast("timestamp")
                     + F.make_dt_interval(mins=F.col("pos") * 30)).alias("slot_start"),
                    F.col("p.value").alias("value"), F.col("p.count").alias("count")))


def profile_summary(segments: DataFrame) -> DataFrame:
    """Per segment and month: days present, total of all slots and peak slot."""
    day_total = decimal_sum(F.filter("slot_values", lambda x: x.isNotNull()), 6)
    return (segments.groupBy("segment_identifier", F.date_format("interval_date", "yyyyMM").alias("month"))
            .agg(F.count(F.lit(1)).alias("days"), F.sum(day_total).cast("decimal(38,6)").alias("total"),
                 F.max(F.array_max("slot_values")).alias("peak")))


def estimate_backtest(tagged: DataFrame, segments: DataFrame) -> DataFrame:
    """Per segment and month, metered totals against those that scaled segment profiles would have estimated.

    Only site-days without an estimated slot count.  A site channel's scalar is its
    usage over the segment's on the same days of the previous month, 1 where that
    is missing or not positive.
    """
    known = tagged.filter(~F.exists("slot_qualities", lambda q: F.coalesce(F.startswith(q, F.lit("E")), F.lit(False))))
    totals = segments.select(*[F.col(c).alias(f"_{c}") for c in SEGMENT_KEY],
                             decimal_sum(F.col("slot_values"), 6).cast("double").alias("segment_total"))
    same_day = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in SEGMENT_KEY]
    days = (known.select(*SEGMENT_KEY, "identifier", "nmi_suffix", decimal_sum(F.col("slot_values"), 8).cast("double").alias("actual"))
            .join(totals, same_day)
            .withColumn("_month", F.year("interval_date") * 12 + F.month("interval_date")))
    # At most one row a day of one site channel in each window.
    previous = (Window.partitionBy(*SEGMENT_KEY[:3], "identifier", "nmi_suffix").orderBy("_month").rangeBetween(-1, -1))
    ratio = F.try_divide(F.sum("actual").over(previous), F.sum("segment_total").over(previous))
    scaled = (days.withColumn("_ratio", ratio)
              .withColumn("estimate", F.when(F.col("_ratio") > 0, F.col("_ratio")).otherwise(1.0) * F.col("segment_total")))
    return (scaled.groupBy(*SEGMENT_KEY[:3], F.date_format("interval_date", "yyyyMM").alias("year_mnth"))
            .agg(F.count(F.lit(1)).alias("site_days"), F.sum("actual").alias("actual_total"),
                 F.sum("estimate").alias("estimate_total"),
                 F.avg(F.abs(F.col("estimate") - F.col("actual"))).alias("mean_abs_error")))
