"""Meter-data items: validity, version selection and decoding.

The profile run reads every version a data provider sent for a site,
channel and day, keeps the valid ones, picks one winner per key and only
then decodes it.  Decoding winners only keeps the expensive array work
proportional to the number of site-days, not the number of versions.

Scale notes.  The version key is (site, channel, day), so even a site that
holds a large share of all items spreads over one key per channel and day;
no single key is hot.  The winner is chosen with ``row_number`` over a
window partitioned by that key: one shuffle of the valid items, after which
the decoding and every later per-item step are narrow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridledger.functions import codec

VERSION_KEY = ("ident", "sufx", "idate")
EXCLUDED_PARTY = "CORE"


def valid_reads(raw: DataFrame, excluded_party: str = EXCLUDED_PARTY) -> DataFrame:
    """Items in NEM12 format that name a site and neither come from nor go to the excluded party.

    A missing party passes; codes are compared exactly as stored.
    """
    return raw.filter(
        (F.col("ver") == "NEM12") & F.col("ident").isNotNull()
        & ~F.coalesce(F.col("from_party") == excluded_party, F.lit(False))
        & ~F.coalesce(F.col("to_party") == excluded_party, F.lit(False)))


def in_window(raw: DataFrame, window) -> DataFrame:
    """Items whose day key lies in the run window (``yyyyMMdd`` strings order like dates)."""
    return raw.filter((F.col("idate") >= window.start_key) & (F.col("idate") < window.end_key))


def version_order() -> list:
    """Newest update stamp, then newest file stamp (as strings), actual store first, lowest id."""
    return [F.col("updt").desc(), F.col("fdte").desc(), F.col("source_rank").asc(),
            F.col("read_id").asc()]


def latest_reads(valid: DataFrame) -> DataFrame:
    """One winning version per (site, channel, day) among valid items.

    A newer estimate beats an older actual; the store rank only breaks ties.
    """
    w = Window.partitionBy(*VERSION_KEY).orderBy(*version_order())
    return valid.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def items_of(items: DataFrame, sites: DataFrame, condition) -> DataFrame:
    """Items for which ``condition`` finds a row of ``sites``, spread by version key.

    The join deals items out by site.  Choosing winners would keep them so, all
    items of a large site in one task, if they were not spread anew.
    """
    return items.join(sites, condition, "left_semi").repartition(*VERSION_KEY)


def restated_winners(valid: DataFrame, received_before: str) -> DataFrame:
    """Winning versions that differ between all items and those with an update stamp below ``received_before``.

    ``superseded`` marks the winner among the earlier items.  A version that wins
    both times is left out, so only restated site-days are decoded.
    """
    early = F.coalesce(F.col("updt") < received_before, F.lit(False))
    latest = Window.partitionBy(*VERSION_KEY).orderBy(*version_order())
    latest_early = Window.partitionBy(*VERSION_KEY, "_early").orderBy(*version_order())
    ranked = (valid.withColumn("_early", early)
              .withColumn("_now", F.row_number().over(latest) == 1)
              .withColumn("superseded", F.col("_early") & (F.row_number().over(latest_early) == 1)))
    return ranked.filter(F.col("_now") != F.col("superseded")).drop("_early", "_now")


def union_read_sources(actual: DataFrame, estimated: DataFrame) -> DataFrame:
    """Union all of the actual and the estimated store, tagging each item with its store rank."""
    return (actual.withColumn("source_rank", F.lit(0))
            .unionByName(estimated.withColumn("source_rank", F.lit(1))))


def split_stores(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The actual (rank 0) and estimated (rank 1) stores of a combined item table."""
    return (raw.filter(F.col("source_rank") == 0).drop("source_rank"),
            raw.filter(F.col("source_rank") == 1).drop("source_rank"))


def read_versions(valid: DataFrame) -> DataFrame:
    """Versions per (site, channel, day), distinct payloads and the lag of the winning update.

    ``winner_lag_days`` is measured from the day to the date part of the
    greatest update stamp.  All aggregates are partial, so the shuffle carries
    one row per key and map task (the payload hashes only for the distinct count).
    """
    payload = F.coalesce(F.sha2(F.col("data"), 256), F.lit("<null>"))
    return (valid.groupBy(*VERSION_KEY)
            .agg(F.count(F.lit(1)).alias("versions"),
                 F.count_distinct(payload).alias("distinct_payloads"),
                 F.max("updt").alias("_updt"))
            .select(*VERSION_KEY, "versions", "distinct_payloads",
                    F.datediff(F.try_to_timestamp(F.substr("_updt", F.lit(1), F.lit(8)), F.lit("yyyyMMdd")),
                               F.try_to_timestamp(F.col("idate"), F.lit("yyyyMMdd"))).alias("winner_lag_days")))


def channel_config(valid: DataFrame) -> DataFrame:
    """Per (site, day): the distinct channels, sorted and concatenated."""
    return (valid.filter(F.col("sufx").isNotNull())
            .groupBy("ident", "idate")
            .agg(F.array_join(F.array_sort(F.collect_set("sufx")), "").alias("config")))


def derive_direction(raw: DataFrame) -> DataFrame:
    return raw.select("read_id", codec.direction(F.col("di"), F.col("sufx")).alias("direction"))


def materialize(df: DataFrame, *cols: str) -> DataFrame:
    """Keep computed columns from being re-inlined into the expressions that use them.

    The columns are passed through a one-row generator, which Catalyst does
    not collapse into later projections; each expensive array is therefore
    evaluated once per row however many later expressions read it.
    """
    keep = [c for c in df.columns if c not in cols]
    packed = F.array(F.struct(*[F.col(c) for c in cols]))
    return df.select(*keep, F.inline(packed))


def with_layout(items: DataFrame) -> DataFrame:
    """Add how each item's data is packed: ``interval_count``, ``_width`` and ``_scale``, null where invalid."""
    d = (items
         .withColumn("interval_count", codec.interval_count(F.col("ilen")))
         .withColumn("_scale", codec.decimal_scale(F.col("ps"))))
    return d.withColumn("_width", codec.byte_width(F.col("data"), F.col("interval_count")))


def with_decoded(items: DataFrame, half_hours: bool = False) -> DataFrame:
    """Add the decoding columns of each item.

    Besides those of :func:`with_layout`, ``values``, ``flags`` and ``complete`` come from
    :func:`gridledger.functions.codec.item_decoder`.
    Catalyst does not merge the generator into later projections and filters, so
    each item is decoded once however many expressions read the result.
    """
    d = with_layout(items)
    item = codec.decode_item(*[F.col(c) for c in ("data", "interval_count", "_width", "_scale", "qm", "si", "ei")], half_hours)
    return d.select("*", F.inline(F.array(item)))


def decode_intervals(raw: DataFrame) -> DataFrame:
    d = with_decoded(raw)
    return d.select("read_id", "interval_count", "values",
                    F.col("values").isNotNull().alias("ok"))


def expand_qualities(raw: DataFrame) -> DataFrame:
    d = with_decoded(raw)
    return d.select("read_id", "flags", "complete")


def reject_reason():
    """First reason a decoded item cannot become a profile, null when it can."""
    return (F.when(~codec.resample_ok(F.col("interval_count")), "bad_interval_length")
            .when(F.col("_scale").isNull(), "bad_scale")
            .when(F.col("_width").isNull(), "bad_payload")
            .when(~F.col("complete"), "bad_quality"))


def with_slots(items: DataFrame) -> DataFrame:
    """Decode each item onto 48 slots and tag it with its reject reason.

    Adds ``slot_values`` (decimal(38,10)) and ``slot_qualities``, non-null
    exactly when ``reject_reason`` is null.
    """
    d = with_decoded(items, half_hours=True).withColumn("reject_reason", reject_reason())
    good = F.col("reject_reason").isNull()
    return (d.withColumn("slot_values", F.when(good, F.col("values"))).withColumn("slot_qualities", F.when(good, F.col("flags")))
            .drop("values", "flags", "complete"))


def resample_to_half_hours(raw: DataFrame) -> DataFrame:
    d = with_slots(raw)
    return d.filter(F.col("reject_reason").isNull()).select("read_id", "slot_values", "slot_qualities")


QUALITY_FAMILIES = (("estimate", "E"), ("actual", "A"), ("substitute", "S"), ("final", "F"))


def flagged(pairs, letter: str):
    """The pairs whose flag ``q`` starts with a letter.

    The letter is no argument of the lambda: a second one would be the position in the array.
    """
    return F.filter(pairs, lambda p: F.startswith(p["q"], F.lit(letter)))


def quality_totals_cols(values: str = "slot_values", flags: str = "slot_qualities") -> list:
    """Day total and count overall and per flag family (first letter, case-sensitive)."""
    pairs = F.arrays_zip(F.col(values).alias("v"), F.col(flags).alias("q"))
    cols = [codec.decimal_sum(F.col(values), 10).cast(codec.DEC).alias("total_interval_value"),
            F.size(F.col(values)).alias("total_interval_count")]
    for name, letter in QUALITY_FAMILIES:
        fam = flagged(pairs, letter)
        cols.append(codec.decimal_sum(fam, 10, "v").cast(codec.DEC).alias(f"total_{name}_value"))
        cols.append(F.size(fam).alias(f"total_{name}_count"))
    return cols


def quality_totals(winners: DataFrame) -> DataFrame:
    d = with_slots(winners).filter(F.col("reject_reason").isNull())
    return d.select("ident", "sufx", "idate", *quality_totals_cols())


def to_kwh(value, uom, scale: int = 10):
    """Multiply by 0.001 when the unit is exactly ``WH``; any other unit is kept.

    The product is exact: a value of scale ``s`` becomes scale ``s + 3``.
    """
    v = value.cast(f"decimal({38 - 4},{scale})")
    kwh = v * F.lit(0.001).cast("decimal(3,3)")
    return F.when(uom == "WH", kwh).otherwise(v).cast(f"decimal(38,{scale + 3})")
