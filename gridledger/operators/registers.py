"""Register master data: which registers a run profiles and how their streams are classed.

All inputs here are master tables with one or a few rows per site, so they
are small next to the meter data.  Joins between them are left to adaptive
execution, which broadcasts whichever side turns out to be small at run
time and otherwise keeps a sort-merge join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridledger.functions.codec import IMPORT_LETTERS

PROFILE_REGISTER_COLUMNS = ("identifier", "res_bus", "jurisdiction_name", "tni", "suffix_id",
                            "stream_mapping", "direction_indicator", "stream_class")


def active_registers(registers: DataFrame, details: DataFrame, window) -> DataFrame:
    """Registers with a current (``C``) status period overlapping the window.

    An open period ends at ``now``.
    """
    current = details.filter(
        (F.col("status") == "C")
        & (F.col("start_date") < F.lit(window.end_exclusive))
        & (F.coalesce(F.col("end_date"), F.lit(window.now_date)) >= F.lit(window.start_inclusive)))
    return registers.join(current.select(F.col("meter_register_id").alias("id")), "id", "left_semi")


def interval_meters(registers: DataFrame, utilities: DataFrame) -> DataFrame:
    """Electricity registers on interval meters (``COMMS*``, ``MR*``) of 10-byte site ids."""
    sites = utilities.filter((F.col("service_type") == "ELECTRICITY")
                             & (F.octet_length("identifier") == 10))
    return (registers
            .filter(F.col("meter_installation_type").startswith("COMMS")
                    | F.col("meter_installation_type").startswith("MR"))
            .join(sites.select(F.col("id").alias("utility_id"), "identifier"), "utility_id"))


def stream_class(controlled_load, suffix, direction):
    """``CONTROL`` for controlled load, ``SOLAR`` for import channels, else ``PRIMARY``."""
    first = F.substr(suffix, F.lit(1), F.lit(1))
    return (F.when(controlled_load == "YES", "CONTROL")
            .when(first.isin(*IMPORT_LETTERS) | (first.isin("N", "X") & (direction == "I")), "SOLAR")
            .otherwise("PRIMARY"))


def res_bus(cust_class_code):
    """First three letters of the customer class, residential when unknown."""
    return F.substr(F.coalesce(cust_class_code, F.lit("RESIDENTIAL")), F.lit(1), F.lit(3))


def classify_registers(registers: DataFrame, utilities: DataFrame) -> DataFrame:
    u = utilities.select(F.col("id").alias("utility_id"), "identifier", "cust_class_code",
                         "jurisdiction_name")
    return (registers.join(u, "utility_id")
            .withColumn("stream_class", stream_class(F.col("controlled_load"), F.col("suffix_id"),
                                                     F.col("direction_indicator")))
            .withColumn("res_bus", res_bus(F.col("cust_class_code"))))


def site_tni(utilities: DataFrame, utility_details: DataFrame) -> DataFrame:
    """Per site, the greatest network-node name among its active details, ``''`` when none."""
    active = (utility_details.filter(F.col("utility_status") == "A")
              .groupBy("utility_id").agg(F.max("utility_tni_name").alias("_tni")))
    return (utilities.select(F.col("id").alias("utility_id"), "identifier")
            .join(active, "utility_id", "left")
            .select("utility_id", "identifier", F.coalesce("_tni", F.lit("")).alias("tni")))


def profile_registers(registers: DataFrame, details: DataFrame, utilities: DataFrame,
                      utility_details: DataFrame, window) -> DataFrame:
    """The register listing of a profile run: active interval registers, classified, per site and suffix."""
    regs = active_registers(registers, details, window)
    regs = interval_meters(regs, utilities).select("id")
    classified = classify_registers(registers.join(regs, "id", "left_semi"), utilities)
    tni = site_tni(utilities, utility_details).select("utility_id", "tni")
    return (classified.join(tni, "utility_id", "left")
            .select(*PROFILE_REGISTER_COLUMNS).distinct())


def site_streams(listing: DataFrame) -> DataFrame:
    """One row per listed site with its suffix-to-stream map.

    Rows are ordered by site, suffix and then the remaining columns; a
    repeated suffix takes the mapping of its last row and the site attributes
    come from the first row.
    """
    rest = ["res_bus", "jurisdiction_name", "tni", "stream_mapping", "direction_indicator",
            "stream_class"]
    order = F.struct(*[F.col(c) for c in ["suffix_id", *rest]])
    per_suffix = (listing.groupBy("identifier", "suffix_id")
                  .agg(F.max_by(F.col("stream_mapping"), F.struct(*[F.col(c) for c in rest])).alias("m"),
                       F.min_by(F.struct("res_bus", "jurisdiction_name", "tni"), order).alias("a"),
                       F.min(order).alias("o")))
    return (per_suffix.groupBy("identifier")
            .agg(F.map_from_entries(F.collect_list(F.struct("suffix_id", "m"))).alias("stream_map"),
                 F.min_by(F.col("a"), F.col("o")).alias("a"))
            .select("identifier", "a.res_bus", "a.jurisdiction_name", "a.tni", "stream_map"))


def first_sites(listing: DataFrame, limit: int = 25) -> DataFrame:
    """Every listing row of the ``limit`` smallest site identifiers (a trial run).

    The top-k keeps at most ``limit`` identifiers, so broadcasting them is bounded.
    """
    first = listing.select("identifier").distinct().orderBy("identifier").limit(limit)
    return listing.join(F.broadcast(first), "identifier", "left_semi")


def config_has_one_primary(cfg):
    """True when the channel configuration, in 2-character pieces, has exactly one ``E`` piece."""
    pieces = F.transform(F.sequence(F.lit(0), F.greatest(F.ceil(F.length(cfg) / 2).cast("int") - 1, F.lit(0))),
                         lambda i: F.substr(cfg, i * 2 + 1, F.lit(2)))
    return F.size(F.filter(pieces, lambda p: F.startswith(p, F.lit("E")))) == 1


def resolve_stream_type(suffix, stream_map, cfg):
    """Mapped type of the channel if non-empty; else ``SOLAR`` for import channels;
    else ``PRIMARY`` when the configuration holds exactly one consumption channel."""
    mapped = F.try_element_at(stream_map, suffix)
    first = F.substr(suffix, F.lit(1), F.lit(1))
    return (F.when(mapped.isNotNull() & (mapped != ""), mapped)
            .when(first.isin(*IMPORT_LETTERS), "SOLAR")
            .when(F.coalesce(config_has_one_primary(cfg), F.lit(False)), "PRIMARY")
            .otherwise("UNKNOWN"))


def site_suffix_streams(registers: DataFrame, utilities: DataFrame) -> DataFrame:
    """Per site and suffix, the non-empty stream mapping of its registers (greatest when several)."""
    u = utilities.select(F.col("id").alias("utility_id"), "identifier")
    return (registers.filter(F.col("stream_mapping").isNotNull() & (F.col("stream_mapping") != ""))
            .join(u, "utility_id")
            .groupBy("identifier", "suffix_id").agg(F.max("stream_mapping").alias("stream_mapping")))


def profile_stream_type(suffix, mapping):
    """Stream type of a profile: its site's mapping, else ``SOLAR`` for import channels, else ``UNKNOWN``."""
    first = F.substr(suffix, F.lit(1), F.lit(1))
    return (F.when(mapping.isNotNull(), mapping)
            .when(first.isin(*IMPORT_LETTERS), "SOLAR")
            .otherwise("UNKNOWN"))


def latest_row(df: DataFrame, keys, order) -> DataFrame:
    """The first row per key in ``order`` (a helper for small master tables)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")
