"""Work-message intake: redelivery removal, envelope unpacking and quarantine.

Deliveries arrive on work queues; a message can be delivered again seconds
or minutes later.  A body is either one work entry or an envelope
``{"entries": [...], "db": {...}}`` whose entries inherit the envelope's
database context.  Entries that cannot be processed are quarantined with
their cause, by stage.

Batch and streaming share these definitions; the streaming form lives in
:mod:`gridledger.streaming.intake`.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEDUPE_SECONDS = 120
KNOWN_RUN_TYPES = ("Utility", "NEM12", "Validate", "SegmentJurisdiction")
MAX_ATTEMPTS = 10

DB = T.StructType([T.StructField("snapshot", T.StringType()), T.StructField("schema", T.StringType())])
ENTRY = T.StructType([
    T.StructField("run_type", T.StringType()), T.StructField("identifier", T.StringType()),
    T.StructField("run_date", T.StringType()), T.StructField("start_inclusive", T.StringType()),
    T.StructField("end_exclusive", T.StringType()), T.StructField("attempts", T.IntegerType()),
    T.StructField("result", T.StringType()), T.StructField("db", DB)])
ENVELOPE = T.StructType([*ENTRY.fields, T.StructField("entries", T.ArrayType(ENTRY))])


def accept_in_order(seconds: int = DEDUPE_SECONDS):
    """The per-partition pass that accepts deliveries arriving sorted by key, time and id.

    It reads Arrow batches of (event_source, message_id, received_us - the
    receive time in microseconds since the epoch, free of any time zone -
    delivery_id) and yields accepted delivery ids, carrying only the current
    key and its last accepted time from row to row and batch to batch, so a
    message delivered any number of times costs linear time and constant
    memory.  Built in a closure so that executors receive it by value.
    """
    gap = np.int64(seconds) * np.int64(1_000_000)

    def accept(batches):
        last_key, last_time = None, None
        for b in batches:
            sources = b["event_source"].to_numpy(dtype=object)
            messages = b["message_id"].to_numpy(dtype=object)
            times = b["received_us"].to_numpy(dtype=np.int64)
            ids = b["delivery_id"].to_numpy(dtype=np.int64)
            keep = np.zeros(len(b), dtype=bool)
            for i in range(len(b)):
                key = (sources[i], messages[i])
                if key != last_key:
                    last_key, last_time = key, None
                if last_time is None or times[i] >= last_time + gap:
                    last_time = times[i]
                    keep[i] = True
            yield pd.DataFrame({"delivery_id": ids[keep]})

    return accept


def dedupe_messages(feed: DataFrame, seconds: int = DEDUPE_SECONDS) -> DataFrame:
    """Accepted deliveries: a repeat of (source, message id) within ``seconds`` of the last accepted copy is dropped.

    Acceptance is a fold in time order per message.  Deliveries are
    hash-partitioned by (source, message id) and sorted within partitions
    (a spillable sort), then one pass per partition applies the fold
    (:func:`accept_in_order`).  No message's deliveries are ever gathered
    into one row or held in memory together, however often it is redelivered.
    """
    key = ["event_source", "message_id"]
    ordered = (feed.select(*key, F.unix_micros("received_at").alias("received_us"), "delivery_id")
               .repartition(*key)
               .sortWithinPartitions(*key, "received_us", "delivery_id"))
    accepted = ordered.mapInPandas(accept_in_order(seconds), "delivery_id long")
    return feed.join(accepted, "delivery_id", "left_semi")


def parse_body(feed: DataFrame) -> DataFrame:
    """Add ``is_object`` (the body is a JSON object) and the parsed ``envelope``."""
    return (feed.withColumn("is_object", F.coalesce(F.json_object_keys("body").isNotNull(), F.lit(False)))
            .withColumn("envelope", F.when(F.col("is_object"), F.from_json("body", ENVELOPE))))


def unpack_envelopes(feed: DataFrame) -> DataFrame:
    """One row per work entry; entries without ``db`` inherit the envelope's.

    A body with an ``entries`` list gives one row per element (``entry_index``
    from 0); any other JSON object is itself entry 0.  Bodies that are not JSON
    objects give no row.
    """
    d = parse_body(feed).filter("is_object")
    listed = F.col("envelope.entries").isNotNull()
    entries = F.when(listed, F.col("envelope.entries")).otherwise(F.array(_as_entry(F.col("envelope"))))
    d = d.select("delivery_id", "message_id", "event_source", "received_at", "body",
                 F.col("envelope.db").alias("_env_db"), F.posexplode(entries).alias("entry_index", "e"))
    return d.select(
        "delivery_id", "message_id", "event_source", "received_at", "body",
        F.col("entry_index").cast("int").alias("entry_index"),
        F.col("e.run_type").alias("run_type"), F.col("e.identifier").alias("identifier"),
        F.col("e.run_date").alias("run_date"),
        F.col("e.start_inclusive").alias("start_inclusive_text"),
        F.col("e.end_exclusive").alias("end_exclusive_text"),
        F.col("e.attempts").alias("attempts"), F.col("e.result").alias("result"),
        F.coalesce(F.col("e.db.snapshot"), F.col("_env_db.snapshot")).alias("db_snapshot"))


def _as_entry(envelope):
    return F.struct(*[envelope[f.name].alias(f.name) for f in ENTRY.fields])


def entry_dates(entries: DataFrame) -> DataFrame:
    """Typed window dates of each entry (null when missing, empty or malformed)."""
    def day(c):
        return F.to_date(F.try_to_timestamp(F.nullif(F.col(c), F.lit("")), F.lit("yyyy-MM-dd")))

    return (entries.withColumn("start_inclusive", day("start_inclusive_text"))
            .withColumn("end_exclusive", day("end_exclusive_text")))


def reject_cause(known_types=KNOWN_RUN_TYPES, max_attempts: int = MAX_ATTEMPTS):
    """First reason an entry cannot be processed, null when it can."""
    rt = F.col("run_type")
    return (F.when(rt.isNull() | ~rt.isin(*known_types), "unknown_type")
            .when(F.col("identifier").isNull(), "missing_field")
            .when(F.coalesce(F.col("result") == "FAIL", F.lit(False)), "failed")
            .when(F.coalesce(F.col("attempts") >= max_attempts, F.lit(False)), "attempt_limit"))


def quarantine_rejects(feed: DataFrame, known_types=KNOWN_RUN_TYPES,
                       max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Rejected bodies and entries with their cause and stage (the run type, ``''`` when missing)."""
    bad = (parse_body(feed).filter(~F.col("is_object"))
           .select("delivery_id", F.lit(None).cast("int").alias("entry_index"), F.lit("").alias("stage"),
                   F.lit("bad_body").alias("cause"), F.col("body").alias("payload"), "received_at"))
    entries = unpack_envelopes(feed).withColumn("cause", reject_cause(known_types, max_attempts))
    rejected = (entries.filter(F.col("cause").isNotNull())
                .select("delivery_id", "entry_index", F.coalesce("run_type", F.lit("")).alias("stage"),
                        "cause", F.col("body").alias("payload"), "received_at"))
    return bad.unionByName(rejected)


def accepted_entries(feed: DataFrame, known_types=KNOWN_RUN_TYPES, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Entries of accepted deliveries that pass every check, with typed dates."""
    entries = unpack_envelopes(dedupe_messages(feed)).withColumn("cause", reject_cause(known_types, max_attempts))
    return entry_dates(entries.filter(F.col("cause").isNull())).drop("cause")
