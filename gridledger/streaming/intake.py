"""Structured Streaming intake of work messages.

Deliveries are read as a stream.  A stateful operator keyed by (source, message id)
decides which ones are redeliveries; bodies are unpacked into entries, and entries
that cannot be processed are quarantined.  Files may arrive in any order: when a
late delivery changes an earlier decision, a correction follows, and the last
decision on a delivery counts.  The result equals that of the batch form.

Each micro-batch is written to folders named by its batch id, so a batch that is
replayed after a failure overwrites its own output: restarting from the checkpoint
neither repeats nor loses entries.

State per message is the time, id and decision of its deliveries of the last
``KEEP`` of event time; older ones are forgotten.  A delivery that comes later than
that is stored undecided, and its message is decided from the stored deliveries
when results are read.
"""

from __future__ import annotations

import os
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from gridledger.operators import messages as msg
from gridledger.session import work_folder
from gridledger.sources.tables import SCHEMAS

DELIVERY = SCHEMAS["site_messages"]
DECISION = T.StructType([*DELIVERY.fields, T.StructField("accepted", T.BooleanType())])
STATE = T.StructType([T.StructField("times", T.ArrayType(T.LongType())), T.StructField("ids", T.ArrayType(T.LongType())),
                      T.StructField("accepted", T.ArrayType(T.BooleanType()))])
DEDUPE_SECONDS = msg.DEDUPE_SECONDS
KEEP = 30 * 86400
ENTRY_COLUMNS = ("delivery_id", "entry_index", "run_type", "identifier", "start_inclusive", "end_exclusive", "attempts")

# Python workers receive the stateful function by value, so executors need
# only pandas and pyspark, not this package, on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _decider(keep: int):
    """The function that decides on the deliveries of one message and corrects earlier decisions.

    Nothing within the dedupe interval of a delivery is ever forgotten before the
    delivery itself is old, so decisions on recent deliveries are exact.
    """
    gap = DEDUPE_SECONDS * 1_000_000

    def decide(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        oldest = state.getCurrentWatermarkMs() * 1000 - keep * 1_000_000
        known = list(zip(*state.get)) if state.exists else []
        known = [d for d in known if d[0] >= oldest]
        if not state.hasTimedOut:
            rows = pd.concat(list(batches))
            times = rows["received_at"].astype("datetime64[us]").astype("int64")
            old = times < oldest + gap
            before = {i: accepted for _, i, accepted in known}
            deliveries = sorted([d[:2] for d in known] + list(zip(times[~old].tolist(), rows["delivery_id"][~old].tolist())))
            last, known = None, []
            for time, i in deliveries:
                accepted = last is None or time >= last + gap
                last = time if accepted else last
                known.append((time, i, accepted))
            now = {i: accepted for _, i, accepted in known}
            yield rows.assign(accepted=rows["delivery_id"].map(now).astype("boolean"))
            changed = [i for i, accepted in before.items() if now[i] != accepted]
            if changed:
                yield pd.DataFrame({"delivery_id": changed, "message_id": key[1], "event_source": key[0],
                                    "accepted": [now[i] for i in changed]}).reindex(columns=DECISION.names)
        if known:
            state.update(tuple(map(list, zip(*known))))
            state.setTimeoutDuration(keep * 1000)
        elif state.exists:
            state.remove()

    return decide


def decided_deliveries(stream: DataFrame, keep: int = KEEP) -> DataFrame:
    """Streaming form of :func:`gridledger.operators.messages.dedupe_messages`.

    Every delivery comes with ``accepted``, null if it came over ``keep`` seconds late.
    A correction repeats the id with the new value, without receive time and body.
    The watermark only tells what is old: no delivery is dropped.
    """
    return (stream.withWatermark("received_at", "0 seconds").groupBy("event_source", "message_id")
            .applyInPandasWithState(_decider(keep), DECISION, STATE, "append", GroupStateTimeout.ProcessingTimeTimeout))


def _write_batch(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        (batch.select("event_source", "message_id", "received_at", "delivery_id", "accepted")
         .write.mode("overwrite").parquet(f"{out_dir}/decisions/batch_id={batch_id}"))
        deliveries = batch.filter(F.col("body").isNotNull()).drop("accepted")
        entries = msg.unpack_envelopes(deliveries).withColumn("cause", msg.reject_cause())
        (msg.entry_dates(entries.filter(F.col("cause").isNull())).select(*ENTRY_COLUMNS)
         .write.mode("overwrite").parquet(f"{out_dir}/entries/batch_id={batch_id}"))
        (msg.quarantine_rejects(deliveries).write.mode("overwrite").partitionBy("stage")
         .json(f"{out_dir}/quarantine/batch_id={batch_id}"))
        batch.unpersist()
    return write


def run_intake(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
               max_files_per_trigger: int | None = None, keep: int = KEEP) -> None:
    """Process every delivery available at ``source`` (a folder or a file glob) and stop (``availableNow``)."""
    reader = spark.readStream.schema(DELIVERY)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(source)
    # Old state is forgotten along with new deliveries; batches for that alone would never end.
    setting = "spark.sql.streaming.noDataMicroBatches.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        query = (decided_deliveries(stream, keep).writeStream
                 .foreachBatch(_write_batch(out_dir))
                 .option("checkpointLocation", checkpoint)
                 .trigger(availableNow=True)
                 .start())
    finally:
        spark.conf.set(setting, before)
    query.awaitTermination()


def accepted_ids(spark: SparkSession, out_dir: str) -> DataFrame:
    """``delivery_id`` of the deliveries that are no redeliveries, by the last decision on each."""
    decisions = spark.read.parquet(f"{out_dir}/decisions")
    key = ["event_source", "message_id"]
    undecided = decisions.filter("accepted is null").select(*key).distinct()
    last = (decisions.join(undecided, key, "left_anti").groupBy("delivery_id")
            .agg(F.max(F.struct("batch_id", F.col("received_at").isNull(), "accepted"))["accepted"].alias("accepted")))
    stored = decisions.filter("received_at is not null").join(undecided, key, "left_semi")
    return last.filter("accepted").select("delivery_id").union(msg.dedupe_messages(stored).select("delivery_id"))


def read_accepted(spark: SparkSession, out_dir: str) -> DataFrame:
    """Work entries of accepted deliveries."""
    return spark.read.parquet(f"{out_dir}/entries").drop("batch_id").join(accepted_ids(spark, out_dir), "delivery_id", "left_semi")


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """Entries of accepted deliveries that cannot be processed."""
    return spark.read.json(f"{out_dir}/quarantine").join(accepted_ids(spark, out_dir), "delivery_id", "left_semi")


def site_message_intake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted work entries of the message feed, processed as a stream with checkpoints."""
    work = work_folder(spark, "intake")
    # A glob, so that a single-file table is read as a file source.
    source = os.path.join(tables_dir.rstrip("/"), "site_messages.parque[t]")
    run_intake(spark, source, f"{work}/out", f"{work}/checkpoint")
    return read_accepted(spark, f"{work}/out")
