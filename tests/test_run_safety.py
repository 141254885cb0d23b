"""Runs that lose or change no data: large exports, late deliveries, extreme values and priced usage."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from gridledger.config import MONTHLY_RUN
from gridledger.operators import estimates, messages, reads
from gridledger.streaming import intake


@pytest.mark.parametrize("keep", [intake.KEEP, 600])
def test_deliveries_in_any_order_of_files_give_the_batch_result(spark, scratch_dir, keep):
    rng = random.Random(keep)
    start = dt.datetime(2024, 3, 15, 10)
    body = '{"run_type": "Utility", "identifier": "VAAA000001"}'  # made-up messages, some redelivered for minutes, over two hours
    rows = [(i, rng.choice("abcdefgh"), "queue", start + dt.timedelta(seconds=rng.choice([0, 900, 3600, 7000]) + 20 * rng.randint(0, 30)), 1, body)
            for i in range(240)]
    source = os.path.join(scratch_dir, "in")
    os.makedirs(source)
    for part in range(6):  # a restart from the checkpoint for each pair of files
        spark.createDataFrame(rows[part::6], intake.DELIVERY).coalesce(1).write.mode("append").parquet(source)
        if part % 2:
            intake.run_intake(spark, source, f"{scratch_dir}/out", f"{scratch_dir}/state", 1, keep)
    want = sorted(r.delivery_id for r in messages.dedupe_messages(spark.createDataFrame(rows, intake.DELIVERY)).collect())
    assert sorted(r.delivery_id for r in intake.accepted_ids(spark, f"{scratch_dir}/out").collect()) == want
    assert sorted(r.delivery_id for r in intake.read_accepted(spark, f"{scratch_dir}/out").collect()) == want
    undecided = spark.read.parquet(f"{scratch_dir}/out/decisions").filter("accepted is null").count()
    assert undecided > 0 if keep == 600 else undecided == 0


@pytest.mark.parametrize("intervals", [24, 48, 96])
def test_the_largest_values_do_not_stop_a_run(spark, intervals):
    row = (str(1440 // intervals), b"\xff" * 8 * intervals, "0,0", '["A"]', "[1]", f"[{intervals}]")
    items = spark.createDataFrame([row], "ilen string, data binary, ps string, qm string, si string, ei string")
    slots = reads.with_slots(items).first()["slot_values"]
    assert len(slots) == 48 and sum(slots) == intervals * (2**64 - 1)


def test_a_quarterly_read_is_spread_over_the_days_it_covers(spark):
    registers = spark.createDataFrame([(1, "BASIC"), (2, "COMMS4")], "id long, meter_installation_type string")
    reads = [(7, 1, None, dt.date(2023, 3, 31), 900.0), (7, 1, None, dt.date(2023, 6, 29), 900.0),
             (8, 2, None, dt.date(2023, 4, 1), 12.0), (8, 2, None, dt.date(2023, 4, 2), 8.0)]
    frame = spark.createDataFrame(reads, "account_id long, meter_register_id long, time_set_id long, read_date date, read_value double")
    frame = frame.withColumn("read_value", F.col("read_value").cast("decimal(20,8)"))
    found = {r["account_id"]: float(r["daily_usage"]) for r in
             estimates.daily_billed_usage(frame, registers, MONTHLY_RUN, first_days=90).collect()}
    assert found == {7: 10.0, 8: 10.0}
