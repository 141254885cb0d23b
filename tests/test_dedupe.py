"""Redelivery removal over the whole message feed against a plain-Python fold."""

import datetime as dt

import pyarrow.parquet as pq
import pytest

from gridledger.plans import intake_run


def accepted_by_fold(tables, seconds=120):
    rows = pq.read_table(f"{tables}/site_messages.parquet",
                         columns=["event_source", "message_id", "received_at", "delivery_id"]).to_pylist()
    rows.sort(key=lambda r: (r["event_source"], r["message_id"], r["received_at"], r["delivery_id"]))
    out, last = set(), {}
    for r in rows:
        k = (r["event_source"], r["message_id"])
        if k not in last or r["received_at"] >= last[k] + dt.timedelta(seconds=seconds):
            last[k] = r["received_at"]
            out.add(r["delivery_id"])
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_dedupe_matches_the_sequential_fold(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    got = [r.delivery_id for r in intake_run.dedupe_messages(spark, tables).collect()]
    assert len(got) == len(set(got))
    assert set(got) == accepted_by_fold(tables)


def test_a_message_redelivered_many_times_spans_batches(spark):
    # Made-up feed: one message delivered every 50 seconds, 30,000 times, more
    # than one Arrow batch; every third delivery (150 s apart) is accepted.
    from gridledger.operators import messages as msg
    start = dt.datetime(2024, 3, 1)
    rows = [(i, "m-1", "queue", start + dt.timedelta(seconds=50 * i), 1, "{}") for i in range(30000)]
    feed = spark.createDataFrame(rows, "delivery_id long, message_id string, event_source string, "
                                       "received_at timestamp, receive_count int, body string")
    got = sorted(r.delivery_id for r in msg.dedupe_messages(feed).collect())
    assert got == list(range(0, 30000, 3))


def test_gaps_are_measured_in_real_time_across_a_daylight_saving_change(spark):
    # Made-up feed around the end of daylight saving in Sydney (2024-04-07 03:00 local becomes 02:00):
    # 90 seconds apart in real time, though the local clock reads about an hour apart.
    from gridledger.operators import messages as msg
    utc = dt.timezone.utc
    times = [dt.datetime(2024, 4, 6, 15, 59, 30, tzinfo=utc), dt.datetime(2024, 4, 6, 16, 1, 0, tzinfo=utc),
             dt.datetime(2024, 4, 6, 16, 2, 0, tzinfo=utc)]
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Australia/Sydney")
    try:
        feed = spark.createDataFrame([(i + 1, "m-1", "queue", t) for i, t in enumerate(times)],
                                     "delivery_id long, message_id string, event_source string, "
                                     "received_at timestamp")
        got = sorted(r.delivery_id for r in msg.dedupe_messages(feed).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == [1, 3]
