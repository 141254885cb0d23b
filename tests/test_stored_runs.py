"""Restated profiles, refreshed sites, named partitions, work lists and estimates on small tables.

Rows written out here are made up for the tests.
"""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from gridledger.config import MONTHLY_RUN, PREVIOUS_RUN
from gridledger.operators import estimates as est
from gridledger.operators import profiles as prof
from gridledger.operators import reads
from gridledger.operators import segments as seg
from gridledger.plans import profile_run, store_run
from gridledger.sources import store
from gridledger.sources.tables import SCHEMAS, Tables

day = dt.date


@pytest.mark.parametrize("ps,want", [("0,-2", [100, 1200]), ("0,20", [0, 0]), ("0,10", [D("1E-10"), D("12E-10")]),
                                     ("0,-30", [None, None]), ("0,2000000000", [0, 0])])
def test_any_integer_scale_decodes(spark, ps, want):
    row = (1, "720", bytes([1, 12]), ps, '["A"]', "[1]", "[2]")
    items = spark.createDataFrame([row], "read_id long, ilen string, data binary, ps string, qm string, si string, ei string")
    assert reads.decode_intervals(items).collect()[0]["values"] == want
    got = reads.with_slots(items).collect()[0]
    assert got.reject_reason is None and len(got.slot_values) == 48
    assert None in want or sum(got.slot_values) == sum(want)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_restatements_are_the_differences_between_two_whole_runs(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    window = MONTHLY_RUN.with_dates(end_exclusive=PREVIOUS_RUN.end_exclusive)
    raw = Tables(spark, tables).meter_reads

    def run(items):
        return {(r.identifier, r.nmi_suffix, r.interval_date): r for r in prof.site_day_profiles(items, window).collect()}

    before, after = run(raw.filter("updt < '20240215000000'")), run(raw)
    want = set()
    for key in before.keys() | after.keys():
        old, new = before.get(key), after.get(key)
        content = [r and (r.unit_of_measure, r.slot_values, r.slot_qualities) for r in (old, new)]
        if content[0] != content[1]:
            change = "added" if old is None else "removed" if new is None else "changed"
            want.add((*key, change, old and old.total_interval_value, new and new.total_interval_value))
    got = [tuple(r) for r in profile_run.profile_restatements(spark, tables).collect()]
    assert len(got) == len(want) and set(got) == want


def test_refreshing_a_site_leaves_the_others_alone(spark, sf, scratch_dir):
    stored = store_run.store_profile_run(spark, sf, scratch_dir).select(*prof.PROFILE_COLUMNS).collect()
    site = min(r.identifier for r in stored)
    requests = spark.createDataFrame([(site, day(2023, 5, 1), day(2023, 6, 1)), (site, day(2023, 5, 9), None), ("nobody", None, None)],
                                     "identifier string, start_inclusive date, end_exclusive date")
    fresh = store_run.refresh_sites(spark, sf, scratch_dir, requests).select(*prof.PROFILE_COLUMNS).collect()
    again = store_run.stored_profiles(spark, scratch_dir).select(*prof.PROFILE_COLUMNS).collect()
    assert sorted(map(str, again)) == sorted(map(str, stored))
    assert sorted(map(str, fresh)) == sorted(str(r) for r in stored if r.identifier == site and r.interval_date >= day(2023, 5, 1))
    counts = dict(store.read_slice(spark, f"{scratch_dir}/refreshed", MONTHLY_RUN.run_date).drop("run_date").collect())
    assert counts == {site: len(fresh), "nobody": 0}


def test_pending_items_skip_reversed_ranges(spark):
    accounts = spark.createDataFrame([(1, day(2022, 1, 1), None), (2, day(2023, 9, 1), day(2023, 7, 1)), (3, day(2024, 3, 1), None),
                                      (4, day(2023, 4, 1), None)], "id long, open_date date, close_date date")
    links = spark.createDataFrame([(1, 10), (1, 10), (2, 20), (3, 30), (4, 40), (9, 10)], "account_id long, utility_id long")
    sites = spark.createDataFrame([(10, "A"), (20, "B"), (30, "C"), (40, "D")], "id long, identifier string")
    got = est.pending_items(accounts, links, sites, sites.filter("id = 40"), MONTHLY_RUN).collect()
    assert {tuple(r) for r in got} == {
        ("A", day(2023, 3, 1), day(2024, 3, 1), "PREP", None), ("C", day(2024, 3, 1), day(2024, 3, 1), "PREP", None),
        ("B", day(2023, 9, 1), day(2023, 7, 2), "SKIP", "Start date after end date")}
    assert len(got) == 3


def test_backtest_scales_by_the_previous_month(spark):
    def rows(site, values):
        return [("NSW", None, "PRIMARY", d, site, "E1", [D(v)] * 48, ["A"] * 48) for d, v in values]

    january, february = day(2024, 1, 5), day(2024, 2, 5)
    tagged = spark.createDataFrame(rows("x", [(january, 1), (february, 2)]) + rows("y", [(january, 3), (february, 2)]),
                                   "jurisdiction_name string, res_bus string, stream_type string, interval_date date, "
                                   "identifier string, nmi_suffix string, slot_values array<decimal(20,8)>, slot_qualities array<string>")
    got = {r.year_mnth: r for r in seg.estimate_backtest(tagged, seg.segment_profiles(tagged)).collect()}
    # Both segment days average 2 a slot.  In January the scalar is 1; in February it is 0.5 for x and 1.5 for y.
    assert (got["202401"].site_days, got["202401"].mean_abs_error) == (2, 48)
    assert (got["202402"].actual_total, got["202402"].estimate_total, got["202402"].mean_abs_error) == (192, 192, 48)


def test_gas_reads_are_spread_over_the_days_they_cover(spark):
    plain = dict(account_id=1, meter_register_id=5, plan_type_id=1, plan_item_type_id=2, rev_invoice_id=-1, invoice_run_id=7,
                 cr_process="READ", generation_type="ACTUAL", cr_date=dt.datetime(2023, 1, 1))
    schema = SCHEMAS["billed_reads"]
    billed = spark.createDataFrame([tuple({**plain, "id": i, "read_date": d, "read_value": D(v)}.get(c) for c in schema.names)
                                    for i, d, v in ((1, day(2023, 6, 30), 182), (2, day(2023, 7, 10), 50))], schema)
    accounts = spark.createDataFrame([(1, "GAS")], "id long, service_type string")
    links = spark.createDataFrame([(1, 10)], "account_id long, utility_id long")
    sites = spark.createDataFrame([(10, "G", "VIC", None)], "id long, identifier string, jurisdiction_name string, cust_class_code string")
    got = {r.interval_date: r.value for r in est.gas_profile(billed, accounts, links, sites, MONTHLY_RUN).collect()}
    assert len(got) == 101 and got[day(2023, 4, 1)] == got[day(2023, 6, 30)] == 2 and got[day(2023, 7, 1)] == 5


def test_a_stopped_write_leaves_the_earlier_rows_readable(spark, scratch_dir):
    first, second = spark.range(5), spark.range(100, 103)
    store.overwrite_table(first, scratch_dir)
    reader = store.read_table(spark, scratch_dir)
    failing = spark.range(0, 1000, 1, 20).select(F.when(F.col("id") > 700, F.raise_error(F.lit("stopped"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="stopped"):
        store.overwrite_table(failing, scratch_dir)
    # A run that is killed has no time to clean up: its files stay, without the mark of a complete version.
    second.write.parquet(f"{scratch_dir}/{store.VERSION}=000000009-killed")
    assert sorted(r.id for r in store.read_table(spark, scratch_dir).collect()) == [0, 1, 2, 3, 4]
    store.overwrite_table(second, scratch_dir)
    assert sorted(r.id for r in store.read_table(spark, scratch_dir).collect()) == [100, 101, 102]
    assert reader.count() == 5
    store.overwrite_table(store.read_table(spark, scratch_dir).filter("id > 100"), scratch_dir)
    assert store.read_table(spark, scratch_dir).count() == 2


def test_a_run_covers_the_listed_sites_and_the_data_of_its_time(spark, sf, scratch_dir):
    raw = Tables(spark, sf).meter_reads
    whole = {tuple(map(str, r)) for r in prof.site_day_profiles(raw.filter("updt < '20240215000000'"), MONTHLY_RUN).select(*prof.PROFILE_COLUMNS).collect()}
    names = sorted({r[0] for r in whole})[::2]
    sites = spark.createDataFrame([(n,) for n in [*names, names[0], "nobody", None]], "identifier string")
    stored = store_run.store_profile_run(spark, sf, scratch_dir, sites=sites, received_before="20240215000000")
    found = [tuple(map(str, r)) for r in stored.select(*prof.PROFILE_COLUMNS).collect()]
    assert len(found) == len(set(found)) and set(found) == {r for r in whole if r[0] in names}


def test_items_of_a_large_site_are_spread_over_tasks(spark):
    days = spark.range(200).select(F.lit("SITE").alias("ident"), F.lit("E1").alias("sufx"), F.col("id").cast("string").alias("idate"),
                                   F.lit("1").alias("updt"), F.lit("1").alias("fdte"), F.lit(0).alias("source_rank"), F.col("id").alias("read_id"))
    sites = spark.createDataFrame([("SITE",)], "_site string")
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        winners = reads.latest_reads(reads.items_of(days, sites, F.col("ident") == F.col("_site")))
        counts = [r["count"] for r in winners.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sum(counts) == 200 and max(counts) < 100


def test_a_short_list_of_sites_costs_no_shuffle_of_its_own(spark, sf):
    t = Tables(spark, sf)
    sites = profile_run.listing_for(t).select("identifier").distinct()
    winners = reads.latest_reads(store_run.items_of_sites(t.meter_reads, sites, MONTHLY_RUN))
    plan = winners._jdf.queryExecution().executedPlan().toString()
    # Only the one that brings the versions of a site, channel and day together.
    assert plan.count("Exchange hashpartitioning") == 1 and "BroadcastHashJoin" in plan


def test_an_empty_list_of_sites_gives_an_empty_run(spark, sf, scratch_dir):
    nobody = spark.createDataFrame([], "identifier string")
    assert store_run.store_profile_run(spark, sf, scratch_dir, sites=nobody).isEmpty()


def test_each_winner_is_checked_once_and_gives_a_profile_or_a_reject(spark):
    good = dict(ver="NEM12", ident="SITE", sufx="E1", idate="20230501", ilen="720", data=bytes([24, 48]), ps="0,0", qm='["A"]', si="[1]",
                ei="[2]", updt="1", fdte="1", source_rank=0)
    changes = [{}, {"data": b"\xff" * 16, "idate": "20230502"}, {"ei": "[1]", "sufx": None}, {"data": None, "sufx": "B1"},
               {"idate": "20230599"}, {"ident": None}]
    schema = SCHEMAS["meter_reads"]
    raw = spark.createDataFrame([tuple({**good, **c, "read_id": i}.get(name) for name in schema.names) for i, c in enumerate(changes)], schema)
    items = prof.profile_items(raw, MONTHLY_RUN)
    profiles = prof.profiles_from_items(items)
    assert {(r.read_id, r.interval_date, r.total_interval_value) for r in profiles.collect()} == {(0, day(2023, 5, 1), 72), (4, None, 72)}
    assert {tuple(r) for r in prof.rejects_from_items(items).collect()} == {
        (1, "SITE", "E1", "20230502", "value_overflow"), (2, "SITE", None, "20230501", "bad_quality"), (3, "SITE", "B1", "20230501", "bad_payload")}
    # The day total is a sum over 48 slots; the check and the result share it.
    assert profiles._jdf.queryExecution().optimizedPlan().toString().count("aggregate(") == 1
