"""Estimated reads of accumulation registers against values worked out by hand.

Registers, reads and segments in this file are made up for the tests.
"""

import datetime as dt
from decimal import Decimal as D

import pytest

from gridledger.config import MONTHLY_RUN
from gridledger.operators import estimates as est
from gridledger.sources.tables import SCHEMAS

day = dt.date


def rows_of(spark, table, rows):
    schema = SCHEMAS[table]
    return spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)


@pytest.fixture(scope="module")
def site(spark):
    """One house with one quarterly meter per register id, and a segment that uses 10 kWh a day until October, then 15."""
    utilities = rows_of(spark, "utilities", [dict(id=1, identifier="4000000001", cust_class_code="RESIDENTIAL", jurisdiction_name="VIC",
                                                  service_type="ELECTRICITY")])
    registers = rows_of(spark, "meter_registers", [dict(id=i, utility_id=1, meter_id=i, meter_installation_type="BASIC", suffix_id="E1",
                                                        register_id=str(i), stream_mapping="PRIMARY", unit_of_measure="KWH") for i in (5, 6, 7, 8)])
    days = [day(2023, 3, 1) + dt.timedelta(n) for n in range(366)]
    days.remove(day(2023, 6, 6))
    rows = est.register_segments(registers, utilities).select(*est.SEGMENT).first()
    segments = spark.createDataFrame([(*rows, d, [D(10 if d < day(2023, 10, 1) else 15)] + [D(0)] * 47) for d in days],
                                     "jurisdiction_name string, res_bus string, stream_type string, interval_date date, slot_values array<decimal(20,8)>")
    return utilities, registers, segments


def estimates(spark, site, reads, start, end=day(2024, 3, 1)):
    utilities, registers, segments = site
    plain = dict(account_id=1, plan_type_id=1, plan_item_type_id=2, rev_invoice_id=-1, invoice_run_id=7, cr_process="READ",
                 generation_type="ACTUAL", cr_date=dt.datetime(2023, 1, 1))
    billed = rows_of(spark, "billed_reads", [dict(plain, id=i, meter_register_id=r, read_date=d, read_value=D(v)) for i, (r, d, v) in enumerate(reads)])
    unbilled = spark.createDataFrame([(1, start, end)], "account_id long, start_inclusive date, end_exclusive date")
    links = spark.createDataFrame([(1, 1), (1, 1)], "account_id long, utility_id long")
    found = est.basic_read_estimates(unbilled, links, registers, utilities, billed, segments, MONTHLY_RUN).collect()
    assert len({r.meter_register_id for r in found}) == len(found)
    return {r.meter_register_id: (r.days, r.scalar, r.read_value) for r in found}


def test_quarterly_reads_scale_with_the_season(spark, site):
    reads = [(5, day(2023, 6, 30), 1092), (5, day(2023, 9, 30), 1104),  # 12 kWh a day over 91 and 92 days
             (6, day(2023, 2, 1), 91),                                  # before the window: no segment usage to compare
             (7, day(2023, 6, 30), -500), (5, day(2024, 3, 20), 99999)]
    found = estimates(spark, site, reads, day(2023, 10, 1))
    assert found == {5: (152, D("1.5"), D(152 * 12) * D("1.5")), 6: (152, 1, 152)}


def test_days_outside_the_window_count_as_the_others(spark, site):
    found = estimates(spark, site, [(5, day(2023, 3, 10), 910)], day(2023, 1, 1), day(2023, 6, 30))
    assert found == {5: (180, 1, 1800)}


def test_running_totals_give_the_usage_of_any_period(spark, site):
    segments = site[2]
    running = est.running_segment_totals(segments, MONTHLY_RUN)
    key = segments.select(*est.SEGMENT).first()
    cases = [(day(2023, 6, 1), day(2023, 6, 11), 90, 9), (day(2023, 9, 30), day(2023, 10, 2), 25, 2), (day(2023, 1, 1), day(2023, 3, 2), 10, 1),
             (day(2024, 2, 29), day(2025, 1, 1), 15, 1), (day(2022, 1, 1), day(2022, 2, 1), 0, 0), (day(2024, 5, 1), day(2024, 6, 1), 0, 0)]
    periods = spark.createDataFrame([(*key, a, b) for a, b, *_ in cases], "jurisdiction_name string, res_bus string, stream_type string, first date, end date")
    found = {(r["first"], r["end"]): (r.segment_usage, r.profile_days) for r in est.with_segment_usage(periods, running, MONTHLY_RUN).collect()}
    assert found == {(a, b): (usage, n) for a, b, usage, n in cases}
