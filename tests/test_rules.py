"""Hand-built cases for the rules of each stage.

All inputs here are made up for the tests: tiny tables shaped like the real
ones, with values chosen so that each rule's boundary is visible.
"""

import datetime as dt
import functools
import os
from decimal import Decimal

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from gridledger.config import RunWindow
from gridledger.operators import ledger as led
from gridledger.operators import messages as msg
from gridledger.operators import nem12
from gridledger.operators import reads
from gridledger.operators import reconcile as rec
from gridledger.operators import registers as regs
from gridledger.operators import segments as seg
from gridledger.sources import store

D = Decimal
ITEM = ("read_id long, ilen string, data binary, ps string, qm string, si string, ei string, sufx string, "
        "di string")


def items(spark, rows):
    return spark.createDataFrame(rows, ITEM)


def slots_of(spark, rows):
    return {r.read_id: r for r in reads.with_slots(items(spark, rows)).collect()}


def test_decodes_little_endian_values_with_scale(spark):
    r = reads.decode_intervals(items(spark, [(1, "360", bytes.fromhex("7B00EA005901C801"), "2,2,2,2",
                                              '["A"]', "[1]", "[4]", "E1", None)])).collect()[0]
    assert [D(v) for v in r["values"]] == [D("1.23"), D("2.34"), D("3.45"), D("4.56")]
    assert r.ok and r.interval_count == 4


def test_decodes_eight_byte_values_up_to_the_unsigned_maximum(spark):
    data = bytes.fromhex("FFFFFFFFFFFFFFFF") + (5).to_bytes(8, "little")
    r = reads.decode_intervals(items(spark, [(1, "720", data, "0,0", '["A"]', "[1]", "[2]", "E1", None)])).collect()[0]
    assert [D(v) for v in r["values"]] == [D(2 ** 64 - 1), D(5)]


@pytest.mark.parametrize("data,ilen,ps,ok", [
    (bytes(3), "360", "1,1", False),      # 3 bytes for 4 values
    (bytes(12), "360", "1,1", False),     # width 3
    (bytes(8), "7", "1,1", False),        # 7 does not divide a day
    (bytes(8), "360", "1", False),        # no scale field
    (None, "360", "1,1", False),
    (bytes(8), "360", "1,x", False),
])
def test_bad_payloads_do_not_decode(spark, data, ilen, ps, ok):
    r = reads.decode_intervals(items(spark, [(1, ilen, data, ps, '["A"]', "[1]", "[4]", "E1", None)])).collect()[0]
    assert r.ok is ok and r["values"] is None


def test_quality_ranges_expand_with_later_ranges_winning(spark):
    rows = [(1, "360", bytes(4), "0,0", '["A"]', "[1]", "[4]", "E1", None),
            (2, "360", bytes(4), "0,0", '["A", "E"]', "[1, 3]", "[2, 4]", "E1", None),
            (3, "360", bytes(4), "0,0", '["A", "E52"]', "[1, 2]", "[4, 3]", "E1", None),
            (4, "360", bytes(4), "0,0", '["A"]', "[1]", "[3]", "E1", None),
            (5, "360", bytes(4), "0,0", '["A"', "[1]", "[4]", "E1", None)]
    got = {r.read_id: r for r in reads.expand_qualities(items(spark, rows)).collect()}
    assert list(got[1].flags) == ["A"] * 4 and got[1].complete
    assert list(got[2].flags) == ["A", "A", "E", "E"]
    assert list(got[3].flags) == ["A", "E52", "E52", "A"]
    assert list(got[4].flags) == ["A", "A", "A", None] and not got[4].complete
    assert got[5].flags is None and not got[5].complete


def test_coarse_values_split_evenly_and_keep_the_total(spark):
    # Two 12-hour values of 48.0 (A) and 96.0 (E).
    r = slots_of(spark, [(1, "720", bytes.fromhex("E001C003"), "1,1", '["A", "E"]', "[1, 2]", "[1, 2]", "E1", None)])[1]
    assert [D(v) for v in r.slot_values] == [D(2)] * 24 + [D(4)] * 24
    assert list(r.slot_qualities) == ["A"] * 24 + ["E"] * 24


def test_uneven_split_puts_the_remainder_in_the_last_part(spark):
    # 16 values of 3 at scale 10: thirds are not exact.
    data = b"".join((1).to_bytes(1, "little") for _ in range(16))
    r = slots_of(spark, [(1, "90", data, "0,10", '["A"]', "[1]", "[16]", "E1", None)])[1]
    assert sum(D(v) for v in r.slot_values) == D("1.6E-9")


def test_fine_flags_combine_by_precedence(spark):
    pairs = [(a, b) for a in "AEFS" for b in "AEFS"]
    qm = [f for p in pairs for f in p]
    data = bytes(96 * 2)
    flags = '["' + '", "'.join(qm * 3) + '"]'
    si = "[" + ", ".join(str(i) for i in range(1, 97)) + "]"
    r = slots_of(spark, [(1, "15", data, "0,0", flags, si, si, "E1", None)])[1]
    order = "ESF"
    for (a, b), got in zip(pairs, r.slot_qualities):
        want = next((c for c in order if c in (a, b)), a)
        assert got == want


def test_downsampling_matches_whole_flags_only(spark):
    r = slots_of(spark, [(1, "15", bytes(96), "0,0", '["A", "E52"]', "[1, 2]", "[1, 96]", "E1", None)])[1]
    assert r.slot_qualities[0] == "A"


def test_direction_is_stated_or_follows_the_channel_letter(spark):
    rows = [(1, "30", None, None, None, None, None, "E1", "I")] + [
        (i, "30", None, None, None, None, None, s, None) for i, s in enumerate(["A1", "B1", "C1", "J1", "K1", "L1"], 2)
    ] + [(10, "30", None, None, None, None, None, "E1", None), (11, "30", None, None, None, None, None, "Q1", None),
         (12, "30", None, None, None, None, None, None, None)]
    got = {r.read_id: r.direction for r in reads.derive_direction(items(spark, rows)).collect()}
    assert got[1] == "I" and all(got[i] == "I" for i in range(2, 8))
    assert got[10] == got[11] == got[12] == "E"


@pytest.mark.parametrize("sufx,stream_map,cfg,want", [
    ("E1", {"E1": "PRIMARY"}, "E1", "PRIMARY"), ("E1", {"E1": "CONTROL"}, "E2E1", "CONTROL"),
    ("B1", {"B1": "SOLAR"}, "B1E1", "SOLAR"), ("B1", {"E1": "PRIMARY"}, "B1E1", "SOLAR"),
    ("E1", {"B1": "SOLAR"}, "B1E1", "PRIMARY"), ("E2", {"E1": "PRIMARY"}, "E1E2", "UNKNOWN"),
])
def test_stream_type_resolution(spark, sufx, stream_map, cfg, want):
    df = spark.createDataFrame([(sufx, stream_map, cfg)], "sufx string, m map<string,string>, cfg string")
    assert df.select(regs.resolve_stream_type(F.col("sufx"), F.col("m"), F.col("cfg"))).first()[0] == want


def test_run_window_fills_missing_dates_without_moving_given_ones(spark):
    runs = spark.createDataFrame([(dt.datetime(2023, 8, 17), dt.date(2023, 5, 1), None, None),
                                  (dt.datetime(2023, 8, 17), None, None, None),
                                  (dt.datetime(2023, 8, 17), None, dt.date(2023, 1, 1), None)],
                                 "run_date timestamp, today date, start_inclusive date, end_exclusive date")
    got = [tuple(r)[1:5] for r in led.run_window(runs).collect()]
    assert got[0] == (dt.date(2023, 5, 1), dt.date(2022, 5, 1), dt.date(2023, 4, 30), dt.date(2023, 5, 1))
    assert got[1] == (dt.date(2023, 8, 1), dt.date(2022, 8, 1), dt.date(2023, 7, 31), dt.date(2023, 8, 1))
    assert got[2][1] == dt.date(2023, 1, 1) and got[2][3] == dt.date(2023, 8, 1)


def test_segment_identifier_with_and_without_network_node(spark):
    df = spark.createDataFrame([("VIC", "NSLP", "RES", "PRIMARY"), ("VIC", "", "RES", "PRIMARY")],
                               "jurisdiction_name string, tni_name string, res_bus string, stream_type string")
    got = [r[0] for r in df.select(seg.segment_identifier(True)).collect()]
    assert got == ["VIC|NSLP|RES|PRIMARY", "VIC|RES|PRIMARY"]


def _tagged(spark, slots):
    rows = [("s%d" % i, "VIC", "RES", "PRIMARY", dt.date(2023, 5, 1), [D(v)] * 48, [q] * 48)
            for i, (v, q) in enumerate(slots)]
    return spark.createDataFrame(rows, "identifier string, jurisdiction_name string, res_bus string, "
                                       "stream_type string, interval_date date, slot_values array<decimal(20,8)>, "
                                       "slot_qualities array<string>")


@pytest.mark.parametrize("measure,incl,want", [
    ("avg", True, (D(15), 2, "E")), ("avg", False, (D(5), 1, "A")),
    ("sum", True, (D(30), 2, "E")), ("sum", False, (D(10), 1, "A")),
])
def test_estimates_in_segments(spark, measure, incl, want):
    out = seg.segment_profiles(_tagged(spark, [(10, "A"), (20, "E")]), measure=measure, include_estimates=incl,
                               with_quality=True).first()
    assert (D(out.slot_values[0]), out.slot_counts[0], out.slot_qualities[0]) == want


def test_only_estimates_excluded_give_zero(spark):
    out = seg.segment_profiles(_tagged(spark, [(10, "E"), (20, "E")]), measure="sum", include_estimates=False,
                               with_quality=True).first()
    assert (D(out.slot_values[0]), out.slot_counts[0], out.slot_qualities[0]) == (D(0), 0, "E")


@pytest.mark.parametrize("flags,incl,want", [(("A", "F"), True, "A"), (("A", "F"), False, "A"),
                                             (("S53", "S14"), True, "S14"), (("S53", "S14"), False, "S14")])
def test_dominant_flag(spark, flags, incl, want):
    out = seg.segment_profiles(_tagged(spark, [(1, flags[0]), (2, flags[1])]), measure="sum",
                               include_estimates=incl, with_quality=True).first()
    assert out.slot_qualities[0] == want


@pytest.mark.parametrize("batch", [1, 2, 10000])
def test_segment_profiles_of_packed_items(spark, batch):
    def item(values, width=8, ps="0,0", last=48, flags='["A"]', start="[1]", end=None, day=1):
        return ("VIC", "RES", None, dt.date(2023, 5, day), str(1440 // len(values)), b"".join(v.to_bytes(width, "little") for v in values),
                ps, flags, start, end or f"[{last}]")

    rows = [item([10] * 48, 2), item([5] * 24, 1, "1,1", flags='["E52","A"]', start="[1,13]", end="[12,24]"), item([9 * 10 ** 11] + [0] * 47),
            item([7] * 48, 1, day=2),
            # These are no profiles: a slot that does not fit, a total that does not, a slot without flag, a width of three bytes.
            item([10 ** 12] + [0] * 47), item([3 * 10 ** 10] * 48), item([1] * 48, last=47), item([1] * 48, 3)]
    tagged = spark.createDataFrame(rows, "jurisdiction_name string, res_bus string, stream_type string, interval_date date, "
                                         "ilen string, data binary, ps string, qm string, si string, ei string").repartition(3)
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, batch)
    try:
        mean, total = ({r.interval_date.day: r for r in seg.segment_profiles_of_items(tagged, measure=m, include_estimates=m == "sum").collect()}
                       for m in ("avg", "sum"))
    finally:
        spark.conf.set(name, before)
    assert set(mean) == set(total) == {1, 2} and mean[2].slot_values == [D(7)] * 48
    assert [(mean[1].slot_values[i], mean[1].slot_counts[i]) for i in (0, 47)] == [(D("300000000003.333333"), 2), (D("3.416667"), 3)]
    assert [(total[1].slot_values[i], total[1].slot_counts[i]) for i in (0, 47)] == [(D("900000000010.25"), 3), (D("10.25"), 3)]


def _profiles(spark, days, unit="KWH", values=None):
    rows = [("1234567890", "E1", d, unit, values or [D(1)] * 48, ["A"] * 48, D(48)) for d in days]
    return spark.createDataFrame(rows, "identifier string, nmi_suffix string, interval_date date, "
                                       "unit_of_measure string, slot_values array<decimal(20,8)>, "
                                       "slot_qualities array<string>, total_interval_value decimal(20,8)")


def test_only_days_with_both_neighbours_are_compared(spark):
    days = [dt.date(2023, 5, d) for d in (1, 2, 3, 5, 6)]
    got = [r.interval_date for r in rec.adjacent_days(_profiles(spark, days)).collect()]
    assert got == [dt.date(2023, 5, 2)]


def test_shifted_total_uses_neighbour_units(spark):
    cur = [D(0)] * 46 + [D(3), D(4)]
    prev = [D(0)] * 46 + [D(1000), D(2000)]
    rows = [("1234567890", "E1", dt.date(2023, 5, 1), "WH", prev, ["A"] * 48, D(3000)),
            ("1234567890", "E1", dt.date(2023, 5, 2), "KWH", cur, ["A"] * 48, D(100)),
            ("1234567890", "E1", dt.date(2023, 5, 3), "KWH", [D(0)] * 48, ["A"] * 48, D(0))]
    p = spark.createDataFrame(rows, "identifier string, nmi_suffix string, interval_date date, unit_of_measure string, "
                                    "slot_values array<decimal(20,8)>, slot_qualities array<string>, "
                                    "total_interval_value decimal(20,8)")
    utilities = spark.createDataFrame([("1234567890", "NSW")], "identifier string, jurisdiction_name string")
    shifts = spark.createDataFrame([(1, "NSW", dt.date(2023, 1, 1), dt.date(2023, 12, 31), 47, 0, 0, -47)],
                                   "id long, jurisdiction_name string, start_date date, end_date date, "
                                   "prev_time_shift int, next_time_shift int, left_time_shift int, right_time_shift int")
    got = rec.shifted_totals(p, utilities, shifts).collect()
    assert [D(r.shifted_interval_value) for r in got] == [D(96)]


def _billed(spark, rows):
    return spark.createDataFrame(
        [(i, 1, 10, ts, 1, item, -1, -1, dt.date(2023, 5, 2), D(v), "ACTUAL", "INTERVAL_LOAD",
          dt.datetime(2023, 5, 3)) for i, ts, item, v in rows],
        "id long, account_id long, meter_register_id long, time_set_id long, plan_type_id long, "
        "plan_item_type_id long, rev_invoice_id long, invoice_run_id long, read_date date, "
        "read_value decimal(20,8), generation_type string, cr_process string, cr_date timestamp")


def test_later_non_usage_row_hides_usage_only_in_the_meter_check(spark):
    billed = _billed(spark, [(1, 101, 2, 5), (2, 101, 3, 7)])
    assert [r.id for r in rec.latest_billed_reads(billed).collect()] == [1]
    assert [r.hidden for r in rec.hidden_flagged_usage(billed).collect()] == [True]


def test_null_time_sets_are_never_superseded(spark):
    billed = _billed(spark, [(1, None, 2, 5), (2, None, 2, 7)])
    assert sorted(r.id for r in rec.latest_billed_reads(billed).collect()) == [1, 2]


def _gaps(spark, bands, values=None):
    values = values or [D(1)] * 48
    rows = [("1234567890", "E1", "E1", "123456", "KWH", "SEG", "WEEKDAY", dt.date(2023, 9, 27), s, 101, a, b, "ANY",
             values, i + 1, dt.date(2023, 9, 1), dt.date(2023, 10, 1)) for i, (s, a, b) in enumerate(bands)]
    return spark.createDataFrame(rows, "nmi string, suffix_id string, register_id string, serial string, "
                                       "unit_of_measure string, segment_identifier string, day_type string, "
                                       "read_date date, scalar decimal(12,6), time_set_id long, start_row int, "
                                       "end_row int, time_class_name string, slot_values array<decimal(20,6)>, "
                                       "seq int, start_inclusive date, end_exclusive date")


def _sites(spark):
    return spark.createDataFrame([("1234567890", dt.date(2023, 9, 1), dt.date(2023, 10, 1))],
                                 "identifier string, start_inclusive date, end_exclusive date")


NOW = dt.datetime(2023, 10, 1, 0, 0)


def test_overlapping_bands_replace_and_do_not_compound(spark):
    g = _gaps(spark, [(D(2), 0, 24), (D(3), 12, 36)]).withColumnRenamed("start_inclusive", "nmi_range_start")
    r = nem12.fold_readings(g).first()
    assert [D(v) for v in r["values"]] == [D(2)] * 12 + [D(3)] * 24 + [D(1)] * 12


def test_six_significant_digits_inside_bands_only(spark):
    vals = [D("12.345678")] * 48
    g = _gaps(spark, [(D(1), 0, 24)], vals).withColumnRenamed("start_inclusive", "nmi_range_start")
    r = nem12.fold_readings(g).first()
    assert D(r["values"][0]) == D("12.3457") and D(r["values"][30]) == D("12.345678")


def test_folded_days_are_exact_at_any_size(spark):
    from decimal import ROUND_HALF_EVEN, Context
    ctx, wide = Context(prec=6, rounding=ROUND_HALF_EVEN), Context(prec=60)
    vals = [D(v) for v in ("0", "0.000001", "-0.123456", "1.000005", "99999.95", "-12345.678901", "12345678901234.567891",
                           "-99999999999999.999999")] * 6
    for scalar in (D("1.234565"), D("0.000001"), D("999999.999999")):
        g = _gaps(spark, [(scalar, 0, 40), (D(1), None, 3)], vals).withColumnRenamed("start_inclusive", "nmi_range_start")
        r = nem12.fold_readings(g).first()
        want = [ctx.plus(wide.multiply(v, scalar)) if i < 40 else v for i, v in enumerate(vals)]
        assert r["values"] == want
        assert r["total"] == functools.reduce(wide.add, want)
        assert r["printed"].split(",") == [f"{v.quantize(D('0.000001'), ROUND_HALF_EVEN, wide) + 0:f}" if abs(v) < 1
                                           else f"{v.quantize(D('0.000001'), ROUND_HALF_EVEN, wide):f}" for v in want]


def test_each_reading_is_folded_once_for_files_and_outcomes(spark):
    _, outcomes = nem12.build_files(_gaps(spark, [(D(2), 0, 24)]), _sites(spark), NOW, "2023-10-01")
    plan = outcomes._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
    o = outcomes.first()
    assert (o.rows_written, o.file_name in o.s3_key, o.content_length > 0) == (1, True, True)


def test_six_significant_digits_match_decimal_rounding_at_every_magnitude(spark):
    from decimal import ROUND_HALF_EVEN, Context
    ctx = Context(prec=6, rounding=ROUND_HALF_EVEN)
    cases = [D(0), D("0.000000000001"), D("-0.0000001234565"), D("0.1234565"), D("0.1234575"),
             D("9.9999995"), D("99999.95"), D("-99999.85"), D("999999.5"), D("123456789.123456789"),
             D("1000000"), D("0.00001"), D("12345678901234567890.5"), D("-5.5555555")]
    cases += [D(f"{m}e{e}") for m in ("1.234565", "9.999995", "5.000005") for e in range(-11, 19, 3)]
    df = spark.createDataFrame([(c,) for c in cases], "x decimal(38,12)")
    for r in df.select("x", nem12.round_significant(F.col("x")).alias("y")).collect():
        want = r.x if abs(r.x) < D("1e-12") else ctx.plus(r.x).quantize(D("1e-12"), context=Context(prec=60))
        assert r.y == want, (r.x, r.y, want)


def _golden(values, parties):
    head = f"100,NEM12,202310010000,{parties},{parties}"
    line200 = "200,1234567890,E1,E1,E1,E1,123456,KWH,30,"
    line300 = "300,20230927," + ",".join(values) + ",AB,,,19231001000000,"
    return "\r\n".join([head, line200, line300, "900"]) + "\r\n"


def test_golden_file_with_two_bands(spark):
    values = [D(n) / 10 for n in range(1, 49)]
    files, outcomes = nem12.build_files(_gaps(spark, [(D("1.1"), 0, 24), (D("1.2"), 24, 48)], values),
                                        _sites(spark), NOW, "2023-10-01", "P1", "P1")
    want = [f"{D(n) / 10 * D('1.1'):.6f}" for n in range(1, 25)] + [f"{D(n) / 10 * D('1.2'):.6f}" for n in range(25, 49)]
    f = files.first()
    assert f.content == _golden(want, "P1").replace("19231001000000", f.content.split(",AB,,,")[1].split(",")[0])
    assert want[0] == "0.110000" and want[23] == "2.640000" and want[24] == "3.000000" and want[-1] == "5.760000"
    o = outcomes.first()
    assert (o.status, o.rows_counted, o.rows_written, o.reason) == ("PASS", 2, 1, None)


def test_golden_file_without_bands(spark):
    values = [D(n) / 10 for n in range(1, 49)]
    files, _ = nem12.build_files(_gaps(spark, [(None, None, None)], values), _sites(spark), NOW, "2023-10-01",
                                 "P1", "P1")
    lines = files.first().content.split("\r\n")
    assert lines[2].split(",")[2:50] == [f"{D(n) / 10:.6f}" for n in range(1, 49)]
    assert lines[2].split(",")[50:] == ["AB", "", "", "19231001000000", ""]
    assert lines[3] == "900" and lines[4] == ""


def test_outcome_reasons(spark):
    neg = [D(-1)] * 48
    zero = [D(0)] * 48
    sites = spark.createDataFrame([("1", dt.date(2023, 9, 1), dt.date(2023, 10, 1)),
                                   ("2", dt.date(2023, 9, 1), dt.date(2023, 10, 1)),
                                   ("3", dt.date(2023, 9, 1), dt.date(2023, 10, 1))],
                                  "identifier string, start_inclusive date, end_exclusive date")
    g = (_gaps(spark, [(None, None, None)], neg).withColumn("nmi", F.lit("2"))
         .unionByName(_gaps(spark, [(None, None, None)], zero).withColumn("nmi", F.lit("3"))))
    files, outcomes = nem12.build_files(g, sites, NOW, "2023-10-01")
    got = {o.identifier: (o.status, o.reason, o.rows_written, o.s3_key is not None) for o in outcomes.collect()}
    assert got["1"] == ("PASS", "No missing reads", 0, False)
    assert got["2"] == ("PASS", "Some rows have negative profile data", 0, False)
    assert got["3"] == ("PASS", "All rows are zero values", 1, True)
    assert [f.nmi for f in files.collect()] == ["3"]


def test_invalid_register_fails_the_site(spark):
    g = _gaps(spark, [(None, None, None)]).withColumn("register_id", F.lit(""))
    _, outcomes = nem12.build_files(g, _sites(spark), NOW, "2023-10-01")
    o = outcomes.first()
    assert (o.status, o.reason, o.rows_written) == ("FAIL", "Invalid register id defined", 0)


@pytest.mark.parametrize("done,fail,verdict", [(99, 1, "complete"), (98, 2, "failed")])
def test_error_budget(spark, done, fail, verdict):
    ledger = spark.createDataFrame([("X", "DONE")] * done + [("X", "FAIL")] * fail + [("X", "PASS")] * 50,
                                   "run_type string, status string")
    assert led.error_budget(ledger, 1.0, 0).first().verdict == verdict


@pytest.mark.parametrize("status,limit,want", [("NEW", 0, "retry"), ("READY", 0, "retry"), ("INPROG", 0, "retry"),
                                               ("ERROR", 0, "failed"), ("EXIT", 0, "failed"), ("HOLD", 0, "on_hold"),
                                               ("DONE", 0, "complete"), ("NEW", 100, "complete")])
def test_job_status_decisions(spark, status, limit, want):
    jobs = spark.createDataFrame([(i, 1, status) for i in range(1, 101)], "id long, job_type_id long, status string")
    types = spark.createDataFrame([(1, "Workflow1")], "id long, name string")
    limits = {s: limit for s in led.JOB_STATUSES}
    assert led.job_status_report(jobs, types, 0, limits).first().decision == want


@pytest.mark.parametrize("now,base,verdict", [(1, 0, "failed"), (1, 1, "complete"), (2, 1, "failed")])
def test_new_rejects(spark, now, base, verdict):
    rejects = spark.createDataFrame([("s",)] * now, "stage string")
    baseline = spark.createDataFrame([("s",)] * base, "stage string")
    assert led.new_rejects(rejects, baseline, 0).first().verdict == verdict


def test_redeliveries_within_two_minutes_of_the_last_accepted_copy_drop(spark):
    t0 = dt.datetime(2024, 3, 12, 0, 0, 0)
    feed = spark.createDataFrame(
        [(i, "m1", "q", t0 + dt.timedelta(seconds=s), 1, "{}") for i, s in enumerate([0, 60, 130, 200, 250, 250])],
        "delivery_id long, message_id string, event_source string, received_at timestamp, receive_count int, "
        "body string")
    assert sorted(r.delivery_id for r in msg.dedupe_messages(feed).collect()) == [0, 2, 4]


def test_envelopes_unpack_and_inherit_context(spark):
    bodies = ['{"entries": [{"run_type": "Utility", "identifier": "1"}, {"run_type": "X", "db": {"snapshot": "b"}}],'
              ' "db": {"snapshot": "a"}}',
              '{"run_type": "NEM12", "identifier": "2", "attempts": 10}',
              '{"run_type": "Utility", "identifier": "3", "result": "FAIL"}',
              '{"run_type": "Utility"}', '{"entries": [', '[1, 2]']
    feed = spark.createDataFrame([(i, str(i), "q", dt.datetime(2024, 3, 1), 1, b) for i, b in enumerate(bodies)],
                                 "delivery_id long, message_id string, event_source string, received_at timestamp, "
                                 "receive_count int, body string")
    entries = {(r.delivery_id, r.entry_index): r for r in msg.unpack_envelopes(feed).collect()}
    assert set(entries) == {(0, 0), (0, 1), (1, 0), (2, 0), (3, 0)}
    assert entries[(0, 0)].db_snapshot == "a" and entries[(0, 1)].db_snapshot == "b"
    causes = {(r.delivery_id, r.entry_index): r.cause for r in msg.quarantine_rejects(feed).collect()}
    assert causes == {(0, 1): "unknown_type", (1, 0): "attempt_limit", (2, 0): "failed", (3, 0): "missing_field",
                      (4, None): "bad_body", (5, None): "bad_body"}


def test_upsert_cuts_text_and_update_only_touches_matches(spark):
    ledger = spark.createDataFrame([("U", "1", None, "PREP", ""), ("U", "2", None, "PREP", "")],
                                   "run_type string, identifier string, start_inclusive date, status string, reason string")
    outcomes = spark.createDataFrame([("U", "1", None, "DONE", "x" * 300), ("U", "9", None, "DONE", "y")],
                                     "run_type string, identifier string, start_inclusive date, status string, reason string")
    up = {r.identifier: r for r in led.upsert_ledger(ledger, outcomes).collect()}
    assert set(up) == {"1", "2", "9"} and len(up["1"].reason) == 255
    upd = {r.identifier: r for r in led.update_ledger(ledger, outcomes.drop("reason")).collect()}
    assert set(upd) == {"1", "2"} and (upd["1"].status, upd["1"].reason) == ("DONE", None)
    assert (upd["2"].status, upd["2"].reason) == ("PREP", "")


def test_replacing_a_slice_leaves_other_runs(spark, scratch_dir):
    a = spark.createDataFrame([Row(k=1)])
    b = spark.createDataFrame([Row(k=2), Row(k=3)])
    store.replace_slice(a, scratch_dir, dt.date(2024, 2, 15))
    store.replace_slice(b, scratch_dir, dt.date(2024, 3, 15))
    store.replace_slice(a, scratch_dir, dt.date(2024, 3, 15))
    store.replace_slice(b, scratch_dir, dt.date(2024, 3, 15))
    got = sorted((r.run_date, r.k) for r in store.read_store(spark, scratch_dir).collect())
    assert got == [(dt.date(2024, 2, 15), 1), (dt.date(2024, 3, 15), 2), (dt.date(2024, 3, 15), 3)]


def test_run_window_type_is_half_open():
    w = RunWindow(dt.date(2024, 3, 15), dt.date(2023, 3, 1), dt.date(2024, 3, 1), dt.datetime(2024, 3, 15))
    assert w.end_inclusive == dt.date(2024, 2, 29) and w.start_key == "20230301"


def test_written_estimate_files_round_trip_byte_for_byte(spark, scratch_dir):
    import base64
    import hashlib
    values = [D(n) / 10 for n in range(1, 49)]
    g = _gaps(spark, [(D("1.1"), 0, 24), (D("1.2"), 24, 48)], values)
    g = g.unionByName(g.withColumn("nmi", F.lit("9876543210")))
    sites = _sites(spark).unionByName(_sites(spark).withColumn("identifier", F.lit("9876543210")))
    files, _ = nem12.build_files(g, sites, NOW, "2023-10-01", "P1", "P1")
    expected = {r.file_name: r for r in files.collect()}
    assert len(expected) == 2
    nem12.write_files(files, scratch_dir)
    # A local file system keeps a hidden checksum file beside each written file.
    assert sorted(n for n in os.listdir(scratch_dir) if not n.startswith(".")) == sorted(expected)
    for name, r in expected.items():
        with open(os.path.join(scratch_dir, name), "rb") as fh:
            data = fh.read()
        assert data == r.content.encode("utf-8")
        assert base64.b64encode(hashlib.md5(data).digest()).decode() == r.content_md5
        assert len(data) == r.content_length
