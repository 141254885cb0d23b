"""Site-day profiles and segment profiles against the plain-Python statement of their rules."""

from decimal import Decimal

import pytest

from gridledger.plans import store_run
from tests import reference_impl as ref


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_site_day_profiles_match_rules(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    expected = ref.site_day_profiles(tables)
    rows = store_run.site_day_profiles(spark, tables).collect()
    got = {(r.identifier, r.nmi_suffix, r.interval_date): r for r in rows}
    assert len(rows) == len(got)
    assert set(got) == set(expected)
    for k, e in expected.items():
        r = got[k]
        assert [Decimal(v) for v in r.slot_values] == [v.quantize(Decimal("1e-8")) for v in e["values"]], k
        assert list(r.slot_qualities) == e["flags"], k
        assert r.total_interval_value == e["total"].quantize(Decimal("1e-8"))
        assert r.unit_of_measure == e["uom"] and r.mdp_update_date_time == e["updt"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_segment_average_excluding_estimates_matches_rules(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    expected = ref.segment_avg_excluding(tables, ref.site_day_profiles(tables))
    rows = store_run.segment_profiles_jurisdiction(spark, tables).collect()
    got = {(r.jurisdiction_name, r.res_bus, r.stream_type, r.interval_date): r for r in rows}
    assert set(got) == set(expected)
    for k, (values, counts) in expected.items():
        r = got[k]
        assert list(r.slot_values) == values, k
        assert list(r.slot_counts) == counts, k
        assert r.segment_identifier == "|".join(k[:3])
