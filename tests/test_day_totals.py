"""Day totals by quality and in kilowatt-hours, against the plain-Python profiles of every day."""

from decimal import Decimal

import pytest

from gridledger.plans import profile_run
from tests import reference_impl as ref

FAMILIES = {"estimate": "E", "actual": "A", "substitute": "S", "final": "F"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_day_totals_match_plain_python(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    profiles = {(site, suffix, day.strftime("%Y%m%d")): p
                for (site, suffix, day), p in ref.site_day_profiles(tables, "00000000", "99999999").items()}
    totals = {(r.ident, r.sufx, r.idate): r for r in profile_run.quality_totals(spark, tables).collect()}
    kwh = {(r.ident, r.sufx, r.idate): r.total_kwh for r in profile_run.to_kwh(spark, tables).collect()}
    assert set(totals) == set(kwh) == set(profiles)
    for key, p in profiles.items():
        assert kwh[key] == p["total"] * (Decimal("0.001") if p["uom"] == "WH" else 1), key
        assert (totals[key].total_interval_value, totals[key].total_interval_count) == (p["total"], 48), key
        for name, letter in FAMILIES.items():
            own = [v for v, flag in zip(p["values"], p["flags"]) if (flag or "").startswith(letter)]
            assert (totals[key][f"total_{name}_value"], totals[key][f"total_{name}_count"]) == (sum(own), len(own)), key
