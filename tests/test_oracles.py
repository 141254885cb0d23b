"""Every query with reference SQL returns exactly the rows of its statement."""

import datetime as dt
import sys

import pytest
from gridledger.plans import profile_run
from gridledger.sources.tables import Tables
from tests.helpers import assert_same


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_missing_meter_data_matches_reference_sql(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    views = {"profiles": profile_run.site_day_profiles_for(Tables(spark, tables)).select("identifier", "nmi_suffix", "interval_date").toArrow(),
             "rejects": profile_run.rejected_reads(spark, tables).select("ident", "sufx", "idate").toArrow()}
    assert_same(profile_run.missing_meter_data(spark, tables), tables, profile_run.MISSING_METER_DATA_SQL, views)


if __name__ == "__main__":
    sys.exit(pytest.main([__file__]))
