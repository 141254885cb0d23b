"""Caller-supplied SQL steps run over the run's tables.

A run can carry a list of SQL statements that operators maintain next to
the jobs; they run in order over the input tables registered as temporary
views, with the run window bound as named parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridledger.config import MONTHLY_RUN
from gridledger.operators import ledger as led
from gridledger.sources.tables import SCHEMAS, Tables

# Monthly billed usage per account from current usage reads: a view of the
# reads that count, then the monthly totals over the run window.
MONTHLY_BILLED_USAGE_STEPS = (
    """
    CREATE OR REPLACE TEMPORARY VIEW current_usage AS
    SELECT b.account_id, b.meter_register_id, b.read_date, b.read_value
    FROM billed_reads b
    WHERE b.plan_type_id = 1 AND b.rev_invoice_id = -1 AND b.plan_item_type_id = 2
      AND b.generation_type IS NOT NULL AND b.generation_type <> 'ZEROREADFILLER'
    """,
    """
    SELECT account_id, date_format(read_date, 'yyyyMM') AS month,
           count(*) AS reads, sum(read_value) AS billed_kwh
    FROM current_usage
    WHERE read_date >= :start_inclusive AND read_date < :end_exclusive
    GROUP BY account_id, date_format(read_date, 'yyyyMM')
    """,
)


def run_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly billed-usage SQL steps over the run's tables."""
    t = Tables(spark, tables_dir)
    tables = {name: getattr(t, name) for name in SCHEMAS}
    params = {"start_inclusive": MONTHLY_RUN.start_inclusive, "end_exclusive": MONTHLY_RUN.end_exclusive}
    return led.run_sql(spark, MONTHLY_BILLED_USAGE_STEPS, tables, params)
