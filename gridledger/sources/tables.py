"""Declared schemas of the input tables and a reader that applies them.

Inputs are read with an explicit ``StructType`` so that a drifting file
fails loudly instead of silently changing types, and so that Parquet column
pruning and filter pushdown see the exact columns each job selects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, I, D, TS, B = (T.StringType(), T.LongType(), T.IntegerType(), T.DateType(),
                     T.TimestampType(), T.BinaryType())
NTZ = T.TimestampNTZType()
ENERGY = T.DecimalType(20, 8)
MONEY = T.DecimalType(18, 4)
RATE = T.DecimalType(12, 6)


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    # One packed meter-data item per site, channel, day and version.
    "meter_reads": _schema(
        ("read_id", L), ("ver", S), ("ident", S), ("sufx", S), ("idate", S), ("ilen", S),
        ("data", B), ("ps", S), ("qm", S), ("si", S), ("ei", S), ("uom", S), ("updt", S),
        ("fdte", S), ("cfg", S), ("sn", S), ("reg", S), ("mdm", S), ("msat", S), ("di", S),
        ("from_party", S), ("to_party", S), ("source_rank", I)),
    "utilities": _schema(
        ("id", L), ("identifier", S), ("cust_class_code", S), ("jurisdiction_name", S),
        ("network_name", S), ("service_type", S)),
    "utility_details": _schema(
        ("id", L), ("utility_id", L), ("utility_tni_name", S), ("utility_status", S),
        ("utility_classification", S), ("start_date", D), ("end_date", D)),
    "meter_registers": _schema(
        ("id", L), ("utility_id", L), ("meter_id", L), ("meter_serial", S),
        ("meter_installation_type", S), ("suffix_id", S), ("register_id", S),
        ("controlled_load", S), ("direction_indicator", S), ("stream_mapping", S),
        ("unit_of_measure", S), ("time_set_id", L)),
    "register_details": _schema(
        ("id", L), ("meter_register_id", L), ("status", S), ("start_date", D), ("end_date", D)),
    "accounts": _schema(
        ("id", L), ("service_type", S), ("journal_segment", S), ("open_date", D),
        ("close_date", D)),
    "account_utilities": _schema(("id", L), ("account_id", L), ("utility_id", L)),
    "billed_reads": _schema(
        ("id", L), ("account_id", L), ("meter_register_id", L), ("time_set_id", L),
        ("plan_type_id", L), ("plan_item_type_id", L), ("rev_invoice_id", L),
        ("invoice_run_id", L), ("read_date", D), ("read_value", ENERGY),
        ("generation_type", S), ("cr_process", S), ("cr_date", TS)),
    "line_items": _schema(
        ("line_id", L), ("account_id", L), ("start_inclusive", D), ("end_exclusive", D),
        ("plan_item_type_name", S), ("time_class_name", S), ("quantity", ENERGY),
        ("net_amount", MONEY), ("discount_net", MONEY), ("discount_net_propensity", MONEY),
        ("ili_state", S), ("discount_state", S), ("feature_type_name", S), ("fuel", S)),
    "time_shifts": _schema(
        ("id", L), ("jurisdiction_name", S), ("start_date", D), ("end_date", D),
        ("prev_time_shift", I), ("next_time_shift", I), ("left_time_shift", I),
        ("right_time_shift", I)),
    "tariffs": _schema(
        ("id", L), ("jurisdiction_name", S), ("fuel", S), ("plan_item_type_name", S),
        ("time_class_name", S), ("time_set_id", L), ("day_type", S), ("start_row", I),
        ("end_row", I), ("start_date", D), ("end_date", D), ("rate", RATE)),
    "site_messages": _schema(
        ("delivery_id", L), ("message_id", S), ("event_source", S), ("received_at", TS),
        ("receive_count", I), ("body", S)),
    "line_approvals": _schema(
        ("id", L), ("line_id", L), ("rule_name", S), ("approved_by", S), ("approved_at", NTZ)),
    "jobs": _schema(
        ("id", L), ("job_type_id", L), ("status", S), ("created_at", NTZ), ("start_time", NTZ), ("end_time", NTZ)),
    "job_types": _schema(("id", L), ("name", S)),
    "job_errors": _schema(("id", L), ("job_id", L), ("logged_at", NTZ), ("payload", S)),
}

# Tables that do not grow with the number of sites: a few rows per
# jurisdiction and year.  Only these are broadcast unconditionally.
FIXED_TABLES = frozenset({"time_shifts", "tariffs"})


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy accessor for the tables of one folder: ``Tables(spark, d).meter_reads``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.dir, name)
        raise AttributeError(name)
