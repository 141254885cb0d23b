"""Stored tables that change in one step: readers keep the last complete version until the next one is complete.

A stored table is a folder.  Every write goes to a new folder ``version=<name>``
in it, which nobody reads until an empty file ``_complete-<name>`` appears beside
it.  Creating that file is one step on local disks, HDFS and object stores alike,
so a run that is killed while it writes leaves the earlier version in place, and
running it again is safe.  Readers that have begun with an earlier version can
finish.  Nothing is deleted here: old versions stay until the storage's own rules
remove them.

The profile store keeps one such table for each run date, in
``<root>/run_date=<yyyy-MM-dd>``, so reruns of one month never touch other months.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PARTITION = "run_date"
VERSION = "version"
COMPLETE = "_complete-"


def _file_system(spark: SparkSession, folder: str):
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def _names(spark: SparkSession, folder: str) -> list[str]:
    """What a folder holds; nothing if there is no such folder."""
    files, path = _file_system(spark, folder)
    return sorted(status.getPath().getName() for status in files.listStatus(path)) if files.exists(path) else []


def current_version(spark: SparkSession, folder: str) -> str | None:
    """The folder of a table's last complete version, if it has one."""
    complete = [name for name in _names(spark, folder) if name.startswith(COMPLETE)]
    return f"{folder.rstrip('/')}/{VERSION}={complete[-1].removeprefix(COMPLETE)}" if complete else None


def overwrite_table(df: DataFrame, folder: str, partition_by=()) -> None:
    """Make ``df`` the whole content of a stored table, also when ``df`` is read from it."""
    spark, folder = df.sparkSession, folder.rstrip("/")
    last = [name for name in _names(spark, folder) if name.startswith(COMPLETE)][-1:]
    number = int(last[0].removeprefix(COMPLETE).split("-")[0]) + 1 if last else 1
    name = f"{number:09d}-{uuid.uuid4().hex}"
    df.write.partitionBy(*partition_by).parquet(f"{folder}/{VERSION}={name}")
    files, marker = _file_system(spark, f"{folder}/{COMPLETE}{name}")
    files.create(marker, False).close()


def read_table(spark: SparkSession, folder: str) -> DataFrame:
    """The last complete version of a stored table."""
    version = current_version(spark, folder)
    if version is None:
        raise FileNotFoundError(f"no complete version in {folder}")
    return spark.read.parquet(version)


def slice_path(root: str, run_date: dt.date) -> str:
    return f"{root.rstrip('/')}/{PARTITION}={run_date.isoformat()}"


def replace_slice(df: DataFrame, root: str, run_date: dt.date, partition_by=()) -> None:
    """Make ``df`` the complete contents of one run's slice of the store."""
    overwrite_table(df.drop(PARTITION), slice_path(root, run_date), partition_by)


def read_store(spark: SparkSession, root: str) -> DataFrame:
    """Every run's rows with ``run_date`` as a date column."""
    root = root.rstrip("/")
    runs = [current_version(spark, f"{root}/{name}") for name in _names(spark, root) if name.startswith(f"{PARTITION}=")]
    return (spark.read.option("basePath", root).parquet(*filter(None, runs)).drop(VERSION)
            .withColumn(PARTITION, F.col(PARTITION).cast("date")))


def read_slice(spark: SparkSession, root: str, run_date: dt.date) -> DataFrame:
    return read_table(spark, slice_path(root, run_date)).withColumn(PARTITION, F.lit(run_date))


def slice_exists(spark: SparkSession, root: str, run_date: dt.date) -> bool:
    return current_version(spark, slice_path(root, run_date)) is not None


def insert_missing(store_rows: DataFrame, new: DataFrame, keys) -> DataFrame:
    """Rows of ``new`` whose key is absent from ``store_rows``, for an insert-ignore append."""
    return new.dropDuplicates(list(keys)).join(store_rows.select(*keys), list(keys), "left_anti")
