"""Session settings the jobs rely on, and where to cut lineage.

The jobs are written for adaptive execution: joins start as sort-merge
joins and are turned into broadcast joins at run time only when the
materialised side is below ``spark.sql.autoBroadcastJoinThreshold``;
skewed shuffle partitions are split by the skew-join rule.  Long plans are
cut by checkpointing into the folder that the cluster names in
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder named by the cluster, if any."""
    try:
        value = spark.conf.get("spark.checkpoint.dir", None)
    except Exception:
        value = None
    return value or None


def shared_folder(spark: SparkSession) -> str:
    """The checkpoint folder; a local session without one uses a new temporary folder, a cluster must name one."""
    folder = spark.sparkContext.getCheckpointDir() or checkpoint_dir(spark)
    if folder:
        return folder.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    return tempfile.mkdtemp(prefix="gridledger-")


def work_folder(spark: SparkSession, name: str) -> str:
    """The path of a new folder for one run's files, below the shared folder."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the shared checkpoint folder.

    A reliable checkpoint survives the loss of the executors that computed it,
    unlike a local one, and later steps all see the same rows in the same order.
    """
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_folder(df.sparkSession))
    return df.checkpoint(eager=True)
