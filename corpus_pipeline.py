"""Prepare a corpus for training: filter, deduplicate, redact and pack ``documents``.

``run`` applies ``STAGES`` one after the other.  Each stage takes the documents
that the one before kept, written as Parquet and read again, so a stage can be
repeated without those before it.
"""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.llm import credentials, exact_dedup, quality, queries, simhash


def drop_unfit(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier finds fit for training."""
    scorer = quality.train_quality_scorer(docs, queries.review_marks(spark, sf_dir))
    return quality.classify_quality(docs, scorer).filter("kept").select(docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of equal texts, also where rows share an id or have none."""
    kept = exact_dedup.exact_duplicates(docs).filter("kept")
    repeated = kept.filter("group_size > 1").dropDuplicates(["text_sha256"])
    return kept.filter("group_size = 1").unionByName(repeated).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with close fingerprints: the one with the smallest id.

    The texts differ by now, so their hashes tell rows with the same or no id apart.
    """
    number = F.coalesce(F.lpad(F.col("doc_id").cast("string"), 20, "0"), F.lit("none"))
    keyed = docs.withColumn("row_key", F.concat(number, F.sha2(F.coalesce("text", F.lit("")), 256)))
    groups = simhash.near_duplicates(keyed, id_col="row_key", shingle=3, max_bits=3)
    listed = groups.filter("doc_id <> component_id").select(F.col("doc_id").alias("row_key"))
    return exact_dedup.drop_listed(keyed, listed, id_col="row_key").select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with their secrets replaced and their lengths counted anew."""
    return credentials.redact(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Windows of tokens that hold all documents."""
    return queries.pack_texts(docs)


STAGES = [("quality classifier", drop_unfit), ("exact dedup", drop_copies), ("SimHash near-dedup", drop_near_copies),
          ("secret scans", redact_secrets), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed pieces.

    The stages' results stay in a new folder under ``spark.checkpoint.dir``.
    """
    folder = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None) or tempfile.mkdtemp(prefix="corpus-")
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    folder = f"{folder}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
