"""The corpus operators applied to a folder of tables, each returning its full result as a digest.

Every function takes the session and the folder that holds ``documents.parquet``
and the other tables.  Vocabulary files come from the folder that the
environment variable ``TOKENIZER_DIR`` names; the driver reads them once and
sends them along with the job.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.llm import (byte_bpe, credentials, embedding_dedup, exact_dedup, language, lm_scoring, packing, page_text,
                            phrases, quality, simhash, spelling, token_counts)

WINDOW = 4096


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def vocabulary_file(name: str, folder: str | None = None) -> bytes:
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def pack_texts(docs: DataFrame) -> DataFrame:
    """Pieces of all documents in windows of 4,096 tokens, with a checksum of each piece's ids."""
    pieces = packing.document_pieces(docs, vocabulary_file("word_bpe_49k.json").decode(), window=WINDOW)
    return packing.pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), WINDOW)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pack_texts(table(spark, tables_dir, "documents"))


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return simhash.near_duplicates(table(spark, tables_dir, "documents"), shingle=3, max_bits=3)


def exact_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return exact_dedup.exact_duplicates(docs).select("doc_id", *exact_dedup.RESULT)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Languages learned from two thirds of the documents and predicted for all; ``held_out`` marks the last third."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = language.train_language_model(docs.filter(~held_out))
    found = language.identify_languages(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def review_marks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviewers' verdicts: a document of low quality or with abuse is unfit."""
    labels = table(spark, tables_dir, "labels")
    return labels.select("doc_id", F.greatest(1 - F.col("quality"), F.col("toxic")).alias("unfit"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    scorer = quality.train_quality_scorer(docs, review_marks(spark, tables_dir))
    return quality.classify_quality(docs, scorer).select("doc_id", "quality_score", "kept")


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How closely each document resembles those that reviewers found fit, against all documents."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    docs = exact_dedup.flag_listed(docs, review_marks(spark, tables_dir).filter("unfit = 0"), "fit")
    return lm_scoring.score_within(docs, target=F.col("fit"), background=F.lit(True))


def listed(spans: Column) -> Column:
    """``kind:start:end`` of all spans, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    found = credentials.find_secrets(table(spark, tables_dir, "documents"))
    strong = [kind for kind, *_ in credentials.STRONG]
    base = F.filter("spans", lambda s: s["kind"].isin(strong))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in strong]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return embedding_dedup.near_vectors(table(spark, tables_dir, "embeddings"), threshold=0.93)


def byte_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of each document's byte-level tokens and of the bytes that they decode to."""
    ranks = vocabulary_file("byte_bpe_multi_50k.tiktoken")
    found = byte_bpe.encode_documents(table(spark, tables_dir, "documents"), ranks)
    return (found.withColumn("decoded", byte_bpe.decode(F.col("ids"), ranks))
            .select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                    F.sha2("decoded", 256).alias("decoded_sha256")))


def page_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return page_text.extract_pages(table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def common_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language among those that occur at least 30 times."""
    return phrases.collocations(table(spark, tables_dir, "documents"), longest=4, least=30, covered=80, top=2000)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of all documents, and which ones exceed a context of 2,048 tokens."""
    return token_counts.count_tokens(table(spark, tables_dir, "documents"), vocabulary_file("word_bpe_49k.json").decode(), limit=2048)


def misspellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequent words and the more usual words that they may stand for; one word in 97 loses a letter, as known misspellings."""
    return spelling.spelling_variants(table(spark, tables_dir, "documents"), noise=97, shortest=5, least=3, factor=2)
