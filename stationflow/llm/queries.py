"""The operators applied to the stored tables of a folder: job(spark, folder) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.llm import byte_bpe, language_model, mixing, near_duplicates, nearest, passages, personal_data, quality, repetition, token_files
from stationflow.session import scratch_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def token_file_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids to flat files and list the documents as read back from them."""
    root = scratch_dir(spark, "token-files")
    token_files.write_token_files(_table(spark, folder, "documents"), root)
    return token_files.read_token_files(spark, root)


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix of all sources, weighted 5, 2, 1 in turn, takes of each document."""
    return mixing.mix(_table(spark, folder, "documents"))


def byte_bpe_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document to byte-level BPE ids, decode them, and return digests of both."""
    encoded = byte_bpe.encode_documents(_table(spark, folder, "documents"))
    return byte_bpe.encoding_digests(byte_bpe.decode_documents(encoded))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents by shingles of four words."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"), shingle=4)


def repeated_passage_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that an earlier document, or the same one before, holds too."""
    return passages.repeated_passages(_table(spark, folder, "documents"))


def repetition_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document by how much it repeats itself."""
    return repetition.repetition_rules(_table(spark, folder, "documents"))


# Labels of these documents are not learnt from, so they can test the classifier.
HELD_OUT = "crc32(CAST(doc_id AS STRING)) % 5 = 0"


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's chance to be of good quality, learnt from the good ones among the labelled documents."""
    trusted = _table(spark, folder, "labels").where(f"quality = 1 AND NOT {HELD_OUT}")
    scored = quality.classify(_table(spark, folder, "documents"), trusted, learn_from=f"NOT {HELD_OUT}")
    return scored.select("doc_id", F.expr(HELD_OUT).alias("held_out"), "score", "predicted")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return nearest.nearest(_table(spark, folder, "embeddings"), "vec_id % 100 = 0")


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a language model trained on nine tenths of them."""
    held_out = "crc32(CAST(doc_id AS STRING)) % 10 = 0"
    scored = language_model.score_texts(_table(spark, folder, "documents"), learn_from=f"NOT {held_out}")
    return scored.select("doc_id", F.expr(held_out).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document, and the terms that reveal it."""
    return personal_data.personal_data_digests(personal_data.personal_data(_table(spark, folder, "documents")))
