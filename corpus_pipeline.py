"""From raw documents to token ids: the corpus pipeline.

``run(spark, folder)`` takes the ``documents`` of a folder through all stages.  Every stage's result is
stored as Parquet and read again by the next, so a lost executor never repeats an earlier stage.

Odd rows have the same meaning in every stage.  A null or empty text counts as a text without words.  Rows without
a doc_id leave with the first stage, since nothing tells them apart.  Rows that share a doc_id are decided on
together: they stay if one of them does.  Further columns pass through the first four stages untouched.  An empty
table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.llm import byte_bpe, mixing, near_duplicates, passages, quality
from stationflow.sinks.storage import Scratch


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts, learnt from those labelled as good."""
    trusted = spark.read.parquet(f"{folder}/labels.parquet").where("quality = 1")
    good = quality.classify(docs, trusted).where("predicted = 1").select("doc_id")
    return docs.join(good, "doc_id", "left_semi")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest doc_id."""
    kept = near_duplicates.near_duplicates(docs).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that an earlier one holds; one that holds nothing else becomes blank."""
    return passages.remove_passages(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out so that their sources have the target weights; no source counts as one."""
    return mixing.apply_mix(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document of the mix: doc_id, n_tokens, ids."""
    return byte_bpe.encode_documents(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix_sources),
    ("token_ids", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` of a folder.  A stage's table is deleted once the next has read it."""
    scratch = Scratch(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for k, (name, stage) in enumerate(STAGES):
        docs = scratch.store(stage(spark, docs, folder), name, keep=k == len(STAGES) - 1)
        if k:
            scratch.drop(STAGES[k - 1][0])
    return docs
