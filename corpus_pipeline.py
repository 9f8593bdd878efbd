"""From crawled documents to training data, in stages.

Each stage takes the documents that the one before kept, and returns those it
keeps, with the same columns; the last returns encoded texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from listingflow.llm.exact_duplicates import drop_copies
from listingflow.llm.mixing import mixed_documents
from listingflow.llm.near_duplicates import drop_near_duplicates
from listingflow.llm.pieces import encode_texts
from listingflow.llm.quality import fit_quality, held_out, score_quality
from listingflow.sources.tables import read_table
from listingflow.streaming.runtime import new_run_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality score, learned from the labels, accepts."""
    model = fit_quality(docs, read_table(spark, sf_dir, "labels").filter(~held_out()))
    return score_quality(docs, model).filter("predicted = 1").select(docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    return drop_copies(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares at least 80% of its shingles of
    five words."""
    return drop_near_duplicates(docs)


def mix_by_weight(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of every document."""
    return encode_texts(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("exact duplicates", keep_one_copy),
    ("near duplicates", keep_one_near_copy),
    ("source mix", mix_by_weight),
    ("pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of `sf_dir`, writing each result to
    the session's checkpoint folder before the next stage reads it."""
    docs = read_table(spark, sf_dir, "documents")
    folder = new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(path := f"{folder}/{number}")
        docs = spark.read.parquet(path)
    return docs
