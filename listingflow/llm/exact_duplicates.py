"""Exact duplicates: which documents carry the same text, whatever the case
of their ASCII letters, and which one of each group stays.

Copies are combined in three steps, each grouping by the whole text and not
only by its digest: within a task (map-side aggregation), then per digest and
salt, so that a text copied a billion times is merged by many tasks, then the
few salt winners of each text. Every step is a DataFrame aggregation.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listingflow.llm.rows import pack, unpack
from listingflow.operators.materialize import shared
from listingflow.sources.tables import read_table

#: Tasks that share the copies of one text in the second step.
SALTS = 64

EXACT_COPIES_SQL = """
WITH texts AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS content
    FROM documents)
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept,
       sha256(content) AS text_sha256
FROM texts
WINDOW same AS (PARTITION BY content)
"""


def ascii_lower(text: Column) -> Column:
    """`text` with A-Z in lower case and all else untouched; null is empty."""
    text = F.coalesce(text, F.lit(""))
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def copy_groups(docs: DataFrame, salts: int = SALTS) -> DataFrame:
    """One row per distinct text of `docs` (doc_id, text): its SHA-256
    `digest`, the largest doc_id as `keep_id`, and `group_size`.

    Two different texts with one SHA-256 would end the job with an error
    rather than be taken for copies."""
    content = ascii_lower(F.col("text"))
    rows = docs.select("doc_id", content.alias("content"),
                       F.pmod(F.xxhash64("doc_id"), F.lit(salts)).alias("salt"))
    rows = rows.withColumn("digest", F.unhex(F.sha2("content", 256)))
    salted = rows.groupBy("digest", "salt", "content").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("size"))
    texts = salted.groupBy("digest", "content").agg(
        F.max("keep_id").alias("keep_id"), F.sum("size").alias("size"))
    clash = F.raise_error(F.lit("different texts share one SHA-256 digest"))
    return texts.groupBy("digest").agg(
        F.max("keep_id").alias("keep_id"),
        F.when(F.count("*") == 1, F.sum("size")).otherwise(clash.cast("long")).alias("group_size"))


def label_copies(docs: DataFrame) -> DataFrame:
    """`docs` with `keep_id`, `group_size`, `kept` and `text_sha256`.

    Null and empty texts are copies of each other. Rows that repeat a doc_id
    and its text count singly in `group_size` and are all marked kept. A group
    in which no row has a doc_id keeps all its rows. An empty table gives an
    empty result; other columns pass through."""
    groups = shared(copy_groups(docs))
    rows = pack(docs, digest=F.unhex(F.sha2(ascii_lower(F.col("text")), 256)))
    joined = rows.join(groups, "digest")
    doc_id = F.col("row.doc_id")
    return unpack(joined, docs.columns, keep_id=F.col("keep_id"), group_size=F.col("group_size"),
                  kept=F.coalesce(doc_id == F.col("keep_id"), F.col("keep_id").isNull()),
                  text_sha256=F.lower(F.hex("digest")))


def drop_copies(docs: DataFrame) -> DataFrame:
    """`docs` with one row for each distinct text: the one with the largest
    doc_id, and of rows that repeat that id and text any one."""
    no_id = F.lit(-2**63)
    groups = shared(copy_groups(docs)).select("digest", F.coalesce("keep_id", no_id).alias("keep_id"))
    rows = pack(docs, digest=F.unhex(F.sha2(ascii_lower(F.col("text")), 256)), keep_id=F.coalesce("doc_id", no_id))
    key = ["digest", "keep_id"]
    return unpack(rows.join(groups, key, "left_semi").dropDuplicates(key), docs.columns)


def exact_copies(spark: SparkSession, base: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    return label_copies(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
