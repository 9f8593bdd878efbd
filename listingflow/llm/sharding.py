"""Contiguous shards of near-equal byte size.

Documents in order of doc_id form one long line of bytes. Prefix sums from
per-task totals say where each document lies on it, and cutting the line at
equal distances gives the shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listingflow.llm.prefix_sums import with_prefix_sums
from listingflow.llm.rows import pack, unpack
from listingflow.operators.materialize import shared
from listingflow.sources.tables import read_table

#: Bytes counted for a row besides its text.
ROW_BYTES = 16

BALANCED_SHARD_ROWS_SQL = f"""
SELECT doc_id, coalesce(strlen(text), 0) + {ROW_BYTES} AS size, 'bytes' AS law FROM documents
"""


def shard_by_bytes(rows: DataFrame, shards: int, key: str = "doc_id", size: str = "size") -> DataFrame:
    """`rows` with `shard`, from 0 to `shards` - 1, and `slot`, the row's
    gapless place in its shard.

    Shards follow the order of `key`, nulls first, and differ in total `size`
    by no more than about one row. Rows with the same key and size take any
    order among themselves. Fewer rows than shards leave shards empty."""
    packed = pack(rows, line=F.lit(0), key=F.col(key), size=F.col(size).cast("long"), tie=F.xxhash64(*rows.columns))
    placed = shared(with_prefix_sums(packed, "line", ["key", "tie"], "size"))
    total = placed.agg(F.sum("size").alias("total"))
    middle = F.col("before") * 2 + F.col("size")
    shard = F.least(F.lit(shards - 1), F.floor(middle * shards / (F.col("total") * 2))).cast("int")
    cut = placed.join(F.broadcast(total)).withColumn("shard", F.coalesce(shard, F.lit(0)))
    firsts = cut.groupBy("shard").agg(F.min("position").alias("first"))
    return unpack(cut.join(F.broadcast(firsts), "shard"), rows.columns,
                  shard=F.col("shard"), slot=F.col("position") - F.col("first"))


def write_shards(docs: DataFrame, shards: int, path: str) -> None:
    """Write `docs` (doc_id, text, ...) as one folder `shard=N` per shard,
    each in files sorted by doc_id."""
    sized = docs.withColumn("size", F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_BYTES)
    placed = shard_by_bytes(sized, shards).drop("size")
    placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard").parquet(path)


def balanced_shards(spark: SparkSession, base: str, shards: int = 40) -> DataFrame:
    """Every document's shard and slot among `shards` shards of equal bytes."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, base, "documents").select(
        "doc_id", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return shard_by_bytes(docs, shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
