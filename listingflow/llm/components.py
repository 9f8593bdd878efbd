"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listingflow.operators.materialize import shared
from listingflow.streaming.runtime import new_run_dir

#: Links in one partition of a round's result, about, so that a small graph is
#: not spread over many tiny files.
PARTITION_LINKS = 500_000


def _written(links: DataFrame) -> DataFrame:
    """`links` written as a table under the checkpoint folder and read back. Its
    size is then known from its files; a checkpoint keeps the planner's
    estimate, whose digits double with every join of a round."""
    path = new_run_dir(links.sparkSession, "links")
    links.write.parquet(path)
    return links.sparkSession.read.schema(links.schema).parquet(path)


def _stars(links: DataFrame, large: bool, partitions: int) -> DataFrame:
    """One star step over `links` (a > b). The large star links every larger
    neighbour of a node to the least of the node and its neighbours; the small
    star does so for the node itself and its smaller neighbours."""
    near = links.select(F.col("a").alias("node"), F.col("b").alias("other"))
    if large:
        near = near.unionByName(links.select(F.col("b").alias("node"), F.col("a").alias("other")))
    least = shared(near.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least")).coalesce(partitions))
    pairs = near.join(least, "node").select("node", F.col("other").alias("a"), F.col("least").alias("b"))
    if large:
        pairs = pairs.filter("a > node").select("a", "b")
    else:
        pairs = pairs.select("a", "b").unionByName(least.select(F.col("node").alias("a"), F.col("least").alias("b")))
    return _written(pairs.filter("a > b").distinct().coalesce(partitions))


def connected_components(links: DataFrame) -> DataFrame:
    """`node` and `component`, the least node it can reach, for every node of
    `links` (columns a and b, whole numbers).

    Large-star and small-star steps alternate until no link changes, when each
    component is one star around its least node. The number of rounds grows
    with the logarithm of the longest path, and links never become more than
    they were by more than one per node. Links with a null and links of a node
    to itself add nothing."""
    links = _written(links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state, before = (links.count(), None), None
    while state != before:
        before, partitions = state, 1 + state[0] // PARTITION_LINKS
        links = _stars(_stars(links, True, partitions), False, partitions)
        state = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
