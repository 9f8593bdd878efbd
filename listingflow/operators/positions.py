"""Gapless numbers within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listingflow.operators.cities import bounded_broadcast
from listingflow.operators.materialize import shared

#: A table of starts with more rows than this is joined by a shuffle.
MAX_STARTS = 100_000


def with_positions(rows: DataFrame, group: list[str], order: list[str], name: str) -> DataFrame:
    """Add `name`: 0, 1, 2 and so on within each `group` (columns without
    nulls) by `order`, nulls first.

    Rows are sorted in ranges of group and order, so a large group takes many
    tasks. Each range counts its rows of a group, and the counts of the ranges
    before give where it starts. The result keeps the sorted ranges unless it
    holds too many groups."""
    ranged = rows.repartitionByRange(*group, *order).sortWithinPartitions(*group, *order)
    # A row's id is its range, shifted by 33 bits, plus its place there.
    placed = shared(ranged.withColumn("_id", F.monotonically_increasing_id())).withColumn("_range", F.shiftright("_id", 33))
    counts = placed.groupBy(*group, "_range").agg(F.min("_id").alias("_first"), F.count("*").alias("_rows"))
    before = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = shared(counts.select(*group, "_range", (F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first")).alias("_start")))
    numbered = placed.join(bounded_broadcast(starts, MAX_STARTS), [*group, "_range"])
    return numbered.select(*rows.columns, (F.col("_id") + F.col("_start")).alias(name))
