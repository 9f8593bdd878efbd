"""Running totals over a whole table, without one task that sees all of it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listingflow.operators.materialize import shared


def with_prefix_sums(rows: DataFrame, group: str, order: list[str], size: str) -> DataFrame:
    """`rows` with `before`, the total `size` of the rows that come earlier
    in their `group` by `order`, and `position`, the number of those rows.

    Rows are dealt to tasks by range of (group, order), so a large group
    spans many tasks. Each task's total per group is one small row; summed in
    order they give where the task starts, and a running sum within the task
    does the rest. Rows that tie in `order` get any order among themselves,
    the same one throughout, since the dealt rows are written first. `rows`
    must not have columns named part, before, position, part_before or
    part_position, and `group` must not be null."""
    placed = shared(rows.repartitionByRange(group, *order).withColumn("part", F.spark_partition_id()))
    earlier = Window.partitionBy(group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy(group, "part").agg(F.sum(size).alias("total"), F.count("*").alias("n"))
              .select(group, "part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("part_before"),
                      F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("part_position")))
    within = Window.partitionBy(group, "part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    summed = (placed.withColumn("before", F.coalesce(F.sum(size).over(within), F.lit(0)))
              .withColumn("position", F.count("*").over(within)))
    return (summed.join(starts, [group, "part"])
            .withColumn("before", F.col("before") + F.col("part_before"))
            .withColumn("position", F.col("position") + F.col("part_position"))
            .drop("part", "part_before", "part_position"))
