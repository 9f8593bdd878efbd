"""Top-k and quantile helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, by: list[str], order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first `k` rows of each `by` group in `order`, numbered 1..k.

    A row_number filter: Spark plans it with a partial group limit before the
    shuffle, so at most k rows per group leave each map task and a hot group
    is never sorted whole in one task.
    """
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= k)


def exact_quantiles(df: DataFrame, by: list[str], value: str, qs: list[float],
                    names: list[str], accuracy: int = 10_000) -> DataFrame:
    """Per `by` group: `_n` and, for each q in `qs` (named by `names`), the
    exact q-quantile of `value` at position 1 + (n - 1) q of the sorted
    non-null values, interpolated linearly between neighbours.

    No group is ever gathered in one place. A mergeable quantile summary
    first brackets each target position between two values whose ranks are
    within 2/accuracy of it; the rows below the bracket are only counted,
    and the few distinct values inside it are counted per value and walked
    in order to find the exact order statistics. A neighbour just outside the
    bracket is the greatest value below it or the least above it. A group of a billion rows
    thus sorts about 4/accuracy of them, ties collapsed.
    """
    margin = 2.0 / accuracy
    probes = sorted({min(1.0, max(0.0, q + d)) for q in qs for d in (-margin, margin)})
    at = {p: i for i, p in enumerate(probes)}
    x = F.col(value)
    stats = df.where(x.isNotNull()).groupBy(*by).agg(
        F.count(F.lit(1)).alias("_n"), F.percentile_approx(value, probes, accuracy).alias("_p"))
    for i, q in enumerate(qs):
        stats = stats.withColumn(f"_lo{i}", F.col("_p")[at[min(1.0, max(0.0, q - margin))]])
        stats = stats.withColumn(f"_hi{i}", F.col("_p")[at[min(1.0, max(0.0, q + margin))]])
    stats = stats.drop("_p")
    rows = join_on_keys(df.where(x.isNotNull()), stats, by)
    below = rows.groupBy(*by).agg(*[column for i in range(len(qs)) for column in (
        F.count(F.when(x < F.col(f"_lo{i}"), 1)).alias(f"_below{i}"),
        F.max(F.when(x < F.col(f"_lo{i}"), x)).alias(f"_before{i}"),
        F.min(F.when(x > F.col(f"_hi{i}"), x)).alias(f"_after{i}"))])
    inside = F.array(*[F.when((x >= F.col(f"_lo{i}")) & (x <= F.col(f"_hi{i}")), F.lit(i)) for i in range(len(qs))])
    cand = rows.select(*by, x.alias("_x"), F.explode(F.array_compact(inside)).alias("_q"))
    cand = cand.groupBy(*by, "_q", "_x").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*by, "_q").orderBy("_x").rowsBetween(Window.unboundedPreceding, 0)
    cand = cand.withColumn("_upto", F.sum("_c").over(w))
    cand = join_on_keys(join_on_keys(cand, below, by), stats.select(*by, "_n"), by)

    def of_q(name: str) -> Column:
        return F.element_at(F.array(*[F.col(f"{name}{i}") for i in range(len(qs))]), F.col("_q") + 1)

    below_q = of_q("_below")
    qv = F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("_q") + 1)
    pos = F.lit(1.0) + (F.col("_n") - 1) * qv
    first = below_q + F.col("_upto") - F.col("_c") + 1
    last = below_q + F.col("_upto")
    lo_rank, hi_rank = F.floor(pos), F.ceil(pos)
    cand = cand.select(*by, "_q", "_n", "_x", pos.alias("_pos"),
                       of_q("_before").alias("_before"), of_q("_after").alias("_after"),
                       ((lo_rank >= first) & (lo_rank <= last)).alias("_is_lo"),
                       ((hi_rank >= first) & (hi_rank <= last)).alias("_is_hi"))
    picked = cand.groupBy(*by, "_q").agg(
        F.first("_n").alias("_n"), F.first("_pos").alias("_pos"),
        F.coalesce(F.max(F.when(F.col("_is_lo"), F.col("_x"))), F.first("_before")).alias("_vlo"),
        F.coalesce(F.max(F.when(F.col("_is_hi"), F.col("_x"))), F.first("_after")).alias("_vhi"))
    val = F.col("_vlo") + (F.col("_vhi") - F.col("_vlo")) * (F.col("_pos") - F.floor("_pos"))
    wide = picked.groupBy(*by).agg(F.first("_n").alias("_n"),
                                   *[F.max(F.when(F.col("_q") == i, val)).alias(n) for i, n in enumerate(names)])
    return wide


def join_on_keys(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on `keys` with null equal to null (a null city or home type is a
    group of its own), keeping the left side's key columns."""
    renamed = right.select(*[F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)],
                           *[c for c in right.columns if c not in keys])
    cond = None
    for i, k in enumerate(keys):
        e = F.col(k).eqNullSafe(F.col(f"_key{i}"))
        cond = e if cond is None else cond & e
    return left.join(renamed, cond, how).drop(*[f"_key{i}" for i in range(len(keys))])
