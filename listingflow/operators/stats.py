"""The listing statistics: average price and estimate, total living area and
bedrooms, per group and, optionally, per event-time window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STAT_COLUMNS = ["average_price", "total_living_area", "average_zestimate", "total_bedrooms"]
STAT_FIELDS = ["price", "livingArea", "zestimate", "bedrooms"]


def listing_measures() -> list[Column]:
    """Means skip nulls; sums skip nulls and are null, not 0, when a group
    has no value."""
    return [
        F.avg("price").alias("average_price"),
        F.sum("livingArea").cast("bigint").alias("total_living_area"),
        F.avg("zestimate").alias("average_zestimate"),
        F.sum("bedrooms").cast("bigint").alias("total_bedrooms"),
    ]


def window_stats(
    decoded: DataFrame,
    duration: str = "1 minute",
    slide: str | None = None,
    watermark: str | None = None,
    by: tuple[str, ...] = ("city",),
    extra: tuple[Column, ...] = (),
) -> DataFrame:
    """Statistics per epoch-aligned event-time window [start, start +
    duration) and `by` columns (null is a group of its own). Rows with a null
    timestamp fall in no window. With `watermark`, a stream drops rows for
    windows that ended before the watermark and append mode emits each
    window once, when it closes."""
    df = decoded.where(F.col("timestamp").isNotNull())
    if watermark:
        df = df.withWatermark("timestamp", watermark)
    win = F.window("timestamp", duration, slide) if slide else F.window("timestamp", duration)
    agg = df.groupBy(win.alias("window"), *by).agg(*listing_measures(), *extra)
    return agg.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        *by,
        *STAT_COLUMNS,
        *[c for c in agg.columns if c not in ("window", *by, *STAT_COLUMNS)],
    )


def group_stats(decoded: DataFrame, by: tuple[str, ...] = ("city", "homeType")) -> DataFrame:
    """Statistics per `by` group over all time; null is a group of its own."""
    return decoded.groupBy(*by).agg(*listing_measures())
