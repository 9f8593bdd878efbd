"""Materialise an intermediate result that several branches of a plan read."""

from __future__ import annotations

from pyspark.sql import DataFrame


def shared(df: DataFrame) -> DataFrame:
    """Write `df` once to the session's checkpoint folder and read it back.

    A plan that reads one input in two branches (a per-bucket table joined
    back to its rows, group quartiles joined back to the listings) would
    otherwise scan and parse the feed once per branch. The checkpoint also
    cuts the lineage, so a lost executor re-reads the files instead of
    re-parsing payloads.
    """
    from listingflow.streaming.runtime import work_root

    work_root(df.sparkSession)
    return df.checkpoint(eager=True)
