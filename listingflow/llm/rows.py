"""Helpers that keep an operator's own columns apart from the caller's."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pack(docs: DataFrame, **own: Column) -> DataFrame:
    """All columns of `docs` in one struct `row`, beside the operator's `own`
    columns, so that names in the caller's table cannot clash with them."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                       *[expr.alias(name) for name, expr in own.items()])


def unpack(packed: DataFrame, columns: list[str], **added: Column) -> DataFrame:
    """The caller's `columns` again, followed by the `added` ones; an added
    column replaces one of the same name."""
    kept = [F.col("row").getField(c).alias(c) for c in columns if c not in added]
    return packed.select(*kept, *[expr.alias(name) for name, expr in added.items()])
