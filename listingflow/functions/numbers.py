"""JSON numbers that arrive as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A JSON number, white space around it allowed: sign, whole part, decimals, exponent.
JSON_NUMBER = r"(?U)^\s*(-?)(0|[1-9][0-9]*)(?:\.([0-9]+))?(?:[eE]([-+]?[0-9]+))?\s*$"


def text_as_double(text: Column) -> Column:
    """The JSON number that `text` holds, null for other text and for numbers
    too large for a double."""
    number = F.when(text.rlike(JSON_NUMBER), F.regexp_replace(text, r"(?U)\s", "").try_cast("double"))
    return F.when(F.abs(number) < float("inf"), number)


def text_as_long(text: Column) -> Column:
    """The whole JSON number that `text` holds, exactly, with zero decimals or
    an exponent or without; null for other text, fractions and numbers beyond
    64 bits."""
    sign, whole, decimals, exponent = (F.regexp_extract(text, JSON_NUMBER, i) for i in (1, 2, 3, 4))
    digits = F.concat(whole, decimals)
    kept = F.rtrim(digits, F.lit("0"))
    power = F.when(exponent == "", 0).otherwise(exponent.try_cast("int"))
    zeros = power - F.length(decimals) + F.length(digits) - F.length(kept)
    value = F.concat(sign, kept, F.repeat(F.lit("0"), zeros.cast("int"))).try_cast("long")
    return F.when(text.rlike(JSON_NUMBER), F.when(kept == "", F.lit(0).cast("long")).when(zeros.between(0, 18), value))
