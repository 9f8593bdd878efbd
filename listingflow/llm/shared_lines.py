"""Lines that many sites repeat: menus, notices, licence lines.

How far a line spreads is the number of distinct sites that carry it. Each
line hash gets a HyperLogLog sketch of its sites, which merges in aggregation
and stays small however common the line is. Where the estimate lies near the
limit, the sites are counted exactly before the line is removed anywhere.

Short lines such as `Contact us` count too, but a few words also meet by
chance, and more often the more sites there are. They have to spread further.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listingflow.llm.rows import pack, unpack
from listingflow.operators.materialize import shared
from listingflow.sources.tables import read_table

#: A line on at least this many sites is removed.
MIN_SITES = 10
#: Shorter lines need SHORT_TIMES as many sites, and SHORT_SHARE of all sites.
MIN_CHARS = 20
SHORT_TIMES, SHORT_SHARE = 2, 0.01
#: Sketches have 2**SKETCH_BITS cells; estimates are off by 3% or so.
SKETCH_BITS = 10
#: Estimates within this share of the limit are settled by an exact count.
DOUBT = 0.2

SPREAD_LINES_SQL = f"""
WITH lines AS (SELECT source, lower(trim(unnest(string_split(text, chr(10))))) AS line FROM documents),
filled AS (SELECT coalesce(source, '') AS site, line FROM lines WHERE regexp_matches(line, '[^\\s\\pZ]'))
SELECT line, count(DISTINCT site) AS sites FROM filled GROUP BY line
HAVING sites >= CASE WHEN length(line) >= {MIN_CHARS} THEN {MIN_SITES}
    ELSE greatest({SHORT_TIMES * MIN_SITES}, {SHORT_SHARE} * (SELECT count(DISTINCT site) FROM filled)) END
"""


def _folded(line: Column) -> Column:
    return F.lower(F.trim(line))


def _key(line: Column) -> Column:
    return F.xxhash64(_folded(line))


def widespread_lines(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """The `line` values of `lines` (line, short, site) that at least
    `min_sites` distinct sites have, or for short ones, at least SHORT_TIMES
    as many and SHORT_SHARE of all sites."""
    short_sites = max(SHORT_TIMES * min_sites, SHORT_SHARE * lines.select("site").distinct().count())
    least = F.when(F.col("short"), F.lit(float(short_sites))).otherwise(F.lit(float(min_sites)))
    spread = shared(lines.groupBy("line", "short").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", SKETCH_BITS)).alias("sites"))
                    .withColumn("least", least).filter(F.col("sites") >= F.col("least") * (1 - DOUBT)))
    sure = spread.filter(F.col("sites") > F.col("least") * (1 + DOUBT)).select("line")
    doubtful = spread.filter(F.col("sites") <= F.col("least") * (1 + DOUBT)).select("line")
    counted = (lines.distinct().join(doubtful, "line", "left_semi").groupBy("line", "short").agg(F.count("*").alias("sites"))
               .filter(F.col("sites") >= least).select("line"))
    return shared(sure.unionByName(counted))


def drop_shared_lines(docs: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """`docs` (doc_id, source, text, ...) without the lines that at least
    `min_sites` sources carry, and `removed_lines`, how many those were. Lines
    of less than MIN_CHARS characters go when at least SHORT_TIMES as many
    sources, and SHORT_SHARE of all, carry them; blank lines stay.

    Lines are compared without case and surrounding spaces. Null sources count
    as one. Null texts stay null, and a text may end up empty. Rows that repeat
    are cleaned alike. Other columns pass through."""
    text = F.col("text")
    filled = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\s\p{Z}]"))
    keys = F.transform(filled, lambda line: F.struct(_key(line).alias("line"), (F.char_length(_folded(line)) < MIN_CHARS).alias("short")))
    rows = shared(docs.select("doc_id", F.xxhash64("text").alias("content"), F.xxhash64("source").alias("site"),
                              F.inline(F.array_distinct(keys))))
    common = widespread_lines(rows.select("line", "short", "site"), min_sites)
    dropped = shared(rows.join(common, "line", "left_semi").groupBy("doc_id", "content")
                     .agg(F.collect_set("line").alias("dropped")))
    packed = pack(docs, id=F.col("doc_id"), content=F.xxhash64("text")).alias("d")
    same = F.col("d.id").eqNullSafe(F.col("c.doc_id")) & (F.col("d.content") == F.col("c.content"))
    marked = packed.join(dropped.alias("c"), same, "left").select("row", F.split("row.text", "\n").alias("lines"), "dropped")
    kept = F.filter("lines", lambda line: ~F.array_contains("dropped", _key(line)))
    cleaned = marked.withColumn("kept", F.when(F.col("dropped").isNotNull(), kept).otherwise(F.col("lines")))
    return unpack(cleaned, docs.columns, text=F.when(F.col("dropped").isNull(), F.col("row.text")).otherwise(F.array_join("kept", "\n")),
                  removed_lines=F.coalesce(F.size("lines") - F.size("kept"), F.lit(0)))


def documents_without_shared_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every document without the lines that many sources carry."""
    return drop_shared_lines(read_table(spark, base, "documents").select("doc_id", "source", "text")).drop("source")
