"""Mixing sources to target weights.

The mix is a sequence of slots. Slot k takes the k-th point of the golden
ratio sequence, which fills [0, 1) evenly at every length, and the source
whose stretch of the cumulative targets holds that point; so every part of the
mix has the sources in nearly the same shares. Each source's documents are
shuffled and cut into blocks of equal words, and its r-th slot takes block r,
starting over after the last one.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from listingflow.llm.prefix_sums import with_prefix_sums
from listingflow.llm.rows import pack, unpack
from listingflow.operators.cities import bounded_broadcast
from listingflow.operators.materialize import shared
from listingflow.sources.tables import read_table

#: A run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: Weights of the sources in code-point order, repeating.
WEIGHTS = (1, 2, 3)
#: No source is taken more often than this.
MAX_REPEATS = 3
#: Words in a block, at most.
BLOCK_WORDS = 128
#: Points lie on a grid of 2**31 steps; multiplying by the odd number next to
#: 2**31 divided by the golden ratio visits each step once before repeating.
GRID = 2**31
GOLDEN_STEP = 1327217885
#: Tables with a few rows per source go to every task up to this many rows, so
#: that documents need not meet there by source.
SPREAD_ROWS = 100_000
#: Equal cells of [0, 1) by which points and sources are joined.
CELLS = 4096


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Per row of `sizes` (source, words): its number `source_no` in code-point
    order with null last, and `target`, the words that the mix takes from it.

    Targets share the total in proportion to the weights, except that none is
    above `max_repeats` times its source; what those leave goes to the rest by
    weight. Sources reach that limit in order of words per unit of weight, so
    one pass in that order finds the common level at which the rest stand."""
    everything = Window.partitionBy(F.lit(0))
    by_name = everything.orderBy(F.col("source").asc_nulls_last())
    numbered = sizes.withColumn("source_no", F.row_number().over(by_name))
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.col("source_no") - 1) % len(weights) + 1).cast("int"))
    limited = numbered.withColumn("weight", weight).withColumn("limit", F.col("words") * max_repeats)
    by_room = everything.orderBy(F.col("limit") / F.col("weight"), "source_no")
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (F.sum("words").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0))) / F.sum("weight").over(onward)
    levelled = limited.withColumn("level", level).withColumn("full", F.col("limit") <= F.col("level") * F.col("weight"))
    common = F.min(F.when(~F.col("full"), F.struct(F.col("limit") / F.col("weight"), "source_no", "level"))).over(everything)
    return levelled.withColumn("common", common["level"]).select(
        "source", "source_no", "words",
        F.when(F.col("full"), F.col("limit")).otherwise(F.col("common") * F.col("weight")).cast("double").alias("target"))


def slot_schedule(targets: DataFrame, block_words: int = BLOCK_WORDS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """The slots of the mix in order: `slot`, `source_no`, and the `block` of
    that source that the slot takes, of `blocks` equal ones."""
    spark = targets.sparkSession
    cut = (targets.filter("words > 0").withColumn("blocks", F.ceil(F.col("words") / block_words))
           .withColumn("wanted", F.col("target") * F.col("blocks") / F.col("words")))
    so_far = Window.partitionBy(F.lit(0)).orderBy("source_no")
    total = F.sum("wanted").over(Window.partitionBy(F.lit(0)))
    stretches = shared(cut.select(
        "source_no", "blocks", total.alias("total"),
        (F.coalesce(F.sum("wanted").over(so_far.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)) / total).alias("low"),
        F.coalesce(F.sum("wanted").over(so_far.rowsBetween(Window.unboundedPreceding, 0)) / total, F.lit(1.0)).alias("high"),
        F.lead("source_no").over(so_far).isNull().alias("last")))
    slots = stretches.agg(F.round(F.max("total")).cast("long")).first()[0] or 0
    point = (F.col("id") % GRID) * GOLDEN_STEP % GRID / float(GRID)
    points = spark.range(slots).select(F.col("id").alias("slot"), point.alias("point")).withColumn(
        "cell", F.floor(F.col("point") * CELLS))
    cells = F.sequence(F.floor(F.col("low") * CELLS), F.least(F.floor(F.col("high") * CELLS), F.lit(CELLS - 1)))
    by_cell = stretches.withColumn("cell", F.explode(cells))
    held = points.join(by_cell, "cell").filter("point >= low and (point < high or last)")
    ranked = with_prefix_sums(held.select("slot", "source_no", "blocks", F.lit(1).alias("one")),
                              "source_no", ["slot"], "one")
    return (ranked.filter(F.col("position") < F.col("blocks") * max_repeats)
            .select("slot", "source_no", (F.col("position") % F.col("blocks")).alias("block"), "blocks"))


def word_count(text: str = "text") -> Column:
    """How many words a text has; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def mix_sources(docs: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """`docs` (doc_id, source, size in words, ...) with `source_size`,
    `target`, and `taken`, the words of the document that the mix takes,
    repeats counted. At most one document per source is taken in part. Texts
    are not needed here, and best left out.

    The mix holds as many words as `docs`. It depends only on the rows, not on
    how they are stored. Null sources form one source. Documents without words
    take no part and have `taken` 0. Rows that repeat another are documents of
    their own. Other columns pass through."""
    rows = shared(pack(docs, source=F.col("source"), size=F.col("size"), shuffle=F.xxhash64("doc_id", "size")))
    targets = shared(source_targets(rows.groupBy("source").agg(F.sum("size").alias("words"))))
    known = F.col("r.source").eqNullSafe(F.col("t.source"))
    numbered = rows.alias("r").join(bounded_broadcast(targets, SPREAD_ROWS).alias("t"), known).select("row", "size", "shuffle", "source_no", "words", "target")
    lined = shared(with_prefix_sums(numbered, "source_no", ["shuffle", "size"], "size"))

    uses = slot_schedule(targets, block_words).groupBy("source_no", "block").agg(F.count("*").alias("times"))
    blocks = F.ceil(F.col("words") / block_words)
    end = F.col("before") + F.col("size")
    first, last = (F.floor(x * blocks / F.col("words")) for x in (F.col("before"), end - 1))
    pieces = lined.filter("size > 0").select(
        "source_no", "position", "before", end.alias("end"), "words", blocks.alias("blocks"),
        F.explode(F.sequence(first, last)).alias("block"))
    start, stop = (F.ceil((F.col("block") + k) * F.col("words") / F.col("blocks")) for k in (0, 1))
    overlap = F.greatest(F.least("end", stop) - F.greatest("before", start), F.lit(0))
    taken = (pieces.join(uses, ["source_no", "block"]).groupBy("source_no", "position")
             .agg(F.sum(overlap * F.col("times")).alias("taken")))
    return unpack(lined.join(taken, ["source_no", "position"], "left"), docs.columns,
                  source_size=F.col("words"), target=F.col("target"),
                  taken=F.coalesce("taken", F.lit(0)).cast("long"))


def nearest_fill(gap: float, sizes: list[int], counts: list[int]) -> list[int]:
    """How many documents of each size, largest first, to take for a total near
    `gap`: those that still fit, or up to some size those and one more, if
    that comes nearer. There are `counts` of each."""
    taken, left, best, over = [], gap, gap, None
    for at, (size, count) in enumerate(zip(sizes, counts)):
        taken.append(min(count, int(left // size)))
        left -= taken[-1] * size
        if taken[-1] < count and size - left < best:
            best, over = size - left, at
    return taken if over is None or left <= best else [*taken[:over], taken[over] + 1] + [0] * (len(sizes) - over - 1)


def whole_copies(sized: DataFrame) -> DataFrame:
    """How many `copies` of each document of `sized` (doc_id, site, size,
    content, source) the mix takes: site, id, content, copies.

    Documents taken in part are first left out, or taken whole (`up`). Either
    way, the source then gets further documents or loses some, and the way
    that ends nearer to its target holds. Rows that repeat are taken equally
    often."""
    share = F.avg(F.col("taken") / F.col("size"))
    docs = shared(mix_sources(sized).filter("size > 0").groupBy("site", F.col("doc_id").alias("id"), "content").agg(
        F.sum("size").alias("words"), F.floor(share).alias("least"), F.ceil(share).alias("most"),
        F.max("target").alias("target"), F.max(F.col("target") / F.col("source_size")).alias("laps")))
    copies = F.when(F.col("up"), F.col("most")).otherwise(F.col("least"))
    gap_after = F.max("target") - F.sum(F.col("least") * F.col("words")), F.max("target") - F.sum(F.col("most") * F.col("words"))
    gaps = shared(docs.groupBy("site").agg(F.array(*(F.struct(F.lit(up).alias("up"), gap.alias("gap"))
                                                     for up, gap in enumerate(gap_after))).alias("ways"))
                  .select("site", F.inline("ways")).withColumn("up", F.col("up") == 1))
    able = F.when(F.col("gap") > 0, copies < F.ceil("laps")).otherwise(copies > F.floor("laps"))
    spare = docs.join(bounded_broadcast(gaps, SPREAD_ROWS), "site").filter(able & (F.col("words") < 2 * F.abs("gap")))
    sizes = gaps.join(spare.groupBy("site", "up", "words").agg(F.count("*").alias("n")), ["site", "up"], "left")

    def fill(ways: pd.DataFrame) -> pd.DataFrame:
        ends = []
        for up, way in ways.groupby("up"):
            gap, some = abs(way["gap"].iloc[0]), way.dropna(subset="words").sort_values("words", ascending=False)
            words = some["words"].astype("int64").tolist()
            extra = nearest_fill(gap, words, some["n"].astype("int64").tolist())
            ends.append((abs(gap - sum(w * n for w, n in zip(words, extra))), up, words, extra))
        _, up, words, extra = min(ends, key=lambda end: end[:2])
        picked = [(w, n) for w, n in zip(words, extra) if n] + [(0, 0)]
        return pd.DataFrame(picked, columns=["words", "extra"]).assign(site=ways["site"].iloc[0], up=up)

    chosen = shared(sizes.groupBy("site").applyInPandas(fill, "words long, extra long, site long, up boolean"))
    columns = ["site", "id", "content", "copies"]
    ways = bounded_broadcast(chosen.filter("extra = 0").select("site", "up"), SPREAD_ROWS)
    first = docs.join(ways, "site").withColumn("copies", copies).select(columns)
    extra = bounded_broadcast(chosen.filter("extra > 0"), SPREAD_ROWS)
    among = spare.join(extra, ["site", "up", "words"]).select(
        "site", "id", "content", "extra", F.signum("gap").cast("long").alias("copies"), F.lit(1).alias("one"),
        F.xxhash64("site", "words").alias("alike"), F.xxhash64("id", "content").alias("shuffle"))
    changes = with_prefix_sums(among, "alike", ["shuffle"], "one").filter(F.col("position") < F.col("extra")).select(columns)
    return (first.unionByName(changes).groupBy("site", "id", "content")
            .agg(F.sum("copies").cast("int").alias("copies")).filter("copies > 0"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """`docs` as the mix takes them: each row as many times as its words are
    taken, in whole documents that bring each source near its target.
    Documents without words are left out."""
    site, content = F.xxhash64("source"), F.xxhash64("text")
    copies = whole_copies(docs.select("doc_id", "source", word_count().alias("size"), site.alias("site"), content.alias("content")))
    rows = pack(docs, id=F.col("doc_id"), site=site, content=content).alias("d")
    same = (F.col("d.id").eqNullSafe(F.col("c.id")) & (F.col("d.content") == F.col("c.content"))
            & (F.col("d.site") == F.col("c.site")))
    repeated = rows.join(shared(copies).alias("c"), same).withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return unpack(repeated, docs.columns)


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """How many words of every document the mix of all documents takes."""
    docs = read_table(spark, base, "documents").select("doc_id", "source", word_count().alias("size"))
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken", "source")
