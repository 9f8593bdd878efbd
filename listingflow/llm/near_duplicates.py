"""Near-duplicate documents: those whose sets of word shingles overlap by at
least a given share, directly or through others.

1. Each document gets a signature: the minima of many universal hash functions
   over its shingles. Documents with equal shingle sets are one from here on.
2. Bands of a few minima put documents into buckets. In each bucket the one
   with the least id is compared with all others: signatures first, then the
   full shingle sets.
3. A bucket in which some comparison failed may still hold links between its
   other members. Such buckets that share members form a family. Its documents
   are compared block by block on their full sets, except for those of its
   largest component, which need no further links among themselves; a task
   reports the links that join something, never all pairs.
4. Links are merged to components by alternating large-star and small-star.

Buckets and families have no size limit. A pair at the threshold misses every
band with a chance below one in 100,000.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listingflow.llm.components import connected_components
from listingflow.llm.rows import pack, unpack
from listingflow.operators.materialize import shared
from listingflow.sources.tables import read_table

BANDS, BAND_ROWS = 30, 5
#: Documents of a family that a task compares with as many others.
BLOCK = 256
#: Signatures that agree less than the threshold by this much end a comparison.
SIGNATURE_SLACK = 0.17
_MIX = np.uint64(0x9E3779B97F4A7C15)
_draw = np.random.default_rng(1)
_SCALE = _draw.integers(0, 2**31, BANDS * BAND_ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFT = _draw.integers(0, 2**32, BANDS * BAND_ROWS, dtype=np.uint32)


@dataclass(frozen=True)
class Rule:
    """Documents are linked when the shingles of `words` words that they share
    are at least `percent` percent of those that either has."""

    words: int = 5
    percent: int = 80


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _MIX
    return x ^ (x >> np.uint64(29))


def shingle_set(text: bytes | None, words: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of a UTF-8 text, with A-Z
    in lower case and words parted by ASCII white space. A text with fewer
    words is one shingle, one without words has none."""
    found = (text or b"").lower().split()
    if not found:
        return np.empty(0, np.uint64)
    hashes = pd.util.hash_array(np.array(found, dtype=object), categorize=False)
    width = min(words, len(found))
    total = np.full(len(hashes) - width + 1, width, np.uint64)
    for k in range(width):
        total = _mixed(total + hashes[k:len(hashes) - width + 1 + k])
    return np.unique(total)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The least value of each hash function over a set of shingles."""
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(_SCALE), 2**32 - 1, np.uint32)
    for part in range(0, len(low), 2048):
        values = _SCALE[:, None] * low[None, part:part + 2048]
        values += _SHIFT[:, None]
        np.minimum(least, values.min(axis=1), out=least)
    return least


def band_keys(minima: np.ndarray) -> np.ndarray:
    """One bucket key per band of a signature."""
    keys = np.arange(BANDS, dtype=np.uint64)
    for k in range(BAND_ROWS):
        keys = _mixed(keys * np.uint64(31) + minima.reshape(BANDS, BAND_ROWS)[:, k])
    return keys.view(np.int64)


def overlap_reaches(common: int, a: int, b: int, percent: int) -> bool:
    return 100 * common >= percent * (a + b - common)


def linked_within(ids: np.ndarray, sets: list[np.ndarray], left: np.ndarray, right: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that join the documents `ids` as far as pairs of one in `left`
    and one in `right` (positions) reach the threshold, without the links
    that close a circle."""
    sizes = np.array([len(s) for s in sets])
    values, column = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    common_values = np.flatnonzero(np.bincount(column, minlength=len(values)) > 1)
    rank = np.full(len(values), -1)
    rank[common_values] = np.arange(len(common_values))
    column = rank[column]
    row, column = row[column >= 0], column[column >= 0]
    by_column = np.argsort(column, kind="stable")
    row, column = row[by_column], column[by_column]
    common = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, len(common_values), 4096):
        a, b = np.searchsorted(column, [start, start + 4096])
        has = np.zeros((len(sets), 4096), np.float32)
        has[row[a:b], column[a:b] - start] = 1
        common += has[left] @ has[right].T
    common = common.astype(np.int64)
    near = 100 * common >= percent * (sizes[left][:, None] + sizes[right][None, :] - common)
    root = np.arange(len(ids))
    links = []
    for i, j in zip(*np.nonzero(near)):
        a, b = root[left[i]], root[right[j]]
        if a != b:
            links.append((ids[left[i]], ids[right[j]]))
            root[root == b] = a
    return links


def _sketches(docs: DataFrame, rule: Rule) -> DataFrame:
    """Per row of `docs`: doc_id, a hash of its text as `content`, n_shingles, a
    digest of the shingle set, the signature, of which one byte per minimum is enough to compare documents,
    and the keys of its bands."""

    def sketch(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for text in texts:
                shingles = shingle_set(text, rule.words)
                minima = signature(shingles)
                rows.append((len(shingles), hashlib.blake2b(shingles.tobytes(), digest_size=16).digest(),
                             minima.astype(np.uint8).tobytes(), band_keys(minima)))
            yield pd.DataFrame(rows, columns=["n_shingles", "digest", "signature", "bands"])

    schema = "n_shingles long, digest binary, signature binary, bands array<long>"
    found = F.pandas_udf(sketch, schema)(F.col("text").cast("binary"))
    return docs.select("doc_id", F.xxhash64("text").alias("content"), found.alias("s")).select("doc_id", "content", "s.*")


def _with_sets(ids: DataFrame, docs: DataFrame, rule: Rule) -> DataFrame:
    """The sets `ids` (id, and doc_id and content of a document that has the
    set) with their `shingles`."""

    def shingles(texts: pd.Series) -> pd.Series:
        return pd.Series([shingle_set(t, rule.words).tobytes() for t in texts])

    texts = docs.select("doc_id", F.xxhash64("text").alias("content"), F.col("text").cast("binary").alias("text"))
    chosen = texts.join(ids, ["doc_id", "content"])
    return chosen.select("id", F.pandas_udf(shingles, "binary")("text").alias("shingles")).dropDuplicates(["id"])


def _checked(pairs: DataFrame, signatures: DataFrame, sets: DataFrame, rule: Rule) -> DataFrame:
    """Those of `pairs` (a, b) that reach the threshold, by their signatures
    and then by their full sets."""

    def agree(a: pd.Series, b: pd.Series) -> pd.Series:
        need = (rule.percent / 100 - SIGNATURE_SLACK) * len(_SCALE)
        return pd.Series([(np.frombuffer(x, np.uint8) == np.frombuffer(y, np.uint8)).sum() >= need for x, y in zip(a, b)], dtype=bool)

    def reach(a: pd.Series, b: pd.Series) -> pd.Series:
        both = [(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)) for x, y in zip(a, b)]
        return pd.Series([overlap_reaches(len(np.intersect1d(x, y, assume_unique=True)), len(x), len(y), rule.percent)
                          for x, y in both], dtype=bool)

    def side(table: DataFrame, column: str, name: str) -> DataFrame:
        return table.select(F.col("id").alias(name), F.col(column).alias(f"{name}_{column}"))

    similar = (pairs.join(side(signatures, "signature", "a"), "a").join(side(signatures, "signature", "b"), "b")
               .filter(F.pandas_udf(agree, "boolean")("a_signature", "b_signature")).select("a", "b"))
    return (similar.join(side(sets, "shingles", "a"), "a").join(side(sets, "shingles", "b"), "b")
            .filter(F.pandas_udf(reach, "boolean")("a_shingles", "b_shingles")).select("a", "b"))


def _family_links(members: DataFrame, sets: DataFrame, rule: Rule) -> DataFrame:
    """Links between documents of one family, from `members` (family, id and
    the component that its links so far give it). Documents of the family's
    largest component are compared with the others, not with each other."""
    components = members.groupBy("family", "component").agg(F.count("*").alias("size"))
    families = components.groupBy("family").agg(F.max(F.struct("size", "component")).alias("largest"), F.sum("size").alias("all"))
    blocks = shared(families.select(
        "family", F.col("largest.component").alias("core"), F.ceil(F.col("largest.size") / BLOCK).cast("int").alias("core_blocks"),
        F.ceil((F.col("all") - F.col("largest.size")) / BLOCK).cast("int").alias("blocks")).filter("blocks > 0"))
    in_core, spot = F.col("component") == F.col("core"), F.xxhash64("id")
    # The core's blocks are numbered after the others.
    block = F.when(in_core, F.col("blocks") + F.pmod(spot, "core_blocks")).otherwise(F.pmod(spot, "blocks")).cast("int")
    last = F.when(in_core, F.col("blocks") - 1).otherwise(F.col("blocks") + F.col("core_blocks") - 1)
    dealt = members.join(blocks, "family").select("family", "id", block.alias("block"), F.explode(F.sequence(F.lit(0), last)).alias("other"))
    placed = dealt.select("family", "id", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        first = group["block"].to_numpy() == group["low"].iloc[0]
        left, right = np.flatnonzero(first), np.flatnonzero(~first)
        if not len(right):
            right = left
        sets = [np.frombuffer(s, np.uint64) for s in group["shingles"]]
        return pd.DataFrame(linked_within(group["id"].to_numpy(), sets, left, right, rule.percent), columns=["a", "b"])

    return placed.join(sets, "id").groupBy("family", "low", "high").applyInPandas(compare, "a long, b long")


def _grouped(docs: DataFrame, rule: Rule) -> DataFrame:
    """The result of `near_duplicate_components`, with a hash of each row's
    text as `content`. Distinct shingle sets are numbered, and links are
    between these numbers, so repeated ids join nothing."""
    sketches = shared(_sketches(docs.select("doc_id", "text"), rule))
    named = sketches.filter("doc_id is not null and n_shingles > 0")
    firsts = named.groupBy("digest").agg(F.min(F.struct("doc_id", "content")).alias("first"))
    # Numbered by doc_id, since the first of similar documents is mostly the one that the others came from.
    firsts = shared(firsts.select("digest", "first.*").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
                    .withColumn("id", F.monotonically_increasing_id()))
    distinct = shared(named.select("digest", "doc_id", "content", "signature", "bands").join(firsts, ["digest", "doc_id", "content"])
                      .dropDuplicates(["id"]).select("id", "signature", "bands"))

    banded = distinct.select("id", F.explode("bands").alias("bucket"))
    buckets = banded.groupBy("bucket").agg(F.min("id").alias("b"), F.count("*").alias("members")).filter("members > 1")
    in_buckets = shared(banded.join(shared(buckets), "bucket").filter("id != b")
                        .select("bucket", F.col("id").alias("a"), "b", "members"))
    pairs = shared(in_buckets.select("a", "b").distinct())
    ids = pairs.select(F.col("a").alias("id")).unionByName(pairs.select(F.col("b").alias("id"))).distinct()
    sets = shared(_with_sets(firsts.join(ids, "id").select("id", "doc_id", "content"), docs, rule))
    links = shared(_checked(pairs, distinct, sets, rule))

    failed = pairs.join(links, ["a", "b"], "left_anti")
    unsettled = in_buckets.filter("members > 2").join(failed, ["a", "b"], "left_semi").select("bucket").distinct()
    open_pairs = in_buckets.join(unsettled, "bucket", "left_semi").select("a", "b")
    families = connected_components(open_pairs).select(F.col("component").alias("family"), F.col("node").alias("id"))
    found = shared(connected_components(links).select(F.col("node").alias("id"), "component"))
    members = shared(families.join(found, "id", "left").select("family", "id", F.coalesce("component", "id").alias("component")))
    stars = found.filter("id != component").select(F.col("id").alias("a"), F.col("component").alias("b"))
    components = connected_components(stars.unionByName(_family_links(members, sets, rule)))

    linked = shared(firsts.join(components, F.col("id") == F.col("node")).select("digest", "doc_id", "component"))
    least = linked.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    joined = linked.join(least, "component").select("digest", "component_id")
    groups = shared(firsts.select("digest", "doc_id").join(joined, "digest", "left")
                    .select("digest", F.coalesce("component_id", "doc_id").alias("component_id")))
    labelled = sketches.select("doc_id", "content", "n_shingles", "digest").join(groups, "digest", "left")
    component = F.coalesce("component_id", "doc_id")
    return labelled.select("doc_id", "content", "n_shingles", component.alias("component_id"),
                           F.coalesce(F.col("doc_id") == component, component.isNull()).alias("kept"))


def near_duplicate_components(docs: DataFrame, rule: Rule = Rule()) -> DataFrame:
    """One row per row of `docs` (doc_id, text): `doc_id`, `n_shingles`, the
    size of its shingle set, `component_id`, the least doc_id that it reaches
    over links by `rule`, itself included, and `kept`, whether that is its own.

    Null and empty texts and texts without words have no shingles and no
    links. Rows that repeat a doc_id with another text each follow their own
    text. Rows without a doc_id link nothing; they get the component of the
    documents with the same shingles, or null, and are kept if it is null."""
    return _grouped(docs, rule).drop("content")


def drop_near_duplicates(docs: DataFrame, rule: Rule = Rule()) -> DataFrame:
    """`docs` with one document of each component: the one with the least
    doc_id. Rows without a doc_id stay."""
    dropped = shared(_grouped(docs, rule).filter("not kept and doc_id is not null")
                     .select(F.col("doc_id").alias("id"), "content").distinct())
    rows = pack(docs, id=F.col("doc_id"), content=F.xxhash64("text"))
    return unpack(rows.join(dropped, ["id", "content"], "left_anti"), docs.columns)


def near_copies(spark: SparkSession, base: str) -> DataFrame:
    """Every document with its group of near-duplicates, linked from 85% of
    shared shingles of three words on."""
    return near_duplicate_components(read_table(spark, base, "documents"), Rule(words=3, percent=85))
