"""Hard negatives for training embeddings: rows of another label that score
nearly as high with an anchor as a row of its own label does.

Scores are inner products of whole numbers, several at a time: components of
several candidates, made positive by a shift, sit in separate fields of one
wide integer. Multiplying it by an anchor's component multiplies them all, and
no field runs over into the next, so the sums come apart into exact scores.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listingflow.operators.materialize import shared

#: Candidates and anchors that one task compares, about.
TILE, BLOCK = 16384, 4096
#: Anchors whose scores are ranked together.
RANKED = 256
#: Whole numbers below 2**53 are exact in doubles, whose products are fastest.
DOUBLE_BITS = 53
#: Fields in an integer of any width, for numbers too large for doubles.
WIDE_FIELDS = 64


class PackedVectors:
    """Candidates, one per row of `vectors`, packed for products with anchors
    whose components lie between `low` and `high`."""

    def __init__(self, vectors: np.ndarray, low: int, high: int):
        self.n, dims = vectors.shape
        self.low, self.least = int(low), int(vectors.min(initial=0))
        peak = dims * (int(high) - self.low) * (int(vectors.max(initial=0)) - self.least)
        self.width = max(1, peak.bit_length())
        doubles = 2 * self.width <= DOUBLE_BITS
        self.fields = DOUBLE_BITS // self.width if doubles else WIDE_FIELDS
        self.kind = np.int64 if doubles else object
        shifted = np.zeros((-(-self.n // self.fields) * self.fields, dims), self.kind)
        shifted[:self.n] = vectors.astype(self.kind) - self.least
        places = np.array([1 << self.width * k for k in range(self.fields)], self.kind)
        words = (shifted.reshape(-1, self.fields, dims) * places[None, :, None]).sum(axis=1)
        self.words = words.T.astype(float if doubles else object)
        self.sums = vectors.sum(axis=1)
        self.dims = dims

    def scores(self, anchors: np.ndarray) -> np.ndarray:
        """The inner product of each of `anchors` with each candidate."""
        shifted = anchors.astype(self.kind) - self.low
        products = (shifted.astype(self.words.dtype) @ self.words).astype(self.kind)
        mask = (1 << self.width) - 1
        fields = np.stack([(products >> self.width * k) & mask for k in range(self.fields)], axis=2)
        sums = fields.reshape(len(anchors), -1)[:, :self.n]
        # sum (a - low)(c - least) = a.c - least sum(a) - low sum(c) + dims low least
        return (sums + self.least * anchors.sum(axis=1)[:, None] + self.low * self.sums[None, :]
                - self.dims * self.low * self.least).astype(np.int64)


def highest(scores: np.ndarray, able: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the `k` highest `able` scores of each row, ties to the
    first column."""
    row, column = np.nonzero(able)
    order = np.lexsort((column, -scores[row, column], row))
    row, column = row[order], column[order]
    rank = np.arange(len(row)) - np.searchsorted(row, row)
    return row[rank < k], column[rank < k]


def _compared(asking: DataFrame, data: DataFrame, rows: int, anchors: int, compare, schema: str) -> DataFrame:
    """What `compare(some anchors, some rows)` finds, over blocks of anchors
    and tiles of rows that cover all pairs."""
    tiles, blocks = -(-rows // TILE), -(-anchors // BLOCK)

    def dealt(table: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        return table.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(m - 1))))

    asked = dealt(asking, "block", blocks, "tile", tiles).groupBy("block", "tile")
    return asked.cogroup(dealt(data, "tile", tiles, "block", blocks).groupBy("block", "tile")).applyInPandas(compare, schema)


def _blocks(some: pd.DataFrame, tile: pd.DataFrame):
    """Scores of the anchors `some` with the rows of `tile`, a few at a time:
    the anchors, the ids of the rows, ascending, whether labels are equal, and
    the scores."""
    if some.empty or tile.empty:
        return
    tile = tile.sort_values("vec_id")
    anchors, ids, labels = np.stack(some["vector"]), tile["vec_id"].to_numpy(), tile["label"].to_numpy()
    packed = PackedVectors(np.stack(tile["vector"]), anchors.min(), anchors.max())
    for start in range(0, len(some), RANKED):
        part = some.iloc[start:start + RANKED]
        yield part, ids, part["label"].to_numpy()[:, None] == labels, packed.scores(anchors[start:start + RANKED])


def hard_negatives(points: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, percent: int = 80) -> DataFrame:
    """For each of `anchors` (vec_id) and each of its `positives` best other
    rows of the same label, the `negatives` best rows of other labels that
    score at most as high as the positive and at least `percent` percent of
    it: anchor_id, positive_id, rank from 1, negative_id, positive_score,
    negative_score. Ties go to the smaller vec_id.

    `points` has vec_id, label and vector, an array of whole numbers; shorter
    vectors count as if filled up with zeros. Rows with a null in any of the
    three take no part. Of rows that share a vec_id the one with the least
    label and vector counts. Pairs without such negatives have no rows. Other
    columns are ignored."""
    known = points.filter("vec_id is not null and label is not null and vector is not null and not exists(vector, x -> x is null)")
    dims = known.agg(F.max(F.size("vector"))).first()[0] or 0
    filled = F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(dims) - F.size("vector")))
    data = shared(known.groupBy("vec_id").agg(F.min(F.struct("label", filled.alias("vector"))).alias("v")).select("vec_id", "v.*"))
    chosen = shared(data.join(anchors.select("vec_id"), "vec_id", "left_semi"))
    sizes = data.count(), chosen.count()
    if not dims or not sizes[1]:
        return points.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, "
                                                       "positive_score long, negative_score long")

    def alike(some: pd.DataFrame, tile: pd.DataFrame) -> pd.DataFrame:
        found = [np.empty((0, 3), np.int64)]
        for part, ids, same_label, scores in _blocks(some, tile):
            own = part["vec_id"].to_numpy()
            row, column = highest(scores, same_label & (own[:, None] != ids), positives)
            found.append(np.stack([own[row], ids[column], scores[row, column]], axis=1))
        return pd.DataFrame(np.concatenate(found), columns=["vec_id", "positive_id", "score"])

    def unlike(some: pd.DataFrame, tile: pd.DataFrame) -> pd.DataFrame:
        found = [np.empty((0, 5), np.int64)]
        for part, ids, same_label, scores in _blocks(some, tile):
            own, pairs = part["vec_id"].to_numpy(), part["pairs"].to_list()
            for k in range(max(map(len, pairs))):
                has = np.array([len(p) > k for p in pairs])
                best, positive = (np.array([p[k][name] if len(p) > k else 0 for p in pairs]) for name in ("score", "positive_id"))
                near = (percent * best[:, None] <= 100 * scores) & (scores <= best[:, None]) & has[:, None]
                row, column = highest(scores, near & ~same_label, negatives)
                found.append(np.stack([own[row], positive[row], ids[column], best[row], scores[row, column]], axis=1))
        return pd.DataFrame(np.concatenate(found), columns=["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"])

    by_score = Window.partitionBy("vec_id").orderBy(F.col("score").desc(), "positive_id")
    partners = (_compared(chosen, data, *sizes, alike, "vec_id long, positive_id long, score long")
                .withColumn("rank", F.row_number().over(by_score)).filter(F.col("rank") <= positives))
    pairs = partners.groupBy("vec_id").agg(F.collect_list(F.struct("positive_id", "score")).alias("pairs"))
    found = _compared(shared(chosen.join(pairs, "vec_id")), data, *sizes, unlike,
                      "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.col("negative_score").desc(), "negative_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
