"""Exact search for the vectors with the highest inner products.

Vectors are dealt to cells around a bounded number of pivots. A query visits
only the cells whose radius lets them hold a score above its k-th best in a
fixed sample. In each cell, queries and data are indexed by cover trees:
nested balls whose centres lie apart. Two trees are searched together, and a
pair of balls is passed over as a whole when no score between them can reach
the worst k-th score of the query ball's members.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from listingflow.operators.materialize import shared
from listingflow.sources.tables import read_table

#: Vectors that one task indexes, about.
TILE = 8192
#: Pivots, at most; beyond them, cells are split by hash.
MAX_PIVOTS = 1024
#: Vectors from which every query gets a first bound.
SAMPLE = 1024
#: A ball of fewer vectors, or one that would split into more balls than
#: MAX_CHILDREN, is searched with one matrix product.
LEAF, MAX_CHILDREN = 128, 16

TOP_INNER_PRODUCTS_SQL = """
WITH points AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS v FROM embeddings
    WHERE embedding IS NOT NULL AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0),
scored AS (
    SELECT q.vec_id AS query_id, d.vec_id, list_inner_product(q.v, d.v)::BIGINT AS score
    FROM points q JOIN points d ON q.vec_id % 20 = 0 AND q.vec_id <> d.vec_id)
SELECT query_id, row_number() OVER best AS rank, vec_id, score FROM scored
WINDOW best AS (PARTITION BY query_id ORDER BY score DESC, vec_id)
QUALIFY rank <= 20
"""


@dataclass
class Ball:
    """A node of a cover tree: all its `members` lie within `radius` of
    `centre`, and its children's centres are over half of that apart."""

    centre: np.ndarray
    radius: float
    members: np.ndarray
    children: list[Ball] = field(default_factory=list)


def cover_tree(points: np.ndarray, members: np.ndarray, centre: int) -> Ball:
    """The cover tree of the rows `members` of `points` around row `centre`."""
    far = np.linalg.norm(points[members] - points[centre], axis=1)
    ball = Ball(points[centre], float(far.max(initial=0)), members)
    if len(members) <= LEAF or ball.radius == 0:
        return ball
    groups, left, next_centre = [], members, centre
    while len(left):
        if len(groups) == MAX_CHILDREN:
            return ball
        far = np.linalg.norm(points[left] - points[next_centre], axis=1)
        near = far <= ball.radius / 2
        groups.append((next_centre, left[near]))
        if near.all():
            break
        next_centre = left[np.argmax(far)]
        left = left[~near]
    ball.children = [cover_tree(points, group, c) for c, group in groups]
    return ball


def top_in_tile(queries: np.ndarray, query_ids: np.ndarray, floors: np.ndarray, data: np.ndarray,
                data_ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query row, data row, score) of each query's `k` best in `data`, ties
    to the smaller id; scores below a query's floor may be left out.
    `data_ids` ascend."""
    peak = max(np.abs(queries).max(initial=1), np.abs(data).max(initial=1))
    exact = float(peak) ** 2 * data.shape[1] < 2**53
    q, d = queries.astype(np.float64), data.astype(np.float64)
    best = np.full((len(q), k), np.iinfo(np.int64).min)
    row = np.full((len(q), k), -1)
    worst = floors.copy()

    def search(a: Ball, b: Ball) -> None:
        reach = a.centre @ b.centre + a.radius * np.linalg.norm(b.centre) + b.radius * (np.linalg.norm(a.centre) + a.radius)
        if reach + 1e-9 * abs(reach) + 1e-6 < worst[a.members].min():
            return
        if b.children and (b.radius >= a.radius or not a.children):
            for child in sorted(b.children, key=lambda c: -(a.centre @ c.centre)):
                search(a, child)
        elif a.children:
            for child in a.children:
                search(child, b)
        else:
            for part in range(0, len(a.members), 256):
                compare(a.members[part:part + 256], b.members)

    def compare(i: np.ndarray, j: np.ndarray) -> None:
        scores = (q[i] @ d[j].T).astype(np.int64) if exact else queries[i] @ data[j].T
        scores[query_ids[i][:, None] == data_ids[j][None, :]] = np.iinfo(np.int64).min
        every = np.concatenate([best[i], scores], axis=1)
        rows = np.concatenate([row[i], np.broadcast_to(j, scores.shape)], axis=1)
        kth = np.partition(every, every.shape[1] - k, axis=1)[:, -k]
        for n, at in enumerate(i):
            able = np.flatnonzero(every[n] >= kth[n])
            able = able[np.lexsort((rows[n, able], ~every[n, able]))[:k]]
            best[at], row[at] = every[n, able], rows[n, able]
        worst[i] = np.maximum(worst[i], best[i, -1])

    search(cover_tree(q, np.arange(len(q)), 0), cover_tree(d, np.arange(len(d)), 0))
    found = best > np.iinfo(np.int64).min
    return np.nonzero(found)[0], row[found], best[found]


def top_inner_products(points: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The `k` vectors of `points` with the highest inner product for each of
    `queries`: query_id, rank from 1, vec_id, score; ties go to the smaller
    vec_id. Both tables hold vec_id and vector, an array of whole numbers.

    A query is never its own result. A query with fewer than `k` others gets
    all. Rows that repeat another count once. Shorter vectors count as if
    filled up with zeros. Rows without an id take no part."""
    dims = points.agg(F.max(F.size("vector"))).first()[0] or 0

    def filled(table: DataFrame) -> DataFrame:
        missing = F.greatest(F.lit(0), dims - F.size("vector"))
        return (table.filter("vec_id is not null").select(
            "vec_id", F.concat("vector", F.array_repeat(F.lit(0).cast("long"), missing)).alias("vector")).distinct())

    copies = Window.partitionBy("vector").orderBy("vec_id")
    data = shared(filled(points).withColumn("copy", F.row_number().over(copies)).filter(F.col("copy") <= k + 1).drop("copy"))
    rows = data.count()
    pick = data.orderBy(F.xxhash64("vec_id"), "vec_id").limit(max(SAMPLE, MAX_PIVOTS)).toPandas()
    if pick.empty:
        return points.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    sample_ids, sample = pick["vec_id"].to_numpy()[:SAMPLE], np.stack(pick["vector"])[:SAMPLE].astype(np.float64)
    pivots = np.stack(pick["vector"])[:min(MAX_PIVOTS, -(-rows // TILE))].astype(np.float64)

    def to_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            vectors = np.stack(batch["vector"]).astype(np.float64) if len(batch) else np.empty((0, dims))
            gaps = np.linalg.norm(vectors[:, None, :] - pivots, axis=2) if len(pivots) < 64 else np.sqrt(np.maximum(
                0, (vectors**2).sum(1)[:, None] - 2 * vectors @ pivots.T + (pivots**2).sum(1)))
            cell = gaps.argmin(axis=1)
            yield batch.assign(cell=cell, gap=np.linalg.norm(vectors - pivots[cell], axis=1))

    celled = shared(data.mapInPandas(to_cells, "vec_id long, vector array<long>, cell int, gap double"))
    cells = celled.groupBy("cell").agg(F.max("gap").alias("radius"), F.count("*").alias("n")).toPandas()
    centres, radius = pivots[cells["cell"]], cells["radius"].to_numpy()
    tiles = -(-cells["n"].to_numpy() // TILE)

    def visits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            vectors = np.stack(batch["vector"]).astype(np.float64)
            known = vectors @ sample.T
            known[batch["vec_id"].to_numpy()[:, None] == sample_ids] = -np.inf
            floor = np.partition(known, -k, axis=1)[:, -k] if len(sample) >= k else np.full(len(batch), -np.inf)
            reach = vectors @ centres.T + np.linalg.norm(vectors, axis=1)[:, None] * radius
            query, cell = np.nonzero(reach + 1e-9 * np.abs(reach) + 1e-6 >= floor[:, None])
            query, cell = np.repeat(query, tiles[cell]), np.repeat(cell, tiles[cell])
            first = np.flatnonzero(np.r_[True, (query[1:] != query[:-1]) | (cell[1:] != cell[:-1])]) if len(query) else []
            tile = np.arange(len(query)) - np.repeat(first, np.diff(np.r_[first, len(query)]).astype(int))
            yield pd.DataFrame({"vec_id": batch["vec_id"].to_numpy()[query], "vector": batch["vector"].to_numpy()[query],
                                "floor": floor[query], "cell": cells["cell"].to_numpy()[cell], "tile": tile})

    split = F.element_at(F.create_map(*[F.lit(int(x)) for pair in zip(cells["cell"], tiles) for x in pair]), F.col("cell"))
    asked = shared(filled(queries).mapInPandas(visits, "vec_id long, vector array<long>, floor double, cell int, tile int"))
    loads = shared(asked.groupBy("cell", "tile").agg(F.ceil(F.count("*") / TILE).cast("int").alias("parts")))
    held = (celled.withColumn("tile", F.pmod(F.xxhash64("vec_id"), split).cast("int")).join(loads, ["cell", "tile"])
            .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))))
    asking = asked.join(loads, ["cell", "tile"]).withColumn("part", F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int"))

    def search(some: pd.DataFrame, tile: pd.DataFrame) -> pd.DataFrame:
        if some.empty or tile.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        tile = tile.sort_values("vec_id")
        query_ids, ids = some["vec_id"].to_numpy(), tile["vec_id"].to_numpy()
        query, row, score = top_in_tile(np.stack(some["vector"]), query_ids, some["floor"].to_numpy(),
                                        np.stack(tile["vector"]), ids, k)
        return pd.DataFrame({"query_id": query_ids[query], "vec_id": ids[row], "score": score})

    key = ["cell", "tile", "part"]
    found = asking.groupBy(*key).cogroup(held.groupBy(*key)).applyInPandas(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def closest_embeddings(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """The `k` best matches of every twentieth embedding among all others, by
    inner product of the components in steps of 1/64. Embeddings that are null
    or hold a null, an infinity or a NaN take no part."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    points = read_table(spark, base, "embeddings").filter(finite).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 64)).alias("vector"))
    return top_inner_products(points, points.filter("vec_id % 20 = 0"), k)
