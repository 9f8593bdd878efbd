"""A quality score learned from pairs of documents.

By the Bradley-Terry model, the chance that one document is better than
another is the logistic function of the difference of their scores. Fitting it
to all pairs of a good and a bad document gives a linear score over features of
the text. The cut-off is the quantile of the training scores at the share of
bad documents (the middle between the quantiles 5% to either side, so that one
odd label does not move it), and scores are shifted so that it lies at
`THRESHOLD`.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listingflow.llm.rows import pack, unpack
from listingflow.operators.materialize import shared
from listingflow.operators.ranking import exact_quantiles
from listingflow.sources.tables import read_table

#: Documents that score at least this count as good.
THRESHOLD = 0.7

#: Groups of characters whose shares of a text are features.
CHARACTERS = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\t\n\r", ".,;:", "!", "?", "'\"()-",
              "*", "#$%&@^~", "|", "<>{}[]\\/=+_`")
_GROUP = np.full(256, len(CHARACTERS))
for _i, _chars in enumerate(CHARACTERS):
    _GROUP[list(_chars.encode())] = _i


def text_features(text: bytes) -> np.ndarray:
    """What the score looks at in a UTF-8 text: square roots of the shares of
    some groups of characters, of words that repeat the one before and of
    words that occurred before, and the mean length of words."""
    shares = np.bincount(_GROUP, np.bincount(np.frombuffer(text, np.uint8), minlength=256), len(CHARACTERS) + 1)
    words = text.split()
    n = max(1, len(words))
    again = sum(map(bytes.__eq__, words, words[1:])) / n
    seen = 1 - len(set(words)) / n if words else 0.0
    return np.append(np.sqrt(np.append(shares[:-1] / max(1, len(text)), [again, seen ** 4])),
                     min(3.0, np.log1p(len(text) / n) / 2))


def _features(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for texts in batches:
        yield pd.Series([text_features(t or b"") for t in texts])


@dataclass(frozen=True)
class QualityModel:
    """Score of a text: logistic(weights . features + shift)."""

    weights: np.ndarray
    shift: float

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(features @ self.weights + self.shift, -30, 30)))


def _sums_by_score(known: DataFrame, weights: np.ndarray, centre: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of the good and of the bad documents in `known` (good, features): for
    each group with scores alike to 1/8, the sum of the outer products of
    (1, features) with themselves. It holds the group's size, the sum of its
    features and that of their products."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple[bool, int], np.ndarray] = {}
        for batch in batches:
            features = batch["features"].flatten().to_numpy().reshape(batch.num_rows, len(weights))
            place = np.clip(np.rint(8 * (features - centre) @ weights), -400, 400).astype(int)
            good = batch["good"].to_numpy(zero_copy_only=False)
            rows = np.insert(features, 0, 1.0, axis=1)
            for kind in (True, False):
                for at in np.unique(place[good == kind]):
                    some = rows[(good == kind) & (place == at)]
                    sums[kind, at] = sums.get((kind, at), 0.0) + some.T @ some
        yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in sums], pa.bool_()), pa.array([at for _, at in sums], pa.int32()),
                                          pa.array([s.tobytes() for s in sums.values()], pa.binary())], ["good", "place", "sums"])

    @F.pandas_udf("binary")
    def total(parts: pd.Series) -> bytes:
        return sum(map(np.frombuffer, parts)).tobytes()

    groups = (known.mapInArrow(add_up, "good boolean, place int, sums binary")
              .groupBy("good", "place").agg(total("sums").alias("sums")).collect())
    size = len(weights) + 1
    good, bad = (np.array([np.frombuffer(g["sums"]) for g in groups if g["good"] == kind]).reshape(-1, size, size) for kind in (True, False))
    return good, bad


def _step(good: np.ndarray, bad: np.ndarray, weights: np.ndarray, ridge: np.ndarray) -> np.ndarray:
    """Newton's step towards the weights that make the good document of every
    pair likeliest to win, from sums as `_sums_by_score` returns them. Within a
    group the chance to win changes in line with the score."""
    (n, x, xx), (m, y, yy) = ((s[:, 0, 0], s[:, 0, 1:], s[:, 1:, 1:]) for s in (good, bad))
    score_x, score_y = x @ weights / n, y @ weights / m
    loses = 1 / (1 + np.exp(np.clip(score_x[:, None] - score_y, -30, 30)))
    change = loses * (1 - loses)
    spread_x, spread_y = xx @ weights - score_x[:, None] * x, yy @ weights - score_y[:, None] * y
    pull = (loses @ m) @ x - (change @ m) @ spread_x - (n @ loses) @ y - (n @ change) @ spread_y
    across = x.T @ change @ y
    curve = np.tensordot(change @ m, xx, 1) + np.tensordot(n @ change, yy, 1) - across - across.T
    pairs = n.sum() * m.sum()
    return np.linalg.solve(curve / pairs + np.diag(ridge), pull / pairs - ridge * weights)


def fit_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Learn from `docs` (doc_id, text) what `labels` (doc_id, quality) marks
    with 1 rather than 0. Every labelled document counts, and every good one is
    compared with every bad one: documents with nearly equal scores are taken
    together, so a round costs one pass over the features. Labels that are null
    or have no document are passed over. With documents of one kind only, every
    text gets that kind's side of the threshold; without any label nothing
    speaks against a text, so all count as good."""
    features = F.pandas_udf(_features, "array<double>")(F.col("text").cast("binary"))
    marked = labels.filter("quality is not null").select("doc_id", (F.col("quality") == 1).alias("good"))
    known = shared(docs.select("doc_id", features.alias("features")).join(marked, "doc_id").select("good", "features"))
    edge = np.log(THRESHOLD / (1 - THRESHOLD))
    weights = np.zeros(len(text_features(b"")))
    good, bad = _sums_by_score(known, weights, weights)
    if not len(good) or not len(bad):
        return QualityModel(weights, edge + (-1.0 if len(bad) else 1.0))
    every = good.sum(axis=0) + bad.sum(axis=0)
    n, centre = every[0, 0], every[0, 1:] / every[0, 0]
    spread = np.sqrt(np.maximum(0.0, np.diag(every)[1:] / n - centre ** 2)) + 1e-3
    for _ in range(30):
        weights = weights + (step := _step(good, bad, weights, 1e-3 * spread ** 2))
        if np.abs(step * spread).max() < 1e-4:
            break
        good, bad = _sums_by_score(known, weights, centre)
    weights = np.round(weights, 9)  # sums differ in their last digits with the order of rows
    share = bad[:, 0, 0].sum() / n
    products = F.zip_with("features", F.array(*[F.lit(float(w)) for w in weights]), lambda x, w: x * w)
    scores = known.select(F.lit(0).alias("all"), F.aggregate(products, F.lit(0.0), lambda total, p: total + p).alias("score"))
    cut = exact_quantiles(scores, ["all"], "score", [0.95 * share, min(1.0, 1.05 * share)], ["low", "high"]).first()
    return QualityModel(weights, edge - (cut["low"] + cut["high"]) / 2 + 1e-9)  # a text right at the cut-off is good


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """`docs` (text, ...) with `score`, from 0 to 1, and `predicted`, 1 from
    `THRESHOLD` on. Only the text counts; null is scored as an empty text.
    Other columns pass through."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.score(np.array([text_features(t or b"") for t in texts]).reshape(len(texts), -1)))

    rows = pack(docs, score=score(F.col("text").cast("binary")))
    return unpack(rows, docs.columns, score=F.col("score"), predicted=(F.col("score") >= THRESHOLD).cast("int"))


def held_out(doc_id: str = "doc_id"):
    """Whether a document's label is kept from training, by its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """The quality score of every document."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    labels = read_table(spark, base, "labels").filter(~held_out())
    scored = score_quality(docs, fit_quality(docs, labels))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")
