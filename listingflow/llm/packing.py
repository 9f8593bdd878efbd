"""Packing tokenised documents into as few sequences of one size as possible.

How many pieces there are of each length is all that the packing depends on:
`size` numbers, whatever the number of documents. Patterns of two or three
lengths that fill a sequence exactly are fitted to these counts by
non-negative least squares and repeated as often as the fit says, rounded down.
What is left is packed longest first, each where it leaves the least room.
The pieces themselves are then numbered within their length and look up their
place in the plan, so no step sees all of them.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listingflow.llm.prefix_sums import with_prefix_sums
from listingflow.llm.rows import pack, unpack
from listingflow.operators.materialize import shared
from listingflow.sources.tables import read_table

#: Tokens in a sequence.
SEQUENCE_TOKENS = 1024
#: Ends every document.
END_ID = 2
#: How GPT-2's byte-level BPE splits a text before it joins bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Patterns leave out pieces shorter than this share of a sequence, which fill
#: the gaps of what rounding leaves over.
FILLER = 1 / 8
#: Lengths that miss their count by less than this, or by a ten-thousandth of
#: the greatest count, are close enough, since repeats are rounded anyway.
CLOSE = 0.05


@lru_cache(1)
def load_encoding(ranks: bytes) -> tiktoken.Encoding:
    """The byte-level BPE of a file of ranks, with its end-of-text sign, which
    is one token where a text spells it out."""
    rank = {base64.b64decode(token): int(n) for token, n in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("documents", pat_str=WORDS, mergeable_ranks=rank, special_tokens={"<|endoftext|>": len(rank)})


def cut_ids(ids: bytes, size: int) -> list[tuple[int, bytes]]:
    """(start, ids) of the pieces of a document: one, or if it has over `size`
    ids as many full ones as it fills behind a first one with the rest."""
    n = len(ids) // 4
    first = (n - 1) % size + 1
    starts = [0, *range(first, n, size)]
    return [(a, ids[4 * a:4 * b]) for a, b in zip(starts, [*starts[1:], n])]


def token_pieces(docs: DataFrame, ranks_path: str | None = None, size: int = SEQUENCE_TOKENS,
                 end_id: int = END_ID) -> DataFrame:
    """The pieces of every row of `docs` (doc_id, text): doc_id, `piece` from
    0, `start`, the ids of the document before it, `length`, and `ids`, its
    ids as little-endian unsigned 32-bit numbers.

    `ranks_path` is a file of byte-level BPE ranks, by default the one in the
    folder that TOKENIZER_DIR names. Texts are encoded whole
    and followed by `end_id`; null and empty ones consist of it alone. Only
    documents of more than `size` ids are cut. Rows that repeat are documents
    of their own; other columns are left out."""
    with open(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = file.read()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding = load_encoding(ranks)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = np.array([*encoding.encode(text or "", allowed_special="all"), end_id], "<u4").tobytes()
                rows += [(doc_id, piece, start, len(part) // 4, part) for piece, (start, part) in enumerate(cut_ids(ids, size))]
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids"]).astype({"doc_id": object})

    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text")
    pieces = texts.mapInPandas(cut, "doc_id string, piece int, start long, length long, ids binary")
    return pieces.withColumn("doc_id", F.col("doc_id").cast(kind))


def full_patterns(lengths: np.ndarray, size: int) -> np.ndarray:
    """All sets of two or three of the ascending `lengths` that add up to
    `size` and of which one is over half of it: places in `lengths`, -1 for no
    third. Such a long piece needs a sequence to itself or companions."""
    place = np.full(size + 1, -1)
    place[lengths] = np.arange(len(lengths))
    a = np.flatnonzero(2 * lengths <= size)
    pairs = np.stack([a, place[size - lengths[a]], np.full(len(a), -1)], axis=1)
    triples = [np.empty((0, 3), int)]
    for i in np.flatnonzero(3 * lengths <= size):
        j = np.arange(i, np.searchsorted(lengths, (size - lengths[i]) // 2, side="right"))
        triples.append(np.stack([np.full(len(j), i), j, place[size - lengths[i] - lengths[j]]], axis=1))
    found = np.concatenate([pairs[pairs[:, 1] >= 0], *(t[t[:, 2] >= 0] for t in triples)])
    return found[np.where(found >= 0, lengths[found], 0).max(axis=1, initial=0) > size / 2]


def fit_repeats(patterns: np.ndarray, counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """How often to repeat each pattern so that the lengths used come nearest
    to `counts`: non-negative least squares by active sets, with several
    patterns entering at once. Misses count by `weights`."""
    repeats = np.zeros(len(patterns))
    scale = np.append(weights, 0.0)
    target = counts * weights

    def columns(chosen: np.ndarray) -> np.ndarray:
        matrix = np.zeros((len(counts) + 1, len(chosen)))
        for part in patterns[chosen].T:
            matrix[part, np.arange(len(chosen))] += scale[part]
        return matrix[:-1]

    used, close = np.empty(0, int), max(CLOSE, 1e-4 * target.max(initial=0))
    for _ in range(200):
        miss = np.append((target - columns(used) @ repeats[used]) * weights, 0.0)
        gain = miss[patterns].sum(axis=1)
        gain[used] = 0
        order = np.argsort(-gain)[:4 * len(counts)]
        entering, taken = [], set()
        for p in order[gain[order] > close]:
            if taken.isdisjoint(patterns[p]):
                entering.append(p)
                taken.update(patterns[p][patterns[p] >= 0])
        if not entering:
            break
        used = np.append(used, entering)
        while len(used):
            matrix = columns(used)
            best = np.linalg.solve(matrix.T @ matrix + 1e-9 * np.eye(len(used)), matrix.T @ target)
            if best.min() > 0:
                repeats[used] = best
                break
            now, low = repeats[used], best <= 0
            step = (now[low] / np.maximum(now[low] - best[low], 1e-300)).min()
            moved = now + step * (best - now)
            moved[low & (moved <= 1e-9)] = 0
            repeats[used] = moved
            used = used[moved > 0]
    return repeats


@dataclass
class Filling:
    """`times` sequences that hold the same lengths: (length, how many)."""

    parts: tuple[tuple[int, int], ...]
    times: int


def plan_sequences(counts: dict[int, int], size: int = SEQUENCE_TOKENS) -> list[Filling]:
    """Sequences of `size` that hold `counts[length]` pieces of each length."""
    left = np.zeros(size + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    plan = [Filling(((size, 1),), int(left[size]))] if left[size] else []
    left[size] = 0
    lengths = np.flatnonzero(left)
    lengths = lengths[lengths >= FILLER * size]
    patterns = full_patterns(lengths, size)
    if len(patterns):
        repeats = fit_repeats(patterns, left[lengths].astype(float), lengths / size)
        for p in np.argsort(-repeats, kind="stable"):
            parts, needed = np.unique(lengths[patterns[p][patterns[p] >= 0]], return_counts=True)
            times = int(min(repeats[p] + 0.01, (left[parts] // needed).min()))
            if times > 0:
                left[parts] -= times * needed
                plan.append(Filling(tuple(zip(parts.tolist(), needed.tolist())), times))
    return plan + pack_rest(left)


def pack_rest(left: np.ndarray) -> list[Filling]:
    """Best fit, longest first, for `left[length]` pieces of each length."""
    size = len(left) - 1
    rooms: dict[int, list[Filling]] = {size: []}
    for length in np.flatnonzero(left)[::-1].tolist():
        n = int(left[length])
        while n:
            room = min((r for r, some in rooms.items() if r >= length and some), default=size)
            if room == size:
                into = Filling((), max(1, n // (size // length)))
            else:
                into = rooms[room].pop()
            each = min(room // length, n)
            times = min(into.times, n // each)
            if times < into.times and room < size:
                rooms[room].append(Filling(into.parts, into.times - times))
            rooms.setdefault(room - each * length, []).append(Filling((*into.parts, (length, each)), times))
            n -= times * each
    return [filling for some in rooms.values() for filling in some]


def pack_pieces(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """`pieces` (length from 1 to `size`, ...) with `sequence_id`, numbered
    from 0, and `offset`, where the piece starts in its sequence; sequences
    have no gaps. Rows that repeat another are pieces of their own. Other
    columns pass through. The plan in the closure of the tasks holds a few
    numbers per possible length, not per piece."""
    named = [F.col(f"`{c}`") for c in pieces.columns]
    rows = shared(pack(pieces, length=F.col("length").cast("long"), shuffle=F.xxhash64(*named), one=F.lit(1)))
    counts = {row["length"]: row["count"] for row in rows.groupBy("length").count().collect()}
    taken = dict.fromkeys(counts, 0)
    spans, first = [], 0
    for filling in plan_sequences(counts, size):
        offset = 0
        for length, each in filling.parts:
            spans.append((length, taken[length], first, each, offset))
            taken[length] += filling.times * each
            offset += length * each
        first += filling.times
    plan = np.array(sorted(spans), np.int64).reshape(-1, 5)
    keys = (plan[:, 0] << 44) + plan[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, position: pd.Series) -> pd.DataFrame:
        at = plan[np.searchsorted(keys, (length.to_numpy() << 44) + position.to_numpy(), side="right") - 1]
        later = position.to_numpy() - at[:, 1]
        return pd.DataFrame({"sequence_id": at[:, 2] + later // at[:, 3], "offset": at[:, 4] + later % at[:, 3] * at[:, 0]})

    numbered = with_prefix_sums(rows, "length", ["shuffle"], "one")
    placed = numbered.select("row", place("length", "position").alias("place"))
    return unpack(placed, pieces.columns, sequence_id=F.col("place.sequence_id"), offset=F.col("place.offset"))


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Where every piece of every document stands in the training sequences,
    with a checksum of its ids."""
    pieces = token_pieces(read_table(spark, base, "documents"))
    return pack_pieces(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
