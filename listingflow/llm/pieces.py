"""Encoding texts into the pieces of a SentencePiece vocabulary, and back.

A text is a lattice: every piece that occurs in it is an edge. Pieces are
scored by their rank in the vocabulary as in Zipf's law, and the best path is
the encoding. Further paths, from the second best on, come from an A* search
that runs backward from the end of the text; the forward Viterbi score of a
place is exactly what the rest of the way costs, so the search walks straight
along the next-best path.

No piece crosses from a word into the space before the next, so each distinct
word is solved once per batch, all words of one length together.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listingflow.sources.tables import read_table

SPACE = "▁"
#: Stand for the single bytes of characters that the vocabulary lacks.
BYTES = [chr(0x10FF00 + b) for b in range(256)]
#: Characters of text that are encoded together, about.
BATCH_CHARS = 3_000_000
FILTER_SHIFT = np.uint64(42)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


class PieceVocabulary:
    """The pieces of a model file, with their ids and scores."""

    def __init__(self, model: bytes):
        read = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.texts = [""] * read.get_piece_size()
        for i in range(len(self.texts)):
            if read.is_byte(i):
                self.texts[i] = BYTES[int(read.id_to_piece(i)[1:-1], 16)]
            elif not (read.is_control(i) or read.is_unknown(i) or read.is_unused(i)):
                self.texts[i] = read.id_to_piece(i)
        self.ids = {t: i for i, t in enumerate(self.texts) if t}
        self.longest = max(map(len, self.ids))
        # In steps of 2**-20, so that sums are exact and equal ways tie exactly.
        self.scores = np.round(-np.log(np.arange(len(self.texts)) + 10.0) * 2**20) / 2**20
        known = "".join(re.escape(t) for t in self.ids if len(t) == 1 and t != SPACE and t < BYTES[0])
        self._unknown = re.compile(f"[^ \n{known}]")

    @cached_property
    def _spelled(self) -> np.ndarray:
        return np.array(self.texts, dtype=object)

    @cached_property
    def _table(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sorted keys of all pieces, their ids, and a filter on the top bits."""
        keys = np.array([self._keys(np.array([[ord(c)] for c in t], np.uint64))[-1][0, 0] for t in self.ids], np.uint64)
        order, seen = np.argsort(keys), np.zeros(2**22, bool)
        seen[keys >> FILTER_SHIFT] = True
        return keys[order], np.array(list(self.ids.values()))[order], seen

    def _keys(self, chars: np.ndarray) -> list[np.ndarray]:
        """Keys of the substrings of each column of `chars`, by length from 1."""
        key, out = np.zeros(chars.shape, np.uint64), []
        for size in range(1, min(self.longest, len(chars)) + 1):
            key = (key[:len(chars) - size + 1] + chars[size - 1:] + np.uint64(1)) * _FACTOR
            key ^= key >> np.uint64(29)
            out.append(key)
        return out

    def escape(self, text: str) -> str:
        """`text` as the pieces spell it: a space in front, spaces as their
        sign, and characters that no piece has as single bytes."""
        plain = self._unknown.sub(lambda m: "".join(BYTES[b] for b in m[0].encode("utf-8", "surrogatepass")), text)
        return SPACE + plain.replace(" ", SPACE).replace("\n", BYTES[10])

    def decode(self, ids: np.ndarray) -> str:
        """The text that `ids` encode."""
        plain = "".join(self._spelled[ids].tolist()).replace(SPACE, " ").replace(BYTES[10], "\n")[1:]
        return _BYTE_RUN.sub(lambda m: bytes(ord(c) - 0x10FF00 for c in m[0]).decode("utf-8", "surrogatepass"), plain)

    def best(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """For each of some escaped words: how many pieces its best encoding
        has, its score, and what the second best loses; and the ids of all."""
        sizes = np.array([len(w) for w in words])
        order = np.argsort(sizes, kind="stable")
        chars = np.frombuffer("".join([words[i] for i in order]).encode("utf-32-le"), np.uint32).astype(np.uint64)
        counts, score, loss = np.zeros(len(words), int), np.zeros(len(words)), np.full(len(words), np.inf)
        found, start, at = [], 0, 0
        while start < len(order):
            size = sizes[order[start]]
            stop = min(np.searchsorted(sizes[order], size, side="right"), start + max(1, 200_000 // size))
            rows = order[start:stop]
            ids, score[rows], loss[rows] = self._solve(chars[at:at + size * len(rows)].reshape(len(rows), size).T.copy())
            counts[rows] = (ids >= 0).sum(axis=1)
            found.append(ids[ids >= 0])
            start, at = stop, at + size * len(rows)
        flat = np.concatenate(found) if found else np.empty(0, int)
        starts = np.zeros(len(words), int)
        starts[order] = np.cumsum(counts[order]) - counts[order]
        return counts, score, loss, flat[ranges(starts, counts)]

    def _solve(self, chars: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Viterbi over words of one length, one per column of `chars`: ids at
        the place where each piece starts and -1 elsewhere, scores, and losses
        of the second best."""
        keys, key_ids, seen = self._table
        size, n = chars.shape
        edges, piece = [], []
        for key in self._keys(chars):
            ids, score = np.full(key.size, -1, np.int32), np.full(key.size, -np.inf)
            likely = np.flatnonzero(seen[key.ravel() >> FILTER_SHIFT])
            wanted = key.ravel()[likely]
            place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
            real = keys[place] == wanted
            ids[likely[real]] = key_ids[place[real]]
            score[likely[real]] = self.scores[key_ids[place[real]]]
            piece.append(ids.reshape(key.shape))
            edges.append(score.reshape(key.shape))
        ahead, behind = np.full((size + 1, n), -np.inf), np.full((size + 1, n), -np.inf)
        ahead[0] = behind[size] = 0
        back = np.zeros((size + 1, n), np.int64)
        for end in range(1, size + 1):
            for k in range(min(end, len(edges))):
                way = ahead[end - k - 1] + edges[k][end - k - 1]
                np.copyto(back[end], k, where=way > ahead[end])
                np.maximum(ahead[end], way, out=ahead[end])
        for start in range(size - 1, -1, -1):
            for k in range(min(size - start, len(edges))):
                np.maximum(behind[start], behind[start + k + 1] + edges[k][start], out=behind[start])
        ids, word, end = np.full((n, size), -1, np.int32), np.arange(n), np.full(n, size)
        while len(word):
            length = back[end, word]
            begin = end - length - 1
            for k in np.unique(length):
                of = length == k
                ids[word[of], begin[of]] = piece[k][begin[of], word[of]]
                edges[k][begin[of], word[of]] = -np.inf
            word, end = word[begin > 0], begin[begin > 0]
        other = np.full(n, -np.inf)
        for k, edge in enumerate(edges):
            np.maximum(other, (ahead[:size - k] + edge + behind[k + 1:]).max(axis=0), out=other)
        return ids, ahead[size], np.maximum(ahead[size] - other, 0)


_BYTE_RUN = re.compile(f"[{BYTES[0]}-{BYTES[-1]}]+")
_WORDS = re.compile(f"{BYTES[10]}|{SPACE}*[^{SPACE}{BYTES[10]}]+|{SPACE}+")


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """start, start + 1, ... of `counts` numbers for each start, in one line."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + counts, counts)


def n_best(vocabulary: PieceVocabulary, word: str, n: int) -> list[tuple[float, list[int]]]:
    """The `n` best encodings of an escaped word with their scores, or all if
    there are fewer: Viterbi forward, then A* from the end."""
    ahead = [0.0] + [-np.inf] * len(word)
    into: list[list[tuple[int, int]]] = [[] for _ in range(len(word) + 1)]
    for end in range(1, len(word) + 1):
        for start in range(max(0, end - vocabulary.longest), end):
            piece = vocabulary.ids.get(word[start:end])
            if piece is not None:
                into[end].append((start, piece))
                ahead[end] = max(ahead[end], ahead[start] + vocabulary.scores[piece])
    found: list[tuple[float, list[int]]] = []
    # Of ways that tie, the one nearest to the start of the word goes on first.
    queue = [(-ahead[-1], len(word), 0, 0.0, ())]
    pushed = 0
    while queue and len(found) < n:
        total, place, _, behind, path = heapq.heappop(queue)
        if not place:
            ids = []
            while path:
                ids.append(path[0])
                path = path[1]
            found.append((-total, ids))
            continue
        for start, piece in into[place]:
            score = behind + vocabulary.scores[piece]
            pushed += 1
            heapq.heappush(queue, (-(ahead[start] + score), start, pushed, score, (piece, path)))
    return found


@lru_cache(1)
def load_vocabulary(model: bytes) -> PieceVocabulary:
    return PieceVocabulary(model)


def encode_batch(vocabulary: PieceVocabulary, texts: list[str], n: int) -> tuple[list[list[np.ndarray]], list[list[float]]]:
    """The `n` best encodings of each text, best first, and their scores.

    The best one joins the best encodings of its words. Another differs from
    it in at most n - 1 words, and only words that lose least by changing can
    be among them, so the search over the lattice runs for those alone."""
    words = [_WORDS.findall(vocabulary.escape(t)) if t else [] for t in texts]
    code, known = pd.factorize(np.array([w for some in words for w in some], dtype=object))
    counts, score, loss, flat = vocabulary.best(list(known))
    ids = flat[ranges((np.cumsum(counts) - counts)[code], counts[code])]
    piece_ends, totals = np.cumsum(np.r_[0, counts[code]]), np.cumsum(np.r_[0, score[code]])
    encoded, scores, start = [], [], 0
    for some in words:
        stop = start + len(some)
        best, total = ids[piece_ends[start]:piece_ends[stop]], totals[stop] - totals[start]
        ways: list[tuple[float, dict[int, list[int]]]] = [(0.0, {})]
        losses = loss[code[start:stop]]
        least = np.argpartition(losses, n - 1)[:n - 1] if len(losses) >= n else np.arange(len(losses))
        for at in least[np.isfinite(losses[least])]:
            (top, _), *others = n_best(vocabulary, some[at], n)
            ways += [(lost + top - other, changed | {int(at): path}) for lost, changed in ways for other, path in others]
            ways = sorted(ways, key=lambda way: way[0])[:n]
        encoded.append([best] + [_changed(best, piece_ends[start:stop + 1] - piece_ends[start], way) for _, way in ways[1:]])
        scores.append([total - lost for lost, _ in ways])
        start = stop
    return encoded, scores


def _changed(best: np.ndarray, ends: np.ndarray, words: dict[int, list[int]]) -> np.ndarray:
    """`best` with the pieces of some words replaced."""
    parts, done = [], 0
    for at in sorted(words):
        parts += [best[done:ends[at]], np.array(words[at], best.dtype)]
        done = ends[at + 1]
    return np.concatenate([*parts, best[done:]])


def _in_parts(texts: list[str]) -> Iterator[tuple[int, int]]:
    """Cut a batch where its parts reach BATCH_CHARS characters."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= BATCH_CHARS:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def encode_texts(docs: DataFrame, model_path: str | None = None, n: int = 2) -> DataFrame:
    """`docs` with its text replaced by `pieces`, the `n` best encodings as
    arrays of ids, best first (fewer if a text has no more), their `scores`,
    `n_pieces` of the best, and `restored`, whether it decodes to the text.

    `model_path` is a SentencePiece model with single-byte pieces, by default
    the one in the folder that TOKENIZER_DIR names. Texts are encoded whole.
    Null and empty texts have one encoding, without pieces. Other columns pass
    through."""
    with open(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    added = {"pieces": "array<array<int>>", "scores": "array<double>", "n_pieces": "int", "restored": "boolean"}
    kept = [c for c in docs.columns if c != "text" and c not in added]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = load_vocabulary(model)
        for batch in batches:
            texts = [t or "" for t in batch.column(0).to_pylist()]
            for start, stop in _in_parts(texts):
                some = texts[start:stop]
                encoded, scores = encode_batch(vocabulary, some, n)
                flat = [path for paths in encoded for path in paths]
                ways = np.cumsum([0, *map(len, encoded)]).astype(np.int32)
                pieces = pa.ListArray.from_arrays(np.cumsum([0, *map(len, flat)]).astype(np.int32),
                                                  np.concatenate(flat).astype(np.int32))
                columns = [pa.ListArray.from_arrays(ways, pieces),
                           pa.ListArray.from_arrays(ways, np.concatenate(scores)),
                           pa.array([len(paths[0]) for paths in encoded], pa.int32()),
                           pa.array([vocabulary.decode(paths[0]) == t for paths, t in zip(encoded, some)])]
                rows = batch.slice(start, stop - start).columns[1:]
                yield pa.RecordBatch.from_arrays([*rows, *columns], names=[*kept, *added])

    fields = [f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in kept] + [f"{c} {t}" for c, t in added.items()]
    return docs.select("text", *[F.col(f"`{c}`") for c in kept]).mapInArrow(encode, ", ".join(fields))


def document_pieces(spark: SparkSession, base: str) -> DataFrame:
    """The two best encodings of every document."""
    return encode_texts(read_table(spark, base, "documents").select("doc_id", "text"))
