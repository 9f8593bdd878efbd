import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from listingflow.llm.packing import cut_ids, pack_pieces, pack_rest, packed_documents, plan_sequences, token_pieces

SIGNS = "ab1' \n\t\r\x1c\x85　é中😀!.s't<|>\x00"


def check_plan(counts, size):
    plan = plan_sequences(counts, size)
    used = {}
    for filling in plan:
        assert sum(length * n for length, n in filling.parts) <= size
        for length, n in filling.parts:
            used[length] = used.get(length, 0) + n * filling.times
    assert used == counts
    return sum(f.times for f in plan)


def test_a_plan_holds_every_piece_once_and_wastes_little():
    draw = np.random.default_rng(3)
    for n, low, high in ((1, 1, 9), (40, 1, 65), (3000, 1, 65), (3000, 30, 65), (500, 3, 12), (5000, 40, 64)):
        counts = {int(k): int(c) for k, c in zip(*np.unique(draw.integers(low, high, n), return_counts=True))}
        left = np.zeros(65, int)
        left[list(counts)] = list(counts.values())
        sequences = check_plan(counts, 64)
        assert sequences <= 1.01 * sum(f.times for f in pack_rest(left)) + 1
        least = max(-(-sum(k * c for k, c in counts.items()) // 64), sum(c for k, c in counts.items() if k > 32))
        assert least <= sequences <= 1.06 * least + 1
    assert check_plan({}, 64) == 0


def test_only_long_documents_are_cut():
    for n in (1, 7, 8, 9, 16, 17, 24):
        ids = np.arange(n, dtype="<u4").tobytes()
        pieces = cut_ids(ids, 8)
        assert b"".join(part for _, part in pieces) == ids
        assert [len(part) // 4 for _, part in pieces[1:]] == [8] * (len(pieces) - 1)
        assert len(pieces) == -(-n // 8)


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(5)
    some = ["".join(draw.choices(SIGNS, k=draw.randint(0, 30))) for _ in range(300)]
    return [None, "", " ", "a" * 20_000, "stop <|endoftext|> here", *some, *some[:50]]


def test_documents_are_packed_as_the_tokenizer_encodes_them(spark, texts, tmp_path):
    rows = [(i if i % 50 else None, t, "x", i) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, ids string, sequence_id int").coalesce(1).write.parquet(
        f"{tmp_path}/documents.parquet")
    found = packed_documents(spark, str(tmp_path)).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = []
    for doc_id, text, *_ in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        first = (len(ids) - 1) % 1024 + 1
        starts = [0, *range(first, len(ids), 1024)]
        want += [(doc_id, k, a, b - a, zlib.crc32(ids[a:b].tobytes()))
                 for k, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids)]))]
    key = str
    assert sorted(((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in found), key=key) == sorted(want, key=key)
    sequences = {}
    for r in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 1024
    assert len(sequences) <= -(-sum(r.length for r in found) // 1024) + 1


def test_nothing_packs_to_nothing_and_other_columns_stay(spark):
    none = pack_pieces(token_pieces(spark.createDataFrame([], "doc_id string, text string")))
    assert none.count() == 0
    rows = pack_pieces(spark.createDataFrame([(3, "a"), (3, "a"), (8, None)], "length int, offset string"), 8)
    assert sorted((r.length, r.offset) for r in rows.collect()) == [(3, 0), (3, 3), (8, 0)]
