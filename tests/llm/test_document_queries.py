"""Queries over whole tables against plain Python and DuckDB."""

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import duckdb
import pytest

from listingflow.llm.exact_duplicates import EXACT_COPIES_SQL, exact_copies
from listingflow.llm.mixing import source_mix
from listingflow.llm.nearest_vectors import TOP_INNER_PRODUCTS_SQL, closest_embeddings
from listingflow.llm.personal_data import document_personal_data
from listingflow.llm.secrets import document_secrets
from listingflow.llm.sharding import balanced_shards
from tests.conftest import data_dir
from tests.reference import load

SECRETS = {
    "assign": (r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", lambda m: len(m[2]) >= 6),
    "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
    "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 24),
}
PERSONAL = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m[0])) <= 19 and luhn(digits(m[0]))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m[0])) <= 15),
}


def digits(text):
    return re.sub("[^0-9]", "", text)


def luhn(number):
    total = 0
    for place, digit in enumerate(reversed(number)):
        value = int(digit) * (1 + place % 2)
        total += value - 9 if value > 9 else value
    return total % 10 == 0


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return data_dir(request.param)


@pytest.mark.parametrize("query,kinds,by_start", [(document_secrets, SECRETS, True), (document_personal_data, PERSONAL, False)])
def test_spans_of_the_plain_patterns(spark, folder, query, kinds, by_start):
    found = {r["doc_id"]: r for r in query(spark, folder).collect()}
    docs = load(folder, "documents")
    assert len(found) == len(docs)
    for doc in docs:
        spans = []
        for rank, (kind, (pattern, good)) in enumerate(kinds.items()):
            flags = re.IGNORECASE | re.ASCII if kind == "assign" else 0
            some = [m.span() for m in re.finditer(pattern, doc["text"] or "", flags) if good(m)]
            assert found[doc["doc_id"]][f"n_{kind}"] == len(some)
            spans += [((a, rank) if by_start else (rank, a), f"{kind}:{a}:{b}") for a, b in some]
        base = [span for _, span in sorted(spans)]
        row = found[doc["doc_id"]]
        assert row["base_sha256"] == hashlib.sha256(",".join(base).encode()).hexdigest()
        assert not Counter(base) - Counter(row["spans"].split(","))


def test_shards_hold_nearly_equal_bytes(spark, folder):
    rows, texts = balanced_shards(spark, folder).collect(), {d["doc_id"]: (d["text"] or "").encode() for d in load(folder, "documents")}
    assert {r["doc_id"]: (r["size"], r["text_crc32"]) for r in rows} == {i: (len(t) + 16, zlib.crc32(t)) for i, t in texts.items()}
    shards = defaultdict(list)
    for r in rows:
        shards[r["shard"]].append(r)
    assert all(sorted(r["slot"] for r in some) == list(range(len(some))) for some in shards.values())
    sizes = [sum(r["size"] for r in shards[n]) for n in range(40)]
    assert max(sizes) - min(sizes) <= 2 * max(r["size"] for r in rows)


def test_sources_are_taken_near_their_targets(spark, folder):
    rows = source_mix(spark, folder).collect()
    words = {d["doc_id"]: len(re.findall(r"[^\x20\x09-\x0D]+", d["text"] or "")) for d in load(folder, "documents")}
    assert {r["doc_id"]: r["size"] for r in rows} == words
    totals = Counter()
    for r in rows:
        totals[r["source"]] += r["size"]
        assert r["taken"] <= 3 * r["size"]
    sources = sorted(totals, key=lambda s: (s is None, s))
    weight = {s: 1 + i % 3 for i, s in enumerate(sources)}
    targets, left = {}, sum(totals.values())
    while len(targets) < len(sources):
        some = [s for s in sources if s not in targets]
        level = left / sum(weight[s] for s in some)
        full = [s for s in some if level * weight[s] > 3 * totals[s]]
        for s in full or some:
            targets[s] = 3 * totals[s] if full else level * weight[s]
        left -= sum(targets[s] for s in full)
    for s in sources:
        mine = [r for r in rows if r["source"] == s]
        assert all(r["target"] == pytest.approx(targets[s]) and r["source_size"] == totals[s] for r in mine)
        assert abs(sum(r["taken"] for r in mine) - targets[s]) <= max(0.05 * targets[s], 512)


@pytest.mark.parametrize("query,sql,table", [(exact_copies, EXACT_COPIES_SQL, "documents"),
                                             (closest_embeddings, TOP_INNER_PRODUCTS_SQL, "embeddings")])
def test_queries_match_their_reference_sql(spark, folder, query, sql, table):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW {table} AS SELECT DISTINCT * FROM read_parquet('{folder}/{table}.parquet')")
    want = con.sql(sql)
    got = query(spark, folder).select(*want.columns).collect()
    assert sorted(map(tuple, got), key=str) == sorted(want.fetchall(), key=str)
