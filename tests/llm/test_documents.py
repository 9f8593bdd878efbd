"""Operators over documents against brute-force results on small made-up rows,
nulls, repeated rows and clashing column names among them."""

import collections
import hashlib
import random

import pytest

from listingflow.llm.components import connected_components
from listingflow.llm.exact_duplicates import drop_copies, label_copies
from listingflow.llm.mixing import mix_sources, mixed_documents, word_count
from listingflow.llm.near_duplicates import Rule, drop_near_duplicates, near_duplicate_components
from listingflow.llm.nearest_vectors import top_inner_products
from listingflow.llm.sharding import shard_by_bytes
from listingflow.llm.shared_lines import drop_shared_lines

SCHEMA = "doc_id long, text string, source string, keep_id string"
LONG = " ".join(f"w{i}" for i in range(400))
ROWS = [(1, "Same Text", "a", "x"), (2, "same text", "b", "x"), (3, None, "a", "x"), (4, "", None, "x"),
        (5, "É x", "a", "x"), (6, "é x", "a", "x"), (7, "one", None, "x"), (7, "one", None, "x"),
        (8, LONG, "b", "x"), (9, LONG + " end", "b", "x"), (None, "no id", "a", "x"), (10, " \t\n", "a", "x")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_label_copies(docs):
    got = {(r["doc_id"], r["keep_id"], r["group_size"], r["kept"]) for r in label_copies(docs).collect()}
    assert {(1, 2, 2, False), (2, 2, 2, True), (3, 4, 2, False), (5, 5, 1, True), (6, 6, 1, True), (7, 7, 2, True),
            (None, None, 1, True)} <= got
    digests = {r["doc_id"]: r["text_sha256"] for r in label_copies(docs).collect()}
    assert digests[1] == hashlib.sha256(b"same text").hexdigest()


def test_drop_copies(docs):
    kept = drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 2, 4, 5, 6, 7, 8, 9, 10]


def test_near_duplicates(docs):
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in near_duplicate_components(docs, Rule(3, 85)).collect()}
    assert got[8] == (398, 8, True) and got[9] == (399, 8, False)
    assert got[1] == (1, 1, True) and got[2] == (1, 1, False)
    assert got[3] == (0, 3, True) and got[10] == (0, 10, True) and got[None][2]
    assert {r["doc_id"] for r in drop_near_duplicates(docs).collect()} == {None, 1, 3, 4, 5, 6, 7, 8, 10}


def test_repeated_ids_follow_their_own_texts(spark):
    one, other = ([f"{side}{i}" for i in range(100)] for side in "ab")
    rows = [(5, " ".join(one)), (5, " ".join(other)), (7, " ".join(one[:-1])), (9, " ".join(other[:-1])), (9, "a text of its own, much shorter"),
            (3, " ".join(one[1:]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r["doc_id"], r["n_shingles"], r["component_id"]) for r in near_duplicate_components(docs).collect())
    assert got == [(3, 95, 3), (5, 96, 3), (5, 96, 5), (7, 95, 3), (9, 3, 9), (9, 95, 5)]
    assert sorted(map(tuple, drop_near_duplicates(docs).collect())) == sorted([rows[5], rows[1], rows[4]])


def test_links_equal_brute_force(spark):
    """Texts of shuffled common passages, as the operator and as all pairs see them."""
    draw = random.Random(8)
    passages = [[f"p{k}w{i}" for i in range(20)] for k in range(30)]
    rows = []
    for i in range(240):
        some = draw.sample(range(12), 9) if i % 2 else draw.sample(range(30), 9)
        rows.append((1000 - i, " ".join(w for k in sorted(some) for w in passages[k])))
    rows += [(2000, rows[0][1].upper()), (2001, None), (2002, "two words")]
    sets = {}
    for i, text in rows:
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k:k + 3]) for k in range(max(1, len(words) - 2))} if words else set()
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    got = near_duplicate_components(spark.createDataFrame(rows, "doc_id long, text string"), Rule(3, 85)).collect()
    assert {(r["doc_id"], r["n_shingles"], r["component_id"], r["kept"]) for r in got} == {
        (i, len(s), group[i], group[i] == i) for i, s in sets.items()}


def test_near_duplicates_in_a_chain(spark):
    """Each text shares enough with the next, but not with those further on."""
    words = [f"v{i}" for i in range(600)]
    rows = [(i, " ".join(words[5 * i:5 * i + 200])) for i in range(40)] + [(99, "nothing like the others at all")]
    got = near_duplicate_components(spark.createDataFrame(rows, "doc_id long, text string"), Rule(3, 90)).collect()
    assert {r["component_id"] for r in got if r["doc_id"] < 99} == {0}
    assert [r["component_id"] for r in got if r["doc_id"] == 99] == [99]


def test_components(spark):
    rnd = random.Random(3)
    links = [(i, i + 1) for i in range(60) if i % 13] + [(rnd.randrange(100, 200), rnd.randrange(100, 200)) for _ in range(70)]
    root = {n: n for pair in links for n in pair}
    for _ in range(200):
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {n: root[n] for n in root if any(a != b and n in (a, b) for a, b in links)}


def test_shards(spark):
    rnd = random.Random(1)
    rows = [(i, rnd.randrange(1, 50), "x") for i in range(500)] + [(None, 3, "y"), (7, 5, "z"), (7, 5, "z")]
    got = shard_by_bytes(spark.createDataFrame(rows, "doc_id long, size long, part string"), 8).collect()
    assert len(got) == len(rows)
    shards = collections.defaultdict(list)
    for r in got:
        shards[r["shard"]].append(r)
    sizes = [sum(r["size"] for r in s) for s in shards.values()]
    assert len(sizes) == 8 and max(sizes) - min(sizes) <= 100
    for s in shards.values():
        assert sorted(r["slot"] for r in s) == list(range(len(s)))


def test_mix(spark):
    rows = [(i, "abc"[min(i % 5, 2)], " ".join(["w"] * (i % 37))) for i in range(3000)] + [(None, None, "a b"), (9999, "a", None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    sized = docs.withColumn("size", word_count())
    got = mix_sources(sized).collect()
    assert len(got) == len(rows) and all(0 <= r["taken"] <= 3 * r["size"] for r in got)
    taken, target = collections.Counter(), {}
    for r in got:
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
    total = sum(r["size"] for r in got)
    assert sum(target.values()) == pytest.approx(total)
    for source, want in target.items():
        assert abs(taken[source] - want) <= 600
    assert sorted(map(str, got)) == sorted(map(str, mix_sources(sized.repartition(7)).collect()))
    assert mixed_documents(docs).columns == docs.columns


def test_whole_documents_meet_the_targets(spark):
    """Also where one long document holds most of a source."""
    rows = [(0, "a", 9000)] + [(i, "a", 20 + i % 7) for i in range(1, 400)] + [(i, "b", 30 + i % 11) for i in range(400, 500)]
    docs = spark.createDataFrame([(i, s, " ".join(["w"] * n)) for i, s, n in rows] + [(499, "b", "w " * 33)] * 2, "doc_id long, source string, text string")
    target = {r["source"]: r["target"] for r in mix_sources(docs.withColumn("size", word_count())).collect()}
    words = collections.Counter()
    for r in mixed_documents(docs).collect():
        words[r["source"]] += len(r["text"].split())
    assert all(abs(words[s] - target[s]) <= 20 for s in "ab")


def test_shared_lines(spark):
    notice = "Read our notice on cookies here"
    rows = [(i, f"site{i}", f"{notice}\nown line number {i} of this site\nshort") for i in range(12)] + [(50, None, None)]
    got = {r["doc_id"]: (r["text"], r["removed_lines"]) for r in
           drop_shared_lines(spark.createDataFrame(rows, "doc_id long, source string, text string"), 12).collect()}
    assert got[3] == ("own line number 3 of this site\nshort", 1) and got[50] == (None, 0)
    assert drop_shared_lines(spark.createDataFrame(rows, "doc_id long, source string, text string"), 13).filter("removed_lines > 0").count() == 0


def test_short_shared_lines(spark):
    """Short lines go once they are on twice as many sites as longer ones need."""
    rows = [(i, f"site{i}", f"Contact us\n\n \t\nown {i}" + "\nand so on" * (i < 19)) for i in range(20)]
    got = drop_shared_lines(spark.createDataFrame(rows, "doc_id long, source string, text string"), 10).collect()
    assert {r["doc_id"]: (r["text"], r["removed_lines"]) for r in got} == {
        i: (f"\n \t\nown {i}" + "\nand so on" * (i < 19), 1) for i in range(20)}
    many = [(i, f"site{i}", "Contact us\nYes" if i < 25 else "Contact us") for i in range(3000)]
    got = drop_shared_lines(spark.createDataFrame(many, "doc_id long, source string, text string"), 10).collect()
    assert {r["text"] for r in got} == {"Yes", ""}


def test_top_inner_products(spark):
    rnd = random.Random(5)
    rows = [(i, [rnd.randrange(-9, 9) for _ in range(6)]) for i in range(300)] + [(i, [1, 2, 3, 4, 5, 6]) for i in range(300, 340)]
    points = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in top_inner_products(points, points.filter("vec_id % 20 = 0"), 7).collect()}
    for q, v in rows[::20]:
        best = sorted((-sum(a * b for a, b in zip(v, w)), i) for i, w in rows if i != q)[:7]
        assert [got[q, k + 1] for k in range(7)] == [(i, -s) for s, i in best]


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    for operator in (label_copies, drop_copies, near_duplicate_components, drop_shared_lines, mixed_documents):
        assert operator(empty).count() == 0
