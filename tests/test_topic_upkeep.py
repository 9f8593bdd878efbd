"""Jobs that write to the topic: nothing is lost, doubled or out of order."""

import collections
import json

import pytest
from pyspark.sql import functions as F

from listingflow.operators.positions import with_positions
from listingflow.plans import feed_health, topic_upkeep
from listingflow.sources.tables import read_table
from tests import reference as ref
from tests.conftest import data_dir
from tests.helpers import norm, rows_of


def test_positions_of_a_hot_group(spark):
    rows = spark.range(20_000).select(
        F.when(F.col("id") % 3 == 0, F.concat(F.lit("k"), F.col("id") % 50)).otherwise("hot").alias("k"),
        F.when(F.col("id") % 7 > 0, F.xxhash64("id") % 1000).alias("v"), "id")
    got = collections.defaultdict(list)
    for k, v, i, place in with_positions(rows, ["k"], ["v", "id"], "place").collect():
        got[k].append((place, v is not None, v or 0, i))
    assert sum(map(len, got.values())) == 20_000
    for placed in got.values():
        placed.sort()
        assert [p[0] for p in placed] == list(range(len(placed)))
        assert [p[1:] for p in placed] == sorted(p[1:] for p in placed)
    assert with_positions(rows.limit(0), ["k"], ["v"], "place").count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_changes_are_published_once(spark, scale, tmp_path):
    source, feed = (read_table(spark, data_dir(scale), t) for t in ("listing_source", "feed_messages"))
    topic, newest = {}, {}
    for m in ref.load(data_dir(scale), "feed_messages"):
        listing = ref.decode(m["value"])
        if listing["zpid"] is not None and listing["timestamp"]:
            topic[listing["zpid"]] = max(listing["timestamp"], topic.get(listing["zpid"], listing["timestamp"]))
    for row in ref.load(data_dir(scale), "listing_source"):
        if row["event_time"]:
            at = norm(row["event_time"])
            at = at.replace(microsecond=at.microsecond // 1000 * 1000)
            newest[row["zpid"]] = max(at, newest.get(row["zpid"], at))
    want = [(z, at, topic.get(z), "outdated" if z in topic else "missing") for z, at in newest.items() if z not in topic or topic[z] < at]

    path = str(tmp_path / "topic")
    published = topic_upkeep.publish_changes(source, feed, path)
    assert want and sorted(rows_of(published.drop("value")), key=str) == sorted(want, key=str)
    for zpid, at, value in rows_of(published.select("zpid", "source_time", "value")):
        listing = ref.decode(value)
        assert (listing["zpid"], listing["timestamp"]) == (zpid, at)
    assert spark.read.parquet(path).where("key is null").count() == len(want)
    assert topic_upkeep.publish_changes(source, feed, path).count() == 0
    assert spark.read.parquet(path).count() == len(want)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rekeyed_topic(spark, scale, tmp_path):
    old = {(m["topic"], m["partition"], m["offset"]): m for m in ref.load(data_dir(scale), "feed_messages")}
    rows = topic_upkeep.rekey_topic(spark, data_dir(scale)).collect()
    assert len(rows) == len(old)
    places, partitions = collections.defaultdict(set), collections.defaultdict(list)
    for r in rows:
        m = old[r["topic"], r["source_partition"], r["source_offset"]]
        zpid = ref.decode(m["value"])["zpid"]
        key = m["key"] if zpid is None else zpid.encode()
        assert (r["key"], r["value"]) == (key, m["value"])
        places[key].add(r["partition"])
        partitions[r["partition"]].append((r["offset"], m["broker_ts"], r["source_partition"], r["source_offset"]))
    assert all(len(p) == 1 for key, p in places.items() if key is not None)
    assert sorted(partitions) == list(range(len({p for _, p, _ in old})))
    for placed in partitions.values():
        placed.sort()
        assert [p[0] for p in placed] == list(range(len(placed)))
        assert [p[1:] for p in placed] == sorted(p[1:] for p in placed)

    topic_upkeep.write_in_order(topic_upkeep.keyed_by_listing(read_table(spark, data_dir(scale), "feed_messages")), f"{tmp_path}/feed_messages.parquet")
    kept = [ref.decode(r["value"])["zpid"] for r in feed_health.compacted_topic_view(spark, str(tmp_path)).collect()]
    listings = [zpid for zpid in kept if zpid is not None]
    assert listings and len(listings) == len(set(listings))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_restored_topic(spark, scale):
    files = collections.defaultdict(list)
    for row in sorted(ref.load(data_dir(scale), "archive_lines"), key=lambda r: (r["path"], r["line_no"])):
        files[row["path"]].append(row["line"])
    batches = {tuple(lines) for lines in files.values()}
    want = collections.Counter(line.encode() for lines in batches for line in lines if ref.is_json(line))
    rows = topic_upkeep.restore_topic_from_archive(spark, data_dir(scale)).collect()
    assert len(batches) < len(files) and collections.Counter(bytes(r["value"]) for r in rows) == want
    partitions = collections.defaultdict(list)
    for r in rows:
        listing = json.loads(r["value"])
        stamp = listing.get("timestamp") if isinstance(listing, dict) else None
        assert r["event_ms"] == (stamp if isinstance(stamp, int) else None)
        partitions[r["partition"]].append((r["offset"], r["event_ms"] or 0))
    for placed in partitions.values():
        placed.sort()
        assert [p[0] for p in placed] == list(range(len(placed)))
        assert [p[1] for p in placed] == sorted(p[1] for p in placed)


def test_files_uploaded_twice_restore_alike(spark):
    """Lines made up for this test: order and repeats tell files apart."""
    files = {"/a": ["1", "2", "2"], "/b": ["2", "1", "2"], "/c": ["1", "2"], "/d": ["1", "2", "{"], "/e": ['{"timestamp": 5}', "[7]"]}
    once = [(path, 10 * n, line) for path, lines in files.items() for n, line in enumerate(lines)]
    twice = once + [("/0" + path, n // 10, line) for path, n, line in once]
    for rows in (once, twice, [r for r in twice if r[0] != "/a"]):
        messages, rejects = topic_upkeep.archived_messages(spark.createDataFrame(rows, "path string, line_no int, line string"), 3)
        assert sorted(bytes(r["value"]) for r in messages.collect()) == sorted(line.encode() for _, _, line in once if line != "{")
        assert rejects.count() == 1
