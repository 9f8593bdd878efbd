"""A consumer group's archive is brought up to date once, whatever fails."""

import pytest

from listingflow.plans import archive, catch_up, feed_health
from listingflow.sources.tables import read_table
from listingflow.sources.topic import read_feed_files, starting_offsets
from tests import reference as ref

POSITION = ["topic", "partition", "offset"]


def archived(spark, root):
    return [r for r in spark.read.option("recursiveFileLookup", "true").parquet(f"{root}/archive").select(POSITION).collect()]


def test_everything_unread_is_archived_once(spark, base, tmp_path, monkeypatch):
    feed, offsets, root = read_table(spark, base, "feed_messages"), read_table(spark, base, "group_offsets"), str(tmp_path)
    starts = {(r["topic"], r["partition"]): r for r in feed_health.resume_positions(spark, base).collect()}
    unread = [m for m in ref.load(base, "feed_messages") if m["offset"] >= starts[m["topic"], m["partition"]]["start_offset"]]
    valid = sorted((m["topic"], m["partition"], m["offset"]) for m in unread if ref.is_json(ref.payload_text(m["value"])))
    assert valid and sum(r["to_read"] for r in starts.values()) == len(unread)

    with monkeypatch.context() as failing:
        failing.setattr(catch_up.F, "current_timestamp", lambda: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            catch_up.catch_up(feed, offsets, "grp-archive", root)
    assert catch_up.read_commits(spark, root, offsets).count() == offsets.count()
    catch_up.catch_up(feed, offsets, "grp-archive", root)
    assert sorted(map(tuple, archived(spark, root))) == valid

    positions = feed_health.group_positions(feed, catch_up.read_commits(spark, root, offsets), "grp-archive").collect()
    assert len(positions) == len(starts) and all(r["to_read"] == 0 and r["start_offset"] == r["log_end"] for r in positions)
    catch_up.catch_up(feed, offsets, "grp-archive", root)
    assert len(archived(spark, root)) == len(valid)


def test_a_stream_starts_from_offsets(spark, base, tmp_path):
    for positions in (feed_health.resume_positions(spark, base), feed_health.start_offsets_for_time(spark, base)):
        name = "to_read" if "to_read" in positions.columns else "messages_after"
        stream = read_feed_files(spark, base, "feed_messages.parquet", starting_offsets=starting_offsets(positions))
        query = (stream.writeStream.format("memory").queryName(name).option("checkpointLocation", str(tmp_path / name))
                 .trigger(availableNow=True).start())
        query.awaitTermination()
        read = {(r["topic"], r["partition"]): r["count"] for r in spark.table(name).groupBy("topic", "partition").count().collect()}
        assert read == {(r["topic"], r["partition"]): r[name] for r in positions.collect() if r[name]}


def test_filled_archive_lacks_nothing(spark, base):
    feed, lines = read_table(spark, base, "feed_messages"), read_table(spark, base, "archive_lines")
    fill = archive.archive_gap_fill(spark, base)
    have = {canonical(r["line"]) for r in lines.collect() if ref.is_json(r["line"])}
    want, first = [], sorted(ref.load(base, "feed_messages"), key=lambda m: (m["broker_ts"], m["topic"], m["partition"], m["offset"]))
    for m in first:
        text = ref.payload_text(m["value"])
        if ref.is_json(text) and canonical(text) not in have:
            have.add(canonical(text))
            day = ref.as_utc(m["broker_ts"])
            want.append((m["topic"], m["partition"], m["offset"], text.replace("\r", "").replace("\n", ""), day.year, day.month, day.day))
    assert sorted(map(tuple, fill.collect())) == sorted(want)
    filled = lines.select("line").union(fill.select("value"))
    assert archive.missing_messages(feed, filled).count() == 0


def canonical(text):
    return ref.json.dumps(ref.parse_json(text), sort_keys=True)
