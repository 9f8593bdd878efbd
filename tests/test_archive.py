"""Legacy archive jobs against plain-Python computations."""

import collections
import re

from listingflow.plans import archive
from tests import reference as ref


def test_relayout_keeps_each_good_line_once(spark, base):
    lines = ref.load(base, "archive_lines")
    want = collections.Counter()
    for line in {r["line"] for r in lines if ref.is_json(r["line"])}:
        d = ref.decode(line.encode())
        ts = d["timestamp"]
        want[(line, ts.year if ts else None, ts.month if ts else None, ts.day if ts else None)] += 1
    got = collections.Counter(tuple(r) for r in archive.archive_relayout(spark, base).collect())
    assert got == want


def test_compaction_is_a_multiset_copy(spark, base):
    lines = ref.load(base, "archive_lines")
    want = collections.Counter()
    for r in lines:
        y, m, d = map(int, re.match(r"^/listing-archive/(\d+)/(\d+)/(\d+)/", r["path"]).groups())
        want[(r["line"], y, m, d)] += 1
    got = collections.Counter(tuple(r) for r in archive.archive_compaction(spark, base).collect())
    assert got == want


def test_file_report_totals(spark, base):
    lines = ref.load(base, "archive_lines")
    got = archive.archive_file_report(spark, base).collect()
    assert sum(r["lines"] for r in got) == len(lines)
    assert sum(r["files"] for r in got) == len({r["path"] for r in lines})
    assert sum(r["bytes"] for r in got) == sum(len(r["line"].encode()) + 1 for r in lines)


def test_reconcile_balances(spark, base):
    got = archive.archive_reconcile(spark, base).collect()
    msgs = ref.load(base, "feed_messages")
    valid = sum(1 for m in msgs if ref.is_json(ref.payload_text(m["value"])))
    lines = ref.load(base, "archive_lines")
    good = sum(1 for r in lines if ref.is_json(r["line"]))
    assert sum(r["topic_messages"] for r in got) == valid
    assert sum(r["archived_lines"] for r in got) == good
    assert sum(r["bad_lines"] for r in got) == len(lines) - good
    for r in got:
        assert r["missing"] >= 0 and r["extra"] >= 0
        assert r["matched"] <= min(r["topic_messages"], r["archived_lines"])
