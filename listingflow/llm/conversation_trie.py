"""The trie of conversations: one node per distinct beginning, with what a
model saves that processes a shared beginning only once.

Conversations are paths of turn digests, sorted into shards by range. Only the
beginnings that neighbouring shards have in common can have members in more
than one: they form the skeleton, which every task knows. A task walks its
sorted paths once and finishes all other nodes; for those of the skeleton it
reports its part, and the few parts are added up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listingflow.operators.materialize import shared

#: Bytes of a turn's digest.
STEP = 16
#: Ids of conversations that end at a skeleton node, in one row.
ENDS = 5_000
NODE = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
NODE_SCHEMA = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
               "saved_tokens long, ends_sha256 string")
PART_SCHEMA = f"kind string, {NODE_SCHEMA}, node binary, parent binary, size long, shard int, chunk int, ends string"


def turn_digest():
    """A digest of a turn's role and text that keeps the two apart."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    return F.substring(F.sha2(F.concat(F.length(role), F.lit(":"), role, text), 256), 1, 2 * STEP)


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """conv_id, `path`, the digests of its turns in order, and `sizes`, the
    UTF-8 bytes of their texts; `conversations` adds those without turns."""
    one = F.struct("turn", turn_digest().alias("digest"), F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("size"))
    marks = turns.select("conv_id", one.alias("mark"))
    if conversations is not None:
        marks = marks.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    marks = marks.filter("conv_id is not null")
    whole = marks.groupBy("conv_id").agg(F.sort_array(F.collect_list("mark")).alias("marks"))
    return whole.select("conv_id", F.unhex(F.array_join("marks.digest", "")).alias("path"), F.col("marks.size").alias("sizes"))


def steps_shared(a: bytes, b: bytes) -> int:
    """How many turns two paths have in common from the start."""
    n = min(len(a), len(b))
    if a[:n] == b[:n]:
        return n // STEP
    low, high = 0, n // STEP - 1
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[low * STEP:middle * STEP] == b[low * STEP:middle * STEP] else (low, middle - 1)
    return low


@dataclass(slots=True)
class Open:
    """A node whose members are still being read. `node` is set for those of
    the skeleton, whose counts leave out other nodes of the skeleton."""

    size: int
    node: bytes | None
    conv_id: int | None = None
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved: int = 0
    chunk: int = 0
    ends: list[int] = field(default_factory=list)
    digest: object = None
    waiting: list[dict] = field(default_factory=list)

    def add(self, conv_id: int, n_convs: int) -> None:
        self.conv_id = conv_id if self.conv_id is None else min(self.conv_id, conv_id)
        self.n_convs += n_convs

    def flush(self, shard: int) -> Iterator[dict]:
        """Pass on the ids that were read of conversations that end here."""
        if self.node is None:
            text = ",".join(map(str, self.ends))
            if self.digest is None:
                self.digest = hashlib.sha256(text.encode())
            elif text:
                self.digest.update(f",{text}".encode())
        elif self.ends:
            yield {"kind": "ends", "node": self.node, "shard": shard, "chunk": self.chunk, "ends": ",".join(map(str, self.ends))}
            self.chunk += 1
        self.ends = []


def _close(way: list[Open], shard: int) -> Iterator[dict]:
    """Finish the deepest open node and tell the one above it."""
    node = way.pop()
    yield from node.flush(shard)
    above = way[-1] if way else None
    counts = {"conv_id": node.conv_id, "depth": len(way), "n_convs": node.n_convs, "n_children": node.n_children}
    if node.node is not None:
        yield {"kind": "part", **counts, "n_leaves": node.n_leaves, "saved_tokens": node.saved, "node": node.node,
               "parent": above and above.node, "size": node.size}
        return
    leaves, saved = max(1, node.n_leaves), node.saved + (node.n_convs - 1) * node.size
    row = {"kind": "node", **counts, "n_leaves": leaves, "saved_tokens": saved, "ends_sha256": node.digest.hexdigest()}
    for child in node.waiting:
        yield child | {"parent_conv_id": node.conv_id}
    above.add(node.conv_id, node.n_convs)
    above.n_children += 1
    above.n_leaves += leaves
    above.saved += saved
    if above.node is None:
        above.waiting.append(row)
    else:
        yield row | {"parent": above.node}


def walk(rows: Iterator[tuple[int, int, bytes, list[int]]], edges: dict[int, tuple[bytes, bytes]]) -> Iterator[dict]:
    """The nodes of one shard, given its (shard, conv_id, path, sizes) in order
    of path and conv_id, and for each shard what it has in common with the
    ones before and after it."""
    way: list[Open] = []
    last, shard = b"", 0
    for shard, conv_id, path, sizes in rows:
        if not way:
            way.append(Open(0, b""))
        same = steps_shared(last, path)
        while len(way) > same + 1:
            yield from _close(way, shard)
        skeleton = max(steps_shared(edge, path) for edge in edges[shard])
        for k in range(same, len(sizes)):
            name = None
            if k < skeleton:
                name = hashlib.blake2b(way[-1].node + path[k * STEP:(k + 1) * STEP], digest_size=STEP).digest()
            way.append(Open(int(sizes[k]), name))
        way[-1].add(conv_id, 1)
        way[-1].ends.append(conv_id)
        if len(way[-1].ends) == ENDS:
            yield from way[-1].flush(shard)
        last = path
    while way:
        yield from _close(way, shard)


def _skeleton_nodes(parts: DataFrame) -> dict[bytes, dict]:
    """The finished nodes of the skeleton by name: shards' parts are summed,
    then each node is added to its parent, deepest first. There are as many as
    neighbouring shards have turns in common, whatever the table's size."""
    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, digest = None, None
        for batch in batches:
            for name, ends in zip(batch["node"], batch["ends"]):
                if name != node:
                    if node is not None:
                        yield pd.DataFrame({"node": [node], "ends_sha256": [digest.hexdigest()]})
                    node, digest = name, hashlib.sha256(ends.encode())
                else:
                    digest.update(f",{ends}".encode())
        if node is not None:
            yield pd.DataFrame({"node": [node], "ends_sha256": [digest.hexdigest()]})

    ends = (parts.filter("kind = 'ends'").select("node", "shard", "chunk", "ends").repartition("node")
            .sortWithinPartitions("node", "shard", "chunk").mapInPandas(hashed, "node binary, ends_sha256 string"))
    sums = parts.filter("kind = 'part'").groupBy("node", "parent", "depth", "size").agg(
        F.min("conv_id").alias("conv_id"), *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")))
    nodes = {bytes(r["node"]): r.asDict() for r in sums.join(ends, "node", "left").orderBy(F.col("depth").desc()).collect()}
    for node in nodes.values():
        node["ends_sha256"] = node["ends_sha256"] or hashlib.sha256(b"").hexdigest()
        node["n_leaves"] = max(1, node["n_leaves"])
        node["saved_tokens"] += (node["n_convs"] - 1) * node["size"]
        if node["depth"]:
            above = nodes[bytes(node["parent"])]
            above["conv_id"] = min(c for c in (above["conv_id"], node["conv_id"]) if c is not None)
            above["n_children"] += 1
            for count in ("n_convs", "n_leaves", "saved_tokens"):
                above[count] += node[count]
    return nodes


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations in `turns`
    (conv_id, turn, role, text), the empty one included: `conv_id`, the least
    conversation that begins so, `depth`, its number of turns,
    `parent_conv_id`, the same of the beginning one turn shorter, `n_convs`,
    `n_children`, `n_leaves` below it, `saved_tokens`, the bytes of text that
    conversations at and below it repeat, and `ends_sha256`, a checksum of the
    ids of the conversations that end there, ascending and with commas.

    Turns go by `turn`, null first, then by content. Null roles and texts count
    as empty. `conversations` (conv_id) may name some without turns. Rows
    without a conv_id take no part; no conversations give no nodes. Repeated
    turns follow each other. A conversation is one row of about 24 bytes per
    turn. Ids that end at one node are hashed in order, so by one task, which
    reads them in chunks."""
    paths = conversation_paths(turns, conversations)
    dealt = shared(paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
                   .withColumn("shard", F.spark_partition_id()))
    ranges = sorted((r["shard"], bytes(r["first"]), bytes(r["last"])) for r in dealt.groupBy("shard").agg(
        F.min("path").alias("first"), F.max("path").alias("last")).collect())
    if not ranges:
        return turns.sparkSession.createDataFrame([], NODE_SCHEMA)
    common = [b"", *(b[1][:STEP * steps_shared(a[2], b[1])] for a, b in zip(ranges, ranges[1:])), b""]
    edges = {shard: (common[i], common[i + 1]) for i, (shard, _, _) in enumerate(ranges)}
    names = [part.split()[0] for part in PART_SCHEMA.split(", ")]

    def finish(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for b in batches for row in zip(b["shard"], b["conv_id"], b["path"], b["sizes"]))
        found = []
        for node in walk(rows, edges):
            found.append(node)
            if len(found) == 10_000:
                yield pd.DataFrame(found, columns=names, dtype=object)
                found = []
        yield pd.DataFrame(found, columns=names, dtype=object)

    parts = shared(dealt.mapInPandas(finish, PART_SCHEMA))
    skeleton = _skeleton_nodes(parts)
    for node in skeleton.values():
        node["parent_conv_id"] = skeleton[bytes(node["parent"])]["conv_id"] if node["depth"] else None
    top = turns.sparkSession.createDataFrame([(name, *(node[c] for c in NODE)) for name, node in skeleton.items()],
                                             f"node binary, {NODE_SCHEMA}")
    parents = F.broadcast(top.select(F.col("node").alias("parent"), F.col("conv_id").alias("above")))
    finished = parts.filter("kind = 'node'").join(parents, "parent", "left").withColumn(
        "parent_conv_id", F.coalesce("parent_conv_id", "above"))
    return finished.select(NODE).unionByName(top.select(NODE))
