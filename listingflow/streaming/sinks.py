"""Streaming sinks: the search index, the console, snapshot tables for
complete-mode results and upsert tables for update-mode results.

foreachBatch sinks here write each micro-batch to a folder named after its
batch id, overwriting it, so a batch replayed after a failure rewrites the
same rows instead of adding them again.
"""

from __future__ import annotations

import os
import sys
from collections.abc import Iterable
from itertools import batched

from pyspark import SparkFiles
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

ES_FORMAT = "org.elasticsearch.spark.sql"


def document_id(window_start: str = "window_start", city: str = "city"):
    """Index document id from window start and city: the start in epoch
    microseconds, then '=' and the city, or '~' for a null city. Different
    (start, city) pairs never share an id, so a replayed batch overwrites
    its documents instead of duplicating them."""
    c = F.col(city)
    tail = F.when(c.isNull(), F.lit("~")).otherwise(F.concat(F.lit("="), c))
    return F.concat(F.unix_micros(F.col(window_start)).cast("string"), F.lit(":"), tail)


#: What a document of the index holds besides its window.
MEASURES = ["average_price", "total_living_area", "average_zestimate", "total_bedrooms"]


def bulk_lines(docs: DataFrame, index: str) -> DataFrame:
    """Each document of the statistics as a search server's bulk request of two
    lines: an index action with the index and the document's id, then the
    document, with its window as an object of epoch milliseconds. Line breaks
    in texts are escaped, so a request never takes a third line."""
    action = F.to_json(F.struct(F.struct(F.lit(index).alias("_index"), F.col("doc_id").alias("_id")).alias("index")))
    window = F.struct(F.unix_millis("window_start").alias("start"), F.unix_millis("window_end").alias("end"))
    body = F.to_json(F.struct(window.alias("window"), "city", *MEASURES), {"ignoreNullFields": "false"})
    return docs.select(F.concat_ws("\n", action, body).alias("value"))


def read_bulk(spark: SparkSession, path: str) -> DataFrame:
    """The bulk requests in the files of a folder: doc_id, the document's
    values, and its two lines as `action` and `document`."""
    # Requests end where the next action begins, so no line loses its partner.
    requests = spark.read.option("lineSep", "\n{\"index\"").text(path)
    action = F.split_part("value", F.lit("\n"), F.lit(1))
    action = F.when(action.startswith("{"), action).otherwise(F.concat(F.lit('{"index"'), action))
    lines = requests.select(action.alias("action"), F.split_part("value", F.lit("\n"), F.lit(2)).alias("document"))
    held = ("window struct<start: bigint, end: bigint>, city string, average_price double, total_living_area bigint, "
            "average_zestimate double, total_bedrooms bigint")
    parsed = lines.select(F.get_json_object("action", "$.index._id").alias("doc_id"),
                          F.from_json("document", held).alias("d"), "action", "document")
    return parsed.select("doc_id", F.timestamp_millis("d.window.start").alias("window_start"),
                         F.timestamp_millis("d.window.end").alias("window_end"), "d.city", *[f"d.{m}" for m in MEASURES], "action", "document")


def write_index(
    docs: DataFrame,
    checkpoint: str,
    name: str,
    index: str | None = None,
    path: str | None = None,
    es_options: dict[str, str] | None = None,
    available_now: bool = False,
    bulk_index: str | None = None,
) -> StreamingQuery:
    """Append finished statistics rows to a search index keyed by `doc_id`.

    With `index`, rows go to Elasticsearch through its Spark connector (which
    must be on the classpath), the document id taken from `doc_id`. With
    `path`, documents go to a parquet document folder instead, or, with
    `bulk_index`, to text files of bulk requests for that index, ready to
    post to any search server.
    """
    if bulk_index and not index:
        docs = bulk_lines(docs, bulk_index)
    writer = docs.writeStream.outputMode("append").option("checkpointLocation", checkpoint).queryName(name)
    if index:
        writer = writer.format(ES_FORMAT).option("es.resource", index).option("es.mapping.id", "doc_id")
        for k, v in (es_options or {}).items():
            writer = writer.option(k, v)
    elif path:
        writer = writer.format("text" if bulk_index else "parquet").option("path", path)
    else:
        raise ValueError("give an index name or a document folder path")
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def index_again(docs: DataFrame, path: str | None = None, index: str | None = None,
                es_options: dict[str, str] | None = None) -> None:
    """Index corrected documents under their ids, in place of what the index
    holds: in Elasticsearch, or in a parquet folder of corrections that
    `read_index` puts over the document folder. Doing so again changes
    nothing."""
    if index:
        writer = docs.write.format(ES_FORMAT).mode("append").option("es.mapping.id", "doc_id")
        writer.options(**(es_options or {})).save(index)
    else:
        docs.write.mode("overwrite").parquet(path)


def read_index(spark: SparkSession, path: str, corrections: str) -> DataFrame:
    """The documents of an index folder, corrected ones in place of others."""
    docs, corrected = spark.read.parquet(path), spark.read.parquet(corrections)
    return docs.join(corrected.select("doc_id"), "doc_id", "left_anti").unionByName(corrected)


def print_rows(df: DataFrame, title: str, stream=None) -> None:
    """Print a whole table, a row per line and cells not truncated.

    The tasks print their own rows, each under the title and the columns, so
    that no row passes through the driver: on a cluster they stand in the
    executors' logs, in a local session on its console. A task that is run
    again prints again. With `stream`, which only the driver has, the rows go
    there instead, one partition at a time."""
    head = f"{title}\n{' | '.join(df.columns)}\n"
    cells = [F.coalesce(df[f"`{c}`"].cast("string"), F.lit("NULL")) for c in df.columns]
    lines = df.select(F.concat_ws(" | ", *cells).alias("line"))
    if stream:
        stream.write(head)
        for row in lines.toLocalIterator():
            print(row.line, file=stream)
    else:
        lines.foreachPartition(lambda rows: _print_lines(head, rows))


def _print_lines(head: str, rows: Iterable[Row]) -> None:
    """Print a task's lines, if it has any, under `head`. The executor's tasks
    share one console, so they take turns: no line breaks into another."""
    import fcntl

    turn = os.open(SparkFiles.getRootDirectory(), os.O_RDONLY)
    try:
        for some in batched(rows, 100):
            text = head + "".join(f"{row.line}\n" for row in some)
            fcntl.flock(turn, fcntl.LOCK_EX)
            sys.stdout.buffer.write(text.encode())
            sys.stdout.buffer.flush()
            fcntl.flock(turn, fcntl.LOCK_UN)
            head = ""
    finally:
        os.close(turn)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def folder_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def folder_ids(spark: SparkSession, path: str, prefix: str) -> list[int]:
    """Ids of the finished `<prefix>=<id>` folders under `path`, ascending. A
    folder is finished once Spark has marked it so."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    ids = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(prefix + "=") and fs.exists(_fs(spark, f"{path}/{name}/_SUCCESS")[1]):
            ids.append(int(name.split("=", 1)[1]))
    return sorted(ids)


def batch_folders(spark: SparkSession, path: str) -> list[int]:
    """Batch ids of the `batch=<id>` folders under `path`."""
    return folder_ids(spark, path, "batch")


class OwnFolders:
    """The folders that a running sink has written, so that it can remove
    those that newer ones replace. Folders of earlier runs are left alone."""

    def __init__(self) -> None:
        self.written: dict[str, int] = {}

    def add(self, path: str, batch_id: int) -> None:
        self.written[path] = batch_id

    def remove_before(self, spark: SparkSession, batch_id: int) -> None:
        for path in [p for p, written in self.written.items() if written < batch_id]:
            fs, p = _fs(spark, path)
            fs.delete(p, True)
            del self.written[path]


class SnapshotSink:
    """foreachBatch sink for complete mode: every trigger's full result is
    written as a new snapshot; readers take the newest finished one. The one
    before stays for readers that have begun with it, older ones of this run
    are removed. With `echo`, the snapshot is also printed in full."""

    def __init__(self, path: str, echo: bool = False, stream=None):
        self.path = path.rstrip("/")
        self.echo = echo
        self.stream = stream
        self.own = OwnFolders()

    def __call__(self, df: DataFrame, batch_id: int) -> None:
        path = f"{self.path}/batch={batch_id}"
        self.own.add(path, batch_id)
        df.write.mode("overwrite").parquet(path)
        if self.echo:
            print_rows(df.sparkSession.read.parquet(path), f"Batch: {batch_id}", self.stream)
        self.own.remove_before(df.sparkSession, batch_id - 1)

    def read(self, spark: SparkSession, schema=None) -> DataFrame:
        ids = batch_folders(spark, self.path)
        if not ids:
            if schema is None:
                raise RuntimeError(f"no snapshot under {self.path}")
            return spark.createDataFrame([], schema)
        return spark.read.parquet(f"{self.path}/batch={ids[-1]}")


class UpsertTable:
    """A table kept current by merging each trigger's changed rows by key.

    Each micro-batch's rows land in their own `batch=<id>` folder; the table
    is, per key, the row from the newest batch holding that key. Null key
    values are keys of their own. Every `compact_every` batches the table is
    folded into a `base=<id>` snapshot, and reads take the newest snapshot
    plus the batches after it, so a read never grows with the number of
    triggers. What this run wrote up to the snapshot before is then removed;
    the rest stays, since a replayed batch rebuilds its snapshot from it.
    """

    def __init__(self, path: str, keys: list[str], compact_every: int = 50):
        self.path = path.rstrip("/")
        self.keys = keys
        self.compact_every = compact_every
        self.own = OwnFolders()

    def __call__(self, df: DataFrame, batch_id: int) -> None:
        path = f"{self.path}/batch={batch_id}"
        self.own.add(path, batch_id)
        df.write.mode("overwrite").parquet(path)
        if self.compact_every and batch_id > 0 and batch_id % self.compact_every == 0:
            base = f"{self.path}/base={batch_id}"
            self.own.add(base, batch_id)
            self.read(df.sparkSession, upto=batch_id).write.mode("overwrite").parquet(base)
            before = [i for i in folder_ids(df.sparkSession, self.path, "base") if i < batch_id]
            if before:
                self.own.remove_before(df.sparkSession, before[-1])

    def read(self, spark: SparkSession, upto: int | None = None) -> DataFrame:
        ids = [i for i in batch_folders(spark, self.path) if upto is None or i <= upto]
        bases = [i for i in folder_ids(spark, self.path, "base") if upto is None or i < upto]
        base = bases[-1] if bases else None
        parts = [(f"{self.path}/base={base}", -1)] if base is not None else []
        parts += [(f"{self.path}/batch={i}", i) for i in ids if base is None or i > base]
        if not parts:
            raise RuntimeError(f"no batches under {self.path}")
        frames = [spark.read.parquet(p).withColumn("_batch", F.lit(i)) for p, i in parts]
        log = frames[0]
        for f in frames[1:]:
            log = log.unionByName(f)
        cols = [c for c in log.columns if c != "_batch"]
        newest = F.max(F.struct(F.col("_batch"), F.struct(*cols).alias("_row"))).alias("_n")
        return log.groupBy(*self.keys).agg(newest).select("_n._row.*")


def write_topic(messages: DataFrame, brokers: str | None = None, topic: str | None = None,
                path: str | None = None, checkpoint: str | None = None, name: str = "write_topic",
                available_now: bool = True):
    """Publish (key, value) messages: to a Kafka topic with `brokers` and
    `topic`, else to a parquet topic folder at `path`. A streaming frame is
    written by a query under `checkpoint` (returned), so a rerun publishes
    nothing twice; a batch frame is written once."""
    if messages.isStreaming:
        writer = messages.writeStream.option("checkpointLocation", checkpoint).queryName(name)
        writer = (writer.format("kafka").option("kafka.bootstrap.servers", brokers).option("topic", topic)
                  if brokers else writer.format("parquet").option("path", path))
        if available_now:
            writer = writer.trigger(availableNow=True)
        return writer.start()
    if brokers:
        messages.write.format("kafka").option("kafka.bootstrap.servers", brokers).option("topic", topic).save()
    else:
        messages.write.mode("append").parquet(path)
    return None


def write_in_order(messages: DataFrame, path: str | None = None, brokers: str | None = None) -> None:
    """Publish messages (topic, partition, offset, key, value) to the
    partitions they name, by offset: to Kafka with `brokers`, where one task
    writes each partition, since only one writer keeps an order; else to a new
    topic folder at `path`, which keeps the offsets themselves."""
    if brokers:
        ordered = messages.repartition("topic", "partition").sortWithinPartitions("topic", "partition", "offset")
        ordered.select("topic", "partition", "key", "value").write.format("kafka").option("kafka.bootstrap.servers", brokers).save()
    else:
        messages.write.parquet(path)
