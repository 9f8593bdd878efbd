"""Where streaming queries keep checkpoints and sink output, and how a job
runs a query to completion over the input available now."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def work_root(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`.

    On a cluster this must be set to a folder every executor can reach; a job
    started without it ends with an error. Only a session that runs in a
    single process gets a temporary folder instead, registered as its
    checkpoint folder so later jobs share it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    existing = sc.getCheckpointDir()
    if existing:
        return existing.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="listingflow-"))
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A folder of its own for one run of the job `name`."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def await_query(query: StreamingQuery) -> StreamingQuery:
    """Wait for `query` to end and raise its error, if any."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query {query.name} failed: {err}")
    return query


STATE_PARTITIONS_CONF = "listingflow.state.partitions"
STATE_STORE_CONF = "listingflow.state.store"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class state_partitions:
    """Context manager that sets the number of shuffle (and state store)
    partitions a streaming query starts with; a query keeps the number it
    started with for the life of its checkpoint. The number comes from the
    session setting `listingflow.state.partitions` when present, else the
    session's shuffle partitions are used as they are. With
    `listingflow.state.store=rocksdb` the query keeps its state in RocksDB
    on local disk instead of executor memory, for state that outgrows the
    heap (current listings, last prices)."""

    def __init__(self, spark: SparkSession, n: int | None = None):
        self.spark = spark
        self.n = n or spark.conf.get(STATE_PARTITIONS_CONF, None)
        self.rocksdb = spark.conf.get(STATE_STORE_CONF, "") == "rocksdb"
        self.saved = {}

    def _set(self, key: str, value: str) -> None:
        self.saved[key] = self.spark.conf.get(key, None)
        self.spark.conf.set(key, value)

    def __enter__(self):
        if self.n:
            self._set("spark.sql.shuffle.partitions", str(self.n))
        if self.rocksdb:
            self._set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
        return self

    def __exit__(self, *exc):
        for key, value in self.saved.items():
            if value is None:
                self.spark.conf.unset(key)
            else:
                self.spark.conf.set(key, value)
        return False


def run_to_parquet(
    df: DataFrame,
    path: str,
    checkpoint: str,
    name: str,
    output_mode: str = "append",
    partition_by: list[str] | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Run `df` into a parquet folder under its own checkpoint, over the input
    available now, and wait for it."""
    writer = (
        df.writeStream.format("parquet")
        .outputMode(output_mode)
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .queryName(name)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return await_query(writer.start())


def restored_watermark(spark: SparkSession, checkpoint: str) -> Column:
    """The event time that a query restarted on `checkpoint` has passed, as a
    literal: messages of windows that end at or before it are dropped. It is
    what the query's last commit says the next trigger starts with."""
    from listingflow.streaming.sinks import _fs

    fs, p = _fs(spark, f"{checkpoint}/commits")
    last = max(int(name) for st in fs.listStatus(p) if (name := st.getPath().getName()).isdigit())
    text = "\n".join(r[0] for r in spark.read.text(f"{checkpoint}/commits/{last}").collect())
    return F.timestamp_millis(F.lit(int(re.search(r'"nextBatchWatermarkMs":(\d+)', text)[1])))
