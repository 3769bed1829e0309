"""Session settings and shared-folder helpers.

Jobs that stage or publish intermediate folders put them under the shared
folder the cluster names in ``spark.checkpoint.dir``.  That folder must be
visible to every executor, so it is read from the session and never replaced
by a machine-local default.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Session settings the jobs are tuned for; a cluster's own settings win.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming word totals can hold one state row per distinct word of the
    # whole corpus; RocksDB keeps that state on local disk, not in the heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Each micro-batch then uploads only the state rows it changed, not new
    # snapshot files of the whole store.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# How many partitions table reports deal their input into; see ``spread``.
INPUT_PARTITIONS = "spark.wordmill.inputPartitions"

LINES_PER_TASK = 100_000


def build_session(app_name: str = "wordmill", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """A session with :data:`RECOMMENDED_CONF` plus ``conf`` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder: ``spark.checkpoint.dir``.

    A session started without that setting may still have been given a
    checkpoint folder with ``SparkContext.setCheckpointDir``; that folder is
    used then.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        chosen = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = chosen.get() if chosen.isDefined() else None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def new_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, not yet existing folder under the shared folder, unique per call."""
    return f"{shared_dir(spark)}/wordmill/{purpose}-{uuid.uuid4().hex}"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """``df`` in as many partitions as ``spark.wordmill.inputPartitions`` says.

    A Parquet row group is read by one task, so a table stored as one large
    row group keeps one task busy and the rest idle.  Set this for such
    tables.  Unset, the default, rows stay where the scan puts them, which
    saves a shuffle of the whole table.
    """
    partitions = df.sparkSession.conf.get(INPUT_PARTITIONS, None)
    return df.repartition(int(partitions)) if partitions else df


def text_partitions(lines: DataFrame) -> int:
    """Into how many partitions the text of ``lines`` is dealt.

    At least the session's shuffle partitions, and more for more lines, so
    that the memory of one task doesn't grow with the text.
    """
    return max(int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions")), lines.count() // LINES_PER_TASK)
