"""Tables that a stream keeps current, one published folder of changes per micro-batch.

Each micro-batch writes its changes to a hidden folder and publishes it with
one atomic rename.  A micro-batch that is replayed after a failure finds its
folder already published and writes nothing, so every change counts once.
Snapshots keep reading short: only the newest and the micro-batches after it
are read.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wordmill.sinks import fs

BATCH_PREFIX = "batch_id="
# Snapshots live in a folder that readers of the changes skip.
SNAPSHOT_DIR = "_snapshots"
SNAPSHOT_PREFIX = "upto="
OWNER_FILE = "_query"  # holds the id of the query that publishes here


@dataclass(frozen=True)
class ChangeTable:
    """The table in ``folder``, with one row per combination of ``keys``.

    A change replaces the row with its keys, or with ``sums`` adds to it.
    ``schema`` lists all columns, keys first.
    """

    folder: str
    schema: str
    keys: tuple[str, ...]
    sums: bool = False

    def __post_init__(self):
        object.__setattr__(self, "folder", self.folder.rstrip("/"))

    def _merged(self, changes: DataFrame) -> DataFrame:
        """One row per key from ``changes``, which has ``batch_id``."""
        values = [c for c in changes.columns if c not in (*self.keys, "batch_id")]
        if self.sums:
            return changes.groupBy(*self.keys).agg(*(F.sum(c).alias(c) for c in values))
        newest = changes.groupBy(*self.keys).agg(F.max_by(F.struct(*values), "batch_id").alias("newest"))
        return newest.select(*self.keys, "newest.*")

    def publish(self, changes: DataFrame, batch_id: int) -> None:
        """Add the changes of one micro-batch; a ``foreachBatch`` function."""
        spark = changes.sparkSession
        target = f"{self.folder}/{BATCH_PREFIX}{batch_id}"
        if fs.exists(spark, target):
            # A replay after a crash: Spark still needs the batch to run, so
            # that its state is committed; the rows are published already.
            changes.write.format("noop").mode("overwrite").save()
            return
        attempt = f"{self.folder}/_attempt-{batch_id}-{uuid.uuid4().hex}"
        (self._merged(changes) if self.sums else changes).write.mode("errorifexists").parquet(attempt)
        if not fs.rename(spark, attempt, target) and not fs.exists(spark, target):
            raise RuntimeError(f"could not publish micro-batch {batch_id} to {target}")

    def start(self, changes: DataFrame, checkpoint_dir: str, trigger: dict | None = None,
              query_name: str | None = None) -> StreamingQuery:
        """Publish the streaming DataFrame ``changes`` here, in update mode.

        ``trigger`` is passed to ``DataStreamWriter.trigger`` (for example
        ``{"processingTime": "10 seconds"}`` or ``{"availableNow": True}``).
        Restarting with the same ``checkpoint_dir`` resumes without counting
        any row twice.  A table that another query published, such as one
        whose checkpoint is gone, is refused.
        """
        spark = changes.sparkSession
        owner, metadata = f"{self.folder}/{OWNER_FILE}", f"{checkpoint_dir.rstrip('/')}/metadata"
        query_id = json.loads(fs.read_small_text(spark, metadata))["id"] if fs.exists(spark, metadata) else None
        if fs.exists(spark, owner):
            foreign = fs.read_small_text(spark, owner) != query_id
        else:
            foreign = query_id is None and bool(self._published(spark))
        if foreign:
            raise ValueError(f"{self.folder} holds the totals of another query than {checkpoint_dir}; give a new folder")
        writer = changes.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir).foreachBatch(self.publish)
        if trigger:
            writer = writer.trigger(**trigger)
        if query_name:
            writer = writer.queryName(query_name)
        query = writer.start()
        if not fs.exists(spark, owner):
            fs.create_new(spark, owner, str(query.id))
        return query

    def _published(self, spark: SparkSession) -> list[int]:
        names = fs.list_names(spark, self.folder)
        return sorted(int(n[len(BATCH_PREFIX):]) for n in names if n.startswith(BATCH_PREFIX))

    def _newest_snapshot(self, spark: SparkSession) -> int | None:
        names = fs.list_names(spark, f"{self.folder}/{SNAPSHOT_DIR}")
        return max((int(n[len(SNAPSHOT_PREFIX):]) for n in names if n.startswith(SNAPSHOT_PREFIX)), default=None)

    def read(self, spark: SparkSession, upto: int | None = None) -> DataFrame:
        """The current rows, or those as of micro-batch ``upto``."""
        batches = [b for b in self._published(spark) if upto is None or b <= upto]
        snapshot = self._newest_snapshot(spark)
        if snapshot is not None and upto is not None and snapshot > upto:
            snapshot = None
        later = [b for b in batches if snapshot is None or b > snapshot]
        changes = None
        if later:
            folders = [f"{self.folder}/{BATCH_PREFIX}{b}" for b in later]
            changes = spark.read.schema(f"{self.schema}, batch_id long").option("basePath", self.folder).parquet(*folders)
        if snapshot is not None:
            base = spark.read.schema(self.schema).parquet(f"{self.folder}/{SNAPSHOT_DIR}/{SNAPSHOT_PREFIX}{snapshot}")
            base = base.withColumn("batch_id", F.lit(snapshot).cast("long"))
            changes = base if changes is None else base.unionByName(changes)
        if changes is None:
            return spark.createDataFrame([], self.schema)
        return self._merged(changes)

    def compact(self, spark: SparkSession) -> int | None:
        """Write the rows as of the last published micro-batch as a snapshot.

        Returns that micro-batch's id (``None`` when nothing is published).
        Readers see either the whole snapshot or none, and it may be written
        while the stream is adding micro-batches.  Earlier folders stay.
        """
        batches = self._published(spark)
        if not batches:
            return None
        upto = batches[-1]
        if self._newest_snapshot(spark) == upto:
            return upto
        target = f"{self.folder}/{SNAPSHOT_DIR}/{SNAPSHOT_PREFIX}{upto}"
        attempt = f"{self.folder}/{SNAPSHOT_DIR}/_attempt-{upto}-{uuid.uuid4().hex}"
        self.read(spark, upto).write.mode("errorifexists").parquet(attempt)
        if not fs.rename(spark, attempt, target) and not fs.exists(spark, target):
            raise RuntimeError(f"could not publish the snapshot of micro-batch {upto} to {target}")
        return upto
