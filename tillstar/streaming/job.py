"""Base class and helpers for streaming jobs that publish each micro-batch as one store version.

Each version records its batch ID. Spark replays a batch if the query stopped before committing it to the
checkpoint; the ID shows whether it was already published, which gives exactly-once semantics. Batch IDs are
only meaningful within one checkpoint, so each version also records the query ID.

No job sets a watermark, because rows can arrive months late and must still be processed. Unbounded state is
therefore kept in tables rather than in executor memory.
"""

import json
from collections.abc import Callable, Sequence
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstar.sources.feeds import FEEDS
from tillstar.sources.scratch import scratch_scope
from tillstar.sources.store import Draft, Store
from tillstar.tables import Table, Tables

ApplyBatch = Callable[[Draft, DataFrame], object]

_CHECKPOINT_DIR = "_checkpoint"


class CheckpointMismatch(Exception):
    """A stream's checkpoint is missing or does not match its tables. Continuing would skip or duplicate rows."""


class StreamJob:
    """A streaming job with its tables and checkpoint under one root folder on shared storage.

    Every `start` method accepts a trigger `interval`, such as "1 minute", to keep the query running. Without one,
    it processes the available data and stops. Restarting with the same root resumes from the checkpoint.
    """

    tables: ClassVar[Sequence[Table]]
    output_mode: ClassVar[str] = "append"

    def __init__(self, spark: SparkSession, root: str):
        self.store = Store(spark, root, self.tables)

    def _run(
        self, stream: DataFrame, apply_batch: ApplyBatch, interval: str | None
    ) -> StreamingQuery:
        root = self.store.folder.location
        query_id = self.store.current().notes.get("query_id")
        if query_id not in (None, self._query_id()):
            raise CheckpointMismatch(
                f"{root} lacks the checkpoint of stream {query_id}. Restore it or start anew."
            )

        def publish_batch(batch: DataFrame, batch_id: int) -> None:
            draft = self.store.draft()
            last_batch_id = draft.notes.get("batch_id", -1)
            if batch_id not in (last_batch_id, last_batch_id + 1):
                raise CheckpointMismatch(
                    f"The checkpoint in {root} is at batch {batch_id}, but its tables at {last_batch_id}."
                )
            if batch_id == last_batch_id:
                # A stateful query commits its state only if the batch is fully consumed.
                batch.write.format("noop").mode("append").save()
                return
            with scratch_scope():
                apply_batch(draft, batch)
            draft.publish(batch_id=batch_id, query_id=self._query_id())

        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            stream.writeStream.foreachBatch(publish_batch)
            .outputMode(self.output_mode)
            .trigger(**trigger)
        )
        return writer.option(
            "checkpointLocation", self.store.folder / _CHECKPOINT_DIR
        ).start()

    def _query_id(self) -> str | None:
        """Return the query ID from the checkpoint metadata, or None if there is no checkpoint."""
        metadata = f"{_CHECKPOINT_DIR}/metadata"
        return (
            json.loads(self.store.folder.read_text(metadata))["id"]
            if self.store.folder.exists(metadata)
            else None
        )


def multiplex_feeds(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Union both feeds into one stream, so they share a checkpoint and the store has a single writer."""
    tagged_lines = lines.withColumn("feed", F.lit("order_items"))
    return orders.withColumn("feed", F.lit("orders")).unionByName(
        tagged_lines, allowMissingColumns=True
    )


def demultiplex_feeds(batch: DataFrame) -> Tables:
    """Split a multiplexed batch into `orders` and `order_items`."""
    return {
        name: batch.where(F.col("feed") == name).select(*FEEDS[name].stored_columns)
        for name in ("orders", "order_items")
    }
