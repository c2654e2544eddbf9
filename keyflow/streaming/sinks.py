"""Exactly-once delivery of micro-batches into append-once tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from keyflow.sinks.tables import append_once


@contextmanager
def state_for_cores(spark: SparkSession) -> Iterator[None]:
    """Queries started inside deal their state to two tasks for each core, not to all shuffle partitions.

    Every task with state opens its own store in each micro-batch, which takes about half a second
    even without rows. A query keeps the number that it first started with in its checkpoint.
    """
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    spark.conf.set(name, min(int(before), max(8, 2 * spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def start_table_sink(stream: DataFrame, table: str, checkpoint_dir: str, trigger: dict | None = None,
                     transform: Callable[[DataFrame], DataFrame] | None = None) -> StreamingQuery:
    """Append every micro-batch to ``table`` as commit ``<batch id>``.

    The checkpoint records progress and state; a batch replayed after a restart
    has the same id, and :func:`append_once` skips a commit that already exists,
    so no row is written twice and none is lost.
    """
    def _write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform else batch
        append_once(out, table, f"{batch_id:012d}")

    writer = stream.writeStream.foreachBatch(_write).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(**(trigger or {"processingTime": "10 seconds"}))
    with state_for_cores(stream.sparkSession):
        return writer.start()
