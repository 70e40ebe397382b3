"""Micro-batches that write to a :class:`CampaignStore`.

A batch is written as a part of its own, named by the job, its checkpoint and
the batch.  Spark replays a batch whose end it didn't record; it then replaces
what the first attempt wrote.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def batch_part(batch: DataFrame, job: str, batch_id: int) -> str:
    """The name of a batch's part; a streaming query's id lives as long as its checkpoint."""
    query_id = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
    return "-".join([job, *([query_id] if query_id else []), str(batch_id)])


def run_stream(
    stream: DataFrame,
    write: Callable[[DataFrame, str], None],
    checkpoint: str,
    job: str,
    available_now: bool = True,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``write(batch, part)``; with ``available_now`` it stops when caught up."""
    # Query names must differ between concurrent runs of a job.
    writer = stream.writeStream.queryName(f"{job}-{uuid.uuid4().hex[:8]}").option("checkpointLocation", checkpoint)
    writer = writer.outputMode(output_mode).foreachBatch(lambda batch, i: write(batch, batch_part(batch, job, i)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
