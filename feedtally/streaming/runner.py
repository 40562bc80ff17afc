"""The generic streaming runner: transform each record batch, preview it, save it.

``transform`` maps a DataFrame to a DataFrame (built from Spark expressions,
so it runs on the executors); ``save`` is called once per micro-batch with
the transformed batch and its id.  Spark may deliver a batch again with the
same id after a failure, so ``save`` must be idempotent per batch id: every
sink in this package overwrites the output of that batch id.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

Transform = Callable[[DataFrame], DataFrame]
Save = Callable[[DataFrame, int], None]

PREVIEW_ROWS = 10


def show_preview(batch: DataFrame, batch_id: int, rows: int = PREVIEW_ROWS) -> None:
    """Prints the first ``rows`` records of a batch as they came; only those rows reach the driver."""
    shown = batch.limit(rows).collect()
    print(f"batch {batch_id}:", *shown, sep="\n  ", file=sys.stderr)


def transform_and_save(
    stream: DataFrame,
    transform: Transform,
    save: Save,
    checkpoint: str,
    query_name: str | None = None,
    preview: Callable[[DataFrame, int], None] | None = show_preview,
    available_now: bool = False,
    processing_time: str = "3 seconds",
    cache_output: bool = False,
) -> StreamingQuery:
    """Starts a query that applies ``transform`` then ``save`` to every micro-batch.

    With ``available_now`` the query consumes what the source holds and stops;
    otherwise it triggers every ``processing_time``.  ``cache_output`` keeps
    the transformed batch, in memory or on disk, between the writes of
    ``save``; use it when several of them read the batch. The preview shows the
    records before ``transform``; None leaves it out.
    """

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        if preview is not None:
            preview(batch, batch_id)
        out = transform(batch)
        if cache_output:
            out = out.persist()
        try:
            save(out, batch_id)
        finally:
            if cache_output:
                out.unpersist()

    writer = stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def await_all(queries: list[StreamingQuery]) -> None:
    """Waits for every query to stop; raises the first failure."""
    for q in queries:
        q.awaitTermination()
    for q in queries:
        if q.exception() is not None:
            raise q.exception()
