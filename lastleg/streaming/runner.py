"""Running streaming jobs: checkpointed micro-batches into keyed views.

Every job checkpoints its source offsets (and any operator state) under its
folder, writes each micro-batch with a keyed upsert that ignores replayed
batch ids, and lets Spark commit the offsets only after the batch function
returns, so progress is stored after the write and a restart neither loses
nor repeats rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def start_batches(stream: DataFrame, folder: str, process: Callable[[DataFrame, int], None],
                  output_mode: str = "append", trigger: dict | None = None, name: str | None = None) -> StreamingQuery:
    """Start ``process(batch_df, batch_id)`` for each micro-batch, checkpointed under ``folder``.

    ``trigger`` is passed to ``DataStreamWriter.trigger`` (for example
    ``{"processingTime": "60 seconds"}`` for a live view); the default
    processes what is available and stops.
    """
    writer = (stream.writeStream.foreachBatch(process).outputMode(output_mode)
              .option("checkpointLocation", f"{folder}/_checkpoint"))
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def run_to_end(start: Callable[[], StreamingQuery], restarts: int = 1) -> None:
    """Run a job over everything available, then restart it from its checkpoint.

    The restart resumes at the stored offsets and so finds nothing new: the
    result is the same as one uninterrupted run.
    """
    for _ in range(1 + restarts):
        q = start()
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
