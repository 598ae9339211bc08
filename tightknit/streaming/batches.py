"""Apply streaming micro-batches as table updates.

Graph state is as large as the graph itself and rows may arrive arbitrarily late, so state is stored
in keyed tables rather than a watermarked state store. Spark replays the last batch on restart, so
every update is idempotent.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tightknit.plans.scratch import scratch_path, scratch_scope


def start_foreach_batch(
    stream: DataFrame,
    update: Callable[[DataFrame], None],
    checkpoint_dir: str,
    every: str | None,
) -> StreamingQuery:
    """Start a query that calls ``update`` on each micro-batch, checkpointing to ``checkpoint_dir``.

    If ``every`` is a trigger interval such as ``"1 minute"``, the query runs until stopped.
    Otherwise it processes all available data and terminates.
    """
    spark = stream.sparkSession

    def on_batch(batch: DataFrame, _batch_id: int) -> None:
        # Stage the batch: updates read it multiple times, from the session that owns their tables.
        with scratch_scope(spark):
            path = scratch_path(spark)
            batch.write.parquet(path)
            update(spark.read.schema(batch.schema).parquet(path))

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream.writeStream.foreachBatch(on_batch).option(
        "checkpointLocation", checkpoint_dir
    )
    return writer.outputMode("update").trigger(**trigger).start()
