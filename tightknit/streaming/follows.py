"""Incrementally update degrees and clustering from a stream of follow and unfollow events."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tightknit.jobs.follows import FollowClustering, FollowDegrees
from tightknit.streaming.batches import start_foreach_batch


def follow_feed(
    derived: FollowDegrees | FollowClustering,
    events: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Merge each batch of ``events`` into the follow table, and refresh ``derived`` from it."""

    def process_batch(batch: DataFrame) -> None:
        derived.follows.merge(batch)
        derived.refresh()

    derived.refresh()
    return start_foreach_batch(
        events, process_batch, f"{derived.follows.folder}/progress", every
    )
