"""Publish ingest requests to a topic as they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from farelake.plans.publish import publish_valid_records, publish_requests
from farelake.sources.folders import Folder
from farelake.sources.topics import Topic
from farelake.streaming.running import EVERY_TEN_SECONDS, Trigger, start_foreach_batch


def start_publishing(
    requests: DataFrame,
    topic: Topic,
    checkpoint_root: Folder,
    trigger: Trigger = EVERY_TEN_SECONDS,
    quarantine: Folder | None = None,
) -> StreamingQuery:
    """Publish a stream of requests, resuming from the checkpoint in ``checkpoint_root``.

    A request is resent only if its micro-batch was interrupted. If ``quarantine`` is given, invalid
    elements are written there and do not block subsequent records.
    """

    def publish_batch(batch: DataFrame, micro_batch_id: int) -> None:
        if quarantine:
            publish_valid_records(batch, topic, quarantine, micro_batch_id)
        else:
            publish_requests(batch, topic)

    return start_foreach_batch(requests, publish_batch, checkpoint_root, trigger)
