"""Test that rows scanned per micro-batch stay roughly constant when the processed history grows tenfold."""

import pytest

from farelake.schemas import REQUEST_SCHEMA
from farelake.sources.layers import ParquetLayer
from farelake.sources.topics import FolderTopic
from farelake.streaming.delivery import DeliveryCheck
from farelake.streaming.monitors import ResendBursts
from farelake.streaming.refining import start_refining
from farelake.streaming.running import AVAILABLE_NOW
from tests.builders import make_timestamp, message, messages, requests, trip_json
from tests.measuring import count_rows_scanned


def refining(folder, stream):
    return start_refining(
        stream, ParquetLayer(folder), AVAILABLE_NOW, memory="36500 days"
    )


def finding_bursts(folder, stream):
    return ResendBursts(folder).start(stream, AVAILABLE_NOW)


def checking_delivery(folder, stream):
    requests(folder.spark).write.parquet((folder / "requests").path, mode="ignore")
    request_stream = folder.spark.readStream.schema(REQUEST_SCHEMA).parquet(
        (folder / "requests").path
    )
    return DeliveryCheck(folder).start(request_stream, stream, AVAILABLE_NOW)


@pytest.mark.parametrize("start", [refining, finding_bursts, checking_delivery])
def test_micro_batch_does_not_rescan_same_day_history(spark, folder, start):
    topic = FolderTopic(folder / "topic")

    def measure_batch_scan(hour: int, message_count: int) -> int:
        keys = (f"{hour}/{number}" for number in range(message_count))
        topic.publish(
            messages(
                spark,
                *(
                    message(0, trip_json(key), key, make_timestamp(hours=hour))
                    for key in keys
                ),
            ).coalesce(1)
        )
        query = start(folder / "output", topic.stream())
        query.awaitTermination()
        return count_rows_scanned(spark, query.runId)

    _, early_rows_scanned, _, late_rows_scanned = (
        measure_batch_scan(hour, message_count)
        for hour, message_count in ((0, 500), (2, 20), (4, 4500), (6, 20))
    )
    assert 20 <= late_rows_scanned <= 1.2 * early_rows_scanned < 500
