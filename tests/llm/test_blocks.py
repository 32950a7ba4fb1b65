"""Tests for single-pass and multi-pass shuffles of packed records."""

from operator import itemgetter

import numpy as np
import pyarrow as pa
import pytest

from farelake.llm import blocks
from farelake.llm.blocks import BlockShuffle, RecordSpec
from farelake.llm.frames import add_package_to_worker_path
from tests.builders import get_executed_plan

NUMBER_PAYLOAD = RecordSpec(np.dtype([("number", "<i8")]), itemgetter("number"))


@pytest.mark.parametrize(("fan_out", "passes"), [(1024, 1), (8, 2), (4, 3)])
def test_routes_each_record_to_its_bucket_exactly_once(
    spark, monkeypatch, fan_out, passes
):
    monkeypatch.setattr(blocks, "FAN_OUT", fan_out)
    add_package_to_worker_path(spark)
    shuffle = BlockShuffle(50, many=NUMBER_PAYLOAD, few=NUMBER_PAYLOAD)
    dtype = NUMBER_PAYLOAD.dtype

    def pack_batches(batches):
        for batch in batches:
            numbers = np.asarray(batch["id"])
            yield from shuffle.pack(
                many=numbers.view(dtype), few=numbers[numbers < 3].view(dtype)
            ).to_batches()

    def unpack_bucket(bucket: pa.Table) -> pa.Table:
        many, few = (
            sorted(shuffle.unpack(bucket, name)["number"].tolist())
            for name in ("many", "few")
        )
        return pa.table(
            {
                "bucket": bucket["bucket"][:1],
                "many": [many],
                "few": pa.array([few], pa.list_(pa.int64())),
            }
        )

    packed_df = spark.range(0, 2000, 1, 5).mapInArrow(pack_batches, shuffle.schema)
    unpacked_df = shuffle.by_bucket(packed_df).applyInArrow(
        unpack_bucket, "bucket int, many array<long>, few array<long>"
    )
    assert get_executed_plan(unpacked_df).count("Exchange") == passes
    assert sorted(unpacked_df.collect()) == [
        (n, list(range(n, 2000, 50)), [n] * (n < 3)) for n in range(50)
    ]


@pytest.mark.parametrize("buckets", [1, 1024, 1025, 20_000_000])
def test_block_count_is_bounded_by_fan_out_for_any_bucket_count(buckets):
    numbers = np.random.default_rng(0).integers(2**40, size=200_000)
    shuffle = BlockShuffle(buckets, numbers=NUMBER_PAYLOAD)
    packed = shuffle.pack(numbers=numbers.view(NUMBER_PAYLOAD.dtype))
    assert len(packed) <= min(buckets, blocks.FAN_OUT)
    assert np.array_equal(
        np.sort(shuffle.unpack(packed, "numbers")["number"]), np.sort(numbers)
    )
