"""Tests for Arrow batching of texts sent to Python workers."""

import pyarrow as pa
from pyspark.sql.functions import col, rpad

from mainsight.llm.batches import ARROW_BATCH_BYTES_KEY, CHUNK_SIZE, prepare_workers


def test_long_texts_are_sent_in_bounded_batches_without_truncation(spark):
    def compute_batch_sizes(batches):
        for batch in batches:
            yield pa.record_batch([[sum(map(len, batch[0].to_pylist()))]], ["size"])

    session = spark.newSession()
    prepare_workers(session)
    df = session.range(0, 20, 1, 1).select(
        rpad(col("id").cast("string"), CHUNK_SIZE, "x")
    )
    batch_sizes = [
        size for (size,) in df.mapInArrow(compute_batch_sizes, "size long").collect()
    ]

    assert sum(batch_sizes) == 20 * CHUNK_SIZE
    assert max(batch_sizes) <= 5 * CHUNK_SIZE


def test_prepare_workers_preserves_configured_batch_size(spark):
    session = spark.newSession()
    session.conf.set(ARROW_BATCH_BYTES_KEY, "100m")
    prepare_workers(session)
    assert session.conf.get(ARROW_BATCH_BYTES_KEY) == "100m"
