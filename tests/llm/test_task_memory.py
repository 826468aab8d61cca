"""Tests for Python worker memory usage in Spark tasks. All texts are synthetic."""

import tracemalloc

import pyarrow as pa
from pyspark.sql.functions import col, lit, rpad

from jamflow.llm.piece_encoding import load_codec
from jamflow.llm.tasks import compute_columns
from jamflow.session import using_settings
from tests.llm.corpora import generate_text

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_partition_is_processed_in_bounded_arrow_batches(spark):
    def compute_lengths(texts):
        return [[len(text) for text in texts]]

    def get_max_batch_bytes(batches):
        yield pa.record_batch({"size": [max(batch.nbytes for batch in batches)]})

    ids_df = spark.newSession().range(0, 4_000, 1, 1)
    docs_df = ids_df.select(
        rpad(col("id").cast("string"), 10_000, "word ").alias("text")
    )
    lengths_df = compute_columns(docs_df, [col("text")], compute_lengths, "length long")
    assert (
        lengths_df.mapInArrow(get_max_batch_bytes, "size long").first()["size"]
        < 5_000_000
    )


def test_preserves_session_configured_arrow_batch_size(spark):
    with using_settings(spark, {ARROW_BATCH_BYTES_KEY: "32m"}):
        compute_columns(
            spark.range(1), [lit("a")], lambda texts: [texts], "echo string"
        )
        assert spark.conf.get(ARROW_BATCH_BYTES_KEY) == "32m"


def test_codec_does_not_materialize_all_words_or_ids_as_python_objects():
    codec = load_codec()
    texts = [generate_text(n, 500) for n in range(20)] * 35
    tracemalloc.start()
    try:
        token_ids, parity = codec.encode(texts)
        assert tracemalloc.get_traced_memory()[1] < 12_000_000
        assert parity.all() and codec.round_trips(texts, token_ids) == [True] * len(
            texts
        )
        assert tracemalloc.get_traced_memory()[1] < 12_000_000
    finally:
        tracemalloc.stop()
