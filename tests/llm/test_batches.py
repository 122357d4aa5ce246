import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F

from tallyhouse.llm.batches import map_texts, small_arrow_batches

MAX_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_arrow_batches_respect_byte_limit(spark):
    def get_batch_bytes(texts: pa.Array) -> pa.Array:
        return pa.array([texts.nbytes] * len(texts))

    df = spark.range(100, 300, numPartitions=1).select(
        F.repeat("id", 30_000).alias("text")
    )
    with small_arrow_batches(spark):
        (max_bytes,) = df.select(
            F.max(F.arrow_udf(get_batch_bytes, "bigint")("text"))
        ).first()
    assert max_bytes < 3 << 20
    assert spark.conf.get(MAX_BATCH_BYTES_SETTING, None) is None


def test_text_exceeding_batch_limit_is_not_truncated(spark):
    df = spark.range(3, numPartitions=1).select(F.repeat("id", 5_000_000).alias("text"))
    with small_arrow_batches(spark):
        sizes_df = df.select(
            map_texts(lambda batch: pc.binary_length(batch), "text", "int")
        )
        assert sizes_df.collect() == [(5_000_000,)] * 3
