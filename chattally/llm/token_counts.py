"""Exact per-document token counts, using the tokenizer's whole-token fast path."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chattally.llm.bpe import ByteBpe
from chattally.llm.documents import select_id_and_text
from chattally.llm.tasks import make_text_udf


def count_tokens(docs: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``n_whole_tokens`` for each row.

    ``n_whole_tokens`` counts the pre-tokens that the tokenizer has verified to be a single token,
    which skip BPE merging. Token ids are not materialized, and no shuffle is needed.

    Null or empty texts count as 0, long texts are not truncated, and duplicate rows are preserved.
    """
    spark = docs.sparkSession
    broadcast_tokenizer = spark.sparkContext.broadcast(tokenizer)

    def count_batch(texts: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            broadcast_tokenizer.value.count(texts), ["n_tokens", "n_whole_tokens"]
        )

    counts = make_text_udf(
        spark, count_batch, "n_tokens bigint, n_whole_tokens bigint"
    )(F.col("text"))
    num_bytes = F.octet_length("text").cast("bigint")
    counts_df = select_id_and_text(docs).select(
        "doc_id", num_bytes.alias("n_bytes"), counts.alias("counts")
    )
    return counts_df.select("doc_id", "n_bytes", "counts.*")
