"""Count tokens per document without a shuffle and without transferring token ids."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length

from playmart.llm.documents import doc_id, sanitized_text
from playmart.llm.ragged import slices_by_bytes
from playmart.llm.tasks import arrow_function
from playmart.llm.tokenizing import TokenizerFile


def token_count(text: Column, tokenizer: TokenizerFile) -> Column:
    """Return the number of tokens in ``text``, which must not be null.

    Spark batches have a fixed row count regardless of row length, so they are re-batched by byte
    size. A text larger than one batch is split across several at safe boundaries.
    """
    broadcast_tokenizer = tokenizer.broadcast(SparkSession.active())

    def count(texts: pa.Array) -> pa.Array:
        encoder = broadcast_tokenizer.value.encoder
        counts = [encoder.count(texts[batch]) for batch in slices_by_bytes(texts)]
        return pa.chunked_array(counts, pa.int64()).combine_chunks()

    return arrow_function(count, "bigint")(text)


def count_tokens(docs: DataFrame, tokenizer: TokenizerFile, limit: int) -> DataFrame:
    """Return ``(doc_id, n_bytes, n_tokens, over_limit)`` per row, even for null or duplicate ids.

    Null and empty texts have zero tokens. No special tokens are added; special token strings
    within a text are counted according to the tokenizer library's default behaviour.
    """
    return docs.select(
        doc_id(),
        octet_length(sanitized_text()).cast("bigint").alias("n_bytes"),
        token_count(sanitized_text(), tokenizer).alias("n_tokens"),
    ).withColumn("over_limit", col("n_tokens") > limit)
