"""Jobs that run the corpus operators with production parameters over a folder of tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, octet_length, sha2, trim

from playmart import scratch
from playmart.llm import (
    byte_pairs,
    exact_dedup,
    packing,
    quality,
    sharding,
    substring_dedup,
    token_counts,
    token_files,
)
from playmart.llm.documents import read_documents, collapse_whitespace, sanitized_text
from playmart.llm.jaccard_join import JaccardJoin
from playmart.llm.tokenizing import TokenizerFile, tokenizer_path

SEQUENCE_TOKENS = 4096
SHARDS = [f"shard-{index:03}" for index in range(64)]


def _load_tokenizer(name: str) -> TokenizerFile:
    return TokenizerFile.read(tokenizer_path(name))


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def train_quality_model(spark: SparkSession, folder: str) -> quality.QualityModel:
    """Train on the folder's labels, holding out a quarter of them to measure accuracy."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").filter(~_is_held_out())
    return quality.train(read_documents(spark, folder), labels)


def tokenised_pieces(docs: DataFrame) -> DataFrame:
    """Split documents into pieces for sequence packing, each with a checksum of its token ids."""
    pieces = packing.split_into_pieces(
        docs, _load_tokenizer("word_bpe_49k.json"), SEQUENCE_TOKENS, 1
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the first document in its connected component of near-duplicates."""
    return JaccardJoin().components(read_documents(spark, folder))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    pieces = tokenised_pieces(read_documents(spark, folder))
    return packing.pack(pieces.drop("ids"), SEQUENCE_TOKENS)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages seen in earlier documents; return word counts and the kept text's digest."""
    deduplicated = substring_dedup.find_duplicate_substrings(
        read_documents(spark, folder)
    )
    digest = sha2(trim(collapse_whitespace(sanitized_text())), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score and whether its label was held out from training."""
    scored = quality.classify(
        read_documents(spark, folder), train_quality_model(spark, folder)
    )
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count bytes and tokens per document, flagging those that exceed a 512-token context."""
    tokenizer = _load_tokenizer("byte_bpe_50k.json")
    return token_counts.count_tokens(
        read_documents(spark, folder), tokenizer, limit=512
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates."""
    return exact_dedup.find_exact_duplicates(read_documents(spark, folder))


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token files; read back each document's location and token checksum."""
    path = f"{scratch.create_scoped_folder(spark, 'tokens')}/corpus"
    tokenizer = _load_tokenizer("byte_bpe_50k.json")
    token_files.write_tokens(read_documents(spark, folder), path, tokenizer, end_id=0)
    stored_tokens = token_files.read_tokens(spark, path)
    return stored_tokens.withColumn("ids_crc32", crc32("ids")).drop("ids")


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus in shards; read back each document's shard, slot, size and checksum."""
    path = f"{scratch.create_scoped_folder(spark, 'shards')}/corpus"
    return sharding.write_shards(read_documents(spark, folder), path, SHARDS).select(
        "doc_id",
        "shard",
        "slot",
        octet_length(sanitized_text()).cast("bigint").alias("n_bytes"),
        crc32(sanitized_text()).alias("text_crc32"),
    )


def byte_pair_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """BPE-encode and decode each document; return its token count and digests of ids and bytes."""
    vocabulary = byte_pairs.Vocabulary.read(
        tokenizer_path("byte_bpe_multi_50k.tiktoken")
    )
    return byte_pairs.encode(read_documents(spark, folder), vocabulary).select(
        "doc_id",
        (octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2(byte_pairs.decode(col("ids"), vocabulary), 256).alias("decoded_sha256"),
    )
