"""Pipeline that turns raw documents into packed training sequences.

    spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER

Each stage takes ``(spark, docs, folder)`` and processes the full output of the previous stage. All
stages except the last preserve the columns of ``docs``. Each operator documents how it handles null
texts, null ids and duplicate rows. Every stage accepts an empty DataFrame.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from playmart.llm import exact_dedup, packing, quality, queries, substring_dedup
from playmart.llm.documents import read_documents
from playmart.llm.jaccard_join import JaccardJoin
from playmart.llm.tasks import materialize_and_clean_up
from playmart.session import start_session


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Filter out blank and low-quality documents using a model trained on the folder's labels."""
    return quality.filter_by_quality(docs, queries.train_quality_model(spark, folder))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Deduplicate texts, ignoring whitespace differences and keeping the smallest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (80% Jaccard on five-word shingles)."""
    return JaccardJoin().drop_near_copies(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Remove passages of 50+ words found in an earlier document, and recompute ``n_chars``."""
    deduped_df = substring_dedup.remove_duplicate_substrings(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", coalesce(length("text").cast("bigint"), "n_chars")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Return one row per document chunk with its token ids, assigned sequence and offset."""
    chunks_df = queries.tokenised_pieces(docs)
    return packing.pack(chunks_df, queries.SEQUENCE_TOKENS)


PIPELINE_STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", drop_exact_copies),
    ("ngram_jaccard_join", drop_near_copies),
    ("substring_dedup", remove_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all stages on the folder's documents, materializing each stage's output as Parquet."""
    docs = read_documents(spark, folder)
    for _, stage in PIPELINE_STAGES:
        docs = materialize_and_clean_up(spark, partial(stage, spark, docs, folder))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument("folder", help="holds documents.parquet and labels.parquet")
    parser.add_argument("output", help="a new folder for the sequences")
    args = parser.parse_args()
    chunks_df = run(start_session({}), args.folder)
    packing.assemble_sequences(chunks_df).write.parquet(args.output)


if __name__ == "__main__":
    main()
