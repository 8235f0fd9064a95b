from __future__ import annotations

from collections import Counter

import duckdb
import pytest

import corpus_pipeline
from playmart.llm import queries
from playmart.llm.documents import read_documents
from playmart.llm.tasks import materialize
from playmart.sql_specs import load_sql_spec
from tests.llm.corpora import (
    collect_row_counts,
    make_documents_df,
    make_edge_case_documents,
)


@pytest.mark.parametrize(
    "job", [queries.near_copy_groups, queries.repeated_passages, queries.exact_copies]
)
def test_jobs_match_sql_specs(spark, data_dir, job):
    conn = duckdb.connect()
    conn.read_parquet(str(data_dir / "sf0.01" / "documents.parquet")).create_view(
        "documents"
    )
    expected = conn.sql(load_sql_spec(job.__name__))
    actual_df = job(spark, str(data_dir / "sf0.01"))
    assert actual_df.columns == expected.columns
    assert collect_row_counts(actual_df) == Counter(expected.fetchall())


def test_stages_remove_low_quality_and_duplicate_content_in_order(spark, data_dir):
    input_dir = str(data_dir / "sf0.01")
    good_labels_df = spark.read.parquet(f"{input_dir}/labels.parquet").filter(
        "quality = 1"
    )
    source_df = (
        read_documents(spark, input_dir)
        .join(good_labels_df, "doc_id")
        .filter("n_chars > 3000")
    )
    text_a, text_b = (row.text for row in source_df.orderBy("doc_id").take(2))
    # Synthetic data: corrupted, duplicated and partially duplicated versions of two good texts.
    test_docs = {
        100: text_a,
        101: text_a.replace(" ", "### "),
        102: text_a.replace("\n", "\n\n"),
        103: f"{text_a} One more sentence.",
        104: f"{text_b}\n{' '.join(text_a.split()[100:170])}",
    }
    docs_df = make_documents_df(
        spark, [*test_docs.items(), *make_edge_case_documents()]
    )
    columns, stage_outputs = docs_df.columns, []
    for _, stage in corpus_pipeline.PIPELINE_STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, input_dir))
        assert docs_df.columns == columns
        stage_outputs.append(
            {
                row.doc_id: row.text
                for row in docs_df.collect()
                if row.doc_id in test_docs
            }
        )
    dropped_ids = [set(test_docs) - set(output) for output in stage_outputs[:3]]
    assert dropped_ids == [{101}, {101, 102}, {101, 102, 103}]
    assert stage_outputs[3] == {100: text_a, 104: f"{text_b}\n"}
    pieces_df = corpus_pipeline.pack_sequences(spark, docs_df, input_dir)
    assert collect_row_counts(
        pieces_df.filter("piece = 0").select("doc_id")
    ) == collect_row_counts(docs_df.select("doc_id"))


def test_empty_corpus_produces_empty_output(spark, data_dir, tmp_path):
    for table in ("documents.parquet", "labels.parquet"):
        df = spark.read.parquet(str(data_dir / "sf0.001" / table))
        df.limit(0).write.parquet(str(tmp_path / table))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
