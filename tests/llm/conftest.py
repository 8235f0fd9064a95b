from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import Document, make_edge_case_documents


@pytest.fixture(params=["realistic", "odd", "empty"])
def documents(request, data_dir) -> list[Document]:
    """Parametrize over the realistic, edge-case and empty corpora, as (doc_id, text) pairs."""
    if request.param == "realistic":
        table = pq.read_table(data_dir / "sf0.01" / "documents.parquet")
        return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
    return make_edge_case_documents() if request.param == "odd" else []
