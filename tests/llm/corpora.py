"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import struct
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

Document = tuple[int | None, str | None]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = [
    "identity",
    "document",
    "size",
    "row",
    "ids",
    "start",
    "kept",
    "n_words",
    "a.b",
]

EDGE_CASE_TEXTS = [
    " ",
    "\n\n \t",
    "  spaces   at both  ends \r\n",
    "It's they'll 'll we've 12345 3.14 e.g.,so... end.\nNext,",
    "before <|endoftext|> after  <|endoftext|><|startoftext|> <|ENDOFTEXT|>",
    "wide\u00a0  spaces\u2003 \u3000 and\x85 \x1c controls\x00 \x0b\x0c",
    "e\u0301 \u0301 İstanbul ΟΔΟΣ Straße ŉ ſ µ ÀÉÎ ÿ×a",
    "漢字だけの文章です。改行\nもあります 😀👩\u200d👩\u200d👧 \U000323b0's \U00011db0\u088f'll",
    "x" * 3000,
]


def generate_words(seed: int, n_words: int, vocabulary: int = 5000) -> list[str]:
    rng = random.Random(seed)
    syllables = ["ka", "lo", "mi", "ne", "ru", "sa", "te", "vö", "wi", "zé"]
    word_ids = (str(rng.randrange(vocabulary)) for _ in range(n_words))
    return ["".join(syllables[int(digit)] for digit in word_id) for word_id in word_ids]


def make_edge_case_documents() -> list[Document]:
    """Build a corpus with null/extreme/duplicate ids, null/empty/huge texts and duplicate rows."""
    text_a = " ".join(generate_words(1, 80))
    text_b = " ".join(generate_words(2, 70))
    return [
        (1, None),
        (2, ""),
        (None, None),
        (None, text_a),
        (None, "only without an id"),
        (7, text_a),
        (7, text_a),
        (7, text_b),
        (-(2**63), text_b),
        (2**63 - 1, text_a),
        (8, " ".join(generate_words(3, 300_000))),
        *enumerate(EDGE_CASE_TEXTS, start=20),
    ]


def make_documents_df(
    spark: SparkSession, documents: Sequence[Document], partitions: int = 3
) -> DataFrame:
    """Build a DataFrame with extra columns, null in alternate rows, to expose name collisions."""
    extra_values = pa.array(
        [None if i % 2 else "extra" for i in range(len(documents))], pa.string()
    )
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in documents], pa.int64()),
        "text": pa.array([text for _, text in documents], pa.string()),
        **dict.fromkeys(CONFLICTING_COLUMN_NAMES, extra_values),
    }
    return spark.createDataFrame(pa.table(columns)).repartition(partitions)


def collect_row_counts(df: DataFrame) -> Counter:
    return Counter(map(tuple, df.collect()))


def pack_token_ids(ids: Iterable[int]) -> bytes:
    ids = list(ids)
    return struct.pack(f"<{len(ids)}I", *ids)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
