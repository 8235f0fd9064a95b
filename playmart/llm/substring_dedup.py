"""Substring deduplication: remove long passages that occur anywhere in an earlier document.

Duplicate passages confirmed by the ``passages`` module are compiled into word-level Aho-Corasick
automata, sharded by the ``home`` key. All documents are scanned, but each candidate stretch of text
is routed only to the shard that can match it, so the work does not grow with the number of shards.
A word is removed only after an automaton has matched its passage exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from itertools import compress, repeat

import numpy as np
import pyarrow as pa
from ahocorasick import Automaton
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    isnotnull,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from playmart.llm.documents import (
    IDENTITY_FIELD_DDL,
    identity,
    sanitized_text,
    join_by_identity,
)
from playmart.llm.passages import confirm_passages, find_stretches
from playmart.llm.ragged import slices_by_bytes
from playmart.llm.tasks import (
    arrow_function,
    arrow_schema,
    materialize,
    materialize_and_clean_up,
)
from playmart.operators.joins import skew_join

WINDOW_WORDS = 50
WORDS_PER_AUTOMATON = 100_000
WORDS_PER_SCAN = 300_000

_SPANS_SCHEMA = f"{IDENTITY_FIELD_DDL}, start int, end int"
_REMAINDER_SCHEMA = "text string, n_words bigint, n_removed bigint"
_WORD_WITH_SPACE_PATTERN = re.compile(rb"\S+\s*")


class PassageFinder:
    """An Aho-Corasick passage matcher that encodes each distinct word as one character."""

    def __init__(self, passages: list[str], first_doc_ids: list[int]) -> None:
        passage_words = [passage.split(" ") for passage in passages]
        vocabulary = dict.fromkeys(word for words in passage_words for word in words)
        self._letters = {
            word: chr(word_id) for word_id, word in enumerate(vocabulary, start=1)
        }
        self._automaton = Automaton()
        for words, first_doc_id in zip(passage_words, first_doc_ids):
            self._automaton.add_word(self._spell(words), (len(words), first_doc_id))
        self._automaton.make_automaton()

    def _spell(self, words: list[str]) -> str:
        return "".join(map(self._letters.get, words, repeat("\0")))

    def repeats(self, text: str, doc_id: int) -> list[tuple[int, int]]:
        """Return merged ``(start, end)`` word spans that match passages from earlier documents."""
        spans: list[tuple[int, int]] = []
        for last, (n_words, first_doc_id) in self._automaton.iter(
            self._spell(text.split(" "))
        ):
            if first_doc_id < doc_id:
                start = last + 1 - n_words
                while spans and spans[-1][1] >= start:
                    start = min(start, spans.pop()[0])
                spans.append((start, last + 1))
        return spans


def _locate_passages(passages: DataFrame, stretches: DataFrame) -> DataFrame:
    """Find passage occurrences by scanning each shard's stretches with its automata.

    To handle skew, a shard with many stretches (e.g. for a passage found in a third of all
    documents) is salted across tasks. A shard with many passages is split into several automata.
    """
    output_schema = arrow_schema(_SPANS_SCHEMA)

    def scan_group(group_passages: pa.Table, group_stretches: pa.Table) -> pa.Table:
        if not len(group_passages):
            return output_schema.empty_table()
        finder = PassageFinder(
            *(group_passages[name].to_pylist() for name in ("text", "first_id"))
        )
        spans = [
            {
                "identity": row["identity"],
                "start": row["start"] + start,
                "end": row["start"] + end,
            }
            for row in group_stretches.select(["identity", "start", "text"]).to_pylist()
            for start, end in finder.repeats(row["text"], row["identity"]["doc_id"])
        ]
        return pa.Table.from_pylist(spans, output_schema)

    total_words = passages.agg(F.sum("n_words")).first()[0] or 0
    shard = pmod(xxhash64("home"), lit(2 * total_words // WORDS_PER_AUTOMATON + 1))
    passages, stretches = (
        df.withColumn("shard", shard) for df in (passages, stretches)
    )

    def count_parts(df: DataFrame, max_words: int, name: str) -> DataFrame:
        return df.groupBy("shard").agg(
            ceil(F.sum("n_words") / max_words).alias(f"{name}_parts")
        )

    automaton_counts = count_parts(passages, WORDS_PER_AUTOMATON, "automaton")
    part_counts = materialize(
        automaton_counts.join(count_parts(stretches, WORDS_PER_SCAN, "scan"), "shard")
    )

    def salt_and_group(df: DataFrame, salt_col: str, replica_col: str):
        return (
            skew_join(df, part_counts, ["shard"])
            .withColumn(salt_col, pmod(xxhash64("place"), col(f"{salt_col}_parts")))
            .withColumn(
                replica_col, explode(sequence(lit(0), col(f"{replica_col}_parts") - 1))
            )
            .drop("automaton_parts", "scan_parts", "home", "place", "n_words")
            .groupBy("shard", "automaton", "scan")
        )

    cogrouped = salt_and_group(passages, "automaton", "scan").cogroup(
        salt_and_group(stretches, "scan", "automaton")
    )
    return cogrouped.applyInArrow(scan_group, _SPANS_SCHEMA)


def _find_duplicate_spans(docs: DataFrame, window: int) -> DataFrame:
    texts = docs.filter(isnotnull("doc_id")).select(identity(), sanitized_text())
    stretches = materialize_and_clean_up(
        docs.sparkSession, partial(find_stretches, texts, window)
    )
    spans = _locate_passages(
        materialize(confirm_passages(stretches, window)), stretches
    )
    sorted_spans = sort_array(collect_set(struct("start", "end")))
    return spans.groupBy("identity").agg(sorted_spans.alias("spans"))


def _remove_spans(
    texts: pa.Array, spans: pa.Array
) -> Iterator[tuple[bytes | None, int, int]]:
    """Yield each row's remaining text (None if unchanged), word count and removed word count."""
    for text, text_spans in zip(texts.cast(pa.binary()).to_pylist(), spans.to_pylist()):
        if not text_spans:
            yield None, len(text.split()), 0
            continue
        words = _WORD_WITH_SPACE_PATTERN.findall(text)
        keep_mask = np.ones(len(words), dtype=bool)
        for span in text_spans:
            keep_mask[span["start"] : span["end"]] = False
        yield b"".join(compress(words, keep_mask.tolist())), len(words), int(
            (~keep_mask).sum()
        )


def _with_deduplicated_text(docs: DataFrame, window: int) -> DataFrame:
    if window < 1:
        raise ValueError("a window has at least one word")
    result_type = pa.struct(arrow_schema(_REMAINDER_SCHEMA))

    def remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        batches = (
            list(_remove_spans(texts[rows], spans[rows]))
            for rows in slices_by_bytes(texts)
        )
        arrays = [pa.array(batch, result_type) for batch in batches]
        return pa.chunked_array(arrays, result_type).combine_chunks()

    duplicate_spans = materialize_and_clean_up(
        docs.sparkSession, partial(_find_duplicate_spans, docs, window)
    )
    passthrough_cols = (
        struct("*").withField("text", lit(None).cast("string")).alias("document")
    )
    df = join_by_identity(
        docs.select(identity(), "text", passthrough_cols), duplicate_spans, "left"
    )
    df = df.withColumn(
        "left",
        arrow_function(remove_spans, _REMAINDER_SCHEMA)(sanitized_text(), "spans"),
    )
    return df.withColumn("text", coalesce("left.text", "text"))


def find_duplicate_substrings(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Return ``(doc_id, n_words, n_removed, spans, text)`` per row, with ``text`` deduplicated.

    A word is removed if it is part of ``window`` consecutive words that also occur in the input
    text of a document with a smaller id. ``spans`` holds the zero-based, end-exclusive ranges of
    those words, which may overlap. Each word is removed with its trailing whitespace. Texts without
    duplicates, including nulls, are unchanged. Duplicates within a document or between rows with
    the same id are kept. Rows with a null id are not compared with any other row.
    """
    spans = coalesce("spans", array()).alias("spans")
    deduplicated = _with_deduplicated_text(docs, window)
    return deduplicated.select(
        "identity.doc_id", "left.n_words", "left.n_removed", spans, "text"
    )


def remove_duplicate_substrings(
    docs: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Return all rows and columns of ``docs``, with the text from ``find_duplicate_substrings``."""
    document = col("document").withField("text", col("text")).alias("document")
    return _with_deduplicated_text(docs, window).select(document).select("document.*")
