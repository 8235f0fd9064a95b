"""Exact Jaccard similarity self-join on word shingles, without an all-pairs comparison.

1. Deduplicate identical shingle sets.
2. Prune sets with too many unique shingles to have a match, which eliminates most of them.
3. Generate candidate pairs for the remaining sets using the ``size_aware`` algorithm.
4. Verify candidates against the actual words, so no link depends on a hash.

To find connected components, each posting list is first compared against a single pivot. This
connects a large cluster of near-duplicates with linear work. After that, only pairs that are still
in different components are compared.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import count, islice
from math import inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    equal_null,
    explode,
    monotonically_increasing_id,
    sort_array,
    zeroifnull,
)
from xxhash import xxh3_128_digest

from playmart.llm import size_aware
from playmart.llm.documents import (
    IDENTITY_FIELD_DDL,
    identity,
    filter_kept_rows,
    sanitized_text,
    join_by_identity,
)
from playmart.llm.ragged import lengths_to_offsets, run_offsets
from playmart.llm.tasks import (
    Columns,
    map_batches,
    materialize,
    materialize_and_clean_up,
)
from playmart.llm.words import WordHashes
from playmart.operators.components import connected_components
from playmart.operators.joins import skew_join
from playmart.session import create_small_dataframe

# Up to this many unresolved pairs per posting, verifying all is cheaper than another pivot round.
_SMALL_PAIR_COUNT = 16

_log = logging.getLogger(__name__)


def _with_labels(df: DataFrame, labels: DataFrame) -> DataFrame:
    joined = skew_join(
        df.drop("label"), labels.toDF("set_id", "label"), ["set_id"], "left"
    )
    return joined.withColumn("label", coalesce("label", "set_id"))


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose shingle sets have a Jaccard similarity of at least ``percent / 100``.

    Shingles are n-grams of ``shingle_words`` words, with ASCII letters lowercased. A shorter text
    forms a single shingle. Null text or text with no words has an empty set and matches nothing.
    Matching depends only on the text, so ids may be null or duplicated. ``boundary`` overrides the
    maximum size of sets treated as small; it affects performance but never the result.
    """

    percent: int = 80
    shingle_words: int = 5
    boundary: int | None = None

    def __post_init__(self) -> None:
        if not 1 <= self.percent <= 100 or self.shingle_words < 1:
            raise ValueError(
                "percent runs from 1 to 100, and a shingle has at least one word"
            )

    def _hashed_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle hashes in ascending order, with per-text offsets."""
        words = WordHashes.of(pc.ascii_lower(texts))
        is_shingle_start = (words.remaining >= self.shingle_words) | (words.places == 0)
        hashes = words.run_hashes(self.shingle_words)[is_shingle_start]
        doc_indices = words.owners[is_shingle_start]
        offsets = lengths_to_offsets(np.bincount(doc_indices, minlength=len(texts)))
        for doc_hashes in np.split(hashes, offsets[1:-1]):
            doc_hashes.sort()
        unique_indices = run_offsets(doc_indices, hashes)[:-1]
        return hashes[unique_indices], np.searchsorted(unique_indices, offsets)

    def _describe(self, docs: pa.RecordBatch) -> Columns:
        """Compute each set's size, digest and ``witnesses``, a hash-based sample of its shingles.

        The sampling rate is 1.5 times the fraction of a set that a matching set may be missing.
        """
        hashes, offsets = self._hashed_sets(docs["text"])
        sample_indices = np.flatnonzero(
            hashes & 1023 < 1024 * 1.5 * (100 - self.percent) / 100
        )
        return {
            "identity": docs["identity"],
            "size": np.diff(offsets),
            "digest": [
                xxh3_128_digest(doc_hashes)
                for doc_hashes in np.split(hashes, offsets[1:-1])
            ],
            "witnesses": pa.ListArray.from_arrays(
                sample_indices.searchsorted(offsets), hashes[sample_indices]
            ),
        }

    def _elements(self, texts: pa.RecordBatch) -> Columns:
        hashes, offsets = self._hashed_sets(texts["text"])
        sizes = np.diff(offsets)
        set_ids = np.repeat(texts["set_id"].to_numpy(), sizes)
        return {"set_id": set_ids, "size": np.repeat(sizes, sizes), "element": hashes}

    def _overlaps(self, pairs: pa.RecordBatch) -> Columns:
        @lru_cache(maxsize=4)
        def get_shingles(text: bytes) -> set[tuple[bytes, ...]]:
            words = text.lower().split()
            shingle_size = min(self.shingle_words, len(words))
            return set(
                zip(*(islice(words, offset, None) for offset in range(shingle_size)))
            )

        text_pairs = zip(
            *(
                pairs[name].cast(pa.binary()).to_pylist()
                for name in ("text", "other_text")
            )
        )
        set_pairs = (
            (get_shingles(first), get_shingles(second)) for first, second in text_pairs
        )
        n_shared, n_total = np.array(
            [(len(a & b), len(a) + len(b)) for a, b in set_pairs]
        ).T
        pair_ids = {"first": pairs["first"], "second": pairs["second"]}
        return {**pair_ids, "n_shared": n_shared, "n_union": n_total - n_shared}

    def _classified_rows(self, docs: DataFrame) -> DataFrame:
        """Return ``(identity, size, set_id, class_id, is_suspect)`` for each input row.

        Sampling is consistent across documents, so a sampled shingle is unique to a set if its
        document frequency equals the number of rows with that set. If enough other shingles remain
        for a match, the set is a candidate and its first row is flagged ``is_suspect``.
        """
        schema = (
            f"{IDENTITY_FIELD_DDL}, size bigint, digest binary, witnesses array<bigint>"
        )
        summaries = map_batches(
            docs.select(identity(), sanitized_text()), self._describe, schema, "text"
        )
        summaries = materialize(
            summaries.withColumn("row", monotonically_increasing_id())
        )
        agg_exprs = F.min("row").alias("set_id"), F.count("*").alias("holders")
        shingle_counts = (
            summaries.select("row", explode("witnesses").alias("witness"))
            .groupBy("witness")
            .agg(*agg_exprs)
            .groupBy("set_id", "holders")
            .agg(F.count("*").alias("n_own"))
        )
        distinct_sets = (
            summaries.filter(col("size") > 0)
            .groupBy("digest")
            .agg(*agg_exprs, F.min("identity.doc_id").alias("class_id"))
            .join(shingle_counts, ["set_id", "holders"], "left")
        )
        is_candidate = col("size") - zeroifnull("n_own") >= size_aware.min_overlap(
            self.percent
        )
        return skew_join(summaries, distinct_sets, ["digest"], "left").select(
            "identity",
            "size",
            coalesce("set_id", "row").alias("set_id"),
            coalesce("class_id", "identity.doc_id").alias("class_id"),
            (equal_null("row", "set_id") & is_candidate).alias("is_suspect"),
        )

    def _rows_and_suspects(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the classified rows and ``(set_id, text)`` for each candidate set."""
        classified_rows = materialize_and_clean_up(
            docs.sparkSession, partial(self._classified_rows, docs)
        )
        candidate_texts = join_by_identity(
            docs.select(identity(), sanitized_text()),
            classified_rows.filter("is_suspect"),
        )
        return classified_rows, materialize(
            candidate_texts.select("set_id", "text").dropDuplicates(["set_id"])
        )

    def _postings(self, texts: DataFrame) -> DataFrame:
        def compute_prefixes() -> DataFrame:
            schema = "set_id bigint, size bigint, element bigint"
            elements = materialize(map_batches(texts, self._elements, schema, "text"))
            return size_aware.build_prefixes(elements, self.percent)

        prefixes = materialize_and_clean_up(texts.sparkSession, compute_prefixes)
        boundary = self.boundary
        if boundary is None:
            boundary = size_aware.choose_boundary(prefixes, self.percent)
        _log.info("sets of up to %d shingles enumerate their subsets", boundary)
        return size_aware.build_postings(prefixes, boundary, self.percent)

    def _verified(self, pairs: DataFrame, texts: DataFrame) -> DataFrame:
        # Join pivot texts last, when their skewed partitions are large enough for Spark to split.
        pairs = skew_join(
            pairs, texts.select(col("set_id").alias("first"), "text"), ["first"]
        )
        other_texts = texts.select(
            col("set_id").alias("second"), col("text").alias("other_text")
        )
        schema = "first bigint, second bigint, n_shared bigint, n_union bigint"
        overlaps = map_batches(
            skew_join(pairs, other_texts, ["second"]), self._overlaps, schema, "text"
        )
        return overlaps.filter(100 * col("n_shared") >= self.percent * col("n_union"))

    def _connect(self, texts: DataFrame) -> DataFrame:
        """Return the connected component label of each set with at least one match."""
        postings = self._postings(texts)
        edges = labels = create_small_dataframe(
            texts.sparkSession, [], "first bigint, second bigint"
        )
        prev_n_pairs, is_final_round = inf, False
        for round_index in count():
            if is_final_round:
                pairs = size_aware.remaining_pairs(postings)
            else:
                pairs = size_aware.pivot_pairs(postings, round_index)
            new_edges = materialize(
                self._verified(pairs, texts).select("first", "second")
            )
            if not new_edges.isEmpty():
                edges = edges.union(new_edges)
                labels = materialize(connected_components(edges))
            if is_final_round:
                break
            postings = materialize(
                size_aware.filter_unresolved_postings(_with_labels(postings, labels))
            )
            n_postings, n_pairs = postings.agg(
                F.count("*"), F.sum("open_pairs")
            ).first()
            if not n_postings:
                break
            is_final_round = (
                n_pairs <= _SMALL_PAIR_COUNT * n_postings or n_pairs > prev_n_pairs / 2
            )
            prev_n_pairs = n_pairs
        return labels

    def _grouped_rows(self, docs: DataFrame) -> DataFrame:
        rows, candidate_texts = self._rows_and_suspects(docs)
        rows = _with_labels(rows, self._connect(candidate_texts))
        component_ids = rows.groupBy("label").agg(
            F.min("class_id").alias("component_id")
        )
        n_shingles = col("size").alias("n_shingles")
        joined = skew_join(rows, component_ids, ["label"])
        return joined.select("identity", n_shingles, "component_id", "class_id")

    def components(self, docs: DataFrame) -> DataFrame:
        """Return ``(doc_id, n_shingles, component_id, class_id)`` for each input row.

        ``component_id`` is the smallest id in the connected component, and ``class_id`` the
        smallest among rows with an identical shingle set. Each is null only if all those ids are.
        """
        rows = materialize_and_clean_up(
            docs.sparkSession, partial(self._grouped_rows, docs)
        )
        return rows.select("identity.doc_id", *rows.columns[1:])

    def links(self, docs: DataFrame) -> DataFrame:
        """Return ``(first_id, second_id, n_shared, n_union)`` once per matching pair of classes.

        Unlike ``components``, this scales quadratically with the size of a near-duplicate cluster.
        """

        def find_edges() -> DataFrame:
            rows, candidate_texts = self._rows_and_suspects(docs)
            postings = materialize(
                size_aware.filter_unresolved_postings(self._postings(candidate_texts))
            )
            edges = self._verified(
                size_aware.remaining_pairs(postings), candidate_texts
            )
            class_ids = rows.filter("is_suspect").select("set_id", "class_id")
            for endpoint in ("first", "second"):
                edges = skew_join(
                    edges, class_ids.toDF(endpoint, f"{endpoint}_id"), [endpoint]
                )
            sorted_ids = sort_array(array("first_id", "second_id"))
            id_columns = sorted_ids[0].alias("first_id"), sorted_ids[1].alias(
                "second_id"
            )
            return edges.select(*id_columns, "n_shared", "n_union")

        return materialize_and_clean_up(docs.sparkSession, find_edges)

    def drop_near_copies(self, docs: DataFrame) -> DataFrame:
        """Keep only the document with the smallest id in each component, once and unchanged."""
        rows = materialize_and_clean_up(
            docs.sparkSession, partial(self._grouped_rows, docs)
        )
        is_kept = equal_null("component_id", "identity.doc_id")
        return filter_kept_rows(docs, rows.withColumn("kept", is_kept))
