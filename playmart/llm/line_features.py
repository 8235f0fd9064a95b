"""Language-independent, line-level shape features for the quality model."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from playmart.llm.ragged import flatten, positions_in_sequence, slices_by_bytes
from playmart.llm.words import WordHashes

# ASCII character classes. Lowercase letters and non-ASCII characters belong to none of them.
_CHAR_CLASSES = [
    string.ascii_uppercase,
    string.digits,
    string.whitespace,
    ".,;:'\"()-",
    "!?",
]
_CHAR_CLASSES.append(
    "".join(sorted(set(string.punctuation).difference(*_CHAR_CLASSES)))
)

_BYTE_TO_CHAR_CLASS = np.array(
    [
        next(
            (idx for idx, chars in enumerate(_CHAR_CLASSES, 1) if chr(byte) in chars), 0
        )
        for byte in range(256)
    ]
)


def _repeated_ngram_ratio(words: WordHashes, ngram_size: int) -> np.ndarray:
    """Return the fraction of each line's word n-grams that repeat an earlier one in that line."""
    keys = np.sort(words.owners << 40 | words.run_hashes(ngram_size) & (2**40 - 1))
    repeat_line_indices = keys[1:][keys[1:] == keys[:-1]] >> 40
    return np.bincount(repeat_line_indices, minlength=len(words.counts)) / words.counts


def _extract_shape_features(lines: pa.Array) -> np.ndarray:
    content, offsets = flatten(lines)
    byte_lengths = np.diff(offsets)
    char_classes = _BYTE_TO_CHAR_CLASS[content]
    n_classes = len(_CHAR_CLASSES) + 1
    bin_indices = (
        np.repeat(np.arange(len(lines)) * n_classes, byte_lengths) + char_classes
    )
    counts = np.bincount(bin_indices, minlength=len(lines) * n_classes).reshape(
        -1, n_classes
    )
    words = WordHashes.of(lines)
    ratios = np.column_stack(
        [
            counts[:, 1:] / byte_lengths[:, None],
            _repeated_ngram_ratio(words, 1),
            _repeated_ngram_ratio(words, 3),
        ]
    )
    ends_sentence = np.isin(content[offsets[1:] - 1], list(b".!?"))
    return np.column_stack([ratios, np.sqrt(ratios), words.counts**-0.5, ends_sentence])


@dataclass(frozen=True)
class Lines:
    """The non-blank lines of a batch of texts. ``counts`` holds the number of them per text."""

    owners: np.ndarray
    numbers: np.ndarray
    sizes: np.ndarray
    features: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Lines:
        """Extract line features, all bounded to [0, 1] regardless of text length or content."""
        lines_by_text = pc.split_pattern(texts, "\n")
        lines = pc.ascii_trim_whitespace(lines_by_text.flatten())
        non_blank = np.flatnonzero(pc.binary_length(lines))
        lines = lines.take(non_blank)
        text_indices = pc.list_parent_indices(lines_by_text).to_numpy()[non_blank]
        line_numbers = positions_in_sequence(
            pc.list_value_length(lines_by_text).to_numpy()
        )[non_blank]
        line_lengths = pc.utf8_length(lines).to_numpy()

        is_duplicate = np.ones(len(lines))
        line_keys = (
            text_indices * len(lines) + lines.dictionary_encode().indices.to_numpy()
        )
        is_duplicate[np.unique(line_keys, return_index=True)[1]] = 0
        text_lengths = np.bincount(text_indices, line_lengths)[text_indices]
        length_features = [np.exp(-text_lengths / scale) for scale in (50, 150, 450)]
        shape_features = np.vstack(
            [
                _extract_shape_features(lines[batch])
                for batch in slices_by_bytes(lines) or [slice(0)]
            ]
        )
        features = np.column_stack([shape_features, is_duplicate, *length_features])
        return cls(
            text_indices,
            line_numbers,
            line_lengths,
            features,
            np.bincount(text_indices, minlength=len(texts)),
        )


def with_neighbour_features(features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Append the previous and next lines' features, using the line's own at sequence boundaries."""
    positions = positions_in_sequence(lengths)
    rows = np.arange(len(features))
    has_next = positions + 1 < np.repeat(lengths, lengths)
    return np.hstack(
        [features, features[rows - (positions > 0)], features[rows + has_next]]
    )
