"""Fixed-length text feature vectors: character classes, repetition and hashed word frequencies.

Relative frequencies are square-root transformed to stabilize variance across rare and common items.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh32_intdigest

from formloom.llm.arrays import (
    flat_bytes,
    mix64,
    lengths_to_row_indices,
    row_sums,
    run_offsets,
)
from formloom.llm.words import TokenizedTexts, split_words

WORD_BUCKETS = 64

# Each punctuation mark is its own class. Control characters form the implicit remaining class.
_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\r\n",
)
_BYTE_CLASSES = [
    *(chars.encode() for chars in (*_CHAR_CLASSES, *string.punctuation)),
    bytes(range(128, 256)),
]
_BYTE_CLASS_MATRIX = np.array(
    [[code in byte_class for byte_class in _BYTE_CLASSES] for code in range(256)],
    np.float32,
)


def _byte_counts(texts: pa.Array) -> np.ndarray:
    data, offsets = flat_bytes(texts)
    counts = [
        np.bincount(text, minlength=256) for text in np.split(data, offsets[1:-1])
    ]
    return np.array(counts, np.float32)


def _repetition_features(words: TokenizedTexts, rows: np.ndarray) -> list[np.ndarray]:
    """Count adjacent repeats, repeated words, repeated trigrams and top-word uses per text."""
    n_texts = len(words.lengths)
    codes = words.codes.astype(np.int64)
    keys = (rows << 32) + codes
    adjacent_repeats = np.bincount(rows[1:][keys[1:] == keys[:-1]], minlength=n_texts)
    keys.sort()
    runs = run_offsets(keys)
    run_rows = keys[runs[:-1]] >> 32
    top_word_counts = np.zeros(n_texts, np.int64)
    np.maximum.at(top_word_counts, run_rows, np.diff(runs))
    repeated_words = words.lengths - np.bincount(run_rows, minlength=n_texts)

    hashes = mix64(
        ((codes[:-2] << 42) ^ (codes[1:-1] << 21) ^ codes[2:]).view(np.uint64)
    )
    trigrams = (rows[2:] << 40) + (hashes >> np.uint64(24)).view(np.int64)
    trigrams = np.sort(trigrams[rows[2:] == rows[:-2]])
    repeated_trigrams = np.bincount(
        trigrams[1:][trigrams[1:] == trigrams[:-1]] >> 40, minlength=n_texts
    )
    return [adjacent_repeats, repeated_words, repeated_trigrams, top_word_counts]


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one feature vector per text. Most values are in [0, 1]; empty texts are all zeros."""
    words = split_words(texts)
    byte_counts = _byte_counts(texts)
    rows = lengths_to_row_indices(words.lengths)
    n_words = np.maximum(words.lengths, 1)[:, None]
    n_bytes = np.maximum(byte_counts.sum(axis=1, keepdims=True), 1)
    terms = words.terms.to_numpy(zero_copy_only=False)
    buckets = (
        np.fromiter(map(xxh32_intdigest, terms), np.int64, len(terms)) % WORD_BUCKETS
    )
    flat_indices = rows * WORD_BUCKETS + buckets[words.codes]
    bucket_counts = np.bincount(
        flat_indices, minlength=len(texts) * WORD_BUCKETS
    ).reshape(-1, WORD_BUCKETS)
    word_bytes = row_sums(
        pc.binary_length(words.terms).to_numpy()[words.codes], words.offsets
    )
    features = [
        np.sqrt(byte_counts @ _BYTE_CLASS_MATRIX / n_bytes),
        np.stack(_repetition_features(words, rows), axis=1) / n_words,
        np.log1p(words.lengths)[:, None] / 20,
        np.log1p(word_bytes[:, None] / n_words) / 4,
        np.sqrt(bucket_counts / n_words) / 2,
    ]
    return np.hstack(features, dtype=np.float32)
