"""Vectorized word tokenization that avoids allocating a Python object per token."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from formloom.llm.arrays import to_binary_array, flat_bytes, lengths_to_offsets

WHITESPACE = b" \t\n\v\f\r"
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

_LOWERCASE_TABLE = bytes(range(256)).lower()


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded tokens. Text ``i`` is ``terms[codes[offsets[i]:offsets[i + 1]]]``."""

    terms: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)


def split_words(texts: pa.Array, separators: bytes = WHITESPACE) -> TokenizedTexts:
    """Split texts on ASCII ``separators`` into UTF-8 tokens, lowercasing ASCII letters only."""
    data, offsets = flat_bytes(texts)
    content = data.tobytes()
    token_byte_table = bytes(code not in separators for code in range(256))
    in_token = np.frombuffer(content.translate(token_byte_table), bool)
    breaks = np.ones(len(data) + 1, bool)
    np.not_equal(in_token[1:], in_token[:-1], out=breaks[1:-1])
    breaks[offsets] = True
    starts = np.flatnonzero(breaks[:-1] & in_token)
    ends = np.flatnonzero(breaks[1:] & in_token) + 1
    token_bytes = np.frombuffer(
        content.translate(_LOWERCASE_TABLE, separators), np.uint8
    )
    encoded = to_binary_array(
        token_bytes, lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy(), np.searchsorted(starts, offsets)
    )
