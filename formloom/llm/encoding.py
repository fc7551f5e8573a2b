"""Encode text with the ``tokenizers`` library, caching the token ids of each distinct word.

Byte-level BPE never merges across the start of a word, so a text's ids are the concatenation of its
words' ids. Words repeat so often that caching their ids is several times faster than encoding
whole texts, with identical output. Other tokenizer types fall back to encoding whole texts.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from formloom.llm.arrays import (
    to_binary_array,
    flat_bytes,
    lengths_to_offsets,
    slices_by_weight,
)
from formloom.llm.workers import MEGABYTE, Batches, iter_text_chunks

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_CHUNK_BYTES = 6 * MEGABYTE
_MEMORY_BYTES = 32 * MEGABYTE
_CALL_BYTES = 8192
# UTF-8 lead bytes of non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


class EncodedDocuments(NamedTuple):
    """Tokenized documents, where ``doc_ids[i]`` has tokens ``ids[offsets[i]:offsets[i + 1]]``."""

    doc_ids: np.ndarray
    ids: np.ndarray
    offsets: np.ndarray


def _splits_at_words(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    added_tokens_are_simple = all(
        not (token["lstrip"] or token["rstrip"])
        and token["content"].split() == [token["content"]]
        for token in definition["added_tokens"]
    )
    return (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and added_tokens_are_simple
    )


class WordEncoder:
    """A tokenizer with a size-bounded cache of token ids per word."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known = pa.array([], pa.binary())
        self._known_ids = pa.array([], pa.binary())
        self._begins_word = np.zeros(256, bool)
        config = json.loads(definition)
        if _splits_at_words(config):
            added_lead_bytes = [
                token["content"].encode()[0] for token in config["added_tokens"]
            ]
            self._begins_word[ord("!") :] = True
            self._begins_word[[*_UNICODE_SPACE_LEAD_BYTES, *added_lead_bytes]] = False

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets of each text."""
        data, text_offsets = flat_bytes(texts)
        space_offsets = np.flatnonzero(
            (data[:-1] == ord(" ")) | (data[:-1] == ord("\n"))
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[space_offsets] = self._begins_word[data[space_offsets + 1]]
        # Trailing whitespace never starts a word, regardless of how the next text begins.
        is_boundary[text_offsets - 1] = False
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        id_bytes, offsets = flat_bytes(
            self._recall(words.dictionary).take(words.indices)
        )
        return (
            id_bytes.view("<u4"),
            offsets[np.searchsorted(word_offsets, text_offsets)] // 4,
        )

    def _recall(self, words: pa.Array) -> pa.Array:
        # It is cheaper to build the hash table on the small batch and probe with the large cache.
        batch_indices = pc.index_in(self._known, words).fill_null(-1).to_numpy()
        cache_hits = np.flatnonzero(batch_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[batch_indices[cache_hits]] = cache_hits
        is_miss = cache_indices < 0
        new_words = words.filter(is_miss)
        cache_indices[is_miss] = len(self._known) + np.arange(len(new_words))
        ids = pa.concat_arrays([self._known_ids, *self._ask(new_words)])
        if self._known.nbytes + new_words.nbytes + ids.nbytes <= _MEMORY_BYTES:
            self._known, self._known_ids = (
                pa.concat_arrays([self._known, new_words]),
                ids,
            )
        return ids.take(cache_indices)

    def _ask(self, words: pa.Array) -> Iterator[pa.Array]:
        strings = words.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        for batch_slice in slices_by_weight(
            pc.binary_length(words).to_numpy(), _CALL_BYTES
        ):
            batch = strings[batch_slice]
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            lengths = np.bincount(
                np.array(encoding.word_ids, np.int64), minlength=len(batch)
            )
            yield to_binary_array(
                np.array(encoding.ids, "<u4"), lengths_to_offsets(lengths)
            )


@lru_cache(maxsize=1)
def _get_worker_encoder(definition: str) -> WordEncoder:
    return WordEncoder(definition)


class DocumentEncoder:
    """Encodes documents on executors, appending ``end_id`` to each.

    The tokenizer file is read on the driver and broadcast, so executors need no local copy.
    ``path`` defaults to the byte-level BPE tokenizer in the ``TOKENIZER_DIR`` directory.
    """

    def __init__(
        self, spark: SparkSession, path: str | None = None, end_id: int = 0
    ) -> None:
        file = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        )
        definition = file.read_text(encoding="utf-8")
        self.end_id = end_id
        self.greatest_id = max(
            end_id, *Tokenizer.from_str(definition).get_vocab().values()
        )
        self._definition = spark.sparkContext.broadcast(definition)

    def encode(self, batches: Batches) -> Iterator[EncodedDocuments]:
        encoder = _get_worker_encoder(self._definition.value)
        for doc_ids, texts in iter_text_chunks(batches, _CHUNK_BYTES):
            ids, offsets = encoder.encode(texts)
            ids_with_eos = np.insert(ids, offsets[1:], self.end_id)
            yield EncodedDocuments(
                doc_ids, ids_with_eos, offsets + np.arange(len(offsets))
            )
