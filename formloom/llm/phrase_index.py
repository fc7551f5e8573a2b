"""A positional inverted index of a corpus, stored as Parquet, for batch phrase search.

The index is partitioned by document into segments of a few megabytes of text. Building it needs no
shuffle, and posting lists are bounded by the segment size, even for frequent terms. Each row holds
one term's positions in one segment; the row with the empty term lists the segment's documents.

A word is a run of ASCII letters, digits and non-ASCII characters, with A to Z lowercased.
"""

from __future__ import annotations

import math
import string
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formloom.llm.arrays import lengths_to_offsets
from formloom.llm.corpus import prepare_texts
from formloom.llm.postings import Matches, Postings, encode_postings
from formloom.llm.words import NON_ALPHANUMERIC, TokenizedTexts, split_words
from formloom.llm.workers import (
    MEGABYTE,
    Batches,
    map_batches,
    map_groups,
    iter_text_chunks,
)
from formloom.sources.scratch import SizedDataFrame

_INDEX_SCHEMA = "segment long, term string, postings binary"
_MATCHES_SCHEMA = "doc_id long, phrase_id string, start long, end long"
_DIRECTORY_TERM = ""
_DIRECTORY_ENTRY_DTYPE = np.dtype([("doc_id", "<i8"), ("n_words", "<i8")])


class _PhraseBatch(NamedTuple):
    """A batch of phrases to search for together, with their ids."""

    ids: pa.DictionaryArray
    words: TokenizedTexts


def index_words(text: Column) -> Column:
    """Split text into words using the same tokenization as the index."""
    lowercased = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(
        lowercased, F.lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), 0
    )


def _index_partition(batches: Batches, segment_bytes: int) -> Batches:
    first_segment = TaskContext.get().partitionId() << 32
    for segment, (doc_ids, texts) in enumerate(
        iter_text_chunks(batches, segment_bytes), first_segment
    ):
        words = split_words(texts, NON_ALPHANUMERIC)
        directory = np.rec.fromarrays(
            [doc_ids, words.lengths], _DIRECTORY_ENTRY_DTYPE
        ).tobytes()
        terms = pa.concat_arrays(
            [pa.array([_DIRECTORY_TERM]), words.terms.cast(pa.string())]
        )
        postings = pa.concat_arrays([pa.array([directory]), encode_postings(words)])
        columns = {
            "segment": np.full(len(terms), segment),
            "term": terms,
            "postings": postings,
        }
        yield pa.record_batch(columns)


def _list_documents(batches: Batches) -> Batches:
    for directory in (
        value for batch in batches for value in batch["postings"].to_pylist()
    ):
        entries = np.frombuffer(directory, _DIRECTORY_ENTRY_DTYPE)
        yield pa.record_batch(
            {name: entries[name].copy() for name in _DIRECTORY_ENTRY_DTYPE.names}
        )


def _merge_overlaps(matches: Matches) -> Matches:
    order = np.lexsort((matches.start, matches.phrase))
    phrase, start, end = (column[order] for column in matches)
    running_max_end = np.maximum.accumulate((phrase << 32) + end)
    group_starts = np.flatnonzero(
        (phrase << 32) + start >= np.concatenate([[0], running_max_end])[:-1]
    )
    return Matches(
        phrase[group_starts],
        start[group_starts],
        np.maximum.reduceat(end, group_starts),
    )


def _search_segment(
    rows: pa.Table, block: Broadcast, slop: int, merge: bool
) -> Batches:
    phrase_ids, words = block.value
    is_directory = pc.equal(rows["term"], _DIRECTORY_TERM)
    entries = np.frombuffer(
        rows["postings"].filter(is_directory)[0].as_py(), _DIRECTORY_ENTRY_DTYPE
    )
    doc_offsets = lengths_to_offsets(entries["n_words"])
    term_rows = rows.filter(pc.invert(is_directory))
    term_ids = (
        pc.index_in(words.terms, term_rows["term"].combine_chunks())
        .fill_null(-1)
        .to_numpy()
    )
    id_codes = phrase_ids.indices.to_numpy().astype(np.int64)
    for matches in Postings(term_rows["postings"]).find(
        term_ids[words.codes], words.offsets, slop
    ):
        within_doc = (
            matches.end
            <= doc_offsets[np.searchsorted(doc_offsets, matches.start, "right")]
        )
        matches = Matches(
            id_codes[matches.phrase[within_doc]],
            matches.start[within_doc],
            matches.end[within_doc],
        )
        if merge:
            matches = _merge_overlaps(matches)
        doc_indices = np.searchsorted(doc_offsets, matches.start, "right") - 1
        yield pa.record_batch(
            {
                "doc_id": entries["doc_id"][doc_indices],
                "phrase_id": phrase_ids.dictionary.take(matches.phrase),
                "start": matches.start - doc_offsets[doc_indices],
                "end": matches.end - doc_offsets[doc_indices],
            }
        )


def _collect_phrase_batch(phrases: DataFrame) -> _PhraseBatch:
    table = phrases.toArrow().sort_by("phrase_id")
    words = table["words"].combine_chunks()
    encoded = words.flatten().dictionary_encode()
    offsets = lengths_to_offsets(words.value_lengths().to_numpy())
    phrase_ids = (
        table["phrase_id"].combine_chunks().dictionary_encode(null_encoding="encode")
    )
    return _PhraseBatch(
        phrase_ids,
        TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), offsets),
    )


class PhraseIndex:
    """A phrase index stored in ``folder``, built once and reusable across benchmarks."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._rows = spark.read.schema(_INDEX_SCHEMA).parquet(folder)

    @classmethod
    def build(
        cls, documents: DataFrame, folder: str, segment_bytes: int = 8 * MEGABYTE
    ) -> PhraseIndex:
        """Index every word of every document and write to ``folder``, which must not exist.

        A null or empty text is listed with zero words, and a very long one gets its own segment.
        Rows with a null id are dropped, rows are deduplicated by id, other columns are not read,
        and empty input produces an index that returns no matches.
        """
        index_fn = partial(_index_partition, segment_bytes=segment_bytes)
        options = {"compression": "zstd", "parquet.enable.dictionary": "false"}
        map_batches(prepare_texts(documents), index_fn, _INDEX_SCHEMA).write.options(
            **options
        ).parquet(folder)
        return cls(documents.sparkSession, folder)

    def documents(self) -> DataFrame:
        """Return ``doc_id`` and ``n_words`` for every indexed document."""
        directories = self._rows.filter(F.col("term") == _DIRECTORY_TERM).select(
            "postings"
        )
        return map_batches(directories, _list_documents, "doc_id long, n_words long")

    def search(
        self,
        phrases: DataFrame,
        slop: int = 0,
        merge: bool = False,
        block_bytes: int = 16 * MEGABYTE,
    ) -> DataFrame:
        """Find all matches of ``phrases`` (``phrase_id``, and ``words`` from :func:`index_words`).

        Each match has ``doc_id``, ``phrase_id`` as a string, and the word positions ``start`` and
        ``end`` (exclusive). With zero ``slop``, matches are exact. Otherwise a match is a minimal
        span containing the words in order, with at most ``slop`` other words between them. Phrases
        may share an id, and ``merge`` combines overlapping matches with the same id. Empty phrases
        match nothing, and repeated phrases are deduplicated.

        The phrases are measured and broadcast in blocks of about ``block_bytes``. For each block,
        only the posting lists of its terms are shuffled by segment.
        """
        normalized = phrases.selectExpr(
            "string(phrase_id) AS phrase_id", "array_compact(words) AS words"
        )
        sized_phrases = SizedDataFrame(
            normalized.filter(F.size("words") > 0).distinct()
        )
        n_blocks = max(1, math.ceil(sized_phrases.size / block_bytes))
        block_id = F.pmod(F.xxhash64("phrase_id", "words"), F.lit(n_blocks))
        blocks = (
            _collect_phrase_batch(sized_phrases.rows.filter(block_id == n))
            for n in range(n_blocks)
        )
        return reduce(
            DataFrame.union, (self._search_block(b, slop, merge) for b in blocks)
        )

    def _search_block(self, block: _PhraseBatch, slop: int, merge: bool) -> DataFrame:
        terms = pa.concat_arrays([pa.array([_DIRECTORY_TERM]), block.words.terms])
        query_terms = F.broadcast(
            self._spark.createDataFrame(pa.table({"term": terms}))
        )
        broadcast_block = self._spark.sparkContext.broadcast(block)
        search_fn = partial(
            _search_segment, block=broadcast_block, slop=slop, merge=merge
        )
        return map_groups(
            self._rows.join(query_terms, "term", "semi"),
            "segment",
            search_fn,
            _MATCHES_SCHEMA,
        )
