"""Store a corpus as one stream of bit-packed token ids, sharded into files by ``doc_id`` range."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formloom.llm import shard_files
from formloom.llm.arrays import to_binary_array, slices_by_weight
from formloom.llm.corpus import prepare_texts
from formloom.llm.encoding import DocumentEncoder
from formloom.llm.token_files import TokenFile, TokenFileWriter, bits_needed
from formloom.llm.workers import Batches, map_batches

_MANIFEST_SCHEMA = "name string, first_doc_id long, n_documents long, n_tokens long"
_DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, token_ids binary"
_IDS_PER_READ = 1 << 19


def _write_files(
    batches: Batches, encoder: DocumentEncoder, folder: str, file_tokens: int
) -> Batches:
    chunks = encoder.encode(batches)
    for shard_index, first_chunk in enumerate(chunks):
        name, stream = shard_files.create_shard(folder, shard_index, ".tokens")
        with stream:
            writer = TokenFileWriter(stream, bits_needed(encoder.greatest_id))
            writer.append(*first_chunk)
            while writer.n_tokens < file_tokens and (chunk := next(chunks, None)):
                writer.append(*chunk)
            writer.finish()
        yield pa.record_batch(
            {
                "name": [name],
                "first_doc_id": first_chunk.doc_ids[:1],
                "n_documents": [writer.n_documents],
                "n_tokens": [writer.n_tokens],
            }
        )


def write_token_store(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str | None = None,
    end_id: int = 0,
    file_tokens: int = 1 << 27,
) -> DataFrame:
    """Encode all documents into token files in ascending ``doc_id`` order; return the manifest.

    The bit width is set by the vocabulary's largest id. Each task rolls over to a new file after
    about ``file_tokens`` ids, and no document spans two files. ``folder`` must be new or empty.

    A null or empty text is stored as just ``end_id``, and identical texts are not deduplicated.
    Rows with a null id are dropped, duplicate ids count once, other columns are not read, and empty
    input produces a store with no token files.
    """
    spark = documents.sparkSession
    encoder = DocumentEncoder(spark, tokenizer_path, end_id)
    folder = shard_files.create_output_folder(spark, folder)
    sorted_texts = (
        prepare_texts(documents)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    write_partition = partial(
        _write_files, encoder=encoder, folder=folder, file_tokens=file_tokens
    )
    return shard_files.commit_manifest(
        map_batches(sorted_texts, write_partition, _MANIFEST_SCHEMA), folder
    )


def _read_files(batches: Batches) -> Batches:
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        with shard_files.open_shard(entry["path"]) as stream:
            token_file = TokenFile(stream)
            lengths = np.diff(token_file.offsets)
            for chunk in slices_by_weight(lengths, _IDS_PER_READ):
                offsets = token_file.offsets[chunk.start : chunk.stop + 1]
                ids = token_file.tokens(offsets[0], offsets[-1])
                yield pa.record_batch(
                    {
                        "doc_id": token_file.doc_ids[chunk],
                        "start": entry["start"] + offsets[:-1],
                        "n_tokens": lengths[chunk],
                        "token_ids": to_binary_array(ids, offsets - offsets[0]),
                    }
                )


def read_token_store(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's ``doc_id``, global ``start`` offset, ``n_tokens`` and ``token_ids``.

    Token ids are little-endian unsigned 32-bit integers. The ordered running total is computed only
    over the manifest, which has one row per file; the files are read in parallel.
    """
    running_total = F.sum("n_tokens").over(Window.orderBy("first_doc_id"))
    manifest = shard_files.read_manifest(spark, folder).withColumn(
        "start", running_total - F.col("n_tokens")
    )
    files = shard_files.repartition_by_file(manifest.select("path", "start"))
    return map_batches(files, _read_files, _DOCUMENTS_SCHEMA)
