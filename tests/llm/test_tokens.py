"""Exact round-trip tests for token encoding, bit packing and the token store."""

import io
import random
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from formloom.llm import encoding
from formloom.llm.token_files import (
    BLOCK_IDS,
    TokenFile,
    TokenFileWriter,
    bits_needed,
    pack_bits,
    unpack_bits,
)
from formloom.llm.token_store import read_token_store, write_token_store
from formloom.session import filled_in
from tests.llm.samples import EDGE_CASE_TEXTS


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@pytest.mark.parametrize("memory", [0, 1 << 20])
def test_cached_word_encoding_matches_tokenizer(
    tokenizer_folder, monkeypatch, name, memory
):
    monkeypatch.setattr(encoding, "_MEMORY_BYTES", memory)
    tokenizer_json = (tokenizer_folder / name).read_text()
    encoder = encoding.WordEncoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    rng = random.Random(3)
    parts = [*"   \n\n\r\t\x1c\x85\xa0  　aB7.<é語😀", "'s", "'ll", "<|endoftext|>"]
    for _ in range(3):
        texts = ["".join(rng.choices(parts, k=rng.randrange(14))) for _ in range(2000)]
        texts += EDGE_CASE_TEXTS[1:]
        ids, offsets = encoder.encode(pa.array(texts))
        expected = tokenizer.encode_batch(texts, add_special_tokens=False)
        assert [row.tolist() for row in np.split(ids, offsets[1:-1])] == [
            e.ids for e in expected
        ]


@pytest.mark.parametrize("width", [1, 2, 7, 15, 16, 17, 31, 32])
def test_bit_packing_round_trips_at_exact_width(width):
    ids = np.random.default_rng(width).integers(0, 1 << width, 200).astype("<u4")
    packed = pack_bits(ids, width)
    assert len(packed) == 256 * width // 8
    assert int.from_bytes(packed, "little") == sum(
        int(v) << width * n for n, v in enumerate(ids)
    )
    assert unpack_bits(packed, width)[:200].tolist() == ids.tolist()


def test_bit_width_must_fit_max_token_id():
    widths = {0: 1, 1: 1, 31_999: 15, 50_256: 16, 65_535: 16, 65_536: 17}
    assert {max_id: bits_needed(max_id) for max_id in widths} == widths
    with pytest.raises(ValueError, match="does not fit"):
        pack_bits(np.array([8], "<u4"), 3)


def test_token_file_supports_random_access_by_range_and_document():
    ids = np.random.default_rng(0).integers(0, 1 << 17, 3 * BLOCK_IDS + 5).astype("<u4")
    stream = io.BytesIO()
    writer = TokenFileWriter(stream, 17)
    writer.append(np.array([2, 5]), ids[:5000], np.array([0, 1, 5000]))
    writer.append(np.array([9]), ids[5000:], np.array([0, len(ids) - 5000]))
    writer.finish()
    token_file = TokenFile(stream)
    for start, stop in [
        (0, 0),
        (0, BLOCK_IDS),
        (BLOCK_IDS - 1, BLOCK_IDS + 1),
        (77, len(ids)),
    ]:
        assert token_file.tokens(start, stop).tolist() == ids[start:stop].tolist()
    assert token_file.document(5).tolist() == ids[1:5000].tolist()
    with pytest.raises(KeyError):
        token_file.document(6)
    with pytest.raises(ValueError, match="not a complete"):
        TokenFile(io.BytesIO(stream.getvalue()[:-1]))


def test_store_round_trips_ids_in_order(
    spark, odd_documents, odd_texts, ids_of_text, tmp_path
):
    store_dir = tmp_path / "token store"
    with filled_in(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert write_token_store(odd_documents, str(store_dir)).count() > 1
    (store_dir / "shard-left-by-a-lost-task.tokens").write_bytes(b"half")
    encoded = [ids_of_text(text) for text in odd_texts.values()]
    lengths = list(map(len, encoded))
    assert sorted(
        (*row[:3], np.frombuffer(row.token_ids, "<u4").tolist())
        for row in read_token_store(spark, str(store_dir)).collect()
    ) == list(zip(odd_texts, accumulate([0, *lengths]), lengths, encoded, strict=False))
    with pytest.raises(FileExistsError):
        write_token_store(odd_documents, str(store_dir))


def test_empty_input_writes_empty_store(spark, no_documents, tmp_path):
    write_token_store(no_documents, str(tmp_path))
    assert read_token_store(spark, str(tmp_path)).isEmpty()
