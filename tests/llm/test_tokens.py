"""Tests for token ids, binary records and packed sequences, compared with the reference tokenizer on full texts."""

import itertools
import json
import struct
import zlib
from collections import Counter
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from creditmart.llm import tokenizing
from creditmart.llm.arrays import mix64
from creditmart.llm.packing import assemble_sequences, hilbert_keys, pack_along_curve
from creditmart.llm.queries import END_ID, PACKING_TOKENIZER, RECORD_TOKENIZER
from creditmart.llm.records import (
    CorruptRecord,
    frame,
    read_index,
    read_records,
    decode_record,
    write_records,
)
from creditmart.llm.tokenizing import Encoder, splits_by_word, resolve_tokenizer_path
from tests.builders import row_multiset
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    generate_text,
)

TEXT_FRAGMENTS = [*"aZ1'é.,!@[Σ \n\t  ́\x85中", "  ", "'s", " the", "<|endoftext|>"]


@cache
def library(name):
    return Tokenizer.from_file(resolve_tokenizer_path(name))


@cache
def encoder(name):
    return Encoder(library(name).to_str(), END_ID)


@cache
def ids_of(name, text):
    return [*library(name).encode(text or "", add_special_tokens=False).ids, END_ID]


def unpack_token_ids(buffer):
    return np.frombuffer(buffer, "<u4").tolist()


@pytest.mark.parametrize("name", [RECORD_TOKENIZER, PACKING_TOKENIZER])
@settings(max_examples=400)
@given(
    texts=st.lists(
        st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_cached_word_encoding_matches_full_text_encoding(name, texts):
    assert encoder(name)(pa.array(texts, pa.string())).to_arrow().to_pylist() == [
        ids_of(name, text) for text in texts
    ]


def test_full_word_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_WORDS", 20)
    for text in (generate_text(seed, 100) for seed in range(5)):
        assert encoder(RECORD_TOKENIZER)(pa.array([text])).values.tolist() == ids_of(
            RECORD_TOKENIZER, text
        )


def test_cross_word_tokenizer_falls_back_to_full_text_encoding():
    config = json.loads(library(RECORD_TOKENIZER).to_str())
    assert splits_by_word(config) and splits_by_word(
        json.loads(library(PACKING_TOKENIZER).to_str())
    )
    config["normalizer"] = {
        "type": "Replace",
        "pattern": {"String": "two\tthree"},
        "content": "five",
    }
    assert not splits_by_word(config)
    tokenizer = Tokenizer.from_str(json.dumps(config))
    expected = [[*tokenizer.encode(text or "").ids, 7] for text in EDGE_CASE_TEXTS[:9]]
    assert (
        Encoder(json.dumps(config), 7)(pa.array(EDGE_CASE_TEXTS[:9]))
        .to_arrow()
        .to_pylist()
        == expected
    )


def test_record_layout_matches_spec_and_any_corrupt_byte_is_detected():
    def masked_crc(data):
        crc = zlib.crc32(data)
        return struct.pack("<I", ((crc >> 15) + (crc << 17) + 0xA282EAD8) % 2**32)

    length = struct.pack("<Q", 14)
    payload = struct.pack("<qBBHH", -5, 1, 2, 65535, 2)
    record = frame(-5, np.array([65535, 2], "<u4"))
    assert record == length + masked_crc(length) + payload + masked_crc(payload)
    assert decode_record(frame(None, np.array([65536], "<u4"))) == (None, [65536])
    for corrupted in [
        record[:-1],
        b"",
        *(record[:i] + bytes([record[i] ^ 1]) + record[i + 1 :] for i in range(30)),
    ]:
        with pytest.raises(CorruptRecord):
            decode_record(corrupted)


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("token ids"))
    rows = [
        *make_edge_case_rows(),
        *((doc_id, generate_text(doc_id)) for doc_id in range(100, 160)),
    ]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        write_records(
            documents(spark, rows),
            output_dir,
            resolve_tokenizer_path(RECORD_TOKENIZER),
            END_ID,
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    sorted_rows = sorted(
        rows,
        key=lambda row: [(value is not None, value or type(value)()) for value in row],
    )
    return output_dir, [
        (doc_id, ids_of(RECORD_TOKENIZER, text)) for doc_id, text in sorted_rows
    ]


def test_records_are_read_in_doc_id_order_with_start_offsets(spark, stored):
    output_dir, expected = stored
    rows = read_records(spark, output_dir).collect()
    assert [(row.doc_id, unpack_token_ids(row.ids)) for row in rows] == expected
    assert [row.start for row in rows] == [
        0,
        *itertools.accumulate(len(ids) for _, ids in expected[:-1]),
    ]


def test_record_files_can_be_scanned_without_index(spark, stored):
    output_dir, expected = stored
    files = sorted(Path(output_dir, "records").iterdir())
    content = b"".join(file.read_bytes() for file in files)
    decoded = []
    while content:
        size = 16 + int.from_bytes(content[:8], "little")
        doc_id, ids = decode_record(content[:size])
        decoded.append((doc_id, ids.tolist()))
        content = content[size:]
    assert len(files) > 1 and decoded == expected
    assert {row.file for row in read_index(spark, output_dir).collect()} == {
        file.name for file in files
    }


def test_shuffled_read_is_a_deterministic_permutation(spark, stored):
    unshuffled, shuffled, same_seed, other_seed = (
        read_records(spark, stored[0], seed).collect() for seed in (None, 1, 1, 2)
    )
    assert shuffled == same_seed and unshuffled != shuffled != other_seed
    assert sorted(shuffled, key=lambda row: row.start) == unshuffled


def test_write_rejects_overwrite_and_read_rejects_corrupt_file(spark, tmp_path):
    args = (
        documents(spark, [(1, generate_text(1))]),
        str(tmp_path),
        resolve_tokenizer_path(RECORD_TOKENIZER),
        END_ID,
    )
    write_records(*args)
    with pytest.raises(FileExistsError):
        write_records(*args)
    (file,) = (tmp_path / "records").iterdir()
    file.write_bytes(file.read_bytes()[:-9] + b"corrupted")
    with pytest.raises(Exception, match="checksum"):
        read_records(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("dimensions, bits", [(2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert set(np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1)) == {1}


def test_packed_chunks_fill_sequences_and_reconstruct_every_document(spark):
    packed_df = pack_along_curve(
        documents(spark, make_edge_case_rows()),
        resolve_tokenizer_path(PACKING_TOKENIZER),
        END_ID,
        1000,
    )
    chunks = packed_df.orderBy("sequence_id", "offset").collect()
    position, reconstructed = 0, []
    for chunk in chunks:
        assert (
            divmod(position, 1000) == (chunk.sequence_id, chunk.offset)
            and chunk.offset + chunk.length <= 1000
        )
        reconstructed += [(chunk.doc_id, chunk.doc_tokens, [])] * (chunk.start == 0)
        assert (chunk.start, chunk.length) == (
            len(reconstructed[-1][2]),
            len(chunk.ids) // 4,
        )
        reconstructed[-1][2].extend(unpack_token_ids(chunk.ids))
        position += chunk.length
    expected = [
        (doc_id, ids_of(PACKING_TOKENIZER, text))
        for doc_id, text in make_edge_case_rows()
    ]
    expected_counts = Counter(
        (doc_id, len(ids), tuple(ids)) for doc_id, ids in expected
    )
    assert (
        Counter((doc_id, size, tuple(ids)) for doc_id, size, ids in reconstructed)
        == expected_counts
    )
    assert (chunks[-1].doc_id, chunks[-1].copy) == (50, 1)

    token_stream = [
        token_id for chunk in chunks for token_id in unpack_token_ids(chunk.ids)
    ]
    sequences = assemble_sequences(packed_df, 9, 1000).orderBy("sequence_id").collect()
    assert [
        token_id for row in sequences for token_id in unpack_token_ids(row.ids)
    ] == token_stream + [9] * (-len(token_stream) % 1000)


def test_packing_order_matches_per_document_reference_projection(spark):
    texts = [generate_text(doc_id, 20 + doc_id) for doc_id in range(60)]

    def compute_hilbert_key(doc_id):
        counts = Counter(ids_of(PACKING_TOKENIZER, texts[doc_id]))
        signs = [
            [1 if int(bits) >> axis & 1 else -1 for axis in range(4)]
            for bits in mix64(np.array(list(counts)))
        ]
        vector = np.sqrt(list(counts.values()))
        coordinates = 1 / (1 + np.exp(-1.7 * vector / np.linalg.norm(vector) @ signs))
        return hilbert_keys(np.floor(coordinates * 2**15)[None], 15)[0]

    packed_df = pack_along_curve(
        documents(spark, enumerate(texts)),
        resolve_tokenizer_path(PACKING_TOKENIZER),
        END_ID,
        500,
    )
    doc_order = [
        row.doc_id
        for row in packed_df.where("start = 0")
        .orderBy("sequence_id", "offset")
        .collect()
    ]
    assert doc_order == sorted(range(len(texts)), key=compute_hilbert_key)


def test_similar_documents_are_adjacent_regardless_of_partitioning(spark):
    topics = [
        ("ka", "lo", "mi"),
        ("str", "ung", "ach"),
        ("да", "не", "ли"),
        ("x1", "y2", "z3"),
    ]
    docs_df = documents(
        spark,
        [
            (doc_id, generate_text(doc_id, 150, topics[doc_id % 4]))
            for doc_id in range(120)
        ],
    )
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER)
    packed_df, coalesced_packed_df = (
        pack_along_curve(df, tokenizer_path, END_ID)
        for df in (docs_df, docs_df.coalesce(1))
    )
    assert row_multiset(packed_df) == row_multiset(coalesced_packed_df)
    topic_order = [
        row.doc_id % 4
        for row in packed_df.where("start = 0")
        .orderBy("sequence_id", "offset")
        .collect()
    ]
    assert np.mean(np.diff(topic_order) == 0) > 0.85
