"""Test that token files and packed sequences exactly match the tokenizer's output on full texts."""

import zlib
from collections import defaultdict
from functools import cache
from io import BytesIO
from itertools import accumulate, pairwise, product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, pre_tokenizers

from tallyhouse.llm import jobs, pfor
from tallyhouse.llm.packing import assemble_sequences, hilbert_keys, pack_documents
from tallyhouse.llm.token_files import read_token_files, write_token_files
from tallyhouse.llm.tokenizing import TextEncoder
from tests.llm.corpus import documents, make_edge_case_rows, random_text, tokenizer_path
from tests.support import assert_rows, data_folder, read_records, collect_rows

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"


@cache
def load_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(name))


def encode_text(text: str | None, name: str, end_id: int) -> list[int]:
    return [
        *load_tokenizer(name).encode(text or "", add_special_tokens=False).ids,
        end_id,
    ]


def checksum(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4"))


def make_edge_case_texts() -> list[str]:
    rng = Random(6)
    parts = [*"ab Z\n\t\r.,!?#'1é×ΣİßÅ漢😀\x00\x1c\x85\xa0́ 　", "'s", "'ll", "  "]
    parts += ["\n\n", " the", "<|endoftext|>", "<|startoftext|>"]
    return ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(4_000)]


@pytest.mark.parametrize("name", [BYTE_BPE, WORD_BPE])
def test_cached_word_encoding_matches_full_text_encoding(spark, name):
    texts = make_edge_case_texts()
    encoder = TextEncoder(spark, tokenizer_path(name), end_id=70_000)
    expected = [encode_text(text, name, 70_000) for text in texts]
    for _ in range(2):
        ids, offsets = encoder.encode(pa.array(texts))
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == expected


def test_context_dependent_tokenizer_encodes_full_texts(spark, tmp_path):
    tokenizer = Tokenizer.from_file(tokenizer_path(BYTE_BPE))
    path = str(tmp_path / "own.json")
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(path)
    ids, _ = TextEncoder(spark, path, end_id=0).encode(
        pa.array(["", "One, two.\nThree"])
    )
    assert ids.tolist() == [0, *tokenizer.encode("One, two.\nThree").ids, 0]


@pytest.mark.parametrize("count", [0, 1, 127, 128, 70_001])
def test_pfor_blocks_round_trip_at_any_bit_width(count):
    rng = np.random.default_rng(count)
    bit_widths = (np.arange(count) // pfor.BLOCK_IDS % 33).astype(np.uint64)
    bit_widths[rng.random(count) < 0.05] = 32
    ids = rng.integers(0, 1 << bit_widths, dtype=np.uint64).astype(np.uint32)
    writer = pfor.TokenFileWriter(stream := BytesIO())
    for part in np.array_split(ids, 3):
        writer.append(np.array([(7, True, len(part))], pfor.DOCUMENT_ENTRY), part)
    writer.finish()
    reader = pfor.TokenFileReader(stream)
    assert reader.documents["length"].sum() == count
    for start, end in [(0, count), (count // 3, count // 2)]:
        assert reader.ids(start, end).tolist() == ids[start:end].tolist()


def test_pfor_patches_outliers_without_increasing_bit_width():
    block = (1_000_000 + np.arange(128) % 8).astype(np.uint32)
    block[[5, 77]] += 60_000
    payload, index = pfor.encode_blocks(block[None])
    assert index[["base", "width", "exceptions", "patch_bytes"]].tolist() == [
        (1_000_000, 3, 2, 2)
    ]
    assert len(payload) == 128 * 3 // 8 + 2 * 3


def test_token_files_store_all_rows_in_id_order(spark, tmp_path):
    rows = [
        *make_edge_case_rows(),
        *[(n, random_text(n, n)) for n in Random(7).sample(range(80), 80)],
    ]
    encoder = TextEncoder(spark, tokenizer_path(WORD_BPE), 1)
    folder = str(tmp_path / "ids")
    write_token_files(documents(spark, rows), encoder, folder, tokens_per_file=3_000)
    stored_rows = sorted(
        collect_rows(read_token_files(spark, folder)), key=lambda row: row[1]
    )
    doc_ids, starts, lengths, contents = zip(*stored_rows, strict=True)
    assert len(list(tmp_path.glob("ids/*.pfor"))) > 2
    assert [*doc_ids] == [*sorted(n for n, _ in rows if n is not None), None, None]
    assert [*starts] == [*accumulate(lengths[:-1], initial=0)]
    expected = [
        (n, np.array(encode_text(text, WORD_BPE, 1), "<u4").tobytes())
        for n, text in rows
    ]
    assert_rows(pa.table({"doc_id": doc_ids, "ids": contents}), expected)
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, rows), encoder, folder)


def test_consecutive_hilbert_keys_map_to_adjacent_points():
    points = np.array(list(product(range(8), repeat=4)))
    keys = hilbert_keys(points.T, bits=3)
    assert sorted(keys) == list(range(len(points)))
    assert set(np.abs(np.diff(points[keys.argsort()], axis=0)).sum(axis=1)) == {1}


def test_packing_preserves_tokens_and_groups_similar_documents(spark):
    rng = Random(8)
    topics = [random_text(seed, 12).split() for seed in range(4)]
    rows = [
        (n, " ".join(rng.choices(topics[n % 4], k=90))) for n in range(60)
    ] + make_edge_case_rows()
    encoder = TextEncoder(spark, tokenizer_path(BYTE_BPE), end_id=0)
    packed_df = pack_documents(documents(spark, rows), encoder, 100)
    pieces = sorted(
        packed_df.collect(), key=lambda piece: (piece.sequence_id, piece.offset)
    )

    token_stream, rebuilt_docs = [], []
    for piece in pieces:
        assert divmod(len(token_stream), 100) == (piece.sequence_id, piece.offset)
        assert piece.offset + piece.length <= 100
        if piece.start == 0:
            rebuilt_docs.append((piece.doc_id, []))
        assert (piece.doc_id, piece.start) == (
            rebuilt_docs[-1][0],
            len(rebuilt_docs[-1][1]),
        )
        rebuilt_docs[-1][1].extend(
            ids := np.frombuffer(piece.ids, encoder.id_type).tolist()
        )
        token_stream += ids
    expected = [(n, encode_text(text, BYTE_BPE, 0)) for n, text in rows]
    assert sorted(rebuilt_docs, key=repr) == sorted(expected, key=repr)
    topic_order = [n % 4 for n, _ in rebuilt_docs if n in range(60)]
    assert sum(a != b for a, b in pairwise(topic_order)) < 15

    sequences = sorted(
        collect_rows(assemble_sequences(packed_df, encoder, 100, padding_id=300))
    )
    padded_ids = np.frombuffer(
        b"".join(ids for _, ids, _ in sequences), encoder.id_type
    )
    assert padded_ids.tolist() == token_stream + [300] * (-len(token_stream) % 100)


def test_handles_empty_input(spark, tmp_path):
    encoder = TextEncoder(spark, tokenizer_path(BYTE_BPE), 0)
    folder = str(tmp_path / "ids")
    write_token_files(documents(spark, []), encoder, folder)
    assert_rows(read_token_files(spark, folder), [])
    assert_rows(pack_documents(documents(spark, []), encoder, 8), [])


def test_digests_match_reference_on_supplied_documents(spark):
    folder = data_folder("sf0.001")
    texts = dict(
        sorted(
            (doc["doc_id"], doc["text"]) for doc in read_records(folder, "documents")
        )
    )
    encoded = [encode_text(text, WORD_BPE, 1) for text in texts.values()]
    starts = accumulate(map(len, encoded), initial=0)
    expected = zip(
        texts, starts, map(len, encoded), map(checksum, encoded), strict=False
    )
    assert_rows(jobs.token_file_digests(spark, folder), expected)

    encoded, token_counts = {
        n: encode_text(text, BYTE_BPE, 0) for n, text in texts.items()
    }, defaultdict(int)
    for doc_id, start, length, crc, total, *_ in collect_rows(
        jobs.packed_piece_digests(spark, folder)
    ):
        ids = encoded[doc_id]
        assert (crc, total) == (checksum(ids[start : start + length]), len(ids))
        token_counts[doc_id] += length
    assert token_counts == {doc_id: len(ids) for doc_id, ids in encoded.items()}
