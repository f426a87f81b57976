"""Tests that token ids round-trip through the binary token store."""

import io
import itertools
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from macrotide.llm import planes, queries
from macrotide.llm.encoders import make_encoder_factory
from macrotide.llm.settings import WORD_TOKENIZER, resolve_tokenizer_path
from macrotide.llm.token_store import TokenStore
from macrotide.llm.word_cache import TOKEN_IDS_TYPE, WordCache
from tests.builders import collect_sorted_rows
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    sort_rows,
    read_table_rows,
)


def encode_with_reference_tokenizer(
    name: str, texts: list[str | None]
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for text in texts
    ]


@pytest.mark.parametrize("kind", [planes.BYTE_PLANES, planes.BIT_PLANES])
@pytest.mark.parametrize("count", [1, 7, 4096])
def test_chunk_round_trip_preserves_ids(kind, count):
    ids = np.random.default_rng(count).integers(0, 2**32, count)
    assert (
        planes.read_chunk(io.BytesIO(planes.pack_chunk(ids, kind))).tolist()
        == ids.tolist()
    )


def test_unused_bit_planes_add_negligible_overhead():
    ids = np.random.default_rng(0).integers(0, 2**10, 2**16)
    assert len(planes.pack_chunk(ids, planes.BIT_PLANES)) < 1.01 * len(ids) * 10 / 8


@pytest.mark.parametrize("position", [0, 4, 8, 12, 40, -1])
def test_rejects_corrupted_chunk(position):
    # Corrupt one byte of the chunk.
    chunk = bytearray(planes.pack_chunk(np.arange(100)))
    chunk[position] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        planes.read_chunk(io.BytesIO(chunk))


def test_cache_eviction_does_not_change_ids():
    encoder_calls = []

    def encode_as_bytes(words: pa.Array) -> pa.ListArray:
        encoder_calls.append(words.to_pylist())
        return pa.array(
            [list(word.encode()) for word in encoder_calls[-1]], TOKEN_IDS_TYPE
        )

    cache = WordCache(encode_as_bytes, capacity=40)
    for texts in (["a b a", ""], ["b c d"], ["a d"]):
        ids = cache.encode(pa.array([text.split() for text in texts])).to_pylist()
        assert ids == [list(text.replace(" ", "").encode()) for text in texts]
    assert encoder_calls == [["a", "b"], ["c", "d"], ["a"]]


@pytest.mark.parametrize(
    ("name", "by_word", "kind"),
    [
        (WORD_TOKENIZER, True, planes.BYTE_PLANES),
        ("byte_bpe_50k.json", False, planes.BIT_PLANES),
    ],
)
def test_edge_case_rows_round_trip_in_order_across_chunks(
    spark, tmp_path, name, by_word, kind
):
    rows = make_edge_case_rows() + [(1, "a<|endoftext|>b <|ENDOFTEXT|> \u0301x\x1cy")]
    encoder_factory = make_encoder_factory(resolve_tokenizer_path(name), by_word)
    store = TokenStore(spark, str(tmp_path / "a store"))
    store.write(
        create_documents_df(spark, rows),
        encoder_factory,
        end_id=1,
        chunk_ids=1000,
        planes=kind,
    )
    # Simulate a failed task leaving an orphan shard that the index does not reference.
    (tmp_path / "a store" / "shards" / "00000000-lost.planes").write_bytes(
        b"half a chunk"
    )

    stored_rows = collect_sorted_rows(store.read(), "start", "doc_id", "ids")
    offsets, doc_ids, id_lists = zip(*stored_rows)
    expected = zip(
        (row[0] for row in rows),
        encode_with_reference_tokenizer(name, [row[1] for row in rows]),
    )
    assert sort_rows(zip(doc_ids, id_lists)) == sort_rows(expected)
    assert list(doc_ids) == [
        *sorted(row[0] for row in rows if row[0] is not None),
        None,
    ]
    assert list(offsets) == [0, *itertools.accumulate(map(len, id_lists))][:-1]
    assert (
        collect_sorted_rows(
            store.read(offsets[2], offsets[5]), "start", "doc_id", "ids"
        )
        == stored_rows[2:5]
    )
    with pytest.raises(FileExistsError):
        store.write(create_documents_df(spark, rows), encoder_factory, end_id=1)


@pytest.mark.usefixtures("nothing_is_small")
def test_query_matches_reference_tokenizer_across_shards(spark, sample_folder):
    doc_ids, texts = zip(
        *sorted(read_table_rows(sample_folder, "documents", "doc_id", "text"))
    )
    id_lists = encode_with_reference_tokenizer(WORD_TOKENIZER, texts)
    offsets = [0, *itertools.accumulate(map(len, id_lists))]
    checksums = (zlib.crc32(np.array(ids, "<u4")) for ids in id_lists)
    expected = list(zip(doc_ids, offsets, map(len, id_lists), checksums))
    assert (
        collect_sorted_rows(queries.stored_token_ids(spark, sample_folder)) == expected
    )
