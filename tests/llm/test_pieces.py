"""Tests for subword encoding against the SentencePiece library and brute-force segmentation."""

import itertools
import random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from macrotide.llm import pieces, queries
from macrotide.llm.lattice import PieceLattice
from macrotide.llm.settings import PIECE_MODEL, resolve_tokenizer_path
from tests.builders import collect_sorted_rows
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    sort_rows,
    read_table_rows,
)


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=resolve_tokenizer_path(PIECE_MODEL))


def test_unigram_lattice_finds_highest_scoring_segmentation():
    rng = random.Random(0)
    strings = [
        "".join(chars)
        for n in range(1, 7)
        for chars in itertools.product("abc", repeat=n)
    ]
    vocabulary = [*"abc", *rng.sample(strings[3:120], 40)]
    scores = {piece: -rng.uniform(1, 9) for piece in vocabulary}

    def compute_best_score(word: str) -> float:
        prefixes = (piece for piece in scores if word.startswith(piece))
        return max(
            (
                scores[prefix] + compute_best_score(word[len(prefix) :])
                for prefix in prefixes
            ),
            default=0.0,
        )

    piece_table = {piece: (i, scores[piece]) for i, piece in enumerate(vocabulary)}
    words = sorted(strings)
    for word, ids in zip(
        words, PieceLattice(piece_table, lambda _: [-1], merges=False).segment(words)
    ):
        assert "".join(vocabulary[i] for i in ids) == word
        assert sum(scores[vocabulary[i]] for i in ids) == pytest.approx(
            compute_best_score(word)
        )


def test_each_trie_node_is_scored_once():
    lattice = PieceLattice(
        {"a": (0, -1.5), "ab": (1, -1.5)}, lambda _: [9], merges=False
    )
    paths = list(lattice.segment(["aba", "abab", "abb", "b"]))
    assert paths == [[1, 0], [1, 1], [1, 9], [9]]
    assert sum(lattice._edges.cache_info()[:2]) == len(
        {"a", "ab", "aba", "abab", "abb", "b"}
    )


def test_random_texts_match_sentencepiece(library):
    rng = random.Random(0)
    fragments = [
        library.id_to_piece(i).replace("▁", " ") for i in range(259, 32_000, 7)
    ]
    fragments += [
        " ",
        "   ",
        " " * 17,
        "\n",
        "\r\n",
        "\t",
        "▁",
        "aaa",
        "==",
        "𐍈",
        "<s>",
        "<0x41>",
    ] * 80
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(3_000)
    ]
    model = pieces.PieceModel(library.serialized_model_proto())
    for batch in (texts[:2_000], texts[1_000:]):
        ids = model.encode(pa.array(batch))
        assert ids.to_pylist() == library.encode(batch)
        assert model.decode(ids).to_pylist() == [
            library.decode(sequence) for sequence in ids.to_pylist()
        ]


def test_edge_case_rows_round_trip(spark, library):
    rows = make_edge_case_rows()
    model_path = resolve_tokenizer_path(PIECE_MODEL)
    encoded_df = pieces.encode_documents(create_documents_df(spark, rows), model_path)
    expected = ((doc_id, library.encode(text or ""), True) for doc_id, text in rows)
    assert collect_sorted_rows(encoded_df, "doc_id", "ids", "round_trip") == sort_rows(
        expected
    )
    assert collect_sorted_rows(
        pieces.decode_documents(encoded_df, model_path)
    ) == sort_rows((i, t or "") for i, t in rows)


def test_literal_word_boundary_marker_fails_round_trip_check(spark):
    encoded_df = pieces.encode_documents(
        create_documents_df(spark, [(1, "a▁b")]), resolve_tokenizer_path(PIECE_MODEL)
    )
    assert collect_sorted_rows(encoded_df, "n_tokens", "round_trip") == [(2, False)]


def test_decodes_null_special_and_invalid_ids(spark, library):
    id_lists = [
        None,
        [1, *library.encode("Hi"), 2],
        [None, -1, 32_000],
        [library["<0xFF>"]],
    ]
    encoded_df = spark.createDataFrame(pa.table({"doc_id": range(4), "ids": id_lists}))
    decoded = collect_sorted_rows(
        pieces.decode_documents(encoded_df, resolve_tokenizer_path(PIECE_MODEL))
    )
    assert decoded == [(0, ""), (1, "Hi"), (2, "⁇  ⁇  ⁇ "), (3, "\ufffd")]


def test_query_matches_sentencepiece(spark, sample_folder, library):
    rows = sorted(read_table_rows(sample_folder, "documents", "doc_id", "text"))
    expected = [(i, ids := library.encode(text), len(ids), True) for i, text in rows]
    assert collect_sorted_rows(queries.piece_encoding(spark, sample_folder)) == expected
