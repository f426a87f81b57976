"""SentencePiece encoding and decoding of whole documents.

The ``sentencepiece`` library is used only to load the model and normalize text. Each task splits
its texts into words, keeping their leading word-boundary markers, and segments the distinct words
with a ``PieceLattice``. There is no shuffle, so frequent words do not cause skew.
"""

import array
import itertools
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from macrotide.llm.batches import (
    cache_per_worker,
    limit_arrow_batch_size,
    release_memory,
    slice_by_size,
    slice_texts,
    get_utf8_buffers,
    iter_utf8_bytes,
)
from macrotide.llm.columns import text_or_empty
from macrotide.llm.lattice import PieceLattice
from macrotide.llm.word_cache import TOKENIZATION_BATCH_BYTES, WordCache

# SentencePiece's word-boundary marker, represented internally as a plain space.
_WORD_BOUNDARY_MARKER = "▁"
_SEGMENTATION_BATCH_BYTES = 2**18


def encode_documents(documents: DataFrame, model_path: str) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, piece ``ids``, ``n_tokens`` and ``round_trip``.

    The ids match the native SentencePiece encoder's, without BOS and EOS. ``round_trip`` indicates
    whether decoding them restores the text. It is false if normalization changes the text or the
    text contains a literal boundary marker. Null and empty texts produce no ids. Duplicate rows
    and rows with a null ``doc_id`` are encoded as usual.
    """
    get_model = _broadcast_model(documents.sparkSession, model_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_texts(batch["text"], TOKENIZATION_BATCH_BYTES):
                texts = batch["text"][row_slice]
                ids = get_model().encode(texts)
                round_trip_ok = pc.equal(get_model().decode(ids), texts)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][row_slice],
                        "ids": ids,
                        "same": round_trip_ok,
                    }
                )
            release_memory()

    texts = documents.select(
        F.col("doc_id").cast("bigint"), text_or_empty().alias("text")
    )
    encoded_df = texts.mapInArrow(encode, "doc_id bigint, ids array<int>, same boolean")
    n_tokens = F.size("ids").cast("bigint").alias("n_tokens")
    return encoded_df.select(
        "doc_id", "ids", n_tokens, F.col("same").alias("round_trip")
    )


def decode_documents(encoded_df: DataFrame, model_path: str) -> DataFrame:
    """Decode each row's piece ``ids``, returning ``doc_id`` and ``text``.

    A null list decodes to an empty string, and control ids are skipped. Null and out-of-vocabulary
    ids decode as the unknown piece, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    get_model = _broadcast_model(encoded_df.sparkSession, model_path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_size(
                4 * batch["ids"].value_lengths().to_numpy(), TOKENIZATION_BATCH_BYTES
            ):
                text = get_model().decode(batch["ids"][row_slice])
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][row_slice], "text": text}
                )

    ids = F.coalesce(F.col("ids"), F.array()).cast("array<bigint>").alias("ids")
    id_lists = encoded_df.select(F.col("doc_id").cast("bigint"), ids)
    return id_lists.mapInArrow(decode, "doc_id bigint, text string")


class PieceModel:
    """Tokenizer for a serialized unigram or BPE model whose pieces do not span word boundaries."""

    def __init__(self, model_proto: bytes):
        self._model = model = SentencePieceProcessor(model_proto=model_proto)
        pieces, surface_forms, self._byte_ids = {}, [], {}
        for piece_id in range(model.get_piece_size()):
            piece = model.id_to_piece(piece_id).replace(_WORD_BOUNDARY_MARKER, " ")
            if model.is_byte(piece_id):
                surface_forms.append(bytes([int(piece[1:-1], 16)]))
                self._byte_ids[surface_forms[-1][0]] = piece_id
            elif model.is_control(piece_id) or model.is_unknown(piece_id):
                surface_forms.append(model.decode([piece_id]).encode())
            else:
                surface_forms.append(piece.encode())
                pieces[piece] = piece_id, model.get_score(piece_id)
        if any(" " in piece.lstrip(" ") for piece in pieces):
            raise ValueError("the model has pieces that reach across words")

        # A BPE model scores its pieces by their rank, a unigram model by log probability.
        is_bpe = all(score.is_integer() for _, score in pieces.values())
        self._lattice = PieceLattice(pieces, self._spell, is_bpe)
        self._cache = WordCache(self._segment)
        self._surfaces = pa.array(surface_forms, pa.binary())
        self._lines_end_words = not any("\n" in piece[:-1] for piece in pieces)
        self._added_prefix = (
            " " if model.normalize("a").startswith(_WORD_BOUNDARY_MARKER) else ""
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of piece ids. Texts must be non-null."""
        normalized = (
            self._model.normalize(text.as_py()).replace(_WORD_BOUNDARY_MARKER, " ")
            for text in texts
        )
        return self._cache.encode(self._marked_words(pa.array(normalized, pa.string())))

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of piece ids to text. Lists must be non-null."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(self._surfaces)), ids, self._model.unk_id()
        )
        offsets = pc.subtract(id_lists.offsets, id_lists.offsets[0])
        text_bytes = pc.binary_join(
            pa.ListArray.from_arrays(offsets, self._surfaces.take(ids)), b""
        )
        texts = (text.decode(errors="replace") for text in iter_utf8_bytes(text_bytes))
        return pa.array(
            (text.removeprefix(self._added_prefix) for text in texts), pa.string()
        )

    def _marked_words(self, texts: pa.Array) -> pa.ListArray:
        """Split texts before each run of boundary markers, and after newlines if no piece spans one."""
        data, text_offsets = get_utf8_buffers(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (data[1:] == ord(" ")) & (data[:-1] != ord(" "))
        if self._lines_end_words:
            is_boundary[1:] |= data == ord("\n")
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(word_offsets) - 1, *map(pa.py_buffer, (word_offsets, data))
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(word_offsets, text_offsets), words
        )

    def _segment(self, words: pa.Array) -> pa.ListArray:
        order = pc.sort_indices(words).to_numpy()
        sorted_words = words.take(order)
        batches = (
            sorted_words[span].to_pylist()
            for span in slice_texts(sorted_words, _SEGMENTATION_BATCH_BYTES)
        )
        ids = array.array("i")
        offsets = array.array("i", [0])
        for piece_ids in self._lattice.segment(itertools.chain.from_iterable(batches)):
            ids.fromlist(piece_ids)
            offsets.append(len(ids))
        return pa.ListArray.from_arrays(np.asarray(offsets), np.asarray(ids)).take(
            np.argsort(order)
        )

    def _spell(self, character: str) -> list[int]:
        if self._byte_ids:
            return [self._byte_ids[byte] for byte in character.encode()]
        return [self._model.unk_id()]


def _broadcast_model(spark: SparkSession, model_path: str) -> Callable[[], PieceModel]:
    limit_arrow_batch_size(spark)
    model_proto = Path(model_path).read_bytes()
    return cache_per_worker(spark, lambda: PieceModel(model_proto))
