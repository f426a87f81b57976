"""Encode texts using a tokenizer file from the ``tokenizers`` library."""

import functools
import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import AddedToken, Tokenizer

from macrotide.llm.batches import slice_texts
from macrotide.llm.word_cache import TOKEN_IDS_TYPE, WordCache

# Maps a batch of non-null texts to one list of token ids per text.
Encoder = Callable[[pa.Array], pa.ListArray]

_SEPARATOR = "\n"
_JOIN_BATCH_BYTES = 2**12


def make_encoder_factory(
    path: str, drops_whitespace: bool = False
) -> Callable[[], Encoder]:
    """Return a factory for an ``Encoder`` that adds no special tokens.

    The file is read only in the calling process. Set ``drops_whitespace`` if the tokenizer splits
    on all ASCII whitespace and discards it. Texts are then encoded word by word, and each distinct
    word is tokenized only once.
    """
    definition = Path(path).read_text(encoding="utf-8")
    return functools.partial(
        _build_cached_word_encoder if drops_whitespace else _build_text_encoder,
        definition,
    )


def _build_text_encoder(definition: str) -> Encoder:
    tokenizer = _load_tokenizer(definition)
    return lambda texts: pa.array(
        [_ids(tokenizer, text) for text in texts.to_pylist()], TOKEN_IDS_TYPE
    )


def _build_cached_word_encoder(definition: str) -> Encoder:
    # Batch many words into one tokenizer call, using a separator token that no word can contain.
    tokenizer = _load_tokenizer(definition)
    tokenizer.add_tokens([AddedToken(_SEPARATOR, normalized=False)])
    separator_id = tokenizer.token_to_id(_SEPARATOR)

    def encode_words(words: pa.Array) -> pa.ListArray:
        batches = (
            words[batch].to_pylist() for batch in slice_texts(words, _JOIN_BATCH_BYTES)
        )
        encoded = (_ids(tokenizer, _SEPARATOR.join([*batch, ""])) for batch in batches)
        ids = np.concatenate([np.int32([separator_id]), *encoded])
        ends = np.flatnonzero(ids == separator_id)
        return pa.ListArray.from_arrays(
            ends - np.arange(len(ends)), np.delete(ids, ends)
        )

    cache = WordCache(encode_words)
    return lambda texts: cache.encode(
        pc.ascii_split_whitespace(texts.cast(pa.string()))
    )


def _load_tokenizer(definition: str) -> Tokenizer:
    # Each task has one core, so tokenizer parallelism would only add overhead.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _ids(tokenizer: Tokenizer, text: str) -> np.ndarray:
    (encoding,) = tokenizer.encode_batch_fast([text], add_special_tokens=False)
    return np.array(encoding.ids, np.int32)
