"""A cache that tokenizes each distinct word once instead of at every occurrence."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

TOKEN_IDS_TYPE = pa.list_(pa.int32())

# Larger batches deduplicate more words but need more memory.
TOKENIZATION_BATCH_BYTES = 6 * 2**20


class WordCache:
    """An LRU cache of token ids by word, limited to ``capacity`` bytes of Arrow arrays.

    ``encode_words`` tokenizes the distinct words that miss the cache. The cache is only an
    optimization: results never depend on its contents.
    """

    def __init__(
        self,
        encode_words: Callable[[pa.Array], pa.ListArray],
        capacity: int = 40 * 2**20,
    ):
        self._encode_words = encode_words
        self._capacity = capacity
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], TOKEN_IDS_TYPE)

    def encode(self, texts: pa.ListArray) -> pa.ListArray:
        """Return the concatenated token ids for each list of words."""
        words = texts.values.dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(texts.offsets), ids.values)

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        positions = pc.index_in(self._words, value_set=words)
        hit_idx = positions.drop_null().to_numpy()
        miss_idx = np.delete(np.arange(len(words)), hit_idx)
        chunks = [
            self._ids.filter(positions.is_valid()),
            self._encode_words(words.take(miss_idx)),
        ]
        ids = pa.concat_arrays(chunks).take(
            np.argsort(np.concatenate([hit_idx, miss_idx]))
        )
        self._remember(words, ids, unused=positions.is_null())
        return ids

    def _remember(self, words: pa.Array, ids: pa.ListArray, unused: pa.Array) -> None:
        self._words = pa.concat_arrays([words, self._words.filter(unused)])
        self._ids = pa.concat_arrays([ids, self._ids.filter(unused)])
        sizes = (
            pc.binary_length(self._words).to_numpy()
            + 4 * self._ids.value_lengths().to_numpy()
        )
        num_retained = np.searchsorted(np.cumsum(sizes + 8), self._capacity)
        self._words, self._ids = self._words[:num_retained], self._ids[:num_retained]
