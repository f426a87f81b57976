"""Extract byte and hashed-word features from small batches of texts for the classifiers."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from macrotide.llm.batches import get_utf8_buffers

# Once these are replaced with spaces, every non-ASCII byte belongs to a letter, digit or accent.
_OTHER_SYMBOLS = r"[^\x00-\x7F\pL\pN\pM]+"
IS_WORD_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])

_PREFIX_MASKS = np.array([2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """Lowercased alphanumeric tokens from a batch of texts, stored as flat arrays."""

    hashes: np.ndarray
    heads: np.ndarray
    lengths: np.ndarray
    per_text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize non-null texts, hashing each word's length, first 16 bytes and last 8 bytes."""
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(texts), _OTHER_SYMBOLS, " "
        )
        data, offsets = get_utf8_buffers(normalized)
        # Separate texts with a zero byte, and pad the end so that 8-byte reads stay in bounds.
        data = np.concatenate(
            [np.insert(data, offsets[:-1], 0), np.zeros(16, np.uint8)]
        )
        in_word = IS_WORD_BYTE.take(data)
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        starts = boundaries[::2]
        lengths = boundaries[1::2] - boundaries[::2]
        uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

        def read_uint64(offset: np.ndarray | int) -> np.ndarray:
            return (
                uint64_view[starts + offset]
                & _PREFIX_MASKS[np.clip(lengths - offset, 0, 8)]
            )

        prefixes = read_uint64(0)
        suffixes = read_uint64(np.maximum(lengths - 8, 0))
        hashes = mix_bits(
            mix_bits(mix_bits(prefixes + lengths.astype("u8")) + read_uint64(8))
            + suffixes
        )
        word_counts = np.diff(
            np.searchsorted(starts, offsets + np.arange(len(offsets)))
        )
        return cls(hashes, prefixes, lengths, word_counts)

    def stems(self, n_bytes: int) -> np.ndarray:
        """Hash the first ``n_bytes`` bytes (at most 8) of each word."""
        return mix_bits(
            mix_bits(self.heads & _PREFIX_MASKS[n_bytes]) + np.uint64(n_bytes)
        )

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.per_text)), self.per_text)


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit integers so that input differences avalanche across all output bits."""
    product = (values ^ (values >> np.uint64(31))) * _GOLDEN_RATIO
    return product ^ (product >> np.uint64(32))


def byte_counts(texts: pa.Array) -> np.ndarray:
    """Return a 256-bin byte histogram for each non-null text."""
    data, offsets = get_utf8_buffers(texts)
    counts = [
        np.bincount(data[start:end], minlength=256)
        for start, end in zip(offsets, offsets[1:])
    ]
    return np.array(counts, np.float64).reshape(-1, 256)


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function in a form that cannot overflow."""
    return 0.5 + 0.5 * np.tanh(values / 2)


def decision_score(margins: np.ndarray, cutoff: float) -> np.ndarray:
    """Map decision margins to scores in [0, 1], where a zero margin maps to ``cutoff``."""
    return sigmoid(margins + np.log(cutoff / (1 - cutoff)))
