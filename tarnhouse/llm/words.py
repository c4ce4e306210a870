"""Byte-level tokenisation of UTF-8 text batches into words and shingles, represented as 64-bit hashes."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tarnhouse.llm.arrays import RaggedArray, sizes_to_offsets, mix, concat_ranges

SPACE = ord(" ")

# Byte translation tables that map word delimiters to spaces.
CASE_PRESERVING_TABLE = bytes(
    SPACE if chr(byte) in string.whitespace else byte for byte in range(256)
)
FOLD_ASCII_CASE = CASE_PRESERVING_TABLE.lower()
_PUNCTUATION_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else SPACE for byte in range(256)
)

_IS_ALPHANUMERIC = bytes(bytes([byte]).isalnum() for byte in range(256))
_IS_CLOSING_PUNCTUATION = bytes(byte in b".,;:!?" for byte in range(256))

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


@dataclass(frozen=True)
class WordSpans:
    """Byte spans of the words in `data`. Text `i` has the spans from `bounds[i]` to `bounds[i + 1]` (exclusive)."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self, max_bytes: int | None = None) -> RaggedArray:
        """Hash each word, or only its first `max_bytes` bytes if given."""
        lengths = self.ends - self.starts
        if max_bytes is not None:
            lengths = np.minimum(lengths, max_bytes)
        hashes = mix(self._eight_bytes(self.starts, lengths))
        long_words = np.flatnonzero(lengths > 8)
        n_extra_chunks = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, n_extra_chunks)
        offsets = 8 * concat_ranges(1, n_extra_chunks)
        extra_chunks = self._eight_bytes(
            self.starts[word_indices] + offsets, lengths[word_indices] - offsets
        )
        np.add.at(hashes, word_indices, mix(extra_chunks ^ mix(offsets)))
        return RaggedArray(mix(hashes + lengths.view(np.uint64)), self.bounds)

    def strings(self, selected: np.ndarray) -> list[str]:
        data = self.data.tobytes()
        return [
            data[a:b].decode()
            for a, b in zip(
                self.starts[selected].tolist(), self.ends[selected].tolist()
            )
        ]

    def _eight_bytes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        strided_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return strided_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]


def encode_texts(
    texts: pa.Array, translation: bytes | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return a translated byte buffer of the space-padded texts and their start offsets. Nulls are treated as empty."""
    encoded = pc.fill_null(texts.cast(pa.large_binary()), b"").to_pylist()
    joined = bytearray(b" ").join([b"", *encoded, b" " * 8]).translate(translation)
    return np.frombuffer(joined, np.uint8), 1 + sizes_to_offsets(
        [len(text) + 1 for text in encoded]
    )


def split_words(
    texts: pa.Array, translation: bytes = CASE_PRESERVING_TABLE
) -> WordSpans:
    """Split texts on ASCII whitespace."""
    return _split_on_spaces(*encode_texts(texts, translation))


def split_terms(texts: pa.Array) -> WordSpans:
    """Lower-case texts and split them on whitespace and punctuation."""
    data, text_starts = encode_texts(pc.utf8_lower(texts), _PUNCTUATION_TO_SPACE)
    # Common non-ASCII spaces and punctuation are in the blocks starting at U+0080, U+2000 and U+3000.
    two_byte = np.flatnonzero(data == 0xC2)
    three_byte = np.flatnonzero((data | 1) == 0xE3)
    three_byte = three_byte[data[three_byte + 1] == 0x80]
    data[
        np.concatenate(
            [two_byte, two_byte + 1, three_byte, three_byte + 1, three_byte + 2]
        )
    ] = SPACE
    return _split_on_spaces(data, text_starts)


def split_pre_tokens(texts: pa.Array) -> WordSpans:
    """Split on ASCII whitespace, and between an ASCII letter or digit and closing punctuation."""
    data, text_starts = encode_texts(texts, CASE_PRESERVING_TABLE)
    is_alphanumeric, is_closing = (
        np.frombuffer(data.tobytes().translate(table), bool)
        for table in (_IS_ALPHANUMERIC, _IS_CLOSING_PUNCTUATION)
    )
    is_space = data == SPACE
    splits = (
        np.flatnonzero(
            (is_space[:-1] != is_space[1:]) | (is_alphanumeric[:-1] & is_closing[1:])
        )
        + 1
    )
    start_idx = np.flatnonzero(~is_space[splits])
    return WordSpans(
        data,
        splits[start_idx],
        splits[start_idx + 1],
        np.searchsorted(splits[start_idx], text_starts),
    )


def split_at_lone_spaces(texts: pa.Array, keep_space: bool) -> WordSpans:
    """Split only on single spaces between two visible characters.

    The space prefixes the next token if `keep_space` is set and is dropped otherwise. Other whitespace is preserved.
    """
    data, text_starts = encode_texts(texts, None)
    is_space = data == SPACE
    is_space[text_starts - 1] = False
    splits = np.flatnonzero(is_space[: text_starts[-1]])
    # These UTF-8 lead bytes cover all non-ASCII whitespace, along with some other characters.
    may_follow_space = (data[splits - 2] == 0xC2) | np.isin(
        data[splits - 3], (0xE1, 0xE2, 0xE3)
    )
    splits = splits[
        (data[splits - 1] > SPACE) & (data[splits + 1] > SPACE) & ~may_follow_space
    ]
    nonempty = np.flatnonzero(np.diff(text_starts) > 1)
    starts = np.sort(
        np.append(text_starts[nonempty], splits if keep_space else splits + 1)
    )
    ends = np.sort(np.append(text_starts[nonempty + 1] - 1, splits))
    return WordSpans(data, starts, ends, np.searchsorted(starts, text_starts))


def _split_on_spaces(data: np.ndarray, text_starts: np.ndarray) -> WordSpans:
    is_space = data == SPACE
    starts, ends = (
        (np.flatnonzero(is_space[1:] != is_space[:-1]) + 1).reshape(-1, 2).T.copy()
    )
    return WordSpans(data, starts, ends, np.searchsorted(starts, text_starts))


def hash_shingles(words: RaggedArray, width: int) -> RaggedArray:
    """Hash each shingle of `width` consecutive words, in order. Shorter texts yield one shingle, empty texts none."""
    sizes = words.sizes
    n_padding = np.where(sizes > 0, np.maximum(width - sizes, 0), 0)
    padded = np.insert(words.values, np.repeat(words.bounds[1:], n_padding), 0)
    hashes = np.zeros(max(len(padded) - width + 1, 0), np.uint64)
    for offset in range(width):
        hashes += padded[offset : offset + len(hashes)]
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> 29
    counts = np.maximum(sizes + n_padding - width + 1, 0)
    return RaggedArray(
        hashes[concat_ranges(sizes_to_offsets(sizes + n_padding)[:-1], counts)],
        sizes_to_offsets(counts),
    )
