"""Vectorised tokenisation and hashing of text batches, without allocating a Python object per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from rollbook.llm import ragged

SPACE = ord(" ")

# Byte translation tables that lowercase A-Z and map delimiters to spaces. Words are delimited by ASCII whitespace,
# and terms by any non-alphanumeric ASCII character.
WORD_TRANSLATION_TABLE = bytes(
    SPACE if bytes([byte]).isspace() else byte for byte in range(256)
).lower()
TERM_TRANSLATION_TABLE = bytes(
    byte if bytes([byte]).isalnum() or byte >= 0x80 else SPACE for byte in range(256)
).lower()

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTES = np.array([256**count - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    data: np.ndarray
    """The translated bytes of all texts, with a space before each text and eight spaces of trailing padding."""
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray
    """Offsets into ``starts`` and ``lengths`` that delimit each text's words."""

    @classmethod
    def of(
        cls, texts: pa.Array, translation_table: bytes = WORD_TRANSLATION_TABLE
    ) -> "Words":
        encoded = texts.cast(pa.large_binary()).to_pylist()
        data = np.frombuffer(
            b" ".join([b"", *encoded, b" " * 7]).translate(translation_table), np.uint8
        )
        is_word_byte = data != SPACE
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        starts = boundaries[0::2] + 1
        text_starts = ragged.lengths_to_offsets(
            np.fromiter(map(len, encoded), np.int64) + 1
        )
        return cls(
            data,
            starts,
            boundaries[1::2] - boundaries[0::2],
            np.searchsorted(starts, text_starts),
        )

    def strings(self) -> pa.Array:
        buffers = ragged.lengths_to_offsets(
            self.lengths
        ), self.data.tobytes().translate(None, b" ")
        return pa.LargeStringArray.from_buffers(
            len(self.starts), *map(pa.py_buffer, buffers)
        )

    def hashes(self, lengths: np.ndarray | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``lengths`` bytes. Words are read in 8-byte chunks."""
        lengths = self.lengths if lengths is None else lengths
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        hashes = uint64_view[self.starts] & _LOW_BYTES[np.minimum(lengths, 8)]
        hashes += lengths.view(np.uint64) * _GOLDEN_RATIO

        long_word_idx = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_word_idx] - 1) >> 3
        word_idx = np.repeat(long_word_idx, tail_counts)
        byte_offsets = 8 * ragged.concat_ranges(np.ones_like(tail_counts), tail_counts)
        tail_chunks = (
            uint64_view[self.starts[word_idx] + byte_offsets]
            & _LOW_BYTES[np.minimum(lengths[word_idx] - byte_offsets, 8)]
        )
        tail_chunks += byte_offsets.view(np.uint64) * _GOLDEN_RATIO
        hashes[long_word_idx] += ragged.segment_sums(
            mix64(tail_chunks), ragged.lengths_to_offsets(tail_counts)
        )
        return mix64(hashes)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which every input bit affects every output bit."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct hashes of each text's ``width``-word shingles, and the per-text offsets.

    A text shorter than ``width`` yields a single shingle of all its words. A text with no words yields none.
    """
    words = Words.of(texts)
    word_counts = np.diff(words.offsets)
    # Zero-pad each text so that a short text's only shingle does not extend into the next text.
    padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], width - 1), 0)
    rolling_hashes = padded[: len(padded) - width + 1].copy()
    for shift in range(1, width):
        rolling_hashes *= _GOLDEN_RATIO
        rolling_hashes += padded[shift : shift + len(rolling_hashes)]
    shingle_counts = np.where(
        word_counts > 0, np.maximum(word_counts - width + 1, 1), 0
    )
    shingle_idx = ragged.concat_ranges(
        words.offsets[:-1] + (width - 1) * np.arange(len(word_counts)), shingle_counts
    )
    return ragged.distinct(
        rolling_hashes[shingle_idx].view(np.int64),
        ragged.lengths_to_offsets(shingle_counts),
    )[:2]
