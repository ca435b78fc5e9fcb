"""Encode whole texts as token ids using a ``tokenizers`` vocabulary file.

Byte-level BPE never merges across word boundaries, and words repeat heavily in a corpus. Texts are therefore split at
boundaries the library would also use, each distinct fragment is encoded once, and its ids are cached. This gives the
same result as encoding each text individually, but is several times faster. Other kinds of vocabulary do not use this
fast path.
"""

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers

from rollbook.llm import ragged

# Entry and byte limits for a worker's fragment cache. Exceeding either evicts the newer half of the cache.
MAX_REMEMBERED = 750_000
MAX_REMEMBERED_BYTES = 32 * 1024 * 1024

FRAGMENTS_PER_CALL = 256

# Every call scans the whole fragment cache, so encode about this many bytes of text at a time to amortise the cost.
ENCODING_CHUNK_BYTES = 4 * 1024 * 1024

# The possible second-to-last bytes in the UTF-8 encoding of a non-ASCII whitespace character.
_BEFORE_WIDE_SPACE_END = (0x80, 0x81, 0x9A, 0xA0, 0xC2)

# Fragments that the library's regex does not split: Latin, Greek or Cyrillic letters, stable across Unicode versions.
_PLAIN_WORD = r"^ ?[^\PL\x{530}-\x{10FFFF}]+$"

# The delimiter between plain words that are encoded together, and its token in a byte-level vocabulary.
_SEPARATOR, _SEPARATOR_TOKEN = "\x00", "Ā"


def vocabulary_file(name: str) -> str:
    """Return the path of a file in the ``TOKENIZER_DIR`` directory."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class Tokenizer:
    """A tokenizer defined by a vocabulary file and an end-of-document id. Every executor needs access to ``path``."""

    path: str
    end_id: int
    special_tokens_as_text: bool = False
    """Whether special token strings in the input are encoded as ordinary text."""

    @property
    def id_count(self) -> int:
        """The maximum possible token id plus one."""
        return max(
            len(_get_encoder(self.path, self.special_tokens_as_text).token_bytes),
            self.end_id + 1,
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return ``uint32`` token ids and per-text offsets, with ``end_id`` after each text. Texts must not be null."""
        ids, offsets = _get_encoder(self.path, self.special_tokens_as_text).encode(
            texts
        )
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )


def serialise_ids(
    ids: np.ndarray, offsets: np.ndarray, dtype: np.dtype = np.dtype("<u4")
) -> pa.Array:
    """Serialise token id sequences to a binary column, as little-endian ``uint32`` by default."""
    buffers = [
        None,
        pa.py_buffer(dtype.itemsize * offsets),
        pa.py_buffer(np.ascontiguousarray(ids, dtype)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


class _Encoder:
    def __init__(self, path: str, special_tokens_as_text: bool):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.library = tokenizers.Tokenizer.from_file(path)
        self.library.encode_special_tokens = special_tokens_as_text
        self.library.no_truncation()
        self.library.no_padding()
        config = json.loads(self.library.to_str())
        self.can_cut = _is_plain_byte_level(config)
        self.can_join = self.can_cut and _preserves_word_boundaries(config)
        self.unsplit = tokenizers.Tokenizer(self.library.model)
        self.unsplit.pre_tokenizer = tokenizers.pre_tokenizers.ByteLevel(
            add_prefix_space=False, use_regex=False
        )

        vocabulary = self.library.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self.fragments = pa.array([], pa.large_string())
        self.ids = np.empty(0, np.uint32)
        self.offsets = np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if not self.can_cut:
            encoded = [
                self._ids_of(text, is_pretokenized=False) for text in texts.to_pylist()
            ]
            return np.concatenate([self.ids[:0], *encoded]), ragged.lengths_to_offsets(
                np.fromiter(map(len, encoded), np.int64)
            )
        fragments, text_offsets = _split_fragments(texts)
        cache_indices = self._learn(fragments)
        starts = self.offsets[cache_indices]
        lengths = self.offsets[1:][cache_indices] - starts
        ids = self.ids[ragged.concat_ranges(starts, lengths)]
        self._forget()
        return ids, ragged.lengths_to_offsets(lengths)[text_offsets]

    def _learn(self, fragments: pa.Array) -> np.ndarray:
        """Encode and cache any new fragments, and return the cache index of every fragment."""
        distinct = fragments.dictionary_encode()
        cache_indices = self._numbers_of(distinct.dictionary)
        misses = np.flatnonzero(cache_indices < 0)
        is_word = pc.match_substring_regex(
            distinct.dictionary.take(misses), _PLAIN_WORD
        )
        joinable = is_word.to_numpy(zero_copy_only=False) & self.can_join
        misses = np.append(misses[joinable], misses[~joinable])
        uncached = distinct.dictionary.take(misses)
        word_ids = map(self._ids_of_words, _batch_fragments(uncached[: joinable.sum()]))
        other_ids = (
            self._ids_of(batch, is_pretokenized=True)
            for batch in _batch_fragments(uncached[joinable.sum() :])
        )
        ids = np.concatenate([self.ids[:0], *word_ids, *other_ids])
        # Every byte belongs to exactly one token, so a fragment and its last token end at the same byte offset.
        ends = (
            np.searchsorted(
                np.cumsum(self.token_bytes[ids]), _byte_offsets(uncached)[1:]
            )
            + 1
        )

        cache_indices[misses] = len(self.fragments) + np.arange(len(uncached))
        self.offsets = np.append(self.offsets, len(self.ids) + ends)
        self.fragments, self.ids = pa.concat_arrays(
            [self.fragments, uncached]
        ), np.append(self.ids, ids)
        return cache_indices.take(distinct.indices.to_numpy())

    def _numbers_of(self, distinct_fragments: pa.Array) -> np.ndarray:
        """Return each fragment's cache index, or -1 on a miss. The hash table is built on the input, not the cache."""
        input_indices = (
            pc.index_in(self.fragments, value_set=distinct_fragments)
            .fill_null(-1)
            .to_numpy()
        )
        cache_indices = np.full(len(distinct_fragments), -1)
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices[input_indices[hits]] = hits
        return cache_indices

    def _forget(self) -> None:
        while (
            len(self.fragments) > MAX_REMEMBERED
            or self.fragments.nbytes > MAX_REMEMBERED_BYTES
        ):
            num_retained = len(self.fragments) // 2
            self.fragments, self.offsets = (
                self.fragments[:num_retained],
                self.offsets[: num_retained + 1],
            )
            self.ids = self.ids[: self.offsets[-1]]

    def _ids_of(self, text: str | list[str], is_pretokenized: bool) -> np.ndarray:
        (encoding,) = self.library.encode_batch_fast(
            [text], is_pretokenized, add_special_tokens=False
        )
        return np.array(encoding.ids, np.uint32)

    def _ids_of_words(self, words: list[str]) -> np.ndarray:
        """Encode ``words`` as one joined word, since the library's per-word overhead exceeds the cost of merging."""
        (encoding,) = self.unsplit.encode_batch_fast(
            [_SEPARATOR.join(words)], add_special_tokens=False
        )
        ids = np.array(encoding.ids, np.uint32)
        return ids[ids != self.unsplit.token_to_id(_SEPARATOR_TOKEN)]


_get_encoder = lru_cache(maxsize=1)(_Encoder)


def _is_plain_byte_level(config: dict) -> bool:
    """Check for standard byte-level BPE with no settings that act across :func:`_split_fragments` boundaries."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    return (
        config["normalizer"] is None
        and [
            pre_tokenizer.get(key) for key in ("type", "use_regex", "add_prefix_space")
        ]
        == ["ByteLevel", True, False]
        and config["model"]["type"] == "BPE"
        and not any(
            config["model"].get(key)
            for key in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and config["model"]["vocab"].keys()
        >= set(tokenizers.pre_tokenizers.ByteLevel.alphabet())
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        and all(
            token["content"].isascii() and set(token["content"]).isdisjoint(" \n.,")
            for token in added_tokens
        )
    )


def _preserves_word_boundaries(config: dict) -> bool:
    """Check that the separator is never merged, and that BPE merges alone determine the ids of a plain word."""
    return (
        [token for token in config["model"]["vocab"] if _SEPARATOR_TOKEN in token]
        == [_SEPARATOR_TOKEN]
        and not config["model"].get("ignore_merges")
        and not any(token["content"].isalpha() for token in config["added_tokens"])
    )


def _batch_fragments(fragments: pa.Array) -> Iterator[list[str]]:
    for start in range(0, len(fragments), FRAGMENTS_PER_CALL):
        yield fragments[start : start + FRAGMENTS_PER_CALL].to_numpy(
            zero_copy_only=False
        ).tolist()


def _split_fragments(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into fragments, and return the fragments with each text's offset into them.

    Splits occur before a space or line feed that follows a non-whitespace character, and before a full stop or comma
    that follows an ASCII letter.
    """
    text_bounds = _byte_offsets(texts)
    data = np.frombuffer(b"".join(texts.cast(pa.large_binary()).to_pylist()), np.uint8)
    prev_byte, byte = data[:-1], data[1:]

    follows_non_space = prev_byte > ord(" ")
    non_ascii_indices = np.flatnonzero(prev_byte >= 0x80)
    follows_non_space[non_ascii_indices] = ~np.isin(
        data[non_ascii_indices - 1], _BEFORE_WIDE_SPACE_END
    )
    follows_letter = (prev_byte | 0x20) - np.uint8(ord("a")) < 26
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = follows_non_space & ((byte == ord(" ")) | (byte == ord("\n")))
    is_boundary[1:-1] |= follows_letter & ((byte == ord(".")) | (byte == ord(",")))
    is_boundary[text_bounds] = True

    split_offsets = np.flatnonzero(is_boundary)
    fragments = pa.LargeStringArray.from_buffers(
        len(split_offsets) - 1, pa.py_buffer(split_offsets), pa.py_buffer(data)
    )
    return fragments, np.searchsorted(split_offsets, text_bounds)


def _byte_offsets(texts: pa.Array) -> np.ndarray:
    return ragged.lengths_to_offsets(pc.binary_length(texts).to_numpy())
