"""A static range asymmetric numeral system (rANS) coder (Duda, 2013) with interleaved lanes (Giesen, 2014).

Id ``i`` of a block belongs to lane ``i % lanes``. Each lane has a 64-bit state, and all lanes share one stream of
32-bit words, so one NumPy operation advances them all. The block layout is little-endian::

    "RANS" | table checksum u32 | lane count u32 | id count u64 | ids checksum u32
    initial decoder state per lane u64 ... | words u32 ... | checksum of all preceding bytes u32

Given the shared frequency table, each block can be validated and decoded independently.
"""

import struct
import zlib
from functools import cached_property

import numpy as np

SCALE_BITS = 20
MAX_LANES = 4096

# Each lane adds eight bytes of overhead, so allocate only one per this many ids.
IDS_PER_LANE = 512

_MAGIC = b"RANS"
_HEADER = struct.Struct("<4sIIQI")
_TRAILER = struct.Struct("<I")
_LOWEST_STATE = 2**31


class CorruptBlockError(ValueError):
    """Raised when a block is corrupt or was encoded with a different frequency table."""


class FrequencyTable:
    """Id frequencies quantised to ``2 ** SCALE_BITS`` slots. An id costs about log2(total slots / its slots) bits."""

    def __init__(self, slots: np.ndarray):
        self.slots = np.asarray(slots, np.uint64)
        if self.slots.sum() != 2**SCALE_BITS:
            raise ValueError(f"the frequencies must add up to {2**SCALE_BITS}")
        self.first_slots = np.cumsum(self.slots) - self.slots
        self.checksum = zlib.crc32(self.slots.astype("<u4"))

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "FrequencyTable":
        """Build a table that gives each observed id one slot and allocates the rest in proportion to ``counts``."""
        remaining_slots = 2**SCALE_BITS - np.count_nonzero(counts)
        if remaining_slots < 0:
            raise ValueError(f"a table holds at most {2**SCALE_BITS} different ids")
        slots = (counts / max(counts.sum(), 1) * remaining_slots).astype(np.int64) + (
            counts > 0
        )
        slots[slots.argmax()] += 2**SCALE_BITS - slots.sum()
        return cls(slots)

    def encode(self, ids: np.ndarray) -> bytes:
        """Encode ``ids`` as a block. Ids are encoded in reverse so that they decode in their original order."""
        n_lanes = min(max(len(ids) // IDS_PER_LANE, 1), MAX_LANES)
        states = np.full(n_lanes, _LOWEST_STATE, "<u8")
        words = []
        for start in reversed(range(0, len(ids), n_lanes)):
            symbols = ids[start : start + n_lanes].astype(np.intp)
            state = states[: len(symbols)]
            slots = self.slots[symbols]
            if not slots.all():
                raise ValueError("an id has no slot in the frequency table")
            renorm_lanes = np.flatnonzero(state >= slots << 63 - SCALE_BITS)
            words.append(state[renorm_lanes].astype("<u4"))
            state[renorm_lanes] >>= 32
            quotient, remainder = np.divmod(state, slots)
            state[:] = (quotient << SCALE_BITS) + remainder + self.first_slots[symbols]
        header = _HEADER.pack(
            _MAGIC, self.checksum, n_lanes, len(ids), zlib.crc32(ids.astype("<u4"))
        )
        body = b"".join([header, states, *reversed(words)])
        return body + _TRAILER.pack(zlib.crc32(body))

    def decode(self, block: bytes) -> np.ndarray:
        """Decode a block into ``uint32`` ids, verifying the checksums of both the block and the decoded ids."""
        body = block[: -_TRAILER.size]
        if len(body) < _HEADER.size or block[-_TRAILER.size :] != _TRAILER.pack(
            zlib.crc32(body)
        ):
            raise CorruptBlockError("the block does not match its checksum")
        magic, table_checksum, n_lanes, n_ids, ids_checksum = _HEADER.unpack_from(body)
        if (magic, table_checksum) != (_MAGIC, self.checksum):
            raise CorruptBlockError(
                "the block was not encoded with this frequency table"
            )
        states = np.frombuffer(body, "<u8", n_lanes, _HEADER.size).copy()
        words = np.frombuffer(body, "<u4", offset=_HEADER.size + states.nbytes)

        ids, word_offset = np.empty(n_ids, "<u4"), 0
        for start in range(0, n_ids, n_lanes):
            state = states[: n_ids - start]
            slot = state & 2**SCALE_BITS - 1
            ids[start : start + n_lanes] = symbols = self._id_of_slot[
                slot.view(np.int64)
            ].astype(np.intp)
            state[:] = (
                self.slots[symbols] * (state >> SCALE_BITS)
                + slot
                - self.first_slots[symbols]
            )
            renorm_lanes = np.flatnonzero(state < _LOWEST_STATE)
            state[renorm_lanes] = (
                state[renorm_lanes] << 32
                | words[word_offset : word_offset + len(renorm_lanes)]
            )
            word_offset += len(renorm_lanes)
        if zlib.crc32(ids) != ids_checksum:
            raise CorruptBlockError("the decoded ids do not match their checksum")
        return ids

    @cached_property
    def _id_of_slot(self) -> np.ndarray:
        ids = np.arange(len(self.slots), dtype=np.min_scalar_type(len(self.slots)))
        return np.repeat(ids, self.slots.astype(np.intp))
