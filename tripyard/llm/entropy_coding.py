"""A static range asymmetric numeral system (rANS) for arrays of token ids.

One frequency table, shared by everything that is written with it, says how
many of 2^20 slots each id owns.  A state x absorbs an id that owns f slots
from c on as ``(x // f) * 2^20 + c + x % f``; reading it back undoes that.
Ids are dealt row by row to 1,024 interleaved states, which all take part in
one array operation, and states that grow too large shed 32-bit words into
one common stream.

A coded block is cut into segments.  Each has a checkpoint (the states and
the place in the stream where its first row starts) and a CRC-32 of its ids,
so that segments can be read on their own, in parallel, and checked.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np

SLOT_BITS = 20
LANES = 1024
SEGMENT_ROWS = 256
LOWEST = np.uint64(1 << 31)  # states stay in [2^31, 2^63)
HEADER = struct.Struct("<4sIIQQ")  # magic, lanes, rows of a segment, ids, words
MAGIC = b"RNS1"


class FrequencyTable:
    """How many slots each id owns, and which ones."""

    def __init__(self, counts: np.ndarray):
        """``counts[i]`` says how often id i occurs; an id that never occurs cannot be written."""
        used = np.flatnonzero(counts)
        if len(used) > 1 << (SLOT_BITS - 1):
            raise ValueError(f"{len(used)} different ids are too many for 2^{SLOT_BITS} slots")
        total, free = int(counts.sum()), (1 << SLOT_BITS) - len(used)
        slots = np.zeros(len(counts), np.uint64)
        slots[used] = [1 + int(n) * free // total for n in counts[used]]
        if len(used):
            slots[np.argmax(counts)] += np.uint64((1 << SLOT_BITS) - int(slots.sum()))
        self.slots = slots
        self.firsts = np.cumsum(slots, dtype=np.uint64) - slots
        self.owners = np.repeat(np.arange(len(counts), dtype=np.int32), slots.astype(np.int64))


def encode(ids: np.ndarray, table: FrequencyTable) -> bytes:
    """A coded block of ``ids``, which may be empty."""
    bits, low_word = np.uint64(SLOT_BITS), np.uint64(0xFFFFFFFF)
    rows = -(-len(ids) // LANES)
    states = np.full(LANES, LOWEST, np.uint64)
    stream, words, checkpoints = [], 0, []
    for row in range(rows - 1, -1, -1):
        own = ids[row * LANES : (row + 1) * LANES]
        slots, firsts = table.slots[own], table.firsts[own]
        x = states[: len(own)]
        full = x >= slots << np.uint64(63 - SLOT_BITS)
        shed = x[full]
        stream.append((shed & low_word).astype("<u4"))
        words += len(shed)
        x[full] = shed >> np.uint64(32)
        quotient = x // slots
        x[:] = (quotient << bits) + (x - quotient * slots) + firsts
        if row % SEGMENT_ROWS == 0:
            part = ids[row * LANES : (row + SEGMENT_ROWS) * LANES]
            # Words are shed from the last row to the first, so places count from the end of the stream.
            checkpoints.append(struct.pack("<QI", words, zlib.crc32(part.astype("<u4"))) + states.astype("<u8").tobytes())
    header = HEADER.pack(MAGIC, LANES, SEGMENT_ROWS, len(ids), words)
    return b"".join([header, *reversed(checkpoints), *[w.tobytes() for w in reversed(stream)]])


def decode_segments(block: bytes, table: FrequencyTable, wanted: range | None = None) -> Iterator[np.ndarray]:
    """The ids of each wanted segment of a coded block (by default of all).

    Raises ``ValueError`` if the block is no coded block or a segment's checksum fails.
    """
    magic, lanes, segment_rows, n, words = HEADER.unpack_from(block)
    if magic != MAGIC:
        raise ValueError("not a coded block of token ids")
    bits, mask = np.uint64(SLOT_BITS), np.uint64((1 << SLOT_BITS) - 1)
    per_segment = lanes * segment_rows
    segments = -(-n // per_segment)
    checkpoint = 12 + 8 * lanes
    stream = np.frombuffer(block, "<u4", words, HEADER.size + segments * checkpoint)
    for segment in wanted if wanted is not None else range(segments):
        start = HEADER.size + segment * checkpoint
        left, checksum = struct.unpack_from("<QI", block, start)
        states = np.frombuffer(block, "<u8", lanes, start + 12).copy()
        at = words - left
        ids = np.empty(min(per_segment, n - segment * per_segment), "<u4")
        for first in range(0, len(ids), lanes):
            x = states[: len(ids) - first]
            slot = x & mask
            own = table.owners[slot]
            ids[first : first + lanes] = own
            x[:] = table.slots[own] * (x >> bits) + slot - table.firsts[own]
            empty = np.flatnonzero(x < LOWEST)
            x[empty] = (x[empty] << np.uint64(32)) | stream[at : at + len(empty)]
            at += len(empty)
        if zlib.crc32(ids) != checksum:
            raise ValueError(f"segment {segment} of a coded block is damaged")
        yield ids
