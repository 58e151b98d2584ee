"""Words of whole Arrow text columns as numpy arrays: positions, hashes and word windows.

A word is a maximal run of bytes other than the six ASCII white-space bytes.
Texts are handled in blocks of a few megabytes, so memory follows the block
(or one text, where a single text is longer), never the partition.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2 << 20
WHITE_SPACE = b" \t\n\x0b\x0c\r"
_LONG_WORD = 1024
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Block(NamedTuple):
    """Consecutive texts: rows [first, first + n), their bytes back to back, and n + 1 offsets."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Byte positions of every word of a block; ``bounds[d]:bounds[d + 1]`` are text d's words."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """The texts of a string column in blocks of about ``limit`` bytes; null counts as empty."""
    if len(column) == 0:
        return
    values = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(values.buffers()[1], np.int64)[values.offset:values.offset + len(values) + 1]
    buffer = values.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None and buffer.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(values):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield Block(first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """A copy with A-Z lower-cased and every other byte unchanged."""
    return np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)


def words(block: Block) -> Words:
    """Positions of the words of every text of the block."""
    inside = np.ones(len(block.data) + 1, bool)
    inside[-1] = False
    for byte in WHITE_SPACE:
        inside[:-1] &= block.data != byte
    first = np.zeros(len(inside), bool)
    first[block.offsets] = True  # a word never continues into the next text
    after_gap = np.append(True, ~inside[:-1])
    starts = np.flatnonzero(inside & (first | after_gap))
    ends = np.flatnonzero(inside[:-1] & (first[1:] | ~inside[1:])) + 1
    return Words(starts, ends, np.searchsorted(starts, block.offsets))


def runs(inside: np.ndarray, offsets: np.ndarray) -> Words:
    """Positions of the runs of marked bytes of every text; none continues into the next text."""
    before, after = np.append(False, inside[:-1])[:len(inside)], np.append(inside[1:], False)[:len(inside)]
    inner = offsets[:-1][np.diff(offsets) > 0]
    before[inner] = False
    after[inner[1:] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    return Words(starts, np.flatnonzero(inside & ~after) + 1, np.searchsorted(starts, offsets))


def hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each slice ``data[start:end]``, eight bytes at a time over all slices."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eights = np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))
    left = ends - starts
    out = left.astype(np.uint64) * _MULTIPLIER
    at = np.flatnonzero((left > 0) & (left <= _LONG_WORD))
    step = 0
    while len(at):
        rest = left[at] - step
        chunk = eights[starts[at] + step]
        short = rest < 8
        if short.any():
            cut = (64 - 8 * rest[short]).astype(np.uint64)
            chunk[short] = (chunk[short] << cut) >> cut
        mixed = (out[at] ^ chunk) * _MULTIPLIER
        out[at] = mixed ^ (mixed >> np.uint64(32))
        step += 8
        at = at[rest > 8]
    for i in np.flatnonzero(left > _LONG_WORD):
        out[i] = int.from_bytes(blake2b(data[starts[i]:ends[i]].tobytes(), digest_size=8).digest(), "little")
    return out


def windows(values: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` consecutive values (order matters); empty if there are fewer."""
    n = len(values) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for i in range(width):
        out = (out ^ values[i:i + n]) * _MULTIPLIER
        out ^= out >> np.uint64(29)
    return out


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values."""
    out, covered = values, 1
    while covered < width:
        step = min(covered, width - covered)
        out = np.minimum(out[:-step], out[step:]) if len(out) > step else out[:0]
        covered += step
    return out


def ragged(begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The concatenated ranges ``begin .. begin + size``."""
    total = int(sizes.sum())
    if total == 0:
        return np.zeros(0, np.int64)
    shift = begins - np.concatenate([[0], np.cumsum(sizes)[:-1]])
    return np.repeat(shift, sizes) + np.arange(total)


def lines(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every line of a block without its outer white space, and n + 1 bounds per text.

    Lines end at a newline byte; an empty text has one empty line.
    """
    breaks = np.flatnonzero(block.data == 10)
    inner = np.searchsorted(breaks, block.offsets)
    ends = np.sort(np.concatenate([breaks, block.offsets[1:]]), kind="stable")
    bounds = inner + np.arange(len(block.offsets))
    starts = np.empty_like(ends)
    starts[1:] = ends[:-1] + 1
    starts[bounds[:-1]] = block.offsets[:-1]
    w = words(block)
    first = np.searchsorted(w.starts, starts)
    last = np.searchsorted(w.starts, ends)
    full = last > first
    starts[full], ends[full] = w.starts[first[full]], w.ends[last[full] - 1]
    ends[~full] = starts[~full]
    return starts, ends, bounds


def slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, kind: pa.DataType) -> pa.Array:
    """An Arrow column of the slices ``data[start:end]``."""
    sizes = ends - starts
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    taken = data[ragged(starts, sizes)]
    return pa.Array.from_buffers(kind, len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(taken)])
