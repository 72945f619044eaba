"""Words of a batch of texts as numpy arrays over one byte buffer.

A word is a run of bytes other than ASCII white space. Working on positions in a
shared buffer, rather than on Python strings, keeps a task's cost per word to tens
of nanoseconds and its memory to a small multiple of one slice of texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

SLICE_BYTES = 1 << 18
WHITE_SPACE = b"\t\n\v\f\r "
#: Every ASCII byte that is neither a letter nor a digit.
PUNCTUATION_TOO = bytes(c for c in range(128) if not chr(c).isalnum())

_P1, _P2, _P3, _P4, _P5 = (
    np.uint64(p)
    for p in (
        0x9E3779B185EBCA87,
        0xC2B2AE3D27D4EB4F,
        0x165667B19E3779F9,
        0x85EBCA77C2B2AE63,
        0x27D4EB2F165667C5,
    )
)


class Words(NamedTuple):
    """Words of consecutive texts: word i is data[start[i]:end[i]], one space follows it
    unless its text ends there, and text t has words first[t] to first[t + 1]."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray


def text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """(offset, slice) pieces of a string column of about `size` bytes, nulls as empty texts."""
    texts = texts.cast(pa.large_string()).fill_null("")
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(ends, ends[at] + size, "right")) - 1)
        yield at, texts[at:to]
        at = to


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a large_string slice and the offsets of its texts in them."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array, separators: bytes = WHITE_SPACE, lower: bool = True) -> Words:
    """Split a slice from text_slices into words, lower-casing A-Z if asked."""
    raw, offsets = text_bytes(texts)
    table = np.arange(256, dtype=np.uint8)
    if lower:
        table[65:91] += 32
    table[list(separators)] = 32
    data = table[raw]
    inside = data != 32
    before = np.empty_like(inside)
    before[:1] = False
    before[1:] = inside[:-1]
    before[offsets[:-1][offsets[:-1] < len(data)]] = False
    start = np.flatnonzero(inside & ~before)
    after = np.empty_like(inside)
    after[-1:] = False
    after[:-1] = inside[1:]
    last = offsets[1:] - 1
    after[last[last >= 0]] = False
    end = np.flatnonzero(inside & ~after) + 1
    first = np.searchsorted(start, offsets)
    # keep one separator after each word, so that words in a row are a contiguous range
    keep = inside
    keep[end[end < len(data)]] = True
    moved = np.cumsum(keep)
    return Words(data[keep], moved[start] - 1 if len(start) else start, moved[end - 1] if len(end) else end, first)


_EVERY_BIT = np.packbits(np.eye(8, dtype=np.uint8)[::-1], axis=1)[:, 0]
#: For each byte value, its eight bits as the eight bytes of one integer.
BITS_AS_BYTES = ((np.arange(256, dtype=np.uint8)[:, None] & _EVERY_BIT) > 0).astype(np.uint8).view("<u8")[:, 0]


def lane_sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum eight one-byte counters at once: row t adds the bytes of values[first[t]:first[t + 1]].

    Each byte of a value is 0 or 1, so runs of up to 255 values add without carry.
    """
    size = np.diff(first)
    out = np.zeros((len(size), 8), np.int64)
    runs = -(-size // 255)
    run_first = np.cumsum(runs) - runs
    text = np.repeat(np.arange(len(size)), runs)
    cuts = first[:-1][text] + 255 * (np.arange(len(text)) - run_first[text])
    if len(cuts):
        # values outside first[0]:first[-1] would join the last run
        part = np.add.reduceat(values[: first[-1]], cuts).view(np.uint8).reshape(-1, 8)
        full = size > 0
        out[full] = np.add.reduceat(part.astype(np.int64), run_first[full], axis=0)
    return out


def _rotl(x: np.ndarray, r: int) -> np.ndarray:
    return (x << np.uint64(r)) | (x >> np.uint64(64 - r))


def _xxh64_short(data: np.ndarray, at: np.ndarray, size: int, seed: int) -> np.ndarray:
    """XXH64 of data[a:a + size] for every a in `at`; size is below 32."""
    eights = np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=(1,))
    fours = np.ndarray(max(len(data) - 3, 0), "<u4", data, strides=(1,))
    h = np.full(len(at), (seed + int(_P5) + size) % (1 << 64), np.uint64)
    done = 0
    while size - done >= 8:
        h ^= _rotl(eights[at + done] * _P2, 31) * _P1
        h = _rotl(h, 27) * _P1 + _P4
        done += 8
    if size - done >= 4:
        h ^= fours[at + done].astype(np.uint64) * _P1
        h = _rotl(h, 23) * _P2 + _P3
        done += 4
    while done < size:
        h ^= data[at + done].astype(np.uint64) * _P5
        h = _rotl(h, 11) * _P1
        done += 1
    h = (h ^ (h >> np.uint64(33))) * _P2
    h = (h ^ (h >> np.uint64(29))) * _P3
    return h ^ (h >> np.uint64(32))


def hash_ranges(data: np.ndarray, start: np.ndarray, end: np.ndarray, seed: int = 42) -> np.ndarray:
    """Unsigned XXH64 of data[start[i]:end[i]] for every i.

    Ranges of equal length are hashed together; ranges of 32 bytes or more, which are
    few and dear enough to pay for a call each, go to the xxhash library.
    """
    data = np.ascontiguousarray(data)
    size = np.minimum(end - start, 32).astype(np.uint8)
    order = np.argsort(size, kind="stable")
    bounds = np.searchsorted(size[order], np.arange(34))
    out = np.empty(len(start), np.uint64)
    for n in range(32):
        if bounds[n] < bounds[n + 1]:
            which = order[bounds[n] : bounds[n + 1]]
            out[which] = _xxh64_short(data, start[which], n, seed)
    long = order[bounds[32] :]
    view = memoryview(data)
    pairs = zip(start[long].tolist(), end[long].tolist())
    out[long] = np.fromiter((xxhash.xxh64_intdigest(view[a:b], seed) for a, b in pairs), np.uint64, len(long))
    return out
