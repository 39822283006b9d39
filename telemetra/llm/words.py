"""Vectorised word and shingle hashing over Arrow text columns.

Words are the maximal runs of bytes outside ASCII white space (space and 0x09-0x0D). All functions
work on the flat buffer of a whole batch, so no Python string is made for a word.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

MIX_1, MIX_2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
ODD = np.uint64(0x9E3779B97F4A7C15)
LONG_WORD = 64


class Words(NamedTuple):
    """The words of a batch: ``hashes[offsets[i]:offsets[i + 1]]`` are those of text ``i``."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit changes about half of the output bits."""
    x = (x ^ (x >> np.uint64(30))) * MIX_1
    x = (x ^ (x >> np.uint64(27))) * MIX_2
    return x ^ (x >> np.uint64(31))


def flat_text(column: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts one after the other, and where each text starts (nulls are empty)."""
    column = column.fill_null("").cast(pa.large_string())
    _, where, data = column.buffers()
    offsets = np.frombuffer(where, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    first, last = int(offsets[0]), int(offsets[-1])
    flat = np.frombuffer(data, dtype=np.uint8)[first:last] if data is not None and last > first else np.zeros(0, np.uint8)
    return (LOWER[flat] if lower else flat), offsets - first


def slices(batch: pa.RecordBatch, text: str, max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """``batch`` cut into runs of rows with about ``max_bytes`` of text (one longer text stays whole)."""
    sizes = np.cumsum([0, *(x or 0 for x in pc.binary_length(batch.column(text)).to_pylist())])
    at = 0
    while at < batch.num_rows:
        end = max(at + 1, int(np.searchsorted(sizes, sizes[at] + max_bytes, side="right")) - 1)
        yield batch.slice(at, end - at)
        at = end


def split_words(flat: np.ndarray, offsets: np.ndarray, gaps: np.ndarray = SPACE) -> Words:
    """Bounds and 64-bit hashes of all words; ``gaps`` marks the bytes between words, and a text's end also ends its last word."""
    none = np.zeros(0, np.int64)
    if not len(flat):
        return Words(none, none, np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64))
    inside = ~gaps[flat]
    cut = np.zeros(len(flat) + 1, dtype=bool)
    cut[offsets] = True
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1] | cut[1:-1]
    stops[:-1] &= ~inside[1:] | cut[1:-1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return Words(starts, ends, _hash_words(flat, starts, ends), np.searchsorted(starts, offsets))


def _hash_words(flat: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    padded = np.concatenate([flat, np.zeros(8, np.uint8)])
    eights = np.ndarray((len(flat) + 1,), dtype="<u8", buffer=padded, strides=(1,))
    keep = np.array([(1 << (8 * n)) - 1 for n in range(9)], dtype=np.uint64)
    size = ends - starts
    out = mix((eights[starts] & keep[np.minimum(size, 8)]) + size.astype(np.uint64) * ODD)
    more = np.flatnonzero(size > 8)
    done = 8
    while len(more) and done < LONG_WORD:
        part = eights[starts[more] + done] & keep[np.minimum(size[more] - done, 8)]
        out[more] = mix(out[more] * ODD + part)
        done += 8
        more = more[size[more] > done]
    for i in more:
        out[i] = int.from_bytes(hashlib.blake2b(flat[starts[i] : ends[i]].tobytes(), digest_size=8).digest(), "little")
    return out


def shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words, and where each text's runs start.

    A text with fewer words has one run, its whole sequence; one without words has none.
    """
    count = np.diff(words.offsets)
    runs = np.where(count >= width, count - width + 1, np.minimum(count, 1))
    offsets = np.concatenate([[0], np.cumsum(runs)])
    first = np.repeat(words.offsets[:-1] - offsets[:-1], runs) + np.arange(offsets[-1])
    size = np.repeat(np.minimum(count, width), runs)
    out = mix(size.astype(np.uint64) * ODD)
    for j in range(width):
        has = size > j
        if has.all():
            out = mix(out * ODD + words.hashes[first + j])
        else:
            out[has] = mix(out[has] * ODD + words.hashes[first[has] + j])
    return out, offsets
