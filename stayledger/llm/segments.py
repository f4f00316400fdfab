"""Batch tokenization that encodes each distinct text segment once and caches the result.

A segment is a word with its leading whitespace, or the punctuation that follows a word. The result
is exact for tokenizers that pre-tokenize into runs of letters, digits, whitespace and other
characters, as byte-level BPE does, because no token can then cross a segment boundary.
"""

import os
from array import array
from collections.abc import Callable, Iterable
from functools import reduce
from operator import or_
from pathlib import Path

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from stayledger.llm.arrays import (
    to_binary_array,
    counts_to_offsets,
    factorize,
    from_binary_array,
    mix,
    ranges,
)

# Per-worker cache capacity: 2 ** 21 slots of 32 bytes, and 32 MB of token ids.
SLOT_BITS = 21
REMEMBERED_IDS = 1 << 23

_KEY_BYTES = 24

# Non-ASCII Unicode whitespace characters.
_UNICODE_WHITESPACE = [
    chr(code_point) for code_point in range(0x80, 0x3001) if chr(code_point).isspace()
]


def read_tokenizer(name: str, directory: str | None = None) -> str:
    """Read a tokenizer's JSON file from ``directory``, which defaults to ``$TOKENIZER_DIR``.

    The file is only needed on the driver; operators broadcast its content.
    """
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            f"pass the folder that holds {name}, or name it in TOKENIZER_DIR"
        )
    return Path(directory, name).read_text(encoding="utf-8")


class SegmentEncoder:
    """Encodes text columns using a function that maps segments to token ids.

    Segments of up to 23 bytes are stored in a fixed-size, direct-mapped cache, where a new entry
    evicts the one in its hash slot. Slots store the full segment, so collisions cause no false hits.
    """

    def __init__(self, encode_fn: Callable[[list[str]], Iterable[list[int]]]):
        self._encode = encode_fn
        self._forget()

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened uint32 token ids and per-text offsets. Nulls are treated as empty."""
        if len(self._pool) > REMEMBERED_IDS:
            self._forget()
        data, text_offsets = from_binary_array(texts)
        offsets = _segment_offsets(data, text_offsets)
        lengths = np.minimum(np.diff(offsets), _KEY_BYTES)
        keys = _build_cache_keys(data, offsets[:-1], lengths)
        slots = (
            mix(mix(keys[:, 0] + keys[:, 2]) + keys[:, 1]) >> (64 - SLOT_BITS)
        ).view(np.int64)
        entries = self._table.take(slots, axis=0)
        misses = np.flatnonzero(
            reduce(or_, (entries[:, i] != keys[:, i] for i in range(3)))
        )

        segments, codes = factorize(to_binary_array(data, offsets).take(misses))
        entries[misses, :3] = keys[misses]
        entries[misses, 3] = self._learn(segments)[codes]
        cacheable = misses[lengths[misses] < _KEY_BYTES]
        self._table[slots[cacheable]] = entries[cacheable]

        spans = entries[:, 3].view(np.int64)
        starts, counts = spans >> 32, spans & 0xFFFFFFFF
        token_ids = np.frombuffer(self._pool, np.uint32)[ranges(starts, counts)]
        return (
            token_ids,
            counts_to_offsets(counts)[np.searchsorted(offsets, text_offsets)],
        )

    def _learn(self, segments: np.ndarray) -> np.ndarray:
        """Append each segment's token ids to the pool and return its ``start << 32 | count``."""
        offsets = [len(self._pool)]
        for token_ids in self._encode(
            [segment.decode(errors="replace") for segment in segments]
        ):
            self._pool.fromlist(token_ids)
            offsets.append(len(self._pool))
        return np.array(offsets[:-1], np.int64) << 32 | np.diff(offsets)

    def _forget(self) -> None:
        self._table = np.zeros((1 << SLOT_BITS, 4), np.uint64)
        self._pool = array("I")


def _build_cache_keys(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Pack each segment's leading bytes, followed by its length, into three 64-bit integers."""
    windows = sliding_window_view(np.pad(data, (0, _KEY_BYTES)), _KEY_BYTES)
    masks = np.tri(_KEY_BYTES + 1, _KEY_BYTES, -1, np.uint8) * 0xFF
    keys = windows[starts] & masks.take(lengths, axis=0)
    keys[:, -1] = lengths
    return keys.view(np.uint64)


def _segment_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return split offsets: where whitespace starts, and at a comma or period after an ASCII letter."""
    is_space = (data == 0x20) | (data >= 0x09) & (data <= 0x0D)
    lowercased = data[:-1] | 0x20
    is_punct = (data[1:] == ord(",")) | (data[1:] == ord("."))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1] | is_punct & (
        lowercased >= ord("a")
    ) & (lowercased <= ord("z"))
    after_multibyte = np.flatnonzero(is_boundary[2:] & (data[1:] > 0x7F)) + 2
    suffixes = (
        data[after_multibyte - 2].astype(np.int32) << 8 | data[after_multibyte - 1]
    )
    space_suffixes = [
        int.from_bytes(space.encode()[-2:], "big") for space in _UNICODE_WHITESPACE
    ]
    is_boundary[after_multibyte[np.isin(suffixes, space_suffixes)]] = False
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
