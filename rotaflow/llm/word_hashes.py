"""64-bit hashes of words and word sequences, computed for a whole text at a time."""

from __future__ import annotations

import numpy as np

_BLOCK = 1 << 16  # bytes hashed at a time, few enough for the cache of a core
_MIX_A, _MIX_B = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_BASE = 0x9E3779B97F4A7C15

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LETTERS = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    factors[:1] = 1
    return np.multiply.accumulate(factors)


_UP = _powers(_BASE, _BLOCK + 1)
_DOWN = _powers(pow(_BASE, -1, 1 << 64), _BLOCK + 1)


def mixed(values: np.ndarray) -> np.ndarray:
    """Every bit of a value spread over all bits of its hash."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_A
    values = (values ^ (values >> np.uint64(27))) * _MIX_B
    return values ^ (values >> np.uint64(31))


def word_spans(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of bytes other than ASCII white space begins and ends."""
    inside = np.concatenate([[False], ~_SPACE[np.frombuffer(text, np.uint8)], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def _block_hashes(block: bytes) -> tuple[np.ndarray, np.ndarray]:
    letters = np.frombuffer(block, np.uint8)
    up, down = _UP, _DOWN
    if len(letters) > _BLOCK:  # a single word longer than a block
        up = _powers(_BASE, len(letters) + 1)
        down = _powers(pow(_BASE, -1, 1 << 64), len(letters) + 1)
    starts, ends = word_spans(block)
    sums = np.zeros(len(letters) + 1, np.uint64)
    np.cumsum(_LETTERS[letters] * up[:len(letters)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64)), starts


def _placed_hashes(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word and where the word begins."""
    if len(text) <= _BLOCK:
        return _block_hashes(text)
    hashes, starts, at = [], [], 0
    while at < len(text):
        end = min(at + _BLOCK, len(text))
        while end < len(text) and not _SPACE[text[end]]:
            end += 1
        found, begins = _block_hashes(text[at:end])
        hashes.append(found)
        starts.append(begins + at)
        at = end
    return np.concatenate(hashes), np.concatenate(starts)


def word_hashes(text: bytes) -> np.ndarray:
    """One hash for each run of bytes other than ASCII white space, in order."""
    return _placed_hashes(text)[0]


def word_hashes_of_all(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """``word_hashes`` of one text after the other, and how many each text has.

    Many short texts take much less time together than one by one.
    """
    hashes, starts = _placed_hashes(b" ".join(texts))
    ends = np.cumsum([len(t) + 1 for t in texts])
    return hashes, np.diff(np.searchsorted(starts, ends), prepend=0)


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """One hash for each run of ``length`` consecutive words."""
    count = len(words) - length + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    hashes, have = words, 1
    while have < length:  # doubles the length, and at last overlaps as far as needed
        step = min(have, length - have)
        hashes = mixed(hashes[:len(hashes) - step] * _MIX_A + hashes[step:])
        have += step
    return hashes
