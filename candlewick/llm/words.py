"""Hashes of words and of word sequences, computed for a whole text at once."""

from __future__ import annotations

from functools import reduce

import numpy as np

_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_PLACES = np.cumprod(np.full(256, 0xD6E8FEB86659FD93, np.uint64))
# Letters and digits; every byte of a character outside ASCII counts as one.
_IN_WORD = np.zeros(256, bool)
_IN_WORD[[*b"abcdefghijklmnopqrstuvwxyz0123456789", *range(128, 256)]] = True


def scramble(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ hashes >> np.uint64(31)) * _B
    return hashes ^ hashes >> np.uint64(29)


def _letters(text: str | None) -> tuple[np.ndarray, ...]:
    """Where words begin and end in the lower-case bytes, their bytes weighted by place, the places, and
    where each word starts among these."""
    data = np.frombuffer((text or "").lower().encode(), np.uint8)
    inside = _IN_WORD[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    begins, ends = edges[::2], edges[1::2]
    sizes = ends - begins
    at = np.cumsum(sizes) - sizes
    place = np.arange(sizes.sum()) - np.repeat(at, sizes)
    return begins, ends, (data[inside].astype(np.uint64) + np.uint64(1)) * _PLACES[place & 255], place, at


def word_hashes(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A 64-bit hash for each word of the text in lower case, and where it begins and ends in the
    UTF-8 bytes of the lower-case text."""
    begins, ends, weighted, _, at = _letters(text)
    return scramble(np.add.reduceat(weighted, at)) if len(at) else np.empty(0, np.uint64), begins, ends


def term_numbers(text: str | None, beginnings: tuple[int, ...], terms: int) -> np.ndarray:
    """Numbers below ``terms``, hashed from the distinct words of a text and from their first so many
    bytes, in ascending order."""
    _, _, weighted, place, at = _letters(text)
    if not len(at):
        return np.empty(0, np.int64)
    parts = [np.add.reduceat(weighted, at)]
    parts += [np.add.reduceat(np.where(place < n, weighted, np.uint64(0)), at) + np.uint64(n) for n in beginnings]
    return np.unique((scramble(np.concatenate(parts)) % np.uint64(terms)).astype(np.int64))


def gram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each sequence of ``size`` words."""
    count = len(words) - size + 1
    if count < 1:
        return np.empty(0, np.uint64)
    return scramble(reduce(lambda have, i: have * _A + words[i:i + count], range(1, size), words[:count]))
