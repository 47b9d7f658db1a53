"""Fingerprints of texts that tell which paragraphs changed between two versions.

A fingerprint is an invertible Bloom lookup table: each distinct paragraph's digest is added to three
cells. Subtract the table of one version from that of another, and what they share cancels out. Cells
with one digest left give it away; taking it out of its other cells frees more. If the versions differ
in too many paragraphs for the table, larger tables are tried.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, functions as F

CELLS = 24
_GROWTH = 8
_CHECK = np.uint64(0x9E3779B97F4A7C15)
_ENDS = (". ", "! ", "? ", "。", "！", "？")
# Longer paragraphs, in bytes, are cut where the last eight bytes have a certain hash, about every 64 bytes.
LONG = 200

# Rows whose tables are compared at once.
TOGETHER = 500


def _pieces(paragraph: bytes) -> Iterator[bytes]:
    start = 0
    if len(paragraph) > LONG:
        eights = np.ndarray(len(paragraph) - 7, "<u8", paragraph, strides=(1,))
        for end in (np.flatnonzero(eights * np.uint64(0x9E3779B97F4A7C15) < np.uint64(1 << 58)) + 8).tolist():
            yield paragraph[start:end]
            start = end
    if start < len(paragraph):
        yield paragraph[start:]


def paragraph_digests(text: str | None) -> set[int]:
    """64-bit digests of the distinct paragraphs: lines, cut after each sentence, and long sentences cut
    at places that depend only on the text just before, so that an edit leaves the other pieces as they are."""
    text = text or ""
    for end in _ENDS:
        text = text.replace(end, end.rstrip() + "\n")
    return {xxhash.xxh3_64_intdigest(piece) for p in text.encode().split(b"\n") for piece in _pieces(p)}


def _cells_of(row: np.ndarray, digests: np.ndarray, size: int) -> np.ndarray:
    """The three cells of each digest, one in each third of the table of its row."""
    third = np.uint64(size // 3)
    return np.array([(digests >> np.uint64(21 * i) & np.uint64(0x1FFFFF)) % third + np.uint64(i) * third for i in range(3)]).astype(np.int64) + row * size


def _add(cells: np.ndarray, at: np.ndarray, digests: np.ndarray, counts: np.ndarray) -> None:
    for own in at:
        np.add.at(cells[0], own, counts)
        np.bitwise_xor.at(cells[1], own, digests)
        np.bitwise_xor.at(cells[2], own, digests * _CHECK >> np.uint64(32))


def sketch(sets: Sequence[set[int]], size: int = CELLS) -> np.ndarray:
    """Tables of ``size`` cells, one after another, for sets of digests. A column for each cell: the number
    of digests in it, and their digests and checks combined."""
    cells = np.zeros((3, len(sets) * size), np.uint64)
    counts = np.array([len(own) for own in sets], np.int64)
    digests = np.fromiter(chain.from_iterable(sets), np.uint64, int(counts.sum()))
    _add(cells, _cells_of(np.repeat(np.arange(len(sets)), counts), digests, size), digests, np.ones(len(digests), np.uint64))
    return cells


def difference(old: np.ndarray, new: np.ndarray, size: int = CELLS) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """What two series of tables do not share: rows, digests and signs (1: only old, -1: only new), and
    for each row whether it came out whole. It doesn't if there are too many digests for the table."""
    cells = np.array([old[0] - new[0], old[1] ^ new[1], old[2] ^ new[2]])
    counts, found = cells[0].view(np.int64), [(np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.int64))]
    for _ in range(size):
        single = (np.abs(counts) == 1) & (cells[1] * _CHECK >> np.uint64(32) == cells[2])
        here = np.flatnonzero(single)
        if not len(here):
            break
        digests, row = cells[1, here], here // size
        at = _cells_of(row, digests, size)
        # A digest may stand alone in more than one of its cells. It is taken from the first.
        first = (single[at] & (cells[1][at] == digests)).argmax(axis=0)
        own = at[first, np.arange(len(here))] == here
        found.append((row[own], digests[own], counts[here[own]]))
        _add(cells, at[:, own], digests[own], (-found[-1][2]).view(np.uint64))
    whole = ~cells.reshape(3, -1, size).any(axis=(0, 2))
    rows, digests, signs = map(np.concatenate, zip(*found))
    return rows, digests, signs, whole


def changes(old: Sequence[set[int]], new: Sequence[set[int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows, digests and signs as from ``difference``, with larger tables for the rows for which it fails."""
    size, open_rows, found = CELLS, np.arange(len(old)), []
    while len(open_rows):
        rows, digests, signs, whole = difference(*(sketch([sets[i] for i in open_rows], size) for sets in (old, new)), size)
        found.append((open_rows[rows[whole[rows]]], digests[whole[rows]], signs[whole[rows]]))
        size, open_rows = size * _GROWTH, open_rows[~whole]
    return tuple(map(np.concatenate, zip(*found))) if found else (np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.int64))


def as_texts(sets: Sequence[set[int]]) -> list[str]:
    """The fingerprints of sets of digests as text."""
    packed = np.rec.fromarrays(sketch(sets), dtype=[("count", "<i4"), ("digests", "<u8"), ("checks", "<u4")])
    return [base64.b64encode(own.tobytes()).decode() for own in packed.reshape(len(sets), CELLS)]


def changed_paragraphs(old: Column, new: Column) -> Column:
    """The digests of the paragraphs that only the old or only the new text has, recovered from the
    difference of their fingerprints: a struct of two arrays in hexadecimal order, removed and added.
    A null text is empty."""
    def compare(old: pd.Series, new: pd.Series) -> pd.DataFrame:
        found: list[tuple[list[str], list[str]]] = [([], []) for _ in old]
        rows, digests, signs = changes([*map(paragraph_digests, old)], [*map(paragraph_digests, new)])
        for row, digest, sign in zip(rows.tolist(), digests.tolist(), signs.tolist()):
            found[row][sign < 0].append(f"{digest:016x}")
        return pd.DataFrame([(sorted(a), sorted(b)) for a, b in found], columns=["removed", "added"])

    return F.pandas_udf(compare, "removed array<string>, added array<string>")(old, new)


def compare_versions(text: Column, *others: Column) -> Column:
    """Compare the fingerprint of a text with those of other texts of the row.

    Gives a struct: fingerprint (of the whole text) and others, an array with a struct for each other text:
    its fingerprint, and likeness, the share of the distinct paragraphs of the two that both have, 0 to 1.

    A null text is empty. Empty texts have equal fingerprints and likeness 1. How often a paragraph
    repeats, and in which order they stand, makes no difference. Each row is compared alone, so repeated
    rows give repeated results, and an empty table an empty one.
    """
    def compare(texts: pd.Series, *others: pd.Series) -> pd.DataFrame:
        parts = []
        for at in range(0, len(texts), TOGETHER):
            own = [*map(paragraph_digests, texts[at:at + TOGETHER])]
            versions = []
            for other in others:
                its = [*map(paragraph_digests, other[at:at + TOGETHER])]
                rows, _, signs = changes(own, its)
                removed, added = (np.bincount(rows[signs == sign], minlength=len(own)).tolist() for sign in (1, -1))
                versions.append([{"fingerprint": mark, "likeness": (len(a) - less) / (len(a) + more) if a or more else 1.0}
                                 for mark, a, less, more in zip(as_texts(its), own, removed, added)])
            parts += zip(as_texts(own), zip(*versions))
        return pd.DataFrame([(own, [*versions]) for own, versions in parts], columns=["fingerprint", "others"])

    return F.pandas_udf(compare, "fingerprint string, others array<struct<fingerprint string, likeness double>>")(text, *others)
