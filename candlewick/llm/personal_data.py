"""Personal data in texts: e-mail addresses, IP addresses, payment cards and phone numbers.

Fixed patterns find what is written by the book. A linear-chain conditional random field finds the rest,
for instance phone numbers without a country code. It sees the shapes of words, not the words, so a small
table of made-up examples trains it for all languages.

Words without a digit or an at sign cannot be personal data of these kinds. They part a text into the
sequences that the field labels, many at once.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from importlib import resources

import numpy as np
import pandas as pd
from pyspark.sql import Column, functions as F

KINDS = ("email", "ip", "card", "phone")
# A label for words outside, and for each kind one for its first word and one for the others.
LABELS = ["", *(f"{place}{kind}" for kind in KINDS for place in ("+", "-"))]
STEPS, PENALTY = 300, 0.02

Span = tuple[int, int, int]

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
# A match can only start where its run of digits does; saying so keeps long runs cheap.
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    before, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > before and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        before = domain.end() if domain else at + 1
        if domain:
            yield start, before
        at = text.find("@", before)


def _at_most_255(part: str) -> bool:
    digits = part.lstrip("0")
    return len(digits) < 4 and int(digits or 0) < 256


def _digits(text: str) -> list[int]:
    return [ord(c) - 48 for c in text if "0" <= c <= "9"]


def _is_card(text: str) -> bool:
    digits = _digits(text)[::-1]
    return 16 <= len(digits) <= 19 and (sum(digits[::2]) + sum(d * 2 - 9 * (d > 4) for d in digits[1::2])) % 10 == 0


def patterned(text: str) -> list[Span]:
    """What the fixed patterns find: number of the kind, start and end, in this order."""
    found = [(0, *span) for span in _emails(text)]
    found += [(1, *m.span()) for m in _IP.finditer(text) if all(_at_most_255(part) for part in m.group().split("."))]
    found += [(2, *m.span()) for m in _CARD.finditer(text) if m.end() - m.start() > 15 and _is_card(m.group())]
    found += [(3, *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_digits(m.group())) <= 15]
    return found


# A word with a digit or an at sign, tried only where a word begins.
_WORD = re.compile(r"(?<!\S)[^\s0-9@]*(?:[0-9@]|[(\[]at[)\]])\S*")
# What is left of a word without the punctuation around it.
_CORE = re.compile(r"[\w+(@](?:.*[\w)])?")
# Longer words are no personal data. They end a sequence, as words without digits do.
_LONGEST = 80


def sequences(text: str) -> Iterator[list[tuple[int, int]]]:
    """Start and end of neighbouring words with digits or at signs, without punctuation around them."""
    found: list[tuple[int, int]] = []
    before = 0
    for match in _WORD.finditer(text):
        start, end = match.span()
        if end - start > _LONGEST:
            continue
        if found and not text[before:start].isspace():
            yield found
            found = []
        found.append(_CORE.search(text, start, end).span())
        before = end
    if found:
        yield found


@cache
def _spelled(shape: str) -> tuple[str, ...]:
    """The features of a word whose digits are all 0 and whose letters are all a."""
    digits = shape.count("0")
    outline = re.sub(r"(.)\1+", r"\1", shape)
    features = [f"outline {outline}", f"digits {min(digits, 20)}", f"kinds {''.join(sorted(set(shape)))}", f"starts {shape[:1]}", f"ends {shape[-1:]}", f"at {'@' in shape}"]
    if len(shape) <= 20:
        features.append(f"shape {shape}")
    return tuple(features)


_LETTERS, _DIGITS = re.compile(r"[^\W\d_]"), re.compile(r"\d")


def _shape(word: str) -> str:
    return _DIGITS.sub("0", _LETTERS.sub("a", word))


def features(words: Sequence[str]) -> list[list[str]]:
    """The features of each word of a sequence: its own, and the outlines beside it."""
    own = [_spelled(_shape(word)) for word in words]
    sides = ["edge", *(of[0] for of in own), "edge"]
    return [[*of, f"after {sides[i]}", f"before {sides[i + 2]}"] for i, of in enumerate(own)]


def _sum_exp(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis=axis, keepdims=True)
    return np.log(np.exp(values - top).sum(axis=axis)) + top.squeeze(axis)


@dataclass(frozen=True)
class Field:
    """A trained field: the row of each feature in ``weights``, which has a column for each label, and what
    each label scores after each other and at the start."""

    rows: dict[str, int]
    weights: np.ndarray
    follows: np.ndarray
    starts: np.ndarray

    def scores(self, words: Sequence[str]) -> np.ndarray:
        return np.array([self.weights[[self.rows[f] for f in of if f in self.rows]].sum(axis=0) for of in features(words)])

    def label(self, many: Sequence[Sequence[str]]) -> list[np.ndarray]:
        """The best labels of each sequence of words, by Viterbi's algorithm over all sequences at once."""
        order = sorted(range(len(many)), key=lambda i: -len(many[i]))
        sizes = np.array([len(many[i]) for i in order], np.int64)
        begins = np.cumsum(sizes) - sizes
        scores = np.concatenate([np.zeros((0, len(LABELS))), *(self.scores(many[i]) for i in order if many[i])])
        came, result = np.zeros(scores.shape, np.int8), np.zeros(len(scores), np.int8)
        longest = int(sizes.max(initial=0))
        going = np.searchsorted(-sizes, -np.arange(1, longest + 1), "right")  # sequences that reach so far
        if not longest:
            return [result] * len(many)
        best = self.starts + scores[begins[:going[0]]]
        ended = best.copy()
        for at in range(1, longest):
            here = begins[:going[at]] + at
            ways = best[:going[at], :, None] + self.follows
            came[here] = ways.argmax(axis=1)
            best = ways.max(axis=1) + scores[here]
            ended[:going[at]] = best
        result[begins[:going[0]] + sizes[:going[0]] - 1] = ended.argmax(axis=1)
        for at in range(longest - 1, 0, -1):
            here = begins[:going[at]] + at
            result[here - 1] = came[here, result[here]]
        labels: list[np.ndarray] = [result[:0]] * len(many)
        for i, begin, size in zip(order, begins, sizes):
            labels[i] = result[begin:begin + size]
        return labels


def likelihood(field: Field, rows: list[np.ndarray], labels: list[int]) -> tuple[float, np.ndarray, np.ndarray, np.ndarray]:
    """How likely the labels of a sequence are, as a logarithm, and how that changes with the field's three
    tables (the first by word), by the forward-backward algorithm. ``rows``: the known features of each word."""
    scores = np.array([field.weights[own].sum(axis=0) for own in rows])
    forward, backward = [field.starts + scores[0]], [np.zeros(len(LABELS))]
    for own in scores[1:]:
        forward.append(_sum_exp(forward[-1][:, None] + field.follows, 0) + own)
    for own in scores[:0:-1]:
        backward.append(_sum_exp(field.follows + own + backward[-1], 1))
    backward.reverse()
    total = _sum_exp(forward[-1], 0)
    words = -np.exp(np.array(forward) + np.array(backward) - total)
    words[np.arange(len(labels)), labels] += 1
    follows = np.zeros_like(field.follows)
    value = field.starts[labels[0]] + scores[np.arange(len(labels)), labels].sum() - total
    for i in range(1, len(labels)):
        follows -= np.exp(forward[i - 1][:, None] + field.follows + scores[i] + backward[i] - total)
        follows[labels[i - 1], labels[i]] += 1
        value += field.follows[labels[i - 1], labels[i]]
    return float(value), words, follows, words[0]


_MARK = re.compile(r"<(/?)(\w+)>")


def read_example(line: str) -> tuple[str, list[Span]]:
    """The text of an example, and the spans that are marked in it as ``<kind>...</kind>``."""
    text, spans, end = "", [], 0
    for mark in _MARK.finditer(line):
        text, end = text + line[end:mark.start()], mark.end()
        if mark[1]:
            spans[-1] = (*spans[-1][:2], len(text))
        else:
            spans.append((KINDS.index(mark[2]), len(text), 0))
    return text + line[end:], spans


def train(examples: Iterable[str]) -> Field:
    """Train a field on lines of text in which personal data is marked; see ``read_example``."""
    sequence_words, sequence_labels = [], []
    for text, spans in map(read_example, examples):
        for words in sequences(text):
            labels, before = [], None
            for start, end in words:
                span = next((span for span in spans if span[1] < end and start < span[2]), None)
                labels.append(0 if span is None else 1 + 2 * span[0] + (span is before))
                before = span
            sequence_words.append([text[s:e] for s, e in words])
            sequence_labels.append(labels)
    spelled = [features(words) for words in sequence_words]
    rows = {f: i for i, f in enumerate(dict.fromkeys(f for words in spelled for of in words for f in of))}
    known = [[np.array([rows[f] for f in of]) for of in words] for words in spelled]

    size = len(LABELS)
    tables = [np.zeros((len(rows), size)), np.zeros((size, size)), np.zeros(size)]
    squares = [np.full_like(t, 1e-8) for t in tables]
    for _ in range(STEPS):
        field = Field(rows, *tables)
        slopes = [-PENALTY * t for t in tables]
        for own, labels in zip(known, sequence_labels):
            _, words, follows, starts = likelihood(field, own, labels)
            for at, change in zip(own, words):
                slopes[0][at] += change
            slopes[1] += follows
            slopes[2] += starts
        for table, square, slope in zip(tables, squares, slopes):
            square += slope ** 2
            table += 0.5 * slope / np.sqrt(square)
    return Field(rows, *tables)


def examples() -> list[str]:
    """The examples that come with the package. All personal data in them is made up."""
    return resources.files("candlewick.llm").joinpath("personal_data_examples.txt").read_text("utf-8").splitlines()


def _find(field: Field, texts: Iterable[str | None]) -> Iterator[tuple[list[Span], list[Span]]]:
    """For each text the spans of the patterns, and those that only the field finds."""
    texts = [text or "" for text in texts]
    places = [[*sequences(text)] for text in texts]
    labels = iter(field.label([[text[s:e] for s, e in words] for text, own in zip(texts, places) for words in own]))
    for text, own in zip(texts, places):
        fixed = patterned(text)
        taken = sorted((s, e) for _, s, e in fixed)
        until = np.maximum.accumulate([e for _, e in taken]) if taken else np.empty(0, np.int64)
        begins = [s for s, _ in taken]
        added: list[Span] = []
        for words in own:
            spans: list[Span] = []
            last = 0
            for (start, end), label in zip(words, next(labels).tolist()):
                kind = (label - 1) // 2
                if label and label % 2 == 0 and last and (last - 1) // 2 == kind:
                    spans[-1] = (kind, spans[-1][1], end)
                elif label:
                    spans.append((kind, start, end))
                last = label
            for kind, start, end in spans:
                before = int(np.searchsorted(begins, end))
                if not (before and until[before - 1] > start):
                    added.append((kind, start, end))
        yield fixed, sorted(added)


_SPANS = "array<struct<kind string, start long, end long>>"


def find_personal_data(text: Column, field: Field) -> Column:
    """Find personal data in the whole of each text.

    Gives a struct of two arrays of (kind, start, end), ordered by kind as in KINDS, then start: patterned,
    what the fixed patterns match, and inferred, what only the field finds and no pattern overlaps.
    Places count code points from 0, and the end is exclusive.

    A null or empty text has none. Each row is searched alone, so repeated rows give repeated results, and an
    empty table an empty one.
    """
    def spans(found: list[Span]) -> list[dict]:
        return [{"kind": KINDS[kind], "start": start, "end": end} for kind, start, end in found]

    def search(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([(spans(a), spans(b)) for a, b in _find(field, texts)], columns=["patterned", "inferred"])

    return F.pandas_udf(search, f"patterned {_SPANS}, inferred {_SPANS}")(text)
