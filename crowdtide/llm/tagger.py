"""A CRF span tagger that uses word shapes and preceding words as features.

A word shape maps uppercase letters to ``X``, digits to ``d`` and other letters to ``x``, so ``+1 (555)`` becomes
``+d (ddd)``. Texts contain few distinct shapes, so features are computed once per shape and looked up per word. Each
line is one sequence in a conditional random field (CRF), with BIO labels for each span type.
"""

import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd

from crowdtide.llm.adam import Adam
from crowdtide.llm.crf import marginals, viterbi
from crowdtide.llm.words import (
    DIGITS,
    LOWER,
    LOWERCASE_TABLE,
    UPPER,
    WHITESPACE,
    Words,
    code_point_offsets,
)

# (span type, start, end) in character offsets. The end is exclusive.
Span = tuple[str, int, int]

_NOT_ASCII = bytes(range(128, 256))
_SHAPES = bytes.maketrans(
    UPPER + DIGITS + LOWER + _NOT_ASCII + WHITESPACE,
    b"X" * len(UPPER)
    + b"d" * len(DIGITS)
    + b"x" * len(LOWER)
    + b"u" * len(_NOT_ASCII)
    + b" " * len(WHITESPACE),
)
_PUNCTUATION = bytes(byte for byte in range(128) if byte not in b"Xdx")
_RUNS = re.compile(rb"(.)\1++", re.DOTALL)
_LETTER_RUNS = re.compile(rb"([Xx])\1++")

# Distances at which a cue word such as "password" can precede a word; 0 is the word itself.
_CUE_DISTANCES = (0, 1, 2)

# Minimum number of occurrences for a feature or cue to be learned. Rarer ones would overfit.
_MIN_CUE_COUNT = 4

# A cue is considered predictive if at least this fraction of its occurrences are followed by a span.
_MIN_CUE_RATIO = 0.2


class _Tokens:
    """A tokenized batch of texts, with word shapes and line boundaries."""

    def __init__(self, texts: Sequence[bytes]):
        self.texts = texts
        self.words = Words(texts, LOWERCASE_TABLE)
        word_shapes = self.words.respelled(texts, _SHAPES)
        self.shape_of, unique_hashes = pd.factorize(word_shapes.hashes)
        example_indices = np.zeros(len(unique_hashes), np.intp)
        example_indices[self.shape_of] = np.arange(len(word_shapes))
        byte_ranges = zip(
            word_shapes.starts[example_indices], word_shapes.ends[example_indices]
        )
        self.shapes = [
            _normalize_shape_case(word_shapes.data[start:end])
            for start, end in byte_ranges
        ]

        newline_offsets = np.flatnonzero(
            np.frombuffer(b"\n".join([b"", *texts, b""]), np.uint8) == ord("\n")
        )
        line_bounds = np.unique(np.searchsorted(word_shapes.starts, newline_offsets))
        self.line_starts = line_bounds[:-1]
        self.line_lengths = np.diff(line_bounds)

    def neighbours(self, values: np.ndarray, lag: int, fill_value: int) -> np.ndarray:
        """Return the value ``lag`` positions before each word, or ``fill_value`` if that is outside the word's line."""
        boundaries = (
            self.line_starts if lag > 0 else self.line_starts + self.line_lengths - 1
        )
        for _ in range(abs(lag)):
            values = np.roll(values, np.sign(lag))
            values[boundaries] = fill_value
        return values

    def core(self, word_idx: int) -> tuple[int, int]:
        """Return a word's byte offsets within its text, excluding surrounding punctuation."""
        prefix, core, _ = _split_shape(self.shapes[self.shape_of[word_idx]])
        start = (
            self.words.starts[word_idx]
            - self.words.offsets[self.words.owners[word_idx]]
            + len(prefix)
        )
        return start, start + len(core)


@dataclass
class SpanTagger:
    """A trained CRF. Label 0 means outside any span, and row 0 of ``weights`` is reserved for unknown features."""

    labels: list[tuple[str, bool]]
    features: dict[bytes, int]
    cues: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        texts: Sequence[bytes],
        spans: Sequence[Sequence[Span]],
        steps: int = 60,
        penalty: float = 0.1,
    ) -> "SpanTagger":
        """Train for ``steps`` epochs, maximizing the likelihood of the labeled spans with an L2 ``penalty``."""
        tokens = _Tokens(texts)
        labels, targets = _label_words(tokens, spans)
        counts: Counter[bytes] = Counter()
        for shape, count in zip(tokens.shapes, np.bincount(tokens.shape_of).tolist()):
            counts.update(
                {
                    feature: count
                    for group in _shape_features(shape)
                    for feature in group
                }
            )
        vocabulary = [feature for group in _shape_features(b"") for feature in group]
        vocabulary += sorted(
            feature for feature, count in counts.items() if count >= _MIN_CUE_COUNT
        )
        features = {
            feature: row
            for row, feature in enumerate(dict.fromkeys(vocabulary), start=1)
        }
        cues = _select_cue_words(tokens, targets)

        weights = np.zeros(
            (1 + len(features) + len(_CUE_DISTANCES) * len(cues), len(labels)),
            np.float32,
        )
        tagger = cls(
            labels,
            features,
            cues,
            weights,
            np.zeros((len(labels), len(labels)), np.float32),
        )
        tagger._train(tokens, targets, steps, penalty)
        return tagger

    def tag(self, texts: Sequence[bytes]) -> list[list[Span]]:
        """Return the predicted spans for each text, in order."""
        tokens = _Tokens(texts)
        label_ids = viterbi(
            self._emissions(self._templates(tokens)),
            self.transitions,
            tokens.line_lengths,
        )
        prev_label_ids = tokens.neighbours(label_ids, 1, 0)
        spans_by_text: list[list] = [[] for _ in texts]
        for word_idx in np.flatnonzero(label_ids):
            (span_type, is_start), (start, end) = self.labels[
                label_ids[word_idx]
            ], tokens.core(word_idx)
            spans = spans_by_text[tokens.words.owners[word_idx]]
            if (
                not is_start
                and prev_label_ids[word_idx]
                and self.labels[prev_label_ids[word_idx]][0] == span_type
            ):
                start = spans.pop()[1]
            spans.append((span_type, start, end))
        return [
            _to_character_offsets(text, spans) if spans else spans
            for text, spans in zip(texts, spans_by_text)
        ]

    def _templates(self, tokens: _Tokens) -> list[tuple[np.ndarray, np.ndarray]]:
        """Build feature templates, each pairing a small lookup table of feature rows with every word's index in it."""
        groups = zip(*(_shape_features(shape) for shape in [*tokens.shapes, b""]))
        templates = [
            (
                np.array(
                    [
                        [self.features.get(feature, 0) for feature in entry]
                        for entry in group
                    ]
                ),
                tokens.neighbours(tokens.shape_of, lag, len(tokens.shapes)),
            )
            for group, lag in zip(groups, (0, 1, -1))
        ]
        cue_ids = pd.Index(self.cues).get_indexer(tokens.words.hashes) + 1
        for distance in _CUE_DISTANCES:
            rows = (
                1
                + len(self.features)
                + distance * len(self.cues)
                + np.arange(len(self.cues))
            )
            templates.append(
                (np.append(0, rows)[:, None], tokens.neighbours(cue_ids, distance, 0))
            )
        return templates

    def _emissions(self, templates: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        emissions = np.zeros((len(templates[0][1]), len(self.labels)), np.float32)
        for table, indices in templates:
            emissions += self.weights[table].sum(axis=1).take(indices, axis=0)
        return emissions

    def _train(
        self, tokens: _Tokens, targets: np.ndarray, steps: int, penalty: float
    ) -> None:
        templates = self._templates(tokens)
        non_start_indices = np.setdiff1d(np.arange(len(targets)), tokens.line_starts)
        observed = np.zeros_like(self.transitions)
        np.add.at(
            observed, (targets[non_start_indices - 1], targets[non_start_indices]), 1
        )
        optimizer = Adam([self.weights, self.transitions], rate=0.3)
        for _ in range(steps):
            emissions = self._emissions(templates).astype(float)
            residuals, expected = marginals(
                emissions, self.transitions, tokens.line_lengths
            )
            residuals[np.arange(len(targets)), targets] -= 1
            gradients = np.zeros_like(self.weights)
            for table, indices in templates:
                entry_gradients = np.column_stack(
                    [np.bincount(indices, column, len(table)) for column in residuals.T]
                )
                np.add.at(gradients, table, entry_gradients[:, None])
            gradients[0] = 0
            optimizer.step(
                [
                    gradients + penalty * self.weights,
                    expected - observed + penalty * self.transitions,
                ]
            )


def _normalize_shape_case(shape: bytes) -> bytes:
    """Treat non-ASCII letters as uppercase in all-caps words, which would otherwise look like mixed-case codes."""
    return shape.replace(b"u", b"X" if b"X" in shape and b"x" not in shape else b"x")


def _split_shape(shape: bytes) -> tuple[bytes, bytes, bytes]:
    """Return a shape's leading punctuation, core and trailing punctuation. Numbers keep their sign or bracket."""
    body = shape.rstrip(_PUNCTUATION) or shape
    start = len(body) - len(body.lstrip(_PUNCTUATION) or body)
    if body[start : start + 1] == b"d" and (
        body[:start].endswith(b"+") or shape[start - 1 :].startswith(b"(ddd)")
    ):
        start -= 1
    return body[:start], body[start:], shape[len(body) :]


def _shape_features(shape: bytes) -> tuple[list[bytes], list[bytes], list[bytes]]:
    """Return a shape's features for the current, next and previous word. An empty shape marks a line boundary."""
    prefix, core, suffix = _split_shape(shape)
    short_shape = _RUNS.sub(rb"\1", core)
    alphabet = bytes(sorted(set(core)))
    suffix = _RUNS.sub(rb"\1", suffix)
    digit_shape = _LETTER_RUNS.sub(rb"\1", core)
    current_features = [
        b"bias",
        b"brief " + short_shape,
        b"digits " + digit_shape,
        b"alphabet " + alphabet,
        b"sized %s %d" % (alphabet, len(core).bit_length()),
        b"mixed %d %d" % (core.count(b"d").bit_length(), len(short_shape).bit_length()),
        b"lead " + _RUNS.sub(rb"\1", prefix),
        b"trail " + suffix,
    ]
    # The lengths of adjacent digit groups distinguish a phone number from a card number or two years in a row.
    digit_groups = digit_shape if b"d" in digit_shape else b""
    next_features = [
        b"after " + short_shape,
        b"after digits " + digit_groups,
        b"after mark " + suffix,
    ]
    return (
        current_features,
        next_features,
        [b"before " + short_shape, b"before digits " + digit_groups],
    )


def _select_cue_words(tokens: _Tokens, targets: np.ndarray) -> np.ndarray:
    """Return hashes of the words that get their own weights: words in or before spans, and words that override a cue.

    For example, "Dear" usually precedes a name, so "Valued" is also learned even though it never appears near one.
    """

    def select_frequent(hashes: np.ndarray) -> np.ndarray:
        unique_hashes, counts = np.unique(hashes, return_counts=True)
        return unique_hashes[counts >= _MIN_CUE_COUNT]

    hashes = tokens.words.hashes
    near_span = np.any(
        [tokens.neighbours(targets, -distance, 0) > 0 for distance in _CUE_DISTANCES],
        axis=0,
    )
    cues = select_frequent(hashes[near_span])
    next_span_ratio = (
        pd.Series(tokens.neighbours(targets, -1, 0) > 0)
        .groupby(hashes)
        .transform("mean")
        .to_numpy()
    )
    is_predictive = np.isin(hashes, cues) & (next_span_ratio >= _MIN_CUE_RATIO)
    after_cue = np.any(
        [
            tokens.neighbours(is_predictive, distance, False)
            for distance in _CUE_DISTANCES
        ],
        axis=0,
    )
    return np.union1d(cues, select_frequent(hashes[after_cue]))


def _label_words(
    tokens: _Tokens, spans: Sequence[Sequence[Span]]
) -> tuple[list[tuple[str, bool]], np.ndarray]:
    """Return the distinct labels as ``(span_type, is_start)`` pairs, and the label index of each word."""
    words, outside_label = tokens.words, ("", False)
    tags = [outside_label] * len(words)
    for text_idx, text_spans in enumerate(spans):
        word_slice = slice(words.first[text_idx], words.first[text_idx + 1])
        offsets = (
            np.stack([words.starts[word_slice], words.ends[word_slice]])
            - words.offsets[text_idx]
        )
        starts, ends = code_point_offsets(tokens.texts[text_idx], offsets)
        for span_type, start, end in text_spans:
            for position, word_idx in enumerate(
                np.flatnonzero((starts < end) & (ends > start))
            ):
                tags[word_slice.start + word_idx] = (span_type, position == 0)
    labels = sorted({outside_label, *tags})
    return labels, np.array([labels.index(tag) for tag in tags], np.intp)


def _to_character_offsets(text: bytes, spans: list[Span]) -> list[Span]:
    offsets = code_point_offsets(text, np.array([span[1:] for span in spans])).tolist()
    return [(span[0], start, end) for span, (start, end) in zip(spans, offsets)]
