"""Text scorers: the interface used by scoring jobs, and linear models loaded from a weights table."""

import hashlib
import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass, fields, is_dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from crowdtide.errors import ModelError
from crowdtide.models.weights import BIAS, load_weights

# Maps an Arrow array of texts to a matrix of logits, with one row per text and one column per label.
BatchFunction = Callable[[pa.Array], np.ndarray]

# Any picklable callable that takes the labels, loads its model, and returns the batch function.
Scorer = Callable[[Sequence[str]], BatchFunction]

SIGNAL_MODELS = ("bart", "deberta", "roberta", "distilbert")
SENTIMENT_MODEL = "sentiment"

# Model context length in tokens. Longer input is truncated.
CONTEXT_TOKENS = 512

# Translation table that lowercases ASCII letters, keeps digits, and maps every other byte to a space.
_TOKEN_BYTES = bytes(
    ord(chr(byte).lower()) if bytes([byte]).isalnum() else ord(" ")
    for byte in range(256)
)


@dataclass(frozen=True)
class LinearScorer:
    """A bag-of-words model. A label's logit is its bias plus the weight of every token occurrence.

    Tokens are lowercased runs of ASCII letters and digits. A multi-word candidate label uses the weights of the label
    named by its first word.
    """

    weights: dict[str, dict[str, float]]

    def __call__(self, labels: Sequence[str]) -> BatchFunction:
        label_weights = [
            self.weights.get(label.partition(" ")[0], {}) for label in labels
        ]
        words = sorted(
            {word for weights in label_weights for word in weights} - {BIAS, ""}
        )
        vocabulary = pa.array(words, pa.large_string())
        # Append a zero column for out-of-vocabulary tokens.
        matrix = np.array(
            [
                [weights.get(word, 0.0) for word in words] + [0.0]
                for weights in label_weights
            ]
        )
        bias = np.array([weights.get(BIAS, 0.0) for weights in label_weights])

        def score(texts: pa.Array) -> np.ndarray:
            tokens, text_indices = _tokenize(texts)
            token_ids = pc.index_in(tokens, vocabulary).fill_null(len(words)).to_numpy()
            return bias + np.column_stack(
                [
                    np.bincount(text_indices, row[token_ids], len(texts))
                    for row in matrix
                ]
            )

        return score


@dataclass(frozen=True)
class StrictScorer:
    """A scorer that fails the job if any text fails to score. Use it when the output cannot record per-row errors."""

    scorer: Scorer

    def __call__(self, labels: Sequence[str]) -> BatchFunction:
        return self.scorer(labels)


@dataclass(frozen=True)
class CachedScorer:
    """A scorer whose results are cached under ``folder`` to avoid rescoring the same text across runs."""

    scorer: Scorer
    model: str
    folder: str

    def __call__(self, labels: Sequence[str]) -> BatchFunction:
        return self.scorer(labels)

    def key(self, labels: Sequence[str]) -> str:
        """Return a cache key covering everything a score depends on except the text.

        The key hashes the model name, the ordered labels, and the scorer's ``version`` attribute, falling back to its
        dataclass fields (such as a linear model's weights). A scorer with neither is identified by model name only.
        """

        def serialize(value: object) -> object:
            settings = (
                {f.name: getattr(value, f.name) for f in fields(value)}
                if is_dataclass(value)
                else None
            )
            return getattr(value, "version", settings)

        payload = json.dumps(
            [self.model, list(labels), self.scorer], sort_keys=True, default=serialize
        )
        return hashlib.sha256(payload.encode()).hexdigest()[:32]


def may_fail(scorer: Scorer) -> bool:
    """Return whether a scorer can fail to load on a worker or to score a text. Linear models cannot."""
    return (
        may_fail(scorer.scorer)
        if isinstance(scorer, CachedScorer)
        else not isinstance(scorer, LinearScorer)
    )


def load_scorer(weights: DataFrame, name: str) -> LinearScorer:
    """Load the named linear model from a weights table."""
    return LinearScorer(load_weights(weights, name))


def load_signal_scorer(weights: DataFrame, name: str) -> LinearScorer:
    """Load one of the models that classify posts into trading signals."""
    if name not in SIGNAL_MODELS:
        raise ModelError(
            f"Unknown signal model {name!r}; choose from {', '.join(SIGNAL_MODELS)}."
        )
    return load_scorer(weights, name)


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a batch's flattened tokens and their text indices, truncating each text to the context length."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    normalized_data = pa.py_buffer(data.to_pybytes().translate(_TOKEN_BYTES))
    normalized = pa.Array.from_buffers(
        texts.type, len(texts), [None, offsets, normalized_data], offset=texts.offset
    )
    tokens = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(normalized))
    text_indices = pc.list_parent_indices(tokens).to_numpy()
    in_context = (
        np.arange(len(text_indices)) - tokens.offsets.to_numpy()[text_indices]
        < CONTEXT_TOKENS
    )
    return tokens.flatten().filter(in_context), text_indices[in_context]
