"""Quality classifier: a factorisation machine over hashed words, structural statistics and metadata.

Pairwise terms capture feature interactions: many capitals are harmless in a headline but not in a long text.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from crowdtide.llm.factorization import FactorizationMachine, SparseRows
from crowdtide.llm.frames import (
    sample_labelled_documents,
    list_array,
    with_text_columns,
)
from crowdtide.llm.quality_rules import count_duplicate_lines
from crowdtide.llm.words import (
    DIGITS,
    LOWERCASE_TABLE,
    UPPER,
    WHITESPACE,
    Words,
    lengths_to_offsets,
    segment_sums,
)

# Character classes whose relative frequencies are used as features.
_CHARACTER_KINDS = (
    UPPER,
    DIGITS,
    WHITESPACE,
    b".,",
    b"!?",
    bytes(set(string.punctuation.encode()) - set(b".,!?")),
)
_KIND_OF_BYTE = np.array(
    [[byte in char_class for char_class in _CHARACTER_KINDS] for byte in range(256)],
    float,
)
_N_STATISTICS = len(_CHARACTER_KINDS) + 6

# Standardised statistics are clipped to this many standard deviations because the model is quadratic in them.
_MAX_DEVIATIONS = 4

_METADATA_BUCKETS = 1 << 12


@dataclass(frozen=True)
class FeatureSpace:
    """Layout of a document's sparse feature vector: word buckets, then statistics, then metadata buckets."""

    word_bits: int
    metadata: tuple[str, ...]
    means: np.ndarray
    deviations: np.ndarray

    @property
    def size(self) -> int:
        """The number of features."""
        return (1 << self.word_bits) + _N_STATISTICS + _METADATA_BUCKETS

    def rows(
        self, word_features: SparseRows, statistics: np.ndarray, metadata: np.ndarray
    ) -> SparseRows:
        """Concatenate word features, standardised statistics and metadata features into sparse rows."""
        scaled = np.clip(
            (statistics - self.means) / self.deviations,
            -_MAX_DEVIATIONS,
            _MAX_DEVIATIONS,
        )
        indices = np.hstack(
            [
                np.broadcast_to(np.arange(_N_STATISTICS), scaled.shape),
                _N_STATISTICS + metadata,
            ]
        )
        return word_features.extend(
            (1 << self.word_bits) + indices,
            np.hstack([scaled, np.ones(metadata.shape)]),
        )


@dataclass(frozen=True)
class QualityModel:
    """A trained classifier and its feature space."""

    space: FeatureSpace
    machine: FactorizationMachine


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label_col: str = "quality",
    metadata: Sequence[str] = (),
    max_examples: int = 10_000,
    word_bits: int = 18,
    rank: int = 8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> QualityModel:
    """Train a binary classifier on the documents labelled 0 or 1 in ``labels``.

    At most ``max_examples`` labelled documents are sampled by id hash. Features are extracted on the executors and the
    model is fitted on the driver. ``metadata`` lists additional feature columns of ``docs``: numeric columns are binned
    by order of magnitude, other columns are categorical, and null is a separate category.

    Null labels and labels with no matching document are ignored. Duplicate ids count once, with their highest label.
    With no training examples, the model always scores 0.5.
    """
    valid_labels = labels.select(
        id_col, F.col(label_col).cast("int").alias("_label")
    ).filter(F.col("_label").isin(0, 1))
    inputs = docs.select(
        id_col, text_col, _metadata_buckets(docs, metadata).alias("_metadata")
    )

    def extract_features(texts: list[bytes]) -> list:
        words, statistics = _extract_text_features(texts, word_bits)
        return [
            list_array(words.features, words.edges),
            list_array(words.values, words.edges),
            list_array(statistics),
        ]

    schema = "_words array<int>, _values array<float>, _statistics array<double>"
    features = with_text_columns(
        sample_labelled_documents(inputs, valid_labels, max_examples, id_col),
        text_col,
        schema,
        extract_features,
    )
    table = features.drop(text_col).toArrow().sort_by(id_col)
    arrays = {
        name: table[name].combine_chunks()
        for name in ("_words", "_values", "_statistics", "_metadata")
    }
    offsets = lengths_to_offsets(arrays["_words"].value_lengths())
    words = SparseRows(
        offsets,
        arrays["_words"].flatten().to_numpy(),
        arrays["_values"].flatten().to_numpy(),
    )
    statistics = _matrix(arrays["_statistics"], _N_STATISTICS)
    baseline = statistics if len(table) else np.zeros((1, _N_STATISTICS))

    space = FeatureSpace(
        word_bits,
        tuple(metadata),
        baseline.mean(axis=0),
        np.maximum(baseline.std(axis=0), 0.05),
    )
    rows = space.rows(words, statistics, _matrix(arrays["_metadata"], len(metadata)))
    return QualityModel(
        space,
        FactorizationMachine.fit(
            rows, table["_label"].to_numpy(), space.size, rank=rank
        ),
    )


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    *,
    text_col: str = "text",
    score_col: str = "score",
) -> DataFrame:
    """Add the probability of label 1 for each full text. Null text is scored as empty; equal rows get equal scores."""
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: list[bytes], metadata: pa.Array) -> list:
        space = broadcast_model.value.space
        rows = space.rows(
            *_extract_text_features(texts, space.word_bits),
            _matrix(metadata, len(space.metadata)),
        )
        return [broadcast_model.value.machine.probabilities(rows)]

    buckets = _metadata_buckets(docs, model.space.metadata)
    return with_text_columns(
        docs, text_col, f"`{score_col}` double", score_batch, buckets
    )


def _extract_text_features(
    texts: Sequence[bytes], word_bits: int
) -> tuple[SparseRows, np.ndarray]:
    """Return an L2-normalised bag-of-words vector and structural statistics for each text."""
    words = Words(texts, LOWERCASE_TABLE)
    offsets, buckets, counts = words.bag(word_bits)
    n_words = np.maximum(words.counts, 1)
    freqs = counts / np.repeat(n_words, np.diff(offsets))

    histogram = np.array(
        [np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in texts]
    )
    n_bytes = np.maximum(histogram.sum(axis=1), 1)
    n_lines = histogram[:, ord("\n")] + 1
    statistics = [
        *np.sqrt(histogram @ _KIND_OF_BYTE / n_bytes[:, None]).T,
        np.log(n_words),
        np.log(n_bytes / n_words),
        np.log(n_words / n_lines),
        np.diff(offsets) / n_words,
        np.sqrt(segment_sums(counts * (counts - 1), offsets)) / n_words,
        np.array([count_duplicate_lines(text) for text in texts]) / n_lines,
    ]
    return SparseRows(
        offsets, buckets.astype(np.int32), np.sqrt(freqs, dtype=np.float32)
    ), np.column_stack(statistics)


def _metadata_buckets(docs: DataFrame, columns: Sequence[str]) -> Column:
    def to_category(name: str) -> Column:
        if not isinstance(docs.schema[name].dataType, NumericType):
            return F.col(name).cast("string")
        value = F.col(name).cast("double")
        return F.signum(value) * F.floor(F.log2(1 + F.abs(value)))

    buckets = [
        F.pmod(F.xxhash64(F.lit(name), to_category(name)), _METADATA_BUCKETS)
        for name in columns
    ]
    return F.array(*buckets).cast("array<int>")


def _matrix(lists: pa.Array, width: int) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), width)
