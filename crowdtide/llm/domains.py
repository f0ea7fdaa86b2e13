"""Soft classification of documents into domains, such as languages or topics, using naive Bayes on hashed words."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdtide.errors import ModelError
from crowdtide.llm.frames import (
    sample_labelled_documents,
    list_array,
    iter_text_chunks,
    to_utf8_bytes,
    with_text_columns,
)
from crowdtide.llm.words import ALPHANUMERIC_TABLE, Words, segment_sums

# Limits the model size: it stores one value per domain and word bucket, and is broadcast to every executor.
MAX_DOMAINS = 128
_WORD_BITS = 16

# Fallback domain for a model trained without any labelled examples.
UNLABELLED = "unlabelled"


@dataclass(frozen=True)
class DomainModel:
    """Naive Bayes model holding the sorted domains, their log priors and their log likelihoods per word bucket."""

    domains: list[str]
    priors: np.ndarray
    likelihoods: np.ndarray

    def posteriors(self, words: Words) -> np.ndarray:
        """Return the posterior probability of each domain for each text.

        Words violate the naive Bayes independence assumption, so the log likelihood of n words is divided by sqrt(n).
        """
        log_likelihoods = segment_sums(
            self.likelihoods.take(_buckets(words), axis=0), words.first
        )
        logits = (
            self.priors
            + log_likelihoods / np.sqrt(np.maximum(words.counts, 1))[:, None]
        )
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def train_domain_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label_col: str = "domain",
    max_examples: int = 20_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DomainModel:
    """Train a domain classifier on at most ``max_examples`` labelled documents, sampled by hash.

    Null labels and labels with no matching document are ignored, and examples are deduplicated by id. With no examples,
    the model has the single domain ``UNLABELLED``. Raises ``ModelError`` for more than ``MAX_DOMAINS`` domains.
    """
    valid_labels = labels.select(
        id_col, F.col(label_col).cast("string").alias("_domain")
    ).dropna()
    domains = sorted(
        row[0]
        for row in valid_labels.select("_domain").distinct().take(MAX_DOMAINS + 1)
    )
    if len(domains) > MAX_DOMAINS:
        raise ModelError(f"{label_col} has more than {MAX_DOMAINS} values.")
    shape = len(domains), 1 + (1 << _WORD_BITS)

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Count a partition's words by domain and bucket. The extra last bucket holds the document count."""
        counts = np.zeros(shape, np.int64)
        for batch in batches:
            for rows, texts in iter_text_chunks(batch["text"]):
                words = Words(texts, ALPHANUMERIC_TABLE)
                domain_ids = _domain_indices(batch["_domain"][rows], domains)
                np.add.at(
                    counts.reshape(-1),
                    domain_ids[words.owners] * shape[1] + _buckets(words),
                    1,
                )
                np.add.at(counts[:, -1], domain_ids, 1)
        cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": cells, "count": counts.reshape(-1)[cells]})

    sample = sample_labelled_documents(
        docs.select(id_col, to_utf8_bytes(text_col).alias("text")),
        valid_labels,
        max_examples,
        id_col,
    )
    totals = (
        sample.mapInArrow(count_words, "cell long, count long")
        .groupBy("cell")
        .agg(F.sum("count"))
        .toArrow()
    )
    counts = np.zeros(shape)
    counts.reshape(-1)[totals[0].to_numpy()] = totals[1].to_numpy()
    observed_ids = np.flatnonzero(counts[:, -1])
    if not len(observed_ids):
        return DomainModel(
            [UNLABELLED], np.zeros(1), np.zeros((1 << _WORD_BITS, 1), np.float32)
        )

    # Smooth towards the pooled frequencies and normalise by them, so unseen words have a log likelihood ratio of zero.
    doc_counts = counts[observed_ids, -1]
    word_counts = counts[observed_ids, :-1]
    frequencies = word_counts / np.maximum(word_counts.sum(axis=1, keepdims=True), 1)
    pooled = frequencies.mean(axis=0)
    epsilon = 1 / max(word_counts.sum(), 1)
    likelihoods = np.log(
        (frequencies + 0.01 * pooled + epsilon) / (pooled + epsilon)
    ).T.astype(np.float32, order="C")
    return DomainModel(
        [domains[i] for i in observed_ids], np.log(doc_counts), likelihoods
    )


def with_domain_posteriors(
    docs: DataFrame, model: DomainModel, *, text_col: str = "text"
) -> DataFrame:
    """Add the columns ``n_words`` and ``posteriors`` (over ``model.domains``). Texts with no words get the priors."""
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_chunk(texts: list[bytes]) -> list:
        words = Words(texts, ALPHANUMERIC_TABLE)
        return [words.counts, list_array(broadcast_model.value.posteriors(words))]

    return with_text_columns(
        docs, text_col, "n_words long, posteriors array<double>", score_chunk
    )


def _buckets(words: Words) -> np.ndarray:
    return (words.hashes >> np.uint64(64 - _WORD_BITS)).view(np.int64)


def _domain_indices(names: pa.Array, domains: Sequence[str]) -> np.ndarray:
    return np.array([domains.index(name) for name in names.to_pylist()])
