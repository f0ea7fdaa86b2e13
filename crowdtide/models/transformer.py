"""Scorers for pretrained transformers exported to ONNX.

A model directory contains ``model.onnx``, ``tokenizer.json`` and a ``config.json`` with ``id2label``. The
``onnxruntime`` and ``tokenizers`` packages are required only on the workers.
"""

import json
import os
from collections.abc import Sequence
from dataclasses import dataclass
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from crowdtide.errors import ModelError
from crowdtide.models.text import CONTEXT_TOKENS, BatchFunction

# Maps each supported model input to the tokenizer encoding attribute that supplies it.
_ENCODING_FIELDS = {
    "input_ids": "ids",
    "attention_mask": "attention_mask",
    "token_type_ids": "type_ids",
}


def resolve_worker_model_dir(spark: SparkSession, model_dir: str) -> str:
    """Return the absolute path or ``SparkFiles`` name that workers use to locate a model directory.

    A local path must be mounted on every worker. An HDFS or object store directory is downloaded once per executor.
    """
    uri = urlparse(model_dir)
    if uri.scheme in ("", "file"):
        return os.path.abspath(uri.path)
    spark.sparkContext.addFile(model_dir, recursive=True)
    return Path(uri.path).name


@dataclass(frozen=True)
class TransformerClassifier:
    """A sequence classifier, such as a sentiment model, whose label set must include the requested labels.

    Texts longer than ``max_tokens`` are split into chunks, whose logits are combined by a length-weighted average.
    """

    folder: str
    max_tokens: int = CONTEXT_TOKENS
    batch_size: int = 32

    def __call__(self, labels: Sequence[str]) -> BatchFunction:
        session = _Session(self.folder, self.max_tokens, self.batch_size)
        label_ids = [session.column_of(label) for label in labels]
        return lambda texts: session.logits(texts.to_pylist(), [None])[:, 0, label_ids]


@dataclass(frozen=True)
class EntailmentClassifier:
    """Zero-shot classification with an entailment model (Yin, Hay and Roth, 2019).

    A label's logit measures how strongly the text entails the ``hypothesis`` for that label.
    """

    folder: str
    hypothesis: str = "This example is {}."
    max_tokens: int = CONTEXT_TOKENS
    batch_size: int = 32

    def __call__(self, labels: Sequence[str]) -> BatchFunction:
        session = _Session(self.folder, self.max_tokens, self.batch_size)
        entailment_id = session.column_of("entailment")
        hypotheses = [self.hypothesis.format(label) for label in labels]

        def score(texts: pa.Array) -> np.ndarray:
            return session.logits(texts.to_pylist(), hypotheses)[:, :, entailment_id]

        return score


class _Session:
    """An ONNX inference session and its tokenizer."""

    def __init__(self, folder: str, max_tokens: int, batch_size: int):
        try:
            import onnxruntime
            import tokenizers
        except ImportError as error:
            raise ModelError(
                "Transformers need the packages onnxruntime and tokenizers on every worker."
            ) from error

        # Avoid oversubscription: Spark already runs one task per core and sets each task's thread limit.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = int(os.environ.get("OMP_NUM_THREADS", "1"))
        available = onnxruntime.get_available_providers()
        providers = [
            name
            for name in ("CUDAExecutionProvider", "CPUExecutionProvider")
            if name in available
        ]

        folder = folder if os.path.isabs(folder) else SparkFiles.get(folder)
        self._config = json.loads(Path(folder, "config.json").read_text())
        self._model = onnxruntime.InferenceSession(
            Path(folder, "model.onnx"), options, providers
        )
        self._inputs = [model_input.name for model_input in self._model.get_inputs()]
        self._tokenizer = tokenizers.Tokenizer.from_file(
            str(Path(folder, "tokenizer.json"))
        )
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._max_tokens = max_tokens
        self._batch_size = batch_size

    def column_of(self, label: str) -> int:
        """Return a label's column index in the model's logits."""
        label2id = {
            name.lower(): int(label_id)
            for label_id, name in self._config["id2label"].items()
        }
        if label not in label2id:
            raise ModelError(
                f"The model has no label {label!r}, only {', '.join(label2id)}."
            )
        return label2id[label]

    def logits(self, texts: list[str], text_pairs: Sequence[str | None]) -> np.ndarray:
        """Return chunk-pooled logits of shape (texts, text_pairs, labels). A ``None`` pair scores the text alone."""
        tokenizer = self._tokenizer
        pairs = [
            None if text is None else tokenizer.encode(text, add_special_tokens=False)
            for text in text_pairs
        ]
        reserved_tokens = max(
            len(pair or ()) + tokenizer.num_special_tokens_to_add(bool(pair))
            for pair in pairs
        )
        inputs, output_indices, chunk_weights = [], [], []
        for text_idx, encoding in enumerate(
            tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ):
            num_tokens = len(encoding)
            for chunk in self._pieces(encoding, self._max_tokens - reserved_tokens):
                for pair_idx, pair in enumerate(pairs):
                    inputs.append(tokenizer.post_process(chunk, pair))
                    output_indices.append(text_idx * len(pairs) + pair_idx)
                    chunk_weights.append(len(chunk) / num_tokens if num_tokens else 1.0)
        pooled = np.zeros((len(texts) * len(pairs), len(self._config["id2label"])))
        np.add.at(
            pooled, output_indices, self._run(inputs) * np.array(chunk_weights)[:, None]
        )
        return pooled.reshape(len(texts), len(pairs), -1)

    @staticmethod
    def _pieces(encoding, chunk_size: int) -> list:
        encoding.truncate(chunk_size)
        return [encoding, *encoding.overflowing]

    def _run(self, encodings: list) -> np.ndarray:
        """Run inference in length-sorted batches to minimize padding."""
        lengths = np.array([len(encoding) for encoding in encodings])
        order = np.argsort(lengths, kind="stable")
        logits = np.empty((len(encodings), len(self._config["id2label"])))
        for start in range(0, len(order), self._batch_size):
            indices = order[start : start + self._batch_size]
            mask = np.arange(max(lengths[indices].max(), 1)) < lengths[indices, None]
            feed = {}
            for name in self._inputs:
                pad_value = (
                    (self._config.get("pad_token_id") or 0)
                    if name == "input_ids"
                    else 0
                )
                feed[name] = np.full(mask.shape, pad_value, np.int64)
                feed[name][mask] = [
                    value
                    for i in indices
                    for value in getattr(encodings[i], _ENCODING_FIELDS[name])
                ]
            logits[indices] = self._model.run(None, feed)[0]
        return logits
