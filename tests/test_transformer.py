"""Tests for transformer input handling: long-text chunking, text pairs, padding and label order. Uses a fake network."""

import json
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from crowdtide.errors import ModelError
from crowdtide.models.transformer import (
    EntailmentClassifier,
    TransformerClassifier,
    resolve_worker_model_dir,
)
from crowdtide.plans import inputs

onnxruntime = pytest.importorskip("onnxruntime")
tokenizers = pytest.importorskip("tokenizers")

VOCABULARY = {
    token: token_id
    for token_id, token in enumerate(["up", "down", "[UNK]", "[CLS]", "[SEP]"])
}
MAX_TOKENS = 12


class CountingNetwork:
    """Fake ONNX session whose logits count 'up' and 'down' in the first sequence, and their matches in the second."""

    def __init__(self, *args):
        self.names = ["input_ids", "attention_mask", "token_type_ids"]

    def get_inputs(self):
        return [SimpleNamespace(name=name) for name in self.names]

    def run(self, output_names, input_feed):
        ids, mask, type_ids = (input_feed[name] for name in self.names)
        assert ids.shape[1] <= MAX_TOKENS and (ids[:, 0] == VOCABULARY["[CLS]"]).all()
        counts_a, counts_b = (
            np.stack(
                [((ids == n) * mask * (type_ids == segment)).sum(1) for n in (0, 1)], 1
            )
            for segment in (0, 1)
        )
        return [np.column_stack([counts_a, (counts_a * counts_b).sum(axis=1)])]


@pytest.fixture
def folder(tmp_path, monkeypatch):
    monkeypatch.setattr(onnxruntime, "InferenceSession", CountingNetwork)
    tokenizer = tokenizers.Tokenizer(tokenizers.models.WordLevel(VOCABULARY, "[UNK]"))
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    special_tokens = [(token, VOCABULARY[token]) for token in ("[SEP]", "[CLS]")]
    tokenizer.post_processor = tokenizers.processors.BertProcessing(*special_tokens)
    tokenizer.enable_truncation(4)
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    (tmp_path / "config.json").write_text(
        json.dumps({"id2label": {0: "Positive", 1: "Negative", 2: "ENTAILMENT"}})
    )
    return str(tmp_path)


def test_classifier_scores_untruncated_texts_in_requested_label_order(folder):
    score = TransformerClassifier(folder, max_tokens=MAX_TOKENS, batch_size=2)(
        ["negative", "positive"]
    )
    logits = score(pa.array(["up " * 10 + "down " * 5, "", "up and up", "down"]))
    assert logits == pytest.approx(np.array([[5 / 3, 20 / 3], [0, 0], [0, 2], [1, 0]]))


def test_entailment_pairs_every_chunk_with_every_label(folder):
    score = EntailmentClassifier(folder, max_tokens=MAX_TOKENS)(["down", "up"])
    logits = score(pa.array(["up up down", "", "so " * 12 + "down " * 4]))
    assert logits == pytest.approx(np.array([[1, 2], [0, 0], [1, 0]]))


def test_unknown_label_raises_model_error(folder):
    with pytest.raises(ModelError, match="no label 'neutral'"):
        TransformerClassifier(folder)(["neutral"])


def test_only_remote_models_are_distributed_to_executors():
    added_paths = []
    fake_spark = SimpleNamespace(
        sparkContext=SimpleNamespace(
            addFile=lambda path, recursive: added_paths.append(path)
        )
    )
    model_dirs = [
        resolve_worker_model_dir(fake_spark, path)
        for path in ("/models/a", "file:/models/b", "hdfs:///models/c/")
    ]
    assert (model_dirs, added_paths) == (
        ["/models/a", "/models/b", "c"],
        ["hdfs:///models/c/"],
    )


def test_transformer_in_data_dir_is_resolved_by_name(spark, tmp_path):
    for name in ("mine", "sentiment"):
        (tmp_path / "models" / name).mkdir(parents=True)
    assert inputs.signal_scorer(spark, str(tmp_path), "mine") == EntailmentClassifier(
        f"{tmp_path}/models/mine"
    )
    assert inputs.sentiment_scorer(spark, str(tmp_path)) == TransformerClassifier(
        f"{tmp_path}/models/sentiment"
    )
