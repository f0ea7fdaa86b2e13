"""Stub transformer models that let tests run without a pretrained model.

The linear models in ``model_weights`` are exported as ONNX graphs with a transformer's interface and directory layout.
The library loads and runs them like any user-supplied model. This exercises tokenization, sequence pairing, padding,
batching and label mapping on every post. It does not measure the quality or cost of a real transformer.
"""

import json
import uuid
from collections.abc import Sequence

import numpy as np
from pyspark.sql import SparkSession
from tokenizers import Regex, Tokenizer, models, normalizers, pre_tokenizers, processors

from crowdtide import lexicon
from crowdtide.models.weights import BIAS, load_weights
from crowdtide.runtime import get_shared_folder
from crowdtide.sources import filesystem
from crowdtide.sources.tables import load_table

_FLOAT, _INT64 = 1, 7
_PAD = "[PAD]"
_UNKNOWN = "[UNK]"
_SEPARATOR = "[SEP]"


def export_sentiment_model(spark: SparkSession, data_dir: str) -> str:
    """Export a sentiment model whose logits are the sum of the token embeddings, and return its directory."""
    # Reverse the library's label order to exercise the label mapping.
    labels = lexicon.SENTIMENT_LABELS[::-1]
    vocabulary, embeddings = _load_embeddings(spark, data_dir, "sentiment", labels)
    nodes = [
        ("CastLike", ["attention_mask", "embeddings"], "mask"),
        *_build_pooling_nodes("embeddings", "mask", "summed"),
        ("Squeeze", ["summed", "one"], "logits"),
    ]
    onnx_model = _serialize_onnx_model(
        nodes, {"embeddings": embeddings}, ["input_ids", "attention_mask"]
    )
    return _export_model(spark, onnx_model, vocabulary, labels)


def export_entailment_model(spark: SparkSession, data_dir: str) -> str:
    """Export an entailment model and return its directory.

    The entailment logit is the premise's logit for the class named in the hypothesis.
    """
    classes = [label.split()[0] for label in lexicon.SIGNAL_CANDIDATES]
    vocabulary, embeddings = _load_embeddings(spark, data_dir, "bart", classes)
    nodes = [
        ("CastLike", ["attention_mask", "embeddings"], "mask"),
        ("CastLike", ["token_type_ids", "embeddings"], "second"),
        ("Sub", ["mask", "second"], "first"),
        *_build_pooling_nodes("embeddings", "first", "premise"),
        *_build_pooling_nodes("names", "second", "hypothesis"),
        ("Mul", ["premise", "hypothesis"], "matched"),
        ("MatMul", ["matched", "head"], "verdict"),
        ("Squeeze", ["verdict", "one"], "logits"),
    ]
    initializers = {
        "embeddings": embeddings,
        "names": np.float32(
            [[word == name for name in classes] for word in vocabulary]
        ),
        "head": np.float32([[-1, 0, 1]] * len(classes)),
    }
    onnx_model = _serialize_onnx_model(
        nodes, initializers, ["input_ids", "attention_mask", "token_type_ids"]
    )
    return _export_model(
        spark, onnx_model, vocabulary, ["CONTRADICTION", "NEUTRAL", "ENTAILMENT"]
    )


def _load_embeddings(
    spark: SparkSession, data_dir: str, model_name: str, labels: Sequence[str]
) -> tuple[list[str], np.ndarray]:
    weights = load_weights(load_table(spark, data_dir, "model_weights"), model_name)
    known_words = {
        BIAS,
        *labels,
        *(word for label_weights in weights.values() for word in label_weights),
    }
    vocabulary = [_PAD, _UNKNOWN, _SEPARATOR, *sorted(known_words)]
    embeddings = np.float32(
        [
            [weights.get(label, {}).get(word, 0) for label in labels]
            for word in vocabulary
        ]
    )
    # Use a nonzero padding embedding so that any unmasked padding changes the scores.
    embeddings[0, 0] = 9
    return vocabulary, embeddings


def _build_pooling_nodes(embedding_table: str, mask: str, output: str) -> list[tuple]:
    return [
        ("Gather", [embedding_table, "input_ids"], f"{output}_tokens"),
        ("Unsqueeze", [mask, "one"], f"{output}_mask"),
        ("MatMul", [f"{output}_mask", f"{output}_tokens"], output),
    ]


def _export_model(
    spark: SparkSession, onnx_model: bytes, vocabulary: list[str], labels: Sequence[str]
) -> str:
    token_to_id = {token: token_id for token_id, token in enumerate(vocabulary)}
    tokenizer = Tokenizer(models.WordLevel(token_to_id, _UNKNOWN))
    alphanumeric_normalizer = normalizers.Replace(Regex("[^A-Za-z0-9 ]+"), " ")
    tokenizer.normalizer = normalizers.Sequence(
        [alphanumeric_normalizer, normalizers.Lowercase()]
    )
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    tokenizer.post_processor = processors.TemplateProcessing(
        single=f"{BIAS} $A {_SEPARATOR}",
        pair=f"{BIAS} $A {_SEPARATOR} $B:1 {_SEPARATOR}:1",
        special_tokens=[(token, token_to_id[token]) for token in (BIAS, _SEPARATOR)],
    )
    model_dir = f"{get_shared_folder(spark)}/stand-in-{uuid.uuid4().hex}"
    filesystem.create_file(spark, f"{model_dir}/model.onnx", onnx_model)
    filesystem.create_text(spark, f"{model_dir}/tokenizer.json", tokenizer.to_str())
    filesystem.create_text(
        spark,
        f"{model_dir}/config.json",
        json.dumps({"id2label": dict(enumerate(labels))}),
    )
    return model_dir


def _serialize_onnx_model(
    nodes: list[tuple], initializers: dict[str, np.ndarray], inputs: list[str]
) -> bytes:
    """Serialize an ONNX model, writing protobuf fields by number because the ``onnx`` package is not installed."""

    def encode_value_info(name: str, elem_type: int) -> bytes:
        return _encode_message(
            (1, name), (2, _encode_message((1, _encode_message((1, elem_type)))))
        )

    def encode_tensor(name: str, array: np.ndarray) -> bytes:
        data_type = _FLOAT if array.dtype == np.float32 else _INT64
        return _encode_message(
            *((1, dim) for dim in array.shape),
            (2, data_type),
            (8, name),
            (9, array.tobytes()),
        )

    graph = _encode_message(
        *(
            (
                1,
                _encode_message(
                    *((1, name) for name in node_inputs), (2, output), (4, op_type)
                ),
            )
            for op_type, node_inputs, output in nodes
        ),
        (2, "stand-in"),
        *(
            (5, encode_tensor(name, array))
            for name, array in {**initializers, "one": np.int64([1])}.items()
        ),
        *((11, encode_value_info(name, _INT64)) for name in inputs),
        (12, encode_value_info("logits", _FLOAT)),
    )
    return _encode_message((1, 8), (7, graph), (8, _encode_message((2, 17))))


def _encode_message(*fields: tuple[int, int | str | bytes]) -> bytes:
    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += _encode_varint(field_number << 3) + _encode_varint(value)
        else:
            payload = value.encode() if isinstance(value, str) else value
            encoded += (
                _encode_varint(field_number << 3 | 2)
                + _encode_varint(len(payload))
                + payload
            )
    return encoded


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )
