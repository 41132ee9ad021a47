"""Sentiment scoring tests using a stub ONNX model that sums a fixed logit vector per token."""

import json
import math

import numpy as np
import pytest
from pytest import approx

from factorloom.operators.tone_network import score_pages_with_network
from tests.support import PAGES_SCHEMA, rows

pytest.importorskip("onnxruntime")
tokenizers = pytest.importorskip("tokenizers")

# Per-token logits as (neutral, positive, negative). The large [PAD] logit exposes unmasked padding.
EMBEDDINGS = {
    "[PAD]": (0, 0, 99),
    "[UNK]": (0, 0, 0),
    "up": (0, math.log(2), 0),
    "down": (0, 0, 3),
}


def encode_varint(value):
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + encode_varint(value >> 7)
    )


def field(field_number, value):
    """Encode a protobuf field, so the tests can build ONNX files without extra ONNX tooling."""
    if isinstance(value, int):
        return encode_varint(field_number << 3) + encode_varint(value)
    payload = value.encode() if isinstance(value, str) else value
    return encode_varint(field_number << 3 | 2) + encode_varint(len(payload)) + payload


def build_masked_sum_model():
    int64, double = 7, 11

    def encode_node(op_type, inputs, output, attribute=None):
        io_fields = b"".join(field(1, name) for name in inputs) + field(2, output)
        return field(
            1,
            io_fields + field(4, op_type) + (field(5, attribute) if attribute else b""),
        )

    def encode_value_info(field_number, name, elem_type):
        return field(
            field_number, field(1, name) + field(2, field(1, field(1, elem_type)))
        )

    weights = np.array(list(EMBEDDINGS.values()), dtype=float)
    shape = field(1, len(weights)) + field(1, 3)
    equation = field(1, "equation") + field(4, "btc,bt->bc") + field(20, 3)
    graph = [
        encode_node("Gather", ["weights", "input_ids"], "rows"),
        encode_node(
            "Cast",
            ["attention_mask"],
            "mask",
            field(1, "to") + field(3, double) + field(20, 2),
        ),
        encode_node("Einsum", ["rows", "mask"], "logits", equation),
        field(2, "tone"),
        field(
            5,
            shape
            + field(2, double)
            + field(8, "weights")
            + field(9, weights.tobytes()),
        ),
        *(
            encode_value_info(11, name, int64)
            for name in ("input_ids", "attention_mask", "token_type_ids")
        ),
        encode_value_info(12, "logits", double),
    ]
    return field(1, 7) + field(7, b"".join(graph)) + field(8, field(2, 12))


@pytest.fixture
def network(tmp_path):
    vocabulary = {token: token_id for token_id, token in enumerate(EMBEDDINGS)}
    tokenizer = tokenizers.Tokenizer(tokenizers.models.WordLevel(vocabulary, "[UNK]"))
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    (tmp_path / "model.onnx").write_bytes(build_masked_sum_model())
    labels = {"0": "Neutral", "1": "Positive", "2": "Negative"}
    (tmp_path / "config.json").write_text(json.dumps({"id2label": labels}))
    return tmp_path


@pytest.fixture
def pages(table):
    page_rows = [
        (1, "a", "<p>down"),
        (2, "a", "<p>up"),
        (3, "a", None),
        (4, "empty", ""),
    ]
    return table(PAGES_SCHEMA, [*page_rows, (5, "long", "<p>so far so good down")])


def test_scores_first_window_of_latest_page_per_url(pages, network):
    assert rows(score_pages_with_network(pages, str(network), window=4)) == [
        approx(("a", 2, 1, 0.25, 0.5, 0.25, 0.25)),
        approx(("empty", 4, 0, 1 / 3, 1 / 3, 1 / 3, 0)),
        approx(("long", 5, 4, 1 / 3, 1 / 3, 1 / 3, 0)),
    ]


def test_whole_text_mode_uses_length_weighted_average_of_windows(pages, network):
    scores = score_pages_with_network(pages, str(network), window=4, whole_text=True)
    odds = math.exp(3 / 5)
    assert rows(scores.filter("url = 'long'"), "tokens", "p_negative") == [
        (5, approx(odds / (odds + 2)))
    ]


def test_rejects_model_with_unsupported_labels(pages, network):
    (network / "config.json").write_text(
        json.dumps({"id2label": {"0": "spam", "1": "ham"}})
    )
    with pytest.raises(ValueError, match="spam"):
        score_pages_with_network(pages, str(network))
