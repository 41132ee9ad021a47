"""Score filing tone with a user-supplied pretrained ONNX model."""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.functions.tone import TONES, tone_columns
from factorloom.operators.filings import get_latest_texts
from factorloom.operators.tone import WINDOW_TOKENS
from factorloom.sources import files

_INFERENCE_BATCH_SIZE = 32
_TOKENIZER_BATCH_SIZE = 256


def score_pages_with_network(
    pages: DataFrame,
    model_dir: str,
    window: int = WINDOW_TOKENS,
    whole_text: bool = False,
) -> DataFrame:
    """Score the tone of the latest stored page per URL, using the lexicon scorer's output schema.

    ``model_dir`` must be on shared storage and contain a standard text classifier export:
    ``model.onnx``, ``tokenizer.json``, and a ``config.json`` whose ``id2label`` lists the three
    tones. Texts are truncated to the first ``window`` tokens. With ``whole_text``, every window is
    scored and the logits are averaged, weighted by window length. Each task loads the model once.
    """
    spark = pages.sparkSession
    config = json.loads(files.read_text(spark, f"{model_dir}/config.json"))
    label2id = {
        label.lower(): int(label_id) for label_id, label in config["id2label"].items()
    }
    if set(label2id) != set(TONES):
        raise ValueError(
            f"the network's labels are {sorted(label2id)}, not {sorted(TONES)}"
        )
    model_uri = files.qualify_path(spark, model_dir)

    def classify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classifier = None
        for batch in batches:
            classifier = classifier or _ToneClassifier(model_uri, window)
            for start in range(0, len(batch), _TOKENIZER_BATCH_SIZE):
                chunk = batch.slice(start, _TOKENIZER_BATCH_SIZE)
                token_counts, logits = classifier.classify(
                    chunk["text"].to_pylist(), whole_text
                )
                yield pa.record_batch(
                    [
                        chunk["url"],
                        chunk["fetch_id"],
                        token_counts,
                        *(logits[:, label2id[t]] for t in TONES),
                    ],
                    names=["url", "fetch_id", "tokens", *TONES],
                )

    schema = "url string, fetch_id long, tokens int, " + ", ".join(
        f"{t} double" for t in TONES
    )
    return (
        get_latest_texts(pages.select("url", "fetch_id", "html"))
        .mapInArrow(classify_batches, schema)
        .select(
            "url",
            "fetch_id",
            "tokens",
            *tone_columns({tone: F.col(tone) for tone in TONES}),
        )
    )


class _ToneClassifier:
    """A tokenizer and ONNX inference session, single-threaded to fit a Spark task's one core."""

    def __init__(self, model_uri: str, window: int) -> None:
        import onnxruntime
        import tokenizers

        filesystem, path = pyarrow.fs.FileSystem.from_uri(model_uri)
        with filesystem.open_input_stream(f"{path}/tokenizer.json") as stream:
            self.tokenizer = tokenizers.Tokenizer.from_buffer(stream.read())
        self.pad_id = (self.tokenizer.padding or {}).get("pad_id", 0)
        self.tokenizer.no_padding()
        self.tokenizer.enable_truncation(window)

        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        with filesystem.open_input_stream(f"{path}/model.onnx") as stream:
            self.session = onnxruntime.InferenceSession(stream.read(), options)

    def classify(
        self, texts: list[str], whole_text: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the scored token count and logits per text, or zeros if a text has no tokens."""
        windows = [
            (text_index, token_ids)
            for text_index, first_encoding in enumerate(
                map(self.tokenizer.encode, texts)
            )
            for encoding in [
                first_encoding,
                *(first_encoding.overflowing if whole_text else []),
            ]
            if (token_ids := encoding.ids)
        ]
        # Sort windows by length to minimise padding within each inference batch.
        windows.sort(key=lambda item: len(item[1]))
        token_counts = np.zeros(len(texts), np.int32)
        logits = np.zeros((len(texts), len(TONES)))
        for start in range(0, len(windows), _INFERENCE_BATCH_SIZE):
            text_indices, token_ids = zip(
                *windows[start : start + _INFERENCE_BATCH_SIZE]
            )
            lengths = np.array([len(window) for window in token_ids])
            np.add.at(token_counts, list(text_indices), lengths)
            np.add.at(
                logits,
                list(text_indices),
                self._logits(token_ids, lengths) * lengths[:, None],
            )
        return token_counts, logits / np.maximum(token_counts, 1)[:, None]

    def _logits(
        self, windows: tuple[list[int], ...], lengths: np.ndarray
    ) -> np.ndarray:
        attention_mask = np.arange(lengths.max()) < lengths[:, None]
        input_ids = np.full(attention_mask.shape, self.pad_id, np.int64)
        input_ids[attention_mask] = np.concatenate(windows)
        available_inputs = {
            "input_ids": input_ids,
            "attention_mask": attention_mask.astype(np.int64),
            "token_type_ids": np.zeros_like(input_ids),
        }
        input_feed = {
            node.name: available_inputs[node.name] for node in self.session.get_inputs()
        }
        return self.session.run(None, input_feed)[0]
