"""Batch inference with a neural classifier exported to ONNX, such as a fine-tuned BERT.

The model directory contains ``model.onnx`` and a Hugging Face ``tokenizer.json``. The graph takes
``input_ids`` and, optionally, ``attention_mask`` and ``token_type_ids``. Its first output must have
one logit per class. Executors require the ``onnxruntime`` and ``tokenizers`` packages.
"""

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, sha2

from chartsift.functions.markers import MAX_TOKENS
from chartsift.functions.shipping import register_module_by_value
from chartsift.models.descent import log_softmax
from chartsift.models.scoring import PREDICTION_SCHEMA, Scorer
from chartsift.operators.lookups import salted_join
from chartsift.sources.folders import Folder
from chartsift.sources.frames import collect_bounded
from chartsift.sources.workspace import checkpoint_dataframe

register_module_by_value(__name__)

MODEL_FILE = "model.onnx"
TOKENIZER_FILE = "tokenizer.json"
MAX_MODEL_BYTES = 2 << 30
MAX_TOKENIZER_BYTES = 64 << 20

_TEXTS_PER_TASK = 20_000
_TEXTS_PER_BATCH = 4096
_TEXTS_PER_RUN = 64


class OnnxModel(Scorer):
    """An ONNX model that is broadcast to executors and loaded once per Python worker."""

    def __init__(self, spark: SparkSession, path: str, class_names: Sequence[str]):
        super().__init__(class_names)
        folder = Folder(spark, path)
        model_bytes = folder.read_file(MODEL_FILE, MAX_MODEL_BYTES)
        tokenizer_json = folder.read_file(TOKENIZER_FILE, MAX_TOKENIZER_BYTES).decode()
        broadcast_files = spark.sparkContext.broadcast((model_bytes, tokenizer_json))
        n_classes = len(class_names)
        self._classify = predict_batch_udf(
            lambda: _load_model(*broadcast_files.value, n_classes),
            return_type=PREDICTION_SCHEMA,
            batch_size=_TEXTS_PER_BATCH,
        )

    def predict(self, df: DataFrame, text_col: Column | str) -> DataFrame:
        """Score each distinct text once and join back, since copied-forward notes repeat text.

        Partitions are sized by row count; sizing by bytes alone would make each task take hours.
        """
        text_col = coalesce(text_col, lit(""))
        keyed = checkpoint_dataframe(df.withColumn("digest", sha2(text_col, 256)))
        n_cores = df.sparkSession.sparkContext.defaultParallelism
        predictions = (
            keyed.select("digest", text_col.alias("text"))
            .distinct()
            .repartition(max(n_cores, keyed.count() // _TEXTS_PER_TASK), "text")
            .select("digest", self._classify("text").alias("verdict"))
        )
        scored = salted_join(
            keyed, checkpoint_dataframe(predictions), "digest", "inner"
        )
        return scored.select(*df.columns, "verdict.*")


def is_onnx_model(spark: SparkSession, path: str) -> bool:
    return bool(Folder(spark, path).find(MODEL_FILE))


def unpack_model(files: DataFrame, folder: Folder) -> str:
    """Write model files from ``file_name`` and ``content`` rows to ``folder``; return its path."""
    model_files = files.filter(col("file_name").isin(MODEL_FILE, TOKENIZER_FILE))
    for row in collect_bounded(model_files, "model files", 2):
        folder.write_file(row.file_name, bytes(row.content))
    return folder.path


def _load_model(
    model_bytes: bytes, tokenizer_json: str, n_classes: int
) -> Callable[[np.ndarray], dict]:
    import onnxruntime
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_padding()
    tokenizer.enable_truncation(MAX_TOKENS)
    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads = 1
    session = onnxruntime.InferenceSession(
        model_bytes, options, providers=["CPUExecutionProvider"]
    )

    def compute_logits(token_ids: list[list[int]]) -> np.ndarray:
        # Pass an empty sequence to the model as a single masked token.
        input_ids = np.array([ids or [0] for ids in token_ids], np.int64)
        inputs = {
            "input_ids": input_ids,
            "attention_mask": np.full_like(input_ids, bool(token_ids[0])),
            "token_type_ids": np.zeros_like(input_ids),
        }
        logits = session.run(
            None, {spec.name: inputs[spec.name] for spec in session.get_inputs()}
        )
        if logits[0].shape[1:] != (n_classes,):
            raise ValueError(
                f"expected {n_classes} logits per text, got {logits[0].shape[1:]}"
            )
        return logits[0]

    def classify(texts: np.ndarray) -> dict:
        encoded = [
            encoding.ids for encoding in tokenizer.encode_batch_fast(texts.tolist())
        ]
        lengths = np.array([len(ids) for ids in encoded])
        logits = np.empty((len(texts), n_classes), np.float32)
        # Batch by sequence length to avoid padding overhead and keep each text's score
        # independent of the rest of its batch.
        for length in np.unique(lengths):
            indices = np.flatnonzero(lengths == length)
            for batch_indices in np.split(
                indices, range(_TEXTS_PER_RUN, len(indices), _TEXTS_PER_RUN)
            ):
                logits[batch_indices] = compute_logits(
                    [encoded[i] for i in batch_indices]
                )
        log_probs = log_softmax(logits)
        return {
            "predicted": log_probs.argmax(axis=1),
            "probability": np.exp(log_probs.max(axis=1)),
        }

    return classify
