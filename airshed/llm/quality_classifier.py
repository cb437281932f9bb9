"""Score document quality with a byte-level convolutional network trained on labelled documents."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from airshed.llm.batches import text_bytes, with_batch_columns
from airshed.llm.convnet import CHUNK_BYTES, Network, chunks_of, train_network
from airshed.llm.examples import sample_per_label
from airshed.settings import SEED
from airshed.sources.files import HadoopDirectory

_MODEL_FILE = "quality_model.json"


@dataclass(frozen=True)
class QualityTrainingConfig:
    """Sampling limits and hyperparameters for training the quality classifier.

    Training uses at most ``per_label`` documents per label. Long documents are reduced to ``chunks_per_example``
    chunks, evenly spaced from first to last, which bounds the sample size (8 MiB by default). Scoring always uses
    every chunk.
    """

    per_label: int = 2_000
    chunks_per_example: int = 8
    steps: int = 400
    batch_size: int = 32
    learning_rate: float = 0.02
    seed: int = SEED


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    config: QualityTrainingConfig = QualityTrainingConfig(),
) -> Network:
    """Train a classifier to predict ``labels`` (``doc_id`` and a ``label`` of 0 or 1) from the ``text`` of ``docs``.

    Other label values, null ids and labels without a matching document are ignored. Duplicate labels count once, and
    a document with both labels is an example of each class. The classes are weighted equally, however imbalanced they
    are. With no examples, the model scores every text 0.5. Training is deterministic.
    """

    def sample_chunks(texts: pa.Array) -> dict:
        sampled_chunks = []
        for chunks in map(chunks_of, texts.to_pylist()):
            indices = np.linspace(
                0, len(chunks) - 1, min(len(chunks), config.chunks_per_example)
            )
            sampled_chunks.append(chunks[indices.round().astype(int)].tobytes())
        return {"chunks": sampled_chunks}

    sampled_labels = sample_per_label(
        labels.filter(col("label").isin(0, 1)), config.per_label, config.seed
    )
    sampled_docs = docs.select("doc_id", "text").join(sampled_labels, "doc_id")
    examples = (
        with_batch_columns(sampled_docs, text_bytes(), sample_chunks, "chunks binary")
        .groupBy("label", "draw")
        .agg(F.min("chunks").alias("chunks"))
        .toArrow()
        .sort_by([("label", "ascending"), ("draw", "ascending")])
    )
    texts = [
        np.frombuffer(chunks, np.uint8).reshape(-1, CHUNK_BYTES)
        for chunks in examples["chunks"].to_pylist()
    ]
    targets = examples["label"].to_numpy()
    return train_network(
        texts,
        targets,
        config.steps,
        config.batch_size,
        config.learning_rate,
        config.seed,
    )


def score_quality(docs: DataFrame, network: Network) -> DataFrame:
    """Add ``score`` (the probability of label 1) and ``predicted`` (1 if the score is at least 0.5, else 0).

    The score depends only on the full ``text``. Null text is scored as an empty string. No shuffle is required.
    """

    def score_batch(texts: pa.Array) -> dict:
        return {
            "score": network.probabilities(
                [chunks_of(text) for text in texts.to_pylist()]
            ).round(9)
        }

    scored = with_batch_columns(docs, text_bytes(), score_batch, "score double")
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def save_quality_model(spark: SparkSession, network: Network, model_dir: str) -> None:
    """Save a model to ``model_dir``, which must not already contain one."""
    parameters = {
        name: [array.tolist(), array.dtype.name]
        for name, array in network._asdict().items()
    }
    HadoopDirectory(spark, model_dir).create_json(_MODEL_FILE, parameters)


def load_quality_model(spark: SparkSession, model_dir: str) -> Network:
    """Load a saved model."""
    parameters = HadoopDirectory(spark, model_dir).read_json(_MODEL_FILE)
    return Network(
        **{
            name: np.array(values, dtype)
            for name, (values, dtype) in parameters.items()
        }
    )
