"""Language identification by kernel ridge regression on a string kernel.

The blended-spectrum presence kernel counts the character n-grams, of every length up to a limit, that two texts share,
normalized so that self-similarity is 1. Using the Nystroem approximation, each text is represented by its kernel values
against a small set of *landmark* texts, and a one-vs-rest ridge regression is fitted per language on those features.
Scoring a batch of texts takes two matrix products: n-grams by landmarks, then landmarks by languages.

Presence features ignore frequency, so one quoted page would weigh as much as the book that contains it. Each text is
therefore split into equal-length passages, and their kernel values are averaged.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, greatest, lit, pmod, substr

from airshed.llm.batches import limit_arrow_batch_size, text_bytes, with_batch_columns
from airshed.llm.examples import sample_per_label
from airshed.session import materialize
from airshed.sources.files import HadoopDirectory

UNDETERMINED = "und"

# N-grams are hashed to this many bits, so the spectrum has a fixed size regardless of text length.
_SPECTRUM_BITS = 16
_HASH_FACTOR = np.uint32(0x9E3779B1)
_TEXT_BATCH_SIZE = 64
_TRAINING_TASKS = 8
_MODEL_FILE = "language_model.json"


@dataclass(frozen=True)
class LanguageTrainingConfig:
    """Training settings: sample up to ``per_language`` documents per language and use ``landmarks`` landmark texts.

    Each document is used both in full and as an excerpt of up to ``excerpt_length`` characters, because short texts
    have different kernel values from full passages. Allow a few dozen landmarks per language.
    """

    per_language: int = 2_000
    landmarks: int = 256
    max_gram: int = 3
    penalty: float = 0.01
    passage_length: int = 1_000
    excerpt_length: int = 100


@dataclass(frozen=True)
class StringKernel:
    """A kernel against fixed ``landmarks``, stored as unit vectors over the union of their hashed n-grams, ``grams``."""

    max_gram: int
    passage_length: int
    grams: np.ndarray
    landmarks: np.ndarray

    @classmethod
    def of(
        cls, spectra: np.ndarray, max_gram: int, passage_length: int
    ) -> "StringKernel":
        """Build a kernel from the landmark spectra, one per row."""
        grams = np.flatnonzero(spectra.any(axis=0))
        return cls(
            max_gram,
            passage_length,
            grams,
            spectra[:, grams] / np.sqrt(spectra.sum(axis=1, keepdims=True)),
        )

    def against_landmarks(self, texts: Sequence[str]) -> np.ndarray:
        """Compute the kernel matrix, with one row per text and one column per landmark."""
        blocks = [np.empty((0, len(self.landmarks)))]
        for batch in batched(texts, _TEXT_BATCH_SIZE):
            profiles = np.zeros((len(batch), len(self.grams)))
            for profile, text in zip(profiles, batch):
                passages = split_passages(text, self.passage_length)
                for spectrum in (
                    ngram_spectrum(passage, self.max_gram) for passage in passages
                ):
                    profile += spectrum[self.grams] * (
                        np.count_nonzero(spectrum) ** -0.5 / len(passages)
                    )
            blocks.append(profiles @ self.landmarks.T)
        return np.concatenate(blocks)

    def among_landmarks(self) -> np.ndarray:
        """Compute the pairwise kernel matrix of the landmarks."""
        return self.landmarks @ self.landmarks.T

    def as_json(self) -> dict:
        """Serialize the settings and each landmark's hashed n-grams."""
        landmarks = [self.grams[landmark > 0].tolist() for landmark in self.landmarks]
        return {
            "max_gram": self.max_gram,
            "passage_length": self.passage_length,
            "landmarks": landmarks,
        }

    @classmethod
    def from_json(cls, data: dict) -> "StringKernel":
        """Deserialize a kernel from the output of ``as_json``."""
        spectra = np.array(
            [
                np.bincount(grams, minlength=2**_SPECTRUM_BITS) > 0
                for grams in data["landmarks"]
            ]
        )
        return cls.of(spectra, data["max_gram"], data["passage_length"])


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier. ``weights`` maps kernel values to one output per entry in ``languages``."""

    languages: tuple[str, ...] = ()
    kernel: StringKernel | None = None
    weights: np.ndarray | None = None

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add the predicted language ``lang_pred`` and its ``score``, using the full ``text`` as the only input.

        The language with the highest output is chosen, with ties broken alphabetically. The score is that output, an
        estimate of the language's probability, clipped to [0, 1]. Texts that are null or contain no letters get "und"
        with a score of 0, as do all texts if the model has no languages.
        """
        return with_batch_columns(
            docs, text_bytes(), self._predict_batch, "lang_pred string, score double"
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the model to ``model_dir``, which must not already contain one."""
        fitted_params = (
            {"kernel": self.kernel.as_json(), "weights": self.weights.tolist()}
            if self.languages
            else {}
        )
        HadoopDirectory(spark, model_dir).create_json(
            _MODEL_FILE, {"languages": self.languages, **fitted_params}
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "LanguageModel":
        """Load a saved model."""
        data = HadoopDirectory(spark, model_dir).read_json(_MODEL_FILE)
        if not data["languages"]:
            return cls()
        return cls(
            tuple(data["languages"]),
            StringKernel.from_json(data["kernel"]),
            np.array(data["weights"]),
        )

    def _predict_batch(self, encoded_texts: pa.Array) -> dict:
        texts = _decode_texts(encoded_texts)
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        has_letter = pc.match_substring_regex(
            pa.array(texts, pa.large_string()), r"\pL"
        )
        valid_rows = np.flatnonzero(has_letter.to_numpy(zero_copy_only=False))
        if self.languages:
            outputs = (
                self.kernel.against_landmarks([texts[row] for row in valid_rows])
                @ self.weights
            )
            languages[valid_rows] = np.array(self.languages, object)[
                outputs.argmax(axis=1)
            ]
            scores[valid_rows] = outputs.max(axis=1).clip(0, 1).round(6)
        return {"lang_pred": languages, "score": scores}


def split_passages(text: str, max_length: int) -> list[str]:
    """Split the text into the fewest evenly sized passages of at most ``max_length`` characters."""
    n_passages = max(math.ceil(len(text) / max_length), 1)
    return [
        text[len(text) * i // n_passages : len(text) * (i + 1) // n_passages]
        for i in range(n_passages)
    ]


def ngram_spectrum(text: str, max_gram: int) -> np.ndarray:
    """Return a presence vector of hashed n-grams (1 to ``max_gram`` characters) in the lowercased, space-padded text."""
    code_points = np.maximum(
        np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32), ord(" ")
    )
    spectrum = np.zeros(2**_SPECTRUM_BITS, bool)
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    for start in range(max_gram):
        hashes = (hashes[:-1] + code_points[start:]) * _HASH_FACTOR
        spectrum[(hashes >> (32 - _SPECTRUM_BITS)).astype(np.intp)] = True
    return spectrum


def fit_language_model(
    docs: DataFrame, config: LanguageTrainingConfig = LanguageTrainingConfig()
) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` of a bounded sample of ``docs``, sampled by ``doc_id``.

    Rows with a null in any of these columns and texts without letters are ignored, and texts are deduplicated. Tasks
    compute partial sums whose size is independent of the sample size, and the driver solves the ridge system from them.
    """
    examples = materialize(_sample_training_examples(docs, config))
    languages = tuple(
        sorted(row.label for row in examples.select("label").distinct().collect())
    )
    if not languages:
        return LanguageModel()
    kernel = _choose_landmarks(examples, config)

    def accumulate_normal_equations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(kernel.landmarks), len(kernel.landmarks) + len(languages)))
        for batch in batches:
            features = kernel.against_landmarks(_decode_texts(batch["text"]))
            targets = np.eye(len(languages))[
                pc.index_in(batch["label"], pa.array(languages)).to_numpy()
            ]
            sums += features.T @ np.hstack([features, targets])
        yield pa.record_batch({"sums": [sums.tobytes()]})

    limit_arrow_batch_size(docs.sparkSession)
    partial_sums = examples.select("label", text_bytes().alias("text")).mapInArrow(
        accumulate_normal_equations, "sums binary"
    )
    sums = sum(np.frombuffer(row.sums) for row in partial_sums.collect()).reshape(
        len(kernel.landmarks), -1
    )
    gram_matrix, moments = np.hsplit(sums, [len(sums)])

    # Whitening by the landmark kernel matrix reduces the penalty to standard L2 and drops redundant landmarks.
    eigenvalues, eigenvectors = np.linalg.eigh(kernel.among_landmarks())
    whitening = eigenvectors[:, eigenvalues > 1e-6] / np.sqrt(
        eigenvalues[eigenvalues > 1e-6]
    )
    system = whitening.T @ gram_matrix @ whitening + config.penalty * np.eye(
        whitening.shape[1]
    )
    return LanguageModel(
        languages, kernel, whitening @ np.linalg.solve(system, whitening.T @ moments)
    )


def _sample_training_examples(
    docs: DataFrame, config: LanguageTrainingConfig
) -> DataFrame:
    """Return ``label``, ``draw`` and ``text`` for the sampled documents and their excerpts."""
    labelled = docs.select("doc_id", col("lang").alias("label"), "text")
    sampled = labelled.join(
        sample_per_label(labelled, config.per_language), ["doc_id", "label"]
    )
    unique_docs = sampled.groupBy("label", "draw").agg(F.max("text").alias("text"))
    texts = unique_docs.groupBy("label", "text").agg(F.min("draw").alias("draw"))

    length = 1 + pmod(F.hash("draw"), lit(config.excerpt_length))
    start = 1 + pmod(F.hash("text"), greatest(F.length("text") - length, lit(1)))
    augmented = texts.select(
        "label",
        "draw",
        explode(array("text", substr("text", start, length))).alias("text"),
    )
    return augmented.filter(col("text").rlike(r"\p{L}")).repartition(_TRAINING_TASKS)


def _choose_landmarks(
    examples: DataFrame, config: LanguageTrainingConfig
) -> StringKernel:
    """Use the middle passages of the first sampled examples as landmarks, taken round-robin across languages."""
    start = greatest((F.length("text") - config.passage_length) / 2, lit(1)).cast("int")
    middle_passages = examples.withColumn(
        "text", substr("text", start, lit(config.passage_length))
    )
    landmark_rows = middle_passages.orderBy("draw", "label", "text").take(
        config.landmarks
    )
    spectra = np.array(
        [ngram_spectrum(row.text, config.max_gram) for row in landmark_rows]
    )
    return StringKernel.of(spectra, config.max_gram, config.passage_length)


def _decode_texts(texts: pa.Array) -> list[str]:
    return [text.decode(errors="replace") for text in texts.to_pylist()]
