"""Text quality classifier that compares a text's compressed size under two Zstandard dictionaries."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, expr, length

from gridloom.llm.batches import make_text_udf
from gridloom.llm.sampling import sample_labelled_texts

# Texts are compressed in frames of this size. In longer frames, back-references into the text itself
# would outweigh the dictionary, and the size difference would shrink as texts get longer.
_FRAME_BYTES = 1024
_FRAME_OVERHEAD_BYTES = 9
_COMPRESSION_LEVEL = 3
# Length at which a text's features get half weight, so a few bytes of noise can't misclassify a short text.
_HALF_EVIDENCE_BYTES = 256
# Compression ratios are smoothed with a prior equivalent to this many bytes of typical prose.
_PRIOR_BYTES, _PRIOR_RATIO = 100, 0.4
_NUM_FOLDS = 4


def _split_frames(text: bytes) -> list[bytes]:
    return [
        text[start : start + _FRAME_BYTES]
        for start in range(0, len(text), _FRAME_BYTES)
    ]


def build_dictionary(texts: Sequence[str], size: int) -> bytes:
    """Train a Zstandard dictionary, falling back to the raw text if there is too little training data."""
    frames = [frame for text in texts for frame in _split_frames(text.encode())]
    try:
        return zstandard.train_dictionary(
            size, frames, k=200, d=6, level=_COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        return b"".join(frames)[:size].ljust(8)


def extract_compression_features(
    texts: Sequence[str], bad_dictionary: bytes, good_dictionary: bytes
) -> np.ndarray:
    """Return the calibration features of each text, chiefly the normalized difference of its two compressed sizes.

    The other features are an intercept, a length-based confidence weight, and the log compression ratio,
    which identifies texts so repetitive that neither dictionary improves their compression.
    """
    compress_bad, compress_good = (
        zstandard.ZstdCompressor(
            _COMPRESSION_LEVEL,
            zstandard.ZstdCompressionDict(dictionary),
            write_content_size=False,
            write_dict_id=False,
        ).compress
        for dictionary in (bad_dictionary, good_dictionary)
    )
    sizes = np.ones((len(texts), 3))
    for row, text in enumerate(texts):
        for frame in _split_frames(text.encode()):
            sizes[row] += (
                len(frame),
                len(compress_bad(frame)) - _FRAME_OVERHEAD_BYTES,
                len(compress_good(frame)) - _FRAME_OVERHEAD_BYTES,
            )
    raw_size, bad_size, good_size = sizes.T
    confidence = (raw_size - 1) / (raw_size + _HALF_EVIDENCE_BYTES)
    difference = (bad_size - good_size) / (bad_size + good_size)
    ratio = (np.minimum(bad_size, good_size) + _PRIOR_RATIO * _PRIOR_BYTES) / (
        raw_size + _PRIOR_BYTES
    )
    return np.column_stack(
        [
            np.ones(len(texts)),
            confidence,
            confidence * difference,
            confidence * np.log(ratio),
        ]
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _fit_logistic(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray, ridge: float = 1e-4
) -> np.ndarray:
    """Fit a weighted logistic regression using Newton's method, halving any step that would increase the loss."""

    def loss(coefficients: np.ndarray) -> float:
        margins = (2 * labels - 1) * (features @ coefficients)
        return (
            weights @ np.logaddexp(0, -margins)
            + ridge * coefficients @ coefficients / 2
        )

    coefficients = np.zeros(features.shape[1])
    while True:
        probabilities = _sigmoid(features @ coefficients)
        hessian = (
            features.T * weights * probabilities * (1 - probabilities)
        ) @ features + ridge * np.eye(len(coefficients))
        step = np.linalg.solve(
            hessian,
            features.T @ (weights * (probabilities - labels)) + ridge * coefficients,
        )
        while (improvement := loss(coefficients) - loss(coefficients - step)) < 0:
            step /= 2
        coefficients -= step
        if improvement < 1e-9:
            return coefficients


@dataclass(frozen=True)
class QualityModel:
    """Two compression dictionaries and a logistic regression that maps compressed sizes to a probability."""

    bad_dictionary: bytes
    good_dictionary: bytes
    coefficients: np.ndarray

    @classmethod
    def fit(
        cls,
        bad_texts: Sequence[str],
        good_texts: Sequence[str],
        good_fraction: float,
        dictionary_bytes: int,
    ) -> QualityModel:
        """Train the dictionaries and calibrate on out-of-fold features, weighted to the corpus's class balance."""
        features, labels = [], []
        for fold in range(_NUM_FOLDS):
            train_sets = (
                [text for i, text in enumerate(texts) if i % _NUM_FOLDS != fold]
                for texts in (bad_texts, good_texts)
            )
            dictionaries = [
                build_dictionary(texts, dictionary_bytes) for texts in train_sets
            ]
            for label, texts in enumerate(
                (bad_texts[fold::_NUM_FOLDS], good_texts[fold::_NUM_FOLDS])
            ):
                features.append(extract_compression_features(texts, *dictionaries))
                labels += [label] * len(texts)
        labels = np.array(labels, int)
        class_weights = len(labels) * np.array(
            [
                (1 - good_fraction) / max(len(bad_texts), 1),
                good_fraction / max(len(good_texts), 1),
            ]
        )
        coefficients = _fit_logistic(
            np.concatenate(features), labels, class_weights[labels]
        )
        return cls(
            build_dictionary(bad_texts, dictionary_bytes),
            build_dictionary(good_texts, dictionary_bytes),
            coefficients,
        )

    def probabilities(self, texts: Sequence[str]) -> np.ndarray:
        """Return the probability that each text is good."""
        return _sigmoid(
            extract_compression_features(
                texts, self.bad_dictionary, self.good_dictionary
            )
            @ self.coefficients
        )

    def score(self, text: Column | str) -> Column:
        """Return a column with the probability, from 0 to 1, that the full text is good."""
        return make_text_udf(self.probabilities, "double")(text)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_label: int = 2000,
    max_chars: int = 8192,
    dictionary_bytes: int = 1 << 18,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> QualityModel:
    """Fit a model on up to `rows_per_label` good (1) and bad (0) texts each, truncated to `max_chars` characters.

    Labels that are null, are neither 0 nor 1, or have no matching document or text are ignored, and duplicate
    rows count once. With a single class, the model predicts that class; with no labels, every score is 0.5.
    """
    texts = docs.select(
        docs[id_col].alias("id"), docs[text_col].cast("string").alias("text")
    )
    labels = labels.select(
        labels[id_col].alias("id"), labels[label_col].cast("int").alias("label")
    )
    labels = labels.filter("label IN (0, 1)")
    sample = sample_labelled_texts(texts, labels, rows_per_label, max_chars)
    n_good, n_labels = (
        labels.distinct().agg(count_if(col("label") == 1), count("*")).first()
    )
    return QualityModel.fit(
        sample.get(0, []),
        sample.get(1, []),
        (n_good + 1) / (n_labels + 2),
        dictionary_bytes,
    )


def score_quality(
    docs: DataFrame, model: QualityModel, text_col: str = "text"
) -> DataFrame:
    """Add `score` and `predicted` (1 if score >= 0.5, else 0) to every row, without a shuffle.

    Texts are compressed in full, without truncation. Null and empty texts get the model's
    intercept-only score. Duplicate rows get equal scores, existing columns with the output
    names are overwritten, and empty input produces empty output.
    """
    return docs.withColumn("score", model.score(docs[text_col])).withColumn(
        "predicted", expr("int(score >= 0.5)")
    )


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_score: float = 0.5, text_col: str = "text"
) -> DataFrame:
    """Return the rows, unchanged, whose text is neither null nor empty and scores at least `min_score`."""
    return docs.filter(
        (length(docs[text_col]) > 0) & (model.score(docs[text_col]) >= min_score)
    )
