"""Compression-based text quality classifier using two zstandard dictionaries.

One dictionary is trained on good text and one on bad text. A text's margin is the number of bytes the good
dictionary saves over the bad one, per byte of text, and Platt scaling converts the margin to a probability.
Repetitive text gains nothing from either dictionary, so calibration also uses the compression ratio as a feature.
"""

import base64
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthrisk.llm.corpus import limit_arrow_batches, text_bytes
from hearthrisk.sources.storage import checkpoint, read_json, write_document

THRESHOLD = 0.7
# Per-class limits on the training sample.
SAMPLE_DOCUMENTS = 5_000
SAMPLE_BYTES = 16 << 20

DICTIONARY_BYTES = 110 << 10
COMPRESSION_LEVEL = 3
# Compress the full text in chunks of about this size; otherwise a long text would act as its own dictionary.
PART_BYTES = 1_024
CALIBRATION_FOLDS = 3

_GOOD, _BAD = 1, 0
_EXCERPT_BYTES = 2_048
# Smoothing term added to every length, so very short texts, which carry little evidence, barely move the score.
_PRIOR_BYTES = 150
_NEWTON_STEPS = 50


@dataclass(frozen=True)
class QualityModel:
    """Per-class dictionaries and logistic regression weights (intercept, evidence, margin, compression ratio)."""

    good_dictionary: bytes
    bad_dictionary: bytes
    weights: tuple[float, ...]

    def save(self, spark: SparkSession, path: str) -> None:
        good, bad = (
            base64.b64encode(data).decode()
            for data in (self.good_dictionary, self.bad_dictionary)
        )
        write_document(spark, path, {"good": good, "bad": bad, "weights": self.weights})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        payload = read_json(spark, path)
        return cls(
            base64.b64decode(payload["good"]),
            base64.b64decode(payload["bad"]),
            tuple(payload["weights"]),
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_documents: int = SAMPLE_DOCUMENTS,
    sample_bytes: int = SAMPLE_BYTES,
) -> QualityModel:
    """Train on the documents labeled 1 (good) or 0 (bad) in ``labels`` (doc_id, quality).

    At most ``sample_documents`` whole texts and ``sample_bytes`` bytes are collected per class, sampled by id
    hash and reweighted to the true class proportions. Calibration uses out-of-fold margins, with duplicate texts
    assigned to the same fold. Null ids, other label values and ids with conflicting labels are ignored. If a
    class is missing, the model predicts the smoothed fraction of good labels for every text.
    """
    valid_labels = (
        labels.filter(F.col("quality").isin(_GOOD, _BAD))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("quality"))
    )
    valid_labels = valid_labels.filter(F.col("quality").isin(_GOOD, _BAD)).join(
        docs.select("doc_id").distinct(), "doc_id"
    )
    valid_labels = checkpoint(
        valid_labels.select("doc_id", (F.col("quality") == _GOOD).alias("good"))
    )
    class_counts = {True: 0, False: 0} | dict(
        valid_labels.groupBy("good").count().collect()
    )
    sample = _sample_by_class(
        docs, valid_labels, class_counts, sample_documents, sample_bytes
    )
    texts = np.array(sample["text"].to_pylist(), object)
    is_good = np.array(sample["good"].to_pylist(), bool)
    folds = np.array(sample["fold"].to_pylist())
    if is_good.all() or not is_good.any():
        return QualityModel(
            b"",
            b"",
            (
                float(np.log((class_counts[True] + 1) / (class_counts[False] + 1))),
                0.0,
                0.0,
                0.0,
            ),
        )

    features = np.empty((len(texts), 4))
    for fold in range(CALIBRATION_FOLDS):
        is_train = folds != fold
        compressors = _build_compressors(
            _train_dictionary(texts[is_train & is_good]),
            _train_dictionary(texts[is_train & ~is_good]),
        )
        features[~is_train] = _extract_features(texts[~is_train], compressors)
    sample_weights = np.where(
        is_good,
        class_counts[True] / is_good.sum(),
        class_counts[False] / (~is_good).sum(),
    )
    return QualityModel(
        _train_dictionary(texts[is_good]),
        _train_dictionary(texts[~is_good]),
        _fit_platt_scaling(features, is_good, sample_weights),
    )


def predict_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return doc_id, score (the probability of good quality) and margin for each input row.

    Predictions depend only on the text, which is never truncated. Null text is scored as empty text, with margin 0.
    Duplicate rows and null ids are preserved, extra columns are ignored, and empty input gives an empty result.
    """
    return docs.select(
        "doc_id", _prediction_column(docs.sparkSession, model).alias("judged")
    ).select("doc_id", "judged.*")


def filter_high_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows whose :func:`predict_quality` score is at least ``threshold``, keeping all columns."""
    return docs.filter(
        _prediction_column(docs.sparkSession, model)["score"] >= threshold
    )


def _prediction_column(spark: SparkSession, model: QualityModel) -> Column:
    limit_arrow_batches(spark)
    *dictionaries, weights = astuple(model)

    @F.arrow_udf("score double, margin double")
    def predict_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressors = _build_compressors(*dictionaries)
        for texts in batches:
            features = _extract_features(texts.to_pylist(), compressors)
            scores = _sigmoid((features * weights).sum(axis=1))
            yield pa.StructArray.from_arrays(
                [scores, features[:, 1]], ["score", "margin"]
            )

    return predict_batches(text_bytes())


def _sample_by_class(
    docs: DataFrame,
    labels: DataFrame,
    class_counts: dict[bool, int],
    max_docs: int,
    max_bytes: int,
) -> pa.Table:
    """Sample the first texts of each class in hash order, prefiltering by hash to about twice ``max_docs``."""

    def sample_labels(is_good: bool) -> DataFrame:
        hash_fraction = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 53)) / (1 << 53)
        candidates = labels.filter(
            (F.col("good") == is_good)
            & (hash_fraction * class_counts[is_good] < 2 * max_docs + 20)
        )
        return (
            candidates.withColumn("draw", hash_fraction)
            .orderBy("draw", "doc_id")
            .limit(max_docs)
        )

    texts = docs.select("doc_id", text_bytes().alias("text")).filter(
        F.length("text") <= max_bytes // 4
    )
    texts = texts.join(
        F.broadcast(sample_labels(True).union(sample_labels(False))), "doc_id"
    )
    texts = checkpoint(
        texts.groupBy("good", "draw", "doc_id").agg(F.min("text").alias("text"))
    )
    class_bytes = {True: 0, False: 0}
    hash_cutoffs = {}
    for hash_fraction, is_good, length in sorted(
        texts.select("draw", "good", F.length("text")).collect()
    ):
        class_bytes[is_good] += length
        if class_bytes[is_good] <= max_bytes:
            hash_cutoffs[is_good] = hash_fraction
    within_budget = F.col("draw") <= F.when(
        F.col("good"), hash_cutoffs.get(True)
    ).otherwise(hash_cutoffs.get(False))
    sample = texts.filter(within_budget).withColumn(
        "fold", F.pmod(F.xxhash64("text"), F.lit(CALIBRATION_FOLDS))
    )
    return sample.toArrow().sort_by([("good", "ascending"), ("draw", "ascending")])


def _train_dictionary(texts: Sequence[bytes]) -> bytes:
    """Train a zstandard dictionary, falling back to the concatenated texts if there is too little data."""
    if sum(map(len, texts)) <= 8 * _EXCERPT_BYTES:
        return b"\n".join(texts)
    excerpts = [
        text[offset : offset + _EXCERPT_BYTES]
        for text in texts
        for offset in range(0, len(text), _EXCERPT_BYTES)
    ]
    return zstandard.train_dictionary(
        DICTIONARY_BYTES, excerpts, k=200, d=8, level=COMPRESSION_LEVEL
    ).as_bytes()


def _build_compressors(*dictionaries: bytes) -> list[zstandard.ZstdCompressor]:
    return [
        zstandard.ZstdCompressor(
            COMPRESSION_LEVEL,
            zstandard.ZstdCompressionDict(data),
            write_content_size=False,
            write_dict_id=False,
        )
        for data in dictionaries
    ]


def _extract_features(
    texts: Sequence[bytes], compressors: Sequence[zstandard.ZstdCompressor]
) -> np.ndarray:
    """Return one feature row per text: intercept (1), evidence weight, margin and compression ratio."""

    def compressed_sizes(compressor: zstandard.ZstdCompressor) -> np.ndarray:
        header_size = len(compressor.compress(b""))
        return np.array(
            [
                sum(
                    len(compressor.compress(chunk)) - header_size
                    for chunk in _parts(text)
                )
                for text in texts
            ]
        )

    good_sizes, bad_sizes = map(compressed_sizes, compressors)
    lengths = np.array([len(text) for text in texts])
    raw_features = np.column_stack(
        [
            lengths + _PRIOR_BYTES,
            lengths,
            bad_sizes - good_sizes,
            np.minimum(good_sizes, bad_sizes),
        ]
    )
    return raw_features / raw_features[:, :1]


def _parts(text: bytes) -> Iterator[bytes]:
    num_chunks = max(round(len(text) / PART_BYTES), 1)
    return (
        text[i * len(text) // num_chunks : (i + 1) * len(text) // num_chunks]
        for i in range(num_chunks)
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _fit_platt_scaling(
    features: np.ndarray, is_good: np.ndarray, sample_weights: np.ndarray
) -> tuple[float, ...]:
    """Fit a weighted logistic regression with damped Newton steps. Platt's smoothed targets keep the fit finite."""
    targets = np.where(
        is_good, (is_good.sum() + 1) / (is_good.sum() + 2), 1 / ((~is_good).sum() + 2)
    )
    normalized_weights = sample_weights / sample_weights.sum()

    def loss(coefficients: np.ndarray) -> float:
        log_odds = features @ coefficients
        return normalized_weights @ (np.logaddexp(0, log_odds) - targets * log_odds)

    coefficients = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        probabilities = _sigmoid(features @ coefficients)
        hessian = (
            features.T * (normalized_weights * probabilities * (1 - probabilities))
        ) @ features
        step = np.linalg.lstsq(
            hessian, features.T @ (normalized_weights * (targets - probabilities))
        )[0]
        coefficients = min(
            (coefficients + step / 2**halvings for halvings in range(12)), key=loss
        )
    return tuple(coefficients.tolist())
